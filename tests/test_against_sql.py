"""Each job against the DuckDB SQL that states its result, on clean and dirty tables."""

import pytest

from eddy.plans import clicks, clicks_sql, flow, flow_sql, listings, listings_sql
from eddy.plans import readings, readings_sql, text, text_sql
from tests.support import assert_same_rows, data_dir

CASES = [
    (clicks.decode_click_messages, clicks_sql.DECODE_CLICK_MESSAGES_SQL),
    (clicks.decode_movement_messages, clicks_sql.DECODE_MOVEMENT_MESSAGES_SQL),
    (clicks.click_message_rejects, clicks_sql.CLICK_MESSAGE_REJECTS_SQL),
    (clicks.click_sessions, clicks_sql.CLICK_SESSIONS_SQL),
    (clicks.clicks_after_movements, clicks_sql.CLICKS_AFTER_MOVEMENTS_SQL),
    (clicks.clicks_after_movements_same_user, clicks_sql.CLICKS_AFTER_MOVEMENTS_SAME_USER_SQL),
    (clicks.clicks_per_window, clicks_sql.CLICKS_PER_WINDOW_SQL),
    (clicks.active_users_per_window, clicks_sql.ACTIVE_USERS_PER_WINDOW_SQL),
    (clicks.top_users_by_clicks, clicks_sql.TOP_USERS_BY_CLICKS_SQL),
    (clicks.session_navigation_paths, clicks_sql.SESSION_NAVIGATION_PATHS_SQL),
    (clicks.session_duration_by_device, clicks_sql.SESSION_DURATION_BY_DEVICE_SQL),
    (clicks.movement_segment_counts, clicks_sql.MOVEMENT_SEGMENT_COUNTS_SQL),
    (clicks.click_delivery_lag, clicks_sql.CLICK_DELIVERY_LAG_SQL),
    (clicks.clicks_with_user_segment, clicks_sql.CLICKS_WITH_USER_SEGMENT_SQL),
    (clicks.click_history, clicks_sql.CLICK_HISTORY_SQL),
    (clicks.click_visits, clicks_sql.CLICK_VISITS_SQL),
    (clicks.user_retention, clicks_sql.USER_RETENTION_SQL),
    (clicks.segment_engagement_report, clicks_sql.SEGMENT_ENGAGEMENT_REPORT_SQL),
    (flow.cumulative_flow, flow_sql.CUMULATIVE_FLOW_SQL),
    (flow.flow_time, flow_sql.FLOW_TIME_SQL),
    (flow.projects, flow_sql.PROJECTS_SQL),
    (flow.flow_distribution, flow_sql.FLOW_DISTRIBUTION_SQL),
    (flow.flow_distribution_by_type, flow_sql.FLOW_DISTRIBUTION_BY_TYPE_SQL),
    (flow.flow_velocity, flow_sql.FLOW_VELOCITY_SQL),
    (flow.flow_velocity_by_type, flow_sql.FLOW_VELOCITY_BY_TYPE_SQL),
    (flow.flow_load, flow_sql.FLOW_LOAD_SQL),
    (flow.flow_load_by_type, flow_sql.FLOW_LOAD_BY_TYPE_SQL),
    (flow.lead_time, flow_sql.LEAD_TIME_SQL),
    (flow.flow_efficiency, flow_sql.FLOW_EFFICIENCY_SQL),
    (flow.completed_between, flow_sql.COMPLETED_BETWEEN_SQL),
    (flow.flow_item_quarantine, flow_sql.FLOW_ITEM_QUARANTINE_SQL),
    (flow.flow_throughput_by_week, flow_sql.FLOW_THROUGHPUT_BY_WEEK_SQL),
    (flow.aging_work_in_progress, flow_sql.AGING_WORK_IN_PROGRESS_SQL),
    (flow.project_flow_summary, flow_sql.PROJECT_FLOW_SUMMARY_SQL),
    (listings.listings_per_platform, listings_sql.LISTINGS_PER_PLATFORM_SQL),
    (text.top_ngrams_documents, text_sql.TOP_NGRAMS_DOCUMENTS_SQL),
    (readings.stream_summary, readings_sql.STREAM_SUMMARY_SQL),
    (readings.stream_summary_overall, readings_sql.STREAM_SUMMARY_OVERALL_SQL),
    (readings.running_min_mean, readings_sql.RUNNING_MIN_MEAN_SQL),
    (readings.median_estimate, readings_sql.MEDIAN_ESTIMATE_SQL),
    (readings.reading_window_summary, readings_sql.READING_WINDOW_SUMMARY_SQL),
]

ORDERED = {flow.flow_distribution, flow.flow_distribution_by_type, flow.flow_velocity,
           flow.flow_velocity_by_type, clicks.top_users_by_clicks, text.top_ngrams_documents}


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, scale):
    base = data_dir(scale)
    assert_same_rows(job(spark, base), sql, base, ordered=job in ORDERED)
