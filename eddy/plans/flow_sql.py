"""DuckDB SQL stating what the flow-metric jobs return (dates as in ``plans.flow``)."""

_DAYS = "date_diff('day', CAST(started_at AS DATE), CAST(closed_at AS DATE))"

FLOW_TIME_SQL = f"""SELECT project, flow_item, avg({_DAYS}) AS flow_time_days
FROM flow_items GROUP BY project, flow_item"""

PROJECTS_SQL = "SELECT DISTINCT project FROM flow_items"

FLOW_DISTRIBUTION_SQL = """SELECT flow_item, count(*) AS count_per_item_type,
       count(*) / (SELECT count(*) FROM flow_items) * 100.0 AS percentage_of_total
FROM flow_items GROUP BY flow_item ORDER BY percentage_of_total DESC, flow_item"""

FLOW_DISTRIBUTION_BY_TYPE_SQL = """SELECT flow_item_type, count(*) AS count_per_item_type,
       count(*) / (SELECT count(*) FROM flow_items) * 100.0 AS percentage_of_total
FROM flow_items GROUP BY flow_item_type ORDER BY percentage_of_total DESC, flow_item_type"""

_VELOCITY_WHERE = """closed_at IS NOT NULL
  AND CAST(closed_at AS DATE) BETWEEN CAST(DATE '2026-07-01' - INTERVAL 3 MONTH AS DATE) AND DATE '2026-07-01'"""

FLOW_VELOCITY_SQL = f"""SELECT flow_item, count(*) AS countPerItemType FROM flow_items
WHERE {_VELOCITY_WHERE} GROUP BY flow_item ORDER BY flow_item"""

FLOW_VELOCITY_BY_TYPE_SQL = f"""SELECT flow_item_type, count(*) AS countPerItemType FROM flow_items
WHERE {_VELOCITY_WHERE} GROUP BY flow_item_type ORDER BY flow_item_type"""

FLOW_LOAD_SQL = """SELECT flow_item, count(*) AS count FROM flow_items
WHERE status = 'in_progress' GROUP BY flow_item"""

FLOW_LOAD_BY_TYPE_SQL = """SELECT flow_item_type, count(*) AS count FROM flow_items
WHERE status = 'in_progress' GROUP BY flow_item_type"""

LEAD_TIME_SQL = """SELECT flow_item, avg(days_in_lead) AS avg_lead_time FROM flow_items GROUP BY flow_item"""

FLOW_EFFICIENCY_SQL = f"""WITH ft AS ({FLOW_TIME_SQL}), lt AS ({LEAD_TIME_SQL})
SELECT ft.flow_item, lt.avg_lead_time, ft.project, ft.flow_time_days,
       CASE WHEN ft.flow_time_days <> 0 THEN lt.avg_lead_time / ft.flow_time_days * 100 END AS flow_efficiency
FROM ft JOIN lt ON ft.flow_item = lt.flow_item"""

COMPLETED_BETWEEN_SQL = """SELECT * FROM flow_items
WHERE status = 'completed' AND closed_at IS NOT NULL
  AND CAST(closed_at AS DATE) BETWEEN DATE '2021-09-01' AND DATE '2021-12-01'"""

FLOW_ITEM_QUARANTINE_SQL = """SELECT *, CASE
    WHEN flow_item IS NULL OR flow_item_type IS NULL OR status IS NULL OR created_at IS NULL
         OR project IS NULL THEN 'missing_required'
    ELSE 'closed_before_started' END AS problem
FROM flow_items
WHERE flow_item IS NULL OR flow_item_type IS NULL OR status IS NULL OR created_at IS NULL
   OR project IS NULL
   OR (started_at IS NOT NULL AND closed_at IS NOT NULL AND closed_at < started_at)"""

FLOW_THROUGHPUT_BY_WEEK_SQL = """SELECT project, CAST(date_trunc('week', closed_at) AS DATE) AS week_start,
       count(*) AS completed, count(DISTINCT flow_item) AS items
FROM flow_items WHERE status = 'completed' AND closed_at IS NOT NULL GROUP BY ALL"""

AGING_WORK_IN_PROGRESS_SQL = """SELECT project, count(*) AS in_progress,
       avg(date_diff('day', CAST(started_at AS DATE), DATE '2026-07-01')) AS avg_age_days,
       CAST(max(date_diff('day', CAST(started_at AS DATE), DATE '2026-07-01')) AS INTEGER) AS max_age_days
FROM flow_items WHERE status = 'in_progress' GROUP BY project"""

PROJECT_FLOW_SUMMARY_SQL = f"""SELECT project, count(*) AS row_count, count(DISTINCT flow_item) AS items,
       count(*) FILTER (WHERE status = 'in_progress') AS in_progress,
       count(*) FILTER (WHERE status = 'completed') AS completed,
       avg({_DAYS}) AS avg_flow_time_days, avg(days_in_lead) AS avg_lead_time
FROM flow_items GROUP BY project"""

CUMULATIVE_FLOW_SQL = """WITH days AS (
  SELECT project, CAST(created_at AS DATE) AS day FROM flow_items
  UNION SELECT project, CAST(started_at AS DATE) FROM flow_items WHERE started_at IS NOT NULL
  UNION SELECT project, CAST(closed_at AS DATE) FROM flow_items WHERE closed_at IS NOT NULL)
SELECT project, day, count(*) FILTER (WHERE CAST(created_at AS DATE) <= day) AS created,
       count(*) FILTER (WHERE CAST(started_at AS DATE) <= day AND (closed_at IS NULL OR CAST(closed_at AS DATE) > day)
                        AND (closed_at IS NULL OR closed_at >= started_at OR CAST(closed_at AS DATE) = CAST(started_at AS DATE))) AS in_progress,
       count(*) FILTER (WHERE CAST(closed_at AS DATE) <= day) AS closed
FROM days JOIN flow_items USING (project) GROUP BY project, day"""
