"""Physical-plan checks: the shapes that keep the jobs scalable."""

from eddy.plans import clicks, flow, readings, text
from tests.support import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_interval_join_is_an_equi_join_on_location_and_bucket(spark):
    plan = _plan(clicks.clicks_after_movements(spark, data_dir("sf0.01")))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert "_bucket" in plan


def test_interval_join_broadcasts_no_copied_rows(spark):
    for job in (clicks.clicks_after_movements, clicks.clicks_after_movements_same_user):
        plan = _plan(job(spark, data_dir("sf0.01")))
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_running_min_mean_never_windows_a_whole_key(spark):
    df = readings.running_min_mean(spark, data_dir("sf0.01"))
    plan = _plan(df)
    windows = [line for line in plan.splitlines() if line.strip("+-: ").startswith("Window ")]
    assert windows and all("], [], [" not in w for w in windows)
    assert "_chunk" in plan


def test_flow_scan_reads_only_needed_columns(spark):
    plan = _plan(flow.flow_load(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<flow_item:bigint,status:string>" in plan
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,in_progress)]" in plan


def test_no_python_in_session_summary(spark):
    plan = _plan(clicks.click_sessions(spark, data_dir("sf0.01")))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_pages_reach_python_in_small_batches(spark):
    for job in (text.ngram_counts, text.top_ngrams, text.token_positions):
        plan = _plan(job(spark, data_dir("sf0.01")))
        assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan


def test_sample_needs_no_sort(spark):
    from eddy.plans import readings
    from tests.support import data_dir
    plan = readings.reservoir_sample(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "Sort" not in plan
