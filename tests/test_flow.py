"""Flow metrics on hand-worked work-item rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from eddy.operators import flow as fl
from eddy.schemas import FLOW_ITEM_SCHEMA


def d(s):
    return dt.datetime.fromisoformat(s)


def items(spark, rows):
    full = [(r + (None,) * 9)[:9] for r in rows]
    return spark.createDataFrame(full, FLOW_ITEM_SCHEMA)


def test_calendar_days_and_flow_time(spark):
    df = items(spark, [(1, "defect", "completed", d("2021-01-01"), d("2021-01-01 23:59"), d("2021-01-02 00:01"), 3, None, "P"),
                       (1, "defect", "completed", d("2021-01-01"), d("2021-01-05"), d("2021-01-04"), 1, None, "P"),
                       (2, "risk", "open", d("2021-01-01"), None, None, None, None, "P ")])
    got = {(r.project, r.flow_item): r.flow_time_days for r in fl.flow_time(df).collect()}
    assert got == {("P", 1): 0.0, ("P ", 2): None}


def test_velocity_window(spark):
    rows = [(1, "a", "completed", d("2021-01-01"), None, d("2021-09-01 10:00")),
            (2, "a", "completed", d("2021-01-01"), None, d("2021-08-31")),
            (3, "a", "open", d("2001-01-01"), None, d("2001-01-01")),
            (4, "a", "open", d("2001-01-01"), None, None),
            (5, "a", "open", d("2001-01-01"), None, d("2021-12-01 23:30"))]
    df = items(spark, [r + (None, None, "P") for r in rows])
    got = [tuple(r) for r in fl.flow_velocity(df, as_of="2021-12-01").collect()]
    assert got == [(1, 1), (5, 1)]


def test_efficiency(spark):
    df = items(spark, [(1, "a", "completed", d("2021-01-01"), d("2021-01-01"), d("2021-01-05"), 10, None, "P"),
                       (2, "a", "completed", d("2021-01-01"), d("2021-01-01"), d("2021-01-01"), 3, None, "P")])
    got = {r.flow_item: r.flow_efficiency for r in fl.flow_efficiency(df).collect()}
    assert got == {1: 250.0, 2: None}


def test_distribution_sums_to_100_and_sorted(spark):
    df = items(spark, [(i % 3, "a", "open", d("2021-01-01"), None, None, None, None, "P") for i in range(10)])
    out = fl.flow_distribution(df).collect()
    assert abs(sum(r.percentage_of_total for r in out) - 100.0) < 1e-9
    assert [r.flow_item for r in out] == [0, 1, 2]


def test_pivot_years(spark):
    df = items(spark, [(1, "a", "completed", d("2020-05-01"), d("2020-05-01"), d("2020-05-03"), None, None, "Proj A"),
                       (2, "a", "completed", d("2021-05-01"), d("2021-05-01"), d("2021-05-02"), None, None, "Proj Z")])
    out = fl.flow_time_by_year(df).collect()
    assert [tuple(r) for r in out] == [("2021", None, None, None), ("2020", 2.0, None, None)]


def test_quarantine(spark):
    df = items(spark, [(1, "a", "completed", d("2021-01-01"), d("2021-01-05"), d("2021-01-04"), 1, None, "P"),
                       (2, "a", "completed", d("2021-01-01"), d("2021-01-01"), d("2021-01-04"), 1, None, "P")])
    assert [(r.flow_item, r.problem) for r in fl.flow_item_quarantine(df).collect()] == \
        [(1, "closed_before_started")]


def test_quantiles_rank_error(spark):
    vals = list(range(-3, 200)) + [7] * 50
    df = items(spark, [(i, "a", "completed", d("2021-01-01"), d("2021-01-01"),
                        d("2021-01-01") + dt.timedelta(days=v), None, None, "P") for i, v in enumerate(vals)])
    r = fl.flow_time_quantiles(df).first()
    s = sorted(vals)
    for q, got in [(0.5, r.p50), (0.85, r.p85), (0.95, r.p95)]:
        exact_rank = next(i for i, v in enumerate(s) if sum(x <= v for x in s) >= q * len(s))
        ranks = [i for i, v in enumerate(s) if v == got]
        assert min(abs(i - exact_rank) for i in ranks) <= 1


def test_flow_time_sql_matches_dataframe(spark):
    df = items(spark, [(1, "a", "completed", d("2021-01-01"), d("2021-01-01 23:59"), d("2021-01-03"), 2, None, "P"),
                       (1, "a", "completed", d("2021-01-01"), None, None, None, None, "P")])
    via_sql = {(r.project, r.flow_item): r.avg_flow_time_days for r in fl.flow_time_sql(df).collect()}
    via_df = {(r.project, r.flow_item): r.flow_time_days for r in fl.flow_time(df).collect()}
    assert via_sql == via_df == {("P", 1): 2.0}


def test_report_stores_every_table_and_every_year(spark, tmp_path):
    from eddy.plans import flow
    from tests.support import data_dir
    years = flow.flow_metrics_report(spark, data_dir("sf0.01"), output_dir=str(tmp_path)).collect()
    created = spark.read.parquet(f"{data_dir('sf0.01')}/flow_items.parquet").selectExpr("year(created_at) y").distinct().count()
    assert len(years) == created and years == sorted(years, key=lambda r: r.year_created, reverse=True)
    assert len(list(tmp_path.iterdir())) == 8


def test_warehouse_table_must_have_its_declared_types(spark, tmp_path):
    from eddy.sources.warehouse import read_warehouse_table
    good = items(spark, [(1, "a", "open", d("2021-01-01"), None, None, None, None, "P")])
    good.write.parquet(str(tmp_path / "good"))
    good.withColumn("closed_at", F.lit("soon")).drop("started_at").write.parquet(str(tmp_path / "bad"))
    assert read_warehouse_table(spark, "parquet", path=str(tmp_path / "good")).count() == 1
    with pytest.raises(ValueError, match="started_at is missing.*closed_at is string"):
        read_warehouse_table(spark, "parquet", path=str(tmp_path / "bad"))


def test_trend_percentiles_stay_within_their_rank_error(spark):
    rng = random.Random(4)
    rows = []
    for _ in range(6000):
        start = d("2021-01-01") + dt.timedelta(days=rng.randrange(200))
        rows.append((1, "a", "completed", start, start, start + dt.timedelta(days=int(rng.expovariate(0.05))), None, None, rng.choice("PQ")))
    got = fl.flow_time_trend(fl.weekly_flow_times(items(spark, rows))).collect()
    monday = lambda t: t.date() - dt.timedelta(days=t.weekday())
    for r in got:
        days = [(x[5].date() - x[4].date()).days for x in rows if x[8] == r.project
                and dt.timedelta() <= r.week_start - monday(x[5]) <= dt.timedelta(weeks=12)]
        assert r["items"] == len(days)
        error = max(1, 0.01 * len(days))
        for share, value in ((0.5, r.p50), (0.85, r.p85), (0.95, r.p95)):
            assert sum(x < value for x in days) <= share * len(days) + error
            assert sum(x <= value for x in days) >= share * len(days) - error
    assert len(got) == len({(x[8], monday(x[5])) for x in rows})
