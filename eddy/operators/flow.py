"""Work-item flow metrics: flow time, lead time, distribution, velocity, load, efficiency.

The input is the work-item summary table (one row per snapshot of an item; exact
repeats count again).  String keys are compared exactly, so ``'Proj A'`` and
``'Proj A '`` are different projects.  Every metric is one declarative plan; the
per-key aggregates combine map-side before their shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eddy.functions.time import calendar_days
from eddy.sources.warehouse import require_columns

#: Projects shown as columns of the yearly pivot unless others are passed.
DEFAULT_PIVOT_PROJECTS = ("Proj A", "Proj R", "Proj X")


def _date(value) -> Column:
    if value is None:
        return F.current_date()
    if isinstance(value, Column):
        return value
    if isinstance(value, (_dt.date, _dt.datetime)):
        value = value.isoformat()[:10]
    return F.to_date(F.lit(value))


def flow_days() -> Column:
    """Calendar days from start to close (null unless both are set)."""
    return calendar_days(F.col("started_at"), F.col("closed_at"))


def flow_time(items: DataFrame) -> DataFrame:
    """Mean flow time in days per (project, flow_item); null when no row has both dates."""
    require_columns(items)
    return (items.groupBy("project", "flow_item")
            .agg(F.avg(flow_days()).alias("flow_time_days")))


FLOW_TIME_QUERY = """
SELECT project, flow_item,
       AVG(DATEDIFF(TO_DATE(closed_at), TO_DATE(started_at))) AS avg_flow_time_days
FROM {view}
GROUP BY project, flow_item
"""


def flow_time_sql(items: DataFrame, view: str = "flow_item_summary") -> DataFrame:
    """Flow time through Spark SQL: register ``items`` as a temporary view and query it.

    Same rows as ``flow_time``, with the SQL report's column name ``avg_flow_time_days``.
    """
    items.createOrReplaceTempView(view)
    return items.sparkSession.sql(FLOW_TIME_QUERY.format(view=view))


def projects(items: DataFrame) -> DataFrame:
    """Distinct project names."""
    return items.select("project").distinct()


def lead_time(items: DataFrame) -> DataFrame:
    """Mean recorded ``days_in_lead`` per flow_item; null when all are null."""
    return items.groupBy("flow_item").agg(F.avg("days_in_lead").alias("avg_lead_time"))


def flow_distribution(items: DataFrame, by: str = "flow_item") -> DataFrame:
    """Rows per key and their percentage of all rows, largest share first.

    The total is a scalar subquery: Spark computes it once as its own small job
    and uses it as a constant, so no join or single-partition window is needed.
    """
    total = items.select(F.count(F.lit(1))).scalar()
    counts = items.groupBy(by).agg(F.count(F.lit(1)).alias("count_per_item_type"))
    pct = F.try_divide(F.col("count_per_item_type").cast("double"), total) * F.lit(100.0)
    return (counts.select(by, "count_per_item_type", pct.alias("percentage_of_total"))
            .orderBy(F.desc_nulls_last("percentage_of_total"), F.asc(by)))


def closed_in_last_months(items: DataFrame, as_of=None, months: int | None = 3) -> DataFrame:
    """Rows whose close date lies from ``as_of`` minus ``months`` to ``as_of`` (inclusive)."""
    closed = F.to_date(F.col("closed_at"))
    end = _date(as_of)
    cond = F.col("closed_at").isNotNull()
    if months is not None:
        cond = cond & (closed >= F.add_months(end, -months)) & (closed <= end)
    return items.where(cond)


def flow_velocity(items: DataFrame, as_of=None, months: int | None = 3,
                  by: str = "flow_item") -> DataFrame:
    """Rows closed in the ``months`` up to ``as_of`` (default today), per key, sorted by key.

    Status is not tested; ``months=None`` counts every closed row.
    """
    return (closed_in_last_months(items, as_of, months)
            .groupBy(by).agg(F.count(F.lit(1)).alias("countPerItemType"))
            .orderBy(by))


def flow_load(items: DataFrame, status: str = "in_progress", by: str = "flow_item") -> DataFrame:
    """Rows with exactly ``status`` (case matters), counted per key."""
    return (items.where(F.col("status") == status)
            .groupBy(by).agg(F.count(F.lit(1)).alias("count")))


def flow_efficiency(items: DataFrame) -> DataFrame:
    """Mean lead time over mean flow time, in percent, per (project, flow_item).

    Both means come from one shuffle: rows are grouped by (flow_item, project) after
    a hash partitioning on flow_item alone, and the per-item lead time is then a
    window over the same partitions, so no join and no second exchange is needed.
    Null when either mean is null or flow time is 0.
    """
    per_project = (items.repartition("flow_item")
                   .groupBy("flow_item", "project")
                   .agg(F.avg(flow_days()).alias("flow_time_days"),
                        F.sum("days_in_lead").alias("_lead_sum"),
                        F.count("days_in_lead").alias("_lead_n")))
    item = Window.partitionBy("flow_item")
    lead = F.sum("_lead_sum").over(item) / F.sum("_lead_n").over(item)
    eff = F.try_divide(F.col("avg_lead_time"), F.col("flow_time_days")) * F.lit(100.0)
    return (per_project.select("flow_item", lead.cast("double").alias("avg_lead_time"),
                               "project", "flow_time_days")
            .select("flow_item", "avg_lead_time", "project", "flow_time_days",
                    F.when(F.col("flow_time_days") != 0, eff).alias("flow_efficiency")))


def flow_time_by_year(items: DataFrame, project_values=DEFAULT_PIVOT_PROJECTS) -> DataFrame:
    """Mean flow time per creation year (text), one column per listed project.

    Passing the project values up front spares Spark a pass to find them.  The
    latest year comes first.
    """
    yearly = (items.select(F.date_format("created_at", "y").alias("year_created"), "project",
                           flow_days().alias("flow_time_days"))
              .groupBy("year_created").pivot("project", list(project_values))
              .agg(F.avg("flow_time_days")))
    return yearly.orderBy(F.desc("year_created"))


def completed_between(items: DataFrame, start, end) -> DataFrame:
    """Rows with status exactly 'completed' whose close date is in [start, end]."""
    closed = F.to_date(F.col("closed_at"))
    return items.where((F.col("status") == "completed") & F.col("closed_at").isNotNull()
                       & closed.between(_date(start), _date(end)))


def flow_item_quarantine(items: DataFrame) -> DataFrame:
    """Rows breaking the declared schema or closing before they start, with the problem."""
    missing = F.greatest(*[F.col(c).isNull() for c in
                           ("flow_item", "flow_item_type", "status", "created_at", "project")])
    backwards = (F.col("started_at").isNotNull() & F.col("closed_at").isNotNull()
                 & (F.col("closed_at") < F.col("started_at")))
    problem = F.when(missing, "missing_required").when(backwards, "closed_before_started")
    return items.select("*", problem.alias("problem")).where(F.col("problem").isNotNull())


def flow_time_quantiles(items: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p85 and p95 of flow days per project.

    ``percentile_approx`` keeps a mergeable quantile summary per project, so a project
    holding a large share of rows is summarised map-side; the rank error is at most
    ``items / accuracy``.
    """
    d = flow_days()
    q = F.percentile_approx(d, [0.5, 0.85, 0.95], accuracy)
    return (items.where(F.col("started_at").isNotNull() & F.col("closed_at").isNotNull())
            .groupBy("project")
            .agg(F.count(F.lit(1)).alias("items"), q.alias("q"))
            .select("project", "items", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p85"), F.col("q")[2].cast("int").alias("p95")))


def flow_throughput_by_week(items: DataFrame) -> DataFrame:
    """Completed rows and distinct items per project per Monday-start week of closing."""
    week = F.to_date(F.date_trunc("week", F.col("closed_at")))
    return (items.where((F.col("status") == "completed") & F.col("closed_at").isNotNull())
            .groupBy("project", week.alias("week_start"))
            .agg(F.count(F.lit(1)).alias("completed"),
                 F.count_distinct("flow_item").alias("items")))


def cumulative_flow(items: DataFrame) -> DataFrame:
    """Rows created, in progress and closed at the end of each day, per project.

    Each row gives a change of one on the days that it is created, started and closed, and a
    running total over the days of a project sums the changes.  No day is compared with the
    items, and only one row a project and day is sorted.  Days without any change give no
    row.  A row that closed before it started is never in progress.
    """
    created, started, closed = (F.to_date(c) for c in ("created_at", "started_at", "closed_at"))
    works = F.when(started.isNotNull() & F.coalesce(closed >= started, F.lit(True)), 1).otherwise(0)
    change = lambda day, new, active, done: F.struct(
        day.alias("day"), F.lit(new).alias("created"), active.alias("in_progress"), F.lit(done).alias("closed"))
    changes = F.array(change(created, 1, F.lit(0), 0), change(started, 0, works, 0), change(closed, 0, -works, 1))
    sums = ("created", "in_progress", "closed")
    daily = items.select("project", F.inline(changes)).where(F.col("day").isNotNull()).groupBy("project", "day").agg(
        *[F.sum(c).alias(c) for c in sums])
    so_far = Window.partitionBy("project").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("project", "day", *[F.sum(c).over(so_far).alias(c) for c in sums])


def weekly_flow_times(items: DataFrame, k: int = 800) -> DataFrame:
    """``(project, week_start, items, days)``: a quantile sketch of the flow days per project and closing week.

    The sketches merge, so any run of weeks can be read from them.  With ``k = 800`` the rank
    error of a quantile is below half a percent.
    """
    week = F.to_date(F.date_trunc("week", F.col("closed_at")))
    done = items.where(F.col("started_at").isNotNull() & F.col("closed_at").isNotNull())
    return done.groupBy("project", week.alias("week_start")).agg(
        F.count(F.lit(1)).alias("items"), F.kll_sketch_agg_bigint(flow_days().cast("bigint"), k).alias("days"))


def flow_time_trend(weekly: DataFrame, weeks: int = 13) -> DataFrame:
    """Flow-day percentiles of each week together with the ``weeks - 1`` before it, from weekly sketches."""
    later = F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))).alias("_later")
    counted = weekly.select("project", "week_start", "items", "days", later).groupBy(
        "project", F.date_add("week_start", F.col("_later") * 7).alias("week_start")).agg(
        F.sum("items").alias("items"), F.kll_merge_agg_bigint("days").alias("days"), F.min("_later").alias("_nearest"))
    part = lambda share, name: F.kll_sketch_get_quantile_bigint("days", F.lit(share)).cast("int").alias(name)
    return counted.where("_nearest = 0").select("project", "week_start", "items", part(0.5, "p50"), part(0.85, "p85"), part(0.95, "p95"))


def aging_work_in_progress(items: DataFrame, as_of=None) -> DataFrame:
    """In-progress rows per project with the mean and greatest age in days at ``as_of``."""
    age = F.datediff(_date(as_of), F.to_date(F.col("started_at")))
    return (items.where(F.col("status") == "in_progress")
            .groupBy("project")
            .agg(F.count(F.lit(1)).alias("in_progress"), F.avg(age).alias("avg_age_days"),
                 F.max(age).alias("max_age_days")))


def project_flow_summary(items: DataFrame) -> DataFrame:
    """Headline flow figures per project."""
    status = F.col("status")
    return (items.groupBy("project")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_distinct("flow_item").alias("items"),
                 F.count(F.when(status == "in_progress", 1)).alias("in_progress"),
                 F.count(F.when(status == "completed", 1)).alias("completed"),
                 F.avg(flow_days()).alias("avg_flow_time_days"),
                 F.avg("days_in_lead").alias("avg_lead_time")))
