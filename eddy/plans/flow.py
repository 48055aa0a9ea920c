"""Flow-metric jobs over the ``flow_items`` table of a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eddy.operators import flow as fl
from eddy.sources.tables import table_path
from eddy.session import fresh_path, materialize
from eddy.sources.warehouse import read_warehouse_table
from pyspark.sql import functions as F

#: Fixed dates the published figures use; the operators default to today.
REPORT_AS_OF = "2026-07-01"
COMPLETED_START, COMPLETED_END = "2021-09-01", "2021-12-01"


def flow_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """The work-item table, read through the warehouse reader with its columns checked."""
    return read_warehouse_table(spark, "parquet", path=table_path(base_dir, "flow_items"))


def flow_time(spark, base_dir):
    return fl.flow_time(flow_items(spark, base_dir))


def projects(spark, base_dir):
    return fl.projects(flow_items(spark, base_dir))


def flow_distribution(spark, base_dir):
    return fl.flow_distribution(flow_items(spark, base_dir))


def flow_distribution_by_type(spark, base_dir):
    return fl.flow_distribution(flow_items(spark, base_dir), by="flow_item_type")


def flow_velocity(spark, base_dir):
    return fl.flow_velocity(flow_items(spark, base_dir), as_of=REPORT_AS_OF)


def flow_velocity_by_type(spark, base_dir):
    return fl.flow_velocity(flow_items(spark, base_dir), as_of=REPORT_AS_OF, by="flow_item_type")


def flow_load(spark, base_dir):
    return fl.flow_load(flow_items(spark, base_dir))


def flow_load_by_type(spark, base_dir):
    return fl.flow_load(flow_items(spark, base_dir), by="flow_item_type")


def lead_time(spark, base_dir):
    return fl.lead_time(flow_items(spark, base_dir))


def flow_efficiency(spark, base_dir):
    return fl.flow_efficiency(flow_items(spark, base_dir))


def flow_time_by_year(spark, base_dir):
    return fl.flow_time_by_year(flow_items(spark, base_dir))


def completed_between(spark, base_dir):
    return fl.completed_between(flow_items(spark, base_dir), COMPLETED_START, COMPLETED_END)


def flow_item_quarantine(spark, base_dir):
    """The rows set aside, as stored in their own quarantine table."""
    return materialize(fl.flow_item_quarantine(flow_items(spark, base_dir)), spark, "flow-item-quarantine")


def flow_time_quantiles(spark, base_dir):
    return fl.flow_time_quantiles(flow_items(spark, base_dir))


def flow_throughput_by_week(spark, base_dir):
    return fl.flow_throughput_by_week(flow_items(spark, base_dir))


def aging_work_in_progress(spark, base_dir):
    return fl.aging_work_in_progress(flow_items(spark, base_dir), as_of=REPORT_AS_OF)


def cumulative_flow(spark, base_dir):
    return fl.cumulative_flow(flow_items(spark, base_dir))


def flow_time_trend(spark, base_dir):
    """Percentiles of the last 13 weeks for each week, from the stored weekly summaries."""
    return fl.flow_time_trend(materialize(fl.weekly_flow_times(flow_items(spark, base_dir)), spark, "weekly-flow-times"))


def project_flow_summary(spark, base_dir):
    return fl.project_flow_summary(flow_items(spark, base_dir))


def flow_metrics_report(spark: SparkSession, base_dir: str, output_dir: str | None = None,
                        as_of=REPORT_AS_OF) -> DataFrame:
    """The whole flow report from one read of the work-item table.

    Every metric is written as its own Parquet table below ``output_dir`` (by
    default a new folder below the session's shared folder).
    While the tables are written the work-item rows are cached, so the warehouse is
    read once.  The yearly pivot, the report's last table, is returned.
    """
    output_dir = (output_dir or fresh_path(spark, "flow-metrics-report")).rstrip("/")
    items = flow_items(spark, base_dir).cache()
    report = {
        "flow_time": fl.flow_time(items),
        "projects": fl.projects(items),
        "flow_distribution": fl.flow_distribution(items),
        "flow_velocity": fl.flow_velocity(items, as_of=as_of),
        "flow_load": fl.flow_load(items),
        "lead_time": fl.lead_time(items),
        "flow_efficiency": fl.flow_efficiency(items),
        "flow_time_by_year": fl.flow_time_by_year(items),
    }
    for name, df in report.items():
        df.write.mode("overwrite").parquet(f"{output_dir}/{name}")
    items.unpersist()
    return spark.read.parquet(f"{output_dir}/flow_time_by_year").orderBy(F.desc("year_created"))
