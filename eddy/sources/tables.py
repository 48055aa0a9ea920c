"""Reading the stored Parquet tables by name from a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, columns=None) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` (optionally only ``columns``).

    Column pruning and filter push-down are left to Catalyst: callers select only
    what they use and the Parquet scan reads just those columns.
    """
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df


def read_table_stream(spark: SparkSession, base_dir: str, name: str, schema) -> DataFrame:
    """The same table as a stream: first the files that are there, then those that arrive."""
    # a stream accepts a single file only through a pattern
    return spark.readStream.schema(schema).parquet(table_path(base_dir, name).removesuffix("t") + "[t]")
