"""Warehouse tables: read with a caller-chosen connector and check the declared columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from eddy.schemas import FLOW_ITEM_SCHEMA, FLOW_REQUIRED


def require_columns(df: DataFrame, columns=FLOW_REQUIRED) -> DataFrame:
    """Fail fast, naming the missing columns, when ``df`` lacks any of ``columns``."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"input is missing required columns: {', '.join(missing)}")
    return df


def require_schema(df: DataFrame, schema: T.StructType = FLOW_ITEM_SCHEMA) -> DataFrame:
    """Fail fast, naming each problem, when ``df`` lacks a declared column or holds another type.

    A time may come with or without a time zone.  Other columns are allowed.
    """
    plain = lambda kind: "timestamp" if kind.startswith("timestamp") else kind
    found = dict(df.dtypes)
    wrong = [f"{f.name} is {found.get(f.name, 'missing')}, not {f.dataType.simpleString()}" for f in schema.fields
             if plain(found.get(f.name, "missing")) != plain(f.dataType.simpleString())]
    if wrong:
        raise ValueError(f"input does not have its declared schema: {'; '.join(wrong)}")
    return df


def read_warehouse_table(spark: SparkSession, fmt: str, options: dict[str, str] | None = None,
                         path: str | None = None, schema: T.StructType = FLOW_ITEM_SCHEMA) -> DataFrame:
    """Read a whole warehouse table through any Spark connector and check its schema.

    ``fmt`` is the data-source name (``"bigquery"``, ``"jdbc"``, ``"parquet"``, ...) and
    ``options`` its settings, such as credentials file and table name.
    """
    reader = spark.read.format(fmt).options(**(options or {}))
    df = reader.load(path) if path else reader.load()
    return require_schema(df, schema)
