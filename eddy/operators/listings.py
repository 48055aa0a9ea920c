"""Listing counts over rows read from CSV exports (batch or streaming)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def platform_key(platform: Column) -> Column:
    """Platform with trailing white space removed; empty and null are one (null) group."""
    trimmed = F.regexp_replace(platform, "\\s+$", "")
    return F.when(trimmed != "", trimmed)


def count_matching(rows: DataFrame, column: str = "platform", value: str = "AIRBNB") -> DataFrame:
    """One row: the number of rows whose ``column`` (trailing spaces removed) equals ``value``.

    Case matters and leading spaces are kept.
    """
    return rows.agg(F.count(F.when(platform_key(F.col(column)) == value, 1)).alias("count"))


def rows_per_platform(rows: DataFrame, column: str = "platform") -> DataFrame:
    """Rows per spelling of the platform (trailing spaces removed, empty as null)."""
    return (rows.groupBy(platform_key(F.col(column)).alias(column))
            .agg(F.count(F.lit(1)).alias("listings")))
