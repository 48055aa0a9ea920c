"""Fixed-size sketches: frequent items (count-min) and mergeable distinct counts (theta).

Heavy hitters use a count-min sketch of ``d = ceil(ln(1 / delta))`` rows and
``w = ceil(e / error)`` columns.  Building it is one aggregate over (row, column)
cells, so its size is ``d * w`` whatever the number of distinct items.  Every cell
count over-estimates the items hashed to it by at most ``error * N`` with
probability ``1 - 1/e`` per row, so the minimum over the rows is within
``error * N`` with probability ``1 - delta``.

To report items without keeping a table of all of them, the second pass keeps
only rows whose cell is "heavy" (count >= share * N) in every sketch row.  A sketch
row sums to N, so it has at most ``1 / share`` heavy cells: the heavy-cell tables
the probe joins against are bounded by ``1 / share`` rows each and are broadcast.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.functions.hashing import hash_position
from eddy.session import materialize


def count_min_shape(error: float, delta: float) -> tuple[int, int]:
    """``(depth, width)`` of a count-min sketch with the given error and failure probability."""
    return max(1, math.ceil(math.log(1.0 / delta))), math.ceil(math.e / error)


def count_min_cells(items: DataFrame, item: str, error: float, delta: float) -> DataFrame:
    """The sketch as rows ``(row, col, count)`` (cells with count 0 are absent)."""
    depth, width = count_min_shape(error, delta)
    cells = F.array(*[F.struct(F.lit(r).alias("row"), hash_position(F.col(item), r, width)
                               .alias("col")) for r in range(depth)])
    return (items.select(F.inline(cells))
            .groupBy("row", "col").agg(F.count(F.lit(1)).alias("count")))


def heavy_hitters(items: DataFrame, item: str, share: float, error: float,
                  delta: float, est_name: str = "est_count") -> DataFrame:
    """Items with estimated frequency >= ``share * N`` and their count-min estimates.

    Every item with true count >= share * N is reported (estimates never
    under-count); with probability ``1 - delta`` each estimate is within
    ``error * N`` above the truth.  ``items`` holds one row per occurrence.
    """
    depth, width = count_min_shape(error, delta)
    src = items.where(F.col(item).isNotNull()).select(item)
    # stored once: at most depth * width rows, which the total and every sketch row read
    cells = materialize(count_min_cells(src, item, error, delta), items.sparkSession, "count-min-cells")
    total = cells.where(F.col("row") == 0).select(F.sum("count")).scalar()
    heavy = cells.where(F.col("count") >= F.lit(share) * total)
    probe = src.select(item, *[hash_position(F.col(item), r, width).alias(f"_c{r}")
                               for r in range(depth)])
    for r in range(depth):
        # at most 1 / share heavy cells per sketch row: a bounded broadcast
        h = heavy.where(F.col("row") == r).select(F.col("col").alias(f"_c{r}"),
                                                  F.col("count").alias(f"_n{r}"))
        probe = probe.join(F.broadcast(h), f"_c{r}", "inner")
    est = F.least(*[F.col(f"_n{r}") for r in range(depth)])
    return probe.select(item, est.alias(est_name)).distinct()


def daily_distinct_sketches(rows: DataFrame, time_col: str, id_col: str,
                            lg_nom_entries: int = 12) -> DataFrame:
    """``(day, sketch)``: a theta sketch of the distinct ids per UTC calendar day.

    Theta sketches keep the smallest hash values seen (at most ``2^lg_nom_entries``),
    are exact below that many distinct ids, and union into the sketch of any set of
    days, so they can be stored and combined later.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col(time_col)) / 86400).cast("int"))
    return (rows.where(F.col(time_col).isNotNull() & F.col(id_col).isNotNull())
            .groupBy(day.alias("day"))
            .agg(F.theta_sketch_agg(F.col(id_col), lg_nom_entries).alias("sketch")))


def sketch_estimates(sketches: DataFrame) -> DataFrame:
    """``(day, approx_users)`` from stored daily sketches."""
    return sketches.select("day", F.theta_sketch_estimate("sketch").cast("bigint").alias("approx_users"))


def merged_estimate(sketches: DataFrame, lg_nom_entries: int = 12) -> DataFrame:
    """Distinct ids over all the given days, from their sketches alone."""
    return sketches.agg(F.theta_sketch_estimate(F.theta_union_agg("sketch", lg_nom_entries))
                        .cast("bigint").alias("approx_users"))
