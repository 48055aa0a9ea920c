"""As-of joins: each row with the last row of another table at or before its time.

All rows of a key in one task would not do: one user may hold most of the clicks.  So time
is cut into buckets, and each bucket of a key is a group of its own.  What a bucket needs
from earlier ones is a single row, the last one before it; a window over one row for each
bucket finds it.  That row joins the bucket's rows, which are then read in time order with
the last match carried along.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eddy.functions.time import time_bucket


def last_before(left: DataFrame, right: DataFrame, by: list[str], left_time: str, right_time: str,
                ties: tuple[str, ...] = (), bucket: str = "1 hour", out: str = "match") -> DataFrame:
    """``left`` with a struct ``out``: the latest ``right`` row that has the same key and is not later.

    Among right rows of the same time, the one with the greatest ``ties`` counts.  ``out`` is
    null if there is none, or if the key or the time is null.  There is one output row for
    each left row, repeats included, and repeated right rows change nothing.  ``left`` is read twice:
    once for the buckets that it has rows in.
    """
    known = lambda time: F.forall(F.array(*[F.col(c).isNotNull() for c in (*by, time)]), lambda x: x)
    others = [c for c in right.columns if c not in (*by, right_time, *ties)]
    found = F.struct(F.col(right_time).alias("_at"), *ties, *others)
    events = right.where(known(right_time)).select(
        *by, time_bucket(F.col(right_time), bucket).alias("_bucket"), F.col(right_time).alias("_at"), found.alias("_found"))

    own = F.struct(*[F.col(c) for c in left.columns])
    # rows that cannot match need no company, so they are dealt out evenly
    place = F.when(known(left_time), time_bucket(F.col(left_time), bucket)).otherwise(F.xxhash64(*left.columns))
    asking = left.select(*by, place.alias("_bucket"), F.col(left_time).alias("_at"), known(left_time).alias("_known"), own.alias("_own"))

    last = events.groupBy(*by, "_bucket").agg(F.max("_found").alias("_found"))
    asked = asking.where("_known").select(*by, "_bucket").distinct().withColumn("_asked", F.lit(True))
    marks = last.unionByName(asked, allowMissingColumns=True).groupBy(*by, "_bucket").agg(
        F.max("_found").alias("_found"), F.max("_asked").alias("_asked"))
    earlier = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = marks.withColumn("_found", F.max("_found").over(earlier)).where("_asked AND _found IS NOT NULL").select(
        *by, "_bucket", F.col("_found._at").alias("_at"), "_found")

    rows = asking.unionByName(events, allowMissingColumns=True).unionByName(carried, allowMissingColumns=True)
    in_order = Window.partitionBy(*by, "_bucket").orderBy(
        "_at", F.col("_own").isNotNull(), "_found").rowsBetween(Window.unboundedPreceding, 0)
    match = F.when(F.col("_known"), F.last("_found", ignorenulls=True).over(in_order))
    return rows.withColumn("_match", match).where(F.col("_own").isNotNull()).select(
        "_own.*", F.col("_match").alias(out))
