"""One-pass summaries of keyed number streams: minimum, mean, count, sample, median.

The original single-process summaries updated a few scalars per element.  Here
each becomes an aggregate that Spark can split across partitions and merge:
minimum, mean and count are algebraic; the uniform sample is the row with the
smallest seeded hash; the approximate median is a mergeable quantile summary.
The running ("after every element") versions are prefix scans computed in
chunks so that one hot key is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def stream_summary(rows: DataFrame, value: str = "value", by=("stream_key",)) -> DataFrame:
    """Per key: least and mean of the non-null values and their number (``n``)."""
    v = F.col(value)
    aggs = [F.min(v).alias("minimum"), F.avg(v).alias("mean"), F.count(v).alias("n")]
    return rows.groupBy(*by).agg(*aggs) if by else rows.agg(*aggs)


def window_summary(rows: DataFrame, time_col: str = "emitted_at", window: str = "10 minutes",
                   value: str = "value", by=("stream_key",)) -> DataFrame:
    """Minimum, mean and count per key and tumbling window of ``time_col``."""
    v = F.col(value)
    w = F.window(time_col, window)
    return (rows.groupBy(*by, w.alias("w"))
            .agg(F.min(v).alias("minimum"), F.avg(v).alias("mean"), F.count(v).alias("n"))
            .select(*by, F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "minimum", "mean", "n"))


def _chunk_width(rows: DataFrame, seq: str, rows_per_chunk: int) -> Column:
    """Width in ``seq`` units of chunks holding about ``rows_per_chunk`` rows each.

    Computed by one small scalar aggregate over the whole input.
    """
    stats = rows.agg(((F.max(seq) - F.min(seq) + 1) * F.lit(rows_per_chunk)
                      / F.greatest(F.count(F.lit(1)), F.lit(1))).alias("w"))
    return F.greatest(F.ceil(stats.scalar()), F.lit(1))


def running_min_mean(rows: DataFrame, value: str = "value", seq: str = "seq",
                     by=("stream_key",), rows_per_chunk: int = 1_000_000) -> DataFrame:
    """Minimum, mean and count of the non-null values so far, after every row.

    A plain window over each key would put a hot key, with all its rows, into one
    task.  Instead rows are cut into ``seq`` ranges ("chunks"): (1) each (key, chunk)
    gets its min, sum and count; (2) a window over those few chunk rows gives the
    carry-in of all earlier chunks; (3) within each (key, chunk) a running window
    adds the local prefix to the carry-in.  The large side is shuffled once, by
    (key, chunk), and no task holds more than one chunk of a key.
    """
    v = F.col(value)
    width = _chunk_width(rows, seq, rows_per_chunk)
    chunked = rows.withColumn("_chunk", F.floor(F.col(seq) / width))
    keys = [*by, "_chunk"]
    per_chunk = (chunked.groupBy(*keys)
                 .agg(F.min(v).alias("_cmin"), F.sum(v).alias("_csum"), F.count(v).alias("_cn")))
    before = Window.partitionBy(*by).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_chunk.select(*keys, F.min("_cmin").over(before).alias("_pmin"),
                             F.sum("_csum").over(before).alias("_psum"),
                             F.coalesce(F.sum("_cn").over(before), F.lit(0)).alias("_pn"))
    local = Window.partitionBy(*keys).orderBy(seq).rowsBetween(Window.unboundedPreceding, 0)
    lmin, lsum, ln = F.min(v).over(local), F.sum(v).over(local), F.count(v).over(local)
    joined = chunked.join(carry, keys, "inner")
    n = F.col("_pn") + ln
    total = F.coalesce(F.col("_psum"), F.lit(0.0)) + F.coalesce(lsum, F.lit(0.0))
    return joined.select(
        seq, *by, value,
        F.least(F.col("_pmin"), lmin).alias("running_min"),
        F.when(n > 0, total / n).alias("running_mean"),
        n.alias("running_n"))


def reservoir_sample(rows: DataFrame, seed: int, value: str = "value", seq: str = "seq",
                     by=("stream_key",)) -> DataFrame:
    """One uniformly chosen non-null value per key, repeatable for a seed.

    Every row gets a seeded 64-bit hash of its unique ``seq``; the row with the
    smallest hash wins.  That is a uniform pick independent of row order and
    partitioning, and it merges like a minimum, so hot keys reduce map-side.
    """
    h = F.xxhash64(F.lit(seed).cast("bigint"), F.col(seq))
    order = F.when(F.col(value).isNotNull(), h)
    return rows.groupBy(*by).agg(F.min_by(value, order).alias("sample"), F.min_by(seq, order).alias("sample_seq"),
                                 F.count(value).alias("n"))


def uniform_samples(rows: DataFrame, size: int, seed: int) -> DataFrame:
    """``size`` uniformly chosen readings per key (all if there are fewer), with the key's number ``n``.

    The readings with the smallest seeded hashes of ``seq`` are kept, so the sample does not depend on
    order, and samples of parts merge into that of the whole.  Spark drops most rows of a hot
    key before the shuffle, as only the first ``size`` ranks are asked for.
    """
    rows = rows.where(F.col("value").isNotNull()).select("seq", "stream_key", "value", "emitted_at")
    counts = rows.groupBy("stream_key").agg(F.count(F.lit(1)).alias("n"))
    return _smallest_hashes(rows, size, seed).join(counts, "stream_key").select("seq", "stream_key", "value", "emitted_at", "n")


def merged_samples(one: DataFrame, other: DataFrame, size: int, seed: int) -> DataFrame:
    """The samples of two parts of the readings as those of both together."""
    both = one.withColumn("_part", F.lit(0)).unionByName(other.withColumn("_part", F.lit(1)))
    counts = both.groupBy("stream_key", "_part").agg(F.max("n").alias("n")).groupBy("stream_key").agg(F.sum("n").alias("n"))
    return _smallest_hashes(both.drop("n", "_part"), size, seed).join(counts, "stream_key").select(one.columns)


def _smallest_hashes(rows: DataFrame, size: int, seed: int) -> DataFrame:
    by_hash = Window.partitionBy("stream_key").orderBy(F.xxhash64(F.lit(seed).cast("bigint"), "seq"), "seq")
    return rows.withColumn("_rank", F.row_number().over(by_hash)).where(F.col("_rank") <= size).drop("_rank")


def approx_median(rows: DataFrame, value: str = "value", by=("stream_key",),
                  accuracy: int = 10_000) -> DataFrame:
    """Mergeable approximate median per key; rank error at most ``n / accuracy``."""
    v = F.col(value)
    return (rows.groupBy(*by)
            .agg(F.percentile_approx(v, 0.5, accuracy).alias("approx_median"),
                 F.count(v).alias("n")))
