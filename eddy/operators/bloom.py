"""Bloom-filter membership: build a bitmap, estimate its fill, probe items.

The filter is a table of 64-bit words ``(word_index, bits)``: bit ``i`` of word ``w``
stands for position ``64 * w + i``.  Building explodes each item's ``k`` positions
and ORs them per word, an aggregate that merges across partitions (filters over
parts of the input OR together into the whole filter).  Only words with a set bit
are stored.  Probing looks the ``k`` words up with ``k`` joins; the bitmap has at
most ``m / 64`` rows, a bound fixed by ``m``, so it is broadcast when that bound is
under the broadcast limit and shuffled otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions.hashing import hash_position
from eddy.sources.merge_table import MergeTable, key_part

DEFAULT_M = 67_108_864
DEFAULT_SEEDS = (0, 1, 2)
#: Largest bitmap (in words) broadcast to every task: 2^21 words = 32 MiB of rows.
BROADCAST_WORD_LIMIT = 1 << 21


@dataclass(frozen=True)
class BloomFilter:
    """A built filter: its bitmap rows plus the parameters needed to probe it."""
    bits: DataFrame
    m: int = DEFAULT_M
    seeds: tuple = DEFAULT_SEEDS

    @property
    def k(self) -> int:
        return len(self.seeds)


def build_bitmap(items: DataFrame, item: str = "item", m: int = DEFAULT_M,
                 seeds=DEFAULT_SEEDS) -> DataFrame:
    """``(word_index, bits)`` of the filter over the non-null values of ``item``."""
    positions = F.array(*[hash_position(F.col(item), s, m) for s in seeds])
    pos = (items.where(F.col(item).isNotNull())
           .select(F.explode(positions).alias("pos")))
    return (pos.groupBy((F.col("pos") / 64).cast("bigint").alias("word_index"))
            .agg(F.bit_or(F.expr("shiftleft(1L, CAST(pos % 64 AS INT))")).alias("bits")))


def build(items: DataFrame, item: str = "item", m: int = DEFAULT_M,
          seeds=DEFAULT_SEEDS) -> BloomFilter:
    return BloomFilter(build_bitmap(items, item, m, seeds), m, tuple(seeds))


def save(bloom: BloomFilter, path: str) -> None:
    """Store the bitmap and its parameters (m and seeds) for probing jobs."""
    bloom.bits.write.mode("overwrite").parquet(f"{path}/bits")
    _save_parameters(bloom, path, "overwrite")


def _save_parameters(bloom: BloomFilter, path: str, mode: str) -> None:
    params = bloom.bits.sparkSession.createDataFrame([(bloom.m, list(bloom.seeds))], "m bigint, seeds array<int>")
    params.coalesce(1).write.mode(mode).parquet(f"{path}/params")


def load(spark: SparkSession, path: str) -> BloomFilter:
    """A filter stored by ``save``."""
    row = spark.read.parquet(f"{path}/params").first()
    return BloomFilter(spark.read.parquet(f"{path}/bits"), int(row["m"]), tuple(row["seeds"]))


def growing(spark: SparkSession, path: str, before: int | None = None, m: int = DEFAULT_M, seeds=DEFAULT_SEEDS) -> BloomFilter:
    """The filter that ``grow`` keeps below ``path``, empty at first; ``before`` gives an earlier state."""
    return BloomFilter(_words(spark, path).rows(before), m, tuple(seeds))


def _words(spark: SparkSession, path: str) -> MergeTable:
    return MergeTable(spark, f"{path}/words", "word_index long, bits long", key_part("word_index", parts=16))


def grow(path: str, items: DataFrame, number: int | None = None, m: int = DEFAULT_M, seeds=DEFAULT_SEEDS) -> None:
    """Add the non-null ``item`` values to the filter below ``path``, whose size never changes.

    Words merge by OR, so the filter equals one that is built from all items at once.  ``number`` is
    that of a stream's micro-batch.
    """
    def merged(old: DataFrame, new: DataFrame) -> DataFrame:
        return old.unionByName(new).groupBy("word_index").agg(F.bit_or("bits").alias("bits"))

    added = build(items, m=m, seeds=seeds)
    _save_parameters(added, path, "ignore")
    _words(items.sparkSession, path).merge(added.bits, merged, number)


def fill_estimate(bloom: BloomFilter) -> DataFrame:
    """Set bits and the distinct-item estimate ``-(m / k) ln(1 - bits_set / m)``."""
    bits_set = F.sum(F.bit_count("bits")).cast("bigint")
    m, k = float(bloom.m), bloom.k
    return (bloom.bits.agg(F.coalesce(bits_set, F.lit(0).cast("bigint")).alias("bits_set"))
            .select(F.lit(bloom.m).cast("bigint").alias("m"), F.lit(k).cast("int").alias("k"),
                    "bits_set",
                    (F.lit(-m / k) * F.log(F.lit(1.0) - F.col("bits_set") / F.lit(m)))
                    .alias("estimated_items")))


def probe(bloom: BloomFilter, probes: DataFrame, item: str = "item",
          out: str = "might_contain") -> DataFrame:
    """``probes`` plus ``might_contain``: true when all k positions are set, null for null items.

    Works on batch and streaming probes (a stream-static join per hash).
    """
    words = bloom.bits
    if bloom.m // 64 + 1 <= BROADCAST_WORD_LIMIT:
        words = F.broadcast(words)
    df = probes
    checks = []
    for i, s in enumerate(bloom.seeds):
        pos = hash_position(F.col(item), s, bloom.m)
        df = df.withColumn(f"_w{i}", (pos / 64).cast("bigint")).withColumn(f"_b{i}", (pos % 64).cast("int"))
        w = words.select(F.col("word_index").alias(f"_w{i}"), F.col("bits").alias(f"_bits{i}"))
        df = df.join(w, f"_w{i}", "left")
        checks.append(F.coalesce(F.bit_get(F.col(f"_bits{i}"), F.col(f"_b{i}")), F.lit(0)) == 1)
    hit = checks[0]
    for c in checks[1:]:
        hit = hit & c
    result = F.when(F.col(item).isNotNull(), hit)
    helpers = [f"_{p}{i}" for i in range(bloom.k) for p in ("w", "b", "bits")]
    return df.withColumn(out, result).drop(*helpers)
