"""Membership-filter jobs over the ``watchlist`` table of a base folder.

Entries of every list except ``probe_batch`` go into the filter; ``probe_batch``
entries are the items checked against it.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from eddy.operators import bloom
from eddy.session import fresh_path
from eddy.sources.tables import read_table

PROBE_LIST = "probe_batch"


def watchlist(spark, base_dir):
    return read_table(spark, base_dir, "watchlist")


def inserted_items(spark, base_dir):
    return watchlist(spark, base_dir).where(F.col("list_name") != PROBE_LIST).select("item")


def probe_items(spark, base_dir):
    return watchlist(spark, base_dir).where(F.col("list_name") == PROBE_LIST) \
        .select("entry_id", "item")


def watchlist_filter(spark, base_dir) -> bloom.BloomFilter:
    return bloom.build(inserted_items(spark, base_dir))


def bloom_build(spark, base_dir):
    """Store the filter with its size and seeds; return the stored bitmap."""
    path = fresh_path(spark, "watchlist-filter")
    bloom.save(watchlist_filter(spark, base_dir), path)
    return bloom.load(spark, path).bits


def bloom_fill_estimate(spark, base_dir):
    return bloom.fill_estimate(watchlist_filter(spark, base_dir))


def bloom_probe(spark, base_dir):
    return bloom.probe(watchlist_filter(spark, base_dir), probe_items(spark, base_dir)) \
        .select("entry_id", "item", "might_contain")
