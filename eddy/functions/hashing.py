"""Seeded hash positions used by the membership filter and the frequency sketch."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_position(item: Column, seed: int, size: int) -> Column:
    """Position in ``[0, size)`` of ``item`` under hash function number ``seed``.

    ``xxhash64`` of the seed followed by the item: a deterministic 64-bit hash per
    seed.  ``pmod`` keeps the result non-negative.
    """
    return F.pmod(F.xxhash64(F.lit(seed).cast("int"), item), F.lit(size).cast("bigint"))
