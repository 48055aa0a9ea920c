"""Listing jobs over the ``listings`` table of a base folder."""

from __future__ import annotations

from eddy.operators import listings as ls
from eddy.sources.tables import read_table


def listings_per_platform(spark, base_dir):
    return ls.rows_per_platform(read_table(spark, base_dir, "listings"))
