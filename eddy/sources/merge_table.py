"""A lasting Parquet table whose rows are merged by key, one part at a time.

Parquet files cannot be changed, so an update writes new files.  To keep that small, the
rows are divided into parts, by day or by a hash of the key.  An update reads the parts
that its rows belong to, merges, and writes only those parts anew::

    rows/<update>/part=<part>/   the rows of one part after an update
    parts/update=<number>/       which folder holds each part after that update

The last step of an update is one small file below ``parts``.  Before it, readers see the
table as it was; after it, they see the whole update.  An update with a number that is
already there changes nothing, so a repeated micro-batch is harmless even if its merge is a
sum.  Folders of replaced parts stay readable as earlier versions; storage rules may expire
them.  There must be only one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Combine = Callable[[DataFrame, DataFrame], DataFrame]


class MergeTable:
    """Rows of ``schema`` below ``path``; ``part`` gives the part of a row from its key columns."""

    def __init__(self, spark: SparkSession, path: str, schema: str, part: Column):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.part = F.coalesce(part.cast("string"), F.lit("none")).alias("part")

    def _places(self, before: int | None = None) -> tuple[int, dict[str, str]]:
        """Number of the newest update (-1 without any) and the folder of each part."""
        try:
            parts = self.spark.read.schema("part string, folder string, update long").parquet(f"{self.path}/parts")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return -1, {}
        if before is not None:
            parts = parts.where(F.col("update") < before)
        newest = parts.agg(F.max("update")).first()[0]
        if newest is None:
            return -1, {}
        # one row a part
        return newest, {r["part"]: r["folder"] for r in parts.where(F.col("update") == newest).collect() if r["part"]}

    def _read(self, places: dict[str, str]) -> DataFrame:
        folders = [f"{self.path}/rows/{folder}/part={part}" for part, folder in places.items()]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def rows(self, before: int | None = None) -> DataFrame:
        """The current rows, or those that the updates with smaller numbers than ``before`` left."""
        return self._read(self._places(before)[1])

    def merge(self, changes: DataFrame, combine: Combine, number: int | None = None, in_order: bool = False) -> None:
        """Replace the touched parts by ``combine(rows there, changes)``.

        ``combine`` gets and gives rows of the table's schema; ``changes`` may have other
        columns but needs those that ``part`` uses.  It is read twice, so pass stored rows if
        they are costly to derive.  Updates are numbered in order; a stream passes the number
        of its micro-batch.  ``in_order`` tells that ``combine`` leaves even shares of rows that are
        in the order of the parts, so they are written without another shuffle.
        """
        newest, places = self._places(number)
        if number is None:
            number = newest + 1
        elif self._places(number + 1)[0] == number:
            return
        touched = {r["part"] for r in changes.select(self.part).distinct().collect()}
        old = self._read({part: folder for part, folder in places.items() if part in touched})
        folder = f"{number}-{uuid.uuid4().hex[:12]}"
        merged = combine(old, changes).withColumn("part", self.part)
        # files of even size: a part with most of the rows is written by several tasks
        even = merged if in_order else merged.hint("rebalance", "part")
        even.write.partitionBy("part").parquet(f"{self.path}/rows/{folder}")
        written = self.spark.read.schema(f"{self.schema}, part string").parquet(f"{self.path}/rows/{folder}")
        there = {r["part"]: folder for r in written.select("part").distinct().collect()}
        places = {part: f for part, f in places.items() if part not in touched} | there
        self.spark.createDataFrame(list(places.items()) or [(None, None)], "part string, folder string").coalesce(1) \
            .write.mode("append").parquet(f"{self.path}/parts/update={number}")


def key_part(*keys: str, parts: int = 64) -> Column:
    """Deals the rows over ``parts`` parts by a hash of their key."""
    return F.pmod(F.xxhash64(*keys), F.lit(parts))
