"""Lines that many documents repeat, found with levelled sorted runs of line hashes.

Each batch of documents is reduced to one row per line key.  Keys that no stored run
holds (a merge anti-join) become a new sorted run; keys already stored are written as
additions.  Every run is bucketed and sorted by key, so the join reads the runs in place
and only the batch is shuffled.  When a level has ``FANOUT`` runs they are merged into
one run of the next level, so the number of runs to read grows with the logarithm of the
number of batches.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.session import Workspace, materialize

#: Runs of one level that are merged into a run of the next level.
FANOUT = 4
#: Documents for which one more batch is added.
BATCH_DOCS = 10_000_000
#: ASCII white space, stripped from both ends of a line.
BLANKS = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
KEY = ["key_1", "key_2"]


def line_key(line: Column) -> Column:
    """The line without blanks at its ends and with A-Z in lower case, nothing else changed."""
    ascii_only = F.octet_length(line) == F.length(line)
    return F.btrim(F.when(ascii_only, F.lower(line)).otherwise(F.translate(line, UPPER, LOWER)), F.lit(BLANKS))


def hashed_key(line: Column, min_chars: int) -> Column:
    """128 bits for a line's key, null for keys shorter than ``min_chars`` code points."""
    def both(key: Column) -> Column:
        return F.when(F.length(key) >= min_chars,
                      F.struct(F.xxhash64(key).alias("key_1"), F.xxhash64(F.lit(1), key).alias("key_2")))
    return F.transform(F.array(line_key(line)), both)[0]


def text_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_rows(docs: DataFrame, min_chars: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(key_1, key_2, doc)``: each long enough line key once per document row."""
    keys = F.array_distinct(F.filter(F.transform(text_lines(F.col(text_col)), lambda x: hashed_key(x, min_chars)),
                                     lambda k: k.isNotNull()))
    return docs.select(F.col(id_col).alias("doc"), F.inline(keys))


class LineRuns:
    """The stored runs of one collection of documents.

    ``folder`` is on shared storage; every run is a table of its own below it.  Rows:
    key, number of documents and largest document id.  A key is in one run at most.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int | None = None):
        self.spark, self.folder = spark, folder
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[DataFrame]] = [[]]
        self.additions: list[DataFrame] = []
        self.names: list[str] = []

    def _store(self, rows: DataFrame) -> DataFrame:
        name = f"line_run_{uuid.uuid4().hex}"
        (rows.repartition(self.buckets, *KEY).write.bucketBy(self.buckets, *KEY).sortBy(*KEY)
         .option("path", f"{self.folder}/{name}").saveAsTable(name))
        self.names.append(name)
        return self.spark.table(name)

    def forget(self) -> None:
        """Take the runs' names out of the session's catalog; the files stay."""
        for name in self.names:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def add(self, lines: DataFrame) -> None:
        """Add a batch of ``line_rows``; its documents must not have been added before."""
        batch = lines.groupBy(*KEY).agg(F.count("*").alias("docs"), F.max("doc").alias("last_doc"))
        if self.runs():
            path = f"{self.folder}/batch-{uuid.uuid4().hex}"
            batch.write.parquet(path)
            batch = self.spark.read.parquet(path)
            fresh = reduce(lambda rows, run: rows.join(run, KEY, "left_anti"), self.runs(), batch)
            run = self._store(fresh)
            self.additions.append(batch.join(run, KEY, "left_anti"))
        else:
            run = self._store(batch)
        self.levels[0].append(run)
        for k, level in enumerate(self.levels):
            if len(level) >= FANOUT:
                merged = self._store(reduce(DataFrame.unionByName, level))
                if k + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[k + 1].append(merged)
                self.levels[k] = []

    def totals(self) -> DataFrame:
        """Documents and largest document id of each key over all batches."""
        rows = reduce(DataFrame.unionByName, [*self.runs(), *self.additions])
        return rows.groupBy(*KEY).agg(F.sum("docs").alias("docs"), F.max("last_doc").alias("last_doc"))


def drop_repeated_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20, batches: int | None = None,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove lines found in at least ``min_docs`` documents, except from the largest id.

    Returns the columns of ``docs`` with the text rewritten, plus ``lines_before`` and
    ``lines_dropped`` (long).  A null or empty text is one empty line and becomes an
    empty text.  Rows that repeat an id count as one document; a row without an id keeps
    its lines and does not count.  An empty table gives an empty result.  Columns of
    ``docs`` named like the added ones are replaced.  The number of batches grows with that
    of the documents if it is not given, and is large enough for runs to be merged.
    """
    spark = docs.sparkSession
    batches = batches or FANOUT + 1 + docs.count() // BATCH_DOCS
    docs = docs.drop("lines_before", "lines_dropped", "_doc", "_drop", "_kept")
    with Workspace(spark, "line-runs") as work:
        numbered = line_rows(docs.where(F.col(id_col).isNotNull()), min_chars, id_col, text_col).withColumn(
            "batch", F.pmod(F.xxhash64("doc"), F.lit(batches)))
        numbered.write.partitionBy("batch").parquet(f"{work.folder}/lines")
        lines = spark.read.schema(numbered.schema).parquet(f"{work.folder}/lines")
        runs = LineRuns(spark, work.folder)
        for n in range(batches):
            runs.add(lines.where(F.col("batch") == n).select(*KEY, "doc").distinct())
        repeated = runs.totals().where(F.col("docs") >= min_docs).select(*KEY, "last_doc")
        drops = materialize(lines.join(repeated, KEY).where(F.col("doc") < F.col("last_doc"))
                            .groupBy("doc").agg(F.collect_set(F.struct(*KEY)).alias("_drop"))
                            .select(F.col("doc").alias("_doc"), "_drop"), spark, "repeated-lines")
        runs.forget()
    all_lines = text_lines(F.col(text_col))
    kept = F.when(F.col("_drop").isNull(), all_lines).otherwise(F.filter(
        all_lines, lambda x: ~F.coalesce(F.array_contains(F.col("_drop"), hashed_key(x, min_chars)), F.lit(False))))
    return (docs.join(drops, F.col(id_col) == F.col("_doc"), "left")
            .withColumn("_kept", kept)
            .select(*[F.array_join("_kept", "\n").alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns],
                    F.size(all_lines).cast("long").alias("lines_before"),
                    (F.size(all_lines) - F.size("_kept")).cast("long").alias("lines_dropped")))
