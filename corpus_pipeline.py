"""Turn the documents table into packed training sequences, stage by stage.

Each stage takes ``(spark, docs, base_dir)`` and returns a DataFrame.  ``run`` writes each
result to shared storage and reads it back as the next stage's documents, so a lost
executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm import decontaminate, language, lines, near_duplicates, packing
from eddy.session import materialize
from eddy.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that no language model explains."""
    models = language.train(docs)
    return language.identify(docs, models, keep=tuple(COLUMNS[1:])).where(~F.col("rejected")).select(*COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Remove lines that three or more documents share, except from the last of them."""
    kept = lines.drop_repeated_lines(docs.select(*COLUMNS))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    groups = near_duplicates.near_duplicate_groups(docs)
    dropped = groups.where("doc_id <> group_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*COLUMNS)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontaminate.drop_contaminated(docs.select(*COLUMNS), read_table(spark, base_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of all documents as pieces of fixed-length sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table; return the packed pieces."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, base_dir), spark, name.replace(" ", "-"))
    return docs
