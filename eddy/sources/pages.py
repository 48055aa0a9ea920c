"""Stored web pages: a table of ``(page_id, url, html)`` rows or a folder of HTML files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_page_files(spark: SparkSession, path: str) -> DataFrame:
    """Every file under ``path`` as one page: ``(page_id, url, html)``.

    Each file is read whole (``wholetext``), so paragraphs spanning lines stay
    together; ``url`` is the file's location and ``page_id`` a hash of it.
    """
    pages = spark.read.text(path, wholetext=True)
    url = F.col("_metadata.file_path")
    return pages.select(F.xxhash64(url).alias("page_id"), url.alias("url"),
                        F.col("value").alias("html"))
