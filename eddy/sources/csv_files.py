"""CSV exports read by header name, every column as text.

Reading follows RFC 4180 quoting (a doubled quote inside a quoted field is one
quote), keeps leading spaces, drops trailing white space and reads empty fields
as null.  No type inference: schemas come from the header, all strings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

READ_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "true",
    "mode": "PERMISSIVE",
}

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": "",
}


def read_csv_text(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """A CSV file or folder as a table of text columns named by the header line.

    ``multiline`` allows quoted line breaks, at the price of reading each file in
    one task.
    """
    return trimmed(spark.read.options(**READ_OPTIONS).option("multiLine", str(multiline).lower())
                   .csv(path))


def trimmed(rows: DataFrame) -> DataFrame:
    """Text columns without trailing white space, also inside quotes; empty text is null."""
    end = lambda c: F.regexp_replace(F.col(f"`{c}`"), r"\s+$", "")
    return rows.select(*[F.nullif(end(c), F.lit("")).alias(c) for c in rows.columns])


def text_schema(columns) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


def read_csv_text_stream(spark: SparkSession, folder: str, columns,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """New CSV files landing in ``folder`` as a stream of text rows.

    A streaming file source needs its schema up front: ``columns`` names the
    header's columns.  The source records processed files in the query checkpoint,
    so a restart does not read a finished file again.
    """
    reader = spark.readStream.options(**READ_OPTIONS).schema(text_schema(columns))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return trimmed(reader.csv(folder))


def write_csv_text(df: DataFrame, path: str, num_files: int | None = None) -> None:
    """Write text columns as CSV with a header, quoting only fields that need it.

    Values keep every character, including leading and trailing spaces; empty
    strings and nulls both become empty fields.
    """
    out = df.repartition(num_files) if num_files else df
    out.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)
