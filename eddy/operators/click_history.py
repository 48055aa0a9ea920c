"""The click topic as a lasting table that holds each click once.

Producers send a message again when an answer is missing, and a capture may be replayed.
Such copies have the same key and the same value, byte for byte, but other offsets.  The
table keeps the copy that arrived first.  Its parts are the days on which the messages were
sent, so a load rewrites only the days it has messages of, and a replay finds the day of
its first copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.schemas import CLICK_SCHEMA
from eddy.session import Workspace
from eddy.sources.merge_table import MergeTable
from eddy.sources.messages import decode_clicks, reject_reason

PLACE = ["topic_partition", "msg_offset", "msg_ts"]
FIELDS = [f.name for f in CLICK_SCHEMA.fields]
HISTORY_SCHEMA = ("msg_key binary, value_sha256 binary, topic_partition int, msg_offset long, msg_ts timestamp, "
                  "user_id int, device string, click_location string, client_event string, client_timestamp timestamp")
QUARANTINE_SCHEMA = "msg_key binary, value_sha256 binary, topic_partition int, msg_offset long, msg_ts timestamp, msg_value binary, reason string"


def send_day(key: Column) -> Column:
    """Days from 1970 to the send time in a message key; null if the key is no time up to 2100."""
    millis = F.conv(F.hex(F.when(F.length(key) == 8, key)), 16, 10).cast("decimal(20,0)")
    return F.when(millis < 4_102_444_800_000, F.floor(millis / 86_400_000).cast("long"))


def history_table(spark: SparkSession, path: str) -> MergeTable:
    return MergeTable(spark, f"{path}/clicks", HISTORY_SCHEMA, send_day(F.col("msg_key")))


def quarantine_table(spark: SparkSession, path: str) -> MergeTable:
    return MergeTable(spark, f"{path}/quarantine", QUARANTINE_SCHEMA, send_day(F.col("msg_key")))


def _first_copies(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row for each key and value: the copy with the least broker time, partition and offset.

    The rows are shuffled once, by ranges of the key.  It begins with the send time, so each
    task also holds few of the days that the table is divided into.
    """
    order = ["msg_ts", "topic_partition", "msg_offset"]
    others = [c for c in old.columns if c not in ("msg_key", "value_sha256", *order)]
    # older tables hold the digest as text, which takes twice the room
    digest = F.when(F.length("value_sha256") == 64, F.unhex(F.col("value_sha256").cast("string"))).otherwise(F.col("value_sha256"))
    rows = new.select(old.columns).unionByName(old).withColumn("value_sha256", digest).repartitionByRange("msg_key", "value_sha256")
    firsts = rows.groupBy("msg_key", "value_sha256").agg(F.min(F.struct(*order, *others)).alias("_first"))
    return firsts.select("msg_key", "value_sha256", "_first.*").select(old.columns)


def load_clicks(messages: DataFrame, path: str, number: int | None = None) -> None:
    """Merge click messages into the history below ``path``, and unusable ones into its quarantine.

    Loading messages again, in any order, leaves the tables' rows as they are.  ``number`` is
    that of a stream's micro-batch, so the function serves ``foreachBatch`` as well.
    """
    spark = messages.sparkSession
    with Workspace(spark, "click-load") as work:
        decoded = decode_clicks(messages, keep=("msg_key", "msg_value", *PLACE))
        value = F.unhex(F.sha2(F.coalesce("msg_value", F.lit(b"")), 256))
        digests = decoded.withColumns({"value_sha256": value, "reason": reject_reason()})
        # only the quarantine keeps the messages themselves
        kept = F.when(F.col("reason").isNotNull(), F.col("msg_value"))
        stored = work.store(digests.withColumn("msg_value", kept), "decoded")
        history_table(spark, path).merge(stored.where(F.col("reason").isNull()), _first_copies, number, in_order=True)
        # a merge reads its changes several times, and mostly few of the messages are unusable
        rejected = work.store(stored.where(F.col("reason").isNotNull()), "rejected")
        quarantine_table(spark, path).merge(rejected, _first_copies, number, in_order=True)


def click_history(spark: SparkSession, path: str) -> DataFrame:
    """Each click once, with the place and time of its first copy."""
    return history_table(spark, path).rows().select(*PLACE, *FIELDS)
