"""Click and movement jobs over the captured topic tables of a base folder.

Each function takes ``(spark, base_dir)``, reads ``click_messages`` and/or
``movement_messages`` from ``base_dir`` and returns the job's DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eddy.operators import click_history as history
from eddy.operators import clickstream as cs
from eddy.operators.interval_join import clicks_after_movements as _pair_clicks
from eddy.schemas import MESSAGE_SCHEMA
from eddy.session import fresh_path, materialize
from eddy.sources import messages as msg
from eddy.sources.tables import read_table, read_table_stream


def click_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "click_messages")


def movement_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "movement_messages")


def clicks(spark: SparkSession, base_dir: str, keep=()) -> DataFrame:
    """Decoded clicks (all messages, repeats kept) with extra message columns ``keep``."""
    return msg.decode_clicks(click_messages(spark, base_dir), keep=keep)


def movements(spark: SparkSession, base_dir: str, keep=()) -> DataFrame:
    return msg.decode_movements(movement_messages(spark, base_dir), keep=keep)


def decode_click_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return msg.decode_clicks(click_messages(spark, base_dir))


def decode_movement_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return msg.decode_movements(movement_messages(spark, base_dir))


def click_message_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rejected messages, as stored in their own quarantine table."""
    return materialize(msg.click_rejects(click_messages(spark, base_dir)), spark, "click-message-rejects")


def published(spark: SparkSession, messages: DataFrame, topic: str) -> DataFrame:
    """Publish messages to a stored topic table; return its keys and values."""
    table = fresh_path(spark, topic)
    msg.publish(messages, topic, table=table)
    return spark.read.parquet(table).select("key", "value")


def encode_click_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return published(spark, msg.encode_clicks(clicks(spark, base_dir)), msg.CLICK_TOPIC)


def encode_movement_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return published(spark, msg.encode_movements(movements(spark, base_dir)), msg.MOVEMENT_TOPIC)


def click_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return cs.click_sessions(clicks(spark, base_dir))


def clicks_per_window(spark: SparkSession, base_dir: str) -> DataFrame:
    return cs.clicks_per_window(clicks(spark, base_dir))


def active_users_per_window(spark: SparkSession, base_dir: str) -> DataFrame:
    return cs.active_users_per_window(clicks(spark, base_dir))


def approx_active_users_per_window(spark: SparkSession, base_dir: str) -> DataFrame:
    return cs.approx_active_users_per_window(clicks(spark, base_dir))


def top_users_by_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    return cs.top_users_by_clicks(clicks(spark, base_dir))


def session_navigation_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    return cs.session_navigation_paths(click_sessions(spark, base_dir))


def session_duration_by_device(spark: SparkSession, base_dir: str) -> DataFrame:
    return cs.session_duration_by_device(click_sessions(spark, base_dir))


def movement_segment_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return cs.movement_segment_counts(movements(spark, base_dir))


def click_delivery_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    return cs.click_delivery_lag(clicks(spark, base_dir, keep=("msg_ts",)))


def clicks_after_movements(spark: SparkSession, base_dir: str) -> DataFrame:
    return _pair_clicks(movements(spark, base_dir), clicks(spark, base_dir))


def clicks_after_movements_same_user(spark: SparkSession, base_dir: str) -> DataFrame:
    return _pair_clicks(movements(spark, base_dir), clicks(spark, base_dir), same_user=True)


def clicks_with_user_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every click message with the segment and location its user had last reported."""
    place = ("topic_partition", "msg_offset")
    return cs.with_user_segment(clicks(spark, base_dir, keep=place), movements(spark, base_dir, keep=(*place, "msg_ts")))


def click_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    return cs.click_visits(clicks(spark, base_dir))


def click_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load all click messages into a new history table and return its rows."""
    path = fresh_path(spark, "click-history")
    history.load_clicks(click_messages(spark, base_dir), path)
    return history.click_history(spark, path)


def user_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    good, _ = msg.split_fast_clocks(clicks(spark, base_dir, keep=("msg_ts",)), "client_timestamp")
    return cs.user_retention(good)


def segment_engagement_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visits per day and segment, from each click once.

    Unusable messages stay in the history's quarantine, and clicks whose clock runs ahead are
    stored apart.
    """
    good, ahead = msg.split_fast_clocks(click_history(spark, base_dir), "client_timestamp")
    ahead.write.parquet(fresh_path(spark, "fast-clock-clicks"))
    # the visits are read twice by the join
    visits = materialize(cs.click_visits(good), spark, "click-visits")
    place = ("topic_partition", "msg_offset", "msg_ts")
    return cs.segment_engagement(visits, movements(spark, base_dir, keep=place))


def publish_messages_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish all click and movement records to their topics as streams; return the topics' messages."""
    topics = fresh_path(spark, "topics")
    runs = [("click_messages", msg.CLICK_TOPIC, msg.decode_clicks, msg.encode_clicks),
            ("movement_messages", msg.MOVEMENT_TOPIC, msg.decode_movements, msg.encode_movements)]
    queries = [msg.publish_stream(encode(decode(read_table_stream(spark, base_dir, table, MESSAGE_SCHEMA))), topic,
                                  f"{topics}/checkpoints/{topic}", table=f"{topics}/{topic}", available_now=True)
               for table, topic, decode, encode in runs]
    for query in queries:
        query.awaitTermination()
    clicked, moved = (spark.read.parquet(f"{topics}/{topic}") for _, topic, _, _ in runs)
    return clicked.unionByName(moved).select("topic", "key", "value")
