"""Topic messages: reading, decoding JSON values, quarantining and encoding.

Messages carry a binary key and a binary value.  The value is compact UTF-8
JSON holding one record.  Decoding follows fixed rules so that dirty input never
fails a job and never contaminates more than it must:

* a null value, bytes that are not valid UTF-8, or text that is not exactly one
  complete JSON object give a row whose fields are all null;
* otherwise each field is taken by exact name; a field that is missing, JSON null
  or of another JSON type than declared is null on its own;
* strings are kept exactly (case, spacing and Unicode unchanged);
* times are JSON integers of epoch seconds, or text ``yyyy-MM-dd HH:mm:ss.SSS`` in UTC.

Fields are parsed into Spark's VARIANT type so every field's JSON type can be
checked: parsing straight into a string field would turn the number 5 into "5".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eddy.schemas import CLICK_SCHEMA, MOVEMENT_SCHEMA

CLICK_TOPIC = "clickstream-analysis"
MOVEMENT_TOPIC = "user-movement"

#: Text form accepted for event times, read as UTC.
TIME_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"

#: Field of the object that is added behind each message to see where its text ends.
END_MARK = "_end"


# --------------------------------------------------------------------------- sources

def kafka_options(servers: str, topic: str, starting_offsets: str = "earliest") -> dict[str, str]:
    """Options for Spark's Kafka source: subscribe to one topic from ``starting_offsets``."""
    return {"kafka.bootstrap.servers": servers, "subscribe": topic,
            "startingOffsets": starting_offsets}


def from_kafka_columns(df: DataFrame) -> DataFrame:
    """Rename the Kafka source columns to the message columns used here."""
    return df.select(
        F.col("key").alias("msg_key"), F.col("value").alias("msg_value"),
        F.col("topic"), F.col("partition").alias("topic_partition"),
        F.col("offset").alias("msg_offset"), F.col("timestamp").alias("msg_ts"))


def read_topic(spark: SparkSession, servers: str, topic: str,
               starting_offsets: str = "earliest", stream: bool = True) -> DataFrame:
    """Messages of one Kafka topic, as a stream (default) or a bounded batch."""
    reader = spark.readStream if stream else spark.read
    return from_kafka_columns(
        reader.format("kafka").options(**kafka_options(servers, topic, starting_offsets)).load())


def publish(messages: DataFrame, topic: str, servers: str | None = None, table: str | None = None) -> None:
    """Publish ``key``/``value`` rows to a topic.

    They go to Kafka when ``servers`` are given, and otherwise to the folder ``table``,
    which keeps the topic as a Parquet table with the topic's name in each row.
    """
    rows = messages.select("key", "value")
    if servers:
        rows.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
    else:
        rows.withColumn("topic", F.lit(topic)).write.mode("append").parquet(table)


def publish_stream(messages: DataFrame, topic: str, checkpoint: str, servers: str | None = None,
                   table: str | None = None, available_now: bool = False) -> StreamingQuery:
    """Publish a stream of ``key``/``value`` rows to a topic as they arrive.

    The sinks are those of ``publish``.  The checkpoint records which input has been
    published, so a restart goes on from there and loses nothing.  Kafka may get the last
    micro-batch before a stop twice; the folder sink lists its finished files and gives each message once.
    """
    writer = messages.select("key", "value", F.lit(topic).alias("topic")).writeStream.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    if servers:
        return writer.format("kafka").option("kafka.bootstrap.servers", servers).start()
    return writer.format("parquet").option("path", table).start()


def split_fast_clocks(rows: DataFrame, time: str, tolerance: str = "10 minutes") -> tuple[DataFrame, DataFrame]:
    """Rows with a believable event time, and those set aside for a clock that runs ahead.

    A row is set aside if its event time is more than ``tolerance`` after the broker
    received it.  One such row would move a stream's watermark past all others.  ``rows``
    must carry ``msg_ts``; a row without an event time counts as believable.
    """
    ahead = F.coalesce(F.col(time) > F.col("msg_ts") + F.expr(f"INTERVAL {tolerance}"), F.lit(False))
    return rows.where(~ahead), rows.where(ahead)


# --------------------------------------------------------------------------- decoding

def _value_text(value: Column) -> Column:
    """UTF-8 text of the message bytes, null for null or invalid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


def _record_type(schema) -> str:
    """Schema of one record: integers and times typed, strings kept as VARIANT.

    The JSON reader nulls an integer or time field holding another JSON type (only
    that field), but it would turn a number into the text "5" for a string field;
    keeping string fields as VARIANT lets us check their JSON type first.
    """
    def kind(f):
        name = type(f.dataType).__name__
        return {"IntegerType": "int", "TimestampType": "timestamp"}.get(name, "variant")
    return "struct<" + ", ".join(f"`{f.name}`: {kind(f)}" for f in schema.fields) + f", `{END_MARK}`: bigint>"


def _records(text: Column, schema) -> Column:
    """The message and an end mark, parsed as a JSON array of records.

    The array makes the parser reject trailing content such as ``{..} xx``.  A text that
    ends the array itself, such as ``{..},{}]``, hides the end mark, which holds a hash of
    the text and so cannot be part of it.
    """
    mark = F.concat(F.lit(f',{{"{END_MARK}":'), F.xxhash64(text).cast("string"), F.lit("}]"))
    return F.from_json(F.concat(F.lit("["), text, mark), f"array<{_record_type(schema)}>",
                       {"timestampFormat": TIME_TEXT_FORMAT, "timeZone": "UTC",
                        "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})


def _string_field(v: Column) -> Column:
    return F.when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string"))


def decode_fields(messages: DataFrame, schema, keep=("topic_partition", "msg_offset")) -> DataFrame:
    """Decode ``msg_value`` into the fields of ``schema`` (int, string or timestamp).

    The text is parsed once into a column; ``explode_outer`` then yields exactly one
    record per message (a null record unless the text was a single value).
    The generator also keeps later filters on decoded fields (for example "time is
    not null") from being pushed below the parse, where they would parse every
    message a second time.
    """
    text = _value_text(F.col("msg_value"))
    parsed = messages.select(*keep, _records(text, schema).alias("_recs"), F.xxhash64(text).alias("_sum"))
    whole = (F.size("_recs") == 2) & (F.element_at("_recs", -1)[END_MARK] == F.col("_sum"))
    one = F.when(whole, F.slice("_recs", 1, 1))
    record = parsed.select(*keep, F.explode_outer(one).alias("_r"))
    fields = [(_string_field(F.col(f"_r.{f.name}")) if isinstance(f.dataType, T.StringType)
               else F.col(f"_r.{f.name}")).alias(f.name) for f in schema.fields]
    return record.select(*keep, *fields)


def decode_clicks(messages: DataFrame, keep=("topic_partition", "msg_offset")) -> DataFrame:
    """Typed click rows, one per message, repeats kept."""
    return decode_fields(messages, CLICK_SCHEMA, keep)


def decode_movements(messages: DataFrame, keep=("topic_partition", "msg_offset")) -> DataFrame:
    """Typed movement rows, one per message, repeats kept."""
    return decode_fields(messages, MOVEMENT_SCHEMA, keep)


def reject_reason() -> Column:
    """Why a decoded click is unusable, or null if all its fields are there.

    ``unparseable``: every field came out null (null value, invalid UTF-8, malformed
    or truncated JSON).  ``incomplete``: some but not all fields are null.
    """
    there = [F.col(f.name).isNotNull() for f in CLICK_SCHEMA.fields]
    return F.when(~F.greatest(*there), "unparseable").when(~F.least(*there), "incomplete")


def click_rejects(messages: DataFrame) -> DataFrame:
    """Messages that cannot yield a complete click, with the reason."""
    decoded = decode_clicks(messages, keep=("topic_partition", "msg_offset", "msg_value"))
    return (decoded.select("topic_partition", "msg_offset", "msg_value", reject_reason().alias("reason"))
            .where(F.col("reason").isNotNull()))


def complete_clicks(messages: DataFrame) -> DataFrame:
    """Decoded clicks with all five fields present: the rows that pass quarantine."""
    decoded = decode_clicks(messages)
    return decoded.where(F.least(*[F.col(f.name).isNotNull() for f in CLICK_SCHEMA.fields]))


# --------------------------------------------------------------------------- encoding

def send_time_key(ts: Column | None = None) -> Column:
    """8-byte big-endian epoch-milliseconds key (default: the time the job runs)."""
    ms = F.unix_millis(ts if ts is not None else F.current_timestamp())
    return F.unhex(F.lpad(F.hex(ms), 16, "0"))


def encode_fields(rows: DataFrame, schema, time_field: str, key: Column | None = None) -> DataFrame:
    """Compact JSON values (keys in schema order, nulls left out) with a send-time key.

    The time is written as whole epoch seconds, the integer form the decoders read.
    """
    parts = [F.unix_seconds(F.col(f.name)).alias(f.name) if f.name == time_field
             else F.col(f.name) for f in schema.fields]
    value = F.to_json(F.struct(*parts))
    return rows.select((key if key is not None else send_time_key()).alias("key"),
                       F.encode(value, "UTF-8").alias("value"))


def encode_clicks(clicks: DataFrame, key: Column | None = None) -> DataFrame:
    """Click rows as ``key``/``value`` messages for the clickstream topic."""
    return encode_fields(clicks, CLICK_SCHEMA, "client_timestamp", key)


def encode_movements(movements: DataFrame, key: Column | None = None) -> DataFrame:
    """Movement rows as ``key``/``value`` messages for the movement topic."""
    return encode_fields(movements, MOVEMENT_SCHEMA, "user_timestamp", key)
