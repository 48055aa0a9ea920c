"""Fixed schemas of the event streams and tables the jobs read."""

from pyspark.sql import types as T

#: One click as the clickstream topic carries it.
CLICK_SCHEMA = T.StructType([
    T.StructField("user_id", T.IntegerType()),
    T.StructField("device", T.StringType()),
    T.StructField("click_location", T.StringType()),
    T.StructField("client_event", T.StringType()),
    T.StructField("client_timestamp", T.TimestampType()),
])

#: One user movement (a change of location) as the movement topic carries it.
MOVEMENT_SCHEMA = T.StructType([
    T.StructField("user_id", T.IntegerType()),
    T.StructField("location", T.StringType()),
    T.StructField("segment", T.StringType()),
    T.StructField("user_timestamp", T.TimestampType()),
])

#: Captured topic messages; the Kafka columns key, value, partition, offset and
#: timestamp appear under these names once read (see ``sources.messages``).
MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_key", T.BinaryType()),
    T.StructField("msg_value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_ts", T.TimestampType()),
])

#: Work-item summary rows as the warehouse export declares them.
FLOW_ITEM_SCHEMA = T.StructType([
    T.StructField("flow_item", T.LongType(), False),
    T.StructField("flow_item_type", T.StringType(), False),
    T.StructField("status", T.StringType(), False),
    T.StructField("created_at", T.TimestampNTZType(), False),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("closed_at", T.TimestampNTZType()),
    T.StructField("days_in_lead", T.IntegerType()),
    T.StructField("assignee", T.StringType()),
    T.StructField("project", T.StringType(), False),
])

#: Columns the flow metrics cannot do without.
FLOW_REQUIRED = ("flow_item", "flow_item_type", "status", "created_at", "project")

#: A keyed stream of measurements; ``seq`` is the arrival order.
READING_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("stream_key", T.StringType(), False),
    T.StructField("value", T.DoubleType()),
    T.StructField("emitted_at", T.TimestampType(), False),
])

#: Rental listings exported as CSV, every column text.
LISTING_COLUMNS = ("listing_id", "platform", "city", "room_type", "nightly_price",
                   "minimum_nights", "host_alias", "last_review")
LISTING_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in LISTING_COLUMNS])

#: Watchlist entries used to build membership filters.
WATCHLIST_SCHEMA = T.StructType([
    T.StructField("entry_id", T.LongType(), False),
    T.StructField("list_name", T.StringType(), False),
    T.StructField("item", T.StringType()),
    T.StructField("added_at", T.TimestampType(), False),
])

#: Stored web pages.
ARTICLE_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType(), False),
    T.StructField("url", T.StringType(), False),
    T.StructField("fetched_at", T.TimestampType(), False),
    T.StructField("http_status", T.IntegerType(), False),
    T.StructField("html", T.StringType()),
])
