"""Decoding, quarantine and encoding of topic messages."""

import datetime as dt

from pyspark.sql import functions as F

from eddy.sources import messages as msg

UTC = dt.timezone.utc


def _messages(spark, values):
    rows = [(None if v is None else bytearray(v if isinstance(v, bytes) else v.encode()), "t", 0, i)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "msg_value binary, topic string, topic_partition int, msg_offset bigint")


def _decoded(spark, values):
    out = msg.decode_clicks(_messages(spark, values)).orderBy("msg_offset").collect()
    return [tuple(r)[2:] for r in out]


def test_good_message_and_key_order(spark):
    got = _decoded(spark, [
        '{"user_id":48,"device":"tablet","click_location":"asia","client_event":"steps","client_timestamp":1637091795}',
        '{"client_timestamp":1637091795,"client_event":"steps","click_location":"asia","device":"tablet","user_id":48,"x":[1]}',
    ])
    ts = dt.datetime(2021, 11, 16, 19, 43, 15, tzinfo=UTC)
    for row in got:
        assert row[:4] == (48, "tablet", "asia", "steps")
        assert row[4].astimezone(UTC) == ts


def test_bad_messages_give_all_nulls(spark):
    # Made-up broken payloads: truncated JSON, invalid UTF-8, trailing text, arrays.
    got = _decoded(spark, [None, b"\xb6\xda\x9a", '{"user_id":1,"device":"', '{"user_id":1} xx',
                           '[{"user_id":1}]', '{"user_id":1}{"user_id":2}', "", "null"])
    assert all(r == (None,) * 5 for r in got)


def test_mistyped_fields_null_only_themselves(spark):
    got = _decoded(spark, [
        '{"user_id":"48","device":5,"click_location":"Asia ","client_event":null,"client_timestamp":"2026-03-02 00:03:26.123"}',
        '{"user_id":1.5,"device":"mobile","client_timestamp":"1772409772"}',
    ])
    first, second = got
    assert first[:4] == (None, None, "Asia ", None)
    assert first[4].astimezone(UTC) == dt.datetime(2026, 3, 2, 0, 3, 26, 123000, tzinfo=UTC)
    assert second == (None, "mobile", None, None, None)


def test_rejects_reasons(spark):
    df = _messages(spark, [
        '{"user_id":1,"device":"a","click_location":"b","client_event":"c","client_timestamp":1}',
        '{"user_id":1,"device":"a"}', "{bad", None])
    got = {r.msg_offset: r.reason for r in msg.click_rejects(df).collect()}
    assert got == {1: "incomplete", 2: "unparseable", 3: "unparseable"}


def test_encode_round_trip(spark):
    rows = [(48, "tablet", 'as"ia\\', "steps", dt.datetime(2021, 11, 16, 19, 43, 15, tzinfo=UTC)),
            (None, "café 東", None, None, None), (None, None, None, None, None)]
    clicks = spark.createDataFrame(rows, "user_id int, device string, click_location string, "
                                         "client_event string, client_timestamp timestamp")
    enc = msg.encode_clicks(clicks).collect()
    values = [bytes(r.value).decode() for r in enc]
    assert values[0] == ('{"user_id":48,"device":"tablet","click_location":"as\\"ia\\\\",'
                         '"client_event":"steps","client_timestamp":1637091795}')
    assert values[2] == "{}"
    assert all(len(r.key) == 8 for r in enc)
    back = msg.decode_clicks(msg.encode_clicks(clicks).select(
        F.col("value").alias("msg_value"), F.lit(0).alias("topic_partition"),
        F.lit(0).cast("bigint").alias("msg_offset")))
    assert sorted(map(str, back.drop("topic_partition", "msg_offset").collect())) == \
        sorted(map(str, clicks.collect()))


def test_send_time_key_is_big_endian_millis(spark):
    df = spark.range(1).select(msg.send_time_key(F.timestamp_millis(F.lit(1_700_000_000_123))).alias("k"))
    assert bytes(df.first().k) == (1_700_000_000_123).to_bytes(8, "big", signed=True)


def test_text_that_is_not_one_json_object_gives_nulls(spark):
    # broken messages made up for the test
    texts = ['{"user_id":1,"device":"a"}]', "{'user_id':1,'device':'a'}", '{"user_id":1,"device":NaN}', '{"user_id":1}{}', "[]",
             '{"user_id":1,"device":"a"},{}]', '{"user_id":1},{}] and more', '{"user_id":1},{"_end":1}]', '{"user_id":1}],[{"_end":1}']
    rows = [(bytearray(t, "utf-8"), 0, i) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "msg_value binary, topic_partition int, msg_offset long")
    assert [r.user_id for r in msg.decode_clicks(df).collect()] == [None] * len(texts)
    assert [r.user_id for r in msg.decode_movements(df).collect()] == [None] * len(texts)


def test_published_messages_are_read_back(spark):
    from eddy.plans import clicks
    from tests.support import data_dir
    base = data_dir("sf0.001")
    for job, source in ((clicks.encode_click_messages, "click_messages"), (clicks.encode_movement_messages, "movement_messages")):
        out = job(spark, base)
        assert out.count() == spark.read.parquet(f"{base}/{source}.parquet").count()
        assert out.inputFiles()


def test_fast_clocks_are_set_aside(spark):
    df = spark.sql("""SELECT * FROM VALUES (1, TIMESTAMP'2026-01-01 00:00:00'), (2, TIMESTAMP'2027-01-01 00:00:00'), (3, NULL)
                      AS t(id, client_timestamp)""").selectExpr("*", "TIMESTAMP'2026-01-01 00:05:00' AS msg_ts")
    good, ahead = msg.split_fast_clocks(df, "client_timestamp")
    assert ({r.id for r in good.collect()}, {r.id for r in ahead.collect()}) == ({1, 3}, {2})
