"""CSV exports and the streaming jobs: stream equals batch, restarts lose and repeat nothing."""

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from eddy.operators import clickstream as cs
from eddy.operators import listings as ls
from eddy.operators import median as md
from eddy.operators import summaries as sm
from eddy.schemas import LISTING_COLUMNS
from eddy.sources import csv_files
from eddy.sources import messages as msg
from eddy.streaming import jobs
from tests.support import data_dir


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_csv_round_trip_keeps_text(spark):
    # Made-up listing rows with quotes, commas, and leading/trailing spaces.
    rows = [("1", ' AIRBNB', 'Paris, "Left" bank', "", "$12", "2", None, "2024-01-01"),
            ("2", "AIRBNB ", "Oslo", "room", "n/a", "1", "h", None),
            ("3", "airbnb", None, None, None, "3", None, None)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in LISTING_COLUMNS))
    path = os.path.join(_scratch(), "csv")
    csv_files.write_csv_text(df, path, num_files=1)
    back = sorted(tuple(r) for r in csv_files.read_csv_text(spark, path).collect())
    assert back == [("1", " AIRBNB", 'Paris, "Left" bank', None, "$12", "2", None, "2024-01-01"),
                    ("2", "AIRBNB", "Oslo", "room", "n/a", "1", "h", None),
                    ("3", "airbnb", None, None, None, "3", None, None)]
    assert ls.count_matching(csv_files.read_csv_text(spark, path)).first()["count"] == 1


def _staged_stream(spark, df, order, parts=4):
    folder = os.path.join(_scratch(), "in")
    # the test tables are tiny, so one ordered window over them is fine here
    keyed = df.withColumn("_o", F.ntile(parts).over(Window.orderBy(order)))
    chunks = [keyed.where(F.col("_o") == i + 1).drop("_o") for i in range(parts)]
    return folder, chunks


def _run_two_phase(spark, chunks, folder, start):
    for chunk in chunks[:2]:
        chunk.coalesce(1).write.mode("append").parquet(folder)
    start().awaitTermination()
    for chunk in chunks[2:]:
        chunk.coalesce(1).write.mode("append").parquet(folder)
    start().awaitTermination()


def test_click_session_monitor_equals_batch_after_restart(spark):
    src = spark.read.parquet(os.path.join(data_dir("sf0.001"), "click_messages.parquet"))
    folder, chunks = _staged_stream(spark, src, "msg_ts")
    sink, ckpt = os.path.join(_scratch(), "out"), os.path.join(_scratch(), "ckpt")
    stream = lambda: spark.readStream.schema(src.schema).option("maxFilesPerTrigger", 1).parquet(folder)
    _run_two_phase(spark, chunks, folder,
                   lambda: jobs.click_session_monitor(stream(), sink, ckpt, available_now=True))
    got = sorted(map(str, spark.read.parquet(sink).collect()))
    want = sorted(map(str, cs.click_sessions(msg.decode_clicks(src)).collect()))
    assert got == want


def test_reading_monitors_equal_batch(spark):
    src = spark.read.parquet(os.path.join(data_dir("sf0.001"), "readings.parquet"))
    folder, chunks = _staged_stream(spark, src, "seq")
    stream = lambda: spark.readStream.schema(src.schema).option("maxFilesPerTrigger", 1).parquet(folder)
    s1, c1 = os.path.join(_scratch(), "out"), os.path.join(_scratch(), "ckpt")
    _run_two_phase(spark, chunks, folder,
                   lambda: jobs.reading_summary_monitor(stream(), s1, c1, available_now=True))
    got = sorted(map(tuple, jobs.current_summaries(spark, s1).rows().collect()))
    want = sorted(map(tuple, sm.stream_summary(src).collect()))
    assert [g[:2] + (round(g[2], 9), g[3]) for g in got] == \
        [w[:2] + (round(w[2], 9) if w[2] is not None else None, w[3]) for w in want]

    folder2, chunks2 = _staged_stream(spark, src, "seq")
    stream2 = lambda: spark.readStream.schema(src.schema).option("maxFilesPerTrigger", 1).parquet(folder2)
    s2, c2 = os.path.join(_scratch(), "out"), os.path.join(_scratch(), "ckpt")
    _run_two_phase(spark, chunks2, folder2,
                   lambda: jobs.median_estimate_monitor(stream2(), s2, c2, available_now=True))
    got = sorted(map(tuple, jobs.current_medians(spark, s2).rows().collect()))
    assert got == sorted(map(tuple, md.median_estimate(src).collect()))


def test_late_rows_complete_vs_append(spark):
    import datetime as dt
    utc = dt.timezone.utc
    folder = os.path.join(_scratch(), "in")
    schema = "user_id int, device string, click_location string, client_event string, client_timestamp timestamp"
    batches = [dt.datetime(2024, 1, 1, 10, 1, tzinfo=utc), dt.datetime(2024, 1, 1, 11, 0, tzinfo=utc),
               dt.datetime(2024, 1, 1, 11, 1, tzinfo=utc), dt.datetime(2024, 1, 1, 10, 2, tzinfo=utc),
               dt.datetime(2024, 1, 1, 13, 0, tzinfo=utc)]
    # the first click comes from a device whose clock runs 400 days ahead
    for ts, received in [(batches[0] + dt.timedelta(days=400), batches[0]), *((ts, ts) for ts in batches)]:
        clicks = spark.createDataFrame([(1, "mobile", "asia", "steps", ts)], schema)
        msg.encode_clicks(clicks).select(F.col("value").alias("msg_value"), F.lit(received).alias("msg_ts"),
                                         F.lit(0).alias("topic_partition"),
                                         F.lit(0).cast("bigint").alias("msg_offset")) \
            .coalesce(1).write.mode("append").parquet(folder)
    src_schema = spark.read.parquet(folder).schema
    stream = lambda: spark.readStream.schema(src_schema).option("maxFilesPerTrigger", 1).parquet(folder)
    out_c, out_a = os.path.join(_scratch(), "c"), os.path.join(_scratch(), "a")
    jobs.click_session_monitor(stream(), out_c, os.path.join(_scratch(), "k1"),
                               available_now=True).awaitTermination()
    jobs.click_sessions_append(stream(), out_a, os.path.join(_scratch(), "k2"),
                               available_now=True).awaitTermination()
    start = dt.datetime(2024, 1, 1, 10, 0, tzinfo=utc)
    complete = {r.window_start.astimezone(utc): r.event_count for r in spark.read.parquet(out_c).collect()}
    append = {r.window_start.astimezone(utc): r.event_count for r in spark.read.parquet(out_a).collect()}
    assert complete[start] == 2 and append[start] == 1
    jobs.fast_clock_clicks(stream(), out_a + "-ahead", os.path.join(_scratch(), "k3"), available_now=True).awaitTermination()
    assert spark.read.parquet(out_a + "-ahead").count() == 1


def test_trailing_space_inside_quotes_is_removed(spark, tmp_path):
    (tmp_path / "a.csv").write_text('city,room\n"Paris, TX ",  b\n" ",x\n')
    rows = [tuple(r) for r in csv_files.read_csv_text(spark, str(tmp_path)).collect()]
    assert rows == [("Paris, TX", "  b"), (None, "x")]


def test_median_monitor_follows_seq_with_small_batches(spark, tmp_path):
    import random

    from eddy.operators.median import median_estimate
    from eddy.streaming import jobs
    rng = random.Random(1)
    rows = [(i, f"k{i % 2}", rng.gauss(50, 20) if i % 9 else None) for i in range(900)]
    schema = "seq long, stream_key string, value double"
    source, sink, ckpt = (str(tmp_path / x) for x in ("in", "out", "ckpt"))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        for part in (rows[:500], rows[500:700], [r for r in rows[700:] if r[1] == "k0"]):
            spark.createDataFrame(rng.sample(part, len(part)), schema).repartition(4).write.mode("append").parquet(source)
            stream = spark.readStream.schema(schema).parquet(source)
            jobs.median_estimate_monitor(stream, sink, ckpt, available_now=True).awaitTermination()
        seen = [r for r in rows if r[0] < 700 or r[1] == "k0"]
        want = median_estimate(spark.createDataFrame(seen, schema)).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    got = jobs.current_medians(spark, sink).rows().collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))
    last = spark.read.parquet(f"{sink}/updates").where("batch_id = 2").select("stream_key").collect()
    assert [r.stream_key for r in last] == ["k0"]  # only keys with new rows


def test_probe_and_ngram_monitors_equal_the_batch(spark, tmp_path):
    from eddy.operators import bloom
    from eddy.plans import text, watchlist
    base = data_dir("sf0.001")
    known = watchlist.watchlist_filter(spark, base)
    probes, pages = watchlist.probe_items(spark, base), spark.read.parquet(f"{base}/articles.parquet")
    for df, name in ((probes, "probes"), (pages, "pages")):
        df.repartition(3).write.parquet(str(tmp_path / name))
    stream = lambda df, name: spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / name))
    jobs.bloom_probe_monitor(known, stream(probes, "probes"), str(tmp_path / "a"), str(tmp_path / "c1"), available_now=True).awaitTermination()
    want = bloom.probe(known, probes).select("entry_id", "item", "might_contain")
    assert sorted(map(str, spark.read.parquet(str(tmp_path / "a")).collect())) == sorted(map(str, want.collect()))
    jobs.top_ngrams_monitor(stream(pages, "pages"), str(tmp_path / "b"), str(tmp_path / "c2"), available_now=True).awaitTermination()
    assert sorted(map(tuple, spark.read.parquet(str(tmp_path / "b")).collect())) == sorted(map(tuple, text.top_ngrams(spark, base).collect()))


def test_console_sink_prints_each_batch(spark, tmp_path):
    spark.createDataFrame([("AIRBNB",), ("VRBO",)], "platform string").write.parquet(str(tmp_path / "in"))
    rows = ls.count_matching(spark.readStream.schema("platform string").parquet(str(tmp_path / "in")))
    query = jobs.to_console(rows)
    query.processAllAvailable()
    done = query.lastProgress
    query.stop()
    assert "Console" in done["sink"]["description"] and done["sink"]["numOutputRows"] == 1
