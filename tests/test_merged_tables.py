"""Tables that updates merge into, and the streams that keep such tables current."""

import datetime as dt
import os
import random
from collections import Counter
from unittest.mock import Mock

from pyspark.sql import Row
from pyspark.sql import functions as F

from eddy.operators import bloom, click_history
from eddy.operators import clickstream as cs
from eddy.operators import summaries as sm
from eddy.operators.dwell import _StayTracker, segment_stays
from eddy.plans import clicks, clicks_sql, watchlist
from eddy.sources import messages as msg
from eddy.sources.merge_table import MergeTable
from eddy.streaming import jobs
from tests.support import assert_same_rows, data_dir

UTC = dt.timezone.utc


def _summed(old, new):
    return old.unionByName(new).groupBy("k").agg(F.sum("v").alias("v"))


def _files(path):
    return {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_merge_rewrites_only_touched_parts_once(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path), "k long, v long", F.col("k") % 4)
    rows = lambda *pairs: spark.createDataFrame(pairs, "k long, v long")
    assert table.rows().collect() == []
    table.merge(rows(*((k, 1) for k in range(8))), _summed, 0)
    before = _files(tmp_path / "rows")
    table.merge(rows((1, 5), (9, 2)), _summed, 1)
    assert {f.split("part=")[1][0] for f in _files(tmp_path / "rows") - before} == {"1"}
    table.merge(rows((1, 5), (9, 2)), _summed, 1)  # a repeated micro-batch
    assert dict(table.rows().collect()) == {k: 1 for k in range(8)} | {1: 6, 9: 2}
    assert dict(table.rows(before=1).collect()) == {k: 1 for k in range(8)}
    table.merge(rows((None, 3)), _summed)
    assert dict(table.rows().collect())[None] == 3


def _messages(spark, rows):
    """Made-up click messages: (send time in ms, value, partition, offset, broker time)."""
    return spark.createDataFrame(
        [(bytearray(ms.to_bytes(8, "big")), None if v is None else bytearray(v, "utf-8"), "t", p, o, ts) for ms, v, p, o, ts in rows],
        "msg_key binary, msg_value binary, topic string, topic_partition int, msg_offset long, msg_ts timestamp")


def _value(user, at, event="steps", device="mobile"):
    return (f'{{"user_id":{user},"device":"{device}","click_location":"asia","client_event":"{event}",'
            f'"client_timestamp":{int(at.timestamp())}}}')


def test_click_history_keeps_the_first_copy_and_repeated_loads_change_nothing(spark, tmp_path):
    path, day = str(tmp_path), dt.datetime(2026, 3, 2, tzinfo=UTC)
    ms = int(day.timestamp() * 1000)
    one, two = _value(1, day), _value(2, day)
    first = [(ms, one, 0, 5, day), (ms, one, 0, 9, day), (ms, two, 1, 5, day), (ms + 1, two, 1, 6, day), (ms, "{broken", 0, 7, day)]
    click_history.load_clicks(_messages(spark, first), path)
    rows = lambda: {(r.topic_partition, r.msg_offset) for r in click_history.click_history(spark, path).collect()}
    assert rows() == {(0, 5), (1, 5), (1, 6)}
    click_history.load_clicks(_messages(spark, first), path)
    assert rows() == {(0, 5), (1, 5), (1, 6)}
    assert click_history.quarantine_table(spark, path).rows().count() == 1
    # a copy with an earlier date turns up later, with a click of another day
    old = _files(tmp_path / "clicks" / "rows")
    later = day + dt.timedelta(days=1)
    click_history.load_clicks(_messages(spark, [(ms + 86_400_000, one, 0, 20, later)]), path)
    assert {f.split("part=")[1].split("/")[0] for f in _files(tmp_path / "clicks" / "rows") - old} == {str(ms // 86_400_000 + 1)}
    click_history.load_clicks(_messages(spark, [(ms, one, 3, 1, day - dt.timedelta(hours=1))]), path)
    assert rows() == {(3, 1), (1, 5), (1, 6), (0, 20)}


def test_click_history_stores_digests_as_bytes_and_takes_over_older_ones(spark, tmp_path):
    path, day = str(tmp_path), dt.datetime(2026, 3, 2, tzinfo=UTC)
    sent = _messages(spark, [(int(day.timestamp() * 1000), _value(1, day), 0, 5, day)])
    click_history.load_clicks(sent, path)
    table = click_history.history_table(spark, path)
    assert [len(r.value_sha256) for r in table.rows().collect()] == [32]
    older = MergeTable(spark, f"{path}/older/clicks", click_history.HISTORY_SCHEMA.replace("value_sha256 binary", "value_sha256 string"), table.part)
    older.merge(table.rows().withColumn("value_sha256", F.lower(F.hex("value_sha256"))), lambda old, new: new.select(old.columns))
    click_history.load_clicks(sent, f"{path}/older")
    assert click_history.history_table(spark, f"{path}/older").rows().collect() == table.rows().collect()


def test_click_history_shuffles_its_rows_once(spark, tmp_path):
    """Ranges of the send time serve both for finding copies and for writing the days."""
    day = dt.datetime(2026, 3, 2, tzinfo=UTC)
    ms = int(day.timestamp() * 1000)
    sent = _messages(spark, [(ms + i * 3_600_000, _value(i, day), 0, i, day) for i in range(96)])
    click_history.load_clicks(sent, str(tmp_path))
    rows = click_history.history_table(spark, str(tmp_path)).rows()
    plan = click_history._first_copies(rows, rows)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == plan.count("Exchange rangepartitioning") == 1
    assert len([f for f in _files(tmp_path / "clicks" / "rows") if f.endswith(".parquet")]) <= 4 + 8  # days and tasks
    assert rows.count() == 96


def test_quarantine_reads_only_unusable_messages(spark, tmp_path, monkeypatch):
    day, merge, read = dt.datetime(2026, 3, 2, tzinfo=UTC), MergeTable.merge, {}

    def counted(table, changes, *args, **options):
        read[os.path.basename(table.path)] = spark.read.parquet(*changes.inputFiles()).count()
        merge(table, changes, *args, **options)

    monkeypatch.setattr(MergeTable, "merge", counted)
    values = [_value(1, day), _value(2, day), _value(2, day), "{broken", "{broken", None]
    sent = _messages(spark, [(1, value, 0, i, day) for i, value in enumerate(values)])
    click_history.load_clicks(sent, str(tmp_path / "some"))
    assert read == {"clicks": 6, "quarantine": 3}
    rejects = click_history.quarantine_table(spark, str(tmp_path / "some")).rows().collect()
    assert {(r.msg_offset, r.reason) for r in rejects} == {(3, "unparseable"), (5, "unparseable")}
    click_history.load_clicks(sent.where("msg_offset < 3"), str(tmp_path / "none"))
    assert read == {"clicks": 3, "quarantine": 0}
    assert click_history.quarantine_table(spark, str(tmp_path / "none")).rows().count() == 0


def _feed(spark, df, order, start, folder, parts=3):
    """Let a stream read ``df`` in parts, with a restart after each."""
    cuts = [None, *df.select(order.cast("double").alias("o")).approxQuantile("o", [i / parts for i in range(1, parts)], 0.0), None]
    for low, high in zip(cuts, cuts[1:]):
        inside = (order > low if low is not None else F.lit(True)) & (order <= high if high is not None else F.lit(True))
        df.where(inside).write.mode("append").parquet(folder)
        start(spark.readStream.schema(df.schema).parquet(folder)).awaitTermination()


def test_history_from_a_stream_equals_the_batch(spark, tmp_path):
    base = data_dir("odd")
    src = spark.read.parquet(f"{base}/click_messages.parquet")
    path = str(tmp_path / "history")
    _feed(spark, src, F.xxhash64("msg_offset"), lambda s: jobs.click_history_monitor(s, path, str(tmp_path / "c"), available_now=True), str(tmp_path / "in"))
    assert_same_rows(click_history.click_history(spark, path), clicks_sql.CLICK_HISTORY_SQL, base)


def test_a_late_click_joins_two_visits(spark, tmp_path):
    at = lambda minute, second=0: dt.datetime(2026, 3, 2, 23, minute, second, tzinfo=UTC)
    early = _messages(spark, [(1, _value(1, at(40), "food"), 0, 1, at(40)), (1, _value(1, at(59), "heart"), 0, 2, at(59)),
                              (1, _value(1, at(40), "food", "tablet"), 0, 3, at(40))])
    late = _messages(spark, [(1, _value(1, at(49, 30)), 0, 4, at(59))])
    folder, sink, ckpt = (str(tmp_path / x) for x in ("in", "out", "c"))
    counts = []
    for part in (early, late):
        part.write.mode("append").parquet(folder)
        jobs.click_visit_monitor(spark.readStream.schema(early.schema).parquet(folder), sink, ckpt, available_now=True).awaitTermination()
        counts.append(sorted(r.event_count for r in spark.read.parquet(sink).collect()))
    assert counts == [[1, 1, 1], [1, 3]]
    batch = cs.click_visits(msg.decode_clicks(early.unionByName(late)))
    assert sorted(map(str, batch.collect())) == sorted(map(str, spark.read.parquet(sink).collect()))
    longest = batch.where("event_count = 3").first()
    assert (longest.begin_navigation, longest.end_navigation, longest.duration) == ("food", "heart", 19.0)


def test_visits_of_a_stream_equal_the_batch(spark, tmp_path):
    base = data_dir("odd")
    src, sink = spark.read.parquet(f"{base}/click_messages.parquet"), str(tmp_path / "out")
    _feed(spark, src, F.unix_micros("msg_ts"), lambda s: jobs.click_visit_monitor(s, sink, str(tmp_path / "c"), available_now=True), str(tmp_path / "in"))
    assert_same_rows(spark.read.parquet(sink), clicks_sql.CLICK_VISITS_SQL, base)


def test_clicks_of_a_busy_user_are_spread_by_time(spark):
    base = data_dir("sf0.001")
    plan = clicks.clicks_with_user_segment(spark, base)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(user_id" in plan and "_bucket" in plan and "CartesianProduct" not in plan and "BroadcastNestedLoop" not in plan


def test_cumulative_flow_has_no_range_join(spark):
    from eddy.plans import flow
    plan = flow.cumulative_flow(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan


def test_late_clicks_make_new_versions(spark, tmp_path):
    at = lambda minute: dt.datetime(2026, 3, 2, 10, minute, tzinfo=UTC)
    parts = [[(1, at(1), at(1)), (1, at(3), at(12))],       # in time, also the one after the window's end
             [(1, at(2), at(18)), (1, at(41), at(41))],     # in time, then another window
             [(1, at(9), at(50)), (2, at(5), at(50))],      # late: a correction, and a first version
             [(1, at(0), at(55)), (1, at(0), at(56))]]      # late again, twice in a batch
    folder, sink, ckpt = (str(tmp_path / x) for x in ("in", "out", "c"))
    offset = 0
    for part in parts:
        rows = []
        for user, clicked, received in part:
            offset += 1
            rows.append((1, _value(user, clicked), 0, offset, received))
        df = _messages(spark, rows)
        df.write.mode("append").parquet(folder)
        jobs.late_click_corrections(spark.readStream.schema(df.schema).parquet(folder), sink, ckpt, available_now=True).awaitTermination()
    latest = {(r.user_id, r.window_start.astimezone(UTC).minute): (r.event_count, r.late_events, r.version)
              for r in jobs.latest_sessions(spark, sink).collect()}
    assert latest == {(1, 0): (6, 3, 3), (1, 40): (1, 0, 1), (2, 0): (1, 1, 1)}
    versions = jobs.session_versions(spark, sink).rows().where("user_id = 1 AND minute(window_start) = 0")
    assert {r.version: r.event_count for r in versions.collect()} == {1: 3, 2: 4, 3: 6}
    assert spark.read.parquet(f"{sink}/late").count() == 4


def test_corrected_sessions_end_up_complete(spark, tmp_path):
    base = data_dir("odd")
    src, sink = spark.read.parquet(f"{base}/click_messages.parquet"), str(tmp_path / "out")
    _feed(spark, src, F.unix_micros("msg_ts"), lambda s: jobs.late_click_corrections(s, sink, str(tmp_path / "c"), available_now=True), str(tmp_path / "in"))
    latest = jobs.latest_sessions(spark, sink)
    assert_same_rows(latest.drop("late_events", "version"), clicks_sql.CLICK_SESSIONS_SQL, base)
    assert latest.where("(late_events = 0) <> (version = 1) AND NOT (late_events > 0 AND version = 1)").count() == 0


def test_stays_end_by_a_movement_or_by_silence(spark, tmp_path):
    base = data_dir("odd")
    src, sink = spark.read.parquet(f"{base}/movement_messages.parquet"), str(tmp_path / "out")
    _feed(spark, src, F.unix_micros("msg_ts"), lambda s: jobs.segment_dwell_monitor(s, sink, str(tmp_path / "c"), available_now=True), str(tmp_path / "in"))
    stays = spark.read.parquet(sink)
    assert_same_rows(stays, clicks_sql.SEGMENT_DWELL_SQL, base)
    assert {r.timed_out for r in stays.collect()} == {True, False}


def test_stays_keep_null_places_and_ignore_repeats(spark, tmp_path):
    """Made-up movements, which reach Python as plain rows and not as a pandas frame for each user."""
    at = lambda hours: dt.datetime(2026, 3, 2, tzinfo=UTC) + dt.timedelta(hours=hours)
    moved = [(1, '"asia"', "null", at(0)), (1, '"asia"', "null", at(0)), (1, "null", '"a"', at(1)), ("null", '"asia"', '"a"', at(2)),
             (1, "null", '"a"', at(3)), (2, '"asia"', '"b"', at(60))]
    sent = _messages(spark, [(1, f'{{"user_id":{user},"location":{location},"segment":{segment},"user_timestamp":{int(t.timestamp())}}}', 0, i, t)
                             for i, (user, location, segment, t) in enumerate(moved)])
    folder, sink = str(tmp_path / "in"), str(tmp_path / "out")
    sent.write.parquet(folder)
    arriving = spark.readStream.schema(sent.schema).parquet(folder)
    jobs.segment_dwell_monitor(arriving, sink, str(tmp_path / "c"), available_now=True).awaitTermination()
    stays = {(r.user_id, r.segment, r.location, r.dwell_minutes, r.timed_out) for r in spark.read.parquet(sink).collect()}
    assert stays == {(1, None, "asia", 60.0, False), (1, "a", None, 26 * 60.0, True)}
    plan = segment_stays(msg.decode_movements(arriving, keep=("msg_ts",)))._jdf.queryExecution().analyzed().toString()
    assert "TransformWithState" in plan and "pandas" not in plan


def test_a_repeated_movement_writes_no_state():
    handle, times = Mock(), Mock()
    recent, stay = handle.getListState.return_value, handle.getValueState.return_value
    recent.get.return_value, stay.get.return_value = iter([]), ("asia", "a", 0, 0)
    handle.listTimers.return_value = iter([24 * 3_600_000 - 1001])
    times.getCurrentWatermarkInMs.return_value = 1000
    tracker = _StayTracker()
    tracker.init(handle)
    assert list(tracker.handleInputRows((1,), iter([Row(at=0, location="asia", segment="a")]), times)) == []
    for write in (recent.put, recent.clear, stay.update, stay.clear, handle.deleteTimer, handle.registerTimer):
        write.assert_not_called()


def test_growing_filter_equals_one_built_at_once(spark, tmp_path):
    base, sink = data_dir("sf0.001"), str(tmp_path / "out")
    items = watchlist.inserted_items(spark, base)
    _feed(spark, items, F.xxhash64("item"), lambda s: jobs.bloom_build_monitor(s, sink, str(tmp_path / "c"), available_now=True), str(tmp_path / "in"))
    grown = bloom.growing(spark, sink).bits
    assert sorted(map(tuple, grown.collect())) == sorted(map(tuple, watchlist.watchlist_filter(spark, base).bits.collect()))


def test_only_first_entries_of_an_item_are_passed_on(spark, tmp_path):
    src, sink = spark.read.parquet(f"{data_dir('sf0.001')}/watchlist.parquet"), str(tmp_path / "out")
    _feed(spark, src, F.unix_micros("added_at"), lambda s: jobs.new_item_monitor(s, sink, str(tmp_path / "c"), available_now=True), str(tmp_path / "in"))
    first = {}
    for r in sorted(src.where("item IS NOT NULL").collect(), key=lambda r: (r.added_at, r.entry_id)):
        first.setdefault(r.item, r.entry_id)
    assert {r.entry_id for r in spark.read.parquet(f"{sink}/new").collect()} == set(first.values())


def test_samples_merge_and_do_not_depend_on_batches(spark, tmp_path):
    src, sink = spark.read.parquet(f"{data_dir('sf0.001')}/readings.parquet"), str(tmp_path / "out")
    _feed(spark, src, F.xxhash64("seq"), lambda s: jobs.reading_sample_monitor(s, sink, str(tmp_path / "c"), size=10, seed=5, available_now=True), str(tmp_path / "in"))
    whole = sm.uniform_samples(src, 10, 5)
    got = sorted(map(str, jobs.current_samples(spark, sink).rows().collect()))
    assert got == sorted(map(str, whole.collect()))
    sizes = Counter(r.stream_key for r in src.where("value IS NOT NULL").collect())
    for key, n in sizes.items():
        assert whole.where(F.col("stream_key") == key).count() == min(10, n)


def test_samples_are_uniform(spark):
    """Chi-square over the picks of 400 seeds: 5 of 50 readings each time."""
    rows = spark.range(50).select(F.col("id").alias("seq"), F.lit("k").alias("stream_key"), F.lit(1.0).alias("value"),
                                  F.lit(dt.datetime(2026, 1, 1)).alias("emitted_at"))
    hashes = rows.crossJoin(spark.range(400).toDF("seed")).select("seed", "seq", F.xxhash64("seed", "seq").alias("h")).collect()
    picks = Counter()
    for seed in range(400):
        picks.update(s for _, s in sorted((r.h, r.seq) for r in hashes if r.seed == seed)[:5])
    assert {r.seq for r in sm.uniform_samples(rows, 5, 7).collect()} == {s for _, s in sorted((r.h, r.seq) for r in hashes if r.seed == 7)[:5]}
    assert sum((picks[s] - 40) ** 2 / 40 for s in range(50)) < 85


def test_topics_are_complete_after_a_restart(spark, tmp_path):
    src = spark.read.parquet(f"{data_dir('sf0.001')}/movement_messages.parquet")
    topic = str(tmp_path / "topic")
    _feed(spark, src, F.unix_micros("msg_ts"), lambda s: msg.publish_stream(
        msg.encode_movements(msg.decode_movements(s)), msg.MOVEMENT_TOPIC, str(tmp_path / "c"), table=topic, available_now=True), str(tmp_path / "in"))
    sent = spark.read.parquet(topic)
    assert {(r.topic, len(r.key)) for r in sent.select("topic", "key").collect()} == {(msg.MOVEMENT_TOPIC, 8)}
    back = msg.decode_movements(sent.select(F.col("value").alias("msg_value")), keep=())
    want = msg.decode_movements(src, keep=()).withColumn("user_timestamp", F.date_trunc("second", "user_timestamp"))
    assert sorted(map(str, back.collect())) == sorted(map(str, want.collect()))
