"""Structured Streaming jobs: the monitors that keep results current as data arrives.

Every job takes a streaming DataFrame (from Kafka, a folder of files, or any other
source), a sink folder and a checkpoint folder, and returns the started
``StreamingQuery``.  Checkpoints record source offsets and operator state, so a
restarted query resumes after the last committed micro-batch: nothing is lost and
nothing is counted twice.  Sinks are written per micro-batch in a way that is
safe to repeat (a replayed batch overwrites its own output).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eddy.operators import bloom as bl
from eddy.operators import clickstream as cs
from eddy.operators import listings as ls
from eddy.operators import median as md
from eddy.operators import ngrams as ng
from eddy.operators import summaries as sm
from eddy.operators.click_history import load_clicks
from eddy.operators.dwell import segment_stays
from eddy.operators.interval_join import clicks_after_movements
from eddy.sources import messages as msg
from eddy.sources.merge_table import MergeTable, key_part


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


def _overwrite_each_batch(path: str):
    """foreachBatch sink that replaces the whole result table (complete mode)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def _append_updates(path: str):
    """foreachBatch sink that stores each batch's updated rows under its batch id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}"))
    return write


def _once(write):
    """foreachBatch sink that keeps the batch while ``write`` reads it several times."""
    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write(batch, batch_id)
        batch.unpersist()
    return run


def to_console(result: DataFrame, output_mode: str = "complete", truncate: bool = False,
               num_rows: int = 20) -> StreamingQuery:
    """Print every micro-batch of a streaming result (for watching a job by hand)."""
    return (result.writeStream.outputMode(output_mode).format("console")
            .option("truncate", str(truncate).lower()).option("numRows", num_rows).start())


# --------------------------------------------------------------------------- clicks

def click_session_monitor(messages: DataFrame, sink: str, checkpoint: str,
                          available_now: bool = False) -> StreamingQuery:
    """Decode click messages and keep the full session summary in ``sink`` (complete mode).

    Complete mode re-emits every window after each micro-batch and keeps late rows,
    so after the last message ``sink`` equals the batch summary over all messages.
    Its state grows with the number of windows; use ``click_sessions_append`` for
    unbounded runs.
    """
    sessions = cs.click_sessions(msg.decode_clicks(messages), watermark="10 minutes")
    writer = (sessions.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_overwrite_each_batch(sink)))
    return _trigger(writer, available_now).start()


def click_sessions_append(messages: DataFrame, sink: str, checkpoint: str,
                          watermark: str = "10 minutes",
                          available_now: bool = False) -> StreamingQuery:
    """Emit each session window once, when the watermark passes its end (append mode).

    Rows arriving after their window closed are dropped; state for closed windows
    is evicted, so memory stays bounded on an endless stream.  Clicks whose clock runs
    ahead are left to ``fast_clock_clicks``: they would close all other windows.
    """
    clicks, _ = msg.split_fast_clocks(msg.decode_clicks(messages, keep=("msg_ts",)), "client_timestamp")
    sessions = cs.click_sessions(clicks, watermark=watermark)
    writer = (sessions.writeStream.outputMode("append").format("parquet")
              .option("path", sink).option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()


def fast_clock_clicks(messages: DataFrame, sink: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Store the clicks that the windowed streams set aside because their clock runs ahead."""
    _, ahead = msg.split_fast_clocks(msg.decode_clicks(messages, keep=("topic_partition", "msg_offset", "msg_ts")), "client_timestamp")
    writer = ahead.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def fast_clock_movements(messages: DataFrame, sink: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Store the movements that the stream join sets aside because their clock runs ahead."""
    _, ahead = msg.split_fast_clocks(msg.decode_movements(messages, keep=("topic_partition", "msg_offset", "msg_ts")), "user_timestamp")
    writer = ahead.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def clicks_after_movements_stream(movement_messages: DataFrame, click_messages: DataFrame,
                                  sink: str, checkpoint: str, within: str = "1 hour",
                                  movement_watermark: str = "2 hours",
                                  click_watermark: str = "1 hour",
                                  available_now: bool = False) -> StreamingQuery:
    """Stream-stream interval join of movements and clicks, each pair emitted once.

    With both watermarks and the range condition on event time, Spark drops a click
    from state once the watermark passes it and a movement once it passes the
    movement time plus ``within``.  Rows whose clock runs ahead are left out, as in
    ``click_sessions_append``.
    """
    moves, _ = msg.split_fast_clocks(msg.decode_movements(movement_messages, keep=("msg_ts",)), "user_timestamp")
    clicks, _ = msg.split_fast_clocks(msg.decode_clicks(click_messages, keep=("msg_ts",)), "client_timestamp")
    moves = moves.withWatermark("user_timestamp", movement_watermark)
    clicks = clicks.withWatermark("client_timestamp", click_watermark)
    pairs = clicks_after_movements(moves, clicks, within)
    writer = (pairs.writeStream.outputMode("append").format("parquet")
              .option("path", sink).option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()


def click_visit_monitor(messages: DataFrame, sink: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Keep all visits in ``sink`` (complete mode), so that a late click can still join two of them."""
    visits = cs.click_visits(msg.decode_clicks(messages))
    writer = (visits.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(_overwrite_each_batch(sink)))
    return _trigger(writer, available_now).start()


def session_versions(spark: SparkSession, sink: str) -> MergeTable:
    """All versions of the session summaries that ``late_click_corrections`` has issued, by window day."""
    schema = ("user_id int, device string, session string, window_start timestamp, window_end timestamp, event_count long, "
              "begin_navigation string, end_navigation string, begin_session timestamp, end_session timestamp, duration double, "
              "late_events long, version int")
    return MergeTable(spark, f"{sink}/sessions", schema, F.unix_date(F.to_date("window_start")))


def latest_sessions(spark: SparkSession, sink: str) -> DataFrame:
    """The latest version of each session summary."""
    rows = session_versions(spark, sink).rows()
    newest = F.max_by(F.struct(*rows.columns), "version")
    return rows.groupBy("user_id", "device", "window_start").agg(newest.alias("_v")).select("_v.*")


def late_click_corrections(messages: DataFrame, sink: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Session summaries that late clicks correct, in a new version each time.

    Clicks that arrive more than ten minutes after their window also go to ``<sink>/late``.
    Only the days that a batch has clicks of are written again.  Messages must arrive in
    the order of their broker time.
    """
    table = session_versions(messages.sparkSession, sink)

    def write(batch: DataFrame, batch_id: int) -> None:
        _append_updates(f"{sink}/late")(batch.where("late"), batch_id)
        table.merge(batch, cs.corrected_sessions, batch_id)

    clicks = cs.with_lateness(msg.decode_clicks(messages, keep=("topic_partition", "msg_offset", "msg_ts")))
    writer = clicks.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_once(write))
    return _trigger(writer, available_now).start()


def click_history_monitor(messages: DataFrame, path: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Merge arriving click messages into the history table below ``path``."""
    writer = (messages.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: load_clicks(batch, path, batch_id)))
    return _trigger(writer, available_now).start()


def segment_dwell_monitor(messages: DataFrame, sink: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Emit each stay of a user in a segment and location once, when it has ended.

    Spark cannot continue a checkpoint whose state was kept by ``transformWithStateInPandas``;
    read the topic again with a new checkpoint and sink then.
    """
    spark = messages.sparkSession
    stays = segment_stays(msg.decode_movements(messages, keep=("msg_ts",)))
    writer = (stays.writeStream.outputMode("append").format("parquet")
              .option("path", sink).option("checkpointLocation", checkpoint))
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    spark.conf.set(provider, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        return _trigger(writer, available_now).start()
    finally:
        spark.conf.set(provider, before)


# --------------------------------------------------------------------------- readings

def _keyed_table(spark: SparkSession, path: str, values: str) -> MergeTable:
    return MergeTable(spark, path, f"stream_key string, {values}", key_part("stream_key"))


def current_summaries(spark: SparkSession, sink: str) -> MergeTable:
    """The table that ``reading_summary_monitor`` keeps: one row per key."""
    return _keyed_table(spark, sink, "minimum double, mean double, n long")


def reading_summary_monitor(readings: DataFrame, sink: str, checkpoint: str,
                            available_now: bool = False) -> StreamingQuery:
    """Per-key minimum, mean and count; each batch replaces the rows of the keys it updated."""
    table = current_summaries(readings.sparkSession, sink)
    replaced = lambda old, new: new.unionByName(old.join(new, "stream_key", "left_anti"))
    writer = (sm.stream_summary(readings).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(_once(lambda batch, batch_id: table.merge(batch, replaced, batch_id))))
    return _trigger(writer, available_now).start()


def current_medians(spark: SparkSession, sink: str) -> MergeTable:
    """The estimates that ``median_estimate_monitor`` carries on: one row per key."""
    return _keyed_table(spark, f"{sink}/state", "median_estimate double, n long")


def median_estimate_monitor(readings: DataFrame, sink: str, checkpoint: str, rate: float = 1.0,
                            available_now: bool = False) -> StreamingQuery:
    """Carry the per-key median estimate across micro-batches.

    Each micro-batch is sorted by key and ``seq`` and goes on from the stored estimates, so the
    result equals the batch fold when batches arrive in ``seq`` order.  Only the parts of the
    state that have new rows are written again.  The updated keys of each batch go to
    ``<sink>/updates``.
    """
    table = current_medians(readings.sparkSession, sink)

    def write(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, lambda old, new: md.median_estimate(new, rate, start=old), batch_id)
        updated = table.rows().join(batch.select("stream_key").distinct(), "stream_key", "left_semi")
        _append_updates(f"{sink}/updates")(updated, batch_id)

    writer = (readings.select("stream_key", "seq", "value").writeStream
              .option("checkpointLocation", checkpoint).foreachBatch(_once(write)))
    return _trigger(writer, available_now).start()


def current_samples(spark: SparkSession, sink: str) -> MergeTable:
    """The samples that ``reading_sample_monitor`` keeps."""
    return MergeTable(spark, sink, "seq long, stream_key string, value double, emitted_at timestamp, n long", key_part("stream_key"))


def reading_sample_monitor(readings: DataFrame, sink: str, checkpoint: str, size: int = 100, seed: int = 42,
                           available_now: bool = False) -> StreamingQuery:
    """Keep a uniform sample of ``size`` readings per key, brought up to date by each batch."""
    table = current_samples(readings.sparkSession, sink)

    def write(batch: DataFrame, batch_id: int) -> None:
        table.merge(sm.uniform_samples(batch, size, seed), lambda old, new: sm.merged_samples(old, new, size, seed), batch_id)

    writer = readings.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_once(write))
    return _trigger(writer, available_now).start()


# --------------------------------------------------------------------------- text

def top_ngrams_monitor(pages: DataFrame, sink: str, checkpoint: str, n: int = 3, k: int = 10,
                       available_now: bool = False) -> StreamingQuery:
    """Running n-gram counts over arriving pages; the top ``k`` is rewritten after each batch.

    The counts live in checkpointed state, so a restart does not count a page twice.
    Spark keeps only the ``k`` best rows of the sorted, limited aggregate for the sink.
    """
    counts = ng.count_ngrams(ng.page_ngrams(pages, n))
    top = counts.orderBy(F.desc("count"), F.asc("ngram")).limit(k)

    def write(batch: DataFrame, batch_id: int) -> None:
        rank = F.row_number().over(Window.orderBy(F.desc("count"), F.asc("ngram")))
        (batch.select(rank.cast("int").alias("rank"), "ngram", "count")
         .write.mode("overwrite").parquet(sink))

    writer = (top.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(write))
    return _trigger(writer, available_now).start()


# --------------------------------------------------------------------------- membership

def bloom_probe_monitor(bloom: bl.BloomFilter, probes: DataFrame, sink: str, checkpoint: str,
                        available_now: bool = False) -> StreamingQuery:
    """Check arriving probe rows against a fixed filter; each row is emitted once."""
    flagged = bl.probe(bloom, probes).select("entry_id", "item", "might_contain")
    writer = (flagged.writeStream.outputMode("append").format("parquet")
              .option("path", sink).option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()


def bloom_build_monitor(items: DataFrame, sink: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Add arriving items to a stored filter of fixed size (see ``bloom.growing``)."""
    writer = (items.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(_once(lambda batch, batch_id: bl.grow(sink, batch, batch_id))))
    return _trigger(writer, available_now).start()


def new_item_monitor(entries: DataFrame, sink: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Pass on each entry whose item was not seen before, in ``<sink>/new``.

    Earlier items are remembered only in a filter that grows with the stream, below
    ``<sink>/seen``.  So no item is passed on twice, and few new ones are taken for old.
    Batches must arrive in the order of ``added_at``; within a batch the first entry counts.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark, columns = batch.sparkSession, batch.columns
        first = F.min_by(F.struct(*columns), F.struct("added_at", "entry_id"))
        items = batch.where(F.col("item").isNotNull()).groupBy(F.col("item").alias("_item")).agg(first.alias("_e")).select("_e.*")
        new = bl.probe(bl.growing(spark, f"{sink}/seen", before=batch_id), items).where(~F.col("might_contain"))
        _append_updates(f"{sink}/new")(new.select(*columns), batch_id)
        bl.grow(f"{sink}/seen", items, batch_id)

    writer = entries.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_once(write))
    return _trigger(writer, available_now).start()


# --------------------------------------------------------------------------- listings

def listing_count_monitor(rows: DataFrame, sink: str, checkpoint: str,
                          column: str = "platform", value: str = "AIRBNB",
                          available_now: bool = False) -> StreamingQuery:
    """Running count of matching listing rows, rewritten after each batch."""
    counts = ls.count_matching(rows, column, value)
    writer = (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(_overwrite_each_batch(sink)))
    return _trigger(writer, available_now).start()
