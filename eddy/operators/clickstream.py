"""Clickstream summaries over decoded click rows (batch or streaming).

All functions take the typed click rows of ``sources.messages.decode_clicks`` and
are pure DataFrame transformations, so the same code serves a batch table and a
streaming query.  Every aggregation here is algebraic (count, min, max, min/max of
an ordering struct) and therefore combines map-side before the shuffle: a hot user
or a hot window is reduced per input partition first and never lands whole on one
task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eddy.functions.time import interval_micros, minutes_between, seconds_between, time_bucket
from eddy.operators.asof_join import last_before

SESSION_COLUMNS = ["user_id", "device", "session", "window_start", "window_end",
                   "event_count", "begin_navigation", "end_navigation",
                   "begin_session", "end_session", "duration"]


def session_label(user_id: Column, device: Column) -> Column:
    """``"<user_id> <first three characters of device>"``, null if either part is null."""
    return F.concat(user_id.cast("string"), F.lit(" "), F.substring(device, 1, 3))


def event_order(tiebreak: str = "client_event") -> Column:
    """Ordering key of a click: its time, then "tiebreak is not null" (nulls first), then the tiebreak."""
    return F.struct(F.col("client_timestamp").alias("t"), F.col(tiebreak).isNotNull().alias("nn"),
                    F.col(tiebreak).alias("e"))


def click_sessions(clicks: DataFrame, window: str = "10 minutes",
                   watermark: str | None = None, tiebreak: str = "client_event") -> DataFrame:
    """Per user, device and tumbling event-time window: count, first/last event and time.

    Rows are ordered by ``client_timestamp`` and then by ``tiebreak`` (nulls first),
    so the opening and closing events do not depend on arrival order.  A null
    ``user_id`` or ``device`` forms its own group; rows with a null time drop out.
    ``duration`` is the span in minutes rounded half up to two places.

    With ``watermark`` set, the input gets an event-time watermark, which lets a
    streaming query in append or update mode finalise windows and drop their state.
    """
    ts = F.col("client_timestamp")
    src = clicks.where(ts.isNotNull())
    if watermark:
        src = src.withWatermark("client_timestamp", watermark)
    order = event_order(tiebreak)
    grouped = (src.groupBy("user_id", "device", F.window(ts, window).alias("w"))
               .agg(F.count("user_id").alias("event_count"),
                    F.min(order).alias("first"), F.max(order).alias("last")))
    return grouped.select("user_id", "device", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                          "event_count", "first", "last").select(*_session_columns())


def _session_columns() -> list[Column]:
    """``SESSION_COLUMNS`` from a group's window, count and first and last ``event_order``."""
    return [F.col("user_id"), F.col("device"), session_label(F.col("user_id"), F.col("device")).alias("session"),
            F.col("window_start"), F.col("window_end"), F.col("event_count"),
            F.col("first.e").alias("begin_navigation"), F.col("last.e").alias("end_navigation"),
            F.col("first.t").alias("begin_session"), F.col("last.t").alias("end_session"),
            minutes_between(F.col("first.t"), F.col("last.t")).alias("duration")]


def with_lateness(clicks: DataFrame, window: str = "10 minutes", allowed: str = "10 minutes") -> DataFrame:
    """Timed clicks with their window and ``late``: received more than ``allowed`` after its end."""
    w = F.window("client_timestamp", window)
    rows = clicks.where(F.col("client_timestamp").isNotNull()).withColumn("_w", w)
    return rows.withColumns({"window_start": F.col("_w.start"), "window_end": F.col("_w.end"),
                             "late": F.col("msg_ts") > F.col("_w.end") + F.expr(f"INTERVAL {allowed}")}).drop("_w")


def corrected_sessions(known: DataFrame, clicks: DataFrame) -> DataFrame:
    """All versions of the session summaries in ``known``, brought up to date with new clicks.

    ``known`` has ``SESSION_COLUMNS``, ``late_events`` and ``version``; ``clicks`` come from
    ``with_lateness`` and in broker-time order.  Clicks in time complete the first version,
    which is final ten minutes after its window.  Late ones leave it as it is and make a new
    version, which covers all clicks so far.
    """
    group = ["user_id", "device", "window_start", "window_end"]
    end = lambda time, event: F.struct(F.col(time).alias("t"), F.col(event).isNotNull().alias("nn"), F.col(event).alias("e"))
    newest = known.groupBy(*group).agg(F.max_by(F.struct(
        "event_count", end("begin_session", "begin_navigation").alias("first"), end("end_session", "end_navigation").alias("last"),
        "late_events", "version"), "version").alias("_v")).select(*group, "_v.*")
    added = clicks.groupBy(*group, "late").agg(
        F.count("user_id").alias("event_count"), F.min(event_order()).alias("first"), F.max(event_order()).alias("last"),
        F.count(F.when(F.col("late"), 1)).alias("late_events"), F.max(F.when(~F.col("late"), 1)).alias("version"))

    def summed(where: Column) -> list[Column]:
        of = lambda name: F.when(where, F.col(name))
        return [F.sum(of("event_count")).alias("event_count"), F.min(of("first")).alias("first"), F.max(of("last")).alias("last"),
                F.sum(of("late_events")).alias("late_events")]

    on_time = ~F.coalesce("late", F.lit(False))
    version = F.coalesce(F.max("version"), F.lit(0))
    merged = newest.unionByName(added, allowMissingColumns=True).groupBy(*group).agg(
        F.when(F.bool_or(~F.col("late")), F.struct(*summed(on_time), version.alias("version"))).alias("_first"),
        F.when(F.bool_or("late"), F.struct(*summed(F.lit(True)), (version + 1).alias("version"))).alias("_next"))
    issued = merged.select(*group, F.explode(F.array_compact(F.array("_first", "_next"))).alias("_v")).select(*group, "_v.*")
    issued = issued.select(*_session_columns(), "late_events", "version")
    # a first version that is still growing replaces itself
    values = [c for c in issued.columns if c not in (*group, "version")]
    both = known.withColumn("_new", F.lit(0)).unionByName(issued.withColumn("_new", F.lit(1)))
    return both.groupBy(*group, "version").agg(F.max_by(F.struct(*values), "_new").alias("_v")).select(
        *group, "version", "_v.*").select(issued.columns)


def click_visits(clicks: DataFrame, pause: str = "10 minutes", bucket: str = "1 hour") -> DataFrame:
    """Visits: the clicks of a user on a device, up to a pause longer than ``pause``.

    A null device is a device of its own; rows without a user or a time drop out.  Events
    are ordered as in ``click_sessions``, so arrival order does not matter and a late click
    can join two visits.  A batch first merges clicks within each ``bucket`` of time and
    then what is left of them, so a user with most of the clicks is spread over many tasks.
    A stream merges in one step, in its state.
    """
    rows = clicks.where(F.col("user_id").isNotNull() & F.col("client_timestamp").isNotNull())
    keys, count = ["user_id", "device"], F.count(F.lit(1))
    first, last = F.min(event_order()).alias("first"), F.max(event_order()).alias("last")
    if rows.isStreaming:
        visits = rows.groupBy(*keys, F.session_window("client_timestamp", pause)).agg(count.alias("event_count"), first, last)
    else:
        parts = rows.groupBy(*keys, time_bucket(F.col("client_timestamp"), bucket).alias("_bucket"),
                             F.session_window("client_timestamp", pause)).agg(count.alias("event_count"), first, last)
        parts = parts.select(*keys, "event_count", "first", "last", F.col("first.t").alias("_start"))
        span = F.unix_micros("last.t") - F.unix_micros("first.t") + interval_micros(pause)
        reach = F.make_interval(secs=(span.cast("decimal(18,0)") / 1_000_000).cast("decimal(18,6)"))
        visits = parts.groupBy(*keys, F.session_window("_start", reach)).agg(
            F.sum("event_count").alias("event_count"), F.min("first").alias("first"), F.max("last").alias("last"))
    return visits.select(
        *keys, F.col("first.t").alias("visit_start"), F.col("last.t").alias("visit_end"), "event_count",
        F.col("first.e").alias("begin_navigation"), F.col("last.e").alias("end_navigation"),
        minutes_between(F.col("first.t"), F.col("last.t")).alias("duration"))


def with_user_segment(clicks: DataFrame, movements: DataFrame) -> DataFrame:
    """Each click with the segment and location that its user had last reported by then.

    Adds ``segment``, ``movement_location`` and ``user_timestamp``, all null if the user had
    reported nothing.  Of movements at the same time the one that the broker got last
    counts.  ``movements`` must carry the message columns.
    """
    ties = ("msg_ts", "topic_partition", "msg_offset")
    found = last_before(clicks, movements, ["user_id"], "client_timestamp", "user_timestamp", ties)
    return found.select(*clicks.columns, F.col("match.segment").alias("segment"),
                        F.col("match.location").alias("movement_location"), F.col("match._at").alias("user_timestamp"))


def clicks_per_window(clicks: DataFrame, window: str = "10 minutes") -> DataFrame:
    """Clicks per tumbling window, location and event; values compared exactly."""
    ts = F.col("client_timestamp")
    return (clicks.where(ts.isNotNull())
            .groupBy(F.window(ts, window).alias("w"), "click_location", "client_event")
            .agg(F.count(F.lit(1)).alias("clicks"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "click_location", "client_event", "clicks"))


def active_users_per_window(clicks: DataFrame, window: str = "10 minutes") -> DataFrame:
    """Exact distinct non-null users per tumbling window."""
    ts = F.col("client_timestamp")
    return (clicks.where(ts.isNotNull())
            .groupBy(F.window(ts, window).alias("w"))
            .agg(F.count_distinct("user_id").alias("active_users"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "active_users"))


def approx_active_users_per_window(clicks: DataFrame, window: str = "10 minutes",
                                   rsd: float = 0.02) -> DataFrame:
    """Distinct users per window from a fixed-size HyperLogLog++ sketch.

    Each window keeps one sketch of about ``(1.04 / rsd)^2`` registers whatever the
    number of users, and sketches merge across partitions and micro-batches.
    """
    ts = F.col("client_timestamp")
    return (clicks.where(ts.isNotNull())
            .groupBy(F.window(ts, window).alias("w"))
            .agg(F.approx_count_distinct("user_id", rsd).alias("approx_users"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "approx_users"))


def top_users_by_clicks(clicks: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with most clicks; ties by user id; rank 1..k without gaps.

    The per-user counts combine map-side; the top-k is a bounded
    ``TakeOrderedAndProject`` so no global sort of all users happens.
    """
    counts = (clicks.where(F.col("user_id").isNotNull())
              .groupBy("user_id").agg(F.count(F.lit(1)).alias("clicks")))
    top = counts.orderBy(F.desc("clicks"), F.asc("user_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("clicks"), F.asc("user_id")))
    return top.select(rank.cast("int").alias("rank"), "user_id", "clicks")


def session_navigation_paths(sessions: DataFrame) -> DataFrame:
    """How many session windows begin and end with each pair of events."""
    return (sessions.groupBy("begin_navigation", "end_navigation")
            .agg(F.count(F.lit(1)).alias("sessions")))


def session_duration_by_device(sessions: DataFrame) -> DataFrame:
    """Number, mean and longest duration of session windows per device."""
    return (sessions.groupBy("device")
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.avg("duration").alias("avg_duration"),
                 F.max("duration").alias("max_duration")))


def segment_engagement(visits: DataFrame, movements: DataFrame) -> DataFrame:
    """Users, visits, clicks and mean visit length per day and segment.

    A visit belongs to the day it starts on and to the segment that its user had last
    reported by then.  ``movements`` must carry the message columns.
    """
    ties = ("msg_ts", "topic_partition", "msg_offset")
    found = last_before(visits, movements, ["user_id"], "visit_start", "user_timestamp", ties, bucket="1 day")
    return found.groupBy(F.to_date("visit_start").alias("day"), F.col("match.segment").alias("segment")).agg(
        F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("visits"),
        F.sum("event_count").alias("clicks"), F.avg("duration").alias("avg_visit_minutes"))


def user_retention(clicks: DataFrame) -> DataFrame:
    """How many users of each first day are active again so many days later.

    Clicks are reduced to the active days of a user before the shuffle, so a user with many
    clicks weighs no more than the days of the calendar.
    """
    day = F.to_date("client_timestamp")
    active = clicks.where(F.col("user_id").isNotNull() & F.col("client_timestamp").isNotNull()).select(
        "user_id", day.alias("day")).distinct()
    first = F.min("day").over(Window.partitionBy("user_id"))
    counts = active.withColumn("first_day", first).groupBy(
        "first_day", F.datediff("day", "first_day").alias("days_after")).agg(F.count(F.lit(1)).alias("active_users"))
    cohort = F.max(F.when(F.col("days_after") == 0, F.col("active_users"))).over(Window.partitionBy("first_day"))
    return counts.select("first_day", "days_after", cohort.alias("cohort_users"), "active_users",
                         (F.col("active_users") / cohort).alias("share"))


def movement_segment_counts(movements: DataFrame) -> DataFrame:
    """Movements and distinct moving users per segment and location."""
    return (movements.groupBy("segment", "location")
            .agg(F.count(F.lit(1)).alias("movements"),
                 F.count_distinct("user_id").alias("users")))


def click_delivery_lag(clicks: DataFrame, window: str = "10 minutes",
                       allowed_delay_seconds: float = 600.0) -> DataFrame:
    """Per event-time window: clicks, clicks later than the watermark delay, worst lag.

    ``clicks`` must carry ``msg_ts`` (broker time) next to the decoded fields.
    """
    ts = F.col("client_timestamp")
    lag = seconds_between(ts, F.col("msg_ts"))
    return (clicks.where(ts.isNotNull())
            .select(F.window(ts, window).alias("w"), lag.alias("lag"))
            .groupBy("w")
            .agg(F.count(F.lit(1)).alias("clicks"),
                 F.count(F.when(F.col("lag") > allowed_delay_seconds, 1)).alias("late_clicks"),
                 F.max("lag").alias("max_lag_seconds"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "clicks", "late_clicks", "max_lag_seconds"))
