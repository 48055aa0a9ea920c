"""How long users stay in one segment and location, from a stream of their movements.

A movement says where a user is from then on.  A stay lasts until the user's next movement
to another place, or ends ``SILENCE`` after the last one if nothing more is heard.  For each
user the state holds the open stay and the movements that are too recent to be in their
final order; both go when the user has fallen silent.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

#: A stay ends so long after its last movement if no other follows (microseconds).
SILENCE = 24 * 3_600_000_000
#: How late a movement may arrive.
LATENESS = "2 hours"
#: Spark drops rows at the watermark itself, so the watermark is kept so much behind (microseconds).
MARGIN = 1_000_000

STAY_SCHEMA = "user_id int, segment string, location string, started long, ended long, timed_out boolean"


def follow(stay: tuple | None, movements: list[tuple], reached: int) -> tuple[tuple | None, list[tuple]]:
    """Go on from the open ``stay`` ``(location, segment, started, last)`` with later ``movements``.

    ``movements`` are sorted ``(at, location, segment)``, and all up to the time ``reached`` are
    known.  Gives the stay that is then open and the ended ones with their end and ``timed_out``.
    """
    ended = []
    for at, location, segment in movements:
        if stay and at - stay[3] > SILENCE:
            ended.append((*stay[:3], stay[3] + SILENCE, True))
            stay = None
        if stay and stay[:2] == (location, segment):
            stay = (*stay[:3], at)
            continue
        if stay:
            ended.append((*stay[:3], at, False))
        stay = (location, segment, at, at)
    if stay and stay[3] + SILENCE <= reached:
        ended.append((*stay[:3], stay[3] + SILENCE, True))
        stay = None
    return stay, ended


def movement_order(row: tuple) -> tuple:
    at, location, segment = row
    return at, location is not None, location or "", segment is not None, segment or ""


class _StayTracker(StatefulProcessor):
    """Keeps one user's open stay and recent movements, and a timer for what comes next."""

    def init(self, handle) -> None:
        self.handle = handle
        self.recent = handle.getListState("recent", "at long, location string, segment string")
        self.stay = handle.getValueState("stay", "location string, segment string, started long, last long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        yield from self._advance(key, {(r.at, r.location, r.segment) for r in rows}, timerValues)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        yield from self._advance(key, set(), timerValues, expiredTimerInfo.getExpiryTimeInMs())

    def _advance(self, key, arrived: set, times, fired: int | None = None) -> Iterator[Row]:
        reached = times.getCurrentWatermarkInMs() * 1000 + MARGIN
        stored = {tuple(r) for r in self.recent.get()}
        known = sorted(arrived | stored, key=movement_order)
        ready = [r for r in known if r[0] <= reached]
        waiting = known[len(ready):]
        before = self.stay.get()
        stay, ended = follow(before, ready, reached)

        # each access to the state is a call to the JVM, so only what has changed is written
        if set(waiting) != stored:
            self.recent.put(waiting) if waiting else self.recent.clear()
        if stay != before:
            self.stay.update(stay) if stay else self.stay.clear()
        due = [r[0] for r in waiting[:1]] + ([stay[3] + SILENCE] if stay else [])
        # a timer fires when the watermark has passed it, and Spark deletes it then
        wanted = {-(-(min(due) - MARGIN) // 1000) - 1} if due else set()
        active = set(self.handle.listTimers()) - {fired}
        for timer in active - wanted:
            self.handle.deleteTimer(timer)
        for timer in wanted - active:
            self.handle.registerTimer(timer)
        for location, segment, started, end, timed_out in ended:
            yield Row(user_id=key[0], segment=segment, location=location, started=started, ended=end, timed_out=timed_out)

    def close(self) -> None:
        pass


def segment_stays(movements: DataFrame) -> DataFrame:
    """Ended stays of a movement stream: ``started_at``, ``ended_at``, ``dwell_minutes`` and ``timed_out``.

    Movements without a user, ahead of their broker time, or more than ``LATENESS`` behind it
    do not count; ``movements`` must carry ``msg_ts``.  Null places are places of their own,
    and repeated movements change nothing.  The state needs the RocksDB store.
    """
    usable = F.col("user_timestamp").between(F.col("msg_ts") - F.expr(f"INTERVAL {LATENESS}"), F.col("msg_ts"))
    rows = movements.where(F.col("user_id").isNotNull() & usable).withWatermark("user_timestamp", f"{LATENESS} {MARGIN} microseconds")
    stays = rows.select("user_id", F.unix_micros("user_timestamp").alias("at"), "location", "segment", "user_timestamp").groupBy(
        "user_id").transformWithState(_StayTracker(), STAY_SCHEMA, "append", "eventTime")
    return stays.select("user_id", "segment", "location", F.timestamp_micros("started").alias("started_at"),
                        F.timestamp_micros("ended").alias("ended_at"),
                        ((F.col("ended") - F.col("started")) / 60_000_000).alias("dwell_minutes"), "timed_out")
