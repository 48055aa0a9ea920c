"""Event-time helpers shared by the windowed jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def window_bounds(ts: Column | str, size: str = "10 minutes") -> list[Column]:
    """``window_start`` and ``window_end`` of the tumbling, epoch-aligned window of ``ts``."""
    w = F.window(ts, size)
    return [w.start.alias("window_start"), w.end.alias("window_end")]


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds, with microsecond fractions."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)


def minutes_between(start: Column, end: Column, places: int = 2) -> Column:
    """``end - start`` in minutes, rounded half up to ``places`` decimals (65 s -> 1.08)."""
    micros = (F.unix_micros(end) - F.unix_micros(start)).cast("decimal(20,0)")
    return F.round(micros / F.lit(60_000_000), places).cast("double")


def calendar_days(start: Column, end: Column) -> Column:
    """Calendar days from the date of ``start`` to the date of ``end`` (23:59 -> 00:01 is 1)."""
    return F.datediff(F.to_date(end), F.to_date(start))


def interval_micros(text: str) -> int:
    """Length of a simple interval such as ``"1 hour"`` or ``"10 minutes"`` in microseconds."""
    amount, unit = text.split()
    unit = unit.lower().rstrip("s")
    scale = {"microsecond": 1, "millisecond": 1_000, "second": 1_000_000,
             "minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000}[unit]
    return int(float(amount) * scale)


def time_bucket(ts: Column, width: str) -> Column:
    """Number of the epoch-aligned time bucket of ``width`` that ``ts`` lies in."""
    return F.floor(F.unix_micros(ts) / F.lit(interval_micros(width))).cast("bigint")
