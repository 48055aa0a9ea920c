"""Regular-expression matches with their positions, in built-in Spark functions only.

Spark returns the matches of a pattern but not where they are.  The pieces between the
matches (``split``) give the positions: a match starts where the pieces and matches
before it end.  Positions are in code points, the end is exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN_TYPE = "array<struct<start:int,end:int,text:string,before:string>>"

#: Characters of the text right before a match that are kept as its context.
CONTEXT_CHARS = 40


def match_spans(text: Column, pattern: str, keep: Callable[[Column], Column] | None = None) -> Column:
    """All leftmost non-overlapping matches of ``pattern`` as an array of spans.

    ``keep`` maps the matched string to a condition; matches that fail it are dropped
    and the search goes on behind them.  Texts without a match cost one scan.  A null
    text gives an empty array.
    """
    pieces = F.split(text, pattern, -1)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.slice(pieces, F.lit(1), F.size(matches))
    pairs = F.zip_with(gaps, matches, lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))
    start = F.struct(F.lit(0).alias("pos"), F.lit(None).cast(SPAN_TYPE).alias("found"))

    def step(state: Column, pair: Column) -> Column:
        begin = state["pos"] + F.length(pair["gap"])
        end = begin + F.length(pair["match"])
        span = F.array(F.struct(begin.alias("start"), end.alias("end"), pair["match"].alias("text"),
                                F.right(pair["gap"], F.lit(CONTEXT_CHARS)).alias("before")))
        found = F.concat(F.coalesce(state["found"], F.array().cast(SPAN_TYPE)), span)
        if keep is not None:
            found = F.when(keep(pair["match"]), found).otherwise(state["found"])
        return F.struct(end.alias("pos"), found.alias("found"))

    folded = F.aggregate(pairs, start, step)["found"]
    return F.coalesce(F.when(text.rlike(pattern), folded), F.array().cast(SPAN_TYPE))


def labelled(spans: Column, kind: str, rank: int) -> Column:
    """Spans as ``(start, rank, kind, end)``, which sorts by start and then by kind."""
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"),
                                                 F.lit(kind).alias("kind"), s["end"].alias("end")))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span in the given order, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
