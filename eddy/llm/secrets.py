"""Secrets in texts: known credential forms, and strings that look random.

Three patterns find assigned passwords, access keys and hexadecimal keys.  A fourth
search takes every long run of token characters as a candidate and measures its Shannon
entropy in a sliding window.  The window's character counts are updated as it moves: one
character enters, one leaves, and only their terms of the sum change.  Each character
class has its own threshold, and an allow-list drops identifiers that look random but
are public.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.llm.spans import labelled, match_spans, spans_text

ASSIGNED = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
            r"""([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_KEY = r"[0-9a-f]{24,}"
#: Long runs of token characters; a run is taken whole.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"

#: Smallest entropy in bits of some window that marks a string as random, by class.
HEX_BITS = 3.0
TOKEN_BITS = 3.7

#: UUIDs, labelled digests, alphabet runs and documentation examples are no secrets.
ALLOWED = (r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$|^(md5|sha[0-9]{1,3})[-=_]"
           r"|0123456789|abcdefghij|example")


def window_entropy(candidate: Column, alphabet: str, window: int) -> Column:
    """Largest Shannon entropy in bits of any ``window`` neighbouring characters.

    The state holds the count of every character of ``alphabet`` and the sum of
    ``count * log2(count)``; each step changes two counts.
    """
    chars = F.filter(F.split(candidate, ""), lambda c: c != "")
    leaving = F.concat(F.array_repeat(F.lit(""), window), chars)
    moves = F.zip_with(chars, F.slice(leaving, F.lit(1), F.size(chars)),
                       lambda new, old: F.struct(F.instr(F.lit(alphabet), new).alias("new"),
                                                 F.when(old == "", 0).otherwise(
                                                     F.instr(F.lit(alphabet), old)).alias("old")))

    def term(count: Column) -> Column:
        return F.when(count > 1, count * F.log2(count.cast("double"))).otherwise(F.lit(0.0))

    start = F.struct(F.array_repeat(F.lit(0), len(alphabet)).alias("counts"), F.lit(0.0).alias("sum"),
                     F.lit(0).alias("seen"), F.lit(0.0).alias("best"))

    def step(state: Column, move: Column) -> Column:
        new, old, counts = move["new"], move["old"], state["counts"]
        gained = F.element_at(counts, new)
        total = state["sum"] + F.when(new == old, 0.0).otherwise(
            term(gained + 1) - term(gained)
            + F.when(old > 0, term(F.element_at(counts, F.greatest(old, F.lit(1))) - 1)
                     - term(F.element_at(counts, F.greatest(old, F.lit(1))))).otherwise(0.0))
        updated = F.transform(counts, lambda n, i: n + (i + 1 == new).cast("int") - (i + 1 == old).cast("int"))
        seen = state["seen"] + 1
        entropy = F.when(seen >= window, F.lit(math.log2(window)) - total / window).otherwise(0.0)
        return F.struct(updated.alias("counts"), total.alias("sum"), seen.alias("seen"),
                        F.greatest(state["best"], entropy).alias("best"))

    return F.aggregate(moves, start, step)["best"]


def looks_random(candidate: Column, window: int = 20) -> Column:
    """True for strings with a high-entropy window that are not on the allow-list."""
    hex_digits = "0123456789abcdefABCDEF"
    token = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
    mixed = candidate.rlike("[0-9]") & candidate.rlike("[A-Za-z]")
    bits = F.when(candidate.rlike("^[0-9a-fA-F]+$"),
                  window_entropy(candidate, hex_digits, window) - HEX_BITS).otherwise(
        window_entropy(candidate, token, window) - TOKEN_BITS)
    return F.when(mixed & ~candidate.rlike(ALLOWED), bits >= 0).otherwise(False)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its secrets.

    Columns: the id, ``assigned``, ``access``, ``hex`` and ``random``, each an array of
    spans ``(start, end, text, before)``.  Null and empty texts give empty arrays;
    repeated rows give repeated results; other columns of ``docs`` are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(
        F.col(id_col),
        match_spans(text, ASSIGNED, lambda m: F.length(F.regexp_extract(m, ASSIGNED, 2)) >= 6).alias("assigned"),
        match_spans(text, ACCESS_KEY).alias("access"),
        match_spans(text, HEX_KEY).alias("hex"),
        match_spans(text, CANDIDATE, looks_random).alias("random"))


def secret_digests(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Counts, a digest of the pattern matches and the list of all spans, by start."""
    base = F.array_sort(F.concat(labelled(F.col("assigned"), "assign", 0), labelled(F.col("access"), "access", 1),
                                 labelled(F.col("hex"), "hex", 2)))
    every = F.array_sort(F.concat(F.col("base"), labelled(F.col("random"), "random", 3)))
    return found.withColumn("base", base).select(
        F.col(id_col), F.size("assigned").cast("long").alias("n_assign"), F.size("access").cast("long").alias("n_access"),
        F.size("hex").cast("long").alias("n_hex"), F.sha2(spans_text(F.col("base")), 256).alias("base_sha256"),
        spans_text(every).alias("spans"))
