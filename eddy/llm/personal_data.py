"""Personal data in texts: sure patterns, and weakly supervised judgement of unsure spans.

E-mail and IP addresses, card and phone numbers are found by pattern and checksum and are
always reported.  Two looser patterns propose further spans: groups of digits that may be
a phone or identity number, and e-mail addresses written out with "at" and "dot".

No labelled spans are needed.  Four labelers (format, gazetteer, context words, neighbours)
vote on every span or abstain.  Expectation-maximisation over the counts of their vote
patterns estimates how reliable each labeler is, and the resulting soft labels train a
naive Bayes classifier that decides about the unsure spans.
"""

from __future__ import annotations

import math
from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.llm.spans import labelled, match_spans, spans_text
from eddy.session import materialize

# "\G|(?<!...)" lets a match begin only where a run of its characters begins or the last
# match ended, which is where the leftmost match must begin; long runs cost one pass.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
NUMBER = r"(?<![0-9A-Za-z+._/-])\(?[0-9]{2,4}\)?(?:[ .-][0-9]{2,5}){2,4}(?![0-9A-Za-z_/-]|\.[0-9])"
WRITTEN = (r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]{2,64} ?(?:\(at\)|\[at\]| at ) ?[a-z0-9-]{2,64}"
           r" ?(?:\(dot\)|\[dot\]| dot ) ?[a-z]{2,10}(?![a-z0-9])")

_BYTE = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
VALID_IP = rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"

#: Kinds in report order; the first four are sure.
KINDS = ("email", "ip", "card", "phone", "number", "written")
SURE = 4
LABELERS = ("format", "gazetteer", "context", "neighbours")

WELL_FORMED = {
    "email": r"^[A-Za-z0-9][^@]*@[^@]*\.[A-Za-z]{2,}$",
    "ip": r"^(?!0)[0-9.]+$",
    "card": r"^[3-6][0-9]{3}([ -]?[0-9]{4}){3}[0-9]{0,3}$",
    "phone": r"^\+[1-9][0-9]{0,2}[ .-]?(\([0-9]{2,4}\)|[0-9]{2,4})([ .-]?[0-9]{2,4}){2,4}$",
    "number": r"^(\([2-9][0-9]{2}\)|[2-9][0-9]{2})[ .-][0-9]{3}[ .-][0-9]{4}$|^[0-9]{3}-[0-9]{2}-[0-9]{4}$",
    "written": r"(?i)[(\[]at[)\]]",
}
#: Common endings, issuer digits and calling codes that mark a span as real.
KNOWN = {
    "email": r"(?i)\.(com|org|net|edu|gov|info|io|co|de|fr|es|it|nl|uk|us|eu|ch|at|be|ca|au|br|jp|in)$",
    "ip": r"^(?!127\.|0\.|255\.|10\.|192\.168\.|169\.254\.)",
    "card": r"^(4|5[1-5]|2[2-7]|3[47]|6011|65|35)",
    "phone": r"^\+(1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])",
    "number": r"^\(?[2-9][0-9]{2}\)?[ .-][2-9]",
    "written": r"(?i)(com|org|net|edu|gov|info|io|de|fr|es|it|nl|uk|us|eu)$",
}
FOR = (r"(?i)\b(call|phone|tel|telephone|telefon|téléphone|teléfono|mobile|fax|contact|reach|e-?mail|mail|write|"
       r"card|visa|mastercard|credit|ssn|social security|passport|address|ip|host|from)\b[^a-z0-9]{0,4}(\w+\W{1,3}){0,2}$")
AGAINST = (r"(?i)\b(version|release|isbn|issn|doi|order|invoice|page|pages|pp|section|chapter|figure|table|lines?|"
           r"rfc|iso|model|part|part no|total|sum|between|years?)\b[^a-z0-9]{0,4}(\w+\W{1,3}){0,1}$")


def passes_luhn(digits: Column) -> Column:
    """The card checksum: every second digit from the right counts double, less 9 above 9."""
    each = F.filter(F.split(F.reverse(digits), ""), lambda c: c != "")
    parts = F.transform(each, lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(
        c.cast("int") * 2 - F.when(c.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(parts, F.lit(0), lambda total, x: total + x) % 10 == 0


def valid_card(text: Column) -> Column:
    digits = F.translate(text, " -", "")
    return F.when(F.length(digits).between(16, 19), passes_luhn(digits)).otherwise(False)


def digit_count(text: Column) -> Column:
    return F.length(F.regexp_replace(text, "[^0-9]", ""))


def votes(kind: str, span: Column) -> Column:
    """One vote of each labeler: 1 for personal data, -1 against, 0 to abstain."""
    text, before = span["text"], span["before"]
    sign = lambda test: F.when(test, 1).otherwise(-1)
    context = F.when(before.rlike(FOR), 1).when(before.rlike(AGAINST), -1).otherwise(0)
    neighbours = F.when(before.rlike(r"[$€£#=/:_]\s?$"), -1).when(before.rlike(r"(^|[\s(<\[\"'])$"), 1).otherwise(0)
    return F.array(sign(text.rlike(WELL_FORMED[kind])), sign(text.rlike(KNOWN[kind])), context, neighbours)


def find_spans(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The id and one array of spans for each kind."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(
        F.col(id_col),
        match_spans(text, EMAIL).alias("email"),
        match_spans(text, IP, lambda m: m.rlike(VALID_IP)).alias("ip"),
        match_spans(text, CARD, valid_card).alias("card"),
        match_spans(text, PHONE, lambda m: digit_count(m).between(8, 15)).alias("phone"),
        match_spans(text, NUMBER).alias("number"),
        match_spans(text, WRITTEN).alias("written"))


def features(kind: str, span: Column) -> Column:
    """The votes and the number of digits, as ``name=value`` strings."""
    cast = votes(kind, span)
    named = [F.concat(F.lit(f"{name}="), cast[i].cast("string")) for i, name in enumerate(LABELERS)]
    digits = F.least(F.floor(digit_count(span["text"]) / 2), F.lit(10))
    return F.array(F.lit(f"kind={kind}"), *named, F.concat(F.lit("digits="), digits.cast("string")))


def estimate_labels(patterns: list[tuple[tuple[str, ...], int]], turns: int = 50) -> list[float]:
    """Probability that a span of each pattern is personal data, by expectation-maximisation.

    ``patterns`` are ``(features, count)``.  Each labeler has its own chance of every vote
    for true and for false spans; each kind has its own share of true spans.
    """
    names = [f[1:1 + len(LABELERS)] for f, _ in patterns]
    belief = [min(0.9, max(0.1, 0.5 + 0.2 * sum(int(v.split("=")[1]) for v in vote))) for vote in names]
    for _ in range(turns):
        share, mass = defaultdict(lambda: [1.0, 1.0]), [1e-9, 1e-9]
        chance: dict[str, list[float]] = defaultdict(lambda: [0.1, 0.1])
        for (found, count), vote, p in zip(patterns, names, belief, strict=True):
            for side, weight in ((1, p * count), (0, (1 - p) * count)):
                share[found[0]][side] += weight
                mass[side] += weight
                for v in vote:
                    chance[v][side] += weight
        belief = []
        for (found, _), vote in zip(patterns, names, strict=True):
            odds = math.log(share[found[0]][1] / share[found[0]][0])
            odds += sum(math.log(chance[v][1] / (mass[1] + 0.3) / (chance[v][0] / (mass[0] + 0.3))) for v in vote)
            belief.append(1 / (1 + math.exp(-max(-30.0, min(30.0, odds)))))
    return belief


def train_classifier(patterns: list[tuple[tuple[str, ...], int]]) -> dict[str, float]:
    """Naive Bayes log-odds of every feature value, from the estimated labels."""
    if not patterns:
        return {}
    totals, seen = [1.0, 1.0], defaultdict(lambda: [0.5, 0.5])
    for (found, count), p in zip(patterns, estimate_labels(patterns), strict=True):
        for side, weight in ((1, p * count), (0, (1 - p) * count)):
            totals[side] += weight
            for f in found:
                seen[f][side] += weight
    weights = {f: math.log(true / totals[1] / (false / totals[0])) for f, (false, true) in seen.items()}
    return weights | {"": math.log(totals[1] / totals[0])}


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document row: the id and, for each of ``KINDS``, an array of spans.

    The spans of the first four kinds are all that match; those of the other kinds are the
    ones that the classifier accepts.  Null and empty texts give empty arrays; other
    columns are ignored.
    """
    found = materialize(find_spans(docs, id_col, text_col), docs.sparkSession, "personal-data-spans")
    every = reduce(DataFrame.unionByName, [
        found.where(F.size(kind) > 0).select(F.explode(kind).alias("span")).select(features(kind, F.col("span")).alias("found"))
        for kind in KINDS])
    # the features have a fixed number of values, so the patterns are few at any size
    patterns = [(tuple(r["found"]), r["count"]) for r in every.groupBy("found").count().orderBy("found").collect()]
    weights = train_classifier(patterns)
    if not weights:
        return found
    table = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])

    def accepted(kind: str) -> Column:
        odds = lambda s: F.aggregate(features(kind, s), F.lit(weights[""]), lambda total, f: total + F.coalesce(table[f], F.lit(0.0)))
        return F.filter(F.col(kind), lambda s: odds(s) > 0)

    return found.withColumns({kind: accepted(kind) for kind in KINDS[SURE:]})


def personal_data_digests(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Counts and a digest of the sure spans, and the list of all spans by kind and start."""
    joined = lambda kinds: F.array_join(F.filter(F.array(*[
        spans_text(F.array_sort(labelled(F.col(kind), kind, 0))) for kind in kinds]), lambda s: s != ""), ",")
    return found.select(F.col(id_col), *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS[:SURE]],
                        F.sha2(joined(KINDS[:SURE]), 256).alias("base_sha256"), joined(KINDS).alias("spans"))
