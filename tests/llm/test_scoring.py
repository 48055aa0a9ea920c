"""Scores against plain Python, and the byte model against a sequential context tree."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np

from eddy.llm import byte_model, scoring
from eddy.llm.scoring import score_documents
from tests.support import data_dir


def held_out(doc):
    return doc is None or zlib.crc32(str(doc).encode()) % 10 == 0


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def plain_scores(rows):
    counts = Counter(t for doc, text in rows if not held_out(doc) for t in tokens(text))
    total, kinds = sum(counts.values()), len(counts)
    return [(doc, held_out(doc), len(tokens(text)), sum(counts[t] > 0 for t in tokens(text)), total,
             sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (kinds + 1))) for t in tokens(text))) for doc, text in rows]


def rounded(rows):
    return sorted((r[0] is None, r[0] or 0, *r[1:5], round(r[5], 6)) for r in rows)


ROWS = [(i, f"Word{i % 7} common É é x \x1c rare{i}\n end") for i in range(60)] + [
    (100, None), (101, ""), (None, "common only"), (5, "repeated id"), (102, "new " * 50_000), (103, " \t ")]


def test_base_scores_match_plain_version(spark, monkeypatch):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").repartition(3)
    assert rounded(score_documents(docs).collect()) == rounded(plain_scores(ROWS))
    monkeypatch.setattr(scoring, "BLOCK_WORDS", 5)
    assert rounded(score_documents(docs).collect()) == rounded(plain_scores(ROWS))


def test_model_beats_order_zero_on_held_out_documents(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    rows = [(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()]
    out = {r["doc_id"]: r for r in score_documents(docs).collect()}
    assert rounded(out.values()) == rounded(plain_scores(rows))
    apart = [(doc, text.encode()) for doc, text in rows if held_out(doc)]
    freq = Counter(b for _, text in apart for b in text)
    size = sum(freq.values())
    entropy = -sum(n * math.log2(n / size) for n in freq.values())
    assert -sum(out[doc]["score"] for doc, _ in apart) / math.log10(2) < 0.75 * entropy


def trained(texts, depth):
    """All levels of the tree over the texts, and their grams."""
    grams, times = np.unique(byte_model.text_grams([x.encode() for x in texts], depth)[0], return_counts=True)
    levels = byte_model.raised(byte_model.leaves(grams, times), depth)
    byte_model.predict(levels, None, last=True)
    return levels, {tuple(int(g) >> 8 * i & 255 for i in range(depth, -1, -1)): int(n) for g, n in zip(grams, times, strict=True)}


def code(*parts):
    return np.array([int.from_bytes(bytes(parts), "big")], np.uint64)


def test_scores_equal_a_sequential_context_tree():
    """Codes one more byte after training with the textbook recursion over explicit nodes."""
    depth = 3
    levels, grams = trained(["abab", "abcé", "", "ba"], depth)

    def kt(n0, n1):
        return math.exp(math.lgamma(n0 + .5) + math.lgamma(n1 + .5) - math.log(math.pi) - math.lgamma(n0 + n1 + 1))

    def weighted(counts, context=()):
        """Probability of all decisions below a context, nearest byte first; ``counts`` by full context."""
        here = {full: n for full, n in counts.items() if full[:len(context)] == context}
        own = kt(sum(n[0] for n in here.values()), sum(n[1] for n in here.values()))
        if len(context) == depth:
            return own
        return 0.5 * own + 0.5 * math.prod(weighted(here, (*context, b)) for b in {full[len(context)] for full in here})

    for context in [(98, 97, 255), (97, 98, 97), (255, 255, 255), (97, 120, 98), (121, 120, 97), (98, 97, 98)]:
        for byte in (97, 98, 255):
            log = 0.0
            for k in range(8):
                counts = defaultdict(lambda: [0, 0])
                for (*full, c), n in grams.items():
                    if c >> (8 - k) == byte >> (8 - k):
                        counts[tuple(full)][c >> (7 - k) & 1] += n
                before = weighted(counts)
                counts[context][byte >> (7 - k) & 1] += 1
                log += math.log10(weighted(counts) / before)
            assert math.isclose(log, byte_model.gram_logs(code(*context, byte), levels, depth)[0], abs_tol=1e-4)


def test_probabilities_of_each_context_sum_to_one():
    levels, _ = trained(["abcabd", "bcd"], 4)
    for context in [(99, 98, 97, 255), (98, 97, 120, 120), (120, 120, 120, 120)]:
        logs = byte_model.gram_logs(np.concatenate([code(*context, x) for x in range(256)]), levels, 4)
        assert math.isclose((10 ** logs).sum(), 1, abs_tol=1e-4)


def test_score_learns_from_more_than_two_bytes(spark):
    """Made-up words whose last letter depends on the first, three bytes before."""
    rng = random.Random(2)
    rows = [(i, "".join(rng.choice(["axxb", "cxxd", "exxf", "gxxh"]) for _ in range(200))) for i in range(100)]
    out = score_documents(spark.createDataFrame(rows, "doc_id long, text string")).where("held_out").collect()
    # two bits for each word's choice; with two bytes of context, the last letter takes two more
    assert all(-r["score"] / math.log10(2) < 2.4 * 200 for r in out) and out


def test_stored_rows_take_less_room_than_the_texts(spark, tmp_path):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").selectExpr("doc_id", "text", "doc_id % 10 = 0 AS held_out").coalesce(1)
    size = docs.selectExpr("sum(octet_length(text))").first()[0]
    scoring.numbered(docs, byte_model.depth_for(size)).write.parquet(str(tmp_path / "rows"))
    assert sum(x.stat().st_size for x in (tmp_path / "rows").glob("*.parquet")) < size


def test_empty_table(spark):
    assert score_documents(spark.createDataFrame([], "doc_id long, text string, score int")).collect() == []
