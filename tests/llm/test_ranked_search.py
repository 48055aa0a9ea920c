"""Ranked search against scoring every document in plain Python."""

import re
from collections import Counter
from math import floor, log

import numpy as np
import pytest

from eddy.llm import ranked_search as rs
from tests.support import data_dir


def terms(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def plain_ranking(docs, queries, size=50):
    """``(query, rank, document, score)`` of all rows, each document scored in full."""
    counted = [(i, Counter(terms(t))) for i, t in docs if i is not None and terms(t)]
    n, words, df = len(counted), sum(sum(c.values()) for _, c in counted), Counter()
    for _, c in counted:
        df.update(c.keys())
    out = []
    for item, text in sorted(set(queries), key=str):
        scores = []
        for i, c in counted:
            m = 100 - 50 + 50 * sum(c.values()) * n // words
            score = sum(floor(1000 * log((2 * n + 2) / (2 * df[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m))
                        for t in set(terms(text)) if t in c)
            if score > 0:
                scores.append((-score, i))
        out += [(item, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:size])]
    return sorted(out, key=str)


def run(spark, docs, queries, **options):
    found = rs.rank_documents(spark.createDataFrame(docs, "doc_id long, text string, score string").repartition(3),
                              spark.createDataFrame(queries, "item_id long, text string"), **options)
    return sorted(map(tuple, found.collect()), key=str)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stored_tables(spark, scale, monkeypatch):
    base = data_dir(scale)
    docs = [tuple(r) for r in spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text").collect()]
    queries = [tuple(r) for r in spark.read.parquet(f"{base}/benchmark.parquet").select("item_id", "text").collect()]
    found = rs.rank_documents(spark.read.parquet(f"{base}/documents.parquet"), spark.read.parquet(f"{base}/benchmark.parquet"))
    assert sorted(map(tuple, found.collect()), key=str) == plain_ranking(docs, queries)


def test_odd_rows_and_ties(spark):
    """Texts made up for the test: nulls, no words, ties, repeated rows, other scripts, one very long text."""
    docs = [(9, "Red fox"), (3, "red FOX"), (4, "red fox"), (4, "red fox"), (5, None), (6, ""), (7, "--- !"), (None, "red fox"),
            (8, "Ärger\xa0im 東京 red"), (10, "red " * 200_000 + "fox"), (-2, "blue")]
    queries = [(1, "red fox?"), (1, "red fox?"), (2, None), (3, "..."), (4, "ärger\xa0im"), (5, "Ärger\xa0im 東京"), (None, "blue"), (6, "unknown")]
    rows = [(i, t, "extra") for i, t in docs]
    assert run(spark, rows, queries, size=4) == plain_ranking(docs, [q for q in queries if q[1] is not None], 4)
    assert run(spark, [], queries) == run(spark, rows, []) == []


def test_pairs_bound_scores_more_tightly_and_lose_nothing():
    rng = np.random.default_rng(2)
    words, documents = 60, 3000
    held = [np.flatnonzero(rng.random(documents) < share) for share in np.linspace(0.9, 0.01, words)]
    starts = np.cumsum([0] + [len(h) for h in held])
    lengths = rng.integers(20, 2000, documents)
    times = rng.geometric(0.4, starts[-1]).astype(np.int32)
    row = {"doc_ids": np.arange(documents), "lengths": lengths, "starts": starts, "holders": np.concatenate(held).astype(np.uint16), "times": times}
    weights = np.array([floor(1000 * log((2 * documents + 2) / (2 * len(h) + 1))) for h in held])
    block = rs.BlockSearch({k: v.tobytes() for k, v in row.items()}, weights, documents, int(lengths.sum()))
    apart = together = 0
    for _ in range(30):
        own = np.sort(rng.choice(words, 25, replace=False))
        scores = np.zeros(documents, np.int64)
        for w in own:
            holders, gains = block.postings(w)
            scores[holders] += gains
        least = int(np.sort(scores)[-50])
        places, found = block.search(own, least)
        assert places.tolist() == np.flatnonzero(scores >= least).tolist() and (found == scores[places]).all()
        order, reach = block.bounds(own)
        together += sum(len(block.postings(w)[0]) for w in order[:np.searchsorted(reach, least)])
        apart += sum(len(block.postings(w)[0]) for w in order[:np.searchsorted(np.cumsum(block.most[order]), least)])
    assert together > apart  # more entries need not be read


def test_many_small_blocks_and_query_parts(spark, monkeypatch):
    docs = [(i, " ".join(f"w{(i * k) % 17}" for k in range(i % 23))) for i in range(300)]
    queries = [(i, f"w{i} w{i + 1} w{2 * i} w0") for i in range(8)]
    monkeypatch.setattr(rs, "QUERY_BYTES", 30)
    assert run(spark, [(*d, "") for d in docs], queries, size=7) == plain_ranking(docs, queries, 7)
