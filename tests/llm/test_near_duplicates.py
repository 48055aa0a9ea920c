"""Near-duplicate groups against a comparison of all pairs, and the samples' statistics."""

import random

import numpy as np
import pytest

from eddy.llm import near_duplicates as nd
from eddy.llm.groups import connected_groups
from eddy.llm.shingles import shingle_sets
from tests.support import data_dir


def plain_groups(texts, threshold=0.8):
    """Smallest index of each text's group, from the plain similarity of all pairs of shingle sets."""
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    order = sorted(range(len(texts)), key=lambda i: len(sets[i]))
    for x, i in enumerate(order):
        for j in order[x + 1:]:
            if len(sets[i]) < threshold * len(sets[j]):
                break
            both = len(sets[i] & sets[j])
            if both and both >= threshold * (len(sets[i]) + len(sets[j]) - both):
                low, high = sorted((top(i), top(j)))
                group[high] = low
    return [top(i) for i in range(len(texts))]


def made_up_corpus(seed=3):
    """Families of edited copies, exact copies, a passage that many texts share, odd texts."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    passage = [word() for _ in range(60)]
    texts = []
    for family in range(12):
        base = [word() for _ in range(rng.randint(80, 300))]
        for _ in range(rng.choice([1, 2, 3, 15])):
            copy = list(base)
            copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
        texts += [" ".join(base).upper()] * (family % 3)
    texts += [" ".join([word() for _ in range(70)] + passage) for _ in range(40)]
    return texts + ["one", "One ", "two words", None, "", "  \n", None, "x " * 50_000]


def test_groups_equal_all_pairs_comparison(spark):
    texts = made_up_corpus()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumnRenamed("doc_id", "id")
    got = {r["doc_id"]: r["group_id"] for r in nd.near_duplicate_groups(docs, id_col="id").collect()}
    assert got == dict(enumerate(plain_groups(texts)))


def test_groups_on_stored_documents(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    rows = sorted(docs.select("doc_id", "text").collect())
    plain = [rows[g]["doc_id"] for g in plain_groups([r["text"] for r in rows])]
    got = {r["doc_id"]: r["group_id"] for r in nd.near_duplicate_groups(docs).collect()}
    assert got == dict(zip([r["doc_id"] for r in rows], plain, strict=True))


def test_pairs_in_a_large_template_family_are_found(spark):
    """Made-up texts at a similarity of about 0.77 to each other, with planted pairs at about 0.83."""
    rng = random.Random(5)
    words = lambda n: ["".join(rng.choices("abcdefgh", k=6)) for _ in range(n)]
    template, own = words(604), [words(45) for _ in range(260)]
    texts = [template + x for x in own] + [template + x[:13] + words(32) for x in own[:40]]
    docs = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(texts)], "doc_id long, text string")
    got = {r["doc_id"]: r["group_id"] for r in nd.near_duplicate_groups(docs).collect()}
    assert got == {i: i % 260 for i in range(300)}


def test_large_buckets_lose_no_pair_with_a_single_common_band(spark, monkeypatch):
    """The made-up family of the test above, with one band only, so that no second one can divide its bucket."""
    monkeypatch.setattr(nd, "BANDS", 1)
    monkeypatch.setattr(nd, "ROWS", 1)
    rng = random.Random(5)
    words = lambda n: ["".join(rng.choices("abcdefgh", k=6)) for _ in range(n)]
    template, own = words(604), [words(45) for _ in range(260)]
    texts = [template + x for x in own] + [template + x[:13] + words(32) for x in own[:40]]
    docs = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(texts)], "doc_id long, text string")
    band = {r["doc_id"]: r["bands"][0] for r in nd.sketches(docs, *nd.document_frequencies(docs)).collect()}
    together = [i for i in range(260, 300) if band[i] == band[i - 260]]
    assert len(together) > 20 and max(map(list(band.values()).count, band.values())) > nd.SMALL_BUCKET
    got = {r["doc_id"]: r["group_id"] for r in nd.near_duplicate_groups(docs).collect()}
    assert got == {i: i - 260 if i in together else i for i in range(300)}


def test_equal_samples_in_different_buckets_hide_no_pair(spark):
    """Samples are kept shortened, so texts may seem to share a bucket that they do not share."""
    members = spark.createDataFrame([(1, 1, 0, 10), (3, 3, 0, 10), (2, 2, 0, 20), (4, 4, 0, 20), (1, 1, 1, 30), (2, 2, 1, 30)],
                                    "doc_id long, group_id long, band int, key long")
    size = nd.BANDS * nd.ROWS
    samples = spark.createDataFrame([(1, [7] * size), (2, [7] * size), (3, [8] * size), (4, [9] * size)], "doc_id long, samples array<short>")
    assert [tuple(r) for r in nd._small_bucket_pairs(members, samples).collect()] == [(2, 1)]


def test_blocks_bring_every_two_groups_together_once(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK", 4)
    groups = [0] * 9 + [9] * 5 + list(range(14, 25))
    members = spark.createDataFrame([(1, 7, i, g) for i, g in enumerate(groups)], "band int, key long, doc_id long, group_id long")
    tasks = {}
    for r in nd._block_pairs(members).collect():
        tasks.setdefault(r["pair"], []).append((r["doc_id"], r["block"]))
    met = [(i, j) for rows in tasks.values() for i, a in rows for j, b in rows
           if i < j and groups[i] != groups[j] and (a != b or len({block for _, block in rows}) == 1)]
    assert sorted(met) == [(i, j) for i in range(25) for j in range(i + 1, 25) if groups[i] != groups[j]]


def test_missing_and_repeated_ids(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (2, "a b c d e f"), (3, None)]
    out = nd.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["group_id"]) for r in out if r["doc_id"]) == [(1, 1), (1, 1), (2, 1), (3, 3)]
    assert [tuple(r) for r in out if r["doc_id"] is None] == [(None, None, None)]
    assert nd.near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string, group_id int")).collect() == []


def test_agreeing_samples_estimate_weighted_similarity():
    rng = np.random.default_rng(1)
    hashes = np.sort(rng.integers(0, 2 ** 63, 300).astype(np.uint64))
    a, b = (hashes[:220], rng.uniform(0.5, 3, 220)), (hashes[40:], rng.uniform(0.5, 3, 260))
    drawn = nd.weighted_samples(np.concatenate([a[0], b[0]]), np.concatenate([a[1], b[1]]), np.array([0, 220]), 3000)
    assert abs((drawn[0] == drawn[1]).mean() - nd.weighted_jaccard(a, b)) < 0.04


@pytest.mark.parametrize("links, expected", [
    ([(k, k + 1) for k in range(1, 40)], {k: 1 for k in range(1, 41)}),
    ([(5, 9), (9, 7), (3, 4), (6, 6)], {5: 5, 9: 5, 7: 5, 3: 3, 4: 3}),
])
def test_connected_groups(spark, links, expected):
    out = connected_groups(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["doc_id"]: r["group_id"] for r in out} == expected


def test_short_texts_are_one_shingle():
    assert [len(h) for h, _ in shingle_sets(["", None, "a", "a b c d e", "a b c d e f", "a a a a a a a"])] == [0, 0, 1, 1, 2, 1]
