"""Benchmark leaks against a comparison of every window with every item."""

import random

from eddy.llm import decontaminate as dc

SCHEMA = "doc_id long, text string"


def shingle_counts(words):
    from collections import Counter
    return Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))


def plain_leaks(docs, items, threshold=0.8):
    found = set()
    for doc, text in docs:
        words = (text or "").lower().split()
        for item, wanted in items:
            wanted = (wanted or "").lower().split()
            if len(wanted) < 5:
                continue
            b = shingle_counts(wanted)
            for i in range(max(1, len(words) - len(wanted) + 1)):
                a = shingle_counts(words[i:i + len(wanted)])
                if a and sum((a & b).values()) >= threshold * sum((a | b).values()):
                    found.add((doc, item))
                    break
    return found


def made_up_tables(seed=5):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdef", k=3))
    items = [(i, " ".join(word() for _ in range(rng.randint(12, 70)))) for i in range(15)]
    items += [(100, None), (101, ""), (102, "too short"), (103, items[0][1]), (104, "la " * 40)]
    docs = [(i, " ".join(word() for _ in range(rng.randint(0, 60)))) for i in range(60)]
    for k in range(80):  # passages with none to three changed words, at any place
        passage = items[k % 15][1].split()
        for _ in range(k % 4):
            passage[rng.randrange(len(passage))] = word()
        docs.append((1000 + k, "\n".join([docs[k % 60][1], " ".join(passage).upper(), docs[(k + 7) % 60][1]])))
    docs += [(2000, items[3][1]), (2001, None), (2002, ""), (2003, "la " * 300), (None, items[4][1])]
    return docs, items


def test_leaks_equal_plain_comparison(spark):
    docs, items = made_up_tables()
    found = dc.find_leaks(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, "item_id long, text string")).collect()
    pairs = [(r["doc_id"], r["item_id"]) for r in found]
    assert len(pairs) == len(set(pairs)) and set(pairs) == plain_leaks(docs, items)


def test_blocks_of_items_give_the_same_result(spark, monkeypatch):
    docs, items = made_up_tables(6)
    monkeypatch.setattr(dc, "BLOCK_CHARS", 3000)
    docs_df, items_df = spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, "item_id long, text string")
    expected = plain_leaks(docs, items)
    assert {(r["doc_id"], r["item_id"]) for r in dc.find_leaks(docs_df, items_df).collect()} == expected
    kept = {r["doc_id"] for r in dc.drop_contaminated(docs_df, items_df).collect()}
    assert kept == {doc for doc, _ in docs} - {doc for doc, _ in expected}


def test_index_finds_every_fingerprint_within_the_radius():
    rng = random.Random(2)
    prints = [rng.getrandbits(64) for _ in range(50)]
    index = dc.FingerprintIndex(prints)
    for _ in range(200):
        x = prints[rng.randrange(50)]
        for bit in rng.sample(range(64), rng.randrange(40)):
            x ^= 1 << bit
        assert index.within(x) == [i for i, y in enumerate(prints) if (x ^ y).bit_count() <= dc.RADIUS]


def test_empty_tables(spark):
    some, none = spark.createDataFrame([(1, "a b c d e f")], SCHEMA), spark.createDataFrame([], SCHEMA)
    items, no_items = (x.withColumnRenamed("doc_id", "item_id") for x in (some, none))
    assert dc.find_leaks(none, items).collect() == dc.find_leaks(some, no_items).collect() == []
    assert dc.drop_contaminated(some, no_items).count() == 1
