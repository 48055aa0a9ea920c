"""Nearest codes against a comparison with all codes."""

import random

import pytest

from eddy.llm import nearest
from tests.support import data_dir


def plain(queries, codes, k):
    rows = []
    for query, code in queries:
        hits = sorted(((code ^ c) & (1 << 64) - 1).bit_count() * (1 << 40) + i for i, c in codes)[:k]
        rows += [(query, r + 1, h % (1 << 40), h >> 40) for r, h in enumerate(hits)]
    return sorted(rows)


def signed(x):
    return x - (1 << 64) if x >> 63 else x


@pytest.mark.parametrize("spread", [3, 64])
def test_equals_comparison_with_all_codes(spark, monkeypatch, spread):
    rng = random.Random(spread)
    centres = [rng.getrandbits(64) for _ in range(40)]
    codes = []
    for i in range(3000):
        x = centres[i % 40]
        for bit in rng.sample(range(64), rng.randrange(spread)):
            x ^= 1 << bit
        codes.append((i, signed(x if i % 3 else centres[0])))  # a third of all codes are equal
    queries = codes[::100] + [(10_000, signed(centres[5] ^ 0xFFFF))]
    monkeypatch.setattr(nearest, "BLOCK_QUERIES", 12)
    schema = "id long, code long"
    out = nearest.nearest_codes(spark.createDataFrame(queries, schema), spark.createDataFrame(codes, schema).repartition(2), 10)
    assert sorted(map(tuple, out.collect())) == plain(queries, codes, 10)


def test_stored_vectors_and_odd_rows(spark):
    rows = spark.read.parquet(f"{data_dir('sf0.001')}/embeddings.parquet")
    size = len(rows.first()["embedding"])
    odd = spark.createDataFrame([(None, [0.5] * size), (900_000, None), (900_100, [0.1, None]), (900_200, [])],
                                "vec_id long, embedding array<float>")
    every = rows.select("vec_id", "embedding").unionByName(odd)
    codes = [tuple(r) for r in nearest.binary_codes(every).collect()]
    assert len(codes) == rows.count()
    queries = [(i, c) for i, c in codes if i % 100 == 0]
    assert sorted(map(tuple, nearest.nearest_vectors(every).collect())) == plain(queries, codes, 10)


def test_few_codes_and_empty_table(spark):
    codes = spark.createDataFrame([(1, 5), (2, 5), (2, 5)], "id long, code long")
    assert [tuple(r) for r in nearest.nearest_codes(codes.limit(1), codes, 10).collect()] == [(1, 1, 1, 0), (1, 2, 2, 0), (1, 3, 2, 0)]
    assert nearest.nearest_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, code int")).collect() == []
