"""Stream summaries, the median fold and the sample on small keyed streams."""

import math
import random
from collections import Counter

import pytest

from eddy.operators import median as md
from eddy.operators import summaries as sm

SCHEMA = "seq bigint, stream_key string, value double"


def test_running_min_mean_across_chunks(spark):
    rnd = random.Random(3)
    rows = [(s, rnd.choice(["k", "k", "k", "j", "k "]), None if rnd.random() < 0.1 else rnd.uniform(-5, 5))
            for s in range(500)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.seq: r for r in sm.running_min_mean(df, rows_per_chunk=17).collect()}
    state = {}
    for s, k, v in rows:
        mn, tot, n = state.get(k, (None, 0.0, 0))
        if v is not None:
            mn, tot, n = (v if mn is None else min(mn, v)), tot + v, n + 1
        state[k] = (mn, tot, n)
        r = got[s]
        assert r.running_n == n and r.running_min == mn
        assert (r.running_mean is None and n == 0) or math.isclose(r.running_mean, tot / n, abs_tol=1e-9)


def test_median_example(spark):
    df = spark.createDataFrame([(i, "k", float(v)) for i, v in enumerate([10, 12, 12, 12, 5])], SCHEMA)
    assert [r.median_estimate for r in md.running_median_estimate(df).orderBy("seq").collect()] == \
        [10, 11, 12, 12, 11]
    assert [tuple(r) for r in md.median_estimate(df).collect()] == [("k", 11.0, 5)]


def test_median_fold_keys_and_nulls(spark):
    rows = [(1, "a", None), (2, "b", 3.0), (3, "a", 4.0), (4, "a", None), (5, "a", 1.0), (6, "c", None)]
    df = spark.createDataFrame(rows, SCHEMA)
    run = {r.seq: r.median_estimate for r in md.running_median_estimate(df, num_partitions=2).collect()}
    assert run == {1: None, 2: 3.0, 3: 4.0, 4: 4.0, 5: 3.0, 6: None}
    fin = {r.stream_key: (r.median_estimate, r.n) for r in md.median_estimate(df).collect()}
    assert fin == {"a": (3.0, 2), "b": (3.0, 1), "c": (None, 0)}


def test_median_fold_long_key_over_many_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "64")
    try:
        rnd = random.Random(5)
        vals = [rnd.uniform(0, 100) for _ in range(1000)]
        df = spark.createDataFrame([(i, "k", v) for i, v in enumerate(vals)], SCHEMA)
        expected, _ = md.median_steps(vals, 0.5)
        got = [r.median_estimate for r in md.running_median_estimate(df, rate=0.5).orderBy("seq").collect()]
        assert got == list(expected)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_reservoir_sample_repeatable_and_uniform(spark):
    # 2,000 keys of 20 rows each: every key is one independent draw among 20 positions.
    rows = [(k * 20 + i, f"k{k}", float(i)) for k in range(2000) for i in range(20)]
    rows.append((10**9, "nulls", None))
    df = spark.createDataFrame(rows, SCHEMA)
    out = sm.reservoir_sample(df, seed=11).collect()
    again = sm.reservoir_sample(df.repartition(7), seed=11).collect()
    assert sorted(map(tuple, out)) == sorted(map(tuple, again))
    picks = Counter()
    for r in out:
        if r.stream_key == "nulls":
            assert (r.sample, r.sample_seq, r.n) == (None, None, 0)
            continue
        assert r.n == 20 and r.sample == float(r.sample_seq % 20)
        picks[int(r.sample)] += 1
    expected = 2000 / 20
    chi2 = sum((picks[i] - expected) ** 2 / expected for i in range(20))
    assert chi2 < 36.19  # 1% critical value of chi-square with 19 degrees of freedom


@pytest.mark.parametrize("n", [1, 2, 101, 5000])
def test_approx_median_rank(spark, n):
    vals = [float((i * 37) % 1001) for i in range(n)]
    df = spark.createDataFrame([(i, "k", v) for i, v in enumerate(vals)], SCHEMA)
    got = sm.approx_median(df).first().approx_median
    s = sorted(vals)
    exact = next(i for i, v in enumerate(s) if sum(x <= v for x in s) >= n / 2)
    ranks = [i for i, v in enumerate(s) if v == got]
    assert min(abs(i - exact) for i in ranks) <= max(1, 0.001 * n)


def test_overall_summary_on_empty_input(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert tuple(sm.stream_summary(df, by=()).first()) == (None, None, 0)
