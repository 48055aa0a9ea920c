"""Properties of the Bloom filter, count-min heavy hitters and distinct-count sketches."""

import math
from collections import Counter

from pyspark.sql import functions as F

from eddy.operators import bloom as bl
from eddy.operators import sketches as sk
from eddy.plans import clicks, sketches, watchlist
from tests.support import data_dir


def test_bloom_no_false_negatives_and_fp_rate(spark):
    inserted = spark.createDataFrame([(f"item-{i}",) for i in range(300)] + [(None,), ("Item-1 ",)], "item string")
    bloom = bl.build(inserted, m=2048)
    probes = spark.createDataFrame([(i, f"item-{i}") for i in range(600)] + [(999, None)],
                                   "entry_id bigint, item string")
    out = {r.entry_id: r.might_contain for r in bl.probe(bloom, probes).collect()}
    assert all(out[i] for i in range(300))
    assert out[999] is None
    n = 301
    fp = sum(out[i] for i in range(300, 600)) / 300
    assert fp <= (1 - math.exp(-3 * n / 2048)) ** 3 + 0.05


def test_bloom_parts_or_into_whole(spark):
    items = spark.createDataFrame([(f"x{i}",) for i in range(100)], "item string")
    whole = {r.word_index: r.bits for r in bl.build_bitmap(items, m=4096).collect()}
    a = bl.build_bitmap(items.where(F.col("item") < "x5"), m=4096).collect()
    b = bl.build_bitmap(items.where(F.col("item") >= "x5"), m=4096).collect()
    merged = {}
    for r in a + b:
        merged[r.word_index] = merged.get(r.word_index, 0) | r.bits
    assert merged == whole


def test_bloom_save_load_and_fill(spark, tmp_path):
    items = spark.createDataFrame([(f"y{i}",) for i in range(500)], "item string")
    bloom = bl.build(items)
    bl.save(bloom, str(tmp_path / "f"))
    again = bl.load(spark, str(tmp_path / "f"))
    assert (again.m, again.seeds) == (bloom.m, bloom.seeds)
    est = bl.fill_estimate(again).first()
    assert est.bits_set <= 3 * 500 and abs(est.estimated_items - 500) <= max(15, 0.03 * 500)


def test_watchlist_filter_laws(spark):
    base = data_dir("sf0.01")
    wl = watchlist.watchlist(spark, base)
    inserted = {r.item for r in wl.where("list_name <> 'probe_batch' AND item IS NOT NULL").collect()}
    probes = watchlist.bloom_probe(spark, base).collect()
    for r in probes:
        if r.item in inserted:
            assert r.might_contain
        if r.item is None:
            assert r.might_contain is None
    fill = watchlist.bloom_fill_estimate(spark, base).first()
    n = len(inserted)
    expected_bits = fill.m * (1 - math.exp(-3 * n / fill.m))
    assert abs(fill.bits_set - expected_bits) <= 0.02 * expected_bits + 10
    assert abs(fill.estimated_items - n) <= max(10, 0.03 * n)


def test_heavy_hitters_bounds(spark):
    base = data_dir("sf0.01")
    c = clicks.clicks(spark, base).where("user_id IS NOT NULL")
    truth = Counter({r.user_id: r["count"] for r in c.groupBy("user_id").count().collect()})
    total = sum(truth.values())
    got = {r.user_id: r.est_clicks for r in sketches.heavy_hitter_users(spark, base).collect()}
    for u, t in truth.items():
        if t >= 0.01 * total:
            assert u in got
    for u, est in got.items():
        assert truth[u] >= 0.009 * total
        assert truth[u] <= est <= truth[u] + 0.001 * total


def test_count_min_over_estimates_only(spark):
    rows = [(f"k{i % 50}",) for i in range(5000)] + [("hot",)] * 3000
    df = spark.createDataFrame(rows, "item string")
    got = {r.item: r.est_count for r in sk.heavy_hitters(df, "item", 0.05, 0.01, 0.01).collect()}
    assert set(got) == {"hot"} and 3000 <= got["hot"] <= 3000 + 80


def test_approx_active_users_error(spark):
    base = data_dir("sf0.01")
    exact = {r.window_start: r.active_users for r in clicks.active_users_per_window(spark, base).collect()}
    approx = {r.window_start: r.approx_users for r in clicks.approx_active_users_per_window(spark, base).collect()}
    assert exact.keys() == approx.keys()
    errs = []
    for w, e in exact.items():
        if e == 0:
            assert approx[w] == 0
            continue
        assert abs(approx[w] - e) <= 0.15 * e
        errs.append(((approx[w] - e) / e) ** 2)
    assert math.sqrt(sum(errs) / len(errs)) <= 0.05


def test_daily_theta_sketches_exact_and_mergeable(spark):
    base = data_dir("sf0.01")
    c = clicks.clicks(spark, base).where("client_timestamp IS NOT NULL AND user_id IS NOT NULL")
    exact = {r.day: r.n for r in c.groupBy(F.to_date("client_timestamp").alias("day"))
             .agg(F.count_distinct("user_id").alias("n")).collect()}
    got = {r.day: r.approx_users for r in sketches.approx_distinct_users_by_day(spark, base).collect()}
    assert got == exact  # every day has fewer than 1,000 distinct users
    merged = sk.merged_estimate(sketches.daily_user_sketches(spark, base)).first().approx_users
    assert merged == c.select("user_id").distinct().count()
