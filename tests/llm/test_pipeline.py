"""The pipeline's stages on small rows, in order, and on the stored tables."""

import corpus_pipeline as cp
from tests.support import data_dir

GOOD = "the quick brown fox jumps over the lazy dog while seven wise owls read long books about old ships and distant green hills"


def test_each_stage_takes_effect(spark):
    base = data_dir("sf0.001")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    item = spark.read.parquet(f"{base}/benchmark.parquet").orderBy("item_id").first()["text"]
    added = [(900_001, "12345 67890 !!!", "en", "a", 0), (900_002, None, None, None, None), (900_003, GOOD, "en", "a", 0),
             (900_004, GOOD, "en", "a", 0), (900_005, f"{GOOD[::-1]} {item} {GOOD[::-1]}", "en", "a", 0)]
    rows = docs.unionByName(spark.createDataFrame(added, docs.schema))
    known = cp.keep_known_languages(spark, rows, base)
    ids = {r["doc_id"] for r in known.select("doc_id").collect()}
    assert not ids & {900_001, 900_002} and {900_003, 900_004, 900_005} <= ids
    assert len(ids) >= 0.98 * docs.count()
    assert known.columns == docs.columns
    kept = {r["doc_id"] for r in cp.keep_one_of_each_group(spark, known, base).select("doc_id").collect()}
    assert 900_003 in kept and 900_004 not in kept
    clean = {r["doc_id"] for r in cp.drop_benchmark_passages(spark, known, base).select("doc_id").collect()}
    assert 900_005 not in clean and {900_003, 900_004} <= clean


def test_run_packs_what_is_left(spark):
    out = cp.run(spark, data_dir("sf0.001"))
    assert out.count() > 0 and max(r["length"] for r in out.collect()) <= 2048


def test_stages_accept_an_empty_table(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").limit(0)
    for _, stage in cp.STAGES:
        docs = stage(spark, docs, data_dir("sf0.001"))
    assert docs.collect() == []
