"""Sketch-based jobs: heavy-hitter users and trigrams, daily distinct users."""

from __future__ import annotations

from pyspark.sql import functions as F

from eddy.operators import ngrams as ng
from eddy.operators import sketches as sk
from eddy.plans import clicks as pc
from eddy.plans import text as pt
from eddy.session import fresh_path


def heavy_hitter_users(spark, base_dir, share=0.01, error=0.001, delta=0.01):
    users = pc.clicks(spark, base_dir).where(F.col("user_id").isNotNull()).select("user_id")
    return sk.heavy_hitters(users, "user_id", share, error, delta, est_name="est_clicks")


def frequent_ngrams_sketch(spark, base_dir, share=0.001, error=0.0001, delta=0.01):
    occ = ng.page_ngrams(pt.articles(spark, base_dir), 3)
    return sk.heavy_hitters(occ, "ngram", share, error, delta, est_name="est_count")


def daily_user_sketches(spark, base_dir):
    return sk.daily_distinct_sketches(pc.clicks(spark, base_dir), "client_timestamp", "user_id")


def approx_distinct_users_by_day(spark, base_dir, sketch_dir: str | None = None):
    """Estimates per day from daily theta sketches.

    The sketches are stored first (in ``sketch_dir``, or in a new folder below the
    session's shared folder) and the estimates are read
    back from the stored sketches, which later jobs can merge into any period.
    """
    sketches = daily_user_sketches(spark, base_dir)
    sketch_dir = sketch_dir or fresh_path(spark, "daily-user-sketches")
    sketches.write.mode("overwrite").parquet(sketch_dir)
    return sk.sketch_estimates(spark.read.parquet(sketch_dir))
