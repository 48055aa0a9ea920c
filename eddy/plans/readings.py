"""Summary jobs over the ``readings`` number stream of a base folder."""

from __future__ import annotations

from eddy.operators import median as md
from eddy.operators import summaries as sm
from eddy.sources.tables import read_table

#: Seed of the published reservoir sample.
SAMPLE_SEED = 42


def readings(spark, base_dir):
    return read_table(spark, base_dir, "readings")


def stream_summary(spark, base_dir):
    return sm.stream_summary(readings(spark, base_dir))


def stream_summary_overall(spark, base_dir):
    return sm.stream_summary(readings(spark, base_dir), by=())


def running_min_mean(spark, base_dir):
    return sm.running_min_mean(readings(spark, base_dir))


def median_estimate(spark, base_dir):
    return md.median_estimate(readings(spark, base_dir))


def running_median_estimate(spark, base_dir):
    return md.running_median_estimate(readings(spark, base_dir))


def reservoir_sample(spark, base_dir):
    return sm.reservoir_sample(readings(spark, base_dir), seed=SAMPLE_SEED)


def approx_median(spark, base_dir):
    return sm.approx_median(readings(spark, base_dir))


def reading_window_summary(spark, base_dir):
    return sm.window_summary(readings(spark, base_dir))
