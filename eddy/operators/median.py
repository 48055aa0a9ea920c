"""Streaming median estimate by fixed-step stochastic approximation.

For each key the estimate starts at the first non-null value and then moves by
``rate`` towards every later value, staying put on equality:

    m <- m + rate  if x > m
    m <- m - rate  if x < m

Each step depends on the previous one, so the fold cannot be merged across
partitions; it parallelises across keys only.  Rows are hash-partitioned by key
and sorted by (key, seq) within partitions, then a per-partition function walks
them batch by batch (Arrow batches of bounded size), carrying the state of the
current key from one batch to the next.  No key is ever held in memory whole,
however many rows it has.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def median_steps(values, rate: float, start=None):
    """Run the fold over ``values`` (NaN = missing) from state ``start``.

    Returns the estimate after each element and the final state.
    """
    m = start
    out = np.empty(len(values))
    for i, x in enumerate(values):
        if x == x:  # not NaN
            if m is None:
                m = x
            elif x > m:
                m = m + rate
            elif x < m:
                m = m - rate
        out[i] = np.nan if m is None else m
    return out, m


def _walk(batches: Iterator[pd.DataFrame], key: str, value: str, rate: float,
          running: bool, seq: str) -> Iterator[pd.DataFrame]:
    cur_key, m, n = None, None, 0
    finals: list[tuple] = []
    for pdf in batches:
        if pdf.empty:
            continue
        keys = pdf[key].to_numpy(dtype=object)
        vals = pdf[value].to_numpy(dtype="float64", na_value=np.nan)
        est = np.empty(len(pdf))
        began = pdf["_n"].to_numpy(dtype="float64", na_value=np.nan) if "_n" in pdf else np.full(len(pdf), np.nan)
        # split the batch into runs of equal keys
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        ends = np.r_[starts[1:], len(keys)]
        for s, e in zip(starts, ends):
            k = keys[s]
            if k != cur_key:
                if cur_key is not None and not running:
                    finals.append((cur_key, m, n))
                cur_key, m, n = k, None, 0
                if not np.isnan(began[s]):  # the key's first row holds an earlier state
                    m, n = pdf["_m"].iloc[s], int(began[s])
                    m = None if pd.isna(m) else float(m)
            seg, m = median_steps(vals[s:e], rate, m)
            est[s:e] = seg
            n += int(np.count_nonzero(~np.isnan(vals[s:e])))
        if running:
            yield pd.DataFrame({seq: pdf[seq], key: pdf[key], value: pdf[value],
                                "median_estimate": est})
        elif finals:
            yield pd.DataFrame(finals, columns=[key, "median_estimate", "n"])
            finals = []
    if cur_key is not None and not running:
        yield pd.DataFrame([(cur_key, m, n)], columns=[key, "median_estimate", "n"])


def _sorted_by_key(rows: DataFrame, key: str, seq: str, num_partitions: int | None) -> DataFrame:
    parts = rows.repartition(num_partitions, key) if num_partitions else rows.repartition(key)
    return parts.sortWithinPartitions(key, seq)


def median_estimate(rows: DataFrame, rate: float = 1.0, key: str = "stream_key",
                    value: str = "value", seq: str = "seq",
                    num_partitions: int | None = None, start: DataFrame | None = None) -> DataFrame:
    """Final estimate and number of non-null values per key.

    ``start`` is an earlier result over rows that come before these; the estimates go on
    from there, and keys without new rows keep theirs.
    """
    schema = T.StructType([T.StructField(key, T.StringType()),
                           T.StructField("median_estimate", T.DoubleType()),
                           T.StructField("n", T.LongType())])
    rows = rows.select(key, seq, value)
    if start is not None:  # the state is a row before all others of its key: nulls sort first
        rows = rows.unionByName(start.select(key, F.col("median_estimate").alias("_m"), F.col("n").alias("_n")),
                                allowMissingColumns=True)
    src = _sorted_by_key(rows, key, seq, num_partitions)
    return src.mapInPandas(lambda it: _walk(it, key, value, rate, False, seq), schema)


def running_median_estimate(rows: DataFrame, rate: float = 1.0, key: str = "stream_key",
                            value: str = "value", seq: str = "seq",
                            num_partitions: int | None = None) -> DataFrame:
    """The estimate after every row (unchanged by a null value, null before the first)."""
    schema = T.StructType([T.StructField(seq, T.LongType()), T.StructField(key, T.StringType()),
                           T.StructField(value, T.DoubleType()),
                           T.StructField("median_estimate", T.DoubleType())])
    src = _sorted_by_key(rows.select(seq, key, value), key, seq, num_partitions)
    return src.mapInPandas(lambda it: _walk(it, key, value, rate, True, seq), schema)
