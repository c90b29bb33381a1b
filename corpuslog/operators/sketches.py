"""Bounded-memory summaries: frequent items, distinct counts and quantiles.

All three are Spark aggregate functions backed by mergeable sketches, so each task keeps a
fixed-size buffer, partial buffers merge in the shuffle, and a hot key costs no more than any
other.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def heavy_hitters(
    df: DataFrame, key: str, fraction: float, error: float, name: str = "est_count"
) -> DataFrame:
    """Values of ``key`` (null included) carrying at least ``fraction`` of all rows.

    Uses Spark's ``approx_top_k`` frequent-items sketch.  Its a-priori error is 3.5 / map size
    times the row count; the map is sized so that this stays below ``error / 2``.  Every value with
    a true share >= ``fraction`` is returned, none with a share below ``fraction - error``, and each
    estimate is within ``error`` of the true count (as a share of all rows).  At most
    1 / (fraction - error) values can qualify, which bounds ``k``.
    """
    tracked = 2 ** math.ceil(math.log2(7.0 / error))
    k = int(math.ceil(1.0 / max(fraction - error, 1e-9))) + 1
    summary = df.agg(
        F.count(F.lit(1)).alias("_n"),
        F.expr(f"approx_top_k(`{key}`, {k}, {tracked})").alias("_top"),
    )
    items = summary.select("_n", F.explode("_top").alias("_it"))
    threshold = (F.lit(fraction) - F.lit(error / 2.0)) * F.col("_n")
    return items.where(F.col("_it.count") >= threshold).select(
        F.col("_it.item").alias(key), F.col("_it.count").cast("long").alias(name)
    )


def distinct_estimate(col: Column, rsd: float = 0.01) -> Column:
    """HyperLogLog++ distinct count with relative standard deviation ``rsd``."""
    return F.approx_count_distinct(col, rsd)


def quantiles(col: Column, probabilities: list[float], accuracy: int = 10_000) -> Column:
    """Greenwald-Khanna quantiles: each result is a value of the column whose rank is within
    n / ``accuracy`` of the exact rank."""
    return F.percentile_approx(col, probabilities, accuracy)
