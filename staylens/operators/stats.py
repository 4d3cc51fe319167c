"""Score statistics as mergeable aggregates.

Every statistic here is an algebraic aggregate (count, mean, central
moments, min, max), so Spark computes partial aggregates before the shuffle.
A hotel holding a third of all reviews therefore sends one partial row per
input split, never its reviews, through the exchange.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def score_summary_aggs(score: Column) -> list[Column]:
    """Aggregates behind :func:`score_summary_columns`."""
    return [
        F.count(score).alias("_n"),
        F.avg(score).alias("_mean"),
        F.stddev_samp(score).alias("_sd"),
        F.skewness(score).alias("_g1"),
        F.min(score).alias("_min"),
        F.max(score).alias("_max"),
    ]


def score_summary_columns() -> list[Column]:
    """Mean, sample deviation, bias-corrected skew and count.

    skew is NULL below three scores, 0 when all scores are equal, and
    otherwise g1 * sqrt(n(n-1)) / (n-2), where g1 = m3 / m2^1.5 uses central
    moments with divisor n (the adjusted Fisher-Pearson coefficient).
    """
    n = F.col("_n").cast("double")
    corrected = F.col("_g1") * F.sqrt(n * (n - F.lit(1.0))) / (n - F.lit(2.0))
    skew = (
        F.when(F.col("_n") < 3, F.lit(None).cast("double"))
        .when(F.col("_min") == F.col("_max"), F.lit(0.0))
        .otherwise(corrected)
    )
    return [
        F.col("_mean").alias("average_score"),
        F.col("_sd").alias("standard_deviation"),
        skew.alias("skew"),
        F.col("_n").cast("long").alias("number_of_reviews"),
    ]


def population_aggs(score: Column) -> list[Column]:
    return [
        F.count(score).alias("_n"),
        F.avg(score).alias("_mean"),
        F.stddev_pop(score).alias("_sd"),
        F.skewness(score).alias("_g1"),
        F.min(score).alias("_min"),
        F.max(score).alias("_max"),
    ]


def population_columns() -> list[Column]:
    """Mean, population deviation, count and uncorrected skew (NULL when the
    scores are all equal or absent)."""
    skew = F.when((F.col("_n") == 0) | (F.col("_min") == F.col("_max")), F.lit(None).cast("double")).otherwise(
        F.col("_g1")
    )
    return [
        F.col("_mean").alias("average_score"),
        F.col("_sd").alias("standard_deviation"),
        F.col("_n").cast("long").alias("number_of_reviews"),
        skew.alias("skew"),
    ]
