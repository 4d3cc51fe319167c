"""Distributed ordering helpers: global row numbers and order cut-offs.

A window with ``orderBy`` but no ``partitionBy`` moves every row into one
task.  These helpers split the key range into buckets at approximate
quantiles, count each bucket, turn the counts into offsets, and number rows
inside each bucket in parallel.  Only the per-bucket counts (one row per
bucket) ever reach the driver, and the bucket count grows with the input so
each bucket stays a bounded amount of work.
"""

from __future__ import annotations

import bisect
import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows one bucket may hold before the input is split into more buckets.
ROWS_PER_BUCKET = 2_000_000


def _with_bucket(df: DataFrame, order_col: str, splits: list[float]) -> DataFrame:
    """Add ``_bucket``, the index of the range of ``order_col`` between split
    points (a binary search in the JVM).  A monotone function of the value,
    so ordering by (bucket, value) equals ordering by value whatever the
    split points are."""
    if not splits:
        return df.withColumn("_bucket", F.lit(0))
    bucketizer = Bucketizer(
        splits=[-math.inf, *splits, math.inf], inputCol="_order_value", outputCol="_bucket_value"
    )
    valued = df.withColumn("_order_value", F.col(order_col).cast("double"))
    return (
        bucketizer.transform(valued)
        .withColumn("_bucket", F.col("_bucket_value").cast("int"))
        .drop("_order_value", "_bucket_value")
    )


def _splits(df: DataFrame, order_col: str, rows: int) -> list[float]:
    buckets = max(1, math.ceil(rows / ROWS_PER_BUCKET))
    if buckets == 1:
        return []
    probs = [i / buckets for i in range(1, buckets)]
    points = df.approxQuantile(order_col, probs, 1.0 / (4 * buckets))
    return sorted(set(points))


def global_row_number(df: DataFrame, order_col: str, out: str = "position", ties: tuple[str, ...] = ()) -> DataFrame:
    """Add ``out`` = 1, 2, ... in ascending order of the numeric ``order_col``.

    Equal values are numbered in the order of the ``ties`` columns.
    ``order_col`` must be non-null, and unique together with ``ties`` for the
    numbering to be deterministic.  Runs two small jobs (row count and bucket counts) before
    returning the lazy result.
    """
    rows = df.count()
    splits = _splits(df, order_col, rows)
    bucketed = _with_bucket(df, order_col, splits)
    counts = sorted(
        (r["_bucket"], r["n"]) for r in bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("n")).collect()
    )
    offsets, running = [], 0
    for bucket, n in counts:
        offsets.append((bucket, running))
        running += n
    bucket_type = bucketed.schema["_bucket"].dataType.simpleString()
    before = df.sparkSession.createDataFrame(offsets, f"_bucket {bucket_type}, _before long")
    local = Window.partitionBy("_bucket").orderBy(order_col, *ties)
    return (
        bucketed.withColumn("_rank", F.row_number().over(local))
        .join(before, "_bucket")
        .withColumn(out, (F.col("_before") + F.col("_rank")).cast("long"))
        .drop("_bucket", "_before", "_rank")
    )


def nth_smallest(df: DataFrame, order_col: str, n: int) -> float | int | None:
    """The ``n``-th smallest value of the numeric, unique ``order_col``.

    Counts rows per quantile bucket, finds the bucket holding the n-th row,
    and orders only that bucket.  Returns None when ``n`` exceeds the rows.
    """
    if n <= 0:
        return None
    rows = df.count()
    if n > rows:
        return None
    splits = _splits(df, order_col, rows)
    bucketed = _with_bucket(df, order_col, splits)
    counts = sorted(
        (r["_bucket"], r["n"]) for r in bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("n")).collect()
    )
    cumulative, before = [], 0
    for _, c in counts:
        before += c
        cumulative.append(before)
    idx = bisect.bisect_left(cumulative, n)
    bucket = counts[idx][0]
    rank_in_bucket = n - (cumulative[idx - 1] if idx > 0 else 0)
    local = Window.partitionBy("_bucket").orderBy(order_col)
    row = (
        bucketed.where(F.col("_bucket") == bucket)
        .withColumn("_rank", F.row_number().over(local))
        .where(F.col("_rank") == rank_in_bucket)
        .select(order_col)
        .first()
    )
    return row[0]
