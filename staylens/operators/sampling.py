"""Training sets: labelled text, class sizes, balancing and the split.

Balancing keeps every minority row and the same number of majority rows
with the lowest review_id.  Instead of an unordered ``limit`` (which picks
arbitrary rows and funnels them through one task), the cut-off review_id is
found from per-bucket counts and applied as a filter, so the result does not
depend on partitioning and no step gathers the rows in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions import seeded_percent
from staylens.operators.ranking import nth_smallest

SPLIT_SEED = 12345
TRAIN_PERCENT = 70
RATING_THRESHOLD = 5.0


def labeled_sentiment_text(clean: DataFrame, text: str = "review_text") -> DataFrame:
    """review_id, sentiment as a DOUBLE label, and the text, for rows with a
    sentiment.  ``text`` names the column that holds it or its word counts."""
    return clean.where(F.col("sentiment").isNotNull()).select(
        "review_id", F.col("sentiment").cast("double").alias("label"), text
    )


def labeled_score_text(clean: DataFrame) -> DataFrame:
    """review_id, the score as label, and the text, for rows with a score."""
    return clean.where(F.col("score").isNotNull()).select(
        "review_id", F.col("score").alias("label"), "review_text"
    )


def class_counts(clean: DataFrame, rating_threshold: float = RATING_THRESHOLD) -> DataFrame:
    """Sizes of both sentiment classes and both score sides, in one pass."""
    rows = clean.where(F.col("score").isNotNull())
    wide = rows.agg(
        F.count_if(F.col("sentiment") == 1).alias("s1"),
        F.count_if(F.col("sentiment") == 0).alias("s0"),
        F.count_if(F.col("score") > F.lit(rating_threshold)).alias("r1"),
        F.count_if(F.col("score") <= F.lit(rating_threshold)).alias("r0"),
    )
    sides = F.array(
        *[
            F.struct(F.lit(task).alias("task"), F.lit(side).alias("side"), F.col(c).cast("long").alias("n"))
            for task, side, c in [("sentiment", 1, "s1"), ("sentiment", 0, "s0"), ("rating", 1, "r1"), ("rating", 0, "r0")]
        ]
    )
    return wide.select(F.explode(sides).alias("s")).select("s.task", "s.side", "s.n")


def balance(rows: DataFrame, majority: Column, order_col: str = "review_id") -> DataFrame:
    """All rows where ``majority`` is false, plus as many rows where it is
    true, taken in ``order_col`` order (all of them if there are fewer).

    ``order_col`` must be unique.  With no minority rows the result is empty.
    """
    # Ids and sides decide where to cut; the texts are not touched for it.
    sides = rows.select(order_col, majority.alias("_majority")).persist()
    try:
        counts = sides.groupBy("_majority").agg(F.count(F.lit(1)).alias("n")).collect()
        sizes = {r["_majority"]: r["n"] for r in counts}
        minority, majority_rows = sizes.get(False, 0), sizes.get(True, 0)
        if majority_rows <= minority:
            return rows
        cutoff = nth_smallest(sides.where(F.col("_majority")), order_col, minority)
    finally:
        sides.unpersist()
    return rows.where(~majority if cutoff is None else ~majority | (F.col(order_col) <= F.lit(cutoff)))


def balanced_sentiment_set(labeled: DataFrame) -> DataFrame:
    """All negative rows plus as many positives, lowest review_id first."""
    return balance(labeled, F.col("label") == F.lit(1.0))


def balanced_score_set(labeled_scores: DataFrame, rating_threshold: float = RATING_THRESHOLD) -> DataFrame:
    """All scores at most ``rating_threshold`` plus as many higher ones."""
    return balance(labeled_scores, F.col("label") > F.lit(rating_threshold))


def split_column(seed: int = SPLIT_SEED, train_percent: int = TRAIN_PERCENT) -> Column:
    """'train' or 'test' from the review_id and the seed alone."""
    return F.when(seeded_percent(seed, F.col("review_id")) < F.lit(train_percent), F.lit("train")).otherwise(
        F.lit("test")
    )


def train_test_split(
    rows: DataFrame, seed: int = SPLIT_SEED, train_percent: int = TRAIN_PERCENT
) -> tuple[DataFrame, DataFrame]:
    """About ``train_percent`` percent of rows for training, the rest for
    testing; a row's side never changes with partitioning or other rows."""
    tagged = rows.withColumn("_split", split_column(seed, train_percent))
    return (
        tagged.where(F.col("_split") == "train").drop("_split"),
        tagged.where(F.col("_split") == "test").drop("_split"),
    )
