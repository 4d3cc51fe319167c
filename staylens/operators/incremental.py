"""Per-batch steps of the incremental jobs.

The review state holds one row per review_id: its latest version's
``ingested_at``, clean columns and ``kept`` flag.  Merging a batch keeps,
for every review_id, the version with the greatest ``ingested_at``, so
re-applying a batch or applying batches out of order leaves the same state.
It is kept in parts by ranges of review_id, and a batch needs only those that
hold its reviews.

The hotel summary is maintained from a score-count table, one row per
(hotel_address, score) with the number of current reviews holding it.  A
batch turns each changed review into a -1 for its old (address, score) and
a +1 for its new one; counts add up exactly, so no floating-point sum is
ever subtracted, and only addresses whose counts changed are recomputed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.operators.cleaning import clean_versions, latest_versions
from staylens.schemas import CLEAN_COLUMNS

STATE_COLUMNS = [*CLEAN_COLUMNS, "kept"]
SUMMARY_STATE_COLUMNS = ["review_id", "ingested_at", "hotel_address", "score", "kept"]

PART = "part"
REVIEWS_PER_PART = 500_000
MOST_PARTS = 4096


def review_part(reviews_per_part: int = REVIEWS_PER_PART) -> Column:
    """The part of the state that holds a review.

    Neighbouring ids share a part, so new reviews touch the last ones only.
    Ranges beyond ``MOST_PARTS`` start over at part 0: ids may be sparse, and
    the list of parts stays short.
    """
    return F.pmod(F.floor(F.col("review_id") / reviews_per_part), F.lit(MOST_PARTS)).cast("int")


def batch_state(batch: DataFrame, columns: list[str] = STATE_COLUMNS, cleaned: bool = False) -> DataFrame:
    """The latest version within a batch of every review, as state rows.

    Raw rows are cleaned first, so only the columns that are used get
    shuffled; ``cleaned`` tells that ``batch`` holds clean versions already.
    """
    return latest_versions(batch if cleaned else clean_versions(batch)).select(*columns)


def summary_versions(raw: DataFrame) -> DataFrame:
    """What the hotel summary needs of every raw row: a few short columns."""
    return clean_versions(raw).select(*SUMMARY_STATE_COLUMNS)


def merge_state(
    state: DataFrame,
    updates: DataFrame,
    columns: list[str] = STATE_COLUMNS,
    reviews_per_part: int = REVIEWS_PER_PART,
    parts: int = 1,
) -> DataFrame:
    """Newest version per review_id among the stored and the new rows, with
    the ``part`` of each.

    Rows with equal (review_id, ingested_at) are equal, so ties may pick
    either.  One shuffle of both inputs by part, which also serves the write.
    It makes as many tasks as there are ``parts``, so that a task holds few of
    them however many there are.
    """
    newest = Window.partitionBy(PART, "review_id").orderBy(F.col("ingested_at").desc())
    return (
        state.select(*columns)
        .unionByName(updates.select(*columns))
        .withColumn(PART, review_part(reviews_per_part))
        .repartition(max(1, parts), PART)
        .withColumn("_rank", F.row_number().over(newest))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def clean_table(state: DataFrame) -> DataFrame:
    """The clean table of a state: reviews whose latest version is kept."""
    return state.where(F.col("kept")).select(*CLEAN_COLUMNS)


def changed_reviews(state: DataFrame, updates: DataFrame) -> DataFrame:
    """Reviews of the batch whose latest version is newer than the stored
    one, with the stored (old_*) and the new address, score and kept flag."""
    old = state.select(
        "review_id",
        F.col("ingested_at").alias("old_ingested_at"),
        F.col("hotel_address").alias("old_address"),
        F.col("score").alias("old_score"),
        F.col("kept").alias("old_kept"),
    )
    new = updates.select(
        "review_id",
        "ingested_at",
        F.col("hotel_address").alias("new_address"),
        F.col("score").alias("new_score"),
        F.col("kept").alias("new_kept"),
    )
    joined = new.join(old, "review_id", "left")
    return joined.where(F.col("old_ingested_at").isNull() | (F.col("ingested_at") > F.col("old_ingested_at")))


def score_count_deltas(changes: DataFrame) -> DataFrame:
    """(hotel_address, score, delta) summed over the changed reviews.

    A changed review gives both of its rows at once, so that the stored
    reviews are read and joined only once.
    """
    sides = F.stack(
        F.lit(2),
        *("old_address", "old_score", "old_kept", F.lit(-1)),
        *("new_address", "new_score", "new_kept", F.lit(1)),
    )
    return (
        changes.select(sides.alias("hotel_address", "score", "kept", "delta"))
        .where(F.col("kept") & F.col("hotel_address").isNotNull())
        .groupBy("hotel_address", "score")
        .agg(F.sum("delta").cast("long").alias("delta"))
        .where(F.col("delta") != 0)
    )


def apply_deltas(counts: DataFrame, deltas: DataFrame) -> DataFrame:
    """Score counts plus deltas; rows that reach 0 disappear.  NULL scores
    are a key of their own."""
    return (
        counts.unionByName(deltas.withColumnRenamed("delta", "reviews"))
        .groupBy("hotel_address", "score")
        .agg(F.sum("reviews").alias("reviews"))
        .where(F.col("reviews") > 0)
    )


def summary_from_counts(counts: DataFrame) -> DataFrame:
    """hotel_summary columns from (hotel_address, score, reviews) counts.

    Central moments are weighted sums over the distinct scores of an
    address, so the work is bounded by distinct scores, not by reviews.  The
    mean is put beside each score, so the counts are read and shuffled once.
    """
    scored = F.when(F.col("score").isNotNull(), F.col("reviews"))
    w = scored.cast("double")
    address = Window.partitionBy("hotel_address")
    mean = F.sum(w * F.col("score")).over(address) / F.sum(w).over(address)
    moments = (
        counts.withColumn("mean", mean)
        .groupBy("hotel_address")
        .agg(
            F.coalesce(F.sum(scored), F.lit(0)).alias("n"),
            F.max("mean").alias("mean"),
            F.min("score").alias("lo"),
            F.max("score").alias("hi"),
            F.sum(w * F.pow(F.col("score") - F.col("mean"), 2)).alias("s2"),
            F.sum(w * F.pow(F.col("score") - F.col("mean"), 3)).alias("s3"),
        )
    )
    n = F.col("n").cast("double")
    m2, m3 = F.col("s2") / n, F.col("s3") / n
    skew = (
        F.when(F.col("n") < 3, F.lit(None).cast("double"))
        .when(F.col("lo") == F.col("hi"), F.lit(0.0))
        .otherwise(m3 / F.pow(m2, 1.5) * F.sqrt(n * (n - 1.0)) / (n - 2.0))
    )
    return moments.select(
        "hotel_address",
        F.when(F.col("n") > 0, F.col("mean")).alias("average_score"),
        F.when(F.col("n") > 1, F.sqrt(F.col("s2") / (n - 1.0))).alias("standard_deviation"),
        skew.alias("skew"),
        F.col("n").alias("number_of_reviews"),
    )
