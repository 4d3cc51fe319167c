"""Cleaning the raw export into clean reviews.

The cleaning is a single narrow stage (projections and one filter), so it
streams through each input split without a shuffle.  Reducing the export to
the latest version of each review is the only shuffle, keyed by review_id,
whose groups are tiny (a delivery and its edits) and therefore never skewed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions import (
    PARTY_TYPES,
    city_from_address,
    merge_review_text,
    parse_decimal,
    parse_integer,
    parse_tags,
    trip_type,
    visit_length,
    visitor_type,
)
from staylens.schemas import RAW_COLUMNS

SENTIMENT_THRESHOLD = 6.0


def sentiment(score: Column, threshold: float = SENTIMENT_THRESHOLD) -> Column:
    """1 when the score is at least ``threshold``, 0 below it, NULL without a score."""
    return F.when(score >= F.lit(threshold), F.lit(1)).when(score.isNotNull(), F.lit(0))


def review_text() -> Column:
    """The merged review text of a raw row ('' when the row has no text)."""
    return merge_review_text(F.col("Positive_Review"), F.col("Negative_Review"))


def clean_versions(
    raw: DataFrame,
    sentiment_threshold: float = SENTIMENT_THRESHOLD,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Clean columns for every raw row, plus ``kept`` (merged text not '').

    Incremental jobs need the rows that are not kept too: a latest version
    with no text removes the review from the clean table.  Output columns
    follow ``CLEAN_COLUMNS``, then ``kept``, then the raw columns in ``keep``.
    """
    base = raw.select(
        "review_id",
        "ingested_at",
        F.col("Hotel_Address").alias("hotel_address"),
        F.col("Hotel_Name").alias("hotel_name"),
        F.col("Reviewer_Nationality").alias("reviewer_origin"),
        parse_integer(F.col("Total_Number_of_Reviews_Reviewer_Has_Given")).alias(
            "number_user_reviews"
        ),
        parse_decimal(F.col("Reviewer_Score")).alias("score"),
        parse_decimal(F.col("lat")).alias("hotel_latitude"),
        parse_decimal(F.col("lng")).alias("hotel_longitude"),
        review_text().alias("review_text"),
        parse_tags(F.col("Tags")).alias("_tags"),
        *keep,
    )
    # Tags are parsed once; the optimizer keeps this projection separate
    # rather than repeat the parsing for each of the three attributes.
    tags = F.col("_tags")
    return base.select(
        "review_id",
        "ingested_at",
        "hotel_address",
        "hotel_name",
        "reviewer_origin",
        "number_user_reviews",
        "score",
        "hotel_latitude",
        "hotel_longitude",
        "review_text",
        sentiment(F.col("score"), sentiment_threshold).alias("sentiment"),
        visit_length(tags).alias("visit_length"),
        trip_type(tags).alias("trip_type"),
        visitor_type(tags).alias("visitor_type"),
        city_from_address(F.col("hotel_address")).alias("city"),
        (F.col("review_text") != F.lit("")).alias("kept"),
        *keep,
    )


def clean_reviews(
    raw: DataFrame,
    sentiment_threshold: float = SENTIMENT_THRESHOLD,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Clean every raw row whose merged text is not '' (repeats kept).

    Values are copied or parsed from the export; unreadable numbers become
    NULL, a NULL score gives a NULL sentiment.  Tag-derived attributes take
    the last matching tag.  Output columns follow ``CLEAN_COLUMNS``, then
    the raw columns named in ``keep``, unchanged.  The text filter is pushed
    below the tag parsing by the optimizer, so dropped rows cost no parsing.
    """
    return clean_versions(raw, sentiment_threshold, keep).where(F.col("kept")).drop("kept")


def latest_versions(rows: DataFrame) -> DataFrame:
    """The row with the greatest ingested_at of every review_id.

    Rows sharing (review_id, ingested_at) are identical, so any one of them
    answers.  The window is partitioned by review_id, whose groups are tiny
    (a delivery and its edits); Spark applies the ``row_number() = 1`` limit
    before the shuffle as well, so repeated deliveries in one input split
    are dropped before they are exchanged.
    """
    latest = Window.partitionBy("review_id").orderBy(F.col("ingested_at").desc())
    return (
        rows.withColumn("_version_rank", F.row_number().over(latest))
        .where(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )


def current_reviews(raw: DataFrame) -> DataFrame:
    """The latest delivery of every review_id, all raw columns unchanged."""
    return latest_versions(raw).select(*RAW_COLUMNS)


def current_clean_reviews(raw: DataFrame, keep: tuple[str, ...] = (), tasks: int | None = None) -> DataFrame:
    """Clean rows of the latest version of every review.

    A review whose latest version has no text is absent, even when an
    earlier version had text.  ``keep`` names raw columns to carry along.

    Cleaning is a per-row function, so rows are cleaned before the latest
    version is picked: the shuffle by review_id then carries only the
    derived columns a query uses (often an address and a score), not the
    review text the keep test reads.  ``tasks`` sets how many tasks share the
    reviews from there on, for queries that keep the text of many.
    """
    versions = clean_versions(raw, keep=keep)
    if tasks is not None:
        versions = versions.repartition(tasks, "review_id")
    return latest_versions(versions).where(F.col("kept")).drop("kept")


def conversion_counts(raw: DataFrame) -> DataFrame:
    """Rows read and rows kept by the cleaning, in one pass over the export."""
    kept = review_text() != F.lit("")
    return raw.agg(
        F.count(F.lit(1)).alias("inputs"),
        F.count_if(kept).cast("long").alias("outputs"),
    )


def review_tag_attributes(raw: DataFrame) -> DataFrame:
    """Parsed tags, nights stayed, trip type and party type of every raw row."""
    tagged = raw.select("review_id", "ingested_at", parse_tags(F.col("Tags")).alias("tags"))
    return tagged.select(
        "review_id",
        "ingested_at",
        "tags",
        visit_length(F.col("tags")).alias("visit_length"),
        trip_type(F.col("tags")).alias("trip_type"),
        visitor_type(F.col("tags")).alias("visitor_type"),
    )


def kept_tags(raw: DataFrame) -> DataFrame:
    """One row per tag occurrence of the raw rows the cleaning keeps."""
    kept = raw.where(review_text() != F.lit(""))
    return kept.select(F.explode(parse_tags(F.col("Tags"))).alias("tag"))


def distinct_tags(raw: DataFrame) -> DataFrame:
    """Vocabulary of stripped tags among kept rows (exact comparison)."""
    return kept_tags(raw).distinct()


def visitor_type_counts(raw: DataFrame) -> DataFrame:
    """Occurrences of each party-type tag among kept rows; unseen types get 0.

    Every occurrence counts, so a row holding a type twice counts twice.
    The six types are a fixed, tiny list joined by broadcast.
    """
    spark = raw.sparkSession
    types = spark.createDataFrame([(t,) for t in PARTY_TYPES], "visitor_type string")
    counts = (
        kept_tags(raw)
        .where(F.col("tag").isin(PARTY_TYPES))
        .groupBy(F.col("tag").alias("visitor_type"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        types.join(counts, "visitor_type", "left")
        .select("visitor_type", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))
    )


def preview(df: DataFrame, k: int = 5, order: tuple[str, ...] = ("review_id", "ingested_at")) -> DataFrame:
    """The first ``k`` rows of any table in ``order`` (the export's key
    order by default), all columns; a distributed top-k, not a sort."""
    return df.orderBy(*order).limit(k)
