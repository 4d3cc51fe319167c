"""Validation and monitoring of the raw export: missing and unreadable
values, quarantined reviews, stated word counts, versions and arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions import (
    parse_decimal,
    parse_integer,
    parse_review_date,
    parse_tags,
    strip_ascii,
    strip_unicode,
    visit_length,
)
from staylens.functions.dates import utc_day
from staylens.functions.numbers import INTEGER_PATTERN
from staylens.functions.tags import STAY_MARKER
from staylens.functions.text import UNICODE_WHITESPACE_CLASS
from staylens.operators.cleaning import review_text
from staylens.schemas import RAW_TEXT_COLUMNS

DECIMAL_COLUMNS = ["Reviewer_Score", "lat", "lng", "Average_Score"]
INTEGER_COLUMNS = [
    "Total_Number_of_Reviews_Reviewer_Has_Given",
    "Total_Number_of_Reviews",
    "Additional_Number_of_Scoring",
    "Review_Total_Negative_Word_Counts",
    "Review_Total_Positive_Word_Counts",
]
DATE_COLUMNS = ["Review_Date"]
LATE_AFTER_DAYS = 45


def _unreadable(name: str):
    col = F.col(name)
    if name in DECIMAL_COLUMNS:
        parsed = parse_decimal(col)
    elif name in INTEGER_COLUMNS:
        # Any whole number is readable, whatever type it fits.
        return ~strip_ascii(col).rlike(INTEGER_PATTERN)
    elif name in DATE_COLUMNS:
        parsed = parse_review_date(col)
    else:
        return F.lit(False)
    return parsed.isNull()


def raw_review_quality_report(raw: DataFrame) -> DataFrame:
    """Per raw text column: rows, nulls, blanks (empty after stripping white
    space) and unreadable values, computed in a single pass."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for name in RAW_TEXT_COLUMNS:
        col = F.col(name)
        blank = col.isNotNull() & (strip_unicode(col) == F.lit(""))
        bad = col.isNotNull() & ~blank & _unreadable(name)
        aggs += [
            F.count_if(col.isNull()).alias(f"{name}__nulls"),
            F.count_if(blank).alias(f"{name}__blanks"),
            F.count_if(bad).alias(f"{name}__unreadable"),
        ]
    wide = raw.agg(*aggs)
    per_column = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("column_name"),
                    F.col(f"{name}__nulls").cast("long").alias("nulls"),
                    F.col(f"{name}__blanks").cast("long").alias("blanks"),
                    F.col(f"{name}__unreadable").cast("long").alias("unreadable"),
                )
                for name in RAW_TEXT_COLUMNS
            ]
        )
    )
    return wide.select("rows", per_column.alias("c")).select(
        "c.column_name", "rows", "c.nulls", "c.blanks", "c.unreadable"
    )


def quarantine_invalid_reviews(current_raw: DataFrame) -> DataFrame:
    """Kept current reviews with an unreadable score, stay or coordinates.

    One row per (review_id, reason); raw_value shows the offending text.
    The reviews stay in the clean table with NULLs; this is a side table.
    """
    kept = current_raw.where(review_text() != F.lit("")).withColumn("_tags", parse_tags(F.col("Tags")))
    tags = F.col("_tags")
    last_stay = F.try_element_at(F.filter(tags, lambda t: t.contains(STAY_MARKER)), F.lit(-1))
    lat, lng = F.col("lat"), F.col("lng")
    shown = F.concat(
        F.coalesce(lat, F.lit("null")), F.lit(","), F.coalesce(lng, F.lit("null"))
    )
    reasons = F.array(
        F.when(
            parse_decimal(F.col("Reviewer_Score")).isNull(),
            F.struct(F.lit("score").alias("reason"), F.col("Reviewer_Score").alias("raw_value")),
        ),
        F.when(
            last_stay.isNotNull() & visit_length(tags).isNull(),
            F.struct(F.lit("stay").alias("reason"), last_stay.alias("raw_value")),
        ),
        F.when(
            parse_decimal(lat).isNull() | parse_decimal(lng).isNull(),
            F.struct(F.lit("coordinates").alias("reason"), shown.alias("raw_value")),
        ),
    )
    return (
        kept.select("review_id", F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("r"))
        .select("review_id", "r.reason", "r.raw_value")
    )


def _words(col):
    return F.regexp_count(F.coalesce(col, F.lit("")), F.lit("[^" + UNICODE_WHITESPACE_CLASS[1:] + "+"))


def word_count_check(current_raw: DataFrame) -> DataFrame:
    """Rows where a stated word count is unreadable or differs from the
    number of white-space separated words in that review half."""

    def half(name: str, text: str, placeholder: str, stated: str):
        body = F.col(text)
        actual = F.when(body.isNull() | (body == F.lit(placeholder)), F.lit(0)).otherwise(_words(body))
        return F.struct(
            F.lit(name).alias("half"),
            parse_integer(F.col(stated)).alias("stated"),
            actual.cast("int").alias("actual"),
        )

    halves = F.array(
        half("positive", "Positive_Review", "No Positive", "Review_Total_Positive_Word_Counts"),
        half("negative", "Negative_Review", "No Negative", "Review_Total_Negative_Word_Counts"),
    )
    return (
        current_raw.select("review_id", F.explode(halves).alias("h"))
        .select("review_id", "h.half", "h.stated", "h.actual")
        .where(F.col("stated").isNull() | (F.col("stated") != F.col("actual")))
    )


def review_versions(raw: DataFrame) -> DataFrame:
    """Reviews delivered more than once: deliveries, versions, first and
    last arrival, and the score of the first and the latest version.

    Rows are first reduced to distinct (review_id, ingested_at) versions
    with partial aggregation, so even a review delivered millions of times
    is combined map-side before any shuffle; the second aggregation then
    sees only a handful of versions per review.
    """
    versions = (
        raw.groupBy("review_id", "ingested_at")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.first(parse_decimal(F.col("Reviewer_Score"))).alias("score"),
        )
    )
    return (
        versions.groupBy("review_id")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.count(F.lit(1)).alias("versions"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
            F.min_by("score", "ingested_at").alias("first_score"),
            F.max_by("score", "ingested_at").alias("last_score"),
        )
        .where(F.col("deliveries") >= 2)
        .select(
            "review_id",
            F.col("deliveries").cast("long"),
            F.col("versions").cast("long"),
            "first_ingested_at",
            "last_ingested_at",
            "first_score",
            "last_score",
        )
    )


def ingest_batch_profile(raw: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per UTC arrival day: rows, distinct reviews, repeated deliveries,
    edited reviews and reviews arriving more than ``late_after_days`` after
    they were written.

    Deliveries are first combined into distinct (review_id, ingested_at)
    versions by partial aggregation, so repeated copies never travel as raw
    rows; the "earlier version exists" test then runs over the few versions
    of each review, and only per-review rows are shuffled again by day.
    """
    rows = raw.select(
        "review_id",
        "ingested_at",
        utc_day(F.col("ingested_at")).alias("day"),
        F.coalesce(
            F.datediff(utc_day(F.col("ingested_at")), parse_review_date(F.col("Review_Date")))
            > F.lit(late_after_days),
            F.lit(False),
        ).alias("is_late"),
    )
    versions = rows.groupBy("review_id", "ingested_at", "day").agg(
        F.count(F.lit(1)).alias("n"), F.max("is_late").alias("is_late")
    )
    by_review = Window.partitionBy("review_id")
    flagged = versions.withColumn("is_edit", F.col("ingested_at") > F.min("ingested_at").over(by_review))
    per_review = flagged.groupBy("day", "review_id").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        F.max("is_edit").alias("is_edit"),
        F.max("is_late").alias("is_late"),
    )
    return (
        per_review.groupBy("day")
        .agg(
            F.sum("rows").alias("rows"),
            F.count(F.lit(1)).alias("reviews"),
            F.sum("versions").alias("_versions"),
            F.count_if("is_edit").alias("edits"),
            F.count_if("is_late").alias("late"),
        )
        .select(
            "day",
            F.col("rows").cast("long"),
            F.col("reviews").cast("long"),
            (F.col("rows") - F.col("_versions")).cast("long").alias("repeats"),
            F.col("edits").cast("long"),
            F.col("late").cast("long"),
        )
    )
