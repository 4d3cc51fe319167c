"""Review aggregates over clean reviews: cities, origins, trips, stays,
months, scores and approximate per-hotel sketches.

All groupings are algebraic or sketch aggregates, so Spark combines rows
map-side before the shuffle and a hot key never travels as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions import parse_decimal, parse_review_date, strip_unicode

# Relative accuracy of approximate percentiles: rank error at most n / 10000.
PERCENTILE_ACCURACY = 10_000
# log2 of the HyperLogLog register count; 2^12 registers give about 1.6%
# standard error, and small sets are counted exactly by the sketch's list mode.
HLL_LG_CONFIG_K = 12


def scored(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("score").isNotNull())


def city_score_summary(clean: DataFrame) -> DataFrame:
    """Per city: distinct hotel addresses, scored reviews, mean score and
    share of positive reviews."""
    return clean.groupBy("city").agg(
        F.count_distinct("hotel_address").alias("hotels"),
        F.count("score").alias("reviews"),
        F.avg("score").alias("average_score"),
        F.avg("sentiment").alias("positive_share"),
    )


def hotel_sentiment_share(clean: DataFrame) -> DataFrame:
    """Per address: labelled reviews, positive ones and their share."""
    return (
        clean.where(F.col("hotel_address").isNotNull() & F.col("sentiment").isNotNull())
        .groupBy("hotel_address")
        .agg(F.count(F.lit(1)).alias("labelled"), F.count_if(F.col("sentiment") == 1).alias("positive"))
        .select(
            "hotel_address",
            "labelled",
            F.col("positive").cast("long").alias("positive"),
            (F.col("positive") / F.col("labelled")).alias("positive_share"),
        )
    )


def monthly_hotel_scores(clean: DataFrame) -> DataFrame:
    """Per address and month of the review date: scored reviews and mean.

    ``clean`` must carry the raw ``Review_Date`` column.
    """
    dated = scored(clean).where(F.col("hotel_address").isNotNull()).withColumn(
        "_date", parse_review_date(F.col("Review_Date"))
    )
    return (
        dated.where(F.col("_date").isNotNull())
        .groupBy("hotel_address", F.trunc("_date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("reviews"), F.avg("score").alias("average_score"))
    )


def origin(col) -> F.Column:
    """Reviewer nationality stripped of surrounding white space; '' is NULL."""
    stripped = strip_unicode(col)
    return F.when(stripped != F.lit(""), stripped)


def origin_score_summary(clean: DataFrame) -> DataFrame:
    """Per stripped reviewer nationality: scored reviews, mean score and
    positive share; missing nationalities form one NULL group."""
    return (
        scored(clean)
        .groupBy(origin(F.col("reviewer_origin")).alias("origin"))
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.avg("score").alias("average_score"),
            F.avg("sentiment").alias("positive_share"),
        )
    )


def trip_party_summary(clean: DataFrame) -> DataFrame:
    """Scored reviews, mean score and mean stay per (trip type, party type)."""
    return (
        scored(clean)
        .groupBy("trip_type", "visitor_type")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.avg("score").alias("average_score"),
            F.avg("visit_length").alias("average_stay"),
        )
    )


def visit_length_summary(clean: DataFrame) -> DataFrame:
    """Scored reviews, mean score and positive share per nights stayed."""
    return (
        scored(clean)
        .groupBy("visit_length")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.avg("score").alias("average_score"),
            F.avg("sentiment").alias("positive_share"),
        )
    )


def score_histogram(clean: DataFrame) -> DataFrame:
    """Reviews per distinct score and their share of all scored reviews.

    The total is a scalar subquery, computed once and shipped as a value.
    """
    rows = scored(clean)
    total = rows.agg(F.count(F.lit(1)))
    return (
        rows.groupBy("score")
        .agg(F.count(F.lit(1)).alias("reviews"))
        .withColumn("share", F.col("reviews") / total.scalar())
    )


def approx_hotel_score_quantiles(clean: DataFrame) -> DataFrame:
    """Per address: exact count and approximate 10th, 50th and 90th
    percentile of the scores (each an actual score, rank error <= n/10000)."""
    q = F.percentile_approx("score", [0.1, 0.5, 0.9], PERCENTILE_ACCURACY)
    return (
        scored(clean)
        .where(F.col("hotel_address").isNotNull())
        .groupBy("hotel_address")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "hotel_address",
            "n",
            F.col("_q")[0].alias("p10"),
            F.col("_q")[1].alias("p50"),
            F.col("_q")[2].alias("p90"),
        )
    )


def approx_distinct_origins_by_hotel(clean: DataFrame) -> DataFrame:
    """Per address: exact review count and a HyperLogLog estimate of the
    distinct stripped nationalities.  Sketches merge map-side, so a hotel
    with a third of all reviews still sends one small sketch per split."""
    return (
        clean.where(F.col("hotel_address").isNotNull())
        .groupBy("hotel_address")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.hll_sketch_agg(origin(F.col("reviewer_origin")), HLL_LG_CONFIG_K).alias("_sketch"),
        )
        .select(
            "hotel_address",
            "reviews",
            F.coalesce(F.hll_sketch_estimate("_sketch"), F.lit(0)).cast("long").alias("origins"),
        )
    )


# Bands of the reviewer's own review count: (label, lowest count, highest count).
EXPERIENCE_BANDS = [("1", 1, 1), ("2-4", 2, 4), ("5-9", 5, 9), ("10-24", 10, 24), ("25+", 25, None)]


def experience_band(col) -> F.Column:
    """Band label of a reviewer's review count; 'unknown' when missing or below 1."""
    result = None
    for label, low, high in EXPERIENCE_BANDS:
        cond = col >= F.lit(low) if high is None else col.between(low, high)
        result = F.when(cond, F.lit(label)) if result is None else result.when(cond, F.lit(label))
    return result.otherwise(F.lit("unknown"))


def reviewer_experience_summary(clean: DataFrame) -> DataFrame:
    """Scored reviews, mean score and positive share by how many reviews the
    reviewer has written (in bands)."""
    return (
        scored(clean)
        .groupBy(experience_band(F.col("number_user_reviews")).alias("experience"))
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.avg("score").alias("average_score"),
            F.avg("sentiment").alias("positive_share"),
        )
    )


def hotel_rating_gap(clean: DataFrame) -> DataFrame:
    """Per address: the site's published mean (Average_Score of the most
    recently delivered current review), the mean of the current review
    scores, their count and the gap (review mean minus published mean).

    ``clean`` must carry the raw ``Average_Score`` column.
    """
    latest = F.struct(F.col("ingested_at"), F.col("review_id"))
    return (
        clean.where(F.col("hotel_address").isNotNull())
        .groupBy("hotel_address")
        .agg(
            F.max_by(parse_decimal(F.col("Average_Score")), latest).alias("published_score"),
            F.avg("score").alias("review_mean"),
            F.count("score").alias("reviews"),
        )
        .withColumn("gap", F.col("review_mean") - F.col("published_score"))
    )
