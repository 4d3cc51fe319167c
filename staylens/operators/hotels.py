"""Hotel statistics, directory, report and rankings.

Addresses and names are different keys: the directory has one row per
hotel name, the summary one row per address, and the report joins them on
address, so an address shared by two names repeats its summary row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions import city_from_address
from staylens.operators.ranking import global_row_number
from staylens.operators.stats import (
    population_aggs,
    population_columns,
    score_summary_aggs,
    score_summary_columns,
)
from staylens.schemas import SUMMARY_COLUMNS
from staylens.session import shared_dir


def hotel_summary(clean: DataFrame) -> DataFrame:
    """Per address: mean, sample deviation, corrected skew and count of scores.

    Rows with a NULL address are left out; NULL scores do not count, so an
    address whose scores are all unreadable appears with count 0.
    """
    return (
        clean.where(F.col("hotel_address").isNotNull())
        .groupBy("hotel_address")
        .agg(*score_summary_aggs(F.col("score")))
        .select("hotel_address", *score_summary_columns())
    )


def hotel_directory(clean: DataFrame) -> DataFrame:
    """One row per hotel name: address, city and coordinates of the name's
    review with the lowest review_id.

    ``min_by`` keeps one candidate per name and input split before the
    shuffle, so a very large hotel costs no more than a small one.
    """
    first = F.min_by(
        F.struct(
            F.col("hotel_address").alias("hotel_address"),
            F.col("city").alias("city"),
            F.col("hotel_latitude").alias("latitude"),
            F.col("hotel_longitude").alias("longitude"),
        ),
        F.col("review_id"),
    )
    return (
        clean.where(F.col("hotel_name").isNotNull())
        .groupBy(F.col("hotel_name").alias("name"))
        .agg(first.alias("_first"))
        .select("name", "_first.hotel_address", "_first.city", "_first.latitude", "_first.longitude")
    )


def summary_and_directory(clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    """:func:`hotel_summary` and :func:`hotel_directory` from one pass over the reviews.

    The reviews are grouped by address and by name at the same time.  The
    result has a row per address and per name and is kept in the shared
    folder, so neither half reads the reviews again.
    """
    shared_dir(clean.sparkSession)
    keys = ["hotel_address", "hotel_name"]
    place = {"hotel_address": "hotel_address", "city": "city", "latitude": "hotel_latitude", "longitude": "hotel_longitude"}
    # Grouping columns are null in the other grouping, so the place is taken from copies.
    copied = clean.select("review_id", "score", *keys, F.struct(*(F.col(c).alias(n) for n, c in place.items())).alias("_place"))
    first = F.min_by("_place", "review_id").alias("_first")
    grouped = (
        copied.groupingSets([["hotel_address"], ["hotel_name"]], *keys)
        .agg(F.grouping("hotel_address").alias("_by_name"), *score_summary_aggs(F.col("score")), first)
        .checkpoint()
    )
    summary = grouped.where("_by_name = 0 and hotel_address is not null").select("hotel_address", *score_summary_columns())
    directory = grouped.where("_by_name = 1 and hotel_name is not null").select(F.col("hotel_name").alias("name"), "_first.*")
    return summary, directory


def hotel_first_reviews(clean: DataFrame) -> DataFrame:
    """Lowest review_id of every hotel name."""
    return (
        clean.where(F.col("hotel_name").isNotNull())
        .groupBy(F.col("hotel_name").alias("name"))
        .agg(F.min("review_id").alias("first_review_id"))
    )


def hotel_listing(clean: DataFrame) -> DataFrame:
    """Hotel names numbered from 1 in the order of their first review."""
    # Numbering reads this short table three times: once is enough for the reviews.
    shared_dir(clean.sparkSession)
    firsts = hotel_first_reviews(clean).checkpoint()
    return global_row_number(firsts, "first_review_id").select("position", "name")


def hotel_report(summary: DataFrame, directory: DataFrame) -> DataFrame:
    """The summary left-joined to the directory on exactly equal addresses.

    Both inputs are aggregates with one row per address or per name; Spark's
    adaptive execution turns the join into a broadcast join when the runtime
    size of the directory is under its threshold.
    """
    d = directory.select(
        F.col("hotel_address").alias("_d_address"), "name", "city", "latitude", "longitude"
    )
    return summary.join(d, summary["hotel_address"] == d["_d_address"], "left").select(
        *SUMMARY_COLUMNS, "name", "city", "latitude", "longitude"
    )


def _rounded(col: str):
    return F.round(F.col(col), 6)


def best_hotels(summary: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` addresses with the highest mean score (ties by address)."""
    return summary.orderBy(_rounded("average_score").desc_nulls_last(), F.col("hotel_address").asc()).limit(k)


def worst_hotels(summary: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` addresses with the lowest mean score (ties by address)."""
    return summary.orderBy(_rounded("average_score").asc_nulls_last(), F.col("hotel_address").asc()).limit(k)


def most_reviewed_hotels(summary: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` addresses with the most scored reviews (ties by address)."""
    return summary.orderBy(F.col("number_of_reviews").desc(), F.col("hotel_address").asc()).limit(k)


def top_rated_hotels(report: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best report rows with the hotel's name and location."""
    return (
        report.orderBy(
            _rounded("average_score").desc_nulls_last(),
            F.col("hotel_address").asc(),
            F.col("name").asc_nulls_last(),
        )
        .limit(k)
        .select("hotel_address", "name", "city", "latitude", "longitude", "average_score", "number_of_reviews")
    )


def best_hotels_by_city(summary: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` addresses by mean score within each city.

    Spark turns ``rank <= k`` into a per-city limit applied before the
    shuffle, so each city sends at most ``k`` rows per split.
    """
    by_city = Window.partitionBy("city").orderBy(_rounded("average_score").desc(), F.col("hotel_address").asc())
    return (
        summary.where(F.col("average_score").isNotNull())
        .withColumn("city", city_from_address(F.col("hotel_address")))
        .withColumn("rank", F.row_number().over(by_city))
        .where(F.col("rank") <= k)
        .select("city", F.col("rank").cast("int"), "hotel_address", "average_score", "number_of_reviews")
    )


def hotel_population_stats(clean: DataFrame) -> DataFrame:
    """Per hotel name: mean, population deviation, count and plain skew."""
    return (
        clean.where(F.col("hotel_name").isNotNull())
        .groupBy(F.col("hotel_name").alias("name"))
        .agg(*population_aggs(F.col("score")))
        .select("name", *population_columns())
    )


def name_address_conflicts(clean: DataFrame) -> DataFrame:
    """Names seen at several addresses and addresses seen under several names.

    Reduces to distinct (name, address) pairs with their review counts
    first, then counts per name and per address; both steps are partial
    aggregations.
    """
    pairs = (
        clean.where(F.col("hotel_name").isNotNull() & F.col("hotel_address").isNotNull())
        .groupBy("hotel_name", "hotel_address")
        .agg(F.count(F.lit(1)).alias("reviews"))
    )

    def side(kind: str, key: str) -> DataFrame:
        return (
            pairs.groupBy(F.col(key).alias("value"))
            .agg(F.count(F.lit(1)).alias("distinct_count"), F.sum("reviews").alias("review_count"))
            .where(F.col("distinct_count") >= 2)
            .select(
                F.lit(kind).alias("kind"),
                "value",
                F.col("distinct_count").cast("long"),
                F.col("review_count").cast("long"),
            )
        )

    return side("name", "hotel_name").unionByName(side("address", "hotel_address"))
