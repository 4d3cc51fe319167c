"""Review analytics jobs over current clean reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.operators import analytics, cleaning
from staylens.plans import sql_text
from staylens.sources.tables import read_raw_reviews


def _current_clean(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return cleaning.current_clean_reviews(read_raw_reviews(spark, data_dir), keep=keep)


def city_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.city_score_summary(_current_clean(spark, data_dir))


def hotel_sentiment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.hotel_sentiment_share(_current_clean(spark, data_dir))


def monthly_hotel_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.monthly_hotel_scores(_current_clean(spark, data_dir, keep=("Review_Date",)))


def origin_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.origin_score_summary(_current_clean(spark, data_dir))


def trip_party_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.trip_party_summary(_current_clean(spark, data_dir))


def visit_length_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.visit_length_summary(_current_clean(spark, data_dir))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.score_histogram(_current_clean(spark, data_dir))


def approx_hotel_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_hotel_score_quantiles(_current_clean(spark, data_dir))


def approx_distinct_origins_by_hotel(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_distinct_origins_by_hotel(_current_clean(spark, data_dir))


def reviewer_experience_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.reviewer_experience_summary(_current_clean(spark, data_dir))


def hotel_rating_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.hotel_rating_gap(_current_clean(spark, data_dir, keep=("Average_Score",)))


_W = sql_text.CLEAN_CTES

CITY_SCORE_SUMMARY_SQL = _W + """SELECT city, count(DISTINCT hotel_address) AS hotels, count(score) AS reviews,
  avg(score) AS average_score, avg(sentiment) AS positive_share
FROM current_clean GROUP BY city"""

HOTEL_SENTIMENT_SHARE_SQL = _W + """SELECT hotel_address, count(*) AS labelled,
  CAST(count(*) FILTER (WHERE sentiment = 1) AS BIGINT) AS positive,
  count(*) FILTER (WHERE sentiment = 1) / count(*) AS positive_share
FROM current_clean WHERE hotel_address IS NOT NULL AND sentiment IS NOT NULL GROUP BY hotel_address"""

MONTHLY_HOTEL_SCORES_SQL = _W + f"""SELECT hotel_address, CAST(date_trunc('month', d) AS DATE) AS month,
  count(*) AS reviews, avg(score) AS average_score
FROM (SELECT hotel_address, score, {sql_text.review_date_sql('Review_Date')} AS d FROM current_clean_dated)
WHERE hotel_address IS NOT NULL AND score IS NOT NULL AND d IS NOT NULL
GROUP BY hotel_address, month"""

ORIGIN_SCORE_SUMMARY_SQL = _W + f"""SELECT nullif(trim(reviewer_origin, {sql_text.UNICODE_WS_SQL}), '') AS origin,
  count(*) AS reviews, avg(score) AS average_score, avg(sentiment) AS positive_share
FROM current_clean WHERE score IS NOT NULL GROUP BY 1"""

TRIP_PARTY_SUMMARY_SQL = _W + """SELECT trip_type, visitor_type, count(*) AS reviews, avg(score) AS average_score,
  avg(visit_length) AS average_stay
FROM current_clean WHERE score IS NOT NULL GROUP BY trip_type, visitor_type"""

VISIT_LENGTH_SUMMARY_SQL = _W + """SELECT visit_length, count(*) AS reviews, avg(score) AS average_score,
  avg(sentiment) AS positive_share
FROM current_clean WHERE score IS NOT NULL GROUP BY visit_length"""

SCORE_HISTOGRAM_SQL = _W + """SELECT score, count(*) AS reviews, count(*) / sum(count(*)) OVER () AS share
FROM current_clean WHERE score IS NOT NULL GROUP BY score"""

REVIEWER_EXPERIENCE_SUMMARY_SQL = _W + """SELECT CASE WHEN number_user_reviews = 1 THEN '1'
    WHEN number_user_reviews BETWEEN 2 AND 4 THEN '2-4' WHEN number_user_reviews BETWEEN 5 AND 9 THEN '5-9'
    WHEN number_user_reviews BETWEEN 10 AND 24 THEN '10-24' WHEN number_user_reviews >= 25 THEN '25+'
    ELSE 'unknown' END AS experience,
  count(*) AS reviews, avg(score) AS average_score, avg(sentiment) AS positive_share
FROM current_clean WHERE score IS NOT NULL GROUP BY 1"""

HOTEL_RATING_GAP_SQL = sql_text.CLEAN_CTES.replace(
    "current_clean_dated AS (", "current_clean_avg AS (" + sql_text.clean_select_sql("current_raw", "Average_Score") + "),\ncurrent_clean_dated AS ("
) + f"""SELECT hotel_address, published_score, review_mean, reviews, review_mean - published_score AS gap FROM (
  SELECT hotel_address,
    first({sql_text.decimal_sql('Average_Score')} ORDER BY ingested_at DESC, review_id DESC) AS published_score,
    avg(score) AS review_mean, count(score) AS reviews
  FROM current_clean_avg WHERE hotel_address IS NOT NULL GROUP BY hotel_address)"""
