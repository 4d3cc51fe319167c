"""Validation and monitoring jobs over the raw export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.operators import cleaning, quality
from staylens.plans import sql_text
from staylens.schemas import RAW_TEXT_COLUMNS
from staylens.session import data_key, job_dir
from staylens.sources.tables import read_raw_reviews, write_parquet


def raw_review_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.raw_review_quality_report(read_raw_reviews(spark, data_dir))


def review_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.review_versions(read_raw_reviews(spark, data_dir))


def word_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.word_count_check(cleaning.current_reviews(read_raw_reviews(spark, data_dir)))


def ingest_batch_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.ingest_batch_profile(read_raw_reviews(spark, data_dir))


def quarantine_invalid_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quarantine table of kept current reviews with unreadable
    values (replacing any earlier one) and return it as written."""
    path = job_dir(spark, "quarantine_invalid_reviews", data_key(data_dir), "table")
    current = cleaning.current_reviews(read_raw_reviews(spark, data_dir))
    write_parquet(quality.quarantine_invalid_reviews(current), path)
    return spark.read.parquet(path)


_W = sql_text.CLEAN_CTES


def _unreadable_sql(name: str) -> str:
    if name in quality.DECIMAL_COLUMNS:
        return f"{sql_text.decimal_sql(name)} IS NULL"
    if name in quality.INTEGER_COLUMNS:
        return f"{sql_text.integer_sql(name)} IS NULL"
    if name in quality.DATE_COLUMNS:
        return f"{sql_text.review_date_sql(name)} IS NULL"
    return "false"


def _quality_row_sql(name: str) -> str:
    blank = f"({name} IS NOT NULL AND trim({name}, {sql_text.UNICODE_WS_SQL}) = '')"
    return f"""SELECT '{name}' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE {name} IS NULL) AS nulls,
  count(*) FILTER (WHERE {blank}) AS blanks,
  count(*) FILTER (WHERE {name} IS NOT NULL AND NOT {blank} AND {_unreadable_sql(name)}) AS unreadable
FROM raw_reviews"""


RAW_REVIEW_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(_quality_row_sql(c) for c in RAW_TEXT_COLUMNS)

REVIEW_VERSIONS_SQL = f"""WITH v AS (
  SELECT review_id, ingested_at, count(*) AS n, any_value({sql_text.decimal_sql('Reviewer_Score')}) AS score
  FROM raw_reviews GROUP BY review_id, ingested_at)
SELECT review_id, CAST(sum(n) AS BIGINT) AS deliveries, count(*) AS versions,
  min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
  first(score ORDER BY ingested_at) AS first_score, first(score ORDER BY ingested_at DESC) AS last_score
FROM v GROUP BY review_id HAVING sum(n) >= 2"""

WORD_COUNT_CHECK_SQL = _W + f"""SELECT * FROM (
  SELECT review_id, 'positive' AS half,
    {sql_text.integer_sql('Review_Total_Positive_Word_Counts')} AS stated,
    CAST(CASE WHEN Positive_Review IS NULL OR Positive_Review = 'No Positive' THEN 0
         ELSE len(regexp_extract_all(Positive_Review, '{sql_text.WORD_RUN_SQL}')) END AS INTEGER) AS actual
  FROM current_raw
  UNION ALL
  SELECT review_id, 'negative',
    {sql_text.integer_sql('Review_Total_Negative_Word_Counts')},
    CAST(CASE WHEN Negative_Review IS NULL OR Negative_Review = 'No Negative' THEN 0
         ELSE len(regexp_extract_all(Negative_Review, '{sql_text.WORD_RUN_SQL}')) END AS INTEGER)
  FROM current_raw)
WHERE stated IS NULL OR stated <> actual"""

INGEST_BATCH_PROFILE_SQL = f"""WITH r AS (
  SELECT review_id, ingested_at,
    DATE '1970-01-01' + CAST(floor(epoch_us(ingested_at) / 86400000000) AS INTEGER) AS day,
    ingested_at > min(ingested_at) OVER (PARTITION BY review_id) AS is_edit,
    {sql_text.review_date_sql('Review_Date')} AS review_date
  FROM raw_reviews)
SELECT day, count(*) AS rows, count(DISTINCT review_id) AS reviews,
  count(*) - count(DISTINCT CAST(review_id AS VARCHAR) || '|' || CAST(epoch_us(ingested_at) AS VARCHAR)) AS repeats,
  count(DISTINCT CASE WHEN is_edit THEN review_id END) AS edits,
  count(DISTINCT CASE WHEN day - review_date > 45 THEN review_id END) AS late
FROM r GROUP BY day"""

_TAGS = sql_text.tags_sql("Tags")
QUARANTINE_INVALID_REVIEWS_SQL = _W + f""", k AS (
  SELECT *, {sql_text.last_stay_tag_sql(_TAGS)} AS last_stay, {sql_text.visit_length_sql(_TAGS)} AS stay
  FROM current_raw WHERE {sql_text.REVIEW_TEXT_SQL} <> '')
SELECT review_id, 'score' AS reason, Reviewer_Score AS raw_value FROM k
WHERE {sql_text.decimal_sql('Reviewer_Score')} IS NULL
UNION ALL
SELECT review_id, 'stay', last_stay FROM k WHERE last_stay IS NOT NULL AND stay IS NULL
UNION ALL
SELECT review_id, 'coordinates', coalesce(lat, 'null') || ',' || coalesce(lng, 'null') FROM k
WHERE {sql_text.decimal_sql('lat')} IS NULL OR {sql_text.decimal_sql('lng')} IS NULL"""
