"""Cleaning jobs over the raw review export."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from staylens.operators import cleaning
from staylens.plans import sql_text
from staylens.schemas import CLEAN_COLUMNS, CLEAN_EXPORT_COLUMNS, CLEAN_SCHEMA
from staylens.session import data_key, job_dir
from staylens.sources.csv_io import read_csv, write_csv
from staylens.sources.tables import read_raw_reviews, write_parquet

log = logging.getLogger(__name__)


def clean_raw_export(
    raw: DataFrame, table_path: str, csv_path: str | None = None
) -> dict[str, int]:
    """Clean every raw row, write the clean table and report the counts.

    The Parquet table at ``table_path`` (replaced when present) keeps
    review_id and ingested_at; the optional CSV export at ``csv_path`` holds
    the 13 clean columns first, then review_id and ingested_at, with text
    kept byte for byte.  Both counts come from Parquet row-count metadata
    (of the export when it is a plain table scan, and of the written
    table), so they cost no extra pass over the data.
    """
    spark = raw.sparkSession
    write_parquet(cleaning.clean_reviews(raw), table_path)
    written = spark.read.parquet(table_path)
    counts = {"inputs": raw.count(), "outputs": written.count()}
    if csv_path is not None:
        write_csv(written, csv_path, CLEAN_EXPORT_COLUMNS + ["review_id", "ingested_at"])
    log.info("cleaning read %(inputs)d rows and wrote %(outputs)d rows", counts)
    return counts


def convert_raw_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole cleaning job: raw export -> clean table (Parquet) and CSV export.

    Returns the clean table as written.
    """
    table = job_dir(spark, "clean_reviews", data_key(data_dir), "table")
    export = job_dir(spark, "clean_reviews", data_key(data_dir), "csv")
    clean_raw_export(read_raw_reviews(spark, data_dir), table, export)
    return spark.read.parquet(table).select(*CLEAN_COLUMNS)


def conversion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read and rows kept by the cleaning."""
    return cleaning.conversion_counts(read_raw_reviews(spark, data_dir))


def current_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest version of every review, raw columns unchanged."""
    return cleaning.current_reviews(read_raw_reviews(spark, data_dir))


def review_tag_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.review_tag_attributes(read_raw_reviews(spark, data_dir))


def distinct_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.distinct_tags(read_raw_reviews(spark, data_dir))


def visitor_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.visitor_type_counts(read_raw_reviews(spark, data_dir))


def preview_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.preview(read_raw_reviews(spark, data_dir), 5)


def clean_reviews_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the clean rows as a header CSV folder and read them back.

    The folder is replaced on every run; the rows read back, with declared
    types, equal the clean rows, text included.
    """
    clean = cleaning.clean_reviews(read_raw_reviews(spark, data_dir))
    path = job_dir(spark, "clean_reviews_csv_roundtrip", data_key(data_dir), "csv")
    write_csv(clean, path, CLEAN_EXPORT_COLUMNS + ["review_id", "ingested_at"])
    return read_csv(spark, path, CLEAN_SCHEMA).select(*CLEAN_COLUMNS)


_W = sql_text.CLEAN_CTES
_CLEAN_COLUMN_LIST = ", ".join(CLEAN_COLUMNS)

CONVERT_RAW_REVIEWS_SQL = _W + f"SELECT {_CLEAN_COLUMN_LIST} FROM clean"
CLEAN_REVIEWS_CSV_ROUNDTRIP_SQL = CONVERT_RAW_REVIEWS_SQL
CURRENT_REVIEWS_SQL = _W + "SELECT * FROM current_raw"

CONVERSION_COUNTS_SQL = f"""SELECT count(*) AS inputs,
  count(*) FILTER (WHERE {sql_text.REVIEW_TEXT_SQL} <> '') AS outputs
FROM raw_reviews"""

_TAGS = sql_text.tags_sql("Tags")

REVIEW_TAG_ATTRIBUTES_SQL = f"""SELECT review_id, ingested_at, {_TAGS} AS tags,
  {sql_text.visit_length_sql(_TAGS)} AS visit_length,
  CASE list_filter({_TAGS}, lambda t: t IN ('Business trip', 'Leisure trip'))[-1]
       WHEN 'Business trip' THEN 'Business' WHEN 'Leisure trip' THEN 'Leisure' END AS trip_type,
  list_filter({_TAGS}, lambda t: t IN ('Couple', 'Family with older children', 'Family with young children',
       'Group', 'Solo traveler', 'Travelers with friends'))[-1] AS visitor_type
FROM raw_reviews"""

_KEPT_TAGS = f"SELECT unnest({_TAGS}) AS tag FROM raw_reviews WHERE {sql_text.REVIEW_TEXT_SQL} <> ''"

DISTINCT_TAGS_SQL = f"SELECT DISTINCT tag FROM ({_KEPT_TAGS})"

VISITOR_TYPE_COUNTS_SQL = f"""SELECT t.visitor_type, count(k.tag) AS n
FROM (VALUES ('Couple'), ('Family with older children'), ('Family with young children'), ('Group'),
             ('Solo traveler'), ('Travelers with friends')) AS t(visitor_type)
LEFT JOIN ({_KEPT_TAGS}) k ON k.tag = t.visitor_type
GROUP BY t.visitor_type"""

PREVIEW_REVIEWS_SQL = "SELECT * FROM raw_reviews ORDER BY review_id, ingested_at LIMIT 5"
