"""Hotel jobs: summary, directory, report and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.operators import cleaning, hotels
from staylens.plans import sql_text
from staylens.schemas import DIRECTORY_SCHEMA
from staylens.session import data_key, job_dir
from staylens.sources.csv_io import read_csv, write_csv
from staylens.sources.tables import read_raw_reviews, write_parquet


def _current_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.current_clean_reviews(read_raw_reviews(spark, data_dir))


def hotel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return hotels.hotel_summary(_current_clean(spark, data_dir))


def best_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    return hotels.best_hotels(hotel_summary(spark, data_dir), 5)


def worst_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    return hotels.worst_hotels(hotel_summary(spark, data_dir), 5)


def most_reviewed_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    return hotels.most_reviewed_hotels(hotel_summary(spark, data_dir), 5)


def best_hotels_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return hotels.best_hotels_by_city(hotel_summary(spark, data_dir), 3)


def hotel_population_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return hotels.hotel_population_stats(_current_clean(spark, data_dir))


def hotel_name_address_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return hotels.name_address_conflicts(_current_clean(spark, data_dir))


def hotel_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return hotels.hotel_listing(_current_clean(spark, data_dir))


def build_hotel_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole directory job: write the directory as a table and as a CSV
    export, and return the table (CSV cannot tell an empty name from none)."""
    return _write_directory(spark, data_dir, hotels.hotel_directory(_current_clean(spark, data_dir)))


def _write_directory(spark: SparkSession, data_dir: str, directory: DataFrame) -> DataFrame:
    path = job_dir(spark, "hotel_directory", data_key(data_dir), "table")
    write_parquet(directory, path)
    directory = spark.read.parquet(path)
    write_csv(directory, job_dir(spark, "hotel_directory", data_key(data_dir), "csv"), directory.columns)
    return directory


def read_hotel_directory(spark: SparkSession, path: str) -> DataFrame:
    """An existing directory CSV, to start a report from."""
    return read_csv(spark, path, DIRECTORY_SCHEMA)


def build_hotel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole report job: build the directory, join it to the summary on
    address and write the report as a table and as a CSV export (address
    first, missing values as empty fields).  Returns the table."""
    path = job_dir(spark, "hotel_report", data_key(data_dir), "table")
    summary, directory = hotels.summary_and_directory(_current_clean(spark, data_dir))
    write_parquet(hotels.hotel_report(summary, _write_directory(spark, data_dir, directory)), path)
    report = spark.read.parquet(path)
    write_csv(report, job_dir(spark, "hotel_report", data_key(data_dir), "csv"))
    return report


def top_rated_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which five hotels have the best reviews, and where are they?

    Raw export -> current clean reviews -> summary by address and directory
    by name -> report -> top five.  The export is read once.
    """
    summary, directory = hotels.summary_and_directory(_current_clean(spark, data_dir))
    return hotels.top_rated_hotels(hotels.hotel_report(summary, directory), 5)


# DuckDB statements stating each result over the raw tables.
_SUMMARY_CTE = """,
scored AS (SELECT hotel_address, score FROM current_clean WHERE hotel_address IS NOT NULL),
moments AS (
  SELECT hotel_address, count(score) AS n, avg(score) AS mean, stddev_samp(score) AS sd,
         min(score) AS lo, max(score) AS hi
  FROM scored GROUP BY hotel_address),
central AS (
  SELECT s.hotel_address, avg(power(s.score - m.mean, 2)) AS m2, avg(power(s.score - m.mean, 3)) AS m3
  FROM scored s JOIN moments m USING (hotel_address) WHERE s.score IS NOT NULL GROUP BY s.hotel_address),
summary AS (
  SELECT hotel_address, mean AS average_score, sd AS standard_deviation,
         CASE WHEN n < 3 THEN NULL WHEN lo = hi THEN 0.0
              ELSE m3 / power(m2, 1.5) * sqrt(CAST(n AS DOUBLE) * (n - 1)) / (n - 2) END AS skew,
         n AS number_of_reviews
  FROM moments LEFT JOIN central USING (hotel_address)),
directory AS (
  SELECT hotel_name AS name, hotel_address, city, hotel_latitude AS latitude, hotel_longitude AS longitude
  FROM current_clean WHERE hotel_name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY hotel_name ORDER BY review_id) = 1),
report AS (
  SELECT s.*, d.name, d.city, d.latitude, d.longitude
  FROM summary s LEFT JOIN directory d ON s.hotel_address = d.hotel_address)
"""

HOTEL_SUMMARY_SQL = sql_text.CLEAN_CTES + _SUMMARY_CTE + "SELECT * FROM summary"

BEST_HOTELS_SQL = (
    sql_text.CLEAN_CTES + _SUMMARY_CTE
    + "SELECT * FROM summary ORDER BY round(average_score, 6) DESC NULLS LAST, hotel_address LIMIT 5"
)
WORST_HOTELS_SQL = (
    sql_text.CLEAN_CTES + _SUMMARY_CTE
    + "SELECT * FROM summary ORDER BY round(average_score, 6) ASC NULLS LAST, hotel_address LIMIT 5"
)
MOST_REVIEWED_HOTELS_SQL = (
    sql_text.CLEAN_CTES + _SUMMARY_CTE
    + "SELECT * FROM summary ORDER BY number_of_reviews DESC, hotel_address LIMIT 5"
)
HOTEL_DIRECTORY_SQL = sql_text.CLEAN_CTES + _SUMMARY_CTE + "SELECT * FROM directory"
HOTEL_REPORT_SQL = sql_text.CLEAN_CTES + _SUMMARY_CTE + "SELECT * FROM report"
TOP_RATED_HOTELS_SQL = (
    sql_text.CLEAN_CTES + _SUMMARY_CTE
    + """SELECT hotel_address, name, city, latitude, longitude, average_score, number_of_reviews
FROM report ORDER BY round(average_score, 6) DESC NULLS LAST, hotel_address, name NULLS LAST LIMIT 5"""
)
HOTEL_LISTING_SQL = (
    sql_text.CLEAN_CTES
    + """SELECT row_number() OVER (ORDER BY min(review_id)) AS position, hotel_name AS name
FROM current_clean WHERE hotel_name IS NOT NULL GROUP BY hotel_name"""
)
BEST_HOTELS_BY_CITY_SQL = (
    sql_text.CLEAN_CTES + _SUMMARY_CTE
    + f"""SELECT city, CAST(rank AS INTEGER) AS rank, hotel_address, average_score, number_of_reviews FROM (
  SELECT {sql_text.CITY_SQL.replace('Hotel_Address', 'hotel_address')} AS city, hotel_address, average_score,
         number_of_reviews,
         row_number() OVER (PARTITION BY {sql_text.CITY_SQL.replace('Hotel_Address', 'hotel_address')}
                            ORDER BY round(average_score, 6) DESC, hotel_address) AS rank
  FROM summary WHERE average_score IS NOT NULL) WHERE rank <= 3"""
)
HOTEL_POPULATION_STATS_SQL = (
    sql_text.CLEAN_CTES
    + """,
named AS (SELECT hotel_name AS name, score FROM current_clean WHERE hotel_name IS NOT NULL),
moments AS (SELECT name, count(score) AS n, avg(score) AS mean, stddev_pop(score) AS sd,
                   min(score) AS lo, max(score) AS hi FROM named GROUP BY name),
central AS (SELECT n.name, avg(power(n.score - m.mean, 2)) AS m2, avg(power(n.score - m.mean, 3)) AS m3
            FROM named n JOIN moments m USING (name) WHERE n.score IS NOT NULL GROUP BY n.name)
SELECT name, mean AS average_score, sd AS standard_deviation, n AS number_of_reviews,
       CASE WHEN n = 0 OR lo = hi THEN NULL ELSE m3 / power(m2, 1.5) END AS skew
FROM moments LEFT JOIN central USING (name)"""
)
HOTEL_NAME_ADDRESS_CONFLICTS_SQL = (
    sql_text.CLEAN_CTES
    + """,
pairs AS (SELECT hotel_name, hotel_address, count(*) AS reviews FROM current_clean
          WHERE hotel_name IS NOT NULL AND hotel_address IS NOT NULL GROUP BY ALL)
SELECT 'name' AS kind, hotel_name AS value, count(*) AS distinct_count, CAST(sum(reviews) AS BIGINT) AS review_count
FROM pairs GROUP BY hotel_name HAVING count(*) >= 2
UNION ALL
SELECT 'address', hotel_address, count(*), CAST(sum(reviews) AS BIGINT)
FROM pairs GROUP BY hotel_address HAVING count(*) >= 2"""
)
