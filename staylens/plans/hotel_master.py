"""Jobs over real hotels, whatever names and addresses they go by."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.operators import cleaning, hotel_master
from staylens.plans import sql_text
from staylens.session import data_key, job_dir
from staylens.sources.tables import read_raw_reviews, write_parquet


def _hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    return hotel_master.hotel_master(cleaning.current_clean_reviews(read_raw_reviews(spark, data_dir)))


def build_hotel_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the hotel master table, replacing an earlier one, and return it."""
    path = job_dir(spark, "hotel_master", data_key(data_dir), "table")
    write_parquet(_hotels(spark, data_dir).select(*hotel_master.MASTER_COLUMNS), path)
    return spark.read.parquet(path)


def compare_nearby_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does a hotel keep up with those within a kilometre of it?"""
    return hotel_master.compare_nearby(_hotels(spark, data_dir))


_NAME_SQL = f"nullif(trim(hotel_name, {sql_text.UNICODE_WS_SQL}), '')"
_HOTELS_CTE = (
    sql_text.CLEAN_CTES.replace("WITH ", "WITH RECURSIVE ", 1)
    + f""",
placed AS (SELECT *, {_NAME_SQL} AS name FROM current_clean
           WHERE trim(hotel_address, {sql_text.UNICODE_WS_SQL}) <> ''),
spelt AS (SELECT hotel_address, city, name, min(review_id) AS first_review FROM placed GROUP BY ALL),
linked AS (SELECT DISTINCT a.hotel_address AS a, b.hotel_address AS b
           FROM spelt a JOIN spelt b ON a.city = b.city AND a.name = b.name),
reached AS (SELECT DISTINCT hotel_address AS a, hotel_address AS b FROM spelt
            UNION SELECT r.a, l.b FROM reached r JOIN linked l ON r.b = l.a),
owner AS (SELECT r.a AS hotel_address, min(s.first_review) AS hotel_id
          FROM reached r JOIN spelt s ON r.b = s.hotel_address GROUP BY r.a),
hotel AS (
  SELECT hotel_id, coalesce(list_sort(list(DISTINCT name) FILTER (name IS NOT NULL)), []) AS names,
         list_sort(list(DISTINCT hotel_address)) AS addresses, count(score) AS number_of_reviews, avg(score) AS average_score
  FROM placed JOIN owner USING (hotel_address) GROUP BY hotel_id)
"""
)

HOTEL_MASTER_SQL = _HOTELS_CTE + "SELECT * FROM hotel"

NEARBY_HOTELS_SQL = (
    _HOTELS_CTE
    + f""",
position AS (
  SELECT hotel_id, hotel_latitude AS latitude, hotel_longitude AS longitude FROM placed JOIN owner USING (hotel_address)
  WHERE hotel_latitude BETWEEN -90 AND 90 AND hotel_longitude BETWEEN -180 AND 180
    AND hotel_latitude <> 0 AND hotel_longitude <> 0
  QUALIFY row_number() OVER (PARTITION BY hotel_id ORDER BY review_id) = 1),
known AS (SELECT hotel_id, latitude, longitude, average_score FROM hotel JOIN position USING (hotel_id)
          WHERE average_score IS NOT NULL),
pair AS (
  SELECT a.hotel_id, b.average_score, round(b.average_score, 6) > round(a.average_score, 6) AS better
  FROM known a JOIN known b ON a.hotel_id <> b.hotel_id
  WHERE 2 * {hotel_master.EARTH_RADIUS_KM} * asin(sqrt(
    pow(sin(radians(b.latitude - a.latitude) / 2), 2)
    + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2))) <= 1)
SELECT k.hotel_id, k.latitude, k.longitude, k.average_score, count(p.hotel_id) AS rivals,
       count(*) FILTER (p.better) AS better_rivals, avg(p.average_score) AS rival_average_score
FROM known k LEFT JOIN pair p ON k.hotel_id = p.hotel_id GROUP BY ALL"""
)
