"""Jobs that compare logged sentiment runs with each other and with the reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.operators import run_checks
from staylens.plans import sql_text
from staylens.sources.tables import read_model_runs, read_predictions, read_raw_reviews


def compare_run_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_checks.compare_run_pairs(read_model_runs(spark, data_dir), read_predictions(spark, data_dir))


def audit_prediction_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_checks.audit_prediction_labels(
        read_model_runs(spark, data_dir), read_predictions(spark, data_dir), read_raw_reviews(spark, data_dir)
    )


RUN_PAIRS_SQL = """
WITH outcome AS (
  SELECT run_id, review_id, prediction = label AS good FROM review_predictions
  WHERE run_id IN (SELECT run_id FROM model_runs WHERE task = 'sentiment')
  QUALIFY row_number() OVER (PARTITION BY run_id, review_id ORDER BY scored_at DESC, label, prediction) = 1),
pair AS (
  SELECT a.run_id AS first_run_id, b.run_id AS second_run_id, count(*) AS common_reviews,
         count(*) FILTER (a.good AND b.good) AS both_right, count(*) FILTER (a.good AND NOT b.good) AS only_first_right,
         count(*) FILTER (NOT a.good AND b.good) AS only_second_right, count(*) FILTER (NOT a.good AND NOT b.good) AS both_wrong
  FROM outcome a JOIN outcome b ON a.review_id = b.review_id AND a.run_id < b.run_id GROUP BY ALL)
SELECT *, CAST(power(only_first_right - only_second_right, 2) AS DOUBLE)
          / nullif(only_first_right + only_second_right, 0) AS statistic
FROM pair"""

PREDICTION_LABELS_SQL = f"""
WITH version AS (SELECT DISTINCT review_id, ingested_at FROM raw_reviews),
kept AS (SELECT DISTINCT review_id, ingested_at, sentiment FROM ({sql_text.clean_select_sql('raw_reviews')})),
scored AS (SELECT DISTINCT run_id, review_id, label, prediction, scored_at FROM review_predictions
           WHERE run_id IN (SELECT run_id FROM model_runs WHERE task = 'sentiment')),
timed AS (
  SELECT s.run_id, s.review_id, s.label, s.prediction, s.scored_at, max(v.ingested_at) AS now_at,
         max(v.ingested_at) FILTER (v.ingested_at <= s.scored_at) AS then_at
  FROM scored s LEFT JOIN version v ON v.review_id = s.review_id GROUP BY ALL)
SELECT t.run_id, count(*) AS predictions, count(*) FILTER (then_at IS NULL) AS unknown_then,
       count(*) FILTER (a.sentiment <> label) AS wrong_labels, count(*) FILTER (now_at > then_at) AS changed_since,
       avg(CASE WHEN a.sentiment IS NOT NULL THEN CASE WHEN prediction = a.sentiment THEN 1.0 ELSE 0.0 END END) AS accuracy_then,
       avg(CASE WHEN b.sentiment IS NOT NULL THEN CASE WHEN prediction = b.sentiment THEN 1.0 ELSE 0.0 END END) AS accuracy_now
FROM timed t LEFT JOIN kept a ON a.review_id = t.review_id AND a.ingested_at = t.then_at
     LEFT JOIN kept b ON b.review_id = t.review_id AND b.ingested_at = t.now_at
GROUP BY t.run_id"""
