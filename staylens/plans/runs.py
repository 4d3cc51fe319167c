"""Jobs over the run registry and the logged predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.operators import cleaning, runs
from staylens.plans import sql_text
from staylens.sources.tables import read_model_runs, read_predictions, read_raw_reviews


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_model_runs(spark, data_dir), read_predictions(spark, data_dir)


def model_run_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.model_run_overview(*_inputs(spark, data_dir))


def run_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.run_accuracy(*_inputs(spark, data_dir))


def run_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.run_confusion_matrix(*_inputs(spark, data_dir))


def compare_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.compare_classifiers(*_inputs(spark, data_dir))


def regression_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.regression_run_metrics(*_inputs(spark, data_dir))


def accuracy_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = cleaning.current_clean_reviews(read_raw_reviews(spark, data_dir))
    return runs.accuracy_by_city(*_inputs(spark, data_dir), clean)


def misclassified_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = cleaning.current_clean_reviews(read_raw_reviews(spark, data_dir))
    return runs.misclassified_reviews(*_inputs(spark, data_dir), clean)


_PREDS = "WITH p AS (SELECT DISTINCT run_id, review_id, label, prediction, scored_at FROM review_predictions)\n"

MODEL_RUN_OVERVIEW_SQL = _PREDS + """SELECT r.run_id, r.model_family, r.task, r.status, r.eval_subset, r.feature_count,
  (epoch_us(r.finished_at) - epoch_us(r.started_at)) / 1000000.0 AS seconds,
  (SELECT count(*) FROM p WHERE p.run_id = r.run_id) AS prediction_rows
FROM model_runs r"""

RUN_ACCURACY_SQL = _PREDS + """SELECT r.run_id, r.model_family, r.eval_subset, count(*) AS rows,
  count(*) FILTER (WHERE p.prediction = p.label) AS correct,
  count(*) FILTER (WHERE p.prediction = p.label) / count(*) AS accuracy
FROM p JOIN model_runs r USING (run_id) WHERE r.task = 'sentiment'
GROUP BY r.run_id, r.model_family, r.eval_subset"""

RUN_CONFUSION_MATRIX_SQL = _PREDS + """, s AS (SELECT p.* FROM p JOIN model_runs r USING (run_id) WHERE r.task = 'sentiment')
SELECT g.run_id, c.label, c.prediction,
  (SELECT count(*) FROM s WHERE s.run_id = g.run_id AND s.label = c.label AND s.prediction = c.prediction) AS n
FROM (SELECT DISTINCT run_id FROM s) g
CROSS JOIN (VALUES (0.0::DOUBLE, 0.0::DOUBLE), (0.0, 1.0), (1.0, 0.0), (1.0, 1.0)) AS c(label, prediction)"""

COMPARE_CLASSIFIERS_SQL = _PREDS + """, acc AS (
  SELECT r.model_family, r.run_id, count(*) FILTER (WHERE p.prediction = p.label) / count(*) AS accuracy,
         count(*) AS test_rows
  FROM p JOIN model_runs r USING (run_id)
  WHERE r.task = 'sentiment' AND r.status = 'finished' AND r.eval_subset = 'test'
  GROUP BY r.model_family, r.run_id)
SELECT model_family, run_id AS best_run_id, accuracy, test_rows FROM acc
QUALIFY row_number() OVER (PARTITION BY model_family ORDER BY accuracy DESC, run_id) = 1"""

REGRESSION_RUN_METRICS_SQL = _PREDS + """SELECT r.run_id, r.eval_subset, count(*) AS rows,
  sqrt(avg(power(p.label - p.prediction, 2))) AS rmse,
  CASE WHEN var_pop(p.label) > 0 THEN 1 - sum(power(p.label - p.prediction, 2)) / (var_pop(p.label) * count(*)) END AS r2
FROM p JOIN model_runs r USING (run_id) WHERE r.task = 'rating'
GROUP BY r.run_id, r.eval_subset"""

ACCURACY_BY_CITY_SQL = sql_text.CLEAN_CTES + """, p AS (SELECT DISTINCT run_id, review_id, label, prediction, scored_at FROM review_predictions)
SELECT p.run_id, c.city, count(*) AS rows, count(*) FILTER (WHERE p.prediction = p.label) AS correct,
  count(*) FILTER (WHERE p.prediction = p.label) / count(*) AS accuracy
FROM p JOIN model_runs r USING (run_id) JOIN current_clean c USING (review_id)
WHERE r.task = 'sentiment' GROUP BY p.run_id, c.city"""

MISCLASSIFIED_REVIEWS_SQL = sql_text.CLEAN_CTES + """, w AS (
  SELECT DISTINCT p.run_id, p.review_id, p.label, p.prediction FROM review_predictions p
  JOIN model_runs r USING (run_id)
  WHERE r.task = 'sentiment' AND r.eval_subset = 'test' AND p.prediction <> p.label)
SELECT w.run_id, w.review_id, w.label, w.prediction, c.score, c.review_text
FROM w JOIN current_clean c USING (review_id)"""
