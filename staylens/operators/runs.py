"""Analysis of logged model runs and the predictions they wrote.

Predictions are de-duplicated (a row delivered twice counts once) and then
aggregated per run with partial aggregation, so a run that scored every
review costs the same per row as a small one.  Whether to broadcast the run
registry is left to Spark, which knows its size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


PREDICTION_COLUMNS = ["run_id", "review_id", "label", "prediction", "scored_at"]


def distinct_predictions(predictions: DataFrame) -> DataFrame:
    return predictions.select(*PREDICTION_COLUMNS).distinct()


def runs_of_task(runs: DataFrame, task: str) -> DataFrame:
    return runs.where(F.col("task") == F.lit(task))


def _seconds(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)).cast("double") / F.lit(1_000_000.0)


def model_run_overview(runs: DataFrame, predictions: DataFrame) -> DataFrame:
    """Every run with its settings, outcome, duration and prediction rows."""
    counts = distinct_predictions(predictions).groupBy("run_id").agg(F.count(F.lit(1)).alias("prediction_rows"))
    return runs.join(counts, "run_id", "left").select(
        "run_id",
        "model_family",
        "task",
        "status",
        "eval_subset",
        "feature_count",
        _seconds(F.col("started_at"), F.col("finished_at")).alias("seconds"),
        F.coalesce(F.col("prediction_rows"), F.lit(0)).cast("long").alias("prediction_rows"),
    )


def _sentiment_predictions(runs: DataFrame, predictions: DataFrame) -> DataFrame:
    sentiment_runs = runs_of_task(runs, "sentiment").select("run_id")
    return distinct_predictions(predictions).join(sentiment_runs, "run_id", "left_semi")


def run_accuracy(runs: DataFrame, predictions: DataFrame) -> DataFrame:
    """Rows, correct rows and accuracy of every sentiment run with rows."""
    per_run = (
        _sentiment_predictions(runs, predictions)
        .groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("prediction") == F.col("label")).alias("correct"))
    )
    return per_run.join(runs.select("run_id", "model_family", "eval_subset"), "run_id").select(
        "run_id",
        "model_family",
        "eval_subset",
        F.col("rows").cast("long"),
        F.col("correct").cast("long"),
        (F.col("correct") / F.col("rows")).alias("accuracy"),
    )


CELLS = [(0.0, 0.0), (0.0, 1.0), (1.0, 0.0), (1.0, 1.0)]


def confusion_cells(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Four rows per group of ``keys``: n for each (label, prediction) in
    {0, 1} x {0, 1}, 0 when the pair does not occur.  One aggregation."""
    counts = rows.groupBy(*keys).agg(
        *[
            F.count_if((F.col("label") == F.lit(lab)) & (F.col("prediction") == F.lit(pred))).alias(f"c{i}")
            for i, (lab, pred) in enumerate(CELLS)
        ]
    )
    cells = F.array(
        *[
            F.struct(F.lit(lab).alias("label"), F.lit(pred).alias("prediction"), F.col(f"c{i}").cast("long").alias("n"))
            for i, (lab, pred) in enumerate(CELLS)
        ]
    )
    return counts.select(*keys, F.explode(cells).alias("cell")).select(*keys, "cell.label", "cell.prediction", "cell.n")


def run_confusion_matrix(runs: DataFrame, predictions: DataFrame) -> DataFrame:
    """Confusion matrix (four cells) of every sentiment run with rows."""
    return confusion_cells(_sentiment_predictions(runs, predictions), ["run_id"])


def compare_classifiers(runs: DataFrame, predictions: DataFrame) -> DataFrame:
    """Best finished test run per sentiment model family (ties: lowest run_id)."""
    eligible = runs.where(
        (F.col("task") == "sentiment") & (F.col("status") == "finished") & (F.col("eval_subset") == "test")
    )
    accuracy = run_accuracy(eligible, predictions)
    best = Window.partitionBy("model_family").orderBy(F.col("accuracy").desc(), F.col("run_id").asc())
    return (
        accuracy.withColumn("_rank", F.row_number().over(best))
        .where(F.col("_rank") == 1)
        .select("model_family", F.col("run_id").alias("best_run_id"), "accuracy", F.col("rows").alias("test_rows"))
    )


def regression_run_metrics(runs: DataFrame, predictions: DataFrame) -> DataFrame:
    """Rows, RMSE and R squared (1 - SSE/SST) of every rating run with rows."""
    rating_runs = runs_of_task(runs, "rating").select("run_id", "eval_subset")
    error = F.col("label") - F.col("prediction")
    per_run = (
        distinct_predictions(predictions)
        .join(rating_runs, "run_id")
        .groupBy("run_id", "eval_subset")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg(error * error).alias("_mse"),
            F.var_pop("label").alias("_var"),
        )
    )
    return per_run.select(
        "run_id",
        "eval_subset",
        F.col("rows").cast("long"),
        F.sqrt("_mse").alias("rmse"),
        F.when(F.col("_var") > 0, F.lit(1.0) - F.col("_mse") / F.col("_var")).alias("r2"),
    )


def accuracy_by_city(runs: DataFrame, predictions: DataFrame, current_clean: DataFrame) -> DataFrame:
    """Accuracy of every sentiment run per hotel city of the scored review.

    Repeated prediction rows are combined map-side by the de-duplication
    before they are shuffled, then joined to the clean reviews by review_id
    (adaptive execution splits a skewed join partition if one appears).
    """
    preds = distinct_predictions(predictions)
    sentiment_runs = runs_of_task(runs, "sentiment").select("run_id")
    matched = preds.join(sentiment_runs, "run_id", "left_semi").join(
        current_clean.select("review_id", "city"), "review_id"
    )
    return (
        matched.groupBy("run_id", "city")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("prediction") == F.col("label")).alias("correct"))
        .select(
            "run_id",
            "city",
            F.col("rows").cast("long"),
            F.col("correct").cast("long"),
            (F.col("correct") / F.col("rows")).alias("accuracy"),
        )
    )


def misclassified_reviews(runs: DataFrame, predictions: DataFrame, current_clean: DataFrame) -> DataFrame:
    """Wrong predictions of sentiment test runs, with the review's score and text."""
    test_runs = (
        runs.where((F.col("task") == "sentiment") & (F.col("eval_subset") == "test")).select("run_id")
    )
    wrong = (
        predictions.select("run_id", "review_id", "label", "prediction")
        .where(F.col("prediction") != F.col("label"))
        .join(test_runs, "run_id", "left_semi")
        .distinct()
    )
    return wrong.join(current_clean.select("review_id", "score", "review_text"), "review_id").select(
        "run_id", "review_id", "label", "prediction", "score", "review_text"
    )
