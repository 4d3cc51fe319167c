"""Are logged sentiment runs really better than others, and were they judged fairly?"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.operators.cleaning import clean_versions
from staylens.operators.runs import distinct_predictions, runs_of_task


def _of_sentiment_runs(rows: DataFrame, runs: DataFrame) -> DataFrame:
    return rows.join(runs_of_task(runs, "sentiment").select("run_id"), "run_id", "left_semi")


def compare_run_pairs(runs: DataFrame, predictions: DataFrame) -> DataFrame:
    """Every two sentiment runs compared on the reviews that both scored.

    Of several predictions of a run for one review the last one counts (ties:
    lower label, then lower prediction).  Returns for each pair how many common
    reviews both, only one or neither got right, and McNemar's ``statistic``
    of the cases where they differ: above 3.84 the difference is unlikely to
    be chance.  It is null if they never differ.

    Reviews that the same runs got right and wrong are counted together
    first, so pairs are formed per pattern of outcomes and not per review.
    """
    last = F.struct(-F.unix_micros("scored_at"), "label", "prediction")
    outcomes = (
        _of_sentiment_runs(predictions, runs)
        .groupBy("review_id", "run_id")
        .agg(F.min_by(F.col("prediction") == F.col("label"), last).alias("right"))
    )
    patterns = (
        outcomes.groupBy("review_id")
        .agg(F.sort_array(F.collect_list(F.struct("run_id", "right"))).alias("outcomes"))
        .groupBy("outcomes")
        .agg(F.count("*").alias("reviews"))
    )
    first = patterns.select("outcomes", "reviews", F.explode("outcomes").alias("first"))
    pairs = first.select("reviews", "first", F.explode("outcomes").alias("second")).where("first.run_id < second.run_id")

    def reviews(condition: str) -> Column:
        return F.sum(F.when(F.expr(condition), F.col("reviews")).otherwise(0))

    only_first, only_second = F.col("only_first_right"), F.col("only_second_right")
    return (
        pairs.groupBy(F.col("first.run_id").alias("first_run_id"), F.col("second.run_id").alias("second_run_id"))
        .agg(
            F.sum("reviews").alias("common_reviews"),
            reviews("first.right and second.right").alias("both_right"),
            reviews("first.right and not second.right").alias("only_first_right"),
            reviews("not first.right and second.right").alias("only_second_right"),
            reviews("not first.right and not second.right").alias("both_wrong"),
        )
        .withColumn("statistic", F.pow(only_first - only_second, F.lit(2)) / F.nullif(only_first + only_second, F.lit(0)))
    )


def review_histories(raw: DataFrame) -> DataFrame:
    """Per review its versions in the order of arrival: ``ingested_at`` and ``sentiment``.

    The sentiment is null where the cleaning drops the version.  Repeated
    deliveries of a version appear once.
    """
    versions = clean_versions(raw).select(
        "review_id", F.struct("ingested_at", F.when(F.col("kept"), F.col("sentiment")).alias("sentiment")).alias("version")
    )
    return versions.groupBy("review_id").agg(F.sort_array(F.collect_set("version")).alias("versions"))


def audit_prediction_labels(runs: DataFrame, predictions: DataFrame, raw: DataFrame) -> DataFrame:
    """Sentiment runs judged by the reviews as they stood when scored, and as they are now.

    Each prediction is joined to the version of its review that was the latest
    at ``scored_at``.  Returns per run the number of ``predictions``, those
    whose review was ``unknown_then``, the ``wrong_labels`` (logged label not
    the sentiment of that time), those whose review ``changed_since``, and
    the accuracy by both sentiments, null where none is known.
    """
    rows = _of_sentiment_runs(distinct_predictions(predictions), runs)
    arrived = F.filter("versions", lambda v: v["ingested_at"] <= F.col("scored_at"))
    judged = (
        rows.join(review_histories(raw), "review_id", "left")
        .withColumn("arrived", F.coalesce(F.size(arrived), F.lit(0)))
        .select(
            "run_id",
            "label",
            "prediction",
            (F.col("arrived") > 0).alias("known"),
            ((F.col("arrived") > 0) & (F.col("arrived") < F.size("versions"))).alias("changed"),
            F.when(F.col("arrived") > 0, F.get("versions", F.col("arrived") - 1)["sentiment"]).alias("then"),
            F.try_element_at("versions", F.lit(-1))["sentiment"].alias("now"),
        )
    )

    def accuracy(truth: str) -> Column:
        return F.avg((F.col("prediction") == F.col(truth)).cast("double"))

    return judged.groupBy("run_id").agg(
        F.count("*").alias("predictions"),
        F.count_if(~F.col("known")).alias("unknown_then"),
        F.count_if(F.col("then") != F.col("label")).alias("wrong_labels"),
        F.count_if("changed").alias("changed_since"),
        accuracy("then").alias("accuracy_then"),
        accuracy("now").alias("accuracy_now"),
    )
