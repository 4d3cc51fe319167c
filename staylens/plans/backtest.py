"""How a sentiment model would have done in the past, quarter by quarter."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.functions.dates import utc_day
from staylens.operators import cleaning, models, sampling
from staylens.plans.models import materialize
from staylens.session import fresh_dir, remove_own
from staylens.sources.tables import read_raw_reviews, write_parquet

RESULT = (
    "quarter date, train_rows long, test_negative long, test_positive long, "
    "correct_negative long, correct_positive long, accuracy double"
)


def training_rows(versions: DataFrame, quarter: dt.date) -> DataFrame:
    """Balanced training rows as they were known when ``quarter`` began (UTC).

    ``versions`` holds the cleaned versions of all reviews, as :func:`_write_versions`
    dates them.  Only what had arrived counts: neither later reviews nor later
    edits change the rows.
    """
    start = F.lit(quarter)
    known = versions.where((F.col("arrival_day") < start) & (F.col("next_day").isNull() | (F.col("next_day") >= start)))
    return sampling.balanced_sentiment_set(sampling.labeled_sentiment_text(known.where("kept"), "raw_features"))


def _write_versions(spark: SparkSession, raw: DataFrame, path: str) -> DataFrame:
    """All cleaned versions, written once for every quarter to read.

    Each has the day it arrived, the day the next version of its review did
    (null: none has) and the quarter of the first.  These days tell which version
    was the latest on any day, so no quarter has to put the versions in order again.
    Texts are kept as word counts, which are the same for every quarter.
    """
    versions = cleaning.clean_versions(raw).select(
        "review_id", "ingested_at", "sentiment", "review_text", "kept", utc_day(F.col("ingested_at")).alias("arrival_day")
    )
    in_order = Window.partitionBy("review_id").orderBy("ingested_at")
    dated = versions.select(
        "*",
        F.lead("arrival_day").over(in_order).alias("next_day"),
        F.trunc(F.first("arrival_day").over(in_order), "quarter").alias("quarter"),
    )
    write_parquet(models.hashed_text(dated.drop("ingested_at")), path)
    return spark.read.parquet(path)


def backtest(spark: SparkSession, raw: DataFrame) -> DataFrame:
    """Train the SVM before each quarter and test it on the reviews that first arrived in it.

    IDF and classifier are fitted anew for each quarter.  The test
    rows are all labelled current reviews of the quarter, not balanced.  A
    quarter without test rows, or with training rows of one label at most, has
    no row.  No review is in both sets of a quarter, since the training set
    holds reviews that arrived before it only.
    """
    versions_path = fresh_dir(spark, "backtest_versions")
    versions = _write_versions(spark, raw, versions_path)
    current = versions.where(F.col("next_day").isNull() & F.col("kept") & F.col("sentiment").isNotNull())

    rows = []
    for (quarter,) in current.select("quarter").distinct().orderBy("quarter").collect():
        train_path = fresh_dir(spark, "backtest_train")
        train = materialize(training_rows(versions, quarter), train_path)
        sizes = {r["label"]: r["n"] for r in train.groupBy("label").agg(F.count("*").alias("n")).collect()}
        if len(sizes) == 2:
            model = models.fit_hashed_model(train, models.linear_svm())
            tests = sampling.labeled_sentiment_text(current.where(F.col("quarter") == F.lit(quarter)), "raw_features")
            rows.append((quarter, sum(sizes.values()), *_counts(models.score(model, tests))))
        remove_own(spark, train_path)
    remove_own(spark, versions_path)
    return spark.createDataFrame(rows, RESULT)


def _counts(scored: DataFrame) -> tuple:
    """Test rows and correct ones by label, and the accuracy."""
    right = F.col("prediction") == F.col("label")
    negative, positive, right_negative, right_positive = scored.agg(
        F.count_if(F.col("label") == 0),
        F.count_if(F.col("label") == 1),
        F.count_if(right & (F.col("label") == 0)),
        F.count_if(right & (F.col("label") == 1)),
    ).first()
    return negative, positive, right_negative, right_positive, (right_negative + right_positive) / (negative + positive)


def backtest_sentiment_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    return backtest(spark, read_raw_reviews(spark, data_dir))
