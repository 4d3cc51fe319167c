"""Jobs that start from CSV files instead of tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators import cleaning, metrics, models, sampling
from staylens.plans.models import finished, materialize, split_parts
from staylens.schemas import CLEAN_EXPORT_COLUMNS
from staylens.session import fresh_dir
from staylens.sources.csv_io import write_csv
from staylens.sources.models import save_model
from staylens.sources.raw_csv import read_clean_csv, read_export_csv

log = logging.getLogger(__name__)


def clean_export_csv(spark: SparkSession, export_path: str, clean_path: str) -> DataFrame:
    """Clean the export CSV at ``export_path`` into a 13-column CSV.

    Replaces any earlier file at ``clean_path``, logs the records read and
    rows written, and returns the rows as written.
    """
    raw = read_export_csv(spark, export_path)
    write_csv(cleaning.clean_reviews(raw).select(*CLEAN_EXPORT_COLUMNS), clean_path)
    clean = read_clean_csv(spark, clean_path).drop("review_id")
    # Not with an Observation: Spark cannot fit a linear SVM in a session that has used one.
    log.info("cleaning read %d records and wrote %d rows", raw.count(), clean.count())
    return clean


def train_svm_from_clean_csv(spark: SparkSession, clean_path: str, model_path: str) -> DataFrame:
    """Train, test and save the linear SVM from an existing clean CSV.

    Rows are balanced in file order and split the same way on every run.
    Returns the test confusion matrix with its accuracy and the number of
    training rows; the fitted pipeline replaces any at ``model_path``.
    """
    labeled = sampling.labeled_sentiment_text(read_clean_csv(spark, clean_path))
    rows = sampling.balanced_sentiment_set(labeled).withColumn("split", sampling.split_column())
    path = fresh_dir(spark, "csv_training")
    train, test = split_parts(materialize(rows, path))
    model = models.fit_text_model(train, models.linear_svm())
    save_model(model, model_path)
    report = metrics.confusion_report(models.score(model, test), "test").drop("subset")
    return finished(report.withColumn("train_rows", F.lit(train.count()).cast("long")), path)
