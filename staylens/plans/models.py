"""Model jobs: train, evaluate, save, load and apply the text models.

The balanced rows and their split are written once per run as a Parquet
table in the shared folder.  That cuts the lineage before the iterative
fits (a lost executor re-reads the table instead of re-running the
cleaning), spreads the rows over the cluster's cores, and lets every fit
and evaluation of the run read the same rows.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions import seeded_percent
from staylens.operators import cleaning, metrics, models, sampling
from staylens.session import data_key, fresh_dir, job_dir, remove_own
from staylens.sources.models import load_model, save_model
from staylens.sources.tables import read_raw_reviews, write_parquet

VALIDATION_SEED = 54321
VALIDATION_PERCENT = 20


def svm_model_path(spark: SparkSession, data_dir: str) -> str:
    """Where the SVM sentiment model trained on ``data_dir`` is saved."""
    return job_dir(spark, "sentiment_svm", data_key(data_dir), "model")


def predictions_path(spark: SparkSession, data_dir: str) -> str:
    return job_dir(spark, "sentiment_predictions", data_key(data_dir), "table")


def _current_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.current_clean_reviews(read_raw_reviews(spark, data_dir))


# Training rows per partition of a training table.  Every iteration of an
# iterative fit runs one task per partition, so partitions are sized by the
# data rather than by the cluster: small sets avoid per-task overhead on
# each of up to a thousand iterations, large sets still spread out.
TRAINING_ROWS_PER_PARTITION = 50_000
# A feed-forward network costs far more per row than a linear model (every
# row passes through dense layers), so its training rows are spread thinner.
NETWORK_ROWS_PER_PARTITION = 20_000
# Starting a task in each of hundreds of iterations costs as much as thousands
# of rows.  Once every core has a task, tasks grow up to this many times.
LARGER_TASKS = 10


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` in data-sized partitions and read it back."""
    parts = max(1, -(-df.count() // TRAINING_ROWS_PER_PARTITION))
    write_parquet(df.repartition(parts, "review_id"), path)
    return df.sparkSession.read.parquet(path)


def finished(report: DataFrame, training_path: str) -> DataFrame:
    """The few rows of ``report``; the training table is no longer needed."""
    spark = report.sparkSession
    rows = spark.createDataFrame(report.collect(), report.schema)
    remove_own(spark, training_path)
    return rows


def sentiment_split_table(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Balanced sentiment rows with their 'train'/'test' split, written to
    ``path`` or a fresh table of this run and read back."""
    labeled = sampling.labeled_sentiment_text(_current_clean(spark, data_dir))
    rows = sampling.balanced_sentiment_set(labeled).withColumn("split", sampling.split_column())
    return materialize(rows, path or fresh_dir(spark, "sentiment_split"))


def split_parts(table: DataFrame) -> tuple[DataFrame, DataFrame]:
    cols = ["review_id", "label", "review_text"]
    return (
        table.where(F.col("split") == "train").select(*cols),
        table.where(F.col("split") == "test").select(*cols),
    )


def _spread_rows(df: DataFrame, rows_per_partition: int) -> DataFrame:
    parts = task_count(df.count(), rows_per_partition, df.sparkSession.sparkContext.defaultParallelism)
    return df.repartition(parts, "review_id") if parts > 1 else df


def task_count(rows: int, rows_per_task: int, cores: int) -> int:
    """Tasks for ``rows``: one per ``rows_per_task``, but no more than one per
    core while none gets over LARGER_TASKS times as many rows."""
    rounds = -(-rows // (cores * LARGER_TASKS * rows_per_task))
    return max(1, min(-(-rows // rows_per_task), cores * rounds))


def train_and_test(
    spark: SparkSession,
    data_dir: str,
    predictor,
    num_features: int = models.NUM_FEATURES,
    save_to: str | None = None,
    rows_per_partition: int | None = None,
) -> DataFrame:
    """Fit tokenizer, hashing, IDF and ``predictor`` on the training split,
    optionally save the fitted pipeline, and report the test confusion
    matrix and accuracy.  ``rows_per_partition`` re-spreads the training
    rows for predictors that are expensive per row."""
    path = fresh_dir(spark, "sentiment_split")
    train, test = split_parts(sentiment_split_table(spark, data_dir, path))
    if rows_per_partition is not None:
        train = _spread_rows(train, rows_per_partition)
    model = models.fit_text_model(train, predictor, num_features)
    if save_to is not None:
        save_model(model, save_to)
    return finished(metrics.confusion_report(models.score(model, test), "test"), path)


def train_sentiment_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_and_test(spark, data_dir, models.logistic_regression())


def train_sentiment_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_and_test(spark, data_dir, models.naive_bayes())


def train_sentiment_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the linear SVM, save the whole pipeline (replacing any earlier
    one) and report its test metrics."""
    return train_and_test(spark, data_dir, models.linear_svm(), save_to=svm_model_path(spark, data_dir))


def train_sentiment_perceptron(
    spark: SparkSession, data_dir: str, layers: tuple[int, ...] = models.PERCEPTRON_LAYERS
) -> DataFrame:
    """Fit a feed-forward network whose input layer is the hash width."""
    return train_and_test(
        spark, data_dir, models.perceptron(layers), num_features=layers[0], rows_per_partition=NETWORK_ROWS_PER_PARTITION
    )


def train_rating_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the score regression on all balanced score rows (no hold-out) and
    report in-sample RMSE and R squared.

    Rows that fill more than one task are fitted with one pass per iteration.
    That fit comes closer to the least error than MLlib's, which shows where
    rows are few; those keep MLlib's fit, so that their figures stay comparable
    with earlier ones.
    """
    rows = sampling.balanced_score_set(sampling.labeled_score_text(_current_clean(spark, data_dir)))
    path = fresh_dir(spark, "rating_train")
    train = materialize(rows, path)
    many_rows = train.count() > TRAINING_ROWS_PER_PARTITION
    if many_rows:
        train = _spread_rows(train, TRAINING_ROWS_PER_PARTITION)
    model = models.fit_text_model(train, models.linear_regression(many_rows=many_rows))
    return finished(metrics.regression_report(models.score(model, train), "train"), path)


def evaluate_saved_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the saved SVM pipeline and report its confusion matrix and
    accuracy over all labelled current reviews (unbalanced, training rows
    included).  Fails with ``ModelNotFoundError`` when nothing is saved."""
    model = load_model(spark, svm_model_path(spark, data_dir))
    labeled = sampling.labeled_sentiment_text(_current_clean(spark, data_dir))
    return metrics.confusion_report(models.score(model, labeled), "all")


def score_reviews_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict sentiment for every labelled current review with the saved
    SVM pipeline, write the predictions (replacing earlier ones) and return
    them as written."""
    model = load_model(spark, svm_model_path(spark, data_dir))
    labeled = sampling.labeled_sentiment_text(_current_clean(spark, data_dir))
    path = predictions_path(spark, data_dir)
    write_parquet(models.score(model, labeled), path)
    return spark.read.parquet(path)


def _candidates() -> list[tuple[str, str, object, int]]:
    """(family, settings, estimator, hash width) for every tuned setting."""
    out = []
    for reg, mix in [(0.1, 0.2), (0.01, 0.0), (0.3, 0.5)]:
        out.append(
            ("logistic_regression", f"max_iter=30 reg_param={reg} elastic_net_param={mix}",
             models.logistic_regression(30, reg, mix), models.NUM_FEATURES)
        )
    for smoothing in (1.0, 0.5):
        out.append(("naive_bayes", f"smoothing={smoothing}", models.naive_bayes(smoothing), models.NUM_FEATURES))
    for iters, reg in [(10, 0.0001), (50, 0.001)]:
        out.append(("linear_svm", f"max_iter={iters} reg_param={reg}", models.linear_svm(iters, reg), models.NUM_FEATURES))
    for layers in [(1024, 16, 16, 2), (1024, 32, 2)]:
        out.append(
            ("perceptron", "layers=" + "-".join(map(str, layers)) + " block_size=128 seed=1234 max_iter=200",
             models.perceptron(layers), layers[0])
        )
    return out


def _accuracy(scored: DataFrame) -> tuple[int, float | None]:
    row = scored.agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("label") == F.col("prediction")).alias("correct")
    ).first()
    return int(row["rows"]), (row["correct"] / row["rows"] if row["rows"] else None)


def sentiment_model_selection(spark: SparkSession, data_dir: str, parallelism: int = 4) -> DataFrame:
    """Tune each sentiment family on the training split.

    The training split is divided again by a seeded key hash into a fitting
    part and a validation part (VALIDATION_PERCENT percent).  Features are
    fitted once per hash width on the fitting part and cached; candidates
    are then fitted ``parallelism`` at a time (each fit is itself a
    distributed job) and scored on the validation part.  The best setting
    of each family (ties: first listed) is also scored on the test split.
    One row per candidate.
    """
    from concurrent.futures import ThreadPoolExecutor

    train, test = split_parts(sentiment_split_table(spark, data_dir))
    is_validation = seeded_percent(VALIDATION_SEED, F.col("review_id")) < F.lit(VALIDATION_PERCENT)
    fit_rows, validation = train.where(~is_validation), train.where(is_validation)
    candidates = _candidates()
    featurized: dict[int, tuple[DataFrame, DataFrame, DataFrame]] = {}
    for family, _, _, width in candidates:
        if width in featurized:
            continue
        features = models.Pipeline(stages=models.feature_stages(width)).fit(fit_rows)
        fitting = _spread_rows(fit_rows, NETWORK_ROWS_PER_PARTITION) if family == "perceptron" else fit_rows
        featurized[width] = tuple(
            features.transform(part).select("label", "features").persist() for part in (fitting, validation, test)
        )

    def evaluate(candidate):
        family, settings, estimator, width = candidate
        fit_part, validation_part, _ = featurized[width]
        fitted = estimator.fit(fit_part)
        rows, accuracy = _accuracy(fitted.transform(validation_part))
        return [family, settings, rows, accuracy, False, None, fitted, width]

    try:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            results = list(pool.map(evaluate, candidates))
        best_rows = []
        for family in dict.fromkeys(r[0] for r in results):
            members = [r for r in results if r[0] == family]
            best = max(members, key=lambda r: -1.0 if r[3] is None else r[3])
            best[4] = True
            best_rows.append(best)

        def test_accuracy(best):
            best[5] = _accuracy(best[6].transform(featurized[best[7]][2]))[1]

        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            list(pool.map(test_accuracy, best_rows))
    finally:
        for parts in featurized.values():
            for part in parts:
                part.unpersist()
    return spark.createDataFrame(
        [tuple(r[:6]) for r in results],
        "model_family string, settings string, validation_rows long, validation_accuracy double, "
        "selected boolean, test_accuracy double",
    )
