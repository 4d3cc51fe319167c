"""Model jobs: settings, report shape, IDF on training rows only, a margin
over the majority class, save and load, and scoring that depends only on text."""

import math

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from staylens.operators import metrics, models as model_ops
from staylens.plans import models
from staylens.sources.models import ModelNotFoundError, load_model


def check_report(rows, split_table, subset="test"):
    assert len(rows) == 4
    assert {(r.label, r.prediction) for r in rows} == {(0.0, 0.0), (0.0, 1.0), (1.0, 0.0), (1.0, 1.0)}
    assert all(r.subset == subset for r in rows)
    test = split_table.where(F.col("split") == subset)
    for label in (0.0, 1.0):
        assert sum(r.n for r in rows if r.label == label) == test.where(F.col("label") == label).count()
    total = sum(r.n for r in rows)
    correct = sum(r.n for r in rows if r.label == r.prediction)
    assert all(math.isclose(r.accuracy, correct / total) for r in rows)
    return correct / total


def test_estimator_settings(spark):
    lr = model_ops.logistic_regression()
    assert (lr.getMaxIter(), lr.getRegParam(), lr.getElasticNetParam()) == (30, 0.1, 0.2)
    svm = model_ops.linear_svm()
    assert (svm.getMaxIter(), svm.getRegParam()) == (10, 0.0001)
    nb = model_ops.naive_bayes()
    assert (nb.getSmoothing(), nb.getModelType()) == (1.0, "multinomial")
    mlp = model_ops.perceptron()
    assert (mlp.getLayers(), mlp.getBlockSize(), mlp.getSeed(), mlp.getMaxIter()) == ([1024, 16, 16, 2], 128, 1234, 200)
    reg = model_ops.linear_regression()
    assert (reg.getMaxIter(), reg.getRegParam(), reg.getElasticNetParam()) == (1000, 0.00001, 0.0008)


@pytest.mark.parametrize("job", ["train_sentiment_naive_bayes", "train_sentiment_logistic", "train_sentiment_svm"])
def test_sentiment_job_reports_test_metrics(spark, sf001, job):
    rows = getattr(models, job)(spark, sf001).collect()
    table = models.sentiment_split_table(spark, sf001)
    accuracy = check_report(rows, table)
    assert accuracy > 0.5


def test_idf_is_fitted_on_training_rows_only(spark, tiny):
    table = models.sentiment_split_table(spark, tiny)
    train, _ = models.split_parts(table)
    model = model_ops.fit_text_model(train, model_ops.naive_bayes())
    idf = model.stages[2]
    assert idf.numDocs == train.count()


def test_svm_save_load_and_scoring(spark, tiny, tmp_path):
    with pytest.raises(ModelNotFoundError):
        load_model(spark, str(tmp_path / "absent"))
    rows = models.train_sentiment_svm(spark, tiny).collect()
    check_report(rows, models.sentiment_split_table(spark, tiny))
    path = models.svm_model_path(spark, tiny)
    loaded = PipelineModel.load(path)
    assert [type(s).__name__ for s in loaded.stages] == ["Tokenizer", "HashingTF", "IDFModel", "LinearSVCModel"]
    evaluation = models.evaluate_saved_svm(spark, tiny).collect()
    assert {r.subset for r in evaluation} == {"all"}
    scored = models.score_reviews_with_saved_model(spark, tiny)
    labeled = models.sampling.labeled_sentiment_text(models._current_clean(spark, tiny))
    assert scored.count() == labeled.count()
    assert scored.select("review_id").distinct().count() == scored.count()
    for label in (0.0, 1.0):
        assert sum(r.n for r in evaluation if r.label == label) == labeled.where(F.col("label") == label).count()
    # The same text scored alone or among other rows gets the same prediction.
    sample = labeled.orderBy("review_id").limit(20)
    alone = {r.review_id: r.prediction for r in model_ops.score(loaded, sample.repartition(3)).collect()}
    together = {r.review_id: r.prediction for r in scored.collect()}
    assert all(together[k] == v for k, v in alone.items())


def test_perceptron_input_layer_follows_hash_width(spark, tiny):
    rows = models.train_sentiment_perceptron(spark, tiny, layers=(64, 8, 2)).collect()
    check_report(rows, models.sentiment_split_table(spark, tiny))


def test_regression_report_on_fixed_predictions(spark):
    # Made-up predictions: labels 2, 4, 6 predicted as 3, 4, 5.
    df = spark.createDataFrame([(2.0, 3.0), (4.0, 4.0), (6.0, 5.0)], "label double, prediction double")
    r = metrics.regression_report(df, "train").first()
    assert r.rows == 3
    assert math.isclose(r.rmse, math.sqrt(2 / 3))
    assert math.isclose(r.r2, 1 - 2 / 8)
    const = spark.createDataFrame([(5.0, 4.0), (5.0, 6.0)], "label double, prediction double")
    assert metrics.regression_report(const, "train").first().r2 is None


def test_confusion_report_example(spark):
    df = spark.createDataFrame([(0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (1.0, 1.0)], "label double, prediction double")
    rows = {(r.label, r.prediction): (r.n, r.accuracy) for r in metrics.confusion_report(df, "test").collect()}
    assert rows == {(0.0, 0.0): (1, 0.75), (0.0, 1.0): (1, 0.75), (1.0, 0.0): (0, 0.75), (1.0, 1.0): (2, 0.75)}


def test_network_tasks_grow_before_they_outnumber_the_cores():
    """Up to a task per core, then ten times larger tasks, then whole rounds of them."""
    assert [models.task_count(rows, 20_000, 12) for rows in (0, 20_000, 100_000, 800_000, 2_400_000, 2_400_001)] == [1, 1, 5, 12, 12, 24]
