"""TF-IDF text pipelines and the predictors the sentiment and rating jobs fit.

Every pipeline is tokenizer -> hashing -> IDF -> predictor, fitted as one
``Pipeline`` so that the saved model carries its own tokenizing, hashing and
IDF weights.  The IDF is always fitted on the rows the predictor is trained
on.  MLlib fits are distributed: each iteration aggregates gradients over
the partitions, and only coefficient vectors (bounded by the feature count)
travel to the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    LinearSVC,
    LogisticRegression,
    NaiveBayes,
)
from pyspark.ml.feature import HashingTF, IDF, Tokenizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from staylens.operators.networks import SparsePerceptron
from staylens.operators.regression import SparseLinearRegression

NUM_FEATURES = 30_000
PERCEPTRON_LAYERS = (1024, 16, 16, 2)


def logistic_regression(max_iter: int = 30, reg_param: float = 0.1, elastic_net_param: float = 0.2) -> LogisticRegression:
    return LogisticRegression(maxIter=max_iter, regParam=reg_param, elasticNetParam=elastic_net_param)


def naive_bayes(smoothing: float = 1.0) -> NaiveBayes:
    return NaiveBayes(smoothing=smoothing, modelType="multinomial")


def linear_svm(max_iter: int = 10, reg_param: float = 0.0001) -> LinearSVC:
    return LinearSVC(maxIter=max_iter, regParam=reg_param)


def perceptron(
    layers: tuple[int, ...] = PERCEPTRON_LAYERS, block_size: int = 128, seed: int = 1234, max_iter: int = 200
) -> SparsePerceptron:
    """Feed-forward network; the first layer must equal the hash width."""
    return SparsePerceptron(layers=list(layers), blockSize=block_size, seed=seed, maxIter=max_iter)


def linear_regression(
    max_iter: int = 1000, reg_param: float = 0.00001, elastic_net_param: float = 0.0008, many_rows: bool = False
) -> LinearRegression:
    """``many_rows`` takes the fit that reads the rows once per iteration."""
    kind = SparseLinearRegression if many_rows else LinearRegression
    return kind(maxIter=max_iter, regParam=reg_param, elasticNetParam=elastic_net_param)


def feature_stages(num_features: int = NUM_FEATURES) -> list:
    return [
        Tokenizer(inputCol="review_text", outputCol="words"),
        HashingTF(inputCol="words", outputCol="raw_features", numFeatures=num_features),
        IDF(inputCol="raw_features", outputCol="features"),
    ]


def text_pipeline(predictor, num_features: int = NUM_FEATURES) -> Pipeline:
    """Tokenizer, hashing into ``num_features`` buckets, IDF and ``predictor``."""
    return Pipeline(stages=[*feature_stages(num_features), predictor])


def fit_text_model(train: DataFrame, predictor, num_features: int = NUM_FEATURES) -> PipelineModel:
    """Fit the whole text pipeline on ``train`` (columns label, review_text)."""
    return text_pipeline(predictor, num_features).fit(train)


def hashed_text(rows: DataFrame, num_features: int = NUM_FEATURES) -> DataFrame:
    """``rows`` with the word counts of ``review_text`` (raw_features) in place of the text.

    Several models can be fitted on these without taking the texts apart each time.
    """
    tokenizer, hashing, _ = feature_stages(num_features)
    return hashing.transform(tokenizer.transform(rows)).drop("words", "review_text")


def fit_hashed_model(train: DataFrame, predictor) -> PipelineModel:
    """Fit IDF and ``predictor`` on rows of :func:`hashed_text`."""
    return Pipeline(stages=[feature_stages()[-1], predictor]).fit(train)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Apply a fitted pipeline; keeps review_id and label, adds prediction."""
    return model.transform(rows).select("review_id", "label", "prediction")
