"""Saving and loading fitted text pipelines."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from staylens.session import path_exists


class ModelNotFoundError(FileNotFoundError):
    """No saved model exists at the given location."""


def save_model(model: PipelineModel, path: str) -> str:
    """Store the whole fitted pipeline (tokenizer, hashing, idf and
    predictor) at ``path``, replacing any earlier model there."""
    model.write().overwrite().save(path)
    return path


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Restore a pipeline saved by :func:`save_model`; fails clearly when
    nothing was saved at ``path``."""
    if not path_exists(spark, path):
        raise ModelNotFoundError(
            f"no saved model at {path}; run the SVM training job first to create it"
        )
    return PipelineModel.load(path)
