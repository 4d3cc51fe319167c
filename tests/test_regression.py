"""Linear regression with one pass per iteration: its minimum, its passes, and when the rating job takes it."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegression

from staylens.operators import regression
from staylens.plans import models
from tests.test_small_exports import export


@pytest.fixture(scope="module")
def made_up_rows(spark):
    """Made-up rows of six columns, the last one always empty, some rows without any value."""
    random = np.random.default_rng(3)
    rows = []
    for i in range(300):
        columns = [c for c in range(5) if random.random() < 0.5] if i % 20 else []
        values = random.integers(1, 4, len(columns)).astype(float)
        label = 4 + sum(v * (c - 1.5) for c, v in zip(columns, values)) + random.normal()
        rows.append((float(label), Vectors.sparse(6, columns, values)))
    return spark.createDataFrame(rows, ["label", "features"]).repartition(3).persist()


@pytest.mark.parametrize("penalty, share", [(0.00001, 0.0008), (0.5, 0.0), (0.5, 0.5), (1.0, 1.0)])
def test_finds_the_minimum_that_mllib_finds(made_up_rows, penalty, share):
    settings = dict(maxIter=1000, regParam=penalty, elasticNetParam=share, tol=1e-10)
    ours = regression.SparseLinearRegression(**settings).fit(made_up_rows)
    theirs = LinearRegression(**settings, solver="l-bfgs").fit(made_up_rows)  # as for text, which has many columns
    assert np.allclose(ours.coefficients.toArray(), theirs.coefficients.toArray(), atol=1e-3)
    assert ours.intercept == pytest.approx(theirs.intercept, abs=1e-3)


def test_equal_labels_need_no_weights(spark):
    rows = spark.createDataFrame([(7.1, Vectors.sparse(2, {i % 2: 1.0 + i})) for i in range(9)], ["label", "features"])
    model = regression.SparseLinearRegression(regParam=0.1).fit(rows)
    assert not model.coefficients.toArray().any() and model.intercept == pytest.approx(7.1)


def test_reads_the_rows_once_per_iteration(made_up_rows, monkeypatch):
    passes, total = [], regression.total
    monkeypatch.setattr(regression, "total", lambda *args: passes.append(1) or total(*args))
    regression.SparseLinearRegression(maxIter=4, regParam=0.00001, elasticNetParam=0.0008, tol=0.0).fit(made_up_rows)
    assert len(passes) == 1 + 4


def test_rating_job_takes_it_when_rows_fill_more_than_one_task(spark, export, monkeypatch):
    """Every "good" adds a point and every "poor" takes one."""
    monkeypatch.setattr(models, "TRAINING_ROWS_PER_PARTITION", 50)
    passes, total = [], regression.total
    monkeypatch.setattr(regression, "total", lambda *args: passes.append(1) or total(*args))
    rows = []
    for i in range(120):
        good, poor = i % 5, i // 5 % 4
        text = " ".join(["stay", *["good"] * good, *["poor"] * poor])
        rows.append(dict(Reviewer_Score=str(5.0 + good - poor), Positive_Review=text))
    (report,) = models.train_rating_regression(spark, export(rows)).collect()
    assert 1 < len(passes) < 50
    assert report["r2"] > 0.999 and report["rmse"] < 0.05
