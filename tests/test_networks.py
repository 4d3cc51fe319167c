"""Networks on sparse text features: the loss and its gradient, what is kept of a row, and the fit."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.linalg import Vectors

from staylens.operators import networks

LAYERS = [6, 3, 2]


def made_up_rows(n: int, width: int = 6) -> list[tuple]:
    """Made-up rows: an even first column means label 0, an odd one label 1."""
    return [(float(i % 2), Vectors.sparse(width, {i % 4: 1.0 + i % 3, 4 + i % 2: 0.5})) for i in range(n)]


def test_gradient_is_the_slope_of_the_loss():
    blocks = list(networks.sparse_blocks(made_up_rows(10), 4, 6))
    assert [len(labels) for labels, _, _ in blocks] == [4, 4, 2]
    weights = np.random.default_rng(1).normal(size=6 * 3 + 3 + 3 * 2 + 2)
    rows, _, gradient = networks.partition_loss(blocks, LAYERS, weights)
    assert rows == 10
    for k, step in enumerate(np.eye(len(weights)) * 1e-5):
        ahead, behind = (networks.partition_loss(blocks, LAYERS, weights + s)[1] for s in (step, -step))
        assert gradient[k] == pytest.approx((ahead - behind) / 2e-5, abs=1e-5)


def test_kept_rows_grow_with_their_words_not_with_the_input_layer():
    def size(width):
        return sum(part.nbytes for block in networks.sparse_blocks(made_up_rows(100, width), 10, width) for part in block)

    assert size(100_000) == size(6) < 100 * 50


def test_fit_starts_as_mllib_and_learns_as_much(spark):
    rows = spark.createDataFrame(made_up_rows(60), ["label", "features"]).repartition(3)
    settings = dict(layers=LAYERS, seed=1234, blockSize=8, maxIter=25)
    ours, theirs = networks.SparsePerceptron(**settings), MultilayerPerceptronClassifier(**settings)
    start = [e.copy({e.maxIter: 0}).fit(rows).weights.toArray() for e in (ours, theirs)]
    assert np.allclose(*start)
    fitted = ours.fit(rows)
    assert fitted.getMaxIter() == 25
    assert fitted.transform(rows).where("label = prediction").count() == 60
