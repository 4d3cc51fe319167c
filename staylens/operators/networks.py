"""Feed-forward networks fitted on sparse text features.

MLlib's own fit keeps every row as a dense vector as wide as the input
layer, 8 KB at 1,024 inputs, and soon reads most of them from disk in each
iteration.  Here the rows are kept as their non-zero entries only and are
filled into one small dense block at a time.  Every iteration sums the
gradients of all partitions; only weights and gradients, whose size depends
on the layers alone, travel to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame

CORRECTIONS = 10
# Loss values that are compared to tell whether the fit still improves.
HISTORY = 10
MAX_STEPS = 10


class SparsePerceptron(MultilayerPerceptronClassifier):
    """MLlib's network, start weights, loss and model; the fit keeps features sparse."""

    def _fit(self, dataset: DataFrame):
        layers = self.getLayers()
        start = self._model(dataset, None).weights.toArray()
        rows = dataset.select(self.getLabelCol(), self.getFeaturesCol()).rdd
        size = self.getBlockSize()
        blocks = rows.mapPartitions(lambda part: sparse_blocks(part, size, layers[0])).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            weights = minimize(lambda w: mean_loss(blocks, layers, w), start, self.getMaxIter(), self.getTol())
        finally:
            blocks.unpersist()
        return self._model(dataset, weights)._set(maxIter=self.getMaxIter())

    def _model(self, dataset: DataFrame, weights: np.ndarray | None):
        """MLlib's model with ``weights``, or with the start weights of its seed."""
        unfitted = self.copy({self.maxIter: 0})
        if weights is not None:
            unfitted.setInitialWeights(Vectors.dense(weights))
        empty = Vectors.sparse(self.getLayers()[0], [])
        row = dataset.sparkSession.createDataFrame([(0.0, empty)], [self.getLabelCol(), self.getFeaturesCol()])
        return super(SparsePerceptron, unfitted)._fit(row)


def sparse_blocks(rows: Iterable, size: int, width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Labels, cells and values of ``size`` rows at a time; a cell is row * width + column."""
    for block in batched(rows, size):
        cells = [i * width + vector.indices.astype(np.int64) for i, (_, vector) in enumerate(block)]
        values = [vector.values for _, vector in block]
        yield np.array([label for label, _ in block], dtype=np.int64), np.concatenate(cells), np.concatenate(values)


def _layers_of(weights: np.ndarray, layers: list[int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Views of each layer's (inputs x outputs) matrix and its offsets, in MLlib's order."""
    found, at = [], 0
    for inputs, outputs in zip(layers, layers[1:]):
        end = at + inputs * outputs
        found.append((weights[at:end].reshape(inputs, outputs), weights[end : end + outputs]))
        at = end + outputs
    return found


def partition_loss(blocks: Iterable, layers: list[int], weights: np.ndarray) -> tuple[int, float, np.ndarray]:
    """Rows, summed cross-entropy and its gradient over the blocks of one partition.

    Hidden layers are sigmoid, the last one is softmax.
    """
    affine, gradient = _layers_of(weights, layers), np.zeros_like(weights)
    slopes = _layers_of(gradient, layers)
    rows, loss, room = 0, 0.0, np.zeros(0)
    for labels, cells, values in blocks:
        n = len(labels)
        if room.size < n * layers[0]:
            room = np.zeros(n * layers[0])
        room[cells] = values
        outputs = [room[: n * layers[0]].reshape(n, layers[0])]
        for matrix, offsets in affine[:-1]:
            with np.errstate(over="ignore"):
                outputs.append(1 / (1 + np.exp(-(outputs[-1] @ matrix + offsets))))
        last = outputs[-1] @ affine[-1][0] + affine[-1][1]
        last -= last.max(axis=1, keepdims=True)
        shares = np.exp(last)
        total = shares.sum(axis=1, keepdims=True)
        each = np.arange(n)
        loss += float((np.log(total[:, 0]) - last[each, labels]).sum())
        delta = shares / total
        delta[each, labels] -= 1
        for k in range(len(affine) - 1, -1, -1):
            slopes[k][0][...] += (delta.T @ outputs[k]).T
            slopes[k][1][...] += delta.sum(axis=0)
            if k:
                delta = (delta @ affine[k][0].T) * outputs[k] * (1 - outputs[k])
        room[cells] = 0
        rows += n
    return rows, loss, gradient


def mean_loss(blocks: RDD, layers: list[int], weights: np.ndarray) -> tuple[float, np.ndarray]:
    """Mean cross-entropy over all rows and its gradient."""
    parts = blocks.mapPartitions(lambda part: [partition_loss(part, layers, weights)])
    rows, loss, gradient = parts.treeReduce(lambda a, b: (a[0] + b[0], a[1] + b[1], a[2] + b[2]))
    return loss / rows, gradient / rows


def minimize(
    function: Callable[[np.ndarray], tuple[float, np.ndarray]], start: np.ndarray, max_iter: int, tolerance: float
) -> np.ndarray:
    """L-BFGS: where ``function``, which gives value and gradient, is least.

    Ends after ``max_iter`` iterations, or when the last HISTORY of them gained
    less than ``tolerance`` of the first value.
    """
    x, (value, gradient) = start, function(start)
    values, pairs = [value], []
    for _ in range(max_iter):
        direction = _direction(gradient, pairs)
        step = 1.0 if pairs else 1 / max(float(np.linalg.norm(direction)), 1e-12)
        found = _search(function, x, value, gradient, direction, step)
        if found is None:
            break
        moved, value, slope = found
        change, bend = moved - x, slope - gradient
        if change @ bend > 0:
            pairs = [*pairs, (change, bend)][-CORRECTIONS:]
        x, gradient = moved, slope
        values.append(value)
        if max(values[-HISTORY - 1 : -1]) - value <= tolerance * abs(values[0]):
            break
    return x


def _direction(gradient: np.ndarray, pairs: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Downhill, bent by the curvature that the last changes showed."""
    direction, shares = -gradient, []
    for change, bend in reversed(pairs):
        share = (change @ direction) / (change @ bend)
        shares.append(share)
        direction = direction - share * bend
    if pairs:
        change, bend = pairs[-1]
        direction = direction * ((change @ bend) / (bend @ bend))
    for (change, bend), share in zip(pairs, reversed(shares)):
        direction = direction + (share - (bend @ direction) / (change @ bend)) * change
    return direction


def _search(function, x, value, gradient, direction, step):
    """A step that lowers the value enough and flattens the slope (Wolfe), or the best one seen; None if none is lower."""
    slope, low, high, best = gradient @ direction, 0.0, np.inf, None
    for _ in range(MAX_STEPS):
        moved = x + step * direction
        there, its_gradient = function(moved)
        if there < value and (best is None or there < best[1]):
            best = (moved, there, its_gradient)
        if not there <= value + 1e-4 * step * slope:
            high = step
        elif its_gradient @ direction < 0.9 * slope:
            low = step
        else:
            return moved, there, its_gradient
        step = (low + high) / 2 if high < np.inf else 2 * step
    return best
