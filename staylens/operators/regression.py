"""Linear regression on sparse text features that reads the rows once per iteration.

MLlib's own fit with an elastic net reads all rows two or more times in each
iteration to find a step length.  It also stops every weight that changes sign,
however weak the absolute penalty, and so may still be far from the least
error after a thousand iterations.  The squared error is quadratic: one product
of the rows with a direction tells the error at every step length along it.
Only sums as wide as the features travel to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.ml.wrapper import JavaWrapper
from pyspark.sql import DataFrame

BLOCK_ROWS = 2048
# The fit ends when this many iterations together gained too little.
HISTORY = 10
# The absolute penalty is rounded off for standardized weights below this size.
CORNER = 1e-6
BISECTIONS = 50


class SparseLinearRegression(LinearRegression):
    """MLlib's objective and model: squared error, an intercept, and penalties on standardized weights."""

    def _fit(self, dataset: DataFrame) -> LinearRegressionModel:
        rows = dataset.select(self.getLabelCol(), self.getFeaturesCol()).rdd
        blocks = rows.mapPartitions(sparse_blocks).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            weights, intercept = self._solve(blocks)
        finally:
            blocks.unpersist()
        fitted = JavaWrapper._new_java_obj(
            "org.apache.spark.ml.regression.LinearRegressionModel", self.uid, Vectors.dense(weights), intercept
        )
        return self._copyValues(LinearRegressionModel(fitted))

    def _solve(self, blocks: RDD) -> tuple[np.ndarray, float]:
        """Weights and intercept, found with labels and features centred and scaled to a deviation of 1."""
        sums = total(blocks, block_sums)
        (n, labels, label_squares), (values, squares, products) = sums[:3], sums[3:].reshape(3, -1)
        means, mean_label = values / n, labels / n
        deviation, label_deviation = deviations(n, values, squares), float(deviations(n, labels, label_squares))
        if label_deviation == 0:
            return np.zeros_like(means), float(mean_label)
        scale = np.divide(1, deviation, out=np.zeros_like(deviation), where=deviation > 0)

        def bend(direction: np.ndarray) -> np.ndarray:
            scaled = direction * scale
            product = total(blocks, lambda block: block_product(block, scaled))
            return (product[1:] - means * product[0]) * scale / n

        slope = (means * labels - products) * scale / (n * label_deviation)
        penalty, share = self.getRegParam() / label_deviation, self.getElasticNetParam()
        error = (n - 1) / n / 2
        found = minimize(bend, slope, error, penalty * share, penalty * (1 - share), self.getMaxIter(), self.getTol())
        weights = found * scale * label_deviation
        return weights, float(mean_label - means @ weights)


def sparse_blocks(rows: Iterable) -> Iterator[tuple]:
    """Width, labels, entries per row, columns and values of up to BLOCK_ROWS rows at a time."""
    for block in batched(rows, BLOCK_ROWS):
        vectors = [vector for _, vector in block]
        yield (
            vectors[0].size,
            np.array([label for label, _ in block], dtype=float),
            np.array([len(vector.indices) for vector in vectors]),
            np.concatenate([vector.indices for vector in vectors]).astype(np.int32),
            np.concatenate([vector.values for vector in vectors]),
        )


def block_sums(block: tuple) -> np.ndarray:
    """Rows, labels and their squares; then for each column its values, their squares and their products with the label."""
    width, labels, entries, columns, values = block
    by_column = [np.bincount(columns, x, width) for x in (values, values**2, values * np.repeat(labels, entries))]
    return np.concatenate([[len(labels), labels.sum(), labels @ labels], *by_column])


def block_product(block: tuple, weights: np.ndarray) -> np.ndarray:
    """The sum of what ``weights`` give for each row; then for each column its values times that."""
    width, _, entries, columns, values = block
    entries = entries[entries > 0]
    if not len(entries):
        return np.zeros(1 + width)
    columns = columns.astype(np.intp)
    fitted = np.add.reduceat(values * weights[columns], np.cumsum(entries) - entries)
    return np.concatenate([[fitted.sum()], np.bincount(columns, values * np.repeat(fitted, entries), width)])


def total(blocks: RDD, function: Callable[[tuple], np.ndarray]) -> np.ndarray:
    """The sum of ``function`` over all blocks, added up within each partition first."""

    def partition_total(part: Iterable) -> list[np.ndarray]:
        found = None
        for block in part:
            if found is None:
                found = function(block)
            else:
                found += function(block)
        return [] if found is None else [found]

    return blocks.mapPartitions(partition_total).reduce(np.add)


def deviations(n: float, sums: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """Sample deviations; 0 where values differ by no more than rounding."""
    variance = squares - sums**2 / n
    return np.sqrt(np.where(variance > 1e-12 * squares, variance, 0) / max(n - 1, 1))


def minimize(
    bend: Callable[[np.ndarray], np.ndarray],
    slope: np.ndarray,
    error: float,
    absolute: float,
    square: float,
    max_iter: int,
    tolerance: float,
) -> np.ndarray:
    """Conjugate gradients: the weights with the least error and penalties.

    At zero weights the error is ``error`` and its gradient ``slope``; ``bend``
    tells how the gradient changes along a direction and is called once per
    iteration.  ``absolute`` and ``square`` weigh the two penalties.  Ends
    after ``max_iter`` iterations, or when the last HISTORY of them gained no
    more than ``tolerance`` of the value.
    """
    weights, direction, last = np.zeros_like(slope), None, None
    values = [error]
    for _ in range(max_iter):
        size = np.sqrt(weights**2 + CORNER**2)
        gradient = slope + square * weights + absolute * weights / size
        downhill = -gradient / (1 + square + absolute * CORNER**2 / size**3)
        if not gradient.any():
            break
        if last is None:
            direction = downhill
        else:
            kept = (downhill @ (gradient - last[0])) / (last[1] @ last[0])
            direction = downhill + max(kept, 0) * direction
            if gradient @ direction >= 0:
                direction = downhill
        last = gradient, downhill
        change = bend(direction)
        step = best_step(
            weights, direction, slope @ direction + square * (weights @ direction),
            change @ direction + square * (direction @ direction), absolute,
        )
        error += step * (slope @ direction) + step**2 / 2 * (change @ direction)
        slope, weights = slope + step * change, weights + step * direction
        values.append(error + square / 2 * (weights @ weights) + absolute * np.abs(weights).sum())
        if len(values) > HISTORY and values[-HISTORY - 1] - values[-1] <= tolerance * abs(values[-1]):
            break
    return weights


def best_step(weights: np.ndarray, direction: np.ndarray, slope: float, bend: float, absolute: float) -> float:
    """The step with the least value, where the slope along ``direction`` grows from ``slope`` by ``bend``
    a step, besides that of the absolute penalty."""
    if bend <= 0:
        return 0.0
    if absolute == 0:
        return -slope / bend
    low, high = 0.0, (absolute * np.abs(direction).sum() - slope) / bend
    for _ in range(BISECTIONS):
        step = (low + high) / 2
        moved = weights + step * direction
        if slope + step * bend + absolute * (direction @ (moved / np.sqrt(moved**2 + CORNER**2))) > 0:
            high = step
        else:
            low = step
    return low
