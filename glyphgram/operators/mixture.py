"""Weights of a linear mixture of models that fits a set of positions best.

The logarithm of the mixture is concave in the weights, so Newton steps find the
best ones.  Each step takes one pass over the stored positions, from which every
task returns a gradient and a matrix of curvature, whose size is that of the
number of models.  How far the weights can still be from the best ones follows
from the gradient.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Perplexity exceeds the least possible one by this share at most.
TOLERANCE = 1e-6
MAX_PASSES = 200


def _derivatives(positions: DataFrame, weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Mean log-likelihood of the positions, its gradient and its negative curvature."""
    size = len(weights)

    def run(batches):
        total = np.zeros(2 + size + size * size)
        for batch in batches:
            occ = batch.column("occ").to_numpy().astype(np.float64)
            probs = batch.column("probs").flatten().to_numpy().reshape(len(occ), size)
            mixed = probs @ weights
            with np.errstate(divide="ignore", invalid="ignore"):
                scaled = probs / mixed[:, None]
                total[0] += occ.sum()
                total[1] += occ @ np.log(mixed)
            total[2 : 2 + size] += occ @ scaled
            total[2 + size :] += ((scaled * occ[:, None]).T @ scaled).reshape(-1)
        yield pa.RecordBatch.from_arrays([pa.array([total.tolist()])], names=["sums"])

    parts = positions.select("occ", "probs").mapInArrow(run, "sums array<double>").collect()
    sums = np.sum([part["sums"] for part in parts], axis=0)
    return sums[1] / sums[0], sums[2 : 2 + size] / sums[0], sums[2 + size :].reshape(size, size) / sums[0]


def _newton_step(weights: np.ndarray, gradient: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    """Best weights of the quadratic model, by moving weight between two models at a time."""
    new, slope = weights.copy(), gradient.copy()
    for _ in range(1000 * len(weights)):
        up = int(slope.argmax())
        down = int(np.where(new > 0, slope, np.inf).argmin())
        if slope[up] - slope[down] < TOLERANCE / 100:
            break
        bend = curvature[up, up] + curvature[down, down] - 2 * curvature[up, down]
        step = new[down] if bend <= 0 else min(new[down], (slope[up] - slope[down]) / bend)
        new[up] += step
        new[down] -= step
        slope -= step * (curvature[:, up] - curvature[:, down])
    return new / new.sum()


def best_weights(positions: DataFrame, size: int) -> tuple[np.ndarray, float | None]:
    """(weights, mean natural logarithm of the mixture) for ``positions`` (``occ``, ``probs``).

    ``probs`` holds the probability under each of ``size`` models, at least one
    above 0.  Without positions the weights are equal and the mean is None.
    """
    weights = np.full(size, 1 / size)
    if positions.isEmpty():
        return weights, None
    fit, gradient, curvature = _derivatives(positions, weights)
    for _ in range(MAX_PASSES):
        # By concavity no weights fit better than this by more than the greatest slope minus 1.
        if gradient.max() - 1 <= TOLERANCE:
            break
        target, share = _newton_step(weights, gradient, curvature), 1.0
        while True:
            tried = weights + share * (target - weights)
            found = _derivatives(positions, tried)
            if found[0] > fit:
                break
            share /= 4
            if share < 1e-6:
                # A step of expectation maximization never fits worse.
                tried = weights * gradient
                found = _derivatives(positions, tried)
                break
        weights, (fit, gradient, curvature) = tried, found
    return weights, fit
