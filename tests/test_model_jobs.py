"""Models beyond plain training, compared with plain single-process versions."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from glyphgram.operators.mixture import best_weights
from glyphgram.operators.ngrams import document_pieces
from glyphgram.plans.reports import documents_ngram_counts
from brute_force import ngram_counts, stitched


@pytest.fixture(scope="module")
def tables(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def texts(tables):
    return stitched(tables)


def close(a, b):
    return a == b or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12))


def test_weights_fit_best(spark):
    chance = np.random.default_rng(4)
    probs = chance.random((3000, 4)) ** 4 * np.array([1, 0.8, 0.1, 0.6])
    probs[::5, 1:] = 0  # only the first model knows these
    rows = [(int(o), p.tolist()) for o, p in zip(chance.integers(1, 9, 3000), probs, strict=True)]
    occ = np.array([o for o, _ in rows])
    weights, fit = best_weights(spark.createDataFrame(rows, "occ long, probs array<double>"), 4)
    plain = np.full(4, 0.25)
    for _ in range(20000):  # expectation maximization, slow but sure
        plain = plain * (occ @ (probs / (probs @ plain)[:, None])) / occ.sum()
    best = occ @ np.log(probs @ plain) / occ.sum()
    assert fit == pytest.approx(occ @ np.log(probs @ weights) / occ.sum())
    assert math.exp(best - fit) <= 1.00001 and weights.min() >= 0 and weights.sum() == pytest.approx(1)
    none, fit = best_weights(spark.createDataFrame([], "occ long, probs array<double>"), 2)
    assert none.tolist() == [0.5, 0.5] and fit is None
