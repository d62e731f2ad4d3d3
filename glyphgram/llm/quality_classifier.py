"""Text quality classifier: a linear support vector machine on naive Bayes features.

A text is described by which n-grams of one to three bytes it holds, and by
which steps it takes back to earlier words, which tells repetitive text.  Each
indicator is scaled by the log ratio of its counts in good and bad texts, and
a hinge-loss model is fitted on the scaled indicators by dual coordinate
descent.  A logistic curve fitted on texts that the model has not seen turns
margins into scores.

The model is fitted on a bounded sample of labelled texts (``MAX_TEXTS``) and
then scores every text.  Null and empty texts have no indicators; their score
is that of the intercept.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphgram.llm.storage import map_batches
from glyphgram.plans.common import table

#: Most labelled texts that the model is fitted on, chosen by a hash of their ids.
MAX_TEXTS = 8000
BUCKETS = 1 << 17
#: Steps back to a word's last occurrence are told apart up to this many words.
MAX_STEP = 30
SMOOTHING = 1.0
PENALTY = 1.0
EPOCHS = 12


def indicators(text: str | None) -> np.ndarray:
    """Numbers of the features that a text has, each once, in ascending order."""
    if not text:
        return np.zeros(0, dtype=np.int32)
    octets = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
    pairs = octets[:-1] << 8 | octets[1:]
    triples = pairs[:-1] << 8 | octets[2:]
    last: dict[str, int] = {}
    steps = []
    for place, word in enumerate(text.split()):
        steps.append(min(place - last.get(word, place - MAX_STEP), MAX_STEP))
        last[word] = place
    steps = np.array(steps, dtype=np.uint32)
    runs = steps[:-1] * (MAX_STEP + 1) + steps[1:]
    keys = np.concatenate([octets, pairs + (1 << 8), triples + (1 << 25), runs + (1 << 26)])
    seen = np.zeros(BUCKETS, dtype=bool)
    seen[(keys * np.uint32(0x9E3779B1)) >> np.uint32(32 - 17)] = True
    return np.flatnonzero(seen).astype(np.int32)


@dataclass(frozen=True)
class Model:
    """Weights per indicator, an intercept and the logistic curve of the margins."""

    weights: np.ndarray
    intercept: float
    slope: float
    offset: float

    def margin(self, features: np.ndarray) -> float:
        # Unit-length rows keep long texts, which hold more n-grams, comparable.
        return float(self.weights[features].sum()) / max(1, len(features)) ** 0.5 + self.intercept

    def score(self, features: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(features) + self.offset, -30, 30))))


def _ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Log ratio of each indicator's share among good and among bad texts."""
    shares = []
    for wanted in (True, False):
        counts = np.full(BUCKETS, SMOOTHING)
        for row in (r for r, g in zip(rows, good, strict=True) if g == wanted):
            counts[row] += 1
        shares.append(counts / counts.sum())
    return np.log(shares[0] / shares[1])


def _descend(rows: list[np.ndarray], ratios: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, float]:
    """Hinge-loss weights by dual coordinate descent, both classes with equal weight."""
    signs = np.where(good, 1.0, -1.0)
    limits = PENALTY * len(rows) / (2 * np.where(good, max(1, good.sum()), max(1, (~good).sum())))
    values = [ratios[row] / max(1, len(row)) ** 0.5 for row in rows]
    norms = [float(v @ v) + 1 for v in values]
    weights, intercept, dual = np.zeros(BUCKETS), 0.0, np.zeros(len(rows))
    random = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for k in random.permutation(len(rows)):
            row, value = rows[k], values[k]
            slack = signs[k] * (float(weights[row] @ value) + intercept) - 1
            new = min(max(dual[k] - slack / norms[k], 0.0), limits[k])
            if new != dual[k]:
                step = (new - dual[k]) * signs[k]
                weights[row] += step * value
                intercept += step
                dual[k] = new
    return weights, intercept


def _logistic_curve(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve, by Newton steps on smoothed targets."""
    n_good, n_bad = good.sum(), (~good).sum()
    target = np.where(good, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    design = np.column_stack([margins, np.ones(len(margins))])
    curve = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ curve, -30, 30)))
        hessian = design.T @ (design * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (target - p) - 1e-3 * (curve - [1.0, 0.0]))
        curve += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(max(curve[0], 1e-3)), float(curve[1])


def fit(rows: list[np.ndarray], good: np.ndarray) -> Model:
    """Fit on four fifths of the texts, the logistic curve on the rest.

    Without texts of both classes there is nothing to tell apart, and every
    score is the share of good texts (one half if there are none at all).
    """
    if len(set(good.tolist())) < 2 or len(rows) < 10:
        share = (good.sum() + 1) / (len(good) + 2) if len(good) else 0.5
        return Model(np.zeros(BUCKETS), 0.0, 1.0, float(np.log(share / (1 - share))))
    own = np.arange(len(rows)) % 5 != 4
    own_rows = [row for row, mine in zip(rows, own, strict=True) if mine]
    ratios = _ratios(own_rows, good[own])
    weights, intercept = _descend(own_rows, ratios, good[own])
    model = Model((weights * ratios).astype(np.float32), intercept, 1.0, 0.0)
    margins = np.array([model.margin(row) for row, mine in zip(rows, own, strict=True) if not mine])
    return Model(model.weights, intercept, *_logistic_curve(margins, good[~own]))


def _feature_rows(df: DataFrame, kept: str) -> DataFrame:
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        features = pa.array([indicators(t).tobytes() for t in batch.column("text").to_pylist()])
        return pa.RecordBatch.from_arrays([batch.column(0), features], names=[kept, "features"])

    return map_batches(df.select(kept, "text"), run, f"{kept} int, features binary")


def train(documents: DataFrame, labels: DataFrame) -> Model:
    """Fit on the texts of ``labels`` (``doc_id``, ``quality`` 0 or 1)."""
    sample = (
        labels.filter("quality in (0, 1) and doc_id is not null")
        .select("doc_id", F.col("quality").cast("int").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(MAX_TEXTS)
    )
    found = _feature_rows(
        documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id"), "quality"
    ).collect()
    # Tasks end in any order; sorting makes the fit repeatable.
    found.sort(key=lambda row: (bytes(row["features"]), row["quality"]))
    np.random.default_rng(1).shuffle(found)
    rows = [np.frombuffer(row["features"], np.int32) for row in found]
    return fit(rows, np.array([row["quality"] == 1 for row in found], dtype=bool))


def score_texts(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher is better) and ``predicted`` for every text."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = [shared.value.score(indicators(t)) for t in batch.column("text").to_pylist()]
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(scores, pa.float64())], names=["doc_id", "score"]
        )

    scored = map_batches(
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text"),
        run,
        "doc_id long, score double",
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_good(documents: DataFrame, model: Model) -> DataFrame:
    """The rows of ``documents`` whose text scores one half or more."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column("text").to_pylist()
        return batch.filter(pa.array([shared.value.score(indicators(t)) >= 0.5 for t in texts], pa.bool_()))

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema]
    return map_batches(documents, run, ", ".join(fields))


def held_out(doc_id: str = "doc_id"):
    """Whether a document's label is kept out of training: one id in three, by checksum."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 3 == 1


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents with a model that saw no label of the held-out third."""
    documents = table(spark, tables_dir, "documents")
    model = train(documents, table(spark, tables_dir, "labels").filter(~held_out()))
    return score_texts(documents, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
