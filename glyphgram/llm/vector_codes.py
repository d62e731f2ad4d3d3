"""Compresses vectors to one byte for each of four parts, by k-means codebooks.

Codebook entries move in every round.  A bound says how near the entries of a
group were to a part in the round that measured it, its stamp.  All earlier
codebooks are retained, so the bound is lowered by the greatest net displacement
of the group's entries since that round: the norm of their summed steps, never
more than the sum of the steps' norms that accumulated drifts would subtract.
Only groups whose lowered bound does not rule them out are measured again.

Components are whole numbers (the value times 1,024, rounded down), so distances
and means are exact while squared distances stay below 2^53.  Vectors that are
null or hold null or non-finite components are left out.  Shorter vectors are
filled up with zeros to the length of the longest one and to a multiple of four.
Repeated ids are rows of their own; a null id comes last.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphgram.llm.storage import map_batches, stored
from glyphgram.plans.common import table

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
#: Entries that share one bound.
GROUP = 32
#: Rounding errors of square roots are far below this.
MARGIN = 1e-6
LARGEST = float(2**63 - 1024)

STATE = "values array<long>, codes array<int>, bounds array<float>, stamps array<byte>"


def _numbers(batch: pa.RecordBatch, column: str, dtype) -> np.ndarray:
    """A list column of equally long rows as a matrix."""
    flat = batch.column(column).flatten().to_numpy(zero_copy_only=False)
    return flat.astype(dtype).reshape(batch.num_rows, -1)


def _listed(matrix: np.ndarray, kind: pa.DataType) -> pa.Array:
    offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(matrix.reshape(-1), kind))


def squared_distances(rows: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact for whole numbers, as no term leaves the range that doubles hold exactly."""
    return (rows**2).sum(axis=1)[:, None] - 2 * (rows @ entries.T) + (entries**2).sum(axis=1)


def nearest_entries(
    rows: np.ndarray, history: np.ndarray, codes: np.ndarray, bounds: np.ndarray, stamps: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """(codes, squared distances) of parts to the newest codebook of ``history``.

    ``history`` holds a codebook for each round.  ``bounds`` and ``stamps``, one
    column for each group of entries, are updated in place where measured anew.
    """
    now = len(history) - 1
    book = history[now]
    groups = [slice(at, at + GROUP) for at in range(0, len(book), GROUP)]
    best = np.full(len(rows), np.inf)
    found = np.zeros(len(rows), dtype=np.int64)

    def measure(group: int, chosen: np.ndarray) -> None:
        if not len(chosen):
            return
        apart = squared_distances(rows[chosen], book[groups[group]])
        place = apart.argmin(axis=1)
        least = apart[np.arange(len(chosen)), place]
        code = place + group * GROUP
        better = (least < best[chosen]) | ((least == best[chosen]) & (code < found[chosen]))
        best[chosen[better]], found[chosen[better]] = least[better], code[better]
        # Rounded down, to stay a lower bound.
        bounds[chosen, group] = np.nextafter(np.sqrt(np.maximum(least, 0)).astype(np.float32), np.float32(0))
        stamps[chosen, group] = now

    own = codes // GROUP
    for group in range(len(groups)):
        measure(group, np.flatnonzero(own == group))
    for group, entries in enumerate(groups):
        moved = np.array([np.sqrt(((book[entries] - old[entries]) ** 2).sum(axis=1).max()) for old in history])
        lowered = bounds[:, group] - moved[stamps[:, group]]
        reach = np.sqrt(best) * (1 + 1e-9) + MARGIN
        measure(group, np.flatnonzero((own != group) & (lowered <= reach)))
    return found, best


def _assign(history: np.ndarray, errors: bool):
    """Batch function that assigns all parts to the newest codebooks.

    ``history`` has the axes round, part, entry and place within the part.
    """
    groups = -(-history.shape[2] // GROUP)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = _numbers(batch, "values", np.float64)
        codes = _numbers(batch, "codes", np.int64)
        bounds = _numbers(batch, "bounds", np.float32).reshape(len(values), PARTS, groups)
        stamps = _numbers(batch, "stamps", np.int8).reshape(len(values), PARTS, groups)
        width = history.shape[3]
        error = np.zeros(len(values))
        for part in range(PARTS):
            rows = values[:, part * width : (part + 1) * width]
            codes[:, part], apart = nearest_entries(
                rows, history[:, part], codes[:, part], bounds[:, part], stamps[:, part]
            )
            error += apart
        new = {
            "codes": _listed(codes, pa.int32()),
            "bounds": _listed(bounds.reshape(len(values), -1), pa.float32()),
            "stamps": _listed(stamps.reshape(len(values), -1), pa.int8()),
        }
        if errors:
            new = {
                "codes": new["codes"],
                "error": pa.array(np.minimum(error, LARGEST).astype(np.int64)),
            }
        kept = [name for name in batch.schema.names if name not in STATE or (name == "values" and not errors)]
        return pa.RecordBatch.from_arrays(
            [*(batch.column(name) for name in kept), *new.values()], names=[*kept, *new]
        )

    return run


def _means(rows: DataFrame, book: np.ndarray) -> np.ndarray:
    """Each entry replaced by the mean of its parts, rounded down; unused ones stay."""
    width = book.shape[2]

    def total(batch: pa.RecordBatch) -> pa.RecordBatch:
        values, codes = _numbers(batch, "values", np.float64), _numbers(batch, "codes", np.int64)
        parts, entries, counts, sums = [], [], [], []
        for part in range(PARTS):
            order = np.argsort(codes[:, part], kind="stable")
            used, starts, count = np.unique(codes[order, part], return_index=True, return_counts=True)
            parts.append(np.full(len(used), part))
            entries.append(used)
            counts.append(count)
            sums.append(np.add.reduceat(values[order, part * width : (part + 1) * width], starts, axis=0))
        return pa.RecordBatch.from_arrays(
            [
                pa.array(np.concatenate(parts), pa.int32()),
                pa.array(np.concatenate(entries), pa.int32()),
                pa.array(np.concatenate(counts), pa.int64()),
                _listed(np.concatenate(sums), pa.float64()),
            ],
            names=["part", "entry", "n", "sums"],
        )

    exact = F.col("total").cast("decimal(38,0)")
    # One row per component of a codebook reaches the driver.
    found = (
        map_batches(rows.select("values", "codes"), total, "part int, entry int, n long, sums array<double>")
        .select("part", "entry", "n", F.posexplode("sums").alias("place", "total"))
        .groupBy("part", "entry", "place")
        .agg(F.sum(exact).alias("total"), F.sum("n").alias("n"))
        .collect()
    )
    book = book.copy()
    for row in found:
        book[row["part"], row["entry"], row["place"]] = int(row["total"]) // row["n"]
    return book


def _whole_numbers(vectors: DataFrame, keep: list[str]) -> tuple[DataFrame, int]:
    """Usable vectors as ``values``, all of one length, and the length of a part."""
    usable = F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    )
    rows = vectors.filter(usable)
    longest = rows.agg(F.max(F.size("embedding"))).first()[0] or 0
    width = max(1, -(-longest // PARTS))
    numbers = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    missing = F.array_repeat(F.lit(0).cast("long"), F.lit(PARTS * width) - F.size("embedding"))
    return rows.select(*keep, F.concat(numbers, missing).alias("values")), width


def compress_vectors(vectors: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Codes of ``vectors`` (``vec_id``, ``embedding``, ``label``) and their final codebooks.

    The rows have ``vec_id``, ``label``, ``codes`` (one entry number for each
    part) and ``error`` (squared distances summed over parts).  The codebooks
    have the axes part, entry and place within the part; they start from the
    vectors of the smallest ids.
    """
    rows, width = _whole_numbers(vectors, ["vec_id", "label"])
    first = rows.orderBy(F.asc_nulls_last("vec_id"), "values").limit(ENTRIES).collect()
    if not first:
        empty = rows.select("vec_id", "label", F.array().cast("array<int>").alias("codes"), F.lit(0).cast("long").alias("error"))
        return empty, np.zeros((PARTS, 0, width))
    book = np.array([row["values"] for row in first], dtype=np.float64)
    history = [book.reshape(-1, PARTS, width).transpose(1, 0, 2)]
    bounds = PARTS * -(-len(first) // GROUP)
    # A bound of zero rules nothing out, so the first round measures everything.
    state = rows.select(
        "*",
        F.array_repeat(F.lit(0), PARTS).alias("codes"),
        F.array_repeat(F.lit(0.0).cast("float"), bounds).alias("bounds"),
        F.array_repeat(F.lit(0).cast("byte"), bounds).alias("stamps"),
    )
    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema if f.name != "values")
    for _ in range(ROUNDS):
        state = stored(map_batches(state, _assign(np.array(history), False), f"{kept}, {STATE}"), "vector_codes")
        history.append(_means(state, history[-1]))
    coded = map_batches(state, _assign(np.array(history), True), f"{kept}, codes array<int>, error long")
    return coded, history[-1]


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers, by part, entry and place."""
    return hashlib.sha256(",".join(str(int(x)) for x in books.reshape(-1)).encode()).hexdigest()


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes and errors of all embeddings, the error of each label, and the codebooks' digest."""
    coded, books = compress_vectors(table(spark, tables_dir, "embeddings"))
    coded = stored(coded, "coded_vectors")
    errors = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(errors, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id",
        F.concat_ws("", F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0")))).alias("code"),
        "error",
        "label_error",
        F.lit(codebooks_digest(books)).alias("codebooks_sha256"),
    )
