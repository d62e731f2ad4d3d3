"""Packing of tokenized documents into training sequences of a fixed length.

Documents are cut into whole windows and a remainder.  How the pieces combine
is decided on their length histogram alone, which has a fixed number of bins
at any corpus size: combinations of up to three lengths that fill a window are
enumerated, non-negative least squares finds how often each should be used,
the repeat counts are rounded down to what the histogram holds, and a
best-fit-decreasing pass packs what is left.  Spark then hands every piece its
place: a distributed numbering within each length bin picks the slot.

Null and empty texts are one piece that holds the end id only; an empty table
gives no pieces; repeated rows are packed as often as they occur.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from glyphgram.llm.storage import map_batches, partitions, stored
from glyphgram.llm.tokenizer_files import spaced_encoder, tokenizer_file
from glyphgram.plans.common import table

WINDOW = 1024
#: Bins of the length histogram; a piece counts as its length rounded up to a bin.
BINS = 128

Pattern = tuple[int, ...]


def shallow_combinations(size: int) -> list[Pattern]:
    """All sets of one to three lengths that add up to ``size``."""
    triples = (
        (a, b, size - a - b)
        for a in range(1, size // 3 + 1)
        for b in range(a, (size - a) // 2 + 1)
    )
    pairs = ((a, size - a) for a in range(1, size // 2 + 1))
    return [(size,), *pairs, *triples]


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Minimize |matrix @ x - target| over x >= 0 by the active-set method."""
    x = np.zeros(matrix.shape[1])
    active = np.zeros(matrix.shape[1], dtype=bool)
    tolerance = 1e-9 * max(1.0, float(np.abs(target).max(initial=0)))
    for _ in range(3 * matrix.shape[0]):
        gradient = matrix.T @ (target - matrix @ x)
        gradient[active] = -np.inf
        best = int(np.argmax(gradient))
        if gradient[best] <= tolerance:
            break
        active[best] = True
        while True:
            chosen = np.flatnonzero(active)
            solution = np.linalg.lstsq(matrix[:, chosen], target, rcond=None)[0]
            if (solution > 0).all():
                x[:] = 0
                x[chosen] = solution
                break
            falling = solution <= 0
            old = x[chosen]
            steps = old[falling] / np.maximum(old[falling] - solution[falling], 1e-300)
            x[chosen] = np.maximum(old + steps.min() * (solution - old), 0)
            drop = falling & (x[chosen] <= tolerance)
            if not drop.any():
                drop[np.flatnonzero(falling)[np.argmin(steps)]] = True
            x[chosen[drop]] = 0
            active[chosen[drop]] = False
            if not active.any():
                break
    return x


def packing_plan(histogram: np.ndarray) -> list[tuple[Pattern, int]]:
    """Which lengths share a sequence, and how often, so that every piece is used once.

    ``histogram[b]`` counts the pieces of length ``b``; a full sequence has
    length ``len(histogram) - 1``.
    """
    size = len(histogram) - 1
    left = [int(count) for count in histogram]
    plan: list[tuple[Pattern, int]] = []

    def use(pattern: Pattern, most: int | None = None) -> None:
        times = min(left[b] // pattern.count(b) for b in set(pattern))
        times = times if most is None else min(times, most)
        if times > 0:
            plan.append((pattern, times))
            for b in pattern:
                left[b] -= times

    use((size,))
    combinations = [c for c in shallow_combinations(size)[1:] if all(left[b] for b in c)]
    if combinations:
        matrix = np.zeros((size + 1, len(combinations)))
        for column, pattern in enumerate(combinations):
            for b in pattern:
                matrix[b, column] += 1
        repeats = non_negative_least_squares(matrix, np.array(left, dtype=float))
        for column in np.argsort(-repeats):
            if repeats[column] >= 1:
                use(combinations[column], int(repeats[column] + 1e-6))
    while any(left):
        pattern, room = [], size
        while fitting := [
            b for b in range(1, room + 1) if left[b] > pattern.count(b)
        ]:
            pattern.append(fitting[-1])
            room -= fitting[-1]
        use(tuple(pattern))
    return plan


def cut_documents(
    documents: DataFrame, tokenizer_json: str, end_id: int = 0, window: int = WINDOW
) -> DataFrame:
    """Tokenize ``text`` and cut each document's ids into windows and a remainder.

    Returns one row per piece: ``doc_id``, ``start`` (the document's ids before
    it), ``length``, ``doc_tokens`` and the ids themselves as little-endian
    unsigned 32-bit integers.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        encode = spaced_encoder(tokenizer_json)
        rows: list[int] = []
        starts: list[int] = []
        totals: list[int] = []
        pieces: list[bytes] = []
        for row, text in enumerate(batch.column("text").to_pylist()):
            ids = encode(text) + end
            for start in range(0, len(ids), 4 * window):
                rows.append(row)
                starts.append(start // 4)
                totals.append(len(ids) // 4)
                pieces.append(ids[start : start + 4 * window])
        lengths = [len(piece) // 4 for piece in pieces]
        doc_ids = batch.column("doc_id").take(pa.array(rows, pa.int64()))
        columns = [doc_ids, *(pa.array(v, pa.int64()) for v in (starts, lengths, totals))]
        return pa.RecordBatch.from_arrays(
            [*columns, pa.array(pieces, pa.binary())],
            names=["doc_id", "start", "length", "doc_tokens", "token_ids"],
        )

    return map_batches(
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text"),
        run,
        "doc_id long, start long, length long, doc_tokens long, token_ids binary",
    )


def pack_pieces(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Give every piece its ``sequence_id`` and its gapless ``offset`` there.

    ``pieces`` has ``doc_id``, ``start`` and ``length`` (1 to ``window``); other
    columns are kept.  It is read several times: store it first if it is
    costly to compute.
    """
    spark = pieces.sparkSession
    width = -(-window // BINS)
    size = -(-window // width)
    # A length bin may hold any share of the rows, so bins are numbered in shards.
    shards = partitions(spark)
    binned = pieces.withColumns(
        {
            "_bin": F.ceil(F.col("length") / width).cast("int"),
            "_shard": F.pmod(F.xxhash64("doc_id", "start"), F.lit(shards)).cast("int"),
        }
    )
    counts = binned.groupBy("_bin", "_shard").agg(F.count("*").alias("_count"))
    histogram = np.zeros(size + 1, dtype=np.int64)
    for row in counts.groupBy("_bin").agg(F.sum("_count").alias("n")).collect():
        histogram[row["_bin"]] = row["n"]
    plan = packing_plan(histogram)

    # Lay all slots in a row, bin after bin; a piece's number in its bin picks one.
    slots, sequence = [], 0
    for pattern, times in plan:
        slots += [(b, sequence, place, times) for place, b in enumerate(pattern)]
        sequence += times
    slots.sort()
    slot_sequence, slot_place, slot_times = (
        np.array([slot[k] for slot in slots], dtype=np.int64) for k in (1, 2, 3)
    )
    slot_start = np.cumsum(slot_times) - slot_times
    bin_start = np.cumsum(histogram) - histogram
    starts = F.element_at(F.array(*map(F.lit, bin_start.tolist())), F.col("_bin") + 1)

    before = Window.partitionBy("_bin").orderBy("_shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    shard_starts = counts.select(
        "_bin", "_shard", (starts + F.coalesce(F.sum("_count").over(before), F.lit(0))).alias("_first")
    )
    order = Window.partitionBy("_bin", "_shard").orderBy("doc_id", "start", "length")
    numbered = (
        binned.withColumn("_number", F.row_number().over(order) - 1)
        .join(shard_starts, ["_bin", "_shard"])
        .withColumn("_number", F.col("_number") + F.col("_first"))
        .drop("_bin", "_shard", "_first")
    )

    def seat(batch: pa.RecordBatch) -> pa.RecordBatch:
        number = batch.column("_number").to_numpy()
        slot = np.searchsorted(slot_start, number, side="right") - 1
        return pa.RecordBatch.from_arrays(
            [
                *batch.columns,
                pa.array(slot_sequence[slot] + number - slot_start[slot], pa.int64()),
                pa.array(slot_place[slot], pa.int64()),
            ],
            names=[*batch.schema.names, "sequence_id", "_place"],
        )

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in numbered.schema]
    seated = map_batches(
        numbered, seat, ", ".join([*fields, "sequence_id long", "_place long"])
    )
    earlier = (
        Window.partitionBy("sequence_id").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    )
    return seated.withColumn(
        "offset", F.coalesce(F.sum("length").over(earlier), F.lit(0))
    ).drop("_number", "_place")


def packed_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its ids."""
    pieces = cut_documents(documents, tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
    placed = pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    return pack_pieces(stored(placed, "pieces")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def pack_documents(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of at most 1,024 tokens."""
    return packed_documents(table(spark, tables_dir, "documents"), tokenizer_dir)
