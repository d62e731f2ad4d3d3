"""Patched frame-of-reference coding of token ids, and the token store built on it.

A segment codes ids in blocks of 256.  A block stores its minimum, the
differences to it packed at the width that covers nine tenths of them, and
the high bits of the others in an exception list.  An index holds where each
block starts, so any block can be read alone.

Segment layout, all integers little-endian: the magic ``PFB1``, number of ids,
number of blocks, then the index of block starts (one more than blocks), all
unsigned 32-bit, then the blocks: minimum (32 bits), width (8), number of
exceptions (16), packed differences, exception places (8 bits each) and high
parts (32 bits each).  The last block is filled up with its last id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from glyphgram.llm.storage import map_batches, partitions, small_batches
from glyphgram.llm.tokenizer_files import bare_encoder, tokenizer_file
from glyphgram.plans.common import output_dir, table

MAGIC = b"PFB1"
BLOCK = 256
#: Share of a block's differences that the packed width must cover.
COVERED = 0.9
HEADER = 7


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.uint8)


def encode_segment(ids: np.ndarray) -> bytes:
    """Code unsigned 32-bit ids as one segment."""
    ids = np.asarray(ids, dtype=np.uint32)
    blocks = -(-len(ids) // BLOCK)
    if not blocks:
        return MAGIC + np.zeros(3, "<u4").tobytes()
    values = np.full(blocks * BLOCK, ids[-1], dtype=np.uint32)
    values[: len(ids)] = ids
    values = values.reshape(blocks, BLOCK)
    lowest = values.min(axis=1)
    values = values - lowest[:, None]
    lengths = _bit_lengths(values)
    widths = np.partition(lengths, int(COVERED * (BLOCK - 1)), axis=1)[:, int(COVERED * (BLOCK - 1))]
    outliers = lengths > widths[:, None]
    counts = outliers.sum(axis=1)
    bodies = widths.astype(np.int64) * BLOCK // 8
    starts = np.concatenate([[0], np.cumsum(HEADER + bodies + 5 * counts)])
    data = np.zeros(starts[-1], np.uint8)
    heads = (lowest.astype("<u4"), widths, counts.astype("<u2"))
    data[starts[:-1, None] + np.arange(HEADER)] = np.concatenate(
        [head.view(np.uint8).reshape(blocks, -1) for head in heads], axis=1
    )
    for width in np.unique(widths[widths > 0]):
        rows = np.flatnonzero(widths == width)
        # One row of bytes per value, lowest bit first, cut to the width.
        octets = values[rows].astype("<u4").view(np.uint8).reshape(len(rows), BLOCK, 4)
        bits = np.unpackbits(octets, axis=2, bitorder="little", count=int(width))
        packed = np.packbits(bits.reshape(len(rows), -1), axis=1, bitorder="little")
        data[starts[rows, None] + HEADER + np.arange(packed.shape[1])] = packed
    rows, places = np.nonzero(outliers)
    at, at_high = _exceptions(starts[:-1] + HEADER + bodies, counts)
    data[at] = places
    high = (values[rows, places] >> widths[rows]).astype("<u4")
    data[at_high[:, None] + np.arange(4)] = high.view(np.uint8).reshape(-1, 4)
    head = np.array([len(ids), blocks, *starts], dtype="<u4").tobytes()
    return b"".join((MAGIC, head, data.tobytes()))


def _exceptions(lists: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the place and the high part of every exception lie, given where the lists start."""
    number = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.repeat(lists, counts) + number, np.repeat(lists + counts, counts) + 4 * number


def decode_segment(data: bytes) -> np.ndarray:
    """The ids of a segment."""
    if data[:4] != MAGIC:
        raise ValueError("not a patched-block segment")
    count, blocks = np.frombuffer(data, "<u4", 2, 4).tolist()
    starts = np.frombuffer(data, "<u4", blocks + 1, 12).astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[12 + 4 * (blocks + 1) :]
    if not blocks:
        return np.zeros(0, np.uint32)
    heads = raw[starts[:-1, None] + np.arange(HEADER)]
    lowest = heads[:, :4].copy().view("<u4")[:, 0]
    widths = heads[:, 4]
    outliers = heads[:, 5:7].copy().view("<u2")[:, 0]
    values = np.zeros((blocks, BLOCK), dtype=np.uint32)
    for width in np.unique(widths[widths > 0]):
        rows = np.flatnonzero(widths == width)
        size = int(width) * BLOCK // 8
        bits = np.unpackbits(
            raw[starts[rows, None] + HEADER + np.arange(size)], axis=1, bitorder="little"
        )
        octets = np.packbits(bits.reshape(len(rows), BLOCK, -1), axis=2, bitorder="little")
        wide = np.zeros((len(rows), BLOCK, 4), dtype=np.uint8)
        wide[:, :, : octets.shape[2]] = octets
        values[rows] = wide.view("<u4")[:, :, 0]
    counts = outliers.astype(np.int64)
    rows = np.repeat(np.arange(blocks), counts)
    at, at_high = _exceptions(starts[:-1] + HEADER + widths.astype(np.int64) * BLOCK // 8, counts)
    high = raw[at_high[:, None] + np.arange(4)].view("<u4")[:, 0]
    values[rows, raw[at]] |= high << widths[rows]
    return (values + lowest[:, None]).reshape(-1)[:count]


def write_token_store(
    documents: DataFrame, path: str, tokenizer_json: str, end_id: int
) -> None:
    """Tokenize ``text`` and write the ids below ``path`` in ascending ``doc_id`` order.

    The store is a Parquet folder: Spark's committer makes each file appear
    whole or not at all, on any file system that Spark writes to.  A row holds
    one segment: parts in order hold the documents in order, ``start`` counts
    the ids before the segment in its part, ``doc_ids`` and ``ends`` index the
    documents in it.  Null and empty texts hold the end id alone; documents of
    equal id stand side by side; a null id comes first.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches):
        encode = bare_encoder(tokenizer_json)
        part = TaskContext.get().partitionId()
        start = 0
        for batch in batches:
            ids = [encode(text) + end for text in batch.column("text").to_pylist()]
            ends = np.cumsum([len(x) // 4 for x in ids])
            data = encode_segment(np.frombuffer(b"".join(ids), "<u4"))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([part], pa.int32()),
                    pa.array([start], pa.int64()),
                    pa.array([int(ends[-1])], pa.int64()),
                    pa.array([batch.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                    pa.array([ends.tolist()], pa.list_(pa.int64())),
                    pa.array([data], pa.binary()),
                ],
                names=["part", "start", "n_ids", "doc_ids", "ends", "data"],
            )
            start += int(ends[-1])

    spark = documents.sparkSession
    small_batches(spark)
    (
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange(partitions(spark), "doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(
            run,
            "part int, start long, n_ids long, doc_ids array<long>, ends array<long>, data binary",
        )
        .write.parquet(path)
    )


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Each document's ids: ``doc_id``, ``start`` (ids of all documents before it), ``token_ids``."""
    segments = spark.read.parquet(path)
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    part_starts = parts.select(
        "part", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("part_start")
    )

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns = ("part", "start", "doc_ids", "ends", "data")
        parts, doc_ids, starts, pieces = [], [], [], []
        for part, first, docs, ends, data in zip(
            *(batch.column(c).to_pylist() for c in columns), strict=True
        ):
            ids = decode_segment(data).astype("<u4").tobytes()
            parts += [part] * len(docs)
            doc_ids += docs
            for start, end in zip([0, *ends[:-1]], ends, strict=True):
                starts.append(first + start)
                pieces.append(ids[4 * start : 4 * end])
        return pa.RecordBatch.from_arrays(
            [
                pa.array(parts, pa.int32()),
                pa.array(doc_ids, pa.int64()),
                pa.array(starts, pa.int64()),
                pa.array(pieces, pa.binary()),
            ],
            names=["part", "doc_id", "start", "token_ids"],
        )

    documents = map_batches(
        segments.select("part", "start", "doc_ids", "ends", "data"),
        run,
        "part int, doc_id long, start long, token_ids binary",
    )
    # One row per written partition: small at any corpus size.
    return documents.join(F.broadcast(part_starts), "part").select(
        "doc_id", (F.col("part_start") + F.col("start")).alias("start"), "token_ids"
    )


def token_store_round_trip(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Store the ids of all documents, read them back, and give each document's checksum."""
    path = output_dir(spark, "llm/token_store")
    write_token_store(
        table(spark, tables_dir, "documents"),
        path,
        tokenizer_file("word_bpe_49k.json", tokenizer_dir),
        end_id=2,
    )
    return read_token_store(spark, path).select(
        "doc_id",
        "start",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"),
    )
