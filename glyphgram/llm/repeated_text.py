"""Removal of every passage of 200 bytes that occurs elsewhere in the corpus.

A byte goes if any 200-byte string covering it also starts at another place,
in the same text or another one.  Texts are judged as they came in, as UTF-8.

Suffix sorting finds equal passages, but only suffixes that might match need
to meet.  So each 200-byte window is filed under its anchor: the 128-byte
string in it with the lowest hash.  Equal windows have equal anchors at equal
offsets.  Windows in a row with one anchor form a segment.  Segments that repeat
within their text are settled there: their bytes go, and one of them stands for
all towards other texts, so that long runs of dashes or blank lines come to a
few rows.  Three cases are left:

* nobody else has the anchor: the segment's windows are unique;
* the whole segment occurs elsewhere: all its windows do, too;
* others share the anchor but not the segment: the segments' bytes, cut into
  cells of eight bytes counted from the anchor, go through the suffix sort.
  Windows repeat if their 24 whole cells stand in one run of the suffix array
  and the bytes around the cells are equal.

Null, empty and short texts stay as they are.  Repeated rows count as copies.
"""

from __future__ import annotations

import functools

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from glyphgram.llm.storage import map_batches, partitions, small_batches, stored
from glyphgram.llm.suffix_sort import suffix_array
from glyphgram.plans.common import table

PASSAGE = 200
ANCHOR = 128
WINDOWS = PASSAGE - ANCHOR + 1
CELL = 8
CELLS = PASSAGE // CELL - 1
#: Bytes of segments that one suffix array covers, about.
SORTED_BYTES = 4_000_000

#: Texts are scanned in pieces of this many windows.
PIECE = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_PLACE = np.uint64(PIECE - 1)


@functools.cache
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64."""
    size = PIECE + PASSAGE + 1
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        powers = np.ones(size, dtype=np.uint64)
        done = 1
        while done < size:
            more = min(done, size - done)
            powers[done : done + more] = powers[:more] * np.uint64(pow(base, done, 1 << 64))
            done += more
        both.append(powers)
    return tuple(both)


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xFF51AFD7ED558CCD)
    return hashes ^ (hashes >> np.uint64(32))


def segments(data: bytes) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: anchor hash, digest, start, windows, anchor offset."""
    found = []
    for base in range(0, max(0, len(data) - PASSAGE + 1), PIECE - PASSAGE):
        part = np.frombuffer(data, np.uint8)[base : base + PIECE - 1]
        if len(part) < PASSAGE:
            break
        powers, inverse = _powers()
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * powers[: len(part)], out=sums[1:])
        hashes = _mixed((sums[ANCHOR:] - sums[:-ANCHOR]) * inverse[: len(part) - ANCHOR + 1])
        # The place in the low bits makes the leftmost of equal strings the anchor.
        lowest = hashes & ~_PLACE | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while width < WINDOWS:
            step = min(width, WINDOWS - width)
            lowest = np.minimum(lowest[:-step], lowest[step:])
            width += step
        starts = np.flatnonzero(np.concatenate([[True], lowest[1:] != lowest[:-1]]))
        counts = np.diff(np.append(starts, len(lowest)))
        anchors = (lowest[starts] & _PLACE).astype(np.int64)
        ends = starts + counts - 1 + PASSAGE
        digests = _mixed((sums[ends] - sums[starts]) * inverse[starts] + counts.astype(np.uint64))
        found.append((hashes[anchors], digests, starts + base, counts, anchors - starts))
    if not found:
        # Types as below: joined with hashes, signed numbers would turn them into floats.
        return tuple(np.zeros(0, dtype=kind) for kind in (np.uint64, np.uint64, *[np.int64] * 3))
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))


def distinct_segments(data: bytes) -> tuple[tuple[np.ndarray, ...], np.ndarray, np.ndarray]:
    """The first segment of each content, and where the ranges of all repeated ones begin and end."""
    columns = segments(data)
    _, digests, starts, counts, _ = columns
    _, firsts, content, copies = np.unique(digests, return_index=True, return_inverse=True, return_counts=True)
    repeated = copies[content] > 1
    begins, ends = starts[repeated], (starts + counts - 1 + PASSAGE)[repeated]
    apart = begins[1:] > ends[:-1]
    first, last = np.append(True, apart)[: len(begins)], np.append(apart, True)[: len(begins)]
    return tuple(column[firsts] for column in columns), begins[first], ends[last]


def _text_key():
    return F.xxhash64("text")


def _all_segments(documents: DataFrame) -> DataFrame:
    """One row per segment; ``place`` packs its start, number of windows and anchor offset.

    Rows with an ``end`` are ranges that repeat within their text instead.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, columns = [], []
        for row, text in enumerate(batch.column("text").to_pylist()):
            (anchors, digests, starts, counts, offsets), begins, ends = distinct_segments((text or "").encode())
            rows.append(np.full(len(starts) + len(begins), row))
            # Ranges are never compared; numbers of their own spread them over the tasks.
            own = _mixed(begins.astype(np.uint64) + np.uint64(row))
            columns.append(
                (
                    np.concatenate([anchors, own]),
                    np.concatenate([digests, own]),
                    np.concatenate([starts << 16 | counts << 8 | offsets, begins << 16]),
                    np.concatenate([np.zeros(len(starts), dtype=np.int64), ends]),
                )
            )
        anchors, digests, places, ends = (np.concatenate(c) for c in zip(*columns, strict=True))
        taken = pa.array(np.concatenate(rows))
        return pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").take(taken),
                batch.column("text_key").take(taken),
                *(pa.array(c.view(np.int64)) for c in (anchors, digests, places)),
                pa.array(ends, mask=ends == 0),
            ],
            names=["doc_id", "text_key", "anchor", "digest", "place", "end"],
        )

    return map_batches(
        documents, run, "doc_id long, text_key long, anchor long, digest long, place long, end long"
    )


def _sorted_repeats(group: pa.Table) -> pa.Table:
    """Windows of partly equal segments that repeat, as byte ranges of their texts."""
    parts = group.column("bytes").to_pylist()
    places = group.column("place").to_numpy()
    counts, offsets = places >> 8 & 0xFF, places & 0xFF
    cells, first_cell, at = [], [], 0
    for part, offset in zip(parts, offsets % CELL, strict=True):
        whole = (len(part) - offset) // CELL
        cells.append(np.frombuffer(part, "<u8", whole, offset))
        first_cell.append(at)
        at += whole + 1
    _, numbers = np.unique(np.concatenate(cells), return_inverse=True)
    symbols = np.zeros(at, dtype=np.int64)  # 0 ends each segment
    sizes = np.array([len(c) for c in cells])
    symbols[np.arange(len(numbers)) + np.repeat(np.arange(len(cells)), sizes)] = numbers + 1
    order = suffix_array(symbols)
    padded = np.concatenate([symbols, np.zeros(CELLS, dtype=np.int64)])
    same = np.ones(at - 1, dtype=bool)
    for k in range(CELLS):
        same &= padded[order[1:] + k] == padded[order[:-1] + k]
    runs = np.empty(at, dtype=np.int64)
    runs[order] = np.cumsum(np.concatenate([[0], ~same]))
    # Every window: the run its whole cells stand in, and the bytes around them.
    owner = np.repeat(np.arange(len(parts)), counts)
    start = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    before = (offsets[owner] - start) % CELL
    cell = np.array(first_cell)[owner] + (start + before - offsets[owner] % CELL) // CELL
    run = runs[cell]
    likely = np.flatnonzero(np.bincount(run)[run] > 1)
    owner, start, before, run = owner[likely], start[likely], before[likely], run[likely]
    joined = np.frombuffer(b"".join(parts), np.uint8)
    base = (np.cumsum([len(p) for p in parts]) - [len(p) for p in parts])[owner] + start
    around = np.zeros((len(base), CELL), dtype=np.uint8)
    for k in range(CELL):
        around[:, k] = joined[base + k + np.where(k >= before, CELL * CELLS, 0)]
    context = around.view("<u8")[:, 0]
    run = run * CELL + before
    order = np.lexsort((context, run))
    equal = (context[order][1:] == context[order][:-1]) & (run[order][1:] == run[order][:-1])
    repeated = np.zeros(len(order), dtype=bool)
    repeated[order[1:][equal]] = repeated[order[:-1][equal]] = True
    owner, start = owner[repeated], start[repeated]
    # Neighbouring windows make one range.
    breaks = np.flatnonzero((np.diff(owner) != 0) | (np.diff(start) != 1)) + 1
    firsts = np.concatenate([[0], breaks]).astype(np.int64)[: len(owner)]
    lasts = np.concatenate([breaks, [len(owner)]]).astype(np.int64)[: len(owner)] - 1
    begin = places[owner[firsts]] >> 16
    return pa.table(
        {
            "text_key": group.column("text_key").combine_chunks().take(pa.array(owner[firsts])),
            "begin": begin + start[firsts],
            "end": begin + start[lasts] + PASSAGE,
        }
    )


def repeated_ranges(documents: DataFrame) -> DataFrame:
    """Byte ranges to remove: ``text_key`` (hash of the text), ``begin``, ``end``; may overlap."""
    documents = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), _text_key().alias("text_key"), "text"
    )
    by_anchor = Window.partitionBy("anchor")
    by_segment = Window.partitionBy("anchor", "digest")
    shared = stored(
        _all_segments(documents)
        .withColumn("copies", F.count("*").over(by_segment))
        .withColumn("number", F.row_number().over(by_segment.orderBy("text_key", "place", "doc_id")))
        .withColumn("rivals", F.count("*").over(by_anchor))
        .filter("rivals > 1 or end is not null"),
        "shared_segments",
    )
    begin = F.shiftright("place", 16)
    last = begin + F.shiftright("place", 8).bitwiseAND(F.lit(255)) - 1
    whole = shared.filter("copies > 1 or end is not null").select(
        "text_key", begin.alias("begin"), F.coalesce("end", last + PASSAGE).alias("end")
    )
    # One segment for each content takes part in the suffix sort.
    partial = (
        shared.filter("rivals > copies and number = 1 and end is null")
        .groupBy("doc_id", "text_key")
        .agg(F.collect_list(F.struct("anchor", "place", "copies")).alias("wanted"))
    )

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for key, text, wanted in zip(
            *(batch.column(c).to_pylist() for c in ("text_key", "text", "wanted")), strict=True
        ):
            data = text.encode()
            for item in wanted:
                place = item["place"]
                begin, count = place >> 16, place >> 8 & 0xFF
                rows.append((key, item["anchor"], place, item["copies"], data[begin : begin + count - 1 + PASSAGE]))
        types = [pa.int64()] * 4 + [pa.binary()]
        columns = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
            names=["text_key", "anchor", "place", "copies", "bytes"],
        )

    total = partial.agg(F.sum(F.size("wanted"))).first()[0] or 0
    buckets = max(partitions(documents.sparkSession), total * (PASSAGE + WINDOWS) // SORTED_BYTES)
    texts = documents.join(
        partial.toDF("first_id", "text_key", "wanted"),
        ["text_key"],
    ).filter(F.col("doc_id").eqNullSafe(F.col("first_id")))
    pieces = map_batches(
        texts.select("text_key", "text", "wanted"),
        cut,
        "text_key long, anchor long, place long, copies long, bytes binary",
    )
    small_batches(documents.sparkSession)
    found = (
        pieces.groupBy(F.pmod("anchor", F.lit(buckets)).alias("bucket"))
        .applyInArrow(_sorted_repeats, "text_key long, begin long, end long")
    )
    return whole.union(found)


def keep_unique(data: bytes, ranges: list[tuple[int, int]]) -> tuple[bytes, int, int]:
    """``data`` without ``ranges``, the number of bytes removed, and of maximal runs."""
    kept, at, removed, spans = [], 0, 0, 0
    last = None
    for begin, end in sorted(ranges):
        if last is None or begin > last:
            kept.append(data[at:begin])
            spans += 1
            removed += end - begin
            last = end
        elif end > last:
            removed += end - last
            last = end
        at = last
    kept.append(data[at:])
    return b"".join(kept), removed, spans


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Add ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans`` to each row.

    Input columns of these names are replaced.
    """
    added = ["kept", "n_bytes", "n_removed", "n_spans"]
    documents = documents.drop(*added)
    ranges = (
        stored(repeated_ranges(documents), "repeated_ranges")
        .groupBy("text_key")
        .agg(F.collect_set(F.struct("begin", "end")).alias("_ranges"))
        .withColumnRenamed("text_key", "_text_key")
    )
    joined = documents.join(ranges, _text_key() == F.col("_text_key"), "left").drop("_text_key")

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        kept = [c for c in batch.schema.names if c != "_ranges"]
        texts = [(text or "").encode() for text in batch.column("text").to_pylist()]
        results = [
            keep_unique(data, [(r["begin"], r["end"]) for r in ranges or ()])
            for data, ranges in zip(texts, batch.column("_ranges").to_pylist(), strict=True)
        ]
        return pa.RecordBatch.from_arrays(
            [
                *(batch.column(c) for c in kept),
                pa.array([r[0] for r in results], pa.binary()),
                pa.array([len(data) for data in texts], pa.int64()),
                pa.array([r[1] for r in results], pa.int64()),
                pa.array([r[2] for r in results], pa.int64()),
            ],
            names=[*kept, *added],
        )

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema]
    return map_batches(
        joined, run, ", ".join([*fields, "kept binary, n_bytes long, n_removed long, n_spans long"])
    )


@F.pandas_udf(StringType())
def whole_characters(kept: pd.Series) -> pd.Series:
    """Remaining bytes as text, without what is left of characters that a cut has split."""
    return kept.map(lambda data: data.decode(errors="ignore"), na_action="ignore")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without repeated passages, as a digest."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeats(documents).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
