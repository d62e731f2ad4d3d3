"""Byte-level BPE encoding and decoding with a two-tier lookup.

A text is split by the vocabulary's pattern.  A minimal perfect hash resolves
each pre-token that is itself in the vocabulary with one probe; any other
pre-token is merged bottom-up by a heap of neighbouring pairs over a linked
list of its bytes, in O(n log n) for a pre-token of n bytes.

Null and empty texts have no ids and decode to no bytes.  Extra columns are
kept; the added column replaces one of the same name.
"""

from __future__ import annotations

import base64
import functools
import heapq
import os
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphgram.llm.storage import kept_for_operator, map_batches
from glyphgram.llm.tokenizer_files import SPACED_WORDS
from glyphgram.llm.word_cache import SpacedTextEncoder
from glyphgram.plans.common import table

_MASK = (1 << 64) - 1


def _place(digest: int, seed: int, size: int) -> int:
    mixed = ((digest ^ (seed * 0x9E3779B97F4A7C15)) * 0xFF51AFD7ED558CCD) & _MASK
    return (mixed >> 29) % size


class PerfectHash:
    """Minimal perfect hash by displacement: n keys in exactly n slots.

    Keys fall into buckets; buckets are seated largest first, each with the
    first seed that sends all its keys to free slots.  Buckets of one key take
    the slots left over and store them directly, as a negative number.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.size = len(ranks)
        self.seeds = [0] * max(1, self.size // 3)
        self.keys: list[bytes | None] = [None] * self.size
        self.values = [0] * self.size
        buckets: list[list[tuple[int, bytes]]] = [[] for _ in self.seeds]
        for key in ranks:
            digest = xxhash.xxh3_64_intdigest(key)
            buckets[digest % len(self.seeds)].append((digest, key))
        order = sorted(range(len(buckets)), key=lambda b: -len(buckets[b]))
        free = None
        for b in order:
            bucket = buckets[b]
            if not bucket:
                break
            if len(bucket) == 1:
                if free is None:
                    free = [slot for slot, key in enumerate(self.keys) if key is None]
                slots = [free.pop()]
                self.seeds[b] = -slots[0] - 1
            else:
                seed = 1
                while True:
                    slots = [_place(digest, seed, self.size) for digest, _ in bucket]
                    if len(set(slots)) == len(slots) and all(
                        self.keys[slot] is None for slot in slots
                    ):
                        break
                    seed += 1
                self.seeds[b] = seed
            for slot, (_, key) in zip(slots, bucket, strict=True):
                self.keys[slot] = key
                self.values[slot] = ranks[key]

    def get(self, key: bytes) -> int | None:
        if not self.size:
            return None
        digest = xxhash.xxh3_64_intdigest(key)
        seed = self.seeds[digest % len(self.seeds)]
        slot = -seed - 1 if seed < 0 else _place(digest, seed, self.size)
        return self.values[slot] if self.keys[slot] == key else None


def merge_bytes(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one pre-token: merge the lowest-ranked neighbouring pair until none is left."""
    size, rank_of = len(word), ranks.get
    after = list(range(1, size + 1))  # where the piece that starts here ends; 0 once merged away
    before = list(range(-1, size - 1))
    heap = [
        (rank, start, start + 2)
        for start in range(size - 1)
        if (rank := rank_of(word[start : start + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = after[start]
        if not middle or middle >= size or after[middle] != end:
            continue
        after[start], after[middle] = end, 0
        if end < size:
            before[end] = start
            longer = after[end]
            if (rank := rank_of(word[start:longer])) is not None:
                heapq.heappush(heap, (rank, start, longer))
        previous = before[start]
        if previous >= 0 and (rank := rank_of(word[previous:end])) is not None:
            heapq.heappush(heap, (rank, previous, end))
    ids, start = [], 0
    while start < size:
        ids.append(ranks[word[start : after[start]]])
        start = after[start]
    return ids


def read_ranks(ranks_file: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file of base64 tokens."""
    pairs = (line.split() for line in ranks_file.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


class Vocabulary:
    """Encoder for the tokens of one rank file."""

    def __init__(self, ranks_file: str):
        self.ranks = read_ranks(ranks_file)
        self.whole = PerfectHash(self.ranks)
        self.encode = SpacedTextEncoder(regex.compile(SPACED_WORDS).findall, self.encode_pretoken)

    def encode_pretoken(self, piece: str) -> bytes:
        word = piece.encode()
        rank = self.whole.get(word)
        ids = merge_bytes(word, self.ranks) if rank is None else [rank]
        return struct.pack(f"<{len(ids)}I", *ids)


@kept_for_operator
@functools.lru_cache(maxsize=2)
def vocabulary(ranks_file: str) -> Vocabulary:
    """The vocabulary of a rank file's contents, built once per Python worker."""
    return Vocabulary(ranks_file)


@kept_for_operator
@functools.lru_cache(maxsize=2)
def token_bytes(ranks_file: str) -> dict[int, bytes]:
    """The bytes of each id: all that decoding needs."""
    return {rank: token for token, rank in read_ranks(ranks_file).items()}


def decode(ids: bytes | None, tokens: dict[int, bytes]) -> bytes:
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))


def _with_column(df: DataFrame, source: str, target: str, convert) -> DataFrame:
    kept = df.drop(target) if target != source else df
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema]

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = convert(batch.column(source).to_pylist())
        names = [*batch.schema.names, target]
        return pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(values, pa.binary())], names=names
        )

    return map_batches(kept, run, ", ".join([*fields, f"`{target}` binary"]))


def encode_texts(df: DataFrame, ranks_file: str, text: str = "text") -> DataFrame:
    """Add ``token_ids``: the text's ids as little-endian unsigned 32-bit integers."""
    return _with_column(
        df,
        text,
        "token_ids",
        lambda texts: [vocabulary(ranks_file).encode(value) for value in texts],
    )


def decode_ids(df: DataFrame, ranks_file: str, ids: str = "token_ids") -> DataFrame:
    """Add ``decoded``: the bytes that ``ids`` stand for."""
    return _with_column(
        df, ids, "decoded", lambda rows: [decode(value, token_bytes(ranks_file)) for value in rows]
    )


def bpe_round_trip(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document, decode it again, and give digests of both."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    ranks_file = Path(folder, "byte_bpe_50k.tiktoken").read_text(encoding="ascii")
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = encode_texts(documents, ranks_file).drop("text")
    return decode_ids(encoded, ranks_file).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
