import zlib
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from glyphgram.llm import packing
from glyphgram.llm.tokenizer_files import tokenizer_file


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 400), min_size=17, max_size=17))
def test_plan_uses_every_length_once(counts):
    histogram = np.array([0, *counts[1:]])
    used = Counter()
    for pattern, times in packing.packing_plan(histogram):
        assert sum(pattern) <= 16
        for length in pattern:
            used[length] += times
    assert used == Counter({b: int(n) for b, n in enumerate(histogram) if n})


def test_least_squares_reaches_an_exact_fit():
    random = np.random.default_rng(3)
    matrix = random.random((12, 30))
    wanted = np.where(random.random(30) < 0.2, random.random(30), 0)
    found = packing.non_negative_least_squares(matrix, matrix @ wanted)
    assert (found >= 0).all()
    assert np.allclose(matrix @ found, matrix @ wanted, atol=1e-6)


def check_packing(rows, pieces, tokenizer_dir, max_padding):
    tokenizer = Tokenizer.from_str(tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
    tokenizer.encode_special_tokens = True
    by_document, by_sequence = {}, {}
    for piece in pieces:
        by_document.setdefault(piece["doc_id"], []).append(piece)
        by_sequence.setdefault(piece["sequence_id"], []).append(piece)
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        at = 0
        for piece in sorted(by_document[doc_id], key=lambda p: p["start"]):
            assert piece["start"] == at and piece["doc_tokens"] == len(ids)
            own = np.array(ids[at : at + piece["length"]], dtype="<u4").tobytes()
            assert piece["ids_crc32"] == zlib.crc32(own)
            at += piece["length"]
        assert at == len(ids)
    for sequence in by_sequence.values():
        at = 0
        for piece in sorted(sequence, key=lambda p: p["offset"]):
            assert piece["offset"] == at
            at += piece["length"]
        assert at <= packing.WINDOW
    total = sum(piece["length"] for piece in pieces)
    assert 1 - total / (len(by_sequence) * packing.WINDOW) <= max_padding


def test_every_token_is_packed_once(spark, tokenizer_dir):
    random = np.random.default_rng(5)
    rows = [(i, " ".join(["lorem"] * int(random.integers(0, 900)))) for i in range(600)]
    rows += [(600, None), (601, ""), (602, "word " * 5000), (None, "a null id")]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as length")
    check_packing(rows, packing.packed_documents(df, tokenizer_dir).collect(), tokenizer_dir, 0.02)
    assert packing.packed_documents(df.limit(0), tokenizer_dir).count() == 0


def test_documents_table_packs_tightly(spark, data_root, tokenizer_dir):
    tables = str(data_root / "sf0.001")
    rows = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()
    pieces = packing.pack_documents(spark, tables, tokenizer_dir).collect()
    check_packing([tuple(r) for r in rows], pieces, tokenizer_dir, 0.05)
