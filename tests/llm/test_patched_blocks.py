import tempfile
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from glyphgram.llm import patched_blocks
from glyphgram.llm.tokenizer_files import tokenizer_file


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 60), max_size=900))
def test_segment_round_trip(values):
    ids = np.array(values, dtype=np.uint32)
    assert np.array_equal(patched_blocks.decode_segment(patched_blocks.encode_segment(ids)), ids)


def test_outliers_do_not_widen_a_block():
    ids = np.full(patched_blocks.BLOCK, 7, dtype=np.uint32)
    ids[::2] = 8
    ids[5] = 2**31
    assert len(patched_blocks.encode_segment(ids)) < patched_blocks.BLOCK // 8 + 40
    with pytest.raises(ValueError):
        patched_blocks.decode_segment(b"other data")


def test_store_keeps_order_and_ids(spark, tokenizer_dir):
    rows = [(i * 7 % 101, f"Text {i}! " * (i % 13)) for i in range(101)]
    rows += [(500, None), (501, ""), (502, "long " * 4000), (502, "same id")]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as part")
    contents = tokenizer_file("word_bpe_49k.json", tokenizer_dir)
    path = tempfile.mkdtemp(prefix="glyphgram-store-") + "/store"
    patched_blocks.write_token_store(df, path, contents, end_id=2)
    found = patched_blocks.read_token_store(spark, path).orderBy("start").collect()
    tokenizer = Tokenizer.from_str(contents)
    tokenizer.encode_special_tokens = True
    at = 0
    for row, (doc_id, text) in zip(found, sorted(rows, key=lambda r: (r[0], r[1] or "")), strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row["doc_id"], row["start"]) == (doc_id, at)
        assert bytes(row["token_ids"]) == np.array(ids, dtype="<u4").tobytes()
        at += len(ids)
    empty = path + "-empty"
    patched_blocks.write_token_store(df.limit(0), empty, contents, end_id=2)
    assert patched_blocks.read_token_store(spark, empty).count() == 0


def test_documents_round_trip(spark, data_root, tokenizer_dir):
    tables = str(data_root / "sf0.001")
    texts = spark.read.parquet(f"{tables}/documents.parquet").orderBy("doc_id").collect()
    found = patched_blocks.token_store_round_trip(spark, tables, tokenizer_dir).orderBy("doc_id")
    tokenizer = Tokenizer.from_str(tokenizer_file("word_bpe_49k.json", tokenizer_dir))
    tokenizer.encode_special_tokens = True
    at = 0
    for row, document in zip(found.collect(), texts, strict=True):
        ids = [*tokenizer.encode(document["text"] or "", add_special_tokens=False).ids, 2]
        crc = zlib.crc32(np.array(ids, dtype="<u4").tobytes())
        assert tuple(row) == (document["doc_id"], at, len(ids), crc)
        at += len(ids)
