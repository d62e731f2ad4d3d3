import base64
import os
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from glyphgram.llm import byte_bpe
from glyphgram.llm.tokenizer_files import (
    SPACED_WORDS,
    bare_encoder,
    spaced_encoder,
    tokenizer_file,
)

RANKS_FILE = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_text()
RANKS = {
    base64.b64decode(token): int(rank) for token, rank in map(str.split, RANKS_FILE.splitlines())
}
REFERENCE = tiktoken.Encoding(
    "reference", pat_str=SPACED_WORDS, mergeable_ranks=RANKS, special_tokens={}
)
#: Made-up texts with runs of whitespace, contractions, marks and long words.
ODD_TEXTS = [
    None, "", " ", "\n", "\n\n", "\n\n\n", "   ", "a  b", "a   b", " a", "a ", "a \n b", "a\n\nb",
    "a\n \nb", "a\t\nb", "a\t\t\nb", "it's we'll 'S ΟΔΟΣ", "x" * 3000, "né́e   b  c",
    "<|endoftext|> 12345 ½ 漢字　文", "\r\n a\r\n", "👩‍👩‍👧 !!! ...", "İstanbul ﬁ a\x1cb", "ab" * 900,
]
words = st.text(alphabet=" \n\t aàbé'st.12!漢ΣS", max_size=40)


def test_perfect_hash_is_minimal_and_exact():
    table = byte_bpe.vocabulary(RANKS_FILE).whole
    assert sorted(table.keys) == sorted(RANKS)
    assert all(table.get(key) == rank for key, rank in RANKS.items())
    assert table.get(b"no such token at all") is None
    assert byte_bpe.PerfectHash({}).get(b"a") is None


def ids(packed):
    return [int.from_bytes(packed[i : i + 4], "little") for i in range(0, len(packed), 4)]


@settings(max_examples=400, deadline=None)
@given(words)
def test_ids_equal_the_reference_library(text):
    assert ids(byte_bpe.vocabulary(RANKS_FILE).encode(text)) == REFERENCE.encode_ordinary(text)


@pytest.mark.parametrize(
    "name,encoder", [("byte_bpe_50k.json", spaced_encoder), ("word_bpe_49k.json", bare_encoder)]
)
def test_cached_words_equal_whole_text_encoding(name, encoder):
    contents = tokenizer_file(name)
    tokenizer = Tokenizer.from_str(contents)
    tokenizer.encode_special_tokens = True

    @settings(max_examples=400, deadline=None)
    @given(words)
    def check(text):
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert ids(encoder(contents)(text)) == expected

    check()
    for text in ODD_TEXTS:
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert ids(encoder(contents)(text)) == expected


def test_round_trip_keeps_rows_and_columns(spark):
    rows = [(i, text, "x") for i, text in enumerate(ODD_TEXTS)]
    df = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    encoded = byte_bpe.encode_texts(df, RANKS_FILE)
    assert encoded.columns == ["doc_id", "text", "token_ids"]
    out = byte_bpe.decode_ids(encoded, RANKS_FILE).collect()
    assert len(out) == len(rows)
    for row in out:
        assert ids(row.token_ids) == REFERENCE.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()
    assert byte_bpe.encode_texts(df.limit(0), RANKS_FILE).count() == 0
