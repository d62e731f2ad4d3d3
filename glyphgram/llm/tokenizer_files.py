"""Encoders built from tokenizer files, made once per Python worker and operator.

The driver reads the file and ships its contents with the job, so executors
need no access to the folder it lies in.
"""

from __future__ import annotations

import functools
import json
import os
from array import array
from collections.abc import Callable
from pathlib import Path

import regex
from tokenizers import Tokenizer

from glyphgram.llm.storage import kept_for_operator
from glyphgram.llm.word_cache import FIRST_UNSURE, BareWordEncoder, SpacedTextEncoder

#: How byte-level BPE vocabularies split texts: words keep one leading space.
SPACED_WORDS = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Contents of a tokenizer file; ``folder`` defaults to $TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def byte_letters() -> dict[int, str]:
    """The letter that byte-level BPE vocabularies write for each byte.

    Printable bytes stand for themselves, the others for the letters from 256 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (byte for byte in range(256) if byte not in printable)
    return {byte: chr(256 + k) for k, byte in enumerate(others)}


def _splitter(split_pattern: str) -> Callable[[str], list[str]]:
    """Cut a text into pre-tokens; a text with unsure letters is left whole."""
    find = regex.compile(split_pattern).findall

    def split(text: str) -> list[str]:
        if not text.isascii() and max(text) >= FIRST_UNSURE:
            return [text]
        return find(text)

    return split


def _encoder(tokenizer_json: str) -> Callable[[str], bytes]:
    """Encode a pre-token by the BPE model, or a text with unsure letters whole."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    model = tokenizer.model
    letters = byte_letters()

    def encode(text: str) -> bytes:
        if not text.isascii() and max(text) >= FIRST_UNSURE:
            return array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if text.isascii() and text.isprintable():
            spelled = text.replace(" ", letters[32])
        else:
            spelled = text.encode().decode("latin-1").translate(letters)
        return array("I", [token.id for token in model.tokenize(spelled)]).tobytes()

    return encode


@kept_for_operator
@functools.lru_cache(maxsize=1)
def spaced_encoder(tokenizer_json: str) -> SpacedTextEncoder:
    """For byte-level BPE whose words carry their leading space."""
    return SpacedTextEncoder(_splitter(SPACED_WORDS), _encoder(tokenizer_json))


@kept_for_operator
@functools.lru_cache(maxsize=1)
def bare_encoder(tokenizer_json: str) -> BareWordEncoder:
    """For BPE with word ends, which drops whitespace and upper case."""
    first_step = json.loads(tokenizer_json)["pre_tokenizer"]["pretokenizers"][0]
    return BareWordEncoder(_splitter(first_step["pattern"]["Regex"]), _encoder(tokenizer_json))
