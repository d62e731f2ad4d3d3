"""Tokenizer calls for whole texts, each distinct word encoded once per worker.

Calling a subword tokenizer on running text repeats the same work for every
occurrence of a word.  Pre-tokenizers never join characters across certain
places, so a text can be cut there, each piece looked up in a cache, and the
pieces' ids joined; the result equals encoding the text at once.
"""

from __future__ import annotations

import re
from collections.abc import Callable

#: Whitespace after a space or a line break: only there does the cut of a text
#: at single spaces and line breaks differ from the pre-tokenizer's own cut.
ADJACENT_SPACES = re.compile(r"[ \n]\s")

MAX_WORDS = 650_000
#: Words looked up since the cache last turned over; as many older ones are kept.
RECENT_WORDS = 275_000
#: From here on, letter tables and lower case may differ between Unicode versions
#: and libraries, so the tokenizer handles such words itself.
FIRST_UNSURE = "\u0250"
UNSURE = re.compile(f"[{FIRST_UNSURE}-\U0010ffff]")
#: Marks that are pre-tokens of their own after a word.
MARKS = frozenset(".,;:!?")
MAX_WORD_CHARS = 64


class WordIds(dict):
    """Ids of words as little-endian unsigned 32-bit integers, computed on demand.

    After ``RECENT_WORDS`` words the cache turns over: only words that are looked
    up again before the next time stay, so rare words, which are most of all
    distinct ones, don't push out frequent ones.  Very long words are not kept.
    """

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode
        self.older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self.encode(word)
        if len(word) <= MAX_WORD_CHARS:
            if len(self) >= RECENT_WORDS:
                self.older = dict(self)
                self.clear()
            self[word] = ids
        return ids

    def of(self, words: list[str]) -> bytes:
        """Ids of all ``words`` in a row."""
        found = list(map(self.get, words))
        if None in found:
            found = [self[word] if ids is None else ids for ids, word in zip(found, words, strict=True)]
        return b"".join(found)


class SpacedTextEncoder:
    """Encoder for byte-level pre-tokenizers that attach one space to the next word.

    A run of whitespace gives its last space to the word after it, so a text
    splits before every space and line break that stands alone.  ``split`` cuts
    what lies between into pre-tokens, and ``encode`` turns one into ids.  Words
    are kept without their space and shared by all texts they occur in, with or
    without punctuation after them.
    """

    def __init__(self, split: Callable[[str], list[str]], encode: Callable[[str], bytes]):
        self.split = split
        self.encode = encode
        self.words = WordIds(lambda word: self.encode_part(word if word[:1] == "\n" else " " + word))
        self.pieces = WordIds(encode)

    def encode_part(self, text: str) -> bytes:
        if text[:1] == " ":
            if text[1:].isalpha():
                return self.encode(text)
            if text[-1] in MARKS and text[1:-1].isalpha():
                return self.words[text[1:-1]] + self.pieces[text[-1]]
        pieces = self.split(text)
        if len(pieces) == 1:
            return self.encode(text)
        words, others = self.words, self.pieces
        return b"".join(
            [words[p[1:]] if p[0] == " " and p[1:].isalpha() else others[p] for p in pieces]
        )

    def __call__(self, text: str | None) -> bytes:
        if not text:
            return b""
        if ADJACENT_SPACES.search(text):
            return self.encode_part(text)
        first, *rest = text.replace("\n", " \n").split(" ")
        return (self.encode_part(first) if first else b"") + self.words.of(rest)


class BareWordEncoder:
    """Encoder for tokenizers that drop all whitespace between words and all upper case."""

    def __init__(self, split: Callable[[str], list[str]], encode: Callable[[str], bytes]):
        self.split = split
        self.encode = encode
        self.words = WordIds(self.encode_word)

    def encode_word(self, word: str) -> bytes:
        if word.isalpha():
            return self.encode(word)
        if word[-1:] in MARKS and word[:-1].isalpha():
            return self.words[word[:-1]] + self.words[word[-1]]
        pieces = self.split(word)
        if pieces == [word]:
            return self.encode(word)
        return self.words.of(pieces)

    def __call__(self, text: str | None) -> bytes:
        if not text:
            return b""
        lower = text.lower()
        if not UNSURE.search(lower):
            return self.words.of(lower.replace("\n", " ").split(" "))
        words = text.replace("\n", " ").split(" ")
        return self.words.of([word if UNSURE.search(word) else word.lower() for word in words])
