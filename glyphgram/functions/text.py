"""String expressions on n-grams: slicing, contexts, suffixes and keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def longest_slices(text: Column, n: int) -> Column:
    """Array with, at each position of ``text``, the run of up to ``n``
    characters starting there (shorter only near the end).

    A zero-width look-ahead matches at every position.  This is far faster
    than ``substring`` at every position, which must scan UTF-8 from the start
    of the string each time.
    """
    return F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{1,{n}}}))"), F.lit(1))


def order_of(ngram: Column) -> Column:
    """The order of an n-gram is its length in characters."""
    return F.length(ngram).cast("int")


def context_of(ngram: Column) -> Column:
    """The n-gram without its last character; '' for unigrams."""
    return F.left(ngram, F.length(ngram) - F.lit(1))


def suffix_of(ngram: Column) -> Column:
    """The n-gram without its first character."""
    return ngram.substr(F.lit(2), F.length(ngram))


def last_char(text: Column) -> Column:
    return F.substring(text, -1, 1)


def first_char(text: Column) -> Column:
    return F.substring(text, 1, 1)
