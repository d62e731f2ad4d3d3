"""Cleaning profiles that map raw corpus text onto the model alphabet.

The alphabet is CJK U+4E00-U+9FFF, ASCII letters (case kept), the ASCII
space and a few marker characters.  Every step is a ``regexp_replace`` so the
whole cleaner stays inside Spark's generated code.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marker characters of the alphabet.
NUMBER_MARK = "■"  # ■ a number
SYMBOL_MARK = "▲"  # ▲ a symbol (two-class) or clause punctuation (three-class)
OTHER_MARK = "●"  # ● any other symbol (three-class only)

# Part-of-speech tags such as "/n" or "/ns", with one optional space on each
# side.  The pattern also hits ordinary text: "and/or x" becomes "andx".
TAG_PATTERN = " ?/[a-zA-Z]{1,5} ?"
# ASCII numbers with at most one decimal point or comma inside.
NUMBER_PATTERN = "[0-9]+[.,]?[0-9]*"
# Clause punctuation the three-class profile keeps apart: ASCII, then full-width.
CLAUSE_PUNCTUATION = ",.?!;:，。！？；："

# First and last character of each range that stays as it is.
_KEPT = ("\u4e00\u9fff", NUMBER_MARK * 2, "az", "AZ", "  ")

TWO_CLASS = "two_class"
THREE_CLASS = "three_class"

PROFILE_MARKERS = {
    TWO_CLASS: (SYMBOL_MARK, NUMBER_MARK),
    THREE_CLASS: (SYMBOL_MARK, NUMBER_MARK, OTHER_MARK),
}


def _mask_runs(text: Column, symbols: str, mark: str) -> Column:
    """Replace each run of ``symbols``, a character class, by one marker."""
    # Runs may be separated by single spaces.  The possessive quantifier keeps
    # a run of hundreds of thousands of symbols from overflowing the stack.
    return F.regexp_replace(text, f"{symbols}(?: ?{symbols})*+", mark)


def _collapse_runs(text: Column, mark: str) -> Column:
    # A marker that stands alone is no match, so most texts are not rebuilt.
    return F.regexp_replace(text, f"{mark}(?: ?{mark})++", mark)


def _all_but(kept: str, keep_line_breaks: bool) -> str:
    """Character class of everything outside the alphabet, ``kept`` and line breaks.

    It lists what it matches: a negated class takes several times as long, and no
    other step of the cleaning costs as much.
    """
    singles = kept + ("\r\n" if keep_line_breaks else "")
    ranges, free = [], 0
    for first, last in sorted((ord(r[0]), ord(r[1])) for r in (*_KEPT, *(c * 2 for c in singles))):
        if free < first:
            ranges.append(f"\\x{{{free:x}}}-\\x{{{first - 1:x}}}")
        free = last + 1
    return f"[{''.join(ranges)}\\x{{{free:x}}}-\\x{{10ffff}}]"


def clean_two_class(text: Column, keep_line_breaks: bool = False) -> Column:
    """Drop tags, mask numbers as ■ and every other symbol as ▲, collapse runs.

    With ``keep_line_breaks`` the characters CR and LF pass through untouched,
    so one pass over a multi-line document equals a pass over each line.
    """
    t = F.regexp_replace(text, TAG_PATTERN, "")
    t = F.regexp_replace(t, NUMBER_PATTERN, NUMBER_MARK)
    t = _mask_runs(t, _all_but("", keep_line_breaks), SYMBOL_MARK)
    return _collapse_runs(t, NUMBER_MARK)


def clean_three_class(text: Column, keep_line_breaks: bool = False) -> Column:
    """Like :func:`clean_two_class`, but clause punctuation becomes ▲ and
    every other symbol ●; runs of each collapse."""
    t = F.regexp_replace(text, TAG_PATTERN, "")
    t = F.regexp_replace(t, NUMBER_PATTERN, NUMBER_MARK)
    t = _mask_runs(t, _all_but(CLAUSE_PUNCTUATION, keep_line_breaks), OTHER_MARK)
    t = _mask_runs(t, f"[{CLAUSE_PUNCTUATION}]", SYMBOL_MARK)
    return _collapse_runs(t, NUMBER_MARK)


Cleaner = Callable[[Column], Column]

PROFILES: dict[str, Callable[..., Column]] = {
    TWO_CLASS: clean_two_class,
    THREE_CLASS: clean_three_class,
}


def cleaner_for(profile: str | Cleaner) -> Cleaner:
    """A ``Column -> Column`` cleaner for a profile name, or the callable itself.

    A custom callable lets a corpus with other needs bring its own cleaning,
    as long as the output keeps to the alphabet's markers.
    """
    if callable(profile):
        return profile
    return PROFILES[profile]


def markers_for(profile: str | Cleaner) -> tuple[str, ...]:
    """The markers whose adjacent runs merge where two lines are joined."""
    if callable(profile):
        return PROFILE_MARKERS[THREE_CLASS]
    return PROFILE_MARKERS[profile]


def merge_adjacent_markers(text: Column, markers: tuple[str, ...]) -> Column:
    """Turn each run of directly adjacent equal markers into one marker."""
    for mark in markers:
        text = F.regexp_replace(text, f"{mark}{mark}++", mark)
    return text


def clean_document(text: Column, profile: str | Cleaner = TWO_CLASS) -> Column:
    """Clean a multi-line document as one text.

    Each line is cleaned with the profile (line breaks are neither masked nor
    matched), then every CR and LF is deleted and equal markers that meet at
    the former line joins merge.
    """
    clean = cleaner_for(profile)
    if callable(profile):
        t = clean(text)
    else:
        t = clean(text, keep_line_breaks=True)
    t = F.regexp_replace(t, "[\\r\\n]", "")
    return merge_adjacent_markers(t, markers_for(profile))
