"""Validation patterns for numbers printed as text in stored stage records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal integer: optional sign, ASCII digits, nothing else (no line break either).
INTEGER_PATTERN = "^[+-]?[0-9]+\\z"
# A number as a double prints: optional sign, digits with an optional point,
# optional exponent ("0.5", "-6.0", "1.0E-4", "3e5", ".5").
NUMBER_PATTERN = "^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\z"


def is_integer(text: Column) -> Column:
    """True when ``text`` is a decimal integer that fits a bigint."""
    return text.isNotNull() & text.rlike(INTEGER_PATTERN) & text.try_cast("bigint").isNotNull()


def is_number(text: Column) -> Column:
    """True when ``text`` is a finite number in the printed double format."""
    return text.isNotNull() & text.rlike(NUMBER_PATTERN)


def tab_fields(text: Column) -> Column:
    """Split a tab-separated value, keeping empty trailing fields."""
    return F.split(text, "\t", -1)
