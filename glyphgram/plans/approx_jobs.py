"""Approximate corpus statistics: distinct n-grams and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from glyphgram.operators.ngrams import corpus_pieces, ngram_stream
from glyphgram.operators.sketches import approx_distinct_per_order, heavy_hitters
from glyphgram.plans.common import table


def approx_distinct_ngrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct n-grams per order, orders 1-5 (about 1% error)."""
    pieces = corpus_pieces(table(spark, tables_dir, "corpus_lines"), 5)
    return approx_distinct_per_order(ngram_stream(pieces, 1, 5))


def approx_heavy_hitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """3- to 5-grams making up at least 0.1% of their order's occurrences."""
    pieces = corpus_pieces(table(spark, tables_dir, "corpus_lines"), 5)
    return heavy_hitters(ngram_stream(pieces, 3, 5), 0.001)
