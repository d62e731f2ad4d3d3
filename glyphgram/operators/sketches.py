"""Approximate n-gram statistics with bounded memory and no full shuffle."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glyphgram.functions.text import order_of


def approx_distinct_per_order(occurrences: DataFrame, rsd: float = 0.01) -> DataFrame:
    """(n, approx_distinct) with HyperLogLog++; each task ships one sketch
    per order instead of its distinct n-grams."""
    return occurrences.groupBy(order_of(F.col("ngram")).alias("n")).agg(
        F.approx_count_distinct("ngram", rsd).cast("double").alias("approx_distinct")
    )


def heavy_hitters(occurrences: DataFrame, support: float = 0.001) -> DataFrame:
    """(n, ngram, approx_cnt) for n-grams with cnt >= support * (occurrences
    of their order).

    One aggregation totals each order and sketches its frequent n-grams.  The
    sketch tracks enough items to miss by at most a quarter of ``support``, so
    every n-gram asked for is among the first ``2 / support``.  These
    candidates, at most that many per order, are then counted exactly in a
    second pass.
    """
    occ = occurrences.select(order_of(F.col("ngram")).alias("n"), "ngram")
    most = math.ceil(2 / support)
    frequent = occ.groupBy("n").agg(
        F.count(F.lit(1)).alias("total"),
        F.expr(f"approx_top_k(ngram, {most}, {5 * most})").alias("items"),
    )
    candidates = frequent.select("n", "total", F.explode("items.item").alias("ngram"))
    return (
        occ.join(F.broadcast(candidates), ["n", "ngram"])
        .groupBy("n", "ngram")
        .agg(F.count(F.lit(1)).alias("cnt"), F.first("total").alias("total"))
        .where(F.col("cnt") >= F.lit(support) * F.col("total"))
        .select("n", "ngram", F.col("cnt").cast("double").alias("approx_cnt"))
    )
