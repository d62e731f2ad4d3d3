"""Interpolated Kneser-Ney smoothing of n-gram counts.

Below the highest order an n-gram counts by the number of distinct characters
seen before it, not by its occurrences.  A fixed discount per order is taken from
every such count and given to the next lower order, down to equal shares for all
characters.  In every context the probabilities of all characters sum to 1.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glyphgram.functions.text import context_of, suffix_of


def continuation_counts(counts: DataFrame, end: int) -> DataFrame:
    """(n, ngram, cnt, a): ``a`` is ``cnt`` at order ``end``, else the distinct characters before."""
    before = (
        counts.where(F.col("n") > 1)
        .groupBy(suffix_of(F.col("ngram")).alias("ngram"))
        .agg(F.count(F.lit(1)).alias("before"))
    )
    a = F.when(F.col("n") == end, F.col("cnt")).otherwise(F.coalesce("before", F.lit(0)))
    return counts.join(before, "ngram", "left").select("n", "ngram", "cnt", a.cast("long").alias("a"))


def absolute_discounts(adjusted: DataFrame) -> DataFrame:
    """(n, d): n1 / (n1 + 2 n2) of the n-grams whose adjusted count is 1 and 2; 0 without any 1."""
    n1, n2 = (F.count(F.when(F.col("a") == k, 1)) for k in (1, 2))
    return adjusted.groupBy("n").agg(F.when(n1 > 0, n1 / (n1 + 2 * n2)).otherwise(0.0).alias("d"))


def kneser_ney_model(adjusted: DataFrame, end: int) -> DataFrame:
    """(ngram, n, cnt, prob, backoff) of every row of :func:`continuation_counts`, orders 1 to ``end``.

    ``backoff`` is the share that the n-gram, as a context, leaves to the order
    below; null at order ``end``.  A character never seen in a context has that
    share of its probability in the shorter context.  ``adjusted`` is read several
    times, so store it first.
    """
    discounts = F.broadcast(absolute_discounts(adjusted))  # one row per order
    contexts = (
        adjusted.groupBy("n", context_of(F.col("ngram")).alias("context"))
        .agg(F.sum("a").alias("total"), F.count(F.when(F.col("a") > 0, 1)).alias("kinds"))
        .join(discounts, "n")
        .select(
            "context",
            "total",
            F.when(F.col("total") > 0, F.col("d") * F.col("kinds") / F.col("total"))
            .otherwise(1.0)
            .alias("backoff"),
        )
    )
    rows = (
        adjusted.join(discounts, "n")
        .withColumn("context", context_of(F.col("ngram")))
        .join(contexts, "context")
        .select(
            "n",
            "ngram",
            "cnt",
            F.when(F.col("total") > 0, F.greatest(F.col("a") - F.col("d"), F.lit(0.0)) / F.col("total"))
            .otherwise(0.0)
            .alias("own"),
            F.col("backoff").alias("left_over"),
        )
    )
    characters = adjusted.where("n = 1").groupBy("n").agg(F.count(F.lit(1)).alias("characters"))
    unigrams = rows.where("n = 1").join(F.broadcast(characters), "n")
    orders = [unigrams.withColumn("prob", F.col("own") + F.col("left_over") / F.col("characters"))]
    for n in range(2, end + 1):
        shorter = orders[-1].select(F.col("ngram").alias("suffix"), F.col("prob").alias("shorter"))
        orders.append(
            rows.where(F.col("n") == n)
            .withColumn("suffix", suffix_of(F.col("ngram")))
            .join(shorter, "suffix")
            .withColumn("prob", F.col("own") + F.col("left_over") * F.col("shorter"))
        )
    probs = reduce(DataFrame.unionByName, (o.select("ngram", "n", "cnt", "prob") for o in orders))
    weights = contexts.select(F.col("context").alias("ngram"), "backoff")
    return probs.join(weights, "ngram", "left").select(
        "ngram",
        "n",
        "cnt",
        "prob",
        F.when(F.col("n") < end, F.coalesce("backoff", F.lit(1.0))).alias("backoff"),
    )
