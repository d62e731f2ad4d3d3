"""Katz back-off: suffix probabilities, back-off weights and model assembly.

With ``by`` columns (never null) a table holds one model for each of their values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glyphgram.functions.text import context_of, suffix_of
from glyphgram.operators.smoothing import MASS_TOLERANCE

# Weight of a context whose remaining probability mass is gone.
FLOOR_WEIGHT = -6.0


def attach_suffix_probs(
    probs: DataFrame, start: int = 1, end: int = 5, by: tuple[str, ...] = ()
) -> DataFrame:
    """(by..., n, ngram, prob, suffix_prob) for rows with start < n <= end.

    ``suffix_prob`` is the probability of the n-gram without its first
    character, looked up among rows of order below ``end``; 0.0 when that
    suffix has no row (for example when it was pruned).  Each suffix key
    matches at most one row, and the rows sharing a suffix are at most one
    per alphabet symbol.
    """
    rows = probs.where((F.col("n") > start) & (F.col("n") <= end)).select(
        *by, "n", "ngram", "prob", suffix_of(F.col("ngram")).alias("suffix")
    )
    lookup = probs.where(F.col("n") < end).select(
        *by, F.col("ngram").alias("suffix"), F.col("prob").alias("suffix_prob")
    )
    return rows.join(lookup, [*by, "suffix"], "left").select(
        *by, "n", "ngram", "prob", F.coalesce(F.col("suffix_prob"), F.lit(0.0)).alias("suffix_prob")
    )


def backoff_weights(
    suffix_probs: DataFrame, start: int = 1, by: tuple[str, ...] = ()
) -> DataFrame:
    """(by..., context, log10_backoff) from n-grams with n > start.

    Per context, S sums the probabilities and T the suffix probabilities of
    its continuations.  The weight is log10(1-S) - log10(1-T), or -6.0 when
    either sum reaches 1 (within a 1e-12 tolerance, so the result does not
    depend on summation order).  It may be positive or below -6.
    """
    limit = 1.0 - MASS_TOLERANCE
    sums = (
        suffix_probs.where(F.col("n") > start)
        .groupBy(*by, context_of(F.col("ngram")).alias("context"))
        .agg(F.sum("prob").alias("s"), F.sum("suffix_prob").alias("t"))
    )
    return sums.select(
        *by,
        "context",
        F.when((F.col("s") >= limit) | (F.col("t") >= limit), F.lit(FLOOR_WEIGHT))
        .otherwise(F.log10(1.0 - F.col("s")) - F.log10(1.0 - F.col("t")))
        .alias("log10_backoff"),
    )


def log10_prob(prob) -> F.Column:
    """log10 of a probability, NULL when it is zero or negative."""
    return F.when(prob > 0, F.log10(prob))


def assemble_model(
    probs: DataFrame, backoff: DataFrame, min_count: int = 3, by: tuple[str, ...] = ()
) -> DataFrame:
    """The model table keyed by reversed n-gram.

    Each probability row with cnt >= min_count gets its log10 probability and
    the weight of the context equal to the n-gram itself (NULL when none);
    weights without a probability row are dropped.
    """
    weights = backoff.select(*by, F.col("context").alias("ngram"), "log10_backoff")
    return (
        probs.where(F.col("cnt") >= min_count)
        .join(weights, [*by, "ngram"], "left")
        .select(
            *by,
            F.reverse(F.col("ngram")).alias("rev_ngram"),
            "ngram",
            "n",
            "cnt",
            "prob",
            log10_prob(F.col("prob")).alias("log10_prob"),
            "log10_backoff",
        )
    )


def sorted_model(model: DataFrame) -> DataFrame:
    """(rev_ngram, log10_prob, cnt, log10_backoff) in export order."""
    return model.select("rev_ngram", "log10_prob", "cnt", "log10_backoff").orderBy("rev_ngram")


def sorted_probs(probs: DataFrame) -> DataFrame:
    """(rev_ngram, log10_prob, cnt) of every probability row, in export order."""
    return probs.select(
        F.reverse(F.col("ngram")).alias("rev_ngram"),
        log10_prob(F.col("prob")).alias("log10_prob"),
        "cnt",
    ).orderBy("rev_ngram")


def sorted_backoffs(backoff: DataFrame) -> DataFrame:
    """(rev_context, log10_backoff) in export order."""
    return backoff.select(
        F.reverse(F.col("context")).alias("rev_context"), "log10_backoff"
    ).orderBy("rev_context")
