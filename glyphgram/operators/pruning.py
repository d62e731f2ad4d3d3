"""Pruning a back-off model by what each n-gram adds to it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glyphgram.functions.text import context_of, suffix_of
from glyphgram.operators.backoff import assemble_model, attach_suffix_probs, backoff_weights
from glyphgram.operators.scoring import score_grams


def backoff_losses(model: DataFrame, end: int) -> DataFrame:
    """(ngram, loss) of the n-grams above order 1: how much less probable, in log10
    and over all its occurrences, the text gets if the back-off predicts the n-gram.

    An n-gram without a log probability loses nothing.
    """
    longer = model.where(F.col("n") > 1).select(
        "ngram",
        "cnt",
        "log10_prob",
        context_of(F.col("ngram")).alias("context"),
        suffix_of(F.col("ngram")).alias("gram"),
    )
    weights = model.select(F.col("ngram").alias("context"), F.col("log10_backoff").alias("weight"))
    shorter = score_grams(longer.select("gram").distinct(), model, end - 1)
    backed_off = F.coalesce("weight", F.lit(0.0)) + F.col("logp")
    return (
        longer.join(weights, "context", "left")
        .join(shorter, "gram", "left")
        .select(
            "ngram",
            F.coalesce(F.col("cnt") * (F.col("log10_prob") - backed_off), F.lit(0.0)).alias("loss"),
        )
    )


def prune_by_loss(model: DataFrame, end: int = 3, threshold: float = 2.5) -> DataFrame:
    """The model without n-grams whose loss is below ``threshold``.

    Unigrams and the contexts of all kept n-grams stay.  Back-off weights are
    computed anew from the kept rows.  ``model`` is read several times, so store
    it first.
    """
    needed = backoff_losses(model, end).where(F.col("loss") >= threshold)
    prefixes = F.transform(F.sequence(F.lit(2), F.length("ngram")), lambda n: F.left("ngram", n))
    kept = model.where("n > 1").join(needed.select(F.explode(prefixes).alias("ngram")).distinct(), "ngram", "left_semi")
    probs = model.where("n = 1").unionByName(kept).select("n", "ngram", "cnt", "prob")
    return assemble_model(probs, backoff_weights(attach_suffix_probs(probs, 1, end)), min_count=0)
