"""Back-off models of everything but one source, for all sources at once.

Counts without a source are the total counts minus its own.  Of each such model
only the contexts that occur in the source's own texts are built, since scoring
these texts looks up no others; the work grows with the sources' own n-grams, not
with sources times n-grams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glyphgram.functions.text import context_of
from glyphgram.operators.smoothing import count_of_counts


def counts_without(by_source: DataFrame, total: DataFrame, source: str) -> DataFrame:
    """(source, n, ngram, cnt): counts over all other sources.

    ``by_source`` has (source, n, ngram, cnt), ``total`` the sums over sources.
    Rows are those of the contexts, n-grams without their last character, that
    occur in the source; n-grams found nowhere else have none.
    """
    contexts = by_source.select(source, "n", context_of(F.col("ngram")).alias("context")).distinct()
    candidates = total.withColumn("context", context_of(F.col("ngram"))).join(contexts, ["n", "context"])
    own = by_source.select(source, "ngram", F.col("cnt").alias("own"))
    return (
        candidates.join(own, [source, "ngram"], "left")
        .select(source, "n", "ngram", (F.col("cnt") - F.coalesce("own", F.lit(0))).alias("cnt"))
        .where(F.col("cnt") > 0)
    )


def histogram_without(by_source: DataFrame, total: DataFrame, source: str) -> DataFrame:
    """(source, n, r, n_r): the whole histogram of the counts over all other sources.

    It is the total histogram, corrected for the n-grams that the source holds.
    """
    moved = by_source.join(total.select("ngram", F.col("cnt").alias("all")), "ngram").select(
        source,
        "n",
        F.inline(
            F.array(
                F.struct(F.col("all").alias("r"), F.lit(-1).alias("step")),
                F.struct((F.col("all") - F.col("cnt")).alias("r"), F.lit(1).alias("step")),
            )
        ),
    )
    # Only low counts shape the discounts, so the total histogram can be cut to them.
    low = count_of_counts(total).where(F.col("r") <= 12)
    sources = by_source.select(source, "n").distinct()
    return (
        moved.where(F.col("r").between(1, 12))
        .groupBy(source, "n", "r")
        .agg(F.sum("step").alias("n_r"))
        .unionByName(sources.join(F.broadcast(low), "n").select(source, "n", "r", "n_r"))
        .groupBy(source, "n", "r")
        .agg(F.sum("n_r").alias("n_r"))
        .where(F.col("n_r") > 0)
    )
