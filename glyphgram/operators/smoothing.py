"""Good-Turing discounting of n-gram counts.

``r`` is an n-gram's raw count and ``N_r`` the number of distinct n-grams of
the same order seen exactly ``r`` times, taken from unpruned counts.

* ``r*`` (n > 1, r <= 7) is ``(r+1) * N_(r+i) / N_r`` for the smallest i in
  1..4 with both buckets present; the factor stays ``r+1`` whatever i is.
  Otherwise ``r* = r``.
* ``N_b`` is the first of N_8..N_12 present (0 if none), ``A = 8 N_b / N_1``.
* ``discount = (r*/r - A) / (1 - A)``, or 1 when N_1 is absent or A = 1.
* ``prob`` is the relative frequency within the context for unigrams or
  r > 7, else relative frequency times discount, capped at 1 with no lower
  bound.  Discounts outside (0, 1] can therefore give zero or negative
  probabilities; ``clamp=True`` replaces such discounts by 1.

With ``by`` columns (never null) a table holds one model for each of their
values, and every function treats each of them on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glyphgram.functions.text import context_of

# Counts up to this value are discounted.
MAX_DISCOUNTED = 7
# How far r* looks for the next present bucket.
MAX_STEP = 4
# Buckets that may stand in for N_8, in order, and the fixed factor of A.
FLOOR_BUCKETS = (8, 9, 10, 11, 12)
FLOOR_FACTOR = 8
# Contexts whose probability mass reaches 1 within this tolerance get the
# floor weight; it absorbs summation-order rounding.
MASS_TOLERANCE = 1e-12


def _small(df: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """Broadcast a table of a few rows per order, unless it has them for each of many models."""
    return df if by else F.broadcast(df)


def count_of_counts(counts: DataFrame, *by: str) -> DataFrame:
    """(by..., n, r, n_r): how many distinct n-grams of order n were seen r times.

    Partial aggregation leaves at most one row per (n, r) per task before the
    shuffle, so the histogram is cheap however many n-grams there are.
    """
    return counts.groupBy(*by, "n", F.col("cnt").alias("r")).agg(
        F.count(F.lit(1)).alias("n_r")
    )


def katz_discounts(coc: DataFrame, *by: str) -> DataFrame:
    """(by..., n, r, r_star, a, discount) for n > 1 and r in 1..7 with N_r present.

    Only buckets r <= 12 matter, so each order's histogram is folded into a
    map of at most twelve entries.
    """
    low = coc.where(F.col("r") <= max(FLOOR_BUCKETS))
    hist = low.groupBy(*by, "n").agg(
        F.map_from_entries(F.collect_list(F.struct("r", "n_r"))).alias("hist")
    )
    rows = low.where((F.col("n") > 1) & (F.col("r") <= MAX_DISCOUNTED)).join(
        _small(hist, by), [*by, "n"]
    )

    def bucket(r):
        return F.try_element_at(F.col("hist"), r.cast("long"))

    r = F.col("r")
    steps = [
        F.when(bucket(r + i).isNotNull(), (r + 1) * bucket(r + i) / F.col("n_r"))
        for i in range(1, MAX_STEP + 1)
    ]
    r_star = F.coalesce(*steps, r.cast("double"))
    n_b = F.coalesce(*[bucket(F.lit(b)) for b in FLOOR_BUCKETS], F.lit(0))
    n_1 = bucket(F.lit(1))
    a = F.when(n_1.isNotNull(), F.lit(FLOOR_FACTOR) * n_b / n_1)
    return rows.select(*by, "n", "r", r_star.cast("double").alias("r_star"), a.alias("a")).select(
        *by,
        "n",
        "r",
        "r_star",
        "a",
        F.when(F.col("a").isNull() | (F.col("a") == 1), F.lit(1.0))
        .otherwise((F.col("r_star") / F.col("r") - F.col("a")) / (F.lit(1.0) - F.col("a")))
        .alias("discount"),
    )


def good_turing_counts(counts: DataFrame, coc: DataFrame | None = None) -> DataFrame:
    """(n, ngram, cnt, r_star) for every n-gram of ``counts``."""
    if coc is None:
        coc = count_of_counts(counts)
    adj = katz_discounts(coc).select("n", F.col("r").alias("cnt"), "r_star")
    return (
        counts.join(F.broadcast(adj), ["n", "cnt"], "left")
        .select(
            "n",
            "ngram",
            "cnt",
            F.when(
                (F.col("n") > 1) & (F.col("cnt") <= MAX_DISCOUNTED) & F.col("r_star").isNotNull(),
                F.col("r_star"),
            )
            .otherwise(F.col("cnt").cast("double"))
            .alias("r_star"),
        )
    )


def conditional_probs(counts: DataFrame, *by: str) -> DataFrame:
    """(by..., n, ngram, context, cnt, mle): count over the summed counts of the
    n-grams sharing its order and context ('' for unigrams).

    A context group holds at most one row per alphabet symbol, so the window
    partitions stay bounded however large the corpus grows.
    """
    by_context = Window.partitionBy(*by, "n", "context")
    return counts.withColumn("context", context_of(F.col("ngram"))).select(
        *by,
        "n",
        "ngram",
        "context",
        "cnt",
        (F.col("cnt") / F.sum("cnt").over(by_context)).alias("mle"),
    )


def smoothed_probs(
    counts: DataFrame,
    coc: DataFrame | None = None,
    min_count: int = 3,
    clamp: bool = False,
    by: tuple[str, ...] = (),
    least_discount: float = 0.0,
) -> DataFrame:
    """(by..., n, ngram, cnt, prob): discounted conditional probabilities of the
    n-grams seen at least ``min_count`` times.

    Denominators and histogram come from the unpruned counts; pruning comes
    last.  The discount table has at most seven rows per order, so it is
    broadcast.  ``clamp`` also replaces discounts up to ``least_discount``, to catch
    those that are zero but for rounding.
    """
    if coc is None:
        coc = count_of_counts(counts, *by)
    d = F.col("discount")
    if clamp:
        d = F.when((d <= least_discount) | (d > 1), F.lit(1.0)).otherwise(d)
    discounts = katz_discounts(coc, *by).select(*by, "n", F.col("r").alias("cnt"), d.alias("discount"))
    scaled = F.col("mle") * F.coalesce(F.col("discount"), F.lit(1.0))
    prob = (
        F.when((F.col("n") == 1) | (F.col("cnt") > MAX_DISCOUNTED), F.col("mle"))
        .when(scaled > 1.0, F.lit(1.0))
        .otherwise(scaled)
    )
    return (
        conditional_probs(counts, *by)
        .join(_small(discounts, by), [*by, "n", "cnt"], "left")
        .select(*by, "n", "ngram", "cnt", prob.alias("prob"))
        .where(F.col("cnt") >= min_count)
    )
