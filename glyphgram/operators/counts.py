"""Count tables: order filters, pruning, shard merges and marker unification."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glyphgram.functions.cleaning import OTHER_MARK, SYMBOL_MARK
from glyphgram.functions.text import order_of


def filter_orders(table: DataFrame, start: int, end: int) -> DataFrame:
    """Rows whose order ``n`` (the n-gram's length) lies in start..end."""
    if "n" in table.columns:
        return table.where(F.col("n").between(start, end))
    return table.where(order_of(F.col("ngram")).between(start, end))


def prune_min_count(table: DataFrame, min_count: int = 3) -> DataFrame:
    """Rows with ``cnt >= min_count`` at every order, unigrams included."""
    return table.where(F.col("cnt") >= min_count)


def unified_key(ngram) -> F.Column:
    """Three-class key rewritten to two-class: every ● becomes ▲.

    Runs are not collapsed again, so ▲● becomes ▲▲ and the length is kept.
    """
    return F.translate(ngram, OTHER_MARK, SYMBOL_MARK)


def merge_shards(
    shards: DataFrame,
    start: int | None = None,
    end: int | None = None,
    unify: bool = False,
) -> DataFrame:
    """Sum count shards (shard, ngram, cnt) by key: (n, ngram, cnt).

    A row repeated within a shard (a part file copied twice) counts once.
    With ``start``/``end`` only those orders are kept, and with ``unify`` the
    keys are rewritten to two-class first, so colliding keys add up.

    The rows are shuffled once, by the merged key: removing repeats and
    summing both run inside that partitioning.  A key's group holds at most
    one row per shard (times the few keys that unify to it).
    """
    rows = shards.select("shard", "ngram", "cnt")
    if start is not None and end is not None:
        rows = rows.where(order_of(F.col("ngram")).between(start, end))
    key = unified_key(F.col("ngram")) if unify else F.col("ngram")
    return (
        rows.withColumn("key", key)
        .repartition("key")
        .dropDuplicates(["key", "shard", "ngram"])
        .groupBy("key")
        .agg(F.sum("cnt").cast("long").alias("cnt"))
        .select(order_of(F.col("key")).alias("n"), F.col("key").alias("ngram"), "cnt")
    )


def merge_counts(*tables: DataFrame) -> DataFrame:
    """UNION ALL of count tables (n, ngram, cnt), summed by key."""
    union = tables[0].select("ngram", "cnt")
    for t in tables[1:]:
        union = union.unionByName(t.select("ngram", "cnt"))
    return union.groupBy("ngram").agg(F.sum("cnt").cast("long").alias("cnt")).select(
        order_of(F.col("ngram")).alias("n"), "ngram", "cnt"
    )


def unify_punctuation(counts: DataFrame) -> DataFrame:
    """Rewrite ● to ▲ in the keys of one count table and add up collisions."""
    return (
        counts.select(unified_key(F.col("ngram")).alias("ngram"), "cnt")
        .groupBy("ngram")
        .agg(F.sum("cnt").cast("long").alias("cnt"))
        .select(order_of(F.col("ngram")).alias("n"), "ngram", "cnt")
    )
