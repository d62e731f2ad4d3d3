"""Connected components of an edge table by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glyphgram.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``edges`` (``a``, ``b``, both long).

    Returns ``node`` and ``root``, without the roots themselves.  Every round
    hangs each node's neighbours on the smallest node it knows, first for the
    larger neighbours, then for the smaller ones; the number of rounds grows
    with the logarithm of the longest chain.  Minima are combined before the
    shuffle, so a node with very many neighbours is no burden.
    """
    links = stored(_downward(edges), "components")
    state = _fingerprint(links)
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.join(lowest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = _downward(larger)
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").select("b", "low").filter("b != low").toDF("a", "b")
        links = stored(_downward(smaller.union(lowest)), "components")
        previous, state = state, _fingerprint(links)
        if state == previous:
            return links.toDF("node", "root")


def _downward(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger to its smaller node."""
    return (
        edges.filter("a != b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def _fingerprint(links: DataFrame) -> tuple:
    """Equal for equal edge sets; a few bytes whatever their size."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
