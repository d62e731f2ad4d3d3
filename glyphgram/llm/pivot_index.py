"""Near-duplicate vectors by a pivot-permutation index.

Reference points (pivots) describe a vector by which of them lie nearest, in
order.  Near vectors see nearly the same pivots first, so a pivot's inverted
list of the vectors that rank it among their nearest holds each near pair
several times.  Two vectors of a list are candidates if they share enough
pivots; candidates are verified by cosine in double precision.

A pair is counted in the list of the lowest pivot it shares only, so links are
counted without ever writing pairs out.  Long lists are compared block by
block.  Equal vectors are one entry of a list, which counts for all its copies.

Vectors link with others of their length only.  Those that are null, zero, or
hold null or non-finite components link with nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphgram.llm.components import connected_components
from glyphgram.llm.storage import map_batches, small_batches, stored
from glyphgram.plans.common import table

MIN_COSINE = 0.95
#: Pivots that describe a vector, and how many of them a candidate pair shares.
NEAREST = 8
SHARED = 3
#: Pivots grow with the square root of the table, which keeps lists short; they
#: are a sample of the vectors of at most this many.
MAX_PIVOTS = 4096
#: Pivots have a lower cosine than this with each other.  Among pivots from one
#: group of near vectors, the group's members would rank them almost at random
#: and share too few.
PIVOT_COSINE = 0.8
#: Vectors of one list that are compared at once.
BLOCK = 1500


def _usable(vectors: DataFrame) -> DataFrame:
    finite = F.forall(
        "embedding",
        lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")),
    )
    return vectors.filter(
        F.col("embedding").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    )


def _matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """Rows of unit length in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def nearest_pivots(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Numbers of each row's nearest pivots, nearest first."""
    count = min(NEAREST, len(pivots))
    closeness = rows @ pivots.T
    found = np.argpartition(-closeness, count - 1, axis=1)[:, :count]
    order = np.argsort(-np.take_along_axis(closeness, found, axis=1), axis=1, kind="stable")
    return np.take_along_axis(found, order, axis=1)


def spread_out(rows: np.ndarray, most: int) -> np.ndarray:
    """The first ``most`` rows that are not close to an earlier one of them."""
    kept = rows[:0]
    for at in range(0, len(rows), 512):
        part = rows[at : at + 512]
        part = part[(part @ kept.T < PIVOT_COSINE).all(axis=1)]
        close = part @ part.T >= PIVOT_COSINE
        chosen: list[int] = []
        for row in range(len(part)):
            if not close[row, chosen].any():
                chosen.append(row)
        kept = np.concatenate([kept, part[chosen]])
    return kept[:most]


def _compare(size: int, pivots: int):
    """Link counts and spanning edges within one block of a list, or between two."""

    def run(group: pa.Table) -> pa.Table:
        pivot = group.column("pivot")[0].as_py()
        low, high = group.column("low")[0].as_py(), group.column("high")[0].as_py()
        blocks = group.column("block").to_numpy()
        keys = group.column("row").to_numpy()
        copies = group.column("copies").to_numpy()
        left = np.flatnonzero(blocks == low)
        right = np.flatnonzero(blocks == high)
        rows = _matrix(group.column("embedding"), size)
        nearest = group.column("nearest").combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
        holds = np.zeros((len(rows), pivots), dtype=np.float32)
        np.put_along_axis(holds, nearest, 1, axis=1)
        linked = (rows[left] @ rows[right].T >= MIN_COSINE) & (
            holds[left] @ holds[right].T >= min(SHARED, nearest.shape[1])
        )
        # The pair belongs to another list if it shares a lower pivot.
        linked &= holds[left, :pivot] @ holds[right, :pivot].T == 0
        if low == high:
            np.fill_diagonal(linked, False)
        first, second = np.nonzero(linked)
        counts = np.zeros(len(rows), dtype=np.int64)
        np.add.at(counts, left[first], copies[right[second]])
        if low != high:
            np.add.at(counts, right[second], copies[left[first]])
        # Spreading the lowest number joins all rows that are linked here.
        roots = np.arange(len(rows))
        while len(first):
            lowest = roots.copy()
            np.minimum.at(lowest, left[first], roots[right[second]])
            np.minimum.at(lowest, right[second], roots[left[first]])
            lowest = lowest[lowest]
            if np.array_equal(lowest, roots):
                break
            roots = lowest
        touched = counts > 0
        return pa.table(
            {"row": keys[touched], "links": counts[touched], "root": keys[roots[touched]]}
        )

    return run


def near_vectors(vectors: DataFrame) -> DataFrame:
    """Link the rows of ``vectors`` (``vec_id``, ``embedding``) with cosine 0.95 or more.

    Returns per row ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (smallest ``vec_id`` reachable by links) and ``kept``
    (``vec_id = component_id``).  Rows that repeat an id are rows of their own.
    """
    spark = vectors.sparkSession
    rows = stored(
        vectors.select(
            F.monotonically_increasing_id().alias("row"),
            F.col("vec_id").cast("long").alias("vec_id"),
            F.col("embedding").cast("array<double>").alias("embedding"),
        ),
        "vectors",
    )
    classes = stored(
        _usable(rows).groupBy("embedding").agg(F.min("row").alias("row"), F.count(F.lit(1)).alias("copies")),
        "distinct_vectors",
    )
    # One row per length: vectors come from a few models.
    lengths = classes.groupBy(F.size("embedding").alias("size")).count().filter("count > 1").collect()
    links = spark.createDataFrame([], "row long, links long, root long")
    for length in lengths:
        links = links.unionByName(
            stored(_links(classes, length["size"], length["count"]), "vector_links")
        )
    roots = connected_components(links.select(F.col("row").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("row").agg(F.sum("links").alias("links"))
    linked = (
        classes.join(counts, "row", "left")
        .join(roots.withColumnRenamed("node", "row"), "row", "left")
        .select(
            "embedding",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("root", "row").alias("root"),
        )
    )
    grouped = rows.join(linked, "embedding", "left").withColumn("root", F.coalesce("root", "row"))
    smallest = grouped.groupBy("root").agg(F.min("vec_id").alias("component_id"))
    return grouped.join(smallest, "root").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        "component_id",
        F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"),
    )


def _links(classes: DataFrame, size: int, count: int) -> DataFrame:
    """Links among the ``count`` distinct vectors of one length."""
    spark = classes.sparkSession
    classes = classes.filter(F.size("embedding") == size)
    wanted = int(min(MAX_PIVOTS, max(16, 2 * count**0.5)))
    # Twice as many as wanted, since those close to another one are left out.
    sample = classes.select("embedding").orderBy(F.xxhash64("embedding")).limit(2 * wanted).toArrow()
    pivots = spread_out(_matrix(sample.column("embedding"), size), wanted)
    shared = spark.sparkContext.broadcast(pivots)

    def describe(batch: pa.RecordBatch) -> pa.RecordBatch:
        nearest = nearest_pivots(_matrix(batch.column("embedding"), size), shared.value)
        return pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(nearest.astype(np.int64).tolist(), pa.list_(pa.int64()))],
            names=[*batch.schema.names, "nearest"],
        )

    described = stored(
        map_batches(
            classes.select("row", "copies", "embedding"),
            describe,
            "row long, copies long, embedding array<double>, nearest array<long>",
        ),
        "pivot_permutations",
    )
    lists = described.withColumn("pivot", F.explode("nearest"))
    blocks = lists.groupBy("pivot").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    pairs = (
        lists.join(F.broadcast(blocks), "pivot")  # one row per pivot
        .withColumn("block", F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .select("pivot", "low", "high", "row", "copies", "block", "embedding", "nearest")
    )
    small_batches(spark)
    return pairs.groupBy("pivot", "low", "high").applyInArrow(
        _compare(size, len(pivots)), "row long, links long, root long"
    )


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate links and components of all embeddings."""
    return near_vectors(table(spark, tables_dir, "embeddings"))
