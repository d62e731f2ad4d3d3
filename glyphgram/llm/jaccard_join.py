"""Self-join of documents on the Jaccard similarity of their five-word shingles.

Candidates come from a MinHash LSH forest.  Every text has a signature per
tree, and a tree is the trie of its signatures: texts below one node share the
prefix that leads there.  The join begins with the longest prefixes, which only
very similar texts share, and compares the connected groups exactly.  The
similarities found tell how many links prefixes of that length are likely to
have missed.  While that is more than the target recall allows, prefixes are
shortened to the length that should do, and the texts that meet anew below a
node are compared, each pair in the first tree that has it.

Texts with equal shingle sets are one class throughout and are never paired
among themselves.  Large groups are compared in blocks, which return link
counts and spanning edges instead of pairs.

Texts of one to four words have their whole word sequence as only shingle.
Null texts and texts without words link with nothing.  Words are runs of
characters other than ASCII white space, compared as written.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphgram.llm.components import connected_components
from glyphgram.llm.storage import kept_for_operator, map_batches, small_batches, stored
from glyphgram.llm.word_cache import MAX_WORD_CHARS, MAX_WORDS
from glyphgram.plans.common import table

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SHINGLE = 5
THRESHOLD = 0.8
TARGET_RECALL = 0.9995
TREES = 20
DEPTH = 10
#: Found similarities are counted in steps of this width, from the threshold up to 1.
STEPS = 20
#: Shingles and texts that one block of a group holds at most, about.  Comparing
#: takes memory for both: for the shingle sets and for a matrix of texts by texts.
BLOCK_SHINGLES = 400_000
BLOCK_TEXTS = 1_500
#: What tells the pairs of a trie node apart from those compared before; null in clusters.
NODE_COLUMNS = {"tree": "int", "cluster": "long", "prefixes": "array<long>", "longer": "array<long>"}

_random = np.random.default_rng(20)
_FACTORS = _random.integers(0, 1 << 31, TREES * DEPTH, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, TREES * DEPTH, dtype=np.uint32)
_MIX = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        digest = xxhash.xxh3_64_intdigest(word)
        if len(word) <= MAX_WORD_CHARS:
            if len(self) >= MAX_WORDS:
                self.clear()
            self[word] = digest
        return digest


_word_hashes = kept_for_operator(_WordHashes())


def shingles(text: str | None) -> np.ndarray:
    """Hashes of a text's distinct shingles, ascending."""
    words = WORD.findall(text or "")
    if not words:
        return np.zeros(0, dtype=np.uint64)
    hashes = np.fromiter(map(_word_hashes.__getitem__, words), np.uint64, len(words))
    size = min(SHINGLE, len(words))
    runs = hashes[: len(words) - size + 1].copy()
    for k in range(1, size):
        runs = (runs ^ (runs >> np.uint64(29))) * _MIX + hashes[k : len(words) - size + 1 + k]
    return np.unique((runs ^ (runs >> np.uint64(32))) * _MIX)


def signature(hashes: np.ndarray) -> np.ndarray:
    """MinHash values, ``DEPTH`` for each tree in turn."""
    lowest = np.full(TREES * DEPTH, 0xFFFFFFFF, dtype=np.uint32)
    values = (hashes >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(values), 4096):
        part = values[at : at + 4096, None] * _FACTORS + _SHIFTS
        np.minimum(lowest, part.min(axis=0), out=lowest)
    return lowest


def chance_to_meet(similarity: np.ndarray | float, depth: int) -> np.ndarray | float:
    """Probability that two texts share a prefix of ``depth`` values in any tree."""
    return 1 - (1 - similarity**depth) ** TREES


def next_depth(found: np.ndarray, depth: int) -> int:
    """Longest prefix that should reach the target recall; ``depth`` itself if it has.

    ``found`` counts the links between classes by similarity, from the threshold
    up.  A link stands for as many as its chance to be found makes likely.  One
    more at the threshold, where links are missed most, guards small tables.
    """
    similarity = THRESHOLD + (1 - THRESHOLD) * np.arange(STEPS) / STEPS
    likely = found / chance_to_meet(similarity, depth)
    likely[0] += 1
    while depth > 1 and likely @ (1 - chance_to_meet(similarity, depth)) > (1 - TARGET_RECALL) * likely.sum():
        depth -= 1
    return depth


def _text_classes(documents: DataFrame) -> DataFrame:
    """Per row: ``doc_id``, text digest, ``class`` (digest of the shingle set), its size, its signature."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        classes, sizes, signatures = [], [], []
        for text in batch.column("text").to_pylist():
            hashes = shingles(text)
            sizes.append(len(hashes))
            if not len(hashes):
                classes.append(None)
                signatures.append(None)
                continue
            classes.append(xxhash.xxh3_64_intdigest(hashes.tobytes()) - (1 << 63))
            # Two bytes of each value are enough to tell whole prefixes apart.
            signatures.append(signature(hashes).astype(np.uint16).tobytes())
        return pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                batch.column("digest"),
                pa.array(classes, pa.int64()),
                pa.array(sizes, pa.int64()),
                pa.array(signatures, pa.binary()),
            ],
            names=["doc_id", "digest", "class", "size", "signature"],
        )

    return map_batches(
        documents.select(
            F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("digest"), "text"
        ),
        run,
        "doc_id long, digest long, class long, size long, signature binary",
    )


def _compared_before(rows: dict[str, list]) -> np.ndarray:
    """Pairs of a trie node that an earlier length of prefix or an earlier tree had."""
    clusters = np.array(rows["cluster"])
    before = clusters[:, None] == clusters[None, :]
    shorter, longer = np.array(rows["prefixes"]), np.array(rows["longer"])
    for values in (*longer.T, *shorter.T[: rows["tree"][0]]):
        before |= values[:, None] == values[None, :]
    return before


def _compare(group: pa.Table) -> pa.Table:
    """Exact links between the classes of one block, or between those of two blocks.

    The first row also counts the links by similarity.
    """
    _, firsts = np.unique(group.column("class").to_numpy(), return_index=True)
    rows = group.take(pa.array(firsts)).to_pydict()  # a repeated row counts once
    sets = [shingles(text) for text in rows["text"]]
    sizes = np.array([len(s) for s in sets])
    owners = np.repeat(np.arange(len(sets)), sizes)
    _, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # A shingle that only one text holds adds to no intersection.
    shared = counts[columns] > 1
    owners, columns = owners[shared], np.cumsum(counts > 1)[columns[shared]] - 1
    order = np.argsort(columns, kind="stable")
    owners, columns = owners[order], columns[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    width = 4096
    for first in range(0, int(columns[-1]) + 1 if len(columns) else 0, width):
        low, high = np.searchsorted(columns, [first, first + width])
        holds = np.zeros((len(sets), width), dtype=np.float32)
        holds[owners[low:high], columns[low:high] - first] = 1
        common += holds @ holds.T
    # |A and B| >= t |A or B|, in whole numbers to be exact at the threshold.
    common = common.astype(np.float64)
    either = sizes[:, None] + sizes[None, :] - common
    linked = 10 * common >= round(10 * THRESHOLD) * either
    np.fill_diagonal(linked, False)
    if rows["low"][0] != rows["high"][0]:
        blocks = np.array(rows["block"])
        linked &= blocks[:, None] != blocks[None, :]
    if rows["tree"][0] is not None:
        linked &= ~_compared_before(rows)
    above = (common[linked] / either[linked] - THRESHOLD) / (1 - THRESHOLD) * STEPS
    found = np.bincount(np.clip(above, 0, STEPS - 1).astype(np.int64), minlength=STEPS) // 2
    links = linked @ np.array(rows["copies"])
    # Breadth-first search gives each class one edge towards its component's root.
    roots = np.arange(len(sets))
    seen = np.zeros(len(sets), dtype=bool)
    for start in range(len(sets)):
        front = np.array([start])
        if seen[start]:
            continue
        seen[start] = True
        while len(front):
            front = np.flatnonzero(linked[front].any(axis=0) & ~seen)
            seen[front] = True
            roots[front] = start
    classes = np.array(rows["class"], dtype=np.int64)
    return pa.table(
        {
            "class": classes,
            "links": links.astype(np.int64),
            "root": classes[roots],
            "found": pa.array([found, *[None] * (len(sets) - 1)], pa.list_(pa.int64())),
        }
    )


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of 0.8 or more.

    Returns one row per row of ``documents``: ``doc_id``, ``class_id`` (equal
    for texts with equal shingle sets; null without words), ``n_links`` (other
    rows linked directly), ``component_id`` (smallest ``doc_id`` reachable by
    links) and ``kept`` (true for the document that stands for its component).
    Rows that repeat an id and a text share their fate.
    """
    rows = stored(_text_classes(documents), "text_classes")
    # Equal sets have equal signatures, so any row describes its class.
    classes = stored(
        rows.filter("class is not null")
        .groupBy("class")
        .agg(
            F.count("*").alias("copies"),
            F.min(F.struct(F.isnull("doc_id"), "doc_id", "digest")).alias("first"),
            F.first("size").alias("size"),
            F.first("signature").alias("signature"),
        ),
        "distinct_classes",
    )
    links = _forest_links(documents, classes)
    roots = connected_components(links.select(F.col("class").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("class").agg(F.sum("links").alias("links"))
    grouped = (
        classes.select("class", "copies", F.col("first.doc_id").alias("first_id"))
        .join(counts, "class", "left")
        .join(roots.withColumnRenamed("node", "class"), "class", "left")
        .withColumn("root", F.coalesce("root", "class"))
    )
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    results = grouped.join(smallest, "root").select(
        "class",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        "component_id",
    )
    return (
        rows.select("doc_id", "class")
        .join(results, "class", "left")
        .select(
            "doc_id",
            F.col("class").alias("class_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        )
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def _prefixes(depth: int) -> Column:
    """One key per tree, equal for texts that share the first ``depth`` values there."""
    return F.array(
        *[
            F.xxhash64(F.lit(tree), F.substring("signature", 2 * DEPTH * tree + 1, 2 * depth))
            for tree in range(TREES)
        ]
    )


def _forest_links(documents: DataFrame, classes: DataFrame) -> DataFrame:
    """Links of all classes, with prefixes shortened until the target recall is reached."""
    clusters = stored(_clusters(classes), "clusters")
    members = clusters.join(classes, "class").select(
        F.col("cluster").alias("node"),
        "class",
        "copies",
        "first",
        "size",
        *(F.lit(None).cast(kind).alias(name) for name, kind in NODE_COLUMNS.items()),
    )
    links = stored(_exact_links(documents, members), "exact_links")
    depth = DEPTH
    while (shorter := next_depth(_found(links), depth)) < depth:
        members = stored(_new_meetings(classes, clusters, shorter, depth), "trie_nodes")
        links = links.union(stored(_exact_links(documents, members), "exact_links"))
        depth = shorter
    return links


def _found(links: DataFrame) -> np.ndarray:
    """Links between classes by similarity."""
    sums = links.select(*(F.sum(F.col("found")[step]) for step in range(STEPS))).first()
    return np.array([n or 0 for n in sums], dtype=np.float64)


def _clusters(classes: DataFrame) -> DataFrame:
    """``class`` and ``cluster`` of all classes that the longest prefixes connect."""
    matches = classes.select("class", F.explode(_prefixes(DEPTH)).alias("prefix"))
    centres = matches.groupBy("prefix").agg(F.min("class").alias("centre"), F.count("*").alias("n"))
    candidates = matches.join(centres.filter("n > 1"), "prefix").select(
        F.col("class").alias("a"), F.col("centre").alias("b")
    )
    found = connected_components(candidates)
    return found.union(found.select("root", "root").distinct()).toDF("class", "cluster")


def _new_meetings(classes: DataFrame, clusters: DataFrame, depth: int, before: int) -> DataFrame:
    """Members of the trie nodes at ``depth`` that join what was apart at depth ``before``."""
    placed = classes.join(clusters, "class", "left").select(
        "class",
        F.coalesce("cluster", "class").alias("cluster"),
        _prefixes(depth).alias("prefixes"),
        _prefixes(before).alias("longer"),
    )
    matches = placed.select("class", "cluster", "longer", F.posexplode("prefixes").alias("tree", "node"))
    nodes = matches.groupBy("node").agg(
        F.min("cluster").alias("low_cluster"),
        F.max("cluster").alias("high_cluster"),
        F.min(F.col("longer")[F.col("tree")]).alias("low_prefix"),
        F.max(F.col("longer")[F.col("tree")]).alias("high_prefix"),
    )
    joining = nodes.filter("low_cluster != high_cluster and low_prefix != high_prefix").select("node")
    return (
        matches.select("class", "tree", "node")
        .join(joining, "node")
        .join(placed, "class")
        .join(classes.select("class", "copies", "first", "size"), "class")
        .select("node", "class", "copies", "first", "size", *NODE_COLUMNS)
    )


def _exact_links(documents: DataFrame, members: DataFrame) -> DataFrame:
    """``links`` (rows linked) and one spanning edge to ``root`` per class and pair of blocks."""
    blocks = members.groupBy("node").agg(
        F.ceil(F.greatest(F.sum("size") / BLOCK_SHINGLES, F.count("*") / BLOCK_TEXTS)).cast("int").alias("blocks")
    )
    placed = members.join(blocks, "node").select(
        "node",
        "class",
        "copies",
        "blocks",
        F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int").alias("block"),
        F.col("first.doc_id").alias("first_id"),
        F.col("first.digest").alias("first_digest"),
        *NODE_COLUMNS,
    )
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(
        placed,
        F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.xxhash64("text") == F.col("first_digest")),
    )
    # Every block meets every other one of its node once, and itself.
    pairs = (
        texts.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .select("node", "low", "high", "class", "copies", "block", "text", *NODE_COLUMNS)
    )
    small_batches(documents.sparkSession)
    return pairs.groupBy("node", "low", "high").applyInArrow(
        _compare, "class long, links long, root long, found array<long>"
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate links and components of all documents."""
    return near_duplicates(table(spark, tables_dir, "documents"))
