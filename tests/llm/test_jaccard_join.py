import random

import numpy as np
from pyspark.sql import functions as F

from glyphgram.llm import jaccard_join
from glyphgram.llm.components import connected_components

#: Made-up vocabulary; no real text.
WORDS = [f"w{k}" for k in range(400)]


def plain_result(rows):
    """Links by comparing all pairs, components by repeated spreading."""

    def shingle_set(text):
        words = jaccard_join.WORD.findall(text or "")
        size = min(5, len(words))
        return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()

    sets = [shingle_set(text) for _, text in rows]
    linked = [
        [j for j in range(len(rows)) if j != i and sets[i] and len(sets[i] & sets[j]) * 10 >= 8 * len(sets[i] | sets[j])]
        for i in range(len(rows))
    ]
    component = [row[0] for row in rows]
    for _ in rows:
        component = [min([component[i], *(component[j] for j in linked[i])]) for i in range(len(rows))]
    return sorted((rows[i][0], len(linked[i]), component[i]) for i in range(len(rows)))


def near_copies(seed, groups, most):
    values = random.Random(seed)
    rows = []
    for _ in range(groups):
        words = [values.choice(WORDS) for _ in range(values.randint(40, 200))]
        for _ in range(values.randint(1, most)):
            own = list(words)
            for _ in range(values.randint(0, 5)):
                own[values.randrange(len(own))] = values.choice(WORDS)
            rows.append((len(rows), " ".join(own)))
    return rows


def found(df):
    return sorted(tuple(r) for r in df.select("doc_id", "n_links", "component_id").collect())


def test_links_equal_all_pairs_comparison(spark):
    rows = near_copies(1, 60, 12)
    rows += [(len(rows) + k, text) for k, text in enumerate(
        [None, "", " \n ", "one two", "one two", "one  two", "two one", "a b c d e", "long " * 30000]
    )]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("class", F.lit("clash"))
    assert found(jaccard_join.near_duplicates(df)) == plain_result(rows)
    assert jaccard_join.near_duplicates(df.limit(0)).count() == 0


def test_blocks_of_a_large_cluster_count_each_link_once(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 900)
    rows = near_copies(2, 3, 60)
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert found(jaccard_join.near_duplicates(df)) == plain_result(rows)


def test_blocks_of_many_short_texts_are_bounded(spark, monkeypatch):
    compare = jaccard_join._compare

    def bounded(group):
        assert group.num_rows < 4000, "too many texts for a matrix of texts by texts"
        return compare(group)

    monkeypatch.setattr(jaccard_join, "_compare", bounded)
    start = " ".join(WORDS[:19])
    rows = [(k, f"{start} end{k}") for k in range(5000)]  # any two share 15 of 17 shingles
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert found(jaccard_join.near_duplicates(df)) == [(k, 4999, 0) for k in range(5000)]


def test_repeated_and_null_ids_keep_their_rows(spark):
    text = " ".join(WORDS[:50])
    rows = [(1, text), (1, text), (None, text), (None, None), (2, "other words entirely here now")]
    out = jaccard_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    result = {(r["doc_id"], r["n_links"], r["component_id"], r["kept"]) for r in out.collect()}
    assert out.count() == 5
    assert result == {(1, 2, 1, True), (None, 2, 1, False), (None, 0, None, True), (2, 0, 2, True)}


def test_components_of_chains_and_stars(spark):
    values = np.random.default_rng(4)
    edges = [(k, k + 1) for k in range(0, 60)] + [(100, 100 + k) for k in range(1, 40)] + [(7, 7)]
    edges += [tuple(map(int, pair)) for pair in values.integers(200, 300, (40, 2))]
    got = dict(
        tuple(r) for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    root = {node: node for edge in edges for node in edge}
    for _ in root:
        for a, b in edges:
            root[a] = root[b] = min(root[a], root[b])
    assert got == {node: low for node, low in root.items() if node != low}


def test_prefixes_are_shortened_by_what_was_found():
    alike, at_threshold = np.zeros(jaccard_join.STEPS), np.zeros(jaccard_join.STEPS)
    alike[-1] = at_threshold[0] = 1_000_000
    assert jaccard_join.next_depth(alike, jaccard_join.DEPTH) == jaccard_join.DEPTH
    depth = jaccard_join.next_depth(at_threshold, jaccard_join.DEPTH)
    assert depth < jaccard_join.DEPTH
    assert jaccard_join.chance_to_meet(0.8, depth) >= jaccard_join.TARGET_RECALL
    assert jaccard_join.next_depth(at_threshold, depth) == depth


def test_pairs_that_only_short_prefixes_join_are_counted_once(spark, monkeypatch):
    # Most pairs are near the threshold, so that many meet only below short prefixes.
    depths = []
    choose = jaccard_join.next_depth

    def noted(found, depth):
        depths.append(choose(found, depth))
        return depths[-1]

    monkeypatch.setattr(jaccard_join, "next_depth", noted)
    values = random.Random(6)
    rows = []
    for _ in range(300):
        words = [values.choice(WORDS) for _ in range(100)]
        changed = list(words)
        for at in (20, 80):
            changed[at] = "changed"
        rows += [(len(rows), " ".join(words)), (len(rows) + 1, " ".join(changed))]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert found(jaccard_join.near_duplicates(df)) == plain_result(rows)
    assert min(depths) < jaccard_join.DEPTH
