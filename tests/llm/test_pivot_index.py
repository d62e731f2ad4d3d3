import numpy as np
from pyspark.sql import functions as F

from glyphgram.llm import pivot_index


def plain_links(matrix):
    unit = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    return linked


def plain_components(linked):
    roots = np.arange(len(linked))
    for _ in roots:
        lowest = np.array([min(roots[i], roots[row].min(initial=len(roots))) for i, row in enumerate(linked)])
        if np.array_equal(lowest, roots):
            return roots
        roots = lowest
    return roots


def near_groups(seed=0, groups=40, most=12, size=24):
    values = np.random.default_rng(seed)
    rows = [
        centre + values.normal(size=size) * 0.12
        for centre in values.normal(size=(groups, size))
        for _ in range(values.integers(1, most))
    ]
    return np.array(rows)


def test_finds_links_and_no_others(spark, monkeypatch):
    monkeypatch.setattr(pivot_index, "BLOCK", 60)
    matrix = near_groups()
    linked = plain_links(matrix)
    df = spark.createDataFrame(
        [(i, row.tolist()) for i, row in enumerate(matrix)], "vec_id long, embedding array<double>"
    ).withColumn("row", F.lit("clash"))
    out = {r["vec_id"]: r for r in pivot_index.near_vectors(df).collect()}
    found = np.array([out[i]["n_links"] for i in range(len(matrix))])
    assert (found <= linked.sum(axis=1)).all()
    assert found.sum() >= 0.98 * linked.sum()
    same = [out[i]["component_id"] == root for i, root in enumerate(plain_components(linked))]
    assert np.mean(same) > 0.98


def test_finds_links_within_a_large_group(spark):
    values = np.random.default_rng(3)
    group = values.normal(size=64) + values.normal(size=(2000, 64)) * 0.1
    matrix = np.concatenate([group, values.normal(size=(4000, 64))])
    linked = plain_links(matrix).sum(axis=1)
    df = spark.createDataFrame(
        [(i, row.tolist()) for i, row in enumerate(matrix)], "vec_id long, embedding array<double>"
    )
    out = {r["vec_id"]: r["n_links"] for r in pivot_index.near_vectors(df).collect()}
    found = np.array([out[i] for i in range(len(matrix))])
    assert (found <= linked).all()
    assert found.sum() >= 0.98 * linked.sum() > 1_000_000


def test_copies_and_rare_lengths_link(spark):
    values = np.random.default_rng(8)
    common, near, rare = values.normal(size=64), values.normal(size=64) * 0.01, values.normal(size=8)
    rows = [common] * 3000 + [common + near] * 2 + [rare] * 2 + list(values.normal(size=(50, 64))) + [rare[:5]]
    df = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "vec_id long, embedding array<double>")
    out = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in pivot_index.near_vectors(df).collect()}
    assert all(out[i] == (3001, 0) for i in range(3002))
    assert out[3002] == out[3003] == (1, 3002)
    assert all(out[i] == (0, i) for i in range(3004, 3055))


def test_odd_vectors_link_with_nothing(spark):
    rows = [
        (0, [1.0, 2.0, 3.0]), (1, [2.0, 4.0, 6.0]), (2, None), (3, [0.0, 0.0, 0.0]),
        (4, [1.0, None, 3.0]), (5, [1.0, float("nan"), 3.0]), (6, [float("inf"), 2.0, 3.0]),
        (7, []), (8, [1.0, 2.0]), (1, [1.0, 2.0, 3.0]), (None, [1e-30, 2e-30, 3e-30]),
    ]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    out = sorted(
        ((r["vec_id"] is None, r["vec_id"] or 0, r["n_links"], r["component_id"]) for r in pivot_index.near_vectors(df).collect())
    )
    assert out == [
        (False, 0, 3, 0), (False, 1, 3, 0), (False, 1, 3, 0),
        *((False, k, 0, k) for k in range(2, 9)), (True, 0, 3, 0),
    ]
    assert pivot_index.near_vectors(df.limit(0)).count() == 0


def test_recall_on_the_embeddings_table(spark, data_root):
    tables = str(data_root / "sf0.1")
    rows = spark.read.parquet(f"{tables}/embeddings.parquet").orderBy("vec_id").collect()
    rows = [r for r in rows if r["embedding"] is not None]
    linked = plain_links(np.array([r["embedding"] for r in rows], dtype=np.float64))
    out = {r["vec_id"]: r["n_links"] for r in pivot_index.near_duplicate_vectors(spark, tables).collect()}
    found = np.array([out[r["vec_id"]] for r in rows])
    assert (found <= linked.sum(axis=1)).all()
    assert found.sum() >= 0.95 * linked.sum()
