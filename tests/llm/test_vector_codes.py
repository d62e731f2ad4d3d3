import hashlib
import math
from collections import defaultdict

import numpy as np

from glyphgram.llm import vector_codes as vc


def plain_codes(rows):
    """The same compression by measuring every distance in every round.

    ``rows`` are (id, vector, label), vectors of one length divisible by four.
    """
    rows = [r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    rows.sort(key=lambda r: r[0])
    values = np.array([[math.floor(1024 * float(x)) for x in r[1]] for r in rows], dtype=np.int64)
    parts = np.split(values, 4, axis=1)
    books, codes = [part[:256].copy() for part in parts], []
    error = np.zeros(len(rows), dtype=np.int64)
    for step in range(5):
        codes = []
        for part, book in zip(parts, books, strict=True):
            apart = np.array([((book - row) ** 2).sum(axis=1) for row in part])
            code = apart.argmin(axis=1)
            codes.append(code)
            if step == 4:
                error += apart.min(axis=1)
                continue
            for entry in np.unique(code):
                book[entry] = part[code == entry].sum(axis=0) // (code == entry).sum()
    by_label = defaultdict(int)
    for row, e in zip(rows, error.tolist(), strict=True):
        by_label[row[2]] += e
    text = ",".join(str(x) for book in books for x in book.reshape(-1).tolist())
    digest = hashlib.sha256(text.encode()).hexdigest()
    return [
        (row[0], "".join(f"{code[i]:02x}" for code in codes), int(error[i]), by_label[row[2]], digest)
        for i, row in enumerate(rows)
    ]


def test_equals_plain_version_on_the_embeddings_table(spark, data_root):
    tables = str(data_root / "odd")
    rows = spark.read.parquet(f"{tables}/embeddings.parquet").collect()
    out = sorted(tuple(r) for r in vc.vector_codes(spark, tables).collect())
    assert out == sorted(plain_codes([(r["vec_id"], r["embedding"], r["label"]) for r in rows]))


def test_equals_plain_version_on_ties_and_groups(spark, monkeypatch):
    chance = np.random.default_rng(1)
    # Few distinct values, so that many distances tie; half of all rows lie in one group.
    vectors = np.concatenate([chance.integers(-3, 4, (400, 8)), np.tile(chance.integers(40, 42, (5, 8)), (80, 1))])
    rows = [(i, (v / 1024).tolist(), int(i % 3) or None) for i, v in enumerate(vectors[chance.permutation(800)])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    coded, books = vc.compress_vectors(df)
    expected = plain_codes(rows)
    assert vc.codebooks_digest(books) == expected[0][4]
    out = sorted((r["vec_id"], "".join(f"{c:02x}" for c in r["codes"]), r["error"]) for r in coded.collect())
    assert out == [row[:3] for row in expected]


def test_bounds_spare_measurements(monkeypatch):
    chance = np.random.default_rng(2)
    rows = np.floor(chance.normal(size=(2000, 4)) * 500)
    book = rows[:256].copy()
    groups = 256 // vc.GROUP
    state = [np.zeros(2000, int), np.zeros((2000, groups), np.float32), np.zeros((2000, groups), np.int8)]
    measured = []
    plain = vc.squared_distances
    monkeypatch.setattr(vc, "squared_distances", lambda r, e: measured.append(len(r) * len(e)) or plain(r, e))
    history = [book]
    for _ in range(4):
        measured.clear()
        codes, apart = vc.nearest_entries(rows, np.array(history), *state)
        exact = plain(rows, history[-1])
        assert (codes == exact.argmin(axis=1)).all() and (apart == exact.min(axis=1)).all()
        state[0] = codes
        history.append(history[-1] + np.floor(chance.normal(size=book.shape) * 3))
    assert sum(measured) < 0.7 * rows.shape[0] * 256


def test_odd_vectors(spark):
    rows = [
        (1, [0.5, 1.0], 1), (1, [0.5, 1.0], None), (None, [0.25] * 5, None), (2, [], 1), (3, None, 1),
        (4, [1.0, None], 1), (5, [float("nan")], 1), (6, [float("inf")], 2), (7, [3e30, 1.0], 2),
    ]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").selectExpr("*", "1 as codes")
    coded, books = vc.compress_vectors(df)
    out = sorted((r["vec_id"] or 0, r["error"]) for r in coded.collect())
    assert out == [(0, 0), (1, 0), (1, 0), (2, 0), (7, 0)] and books.shape == (4, 5, 2)
    coded, books = vc.compress_vectors(df.limit(0))
    assert coded.count() == 0 and books.shape[1] == 0
