"""Held-out sweeps against plain versions, and tables without held-out text."""

import math
from collections import Counter

import pytest
from brute_force import ngram_counts, stitched
from pyspark.sql import functions as F

from glyphgram.operators.ngrams import document_pieces
from glyphgram.plans import reports, shard_jobs


@pytest.fixture(scope="module")
def tables(data_root):
    return str(data_root / "sf0.001")


def held_out_files(spark, tables):
    rows = spark.read.parquet(f"{tables}/corpus_files.parquet").collect()
    return {r["file_path"] for r in rows if r["written_at"].isoformat() >= "2026-06-01"}


def test_quantiles_are_within_their_rank(spark, tables):
    by_order = {}
    for row in shard_jobs.merged(spark, tables).collect():
        by_order.setdefault(row["n"], []).append(row["cnt"])
    rows = shard_jobs.approx_count_quantiles(spark, tables).collect()
    assert len(rows) == 4 * len(by_order)
    for row in rows:
        ordered = sorted(by_order[row["n"]])
        first = ordered.index(row["value"]) + 1
        last = first + ordered.count(row["value"]) - 1
        wanted, slack = row["q"] * len(ordered), 0.001 * len(ordered) + 1
        assert first - slack <= wanted <= last + slack


def test_ngrams_of_each_document(spark, tables):
    out = Counter(tuple(r) for r in reports.document_ngram_occurrences(spark, tables).where("doc_id < 20").collect())
    documents = spark.read.parquet(f"{tables}/documents.parquet").where("doc_id < 20")
    expected = Counter()
    for doc_id, text in document_pieces(documents).select("doc_id", "piece").collect():
        for n in (1, 2, 3):
            expected.update((doc_id, n, text[i : i + n]) for i in range(len(text) - n + 1))
    assert out == expected
