"""Physical plans stay JVM-side, partitioned and free of cartesian products."""

import re

import pytest

from glyphgram.operators.ngrams import corpus_pieces, count_ngrams, document_pieces
from glyphgram.plans import corpus_jobs, reports, shard_jobs


def _executed(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString() + df._jdf.queryExecution().optimizedPlan().toString()


JOBS = [
    ("counts", lambda spark, d: count_ngrams(corpus_pieces(spark.read.parquet(f"{d}/corpus_lines.parquet"), 3), 1, 3)),
    ("probs", lambda spark, d: shard_jobs._probs(spark, d)),
    ("model", lambda spark, d: shard_jobs.assemble_job(spark, d)),
    ("documents", reports.documents_ngram_counts),
    ("top", reports.top_ngrams_per_order),
    ("late", reports.late_lines_report),
    ("by_corpus", lambda spark, d: count_ngrams(corpus_jobs.label_blocks(corpus_pieces(spark.read.parquet(f"{d}/corpus_lines.parquet"), 3), corpus_jobs.file_corpus_labels(spark, d)), 1, 3, "corpus")),
]


@pytest.mark.parametrize("name,job", JOBS, ids=[j[0] for j in JOBS])
def test_plan_shape(spark, data_root, name, job):
    plan = _plan(job(spark, str(data_root / "sf0.001")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SinglePartition" not in plan
    # Every window has a partition spec.
    for spec in re.findall(r"windowspecdefinition\(([^)]*)", plan):
        assert not spec.startswith("specifiedwindowframe"), spec


def test_corpus_is_scanned_once_and_pruned(spark, data_root):
    lines = spark.read.parquet(f"{data_root / 'sf0.001'}/corpus_lines.parquet")
    plan = _executed(count_ngrams(corpus_pieces(lines, 3), 1, 3))
    final = plan[plan.index("== Final Plan =="):plan.index("== Initial Plan ==")]
    assert final.count("FileScan parquet") == 1
    assert "ReadSchema: struct<file_path:string,line_no:bigint,raw:binary>" in final


def test_raw_text_is_dealt_out_before_it_is_cleaned(spark, data_root):
    """A file with one row group must not leave all cleaning to one task."""
    d = data_root / "sf0.001"
    documents = _plan(document_pieces(spark.read.parquet(f"{d}/documents.parquet")))
    assert re.search(r"Exchange hashpartitioning\(doc_id#\d+L?, \d+\), REPARTITION_BY_COL", documents)
    lines = _plan(corpus_pieces(spark.read.parquet(f"{d}/corpus_lines.parquet"), 3))
    assert re.search(r"Exchange hashpartitioning\(file_path#\d+, line_no#\d+L?, \d+\), REPARTITION_BY_COL", lines)


def test_characters_are_summed_before_they_are_shuffled(spark, data_root):
    plan = _plan(reports.char_inventory(spark, str(data_root / "sf0.001")))
    assert re.search(r"Exchange hashpartitioning\(ch#\d+, \d+\)", plan)
    assert not re.search(r"Exchange hashpartitioning\(ch#\d+, line_id", plan)
