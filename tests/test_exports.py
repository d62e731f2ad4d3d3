"""Sorted text exports, round trips and the upsertable merged table."""

import pytest

from glyphgram.plans import record_jobs, shard_jobs


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return str(data_root / "sf0.01")


def _sorted_by_key(rows, key):
    return sorted(rows, key=lambda r: r[key].encode("utf-8"))


def test_sort_model_job(spark, tables_dir):
    out = sorted(shard_jobs.sort_model_job(spark, tables_dir).collect(), key=lambda r: r["pos"])
    model = _sorted_by_key(shard_jobs.assemble_job(spark, tables_dir).collect(), "rev_ngram")
    assert [r["pos"] for r in out] == list(range(len(model)))
    assert [
        (r["rev_ngram"], r["log10_prob"], r["cnt"], r["log10_backoff"]) for r in out
    ] == [(m["rev_ngram"], m["log10_prob"], m["cnt"], m["log10_backoff"]) for m in model]


def test_sort_probs_and_backoff_jobs(spark, tables_dir):
    probs = shard_jobs.sort_probs_job(spark, tables_dir).collect()
    assert sorted(r["pos"] for r in probs) == list(range(len(probs)))
    keys = [r["rev_ngram"] for r in sorted(probs, key=lambda r: r["pos"])]
    assert keys == sorted(keys, key=lambda k: k.encode("utf-8"))
    stored = shard_jobs.probabilities_job(spark, tables_dir).collect()
    assert sorted(keys) == sorted(r["ngram"][::-1] for r in stored)
    backoff = shard_jobs.sort_backoff_job(spark, tables_dir).collect()
    weights = {r["context"][::-1]: r["log10_backoff"] for r in shard_jobs.backoff_job(spark, tables_dir).collect()}
    assert {r["rev_context"]: r["log10_backoff"] for r in backoff} == weights
    ordered = [r["rev_context"] for r in sorted(backoff, key=lambda r: r["pos"])]
    assert ordered == sorted(ordered, key=lambda k: k.encode("utf-8"))


def test_export_text_roundtrip(spark, tables_dir):
    back = shard_jobs.export_text_roundtrip(spark, tables_dir)
    model = shard_jobs.assemble_job(spark, tables_dir).select(*back.columns)
    assert back.exceptAll(model).count() == 0 and model.exceptAll(back).count() == 0


def test_stage_table_roundtrip_and_upsert(spark, tables_dir):
    merged = shard_jobs.merge_job(spark, tables_dir)
    for got in (
        shard_jobs.stage_table_roundtrip(spark, tables_dir),
        shard_jobs.merge_shard_upsert(spark, tables_dir),
    ):
        assert got.exceptAll(merged).count() == 0 and merged.exceptAll(got).count() == 0


def test_sort_imported_model(spark, tables_dir):
    out = sorted(record_jobs.sort_imported_model(spark, tables_dir).collect(), key=lambda r: r["pos"])
    imported = record_jobs.import_model_records(spark, tables_dir).collect()
    assert [r["pos"] for r in out] == list(range(len(imported)))
    keys = [r["rev_ngram"] for r in out]
    assert keys == sorted(keys, key=lambda k: k.encode("utf-8"))
    assert sorted((r["rev_ngram"], r["cnt"]) for r in out) == sorted((r["rev_ngram"], r["cnt"]) for r in imported)


def test_stage_records_validation(spark, tables_dir):
    from glyphgram.sources import stage_records as sr

    records = spark.read.parquet(f"{tables_dir}/stage_records.parquet")
    got = {r["kind"]: r for r in record_jobs.stage_records_validation(spark, tables_dir).collect()}
    importers = {
        "counts": sr.import_counts, "coc": sr.import_coc, "probs": sr.import_probs,
        "suffix_probs": sr.import_suffix_probs, "backoff": sr.import_backoff, "model": sr.import_model,
    }
    for kind, g in got.items():
        rows = records.where(records.kind == kind)
        assert g["n_records"] == rows.count()
        assert g["n_kept"] == importers[kind](records).count()
        assert g["n_skipped"] == g["n_records"] - g["n_kept"]
        assert g["n_distinct"] == rows.select("path", "rec_key", "rec_value").distinct().count()
