"""Reports, checks, held-out scoring and resumable training."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

import brute_force as bf
from glyphgram.plans import corpus_jobs, reports


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables_dir(request, data_root):
    return str(data_root / request.param)


def _manifest(tables_dir):
    return {r["file_path"]: r for r in pq.read_table(f"{tables_dir}/corpus_files.parquet").to_pylist()}


def _label(files, path):
    row = files.get(path)
    if row is None or row["corpus"] is None:
        return "unknown"
    return row["corpus"].strip().lower()


def _valid(raw):
    try:
        raw.decode("gbk")
        return True
    except UnicodeDecodeError:
        return False


def test_corpus_file_profile(spark, tables_dir):
    files = _manifest(tables_dir)
    per = defaultdict(list)
    for r in bf.distinct_lines(tables_dir):
        per[r["file_path"]].append(r)
    got = {r["file_path"]: r for r in reports.corpus_file_profile(spark, tables_dir).collect()}
    assert got.keys() == per.keys()
    for path, rows in per.items():
        g = got[path]
        assert g["corpus"] == _label(files, path)
        assert g["n_lines"] == len(rows)
        assert g["n_empty"] == sum(1 for r in rows if r["raw"] is not None and len(r["raw"]) == 0)
        assert g["n_bad"] == sum(1 for r in rows if r["raw"] is None or not _valid(r["raw"]))
        assert g["n_bytes"] == sum(len(r["raw"]) for r in rows if r["raw"] is not None)
        assert g["max_line_no"] == max(r["line_no"] for r in rows)
        assert g["first_ingested"].replace(tzinfo=None) == min(r["ingested_at"] for r in rows).replace(tzinfo=None)


def test_orphan_and_empty_files(spark, tables_dir):
    files = _manifest(tables_dir)
    lines = bf.distinct_lines(tables_dir)
    delivered = Counter(r["file_path"] for r in lines)
    expected = {p: ("no_lines", 0) for p in files if p not in delivered}
    expected.update({p: ("not_in_manifest", c) for p, c in delivered.items() if p not in files})
    got = {r["file_path"]: (r["status"], r["n_lines"]) for r in reports.orphan_and_empty_files(spark, tables_dir).collect()}
    assert got == expected


def test_late_lines_report(spark, tables_dir):
    files = _manifest(tables_dir)
    per = defaultdict(list)
    for r in bf.distinct_lines(tables_dir):
        if r["file_path"] in files:
            per[r["file_path"]].append(r["ingested_at"] - files[r["file_path"]]["written_at"])
    expected = {}
    for path, delays in per.items():
        late = sum(1 for d in delays if d > timedelta(hours=24))
        if late:
            expected[path] = (late, len(delays), math.floor(max(delays).total_seconds()))
    got = {
        r["file_path"]: (r["n_late"], r["n_lines"], r["max_delay_seconds"])
        for r in reports.late_lines_report(spark, tables_dir).collect()
    }
    assert got == expected


def test_char_inventory(spark, tables_dir):
    cnt, lines_with = Counter(), Counter()
    for r in bf.distinct_lines(tables_dir):
        text = bf.decode(r["raw"])
        if text is None:
            continue
        cnt.update(text)
        lines_with.update(set(text))
    got = {r["ch"]: r for r in reports.char_inventory(spark, tables_dir).collect()}
    assert got.keys() == cnt.keys()
    for ch, g in got.items():
        assert (g["code_point"], g["cnt"], g["n_lines"]) == (ord(ch), cnt[ch], lines_with[ch])
        cp = ord(ch)
        kind = (
            "hanzi" if 0x4E00 <= cp <= 0x9FFF else "letter" if ch.isascii() and ch.isalpha()
            else "space" if ch == " " else "digit" if ch in "0123456789" else "number_mark" if ch == "■" else "symbol"
        )
        assert g["kind"] == kind


def test_quarantine_report_by_file(spark, tables_dir):
    per = defaultdict(lambda: [0, 0, 0])
    for r in bf.distinct_lines(tables_dir):
        p = per[r["file_path"]]
        p[2] += 1
        if r["raw"] is None:
            p[1] += 1
        elif not _valid(r["raw"]):
            p[0] += 1
    expected = {k: (a, b, n, (a + b) / n) for k, (a, b, n) in per.items() if a + b > 0}
    got = {
        r["file_path"]: (r["n_invalid_gbk"], r["n_null_payload"], r["n_lines"], r["bad_share"])
        for r in reports.quarantine_report_by_file(spark, tables_dir).collect()
    }
    assert got == expected


def test_model_reports(spark, tables_dir):
    model = corpus_jobs.train_model_job(spark, tables_dir).collect()
    counts = bf.ngram_counts(bf.stitched(tables_dir))
    assert {r["ngram"] for r in model} == {g for g, c in counts.items() if c >= 3}
    size = {r["n"]: r for r in reports.model_size_by_order(spark, tables_dir).collect()}
    for n, g in size.items():
        rows = [r for r in model if r["n"] == n]
        assert g["n_rows"] == len(rows)
        assert g["n_with_backoff"] == sum(r["log10_backoff"] is not None for r in rows)
        assert g["n_floor"] == sum(r["log10_backoff"] == -6.0 for r in rows)
        assert g["n_null_log"] == sum(r["log10_prob"] is None for r in rows)
    best = {}
    for r in model:
        if r["n"] > 1:
            key = (-r["prob"], r["ngram"][-1])
            ctx = r["ngram"][:-1]
            if ctx not in best or key < best[ctx]:
                best[ctx] = key
    got = {r["context"]: (r["next_char"], r["prob"]) for r in reports.next_char_prediction(spark, tables_dir).collect()}
    assert got == {c: (k[1], -k[0]) for c, k in best.items()}


def _score(text, model, order=3):
    lp = {r["ngram"]: r["log10_prob"] for r in model}
    bo = {r["ngram"]: r["log10_backoff"] for r in model}

    def logp(h, c):
        v = lp.get(h + c)
        if v is not None:
            return v
        if not h:
            return None
        inner = logp(h[1:], c)
        return None if inner is None else (bo.get(h) or 0.0) + inner

    scored = oov = 0
    total = 0.0
    for i, c in enumerate(text):
        v = logp(text[max(0, i - order + 1) : i], c)
        if v is None:
            oov += 1
        else:
            scored += 1
            total += v
    return scored, oov, total


def test_documents_perplexity_scores_every_position(spark, data_root):
    import pyarrow.parquet as pq

    tables_dir = str(data_root / "sf0.001")
    from glyphgram.plans import reports as rp

    rows = rp.documents_perplexity(spark, tables_dir).collect()
    lengths = {
        r["doc_id"]: r["n"] for r in rp.document_pieces(
            spark.read.parquet(f"{tables_dir}/documents.parquet"), "two_class"
        ).selectExpr("doc_id", "length(piece) AS n").collect()
    }
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id").collect()
    assert {r["doc_id"] for r in rows} == {r["doc_id"] for r in documents}
    for r in rows:
        assert r["n_scored"] + r["n_oov"] == lengths.get(r["doc_id"], 0)
        assert (r["perplexity"] is None) == (r["n_scored"] == 0)
