"""Hand-worked cases for cleaning, smoothing, back-off, model and files."""

import math
import os
import re

import pytest
from pyspark.sql import functions as F

from glyphgram.functions.cleaning import (
    CLAUSE_PUNCTUATION,
    _all_but,
    clean_document,
    clean_three_class,
    clean_two_class,
)
from glyphgram.operators.backoff import (
    assemble_model,
    attach_suffix_probs,
    backoff_weights,
    sorted_model,
)
from glyphgram.operators.counts import merge_counts, merge_shards, unify_punctuation
from glyphgram.operators.ngrams import corpus_pieces, count_ngrams
from glyphgram.operators.smoothing import count_of_counts, katz_discounts, smoothed_probs
from glyphgram.sources.corpus import read_corpus_files
from glyphgram.sources.sequence_files import import_sequence_table

# Made-up lines, one per cleaning rule.
CLEANING = [
    ("我们/r 喜欢/v 北京/ns 。/w", "我们喜欢北京▲", "我们喜欢北京▲"),
    ("价格3.14元，共1,234,567件", "价格■元▲共■▲■件", "价格■元▲共■▲■件"),
    ("It cost 5. Then 6 7 8", "It cost ■ Then ■", "It cost ■ Then ■"),
    ("a, . b", "a▲ b", "a▲ b"),
    ("a,  .b", "a▲  ▲b", "a▲  ▲b"),
    ("and/or http://example.com", "andhttp▲le▲com", "andhttp▲●le▲com"),
    ("café über", "caf▲ber", "caf●ber"),
    ("他说：“好”！", "他说▲好▲", "他说▲●好●▲"),
    ("第１２章", "第▲章", "第●章"),
    ("a\tb", "a▲b", "a●b"),
    ("■▲●", "■▲", "■●"),
    ("x😀y", "x▲y", "x●y"),
    ("", "", ""),
]


def test_cleaning_profiles(spark):
    df = spark.createDataFrame([(a,) for a, _, _ in CLEANING] + [(None,)], "t string")
    rows = df.select("t", clean_two_class(F.col("t")).alias("two"), clean_three_class(F.col("t")).alias("three")).collect()
    expected = {a: (b, c) for a, b, c in CLEANING}
    for r in rows:
        if r["t"] is None:
            assert r["two"] is None and r["three"] is None
        else:
            assert (r["two"], r["three"]) == expected[r["t"]]


def test_symbols_are_masked_and_collapsed_in_one_pass(spark):
    df = spark.range(1).select(F.col("id").cast("string").alias("t"))
    for clean, passes in ((clean_two_class, 4), (clean_three_class, 5)):
        (name,) = df.select(clean(F.col("t"))).columns
        assert name.count("regexp_replace(") == passes


@pytest.mark.parametrize("kept", ["", CLAUSE_PUNCTUATION])
@pytest.mark.parametrize("breaks", [False, True])
def test_symbols_are_listed_and_complete(kept, breaks):
    """The class names what it matches, which is much faster than a negated one."""
    listed = _all_but(kept, breaks)
    assert "^" not in listed
    listed = re.compile(re.sub(r"\\x\{(\w+)\}", lambda m: f"\\U{int(m[1], 16):08x}", listed))
    negated = re.compile("[^一-鿿■a-zA-Z " + kept + ("\r\n" if breaks else "") + "]")
    assert all(bool(listed.match(chr(c))) == bool(negated.match(chr(c))) for c in range(0x110000))


def test_document_cleaning_merges_markers_at_line_breaks(spark):
    df = spark.createDataFrame([("a. \n.b",), ("ab1\n\n2\n3c",)], "t string")
    got = [r[0] for r in df.select(clean_document(F.col("t"))).collect()]
    assert got == ["a▲ ▲b", "ab■c"]


def test_long_marker_run_does_not_overflow(spark):
    df = spark.createDataFrame([("x" + "，" * 300_000 + "y",)], "t string")
    assert df.select(clean_two_class(F.col("t"))).first()[0] == "x▲y"


# Counts and histogram made up for the test, to reach every branch of the
# discount formulas; they come from no corpus.
F4_COUNTS = {
    "a": 20, "b": 16, "c": 12, "d": 2, "aa": 3, "ab": 10, "ac": 5, "ad": 2,
    "ba": 8, "bc": 8, "ca": 7, "cb": 2, "cd": 3,
}
F4_HIST = {1: 1000, 2: 400, 3: 200, 4: 120, 5: 80, 7: 40, 8: 25}


def _f4(spark):
    counts = spark.createDataFrame(
        [(len(g), g, c) for g, c in F4_COUNTS.items()], "n int, ngram string, cnt long"
    )
    unigram_hist = count_of_counts(counts.where("n = 1"))
    hist = unigram_hist.unionByName(
        spark.createDataFrame([(2, r, v) for r, v in F4_HIST.items()], "n int, r long, n_r long")
    )
    return counts, hist


def test_f4_discounts(spark):
    _, hist = _f4(spark)
    got = {r["r"]: (r["r_star"], r["discount"]) for r in katz_discounts(hist).where("n = 2").collect()}
    expected = {1: (0.8, 0.75), 2: (1.5, 0.6875), 3: (2.4, 0.75), 4: (10 / 3, 0.791667), 5: (3.0, 0.5), 7: (5.0, 0.642857)}
    assert got.keys() == expected.keys()
    for r, (rs, d) in expected.items():
        assert got[r][0] == pytest.approx(rs)
        assert got[r][1] == pytest.approx(d, abs=1e-6)


def test_f4_model(spark):
    counts, hist = _f4(spark)
    probs = smoothed_probs(counts, hist, 3)
    backoff = backoff_weights(attach_suffix_probs(probs, 1, 2), 1)
    model = sorted_model(assemble_model(probs, backoff, 3)).collect()
    expected = [
        ("a", 20, -0.397940, 0.817069),
        ("aa", 3, -0.948847, None),
        ("ab", 8, -0.301030, None),
        ("ac", 7, -0.425969, None),
        ("b", 16, -0.494850, -6.0),
        ("ba", 10, -0.301030, None),
        ("c", 12, -0.619789, -0.137173),
        ("ca", 5, -0.903090, None),
        ("cb", 8, -0.301030, None),
        ("dc", 3, -0.726999, None),
    ]
    assert [r["rev_ngram"] for r in model] == [e[0] for e in expected]
    for r, (_, cnt, lp, bo) in zip(model, expected):
        assert r["cnt"] == cnt
        assert r["log10_prob"] == pytest.approx(lp, abs=1e-6)
        if bo is None:
            assert r["log10_backoff"] is None
        else:
            assert r["log10_backoff"] == pytest.approx(bo, abs=1e-6)


@pytest.mark.parametrize(
    "hist,prob",
    [
        ({1: 16, 3: 10, 4: 3, 8: 1}, -0.1),
        ({1: 16, 3: 2, 4: 3, 8: 1}, 1.0),
        ({1: 16, 3: 10, 4: 6, 12: 1}, 0.3),
        ({1: 16, 3: 10, 8: 1}, 0.5),
        ({1: 16, 3: 10, 4: 6}, 0.4),
        ({1: 8, 3: 10, 4: 6, 8: 1}, 0.5),
        ({3: 10, 4: 6, 8: 1}, 0.5),
    ],
)
def test_f5_degenerate_histograms(spark, hist, prob):
    counts = spark.createDataFrame([(2, "ab", 3), (2, "ac", 3)], "n int, ngram string, cnt long")
    h = spark.createDataFrame([(2, r, v) for r, v in hist.items()], "n int, r long, n_r long")
    got = smoothed_probs(counts, h, 3).where("ngram = 'ab'").first()["prob"]
    assert got == pytest.approx(prob)
    model = assemble_model(smoothed_probs(counts, h, 3), backoff_weights(attach_suffix_probs(smoothed_probs(counts, h, 3), 1, 2)), 3)
    lp = model.where("ngram = 'ab'").first()["log10_prob"]
    assert (lp is None) == (prob <= 0)


def test_q9_mass_of_one_gets_the_floor(spark):
    rows = [(2, "x" + chr(ord("a") + i), 0.1, 0.0) for i in range(10)]
    suffix = spark.createDataFrame(rows, "n int, ngram string, prob double, suffix_prob double")
    total = 0.0
    for _ in range(10):
        total += 0.1
    assert total < 1.0
    assert backoff_weights(suffix).first()["log10_backoff"] == -6.0


def test_f3_merge_unify_histogram(spark):
    shard1 = [("s1", "a", 4), ("s1", "a▲", 2), ("s1", "a●", 1), ("s1", "▲●", 1), ("s1", "abc", 9)]
    shard2 = [("s2", "a", 1), ("s2", "a●", 3), ("s2", "●", 5)]
    shards = spark.createDataFrame(shard1 + shard2, "shard string, ngram string, cnt long")
    merged = merge_shards(shards, 1, 2, unify=True)
    assert {r["ngram"]: r["cnt"] for r in merged.collect()} == {"a": 5, "▲": 5, "a▲": 6, "▲▲": 1}
    coc = {(r["n"], r["r"], r["n_r"]) for r in count_of_counts(merged).collect()}
    assert coc == {(1, 5, 2), (2, 1, 1), (2, 6, 1)}
    union = merge_counts(
        shards.where("shard = 's1'").select("ngram", "cnt"), shards.where("shard = 's2'").select("ngram", "cnt")
    )
    assert {r["ngram"]: r["cnt"] for r in unify_punctuation(union.where("n <= 2")).collect()} == {
        "a": 5, "▲": 5, "a▲": 6, "▲▲": 1
    }


def test_f6_corpus_files(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/corpus/sub")
    # Made-up file: the last line holds a deliberately cut GBK character.
    with open(f"{scratch_dir}/corpus/sub/a.txt", "wb") as fh:
        fh.write("我们/r 北京\r\n中文\r".encode("gbk") + bytes([0x61, 0x81, 0x0A]))
    lines = read_corpus_files(spark, f"{scratch_dir}/corpus")
    from glyphgram.session import enable_gbk
    from glyphgram.sources.corpus import decode_gbk

    enable_gbk(spark)
    got = [(r["line_no"], r["t"]) for r in lines.select("line_no", decode_gbk(F.col("raw")).alias("t")).orderBy("line_no").collect()]
    assert got == [(0, "我们/r 北京"), (1, "中文"), (2, "a�")]


def test_f6_line_numbers_survive_split_files(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/big")
    texts = [f"第{i}行" for i in range(20000)]
    with open(f"{scratch_dir}/big/b.txt", "wb") as fh:
        fh.write("\n".join(texts).encode("gbk"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        lines = read_corpus_files(spark, f"{scratch_dir}/big")
        assert lines.rdd.getNumPartitions() > 1
        from glyphgram.sources.corpus import decode_gbk

        rows = lines.select("line_no", decode_gbk(F.col("raw")).alias("t")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((r["line_no"], r["t"]) for r in rows) == list(enumerate(texts))


def test_f6_sequence_file_import(spark, scratch_dir):
    path = f"{scratch_dir}/probs_seq"
    spark.sparkContext.parallelize([("ab", "0.5\t10"), ("ac", "0.125")]).saveAsSequenceFile(path)
    rows = import_sequence_table(spark, path, "probs").collect()
    assert [(r["n"], r["ngram"], r["cnt"], r["prob"]) for r in rows] == [(2, "ab", 10, 0.5)]


def test_f2_counting_across_lines(spark):
    cases = {"f1": ["aba", "bab"], "f2": ["a", "", "b", "c"], "f3": ["abc.", ".de"], "f4": ["abc", "d"]}
    rows, lid = [], 0
    for f, ls in cases.items():
        for i, t in enumerate(ls):
            rows.append((lid, f, i, t.encode("gbk")))
            lid += 1
    lines = spark.createDataFrame(rows, "line_id long, file_path string, line_no long, raw binary")
    for block_lines in (1, 2, 1000):
        got = {}
        for r in count_ngrams(corpus_pieces(lines, 3, block_lines=block_lines), 1, 3, "file_path").collect():
            got.setdefault(r["file_path"], {})[r["ngram"]] = r["cnt"]
        assert got["f1"] == {"a": 3, "b": 3, "ab": 3, "ba": 2, "aba": 2, "bab": 2}
        assert got["f2"] == {"a": 1, "b": 1, "c": 1, "ab": 1, "bc": 1, "abc": 1}
        assert got["f3"] == {g: 1 for g in ["a", "b", "c", "▲", "d", "e", "ab", "bc", "c▲", "▲d", "de", "abc", "bc▲", "c▲d", "▲de"]}
        assert got["f4"] == {g: 1 for g in ["a", "b", "c", "d", "ab", "bc", "cd", "abc", "bcd"]}
