import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from glyphgram.llm import quality_classifier, quality_rules

#: Made-up prose and junk; no real text.
PROSE = "the of and to in a is that for on was with house river stone walks slowly under".split()


def prose(seed, n=300):
    words = random.Random(seed)
    return " ".join(words.choice(PROSE) for _ in range(n)).capitalize() + "."


def repeated_by_comparison(words):
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    marked = set()
    for i, run in enumerate(runs):
        if runs.count(run) > 1:
            marked |= set(range(i, i + 8))
    return len(marked)


@pytest.mark.parametrize("seed", range(30))
def test_repeated_words_equal_plain_comparison(seed):
    values = random.Random(seed)
    words = [values.choice("ab") for _ in range(values.randint(0, 80))]
    assert quality_rules.repeated_words(words) == repeated_by_comparison(words)


def test_distance_bounds():
    p, q = np.array([[1.0, 0.0]]), np.array([[0.0, 1.0]])
    assert quality_rules.jensen_shannon(p, q)[0] == 1
    assert quality_rules.jensen_shannon(p, p)[0] == 0


def test_rules_keep_prose_and_reject_junk(spark):
    rows = [(i, prose(i), "en") for i in range(60)]
    rows += [
        (100, None, None), (101, "", "en"), (102, "too short", "en"),
        (103, " ".join(f"w{i}### x{i}&&&" for i in range(300)), "en"),
        (104, "same words again " * 200, "en"),
        (105, "one\n\n \none\ntwo * three\none", None),
        (106, prose(1), "en"), (106, prose(1), "en"),
    ]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn(
        "n_words", F.lit("clash")
    )
    found = quality_rules.judge_quality(df).collect()
    assert len(found) == len(rows)
    by_id = {row["doc_id"]: row for row in found}
    assert all(by_id[i]["kept"] for i in [*range(60), 106])
    assert not any(by_id[i]["kept"] for i in range(100, 106))
    assert [by_id[i]["base_failed"] for i in range(100, 106)] == [True, True, True, False, True, True]
    assert by_id[105]["n_dup_lines"] == 2 and by_id[105]["n_symbols"] == 1
    assert by_id[105]["word_chars"] == 18 and by_id[100]["n_words"] == 0
    assert quality_rules.judge_quality(df.limit(0)).count() == 0


def test_rules_keep_labelled_good_documents(spark, data_root):
    tables = str(data_root / "sf0.01")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    found = quality_rules.document_quality(spark, tables).join(labels, "doc_id").toPandas()
    judged = found[~found.base_failed]
    assert judged[judged.quality == 1].kept.mean() > 0.99
    assert judged[judged.quality == 0].kept.mean() < 0.2


def test_classifier_separates_held_out_documents(spark, data_root):
    tables = str(data_root / "sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    found = quality_classifier.document_scores(spark, tables).join(labels, "doc_id")
    unseen = found.filter("held_out").toPandas()
    ranks, good = unseen.score.rank(), unseen.quality == 1
    n_good, n_bad = good.sum(), (~good).sum()
    area = (ranks[good].sum() - n_good * (n_good + 1) / 2) / (n_good * n_bad)
    assert area > 0.99
    assert ((unseen.predicted == 1) == good).mean() > 0.97


def test_classifier_defines_odd_rows(spark):
    rows = [(i, prose(i) if i % 2 else f"{i}$$$ " * 90, i % 2) for i in range(80)]
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality_classifier.train(df.drop("quality"), df.drop("text"))
    odd = spark.createDataFrame(
        [(1, None, 3.0), (1, "", 3.0), (None, "x", 3.0), (4, "long " * 50000, 3.0), (5, prose(999), 3.0)],
        "doc_id long, text string, score double",
    )
    scores = quality_classifier.score_texts(odd, model).collect()
    assert len(scores) == 5 and all(0 <= row["score"] <= 1 for row in scores)
    assert scores[0]["score"] == scores[1]["score"] and scores[4]["predicted"] == 1
    untrained = quality_classifier.train(df.drop("quality"), df.drop("text").limit(0))
    assert {r["score"] for r in quality_classifier.score_texts(odd, untrained).collect()} == {0.5}
    assert quality_classifier.score_texts(df.limit(0), model).count() == 0
