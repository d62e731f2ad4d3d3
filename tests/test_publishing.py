"""Publishing at fixed locations and the ARPA format."""

import pytest
from pyspark.sql import functions as F
from glyphgram.sources import stage_tables as st
from glyphgram.sources.arpa import read_arpa, write_arpa
from glyphgram.sources.published import FOLDERS, PublishedTable


def counts(spark, cnt):
    return spark.createDataFrame([(1, "a", cnt)], "n int, ngram string, cnt long")


def test_later_runs_replace_earlier_ones(spark, scratch_dir):
    place = f"{scratch_dir}/counts"
    assert PublishedTable(spark, place, st.COUNTS).read().count() == 0
    for run in range(7):
        PublishedTable(spark, place, st.COUNTS).publish(counts(spark, run))
        reader = PublishedTable(spark, place, st.COUNTS)
        assert [r["cnt"] for r in reader.read().collect()] == [run]
        assert len(reader.versions()) <= FOLDERS
    failing = counts(spark, 0).withColumn("cnt", F.raise_error(F.lit("stopped")).cast("long"))
    for _ in range(4):
        with pytest.raises(Exception, match="stopped"):
            PublishedTable(spark, place, st.COUNTS).publish(failing)
    assert PublishedTable(spark, place, st.COUNTS).read().first()["cnt"] == 6


def test_replaced_tables_of_a_run_are_removed(spark, scratch_dir):
    earlier = PublishedTable(spark, scratch_dir, st.COUNTS)
    earlier.publish(counts(spark, 1))
    later = PublishedTable(spark, scratch_dir, st.COUNTS)
    for cnt in (2, 3):
        later.publish(counts(spark, cnt))
    later.remove_replaced()
    assert later.versions() == [0, 2] and later.read().first()["cnt"] == 3


def test_arpa_file_text(spark, scratch_dir):
    rows = [(" ", " ", 1, -0.5, -0.25), ("a", "a", 1, -1.0, None), ("a ", " a", 2, -2.0, None)]
    model = spark.createDataFrame(rows, "rev_ngram string, ngram string, n int, log10_prob double, log10_backoff double")
    path = f"{scratch_dir}/model.arpa"
    write_arpa(model, path, 2)
    text = open(path, encoding="utf-8").read()
    assert text == (
        "\\data\\\nngram 1=2\nngram 2=1\n\n\\1-grams:\n-0.5\t<space>\t-0.25\n-1.0\ta\n\n"
        "\\2-grams:\n-2.0\t<space> a\n\n\\end\\\n"
    )
    with pytest.raises(FileExistsError):
        write_arpa(model, path, 2)
    for name, wrong in (("cut", text[:-7]), ("short", text.replace("-1.0\ta\n", ""))):
        with open(f"{scratch_dir}/{name}.arpa", "w", encoding="utf-8") as file:
            file.write(wrong)
        with pytest.raises(ValueError):
            read_arpa(spark, f"{scratch_dir}/{name}.arpa")
    write_arpa(model.limit(0), f"{scratch_dir}/empty.arpa", 2)
    assert read_arpa(spark, f"{scratch_dir}/empty.arpa").count() == 0
