import uuid

import pytest
from pyspark.sql import Observation, Row
from pyspark.sql import functions as F

from glyphgram.functions.parsing import is_integer, is_number
from glyphgram.plans.common import publish, published
from glyphgram.sources import stage_records, stage_tables


def test_numbers_hold_nothing_but_the_number(spark):
    df = spark.createDataFrame([("12",), ("12\n",), ("0.5\n",), ("0.5",)], "value string")
    assert [tuple(r) for r in df.select(is_integer(df["value"]), is_number(df["value"])).collect()] == [
        (True, True), (False, False), (False, False), (False, True)
    ]


def test_order_beyond_its_type_is_skipped(spark):
    rows = [Row(path="p", kind="coc", rec_key=key, rec_value="3") for key in ("99999999999\t1", "2\t1")]
    assert [tuple(r) for r in stage_records.import_coc(spark.createDataFrame(rows)).collect()] == [("p", 2, 1, 3)]


def test_stage_stopped_while_written_over_is_rebuilt(spark, scratch_dir):
    counts = spark.createDataFrame([(1, "a", 5)], "n int, ngram string, cnt long")
    first = stage_tables.StageStore(spark, scratch_dir, {"min_count": 3})
    first.stage("counts", stage_tables.COUNTS, lambda: counts)
    assert first.is_complete("counts")

    def stopped():
        raise RuntimeError("stopped")

    second = stage_tables.StageStore(spark, scratch_dir, {"min_count": 5})
    try:
        second.stage("counts", stage_tables.COUNTS, stopped)
    except RuntimeError:
        pass
    assert not stage_tables.StageStore(spark, scratch_dir, {"min_count": 3}).is_complete("counts")


def test_import_counts_what_it_skips(spark):
    rows = [("p", "counts", "a", "3"), ("p", "counts", "b", "x"), ("p", "counts", "c", None), ("p", "coc", "1", "x")]
    for chosen, expected in ((rows, (3, 2)), ([], (0, 0))):
        records = spark.createDataFrame(chosen, "path string, kind string, rec_key string, rec_value string")
        tally = Observation()
        stage_records.import_counts(records, tally).write.format("noop").mode("overwrite").save()
        assert (tally.get["n_records"], tally.get["n_skipped"]) == expected


def test_published_table_is_replaced_when_complete(spark):
    job = f"publish-{uuid.uuid4().hex}"

    def counts(cnt):
        return spark.createDataFrame([(1, "a", cnt)], "n int, ngram string, cnt long")

    assert published(spark, job, stage_tables.COUNTS).count() == 0
    first = publish(counts(1), job, stage_tables.COUNTS)
    publish(counts(2), job, stage_tables.COUNTS)
    failing = counts(3).withColumn("cnt", F.raise_error(F.lit("stopped")).cast("long"))
    with pytest.raises(Exception, match="stopped"):
        publish(failing, job, stage_tables.COUNTS)
    assert [r["cnt"] for r in published(spark, job, stage_tables.COUNTS).collect()] == [2]
    assert [r["cnt"] for r in first.collect()] == [1]
