"""Jobs that resume training from raw records of stored stage files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from glyphgram.operators import backoff as bo
from glyphgram.operators import smoothing as sm
from glyphgram.plans.common import output_dir, table
from glyphgram.sources import stage_records as sr
from glyphgram.sources import stage_tables as st
from glyphgram.sources import text_export as tx


def records_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "stage_records")


def _stored_import(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    """Store the typed records of a kind and, beside them, how many were skipped."""
    out = output_dir(spark, f"import_{kind}")
    tally = Observation()
    typed = sr.IMPORTERS[kind](records_of(spark, tables_dir), tally)
    typed.write.option("compression", "zstd").parquet(f"{out}/records")
    seen = tally.get
    spark.createDataFrame(
        [(kind, seen["n_records"], seen["n_skipped"])], "kind string, n_records long, n_skipped long"
    ).coalesce(1).write.parquet(f"{out}/tally")
    return spark.read.schema(typed.schema).parquet(f"{out}/records")


def import_count_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored_import(spark, tables_dir, "counts")


def import_coc_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored_import(spark, tables_dir, "coc")


def import_prob_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored_import(spark, tables_dir, "probs")


def import_suffix_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored_import(spark, tables_dir, "suffix_probs")


def import_backoff_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored_import(spark, tables_dir, "backoff")


def import_model_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored_import(spark, tables_dir, "model")


def stage_records_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sr.validation_summary(records_of(spark, tables_dir))


def probs_from_stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smooth the imported count records (summed per n-gram), orders 1-5."""
    counts = (
        sr.import_counts(records_of(spark, tables_dir))
        .where(F.col("n").between(1, 5))
        .groupBy("ngram")
        .agg(F.sum("cnt").cast("long").alias("cnt"))
        .select(F.length("ngram").cast("int").alias("n"), "ngram", "cnt")
    )
    probs = sm.smoothed_probs(counts, None, 3)
    path = f"{output_dir(spark, 'probs_from_stage_counts')}/probs"
    st.write_table(probs, path, st.PROBS)
    return st.read_table(spark, st.PROBS, path)


def backoff_from_stage_suffix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Back-off weights from the imported suffix-probability records."""
    suffix = sr.import_suffix_probs(records_of(spark, tables_dir))
    weights = bo.backoff_weights(suffix, 1)
    path = f"{output_dir(spark, 'backoff_from_stage_suffix')}/backoff"
    st.write_table(weights, path, st.BACKOFF)
    return st.read_table(spark, st.BACKOFF, path)


def sort_imported_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the imported model records as sorted text; return the lines."""
    model = sr.import_model(records_of(spark, tables_dir))
    path = f"{output_dir(spark, 'sort_imported_model')}/model_text"
    tx.write_text(model, tx.model_line(model), "rev_ngram", path)
    return tx.parse_model_lines(tx.read_text_lines(spark, path)).select(
        "pos", "rev_ngram", "log10_prob", "cnt", "log10_backoff"
    )
