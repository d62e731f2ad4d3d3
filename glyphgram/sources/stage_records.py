"""Import raw key/value records of stored stage files into typed tables.

Older stage files hold one record per row: a string key and a tab-separated
string value, read by position.  Each importer keeps the records whose value
has the expected shape and skips the rest.  An ``Observation`` passed as
``tally`` counts the records read and skipped (``n_records``, ``n_skipped``)
while the import runs; :func:`validation_summary` reports on all kinds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from glyphgram.functions.parsing import is_integer, is_number, tab_fields
from glyphgram.functions.text import order_of

KINDS = ("counts", "coc", "probs", "suffix_probs", "backoff", "model")


def _fields() -> Column:
    return tab_fields(F.col("rec_value"))


def _field(i: int) -> Column:
    return F.get(_fields(), i)


def _keep_counts() -> Column:
    return is_integer(F.col("rec_value"))


def _keep_coc() -> Column:
    key = F.split(F.col("rec_key"), "\t", -1)
    return (
        (F.size(key) == 2)
        & is_integer(F.get(key, 0))
        & F.get(key, 0).try_cast("int").isNotNull()
        & is_integer(F.get(key, 1))
        & is_integer(F.col("rec_value"))
    )


def _keep_probs() -> Column:
    return (
        F.col("rec_value").isNotNull()
        & (F.size(_fields()) == 2)
        & is_number(_field(0))
        & is_integer(_field(1))
    )


def _keep_suffix_probs() -> Column:
    return (
        F.col("rec_value").isNotNull()
        & (F.size(_fields()) == 2)
        & is_number(_field(0))
        & is_number(_field(1))
    )


def _keep_backoff() -> Column:
    return is_number(F.col("rec_value"))


def _keep_model() -> Column:
    size = F.size(_fields())
    return (
        F.col("rec_value").isNotNull()
        & size.isin(2, 3)
        & (is_number(_field(0)) | (_field(0) == F.lit("NaN")))
        & is_integer(_field(1))
        & ((size == 2) | is_number(_field(2)))
    )


KEEP_RULES = {
    "counts": _keep_counts,
    "coc": _keep_coc,
    "probs": _keep_probs,
    "suffix_probs": _keep_suffix_probs,
    "backoff": _keep_backoff,
    "model": _keep_model,
}


def _kept(records: DataFrame, kind: str, tally: Observation | None) -> DataFrame:
    fits = F.coalesce(KEEP_RULES[kind](), F.lit(False))
    judged = records.where(F.col("kind") == kind).withColumn("fits", fits)
    if tally is not None:
        judged = judged.observe(
            tally,
            F.count(F.lit(1)).alias("n_records"),
            F.count_if(~F.col("fits")).alias("n_skipped"),
        )
    return judged.where("fits")


def import_counts(records: DataFrame, tally: Observation | None = None) -> DataFrame:
    """(path, n, ngram, cnt) from ``counts`` records; the key is kept verbatim."""
    return _kept(records, "counts", tally).select(
        "path",
        order_of(F.col("rec_key")).alias("n"),
        F.col("rec_key").alias("ngram"),
        F.col("rec_value").cast("bigint").alias("cnt"),
    )


def import_coc(records: DataFrame, tally: Observation | None = None) -> DataFrame:
    """(path, n, r, n_r) from ``coc`` records keyed by ``n TAB r``."""
    key = F.split(F.col("rec_key"), "\t", -1)
    return _kept(records, "coc", tally).select(
        "path",
        F.get(key, 0).cast("int").alias("n"),
        F.get(key, 1).cast("bigint").alias("r"),
        F.col("rec_value").cast("bigint").alias("n_r"),
    )


def import_probs(records: DataFrame, tally: Observation | None = None) -> DataFrame:
    """(path, n, ngram, cnt, prob) from ``probs`` records valued ``prob TAB count``.

    Records without exactly two fields are skipped.
    """
    return _kept(records, "probs", tally).select(
        "path",
        order_of(F.col("rec_key")).alias("n"),
        F.col("rec_key").alias("ngram"),
        _field(1).cast("bigint").alias("cnt"),
        _field(0).cast("double").alias("prob"),
    )


def import_suffix_probs(records: DataFrame, tally: Observation | None = None) -> DataFrame:
    """(path, n, ngram, prob, suffix_prob) from ``suffix_probs`` records."""
    return _kept(records, "suffix_probs", tally).select(
        "path",
        order_of(F.col("rec_key")).alias("n"),
        F.col("rec_key").alias("ngram"),
        _field(0).cast("double").alias("prob"),
        _field(1).cast("double").alias("suffix_prob"),
    )


def import_backoff(records: DataFrame, tally: Observation | None = None) -> DataFrame:
    """(path, context, log10_backoff) from ``backoff`` records."""
    return _kept(records, "backoff", tally).select(
        "path",
        F.col("rec_key").alias("context"),
        F.col("rec_value").cast("double").alias("log10_backoff"),
    )


def import_model(records: DataFrame, tally: Observation | None = None) -> DataFrame:
    """(path, rev_ngram, ngram, n, cnt, log10_prob, log10_backoff) from ``model``
    records, whose key is the reversed n-gram; 'NaN' means no log probability."""
    size = F.size(_fields())
    return _kept(records, "model", tally).select(
        "path",
        F.col("rec_key").alias("rev_ngram"),
        F.reverse(F.col("rec_key")).alias("ngram"),
        order_of(F.col("rec_key")).alias("n"),
        _field(1).cast("bigint").alias("cnt"),
        F.when(_field(0) != F.lit("NaN"), _field(0).cast("double")).alias("log10_prob"),
        F.when(size == 3, _field(2).cast("double")).alias("log10_backoff"),
    )


IMPORTERS = {
    "counts": import_counts,
    "coc": import_coc,
    "probs": import_probs,
    "suffix_probs": import_suffix_probs,
    "backoff": import_backoff,
    "model": import_model,
}


def validation_summary(records: DataFrame) -> DataFrame:
    """Per kind: records, records kept by its importer, skipped, and distinct
    (path, rec_key, rec_value) rows with nulls equal to each other.

    Every kind is handled in one aggregation over one scan.
    """
    kept = F.lit(False)
    for kind, rule in KEEP_RULES.items():
        kept = F.when(F.col("kind") == kind, F.coalesce(rule(), F.lit(False))).otherwise(kept)
    return (
        records.select(
            "kind",
            kept.alias("kept"),
            F.struct("path", "rec_key", "rec_value").alias("rec"),
        )
        .groupBy("kind")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.count(F.when(F.col("kept"), F.lit(1))).alias("n_kept"),
            F.count_distinct("rec").alias("n_distinct"),
        )
        .select(
            "kind",
            "n_records",
            "n_kept",
            (F.col("n_records") - F.col("n_kept")).alias("n_skipped"),
            "n_distinct",
        )
    )
