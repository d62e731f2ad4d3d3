"""Jobs over count shards left by earlier counting runs.

The merged table (orders 1-5, ● rewritten to ▲, summed over shards) feeds the
histogram, smoothing, back-off and model stages, each stored as a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphgram.operators import backoff as bo
from glyphgram.operators import counts as co
from glyphgram.operators import smoothing as sm
from glyphgram.plans.common import output_dir, publish, published, table
from glyphgram.sources import stage_tables as st
from glyphgram.sources import text_export as tx

MERGE_START, MERGE_END = 1, 5
MIN_COUNT = 3


def shards_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "count_shards")


def merged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged counts of all shards, orders 1-5, markers unified."""
    return co.merge_shards(shards_of(spark, tables_dir), MERGE_START, MERGE_END, unify=True)


def _store(spark: SparkSession, df: DataFrame, job: str, kind: str) -> DataFrame:
    path = f"{output_dir(spark, job)}/{kind}"
    st.write_table(df, path, kind)
    return st.read_table(spark, kind, path)


def merge_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all shards and replace the merged table at its fixed location."""
    return publish(merged(spark, tables_dir), "merge_job", st.COUNTS)


def count_of_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of the merged counts for orders 1-3, stored."""
    coc = sm.count_of_counts(co.filter_orders(merged(spark, tables_dir), 1, 3))
    return _store(spark, coc, "count_of_counts_job", st.COC)


def stored_merged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged counts, stored and read back.

    Smoothing reads the counts in several branches (the context sums, the
    histogram, the discount map); reading a stored table there keeps the
    shard rows from being merged once per branch.
    """
    return _store(spark, merged(spark, tables_dir), "merged_counts", st.COUNTS)


def _probs(spark: SparkSession, tables_dir: str, clamp: bool = False) -> DataFrame:
    return sm.smoothed_probs(stored_merged(spark, tables_dir), None, MIN_COUNT, clamp)


def probabilities_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _store(spark, _probs(spark, tables_dir), "probabilities_job", st.PROBS)


def _stored_suffix(spark: SparkSession, probs: DataFrame) -> DataFrame:
    suffix = bo.attach_suffix_probs(probs, MERGE_START, MERGE_END)
    return _store(spark, suffix, "suffix_join_job", st.SUFFIX_PROBS)


def _stored_backoff(spark: SparkSession, suffix: DataFrame) -> DataFrame:
    return _store(spark, bo.backoff_weights(suffix, 1), "backoff_job", st.BACKOFF)


def suffix_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored_suffix(spark, probabilities_job(spark, tables_dir))


def backoff_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored_backoff(spark, suffix_join_job(spark, tables_dir))


def _stored_model(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(probs, back-off, model), each stored once and read back."""
    probs = probabilities_job(spark, tables_dir)
    backoff = _stored_backoff(spark, _stored_suffix(spark, probs))
    model = _store(spark, bo.assemble_model(probs, backoff, MIN_COUNT), "assemble_job", st.MODEL)
    return probs, backoff, model


def assemble_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stored_model(spark, tables_dir)[2]


def sort_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the model as sorted text and return the lines as written."""
    model = assemble_job(spark, tables_dir)
    path = f"{output_dir(spark, 'sort_model_job')}/model_text"
    tx.write_text(model, tx.model_line(model), "rev_ngram", path)
    return tx.parse_model_lines(tx.read_text_lines(spark, path)).select(
        "pos", "rev_ngram", "log10_prob", "cnt", "log10_backoff"
    )


def sort_probs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    probs = probabilities_job(spark, tables_dir)
    rows = probs.select(
        F.reverse("ngram").alias("rev_ngram"), bo.log10_prob(F.col("prob")).alias("log10_prob"), "cnt"
    )
    path = f"{output_dir(spark, 'sort_probs_job')}/probs_text"
    tx.write_text(rows, tx.probs_line(rows), "rev_ngram", path)
    return tx.parse_probs_lines(tx.read_text_lines(spark, path))


def sort_backoff_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    backoff = backoff_job(spark, tables_dir)
    rows = backoff.select(F.reverse("context").alias("rev_context"), "log10_backoff")
    path = f"{output_dir(spark, 'sort_backoff_job')}/backoff_text"
    tx.write_text(rows, tx.backoff_line(rows), "rev_context", path)
    return tx.parse_backoff_lines(tx.read_text_lines(spark, path))


def export_text_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model export parsed back: (rev_ngram, ngram, cnt, log10_prob, log10_backoff)."""
    model = assemble_job(spark, tables_dir)
    path = f"{output_dir(spark, 'export_text_roundtrip')}/model_text"
    tx.write_text(model, tx.model_line(model), "rev_ngram", path)
    return tx.parse_model_lines(tx.read_text_lines(spark, path)).select(
        "rev_ngram", "ngram", "cnt", "log10_prob", "log10_backoff"
    )


def stage_table_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the stored table of merged counts and read it back by its schema."""
    publish(merged(spark, tables_dir), "stage_table_roundtrip", st.COUNTS)
    return published(spark, "stage_table_roundtrip", st.COUNTS)


def conditional_probs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sm.conditional_probs(merged(spark, tables_dir))


def good_turing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sm.good_turing_counts(stored_merged(spark, tables_dir))


def katz_discounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sm.katz_discounts(sm.count_of_counts(merged(spark, tables_dir)))


def smoothed_probs_clamped(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _probs(spark, tables_dir, clamp=True)


def histogram_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(n, r) for r in 1..12 missing from the order's histogram."""
    coc = sm.count_of_counts(stored_merged(spark, tables_dir))
    orders = coc.select("n").distinct()
    buckets = orders.select(
        "n", F.explode(F.sequence(F.lit(1).cast("long"), F.lit(12).cast("long"))).alias("r")
    )
    return buckets.join(coc.select("n", "r"), ["n", "r"], "left_anti")


def filter_orders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard rows of orders 2-4, repeats kept."""
    shards = shards_of(spark, tables_dir).select(
        "shard", F.length("ngram").cast("int").alias("n"), "ngram", "cnt"
    )
    return co.filter_orders(shards, 2, 4)


def merge_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All shards summed by exact key, no order filter, markers kept."""
    return co.merge_shards(shards_of(spark, tables_dir))


def unify_punctuation_job(spark: SparkSession, tables_dir: str, shard: str = "run000_3_3class") -> DataFrame:
    """One three-class shard with ● rewritten to ▲ and collisions summed."""
    rows = shards_of(spark, tables_dir).where(F.col("shard") == shard)
    return co.merge_shards(rows, unify=True)


def prune_min_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return co.prune_min_count(merged(spark, tables_dir), MIN_COUNT)


def nonpositive_prob_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    probs = _probs(spark, tables_dir)
    return probs.groupBy("n").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("prob") <= 0, F.lit(1))).alias("n_nonpositive"),
        F.min("prob").alias("min_prob"),
        F.count(F.when(F.col("prob") == 1.0, F.lit(1))).alias("n_capped"),
    )


def shard_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order, how many n-grams occur in 1, 2, ... shards."""
    per_ngram = (
        shards_of(spark, tables_dir)
        .select("ngram", "shard")
        .groupBy("ngram")
        .agg(F.count_distinct("shard").alias("n_shards"))
    )
    return per_ngram.groupBy(F.length("ngram").cast("int").alias("n"), "n_shards").agg(
        F.count(F.lit(1)).alias("n_ngrams")
    )


def mle_sum_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    cp = sm.conditional_probs(merged(spark, tables_dir))
    return cp.groupBy("n", "context").agg(
        F.count(F.lit(1)).alias("n_continuations"), F.sum("mle").alias("mle_sum")
    )


QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_count_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of merged counts per order (rank error 1e-4)."""
    q = merged(spark, tables_dir).groupBy("n").agg(
        F.percentile_approx("cnt", list(QUANTILES), 10000).alias("values")
    )
    return q.select(
        "n",
        F.posexplode("values").alias("i", "value"),
    ).select(
        "n",
        F.element_at(F.array(*[F.lit(x) for x in QUANTILES]), F.col("i") + 1).alias("q"),
        F.col("value").cast("long").alias("value"),
    )


def merge_shard_upsert(spark: SparkSession, tables_dir: str, shard: str = "run000_1") -> DataFrame:
    """Build the merged table without one shard, then upsert that shard twice.

    The second upsert is a no-op because the table records which shards it
    holds.
    """
    from glyphgram.plans.upsert import MergedTable

    shards = shards_of(spark, tables_dir)
    root = output_dir(spark, "merge_shard_upsert")
    store = MergedTable(spark, root, MERGE_START, MERGE_END)
    store.reset(shards.where(F.col("shard") != shard))
    store.upsert(shards.where(F.col("shard") == shard))
    store.upsert(shards.where(F.col("shard") == shard))
    return store.read()
