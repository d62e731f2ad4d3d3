"""Reports and checks on the corpus, its manifest, counts and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glyphgram.functions.cleaning import TWO_CLASS
from glyphgram.functions.text import context_of
from glyphgram.operators.ngrams import (
    join_per_file,
    corpus_pieces,
    count_ngrams,
    document_pieces,
    extract_ngrams,
    file_lengths,
)
from glyphgram.operators.scoring import score_events, scoring_events, with_unscored
from glyphgram.plans.common import output_dir, source_of, stored, table
from glyphgram.plans.corpus_jobs import (
    corpus_counts,
    file_corpus_labels,
    label_blocks,
    lines_of,
)
from glyphgram.plans.training import model_from_counts, train_model
from glyphgram.session import enable_gbk
from glyphgram.sources import corpus as corpus_io
from glyphgram.sources import stage_tables as st

# Buckets per order for the first round of the top-k: each keeps its own
# top k, so no order's n-grams ever meet in one task.
TOP_K_BUCKETS = 256


def top_ngrams(counts: DataFrame, k: int = 20) -> DataFrame:
    """(n, rank, ngram, cnt): the k most frequent n-grams of each order, ties
    by ngram ascending.  A bucketed first round keeps k candidates per
    (order, hash bucket); only those meet in the final ranking."""
    order = [F.col("cnt").desc(), F.col("ngram").asc()]
    bucketed = counts.withColumn(
        "bucket", F.pmod(F.xxhash64("ngram"), F.lit(TOP_K_BUCKETS))
    ).withColumn("local_rank", F.row_number().over(Window.partitionBy("n", "bucket").orderBy(*order)))
    finalists = bucketed.where(F.col("local_rank") <= k)
    return (
        finalists.withColumn("rank", F.row_number().over(Window.partitionBy("n").orderBy(*order)))
        .where(F.col("rank") <= k)
        .select("n", F.col("rank").cast("int").alias("rank"), "ngram", "cnt")
    )


def top_ngrams_per_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_ngrams(corpus_counts(spark, tables_dir), 20)


def corpus_file_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    enable_gbk(spark)
    lines = corpus_io.dedupe_lines(lines_of(spark, tables_dir))
    bad = F.col("raw").isNull() | ~corpus_io.is_valid_gbk(F.col("raw"))
    per_file = lines.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.length("raw") == 0, F.lit(1))).alias("n_empty"),
        F.count(F.when(bad, F.lit(1))).alias("n_bad"),
        F.coalesce(F.sum(F.length("raw")), F.lit(0)).cast("long").alias("n_bytes"),
        F.max("line_no").alias("max_line_no"),
        F.min("ingested_at").alias("first_ingested"),
        F.max("ingested_at").alias("last_ingested"),
    )
    return per_file.join(file_corpus_labels(spark, tables_dir), "file_path", "left").select(
        "file_path",
        F.coalesce("corpus", F.lit("unknown")).alias("corpus"),
        "n_lines",
        "n_empty",
        "n_bad",
        "n_bytes",
        "max_line_no",
        "first_ingested",
        "last_ingested",
    )


def orphan_and_empty_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    manifest = table(spark, tables_dir, "corpus_files").select("file_path")
    delivered = (
        lines_of(spark, tables_dir)
        .groupBy("file_path")
        .agg(F.count_distinct("line_id").alias("n_lines"))
    )
    no_lines = manifest.join(delivered, "file_path", "left_anti").select(
        "file_path", F.lit("no_lines").alias("status"), F.lit(0).cast("long").alias("n_lines")
    )
    unlisted = delivered.join(manifest, "file_path", "left_anti").select(
        "file_path", F.lit("not_in_manifest").alias("status"), "n_lines"
    )
    return no_lines.unionByName(unlisted)


def late_lines_report(spark: SparkSession, tables_dir: str, threshold_hours: int = 24) -> DataFrame:
    """Files with lines that arrived more than ``threshold_hours`` after the
    file was written: late lines, all lines and the longest delay."""
    manifest = table(spark, tables_dir, "corpus_files").select("file_path", "written_at")
    lines = corpus_io.dedupe_lines(
        lines_of(spark, tables_dir).select("line_id", "file_path", "line_no", "ingested_at")
    )
    delay = F.unix_micros("ingested_at") - F.unix_micros("written_at")
    late = delay > F.lit(threshold_hours * 3600 * 1_000_000)
    per_file = join_per_file(lines, manifest).groupBy("file_path").agg(
        F.count(F.when(late, F.lit(1))).alias("n_late"),
        F.count(F.lit(1)).alias("n_lines"),
        F.max(F.floor(delay / F.lit(1_000_000))).cast("long").alias("max_delay_seconds"),
    )
    return per_file.where(F.col("n_late") > 0)


def char_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every character of the decoded corpus, its counts and its cleaning class."""
    text = corpus_io.decoded_lines(spark, lines_of(spark, tables_dir)).where(
        F.col("text").isNotNull()
    )
    chars = F.split(F.col("text"), "", -1)
    # Lines are distinct, so both numbers add up within each task, to one row per character.
    found = text.select(F.explode(chars).alias("ch"), F.lit(1).alias("k"), F.lit(0).alias("line")).unionByName(
        text.select(F.explode(F.array_distinct(chars)).alias("ch"), F.lit(0).alias("k"), F.lit(1).alias("line"))
    )
    code_point = F.ascii("ch")
    kind = (
        F.when(F.col("ch").rlike("^[\\x{4e00}-\\x{9fff}]$"), F.lit("hanzi"))
        .when(F.col("ch").rlike("^[A-Za-z]$"), F.lit("letter"))
        .when(F.col("ch") == " ", F.lit("space"))
        .when(F.col("ch").rlike("^[0-9]$"), F.lit("digit"))
        .when(F.col("ch") == "■", F.lit("number_mark"))
        .otherwise(F.lit("symbol"))
    )
    return (
        found.where(F.length("ch") == 1)
        .groupBy("ch")
        .agg(F.sum("k").cast("long").alias("cnt"), F.sum("line").cast("long").alias("n_lines"))
        .select("ch", code_point.alias("code_point"), "cnt", "n_lines", kind.alias("kind"))
    )


def quarantine_report_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    enable_gbk(spark)
    lines = corpus_io.dedupe_lines(lines_of(spark, tables_dir))
    null = F.col("raw").isNull()
    invalid = ~null & ~corpus_io.is_valid_gbk(F.col("raw"))
    per_file = lines.groupBy("file_path").agg(
        F.count(F.when(invalid, F.lit(1))).alias("n_invalid_gbk"),
        F.count(F.when(null, F.lit(1))).alias("n_null_payload"),
        F.count(F.lit(1)).alias("n_lines"),
    )
    return per_file.where((F.col("n_invalid_gbk") + F.col("n_null_payload")) > 0).select(
        "file_path",
        "n_invalid_gbk",
        "n_null_payload",
        "n_lines",
        ((F.col("n_invalid_gbk") + F.col("n_null_payload")) / F.col("n_lines")).alias("bad_share"),
    )


def count_total_invariant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of each order add up to the positions of the stitched files."""
    pieces = corpus_pieces(lines_of(spark, tables_dir), 3)
    counts = count_ngrams(pieces, 1, 3)
    lengths = file_lengths(pieces)
    expected = _expected_positions(lengths)
    totals = counts.groupBy("n").agg(
        F.sum("cnt").cast("long").alias("total_cnt"), F.count(F.lit(1)).alias("n_distinct")
    )
    return (
        expected.join(totals, "n", "left")
        .select(
            "n",
            F.coalesce("total_cnt", F.lit(0)).cast("long").alias("total_cnt"),
            "expected",
            F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct"),
        )
        .withColumn("ok", F.col("total_cnt") == F.col("expected"))
    )


def _expected_positions(lengths: DataFrame, orders=(1, 2, 3)) -> DataFrame:
    """(n, expected): sum over files of max(n_chars - n + 1, 0), one
    aggregation over the per-file lengths."""
    aggs = [
        F.coalesce(F.sum(F.greatest(F.col("n_chars") - n + 1, F.lit(0))), F.lit(0))
        .cast("long")
        .alias(f"e{n}")
        for n in orders
    ]
    wide = lengths.agg(*aggs)
    return wide.select(
        F.explode(
            F.array(*[F.struct(F.lit(n).cast("int").alias("n"), F.col(f"e{n}").alias("expected")) for n in orders])
        ).alias("x")
    ).select("x.n", "x.expected")


def merge_equals_whole(spark: SparkSession, tables_dir: str) -> DataFrame:
    pieces = corpus_pieces(lines_of(spark, tables_dir), 3)
    by_corpus = count_ngrams(
        label_blocks(pieces, file_corpus_labels(spark, tables_dir)), 1, 3, "corpus"
    )
    a = by_corpus.groupBy("ngram").agg(F.sum("cnt").cast("long").alias("cnt_a"))
    b = count_ngrams(pieces, 1, 3).select("ngram", F.col("cnt").alias("cnt_b"))
    both = a.join(b, "ngram", "full").select(
        F.length("ngram").cast("int").alias("n"),
        F.coalesce("cnt_a", F.lit(0)).alias("cnt_a"),
        F.col("cnt_b"),
    )
    return both.groupBy("n").agg(
        F.count("cnt_b").alias("n_ngrams"),
        F.coalesce(F.sum("cnt_b"), F.lit(0)).cast("long").alias("total_cnt"),
        F.count(F.when(F.col("cnt_a") != F.coalesce("cnt_b", F.lit(0)), F.lit(1))).alias(
            "n_mismatch"
        ),
    )


def _trained_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return train_model(
        spark,
        lines_of(spark, tables_dir),
        output_dir(spark, "train_model"),
        1,
        3,
        3,
        source=source_of(tables_dir, "corpus_lines"),
    )


def model_size_summary(model: DataFrame) -> DataFrame:
    return model.groupBy("n").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("log10_backoff").alias("n_with_backoff"),
        F.count(F.when(F.col("log10_backoff") == -6.0, F.lit(1))).alias("n_floor"),
        F.count(F.when(F.col("log10_prob").isNull(), F.lit(1))).alias("n_null_log"),
    )


def model_size_by_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model_size_summary(_trained_model(spark, tables_dir))


def most_probable_next(model: DataFrame) -> DataFrame:
    """(context, next_char, prob): the best continuation of each context.

    The highest probability wins, ties to the smallest character; rows with
    prob <= 0 still compete.  A context has at most one row per alphabet
    symbol, so one aggregation with partial merging suffices.
    """
    rows = model.where(F.col("n") > 1).select(
        context_of(F.col("ngram")).alias("context"),
        F.substring("ngram", -1, 1).alias("next_char"),
        "prob",
    )
    best = rows.groupBy("context").agg(
        F.min_by(F.struct("next_char", "prob"), F.struct(-F.col("prob"), F.col("next_char"))).alias(
            "best"
        )
    )
    return best.select("context", "best.next_char", "best.prob")


def next_char_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    return most_probable_next(_trained_model(spark, tables_dir))


def documents_ngram_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """N-gram counts, orders 1-3, of the shared documents table, two-class."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return count_ngrams(document_pieces(docs, TWO_CLASS), 1, 3)


def _stored_document_counts(spark: SparkSession, tables_dir: str, job: str) -> DataFrame:
    """Document counts stored once, so the smoothing branches read the
    stored table instead of recounting the documents."""
    path = f"{output_dir(spark, job)}/counts"
    st.write_table(documents_ngram_counts(spark, tables_dir), path, st.COUNTS)
    return st.read_table(spark, st.COUNTS, path)


def documents_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model_from_counts(_stored_document_counts(spark, tables_dir, "documents_model"), 1, 3, 3)


def documents_perplexity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, n_scored, n_oov, log10_sum, perplexity) of every document of
    the shared documents table under the orders 1-3 model trained on all of
    them.  Documents far above the typical perplexity are junk, foreign or
    machine text worth a look before training on them."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    pieces = document_pieces(docs, TWO_CLASS)
    counts = _stored_document_counts(spark, tables_dir, "documents_perplexity")
    model = model_from_counts(counts, 1, 3, 3)
    events = stored(scoring_events(pieces, 3, "doc_id"), "document_events")
    scored = score_events(events, model, 3, "doc_id")
    return with_unscored(docs.select("doc_id").distinct(), scored, "doc_id")


def document_ngram_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, n, ngram): every occurrence, orders 1-3, for statistics per document."""
    return extract_ngrams(table(spark, tables_dir, "documents"), 1, 3)
