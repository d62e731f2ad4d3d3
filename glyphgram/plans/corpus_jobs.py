"""Jobs over the raw corpus line table (and its manifest).

Each job takes the folder holding the input tables and returns its result
as a DataFrame; jobs that produce stage tables store them first and return
what was stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphgram.functions.cleaning import THREE_CLASS, TWO_CLASS, clean_three_class, clean_two_class
from glyphgram.operators.counts import unified_key
from glyphgram.operators.ngrams import (
    join_per_file,
    cleaned_lines,
    corpus_pieces,
    count_ngrams,
    ngram_positions,
    stitched_texts,
)
from glyphgram.operators.smoothing import count_of_counts
from glyphgram.plans.common import output_dir, publish, source_of, table
from glyphgram.plans.training import train_model
from glyphgram.session import enable_gbk
from glyphgram.sources import corpus as corpus_io
from glyphgram.sources import stage_tables as st


def lines_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "corpus_lines")


def read_corpus_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct lines decoded from GBK: (line_id, file_path, line_no, text)."""
    return corpus_io.decoded_lines(spark, lines_of(spark, tables_dir))


def decode_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the quarantined lines and the valid lines; return the quarantine."""
    lines = lines_of(spark, tables_dir)
    out = output_dir(spark, "decode_quarantine")
    st.write_table(corpus_io.quarantine(spark, lines), f"{out}/quarantine")
    st.write_table(corpus_io.valid_lines(spark, lines), f"{out}/valid_lines")
    return spark.read.parquet(f"{out}/quarantine")


def dedupe_corpus_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the corpus lines with each line_id once and return them."""
    out = f"{output_dir(spark, 'dedupe_corpus_lines')}/lines"
    st.write_table(corpus_io.dedupe_lines(lines_of(spark, tables_dir)), out)
    return spark.read.parquet(out)


def _normalized(spark: SparkSession, tables_dir: str, clean) -> DataFrame:
    enable_gbk(spark)
    return corpus_io.decoded_lines(spark, lines_of(spark, tables_dir)).select(
        "line_id", "file_path", "line_no", clean(F.col("text")).alias("text")
    )


def normalize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct line cleaned with the two-class profile."""
    return _normalized(spark, tables_dir, clean_two_class)


def normalize_lines_3class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct line cleaned with the three-class profile."""
    return _normalized(spark, tables_dir, clean_three_class)


def stitch_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(file_path, text, n_chars): each file's cleaned lines joined in order.

    Files whose non-null lines all clean to nothing get the empty text.
    """
    lines = cleaned_lines(lines_of(spark, tables_dir))
    texts = stitched_texts(corpus_pieces(lines_of(spark, tables_dir), 1))
    files = lines.select("file_path").distinct()
    return files.join(texts, "file_path", "left").select(
        "file_path",
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce("n_chars", F.lit(0)).cast("long").alias("n_chars"),
    )


def ngram_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(file_path, pos, n, ngram) of every n-gram occurrence, orders 1-3."""
    pieces = corpus_pieces(lines_of(spark, tables_dir), 3, with_offsets=True)
    return ngram_positions(pieces, 1, 3)


def corpus_counts(
    spark: SparkSession, tables_dir: str, start: int = 1, end: int = 3, profile: str = TWO_CLASS
) -> DataFrame:
    return count_ngrams(corpus_pieces(lines_of(spark, tables_dir), end, profile), start, end)


def count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count n-grams of orders 1-3 in the raw corpus and store the table."""
    return publish(corpus_counts(spark, tables_dir), "count_job", st.COUNTS)


def count_3class_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count orders 1-3 with the three-class profile and store the table."""
    counts = corpus_counts(spark, tables_dir, profile=THREE_CLASS)
    return publish(counts, "count_3class_job", st.COUNTS)


def corpus_count_of_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of the corpus n-gram counts, orders 1-3."""
    return count_of_counts(corpus_counts(spark, tables_dir))


def file_corpus_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(file_path, corpus) with the manifest label trimmed and lower-cased."""
    return table(spark, tables_dir, "corpus_files").select(
        "file_path", F.lower(F.trim(F.col("corpus"))).alias("corpus")
    )


def label_blocks(pieces: DataFrame, labels: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    """Attach each file's corpus label to its pieces, 'unknown' if none.

    Labels reach the pieces through their (file, block) keys, so the corpus
    is not reshuffled by file (which would put a huge file in one task).  With
    ``lines``, those the pieces come from, the keys are read there.
    """
    labelled = join_per_file(pieces, labels, "left", keys_from=lines)
    return labelled.withColumn("corpus", F.coalesce(F.col("corpus"), F.lit("unknown")))


def counts_by_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count orders 1-3 per corpus label and store one count table per corpus."""
    lines = lines_of(spark, tables_dir)
    pieces = label_blocks(corpus_pieces(lines, 3), file_corpus_labels(spark, tables_dir), lines)
    counts = count_ngrams(pieces, 1, 3, "corpus")
    out = f"{output_dir(spark, 'counts_by_corpus')}/counts"
    # Folder names lose blank and number-like labels, so the label is stored as a column, too.
    counts.withColumn("shard", F.col("corpus")).write.mode("overwrite").option(
        "compression", "zstd"
    ).partitionBy("shard").parquet(out)
    stored = spark.read.schema(counts.schema).option("recursiveFileLookup", "true").parquet(out)
    return stored.select("corpus", "n", "ngram", "cnt")


def train_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the orders 1-3 model (min count 3) from the raw corpus."""
    return train_model(
        spark,
        lines_of(spark, tables_dir),
        output_dir(spark, "train_model"),
        1,
        3,
        3,
        source=source_of(tables_dir, "corpus_lines"),
        resume=False,
    )


def resume_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train into a fixed folder, reusing any stage a previous run completed."""
    return train_model(
        spark,
        lines_of(spark, tables_dir),
        output_dir(spark, "resume_training", stable=True),
        1,
        3,
        3,
        source=source_of(tables_dir, "corpus_lines"),
    )


def three_class_vs_unified_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """N-grams whose two-class count differs from the unified three-class count."""
    a = corpus_counts(spark, tables_dir).select("ngram", F.col("cnt").alias("cnt_two_class"))
    b = (
        corpus_counts(spark, tables_dir, profile=THREE_CLASS)
        .groupBy(unified_key(F.col("ngram")).alias("ngram"))
        .agg(F.sum("cnt").cast("long").alias("cnt_unified"))
    )
    return (
        a.join(b, "ngram", "full")
        .select(
            "ngram",
            F.length("ngram").cast("int").alias("n"),
            F.coalesce("cnt_two_class", F.lit(0)).cast("long").alias("cnt_two_class"),
            F.coalesce("cnt_unified", F.lit(0)).cast("long").alias("cnt_unified"),
        )
        .where(F.col("cnt_two_class") != F.col("cnt_unified"))
    )
