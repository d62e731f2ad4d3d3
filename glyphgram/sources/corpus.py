"""Corpus input: GBK lines as delivered, decoded, deduplicated and validated.

A corpus line table has one row per delivered line: ``line_id``,
``file_path``, ``line_no`` (position in the file), ``raw`` (GBK bytes without
the line break) and delivery metadata.  Deliveries may repeat; a line is
identified by ``line_id`` and equally by ``(file_path, line_no)``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glyphgram.session import enable_gbk, file_system

REPLACEMENT_CHAR = "�"

# Reasons a line is set aside by :func:`quarantine`.
NULL_PAYLOAD = "null_payload"
INVALID_GBK = "invalid_gbk"


def decode_gbk(raw: Column) -> Column:
    """GBK bytes to text; each malformed byte becomes one U+FFFD.

    One trailing carriage return (left by CRLF line breaks) is dropped.
    Needs :func:`glyphgram.session.enable_gbk` on the session.
    """
    return F.regexp_replace(F.decode(raw, "GBK"), "\\r\\z", "")


def is_valid_gbk(raw: Column) -> Column:
    """True when every byte starts or completes a GBK character.

    GBK cannot encode U+FFFD, so the replacement character in the decoded
    text marks exactly the bytes the decoder rejected.
    """
    return ~F.decode(raw, "GBK").contains(REPLACEMENT_CHAR)


def dedupe_lines(lines: DataFrame) -> DataFrame:
    """One row per ``line_id``; repeated deliveries are exact copies."""
    return lines.dropDuplicates(["line_id"])


def decoded_lines(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """(line_id, file_path, line_no, text) with one row per distinct line."""
    enable_gbk(spark)
    return dedupe_lines(lines.select("line_id", "file_path", "line_no", "raw")).select(
        "line_id", "file_path", "line_no", decode_gbk(F.col("raw")).alias("text")
    )


def quarantine(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Lines that cannot be decoded cleanly, with the reason.

    ``null_payload`` when the bytes were lost, ``invalid_gbk`` when some byte
    neither starts nor completes a GBK character.  Valid lines, empty ones
    included, do not appear.
    """
    enable_gbk(spark)
    reason = (
        F.when(F.col("raw").isNull(), F.lit(NULL_PAYLOAD))
        .when(~is_valid_gbk(F.col("raw")), F.lit(INVALID_GBK))
    )
    return (
        dedupe_lines(lines.select("line_id", "file_path", "line_no", "raw"))
        .select("line_id", "file_path", "line_no", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def valid_lines(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """The distinct lines that pass :func:`quarantine`, decoded."""
    enable_gbk(spark)
    return (
        dedupe_lines(lines.select("line_id", "file_path", "line_no", "raw"))
        .where(F.col("raw").isNotNull() & is_valid_gbk(F.col("raw")))
        .select("line_id", "file_path", "line_no", decode_gbk(F.col("raw")).alias("text"))
    )


def number_file_lines(rows: DataFrame) -> DataFrame:
    """Give each line read from text files its 0-based position in its file.

    ``rows`` must come straight from a file scan (no shuffle in between) with
    columns ``file_path``, ``block_start`` (the split's byte offset) and
    ``row_id`` (``monotonically_increasing_id()``).  Rows of one split are
    consecutive in one task, so a line's position is the number of lines in
    earlier splits of its file plus its index within its split.  Only one row
    per input split is aggregated and broadcast: Spark's driver already holds
    the list of splits, so that table is bounded by what it plans anyway.
    """
    splits = rows.groupBy("file_path", "block_start").agg(
        F.count(F.lit(1)).alias("split_lines"), F.min("row_id").alias("first_row_id")
    )
    earlier = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    splits = splits.withColumn(
        "split_offset", F.coalesce(F.sum("split_lines").over(earlier), F.lit(0)).cast("long")
    ).select("file_path", "block_start", "split_offset", "first_row_id")
    return (
        rows.join(F.broadcast(splits), ["file_path", "block_start"])
        .withColumn(
            "line_no", F.col("split_offset") + F.col("row_id") - F.col("first_row_id")
        )
        .drop("split_offset", "first_row_id", "row_id", "block_start")
    )


def read_corpus_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Read a folder tree of GBK text files: (file_path, line_no, raw).

    Lines end at LF, CR or CRLF.  GBK trail bytes never equal those, so the
    split is safe before decoding.  Large files are read in parallel splits;
    line numbers are rebuilt by :func:`number_file_lines`.
    """
    scanned = (
        spark.read.option("recursiveFileLookup", "true")
        .text(list(paths))
        .select(
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("row_id"),
            F.col("value").cast("binary").alias("raw"),
        )
    )
    return number_file_lines(scanned).select("file_path", "line_no", "raw")


def import_corpus_files(spark: SparkSession, root: str) -> DataFrame:
    """Decode all GBK text files below ``root``: (file_path, line_no, text).

    ``file_path`` is the file's path below ``root``, with a leading slash.
    """
    enable_gbk(spark)
    fs, folder = file_system(spark, root)
    # Scans report paths as URIs, in which some characters are escaped; local ones
    # come with one slash or three.
    prefix = re.sub("^file:/+", "file:/", fs.makeQualified(folder).toUri().toString().rstrip("/"))
    below = F.regexp_replace("file_path", "^file:/+", "file:/").substr(len(prefix) + 1, 1 << 30)
    return read_corpus_files(spark, root).select(
        F.url_decode(F.replace(below, F.lit("+"), F.lit("%2B"))).alias("file_path"),
        "line_no",
        decode_gbk(F.col("raw")).alias("text"),
    )


def with_dense_numbers(lines: DataFrame, block_lines: int = 1 << 11) -> DataFrame:
    """Number the rows of each file from 0 without gaps, by ``line_no``, then ``line_id``.

    Rows are counted by blocks of line numbers, so no task sorts a whole file.
    """
    keyed = lines.withColumn("blk", F.floor(F.col("line_no") / block_lines))
    in_block = Window.partitionBy("file_path", "blk").orderBy("line_no", "line_id")
    earlier = Window.partitionBy("file_path").orderBy("blk").rowsBetween(Window.unboundedPreceding, -1)
    sizes = keyed.groupBy("file_path", "blk").agg(F.count(F.lit(1)).alias("size"))
    starts = sizes.select("file_path", "blk", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start"))
    return (
        keyed.withColumn("place", F.row_number().over(in_block) - 1)
        .join(starts, ["file_path", "blk"])
        .withColumn("line_no", (F.col("start") + F.col("place")).cast("long"))
        .drop("blk", "place", "start")
    )


def differing_files(imported: DataFrame, expected: DataFrame) -> DataFrame:
    """(file_path, n_lines, n_expected) of the files whose numbered lines are not the same.

    Both tables have (file_path, line_no, text).  Files are compared by a checksum over
    numbers and texts; a file that one side lacks has no lines there.
    """

    def summary(lines: DataFrame, count: str) -> DataFrame:
        return lines.groupBy("file_path").agg(
            F.count(F.lit(1)).alias(count), F.bit_xor(F.xxhash64("line_no", "text")).alias(f"{count}_sum")
        )

    both = summary(imported, "n_lines").join(summary(expected, "n_expected"), "file_path", "full")
    return both.where(~F.col("n_lines_sum").eqNullSafe(F.col("n_expected_sum"))).select(
        "file_path",
        F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
        F.coalesce("n_expected", F.lit(0)).alias("n_expected"),
    )
