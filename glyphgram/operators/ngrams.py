"""Cleaning corpus lines, stitching them per file, and extracting n-grams.

A file's text is its cleaned lines joined in line order with no separator,
after which equal markers that meet at a join merge into one.  N-grams run
across line joins but never across files.

Counting and extraction never hold a file in one row or one task (only
:func:`stitched_texts`, whose output is whole files, does).  Lines are grouped in blocks of
``block_lines`` consecutive line numbers, and each block is processed on its
own: a line's share of the file text ("piece") only depends on the last
character of the line before it, and the n-grams starting in a piece only
need the next ``end - 1`` characters after it ("head").  Both cross block
borders through a per-block summary of a few characters, so a file holding a
tenth of the corpus spreads over as many tasks as it has blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glyphgram.functions.cleaning import (
    TWO_CLASS,
    Cleaner,
    clean_document,
    cleaner_for,
    markers_for,
)
from glyphgram.functions.text import (
    first_char,
    last_char,
    longest_slices,
    order_of,
)
from glyphgram.session import enable_gbk, input_partitions
from glyphgram.sources.corpus import decode_gbk

# Line numbers per block.  Blocks bound the window work per task; the
# per-block summaries (a few characters each) are what crosses blocks.
DEFAULT_BLOCK_LINES = 1 << 11


def with_block(lines: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    return lines.withColumn("blk", F.floor(F.col("line_no") / F.lit(block_lines)).cast("long"))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Deal raw text by ``keys`` over the cluster before it is cleaned.

    Cleaning and cutting cost far more than moving the raw text, and a file with
    few row groups would leave them to as many tasks.  The number of partitions
    follows the measured size unless ``spark.glyphgram.inputPartitions`` names it.
    """
    count = input_partitions(df.sparkSession)
    return df.repartition(*keys) if count is None else df.repartition(count, *keys)


def join_per_file(
    lines: DataFrame,
    per_file: DataFrame,
    how: str = "inner",
    block_lines: int = DEFAULT_BLOCK_LINES,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join line rows with a table keyed by ``file_path`` without shuffling
    the lines by file.

    The per-file table is first joined to the distinct (file, block) keys of
    the lines, a table far smaller than the lines; the lines then join that
    on (file_path, blk), a key that splits a huge file over many tasks.
    ``how`` is one of inner, left, left_semi or left_anti.  ``keys_from`` holds
    the same files and line numbers as ``lines``; give it where ``lines`` is the
    result of much work, which finding the keys would repeat.
    """
    keyed = lines if "blk" in lines.columns else with_block(lines, block_lines)
    source = keyed if keys_from is None else with_block(keys_from, block_lines)
    blocks = source.select("file_path", "blk").distinct()
    if how in ("left_semi", "left_anti"):
        kept = blocks.join(per_file.select("file_path"), "file_path", how)
        out = keyed.join(kept, ["file_path", "blk"], "left_semi")
    else:
        per_block = blocks.join(per_file, "file_path", "left" if how == "left" else "inner")
        out = keyed.join(per_block, ["file_path", "blk"])
    return out if "blk" in lines.columns else out.drop("blk")


def cleaned_lines(
    corpus_lines: DataFrame,
    profile: str | Cleaner = TWO_CLASS,
    block_lines: int = DEFAULT_BLOCK_LINES,
) -> DataFrame:
    """(file_path, line_no, blk, text): distinct lines, GBK-decoded and cleaned.

    Lines are decoded and cleaned where they are read, then hash-partitioned
    once by (file_path, blk).  Deduplication and every later window over a
    block reuse that partitioning, and the branches that summarise blocks
    read the same shuffle output, so the corpus is cleaned once and shuffled
    once on its way to the n-grams.
    """
    enable_gbk(corpus_lines.sparkSession)
    clean = cleaner_for(profile)
    return (
        with_block(spread(corpus_lines.select("file_path", "line_no", "raw"), "file_path", "line_no"), block_lines)
        # The same filters the block joins infer, so every branch of the
        # plan is identical up to the shuffle and Spark reuses its output.
        .where(
            F.col("raw").isNotNull() & F.col("file_path").isNotNull() & F.col("line_no").isNotNull()
        )
        .select("file_path", "line_no", "blk", clean(decode_gbk(F.col("raw"))).alias("text"))
        .repartition("file_path", "blk")
        .dropDuplicates(["file_path", "blk", "line_no"])
    )


def line_pieces(
    lines: DataFrame,
    end: int,
    markers: tuple[str, ...],
    with_offsets: bool = False,
) -> DataFrame:
    """Each non-empty line's piece of its file text and the head that follows.

    ``lines`` has (file_path, line_no, blk, text) with cleaned text.  Returns
    (file_path, line_no, blk, piece, file_start, head): ``file_start`` marks
    the piece that opens its file, and ``head`` holds up to ``end - 1``
    characters of the file text after the piece.  With ``with_offsets`` it
    also returns ``offset``, the piece's 0-based start in the file text.
    """
    in_block = Window.partitionBy("file_path", "blk").orderBy("line_no")
    by_block = Window.partitionBy("file_path").orderBy("blk")

    nonempty = lines.where(F.length("text") > 0)
    # Last character of each block's last line, and of the block before it.
    block_ends = (
        nonempty.groupBy("file_path", "blk")
        .agg(F.max_by(last_char(F.col("text")), F.col("line_no")).alias("blk_last"))
        .select(
            "file_path", "blk", F.lag("blk_last").over(by_block).alias("prev_blk_last")
        )
    )
    prev_last = F.coalesce(
        F.lag(last_char(F.col("text"))).over(in_block), F.col("prev_blk_last")
    )
    lead = first_char(F.col("text"))
    merges = lead.isin(*markers) & (lead == prev_last)
    pieces = (
        nonempty.join(block_ends, ["file_path", "blk"], "left")
        .select(
            "file_path",
            "line_no",
            "blk",
            F.when(merges, F.expr("substring(text, 2)")).otherwise(F.col("text")).alias("piece"),
            (
                F.lag(F.col("line_no")).over(in_block).isNull() & F.col("prev_blk_last").isNull()
            ).alias("file_start"),
        )
        .where(F.length("piece") > 0)
    )

    if with_offsets:
        before = in_block.rowsBetween(Window.unboundedPreceding, -1)
        pieces = pieces.withColumn(
            "local_offset", F.coalesce(F.sum(F.length("piece")).over(before), F.lit(0))
        )
        earlier_blocks = by_block.rowsBetween(Window.unboundedPreceding, -1)
        block_offsets = (
            pieces.groupBy("file_path", "blk")
            .agg(F.sum(F.length("piece")).alias("blk_chars"))
            .select(
                "file_path",
                "blk",
                F.coalesce(F.sum("blk_chars").over(earlier_blocks), F.lit(0)).alias(
                    "blk_offset"
                ),
            )
        )
        pieces = (
            pieces.join(block_offsets, ["file_path", "blk"], "left")
            .withColumn("offset", (F.col("blk_offset") + F.col("local_offset")).cast("long"))
            .drop("blk_offset", "local_offset")
        )

    k = end - 1
    if k <= 0:
        return pieces.withColumn("head", F.lit(""))

    # Every piece has at least one character, so the next k pieces always
    # cover k characters when they exist.
    following = [
        F.coalesce(F.lead(F.substring("piece", 1, k), i).over(in_block), F.lit(""))
        for i in range(1, k + 1)
    ]
    pieces = pieces.withColumn("local_head", F.substring(F.concat(*following), 1, k))
    first_in_block = pieces.withColumn("rn", F.row_number().over(in_block)).where("rn = 1")
    prefixes = first_in_block.select(
        "file_path", "blk", F.substring(F.concat("piece", "local_head"), 1, k).alias("blk_prefix")
    )
    after = [
        F.coalesce(F.lead("blk_prefix", i).over(by_block), F.lit("")) for i in range(1, k + 1)
    ]
    block_after = prefixes.select(
        "file_path", "blk", F.substring(F.concat(*after), 1, k).alias("after_blk")
    )
    return (
        pieces.join(block_after, ["file_path", "blk"], "left")
        .withColumn(
            "head",
            F.substring(F.concat("local_head", F.coalesce("after_blk", F.lit(""))), 1, k),
        )
        .drop("local_head", "after_blk")
    )


def corpus_pieces(
    corpus_lines: DataFrame,
    end: int,
    profile: str | Cleaner = TWO_CLASS,
    block_lines: int = DEFAULT_BLOCK_LINES,
    with_offsets: bool = False,
) -> DataFrame:
    """Pieces and heads of every file of a raw corpus line table."""
    return line_pieces(
        cleaned_lines(corpus_lines, profile, block_lines),
        end,
        markers_for(profile),
        with_offsets,
    )


def document_pieces(
    documents: DataFrame, profile: str | Cleaner = TWO_CLASS, keep: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """Each document cleaned as one text: (keep..., piece, head='')."""
    # Filter on the input: a filter on the cleaned column would be pushed
    # below the projection and run the whole regex chain twice.
    return (
        spread(documents.where(F.col("text").isNotNull()).select(*keep, "text"), *keep)
        .select(
            *keep,
            clean_document(F.col("text"), profile).alias("piece"),
            F.lit(True).alias("file_start"),
            F.lit("").alias("head"),
        )
    )


def ngram_stream(pieces: DataFrame, start: int, end: int, *keep: str) -> DataFrame:
    """One row per n-gram occurrence starting in a piece, orders start..end.

    One regex pass cuts the longest run (up to ``end``) at each position;
    its prefixes of orders start..end are the occurrences starting there.
    """
    text = F.concat(F.col("piece"), F.col("head"))
    slices = F.slice(longest_slices(text, end), F.lit(1), F.length("piece"))
    runs = pieces.select(*keep, F.explode(slices).alias("ngram"))
    if start == end:
        return runs.where(F.length("ngram") == end)
    return runs.select(*keep, F.explode(_prefixes("ngram", start, end)).alias("ngram")).where("ngram is not null")


def _prefixes(run: str, start: int, end: int) -> Column:
    """Array of the prefixes of orders start..end, null where the run is shorter."""
    return F.array(*[F.when(F.length(run) >= n, F.substring(run, 1, n)) for n in range(start, end + 1)])


def count_ngrams(pieces: DataFrame, start: int = 1, end: int = 3, *by: str) -> DataFrame:
    """(by..., n, ngram, cnt): occurrences of each n-gram of orders start..end.

    Each position contributes the longest n-gram (up to ``end``) starting
    there; those are counted first, with partial sums in every task, and the
    counts are then rolled up to their prefixes of orders start..end.  One
    regex pass and one hashed string per position replace one per order.
    """
    text = F.concat(F.col("piece"), F.col("head"))
    slices = F.slice(longest_slices(text, end), F.lit(1), F.length("piece"))
    per_slice = (
        pieces.select(*by, F.explode(slices).alias("slice"))
        .groupBy(*by, "slice")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    if start == end:
        whole = per_slice.where(F.length("slice") == end)
        return whole.select(*by, order_of(F.col("slice")).alias("n"), F.col("slice").alias("ngram"), "cnt")
    return (
        per_slice.select(*by, "cnt", F.explode(_prefixes("slice", start, end)).alias("ngram"))
        .where(F.col("ngram").isNotNull())
        .groupBy(*by, "ngram")
        .agg(F.sum("cnt").cast("long").alias("cnt"))
        .select(*by, order_of(F.col("ngram")).alias("n"), "ngram", "cnt")
    )


def ngram_positions(pieces: DataFrame, start: int = 1, end: int = 3) -> DataFrame:
    """(file_path, pos, n, ngram) for every occurrence; ``pieces`` needs offsets.

    As in :func:`ngram_stream`, one regex pass cuts the longest run at each
    position, and its prefixes are the n-grams that start there.
    """
    text = F.concat(F.col("piece"), F.col("head"))
    slices = F.slice(longest_slices(text, end), F.lit(1), F.length("piece"))
    runs = pieces.select("file_path", "offset", F.posexplode(slices).alias("i", "run"))
    orders = F.sequence(F.lit(start), F.least(F.lit(end), F.length("run")))
    return (
        runs.where(F.length("run") >= start)
        .select(
            "file_path",
            (F.col("offset") + F.col("i")).cast("long").alias("pos"),
            "run",
            F.explode(orders).alias("n"),
        )
        .select("file_path", "pos", "n", F.left("run", F.col("n")).alias("ngram"))
    )


def stitched_texts(pieces: DataFrame) -> DataFrame:
    """(file_path, text, n_chars): the whole stitched text of each file.

    The output itself holds a file in one row, so use it for inspection;
    the counting operators never build it.  Pieces are first joined per
    block, then the block texts per file.
    """
    per_block = pieces.groupBy("file_path", "blk").agg(
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct("line_no", "piece"))), lambda x: x["piece"]
            ),
            "",
        ).alias("blk_text")
    )
    return (
        per_block.groupBy("file_path")
        .agg(
            F.array_join(
                F.transform(
                    F.array_sort(F.collect_list(F.struct("blk", "blk_text"))),
                    lambda x: x["blk_text"],
                ),
                "",
            ).alias("text")
        )
        .select("file_path", "text", F.length("text").cast("long").alias("n_chars"))
    )


def file_lengths(pieces: DataFrame) -> DataFrame:
    """(file_path, n_chars) without building any file text."""
    return pieces.groupBy("file_path").agg(
        F.sum(F.length("piece")).cast("long").alias("n_chars")
    )


def extract_ngrams(
    documents: DataFrame, start: int = 1, end: int = 3, profile: str | Cleaner = TWO_CLASS
) -> DataFrame:
    """(doc_id, n, ngram): every n-gram occurrence of each cleaned document."""
    return ngram_stream(document_pieces(documents, profile), start, end, "doc_id").select(
        "doc_id", order_of(F.col("ngram")).alias("n"), "ngram"
    )


def extract_ngrams_across_lines(
    corpus_lines: DataFrame,
    start: int = 1,
    end: int = 3,
    profile: str | Cleaner = TWO_CLASS,
    block_lines: int = DEFAULT_BLOCK_LINES,
) -> DataFrame:
    """(file_path, n, ngram): every occurrence in the stitched files of a raw
    corpus line table, without ever holding a file in one row."""
    pieces = corpus_pieces(corpus_lines, end, profile, block_lines)
    return ngram_stream(pieces, start, end, "file_path").select(
        "file_path", order_of(F.col("ngram")).alias("n"), "ngram"
    )
