"""ARPA files: the text format in which decoders load back-off models.

The file starts with ``\\data\\`` and the number of entries per order, followed by a
section per order and ``\\end\\``.  An entry holds the log10 probability, the tokens
separated by blanks and, if the n-gram is a context, its log10 back-off weight,
separated by tabs.  Tokens are characters; a blank is written ``<space>``.  Blank
lines end the header and each section.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphgram.session import file_system, path_exists
from glyphgram.sources.text_export import read_text_lines

SPACE = "<space>"
ENTRY = "n int, pos long, tokens string, log10_prob double, log10_backoff double"


def tokens_of(ngram) -> F.Column:
    characters = F.regexp_extract_all(ngram, F.lit("(?s)."), F.lit(0))
    return F.array_join(F.transform(characters, lambda c: F.when(c == " ", SPACE).otherwise(c)), " ")


def write_arpa(model: DataFrame, path: str, end: int) -> None:
    """Write a model table with orders 1 to ``end`` as one ARPA file at ``path``.

    Every row needs a log probability.  The file appears once it is complete; a
    file that is already there is left alone and raises FileExistsError.  Only the
    last step, which joins the sorted sections, runs in one task.  ``model`` is read
    twice, so store it first.
    """
    spark = model.sparkSession
    if path_exists(spark, path):
        raise FileExistsError(path)
    counts = dict(model.groupBy("n").count().collect())  # one row per order
    frame = [(0, 0, "\\data\\")]
    frame += [(0, n, f"ngram {n}={counts.get(n, 0)}") for n in range(1, end + 1)]
    frame += [(0, end + 1, "")]
    for n in range(1, end + 1):
        frame += [(n, 0, f"\\{n}-grams:"), (n, 2, "")]
    frame += [(end + 1, 0, "\\end\\")]
    entries = model.select(
        F.col("n").alias("section"),
        F.lit(1).alias("step"),
        "rev_ngram",
        F.concat_ws(
            "\t",
            F.coalesce(F.col("log10_prob").cast("string"), F.raise_error(F.lit("an n-gram has no log probability"))),
            tokens_of(F.col("ngram")),
            F.col("log10_backoff").cast("string"),
        ).alias("value"),
    )
    lines = spark.createDataFrame(frame, "section int, step int, value string")
    parts = f"{path}.parts-{uuid.uuid4().hex[:12]}"
    (
        entries.unionByName(lines.withColumn("rev_ngram", F.lit("")))
        .orderBy("section", "step", "rev_ngram")
        .select("value")
        .coalesce(1)
        .write.text(parts)
    )
    fs, folder = file_system(spark, parts)
    part = next(s.getPath() for s in fs.listStatus(folder) if s.getPath().getName().startswith("part-"))
    if not fs.rename(part, file_system(spark, path)[1]):
        raise OSError(f"cannot write {path}")
    fs.delete(folder, True)


def read_arpa(spark: SparkSession, path: str) -> DataFrame:
    """(n, pos, tokens, log10_prob, log10_backoff) of an ARPA file's entries.

    ``pos`` counts from 0 within each section.  A file that is cut off, or whose
    sections do not hold what the header says, raises ValueError.
    """
    lines = read_text_lines(spark, path)
    # Entries start with a number, so these are a few lines per order.
    frame = lines.where(F.col("value").rlike(r"^(\\|ngram |\s*$)")).orderBy("pos").collect()
    stated, starts, found, section = {}, {}, {}, None
    for row in frame:
        text = row["value"].strip()
        if section and section in starts and section not in found:
            found[section] = row["pos"] - starts[section]
        if text.startswith("ngram "):
            n, size = text[6:].split("=")
            stated[int(n)] = int(size)
        elif text.endswith("-grams:"):
            section = int(text[1 : -len("-grams:")])
            starts[section] = row["pos"] + 1
    if not frame or frame[-1]["value"].strip() != "\\end\\" or found != stated:
        raise ValueError(f"{path}: the header says {stated}, the sections hold {found}")
    if not starts:
        return spark.createDataFrame([], ENTRY)
    sections = spark.createDataFrame(
        [(n, start, start + found[n]) for n, start in starts.items()], "n int, first long, after long"
    )
    fields = F.split("value", "\t")
    return (
        lines.join(F.broadcast(sections), (F.col("pos") >= F.col("first")) & (F.col("pos") < F.col("after")))
        .select(
            "n",
            (F.col("pos") - F.col("first")).alias("pos"),
            F.get(fields, 1).alias("tokens"),
            F.get(fields, 0).cast("double").alias("log10_prob"),
            F.get(fields, 2).cast("double").alias("log10_backoff"),
        )
    )
