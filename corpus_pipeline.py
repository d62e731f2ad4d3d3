"""From raw documents to packed training sequences, in five stored stages.

Quality rules and a quality classifier reject bad documents, one document of
each group of near-duplicates stays, passages that still repeat are cut out,
and what is left is tokenized and packed.  Document ids are taken as unique;
rows that repeat an id are kept or rejected together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphgram.llm import jaccard_join, packing, quality_classifier, quality_rules, repeated_text
from glyphgram.llm.storage import stored
from glyphgram.plans.common import table


def _only_kept(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    kept = verdicts.filter("kept").select(F.col("doc_id").alias("kept_id"))
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return _only_kept(docs, quality_rules.judge_quality(docs))


def apply_quality_classifier(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    model = quality_classifier.train(docs, table(spark, tables_dir, "labels"))
    return quality_classifier.keep_good(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return _only_kept(docs, jaccard_join.near_duplicates(docs))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """A cut can split a character; what is left of it goes, too."""
    texts = repeated_text.remove_repeats(docs).withColumn(
        "text", F.when(F.col("n_removed") == 0, F.col("text")).otherwise(repeated_text.whole_characters("kept"))
    )
    if "n_chars" in docs.columns:
        texts = texts.withColumn("n_chars", F.length("text").cast("long"))
    return texts.select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return packing.packed_documents(docs)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", apply_quality_classifier),
    ("near-duplicate documents", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each reads what the last one stored."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline/{name.replace(' ', '_')}")
    return docs
