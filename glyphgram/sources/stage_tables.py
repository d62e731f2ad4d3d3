"""Typed stage tables stored as Parquet, so work can resume at any stage."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from glyphgram.session import path_exists

COUNTS = "counts"
COC = "coc"
PROBS = "probs"
SUFFIX_PROBS = "suffix_probs"
BACKOFF = "backoff"
MODEL = "model"

SCHEMAS: dict[str, T.StructType] = {
    COUNTS: T.StructType(
        [
            T.StructField("n", T.IntegerType()),
            T.StructField("ngram", T.StringType()),
            T.StructField("cnt", T.LongType()),
        ]
    ),
    COC: T.StructType(
        [
            T.StructField("n", T.IntegerType()),
            T.StructField("r", T.LongType()),
            T.StructField("n_r", T.LongType()),
        ]
    ),
    PROBS: T.StructType(
        [
            T.StructField("n", T.IntegerType()),
            T.StructField("ngram", T.StringType()),
            T.StructField("cnt", T.LongType()),
            T.StructField("prob", T.DoubleType()),
        ]
    ),
    SUFFIX_PROBS: T.StructType(
        [
            T.StructField("n", T.IntegerType()),
            T.StructField("ngram", T.StringType()),
            T.StructField("prob", T.DoubleType()),
            T.StructField("suffix_prob", T.DoubleType()),
        ]
    ),
    BACKOFF: T.StructType(
        [
            T.StructField("context", T.StringType()),
            T.StructField("log10_backoff", T.DoubleType()),
        ]
    ),
    MODEL: T.StructType(
        [
            T.StructField("rev_ngram", T.StringType()),
            T.StructField("ngram", T.StringType()),
            T.StructField("n", T.IntegerType()),
            T.StructField("cnt", T.LongType()),
            T.StructField("prob", T.DoubleType()),
            T.StructField("log10_prob", T.DoubleType()),
            T.StructField("log10_backoff", T.DoubleType()),
        ]
    ),
}


def conform(df: DataFrame, kind: str) -> DataFrame:
    """Select and cast the columns of a stage table in their declared order."""
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in SCHEMAS[kind].fields])


def write_table(
    df: DataFrame,
    path: str,
    kind: str | None = None,
    compress: bool = True,
    num_files: int | None = None,
) -> None:
    """Store a stage table at ``path``, replacing earlier output there.

    With ``num_files`` the table is coalesced to that many files (no shuffle).
    """
    if kind is not None:
        df = conform(df, kind)
    if num_files is not None:
        df = df.coalesce(num_files)
    (
        df.write.mode("overwrite")
        .option("compression", "zstd" if compress else "none")
        .parquet(path)
    )


def read_table(spark: SparkSession, kind: str, *paths: str) -> DataFrame:
    """Scan stored stage tables of one kind, recursively, with the declared schema."""
    return (
        spark.read.schema(SCHEMAS[kind])
        .option("recursiveFileLookup", "true")
        .parquet(*paths)
    )


class StageStore:
    """Stage tables under one folder, each marked complete once fully written.

    A stage counts as complete only when its marker exists and records the
    same parameters; otherwise it is rebuilt from scratch, replacing any
    partial output.  Reruns after a stop therefore redo only missing stages.
    """

    def __init__(self, spark: SparkSession, root: str, params: dict, reuse: bool = True):
        self.spark = spark
        self.reuse = reuse
        self.root = root.rstrip("/")
        self.params = json.dumps(params, sort_keys=True)
        self.built: list[str] = []

    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def marker_path(self, name: str) -> str:
        return f"{self.root}/_complete/{name}"

    def is_complete(self, name: str) -> bool:
        if not self.reuse and name not in self.built:
            return False
        marker = self.marker_path(name)
        if not path_exists(self.spark, marker):
            return False
        rows = self.spark.read.text(marker).collect()
        return len(rows) == 1 and rows[0][0] == self.params

    def mark_complete(self, name: str) -> None:
        self._mark(name, self.params)

    def mark_incomplete(self, name: str) -> None:
        """Call before writing over a stage: its old marker no longer holds."""
        if path_exists(self.spark, self.marker_path(name)):
            self._mark(name, "incomplete")

    def _mark(self, name: str, state: str) -> None:
        self.spark.createDataFrame([(state,)], "value string").coalesce(1).write.mode(
            "overwrite"
        ).text(self.marker_path(name))

    def stage(self, name: str, kind: str, build) -> DataFrame:
        """Read stage ``name`` if complete, else build, store and mark it."""
        if not self.is_complete(name):
            self.mark_incomplete(name)
            write_table(build(), self.table_path(name), kind)
            self.mark_complete(name)
            self.built.append(name)
        return read_table(self.spark, kind, self.table_path(name))
