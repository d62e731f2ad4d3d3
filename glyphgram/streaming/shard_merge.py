"""Merge count shards into a stored table as their rows stream in.

Spark's state store does the stateful work: repeated (shard, ngram) rows are
dropped by streaming deduplication, and the running sum per merged key is a
streaming aggregation in update mode.  Each micro-batch hands the keys whose
sum changed to ``foreachBatch``, which writes the next committed generation
of the stored table (old rows of other keys plus the updated rows).  The
stream checkpoint and the idempotent generations make restarts exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from glyphgram.functions.text import order_of
from glyphgram.operators.counts import unified_key
from glyphgram.sources.stage_tables import SCHEMAS
from glyphgram.streaming.store import Generations

SHARD_ROW_SCHEMA = T.StructType(
    [
        T.StructField("shard", T.StringType()),
        T.StructField("ngram", T.StringType()),
        T.StructField("cnt", T.LongType()),
    ]
)


def shard_row_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    return (
        spark.readStream.schema(SHARD_ROW_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )


def merged_updates(rows: DataFrame, start: int = 1, end: int = 5) -> DataFrame:
    """Streaming (ngram, cnt) running sums of unified keys, repeats dropped."""
    return (
        rows.where(order_of(F.col("ngram")).between(start, end))
        .dropDuplicates(["shard", "ngram"])
        .groupBy(unified_key(F.col("ngram")).alias("ngram"))
        .agg(F.sum("cnt").cast("long").alias("cnt"))
    )


class ShardMergeStream:
    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.table_store = Generations(spark, f"{out_dir.rstrip('/')}/merged", SCHEMAS["counts"])

    def table(self) -> DataFrame:
        return self.table_store.read()

    def process(self, updates: DataFrame, epoch: int) -> None:
        if self.table_store.is_committed(epoch):
            return
        current = self.table_store.read(self.table_store.latest(before=epoch))
        fresh = updates.select(order_of(F.col("ngram")).alias("n"), "ngram", "cnt")
        table = current.join(fresh.select("ngram"), "ngram", "left_anti").select(
            "n", "ngram", "cnt"
        ).unionByName(fresh)
        self.table_store.commit(epoch, table)
