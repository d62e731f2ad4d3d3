"""Per-file arrival progress of a corpus line stream.

The stored progress table has one row per file: rows received, distinct
lines, highest line number and first and last arrival.  Each micro-batch
finds which of its line ids were seen before by a semi join of the stored
id log with the batch's ids; small batches are broadcast by measured size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from glyphgram.streaming.store import EpochLog, Generations

PROGRESS_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("n_received", T.LongType()),
        T.StructField("n_lines", T.LongType()),
        T.StructField("max_line_no", T.LongType()),
        T.StructField("first_ingested", T.TimestampType()),
        T.StructField("last_ingested", T.TimestampType()),
    ]
)
SEEN_SCHEMA = T.StructType([T.StructField("line_id", T.LongType())])


class FileProgressStream:
    def __init__(self, spark: SparkSession, out_dir: str):
        root = out_dir.rstrip("/")
        self.spark = spark
        self.progress = Generations(spark, f"{root}/progress", PROGRESS_SCHEMA)
        self.seen = EpochLog(spark, f"{root}/seen_lines", SEEN_SCHEMA)

    def table(self) -> DataFrame:
        """(file_path, n_lines, max_line_no, first_ingested, last_ingested, n_repeats)."""
        return self.progress.read().select(
            "file_path",
            "n_lines",
            "max_line_no",
            "first_ingested",
            "last_ingested",
            (F.col("n_received") - F.col("n_lines")).alias("n_repeats"),
        )

    def process(self, batch: DataFrame, epoch: int) -> None:
        if self.progress.is_committed(epoch):
            return
        rows = batch.select("line_id", "file_path", "line_no", "ingested_at").persist()
        ids = rows.select("line_id").distinct()
        seen_before = self.seen.read_before(epoch).join(ids, "line_id", "left_semi")
        fresh_ids = ids.join(seen_before, "line_id", "left_anti")
        fresh = rows.join(fresh_ids.withColumn("fresh", F.lit(True)), "line_id", "left")
        per_file = fresh.groupBy("file_path").agg(
            F.count(F.lit(1)).alias("b_received"),
            F.count_distinct(F.when(F.col("fresh"), F.col("line_id"))).alias("b_lines"),
            F.max("line_no").alias("b_max"),
            F.min("ingested_at").alias("b_first"),
            F.max("ingested_at").alias("b_last"),
        )
        current = self.progress.read(self.progress.latest(before=epoch))
        merged = current.join(per_file, "file_path", "full").select(
            "file_path",
            (F.coalesce("n_received", F.lit(0)) + F.coalesce("b_received", F.lit(0))).alias("n_received"),
            (F.coalesce("n_lines", F.lit(0)) + F.coalesce("b_lines", F.lit(0))).alias("n_lines"),
            F.greatest("max_line_no", "b_max").alias("max_line_no"),
            F.least("first_ingested", "b_first").alias("first_ingested"),
            F.greatest("last_ingested", "b_last").alias("last_ingested"),
        )
        self.seen.write(epoch, fresh_ids)
        self.progress.commit(epoch, merged)
        rows.unpersist()
