"""A stored merged count table that shards can be upserted into.

The table lives in generations: ``gen=<k>`` folders each hold a complete
merged table, and a small ledger table lists the shards each generation
holds.  An upsert writes the next generation (old counts plus the new
shard's, summed by key) and then its ledger; readers take the newest
generation with a ledger, so a stop half-way never exposes a partial table.
A shard already in the ledger is skipped, which makes upserts idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glyphgram.operators.counts import merge_shards
from glyphgram.session import path_exists
from glyphgram.sources import stage_tables as st


class MergedTable:
    def __init__(self, spark: SparkSession, root: str, start: int = 1, end: int = 5):
        self.spark = spark
        self.root = root.rstrip("/")
        self.start, self.end = start, end

    def _gen_path(self, gen: int) -> str:
        return f"{self.root}/gen={gen:06d}"

    def _ledger_path(self, gen: int) -> str:
        return f"{self.root}/ledger/gen={gen:06d}"

    def current_generation(self) -> int | None:
        path = f"{self.root}/ledger"
        if not path_exists(self.spark, path):
            return None
        gens = [
            r[0]
            for r in self.spark.read.parquet(path).select("gen").distinct().collect()
        ]
        return max(gens) if gens else None

    def shards(self) -> set[str]:
        gen = self.current_generation()
        if gen is None:
            return set()
        return {
            r[0] for r in self.spark.read.parquet(self._ledger_path(gen)).select("shard").collect()
        }

    def read(self) -> DataFrame:
        gen = self.current_generation()
        if gen is None:
            return self.spark.createDataFrame([], st.SCHEMAS[st.COUNTS])
        return st.read_table(self.spark, st.COUNTS, self._gen_path(gen))

    def _commit(self, gen: int, table: DataFrame, shards: set[str]) -> None:
        st.write_table(table, self._gen_path(gen), st.COUNTS)
        ledger = self.spark.createDataFrame([(s,) for s in sorted(shards)], "shard string")
        ledger.coalesce(1).write.mode("overwrite").parquet(self._ledger_path(gen))

    def reset(self, shards: DataFrame) -> None:
        """Start a new generation holding exactly the given shards."""
        gen = self.current_generation()
        nxt = 0 if gen is None else gen + 1
        names = {r[0] for r in shards.select("shard").distinct().collect()}
        self._commit(nxt, merge_shards(shards, self.start, self.end, unify=True), names)

    def upsert(self, shards: DataFrame) -> bool:
        """Add the shards not yet held; False when all were held already."""
        held = self.shards()
        names = {r[0] for r in shards.select("shard").distinct().collect()}
        new = names - held
        if not new:
            return False
        rows = shards.where(F.col("shard").isin(sorted(new)))
        delta = merge_shards(rows, self.start, self.end, unify=True)
        combined = (
            self.read()
            .unionByName(delta)
            .groupBy("ngram")
            .agg(F.sum("cnt").cast("long").alias("cnt"))
            .select(F.length("ngram").cast("int").alias("n"), "ngram", "cnt")
        )
        gen = self.current_generation()
        self._commit(0 if gen is None else gen + 1, combined, held | new)
        return True
