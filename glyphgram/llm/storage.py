"""Helpers shared by the operators: stored intermediate tables and Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from glyphgram.plans.common import output_dir

BYTES_PER_BATCH = 8 << 20

#: How to drop what operators keep in this Python worker, and the module it works for.
_releases: list[Callable[[], None]] = []
_working_for: list[str] = []


def kept_for_operator(cache):
    """Mark a large cache, a cached function or a dictionary, as one operator's own.

    Spark reuses Python workers for as long as the session lasts.  What one operator
    keeps there would take memory from all later ones, so it is dropped when the
    worker turns to another operator's module.
    """
    _releases.append(cache.clear if isinstance(cache, dict) else cache.cache_clear)
    return cache


def work_for(module: str) -> None:
    """Drop what other operators kept in this worker."""
    if _working_for != [module]:
        for release in _releases:
            release()
        _working_for[:] = [module]


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the cluster's shared folder and read it back.

    This cuts the lineage, so a lost executor costs a reread instead of a
    recomputation, and several consumers share one computation.
    """
    path = output_dir(df.sparkSession, f"llm/{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_batches(spark: SparkSession) -> None:
    """Bound the Arrow batches that Python receives by bytes.

    Rows can hold very long texts; the default of 10,000 rows per batch alone
    would let a single batch outgrow a worker's memory.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BYTES_PER_BATCH))


def map_batches(
    df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str
) -> DataFrame:
    """Apply a batch-to-batch function to every Arrow batch of ``df``."""
    small_batches(df.sparkSession)
    module = function.__module__

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work_for(module)
        for batch in batches:
            out = function(batch)
            if out is not None:
                yield out

    return df.mapInArrow(run, schema)


def partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions, which the user sizes to the data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
