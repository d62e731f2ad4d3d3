"""Helpers shared by the jobs: input tables and output folders."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from glyphgram.session import shared_dir
from glyphgram.sources.published import PublishedTable


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A Parquet input table ``name`` stored in ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def source_of(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def output_dir(spark: SparkSession, job: str, stable: bool = False) -> str:
    """Where a job stores its tables: below the cluster's shared folder.

    Each call gets its own run folder, so a result that is still a lazy read
    of stored tables is never overwritten by a later run; ``stable`` gives
    the fixed folder that resumable runs come back to.
    """
    base = f"{shared_dir(spark)}/glyphgram/{job}"
    return base if stable else f"{base}/run-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once and read it back, for plans that use it in several branches."""
    path = output_dir(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _location(spark: SparkSession, job: str, kind: str) -> PublishedTable:
    return PublishedTable(spark, output_dir(spark, job, stable=True), kind)


def publish(df: DataFrame, job: str, kind: str) -> DataFrame:
    """Replace a job's stage table at its fixed location, and read the new one."""
    location = _location(df.sparkSession, job, kind)
    return location.read(location.publish(df))


def published(spark: SparkSession, job: str, kind: str) -> DataFrame:
    """The newest complete table that a job published; empty before the first."""
    return _location(spark, job, kind).read()
