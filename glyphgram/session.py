"""Session settings the library relies on."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def enable_gbk(spark: SparkSession) -> None:
    """Allow decoding GBK bytes and turn malformed bytes into U+FFFD.

    Spark only offers Java's full charset list, and replacement instead of
    failure, behind two legacy settings.  They are session-wide.
    """
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    spark.conf.set("spark.sql.legacy.codingErrorAction", "true")


def input_partitions(spark: SparkSession) -> int | None:
    """Number of partitions that raw text is spread over before it is cleaned."""
    count = spark.conf.get("spark.glyphgram.inputPartitions", None)
    return int(count) if count else None


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and stage tables.

    It is taken from ``spark.checkpoint.dir`` or the context's checkpoint
    directory.  Stage tables written by the jobs live below it, so that they
    survive the loss of any executor.  Only a local-mode session without one
    gets a fresh scratch folder, since there the driver's disk is shared by
    every task.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="glyphgram-"))
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a "
            "folder every executor can reach"
        )
    return path.rstrip("/")


def file_system(spark: SparkSession, path: str):
    """(file system, path) of Hadoop's file system API for a path of any kind."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists."""
    fs, hpath = file_system(spark, path)
    return bool(fs.exists(hpath))
