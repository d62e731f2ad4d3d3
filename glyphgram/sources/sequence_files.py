"""Import key/value stage files stored as Hadoop SequenceFiles.

Older runs kept every stage as SequenceFiles of text keys and tab-packed
text values.  They are read into (path, kind, rec_key, rec_value) records
and typed by the same rules as :mod:`glyphgram.sources.stage_records`.
Reading SequenceFiles needs the RDD API; everything after is DataFrames.
Compressed files need their codec on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import types as T

from glyphgram.sources import stage_records as sr

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("rec_key", T.StringType()),
        T.StructField("rec_value", T.StringType()),
    ]
)

def read_sequence_records(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Raw records of the SequenceFiles under ``path`` as one stage ``kind``."""
    pairs = spark.sparkContext.sequenceFile(
        path, "org.apache.hadoop.io.Text", "org.apache.hadoop.io.Text"
    )
    rows = pairs.map(lambda kv: (path, kind, kv[0], kv[1]))
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def import_sequence_table(
    spark: SparkSession, path: str, kind: str, tally: Observation | None = None
) -> DataFrame:
    """Typed stage table from SequenceFiles; ``tally`` counts the records that do not fit."""
    return sr.IMPORTERS[kind](read_sequence_records(spark, path, kind), tally).drop("path")
