"""Stage tables published at a fixed location and replaced there.

A version is written beside the newest one and takes its place with a marker
once it is complete.  Readers therefore find complete tables only, and a failed
run leaves the earlier table as it was.  Versions take turns in three folders, so
later runs write over replaced ones and storage stays bounded; a table being
read stays whole until two later versions have been published.  One run at a time
may publish at a location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from glyphgram.session import file_system, path_exists
from glyphgram.sources import stage_tables as st

FOLDERS = 3


class PublishedTable:
    """The stage table of one ``kind`` at ``location``."""

    def __init__(self, spark: SparkSession, location: str, kind: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self.kind = kind
        self._written: list[int] = []

    def table_path(self, version: int) -> str:
        return f"{self.location}/table-{version % FOLDERS}"

    def _marker(self, folder: int) -> str:
        return f"{self.location}/complete-{folder}"

    def versions(self) -> list[int]:
        """Complete versions in ascending order."""
        found = []
        for folder in range(FOLDERS):
            if path_exists(self.spark, f"{self._marker(folder)}/_SUCCESS"):
                found += [int(row[0]) for row in self.spark.read.text(self._marker(folder)).collect()]
        return sorted(found)

    def publish(self, df: DataFrame) -> int:
        """Write ``df`` as the newest version and return its number."""
        versions = self.versions()
        version = versions[-1] + 1 if versions else 0
        st.write_table(df, self.table_path(version), self.kind)
        number = self.spark.createDataFrame([(str(version),)], "value string").coalesce(1)
        number.write.mode("overwrite").text(self._marker(version % FOLDERS))
        self._written.append(version)
        return version

    def read(self, version: int | None = None) -> DataFrame:
        """The given or the newest complete version; empty before the first."""
        if version is None:
            version = max(self.versions(), default=None)
        if version is None:
            return self.spark.createDataFrame([], st.SCHEMAS[self.kind])
        return st.read_table(self.spark, self.kind, self.table_path(version))

    def remove_replaced(self) -> None:
        """Remove the versions that this object published and has since replaced."""
        replaced, self._written = self._written[:-1], self._written[-1:]
        for version in replaced:
            # The marker goes first, so that no reader takes a partial table.  A folder
            # that a later version has taken over is no longer this one's.
            if version in self.versions():
                for path in (self._marker(version % FOLDERS), self.table_path(version)):
                    fs, hpath = file_system(self.spark, path)
                    fs.delete(hpath, True)
