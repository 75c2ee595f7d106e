"""Tables kept as numbered versions, such as the refreshes of the by-time view.

A refresh writes version ``n + 1`` beside the versions before it, and readers take
the newest complete version (one with Spark's ``_SUCCESS`` marker), so readers switch
to a new version only once it is whole and a failed refresh leaves the old one in use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class VersionedTable:
    """A table whose versions are folders ``v=<n>`` under one path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        return root, root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def versions(self) -> list[int]:
        """Complete versions, oldest first."""
        root, fs = self._fs()
        if not fs.exists(root):
            return []
        out = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith("v=") and fs.exists(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(int(name[2:]))
        return sorted(out)

    def latest(self, before: int | None = None) -> int | None:
        """The newest complete version, or the newest before ``before``."""
        found = [v for v in self.versions() if before is None or v < before]
        return found[-1] if found else None

    def read(self, version: int | None = None) -> DataFrame | None:
        """A version of the table (the newest by default), or None when there is none."""
        version = self.latest() if version is None else version
        if version is None:
            return None
        return self.spark.read.parquet(f"{self.path}/v={version}")

    def write(self, df: DataFrame, version: int) -> DataFrame:
        """Write ``df`` as ``version`` (replacing a partial earlier attempt) and read it back."""
        df.write.mode("overwrite").parquet(f"{self.path}/v={version}")
        return self.spark.read.parquet(f"{self.path}/v={version}")
