"""Intermediate tables of one job run, as Parquet on shared storage.

An operator that reads an intermediate result several times stores it here
instead of caching it: a lost executor then costs a re-read, not a recompute.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from sparkrec.session import checkpoint_dir


class StageTables:
    """Named tables in a fresh folder under the session's checkpoint folder."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = f"{checkpoint_dir(spark).rstrip('/')}/stage-{uuid.uuid4().hex}"
        self.kept: list[str] = []

    def new_path(self, name: str) -> str:
        """A path of this run for a table or for other files."""
        self.kept.append(f"{self.folder}/{uuid.uuid4().hex[:8]}-{name}")
        return self.kept[-1]

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` and return it as read back."""
        path = self.new_path(name)
        df.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Delete tables of this run that nothing reads any more."""
        self._delete([p for p in self.kept if p.rpartition("/")[2].partition("-")[2] in names])

    def drop_all_but_last(self) -> None:
        """Delete the tables of this run that the last one no longer needs."""
        self._delete(self.kept[:-1])

    def _delete(self, paths: list[str]) -> None:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for path in paths:
            target = jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(conf).delete(target, True)
            self.kept.remove(path)
