"""Intermediate tables of a job, written where every executor can read them.

A written table cuts the lineage: when an executor is lost, its work is redone from the
last table, not from the start.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder in `spark.checkpoint.dir`. A session in one local process may leave the
    setting out and gets a temporary folder; on a cluster it is required."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    folder = "file://" + tempfile.mkdtemp(prefix="corpus-scratch-")
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


class Scratch:
    """A new folder for one job's intermediate tables."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = f"{shared_folder(spark)}/{job}-{uuid.uuid4().hex}"
        self._made: dict[int, str] = {}
        self._count = 0

    def new_path(self) -> str:
        self._count += 1
        return f"{self.root}/{self._count:04d}"

    def save(self, df: DataFrame) -> DataFrame:
        """Write `df` and return it as read back from there."""
        path = self.new_path()
        df.write.parquet(path)
        saved = self.spark.read.schema(df.schema).parquet(path)
        self._made[id(saved)] = path
        return saved

    def drop(self, saved: DataFrame) -> None:
        """Delete a table that `save` returned and that no later result reads."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self._made.pop(id(saved)))
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
