"""Where jobs write their stage tables, and how they write and re-read them.

Stage tables cut the lineage of long plans and let a job resume after a stop. They live
in the shared folder the cluster names in ``spark.checkpoint.dir``. Only a local session
without that setting gets a fresh folder of its own, as tests do.
"""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

_SUCCESS = "_SUCCESS"


def checkpoint_root(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``, which is the same for every application that
    has this setting; without it, the session's own folder, made new for a local session."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    master = sc.master or ""
    if not master.startswith("local") or master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ratingkit-checkpoint-"))
    return sc.getCheckpointDir()


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path as it knows it."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when anything exists at ``path``."""
    fs, hadoop = _file_system(spark, path)
    return bool(fs.exists(hadoop))


def exists(spark: SparkSession, path: str) -> bool:
    """True when a table was completely written at ``path`` (its commit marker is there)."""
    return path_exists(spark, os.path.join(path, _SUCCESS))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop = _file_system(spark, path)
    return bool(fs.exists(hadoop) and fs.getFileStatus(hadoop).isDirectory())


def version(spark: SparkSession, path: str) -> str:
    """The full path of a table with its size, number of files and latest change; empty if
    there is none. The file system sums them up, so the files aren't listed here one by one."""
    fs, hadoop = _file_system(spark, path)
    if not fs.exists(hadoop):
        return ""
    total, status = fs.getContentSummary(hadoop), fs.getFileStatus(hadoop)
    return f"{fs.makeQualified(hadoop).toString()}:{total.getLength()}:{total.getFileCount()}:{status.getModificationTime()}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Writes ``df`` as Parquet, replacing what is at ``path``. The commit is atomic per job."""
    w = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_json(spark: SparkSession, path: str, payload: dict) -> None:
    """Writes a small JSON document (stage metadata) next to the stage tables."""
    fs, hadoop = _file_system(spark, path)
    out = fs.create(hadoop, True)
    try:
        out.write(bytearray(json.dumps(payload).encode()))
    finally:
        out.close()


def read_json(spark: SparkSession, path: str) -> dict | None:
    """The document at ``path``; None if there is none, or only a part of one after a stop."""
    fs, hadoop = _file_system(spark, path)
    if not fs.exists(hadoop):
        return None
    source = fs.open(hadoop)
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
    finally:
        source.close()
    try:
        return json.loads(text)
    except ValueError:
        return None
