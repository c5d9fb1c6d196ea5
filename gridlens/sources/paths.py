"""File-system helpers that work on any Hadoop file system the session can reach
(local disk, HDFS, object stores), through the session's own Hadoop configuration."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it is missing)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath) or not fs.getFileStatus(jpath).isDirectory():
        return []
    return [s.getPath().getName() for s in fs.listStatus(jpath)]


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from the session (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``);
    it must be a folder every executor can reach, never a machine-local one.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if found:
        return found.rstrip("/")
    conf = sc.getConf().get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    raise ValueError("spark.checkpoint.dir is not set: point it at a folder all executors share")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the shared folder, for one run of one job."""
    return f"{shared_dir(spark)}/gridlens/{name}-{uuid.uuid4().hex[:12]}"


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (names starting with '_' are not read as data)."""
    fs, jpath = _fs(spark, path)
    fs.create(jpath, False).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file; fails if it exists."""
    fs, jpath = _fs(spark, path)
    out = fs.create(jpath, False)
    out.write(bytearray(text, "utf-8"))
    out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """The contents of a small text file."""
    fs, jpath = _fs(spark, path)
    stream = fs.open(jpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
