"""Path checks on the session's file system (local, HDFS or object stores),
through the Hadoop FileSystem that Spark itself uses."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists at `path`."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def child_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under `path`; none if it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]


def finished_folders(spark: SparkSession, path: str) -> list[str]:
    """Those folders under `path` whose write ran to its end."""
    return [n for n in child_folders(spark, path) if exists(spark, f"{path}/{n}/_SUCCESS")]
