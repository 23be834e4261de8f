"""Files and folders of any store Spark can reach, through Hadoop's file system interface."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below ``path``; none when it does not exist."""
    p, fs = _hadoop_path(spark, path)
    return [x.getPath().getName() for x in fs.listStatus(p) if x.isDirectory()] if fs.exists(p) else []


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file, which later readers take as a sign."""
    p, fs = _hadoop_path(spark, path)
    fs.create(p, True).close()


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder or marker this process created in the same run."""
    p, fs = _hadoop_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
