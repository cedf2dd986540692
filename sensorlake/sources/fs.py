"""File-system questions answered through Hadoop's FileSystem, so they hold on any storage Spark reads."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(p))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder, and those above it, unless it exists."""
    fs, p = _fs_path(spark, path)
    fs.mkdirs(p)


def set_modified(spark: SparkSession, path: str, millis: int) -> None:
    """Set a file's modification time, by which file streams order their input."""
    fs, p = _fs_path(spark, path)
    fs.setTimes(p, millis, -1)


def parent(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[0]


def name(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[1]
