"""Small file-system helpers over Hadoop's FileSystem (any shared store)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path(spark: SparkSession, p: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(p)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, p: str) -> bool:
    path, fs = _path(spark, p)
    return bool(fs.exists(path))


def written_folders(spark: SparkSession, prefix: str) -> list[str]:
    """Folders whose name begins with ``prefix`` and whose write has ended, by name."""
    path, fs = _path(spark, f"{prefix}*/_SUCCESS")
    return sorted(str(found.getPath().getParent()) for found in fs.globStatus(path) or [])


def is_dir(spark: SparkSession, p: str) -> bool:
    path, fs = _path(spark, p)
    return bool(fs.exists(path)) and bool(fs.getFileStatus(path).isDirectory())


def stream_path(spark: SparkSession, p: str) -> str:
    """A path a file stream source accepts: a folder as it is, a single file
    as a glob matching only itself."""
    p = p.rstrip("/")
    if is_dir(spark, p):
        return p
    return f"{p[:-1]}[{p[-1]}]"
