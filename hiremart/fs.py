"""Small file-system helpers over the cluster's Hadoop file system.

They run on the Spark driver and only touch metadata (existence, listing,
empty marker files), never table data.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    p, fs = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def child_names(spark: SparkSession, path: str) -> list[str]:
    p, fs = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (an atomic create on HDFS-like stores)."""
    p, fs = _fs_path(spark, path)
    fs.create(p, True).close()


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Rename a folder (a metadata operation), as a managed-table rename does."""
    s, fs = _fs_path(spark, src)
    d, _ = _fs_path(spark, dst)
    if fs.exists(d):
        raise FileExistsError(dst)
    if not fs.rename(s, d):
        raise OSError(f"could not rename {src} to {dst}")
