"""Helpers over the Hadoop file system the session is configured for.

They work the same on local disk, HDFS and object stores, because they go
through the file system Spark itself uses to read and write tables.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    sc = spark.sparkContext
    jpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(sc._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder with all it holds; nothing happens if it is gone already."""
    fs, jpath = _fs_and_path(spark, path)
    fs.delete(jpath, True)


def folders(spark: SparkSession, path: str, pattern: str) -> list[str]:
    """Names of the sub-folders of ``path`` matching ``pattern``."""
    fs, jpath = _fs_and_path(spark, f"{path}/{pattern}")
    return sorted(st.getPath().getName() for st in fs.globStatus(jpath) or [] if st.isDirectory())


def dirs_with(spark: SparkSession, path: str, pattern: str, marker: str) -> list[str]:
    """Names of the sub-folders of ``path`` matching ``pattern`` that contain ``marker``.

    One glob call instead of one existence check per folder, which matters on
    object stores where each check is a request.
    """
    fs, jpath = _fs_and_path(spark, f"{path}/{pattern}/{marker}")
    found = fs.globStatus(jpath)
    if found is None:
        return []
    return sorted(st.getPath().getParent().getName() for st in found)
