"""Small file-system helpers through Hadoop's FileSystem API.

They work on any file system the cluster is configured for (HDFS, object
stores, local), which plain ``os`` calls would not.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def create_new(spark: SparkSession, path: str) -> bool:
    """Create an empty file; false if it exists, so that one of several callers wins."""
    fs, p = _fs(spark, path)
    fs.mkdirs(p.getParent())
    try:
        return bool(fs.createNewFile(p))
    except Py4JJavaError:
        if fs.exists(p):
            return False
        raise


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if absent)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move ``src`` to ``dst`` (parent folders are created)."""
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file, which appears at ``path`` with all of its text or not at all."""
    unfinished = f"{path.rpartition('/')[0]}/_unfinished-{uuid.uuid4().hex}"
    fs, p = _fs(spark, unfinished)
    out = fs.create(p)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()
    rename(spark, unfinished, path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
