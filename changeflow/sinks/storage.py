"""Small operations on table folders, through the file systems that Spark itself is set up for.

A path without a scheme lies on the cluster's default file system, as it does for
``spark.read``; ``s3a://``, ``hdfs://`` and ``file:`` paths go where Spark sends them.
Everything here runs on Spark's driver and moves names and a few small files, no table rows.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import SparkSession

# Moves wait for the file system, not for this machine.
PARALLEL_MOVES = 16


class StoredFile(NamedTuple):
    path: str  # below the folder that was listed
    length: int
    modified_ms: int


def _at(spark: SparkSession, path: str):
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def exists(spark: SparkSession, path: str) -> bool:
    fs, where = _at(spark, path)
    return fs.exists(where)


def makedirs(spark: SparkSession, path: str) -> None:
    fs, where = _at(spark, path)
    fs.mkdirs(where)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path``."""
    fs, where = _at(spark, path)
    if not fs.exists(where):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(where) if status.isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files directly under ``path``."""
    fs, where = _at(spark, path)
    if not fs.exists(where):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(where) if status.isFile())


def list_files(spark: SparkSession, path: str) -> list[StoredFile]:
    """Every file below ``path``, hidden ones included."""
    fs, where = _at(spark, path)
    if not fs.exists(where):
        return []
    base, found = len(fs.makeQualified(where).toString().rstrip("/")) + 1, []
    files = fs.listFiles(where, True)
    while files.hasNext():
        status = files.next()
        found.append(StoredFile(status.getPath().toString()[base:], status.getLen(), status.getModificationTime()))
    return found


def move_files(spark: SparkSession, names: Iterable[str], source: str, target: str) -> None:
    """Move files from one folder to the same places below another; those that are gone already have been moved."""
    fs, _ = _at(spark, source)
    path = spark._jvm.org.apache.hadoop.fs.Path
    names = list(names)
    for folder in {name.rpartition("/")[0] for name in names}:
        fs.mkdirs(path(f"{target}/{folder}" if folder else target))

    def move(name: str) -> None:
        old, new = path(f"{source}/{name}"), path(f"{target}/{name}")
        if not fs.rename(old, new) and not fs.exists(new):
            raise OSError(f"could not move {old} to {new}")

    with ThreadPoolExecutor(PARALLEL_MOVES) as pool:
        list(pool.map(move, names))


def remove_tree(spark: SparkSession, path: str) -> None:
    """Delete a folder that this package created in the same run."""
    fs, where = _at(spark, path)
    fs.delete(where, True)


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Write a small file whole: it appears under its name only when it is complete."""
    fs, where = _at(spark, path)
    unfinished = where.suffix(".unfinished")
    out = fs.create(unfinished, True)
    try:
        out.write(bytearray(data))
    finally:
        out.close()
    if not fs.rename(unfinished, where):
        raise OSError(f"could not write {path}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode("utf-8"))


def read_text(spark: SparkSession, path: str) -> str:
    fs, where = _at(spark, path)
    stream = fs.open(where)
    try:
        return bytes(spark._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)).decode("utf-8")
    finally:
        stream.close()
