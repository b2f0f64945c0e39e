"""Shared working folders, and what lies in a folder.

Jobs that must survive lost executors or restarts cut their lineage by writing tables to
the shared folder the cluster names in ``spark.checkpoint.dir``, which must be set.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for ``purpose`` under the session's ``spark.checkpoint.dir``.

    The folder is unique per call so that concurrent or repeated runs never overwrite one
    another.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
    safe = re.sub(r"[^A-Za-z0-9_.-]", "_", purpose)
    return f"{base.rstrip('/')}/cinesift/{safe}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet under ``spark.checkpoint.dir`` and read back.

    The folder stays, because the caller's result is read lazily from it; it is named for
    ``purpose`` so that a retention rule on the shared folder can remove it.
    """
    path = shared_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists on its file system (any Hadoop URI)."""
    fs, hpath, _ = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def list_dir_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path``; empty if it does not exist."""
    fs, hpath, _ = _hadoop_fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def first_dir_names(spark: SparkSession, path: str, k: int) -> list[str]:
    """The first ``k`` names directly below ``path``, in the order in which its file system lists them.

    Object stores and HDFS list by name, page by page; the listing stops after ``k`` names,
    however many objects follow.
    """
    fs, hpath, _ = _hadoop_fs(spark, path)
    entries, names = fs.listStatusIterator(hpath), []
    while len(names) < k and entries.hasNext():
        names.append(str(entries.next().getPath().getName()))
    return names


@contextmanager
def materialized(df: DataFrame, purpose: str = "materialized") -> Iterator[DataFrame]:
    """Compute ``df`` once into a Parquet table in the shared folder and read it back.

    The written table cuts the lineage, so a lost executor re-reads files instead of
    recomputing the plan, and later readers scan only the columns they need. The folder
    is created for this call under ``spark.checkpoint.dir`` and removed on exit.
    """
    spark = df.sparkSession
    path = shared_dir(spark, purpose)
    df.write.parquet(path)
    try:
        yield spark.read.parquet(path)
    finally:
        fs, hpath, _ = _hadoop_fs(spark, path)
        fs.delete(hpath, True)
