"""File-system helpers that work on any Hadoop-supported store (local, HDFS, object stores).

All calls run on the Spark driver and touch metadata only: existence checks,
globbing and small marker files.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a glob pattern, sorted."""
    fs, p = _path(spark, pattern)
    found = fs.globStatus(p)
    if found is None:
        return []
    return sorted(str(status.getPath()) for status in found)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, with its folders."""
    fs, p = _path(spark, path)
    fs.create(p, True).close()


def write_new(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small text file in one step, by renaming; False if the path is taken."""
    fs, final = _path(spark, path)
    if fs.exists(final):
        return False
    draft = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(final.getParent(), f".{final.getName()}.{uuid.uuid4().hex[:8]}")
    out = fs.create(draft, False)
    out.write(bytearray(text.encode()))
    out.close()
    return bool(fs.rename(draft, final))


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _path(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def checkpoint_root(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder: ``spark.checkpoint.dir`` or the SparkContext's.

    Only a local-mode session without one gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidewater-"))
        root = sc.getCheckpointDir()
    return root


def shared_work_dir(spark: SparkSession, name: str) -> str:
    """A new, uniquely named folder under the cluster's shared checkpoint folder.

    The base is ``spark.checkpoint.dir`` from the session (or the SparkContext's
    checkpoint directory). Jobs put their result topics, quarantines and staged
    tables there, never in a machine-local temporary folder.
    """
    base = checkpoint_root(spark)
    if not base:
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
