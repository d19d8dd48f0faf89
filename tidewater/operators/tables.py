"""Result tables kept up to date by merges that can be repeated safely.

A table is a folder of committed parts. ``upsert_new_keys`` adds rows whose key
is not yet in the table and leaves existing rows alone, so replaying any input
changes nothing. ``merge_counts`` adds counts per key and records the load it
merged, so merging the same load again is skipped. Each merge is one Spark job
that writes a new part (or, for counts, a new version) and is committed by its
``_SUCCESS`` marker; readers see committed parts only, and nothing is deleted.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.sources import storage

# A counts version folder: its number and the load it merged, committed together.
_VERSION = re.compile(r"/version=(\d+)-load=([^/]+)/_SUCCESS$")


def _committed(spark: SparkSession, pattern: str) -> list[str]:
    return [m[: -len("/_SUCCESS")] for m in storage.glob(spark, f"{pattern}/_SUCCESS")]


def read_parts(spark: SparkSession, table_dir: str, schema: StructType) -> DataFrame:
    parts = _committed(spark, f"{table_dir}/part=*")
    if not parts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*parts)


def upsert_new_keys(spark: SparkSession, table_dir: str, rows: DataFrame, key: str) -> DataFrame:
    """Insert the rows whose ``key`` is not in the table yet; return the table.

    One row per key is taken from ``rows``; a left anti join against the
    table's keys finds the new ones. Existing rows are never altered.
    """
    current = read_parts(spark, table_dir, rows.schema)
    new = rows.dropDuplicates([key]).join(current.select(key), key, "left_anti")
    new.write.parquet(f"{table_dir}/part={uuid.uuid4().hex[:12]}")
    return read_parts(spark, table_dir, rows.schema)


def _versions(spark: SparkSession, table_dir: str) -> list[tuple[int, str, str]]:
    """Committed versions of a counts table as ``(number, load_id, path)``, oldest first."""
    found = []
    for marker in storage.glob(spark, f"{table_dir}/version=*/_SUCCESS"):
        m = _VERSION.search(marker)
        if m:
            found.append((int(m.group(1)), m.group(2), marker[: -len("/_SUCCESS")]))
    return sorted(found)


def read_counts(spark: SparkSession, table_dir: str, schema: StructType) -> DataFrame:
    """The latest committed version of a counts table."""
    versions = _versions(spark, table_dir)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(versions[-1][2])


def merged_loads(spark: SparkSession, table_dir: str) -> set[str]:
    return {load for _, load, _ in _versions(spark, table_dir)}


def merge_counts(spark: SparkSession, table_dir: str, load_id: str, counts: DataFrame, key: str, value: str) -> DataFrame:
    """Merge one load's counts into a counts table: add to present keys, insert new ones.

    The merged table is written as the next version, whose folder name records
    the load it merged, so the version and the record of the load commit
    together. A load already merged is skipped and counts never double.
    """
    if not re.fullmatch(r"[A-Za-z0-9_.-]+", load_id):
        raise ValueError(f"load id must be letters, digits, '_', '.' or '-': {load_id!r}")
    schema = counts.schema
    if load_id not in merged_loads(spark, table_dir):
        versions = _versions(spark, table_dir)
        current = read_counts(spark, table_dir, schema)
        merged = (
            current.unionByName(counts)
            .groupBy(key)
            .agg(F.sum(value).cast(schema[value].dataType).alias(value))
        )
        number = versions[-1][0] + 1 if versions else 0
        merged.write.parquet(f"{table_dir}/version={number}-load={load_id}")
    return read_counts(spark, table_dir, schema)
