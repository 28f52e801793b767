"""Stored layers: full rebuilds, keyed upserts and optional tables, on parquet.

Parquet has no MERGE, and overwriting a path from a plan that reads it deletes
the data before the plan runs. Every write therefore goes to a new snapshot
folder, and a table's current version is the newest complete snapshot on
storage, so a later session finds what an earlier one stored. A table has one
writer at a time. Old snapshots stay until their owner removes them.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_table(df: DataFrame, path: str) -> None:
    """Idempotent full rebuild of the table at ``path``."""
    df.write.mode("overwrite").parquet(path)


SNAPSHOT_PREFIX = "snapshot-"


def folders(spark: SparkSession, root: str, prefix: str) -> list[str]:
    """Names of the folders under ``root`` that start with ``prefix``, sorted."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()]
    return sorted(n for n in names if n.startswith(prefix))


def complete_folders(spark: SparkSession, root: str, prefix: str) -> list[str]:
    """Those of the folders under ``root`` that are completely written."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [n for n in folders(spark, root, prefix) if fs.exists(path(f"{root}/{n}/_SUCCESS"))]


def newest_snapshot(spark: SparkSession, table_root: str) -> str | None:
    """The folder with the current version of the table kept under ``table_root``."""
    names = complete_folders(spark, table_root, SNAPSHOT_PREFIX)
    return f"{table_root}/{names[-1]}" if names else None


def read_or_empty(spark: SparkSession, path: str | None, schema: str | StructType) -> DataFrame:
    """The table at ``path``, or an empty table of ``schema`` when it was never written."""
    if path is None:
        return spark.createDataFrame([], schema)
    try:
        return spark.read.schema(schema).parquet(newest_snapshot(spark, path) or path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err).lower():
            return spark.createDataFrame([], schema)
        raise


def dedupe_latest(updates: DataFrame, key: list[str], order_col: str | None) -> DataFrame:
    """One update per key: the newest by ``order_col`` (any one when it ties)."""
    if order_col is None:
        return updates.dropDuplicates(key)
    # One aggregate per key, combined map-side before the shuffle, so a key
    # repeated across many rows is reduced where its rows lie. A NULL order
    # value ranks below any other.
    newest = F.max_by(F.struct(*updates.columns),
                      F.struct(F.col(order_col).isNotNull(), F.col(order_col))).alias("_row")
    return updates.groupBy(*key).agg(newest).select("_row.*")


def upsert(current: DataFrame, updates: DataFrame, key: str | list[str],
           order_col: str | None = None) -> DataFrame:
    """Insert new keys and replace whole rows of existing ones.

    The merge is idempotent: applying the same updates again changes nothing.
    """
    keys = [key] if isinstance(key, str) else list(key)
    latest = dedupe_latest(updates, keys, order_col)
    kept = current.join(latest.select(*keys), keys, "left_anti")
    return kept.unionByName(latest.select(*current.columns))


def merge_newest(current: DataFrame, updates: DataFrame, key: list[str], order_col: str) -> DataFrame:
    """Both tables' rows, the newest for each key; on a tie the current row stays.

    ``current`` has one row per key. It is only joined with the updates' keys,
    so with few updates its rows are not moved. Merging the same updates again
    changes nothing.
    """
    latest = dedupe_latest(updates, key, order_col)
    times = latest.select(*key, F.col(order_col).alias("_newer"))
    kept = (current.join(times, key, "left")
            .where(F.col("_newer").isNull() | (F.col("_newer") <= F.col(order_col))).select(*current.columns))
    stored = current.select(*key, F.col(order_col).alias("_stored"))
    won = (latest.join(stored, key, "left")
           .where(F.col("_stored").isNull() | (F.col("_stored") < F.col(order_col))).select(*current.columns))
    return kept.unionByName(won)


class Warehouse:
    """Named tables under one root; each write is a new snapshot folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_root(self, name: str) -> str:
        return os.path.join(self.root, name)

    def snapshot_path(self, name: str) -> str:
        names = complete_folders(self.spark, self.table_root(name), SNAPSHOT_PREFIX)
        number = int(names[-1].split("-")[1]) + 1 if names else 0
        return os.path.join(self.table_root(name), f"{SNAPSHOT_PREFIX}{number:010d}-{uuid.uuid4().hex[:12]}")

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the new version of ``name`` and return it as stored."""
        path = self.snapshot_path(name)
        write_table(df, path)
        return self.spark.read.parquet(path)

    def path(self, name: str) -> str | None:
        return newest_snapshot(self.spark, self.table_root(name))

    def read(self, name: str, schema: str | StructType | None = None) -> DataFrame:
        path = self.path(name)
        if path is None:
            if schema is None:
                raise KeyError(f"table {name!r} has not been written")
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(path)

    def upsert(self, name: str, updates: DataFrame, key: str | list[str],
               order_col: str | None = None) -> DataFrame:
        """Merge ``updates`` into ``name`` by key, writing a new snapshot."""
        if self.path(name):
            merged = upsert(self.read(name), updates, key, order_col)
        else:
            merged = dedupe_latest(updates, [key] if isinstance(key, str) else list(key), order_col)
        return self.write(name, merged)
