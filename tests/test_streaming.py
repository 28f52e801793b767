"""Streaming loaders end where the batch jobs over the whole landing end."""

from __future__ import annotations

import json
import os
from datetime import datetime
from regwatch.operators import enrichment
from regwatch.streaming.versioned import VersionedTable
from tests.helpers import rows

RESPONSES = "company_number string, endpoint string, status int, body string, fetched_at timestamp"
PAGES = "officer_id string, officer_name string, start_index int, status int, body string, fetched_at timestamp"


def land(spark, folder, batches, schema):
    """Write each batch as its own parquet file, one after another, and yield after each."""
    landing = os.path.join(folder, "landing")
    for i, batch in enumerate(batches):
        spark.createDataFrame(batch, schema).coalesce(1).write.parquet(os.path.join(landing, f"part={i:04d}"))
        yield landing


def ts(day, hour=0):
    return datetime(2026, 9, day, hour)


def test_small_batch_rewrites_only_its_splits(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"), "k string, v int", "k")
    first = spark.createDataFrame([(f"k{i}", i) for i in range(200)], "k string, v int")
    table.write(0, first, table.touched(first))
    batch = first.where("k = 'k7'")
    splits = table.touched(batch)
    left = table.read(1, splits).where("k != 'k7'")
    assert len(splits) == 1 and left.count() < 20
    table.write(1, left, splits)
    assert [f for f in os.listdir(table.version_path(1)) if f.startswith("split=")] == [f"split={min(splits)}"]
    assert rows(table.read()) == rows(first.where("k != 'k7'"))
    # A replay sees the table as it was before its own version.
    assert rows(table.read(before=1)) == rows(first)


def test_split_that_becomes_empty_stays_empty(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"), "k string, v int", "k")
    only = spark.createDataFrame([("a", 1), (None, 2)], "k string, v int")
    table.write(0, only, table.touched(only))
    assert table.read().count() == 2
    table.write(1, only.limit(0), table.touched(only))
    assert table.read().count() == 0


def test_splits_of_a_small_table_are_written_by_several_tasks(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"), "k string, v int", "k")
    first = spark.createDataFrame([(f"k{i}", i) for i in range(200)], "k string, v int")
    table.write(0, first, table.touched(first))
    tasks = {os.path.basename(f).split("-")[1] for f in table.read().inputFiles()}
    assert len(tasks) > 1
    assert rows(table.read()) == rows(first)


def test_opening_a_table_starts_no_job(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"), "k string, v int", "k")
    first = spark.range(2000).selectExpr("cast(id as string) k", "cast(id as int) v")
    table.write(0, first, table.touched(first))
    spark.sparkContext.setJobGroup("opening", "open the table")
    try:
        stored = table.read()
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("opening")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert rows(stored) == rows(first)
