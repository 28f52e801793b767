"""A keyed table that each micro-batch rewrites only where its keys lie.

Rows are dealt to a fixed number of splits by a hash of their key. Version ``n``
holds the splits that batch ``n`` touched. When its rows are written, a small
index file for the version names the newest version of every split, so a read
opens one index, however many batches came before. A batch replayed after a
failure reads the version below its own and writes its own again, so nothing is
applied twice. ``superseded`` lists the folders that no split needs any more, for
the table's owner to remove.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from regwatch.sources.store import merge_newest

VERSION_PREFIX = "v="
INDEX_FOLDER = "_index"
#: Part of the stored layout: a table written with one number cannot be read with another.
SPLITS = 64

#: Spark merges smaller partitions than this, so that one task would create the files of all splits of a small table.
SMALLEST_PARTITION = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
#: Spark lists more folders than this with a job of its own, which takes longer than listing the splits.
FOLDERS_WITHOUT_JOB = "spark.sql.sources.parallelPartitionDiscovery.threshold"


@contextmanager
def _setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """The session with another value of a setting for a while."""
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, schema: str, *key: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.split = F.pmod(F.xxhash64(*key), F.lit(SPLITS)).cast("int")

    def version_path(self, version: int) -> str:
        return f"{self.root}/{VERSION_PREFIX}{version:012d}"

    def _path(self, name: str):
        """A path under the table and its file system."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _names(self, folder: str) -> list[str]:
        path, files = self._path(folder)
        return sorted(s.getPath().getName() for s in files.listStatus(path)) if files.exists(path) else []

    def _index(self, before: int | None = None) -> dict[int, int]:
        """The newest version of each split, of all versions or of those below ``before``."""
        for name in reversed(self._names(INDEX_FOLDER)):
            if name.isdigit() and (before is None or int(name) < before):
                path, files = self._path(f"{INDEX_FOLDER}/{name}")
                stream = files.open(path)
                try:
                    text = bytes(stream.readAllBytes()).decode()
                finally:
                    stream.close()
                return {int(split): version for split, version in json.loads(text).items()}
        return {}

    def _write_index(self, version: int, index: dict[int, int]) -> None:
        """Written aside and renamed, so that readers never see half an index."""
        aside, files = self._path(f"{INDEX_FOLDER}/{version:012d}.new")
        stream = files.create(aside, True)
        try:
            stream.write(bytearray(json.dumps(index).encode()))
        finally:
            stream.close()
        # A replayed batch touches the same splits, so an index that is there already holds the same.
        files.rename(aside, self._path(f"{INDEX_FOLDER}/{version:012d}")[0])

    def touched(self, batch: DataFrame) -> set[int]:
        """The splits in which the keys of ``batch`` lie."""
        return {row.split for row in batch.select(self.split.alias("split")).distinct().collect()}

    def read(self, before: int | None = None, splits: set[int] | None = None) -> DataFrame:
        """Current rows, or those below version ``before``; of all splits or only the given ones."""
        paths = [f"{self.version_path(version)}/split={split}" for split, version in sorted(self._index(before).items())
                 if splits is None or split in splits]
        if not paths:
            columns = [F.lit(None).cast(c.dataType).alias(c.name) for c in StructType.fromDDL(self.schema)]
            return self.spark.range(0).select(*columns)
        with _setting(self.spark, FOLDERS_WITHOUT_JOB, str(SPLITS)):
            stored = self.spark.read.schema(f"{self.schema}, _row boolean").parquet(*paths)
        return stored.where("_row").drop("_row")

    def write(self, version: int, rows: DataFrame, splits: set[int]) -> None:
        """Store ``rows`` as all that the given splits now hold."""
        # A marker row in each split keeps the folder of one that has become empty.
        marks = self.spark.range(0, SPLITS, 1, 1).where(F.col("id").isin(*splits)).select(
            F.col("id").cast("int").alias("split"), F.lit(False).alias("_row"))
        marked = rows.withColumns({"split": self.split, "_row": F.lit(True)}).unionByName(marks, allowMissingColumns=True)
        with _setting(marked.sparkSession, SMALLEST_PARTITION, "1b"):
            (marked.hint("rebalance", "split").write.mode("overwrite").partitionBy("split")
             .parquet(self.version_path(version)))
        self._write_index(version, self._index(version) | dict.fromkeys(splits, version))

    def merge_newest(self, updates: DataFrame, key: list[str], order_col: str) -> DataFrame:
        """Merge ``updates`` as a version of its own, each key keeping its newest row, and return the table.

        Splits without an update are neither read nor written.
        """
        splits = self.touched(updates)
        if splits:
            version = max([int(n) for n in self._names(INDEX_FOLDER) if n.isdigit()], default=-1) + 1
            self.write(version, merge_newest(self.read(splits=splits), updates, key, order_col), splits)
        return self.read()

    def superseded(self) -> list[str]:
        """Folders of splits that a later version replaced; whoever reads an older version needs them still."""
        index, found = self._index(), []
        for name in self._names(""):
            if name.startswith(VERSION_PREFIX):
                version = int(name.removeprefix(VERSION_PREFIX))
                for folder in self._names(name):
                    split = folder.removeprefix("split=")
                    if split.isdigit() and index.get(int(split), version) != version:
                        found.append(f"{self.version_path(version)}/{folder}")
        return found
