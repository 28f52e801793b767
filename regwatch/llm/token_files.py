"""Token ids of a corpus in compact binary files, in document order.

A file holds blocks of whole documents. In a block the distinct ids are ranked
by frequency, the most frequent first, and each id is written as its rank in
one to four bytes, so frequent ids take one. The lengths lie apart from the
data in control bytes, two bits for each id, which a lookup table expands to
four lengths at once. Every block carries its own ranking and can be read alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regwatch.llm.words import END_ID, word_ids
from regwatch.session import run_dir

BLOCK_SCHEMA = ("part long, part_start long, doc_ids array<long>, sizes array<int>, "
                "ranking binary, control binary, data binary")
DOC_SCHEMA = "part long, part_start long, doc_id long, ids binary"
#: Ids after which a block ends with its document.
BLOCK_IDS = 1 << 20
#: The four lengths that each control byte stands for, first id in the lowest bits.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + 1


def encode_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of unsigned 32-bit numbers."""
    ranks = ranks.astype("<u4")
    sizes = 1 + (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    codes = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    codes[:len(ranks)] = sizes - 1
    control = codes.reshape(-1, 4) @ np.array([1, 4, 16, 64], np.uint8)
    used = np.arange(4) < sizes[:, None]
    return control.astype(np.uint8).tobytes(), ranks.view(np.uint8).reshape(-1, 4)[used].tobytes()


def decode_ranks(control: bytes, data: bytes, count: int) -> np.ndarray:
    sizes = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:count]
    out = np.zeros((count, 4), np.uint8)
    out[np.arange(4) < sizes[:, None]] = np.frombuffer(data, np.uint8)
    return out.view("<u4").ravel()


def encode_block(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Ranking, control and data bytes of a block's ids."""
    counts = np.bincount(ids)
    known = np.flatnonzero(counts)
    known = known[np.argsort(-counts[known], kind="stable")]
    rank = np.zeros(len(counts), np.uint32)
    rank[known] = np.arange(len(known), dtype=np.uint32)
    return known.astype("<u4").tobytes(), *encode_ranks(rank[ids])


def blocks(batches: Iterable[pa.RecordBatch], tokenizer: str | None) -> Iterator[pa.RecordBatch]:
    """The blocks of one partition, whose documents come in order."""
    encode, end = word_ids(tokenizer).encode_all, END_ID.to_bytes(4, "little")
    part, start, docs, held, size = TaskContext.get().partitionId(), 0, [], [], 0

    def closed() -> pa.RecordBatch:
        coded = encode_block(np.frombuffer(b"".join(held), "<u4"))
        row = {"part": part, "part_start": start, "doc_ids": list(docs), "sizes": [len(x) // 4 for x in held]}
        row |= dict(zip(("ranking", "control", "data"), coded))
        return pa.RecordBatch.from_pylist([row], schema=pa.schema(
            [("part", pa.int64()), ("part_start", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
             ("sizes", pa.list_(pa.int32())), *((x, pa.binary()) for x in ("ranking", "control", "data"))]))

    for batch in batches:
        for doc_id, ids in zip(batch.column(0).to_pylist(), encode(batch.column(1))):
            docs.append(doc_id)
            held.append(ids + end)
            size += len(held[-1]) // 4
            if size >= BLOCK_IDS:
                yield closed()
                start, size = start + size, 0
                docs.clear()
                held.clear()
    if docs:
        yield closed()


def read_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document with its ids."""
    for batch in batches:
        for block in batch.to_pylist():
            ranking = np.frombuffer(block["ranking"], "<u4")
            ends = np.cumsum(block["sizes"], dtype=np.int64)
            ids = ranking[decode_ranks(block["control"], block["data"], int(ends[-1]))].tobytes()
            starts = ends - block["sizes"]
            yield pa.record_batch(
                [pa.array([block["part"]] * len(ends), pa.int64()), pa.array(starts + block["part_start"], pa.int64()),
                 pa.array(block["doc_ids"], pa.int64()),
                 pa.array([ids[4 * a:4 * b] for a, b in zip(starts, ends)], pa.binary())],
                names=["part", "part_start", "doc_id", "ids"])


def write_tokens(docs: DataFrame, path: str, tokenizer: str | None = None) -> None:
    """Tokenise ``docs`` (doc_id, text) and write them to ``path`` in ascending doc_id order.

    Each document ends with the end id, which is all that a null or empty text
    has. Null ids come first, repeated ids follow each other, and other columns
    are ignored. The texts are exchanged once, by ranges of doc_id.
    """
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select("doc_id", "text").repartitionByRange(tasks, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(lambda batches: blocks(batches, tokenizer), BLOCK_SCHEMA).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of token files: doc_id, start (ids of all documents before it) and ids."""
    files = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    totals = files.select("part", F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x).alias("n"))
    # One row per written partition, so the running total is over a short list.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.groupBy("part").agg(F.sum("n").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    # The bases are as few as the written partitions, so the ids need not be exchanged.
    return (files.mapInArrow(read_blocks, DOC_SCHEMA).join(F.broadcast(bases), "part")
            .select("doc_id", (F.col("base") + F.col("part_start")).alias("start"), "ids"))


def token_path(spark: SparkSession) -> str:
    """A new folder for token files under the session's shared folder."""
    return run_dir(spark, "tokens")
