"""Remove every passage of a given length that also stands elsewhere in the corpus.

Prefix doubling on positions: the rank of a long string is made from the ranks
of its two halves, so ranks for 1, 2, 4, ... bytes give ranks for any length. A
rank here is a 64-bit name of the string, equal for equal strings everywhere, so
no global sort of all suffixes is needed to compare them. Spark groups positions
by rank at growing lengths, and a position leaves as soon as its string is
unique or the passage around it is known to repeat past the threshold.

Only one position stands for each stretch of passages: the least rank of the
length-k strings in a passage picks its anchor, and equal passages pick the same
one. So the first rounds compare one position in many, and only the passages at
the ends of repeated stretches are compared one by one in the last round.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regwatch.llm.storage import stored
from regwatch.session import run_dir

U64 = np.uint64
ODD = (U64(0x9E3779B97F4A7C15), U64(0xD6E8FEB86659FD93), U64(0xBF58476D1CE4E5B9))
#: More buckets than this would near Spark's limit; a larger corpus gets larger ones.
MOST_BUCKETS = 50_000
#: Bytes of text in a block of documents, and passages whose ranks are computed at a time.
BLOCK, SLAB = 4 << 20, 1 << 18
#: Low bits of a rank that hold the position when the least rank is sought.
PLACE = U64((1 << 24) - 1)

RUNS = "anchor long, stretch long, block long, at int, n int"


def pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The rank of a string from the ranks of its two halves, which may overlap."""
    return mixed(a * ODD[0] + b)


def mixed(x: np.ndarray) -> np.ndarray:
    """Each number spread over all bits of another; different numbers stay different."""
    x = (x ^ x >> U64(32)) * ODD[1]
    return x ^ x >> U64(29)


def ranks(body: np.ndarray, length: int, kind: int = 0) -> np.ndarray:
    """The rank of the string of ``length`` bytes (8 at least) at each position; each ``kind`` ranks anew."""
    x = body.astype(U64)
    for size in (1, 2, 4):
        x = x[:-size] | x[size:] << U64(8 * size)
    # Mixed twice, so that eight letters which differ in one leave no pattern for the longer ranks to cancel.
    x, size = mixed(mixed(x + U64(kind)) * ODD[2]), 8
    while 2 * size <= length:
        x, size = pair(x[:-size], x[size:]), 2 * size
    return pair(x[:size - length], x[length - size:]) if size < length else x


def ranks_at(known: np.ndarray, size: int, at: np.ndarray, length: int) -> np.ndarray:
    """Ranks of longer strings at some positions, from all ranks for ``size``."""
    if length == size:
        return known[at]
    half = size
    while 2 * half < length:
        half *= 2
    return pair(ranks_at(known, size, at, half), ranks_at(known, size, at + length - half, half))


def least(x: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        x, size = np.minimum(x[:-size], x[size:]), 2 * size
    return np.minimum(x[:size - width], x[width - size:]) if size < width else x


def runs(body: np.ndarray, wanted: np.ndarray, length: int, passage: int) -> tuple[np.ndarray, ...]:
    """Runs of wanted passages that have one anchor: its rank, the stretch's rank, first passage, count.

    ``wanted`` marks the positions at which a passage that matters begins.
    """
    known = ranks(body, length)
    place = PLACE - np.arange(len(known), dtype=U64)
    picked = least(known & ~PLACE | place, passage - length + 1)
    at = np.flatnonzero(wanted[:len(picked)])
    own = picked[at]
    new = np.ones(len(at), bool)
    new[1:] = (own[1:] != own[:-1]) | (at[1:] != at[:-1] + 1)
    first = at[new]
    count = np.diff(np.append(np.flatnonzero(new), len(at)))
    anchor = known[(PLACE - (own[new] & PLACE)).astype(np.int64)]
    if length == passage:
        # Each passage stands alone. A second rank confirms the first.
        return anchor, ranks(body, length, 1)[first], first, count
    ends = [ranks_at(known, length, x, passage) for x in (first, first + count - 1)]
    return anchor, pair(pair(*ends), count.astype(U64)), first, count


def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents (row, text) joined into blocks of some megabytes, never cut; ``rows`` holds their other columns."""
    number, rows, texts, size = TaskContext.get().partitionId() << 24, [], [], 0

    def closed() -> pa.RecordBatch:
        return pa.record_batch([pa.array([number]), pa.ListArray.from_arrays([0, len(texts)], pa.concat_arrays(rows)),
                                pa.array([[len(x) for x in texts]], pa.list_(pa.int32())), pa.array([b"".join(texts)])],
                               names=["block", "rows", "sizes", "body"])

    for batch in batches:
        taken = 0
        for k, text in enumerate(batch.column(1)):
            body = (text.as_py() or "").encode()
            if texts and size + len(body) > BLOCK:
                rows.append(batch.column(0).slice(taken, k - taken))
                yield closed()
                number, rows, texts, size, taken = number + 1, [], [], 0, k
            texts.append(body)
            size += len(body)
        rows.append(batch.column(0).slice(taken))
    if texts:
        yield closed()


def run_rows(block: int, offset: int | np.ndarray, found: tuple[np.ndarray, ...]) -> pa.RecordBatch:
    anchor, stretch, first, count = found
    return pa.record_batch([pa.array(anchor.view(np.int64)), pa.array(stretch.view(np.int64)),
                            pa.array(np.full(len(first), block)), pa.array((first + offset).astype(np.int32)),
                            pa.array(count.astype(np.int32))], names=["anchor", "stretch", "block", "at", "n"])


def first_runs(batches: Iterable[pa.RecordBatch], length: int, passage: int) -> Iterator[pa.RecordBatch]:
    """The runs of all passages of each block (block, sizes, body)."""
    for batch in batches:
        for block, sizes, body in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
            text, sizes = np.frombuffer(body.as_buffer(), np.uint8), sizes.values.to_numpy()
            wanted = np.ones(len(text), bool)
            ends = np.cumsum(sizes)
            for end, size in zip(ends, sizes):
                wanted[end - min(size, passage - 1):end] = False
            for at in range(0, len(text) - passage + 1, SLAB):
                part = text[at:at + SLAB + passage - 1]
                yield run_rows(block, at, runs(part, wanted[at:at + SLAB], length, passage))


def next_runs(batches: Iterable[pa.RecordBatch], length: int, passage: int) -> Iterator[pa.RecordBatch]:
    """The runs, for a greater length, of the passages still open in each block (block, body, open)."""
    for batch in batches:
        for block, body, left in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
            text, left = np.frombuffer(body.as_buffer(), np.uint8), left.values
            at, n = (left.field(k).to_numpy() for k in ("at", "n"))
            order = np.argsort(at, kind="stable")
            at, n = at[order].astype(np.int64), n[order].astype(np.int64)
            sizes = n + passage - 1
            for part in np.array_split(np.arange(len(at)), max(1, int(sizes.sum()) // SLAB)):
                # The stretches lie end to end; passages across a seam are not wanted.
                starts = np.cumsum(sizes[part]) - sizes[part]
                inner = np.arange(int(sizes[part].sum())) - np.repeat(starts, sizes[part])
                origin = np.repeat(at[part], sizes[part]) + inner
                found = runs(text[origin], inner < np.repeat(n[part], sizes[part]), length, passage)
                # Runs of neighbouring stretches may touch only at a seam, which unwanted passages fill.
                yield run_rows(block, origin[found[2]] - found[2], found)


def judged(rows: DataFrame, last: bool) -> DataFrame:
    """Runs that matter further on: ``repeated`` says that all their passages repeat, ``open`` that they are compared again.

    A run leaves if no other has its anchor. If the stretch repeats as a whole,
    one of its copies stays open for those that share only a part of it.
    """
    if last:
        twice = stored(rows.groupBy("anchor", "stretch").agg(F.count("*").alias("c")).where("c > 1").drop("c"), "anchors")
        return rows.join(twice, ["anchor", "stretch"]).select(
            "block", "at", "n", F.lit(True).alias("repeated"), F.lit(False).alias("open"))
    shared = stored(rows.groupBy("anchor").agg(F.count("*").alias("c"), (F.min("stretch") != F.max("stretch")).alias("mixed"))
                    .where("c > 1").drop("c"), "anchors")
    alive = rows.join(shared, "anchor")
    alive = stored(alive, "stretches")
    mixed = alive.where("mixed")
    # Stored, so that the join can split the rows of a very common stretch.
    copies = stored(mixed.groupBy("anchor", "stretch").agg(F.count("*").alias("c"), F.min(F.struct("block", "at")).alias("one")),
                    "copies")
    told = mixed.join(copies, ["anchor", "stretch"]).select(
        "block", "at", "n", (F.col("c") > 1).alias("repeated"), (F.struct("block", "at") == F.col("one")).alias("open"))
    same = alive.where("not mixed").select("block", "at", "n", F.lit(True).alias("repeated"), F.lit(False).alias("open"))
    return told.unionByName(same)


def widened(gone: np.ndarray, text: np.ndarray) -> np.ndarray:
    """``gone`` with every other byte of the UTF-8 characters that it has a part of."""
    gone, inner = gone.copy(), text & 0xC0 == 0x80
    # A character has up to three bytes after its first.
    for _ in range(3):
        gone[:-1] |= gone[1:] & inner[1:]
    for _ in range(3):
        gone[1:] |= gone[:-1] & inner[1:]
    return gone


def cut(batches: Iterable[pa.RecordBatch], passage: int, characters: bool) -> Iterator[pa.RecordBatch]:
    """One row per document of each block (rows, sizes, body, found), without the repeated passages."""
    for batch in batches:
        for others, sizes, body, found in zip(*(batch.column(k) for k in range(4))):
            text, ends = np.frombuffer(body.as_buffer(), np.uint8), np.cumsum(sizes.values.to_numpy())
            marks = np.zeros(len(text) + 1, np.int32)
            if found.is_valid:
                at, n = (found.values.field(k).to_numpy().astype(np.int64) for k in ("at", "n"))
                np.add.at(marks, at, 1)
                np.add.at(marks, at + n + passage - 1, -1)
            gone = np.cumsum(marks[:-1]) > 0
            if characters:
                gone = widened(gone, text)
            kept, removed = [], []
            for end, size in zip(ends, sizes.as_py()):
                own, body_part = gone[end - size:end], text[end - size:end]
                edges = np.flatnonzero(np.diff(own, prepend=False, append=False)).reshape(-1, 2)
                kept.append((body_part[~own] if len(edges) else body_part).tobytes())
                removed.append([{"start": a, "end": b} for a, b in edges.tolist()])
            spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.record_batch([others.values, pa.array(sizes.values, pa.int64()), pa.array(kept, pa.binary()),
                                   pa.array(removed, spans)], names=["row", "n_bytes", "kept", "removed"])


def remove_repeats(docs: DataFrame, passage: int = 200, characters: bool = False) -> DataFrame:
    """``docs`` with ``n_bytes``, ``kept`` and ``removed`` in place of ``text``.

    Every byte is removed that lies in a string of ``passage`` bytes (32 at
    least) which also begins at another place of the corpus, the same document
    included. ``kept`` holds the other bytes, ``removed`` the cut spans. Null and
    short texts keep all they have, repeated rows lose everything long enough,
    other columns stay, but for those named like the new ones, and an empty table
    gives an empty one. With ``characters``, a character that a cut would split
    goes as a whole, so that ``kept`` is valid UTF-8.

    No passage is taken for another unless two ranks of 64 bits agree on it.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = min(MOST_BUCKETS, max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // (4 * BLOCK)))
    # The texts are written once, in buckets, so that each round's findings meet them without another exchange.
    name = f"passages_{uuid.uuid4().hex}"
    others = docs.drop("text", "n_bytes", "kept", "removed").columns
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"), "text")
    kind = rows.schema["row"].dataType.simpleString()
    (rows.mapInArrow(blocks, f"block long, rows array<{kind}>, sizes array<int>, body binary").write.bucketBy(buckets, "block")
     .option("path", run_dir(spark, "passages")).option("compression", "zstd").saveAsTable(name))
    texts = spark.table(name)
    # The name has served its purpose: the files stay, and ``texts`` knows their buckets.
    spark.sql(f"drop table {name}")

    def gathered(runs_found: DataFrame, name: str) -> DataFrame:
        return runs_found.groupBy("block").agg(F.collect_list(F.struct("at", "n")).alias(name))

    lengths = [max(8, passage // 3), max(8, passage - 16), passage]
    found, left = [], None
    for length in lengths:
        if left is None:
            rows = texts.select("block", "sizes", "body").mapInArrow(lambda b, k=length: first_runs(b, k, passage), RUNS)
        else:
            rows = (texts.select("block", "body").join(gathered(left, "open"), "block")
                    .mapInArrow(lambda b, k=length: next_runs(b, k, passage), RUNS))
        verdicts = stored(judged(stored(rows, "runs"), length == passage), "verdicts")
        found.append(verdicts.where("repeated").select("block", "at", "n"))
        left = verdicts.where("open").select("block", "at", "n")
    repeated = found[0].unionByName(found[1]).unionByName(found[2])
    return (texts.join(gathered(repeated, "found"), "block", "left").select("rows", "sizes", "body", "found")
            .mapInArrow(lambda b: cut(b, passage, characters),
                        f"row {kind}, n_bytes long, kept binary, removed array<struct<start:long,end:long>>")
            .select("row.*", "n_bytes", "kept", "removed"))
