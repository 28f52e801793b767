"""Pack tokenised documents into training sequences of a fixed length.

Bounded-space online best fit: a piece goes to the open sequence with the
least free space that still holds it. The open sequences sit in a bitset keyed
by free space, and when one too many is open the fullest closes. A task holds
no more than its open sequences, and no row is shuffled for the first pass.
What is still open when a task ends is packed again by its lengths alone, largest
pieces first.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regwatch.llm.storage import stored
from regwatch.llm.words import END_ID, word_ids

SCHEMA = ("doc_id long, piece int, start long, length long, ids binary, "
          "sequence_id long, offset long, settled boolean")
#: Pieces that one task of the second pass packs.
REPACKED = 200_000


class OpenSequences:
    """A fixed number of open sequences; ``bits`` has bit f set where one has f free tokens."""

    def __init__(self, room: int, most: int):
        self.room, self.most = room, most
        self.bits, self.count = 0, 0
        self.by_free: dict[int, list[list]] = defaultdict(list)

    def take(self, free: int) -> list:
        held = self.by_free[free]
        sequence = held.pop()
        if not held:
            self.bits &= ~(1 << free)
        self.count -= 1
        return sequence

    def fullest(self) -> list:
        return self.take((self.bits & -self.bits).bit_length() - 1)

    def add(self, size: int, piece: tuple) -> Iterator[list]:
        """Place a piece; yields the sequences that close."""
        fitting = self.bits >> size
        if fitting:
            free = size + (fitting & -fitting).bit_length() - 1
            sequence = self.take(free)
        else:
            free, sequence = self.room, []
        sequence.append((piece, self.room - free))
        free -= size
        if not free:
            yield sequence
            return
        self.by_free[free].append(sequence)
        self.bits |= 1 << free
        self.count += 1
        if self.count > self.most:
            yield self.fullest()

    def rest(self) -> Iterator[list]:
        while self.count:
            yield self.fullest()


def pieces(batches: Iterable[pa.RecordBatch], room: int, tokenizer: str | None) -> Iterator[tuple]:
    """(doc_id, piece, start, length, ids) of each document, cut only where it exceeds ``room``."""
    encode, end = word_ids(tokenizer).encode_all, END_ID.to_bytes(4, "little")
    for batch in batches:
        for doc_id, ids in zip(batch.column(0).to_pylist(), encode(batch.column(1))):
            ids += end
            for k, at in enumerate(range(0, len(ids), 4 * room)):
                part = ids[at:at + 4 * room]
                yield doc_id, k, at // 4, len(part) // 4, part


def placed(rows: Iterable[tuple], room: int, most: int, second: bool) -> Iterator[pa.RecordBatch]:
    """Record batches of packed pieces; ``settled`` is false for sequences open at the end."""
    names = [field.split()[0] for field in SCHEMA.split(", ")]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.bool_()]
    base, made, out = TaskContext.get().partitionId() << 33, 0, []

    def flushed() -> pa.RecordBatch:
        batch = pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)
        out.clear()
        return batch

    def numbered(sequences: Iterable[list], settled: bool) -> Iterator[pa.RecordBatch]:
        nonlocal made
        for sequence in sequences:
            number = -1 - (base + made) if second else base + made
            made += 1
            out.extend((*piece, number, offset, settled) for piece, offset in sequence)
            if len(out) >= 2000:
                yield flushed()

    open_ones = OpenSequences(room, most)
    for row in rows:
        yield from numbered(open_ones.add(row[3], row), True)
    yield from numbered(open_ones.rest(), second)
    if out:
        yield flushed()


def pack(docs: DataFrame, room: int = 4096, most_open: int = 256, tokenizer: str | None = None) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and pack them into sequences of at most ``room`` tokens.

    One row per piece: its document, number and start there, length, ids
    (little-endian 32-bit), sequence and offset in it. A null text counts as
    empty: it holds the end id only. Other columns are ignored, repeated ids
    are packed as separate documents, and an empty table gives an empty one.
    """

    def first(batches):
        return placed(pieces(batches, room, tokenizer), room, most_open, False)

    def again(batches):
        rows = (tuple(row.values()) for batch in batches for row in batch.to_pylist())
        return placed(rows, room, REPACKED, True)

    packed = stored(docs.select("doc_id", "text").mapInArrow(first, SCHEMA), "packed")
    rest = packed.where(~F.col("settled"))
    tasks = 1 + rest.count() // REPACKED
    # Only lengths are packed again. A piece is known by its first place, and its ids join it at the new one.
    lengths = rest.select(F.col("sequence_id").alias("doc_id"), F.lit(0).alias("piece"), F.col("offset").alias("start"),
                          "length", F.lit(None).cast("binary").alias("ids"))
    moved = lengths.repartition(tasks).sortWithinPartitions(F.desc("length"), "doc_id", "start").mapInArrow(again, SCHEMA)
    place = ["sequence_id", "offset"]
    moved = moved.select(F.col("doc_id").alias("sequence_id"), F.col("start").alias("offset"),
                         *[F.col(name).alias(f"new_{name}") for name in place])
    again_packed = rest.join(moved, place).drop(*place).withColumnsRenamed({f"new_{name}": name for name in place})
    return packed.where("settled").unionByName(again_packed).drop("settled")
