"""Drop lines that many documents share, such as menus, notices and licences.

Each document's lines are exploded once, as digests with their positions. The
digests that enough documents hold join back to their positions, and each
document is put together from the lines that are left. Texts meet only their own
positions, so neither a very common line nor a set of common lines of any size
is gathered anywhere.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from regwatch.llm.storage import stored

#: White space that does not count at either end of a line.
SPACE = b" \t\n\x0b\x0c\r"
FOUND = "a long, b long, line binary, positions array<int>"


def exploded(batches: Iterable[pa.RecordBatch], shortest: int) -> Iterator[pa.RecordBatch]:
    """For each document (a, b, text): its distinct lines as digests, with the positions of each."""
    for batch in batches:
        owners, digests, positions = [], [], []
        for row, text in enumerate(batch.column(2)):
            held: dict[bytes, list[int]] = {}
            for at, line in enumerate(text.as_buffer().to_pybytes().split(b"\n") if text.is_valid else ()):
                # Lower-casing bytes changes A to Z only.
                key = line.strip(SPACE).lower()
                if len(key) >= shortest and (shortest < 2 or len(key.decode()) >= shortest):
                    held.setdefault(blake2b(key, digest_size=16).digest(), []).append(at)
            owners += [row] * len(held)
            digests += held
            positions += held.values()
        rows = pa.array(owners, pa.int32())
        yield pa.record_batch([batch.column(0).take(rows), batch.column(1).take(rows), pa.array(digests, pa.binary()),
                               pa.array(positions, pa.list_(pa.int32()))], names=["a", "b", "line", "positions"])


def reassembled(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows (row, text, gone) with the lines at the positions in ``gone`` left out."""
    for batch in batches:
        texts, counts, dropped = [], [], []
        for text, gone in zip(batch.column(1), batch.column(2)):
            body = text.as_buffer().to_pybytes() if text.is_valid else b""
            if gone.is_valid:
                lines = body.split(b"\n")
                out = {at for part in gone.as_py() for at in part}
                counts.append(len(lines))
                dropped.append(len(out))
                body = b"\n".join(line for at, line in enumerate(lines) if at not in out)
            else:
                counts.append(body.count(b"\n") + 1)
                dropped.append(0)
            texts.append(body)
        yield pa.record_batch([batch.column(0), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()),
                               pa.array(dropped, pa.int64())], names=["row", "text", "n_lines", "n_dropped"])


def drop_common_lines(docs: DataFrame, documents: int = 10, shortest: int = 1) -> DataFrame:
    """``docs`` without the lines that ``documents`` or more of them hold, and with ``n_lines`` and ``n_dropped``.

    Lines end at a line feed. They are compared without white space at their
    ends and with A to Z in lower case; lines of fewer than ``shortest`` code
    points then always stay, the empty ones among them. A line counts once for
    each document that holds it, however often it stands there. All its copies
    go; the other lines stay as written, joined by line feeds. ``n_lines``
    counts the lines before.

    A null text is one empty line and becomes an empty text. Repeated rows are
    documents of their own, null ids are allowed, columns named like the new ones
    are replaced, and an empty table gives an empty one. A text is split whole
    inside its task, however long it is.
    """
    others = docs.drop("text", "n_lines", "n_dropped").columns
    whole = F.struct(*[F.col(f"`{c}`") for c in others]) if others else F.struct(F.lit(0).alias("_"))
    # A row is known by 128 bits of its id and text. Rows equal in both lose the same lines.
    named = [F.col("doc_id")] if "doc_id" in docs.columns else []
    key = [F.xxhash64(F.lit(seed), *named, "text").alias(name) for seed, name in enumerate("ab")]
    found = docs.select(*key, "text").mapInArrow(lambda batches: exploded(batches, max(1, shortest)), FOUND)
    found = stored(found, "lines")
    # The count is combined where the rows lie, so a line that most documents hold moves as a few numbers.
    common = stored(found.groupBy("line").agg(F.count("*").alias("n")).where(F.col("n") >= documents).select("line"),
                    "common-lines")
    gone = found.join(common, "line").groupBy("a", "b").agg(F.collect_set("positions").alias("gone"))
    rows = docs.select(whole.alias("row"), "text", *key).join(gone, ["a", "b"], "left").select("row", "text", "gone")
    schema = StructType([rows.schema["row"], rows.schema["text"]]).add("n_lines", "long").add("n_dropped", "long")
    kept = rows.mapInArrow(reassembled, schema)
    return kept.select(*[F.col("row").getField(c).alias(c) for c in others], "text", "n_lines", "n_dropped")
