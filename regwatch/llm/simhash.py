"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A document's fingerprint has a bit set where more than half of its shingles'
hashes have it. To find all fingerprints within ``radius`` differing bits, each
bit position gets a non-zero code of radius + 1 bits, and each non-zero vector
gives a mask: the positions whose code has an odd product with it. For any
``radius`` positions there is a vector orthogonal to all their codes, so two
fingerprints that differ only there agree under its mask: no pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regwatch.llm.components import components
from regwatch.llm.storage import stored

BITS = 64
#: Fingerprints of one bucket that are compared with each other directly.
BUCKET = 500


def fingerprint(text: str | None, shingle: int) -> int:
    """The fingerprint of a text as a signed 64-bit number; zero without words."""
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    runs = zip(*(words[k:] for k in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs], ">u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 4096):
        ones += np.unpackbits(hashes[at:at + 4096].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int = 3, *others: Column) -> DataFrame:
    """(doc_id, fingerprint) of each document, A-Z lower-cased, words split at ASCII white space.

    ``others`` are columns to keep between the two.
    """

    def computed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *kept, texts = batch.columns
            values = pa.array([fingerprint(text.as_py(), shingle) for text in texts], pa.int64())
            yield pa.record_batch([*kept, values], names=[*batch.schema.names[:-1], "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long"), *others, "text")
    kinds = [f"{name} {kind}" for name, kind in rows.dtypes[:-1]]
    return rows.mapInArrow(computed, ", ".join([*kinds, "fingerprint long"]))


def masks(radius: int) -> list[int]:
    """The covering masks as signed numbers, 2^(radius + 1) - 1 of them."""
    vectors = range(1, 2 << radius)
    codes = [1 + i % len(vectors) for i in range(BITS)]
    rows = [sum(((v & c).bit_count() & 1) << i for i, c in enumerate(codes)) for v in vectors]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in rows]


def bucket_links(batches: Iterable[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Per bucket, a link from each fingerprint to the least one of its group."""
    for batch in batches:
        ends, roots = [], []
        for members in batch.column(0):
            x = np.sort(members.values.to_numpy())
            near = np.bitwise_count((x[:, None] ^ x).view(np.uint64)) <= radius
            root, before = np.arange(len(x)), None
            while before is None or (root != before).any():
                before = root
                root = np.where(near, before, len(x)).min(1)
            moved = root != np.arange(len(x))
            ends.append(x[moved])
            roots.append(x[root[moved]])
        if ends:
            yield pa.record_batch([pa.array(np.concatenate(ends)), pa.array(np.concatenate(roots))], names=["a", "b"])


def near_links(values: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that join all distinct ``fingerprint`` values within ``radius`` (0 to 2) bits.

    Small buckets are compared directly. In larger ones no pairs are formed:
    two fingerprints are within two bits exactly when some value is within one
    bit of both, and at most 65 fingerprints can share such a value. They are
    within one bit exactly when that value can be one of the two.
    """
    if radius not in (0, 1, 2):
        raise ValueError(f"radius must be 0, 1 or 2, not {radius}")
    keys = F.array(*[F.struct(F.lit(t).alias("t"), F.col("fingerprint").bitwiseAND(m).alias("key"))
                     for t, m in enumerate(masks(radius))])
    tables = values.select("fingerprint", F.inline(keys))
    sizes = tables.groupBy("t", "key").agg(F.count("*").alias("n")).where("n > 1")
    shared = tables.join(sizes, ["t", "key"])
    small = (shared.where(F.col("n") <= BUCKET).groupBy("t", "key")
             .agg(F.collect_list("fingerprint").alias("members")).select("members"))
    found = small.mapInArrow(lambda batches: bucket_links(batches, radius), "a long, b long")
    flips = [0, *(1 << b for b in range(BITS - 1)), -(1 << BITS - 1)]
    around = F.explode(F.array(*[F.col("fingerprint").bitwiseXOR(F.lit(f).cast("long")) for f in flips]))
    groups = (shared.where(F.col("n") > BUCKET).select("fingerprint").distinct().withColumn("between", around)
              .groupBy("between").agg(F.sort_array(F.collect_list("fingerprint")).alias("x")).where(F.size("x") > 1))
    hub = F.col("x")[0] if radius == 2 else F.when(F.array_contains("x", F.col("between")), F.col("between"))
    linked = groups.select(F.explode("x").alias("a"), hub.alias("b")).where("a != b")
    # Distinct values are never within zero bits.
    return (found.unionByName(linked) if radius else found).distinct()


def rooted(known: DataFrame, key: Column, radius: int) -> DataFrame:
    """(fingerprint, first, root) of each distinct fingerprint: its least ``key``, and the fingerprint that names its group."""
    first = known.groupBy("fingerprint").agg(F.min(key).alias("first"))
    roots = components(near_links(first.select("fingerprint"), radius)).withColumnRenamed("node", "fingerprint")
    return first.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) of each document of ``docs`` (doc_id, text).

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    component_id is the smallest doc_id that links reach. Null, empty and blank
    texts have fingerprint zero and link like any other. Repeated rows and ids
    are kept, null ids take part but name no component, other columns are
    ignored, and an empty table gives an empty one.
    """
    known = stored(fingerprints(docs, shingle), "fingerprints")
    linked = rooted(known, F.col("doc_id"), radius)
    named = linked.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = linked.join(named, "root").select("fingerprint", "component_id")
    return known.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def representatives(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """(doc_id, text_hash) of one document of each group of near duplicates: the smallest id, then the least hash.

    The hash, ``xxhash64`` of the text, tells apart different texts that share an id.
    """
    known = stored(fingerprints(docs, shingle, F.xxhash64("text").alias("text_hash")), "fingerprints")
    groups = rooted(known, F.struct("doc_id", "text_hash"), radius)
    return groups.groupBy("root").agg(F.min("first").alias("first")).select("first.*")
