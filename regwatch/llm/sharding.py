"""Deal documents into shards of nearly equal bytes with one exchange.

Histogram sort: every document has a place on a line of 63-bit keys, and the
shards are intervals of that line. The boundaries are found by counting the
exact bytes below candidate keys: each round splits the interval in which a
boundary must lie into 1,024 parts and counts again, until every boundary is
within the tolerance. Only then are the rows exchanged, once.

The upper bits of a key come from the text and the lower ones from the id, so
equal texts stay in one shard unless all their copies together are a large part of
one.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regwatch.llm.storage import stored

KEY_BITS, ROW_BITS, ROUND_BITS = 63, 23, 10
#: Part of a shard up to which equal texts are kept together, though a boundary is then off by half of it at most.
KEPT_TOGETHER = 0.05
#: Rows that one task numbers.
CELL_ROWS = 100_000


def boundaries(rows: DataFrame, shards: int, tolerance: float) -> list[int]:
    """The keys at which the shards after the first begin; ``rows`` has ``key`` and ``size``."""
    total = rows.agg(F.sum("size")).first()[0] or 0
    wanted = [total * s // shards for s in range(1, shards)]
    slack = tolerance * total / shards
    # For each boundary, the first key of its interval and the bytes below that.
    open_at = dict.fromkeys(range(len(wanted)), (0, 0))
    found: dict[int, int] = {}
    shift = KEY_BITS
    while open_at:
        width, shift = shift, max(0, shift - ROUND_BITS)
        within = sorted({low >> width for low, _ in open_at.values()})
        parts = (rows.where(F.shiftright("key", width).isin(within) if width < KEY_BITS else F.lit(True))
                 .groupBy(F.shiftright("key", shift).alias("part")).agg(F.sum("size").alias("size")).collect())
        sizes = sorted((row.part, row["size"]) for row in parts)
        for s, (low, below) in list(open_at.items()):
            own = [x for x in sizes if x[0] >> (width - shift) == low >> width]
            sums = [below, *accumulate((n for _, n in own), initial=below)][1:]
            last = max((k for k, n in enumerate(sums) if n <= wanted[s]), default=0)
            near = min((k for k in (last, last + 1) if k < len(sums)), key=lambda k: abs(sums[k] - wanted[s]))
            # At this width a part holds the copies of one text.
            together = shift == ROW_BITS and last < len(own) and own[last][1] <= KEPT_TOGETHER * total / shards
            if abs(sums[near] - wanted[s]) <= slack or together or not shift or last == len(own):
                found[s] = (own[near - 1][0] + 1 << shift) if near else low
                del open_at[s]
            else:
                open_at[s] = (own[last][0] << shift, sums[last])
    return [found[s] for s in sorted(found)]


def shard_by_bytes(docs: DataFrame, shards: int = 24, tolerance: float = 0.002) -> DataFrame:
    """``docs`` (doc_id, text and any others) with ``size``, ``shard`` and ``slot``.

    A document's size is its text's UTF-8 bytes plus 8 for its id; a null text
    has none. Slots number the rows of a shard from 0 without gaps. Repeated
    rows are kept and numbered apart, columns named like the new ones are
    replaced, and an empty table stays empty.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8
    place = F.xxhash64("doc_id")
    low = (1 << ROW_BITS) - 1
    key = (F.xxhash64("text").bitwiseAND(((1 << KEY_BITS) - 1) & ~low)).bitwiseOR(place.bitwiseAND(low))
    keyed = docs.withColumns({"size": size, "_key": key})
    narrow = stored(keyed.select(F.col("_key").alias("key"), "size"), "shard-keys")
    shard = F.lit(0)
    for at in boundaries(narrow, shards, tolerance):
        shard = shard + (F.col("_key") >= at).cast("int")
    # Numbers run within cells of a shard; a cell's first number follows the cells before it.
    cells = 1 + narrow.count() // (shards * CELL_ROWS)
    dealt = keyed.withColumns({"shard": shard, "_cell": F.pmod(F.shiftright(place, 8), F.lit(cells))})
    counts = dealt.groupBy("shard", "_cell").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("shard").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("shard", "_cell", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    number = F.row_number().over(Window.partitionBy("shard", "_cell").orderBy("_key", "doc_id")) - 1
    return (dealt.withColumn("_number", number).join(firsts, ["shard", "_cell"])
            .withColumn("slot", F.col("_first") + F.col("_number"))
            .drop("_key", "_cell", "_first", "_number"))
