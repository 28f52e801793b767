"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of the n-grams usual in it. The filters lie
side by side: slot s holds one bit per language, so a few lookups joined by AND
return all languages that contain an n-gram. A text's n-grams are counted per
language, the count expected from false positives is taken off, and the
language that knows the largest share of them wins.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regwatch.llm.storage import stored

GRAM = 4
SLOTS = 1 << 20
HASHES = 3
#: Bit b of each byte value.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
MIX = np.uint64(0x9E3779B97F4A7C15)

_letters: list[np.ndarray] = []


def letters() -> np.ndarray:
    """Whether each code point is a letter; built once per process."""
    if not _letters:
        _letters.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000))
    return _letters[0]


def grams(text: str | None) -> np.ndarray:
    """64-bit hashes of the n-grams of a lower-cased text that have a letter second.

    Everything but letters counts as a space, also before and after the text.
    """
    points = np.frombuffer(f" {text or ''}   ".lower().encode("utf-32-le"), "<u4")
    letter = letters()[points]
    points = np.where(letter, points, 32).astype(np.uint64)
    end = len(points) - GRAM + 1
    # 21 bits hold a code point: the first three characters are exact, the fourth is mixed in.
    joined = points[:end] | points[1:end + 1] << np.uint64(21) | points[2:end + 2] << np.uint64(42)
    joined = (joined * MIX) ^ (joined >> np.uint64(29))
    hashed = (joined + points[3:end + 3]) * MIX
    return (hashed ^ hashed >> np.uint64(32))[letter[1:end + 1]]


def slots(hashes: np.ndarray) -> Iterator[np.ndarray]:
    """The slots of each hash, by double hashing."""
    step = hashes >> np.uint64(40) | np.uint64(1)
    for k in range(HASHES):
        yield (hashes + np.uint64(k) * step & np.uint64(SLOTS - 1)).astype(np.int64)


@dataclass
class LanguageFilters:
    """``bits`` has a row per slot and a bit per language; ``false_rate`` is each language's share of false hits."""

    names: list[str]
    bits: np.ndarray
    false_rate: np.ndarray

    @classmethod
    def of(cls, known: dict[str, np.ndarray]) -> LanguageFilters:
        names = sorted(known)
        bits = np.zeros((SLOTS, max(1, -(-len(names) // 8))), np.uint8)
        fill = np.zeros(len(names))
        for k, name in enumerate(names):
            own = np.zeros(SLOTS, bool)
            for at in slots(known[name]):
                own[at] = True
            bits[own, k // 8] |= np.uint8(1 << k % 8)
            fill[k] = own.mean()
        return cls(names, bits, fill ** HASHES)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and its share of known n-grams; ``und`` and 0 without a letter."""
        hashes = grams(text)
        if not len(hashes) or not self.names:
            return "und", 0.0
        found = None
        for at in slots(hashes):
            hit = self.bits[at]
            found = hit if found is None else found & hit
        counts = np.concatenate([np.bincount(column, minlength=256) @ BYTE_BITS for column in found.T])
        share = counts[:len(self.names)] / len(hashes)
        share = np.clip((share - self.false_rate) / (1 - self.false_rate), 0, 1)
        best = int(share.argmax())
        return self.names[best], float(share[best])


def fit(labelled: DataFrame, sample: int = 4000, kept: int = 20_000, usual: float = 0.3) -> LanguageFilters:
    """Filters learned from ``labelled`` (doc_id, text, lang).

    About ``sample`` documents of each language are read, drawn by a hash of
    their ids. An n-gram belongs to a language if two documents or more have it
    and its share of them is at least ``usual`` of its largest share in any
    language; the ``kept`` most frequent form the filter. Rows without a text or
    language teach nothing.
    """
    usable = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    sizes = usable.groupBy("lang").count().collect()
    shares = {row.lang: min(1.0, sample / row["count"]) for row in sizes}
    if not shares:
        return LanguageFilters.of({})
    share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])[F.col("lang")]
    drawn = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own: dict[str, list[np.ndarray]] = {}
            for text, lang in zip(batch.column(0), batch.column(1).to_pylist()):
                own.setdefault(lang, []).append(np.unique(grams(text.as_py())))
            for lang, found in own.items():
                gram, docs = np.unique(np.concatenate(found), return_counts=True)
                yield pa.record_batch([pa.array([lang] * len(gram), pa.string()), pa.array(gram.view(np.int64)),
                                       pa.array(docs.astype(np.int64))], names=["lang", "gram", "docs"])

    counts = (drawn.select("text", "lang").mapInArrow(counted, "lang string, gram long, docs long")
              .groupBy("lang", "gram").agg(F.sum("docs").alias("docs")).where("docs > 1"))
    read = F.create_map(*[F.lit(x) for row in sizes for x in (row.lang, float(min(row["count"], sample)))])
    rate = F.col("docs") / read[F.col("lang")]
    # A partition of this window has one row per language.
    most = F.max("rate").over(Window.partitionBy("gram"))
    counts = stored(counts.withColumn("rate", rate).withColumn("most", most).where(F.col("rate") >= usual * F.col("most")),
                    "language-grams")
    known = {}
    for lang in shares:
        top = counts.where(F.col("lang") == lang).orderBy(F.desc("docs"), "gram").limit(kept).select("gram")
        known[lang] = top.toPandas()["gram"].to_numpy(np.int64).view(np.uint64)
    return LanguageFilters.of(known)


def predict(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, from the whole of each ``text`` and nothing else.

    A null text or one without a letter is ``und`` with score 0. A text in a
    script that no learned language uses gets some learned language with score 0.
    Repeated rows are judged alike, existing columns of these names are replaced,
    and an empty table stays empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)
    others = docs.drop("lang_pred", "score")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in others.schema) + ", lang_pred string, score double"
    at = others.columns.index("text")

    def predicted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(text.as_py()) for text in batch.column(at)]
            yield pa.record_batch([*batch.columns, pa.array([x[0] for x in found], pa.string()),
                                   pa.array([x[1] for x in found], pa.float64())],
                                  names=[*batch.schema.names, "lang_pred", "score"])

    return others.mapInArrow(predicted, schema)
