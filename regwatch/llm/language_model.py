"""Score texts with a log-bilinear language model trained by noise contrast.

The model predicts the class of a token from the two classes before it: the
context vectors of these, weighted by position, are multiplied with each class's
target vector and added to its bias. The most frequent words are classes of
their own; all others share classes by their last two characters, and within
such a class a word has its smoothed share of the corpus counts. Training by
noise-contrastive estimation runs in every partition over all its texts, and the
partitions' parameters are averaged. As the context takes few values, one matrix
product per block of contexts gives all normalisers, and scoring only looks up.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from regwatch.llm.storage import stored

#: The end token: no word has a space.
END = " "
WORDS, ENDINGS, WIDTH = 447, 64, 24
CLASSES = 1 + WORDS + ENDINGS
#: Most words whose counts every worker holds; the others meet their counts in a join.
HELD = 150_000
BATCH, NOISE, RATE = 8192, 48, 0.05


def tokens(text: str | None) -> list[bytes]:
    """Words of a text with A-Z lower-cased, split at ASCII white space."""
    return text.encode().lower().split() if text else []


def ending_class(word: str) -> int:
    return 1 + WORDS + zlib.crc32(word[-2:].encode()) % ENDINGS


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, c) over all texts; the end token counts once per document."""

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter({END.encode(): len(batch)})
            for text in batch.column(0):
                counts.update(tokens(text.as_py()))
            yield pa.record_batch([pa.array(list(counts), pa.binary()).cast(pa.string()),
                                   pa.array(list(counts.values()), pa.int64())], names=["word", "c"])

    return docs.select("text").mapInArrow(counted, "word string, c long").groupBy("word").agg(F.sum("c").alias("c"))


@dataclass
class Vocabulary:
    """The held words with their counts and classes, and each class's size."""

    place: dict[bytes, int]
    counts: np.ndarray
    classes: np.ndarray
    #: Tokens of each class, and the sum of c + 1 over its words plus one for an unseen word.
    tokens: np.ndarray
    spread: np.ndarray
    total: int
    distinct: int

    @classmethod
    def of(cls, counts: DataFrame) -> Vocabulary:
        # A few hundred levels of frequency tell from which one on the words are few enough to hold.
        level = F.floor(F.log2("c") * 8)
        room, least = HELD, None
        for row in sorted(counts.groupBy(level.alias("level")).agg(F.count("*").alias("v")).collect(), reverse=True):
            room -= row.v
            if room < 0:
                break
            least = row.level
        held = counts.where(F.lit(False) if least is None else level >= least).toPandas()
        held = held.sort_values(["c", "word"], ascending=[False, True], ignore_index=True)
        own = held.loc[held["word"] != END, "word"].head(WORDS)
        single = {END: 0} | {word: 1 + k for k, word in enumerate(own)}
        by_ending = (counts.where(~F.col("word").isin(list(single)))
                     .groupBy((1 + WORDS + F.crc32(F.substring("word", -2, 2)) % ENDINGS).cast("int").alias("k"))
                     .agg(F.sum("c").alias("c"), F.count("*").alias("v")).collect())
        size, spread = np.zeros(CLASSES), np.ones(CLASSES)
        for word, c in zip(held["word"], held["c"]):
            if word in single:
                size[single[word]] = c
        for row in by_ending:
            size[row.k], spread[row.k] = row.c, row.c + row.v + 1
        total = counts.agg(F.sum("c"), F.count("*")).first()
        return cls({word.encode(): k for k, word in enumerate(held["word"])}, held["c"].to_numpy(np.float64),
                   np.array([single.get(w, ending_class(w)) for w in held["word"]], np.int64), size, spread,
                   int(total[0] or 0), int(total[1]))

    def find(self, text: str | None) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Places (-1: not held) and classes of a text's tokens, the end included, and the words not held."""
        words = [*tokens(text), END.encode()]
        get = self.place.get
        places = np.fromiter((get(w, -1) for w in words), np.int64, len(words))
        classes = self.classes[places] if len(self.classes) else np.zeros(len(words), np.int64)
        others = np.flatnonzero(places < 0)
        rest = [words[k] for k in others]
        classes[others] = [ending_class(w.decode()) if w != END.encode() else 0 for w in rest]
        return places, classes, rest


class LogBilinear:
    """Context and target vectors, position weights and biases."""

    NAMES = ("context", "target", "weight", "bias")

    def __init__(self, frequency: np.ndarray):
        rng = np.random.default_rng(7)
        self.noise = (frequency + 1) / (frequency + 1).sum()
        self.context = rng.normal(0, 0.1, (CLASSES, WIDTH))
        self.target = rng.normal(0, 0.1, (CLASSES, WIDTH))
        self.weight = np.ones((2, WIDTH))
        self.bias = np.log(self.noise)

    def pack(self) -> bytes:
        return np.concatenate([getattr(self, name).ravel() for name in self.NAMES]).astype("<f8").tobytes()

    def unpack(self, values: np.ndarray) -> None:
        at = 0
        for name in self.NAMES:
            shape = getattr(self, name).shape
            size = int(np.prod(shape))
            setattr(self, name, values[at:at + size].reshape(shape).copy())
            at += size

    def train(self, near: np.ndarray, far: np.ndarray, word: np.ndarray, rng: np.random.Generator,
              past: dict[str, np.ndarray]) -> None:
        """One step of noise-contrastive estimation with adaptive rates; ``near`` is the class just before."""
        drawn = rng.choice(CLASSES, NOISE, p=self.noise)
        odds = np.log(NOISE * self.noise)
        a, b, t = self.context[near], self.context[far], self.target[word]
        query = a * self.weight[0] + b * self.weight[1]
        true = 1 / (1 + np.exp(-np.clip((query * t).sum(1) + self.bias[word] - odds[word], -30, 30))) - 1
        # By far the largest table of a step: single precision and one buffer suffice for it.
        noise = self.target[drawn].astype(np.float32)
        false = query.astype(np.float32) @ noise.T
        false += (self.bias[drawn] - odds[drawn]).astype(np.float32)
        np.negative(np.clip(false, -30, 30, out=false), out=false)
        np.exp(false, out=false)
        false += 1
        np.reciprocal(false, out=false)
        pull = true[:, None] * t + false @ noise
        steps = {name: np.zeros_like(getattr(self, name)) for name in self.NAMES}
        for k in range(WIDTH):
            steps["context"][:, k] = (np.bincount(near, pull[:, k] * self.weight[0, k], CLASSES)
                                      + np.bincount(far, pull[:, k] * self.weight[1, k], CLASSES))
            steps["target"][:, k] = np.bincount(word, true * query[:, k], CLASSES)
        np.add.at(steps["target"], drawn, false.T @ query.astype(np.float32))
        steps["weight"][:] = (pull * a).sum(0), (pull * b).sum(0)
        steps["bias"] = np.bincount(word, true, CLASSES) + np.bincount(drawn, false.sum(0), CLASSES)
        for name, step in steps.items():
            past[name] = past.get(name, 1e-6) + step ** 2
            getattr(self, name)[:] -= RATE * step / np.sqrt(past[name])

    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores of each class after a near and after a far one, and the log normaliser of each context."""
        near = (self.context * self.weight[0]) @ self.target.T + self.bias
        far = (self.context * self.weight[1]) @ self.target.T
        norm = np.empty((CLASSES, CLASSES))
        for k in range(CLASSES):
            scores = near[k] + far
            top = scores.max(1)
            norm[k] = top + np.log(np.exp(scores - top[:, None]).sum(1))
        return near, far, norm


def fit(docs: DataFrame, vocabulary: Vocabulary) -> LogBilinear:
    """Train on every text of ``docs``: each partition for itself, then the weighted mean."""
    model = LogBilinear(vocabulary.tokens)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, model))

    def trained(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, start = shared.value
        own = LogBilinear(words.tokens)
        own.unpack(np.frombuffer(start.pack(), "<f8"))
        rng, past, seen, held = np.random.default_rng(11), {}, 0, []

        def learn() -> None:
            x = np.concatenate(held)
            order = rng.permutation(len(x) - 2)
            for at in range(0, len(order), BATCH):
                k = order[at:at + BATCH]
                own.train(x[k + 1], x[k], x[k + 2], rng, past)
            held.clear()

        for batch in batches:
            size = 0
            for text in batch.column(0):
                # Two end tokens stand before each text.
                held.append(np.append([0, 0], words.find(text.as_py())[1]))
                size += len(held[-1])
                seen += len(held[-1]) - 2
                if size > 64 * BATCH:
                    learn()
                    size = 0
            if held:
                learn()
        if seen:
            yield pa.record_batch([pa.array([seen]), pa.array([own.pack()])], names=["n", "model"])

    def averaged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, 0.0
        for batch in batches:
            for row in batch.to_pylist():
                n += row["n"]
                total = total + row["n"] * np.frombuffer(row["model"], "<f8")
        if n:
            yield pa.record_batch([pa.array([n]), pa.array([(total / n).tobytes()])], names=["n", "model"])

    kind = "n long, model binary"
    parts: list[Row] = docs.select("text").mapInArrow(trained, kind).repartition(8).mapInArrow(averaged, kind).collect()
    if parts:
        weights = [row.n for row in parts]
        model.unpack(np.average([np.frombuffer(row.model, "<f8") for row in parts], axis=0, weights=weights))
    return model


def score(docs: DataFrame, learning: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) scored by a model of the texts of ``learning``.

    Per document: tokens (the end token included), those known from learning,
    all tokens learned from, ``base_score``, the log10 probability by smoothed
    word counts alone, and ``score``, the model's. Null and empty texts have the
    end token only. Repeated rows are scored apart, other columns are ignored,
    an empty table stays empty, and after learning from nothing every word is unseen.
    """
    counts = stored(word_counts(learning), "word-counts")
    vocabulary = Vocabulary.of(counts)
    tables = fit(learning, vocabulary).tables()
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, tables))
    smallest = float(np.log10(vocabulary.total + vocabulary.distinct + 1))

    def looked_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, (near, far, norm) = shared.value
        logs = np.log10(words.counts + 1)
        spread = np.where(words.spread > 1, np.log10(words.spread), 0)
        single = np.arange(CLASSES) <= WORDS
        for batch in batches:
            row_ids, keys, totals, others, row_of = [], [], [], [], []
            for row, doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                places, classes, rest = words.find(text.as_py())
                before = np.append([0, 0], classes)
                a, b = before[1:-1], before[:-2]
                held = places >= 0
                seen = logs[places[held]]
                by_class = (near[a, classes] + far[b, classes] - norm[a, b]).sum() / np.log(10)
                within = seen[~single[classes[held]]].sum() - spread[classes].sum()
                totals.append((doc_id, len(classes), int(held.sum()), seen.sum() - smallest * len(classes), by_class + within))
                row_ids.append(row)
                # A key that no word has: it meets no count in the join, and no two documents share it.
                keys.append(f" {row}")
                others += rest
                row_of += [row] * len(rest)
            columns = [*zip(*totals)] or [()] * 5
            none = [None] * len(others)
            yield pa.record_batch(
                [pa.array(row_ids + row_of, pa.int64()), pa.array([*map(str.encode, keys), *others], pa.binary()).cast(pa.string()),
                 *(pa.array([*column, *none], kind) for column, kind in
                   zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64())))],
                names=["row", "word", "doc_id", "n_tokens", "n_known", "base_score", "score"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text").mapInArrow(
        looked_up, "row long, word string, doc_id long, n_tokens long, n_known long, base_score double, score double")
    found = rows.join(counts, "word", "left")
    log = F.coalesce(F.log10(F.col("c") + 1), F.lit(0.0))
    return (found.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.sum("n_tokens").alias("n_tokens"),
        (F.sum("n_known") + F.count("c")).alias("n_known"), F.lit(vocabulary.total).cast("long").alias("train_tokens"),
        (F.sum("base_score") + F.sum(log)).alias("base_score"), (F.sum("score") + F.sum(log)).alias("score")).drop("row"))
