"""Group the spelling variants of a corpus's words.

Words that differ by one inserted, deleted or replaced letter have nearly the
same letters: over any division of the alphabet into groups, one group may count
one letter more and one group one letter fewer. So the words stand in a trie
whose levels are the counts of successive letter groups. A depth-first search for
a word follows its own counts and may once take a count one higher and once a
count one lower. Only the words at the leaves that it reaches are compared letter
by letter.

Spark deals the trie out by its first levels, as many as the vocabulary needs for
subtries of a bounded size, and sends each word to every subtrie in which its
search goes on.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regwatch.llm.storage import stored

#: Latin-1 with A to Z in lower case and all that is no letter as a space. Letters are A to Z and U+00C0 to U+00FF.
LETTERS = bytes(b if chr(b).islower() and b < 128 or b >= 0xC0 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
#: Letter groups, one level of the trie each. Frequent letters have one of their own; all other characters share the last.
GROUPS = ("e", "n", "i", "a", "t", "r", "s", "o", "h", "l", "u", "d", "c", "gm", "bpf", "wvkz", "yjqx", "")
#: Distinct words that a task counts before it hands them on.
COUNTED = 200_000
#: Words in one subtrie, and words searched for at a time.
SUBTRIE, SEARCHED = 100_000, 20_000

LETTER_GROUP = np.full(256, len(GROUPS) - 1)
for _level, _letters in enumerate(GROUPS):
    LETTER_GROUP[[ord(letter) for letter in _letters]] = _level


def words_of(text: str) -> bytes:
    """The text with one byte for each code point, in which spaces stand between the words."""
    return text.encode("latin-1", "replace").translate(LETTERS)


def counted(batches: Iterable[pa.RecordBatch], shortest: int) -> Iterator[pa.RecordBatch]:
    """(word, n): the words of ``shortest`` code points or more, counted over many texts before they are handed on."""
    counts: Counter[bytes] = Counter()

    def handed_on() -> pa.RecordBatch:
        held = {word.decode("latin-1"): n for word, n in counts.items() if len(word) >= shortest}
        counts.clear()
        return pa.record_batch([pa.array(held, pa.string()), pa.array(held.values(), pa.int64())], names=["word", "n"])

    for batch in batches:
        for text in batch.column(0):
            if text.is_valid:
                counts.update(words_of(text.as_py()).split())
                if len(counts) > COUNTED:
                    yield handed_on()
    yield handed_on()


class Letters:
    """Words as one array of code points, with the letter counts of each word by group."""

    def __init__(self, words: list[str]):
        self.words = np.array(words, object)
        self.sizes = np.array([len(word) for word in words], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4")
        group = LETTER_GROUP[np.minimum(self.codes, 255)]
        owner = np.repeat(np.arange(len(words)), self.sizes)
        self.counts = np.bincount(owner * len(GROUPS) + group, minlength=len(words) * len(GROUPS)).reshape(-1, len(GROUPS))


class Trie:
    """The words of a subtrie by the counts of successive letter groups."""

    def __init__(self, letters: Letters):
        self.letters = letters
        self.span = int(letters.counts.max(initial=0)) + 3
        self.levels, node = [], np.zeros(len(letters.words), np.int64)
        for level in range(len(GROUPS)):
            keys, node = np.unique(node * self.span + letters.counts[:, level] + 1, return_inverse=True)
            self.levels.append(keys)
        self.held = np.argsort(node, kind="stable")
        self.ends = np.cumsum(np.bincount(node))

    def child(self, level: int, nodes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The children of ``nodes`` with the given counts, -1 where there is none."""
        keys, wanted = self.levels[level], nodes * self.span + np.clip(counts, -1, self.span - 2) + 1
        found = np.searchsorted(keys, wanted)
        return np.where(keys[np.minimum(found, len(keys) - 1)] == wanted, found, -1)

    def leaves(self, sought: np.ndarray, counts: np.ndarray, nodes: np.ndarray, level: int = 0, more: int = 1,
               fewer: int = 1) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(sought, leaf) wherever a word's search ends, depth first; ``more`` and ``fewer`` are left to spend."""
        if level == len(GROUPS):
            yield sought, nodes
            return
        for step in (0, *[1] * more, *[-1] * fewer):
            child = self.child(level, nodes, counts[sought, level] + step)
            alive = child >= 0
            if alive.any():
                yield from self.leaves(sought[alive], counts, child[alive], level + 1, more - (step > 0), fewer - (step < 0))

    def near(self, others: Letters) -> tuple[np.ndarray, np.ndarray]:
        """(other, own): all pairs of words that differ by exactly one letter."""
        found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
        # In the order of their counts, words follow each other through the trie.
        everyone = np.lexsort(others.counts.T[::-1])
        for sought, leaf in self.leaves(everyone, others.counts, np.zeros(len(everyone), np.int64)):
            first = np.where(leaf > 0, self.ends[leaf - 1], 0)
            held = self.ends[leaf] - first
            other = np.repeat(sought, held)
            own = self.held[np.repeat(first, held) + np.arange(len(other)) - np.repeat(np.cumsum(held) - held, held)]
            right = one_letter_apart(others, other, self.letters, own)
            found.append((other[right], own[right]))
        return tuple(np.concatenate(part) for part in zip(*found))


def common(a: Letters, i: np.ndarray, b: Letters, j: np.ndarray, most: np.ndarray, back: bool) -> np.ndarray:
    """How many letters, ``most`` at most, the words share at their start, or at their end."""
    at_a, at_b, step = (a.starts[i] + a.sizes[i] - 1, b.starts[j] + b.sizes[j] - 1, -1) if back else (a.starts[i], b.starts[j], 1)
    shared, left, depth = np.zeros(len(i), np.int64), np.flatnonzero(most > 0), 0
    while len(left):
        left = left[a.codes[at_a[left] + step * depth] == b.codes[at_b[left] + step * depth]]
        depth += 1
        shared[left] = depth
        left = left[most[left] > depth]
    return shared


def one_letter_apart(a: Letters, i: np.ndarray, b: Letters, j: np.ndarray) -> np.ndarray:
    """Whether one inserted, deleted or replaced letter turns word i of ``a`` into word j of ``b``."""
    short, long = np.minimum(a.sizes[i], b.sizes[j]), np.maximum(a.sizes[i], b.sizes[j])
    start = common(a, i, b, j, short, False)
    # Equal words share all their letters; all others that are near share all but one.
    end = common(a, i, b, j, short - np.minimum(start, short), True)
    return (start + end == long - 1) & (long - short <= 1)


def dealt(batches: Iterable[pa.RecordBatch], levels: int) -> Iterator[pa.RecordBatch]:
    """Words (word, n) with the subtries that they stand in (``own``) and those that their search enters."""
    steps = [np.zeros(levels, np.int64)]
    for up in range(levels):
        steps += [np.eye(levels, dtype=np.int64)[up], -np.eye(levels, dtype=np.int64)[up]]
        steps += [np.eye(levels, dtype=np.int64)[up] - np.eye(levels, dtype=np.int64)[down] for down in range(levels) if down != up]
    for batch in batches:
        counts = Letters(batch.column(0).to_pylist()).counts[:, :levels]
        for step in steps:
            keys = np.ascontiguousarray(counts + step, ">i4")
            there = np.flatnonzero((keys >= 0).all(axis=1))
            cells = pa.array([key.tobytes() for key in keys[there]], pa.binary())
            rows = pa.array(there)
            yield pa.record_batch([cells, batch.column(0).take(rows), batch.column(1).take(rows),
                                   pa.array(np.full(len(there), not step.any()))], names=["cell", "word", "n", "own"])


def searched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Search each subtrie, whose words come first, for the words sent to it (cell, part, sought, word, n).

    One row per word and subtrie: how many near words it has there and the most frequent of them.
    """
    cell, words, counts, trie, waiting = None, [], [], None, []

    def answers() -> Iterator[pa.RecordBatch]:
        nonlocal trie
        if waiting and trie is None:
            trie = Trie(Letters(words))
        for at in range(0, len(waiting), SEARCHED):
            part = waiting[at:at + SEARCHED]
            other, own = trie.near(Letters([word for word, _ in part]))
            near = np.bincount(other, minlength=len(part))
            weight = np.array(counts, np.int64)[own]
            best: list[dict | None] = [None] * len(part)
            # The most frequent near word of each, or several if they tie, of which the least in order counts.
            most = np.zeros(len(part), np.int64)
            np.maximum.at(most, other, weight)
            for k in np.flatnonzero(weight == most[other]):
                word, held = words[own[k]], best[other[k]]
                if held is None or word < held["word"]:
                    best[other[k]] = {"rank": -int(weight[k]), "word": word}
            yield pa.record_batch([
                pa.array([word for word, _ in part], pa.string()), pa.array([n for _, n in part], pa.int64()), pa.array(near, pa.int64()),
                pa.array(best, pa.struct([("rank", pa.int64()), ("word", pa.string())]))], names=["word", "n", "n_near", "best"])
        waiting.clear()

    for batch in batches:
        for *place, sought, word, n in zip(*[batch.column(k).to_pylist() for k in range(5)]):
            if place != cell:
                yield from answers()
                cell, words, counts, trie = place, [], [], None
            if not sought:
                words.append(word)
                counts.append(n)
            else:
                waiting.append((word, n))
                if len(waiting) >= SEARCHED:
                    yield from answers()
    yield from answers()


def near_words(vocabulary: DataFrame, subtrie: int = SUBTRIE) -> DataFrame:
    """(word, n, n_near, best) for each word of ``vocabulary`` (word, n): its near words' number and the most frequent one.

    ``best`` holds the word and its count as a negative ``rank``. A subtrie that is
    still too large, as when very many words have the same letters, is split into
    parts that are searched one by one.
    """
    size = vocabulary.count()
    # Each level of the trie divides a vocabulary by about three.
    levels = min(len(GROUPS), math.ceil(math.log(max(1.0, size / subtrie), 3)))
    sent = stored(vocabulary.select("word", "n").mapInArrow(
        lambda batches: dealt(batches, levels), "cell binary, word string, n long, own boolean"), "dealt-words")
    cells = sent.where("own").groupBy("cell").agg(F.ceil(F.count("*") / subtrie).cast("int").alias("parts"))
    placed = sent.join(cells, "cell")
    held = placed.where("own").select("cell", F.pmod(F.xxhash64("word"), "parts").cast("int").alias("part"),
                                      F.lit(False).alias("sought"), "word", "n")
    sought = placed.select("cell", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
                           F.lit(True).alias("sought"), "word", "n")
    tasks = int(vocabulary.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    answers = (held.unionByName(sought).repartition(tasks, "cell", "part").sortWithinPartitions("cell", "part", "sought")
               .mapInArrow(searched, "word string, n long, n_near long, best struct<rank:long,word:string>"))
    return answers.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min("best").alias("best"))


def roots(forms: DataFrame) -> DataFrame:
    """(word, root) for each row of ``forms`` (word, form): the last word that the forms lead to.

    A form has no form that leads back. Each round doubles the length of the way
    that is already followed.
    """
    ways = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        later = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = stored(ways.join(later, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                F.col("next").isNotNull().alias("moved")), "roots")
        ways = joined.select("word", "root")
        if joined.where("moved").isEmpty():
            return ways


def word_counts(docs: DataFrame, shortest: int = 5, fewest: int = 3) -> DataFrame:
    """(word, n): words of at least ``shortest`` code points that stand in ``docs`` at least ``fewest`` times.

    Words are the longest runs of A to Z and the letters from U+00C0 to U+00FF;
    only A to Z are lower-cased. Null texts have none, every row counts, and
    columns other than ``text`` are ignored.
    """
    found = docs.select("text").mapInArrow(lambda batches: counted(batches, shortest), "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= fewest)


def spelling_variants(vocabulary: DataFrame, ratio: int = 2, subtrie: int = SUBTRIE) -> DataFrame:
    """Each word of ``vocabulary`` (word, n) with the more common word that it is a variant of, if any.

    Near words differ by exactly one inserted, deleted or replaced code point. A
    word's ``form`` is its most frequent near word, the least in code-point order
    if several tie, provided that it is at least ``ratio`` (2 or more) times as
    frequent. ``root`` is where the forms end: the word itself if it has none.
    ``n_near`` counts the near words and ``form_n`` the form's occurrences. Words
    are distinct and not null; an empty vocabulary gives an empty table.
    """
    found = stored(near_words(stored(vocabulary, "vocabulary"), subtrie), "near-words")
    is_form = -F.col("best.rank") >= ratio * F.col("n")
    formed = found.select("word", "n", "n_near", F.when(is_form, F.col("best.word")).alias("form"),
                          F.when(is_form, -F.col("best.rank")).alias("form_n"))
    last = roots(formed.where("form is not null"))
    return formed.join(last, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
