"""Near words, forms and roots equal a comparison of all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from regwatch.llm import spelling

WORDS = "word string, n long"


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def plain(counts: dict[str, int]) -> set[tuple]:
    forms, rows = {}, {}
    for word, n in counts.items():
        near = [w for w in counts if one_apart(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best is not None and counts[best] >= 2 * n else None
        rows[word] = len(near)
    out = set()
    for word, n in counts.items():
        root = word
        while forms[root] is not None:
            root = forms[root]
        out.add((word, forms[word], root, n, rows[word], counts.get(forms[word])))
    return out


def made_up(seed: int, letters: str, size: int) -> dict[str, int]:
    """Made-up words with many near ones, few letters and ties among their counts."""
    rng = random.Random(seed)
    words = {"".join(rng.choices(letters, k=rng.randint(1, 9))) for _ in range(size)}
    for word in list(words):
        at = rng.randrange(len(word))
        words |= {word[:at] + word[at + 1:], word[:at] + rng.choice(letters) + word[at:], word[:at] + "é" + word[at + 1:]}
    words |= {"e" * 3000, "e" * 3001, "e" * 1500 + "x" + "e" * 1499, "𝒳yz", "𝒳y", "ÿy"}
    return {word: rng.choice([1, 2, 3, 4, 8, 16, 40]) for word in words - {""}}


@pytest.mark.parametrize("letters,subtrie", [("abe", 100_000), ("abe", 60), ("etaoinxyzqgm", 25)])
def test_equal_to_all_pairs(spark, letters, subtrie):
    counts = made_up(3, letters, 250)
    got = spelling.spelling_variants(spark.createDataFrame(list(counts.items()), WORDS), subtrie=subtrie)
    assert {tuple(r) for r in got.collect()} == plain(counts)


def test_forms_are_followed_to_the_end(spark):
    counts = {"colour": 64, "color": 32, "colr": 16, "col": 8, "co": 4, "c": 2, "alone": 1}
    got = {r.word: (r.form, r.root) for r in
           spelling.spelling_variants(spark.createDataFrame(list(counts.items()), WORDS)).collect()}
    assert got == {"colour": (None, "colour"), "color": ("colour", "colour"), "colr": ("color", "colour"),
                   "col": ("colr", "colour"), "co": ("col", "colour"), "c": ("co", "colour"), "alone": (None, "alone")}


def test_words_of_odd_texts(spark):
    # Made-up texts for the test: nulls, repeats, joined and accented words, and a very long one.
    texts = [None, "", "Hello hello-HELLO", "ÀÉÎÕÜ àéîõü", "don't x1yyyyy_zzzzz", "×÷ßßß ÿÿÿÿÿ €uro Ωmega Łódź", "b" * 200_000,
             "b" * 200_000, "hello", "hello", "naïve cafés 日本語"]
    docs = spark.createDataFrame([(None, t, 5) for t in texts], "doc_id long, text string, n int")
    runs = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    for shortest, fewest in ((5, 1), (1, 2), (2, 1)):
        got = spelling.word_counts(docs, shortest, fewest)
        assert {r.word: r.n for r in got.collect()} == {w: n for w, n in runs.items() if len(w) >= shortest and n >= fewest}


def test_empty_vocabulary(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], WORDS)).collect() == []
    assert spelling.word_counts(spark.createDataFrame([], "text string")).collect() == []
