"""Common lines go from every document and nothing else does."""

from __future__ import annotations

import os
import re
from collections import Counter
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from regwatch.llm import jobs, lines

SPACE = " \t\n\x0b\x0c\r"


def same(line: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), line.strip(SPACE))


def plain(texts: list[str | None], documents: int, shortest: int = 1) -> list[tuple[str, int, int]]:
    counts = Counter(key for text in texts for key in {same(x) for x in (text or "").split("\n")})
    common = {key for key, n in counts.items() if n >= documents and len(key) >= shortest}
    out = []
    for text in texts:
        held = (text or "").split("\n")
        kept = [x for x in held if same(x) not in common]
        out.append(("\n".join(kept), len(held), len(held) - len(kept)))
    return out


def test_odd_texts_equal_a_plain_version(spark):
    # Made-up texts for the test: repeats inside a text, case, accents, white space, long and empty texts.
    texts = ["Menu\none\n menu\t\nMENU", "menu\n\n\ntwo\r", "Été\nmenu", "été\nMeNu\x0b\n", "ÉTÉ\n menu", None, "", "\n", "menu",
             "x" * 300_000 + "\nmenu\n" + "y\n" * 50_000, "same\nmenu", "same\nmenu", "one"]
    rows = [(None if i == 3 else i % 11, text, "kept", 7) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `a.b` string, n_lines int")
    for documents, shortest in ((3, 1), (2, 4), (2, 1)):
        got = lines.drop_common_lines(docs, documents, shortest)
        assert got.columns == ["doc_id", "a.b", "text", "n_lines", "n_dropped"]
        want = Counter((row[0], *found) for row, found in zip(rows, plain(texts, documents, shortest)))
        assert Counter((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in got.collect()) == want


def test_empty_table(spark):
    assert lines.drop_common_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_table(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    docs = pq.read_table(os.path.join(root, "documents.parquet"), columns=["doc_id", "text"]).to_pylist()
    want = Counter((d["doc_id"], n, dropped, sha256(kept.encode()).hexdigest())
                   for d, (kept, n, dropped) in zip(docs, plain([d["text"] for d in docs], 10)))
    assert Counter(map(tuple, jobs.common_line_removal(spark, root).collect())) == want
    assert sum(dropped for _, _, dropped, _ in want)
