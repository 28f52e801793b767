"""Near copies of vectors against all pairs, and the corpus stages on odd rows. All input is made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from regwatch.llm import vectors


def test_links_and_groups_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vectors, "SHARD", 150)
    rng = np.random.default_rng(2)
    x = rng.normal(size=(400, 16))
    x[100:300] = x[7] + rng.normal(0, 0.08, (200, 16))
    x[300:320] = x[9]
    rows = [(k, v.tolist()) for k, v in enumerate(x)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16)]
    got = {r.vec_id: r for r in vectors.near_copies(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    root, before = np.arange(400), None
    while before is None or (root != before).any():
        before, root = root, np.where(near, root, 400).min(1)
    links = np.array([got[k].n_links for k in range(400)])
    assert (links <= near.sum(1) - 1).all() and links.sum() >= 0.98 * (near.sum() - 400)
    assert np.mean([got[k].component_id == root[k] for k in range(400)]) > 0.99
    assert all(got[k].n_links == 0 and got[k].component_id == k and got[k].kept for k in (900, 901, 902, 903))
    assert vectors.near_copies(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_stages_keep_the_columns_and_one_of_each_group(spark):
    words = "alder birch cedar elm fir hazel larch maple oak pine rowan spruce willow yew".split()
    rng = random.Random(4)
    prose = [" ".join(rng.choices(words, k=40)) for _ in range(12)]
    rows = [(k, t, "en", 1) for k, t in enumerate([*prose, prose[0], None, "", "12 34"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars int")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "").cache()
        assert docs.columns == ["doc_id", "text", "lang", "n_chars"], name
    kept = {r.doc_id for r in docs.collect()}
    assert 0 in kept and not kept & {12, 13, 14, 15}
    assert corpus_pipeline.STAGES[-1][1](spark, docs, "").count() >= len(kept)


def test_a_cut_inside_a_character_keeps_the_rest_of_the_text(spark):
    shared = "".join(random.Random(6).choices("abcdefgh ", k=250))
    # The letters around the passage share a byte with their counterparts: the first one after it, the last one before it.
    texts = [f"premier é{shared}été", f"segundo ĩ{shared}ño", f"third 😩{shared}😁 end"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert got == {0: "premier té", 1: "segundo o", 2: "third 😁 end"}


def test_different_texts_that_share_an_id_both_stay(spark):
    words, rng = [f"word{k}" for k in range(500)], random.Random(8)
    a, b, c = (" ".join(rng.choices(words, k=60)) for _ in range(3))
    # Texts a and b share id 1; id 2 repeats b and has a text of its own.
    rows = [(1, a), (1, a), (1, b), (2, b), (2, c), (None, a)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(1, a), (1, b), (2, c), (None, a)], key=str)


def test_the_audit_weighs_vectors_alike_and_covers_the_last_search(spark, monkeypatch):
    rows = [(0, 1000, [1.0, 0.0, 0.0]), (1, 1000, [1.0, 0.1, 0.0]), (2, 1, [0.0, 0.0, 1.0]), (3, 1, [0.0, 0.1, 1.0])]
    known = spark.createDataFrame(rows, "id long, copies long, vector array<double>")
    found = spark.createDataFrame([(0, 1000), (1, 1000)], "id long, links long")
    assert vectors.recall(known, found, 0.95) == 0.5
    monkeypatch.setattr(vectors, "links_of", lambda *_: spark.createDataFrame([], "id long, links long, root long"))
    with pytest.raises(RuntimeError, match="0.0%"):
        vectors.near_copies(known.selectExpr("id vec_id", "vector embedding"))


def test_divided_shards_and_repeated_ids_equal_all_pairs(spark, monkeypatch):
    for name, value in {"SHARD": 100, "DIVIDED": 200, "CENTRES": 24, "DEALT": 150}.items():
        monkeypatch.setattr(vectors, name, value)
    dealt, levels = vectors.dealt, []

    def watched(*given):
        result = dealt(*given)
        levels.append(max(s for row in result.select("shards").collect() for s in row.shards) >= 24)
        return result

    monkeypatch.setattr(vectors, "dealt", watched)
    rng = np.random.default_rng(5)
    x = rng.normal(size=(3000, 12))
    # One pair in the whole table; its ids are given to two other vectors as well.
    x[2000] = x[10] + rng.normal(0, 0.02, 12)
    ids = [*range(3000), 10, 2000]
    rows = [(k, v.tolist(), "n/a") for k, v in zip(ids, [*x, *rng.normal(size=(2, 12))])]
    got = vectors.near_copies(spark.createDataFrame(rows, "vec_id long, embedding array<double>, n_links string")).collect()
    assert any(levels) and len(got) == 3002
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    linked = {int(a): int(b) for a, b in zip(*near.nonzero()) if a != b}
    assert linked[2000] == 10
    assert sorted((r.vec_id, r.n_links) for r in got if r.n_links) == sorted((a, int(near[a].sum()) - 1) for a in linked)
    assert sorted((r.vec_id, r.component_id) for r in got if r.vec_id == 2000) == [(2000, 10), (2000, 2000)]


def test_an_audit_without_links_is_no_pass(spark):
    rows = [(0, 1, [1.0, 0.0]), (1, 1, [0.0, 1.0])]
    known = spark.createDataFrame(rows, "id long, copies long, vector array<double>")
    nothing = spark.createDataFrame([], "id long, links long")
    assert vectors.recall(known, nothing, 0.95) == 0.0
    made = vectors.probes(known, 0.95)
    assert made.count() == 2 and vectors.recall(known.unionByName(made), nothing, 0.95) == 0.0


def test_a_sample_is_that_of_the_whole_table(spark):
    table = spark.range(5000).selectExpr("id", "array(id / 7, 1.0D) vector").cache()
    whole = table.orderBy(F.xxhash64("vector", F.lit(3)), "id").limit(40)
    assert [r.id for r in vectors.sampled(table, 40, 3).collect()] == [r.id for r in whole.collect()]
