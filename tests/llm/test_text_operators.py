"""Operators over documents against brute force and exact round trips. All texts are made up for the test."""

from __future__ import annotations

import collections
import math
import os
import random
import re
import struct

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from regwatch.llm import (byte_pairs, language_model, languages, packing, passages, quality, sharding, simhash,
                          token_files)

SCHEMA = "doc_id long, text string, shard string, quality string"
COMMON = "one two three four five six seven eight nine ten eleven twelve"


def odd_texts() -> list[tuple]:
    """Nulls, blanks, repeated rows, a missing id, long runs, repeats within and across texts."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(60)]
    prose = [" ".join(rng.choices(words, k=rng.choice([3, 40, 300]))) for _ in range(25)]
    texts = [None, "", " \t\n", "a" * 700, "xy" * 150 + "z", "q" + "xy" * 150, "é" * 120, "<|endoftext|> It's 12 ok!",
             *prose, prose[1], prose[2] + " " + prose[3], f"{COMMON}\n{COMMON}\n{COMMON}", "### *** $$$ " * 8, prose[4] * 40]
    return [(k, text, "clash", "clash") for k, text in enumerate(texts)] + [(4, texts[4], "clash", "clash"), (None, "no id", "c", "c")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_texts(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(rows) -> dict:
    return {row.doc_id: row for row in rows}


def word_ids_of(text: str | None) -> bytes:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return b"".join(struct.pack("<I", i) for i in [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])


def test_packed_pieces_give_back_each_document(docs, empty):
    rows = packing.pack(docs, room=64).collect()
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for row in rows:
        pieces[row.doc_id].append((row.start, row.ids))
        sequences[row.sequence_id].append((row.offset, row.length))
        assert row.length == len(row.ids) // 4 and row.start == 64 * row.piece
    for doc_id, text, *_ in odd_texts():
        copies = 2 if doc_id == 4 else 1
        whole = b"".join(ids for _, ids in sorted(pieces[doc_id])[::copies])
        assert whole == word_ids_of(text)
    for placed in sequences.values():
        ends = [0, *(a + n for a, n in sorted(placed))]
        assert [a for a, _ in sorted(placed)] == ends[:-1] and ends[-1] <= 64
    assert len(sequences) <= 1.1 * sum(r.length for r in rows) / 64 + 1
    assert packing.pack(empty).count() == 0


def test_token_files_keep_order_and_ids(spark, docs, empty):
    path = token_files.token_path(spark)
    token_files.write_tokens(docs, path)
    rows = sorted(token_files.read_tokens(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted((d for d, *_ in odd_texts()), key=lambda d: -1 if d is None else d)
    texts, at = {d: t for d, t, *_ in odd_texts()}, 0
    for row in rows:
        assert row.start == at and row.ids == word_ids_of(texts[row.doc_id])
        at += len(row.ids) // 4
    token_files.write_tokens(empty, path + "-empty")
    assert token_files.read_tokens(spark, path + "-empty").count() == 0


def test_variable_length_numbers_round_trip():
    numbers = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 7], np.uint32)
    for n in range(len(numbers) + 1):
        assert (token_files.decode_ranks(*token_files.encode_ranks(numbers[:n]), n) == numbers[:n]).all()


def test_byte_pairs_equal_the_rank_library(docs, empty):
    own = byte_pairs.byte_pairs()
    library = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN.pattern, mergeable_ranks=own.ranks, special_tokens={})
    texts = {d: t or "" for d, t, *_ in odd_texts()}
    for row in byte_pairs.decode(byte_pairs.encode(docs)).collect():
        assert row.ids == np.array(library.encode_ordinary(texts[row.doc_id]), "<u4").tobytes()
        assert row.decoded.decode() == texts[row.doc_id]
    assert byte_pairs.decode(byte_pairs.encode(empty)).count() == 0


def measures(text: str | None) -> tuple:
    words, lines = re.findall(r"[^\x20\x09-\x0D]+", text or ""), [x for x in (text or "").split("\n") if x.strip(quality.SPACE)]
    windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
    counts = collections.Counter(windows)
    covered = {k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines),
            len(lines) - len(set(lines)), len(covered))


def test_quality_ledger_and_ablations(docs, empty):
    judged = quality.ledger(docs)
    texts = {d: t for d, t, *_ in odd_texts()}
    rows = judged.collect()
    assert all(tuple(r.quality)[:6] == measures(texts[r.doc_id]) for r in rows)
    assert judged.where(quality.passes("v1")).count() == sum(r.quality.failed == 0 for r in rows)
    told = {r.rule: (r.failed, r.only_this) for r in quality.ablations(judged, "v1").collect()}
    for bit, rule in enumerate(quality.RULES):
        failed = [r.quality.failed for r in rows if r.quality.failed >> bit & 1]
        assert told[rule] == (len(failed), failed.count(1 << bit))
    assert quality.ledger(empty).count() == 0


def test_shards_are_even_and_gapless(spark, docs, empty):
    many = spark.range(4000).selectExpr("id doc_id", "if(id % 3 = 0, 'the same text', repeat(cast(id as string), 20)) text")
    rows = sharding.shard_by_bytes(many, shards=7).collect()
    slots, sizes = collections.defaultdict(list), collections.Counter()
    for row in rows:
        slots[row.shard].append(row.slot)
        sizes[row.shard] += row["size"]
    assert len(rows) == 4000 and all(sorted(x) == [*range(len(x))] for x in slots.values())
    assert len(sizes) == 7 and max(sizes.values()) < 1.03 * min(sizes.values())
    assert sharding.shard_by_bytes(docs, shards=3).count() == len(odd_texts())
    assert sharding.shard_by_bytes(empty).count() == 0


def test_equal_texts_share_a_shard_unless_they_fill_it(spark):
    texts = [f"text {k} " * 20 for k in range(3000) for _ in range(2)] + ["very common"] * 40_000
    rows = sharding.shard_by_bytes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), shards=9).collect()
    shards, sizes = collections.defaultdict(set), collections.Counter()
    for row in rows:
        shards[row.text].add(row.shard)
        sizes[row.shard] += row["size"]
    assert len(shards.pop("very common")) > 1 and all(len(x) == 1 for x in shards.values())
    assert len(sizes) == 9 and max(sizes.values()) < 1.03 * min(sizes.values())


def without_repeats(texts: list[tuple], size: int) -> collections.Counter:
    """What is left of each text (doc_id, bytes), found string by string."""
    counts = collections.Counter(t[k:k + size] for _, t in texts for k in range(len(t) - size + 1))
    want = collections.Counter()
    for doc_id, text in texts:
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - size + 1):
            if counts[text[k:k + size]] > 1:
                gone[k:k + size] = True
        want[doc_id, np.frombuffer(text, np.uint8)[~gone].tobytes()] += 1
    return want


def test_repeated_passages_against_brute_force(docs, empty):
    size = 48
    want = without_repeats([(d, (t or "").encode()) for d, t, *_ in odd_texts()], size)
    got = passages.remove_repeats(docs, passage=size).collect()
    assert collections.Counter((r.doc_id, bytes(r.kept)) for r in got) == want
    assert all(r.n_bytes - len(r.kept) == sum(s.end - s.start for s in r.removed) and r.shard for r in got)
    assert passages.remove_repeats(empty).count() == 0


def test_passages_that_differ_in_two_letters_are_not_repeats(spark):
    rng = random.Random(3)
    texts = []
    for distance in range(1, 65):
        for _ in range(8):
            text = rng.choices("abcdefghijklmnop", k=470)
            other, at = text.copy(), rng.randrange(200, 206)
            for k in (at, at + distance):
                other[k] = rng.choice([x for x in "abcdefghijklmnop" if x != text[k]])
            texts += ["".join(text), "".join(other)]
    # A text longer than a slab, and another that shares its end.
    texts += ["".join(rng.choices("xyz", k=passages.SLAB + 50_000)), ""]
    texts[-1] = "!" + texts[-2][-30_000:]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = passages.remove_repeats(rows, passage=200).collect()
    want = without_repeats([(k, text.encode()) for k, text in enumerate(texts)], 200)
    assert collections.Counter((r.doc_id, bytes(r.kept)) for r in got) == want
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("passages_")]


def test_covering_masks_miss_no_close_pair():
    masks = simhash.masks(2)
    for a in range(64):
        for b in range(a, 64):
            assert any(not m >> a & 1 and not m >> b & 1 for m in masks)


@pytest.mark.parametrize(("bucket", "radius"), [(500, 2), (1, 2), (500, 1), (1, 1), (1, 0)])
def test_near_fingerprints_are_linked(spark, monkeypatch, bucket, radius):
    monkeypatch.setattr(simhash, "BUCKET", bucket)
    rng = random.Random(3)
    seeds = [rng.getrandbits(63) for _ in range(20)]
    values = sorted({s ^ sum(1 << b for b in rng.sample(range(63), rng.randint(0, 3))) for s in seeds for _ in range(8)})
    x = np.array(values)
    near = np.bitwise_count(x[:, None] ^ x) <= radius
    root, before = x.copy(), None
    while before is None or (root != before).any():
        before, root = root, np.where(near, root, 2**63 - 1).min(1)
    links = simhash.near_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), radius)
    got = {r.node: r.root for r in simhash.components(links).collect()}
    assert [got.get(v, v) for v in values] == root.tolist()


def test_a_radius_without_a_rule_is_refused(spark):
    with pytest.raises(ValueError, match="radius"):
        simhash.near_links(spark.createDataFrame([(1,)], "fingerprint long"), 3)


def test_copies_share_a_group(docs, empty):
    groups = by_id(simhash.near_duplicates(docs).collect())
    assert groups[33].component_id == 9 and groups[9].component_id == 9 and groups[0].component_id == 0
    assert groups[1].component_id == 0 and groups[0].fingerprint == 0
    assert simhash.near_duplicates(empty).count() == 0


def test_languages_are_told_apart(spark, empty):
    rng = random.Random(1)
    stems = {"aa": ["lorem", "ipsum", "dolor", "amet"], "bb": ["kraft", "zwölf", "fünfte", "grün"]}
    rows = [(k, " ".join(rng.choices(stems[lang], k=9)), lang) for k, lang in enumerate(["aa", "bb"] * 40)]
    filters = languages.fit(spark.createDataFrame([*rows, (99, None, "aa"), (98, "x", None)], "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(1, "Ipsum, dolor!"), (2, "GRÜN zwölf"), (3, None), (4, "12 !"), (5, "漢字")], "doc_id long, text string")
    got = by_id(languages.predict(asked, filters).collect())
    assert [got[k].lang_pred for k in (1, 2, 3, 4)] == ["aa", "bb", "und", "und"] and got[5].score == 0
    assert languages.predict(empty, filters).count() == 0


def test_scores_are_probabilities_and_counts_exact(spark, docs, empty):
    learning = docs.where("doc_id % 7 != 2")
    rows = language_model.score(docs, learning).collect()
    split = [(d, [*language_model.tokens(t), b" "]) for d, t, *_ in odd_texts()]
    counts = collections.Counter(w for d, words in split if d is not None and d % 7 != 2 for w in words)
    total, distinct, words = sum(counts.values()), len(counts), dict(split)
    assert len(rows) == len(split)
    for row in rows:
        own = words[row.doc_id]
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in own)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert math.isclose(row.base_score, base, rel_tol=1e-9) and row.score < 0
    model = language_model.LogBilinear(np.arange(language_model.CLASSES, dtype=float))
    near, far, norm = model.tables()
    assert math.isclose(np.exp(near[3] + far[5] - norm[3, 5]).sum(), 1)
    assert language_model.score(empty, empty).count() == 0


def test_the_language_model_keeps_its_size():
    # Both change the score of every text, so they are no means to save time.
    assert language_model.WIDTH >= 24 and language_model.NOISE >= 48
