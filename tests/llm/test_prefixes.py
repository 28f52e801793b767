"""The prefix tree equals one that is built prefix by prefix. All conversations are made up for the test."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from regwatch.llm import prefixes

TURNS = "conv_id long, turn long, role string, text string, depth string"


def plain(conversations: dict[int, list[tuple[str, str]]]) -> Counter:
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    rows = Counter()
    for prefix, ids in members.items():
        below = [p for p in members if p[:len(prefix)] == prefix]
        children = [p for p in below if len(p) == len(prefix) + 1]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[:len(p)] == p for q in below)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        ends = tuple(sorted(c for c in ids if len(conversations[c]) == len(prefix)))
        rows[len(prefix), min(ids), min(members[prefix[:-1]]) if prefix else None, len(ids), len(children), len(leaves), saved, ends] += 1
    return rows


def found(spark, turns, named=None) -> Counter:
    nodes, ends = prefixes.prefix_tree(turns, named)
    lists = defaultdict(list)
    for r in ends.collect():
        lists[bytes(r.node)].append(r.conv_id)
    return Counter((r.depth, r["first"], r.parent_first, r.n_convs, r.n_children, r.n_leaves, r.saved,
                    tuple(sorted(lists[bytes(r.node)]))) for r in nodes.collect())


def test_equal_to_a_tree_built_by_hand(spark):
    rng = random.Random(11)
    texts = ["", "a", "ab", "é", "long " * 2000]
    conversations = {c: [(rng.choice(["user", "", "assistant"]), rng.choice(texts)) for _ in range(rng.randint(0, 5))]
                     for c in range(-3, 120)}
    # A group of equal conversations, one that continues them, and a very long one.
    conversations |= {c: [("user", "hi"), ("assistant", "yes")] for c in range(200, 260)}
    conversations[300] = [("user", "hi"), ("assistant", "yes"), ("user", "x")]
    conversations[301] = [("user", str(k)) for k in range(700)]
    rows = []
    for c, turns in conversations.items():
        # The first turn has no number; empty roles and texts are sometimes null.
        rows += [(c, k * 3 if k else None, role or rng.choice(["", None]), text or rng.choice(["", None]), "clash")
                 for k, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    rows.append((None, 0, "user", "without a conversation", "clash"))
    named = spark.createDataFrame([(c, "x") for c in [*conversations, 5]], "conv_id long, other string")
    assert found(spark, spark.createDataFrame(rows, TURNS), named) == plain(conversations)


def test_role_and_text_are_kept_apart_and_repeated_rows_are_turns(spark):
    rows = [(1, 0, "ab", "c", ""), (2, 0, "a", "bc", ""), (3, 0, "a", "bc", ""), (3, 0, "a", "bc", "")]
    assert found(spark, spark.createDataFrame(rows, TURNS)) == plain(
        {1: [("ab", "c")], 2: [("a", "bc")], 3: [("a", "bc"), ("a", "bc")]})


def test_no_conversations(spark):
    nodes, ends = prefixes.prefix_tree(spark.createDataFrame([], TURNS))
    assert nodes.collect() == [] and ends.collect() == []
