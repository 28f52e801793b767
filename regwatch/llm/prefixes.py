"""A prefix tree of conversations: what they share from their first turn on.

Equal conversations are first collapsed into one weighted sequence, so a very
common conversation costs one row from then on. A sequence that none continues is
a leaf. Each sequence then adds its weight to all of its prefixes in one aggregate,
which gives the tree's nodes without building the tree anywhere.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regwatch.llm.storage import stored

#: The name of the prefix without turns, at which all conversations start.
START = bytes(16)


def named(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Conversations (conv_id, digests, sizes) with the names of their prefixes and of the whole, the ``node`` they end at.

    A prefix is named by a digest of the shorter prefix's name and its last turn.
    ``rest`` holds, for each prefix, the bytes of its last turn and all later ones;
    for the one without turns those of all turns.
    """
    for batch in batches:
        paths, rests = [], []
        for digests, sizes in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            paths.append(list(accumulate(digests, lambda name, turn: blake2b(name + turn, digest_size=16).digest(), initial=START)))
            rests.append(list(accumulate([*reversed(sizes), 0]))[::-1])
        yield pa.record_batch([batch.column(0), pa.array([path[-1] for path in paths], pa.binary()),
                               pa.array(paths, pa.list_(pa.binary())), pa.array(rests, pa.list_(pa.int64()))],
                              names=["conv_id", "node", "path", "rest"])


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    # The role's length keeps role and text apart.
    digest = F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256))
    rows = turns.select("conv_id", F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", digest.alias("digest"),
                                            F.octet_length(text).cast("long").alias("size")).alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    # The list leaves out null turns, so a conversation that is only named keeps an empty one.
    each = rows.where("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t"))
    kind = rows.schema["conv_id"].dataType.simpleString()
    return each.select("conv_id", F.col("t.digest").alias("digests"), F.col("t.size").alias("sizes")).mapInArrow(
        named, f"conv_id {kind}, node binary, path array<binary>, rest array<long>")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the conversations' prefix tree, and the node at which each conversation ends.

    ``turns`` has conv_id, turn, role and text. ``conversations`` may name further
    conversations (conv_id) that have no turns. A conversation's turns go by
    ``turn``, a null one first, and those that tie by a digest of their content, so
    the order of rows never matters. A null role or text counts as empty, repeated
    rows are repeated turns, rows without a conv_id are left out, and other columns
    are ignored. Without conversations both tables are empty.

    One row per distinct prefix, the empty one at depth 0 included: ``node`` and
    ``parent`` are names, ``first`` and ``parent_first`` the least conv_id of their
    members, ``n_convs`` the conversations that start so, ``n_children`` the
    different next turns, ``n_leaves`` the conversations below it that none
    continues, equal ones counted once, and ``saved`` the UTF-8 bytes of text at
    and below the node that need not be repeated when each node is kept once.

    The second table is (node, conv_id). Only digests of the turns are gathered by
    conversation, never the texts.
    """
    paths = stored(conversation_paths(turns, conversations), "conversation-paths")
    sequences = stored(paths.groupBy("node").agg(
        F.count("*").alias("weight"), F.min("conv_id").alias("first"), F.any_value("path").alias("path"),
        F.any_value("rest").alias("rest")), "sequences")
    inner = sequences.select(F.explode(F.slice("path", F.lit(1), F.size("path") - 1)).alias("node")).distinct()
    leaves = sequences.join(inner, "node", "left_anti").select("node", "path")
    # Each node belongs to the least leaf below it: a leaf's own nodes are the last ones of its path, from ``own`` on.
    own = (leaves.select(F.col("node").alias("leaf"), F.posexplode("path").alias("depth", "prefix"))
           .groupBy("prefix").agg(F.min("leaf").alias("node"), F.any_value("depth").alias("depth"))
           .groupBy("node").agg(F.min("depth").alias("own")))
    each = sequences.join(own, "node", "left").select(
        "weight", "first", "path", "rest", "own", F.posexplode("path").alias("depth", "prefix"))
    # What all members hold from here on, less what the nodes hold from here on.
    held = F.col("weight") * F.get("rest", F.col("depth"))
    kept = F.when(F.col("own").isNull(), 0).otherwise(F.get("rest", F.greatest("depth", "own")))
    nodes = stored(each.groupBy(F.col("prefix").alias("node")).agg(
        F.any_value(F.when(F.col("depth") > 0, F.get("path", F.col("depth") - 1))).alias("parent"),
        F.any_value("depth").alias("depth"), F.min("first").alias("first"), F.sum("weight").alias("n_convs"),
        F.count("own").alias("n_leaves"), F.sum(held - kept).alias("saved")), "nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("first").alias("parent_first"))
    found = nodes.join(children, "node", "left").join(parents, "parent", "left").select(
        "node", "parent", "depth", "first", "parent_first", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        "n_leaves", "saved")
    return found, paths.select("node", "conv_id")
