"""Near-duplicate vectors through a pruned neighbour graph.

The vectors are dealt to overlapping shards around sampled centres, each to its
nearest few; a shard that grows large gets centres of its own, so shards keep
their size however many vectors there are. Every shard builds a flat graph:
candidates are a vector's nearest neighbours and some random ones, and robust
pruning drops a candidate that lies closer to one already chosen. The lists that
a vector got in its shards are united, and each shard then searches the united
graph from its medoid: greedily to the query's neighbourhood, then outwards
through everything within range. A cosine in double precision decides on each
link. An audit compares a sample with
all vectors; if too few links were found, the search runs again with more overlap,
and fails if the largest overlap finds too few as well. Probes, made from sampled
vectors to lie just within the threshold, are searched along with the rest, so the
audit always has links to measure, also where near copies are rare.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regwatch.llm.components import components
from regwatch.llm.storage import stored

#: Vectors in a shard that one task searches; larger shards are split, and all pairs of their parts are searched.
SHARD = 2000
#: Centres of one shard at most, the cosine above which a centre is dropped, and the size from which a shard is divided.
CENTRES, CENTRE_APART, DIVIDED = 1024, 0.7, 4 * SHARD
#: Vectors of a large shard that one task deals to its centres.
DEALT = 10_000
NEAREST, RANDOM, DEGREE, SLACK = 28, 8, 14, 1.2
BEAM, STEP = 32, 4
#: Vectors and probes that the audit compares with all vectors, and the share of their links that must be found.
AUDITED, PROBES, RECALL = 1000, 500, 0.98


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """The vectors of an Arrow list column, scaled to length 1 in double precision."""
    whole = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = whole.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(whole), -1)
    # Scaling by the largest component first keeps the squares finite.
    values /= np.abs(values).max(1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def pruned_links(x: np.ndarray) -> np.ndarray:
    """Up to DEGREE neighbours of each vector (-1: none), after robust pruning."""
    n = len(x)
    near = min(NEAREST, n - 1)
    if near < 1:
        return np.full((n, DEGREE), -1)
    rng = np.random.default_rng(n)
    out = np.full((n, DEGREE), -1)
    for at in range(0, n, 500):
        own = np.arange(at, min(n, at + 500))
        cosine = x[own] @ x.T
        cosine[np.arange(len(own)), own] = -2
        found = np.argpartition(-cosine, near - 1, axis=1)[:, :near]
        found = np.concatenate([found, rng.integers(0, n, (len(own), RANDOM))], axis=1)
        away = 1 - np.take_along_axis(cosine, found, 1)
        order = np.argsort(away, axis=1, kind="stable")
        found, away = np.take_along_axis(found, order, 1), np.take_along_axis(away, order, 1)
        between = 1 - x[found] @ x[found].transpose(0, 2, 1)
        # A random candidate can be the vector itself.
        left, rows = found != own[:, None], np.arange(len(own))
        for k in range(DEGREE):
            first = left.argmax(1)
            some = left[rows, first]
            out[own[some], k] = found[rows, first][some]
            left &= SLACK * between[rows, first] > away
            left[rows, first] = False
    return out


def neighbour_table(links: list[np.ndarray], n: int) -> np.ndarray:
    """Links (from, to) in both directions as one row of neighbours per vector, filled up with -1."""
    a, b = np.concatenate([links[0], links[1]]), np.concatenate([links[1], links[0]])
    code = np.unique(a * n + b)
    a, b = code // n, code % n
    starts = np.searchsorted(a, np.arange(n))
    table = np.full((n, max(1, int(np.bincount(a, minlength=n).max(initial=0)))), -1)
    table[a, np.arange(len(a)) - starts[a]] = b
    return table


def search(x: np.ndarray, queries: np.ndarray, table: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, vector) with a cosine of ``reach`` or more that the graph leads to from its medoid."""
    x, queries = x.astype(np.float32), queries.astype(np.float32)
    medoid, n, count = int((x @ x.mean(0)).argmax()), len(x), len(queries)
    seen = np.zeros((count, n), bool)
    seen[:, medoid] = True
    rows = np.arange(count)
    beam = np.full((count, BEAM), medoid)
    score = np.full((count, BEAM), -9, np.float32)
    score[:, 0] = queries @ x[medoid]
    expanded = np.ones((count, BEAM), bool)
    expanded[:, 0] = False
    pairs = [(rows, beam[:, 0], score[:, 0])]

    def visit(q: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The unseen neighbours of v for query q with their cosines."""
        to = table[v]
        q = np.repeat(q, to.shape[1])[to.ravel() >= 0]
        code = np.unique(q * n + to[to >= 0])
        code = code[~seen.ravel()[code]]
        seen.ravel()[code] = True
        q, v = code // n, code % n
        return q, v, np.einsum("ij,ij->i", queries[q], x[v])

    while not expanded.all():
        # Each query opens its best few entries that are still closed.
        best = np.argsort(np.where(expanded, 9, -score), axis=1)[:, :STEP]
        opened = ~np.take_along_axis(expanded, best, 1)
        np.put_along_axis(expanded, best, True, 1)
        q, v, s = visit(np.repeat(rows, STEP)[opened.ravel()], np.take_along_axis(beam, best, 1)[opened])
        if not len(q):
            continue
        pairs.append((q, v, s))
        # The new entries as a row per query, then the best of old and new.
        starts = np.searchsorted(q, rows)
        place = np.arange(len(q)) - starts[q]
        new, new_score = np.zeros((count, place.max() + 1), np.int64), np.full((count, place.max() + 1), -9, np.float32)
        new[q, place], new_score[q, place] = v, s
        beam, score = np.concatenate([beam, new], 1), np.concatenate([score, new_score], 1)
        expanded = np.concatenate([expanded, new_score < -8], 1)
        top = np.argpartition(-score, BEAM - 1, axis=1)[:, :BEAM]
        beam, score, expanded = (np.take_along_axis(y, top, 1) for y in (beam, score, expanded))
    q, v, s = (np.concatenate(y) for y in zip(*pairs))
    found, edge = [], reach - 0.05
    while len(q):
        # Everything close enough is opened, though the greedy search may have opened it before.
        found.append((q[s >= reach - 1e-4], v[s >= reach - 1e-4]))
        q, v, s = visit(q[s >= edge], v[s >= edge])
    return tuple(np.concatenate(y) for y in zip(*found))


def searched(table: pa.Table, threshold: float) -> pa.Table:
    """Per query of one group: links that count here, and the least vector it hangs on within the group."""
    ids, role = table["id"].to_numpy(), table["role"].to_numpy()
    copies, shard = table["copies"].to_numpy(), table["shard"][0].as_py()
    lists = table["shards"].combine_chunks()
    size = np.diff(lists.offsets.to_numpy())
    shards = np.full((len(size), size.max()), -1)
    shards[np.arange(size.max()) < size[:, None]] = lists.flatten().to_numpy()
    x = matrix(table["vector"])
    held, asked = np.flatnonzero(role != 1), np.flatnonzero(role != 0)
    held = held[np.argsort(ids[held])]
    if not len(held) or not len(asked):
        return pa.table({"id": ids[:0], "links": ids[:0], "root": ids[:0]})
    neighbours = table["neighbours"].combine_chunks().take(pa.array(held))
    start = np.repeat(np.arange(len(held)), np.diff(neighbours.offsets.to_numpy()))
    to = neighbours.flatten().to_numpy()
    place = np.minimum(np.searchsorted(ids[held], to), len(held) - 1)
    here = ids[held][place] == to
    graph = neighbour_table([start[here], place[here]], len(held))
    q, v = [asked[:0]], [asked[:0]]
    for at in range(0, len(asked), 500):
        a, b = search(x[held], x[asked[at:at + 500]], graph, threshold)
        a, b = asked[at + a], held[b]
        for k in range(0, len(a), 100_000):
            c, d = a[k:k + 100_000], b[k:k + 100_000]
            exact = (np.einsum("ij,ij->i", x[c], x[d]) >= threshold) & (ids[c] != ids[d])
            q.append(c[exact])
            v.append(d[exact])
    q, v = np.concatenate(q), np.concatenate(v)
    # A pair that shares several shards counts in the first of them.
    common = (shards[q][:, :, None] == shards[v][:, None, :]).any(2) & (shards[q] >= 0)
    first = np.where(common, shards[q], np.iinfo(np.int64).max).min(1) == shard
    links = np.bincount(q[first], copies[v[first]], len(ids)).astype(np.int64)
    # Probes have no copies; they must not join the vectors around them.
    real = (copies[q] > 0) & (copies[v] > 0)
    q, v = q[real], v[real]
    root, before = ids.copy(), None
    while before is None or (root != before).any():
        before = root.copy()
        np.minimum.at(root, q, before[v])
        np.minimum.at(root, v, before[q])
    told = np.flatnonzero((links > 0) | (root != ids))
    return pa.table({"id": ids[told], "links": links[told], "root": root[told]})


def sampled(vectors: DataFrame, count: int, seed: int) -> DataFrame:
    """The ``count`` vectors whose hashes are least.

    Each partition would send that many to be merged, so those far above the expected limit are left out first.
    """
    value, share = F.xxhash64("vector", F.lit(seed)), (2 * count + 50) / max(1, vectors.count())
    few = vectors.where(value < -(1 << 63) + int(share * (1 << 64))) if share < 1 else vectors
    return few.orderBy(value, "id").limit(count)


def apart(x: np.ndarray) -> np.ndarray:
    """The vectors that lie apart from those kept before them, so that a dense group gives one centre."""
    kept = np.empty_like(x)
    count = 0
    for vector in x:
        if not (kept[:count] @ vector > CENTRE_APART).any():
            kept[count] = vector
            count += 1
    return kept[:count]


def nearest(x: np.ndarray, centre: np.ndarray, overlap: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of each vector's nearest centres and its cosines with them."""
    own = min(overlap, len(centre))
    near = x @ centre.T
    best = np.argpartition(-near, own - 1, axis=1)[:, :own]
    return best, np.take_along_axis(near, best, 1)


def dealt(vectors: DataFrame, total: int, overlap: int) -> DataFrame:
    """``vectors`` (id, copies, vector) with ``shards``, those of the ``overlap`` nearest centres.

    A shard's number is its parent's times CENTRES plus its own place, so each level has a range of its own.
    """
    sample = sampled(vectors, min(1 + total * overlap // SHARD, CENTRES - 1), 0)
    middle = vectors.sparkSession.sparkContext.broadcast(apart(matrix(sample.select("vector").toArrow()["vector"])))

    def first_level(batches):
        for batch in batches:
            best, near = nearest(matrix(batch.column("vector")), middle.value, overlap)
            spots = pa.StructArray.from_arrays([pa.array(near.ravel()), pa.array(best.ravel() + 1)], names=["near", "shard"])
            lists = pa.ListArray.from_arrays(np.arange(0, best.size + 1, best.shape[1], dtype=np.int32), spots)
            yield pa.record_batch([*batch.columns, lists], names=[*batch.schema.names, "spots"])

    def chosen(table: pa.Table) -> pa.Table:
        centre = apart(matrix(table["vector"]))[:CENTRES]
        # Every vector goes to several centres: with only a few of them, the parts would be as large as the whole.
        centre = centre if len(centre) > 2 * overlap else centre[:0]
        return pa.table({"shard": table["shard"][:len(centre)], "place": np.arange(len(centre)),
                         "vector": pa.array(list(centre), pa.list_(pa.float64()))})

    def next_level(own: pa.Table, centre: pa.Table) -> pa.Table:
        if not len(own) or not len(centre):
            return pa.table({"id": np.empty(0, np.int64), "near": np.empty(0), "shard": np.empty(0, np.int64)})
        best, near = nearest(matrix(own["vector"]), matrix(centre["vector"]), overlap)
        shard = own["shard"][0].as_py() * CENTRES + centre["place"].to_numpy()[best]
        return pa.table({"id": np.repeat(own["id"].to_numpy(), best.shape[1]), "near": near.ravel(), "shard": shard.ravel()})

    kind = vectors.schema["vector"].dataType.simpleString()
    placed = stored(vectors.mapInArrow(
        first_level, f"id long, copies long, vector {kind}, spots array<struct<near: double, shard: long>>"), "vector-shards")
    level = 1
    while True:
        spots = placed.select("id", F.explode("spots").alias("spot")).select("id", "spot.near", "spot.shard")
        # Shards of earlier levels have been looked at before.
        large = stored(spots.where(F.col("shard") >= CENTRES ** (level - 1)).groupBy("shard").agg(F.count("*").alias("size"))
                       .where(F.col("size") > DIVIDED), "large-shards")
        members = (placed.select("id", "vector", F.explode("spots.shard").alias("shard")).join(large, "shard"))
        wanted = F.least(F.lit(CENTRES), F.col("size") / SHARD + 1) / F.col("size")
        drawn = members.where(F.pmod(F.xxhash64("vector", F.lit(level)), F.lit(1 << 40)) < wanted * (1 << 40))
        centre = stored(drawn.select("shard", "vector").groupBy("shard").applyInArrow(
            chosen, "shard long, place long, vector array<double>"), "shard-centres")
        if centre.isEmpty():
            return placed.withColumn("shards", F.col("spots.shard")).drop("spots")
        tasks = F.ceil(F.col("size") / DEALT)
        members = members.withColumn("task", F.pmod(F.xxhash64("id"), tasks)).select("shard", "task", "id", "vector")
        centres = centre.join(large, "shard").withColumn("task", F.explode(F.sequence(F.lit(0).cast("long"), tasks - 1)))
        moved = (members.groupBy("shard", "task").cogroup(centres.drop("size").groupBy("shard", "task"))
                 .applyInArrow(next_level, "id long, near double, shard long"))
        divided = centre.select("shard").distinct()
        best = (spots.join(divided, "shard", "left_anti").unionByName(moved).groupBy("id").agg(F.slice(
            F.sort_array(F.collect_list(F.struct("near", "shard")), False), 1, overlap).alias("spots")))
        placed = stored(placed.drop("spots").join(best, "id"), "vector-shards")
        level += 1


def links_of(vectors: DataFrame, total: int, overlap: int, threshold: float) -> DataFrame:
    """(id, links, root) rows of distinct ``vectors`` (id, copies, vector), several for an id that is in several shards."""
    members = dealt(vectors, total, overlap).withColumn("shard", F.explode("shards"))
    sizes = stored(members.groupBy("shard").agg(F.ceil(F.count("*") / SHARD).cast("int").alias("parts")), "shard-sizes")
    members = members.join(sizes, "shard").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))

    def built(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        links = pruned_links(matrix(table["vector"]))
        return pa.table({"id": ids, "to": pa.array([ids[row[row >= 0]] for row in links], pa.list_(pa.int64()))})

    graph = members.select("shard", "part", "id", "vector").groupBy("shard", "part").applyInArrow(built, "id long, to array<long>")
    united = graph.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("to"))).alias("neighbours"))
    members = members.join(stored(united, "vector-graph"), "id")
    # A shard in one part searches itself (role 2). In a split one, each part (0) meets the queries of every part (1).
    whole = members.where("parts = 1").withColumns({"other": F.lit(0), "role": F.lit(2)})
    split = members.where("parts > 1").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    held = split.withColumn("role", F.lit(0))
    asked = split.withColumns({"part": F.col("other"), "other": F.col("part"), "role": F.lit(1)})
    return (whole.unionByName(held).unionByName(asked).drop("parts").groupBy("shard", "part", "other")
            .applyInArrow(lambda table: searched(table, threshold), "id long, links long, root long"))


def probes(vectors: DataFrame, threshold: float) -> DataFrame:
    """Vectors without copies and with negative ids, each linked with a sampled one of ``vectors``."""
    x = matrix(sampled(vectors, PROBES, -2).select("vector").toArrow()["vector"])
    rng = np.random.default_rng(len(x))
    side = rng.normal(size=x.shape)
    side -= (side * x).sum(1, keepdims=True) * x
    length = np.linalg.norm(side, axis=1, keepdims=True)
    # Vectors of one component have no side to turn to.
    side = np.where(length > 1e-9, side / np.maximum(length, 1e-9), 0)
    cosine = rng.uniform(threshold + 0.02 * (1 - threshold), 1, (len(x), 1))
    turned = pa.table({"id": -1 - np.arange(len(x)), "copies": np.zeros(len(x), np.int64),
                       "vector": pa.array(list(cosine * x + np.sqrt(1 - cosine ** 2) * side), pa.list_(pa.float64()))})
    made = vectors.sparkSession.createDataFrame(turned)
    return made.withColumn("vector", F.col("vector").cast(vectors.schema["vector"].dataType))


def recall(vectors: DataFrame, found: DataFrame, threshold: float) -> float:
    """The share of its links that ``found`` (id, links) has for a linked vector: the mean over a bounded sample.

    Links are counted against all vectors. Every linked vector weighs the same, so a large group cannot hide others' misses.
    Probes have a mean of their own, and the lower one counts; without any link to measure it is 0.
    """
    drawn = sampled(vectors.where("copies > 0"), AUDITED, -1)
    sample = drawn.unionByName(vectors.where("copies = 0")).toArrow()
    ids = sample["id"].to_numpy()
    asked = vectors.sparkSession.sparkContext.broadcast((ids, matrix(sample["vector"])))

    def counted(batches):
        names, queries = asked.value
        for batch in batches:
            near = queries @ matrix(batch.column("vector")).T >= threshold
            near &= names[:, None] != batch.column("id").to_numpy()
            yield pa.record_batch([pa.array(names), pa.array(near @ batch.column("copies").to_numpy())], names=["id", "wanted"])

    wanted = vectors.mapInArrow(counted, "id long, wanted long").groupBy("id").agg(F.sum("wanted").alias("wanted"))
    both = wanted.where("wanted > 0").join(found, "id", "left")
    share = F.avg(F.least("wanted", F.coalesce("links", F.lit(0))) / F.col("wanted"))
    return min((row.share for row in both.groupBy(F.col("id") < 0).agg(share.alias("share")).collect()), default=0.0)


def near_copies(vectors: DataFrame, threshold: float = 0.95, column: str = "embedding") -> DataFrame:
    """(vec_id, n_links, component_id, kept) of each row of ``vectors`` (vec_id and a vector column).

    Two vectors are linked if their cosine is ``threshold`` or more. Vectors that
    are null, empty, zero or hold null or non-finite components link with nothing.
    Shorter vectors count as filled up with zeros. Equal vectors are compared once
    and counted each; other columns are ignored, and an empty table stays empty.
    Rows without an id are returned, but are not counted as anyone's link. Rows
    that share an id are vectors of their own, each with its own count and group.
    """
    vector = F.col(column)
    element = vectors.schema[column].dataType.elementType.simpleString()
    vector = vector if element in ("float", "double") else vector.cast("array<double>")
    known = vectors.select(F.col("vec_id").cast("long"), F.when(
        F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0), vector)
        .alias("vector"))
    length = known.agg(F.max(F.size("vector"))).first()[0] or 0
    zero = F.lit(0).cast(known.schema["vector"].dataType.elementType)
    known = known.withColumn("vector", F.when(F.size("vector") < length, F.concat(
        "vector", F.array_repeat(zero, F.lit(length) - F.size("vector")))).otherwise(F.col("vector")))
    usable = known.where("vector is not null and vec_id is not null")
    distinct = stored(usable.groupBy("vector").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
                      .select(F.monotonically_increasing_id().alias("id"), "vec_id", "copies", "vector"), "distinct-vectors")
    total, overlap = distinct.count(), 4
    if not total:
        return known.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                            F.lit(True).alias("kept"))
    asked = stored(distinct.drop("vec_id").unionByName(probes(distinct, threshold)), "vectors-and-probes")
    while True:
        found = stored(links_of(asked, total, overlap, threshold), "vector-links")
        links = found.groupBy("id").agg(F.sum("links").alias("links"))
        share = recall(asked, links, threshold)
        if share >= RECALL:
            break
        if overlap >= 32:
            raise RuntimeError(f"the search found only {share:.1%} of the sampled vectors' links")
        overlap *= 2
    roots = components(found.select(F.col("id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "id")
    grouped = stored(distinct.select("id", "vec_id").join(roots, "id"), "vector-groups")
    least = grouped.groupBy("root").agg(F.min("vec_id").alias("component_id"))
    classes = stored(distinct.join(links, "id", "left").join(grouped.join(least, "root").select("id", "component_id"), "id", "left")
                     .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                             F.coalesce("component_id", "vec_id").alias("component_id")), "vector-classes")
    return known.join(classes, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)).alias("kept"))
