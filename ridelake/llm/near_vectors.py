"""Near-duplicate embeddings by a forest of random-projection trees.

Each tree splits the vectors again and again along random directions. Rows
near a split go to both sides, so that close vectors seldom part, and several
trees make it rare that a close pair parts in all of them. Vectors are compared
by their exact cosine within leaves only. The trees are fitted on a bounded
sample, but every vector is sent through them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm.graph import connected_components
from ridelake.llm.tables import saved

TREES = 4
#: Vectors that the trees are fitted on, at most about so many.
SAMPLE = 16384
#: Aimed size of a leaf; fuller ones are compared in pieces of CHUNK rows.
LEAF_ROWS = 1024
CHUNK = 2048
#: Directions tried at each split; the one with the fewest rows near its split is taken.
DIRECTIONS = 6
#: Points of which more than this share lie at every split are hardly wider than two linked vectors lie apart, and stay together.
DENSE = 0.2


class Tree:
    """A split (direction, place and two subtrees), or a leaf with its number."""

    def __init__(self, leaf: int = -1):
        self.leaf, self.direction, self.place, self.sides = leaf, None, 0.0, ()


def _quiet_split(points: np.ndarray, margin: float, rng: np.random.Generator) -> tuple[np.ndarray, float, float]:
    """The direction and place in the middle third of the points with the smallest share of them within the margin."""
    best = (None, 0.0, 1.0)
    for direction in rng.standard_normal((DIRECTIONS, points.shape[1])):
        direction /= np.linalg.norm(direction)
        along = np.sort(points @ direction)
        places = along[len(along) // 3 : 2 * len(along) // 3 + 1]
        crowd = np.searchsorted(along, places + margin, "right") - np.searchsorted(along, places - margin)
        k = int(crowd.argmin())
        if crowd[k] / len(along) < best[2]:
            best = (direction, float(places[k]), crowd[k] / len(along))
    return best


def grow_forest(points: np.ndarray, leaf_points: int, margin: float, trees: int = TREES, seed: int = 7) -> list[Tree]:
    """Trees whose leaves hold about ``leaf_points`` points, or more where no split keeps close points together."""
    rng, numbers = np.random.default_rng(seed), iter(range(1 << 31))

    def grow(inside: np.ndarray) -> Tree:
        if len(inside) > leaf_points:
            direction, place, crowd = _quiet_split(inside, margin, rng)
            if crowd <= DENSE:
                along, tree = inside @ direction, Tree()
                tree.direction, tree.place = direction, place
                tree.sides = (grow(inside[along <= place + margin]), grow(inside[along >= place - margin]))
                return tree
        return Tree(next(numbers))

    return [grow(points) for _ in range(trees)]


def leaves_of(points: np.ndarray, forest: list[Tree], margin: float) -> tuple[np.ndarray, np.ndarray]:
    """Every (row, leaf number) such that the row lies in the leaf, ordered by row."""
    rows, leaves = [], []
    stack = [(tree, np.arange(len(points))) for tree in forest]
    while stack:
        tree, inside = stack.pop()
        if not tree.sides:
            rows.append(inside)
            leaves.append(np.full(len(inside), tree.leaf))
        elif len(inside):
            along = points[inside] @ tree.direction
            stack.append((tree.sides[0], inside[along <= tree.place + margin]))
            stack.append((tree.sides[1], inside[along >= tree.place - margin]))
    rows, leaves = np.concatenate(rows), np.concatenate(leaves)
    order = np.lexsort((leaves, rows))
    return rows[order], leaves[order]


def _unit(vectors: pa.Array) -> np.ndarray:
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _deal(batches: Iterator[pa.RecordBatch], forest: list[Tree], margin: float, pieces: dict[int, int], whole: bool):
    """Each row once per leaf it lies in, and in full leaves once per pair of pieces to compare.

    ``whole`` adds the vector and all its leaves; otherwise only leaf numbers come out.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        rows, leaves = leaves_of(_unit(batch.column("embedding")), forest, margin)
        if not whole:
            yield pa.RecordBatch.from_arrays([pa.array(leaves)], names=["leaf"])
            continue
        starts = np.searchsorted(rows, np.arange(batch.num_rows + 1)).astype(np.int32)
        memberships = pa.ListArray.from_arrays(starts, pa.array(leaves.astype(np.int32)))
        count = np.array([pieces.get(leaf, 1) for leaf in leaves.tolist()])
        mine = batch.column("piece").to_numpy()[rows] % count
        owner = np.repeat(np.arange(len(rows)), count)
        other = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
        mine = mine[owner]
        taken = batch.take(pa.array(rows[owner]))
        columns = {
            "leaf": leaves[owner], "low": np.minimum(mine, other), "high": np.maximum(mine, other), "in_low": mine <= other,
            "id": taken.column("id"), "copies": taken.column("copies"),
            "leaves": memberships.take(pa.array(rows[owner])), "embedding": taken.column("embedding"),
        }
        whole_batch = pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns.values()], names=list(columns))
        for start in range(0, whole_batch.num_rows, 10000):
            yield whole_batch.slice(start, 10000)


def _shared_before(leaves: list[list[int]], leaf: int) -> np.ndarray:
    """Which rows share a leaf with a smaller number, where the same pair is counted."""
    flat = np.array([n for row in leaves for n in row])
    rows = np.repeat(np.arange(len(leaves)), [len(row) for row in leaves])
    rows, flat = rows[flat < leaf], flat[flat < leaf]
    names, places = np.unique(flat, return_inverse=True)
    member = np.zeros((len(leaves), len(names)), np.float32)
    member[rows, places] = 1
    return member @ member.T > 0


def _components(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id that each row reaches by links."""
    least = ids
    while True:
        reached = np.minimum(least, np.where(linked, least[None, :], np.iinfo(np.int64).max).min(1))
        if (reached == least).all():
            return least
        least = reached


def _compare(group: pa.Table, cosine: float) -> pa.Table:
    """The rows of one leaf, or of two of its pieces, that have links: how many, and the smallest id they reach."""
    group = group.take(pa.array(np.unique(group.column("id").to_numpy(), return_index=True)[1]))
    ids, side = group.column("id").to_numpy(), group.column("in_low").to_numpy(zero_copy_only=False)
    points = _unit(group.column("embedding").combine_chunks())
    linked = points @ points.T >= cosine
    np.fill_diagonal(linked, False)
    if group.column("low")[0] != group.column("high")[0]:
        linked &= side[:, None] != side[None, :]
    some = np.flatnonzero(linked.any(1))
    linked, ids = linked[np.ix_(some, some)], ids[some]
    links, roots = np.zeros(len(some), np.int64), ids
    if len(some):
        group = group.take(pa.array(some))
        fresh = linked & ~_shared_before(group.column("leaves").to_pylist(), group.column("leaf")[0].as_py())
        links = fresh @ group.column("copies").to_numpy()
        roots = _components(linked, ids)
    return pa.table({"id": ids, "links": links, "root": roots})


def _is_usable(vector) -> Column:
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def link_near_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """How many vectors lie within ``cosine`` of each vector of ``vectors`` (vec_id, embedding), and its group.

    Returns ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest id reachable by links, its own included)
    and ``kept`` (whether that is its own). Every link found has at least the
    given cosine in double precision; a few may be missed, the fewer the
    closer the pair.

    Equal vectors are compared once and counted as often as they occur. A
    leaf that one dense group fills is compared in pieces by many tasks, and
    no pair leaves its task.

    Vectors that are null, empty, zero or hold a null or non-finite component
    link with nothing, and nor do rows without an id or vectors of different
    lengths with each other. Ids are expected to be unique. Other columns are
    ignored, and an empty table gives an empty result.
    """
    key = [F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding")]
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    usable = rows.where(_is_usable("embedding") & F.col("vec_id").isNotNull())
    keyed = usable.select("vec_id", F.struct(*key).alias("key"), "embedding")
    repeated = keyed.groupBy("key").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    repeated = saved(repeated, "equal-vectors")
    keyed = keyed.join(repeated, "key", "left")
    classes = keyed.select("vec_id", F.coalesce("id", "vec_id").alias("id"), F.coalesce("copies", F.lit(1)).alias("copies"), "embedding")
    single = classes.where("vec_id = id").select("id", "copies", "embedding", F.pmod(F.hash("id"), F.lit(1 << 20)).alias("piece"))

    found = []
    for length, total in single.groupBy(F.size("embedding")).count().collect():
        alike = single.where(F.size("embedding") == length)
        found.append(_linked(alike, total, length, cosine))
    if not found:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    links = found[0]
    for more in found[1:]:
        links = links.union(more)
    links = saved(links, "near-vectors")
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(links.select(F.col("id").alias("u"), F.col("root").alias("v")))
    result = classes.select("vec_id", "id", "copies").join(counts, "id", "left")
    result = result.join(groups.withColumnRenamed("node", "id"), "id", "left")
    result = result.select(
        "vec_id",
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("root", "id").alias("component_id"),
    )
    alone = rows.where(~_is_usable("embedding") | F.col("vec_id").isNull())
    result = result.union(alone.select("vec_id", F.lit(0).cast("long"), "vec_id"))
    return result.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def _linked(vectors: DataFrame, total: int, length: int, cosine: float) -> DataFrame:
    """``id, links, root`` of the linked vectors of one length, in parts to be added up by id."""
    drawn = vectors if total <= SAMPLE else vectors.where(F.pmod(F.xxhash64("id"), F.lit(total)) < SAMPLE)
    points = _unit(drawn.select("embedding").toArrow().column(0).combine_chunks())
    # A quarter of how far two vectors just alike enough lie apart along a random direction, as a rule.
    margin = float(np.sqrt(max(2 - 2 * cosine, 0) / length) / 4)
    forest = grow_forest(points, max(8, LEAF_ROWS * len(points) // total), margin)

    sizes = vectors.mapInArrow(lambda b: _deal(b, forest, margin, {}, whole=False), "leaf bigint").groupBy("leaf").count()
    pieces = {r.leaf: -(-r["count"] // CHUNK) for r in sizes.where(F.col("count") > CHUNK).collect()}
    schema = "leaf bigint, low bigint, high bigint, in_low boolean, id bigint, copies bigint, leaves array<int>, embedding " + (
        vectors.schema["embedding"].dataType.simpleString()
    )
    dealt = vectors.mapInArrow(lambda b: _deal(b, forest, margin, pieces, whole=True), schema)
    return dealt.groupBy("leaf", "low", "high").applyInArrow(
        lambda group: _compare(group, cosine), "id bigint, links bigint, root bigint"
    )
