"""Exact k-means over whole-number vectors, from dictionaries of subvectors.

Vectors are cut into pairs of dimensions. Each block of rows keeps the
distinct pairs of values it holds, and every vector becomes a list of codes.
A round computes the distance of each distinct pair to each centroid once and
adds these up by code. All sums are whole numbers, so the result depends
neither on the order of the rows nor on how they are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.tables import saved

#: Larger components are left out, as squared distances would not fit 64 bits.
LIMIT = 1 << 26
BLOCK_ROWS = 1 << 15
ENCODED = "ids array<bigint>, entries array<bigint>, lengths array<int>, codes binary"


def _pack(pairs: np.ndarray) -> np.ndarray:
    return (pairs[:, 0] + LIMIT) * (4 * LIMIT) + pairs[:, 1] + LIMIT


def _unpack(keys: np.ndarray) -> np.ndarray:
    return np.stack([keys // (4 * LIMIT), keys % (4 * LIMIT)], 1) - LIMIT


def _whole_numbers(vectors: pa.Array, scale: int, size: int) -> np.ndarray:
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(scale * values).astype(np.int64).reshape(-1, size)


def encode(batches: Iterator[pa.RecordBatch], scale: int, size: int) -> Iterator[pa.RecordBatch]:
    """Blocks of (id, vector) rows as one row each: the distinct pairs of every two dimensions, and each vector's codes."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            block = batch.slice(start, BLOCK_ROWS)
            numbers = _whole_numbers(block.column(1), scale, size)
            if size % 2:
                numbers = np.pad(numbers, ((0, 0), (0, 1)))
            found = [np.unique(_pack(numbers[:, d : d + 2]), return_inverse=True) for d in range(0, size, 2)]
            columns = [
                [block.column(0).to_pylist()],
                [np.concatenate([keys for keys, _ in found])],
                [np.array([len(keys) for keys, _ in found], np.int32)],
                [np.stack([codes for _, codes in found]).astype(np.uint16).tobytes()],
            ]
            types = [pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, type) for column, type in zip(columns, types)], names=["ids", "entries", "lengths", "codes"]
            )


def _decode(row: dict) -> tuple[list[np.ndarray], np.ndarray]:
    """The dictionaries of a block and its codes, one line per pair of dimensions."""
    ends = np.cumsum(row["lengths"])
    entries = np.split(_unpack(np.array(row["entries"], np.int64)), ends[:-1])
    return entries, np.frombuffer(row["codes"], np.uint16).reshape(len(entries), -1)


def nearest(entries: list[np.ndarray], codes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of the nearest centroid and the squared distance to it, for every vector of a block."""
    total = np.zeros((codes.shape[1], len(centroids)), np.int64)
    for k, (pairs, code) in enumerate(zip(entries, codes)):
        parts = ((pairs[:, None, :] - centroids[None, :, 2 * k : 2 * k + 2]) ** 2).sum(2)
        total += parts[code]
    best = total.argmin(1)
    return best, total[np.arange(len(best)), best]


def _sums(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The number of vectors and the sum of each dimension by cluster, over all blocks of a task."""
    counts, sums = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
    for batch in batches:
        for row in batch.to_pylist():
            entries, codes = _decode(row)
            best, _ = nearest(entries, codes, centroids)
            counts += np.bincount(best, minlength=len(centroids))
            for k, (pairs, code) in enumerate(zip(entries, codes)):
                times = np.bincount(best * len(pairs) + code, minlength=len(centroids) * len(pairs))
                sums[:, 2 * k : 2 * k + 2] += times.reshape(len(centroids), -1) @ pairs
    cluster, dimension = np.indices(sums.shape)
    columns = [cluster.ravel(), dimension.ravel(), np.repeat(counts, sums.shape[1]), sums.ravel()]
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["cluster", "dimension", "n", "total"])


def _moved(encoded: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid at the rounded-down mean of its vectors; one without vectors stays."""
    parts = encoded.mapInArrow(lambda rows: _sums(rows, centroids), "cluster bigint, dimension bigint, n bigint, total bigint")
    moved = centroids.copy()
    for r in parts.groupBy("cluster", "dimension").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect():
        if r.n:
            moved[r.cluster, r.dimension] = r.total // r.n
    return moved


def _labels(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            best, distance = nearest(*_decode(row), centroids)
            columns = [pa.array(row["ids"], pa.int64()), pa.array(best.astype(np.int32)), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "cluster", "distance"])


def cluster_vectors(
    vectors: DataFrame, clusters: int = 16, rounds: int = 3, size: int = 64, scale: int = 64, seed: int = 1
) -> DataFrame:
    """The cluster of every vector of ``vectors`` (vec_id, embedding).

    Components become ``floor(scale * x)``. The first centroids are the
    vectors with the smallest SHA-256 of ``<seed>:<vec_id>``. Each round
    assigns all vectors to the nearest centroid (the smaller number on ties)
    and moves the centroids to the rounded-down means.

    Returns ``vec_id, cluster, distance`` (squared), ``cluster_inertia``,
    ``inertia`` and ``centroid``. Vectors of another length than ``size``,
    with a missing or non-finite component, or with one beyond LIMIT after
    scaling, have no row. Repeated rows count each time; other columns are
    ignored. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    fits = (F.size("embedding") == size) & F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < LIMIT / scale, F.lit(False))
    )
    rows = vectors.where(fits).select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = rows.orderBy(order, "embedding").limit(clusters).select("embedding").toArrow()
    centroids = _whole_numbers(first.column(0).combine_chunks(), scale, size)
    centroids = np.pad(centroids, ((0, 0), (0, size % 2)))

    encoded = saved(rows.mapInArrow(lambda batches: encode(batches, scale, size), ENCODED), "vector-codes")
    for _ in range(rounds if len(centroids) else 0):
        centroids = _moved(encoded, centroids)
    labels = encoded.mapInArrow(lambda batches: _labels(batches, centroids), "vec_id bigint, cluster int, distance bigint")
    labels = saved(labels, "vector-clusters")

    inertia = {r.cluster: r.inertia for r in labels.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    table = [
        (number, inertia.get(number, 0), sum(inertia.values()), centroid[:size].tolist())
        for number, centroid in enumerate(centroids)
    ]
    schema = "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>"
    return labels.join(F.broadcast(spark.createDataFrame(table, schema)), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )
