"""Audit whether two copies of an archive of WARC files still agree.

Each file's records are hashed, and so are ranges of its offsets: the lowest
ranges cover the records that start in them, and each level above covers 16
ranges of the one below, up to one root per file. Two copies are compared
from the roots down. Only branches that differ are opened, so the records of
sound files are never compared.

Everything runs as DataFrame operations, and no group holds more than the
records of one range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.tables import saved

RANGE_BYTES = 1 << 20
CHILDREN = 16


def hash_records(records: DataFrame, file: str = "file", offset: str = "offset", content: str = "content") -> DataFrame:
    """``file``, ``offset``, ``size`` and ``digest`` of every record, saved so that content is read once.

    A NULL content is an empty record, and a record without a file or offset
    belongs to the file "" or stands at -1.
    """
    body = F.coalesce(F.col(content).cast("binary"), F.lit("").cast("binary"))
    hashed = records.select(
        F.coalesce(F.col(file).cast("string"), F.lit("")).alias("file"),
        F.coalesce(F.col(offset).cast("long"), F.lit(-1)).alias("offset"),
        F.length(body).cast("long").alias("size"),
        F.sha2(body, 256).alias("digest"),
    )
    return saved(hashed, "records")


def _combine(rows: DataFrame, order: str) -> DataFrame:
    """One digest for each file and node, over the digests below in order."""
    below = F.array_sort(F.collect_list(F.struct(order, "digest")))
    parts = F.transform(below, lambda x: F.concat_ws(":", x[order].cast("string"), x["digest"]))
    return rows.groupBy("file", "node").agg(F.sha2(F.concat_ws(",", parts), 256).alias("digest"))


def range_tree(hashed: DataFrame, levels: int) -> list[DataFrame]:
    """The tree's levels, lowest first: ``file``, ``node`` and ``digest``."""
    tree = [saved(_combine(hashed.withColumn("node", F.expr(f"offset div {RANGE_BYTES}")), "offset"), "ranges")]
    for _ in range(levels):
        below = tree[-1].withColumnRenamed("node", "child").withColumn("node", F.expr(f"child div {CHILDREN}"))
        tree.append(_combine(below, "child"))
    return tree


def _differing(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """File and key of what stands on one side only or with another digest."""
    both = left.alias("l").join(right.alias("r"), ["file", key], "full")
    return both.where(~F.col("l.digest").eqNullSafe(F.col("r.digest")))


def compare_copies(original: DataFrame, replica: DataFrame) -> DataFrame:
    """The records that differ between two copies, each given by ``hash_records``.

    Columns: ``file``, ``offset``, ``status`` ("changed", "missing" from the
    replica, or "added" to it), and ``digest`` and ``replica_digest``. Equal
    copies, empty ones included, give no rows. A record that stands twice at
    one place is compared by the set of its digests.
    """
    last = original.select("offset").union(replica.select("offset")).agg(F.max("offset")).first()[0] or 0
    levels, top = 0, last // RANGE_BYTES
    while top > 0:
        levels, top = levels + 1, top // CHILDREN
    ours, theirs = range_tree(original, levels), range_tree(replica, levels)
    open_nodes = _differing(ours[-1], theirs[-1], "node").select("file", "node")
    for level in range(levels - 1, -1, -1):
        parents = open_nodes.withColumnRenamed("node", "parent")

        def below(nodes: DataFrame, parents: DataFrame = parents) -> DataFrame:
            return nodes.withColumn("parent", F.expr(f"node div {CHILDREN}")).join(parents, ["file", "parent"], "left_semi")

        open_nodes = _differing(below(ours[level]), below(theirs[level]), "node").select("file", "node")

    def records(hashed: DataFrame) -> DataFrame:
        inside = hashed.withColumn("node", F.expr(f"offset div {RANGE_BYTES}")).join(open_nodes, ["file", "node"], "left_semi")
        return inside.groupBy("file", "offset").agg(F.array_join(F.array_sort(F.collect_set("digest")), ",").alias("digest"))

    status = F.when(F.col("r.digest").isNull(), "missing").when(F.col("l.digest").isNull(), "added").otherwise("changed")
    found = _differing(records(original), records(replica), "offset")
    return found.select(
        "file", "offset", status.alias("status"), F.col("l.digest").alias("digest"), F.col("r.digest").alias("replica_digest")
    )
