"""Session settings and scratch locations.

All jobs run in UTC. Streams, checkpoints and intermediate tables live under
the shared folder the cluster names in ``spark.checkpoint.dir``; a folder of
our own is made only for local sessions where that setting is absent.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def configure(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC, keep adaptive execution on, and accept JSON objects with a repeated key everywhere."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def build_session(master: str | None = None, app_name: str = "ridelake", **conf: str) -> SparkSession:
    """A session with the settings the jobs expect. ``conf`` overrides them.

    For tables of many terabytes also raise the initial shuffle partitions
    (``spark.sql.adaptive.coalescePartitions.initialPartitionNum``, e.g. a
    few per core): adaptive execution merges small shuffle partitions and
    splits skewed join partitions, but never splits an aggregate's
    partitions, so the initial number bounds their size. Larger
    ``spark.sql.files.maxPartitionBytes`` and
    ``spark.sql.adaptive.advisoryPartitionSizeInBytes`` (256 MB) cut task
    counts on such tables; on small ones they only remove parallelism.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.ui.enabled": "false",
    }
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Local sessions without the setting get a fresh folder under the system
    temporary directory; a cluster session must name a shared folder.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder every executor can reach; "
            "streams and intermediate tables are kept there."
        )
    root = tempfile.mkdtemp(prefix="ridelake-")
    spark.conf.set(CHECKPOINT_DIR_KEY, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A folder no earlier run has used, under the shared checkpoint folder."""
    path = f"{checkpoint_root(spark)}/ridelake/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path
