"""Session settings and the shared working folder.

Jobs that must persist something (model tables, streaming state, exports,
lineage cuts) write under the folder the cluster names in
``spark.checkpoint.dir``; that folder must be shared storage on a cluster.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (runtime partition
# coalescing, skew-join splitting, broadcast conversion by measured size),
# a zone-free clock and strict (ANSI) casts.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    # Remove a checkpointed lineage cut once nothing refers to it any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

#: Bytes of a stored table that a task reads, at most, where whole rows are shuffled.
SPLIT_BYTES = 32 * 1024 * 1024


@contextmanager
def reading_small_parts(spark: SparkSession) -> Iterator[None]:
    """Inside this context, a task reads at most ``SPLIT_BYTES`` of a table.

    A task that shuffles may hold all rows that it read in memory, and there they
    take several times the space of their compressed columns. Only what runs inside
    the context is affected. A session that reads smaller parts already keeps to them.
    """
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    as_bytes = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    spark.conf.set(name, min(as_bytes(before), SPLIT_BYTES))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def build_session(app_name: str = "cardlens", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    ``checkpoint_dir`` is only applied when the cluster has not named one.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not _configured_root(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def _configured_root(spark: SparkSession) -> str | None:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    return spark.sparkContext.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    """The shared folder for persisted job output, from ``spark.checkpoint.dir``."""
    root = _configured_root(spark)
    if not root:
        raise RuntimeError(
            "No shared working folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach.")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def source_slug(path: str) -> str:
    """A short, stable folder name for an input location."""
    tail = re.sub(r"[^A-Za-z0-9._-]+", "_", path.rstrip("/").split("/")[-1])[:40]
    digest = hashlib.sha1(path.encode("utf-8")).hexdigest()[:10]
    return f"{tail}-{digest}"


def job_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Folder for one job's persisted output for one input location."""
    return "/".join([work_root(spark), "cardlens", source_slug(data_dir), *parts])
