"""Session helpers: recommended settings and where jobs keep their outputs."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for.  Adaptive execution re-plans joins at run
# time (broadcasting a side only once its real size is known, splitting skewed
# partitions); the co-partitioning setting lets the (order_id, product_id)
# refund join reuse the order_id partitioning of the lines instead of
# shuffling the wide line rows again.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended(spark: SparkSession) -> SparkSession:
    """Set :data:`RECOMMENDED_CONF` on a running session."""
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark


# Parts that a large shuffle starts with, as a multiple of spark.sql.shuffle.partitions.
FINER = 8


def prepare_joins(spark: SparkSession) -> None:
    """Set how joins of this session deal out rows; results do not depend on it.

    Joins by several keys take rows as they lie if they are dealt out by one of these keys
    already.  Shuffles start with more and smaller parts, which adaptive execution merges up
    to its advisory size, so that a task's memory does not grow with the input.
    """
    name, parts = "spark.sql.requireAllClusterKeysForCoPartition", "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    spark.conf.set(name, RECOMMENDED_CONF[name])
    wanted = FINER * int(spark.conf.get("spark.sql.shuffle.partitions"))
    if int(spark.conf.get(parts, "1")) < wanted:
        spark.conf.set(parts, str(wanted))


def output_root(spark: SparkSession, name: str = "marginscope") -> str:
    """A new folder for the layers of one publishing run: ``<warehouse>/<name>/<run>``.

    Runs never share a folder, so they can publish at the same time, and a stopped run
    leaves what earlier ones published as it was.  The warehouse folder is the one the
    cluster names in ``spark.sql.warehouse.dir``, shared by all executors.
    """
    return os.path.join(spark.conf.get("spark.sql.warehouse.dir"), name, uuid.uuid4().hex)


def published_root(spark: SparkSession, source_dir: str, name: str = "marginscope") -> str:
    """The fixed folder under which results from ``source_dir`` are published, in the
    warehouse folder that all executors share."""
    source = hashlib.sha256(os.path.normpath(source_dir).encode()).hexdigest()[:12]
    return os.path.join(spark.conf.get("spark.sql.warehouse.dir"), name, f"{os.path.basename(os.path.normpath(source_dir))}-{source}")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under the session's checkpoint folder, unique to this call."""
    base = spark.sparkContext.getCheckpointDir()
    if base is None:
        raise RuntimeError("set spark.checkpoint.dir (a folder shared by all executors)")
    return os.path.join(base, f"{purpose}-{uuid.uuid4().hex}")
