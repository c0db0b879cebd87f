"""Session settings and shared storage locations.

All event times are UTC.  Jobs pin the session time zone to UTC so that date
and hour boundaries, and text times without a zone, are read the same way on
every cluster.  Work folders (stream checkpoints, side outputs, written
tables) live under the cluster's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; return the session."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


_LOCAL_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system path.  Only a local-mode
    session without the setting gets a fresh folder of its own (one per
    application), as in tests.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        cp = sc.getCheckpointDir()
        root = cp[len("file:"):] if cp and cp.startswith("file:") else cp
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        root = _LOCAL_ROOTS.setdefault(sc.applicationId, tempfile.mkdtemp(prefix="tidemark-"))
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job: ``<shared root>/<name>/<uuid>``."""
    return os.path.join(shared_root(spark), "tidemark", name, uuid.uuid4().hex)


def ship_package(spark: SparkSession) -> None:
    """Let Python workers unpickle this package's classes without having it installed.

    Stateful stream processors are classes of this package; pickling the
    package by value sends their code with the query, so executors (and the
    planning-time worker of stateful processors) need only PySpark itself.
    """
    from pyspark import cloudpickle

    import tidemark

    cloudpickle.register_pickle_by_value(tidemark)


def configure_for_scale(spark: SparkSession, input_bytes: int, partition_bytes: int = 256 * 1024 * 1024,
                        max_broadcast_bytes: int = 64 * 1024 * 1024) -> dict[str, str]:
    """Size shuffles and scans for an input of ``input_bytes``; returns the settings applied.

    Shuffle partitions start at about one per ``partition_bytes`` of input so a
    partition fits an executor's memory; adaptive execution then coalesces
    small partitions, splits skewed ones in joins, and may switch a join to a
    broadcast when a side turns out smaller than ``max_broadcast_bytes``.
    """
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes // 2),
        "spark.sql.shuffle.partitions": str(max(8, input_bytes // partition_bytes)),
        "spark.sql.files.maxPartitionBytes": str(min(partition_bytes, 512 * 1024 * 1024)),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(max_broadcast_bytes),
    }
    for k, v in settings.items():
        spark.conf.set(k, v)
    return settings
