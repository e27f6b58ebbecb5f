"""Session settings and the shared folder for written tables."""

from __future__ import annotations

import tempfile
from datetime import datetime, timezone

from pyspark.sql import SparkSession

# Every clock-dependent column of a build takes this instant unless a caller passes its own.
DEFAULT_AS_OF = datetime(2018, 8, 15, 0, 0, 0, tzinfo=timezone.utc)


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the settings the jobs rely on.

    Wall-clock timestamps are parsed in UTC so that no daylight-saving gap shifts them,
    and adaptive execution stays on so that shuffles coalesce small partitions and split
    skewed join keys at run time.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors, as named by ``spark.checkpoint.dir``.

    The same folder holds reliable checkpoints and the tables the jobs write. When the
    setting is absent and Spark runs in local mode, a fresh temporary folder is taken
    and registered; on a cluster an absent setting is an error, because a folder local
    to one machine would not survive the loss of that machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        if sc.getCheckpointDir():
            root = sc.getCheckpointDir()
        elif sc.master.startswith("local"):
            root = tempfile.mkdtemp(prefix="precinct-")
        else:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder all executors share"
            )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root.rstrip("/") + "/checkpoints")
    return root.rstrip("/")


def as_of_epoch(as_of: datetime) -> int:
    """Whole seconds since the epoch for an aware datetime (naive values are UTC)."""
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    return int(as_of.timestamp())
