"""Session settings every job relies on."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
GUESSED_LIMIT = "spark.sql.autoBroadcastJoinThreshold"
MEASURED_LIMIT = "spark.sql.adaptive.autoBroadcastJoinThreshold"
RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings that change results or plans.

    Month and hour buckets depend on the session time zone, so it is fixed to
    UTC. Adaptive execution coalesces small shuffles and splits skewed ones.

    A table is sent whole to all machines only if it proves to be small when it
    is there. A guess from the size of files misses how many rows ``explode``
    makes of each, so the session's limit is applied to measured sizes alone.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    if spark.conf.get(MEASURED_LIMIT, None) is None:
        spark.conf.set(MEASURED_LIMIT, spark.conf.get(GUESSED_LIMIT))
    spark.conf.set(GUESSED_LIMIT, "-1")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    A cluster names it in ``spark.checkpoint.dir``; it is read from the
    session. Only a local session may go without: it gets a private folder,
    registered as the checkpoint directory. On a cluster such a folder would
    differ from machine to machine, so there a missing setting is an error.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or context.getCheckpointDir()
    if not root:
        if not re.match(r"local(\[|$)", context.master):
            raise RuntimeError(f"Set {CHECKPOINT_CONF} to a folder that the driver and all executors share.")
        root = "file://" + tempfile.mkdtemp(prefix="reelstats-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root


def new_workdir(spark: SparkSession, label: str) -> str:
    """The path of a fresh folder under the shared root, unique to this call.

    The first write makes the folder, in whatever file system the path is in.
    """
    return shared_root(spark).rstrip("/") + f"/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once under the shared root and read it back.

    Later steps start from the written table: nothing is computed twice, and a
    lost executor costs only the tasks it was running.
    """
    path = new_workdir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Tables made and written inside leave no shuffled rows on disk once they are written.

    Otherwise those rows stay until the driver's garbage collector finds that
    nobody can ask for them any more, and a job in many rounds keeps those of all.
    """
    before = spark.conf.get(RELEASE_SHUFFLES, None)
    spark.conf.set(RELEASE_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(RELEASE_SHUFFLES)
        else:
            spark.conf.set(RELEASE_SHUFFLES, before)
