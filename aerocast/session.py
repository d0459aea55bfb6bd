"""Session settings and per-run working folders.

Jobs write intermediate tables, CSV round trips, stream checkpoints and
models under the shared folder the cluster names as its checkpoint
directory, so that any executor can read them after a failure.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session clock to UTC: station wall-clock times are stored
    zone-less and audit times are UTC, so no conversion may depend on the
    host's zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Uses the context's checkpoint directory or the session's
    ``spark.checkpoint.dir``.  Only a local session without either gets a
    fresh local folder; on a cluster a missing setting is an error, since a
    machine-local folder would be lost with its executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder every executor can reach; "
                    "jobs keep intermediate tables, stream checkpoints and models there"
                )
            root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root


def _local_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of job ``name`` under the shared
    checkpoint folder."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/aerocast/{name}-{uuid.uuid4().hex[:12]}"
    local = _local_path(path)
    if local.startswith("/"):
        os.makedirs(local, exist_ok=True)
    return path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``folder``."""
    prepare(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def size_by_data(batch: DataFrame) -> None:
    """Let rows that a micro-batch persists take as many partitions as their
    size asks for.  Otherwise a few persisted rows keep every partition of
    their last shuffle, and each job and file write on them runs as many tasks.
    Only the stream's own session is changed."""
    conf = batch.sparkSession.conf
    conf.set("spark.sql.adaptive.enabled", "true")
    conf.set("spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder, so that a lost
    executor does not replay the plan that built it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def at_once(spark: SparkSession, parts: dict[str, Callable]) -> dict:
    """Run independent parts of a job at the same time and return their results
    by name.  Their Spark jobs belong to the caller's, so that stopping it stops
    them; an error in a part is raised once all have ended."""
    with ThreadPoolExecutor(max_workers=len(parts) or 1) as pool:
        running = {name: pool.submit(inheritable_thread_target(spark)(part)) for name, part in parts.items()}
    return {name: part.result() for name, part in running.items()}
