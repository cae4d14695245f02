"""Session settings every job relies on, and where jobs keep their outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def ensure_utc(spark: SparkSession) -> None:
    """Run timestamp arithmetic in UTC.

    Operational timestamps are shop wall-clock time without zone; the warehouse
    labels that wall clock as UTC.  Casting between the two follows the session
    zone, so every job pins it.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names shared storage that survives the loss of an
    executor, and its absence is an error.  A local session without it, as in
    tests, gets a fresh local folder as its checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured and not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    root = configured or tempfile.mkdtemp(prefix="orderguard-ckpt-")
    sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/orderguard/{name}-{uuid.uuid4().hex[:12]}"


def run_concurrently(tasks: dict, max_workers: int = 4) -> dict:
    """Run independent Spark actions from a small thread pool.

    Each task submits its own jobs; the scheduler runs them side by side, so
    small independent writes (model tables, master-data loads) share the
    cluster instead of queueing.  Results are returned by task name; the
    first failure is raised.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: f.result() for name, f in futures.items()}
