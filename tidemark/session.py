"""Session settings the operators rely on, and the shared work folder for jobs that write.

Every timestamp this library prints or parses without an explicit zone is UTC, so sessions
built here pin ``spark.sql.session.timeZone`` to UTC. Adaptive execution stays on so that
shuffle partition counts and skewed join partitions are re-planned at run time.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings applied by build_session; callers may override any of them.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Keep streaming state (watermarked window totals) in RocksDB, off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "tidemark",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). When neither is
    set in a local session, as in tests, a fresh local folder is created and registered as
    the checkpoint folder. On a cluster the setting must name shared storage; a missing
    setting is an error rather than a silent fall-back to one machine's disk.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    try:
        context = spark.sparkContext
    except Exception:
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage") from None
    root = context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        root = tempfile.mkdtemp(prefix="tidemark-")
        context.setCheckpointDir(root)
        root = context.getCheckpointDir() or root
    return root


def table_dir(spark: SparkSession, name: str, data_dir: str) -> str:
    """The folder under the checkpoint root of table ``name`` derived from one data folder; the same on every run."""
    return os.path.join(checkpoint_root(spark), "tables", f"{name}-{hashlib.sha1(data_dir.encode()).hexdigest()[:12]}")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of a writing job."""
    return os.path.join(checkpoint_root(spark), "runs", f"{job}-{uuid.uuid4().hex[:12]}")
