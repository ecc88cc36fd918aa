"""Spark session helpers and the shared work folder that jobs write into."""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock for day and hour keys, adaptive execution so
# joins switch to broadcast and skewed partitions split at run time, streaming state on disk.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

OUTPUT_DIR_CONF = "spark.viewrate.outputDir"


def build_session(app_name: str = "viewrate", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the library's defaults; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs and lineage checkpoints.

    It is ``spark.viewrate.outputDir`` when set, else the cluster's ``spark.checkpoint.dir``.
    Only a local-mode session without either setting gets a fresh temporary folder.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir (or spark.viewrate.outputDir) to a folder that every "
                "executor can reach")
        root = tempfile.mkdtemp(prefix="viewrate-")
        spark.conf.set(OUTPUT_DIR_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd-checkpoints")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job`` under the work root."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{work_root(spark)}/viewrate/{job}/{stamp}-{uuid.uuid4().hex[:8]}"
