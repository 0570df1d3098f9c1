"""Spark session settings and the shared work folder of a job."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job of the package relies on: adaptive execution re-plans joins and
# coalesces small shuffle partitions at run time, skew handling splits hot join keys, and all
# dates and timestamps are read and written in UTC.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.compression.codec": "snappy",
    # Pages and descriptions can be large; keep Arrow batches to Python workers small.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # A task retried after a lost executor must not call a model twice in parallel.
    "spark.speculation": "false",
}


def ship_with_tasks(*modules) -> None:
    """Serialize these modules' functions by value into Python tasks.

    Functions that run on executors (page extraction, model calls, token counts) then travel
    with the task, so executors need not have this package installed.
    """
    from pyspark import cloudpickle

    for module in modules:
        cloudpickle.register_pickle_by_value(module)


def build_session(app_name: str = "jobmarket", master: str | None = None,
                  conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the package defaults; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint folder. A session running
    in local mode (one machine) without either gets a fresh scratch folder; on a cluster a
    job that needs a work folder fails clearly rather than falling back to local disk.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared work folder: set spark.checkpoint.dir or call "
            "sparkContext.setCheckpointDir() on a folder all executors can reach"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def table_path(root: str, name: str) -> str:
    """Location of a named Parquet table in a warehouse folder."""
    return os.path.join(root, f"{name}.parquet") if "://" not in root else f"{root}/{name}.parquet"
