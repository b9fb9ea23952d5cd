"""Session-level settings the jobs rely on: where to write and where to checkpoint."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

#: Optional session setting naming the folder jobs write their tables to.
OUTPUT_DIR_CONF = "spark.turnstile.output.dir"

#: Largest Arrow batch sent to a Python worker when the session sets no limit: pages and texts
#: can be large, and the default batch of 10,000 rows could then not fit in memory.
BATCH_BYTES = 4 * 1024 * 1024
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_batches(spark: SparkSession) -> None:
    """Send rows to Python workers in batches of ``BATCH_BYTES``, unless the session has a limit."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(BATCH_BYTES))


def _join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *parts])


def _warehouse(spark: SparkSession) -> str:
    """The warehouse folder, if every executor can reach it."""
    folder, master = spark.conf.get("spark.sql.warehouse.dir"), spark.sparkContext.master
    if folder.startswith(("file:", "/")) and not (master == "local" or master.startswith("local[")):
        raise ValueError(f"{folder} may be local to one machine: set spark.checkpoint.dir to a folder that the cluster shares")
    return folder


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster (``spark.checkpoint.dir``).

    When the session names none (as in a local test) a folder under the warehouse
    directory is registered, so ``DataFrame.checkpoint()`` always writes to shared
    storage and never to a machine-local temporary folder. On a cluster whose warehouse
    is a local path, the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or _join(_warehouse(spark), "_checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def output_dir(spark: SparkSession) -> str:
    """Base folder for the tables the jobs write (processed events, results, reports).

    Taken from ``spark.turnstile.output.dir`` when set; otherwise a ``turnstile``
    folder in the checkpoint folder the cluster names, else under the warehouse.
    """
    explicit = spark.conf.get(OUTPUT_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return _join(configured, "turnstile")
    return _join(_warehouse(spark), "turnstile")


def folder_key(tables: str) -> str:
    """A short name for a table folder, for outputs that differ between folders."""
    return hashlib.sha1(tables.rstrip("/").encode()).hexdigest()[:12]


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job whose files must not meet another run's."""
    return _join(output_dir(spark), "runs", f"{job}-{uuid.uuid4().hex[:12]}")


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and continue from the written
    copy: later passes (model fits, metrics) read it instead of recomputing its plan,
    and a lost executor re-reads it rather than re-running the lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def spread(df):
    """``df`` spread round-robin over the cluster's cores when it was read as fewer
    splits than that, for CPU-heavy per-row work on small inputs; an input with at
    least as many splits is returned unchanged (no shuffle)."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df
