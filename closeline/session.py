"""Session settings the jobs rely on, and where jobs put the tables they write.

JSON parsing follows Python's ``json`` module: duplicate object keys are accepted and the
last one wins. Spark's variant parser rejects duplicates unless told otherwise, so every
job applies :func:`configure` before it parses.

Jobs that materialise tables (sinks, round trips, streaming state) write below the
cluster's shared checkpoint folder, ``spark.checkpoint.dir``. A local session without one
gets a fresh temporary folder, which is the only place a machine-local path is used.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

JOB_SETTINGS = {
    # Python's json keeps the last value of a repeated key; Spark's variant parser fails.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Partition folder values are tickers and batch ids; never reinterpret them as numbers.
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the parsing and sink code depends on."""
    for key, value in JOB_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` (or the SparkContext checkpoint folder). Only a
    ``local`` master without one is given a new temporary folder; a cluster must name a
    shared location, because executors on other machines cannot see a local path.
    """
    sc = spark.sparkContext
    found = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if found:
        return found.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder: jobs write tables and "
            "streaming checkpoints below it"
        )
    local = tempfile.mkdtemp(prefix="closeline-")
    spark.conf.set("spark.checkpoint.dir", local)
    sc.setCheckpointDir(os.path.join(local, "checkpoints"))
    return local


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The SparkContext's checkpoint folder, set below :func:`shared_dir` if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = f"{shared_dir(spark)}/checkpoints"
    sc.setCheckpointDir(folder)
    return folder


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below :func:`shared_dir` for one run of one job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
