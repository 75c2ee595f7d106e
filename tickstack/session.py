"""Session settings and shared storage locations.

Every job calls :func:`configure` before it builds its plan, because some JSON
semantics (duplicate object members keep the last value) are session options.
Jobs that write tables put them under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), each run in a fresh sub-folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Session options the library relies on.
REQUIRED_CONF = {
    # JSON objects with a repeated member keep the last value, as most JSON readers do.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # All TIMESTAMP columns are UTC instants.
    "spark.sql.session.timeZone": "UTC",
    # Maps built from JSON keep the last value of a repeated key.
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    # Runtime re-planning: coalesce small shuffle partitions, split skewed ones.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the options in :data:`REQUIRED_CONF` to ``spark`` and make sure checkpoints
    have a folder (see :func:`shared_dir`); return ``spark``."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    try:
        shared_dir(spark)
    except RuntimeError:
        # On a cluster without spark.checkpoint.dir, jobs that checkpoint fail with
        # Spark's own message; the others run.
        pass
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, installed in the SparkContext if needed.

    It is the context's checkpoint directory when one is set, else the folder named by
    ``spark.checkpoint.dir``. On a local master with neither, a fresh folder is created.
    On a cluster the setting is required, since a machine-local folder is not visible
    to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="tickstack-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under :func:`shared_dir`."""
    path = f"{shared_dir(spark)}/{job}/run-{uuid.uuid4().hex}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path
