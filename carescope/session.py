"""Spark session defaults and the shared work folder.

Jobs that write tables, CSV results or streaming checkpoints put them under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), never under a machine-local temporary folder, so that
a lost executor or a restarted driver finds them again.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the analyses rely on: adaptive execution re-plans joins and coalesces the small
# shuffles of per-state rollups; UTC keeps calendar days stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "carescope", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings plus ``conf`` overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    A local-mode session without one (a laptop or a test) gets a fresh scratch folder, since its
    only executor is the driver itself; a cluster session without one is an error, because a
    machine-local folder would be lost with its executor.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if folder:
        return folder
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="carescope-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "No shared checkpoint folder: start Spark with spark.checkpoint.dir set to a folder "
        "that every executor and the driver can reach."
    )


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), "carescope", job, uuid.uuid4().hex)
