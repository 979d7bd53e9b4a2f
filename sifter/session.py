"""Session settings and the shared work folder.

Jobs that store tables (bronze, silver, quarantine, reports and streaming checkpoints) write under
a root folder. By default that root lives in the folder the cluster names in
``spark.checkpoint.dir`` (shared storage every executor can reach); a machine-local temporary
folder is used only when Spark runs in local mode and no checkpoint folder is configured.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC day boundaries, adaptive execution with skew-join splitting.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def ensure_utc(spark: SparkSession) -> None:
    """Sale days and time rules are defined in UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, setting a local one only in local mode."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    local = tempfile.mkdtemp(prefix="sifter-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_root(spark: SparkSession, name: str = "run") -> str:
    """A fresh, unique folder under the checkpoint folder for one job's tables and checkpoints."""
    return f"{checkpoint_dir(spark)}/sifter/{name}-{uuid.uuid4().hex[:12]}"
