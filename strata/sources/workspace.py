"""Where jobs keep the tables, checkpoints and logs they write.

That is the shared folder named by ``spark.checkpoint.dir``. A local session without one gets a
temporary folder; on a cluster, where machines don't share such a folder, that is an error.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets a fresh temporary folder."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A folder no other run uses, under the shared folder."""
    return f"{shared_folder(spark)}/strata/{label}-{uuid.uuid4().hex[:12]}"


def new_schema_name(label: str) -> str:
    """A catalog schema name no other run uses."""
    return f"{label}_{uuid.uuid4().hex[:10]}"
