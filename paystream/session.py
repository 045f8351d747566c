"""Session settings and shared storage locations."""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings every job relies on.

    Timestamps at rest are UTC wall time, so the session time zone is UTC.
    AQE stays on so joins and skewed shuffles are re-planned at run time.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-shared folder for written tables and checkpoints.

    The folder is the one the cluster names in ``spark.checkpoint.dir``. A
    local session without that setting gets a fresh folder, which is then
    recorded as the session's checkpoint folder. On a cluster a local folder
    would be lost to the other machines, so there the setting is required.
    """
    path = spark.conf.get(_CHECKPOINT_KEY, None)
    if not path:
        sc = spark.sparkContext
        path = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not path:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all machines share")
        path = tempfile.mkdtemp(prefix="paystream-")
        spark.conf.set(_CHECKPOINT_KEY, path)
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """Return a new, unused folder under the shared folder for one job run."""
    path = f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a frame that several steps read below the shared folder, and read it back."""
    path = f"{run_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(tables_dir: str, name: str) -> str:
    """Path of a named parquet table inside a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def utc_now() -> datetime:
    """The current UTC wall time, to the second, without zone."""
    return datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)
