"""Session helpers: a tuned local session and the shared folder for checkpoints and outputs."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: ANSI arithmetic, adaptive execution with
# skew-join splitting and partition coalescing, and naive local timestamps.
JOB_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def local_session(app_name: str = "storepulse", cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for development and tests, with the UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared directory, the same in every application.

    The directory is the one that ``spark.checkpoint.dir`` names, so a job that
    is started again finds its state.  (The context's own checkpoint folder has a
    new name for each application.)  Only a local session without that setting
    gets a temporary folder, which lasts as long as the session.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not sc.getCheckpointDir():
        if not base and not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        sc.setCheckpointDir(base or tempfile.mkdtemp(prefix="storepulse-"))
    return os.path.join(base or sc.getCheckpointDir(), *parts)


def worked_out_once(df: DataFrame) -> DataFrame:
    """``df`` checkpointed to the shared folder, for results that are used several times."""
    shared_dir(df.sparkSession)
    return df.checkpoint()
