"""Session helpers: the shared working folder and a local session for tests and tools."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Taken from the session (spark.checkpoint.dir or the context's checkpoint
    folder). Only a local-mode session without one gets a fresh folder of its
    own; on a cluster a missing setting is an error, because a machine-local
    folder is not visible to other executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if current:
        return current
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="donorflow-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir() or folder
    raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")


def checkpointed(df: DataFrame) -> DataFrame:
    """The DataFrame written down in the shared folder, with its lineage cut.

    A reliable checkpoint: the rows survive the loss of the executors that
    computed them, and later uses read them back instead of recomputing.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named sub-folder of the shared folder."""
    base = shared_dir(spark)
    return f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The DataFrame written as Parquet into the shared folder and read back.

    For loops: a checkpoint keeps Spark's estimate of its size, which joins multiply
    from round to round; a table's size is that of its files.
    """
    folder = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "donorflow") -> SparkSession:
    """A local session with the settings the jobs assume (UTC, no UI, AQE on)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", os.environ.get("DONORFLOW_DRIVER_MEMORY", "8g"))
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark
