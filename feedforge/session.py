"""Session helpers: the shared folder for checkpoints and job state.

Jobs keep their streaming checkpoints and intermediate tables under the
folder the cluster names in ``spark.checkpoint.dir`` (a shared file
system on a cluster). Nothing here falls back to a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

#: Spark's setting that removes a query's shuffle files when its action ends
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session."""
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    return d.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` use the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return spark.sparkContext.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` checkpointed to the shared folder, without the shuffle files that led to it.

    After a plain ``checkpoint()`` they stay on the executors' disks until the JVM
    happens to collect them, though nothing reads them again.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        return df.select("*").checkpoint()  # a new query, as each keeps the setting it began with
    finally:
        spark.conf.set(FREE_SHUFFLES, before)


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/feedforge/{name}/{uuid.uuid4().hex}"
