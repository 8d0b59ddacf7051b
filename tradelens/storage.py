"""Where jobs keep files they write: the cluster's shared checkpoint folder.

Reports, loaded tables and stream progress must outlive any one executor, so
they go below ``spark.checkpoint.dir`` (or the folder set with
``SparkContext.setCheckpointDir``), which a cluster points at shared storage.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; an error when none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to storage every executor can reach."
        )
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str) -> str:
    """A new folder below the shared root for one run of ``job``."""
    return f"{shared_root(spark)}/tradelens/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared root and read it back.

    Later plans start from the files, so a lost executor recomputes nothing before
    them, and Spark plans joins with the table's true size in bytes.
    """
    spark = df.sparkSession
    folder = job_folder(spark, job)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
