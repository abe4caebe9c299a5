"""Intermediate tables in the folder that all machines of the cluster share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``.

    Where it is unset, a session that runs in one process gets a new temporary
    folder; on a cluster the setting is required, since executors don't see
    each other's disks.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        folder = tempfile.mkdtemp(prefix="corpus-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder


def materialized(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the shared folder, so that later steps and lost executors start from there."""
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet to a new folder in the shared one, and read back.

    Takes less room than a checkpoint and lets later steps read single columns.
    The folder goes when the application ends.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/{uuid.uuid4()}"
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    df.write.parquet(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(hadoop_path)
    return spark.read.parquet(path)
