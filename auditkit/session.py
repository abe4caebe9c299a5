"""A Spark session configured for the jobs.

Adaptive execution re-plans joins and partition counts from runtime sizes,
and splits skewed shuffle partitions.  The checkpoint folder is taken from the
session (``spark.checkpoint.dir``) and only set when the session has none.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "auditkit", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's ``spark.checkpoint.dir``, a folder that all machines share.

    Where it is unset, a session that runs in one process gets a new temporary
    folder; on a cluster there is none.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder and context.master.startswith("local") and not context.master.startswith("local-cluster"):
        folder = tempfile.mkdtemp(prefix="auditkit-")
    if folder and not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder


def shared_folder(spark: SparkSession) -> str:
    """The checkpoint folder, for jobs that can't do without one."""
    folder = checkpoint_dir(spark)
    if not folder:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return folder.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet to a new folder in the session's checkpoint folder, and read back.

    Later steps read only the columns that they use.  The new folder goes when
    the application ends.  Without a checkpoint folder ``df`` itself comes back,
    which stays lazy.
    """
    spark = df.sparkSession
    folder = checkpoint_dir(spark)
    if not folder:
        return df
    path = f"{folder.rstrip('/')}/{uuid.uuid4()}"
    df.write.parquet(path)
    written = spark._jvm.org.apache.hadoop.fs.Path(path)
    written.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(written)
    return spark.read.parquet(path)
