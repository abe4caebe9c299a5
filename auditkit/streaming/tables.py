"""Tables kept current by streaming jobs.

Every micro-batch writes its rows into its own ``batch_id=<n>`` partition of
the table folder with dynamic partition overwrite.  When a batch is replayed
after a failure (Structured Streaming replays the same rows for the same
batch id from its checkpoint), the write replaces that partition instead of
appending, so the table is exactly-once without a transactional table format.

Two shapes are built on this:

* **append tables**: the stream itself drops repeated keys with a stateful
  ``dropDuplicates``, so each key is written once; reading the table is a
  plain scan.
* **current-version tables**: a stateful aggregation keeps each key's best
  version in the state store and emits a key only when its best version
  changes; reading the table takes, per key, the best of the logged
  versions (``max`` of a ranking struct, aggregated partially per task).
  :func:`compact` folds the log into one partition to keep reads cheap.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditkit.session import shared_folder

BATCH_COLUMN = "batch_id"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch into its own partition; a replay replaces it."""
    (
        df.withColumn(BATCH_COLUMN, F.lit(int(batch_id)).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN)
        .parquet(path)
    )


def read_append_table(spark: SparkSession, path: str, schema_ddl: str | None = None) -> DataFrame:
    """All rows of an append table (the batch column is dropped)."""
    reader = spark.read
    if schema_ddl:
        reader = reader.schema(f"{schema_ddl}, {BATCH_COLUMN} long")
    return reader.parquet(path).drop(BATCH_COLUMN)


def best_version(df: DataFrame, keys: Sequence[str], rank: Sequence[Column], payload: Sequence[str]) -> DataFrame:
    """Per key, the row with the largest ranking struct (ties: the largest payload)."""
    ranked = F.max(F.struct(*[r.alias(f"_r{i}") for i, r in enumerate(rank)], *[F.col(c) for c in payload]))
    return df.groupBy(*keys).agg(ranked.alias("_best")).select(*keys, *[F.col(f"_best.{c}") for c in payload])


def read_current_table(spark: SparkSession, path: str, keys: Sequence[str], rank: Sequence[Column],
                       payload: Sequence[str], schema_ddl: str | None = None) -> DataFrame:
    """The current version of each key from a current-version table's log."""
    return best_version(read_append_table(spark, path, schema_ddl), keys, rank, payload)


def compact(spark: SparkSession, path: str, target: str, keys: Sequence[str], rank: Sequence[Column],
            payload: Sequence[str]) -> None:
    """Write the current versions of a log to ``target`` as a single batch partition."""
    current = read_current_table(spark, path, keys, rank, payload)
    write_batch(current, target, 0)


def file_stamp(spark: SparkSession, path: str) -> str:
    """Size and time of a single file, which change when it is replaced; nothing for a folder, which grows by new files."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    status = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(hadoop_path)
    return "" if status.isDirectory() else f"{status.getLen()}-{status.getModificationTime()}"


def stream_folder(spark: SparkSession, job: str, source: str, *settings: str) -> str:
    """A folder for a streaming job's checkpoint and table, under the session's checkpoint folder.

    The folder is fixed per job, source and settings, so a rerun resumes from
    the same checkpoint and never reprocesses the files it has read.  To start
    afresh, pass another setting.
    """
    digest = hashlib.sha1("|".join([job, source, *settings]).encode()).hexdigest()[:16]
    return f"{shared_folder(spark)}/auditkit-streams/{job}-{digest}"
