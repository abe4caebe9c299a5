"""Writing job outputs.

A result is written once, to a folder of its own.  It is written aside and
renamed when complete, so a folder with its final name always holds a whole
result, and a job lost midway leaves nothing that could be mistaken for one.
Results that are written again and again are versions of one folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

#: The folder of a written table that holds its schema; readers of the table pass it over.
SCHEMA = "_schema"


def _path(spark: SparkSession, path: str):
    """``path`` for Hadoop, and the file system that it is on."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    target, files = _path(spark, path)
    return files.exists(target)


def folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``, none if it does not exist."""
    target, files = _path(spark, path)
    return sorted(f.getPath().getName() for f in files.listStatus(target) if f.isDirectory()) if files.exists(target) else []


def _write(df: DataFrame, path: str, order_by: Sequence[str], partition_by: Sequence[str]) -> None:
    """Files in the order of ``order_by``, which begins with the partition columns, and the schema, which no rows may have left behind."""
    if order_by:
        df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    df.write.partitionBy(*partition_by).parquet(path)
    df.sparkSession.createDataFrame([], df.schema).write.parquet(f"{path}/{SCHEMA}")


def write_table(df: DataFrame, path: str, order_by: Sequence[str] = (), partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` to the new folder ``path``; its files are in the order of ``order_by``, each and together."""
    spark = df.sparkSession
    target, files = _path(spark, path)
    if files.exists(target):
        raise FileExistsError(path)
    aside = f"{path}-unfinished-{uuid.uuid4()}"
    _write(df, aside, order_by, partition_by)
    if not files.rename(_path(spark, aside)[0], target):
        raise OSError(f"{path} could not be put in place")


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """A written table with the schema that it was written with, also where it has no rows or its partitions look like numbers."""
    return spark.read.schema(spark.read.parquet(f"{path}/{SCHEMA}").schema).parquet(path)


class Result(NamedTuple):
    """Rows to write, the order of the files, and the columns that partition them."""

    rows: DataFrame
    order_by: Sequence[str] = ()
    partition_by: Sequence[str] = ()


def write_version(spark: SparkSession, folder: str, results: Iterable[tuple[str, Callable[[], Result]]]) -> str:
    """Write results as the newest version in ``folder``, one after another; all come into place at once.

    Each result is built when its turn comes.  Earlier versions stay as they
    are, so readers of one never see rows of another.
    """
    aside = f"{folder}/unfinished-{uuid.uuid4()}"
    for name, build in results:
        result = build()
        _write(result.rows, f"{aside}/{name}", result.order_by, result.partition_by)
    version = f"{folder}/version-{len(versions(spark, folder)) + 1:06d}"
    target, files = _path(spark, version)
    if files.exists(target) or not files.rename(_path(spark, aside)[0], target):
        raise OSError(f"{version} could not be put in place")
    return version


def versions(spark: SparkSession, folder: str) -> list[str]:
    """The complete versions in ``folder``, the newest last."""
    return [f"{folder}/{name}" for name in folders(spark, folder) if name.startswith("version-")]
