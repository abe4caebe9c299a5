"""Reading the input tables with their declared schemas.

``Tables`` is the bundle every job takes.  Each table is read once, lazily,
through :data:`~auditkit.sources.schemas.SCHEMAS`; Catalyst then prunes the
columns and pushes the period and scope filters into the Parquet scan, so a
job that needs three trade columns reads three trade columns.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from auditkit.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def check_schema(name: str, stored: StructType, declared: StructType) -> None:
    """Fail when a declared column is missing or stored with a different type."""
    found = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif not _same_type(found[field.name], field.dataType):
            problems.append(f"{field.name} is {found[field.name].simpleString()}, declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def _same_type(a, b) -> bool:
    # Nullability is not checked; compare the types only.
    return a.simpleString() == b.simpleString()


def table_path(base: str, name: str) -> str:
    """Location of a table under a base folder: a ``name.parquet`` file or folder."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, name: str, verify: bool = True) -> DataFrame:
    """Read one table through its declared schema.

    With ``verify`` the stored schema (Parquet footers only) is compared with
    the declared one first, so a drifted file fails loudly.
    """
    declared = SCHEMAS[name]
    if verify:
        check_schema(name, spark.read.parquet(path).schema, declared)
    return spark.read.schema(declared).parquet(path)


class Tables:
    """The input tables of one run, read once each and on first use.

    ``Tables(spark, base)`` reads ``base/<name>.parquet``; ``Tables.of(spark,
    frames)`` wraps DataFrames built elsewhere (tests, other catalogs).
    """

    def __init__(self, spark: SparkSession, base: str | None = None, verify: bool = True,
                 locations: Mapping[str, str] | None = None):
        self.spark = spark
        self.base = base
        self.verify = verify
        self._locations = dict(locations or {})
        self._frames: dict[str, DataFrame] = {}

    @classmethod
    def of(cls, spark: SparkSession, frames: Mapping[str, DataFrame]) -> Tables:
        bundle = cls(spark)
        for name, frame in frames.items():
            bundle._frames[name] = conform(frame, name) if name in SCHEMAS else frame
        return bundle

    def location(self, name: str) -> str:
        if name in self._locations:
            return self._locations[name]
        if self.base is None:
            raise KeyError(f"table {name} was not supplied")
        return table_path(self.base, name)

    def get(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.location(name), name, self.verify)
        return self._frames[name]

    def load(self, names: Iterable[str]) -> Tables:
        for name in names:
            self.get(name)
        return self

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.get(name)


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select and cast a DataFrame to the declared schema of ``name``."""
    from pyspark.sql import functions as F

    declared = SCHEMAS[name]
    present = set(df.columns)
    cols = [
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in declared.fields
    ]
    return df.select(*cols)
