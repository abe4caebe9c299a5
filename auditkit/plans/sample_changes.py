"""What changed between two runs of the trade sample, and why.

The candidates of each run are stored under its reporting date.  Runs are
compared as stored, so a question about an old sample is answered from the rows
it was drawn from, even after the trades have changed.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditkit.plans.trade_sample import TradeSampling, preset
from auditkit.sources.sinks import Result, read_table, versions, write_version
from auditkit.sources.tables import Tables

KEYS = ("scope_id", "sample_type", "trade_id")
STORED = (*KEYS, "rep_code", "rule_id", "sample_sequence", "gate_passed", "selected")


def _run_folder(folder: str, as_of: datetime) -> str:
    return f"{folder}/as-of-{as_of:%Y%m%dT%H%M%S}"


def store_candidates(t: Tables, folder: str, as_of: datetime, requests: DataFrame | None = None) -> str:
    """Store the candidates of the year-to-date sample at ``as_of``; a repeated run is a new version beside those of other dates."""
    def candidates() -> Result:
        run = TradeSampling(t, requests, preset("default", as_of))
        return Result(run.ranked_population.withColumn("sample_sequence", F.col("sample_sequence").cast("int")).select(*STORED),
                      ("scope_id", "sample_type", "rep_code", "sample_sequence"), ("scope_id",))
    return write_version(t.spark, _run_folder(folder, as_of), [("candidates", candidates)])


def stored_candidates(spark: SparkSession, folder: str, as_of: datetime) -> DataFrame:
    """The newest stored candidates of the run at ``as_of``."""
    return read_table(spark, f"{versions(spark, _run_folder(folder, as_of))[-1]}/candidates")


def _missing_because(run: str) -> Column:
    """Why a run did not select a trade."""
    return (F.when(F.col(f"{run}.trade_id").isNull(), F.lit("NOT_CANDIDATE"))
            .when(~F.col(f"{run}.gate_passed"), F.lit("GATE")).otherwise(F.lit("QUOTA")))


def selection_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """One row for each trade and sample type that one run selected and the other did not, or not in the same way."""
    same = [F.col(f"earlier.{k}") == F.col(f"later.{k}") for k in KEYS]
    both = earlier.alias("earlier").join(later.alias("later"), same, "full")
    before, after = (F.coalesce(F.col(f"{run}.selected"), F.lit(False)) for run in ("earlier", "later"))
    rule = F.col("earlier.rule_id") != F.col("later.rule_id")
    moved = rule | (F.col("earlier.sample_sequence") != F.col("later.sample_sequence"))
    change = F.when(after & ~before, F.lit("ADDED")).when(before & ~after, F.lit("DROPPED")).when(before & after & moved, F.lit("CHANGED"))
    reason = (F.when(~before, _missing_because("earlier")).when(~after, _missing_because("later"))
              .when(rule, F.lit("RULE")).otherwise(F.lit("SEQUENCE")))
    either = lambda c: F.coalesce(F.col(f"later.{c}"), F.col(f"earlier.{c}")).alias(c)
    return both.where(change.isNotNull()).select(
        *(either(k) for k in KEYS), either("rep_code"), change.alias("change"), reason.alias("reason"),
        F.col("earlier.rule_id").alias("earlier_rule_id"), F.col("later.rule_id").alias("later_rule_id"),
        F.col("earlier.sample_sequence").alias("earlier_sequence"), F.col("later.sample_sequence").alias("later_sequence"))
