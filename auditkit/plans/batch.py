"""Running the trade, KYC and leveraged samples for a table of requests.

:func:`batch_outcomes` says, per (job, request), whether the request ran and
how many rows it produced.  :func:`run_batch` also writes each job's rows, in
report order, to a folder of that run.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditkit.functions.periods import DEFAULT_AS_OF
from auditkit.operators.scope import Scope, default_requests, individual_requests, resolve_scope
from auditkit.plans.kyc import KycSampling, KycSettings
from auditkit.plans.leverage import leveraged_plans
from auditkit.plans.trade_sample import TradeSampling, preset
from auditkit.sources.sinks import exists, folders, read_table, write_table
from auditkit.sources.tables import Tables

#: The jobs of a batch and the order of their written rows.
ORDER = {
    "trade_sample": ("scope_id", "sample_type", "rep_code", "sample_sequence"),
    "kyc_change_sample": ("scope_id", "rep_code", "sample_sequence", "audit_id", "field"),
    "leveraged_plans": ("scope_id", "branch_code", "rep_code", "plan_id"),
}

PARTITION = ("scope_id",)


def _jobs(t: Tables, requests: DataFrame, as_of: datetime) -> dict[str, tuple[Scope, DataFrame]]:
    trades = TradeSampling(t, requests, preset("default", as_of))
    kyc = KycSampling(t, requests, KycSettings(as_of=as_of))
    lev_scope = resolve_scope(individual_requests(requests), t.branch_office)
    return {
        "trade_sample": (trades.scope, trades.sample),
        "kyc_change_sample": (kyc.scope, kyc.sample),
        "leveraged_plans": (lev_scope, leveraged_plans(t, lev_scope, as_of)),
    }


def _outcome(job: str, scope: Scope, rows: DataFrame) -> DataFrame:
    counts = rows.groupBy("scope_id").agg(F.count(F.lit(1)).alias("_rows"))
    reqs = scope.requests.select("scope_id", "error_code")
    return reqs.join(counts, "scope_id", "left").select(
        F.lit(job).alias("job"),
        "scope_id",
        F.when(F.col("error_code").isNull(), F.lit("OK")).otherwise(F.col("error_code").cast("string")).alias("status"),
        F.when(F.col("error_code").isNull(), F.coalesce(F.col("_rows"), F.lit(0))).otherwise(F.lit(0))
        .cast("bigint").alias("rows"),
    )


def batch_outcomes(t: Tables, requests: DataFrame | None = None, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """One row per (job, scope_id): OK or the request's error code, and the job's row count."""
    reqs = requests if requests is not None else default_requests(t.branch_office)
    parts = [_outcome(job, scope, rows) for job, (scope, rows) in _jobs(t, reqs, as_of).items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def requests_fingerprint(requests: DataFrame) -> int:
    """An order-independent fingerprint of a request table, computed on the executors."""
    h = F.pmod(F.xxhash64("scope_id", "branch_code", "individual"), F.lit(2147483647))
    row = requests.select(F.sum(h).alias("h"), F.count(F.lit(1)).alias("n")).first()
    return int(row["h"] or 0) * 1000003 + int(row["n"])


def last_run(spark: SparkSession, out_dir: str) -> str | None:
    """The folder of the newest finished run in ``out_dir``."""
    done = [run for run in folders(spark, out_dir) if exists(spark, f"{out_dir}/{run}/outcomes")]
    return f"{out_dir}/{done[-1]}" if done else None


def run_batch(t: Tables, out_dir: str, requests: DataFrame | None = None, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Write every job's rows to a new run folder in ``out_dir``, and the outcomes, which are returned.

    A run that was stopped is taken up again when the date and the requests are
    the same: its complete tables stay, the others follow.  A finished run is
    never changed; the next one reads the input tables anew.
    """
    reqs = requests if requests is not None else default_requests(t.branch_office)
    spark = t.spark
    settings = f"{as_of:%Y%m%dT%H%M%S}-{requests_fingerprint(reqs)}"
    earlier = folders(spark, out_dir)
    stopped = [run for run in earlier if run.endswith(settings) and not exists(spark, f"{out_dir}/{run}/outcomes")]
    run = f"{out_dir}/{stopped[-1] if stopped else f'run-{len(earlier):06d}-{settings}'}"
    outcomes = []
    for job, (scope, rows) in _jobs(t, reqs, as_of).items():
        if not exists(spark, f"{run}/{job}"):
            write_table(rows, f"{run}/{job}", ORDER[job], PARTITION)
        outcomes.append(_outcome(job, scope, read_table(spark, f"{run}/{job}")))
    write_table(reduce(DataFrame.unionByName, outcomes), f"{run}/outcomes", ("job", "scope_id"))
    return read_table(spark, f"{run}/outcomes")
