"""One list of everything that an auditor reviews at a branch: trades, KYC changes and leveraged plans."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditkit.functions.periods import DEFAULT_AS_OF
from auditkit.operators.scope import default_requests, resolve_scope
from auditkit.plans.kyc import KycSampling, KycSettings
from auditkit.plans.leverage import leveraged_plans
from auditkit.plans.trade_sample import TradeSampling, preset
from auditkit.sources.tables import Tables

#: The order of the written list.
ORDER = ("scope_id", "rep_code", "item_type", "item_id")


def _items(rows: DataFrame, kind: str, item_id: str, item_at: str, reason: Column) -> DataFrame:
    """One row per item; its reasons are the few sample types that chose it."""
    keys = ["scope_id", "rep_code", F.lit(kind).alias("item_type"), F.col(item_id).alias("item_id"), "client_id",
            F.col("plan_id"), F.col(item_at).alias("item_at")]
    rows = rows.select(*keys, reason.alias("reason"))
    return rows.groupBy(*rows.columns[:-1]).agg(F.array_sort(F.collect_set("reason")).alias("reasons"))


def branch_worklist(t: Tables, requests: DataFrame | None = None, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The trade, KYC and leveraged samples of each scope as items to review.

    A trade chosen under several sample types is one item with several reasons.
    Requests that fail have no rows; ``resolve_scope(requests, ...).errors`` lists them.
    """
    reqs = requests if requests is not None else default_requests(t.branch_office)
    trades = TradeSampling(t, reqs, preset("default", as_of)).selected
    reps = t.advisor.select("rep_id", "rep_code")
    changes = KycSampling(t, reqs, KycSettings(as_of=as_of)).selection.join(F.broadcast(reps), "rep_id", "left")
    plans = leveraged_plans(t, resolve_scope(reqs, t.branch_office), as_of)
    return (
        _items(trades, "TRADE", "trade_id", "traded_at", F.col("sample_type"))
        .unionByName(_items(changes, "KYC", "audit_id", "change_at", F.col("sample_type")))
        .unionByName(_items(plans, "LEVERAGED", "plan_id", "plan_setup_at", F.lit("LEVERAGED")))
    )
