"""Trades beside the client profile that stood behind them.

:func:`kyc_at_trade` judges a trade by what was known when it was made, not by
what the profile says today.  :func:`trades_after_kyc_change` shows the trades
that followed a change of profile, for some profiles are changed to fit a trade.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditkit.functions.codes import code_key
from auditkit.functions.periods import DEFAULT_AS_OF
from auditkit.operators.scope import default_requests
from auditkit.operators.timeline import with_versions
from auditkit.plans.kyc import KYC_UPDATE, KycSampling, KycSettings
from auditkit.plans.profiles import GOAL_COLUMNS, RISK_COLUMNS
from auditkit.plans.trade_sample import TradeSampling, preset
from auditkit.sources.tables import Tables


def kyc_versions(plan_kyc: DataFrame) -> DataFrame:
    """One row for each profile and update time, with its risk allocation and objectives as columns.

    Of several versions with one time the highest horizon code counts (NULL
    lowest); percentages are the highest among the rows equal in both.
    """
    def percent(mix: str, code: str) -> F.Column:
        listed = F.filter(mix, lambda e: code_key(e["code"]) == code)
        return F.array_max(F.transform(listed, lambda e: e["percent"])).cast("smallint")

    spread = {name: percent("risk_mix", code) for code, name in RISK_COLUMNS.items()}
    spread |= {name: percent("goal_mix", code) for code, name in GOAL_COLUMNS.items()}
    keys = ["plan_kyc_id", "updated_at"]
    rows = plan_kyc.where("updated_at IS NOT NULL").select(*keys, "horizon_code", *(value.alias(name) for name, value in spread.items()))
    tied = rows.groupBy(*keys, "horizon_code").agg(*(F.max(name).alias(name) for name in spread))
    best = tied.groupBy(*keys).agg(F.max(F.struct("horizon_code", *spread)).alias("best"))
    return best.select("plan_kyc_id", F.col("updated_at").alias("kyc_at"), "best.*")


def kyc_at_trade(t: Tables, requests: DataFrame | None = None, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every trade of the year-to-date population with the plan profile in force when it was made, and when that changed next."""
    trades = TradeSampling(t, requests, preset("default", as_of)).population.select(
        "scope_id", "trade_id", "client_id", "plan_id", "rep_code", "traded_at", "gross", "risk_code", "plan_kyc_id",
        F.col("horizon_code").alias("current_horizon_code"))
    judged = with_versions(trades, kyc_versions(t.plan_kyc), "plan_kyc_id", "traded_at", "kyc_at")
    return judged.select(
        "scope_id", "trade_id", "client_id", "plan_id", "rep_code", "traded_at", "gross", "risk_code", "current.kyc_at",
        F.col("next_at").alias("next_kyc_at"), "current.horizon_code", "current_horizon_code",
        *(f"current.{name}" for name in (*RISK_COLUMNS.values(), *GOAL_COLUMNS.values())))


def trades_after_kyc_change(t: Tables, requests: DataFrame | None = None, as_of: datetime = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """One row for each KYC update and trade that its client made less than ``days`` days later, in the plan that changed if it names one.

    Changes and trades meet by client and stretch of ``days`` days, so a client
    with very many of both is spread over tasks.
    """
    reqs = requests if requests is not None else default_requests(t.branch_office)
    kyc = KycSampling(t, reqs, KycSettings(as_of=as_of))
    event = ["scope_id", "audit_id", "client_id", "plan_id", "account_id"]
    names = kyc.material_changes.groupBy(*event).agg(F.array_sort(F.collect_set(F.upper(F.trim("field")))).alias("fields"))
    names = names.select(*(F.col(c).alias(f"_{c}") for c in event), "fields")
    same = F.lit(True)
    for c in event:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    stretch = lambda at: F.floor(F.datediff(F.to_date(at), F.lit("1970-01-01").cast("date")) / days)
    changes = kyc.events.where(F.col("change_type") == KYC_UPDATE).select(*event, "change_at").join(names, same)
    changes = changes.select(
        F.col("scope_id").alias("_scope"), F.col("client_id").alias("_client"), "audit_id", F.col("plan_id").alias("changed_plan_id"), "account_id",
        "change_at", "fields", F.explode(F.array(stretch("change_at"), stretch("change_at") + 1)).alias("_stretch"))
    trades = TradeSampling(t, reqs, preset("default", as_of)).population.select(
        "scope_id", "client_id", "trade_id", "plan_id", "rep_code", "traded_at", "risk_code", "gross", stretch("traded_at").alias("_traded"))
    follows = (
        (F.col("scope_id") == F.col("_scope")) & (F.col("client_id") == F.col("_client")) & (F.col("_traded") == F.col("_stretch"))
        & (F.col("traded_at") >= F.col("change_at")) & (F.col("traded_at") < F.col("change_at") + F.make_dt_interval(F.lit(days)))
        & (F.col("changed_plan_id").isNull() | (F.col("plan_id") == F.col("changed_plan_id")))
    )
    return trades.join(changes, follows).select(
        "scope_id", "audit_id", "client_id", "changed_plan_id", "account_id", "change_at", "fields", "trade_id", "plan_id", "rep_code", "traded_at",
        F.date_part(F.lit("DAY"), F.col("traded_at") - F.col("change_at")).cast("int").alias("days_after"), "risk_code", "gross")
