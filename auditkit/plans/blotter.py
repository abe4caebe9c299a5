"""The trade blotter: every eligible trade of the last twelve months, with detail.

The blotter uses the 13-code trade list, no new-plan waiver, no approval step
and no advisor exclusion.  It adds client, product, commission and KYC
detail.  Enrichment joins are broadcasts of fixed lookups (code labels, users)
except the plan KYC horizon, which the population already carries.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditkit.functions import people
from auditkit.functions.periods import DEFAULT_AS_OF
from auditkit.operators import lookups
from auditkit.operators.rules import POPULATION_CODES_13
from auditkit.operators.scope import default_requests, resolve_scope
from auditkit.plans.population import PopulationOptions, trade_population
from auditkit.plans.profiles import GOAL_REPORT_ORDER, RISK_COLUMNS, plan_goal_profile, plan_risk_profile, with_client_kyc_labels
from auditkit.sources.tables import Tables

BLOTTER_COLUMNS = (
    "scope_id", "trade_id", "client_id", "client_name", "birth_date", "age", "plan_id", "rep_code", "channel",
    "series_id", "transaction_type", "product_risk", "asset_category", "traded_at", "gross", "net", "commission",
    "deferred_charge", "personal_income", "net_worth", "investment_knowledge", "horizon_code", "batch_entry",
    "entry_user",
)


def trade_blotter(t: Tables, requests: DataFrame | None = None, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """One row per (scope_id, trade_id) of the twelve-month blotter population, with detail."""
    reqs = requests if requests is not None else default_requests(t.branch_office)
    scope = resolve_scope(reqs, t.branch_office)
    pop = trade_population(t, scope.members, PopulationOptions.rolling(as_of, codes=POPULATION_CODES_13, waiver=False))

    out = lookups.attach(pop, t.code_label, "trade_code", "_tc", F.col("trade_code"))
    out = lookups.attach(out, t.code_label, "risk", "_rk", F.col("risk_code"))
    series = t.fund_series.select(F.col("series_id").alias("_sid"), F.col("asset_class").alias("_asset_class"))
    out = out.join(F.broadcast(series), F.col("series_id") == F.col("_sid"), "left")
    out = lookups.attach(out, t.code_label, "asset_class", "_ac", F.col("_asset_class"))
    out = with_client_kyc_labels(out, t.code_label)
    users = t.app_user.select(F.col("user_id").alias("_uid"), F.col("user_name").alias("_user_name"))
    out = out.join(F.broadcast(users), F.col("entry_user_id") == F.col("_uid"), "left")

    batch = people.batch_entry()
    return out.select(
        "scope_id",
        "trade_id",
        "client_id",
        people.client_name().alias("client_name"),
        people.sentinel_birth_date().alias("birth_date"),
        "age",
        "plan_id",
        "rep_code",
        "channel",
        "series_id",
        F.col("_tc_label").alias("transaction_type"),
        F.col("_rk_label").alias("product_risk"),
        F.col("_ac_extra").alias("asset_category"),
        "traded_at",
        "gross",
        "net",
        "commission",
        "deferred_charge",
        "personal_income",
        "net_worth",
        "investment_knowledge",
        "horizon_code",
        batch.alias("batch_entry"),
        F.when(batch, F.lit(people.BATCH_USER_LABEL)).otherwise(F.col("_user_name")).alias("entry_user"),
    )


def trade_blotter_profiles(t: Tables, requests: DataFrame | None = None, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The blotter with the risk allocation and the objectives of each trade's plan beside its product's risk."""
    plans = t.account_plan.select("plan_id", "plan_kyc_id")
    for profile in (plan_risk_profile(t.plan_kyc), plan_goal_profile(t.plan_kyc)):
        plans = lookups.join_optional(plans, profile.withColumnRenamed("plan_kyc_id", "_profile"), "plan_kyc_id", "_profile")
    return trade_blotter(t, requests, as_of).join(plans.drop("plan_kyc_id"), "plan_id").select(
        *BLOTTER_COLUMNS, *RISK_COLUMNS.values(), *GOAL_REPORT_ORDER)
