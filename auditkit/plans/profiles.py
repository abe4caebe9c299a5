"""Client, plan and product profiles used by the samples and reports.

Each function is a table in its own right (one row per client, plan KYC
profile or series) and is also joined into the jobs.  The fixed lookups
(code labels, advisors) are broadcast; the per-client and per-profile tables
are plain projections or one aggregation, so they scale with their inputs.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditkit.functions import people
from auditkit.functions.codes import code_key
from auditkit.functions.periods import DEFAULT_AS_OF
from auditkit.operators import lookups
from auditkit.operators.nested import flatten_list

# Risk codes of a plan's risk allocation and their report columns, low to high risk.
RISK_COLUMNS = {
    "10": "risk_low",
    "20": "risk_low_to_medium",
    "40": "risk_medium",
    "60": "risk_medium_to_high",
    "80": "risk_high",
}

# Objective codes of a plan's goals and their report columns.
GOAL_COLUMNS = {
    "L": "obj_sec_capital",
    "I": "obj_income",
    "G": "obj_growth",
    "M": "obj_max_growth",
    "S": "obj_speculative",
}
# Report columns the objectives never fill; always 0.
GOAL_CONSTANT_COLUMNS = ("obj_long_term", "obj_medium")
GOAL_REPORT_ORDER = (
    "obj_sec_capital", "obj_income", "obj_growth", "obj_max_growth", "obj_long_term", "obj_speculative", "obj_medium",
)


def advisor_owned_clients(client: DataFrame, advisor: DataFrame) -> DataFrame:
    """Clients whose tax id is the tax id of an advisor (advisor tax id neither NULL nor 0)."""
    advisor_ids = advisor.where(F.col("tax_id").isNotNull() & (F.col("tax_id") != 0)).select(
        F.col("tax_id").alias("_advisor_tax_id")
    ).distinct()
    return (
        client.join(F.broadcast(advisor_ids), F.col("tax_id") == F.col("_advisor_tax_id"), "left_semi")
        .select("client_id")
        .distinct()
    )


def latest_plan_kyc(plan_kyc: DataFrame, payload: tuple[str, ...] = ()) -> DataFrame:
    """The current version of each plan KYC profile.

    Latest ``updated_at`` (NULL oldest), ties broken by the highest
    ``horizon_code`` (NULL lowest).  An aggregation of ``max(struct)`` keeps
    partial aggregation before the shuffle, so a profile with very many
    versions never lands whole in one task.
    """
    best = F.max(F.struct(
        F.col("updated_at"), F.col("horizon_code"), *[F.col(c) for c in payload]
    )).alias("_v")
    return plan_kyc.groupBy("plan_kyc_id").agg(best).select(
        "plan_kyc_id", "_v.updated_at", "_v.horizon_code", *[f"_v.{c}" for c in payload]
    )


def current_plan_kyc_versions(plan_kyc: DataFrame) -> DataFrame:
    """Every row tied with the current version (same updated_at and horizon_code)."""
    current = latest_plan_kyc(plan_kyc).select(
        F.col("plan_kyc_id").alias("_k"), F.col("updated_at").alias("_u"), F.col("horizon_code").alias("_h")
    )
    return plan_kyc.join(
        current,
        (F.col("plan_kyc_id") == F.col("_k"))
        & F.col("updated_at").eqNullSafe(F.col("_u"))
        & F.col("horizon_code").eqNullSafe(F.col("_h")),
        "left_semi",
    )


def _spread_mix(plan_kyc: DataFrame, mix: str, columns: dict[str, str]) -> DataFrame:
    """Largest percent per code of a list-valued mix over the current versions, one column per code."""
    versions = current_plan_kyc_versions(plan_kyc).select("plan_kyc_id", mix)
    elements = versions.select("plan_kyc_id", F.explode_outer(mix).alias("_e")).select(
        "plan_kyc_id", code_key("_e.code").alias("_code"), F.col("_e.percent").alias("_percent")
    )
    aggs = [
        F.max(F.when(F.col("_code") == F.lit(code), F.col("_percent"))).cast("smallint").alias(name)
        for code, name in columns.items()
    ]
    return elements.groupBy("plan_kyc_id").agg(*aggs)


def plan_risk_profile(plan_kyc: DataFrame) -> DataFrame:
    """Current risk allocation of each plan KYC profile as five percentage columns."""
    return _spread_mix(plan_kyc, "risk_mix", RISK_COLUMNS).select("plan_kyc_id", *RISK_COLUMNS.values())


def plan_goal_profile(plan_kyc: DataFrame) -> DataFrame:
    """Current objectives of each plan KYC profile in the report's objective columns."""
    spread = _spread_mix(plan_kyc, "goal_mix", GOAL_COLUMNS)
    for name in GOAL_CONSTANT_COLUMNS:
        spread = spread.withColumn(name, F.lit(0).cast("smallint"))
    return spread.select("plan_kyc_id", *GOAL_REPORT_ORDER)


def client_ages(client: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Calendar age (trade rules) and exact age (KYC cohorts) of each client."""
    exact = people.exact_age(as_of)
    return client.select(
        "client_id",
        people.calendar_age(as_of).alias("calendar_age"),
        exact.alias("exact_age"),
        people.clean_birth_date().alias("birth_date"),
        F.coalesce(exact >= 70, F.lit(False)).alias("senior"),
    )


def client_names(client: DataFrame) -> DataFrame:
    """Display name of each client."""
    return client.select("client_id", people.client_name().alias("client_name"))


def with_client_kyc_labels(df: DataFrame, code_label: DataFrame) -> DataFrame:
    """Add personal_income, net_worth and investment_knowledge from salary, net worth and knowledge codes."""
    out = lookups.attach(df, code_label, "salary", "_salary", F.col("salary_code"))
    out = lookups.attach(out, code_label, "net_worth", "_worth", F.col("net_worth_code"))
    return (
        out.withColumn("personal_income", F.col("_salary_label"))
        .withColumn("net_worth", F.col("_worth_label"))
        .withColumn("investment_knowledge", people.knowledge_label())
        .drop("_salary_label", "_salary_extra", "_worth_label", "_worth_extra")
    )


def client_kyc_profile(client: DataFrame, code_label: DataFrame) -> DataFrame:
    """Income, net worth and knowledge labels of each client."""
    base = client.select("client_id", "salary_code", "net_worth_code", "knowledge")
    return with_client_kyc_labels(base, code_label).select(
        "client_id", "personal_income", "net_worth", "investment_knowledge"
    )


def fund_asset_category(fund_series: DataFrame, code_label: DataFrame, missing: str | None = "") -> DataFrame:
    """Asset class category of each series; ``missing`` when the class is NULL or unlisted, NULL when it has no category.

    The current sampler reports an empty string there; the blotter and the
    older samplers report NULL (``missing=None``).
    """
    classes = lookups.domain(code_label, "asset_class", "_ac")
    out = fund_series.select("series_id", "fund_id", "asset_class").join(
        F.broadcast(classes), code_key("asset_class") == F.col("_ac_key"), "left"
    )
    category = F.when(F.col("_ac_key").isNull(), F.lit(missing)).otherwise(F.col("_ac_extra"))
    return out.select("series_id", "fund_id", "asset_class", category.alias("asset_category"))


LOAN_FIELDS = (
    "loan_number", "status", "institution_code", "contact", "collateral_code", "start_at", "stop_at",
    "requested_amount", "loan_amount", "created_at", "updated_at",
)


def plan_loans(account_plan: DataFrame) -> DataFrame:
    """One row per loan secured by a plan, with its 1-based position in the plan's list."""
    return flatten_list(account_plan, ["plan_id"], "collateral", LOAN_FIELDS)
