"""The trade sample as an auditor reads it: each selected trade with its client, plan, fund, order and review.

Detail is joined after the selection.  The chosen trades are stored first, so
Spark knows how few they are and can pick their rows out of the large tables
without shuffling those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditkit.functions import people
from auditkit.operators import lookups
from auditkit.plans.profiles import (
    GOAL_REPORT_ORDER,
    RISK_COLUMNS,
    fund_asset_category,
    latest_plan_kyc,
    plan_goal_profile,
    plan_risk_profile,
    with_client_kyc_labels,
)
from auditkit.plans.trade_sample import TradeSampling
from auditkit.session import materialize

REPORT_COLUMNS = (
    "scope_id", "requested_branch_code", "requested_branch_name", "requested_branch_status", "requested_branch_manager",
    "requested_dealer_code", "branch_code", "branch_name", "branch_status", "branch_manager", "dealer_code",
    "period_from", "period_to",
    "client_id", "client_name", "client_status", "client_setup_at", "client_stop_at", "jurisdiction", "birth_date", "age",
    "personal_income", "net_worth", "investment_knowledge",
    "plan_id", "plan_type", "plan_status", "plan_setup_at", "plan_closed_at", "plan_updated_at", "plan_kyc_updated_at",
    "administrator", "administrator_account", *RISK_COLUMNS.values(), *GOAL_REPORT_ORDER, "horizon_code", "time_horizon",
    "rep_code", "rep_name", "trade_watch",
    "trade_id", "series_id", "fund_code", "fund_name", "fund_type", "load_type", "asset_category", "risk_code", "product_risk",
    "channel", "transaction_type", "traded_at", "settled_at", "entered_at", "gross", "net",
    "order_id", "review_id", "source", "snapshot_id", "order_type", "order_amount", "order_traded_at", "order_entered_at",
    "reviewer_name", "approver_branch_code", "approver_user_id", "approver_rep_id", "approval_class",
    "branch_review_action", "branch_review_at", "head_office_review_action", "head_office_review_at",
    "sample_type", "rule_id", "rank", "sub_rank", "rule_description", "sample_sequence",
)


def _of(table: DataFrame, chosen: DataFrame, *keys: str) -> DataFrame:
    """The rows of ``table`` whose keys ``chosen`` names."""
    return table.join(chosen.select(*keys).distinct(), list(keys), "left_semi")


def _orders(order_review: DataFrame, chosen: DataFrame) -> DataFrame:
    keys = ["order_id", "review_id", "source"]
    return _of(order_review, chosen, *keys).dropDuplicates(keys).select(
        *keys, "snapshot_id", "order_type", F.col("amount").alias("order_amount"), F.col("traded_at").alias("order_traded_at"),
        F.col("entered_at").alias("order_entered_at"), F.col("tier1_action").alias("branch_review_action"),
        F.col("tier1_at").alias("branch_review_at"), F.col("tier2_action").alias("head_office_review_action"),
        F.col("tier2_at").alias("head_office_review_at"),
    )


def trade_sample_report(run: TradeSampling) -> DataFrame:
    """One row per selected trade and sample type, as in ``run.sample``; what a trade lacks is NULL."""
    t = run.t
    detail = run.approved.select(
        "scope_id", "trade_id", "branch_id", "rep_id", "trade_watch", "plan_code", "plan_setup_at", "plan_kyc_id", "series_id",
        "trade_code", "risk_code", "channel", "traded_at", "age", "horizon_code", "source", "approver_branch_id",
        "approver_user_id", "approver_rep_id", "reviewer_name",
    )
    chosen = materialize(run.sample.join(detail, ["scope_id", "trade_id"]))

    trades = _of(t.trade.where(run.settings.period.contains("traded_at")), chosen, "trade_id").dropDuplicates(["trade_id"])
    clients = with_client_kyc_labels(_of(t.client, chosen, "client_id"), t.code_label)
    plans = _of(t.account_plan, chosen, "plan_id")
    kyc = _of(t.plan_kyc, chosen, "plan_kyc_id")
    branches = t.branch_office.select(
        "branch_id", F.col("name").alias("branch_name"), F.col("status").alias("branch_status"),
        F.col("manager").alias("branch_manager"), "dealer_code",
    )
    approver_branches = t.branch_office.select(
        F.col("branch_id").alias("approver_branch_id"), F.col("branch_code").alias("approver_branch_code"))
    funds = t.fund_series.select("series_id", F.col("symbol").alias("fund_code"), "fund_name", "fund_type", "load_type")

    rows = chosen
    for table, key in (
        (branches, "branch_id"),
        (approver_branches, "approver_branch_id"),
        (t.advisor.select("rep_id", people.rep_name().alias("rep_name")), "rep_id"),
        (funds, "series_id"),
        (fund_asset_category(t.fund_series, t.code_label).select("series_id", "asset_category"), "series_id"),
        (trades.select("trade_id", "net", "settled_at", "entered_at"), "trade_id"),
        (clients.select(
            "client_id", people.client_name().alias("client_name"), F.col("status").alias("client_status"),
            F.col("setup_at").alias("client_setup_at"), F.col("stop_at").alias("client_stop_at"), "jurisdiction",
            people.clean_birth_date().alias("birth_date"), "personal_income", "net_worth", "investment_knowledge"), "client_id"),
        (plans.select(
            "plan_id", F.col("status").alias("plan_status"), F.col("closed_at").alias("plan_closed_at"),
            F.col("updated_at").alias("plan_updated_at"), "administrator", "administrator_account"), "plan_id"),
        (latest_plan_kyc(kyc).select("plan_kyc_id", F.col("updated_at").alias("plan_kyc_updated_at")), "plan_kyc_id"),
        (plan_risk_profile(kyc), "plan_kyc_id"),
        (plan_goal_profile(kyc), "plan_kyc_id"),
        (_orders(t.order_review, chosen), ["order_id", "review_id", "source"]),
    ):
        rows = rows.join(table, key, "left")
    for name, code, label in (("trade_code", "trade_code", "transaction_type"), ("risk", "risk_code", "product_risk"),
                              ("plan_code", "plan_code", "plan_type"), ("horizon", "horizon_code", "time_horizon")):
        rows = lookups.attach(rows, t.code_label, name, f"_{name}", F.col(code)).withColumnRenamed(f"_{name}_label", label)
    return rows.select(*REPORT_COLUMNS)
