"""Leveraged plans: active borrowed-money accounts opened this year, with every loan.

One row per balance of the latest snapshot date whose plan is active, has a
leveraged plan code and was set up on or after Jan 1, times each loan in the
plan's collateral list (one row with empty loan columns when it has none).

The latest snapshot date is the maximum over the whole balance table, taken
before any filter: a one-row aggregate (partial max per task) joined back as
a broadcast.  Plans are joined on plan_id in one shuffle; client and rep
details are joined after the filters.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditkit.functions.codes import code_key
from auditkit.functions.periods import DEFAULT_AS_OF, ts_literal
from auditkit.operators import lookups
from auditkit.operators.nested import explode_or_keep
from auditkit.operators.rules import LEVERAGED_PLAN_CODES
from auditkit.operators.scope import Scope, all_branch_requests, individual_requests, resolve_scope
from auditkit.plans.profiles import LOAN_FIELDS
from auditkit.sources.tables import Tables

LISTING_COLUMNS = (
    "scope_id", "branch_code", "rep_code", "rep_first_name", "rep_last_name", "client_id", "plan_id", "first_name",
    "last_name", "owner_type", "born_at", "jurisdiction", "plan_mnemonic", "plan_type", "plan_setup_at",
    "market_value", "book_value", "balance_date", "loan_number", "loan_status", "institution_code", "contact",
    "collateral_code", "loan_start_at", "loan_stop_at", "requested_amount", "loan_amount", "loan_created_at",
    "loan_updated_at",
)

_LOAN_RENAME = {
    "status": "loan_status",
    "start_at": "loan_start_at",
    "stop_at": "loan_stop_at",
    "created_at": "loan_created_at",
    "updated_at": "loan_updated_at",
}


def latest_balances(plan_balance: DataFrame) -> DataFrame:
    """Balances at the table-wide latest balance date."""
    return plan_balance.where(F.col("balance_date") == plan_balance.agg(F.max("balance_date")).scalar())


def leveraged_plans(t: Tables, scope: Scope, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Listing rows of new leveraged plans at the member branches of every scope."""
    since = datetime(as_of.year, 1, 1)
    balances = latest_balances(t.plan_balance)
    members = scope.members.select("scope_id", F.col("branch_id").alias("_mb"))
    balances = balances.join(members, F.col("branch_id") == F.col("_mb")).drop("_mb")

    plans = t.account_plan.where(
        (code_key("status") == "A")
        & F.col("plan_code").isin(list(LEVERAGED_PLAN_CODES))
        & (F.col("setup_at") >= ts_literal(since))
    ).select(
        F.col("plan_id").alias("_pid"), "plan_code", F.col("setup_at").alias("plan_setup_at"), "collateral"
    )
    rows = balances.join(plans, F.col("plan_id") == F.col("_pid")).drop("_pid")
    rows = lookups.attach(rows, t.code_label, "plan_code", "_pc", F.col("plan_code"))

    clients = t.client.select(
        F.col("client_id").alias("_cid"), "first_name", "last_name", "owner_type", "born_at", "jurisdiction"
    )
    rows = rows.join(clients, F.col("client_id") == F.col("_cid"), "left").drop("_cid")
    reps = t.advisor.select(
        F.col("rep_id").alias("_rid"), "rep_code", F.col("first_name").alias("rep_first_name"),
        F.col("last_name").alias("rep_last_name"),
    )
    rows = rows.join(F.broadcast(reps), F.col("rep_id") == F.col("_rid"), "left").drop("_rid")
    codes = scope.members.select(F.col("scope_id").alias("_sid"), F.col("branch_id").alias("_bid"), "branch_code")
    rows = rows.join(codes, (F.col("scope_id") == F.col("_sid")) & (F.col("branch_id") == F.col("_bid")))

    loans = explode_or_keep(rows.drop("_sid", "_bid"), "collateral", LOAN_FIELDS, prefix="_loan_")
    out = loans
    for field in LOAN_FIELDS:
        out = out.withColumnRenamed(f"_loan_{field}", _LOAN_RENAME.get(field, field))
    return out.select(
        "scope_id",
        "branch_code",
        "rep_code",
        "rep_first_name",
        "rep_last_name",
        "client_id",
        "plan_id",
        "first_name",
        "last_name",
        "owner_type",
        "born_at",
        "jurisdiction",
        F.col("_pc_extra").alias("plan_mnemonic"),
        F.col("_pc_label").alias("plan_type"),
        "plan_setup_at",
        "market_value",
        "book_value",
        "balance_date",
        "loan_number",
        "loan_status",
        "institution_code",
        "contact",
        "collateral_code",
        "loan_start_at",
        "loan_stop_at",
        "requested_amount",
        "loan_amount",
        "loan_created_at",
        "loan_updated_at",
    )


def branch_listing_scope(t: Tables, requests: DataFrame | None = None) -> Scope:
    """Scopes of the single-branch listing: every request alone (only an unknown code fails)."""
    reqs = requests if requests is not None else all_branch_requests(t.branch_office)
    return resolve_scope(individual_requests(reqs), t.branch_office)
