"""How order reviews went at each branch: left undone, pending, rejected or passed on, and how long they took."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditkit.functions.codes import code_key
from auditkit.functions.periods import Period
from auditkit.operators.sampling import medians
from auditkit.operators.scope import Scope
from auditkit.plans.approvals import order_dedup, reviewed_trades

BRANCH = ["scope_id", "branch_id"]
COUNTS = ("orders", "unreviewed", "pending", "rejected", "head_office_reviewed", "escalated")


def _hours(start: str, end: str) -> Column:
    """Hours between two timestamps, with fractions, in any session time zone; null where one is missing."""
    seconds = " + ".join(f"extract({unit} FROM {end} - {start}) * {n}" for unit, n in
                         (("DAY", 86400), ("HOUR", 3600), ("MINUTE", 60), ("SECOND", 1)))
    return F.expr(f"CAST({seconds} AS DOUBLE) / 3600")


def review_escalation(order_review: DataFrame, scope: Scope, period: Period) -> DataFrame:
    """One row per member branch of every scope, with zeros where it has no orders; the medians are exact."""
    first, second = code_key("tier1_action"), code_key("tier2_action")
    orders = order_dedup(order_review, scope.member_keys(), period).select(
        "scope_id", F.col("order_branch_id").alias("branch_id"),
        F.lit(True).alias("orders"),
        F.col("tier1_user_id").isNull().alias("unreviewed"),
        (first == "PENDING").alias("pending"),
        (F.coalesce(first == "REJECTED", F.lit(False)) | F.coalesce(second == "REJECTED", F.lit(False))).alias("rejected"),
        F.col("tier2_user_id").isNotNull().alias("head_office_reviewed"),
        (second == "ESCALATED").alias("escalated"),
        _hours("entered_at", "tier1_at").alias("median_branch_hours"),
        _hours("tier1_at", "tier2_at").alias("median_head_office_hours"),
    )
    rows = scope.members.select(*BRANCH, "branch_code")
    parts = [orders.groupBy(*BRANCH).agg(*[F.count_if(c).alias(c) for c in COUNTS]),
             medians(orders, BRANCH, "median_branch_hours"), medians(orders, BRANCH, "median_head_office_hours")]
    for part in parts:
        rows = rows.join(part, BRANCH, "left")
    return rows.fillna(0, list(COUNTS))


def review_independence(population: DataFrame, orders: DataFrame) -> DataFrame:
    """Trades whose order nobody independent reviewed: who entered the trade reviewed it, or one person did at both tiers.

    A missing user and user 0 name nobody and equal no one.
    """
    def same(one: str, two: str) -> Column:
        return F.coalesce((F.col(one) == F.col(two)) & (F.col(one) != 0), F.lit(False))

    flags = {"entry_is_tier1": same("entry_user_id", "tier1_user_id"), "entry_is_tier2": same("entry_user_id", "tier2_user_id"),
             "same_reviewer": same("tier1_user_id", "tier2_user_id")}
    judged = reviewed_trades(population, orders).select(
        "scope_id", "trade_id", "order_id", "review_id", "rep_code", "entry_user_id", "tier1_user_id", "tier2_user_id",
        *(flag.alias(name) for name, flag in flags.items()))
    return judged.where(F.col("entry_is_tier1") | F.col("entry_is_tier2") | F.col("same_reviewer"))
