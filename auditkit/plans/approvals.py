"""Order reviews and approval authority.

Orders are reviewed in versions kept in two sources (the current table and
its archive).  One version per order wins: archive before current, then the
highest snapshot id, the latest entry, the highest review id.  A trade is
approved when the winning version's primary tier-1 reviewer holds a grant at
the order's branch, for the trade's rep or for any rep.

Scale notes: the version dedup is a window with a literal ``= 1`` bound, so
Spark limits each group to one row per map task before the shuffle (an order
with a huge number of versions is cut down locally).  Grants are derived from
the fixed branch table and joined as broadcasts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditkit.functions.codes import code_key
from auditkit.functions.periods import Period
from auditkit.operators.nested import flatten_list
from auditkit.operators.ranking import first_per_key

ARCHIVE, SNAPSHOT = "ARCHIVE", "SNAPSHOT"
BRANCH_MANAGER, HEAD_OFFICE, NO_MATCH = "BRANCH_MANAGER", "HEAD_OFFICE", "NO_MATCH"

ORDER_COLUMNS = (
    "order_id", "review_id", "source", "snapshot_id", "branch_code", "entered_at", "tier1_user_id", "tier1_primary",
    "tier1_action", "tier1_at", "tier2_user_id", "tier2_action", "tier2_at",
)

REVIEW_COLUMNS = ("tier1_user_id", "tier1_primary", "tier1_action", "tier1_at", "tier2_user_id", "tier2_action", "tier2_at")


def version_order() -> list[Column]:
    """Winning order of review versions: archive first, newest snapshot, latest entry (NULL last), highest id."""
    source_rank = F.when(code_key("source") == F.lit(ARCHIVE), F.lit(0)).otherwise(F.lit(1))
    return [
        source_rank.asc(),
        F.col("snapshot_id").desc_nulls_last(),
        F.col("entered_at").desc_nulls_last(),
        F.col("review_id").desc_nulls_last(),
    ]


def _with_member(orders: DataFrame, member_keys: DataFrame) -> DataFrame:
    """Attach (scope_id, member branch) to versions whose branch code is a member's code."""
    m = member_keys.select("scope_id", F.col("branch_id").alias("order_branch_id"), "member_key")
    return orders.join(m, code_key("branch_code") == F.col("member_key")).drop("member_key")


def order_dedup(order_review: DataFrame, member_keys: DataFrame, period: Period) -> DataFrame:
    """Filter versions to member branches and the period, then keep one per (scope_id, order_id).

    Adds ``order_branch_id``: the member branch whose code the order carries.
    """
    versions = order_review.where(period.contains("entered_at") & F.col("order_id").isNotNull()).select(*ORDER_COLUMNS)
    scoped = _with_member(versions, member_keys)
    return first_per_key(scoped, ["scope_id", "order_id"], version_order())


def winning_versions(order_review: DataFrame) -> DataFrame:
    """The winning version of every order over all versions, with no branch or period filter."""
    versions = order_review.where(F.col("order_id").isNotNull()).select(*ORDER_COLUMNS)
    return first_per_key(versions, ["order_id"], version_order())


def order_dedup_before_filter(order_review: DataFrame, member_keys: DataFrame, period: Period) -> DataFrame:
    """Choose each order's winner over all versions first, then keep winners in scope and period.

    An order whose winner falls outside is dropped even when another version lies inside.
    """
    winners = winning_versions(order_review).where(period.contains("entered_at"))
    return _with_member(winners, member_keys)


def approver_grants(branch: DataFrame) -> DataFrame:
    """One row per grant in each branch's approvers list, with its 1-based position."""
    return flatten_list(branch, ["branch_id", "branch_code"], "approvers", ["user_id", "rep_id", "is_primary"])


def valid_primary_grants(branch: DataFrame, app_user: DataFrame) -> DataFrame:
    """Primary grants to users who exist and are valid approvers (user branch not 0)."""
    grants = approver_grants(branch).where((F.col("is_primary") == 1) & F.col("user_id").isNotNull())
    users = app_user.where(F.col("branch_id") != 0).select(
        F.col("user_id").alias("_uid"), "user_name"
    )
    return grants.join(F.broadcast(users), F.col("user_id") == F.col("_uid")).drop("_uid")


def approver_scope(branch: DataFrame, app_user: DataFrame, members: DataFrame) -> DataFrame:
    """Distinct primary grants held at each member branch of every scope; a NULL rep becomes 0 (any rep)."""
    grants = valid_primary_grants(branch, app_user).select(
        "branch_id", "branch_code", "user_id", "user_name", F.coalesce(F.col("rep_id"), F.lit(0)).alias("rep_id")
    ).distinct()
    m = members.select("scope_id", "branch_id")
    return grants.join(m, "branch_id").select(
        "scope_id", "branch_id", "branch_code", "user_id", "user_name", "rep_id"
    )


def reviewed_trades(population: DataFrame, orders: DataFrame) -> DataFrame:
    """Population trades joined to their order's kept version on (scope_id, order_id)."""
    o = orders.select("scope_id", "order_id", "review_id", "source", "order_branch_id", *REVIEW_COLUMNS)
    return population.where(F.col("order_id").isNotNull()).join(o, ["scope_id", "order_id"])


def _grant_match(reviewed: DataFrame, grants: DataFrame) -> DataFrame:
    """Attach the matching grant: the rep-specific one when present, else the any-rep one."""
    g = grants.select("scope_id", "branch_id", "user_id", "rep_id")
    exact = g.select(
        F.col("scope_id").alias("_e_scope"), F.col("branch_id").alias("_e_branch"),
        F.col("user_id").alias("_e_user"), F.col("rep_id").alias("_e_rep"),
    )
    anyrep = g.where(F.col("rep_id") == 0).select(
        F.col("scope_id").alias("_z_scope"), F.col("branch_id").alias("_z_branch"),
        F.col("user_id").alias("_z_user"), F.col("rep_id").alias("_z_rep"),
    )
    primary = F.col("tier1_user_id").isNotNull() & (F.col("tier1_primary") == 1)
    out = reviewed.join(
        exact,
        primary
        & (F.col("scope_id") == F.col("_e_scope"))
        & (F.col("order_branch_id") == F.col("_e_branch"))
        & (F.col("tier1_user_id") == F.col("_e_user"))
        & (F.col("rep_id") == F.col("_e_rep")),
        "left",
    ).join(
        anyrep,
        primary
        & (F.col("scope_id") == F.col("_z_scope"))
        & (F.col("order_branch_id") == F.col("_z_branch"))
        & (F.col("tier1_user_id") == F.col("_z_user")),
        "left",
    )
    matched = F.col("_e_user").isNotNull() | F.col("_z_user").isNotNull()
    return out.withColumn("_matched", matched).withColumn(
        "approver_rep_id", F.coalesce(F.col("_e_rep"), F.col("_z_rep"))
    ).drop("_e_scope", "_e_branch", "_e_user", "_e_rep", "_z_scope", "_z_branch", "_z_user", "_z_rep")


def judged_trades(population: DataFrame, orders: DataFrame, grants: DataFrame) -> DataFrame:
    """Every population trade with its order's kept version, NULL where it has none, and whether that approves it.

    Trades without an order are spread over all tasks of the join.
    """
    o = orders.select(F.col("scope_id").alias("_scope"), F.col("order_id").alias("_order"), "review_id", "order_branch_id", *REVIEW_COLUMNS)
    spread = F.coalesce("order_id", F.xxhash64("trade_id"))
    same = (F.col("scope_id") == F.col("_scope")) & (F.col("_spread") == F.col("_order")) & (F.col("order_id") == F.col("_order"))
    rows = population.select("scope_id", "trade_id", "order_id", "rep_id").withColumn("_spread", spread).join(o, same, "left")
    return _grant_match(rows.drop("_scope", "_order", "_spread"), grants).withColumnRenamed("_matched", "approved")


def approved_trades(population: DataFrame, orders: DataFrame, grants: DataFrame, app_user: DataFrame) -> DataFrame:
    """Population rows whose order's primary tier-1 reviewer has authority at the order's branch.

    Keeps every population column and adds review_id, source,
    approver_branch_id, approver_user_id, approver_rep_id, reviewer_name and
    approval_class.
    """
    matched = _grant_match(reviewed_trades(population, orders), grants).where(F.col("_matched"))
    users = app_user.select(F.col("user_id").alias("_rid"), F.col("user_name").alias("reviewer_name"))
    return (
        matched.join(F.broadcast(users), F.col("tier1_user_id") == F.col("_rid"), "left")
        .withColumn("approver_branch_id", F.col("order_branch_id"))
        .withColumn("approver_user_id", F.col("tier1_user_id"))
        .withColumn("approval_class", F.lit(BRANCH_MANAGER))
        .drop("_rid", "_matched")
    )


def approval_labels(population: DataFrame, orders: DataFrame, grants: DataFrame, app_user: DataFrame,
                    head_office: Column | None = None) -> DataFrame:
    """Label every reviewed trade instead of dropping unmatched ones, with both tiers of its review.

    ``BRANCH_MANAGER`` when a branch grant matches; else ``HEAD_OFFICE`` when
    ``head_office`` holds (default: the tier-1 reviewer is a head-office
    user, that is an existing user whose branch is 0); else ``NO_MATCH``.
    """
    labelled = _grant_match(reviewed_trades(population, orders), grants)
    users = app_user.select(F.col("user_id").alias("_rid"), F.col("user_name").alias("reviewer_name"),
                            F.col("branch_id").alias("_reviewer_branch"))
    labelled = labelled.join(F.broadcast(users), F.col("tier1_user_id") == F.col("_rid"), "left")
    if head_office is None:
        head_office = F.col("_rid").isNotNull() & (F.col("_reviewer_branch") == 0)
    approval_source = (
        F.when(F.col("_matched"), F.lit(BRANCH_MANAGER))
        .when(F.coalesce(head_office, F.lit(False)), F.lit(HEAD_OFFICE))
        .otherwise(F.lit(NO_MATCH))
    )
    return labelled.select(
        "scope_id", "trade_id", "order_id", "review_id", "tier1_user_id", "reviewer_name", "tier1_primary", "tier1_action",
        "tier1_at", "tier2_user_id", "tier2_action", "tier2_at", approval_source.alias("approval_source"),
    )
