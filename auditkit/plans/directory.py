"""Approver directory: each branch with its primary approvers who are valid users.

Both inputs are small fixed tables; the grants list is flattened in place
and the user lookup is a broadcast join.  Repeated grants stay repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditkit.plans.approvals import approver_grants

BRANCH_COLUMNS = (
    "branch_id", "dealer_id", "region_id", "branch_code", "branch_type", "name", "head_name", "head_code", "status",
    "manager", "manager_code", "dealer_code", "region_code",
)


def approver_directory(branch: DataFrame, app_user: DataFrame) -> DataFrame:
    """One row per branch and primary grant to an existing user whose branch is not 0."""
    grants = approver_grants(branch).where(F.col("is_primary") == 1).select(
        F.col("branch_id").alias("_gb"), "position", "user_id", "rep_id", "is_primary"
    )
    users = app_user.where(F.col("branch_id") != 0).select(F.col("user_id").alias("_uid"), "user_name")
    rows = branch.select(*BRANCH_COLUMNS).join(grants, F.col("branch_id") == F.col("_gb"))
    rows = rows.join(F.broadcast(users), F.col("user_id") == F.col("_uid"))
    return rows.select(
        *BRANCH_COLUMNS,
        F.col("user_id").alias("approver_user_id"),
        F.col("rep_id").alias("approver_rep_id"),
        "is_primary",
        F.col("user_name").alias("approver_user_name"),
    )
