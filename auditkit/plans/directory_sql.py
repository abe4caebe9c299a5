"""Approver listings as plain SQL, for checking the DataFrame jobs with DuckDB."""

from __future__ import annotations

APPROVER_GRANTS_SQL = """SELECT branch_id, branch_code, CAST(generate_subscripts(approvers, 1) AS INTEGER) AS position,
  unnest(approvers, recursive := true)
FROM branch_office WHERE approvers IS NOT NULL AND len(approvers) > 0"""

APPROVER_DIRECTORY_SQL = """WITH g AS (SELECT b.*, unnest(b.approvers) AS x FROM branch_office b)
SELECT g.branch_id, g.dealer_id, g.region_id, g.branch_code, g.branch_type, g.name, g.head_name, g.head_code,
  g.status, g.manager, g.manager_code, g.dealer_code, g.region_code, x.user_id AS approver_user_id,
  x.rep_id AS approver_rep_id, x.is_primary, u.user_name AS approver_user_name
FROM g JOIN app_user u ON u.user_id = x.user_id AND u.branch_id <> 0
WHERE x.is_primary = 1"""
