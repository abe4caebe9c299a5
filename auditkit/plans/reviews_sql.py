"""The review report as plain SQL, for checking the DataFrame job with DuckDB."""

from __future__ import annotations

from auditkit.plans.trade_sample_sql import REQUESTS_GROUP, SCOPE, YTD, _with, orders_after_filter

REVIEW_ESCALATION_REPORT_SQL = _with(REQUESTS_GROUP, SCOPE, orders_after_filter(YTD)) + """SELECT m.scope_id, m.branch_id,
  any_value(m.branch_code) AS branch_code, count(od.order_id) AS orders,
  count(od.order_id) FILTER (WHERE tier1_user_id IS NULL) AS unreviewed,
  count(*) FILTER (WHERE upper(trim(tier1_action)) = 'PENDING') AS pending,
  count(*) FILTER (WHERE 'REJECTED' IN (coalesce(upper(trim(tier1_action)), ''), coalesce(upper(trim(tier2_action)), ''))) AS rejected,
  count(tier2_user_id) AS head_office_reviewed,
  count(*) FILTER (WHERE upper(trim(tier2_action)) = 'ESCALATED') AS escalated,
  median((epoch_us(tier1_at) - epoch_us(entered_at)) / 3.6e9) AS median_branch_hours,
  median((epoch_us(tier2_at) - epoch_us(tier1_at)) / 3.6e9) AS median_head_office_hours
FROM members m LEFT JOIN od ON od.scope_id = m.scope_id AND od.order_branch_id = m.branch_id
GROUP BY m.scope_id, m.branch_id"""
