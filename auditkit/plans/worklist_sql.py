"""The branch worklist as plain SQL, for checking the DataFrame job with DuckDB."""

from __future__ import annotations

from auditkit.plans.kyc_sql import KYC_EVENT_SELECTION_SQL
from auditkit.plans.leverage_sql import LEVERAGED_PLANS_BY_GROUP_SQL
from auditkit.plans.trade_sample_sql import TRADE_SAMPLE_SQL

BRANCH_AUDIT_WORKLIST_SQL = f"""WITH trades AS ({TRADE_SAMPLE_SQL}),
changes AS ({KYC_EVENT_SELECTION_SQL}),
plans AS ({LEVERAGED_PLANS_BY_GROUP_SQL})
SELECT scope_id, rep_code, 'TRADE' AS item_type, trade_id AS item_id, client_id, plan_id,
       (SELECT min(traded_at) FROM trade WHERE trade.trade_id = trades.trade_id) AS item_at,
       list_sort(list(DISTINCT sample_type)) AS reasons
FROM trades GROUP BY scope_id, rep_code, trade_id, client_id, plan_id
UNION ALL
SELECT scope_id, (SELECT rep_code FROM advisor WHERE advisor.rep_id = changes.rep_id), 'KYC', audit_id, client_id, plan_id,
       change_at, [sample_type] FROM changes
UNION ALL
SELECT DISTINCT scope_id, rep_code, 'LEVERAGED', plan_id, client_id, plan_id, plan_setup_at, ['LEVERAGED'] FROM plans"""
