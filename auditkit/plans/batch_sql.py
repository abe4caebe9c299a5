"""The batch outcome table as plain SQL, for checking the DataFrame job with DuckDB."""

from __future__ import annotations

from auditkit.plans.kyc_sql import KYC_CHANGE_SAMPLE_SQL
from auditkit.plans.leverage_sql import LISTING, _SELECT
from auditkit.plans.trade_sample_sql import REQUESTS_GROUP, REQUESTS_INDIVIDUAL, SCOPE, TRADE_SAMPLE_SQL, _with

_GROUP_ERRORS = _with(REQUESTS_GROUP, SCOPE) + "SELECT scope_id, error_code FROM errors"
_INDIVIDUAL_ERRORS = _with(REQUESTS_INDIVIDUAL, SCOPE) + "SELECT scope_id, error_code FROM errors"
_LEVERAGED_OF_REQUESTS = _with(REQUESTS_INDIVIDUAL, SCOPE, LISTING) + _SELECT


def _outcome(job: str, errors: str, rows: str) -> str:
    return f"""SELECT '{job}' AS job, e.scope_id,
  CASE WHEN e.error_code IS NULL THEN 'OK' ELSE CAST(e.error_code AS VARCHAR) END AS status,
  CASE WHEN e.error_code IS NULL THEN coalesce(c.n, 0) ELSE 0 END AS rows
FROM ({errors}) e
LEFT JOIN (SELECT scope_id, count(*) AS n FROM ({rows}) GROUP BY scope_id) c ON c.scope_id = e.scope_id"""


AUDIT_SAMPLE_BATCH_SQL = "\nUNION ALL\n".join([
    _outcome("trade_sample", _GROUP_ERRORS, TRADE_SAMPLE_SQL),
    _outcome("kyc_change_sample", _GROUP_ERRORS, KYC_CHANGE_SAMPLE_SQL),
    _outcome("leveraged_plans", _INDIVIDUAL_ERRORS, _LEVERAGED_OF_REQUESTS),
])
