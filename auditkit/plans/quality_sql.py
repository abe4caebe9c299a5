"""Data checks as plain SQL, for checking the DataFrame jobs with DuckDB."""

from __future__ import annotations

from auditkit.sources.schemas import TABLE_KEYS


def _key_report(table: str, keys: tuple[str, ...]) -> str:
    any_null = " OR ".join(f"{k} IS NULL" for k in keys)
    non_null = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    key_list = ", ".join(keys)
    return f"""SELECT '{table}' AS table_name,
  (SELECT count(*) FROM {table}) AS rows,
  (SELECT count(*) FROM {table} WHERE {any_null}) AS null_keys,
  (SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows,
  (SELECT count(*) FROM (SELECT {key_list} FROM (SELECT DISTINCT * FROM {table}) WHERE {non_null}
                         GROUP BY {key_list} HAVING count(*) >= 2)) AS conflicting_keys"""


KEY_INTEGRITY_REPORT_SQL = "\nUNION ALL\n".join(_key_report(t, k) for t, k in TABLE_KEYS.items())


def _ref(src: str, value: str, tgt: str, tvalue: str, sname: str, tname: str) -> str:
    return f"""SELECT '{sname}' AS source, '{tname}' AS target, count(*) AS rows_checked,
  count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM {tgt} t WHERE {tvalue} = s.v)) AS orphan_rows,
  count(DISTINCT CASE WHEN NOT EXISTS (SELECT 1 FROM {tgt} t WHERE {tvalue} = s.v) THEN s.v END) AS orphan_values
FROM (SELECT {value} AS v FROM {src}) s WHERE s.v IS NOT NULL"""


ORPHAN_REFERENCES_SQL = "\nUNION ALL\n".join([
    _ref("trade", "client_id", "client", "t.client_id", "trade.client_id", "client.client_id"),
    _ref("trade", "plan_id", "account_plan", "t.plan_id", "trade.plan_id", "account_plan.plan_id"),
    _ref("trade", "series_id", "fund_series", "t.series_id", "trade.series_id", "fund_series.series_id"),
    _ref("trade", "branch_id", "branch_office", "t.branch_id", "trade.branch_id", "branch_office.branch_id"),
    _ref("trade", "order_id", "order_review", "t.order_id", "trade.order_id", "order_review.order_id"),
    _ref("order_review", "order_id", "trade", "t.order_id", "order_review.order_id", "trade.order_id"),
    _ref("audit_log", "client_id", "client", "t.client_id", "audit_log.client_id", "client.client_id"),
    _ref("audit_log", "plan_id", "account_plan", "t.plan_id", "audit_log.plan_id", "account_plan.plan_id"),
    _ref("account_plan", "plan_kyc_id", "plan_kyc", "t.plan_kyc_id", "account_plan.plan_kyc_id", "plan_kyc.plan_kyc_id"),
    _ref("client", "upper(trim(rep_code))", "advisor", "upper(trim(t.rep_code))", "client.rep_code", "advisor.rep_code"),
    _ref("order_review", "upper(trim(branch_code))", "branch_office", "upper(trim(t.branch_code))",
         "order_review.branch_code", "branch_office.branch_code"),
])

ORDER_VERSION_CONFLICTS_SQL = """SELECT order_id,
  count(DISTINCT review_id) FILTER (WHERE upper(trim(source)) = 'SNAPSHOT') AS snapshot_versions,
  count(DISTINCT review_id) FILTER (WHERE upper(trim(source)) = 'ARCHIVE') AS archive_versions,
  count(DISTINCT upper(trim(branch_code))) AS branch_codes,
  count(DISTINCT tier1_user_id) AS reviewers,
  count(DISTINCT review_id) FILTER (WHERE upper(trim(source)) = 'SNAPSHOT') > 0
    AND count(DISTINCT review_id) FILTER (WHERE upper(trim(source)) = 'ARCHIVE') > 0 AS in_both
FROM order_review GROUP BY order_id HAVING count(DISTINCT review_id) > 1"""

TRADES_WITHOUT_REVIEW_SQL = """SELECT DISTINCT trade_id, order_id, branch_id, traded_at, gross FROM trade t
WHERE order_id IS NOT NULL AND traded_at >= TIMESTAMP '2026-01-01 00:00:00'
  AND traded_at < TIMESTAMP '2026-09-30 12:00:00'
  AND NOT EXISTS (SELECT 1 FROM order_review o WHERE o.order_id = t.order_id)"""

CLIENT_REP_MISMATCH_SQL = """SELECT * FROM (
  SELECT c.client_id, c.rep_code, c.rep_id,
    CASE WHEN c.rep_code IS NULL OR rtrim(c.rep_code) = '' THEN 'no_rep_code'
         WHEN a.rep_id IS NULL THEN 'unknown_rep_code'
         WHEN c.rep_id IS NOT NULL AND c.rep_id <> a.rep_id THEN 'id_mismatch'
         WHEN c.rep_id IS NULL THEN 'no_rep_id' END AS reason
  FROM client c LEFT JOIN advisor a ON upper(trim(a.rep_code)) = upper(trim(c.rep_code)))
WHERE reason IS NOT NULL"""
