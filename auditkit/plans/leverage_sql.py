"""Leveraged-plan listings as plain SQL, for checking the DataFrame jobs with DuckDB."""

from __future__ import annotations

from auditkit.plans.trade_sample_sql import REQUESTS_ALL_INDIVIDUAL, REQUESTS_GROUP, SCOPE, _with

LISTING = """lbl AS (SELECT DISTINCT upper(trim(domain)) AS d, upper(trim(code)) AS c, label, extra FROM code_label),
rows AS (
  SELECT m.scope_id, m.branch_code, rp.rep_code, rp.first_name AS rep_first_name, rp.last_name AS rep_last_name,
         bal.client_id, bal.plan_id, c.first_name, c.last_name, c.owner_type, c.born_at, c.jurisdiction,
         pc.extra AS plan_mnemonic, pc.label AS plan_type, p.setup_at AS plan_setup_at, bal.market_value,
         bal.book_value, bal.balance_date, p.collateral
  FROM plan_balance bal
  JOIN members m ON m.branch_id = bal.branch_id
  JOIN account_plan p ON p.plan_id = bal.plan_id
  LEFT JOIN client c ON c.client_id = bal.client_id
  LEFT JOIN advisor rp ON rp.rep_id = bal.rep_id
  LEFT JOIN lbl pc ON pc.d = 'PLAN_CODE' AND pc.c = CAST(p.plan_code AS VARCHAR)
  WHERE bal.balance_date = (SELECT max(balance_date) FROM plan_balance)
    AND upper(trim(p.status)) = 'A' AND p.plan_code IN (18, 41)
    AND p.setup_at >= TIMESTAMP '2026-01-01 00:00:00'),
loans AS (
  SELECT r.* EXCLUDE (collateral), unnest(CASE WHEN len(coalesce(r.collateral, [])) = 0 THEN [NULL]
                                              ELSE r.collateral END) AS loan
  FROM rows r)"""

_SELECT = """SELECT scope_id, branch_code, rep_code, rep_first_name, rep_last_name, client_id, plan_id, first_name,
  last_name, owner_type, born_at, jurisdiction, plan_mnemonic, plan_type, plan_setup_at, market_value, book_value,
  balance_date, loan.loan_number AS loan_number, loan.status AS loan_status, loan.institution_code AS institution_code,
  loan.contact AS contact, loan.collateral_code AS collateral_code, loan.start_at AS loan_start_at,
  loan.stop_at AS loan_stop_at, loan.requested_amount AS requested_amount, loan.loan_amount AS loan_amount,
  loan.created_at AS loan_created_at, loan.updated_at AS loan_updated_at
FROM loans"""

LEVERAGED_PLANS_SQL = _with(REQUESTS_ALL_INDIVIDUAL, SCOPE, LISTING) + _SELECT

LEVERAGED_PLANS_BY_GROUP_SQL = _with(REQUESTS_GROUP, SCOPE, LISTING) + _SELECT
