"""KYC change-sample stages as plain SQL, for checking the DataFrame jobs with DuckDB.

Default reporting date 2026-09-30 12:00, year-to-date period, one group
request per main, office, outlet and multilevel branch.
"""

from __future__ import annotations

from auditkit.plans.trade_sample_sql import REQUESTS_GROUP, SCOPE, _with

MATERIAL = """adt AS (SELECT DISTINCT * FROM audit_log),
mat AS (
  SELECT m.scope_id, a.audit_id, a.client_id, a.plan_id, a.account_id, a.user_id, a.changed_at, a.activity,
         a.table_name, a.field, a.old_value, a.new_value, c.branch_id, c.rep_id, rp.rep_code,
         CASE WHEN coalesce(c.tax_id, 0) = 0 THEN c.registered_name ELSE c.last_name || ', ' || c.first_name END
           AS client_name,
         CASE WHEN c.born_at IS NULL THEN NULL
              ELSE 2026 - year(c.born_at)
                   - CASE WHEN c.born_at + to_years(CAST(2026 - year(c.born_at) AS INTEGER))
                               > TIMESTAMP '2026-09-30 12:00:00' THEN 1 ELSE 0 END END AS exact_age,
         c.setup_at AS client_setup_at, p.setup_at AS plan_setup_at
  FROM adt a
  JOIN client c ON c.client_id = a.client_id
  JOIN members m ON m.branch_id = c.branch_id
  LEFT JOIN advisor rp ON rp.rep_id = c.rep_id
  LEFT JOIN account_plan p ON p.plan_id = a.plan_id
  WHERE a.changed_at >= TIMESTAMP '2026-01-01 00:00:00' AND a.changed_at < TIMESTAMP '2026-09-30 12:00:00'
    AND a.new_value IS NOT NULL AND rtrim(a.new_value) <> ''
    AND a.field IS NOT NULL AND upper(trim(a.field)) <> 'USER_SYSID'
    AND strpos(upper(a.field), '_DT') = 0 AND strpos(upper(a.field), 'DATE') = 0
    AND upper(trim(a.table_name)) IN ('KYC_PLN', 'PLN_COLLATERAL', 'IVR', 'CET_EFT', 'PLN_BENE', 'PLN', 'IVR_MKTG',
        'CET_ADR', 'CET_FOREIGN_TAX', 'KYC', 'CET_PHN', 'CET_FOREIGN_TAX_STATUS'))"""

EVENTS = """ev AS (
  SELECT scope_id, audit_id, client_id, plan_id, account_id, rep_id, branch_id, min(changed_at) AS change_at,
         max(client_setup_at) AS client_setup_at, max(plan_setup_at) AS plan_setup_at, max(exact_age) AS exact_age
  FROM mat GROUP BY scope_id, audit_id, client_id, plan_id, account_id, rep_id, branch_id),
events AS (
  SELECT *, CASE WHEN CAST(change_at AS DATE) = CAST(client_setup_at AS DATE) THEN 'New Client'
                 WHEN CAST(change_at AS DATE) = CAST(plan_setup_at AS DATE) THEN 'New Plan'
                 ELSE 'KYC Update' END AS change_type
  FROM ev)"""


def selection(gate_by_scope: bool = False) -> str:
    if gate_by_scope:
        gate = """gate AS (SELECT scope_id FROM events GROUP BY scope_id HAVING count(*) >= 5),
eligible AS (SELECT * FROM events WHERE scope_id IN (SELECT scope_id FROM gate))"""
    else:
        gate = """gate AS (SELECT scope_id, branch_id FROM events GROUP BY scope_id, branch_id HAVING count(*) >= 5),
eligible AS (SELECT e.* FROM events e JOIN gate g ON g.scope_id = e.scope_id AND g.branch_id = e.branch_id)"""
    return gate + """,
coh AS (SELECT *, CASE WHEN exact_age >= 70 THEN 'senior' ELSE 'regular' END AS cohort FROM eligible),
sel AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY scope_id, cohort, rep_id
              ORDER BY change_at DESC, audit_id DESC, client_id NULLS FIRST, plan_id NULLS FIRST,
                       account_id NULLS FIRST) AS sample_sequence FROM coh)
  WHERE sample_sequence <= 1)"""


_SAMPLE_BASE = """SELECT m.scope_id, bo.branch_code, bo.name AS branch_name, m.rep_code, m.client_id, m.client_name,
       m.plan_id, m.audit_id, m.changed_at, m.table_name, m.field, m.old_value, m.new_value, s.change_at,
       m.exact_age, s.change_type,
       CASE WHEN s.cohort = 'regular' THEN 'KYC' WHEN s.change_type = 'KYC Update' THEN 'KYC Update Senior 70+'
            ELSE 'New Plan/Client Senior 70+' END AS sample_type,
       s.sample_sequence
FROM sel s JOIN mat m ON m.scope_id = s.scope_id AND m.audit_id = s.audit_id
LEFT JOIN branch_office bo ON bo.branch_id = m.branch_id"""

KYC_MATERIAL_CHANGES_SQL = _with(REQUESTS_GROUP, SCOPE, MATERIAL) + "SELECT * FROM mat"

KYC_CHANGE_EVENTS_SQL = _with(REQUESTS_GROUP, SCOPE, MATERIAL, EVENTS) + (
    "SELECT scope_id, audit_id, client_id, plan_id, account_id, rep_id, branch_id, change_at, exact_age, change_type "
    "FROM events"
)

KYC_BRANCH_GATE_SQL = _with(REQUESTS_GROUP, SCOPE, MATERIAL, EVENTS) + (
    "SELECT scope_id, branch_id, count(*) AS event_count, count(*) >= 5 AS passed FROM events GROUP BY ALL"
)

KYC_EVENT_SELECTION_SQL = _with(REQUESTS_GROUP, SCOPE, MATERIAL, EVENTS, selection()) + """SELECT scope_id, cohort,
  rep_id, sample_sequence, audit_id, client_id, plan_id, account_id, change_at, change_type,
  CASE WHEN cohort = 'regular' THEN 'KYC' WHEN change_type = 'KYC Update' THEN 'KYC Update Senior 70+'
       ELSE 'New Plan/Client Senior 70+' END AS sample_type
FROM sel"""

KYC_CHANGE_SAMPLE_SQL = _with(REQUESTS_GROUP, SCOPE, MATERIAL, EVENTS, selection()) + _SAMPLE_BASE

KYC_SAMPLE_REPORT_SQL = _with(REQUESTS_GROUP, SCOPE, MATERIAL.replace("a.old_value,", "a.old_value, a.field_type, a.login,"), EVENTS, selection()) + \
    _SAMPLE_BASE.replace("\nFROM sel s", """, bo.status AS branch_status, bo.manager AS branch_manager, bo.dealer_code, m.account_id,
       m.user_id, m.activity, m.field_type, m.login, m.client_setup_at, m.plan_setup_at,
       (SELECT born_at FROM client WHERE client.client_id = m.client_id) AS born_at,
       (SELECT first_name || ' ' || last_name FROM advisor WHERE advisor.rep_id = m.rep_id) AS rep_name
FROM sel s""")

KYC_CHANGE_SAMPLE_SCOPE_GATE_SQL = _with(REQUESTS_GROUP, SCOPE, MATERIAL, EVENTS, selection(True)) + _SAMPLE_BASE
