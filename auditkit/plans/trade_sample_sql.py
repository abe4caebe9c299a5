"""Trade-sample stages as plain SQL, for checking the DataFrame jobs with DuckDB.

These are independent formulations over the same tables (registered as views
under their table names): rules are a joined table instead of compiled
expressions, dedups are window filters over whole tables, and gates are
``GROUP BY`` counts.  Each constant is a complete query for the default
reporting date (2026-09-30 12:00) and the default requests.
"""

from __future__ import annotations

YTD = ("TIMESTAMP '2026-01-01 00:00:00'", "TIMESTAMP '2026-09-30 12:00:00'")
ROLLING = ("TIMESTAMP '2025-09-30 12:00:00'", "TIMESTAMP '2026-09-30 12:00:00'")

CODES_16 = "2111, 2211, 2260, 4511, 4611, 4711, 4910, 4911, 6511, 6611, 7111, 7211, 7312, 7313, 7314, 7315"
CODES_13 = "2111, 2211, 2260, 4511, 4611, 6511, 6611, 7111, 7211, 7312, 7313, 7314, 7315"

# Requests: one group request per branch of type M, O, T or N.
REQUESTS_GROUP = """req AS (
  SELECT branch_code AS scope_id, branch_code, 'N' AS individual
  FROM branch_office WHERE upper(trim(branch_type)) IN ('M', 'O', 'T', 'N'))"""

REQUESTS_INDIVIDUAL = REQUESTS_GROUP.replace("'N' AS individual", "'Y' AS individual")

REQUESTS_ALL_GROUP = """req AS (SELECT branch_code AS scope_id, branch_code, 'N' AS individual FROM branch_office)"""
REQUESTS_ALL_INDIVIDUAL = """req AS (SELECT branch_code AS scope_id, branch_code, 'Y' AS individual FROM branch_office)"""

# Scope resolution: checks, roots and members.
SCOPE = """b AS (
  SELECT *, upper(trim(branch_code)) AS k, upper(trim(branch_type)) AS ty, upper(trim(status)) AS st,
         upper(trim(nullif(trim(head_code), ''))) AS hk
  FROM branch_office),
r AS (
  SELECT q.scope_id, q.branch_code AS requested_code, upper(trim(q.individual)) AS mode,
         rb.branch_id AS rid, rb.ty AS rty, rb.hk AS rhk, rb.k AS rk, rb.branch_code AS rcode,
         h.ty AS hty, h.branch_code AS hcode
  FROM req q LEFT JOIN b rb ON rb.k = upper(trim(q.branch_code)) LEFT JOIN b h ON h.k = rb.hk),
checked AS (
  SELECT *,
    CASE WHEN mode IS NULL OR mode NOT IN ('Y', 'N') THEN 50005
         WHEN rid IS NULL THEN 50001
         WHEN mode = 'N' AND rty = 'S' AND rhk IS NULL THEN 50002
         WHEN mode = 'N' AND rty = 'S' AND coalesce(hty, '') <> 'M' THEN 50003 END AS err,
    CASE WHEN mode = 'N' AND rty = 'S' THEN rhk ELSE rk END AS root_key,
    CASE WHEN mode = 'N' AND rty = 'S' THEN hcode ELSE rcode END AS root_code
  FROM r),
members AS (
  SELECT c.scope_id, b.branch_id, b.branch_code, b.branch_type, 'INPUT' AS scope_source, c.root_code
  FROM checked c JOIN b ON b.branch_id = c.rid WHERE c.err IS NULL AND c.mode = 'Y'
  UNION ALL
  SELECT c.scope_id, b.branch_id, b.branch_code, b.branch_type,
         CASE WHEN b.k = c.root_key THEN 'MAIN' ELSE 'SUB_BRANCH' END, c.root_code
  FROM checked c JOIN b ON b.st = 'A' AND (b.k = c.root_key OR (b.ty = 'S' AND b.hk = c.root_key))
  WHERE c.err IS NULL AND c.mode = 'N'),
errors AS (
  SELECT scope_id, requested_code AS branch_code,
         coalesce(err, CASE WHEN scope_id NOT IN (SELECT scope_id FROM members) THEN 50004 END) AS error_code
  FROM checked)"""

LOOKUPS = """lbl AS (SELECT DISTINCT upper(trim(domain)) AS d, upper(trim(code)) AS c, label, extra FROM code_label),
kyc_latest AS (
  SELECT plan_kyc_id, updated_at, horizon_code FROM (
    SELECT plan_kyc_id, updated_at, horizon_code,
           row_number() OVER (PARTITION BY plan_kyc_id ORDER BY updated_at DESC NULLS LAST, horizon_code DESC NULLS LAST) AS rn
    FROM plan_kyc) WHERE rn = 1),
owned AS (
  SELECT DISTINCT c.client_id FROM client c JOIN advisor a ON a.tax_id = c.tax_id
  WHERE a.tax_id IS NOT NULL AND a.tax_id <> 0),
tr AS (SELECT DISTINCT * FROM trade)"""


def population(period: tuple[str, str], codes: str = CODES_16, waiver: bool = True, exclude_owned: bool = True,
               name: str = "pop") -> str:
    start, end = period
    waive = f"OR (p.setup_at >= {start} AND p.setup_at < {end})" if waiver else ""
    owned = "AND t.client_id NOT IN (SELECT client_id FROM owned)" if exclude_owned else ""
    return f"""{name} AS (
  SELECT m.scope_id, t.trade_id, t.order_id, t.branch_id, t.client_id, t.plan_id, p.plan_code,
         p.setup_at AS plan_setup_at, a.rep_id, a.rep_code, a.trade_watch, t.trade_code,
         CASE WHEN EXISTS (SELECT 1 FROM lbl WHERE d = 'RISK' AND c = CAST(f.risk_code AS VARCHAR))
              THEN f.risk_code END AS risk_code,
         CASE WHEN t.wire_number IS NULL THEN 'D' ELSE 'W' END AS channel, t.traded_at, t.gross,
         CASE WHEN cl.born_at IS NULL OR cl.born_at = TIMESTAMP '1900-01-01 00:00:00' THEN 0
              ELSE year({end}) - year(cl.born_at) END AS age,
         k.horizon_code,
         t.series_id, t.net, t.commission, t.deferred_charge, t.entry_user_id, cl.born_at, cl.tax_id,
         cl.first_name, cl.last_name, cl.registered_name, cl.salary_code, cl.net_worth_code, cl.knowledge
  FROM tr t
  JOIN members m ON m.branch_id = t.branch_id
  JOIN fund_series f ON f.series_id = t.series_id
  JOIN account_plan p ON p.plan_id = t.plan_id
  JOIN client cl ON cl.client_id = t.client_id
  JOIN advisor a ON upper(trim(a.rep_code)) = upper(trim(cl.rep_code))
  LEFT JOIN kyc_latest k ON k.plan_kyc_id = p.plan_kyc_id
  WHERE t.traded_at >= {start} AND t.traded_at < {end} AND t.net IS NOT NULL
    AND f.fund_type IS NOT NULL AND upper(trim(f.fund_type)) <> 'CMA'
    AND (t.trade_code IN ({codes}) {waive})
    AND EXISTS (SELECT 1 FROM lbl WHERE d = 'TRADE_CODE' AND c = CAST(t.trade_code AS VARCHAR))
    AND EXISTS (SELECT 1 FROM lbl WHERE d = 'PLAN_CODE' AND c = CAST(p.plan_code AS VARCHAR))
    {owned})"""


VERSION_ORDER = ("CASE WHEN upper(trim(source)) = 'ARCHIVE' THEN 0 ELSE 1 END, snapshot_id DESC NULLS LAST, "
                 "entered_at DESC NULLS LAST, review_id DESC NULLS LAST")


def orders_after_filter(period: tuple[str, str]) -> str:
    start, end = period
    return f"""ov AS (
  SELECT m.scope_id, m.branch_id AS order_branch_id, o.*
  FROM order_review o JOIN members m ON upper(trim(m.branch_code)) = upper(trim(o.branch_code))
  WHERE o.entered_at >= {start} AND o.entered_at < {end} AND o.order_id IS NOT NULL),
od AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY scope_id, order_id ORDER BY {VERSION_ORDER}) AS rn FROM ov)
  WHERE rn = 1)"""


def orders_before_filter(period: tuple[str, str]) -> str:
    start, end = period
    return f"""win AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY {VERSION_ORDER}) AS rn
                 FROM order_review WHERE order_id IS NOT NULL) WHERE rn = 1),
od AS (
  SELECT m.scope_id, m.branch_id AS order_branch_id, w.*
  FROM win w JOIN members m ON upper(trim(m.branch_code)) = upper(trim(w.branch_code))
  WHERE w.entered_at >= {start} AND w.entered_at < {end})"""


GRANTS = """ga AS (SELECT branch_id, branch_code, unnest(approvers) AS x FROM branch_office),
g AS (
  SELECT DISTINCT ga.branch_id, ga.branch_code, x.user_id AS user_id, u.user_name, coalesce(x.rep_id, 0) AS rep_id
  FROM ga JOIN app_user u ON u.user_id = x.user_id AND u.branch_id <> 0
  WHERE x.is_primary = 1 AND x.user_id IS NOT NULL),
aps AS (SELECT m.scope_id, g.* FROM g JOIN members m ON m.branch_id = g.branch_id)"""

APPROVED = """ap AS (
  SELECT p.*, od.review_id, od.source, od.order_branch_id AS approver_branch_id, od.tier1_user_id AS approver_user_id,
         CASE WHEN EXISTS (SELECT 1 FROM aps WHERE aps.scope_id = p.scope_id AND aps.branch_id = od.order_branch_id
                           AND aps.user_id = od.tier1_user_id AND aps.rep_id = p.rep_id) THEN p.rep_id ELSE 0 END
           AS approver_rep_id,
         u.user_name AS reviewer_name, 'BRANCH_MANAGER' AS approval_class
  FROM pop p JOIN od ON od.scope_id = p.scope_id AND od.order_id = p.order_id
  LEFT JOIN app_user u ON u.user_id = od.tier1_user_id
  WHERE od.tier1_user_id IS NOT NULL AND od.tier1_primary = 1
    AND EXISTS (SELECT 1 FROM aps WHERE aps.scope_id = p.scope_id AND aps.branch_id = od.order_branch_id
                AND aps.user_id = od.tier1_user_id AND aps.rep_id IN (p.rep_id, 0)))"""

NO_APPROVAL = """ap AS (
  SELECT * REPLACE (CAST(NULL AS BIGINT) AS order_id), CAST(NULL AS BIGINT) AS review_id,
         CAST(NULL AS VARCHAR) AS approval_class
  FROM pop)"""

# Rule books as rows: (rule_id, sample_type, rank, sub_rank, trade codes, risk codes, plan codes,
# min_gross, min_age, horizon_code, channel, trade_watch, description).
_BUY, _REDEEM = "[2111, 2211]", "[7111, 7211, 7312, 7313, 7314, 7315]"
_SWITCH_IN, _SWITCH = "[4611, 4711, 4910, 4911]", "[2260, 4511, 4611, 6511, 6611]"
_SWITCH_BASIC = "[4511, 4611, 6511, 6611]"
_E = "[]::INT[]"

_SUPERVISION_DEFAULT = f"""
  (101, 'SUPERVISION', 1, NULL, {_E}, {_E}, {_E}, NULL, NULL, NULL, NULL, 1, 'Representative under supervision'),
  (102, 'SUPERVISION', 2, NULL, {_E}, {_E}, [18, 41], NULL, NULL, NULL, NULL, NULL, 'Leveraged account'),
  (103, 'SUPERVISION', 3, 1, {_BUY}, [35, 40, 45, 50, 100], {_E}, 2500, NULL, NULL, NULL, NULL, 'Purchase higher risk $2,500+'),
  (104, 'SUPERVISION', 3, 2, {_BUY}, [30], {_E}, 5000, NULL, NULL, NULL, NULL, 'Purchase medium risk $5,000+'),
  (105, 'SUPERVISION', 3, 3, {_BUY}, {_E}, {_E}, 10000, NULL, NULL, NULL, NULL, 'Purchase $10,000+'),
  (106, 'SUPERVISION', 3, 4, {_SWITCH_IN}, {_E}, {_E}, 10000, NULL, NULL, NULL, NULL, 'Switch In $10,000+'),
  (107, 'SUPERVISION', 4, NULL, {_REDEEM}, {_E}, {_E}, 10000, NULL, NULL, NULL, NULL, 'Redemption $10,000+'),
  (201, 'DIRECT', 1, NULL, {_BUY}, {_E}, {_E}, NULL, NULL, NULL, 'D', NULL, 'Non-wired purchase'),
  (202, 'DIRECT', 2, NULL, {_REDEEM}, {_E}, {_E}, NULL, NULL, NULL, 'D', NULL, 'Non-wired redemption'),
  (203, 'DIRECT', 3, NULL, {_SWITCH}, {_E}, {_E}, NULL, NULL, NULL, 'D', NULL, 'Non-wired switch')"""

RULES_DEFAULT = f"""rules(rule_id, sample_type, rank, sub_rank, trade_codes, risk_codes, plan_codes, min_gross, min_age,
      horizon_code, channel, trade_watch, description) AS (VALUES {_SUPERVISION_DEFAULT},
  (301, 'SENIOR', 1, NULL, {_BUY}, {_E}, {_E}, NULL, 70, 4, NULL, NULL, 'Senior horizon 4 purchase'),
  (302, 'SENIOR', 2, NULL, {_REDEEM}, {_E}, {_E}, NULL, 70, 4, NULL, NULL, 'Senior horizon 4 redemption'),
  (303, 'SENIOR', 3, NULL, {_SWITCH}, {_E}, {_E}, NULL, 70, 4, NULL, NULL, 'Senior horizon 4 switch'),
  (304, 'SENIOR', 4, NULL, {_BUY}, {_E}, {_E}, NULL, 70, NULL, NULL, NULL, 'Senior other horizon purchase'),
  (305, 'SENIOR', 5, NULL, {_REDEEM}, {_E}, {_E}, NULL, 70, NULL, NULL, NULL, 'Senior other horizon redemption'),
  (306, 'SENIOR', 6, NULL, {_SWITCH}, {_E}, {_E}, NULL, 70, NULL, NULL, NULL, 'Senior other horizon switch'))"""

RULES_ROLLING = f"""rules(rule_id, sample_type, rank, sub_rank, trade_codes, risk_codes, plan_codes, min_gross, min_age,
      horizon_code, channel, trade_watch, description) AS (VALUES {_SUPERVISION_DEFAULT},
  (301, 'SENIOR', 1, NULL, {_BUY}, {_E}, {_E}, NULL, 70, NULL, NULL, NULL, 'Senior purchase'),
  (302, 'SENIOR', 2, NULL, {_REDEEM}, {_E}, {_E}, NULL, 70, NULL, NULL, NULL, 'Senior redemption'),
  (303, 'SENIOR', 3, NULL, {_SWITCH}, {_E}, {_E}, NULL, 70, NULL, NULL, NULL, 'Senior switch'))"""

RULES_BASIC = f"""rules(rule_id, sample_type, rank, sub_rank, trade_codes, risk_codes, plan_codes, min_gross, min_age,
      horizon_code, channel, trade_watch, description) AS (VALUES
  (101, 'SUPERVISION', 1, NULL, {_E}, {_E}, {_E}, NULL, NULL, NULL, NULL, 1, 'Representative under supervision'),
  (102, 'SUPERVISION', 2, NULL, {_E}, {_E}, [18, 41], NULL, NULL, NULL, NULL, NULL, 'Leveraged account'),
  (103, 'SUPERVISION', 3, NULL, {_REDEEM}, {_E}, {_E}, 10000, NULL, NULL, NULL, NULL, 'Redemption $10,000+'),
  (104, 'SUPERVISION', 4, NULL, {_BUY}, {_E}, {_E}, 10000, NULL, NULL, NULL, NULL, 'Purchase $10,000+'),
  (105, 'SUPERVISION', 5, NULL, {_BUY}, [30], {_E}, 5000, NULL, NULL, NULL, NULL, 'Purchase medium risk $5,000+'),
  (106, 'SUPERVISION', 6, NULL, {_BUY}, [35, 40, 45, 50, 100], {_E}, 2500, NULL, NULL, NULL, NULL, 'Purchase higher risk $2,500+'),
  (201, 'DIRECT', 1, NULL, {_BUY}, {_E}, {_E}, NULL, NULL, NULL, 'D', NULL, 'Non-wired purchase'),
  (202, 'DIRECT', 2, NULL, {_REDEEM}, {_E}, {_E}, NULL, NULL, NULL, 'D', NULL, 'Non-wired redemption'),
  (203, 'DIRECT', 3, NULL, {_SWITCH_BASIC}, {_E}, {_E}, NULL, NULL, NULL, 'D', NULL, 'Non-wired switch'),
  (301, 'SENIOR', 1, NULL, {_BUY}, {_E}, {_E}, NULL, 70, NULL, NULL, NULL, 'Senior purchase'),
  (302, 'SENIOR', 2, NULL, {_REDEEM}, {_E}, {_E}, NULL, 70, NULL, NULL, NULL, 'Senior redemption'),
  (303, 'SENIOR', 3, NULL, {_SWITCH_BASIC}, {_E}, {_E}, NULL, 70, NULL, NULL, NULL, 'Senior switch'))"""

# Every (approved trade, rule) pair that matches.
HITS = """hits AS (
  SELECT ap.*, rl.rule_id, rl.sample_type, rl.rank, rl.sub_rank
  FROM ap JOIN rules rl ON
        (len(rl.trade_codes) = 0 OR coalesce(list_contains(rl.trade_codes, CAST(ap.trade_code AS INT)), false))
    AND (len(rl.risk_codes) = 0 OR coalesce(list_contains(rl.risk_codes, CAST(ap.risk_code AS INT)), false))
    AND (len(rl.plan_codes) = 0 OR coalesce(list_contains(rl.plan_codes, CAST(ap.plan_code AS INT)), false))
    AND (rl.min_gross IS NULL OR coalesce(ap.gross >= rl.min_gross, false))
    AND (rl.min_age IS NULL OR coalesce(ap.age >= rl.min_age, false))
    AND (rl.horizon_code IS NULL OR coalesce(ap.horizon_code = rl.horizon_code, false))
    AND (rl.channel IS NULL OR coalesce(ap.channel = rl.channel, false))
    AND (rl.trade_watch IS NULL OR coalesce(ap.trade_watch = rl.trade_watch, false))),
best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY scope_id, sample_type, trade_id
                                              ORDER BY rank, sub_rank NULLS FIRST, rule_id) AS rn FROM hits)
  WHERE rn = 1)"""


def new_accounts(period: tuple[str, str]) -> str:
    start, end = period
    return f"""na AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY scope_id, plan_id ORDER BY traded_at, trade_id) AS rn2
                 FROM ap WHERE plan_setup_at >= {start} AND plan_setup_at < {end}) WHERE rn2 = 1)"""


CANDIDATES = """cand AS (
  SELECT scope_id, sample_type, trade_id, rep_code, rule_id, rank, sub_rank, gross, branch_id, client_id, plan_id,
         order_id, review_id, approval_class FROM best
  UNION ALL
  SELECT scope_id, 'NEW_ACCOUNT', trade_id, rep_code, 401, 1, NULL, gross, branch_id, client_id, plan_id,
         order_id, review_id, approval_class FROM na),
gates AS (
  SELECT scope_id, sample_type, count(*) AS candidate_count,
         CASE sample_type WHEN 'SUPERVISION' THEN 10 ELSE 5 END AS minimum,
         count(*) >= CASE sample_type WHEN 'SUPERVISION' THEN 10 ELSE 5 END AS passed
  FROM cand GROUP BY scope_id, sample_type)"""


def sample_select(period: tuple[str, str], sub_ranks: bool = True) -> str:
    start, end = period
    sub = "sub_rank NULLS FIRST, " if sub_ranks else ""
    return f""", ranked AS (
  SELECT c.*, row_number() OVER (PARTITION BY c.scope_id, c.sample_type, c.rep_code
                                  ORDER BY c.rank, {sub}c.gross DESC, c.trade_id) AS sample_sequence
  FROM cand c JOIN gates g ON g.scope_id = c.scope_id AND g.sample_type = c.sample_type AND g.passed)
SELECT r.scope_id, r.sample_type, r.rep_code, r.sample_sequence, r.trade_id, r.rule_id, r.rank, r.sub_rank,
       coalesce(rl.description, 'New account initial transaction') AS rule_description, r.gross,
       bo.branch_code, r.client_id, r.plan_id, r.order_id, r.review_id, r.approval_class,
       {start} AS period_from, {end} AS period_to, rq.branch_code AS requested_branch_code, rq.name AS requested_branch_name,
       rq.status AS requested_branch_status, rq.manager AS requested_branch_manager, rq.dealer_code AS requested_dealer_code
FROM ranked r LEFT JOIN rules rl ON rl.rule_id = r.rule_id LEFT JOIN branch_office bo ON bo.branch_id = r.branch_id
JOIN req ON req.scope_id = r.scope_id JOIN b rq ON rq.k = upper(trim(req.branch_code))
WHERE r.sample_sequence <= CASE r.sample_type WHEN 'SUPERVISION' THEN 3 ELSE 1 END"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


def default_chain(period: tuple[str, str]) -> tuple[str, ...]:
    return (REQUESTS_GROUP, SCOPE, LOOKUPS, population(period), orders_after_filter(period), GRANTS, APPROVED, RULES_DEFAULT, HITS,
            new_accounts(period), CANDIDATES)


_DEFAULT_CHAIN = default_chain(YTD)

BRANCH_SCOPE_SQL = _with(REQUESTS_GROUP, SCOPE) + "SELECT * FROM members"

SCOPE_ERRORS_SQL = _with(REQUESTS_ALL_GROUP, SCOPE) + "SELECT * FROM errors WHERE error_code IS NOT NULL"

APPROVER_SCOPE_SQL = _with(REQUESTS_GROUP, SCOPE, GRANTS) + \
    "SELECT scope_id, branch_id, branch_code, user_id, user_name, rep_id FROM aps"

POP_COLUMNS = ("scope_id, trade_id, order_id, branch_id, client_id, plan_id, plan_code, plan_setup_at, rep_id, rep_code, "
               "trade_watch, trade_code, risk_code, channel, traded_at, gross, age, horizon_code")

TRADE_POPULATION_SQL = _with(REQUESTS_GROUP, SCOPE, LOOKUPS, population(YTD)) + f"SELECT {POP_COLUMNS} FROM pop"

TRADE_POPULATION_ROLLING_SQL = _with(REQUESTS_GROUP, SCOPE, LOOKUPS, population(ROLLING, exclude_owned=False)) + \
    f"SELECT {POP_COLUMNS} FROM pop"

_ORDER_COLUMNS = ("scope_id, order_id, review_id, source, snapshot_id, branch_code, entered_at, tier1_user_id, "
                  "tier1_primary, tier1_action")

ORDER_DEDUP_SQL = _with(REQUESTS_GROUP, SCOPE, orders_after_filter(YTD)) + f"SELECT {_ORDER_COLUMNS} FROM od"

ORDER_DEDUP_BEFORE_FILTER_SQL = _with(REQUESTS_GROUP, SCOPE, orders_before_filter(ROLLING)) + \
    f"SELECT {_ORDER_COLUMNS} FROM od"

APPROVED_TRADES_SQL = _with(*_DEFAULT_CHAIN[:7]) + (
    "SELECT scope_id, trade_id, order_id, review_id, source, approver_branch_id, approver_user_id, approver_rep_id, "
    "reviewer_name, approval_class FROM ap"
)

APPROVAL_SOURCE_LABELS_SQL = _with(*_DEFAULT_CHAIN[:7]) + """SELECT p.scope_id, p.trade_id, p.order_id, od.review_id,
  od.tier1_user_id, u.user_name AS reviewer_name, od.tier1_primary, od.tier1_action, od.tier1_at, od.tier2_user_id,
  od.tier2_action, od.tier2_at,
  CASE WHEN EXISTS (SELECT 1 FROM ap WHERE ap.scope_id = p.scope_id AND ap.trade_id = p.trade_id) THEN 'BRANCH_MANAGER'
       WHEN u.branch_id = 0 THEN 'HEAD_OFFICE' ELSE 'NO_MATCH' END AS approval_source
FROM pop p JOIN od ON od.scope_id = p.scope_id AND od.order_id = p.order_id LEFT JOIN app_user u ON u.user_id = od.tier1_user_id"""

TRADE_RULE_MATCHES_SQL = _with(*_DEFAULT_CHAIN[:9]) + \
    "SELECT scope_id, sample_type, trade_id, rep_code, rule_id, rank, sub_rank, gross FROM best"

NEW_ACCOUNT_INITIAL_TRADES_SQL = _with(*_DEFAULT_CHAIN[:7], new_accounts(YTD)) + (
    "SELECT scope_id, plan_id, trade_id, rep_code, traded_at, gross, 'NEW_ACCOUNT' AS sample_type, 401 AS rule_id, "
    "1 AS rank FROM na"
)

SAMPLE_GATES_SQL = _with(*_DEFAULT_CHAIN) + "SELECT * FROM gates"

TRADE_SAMPLE_SQL = _with(*_DEFAULT_CHAIN) + sample_select(YTD)

TRADE_SAMPLE_ROLLING_SQL = _with(
    REQUESTS_GROUP, SCOPE, LOOKUPS, population(ROLLING, exclude_owned=False), orders_before_filter(ROLLING), GRANTS,
    APPROVED, RULES_ROLLING, HITS, new_accounts(ROLLING), CANDIDATES,
) + sample_select(ROLLING)

TRADE_SAMPLE_BASIC_SQL = _with(
    REQUESTS_INDIVIDUAL, SCOPE, LOOKUPS, population(ROLLING, CODES_13, True, False), NO_APPROVAL, RULES_BASIC, HITS,
    new_accounts(ROLLING), CANDIDATES,
) + sample_select(ROLLING, sub_ranks=False)

SUPERVISION_SAMPLE_UNAPPROVED_SQL = _with(
    REQUESTS_GROUP, SCOPE, LOOKUPS, population(YTD, exclude_owned=False), NO_APPROVAL, RULES_DEFAULT, HITS,
) + """, sup AS (SELECT * FROM best WHERE sample_type = 'SUPERVISION'),
ok AS (SELECT scope_id FROM sup GROUP BY scope_id HAVING count(*) >= 10),
ranked AS (
  SELECT s.*, row_number() OVER (PARTITION BY s.scope_id, s.rep_code
                                  ORDER BY s.rank, s.sub_rank NULLS FIRST, s.gross DESC, s.trade_id) AS sample_sequence
  FROM sup s WHERE s.scope_id IN (SELECT scope_id FROM ok))
SELECT scope_id, rep_code, sample_sequence, trade_id, rule_id, gross FROM ranked WHERE sample_sequence <= 3"""


def ranked_population(period: tuple[str, str]) -> str:
    return _with(*default_chain(period)) + """SELECT c.scope_id, c.sample_type, c.trade_id, c.rep_code,
  c.rule_id, c.rank, c.sub_rank, c.gross,
  row_number() OVER (PARTITION BY c.scope_id, c.sample_type, c.rep_code
                     ORDER BY c.rank, c.sub_rank NULLS FIRST, c.gross DESC, c.trade_id) AS sample_sequence,
  coalesce(g.passed, false) AS gate_passed,
  CASE c.sample_type WHEN 'SUPERVISION' THEN 3 ELSE 1 END AS quota,
  coalesce(g.passed, false) AND row_number() OVER (PARTITION BY c.scope_id, c.sample_type, c.rep_code
     ORDER BY c.rank, c.sub_rank NULLS FIRST, c.gross DESC, c.trade_id) <= CASE c.sample_type WHEN 'SUPERVISION' THEN 3 ELSE 1 END
    AS selected
FROM cand c LEFT JOIN gates g ON g.scope_id = c.scope_id AND g.sample_type = c.sample_type"""


TRADE_SAMPLE_POPULATION_SQL = ranked_population(YTD)

TRADE_SAMPLE_POPULATION_ORDER_SQL = f"""SELECT scope_id, sample_type, rep_code, trade_id, rank, sub_rank, gross, sample_sequence
FROM ({TRADE_SAMPLE_POPULATION_SQL})"""

SAMPLE_QUOTA_REPORT_SQL = "WITH pop_rank AS (" + TRADE_SAMPLE_POPULATION_SQL + """)
SELECT scope_id, sample_type, rep_code, count(*) AS candidates, count(*) FILTER (WHERE selected) AS selected,
       max(quota) AS quota, bool_or(gate_passed) AS gate_passed
FROM pop_rank GROUP BY scope_id, sample_type, rep_code"""

APPROVAL_COVERAGE_REPORT_SQL = _with(*_DEFAULT_CHAIN[:7]) + """SELECT s.scope_id,
  (SELECT count(*) FROM pop WHERE pop.scope_id = s.scope_id) AS population,
  (SELECT count(*) FROM pop JOIN od ON od.scope_id = pop.scope_id AND od.order_id = pop.order_id
     WHERE pop.scope_id = s.scope_id) AS with_order,
  (SELECT count(*) FROM pop JOIN od ON od.scope_id = pop.scope_id AND od.order_id = pop.order_id
     WHERE pop.scope_id = s.scope_id AND od.tier1_user_id IS NOT NULL AND od.tier1_primary = 1) AS primary_reviewed,
  (SELECT count(*) FROM ap WHERE ap.scope_id = s.scope_id) AS approved
FROM (SELECT scope_id FROM errors WHERE error_code IS NULL) s"""

RULE_HIT_COUNTS_SQL = _with(*_DEFAULT_CHAIN) + """, all_hits AS (
  SELECT scope_id, rule_id, sample_type, trade_id FROM hits
  UNION ALL SELECT scope_id, 401, 'NEW_ACCOUNT', trade_id FROM na),
m AS (SELECT scope_id, rule_id, sample_type, count(*) AS matching_trades FROM all_hits GROUP BY ALL),
bst AS (SELECT scope_id, rule_id, count(*) AS best_trades FROM cand GROUP BY ALL)
SELECT m.scope_id, m.rule_id, m.sample_type, m.matching_trades, coalesce(bst.best_trades, 0) AS best_trades
FROM m LEFT JOIN bst ON bst.scope_id = m.scope_id AND bst.rule_id = m.rule_id"""

NEW_ACCOUNT_FIRST_TRADES_ANY_APPROVAL_SQL = _with(*_DEFAULT_CHAIN[:7]) + """, first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY scope_id, plan_id ORDER BY traded_at, trade_id) AS rn2
                 FROM pop WHERE plan_setup_at >= TIMESTAMP '2026-01-01 00:00:00'
                   AND plan_setup_at < TIMESTAMP '2026-09-30 12:00:00') WHERE rn2 = 1)
SELECT f.scope_id, f.plan_id, f.trade_id, f.rep_code, f.traded_at, f.gross,
       EXISTS (SELECT 1 FROM ap WHERE ap.scope_id = f.scope_id AND ap.trade_id = f.trade_id) AS approved
FROM first f"""

TRADE_BLOTTER_SQL = _with(REQUESTS_GROUP, SCOPE, LOOKUPS, population(ROLLING, CODES_13, False, False)) + """SELECT
  p.scope_id, p.trade_id, p.client_id,
  CASE WHEN coalesce(p.tax_id, 0) = 0 THEN p.registered_name ELSE p.last_name || ', ' || p.first_name END AS client_name,
  coalesce(p.born_at, TIMESTAMP '1900-01-01 00:00:00') AS birth_date, p.age, p.plan_id, p.rep_code, p.channel,
  p.series_id,
  (SELECT label FROM lbl WHERE d = 'TRADE_CODE' AND c = CAST(p.trade_code AS VARCHAR)) AS transaction_type,
  (SELECT label FROM lbl WHERE d = 'RISK' AND c = CAST(p.risk_code AS VARCHAR)) AS product_risk,
  (SELECT extra FROM lbl WHERE d = 'ASSET_CLASS' AND c = upper(trim(f.asset_class))) AS asset_category,
  p.traded_at, p.gross, p.net, p.commission, p.deferred_charge,
  (SELECT label FROM lbl WHERE d = 'SALARY' AND c = upper(trim(p.salary_code))) AS personal_income,
  (SELECT label FROM lbl WHERE d = 'NET_WORTH' AND c = upper(trim(p.net_worth_code))) AS net_worth,
  CASE upper(trim(p.knowledge)) WHEN 'N' THEN 'Poor' WHEN 'M' THEN 'Fair' WHEN 'H' THEN 'Good'
       WHEN 'E' THEN 'Excellent' ELSE trim(p.knowledge) END AS investment_knowledge,
  p.horizon_code,
  coalesce(p.entry_user_id, 0) = 0 AS batch_entry,
  CASE WHEN coalesce(p.entry_user_id, 0) = 0 THEN 'Batch User' ELSE u.user_name END AS entry_user
FROM pop p JOIN fund_series f ON f.series_id = p.series_id LEFT JOIN app_user u ON u.user_id = p.entry_user_id"""
