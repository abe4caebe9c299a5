"""Reports on the conduct of clients, representatives and reviewers as plain SQL, for checking the DataFrame jobs with DuckDB."""

from __future__ import annotations

from auditkit.plans.kyc_sql import EVENTS, MATERIAL
from auditkit.plans.profiles_sql import PLAN_GOAL_PROFILE_SQL, PLAN_RISK_PROFILE_SQL
from auditkit.plans.trade_sample_sql import TRADE_BLOTTER_SQL, LOOKUPS, REQUESTS_GROUP, SCOPE, YTD, _with, orders_after_filter, population, ranked_population

_POPULATION = (REQUESTS_GROUP, SCOPE, LOOKUPS, population(YTD))

_RISKS = {"10": "risk_low", "20": "risk_low_to_medium", "40": "risk_medium", "60": "risk_medium_to_high", "80": "risk_high"}
_GOALS = {"L": "obj_sec_capital", "I": "obj_income", "G": "obj_growth", "M": "obj_max_growth", "S": "obj_speculative"}


def _percents(mix: str, columns: dict[str, str]) -> str:
    cases = ", ".join(f"max(CASE WHEN upper(trim(e.code)) = '{code}' THEN e.percent END) AS {name}" for code, name in columns.items())
    return f"SELECT plan_kyc_id, updated_at, horizon_code, {cases} FROM (SELECT plan_kyc_id, updated_at, horizon_code, unnest({mix}) AS e FROM v) GROUP BY ALL"


def _same_version(name: str) -> str:
    return (f"{name}.plan_kyc_id = i.plan_kyc_id AND {name}.updated_at = i.updated_at "
            f"AND {name}.horizon_code IS NOT DISTINCT FROM i.horizon_code")


KYC_AT_TRADE_SQL = _with(
    *_POPULATION,
    "v AS (SELECT * FROM plan_kyc WHERE updated_at IS NOT NULL)",
    "pk AS (SELECT p.*, a.plan_kyc_id FROM pop p JOIN account_plan a ON a.plan_id = p.plan_id)",
    """held AS (SELECT * FROM (
  SELECT pk.scope_id, pk.trade_id, v.plan_kyc_id, v.updated_at, v.horizon_code,
         row_number() OVER (PARTITION BY pk.scope_id, pk.trade_id ORDER BY v.updated_at DESC, v.horizon_code DESC NULLS LAST) AS rn
  FROM pk JOIN v ON v.plan_kyc_id = pk.plan_kyc_id AND v.updated_at <= pk.traded_at) WHERE rn = 1)""",
    """coming AS (SELECT pk.scope_id, pk.trade_id, min(v.updated_at) AS next_kyc_at
  FROM pk JOIN v ON v.plan_kyc_id = pk.plan_kyc_id AND v.updated_at > pk.traded_at GROUP BY ALL)""",
    f"risks AS ({_percents('risk_mix', _RISKS)})",
    f"goals AS ({_percents('goal_mix', _GOALS)})",
) + f"""SELECT pk.scope_id, pk.trade_id, pk.client_id, pk.plan_id, pk.rep_code, pk.traded_at, pk.gross, pk.risk_code,
  i.updated_at AS kyc_at, coming.next_kyc_at, i.horizon_code, pk.horizon_code AS current_horizon_code,
  {", ".join([*_RISKS.values(), *_GOALS.values()])}
FROM pk LEFT JOIN held i ON i.scope_id = pk.scope_id AND i.trade_id = pk.trade_id
LEFT JOIN coming ON coming.scope_id = pk.scope_id AND coming.trade_id = pk.trade_id
LEFT JOIN risks r ON {_same_version("r")}
LEFT JOIN goals g ON {_same_version("g")}"""

TRADES_AFTER_KYC_CHANGE_SQL = _with(*_POPULATION, MATERIAL, EVENTS, """names AS (
  SELECT scope_id, audit_id, client_id, plan_id, account_id, list_sort(list(DISTINCT upper(trim(field)))) AS fields
  FROM mat GROUP BY ALL)""") + """SELECT e.scope_id, e.audit_id, e.client_id, e.plan_id AS changed_plan_id, e.account_id, e.change_at, n.fields,
  p.trade_id, p.plan_id, p.rep_code, p.traded_at, date_sub('day', e.change_at, p.traded_at) AS days_after, p.risk_code, p.gross
FROM events e
JOIN names n ON n.scope_id = e.scope_id AND n.audit_id = e.audit_id AND n.client_id = e.client_id
  AND n.plan_id IS NOT DISTINCT FROM e.plan_id AND n.account_id IS NOT DISTINCT FROM e.account_id
JOIN pop p ON p.scope_id = e.scope_id AND p.client_id = e.client_id AND (e.plan_id IS NULL OR e.plan_id = p.plan_id)
  AND p.traded_at >= e.change_at AND p.traded_at < e.change_at + INTERVAL 30 DAY
WHERE e.change_type = 'KYC Update'"""

SPLIT_TRADES_SQL = _with(*_POPULATION, """small AS (
  SELECT *, CAST(gross AS DECIMAL(18, 2)) AS amount FROM (
    SELECT *, CASE WHEN trade_code IN (2111, 2211) THEN 'BUY' WHEN trade_code IN (4611, 4711, 4910, 4911) THEN 'SWITCH_IN'
                   WHEN trade_code IN (7111, 7211, 7312, 7313, 7314, 7315) THEN 'REDEEM' END AS trade_kind FROM pop)
  WHERE trade_kind IS NOT NULL AND gross > 0 AND gross < 10000)""", """hit AS (
  SELECT a.scope_id, a.client_id, a.trade_kind, a.traded_at AS hit_at
  FROM (SELECT DISTINCT scope_id, client_id, trade_kind, traded_at FROM small) a
  JOIN small s ON s.scope_id = a.scope_id AND s.client_id = a.client_id AND s.trade_kind = a.trade_kind
    AND s.traded_at <= a.traded_at AND s.traded_at > a.traded_at - INTERVAL 7 DAY
  GROUP BY ALL HAVING sum(s.amount) >= 10000)""", """gap AS (
  SELECT *, CASE WHEN lag(hit_at) OVER w > hit_at - INTERVAL 7 DAY THEN 0 ELSE 1 END AS apart
  FROM hit WINDOW w AS (PARTITION BY scope_id, client_id, trade_kind ORDER BY hit_at))""", """numbered AS (
  SELECT *, sum(apart) OVER (PARTITION BY scope_id, client_id, trade_kind ORDER BY hit_at) AS episode FROM gap)""", """part AS (
  SELECT s.scope_id, s.trade_id, s.client_id, s.plan_id, s.rep_code, s.trade_kind, s.traded_at, s.gross, s.amount, min(n.episode) AS episode
  FROM small s JOIN numbered n ON n.scope_id = s.scope_id AND n.client_id = s.client_id AND n.trade_kind = s.trade_kind
    AND n.hit_at >= s.traded_at AND n.hit_at < s.traded_at + INTERVAL 7 DAY GROUP BY ALL)""") + """SELECT * EXCLUDE (amount, episode),
  min(traded_at) OVER e AS episode_from, max(traded_at) OVER e AS episode_to, count(*) OVER e AS episode_trades,
  CAST(sum(amount) OVER e AS DOUBLE) AS episode_total
FROM part WINDOW e AS (PARTITION BY scope_id, client_id, trade_kind, episode)"""

MONETARY_UNIT_SAMPLE_SQL = _with(*_POPULATION, """cents AS (
  SELECT *, CAST(CAST(abs(gross) AS DECIMAL(18, 2)) * 100 AS HUGEINT) AS amount_cents FROM pop)""", """laid AS (
  SELECT *, sum(amount_cents) OVER (PARTITION BY scope_id ORDER BY trade_id) AS upto, sum(amount_cents) OVER (PARTITION BY scope_id) AS total
  FROM cents)""") + """SELECT scope_id, trade_id, rep_code, client_id, traded_at, CAST(amount_cents AS DOUBLE) / 100 AS amount,
  count(*) AS hits, CAST(total AS DOUBLE) / 2500 AS sampling_interval
FROM laid JOIN range(25) points(i)
  ON (2 * i + 1) * total >= 50 * (upto - amount_cents) AND (2 * i + 1) * total < 50 * upto
GROUP BY ALL"""

REVIEW_INDEPENDENCE_REPORT_SQL = _with(*_POPULATION, orders_after_filter(YTD)) + """SELECT * FROM (
  SELECT p.scope_id, p.trade_id, p.order_id, od.review_id, p.rep_code, p.entry_user_id, od.tier1_user_id, od.tier2_user_id,
    coalesce(nullif(p.entry_user_id, 0) = od.tier1_user_id, false) AS entry_is_tier1,
    coalesce(nullif(p.entry_user_id, 0) = od.tier2_user_id, false) AS entry_is_tier2,
    coalesce(nullif(od.tier1_user_id, 0) = od.tier2_user_id, false) AS same_reviewer
  FROM pop p JOIN od ON od.scope_id = p.scope_id AND od.order_id = p.order_id)
WHERE entry_is_tier1 OR entry_is_tier2 OR same_reviewer"""

_JUNE = ("TIMESTAMP '2026-01-01 00:00:00'", "TIMESTAMP '2026-06-30 12:00:00'")

TRADE_SAMPLE_CHANGES_SQL = f"""WITH one AS ({ranked_population(_JUNE)}),
two AS ({ranked_population(YTD)}),
pairs AS (
  SELECT coalesce(two.scope_id, one.scope_id) AS scope_id, coalesce(two.sample_type, one.sample_type) AS sample_type,
    coalesce(two.trade_id, one.trade_id) AS trade_id, coalesce(two.rep_code, one.rep_code) AS rep_code,
    coalesce(one.selected, false) AS before, coalesce(two.selected, false) AS after,
    CASE WHEN one.trade_id IS NULL THEN 'NOT_CANDIDATE' WHEN NOT one.gate_passed THEN 'GATE' ELSE 'QUOTA' END AS why_added,
    CASE WHEN two.trade_id IS NULL THEN 'NOT_CANDIDATE' WHEN NOT two.gate_passed THEN 'GATE' ELSE 'QUOTA' END AS why_dropped,
    one.rule_id AS earlier_rule_id, two.rule_id AS later_rule_id, one.sample_sequence AS earlier_sequence, two.sample_sequence AS later_sequence
  FROM one FULL JOIN two ON one.scope_id = two.scope_id AND one.sample_type = two.sample_type AND one.trade_id = two.trade_id)
SELECT scope_id, sample_type, trade_id, rep_code,
  CASE WHEN NOT before THEN 'ADDED' WHEN NOT after THEN 'DROPPED' ELSE 'CHANGED' END AS change,
  CASE WHEN NOT before THEN why_added WHEN NOT after THEN why_dropped WHEN earlier_rule_id <> later_rule_id THEN 'RULE' ELSE 'SEQUENCE' END AS reason,
  earlier_rule_id, later_rule_id, earlier_sequence, later_sequence
FROM pairs
WHERE before <> after OR (before AND after AND (earlier_rule_id <> later_rule_id OR earlier_sequence <> later_sequence))"""

TRADE_BLOTTER_PROFILES_SQL = f"""WITH listed AS ({TRADE_BLOTTER_SQL}), risks AS ({PLAN_RISK_PROFILE_SQL}), goals AS ({PLAN_GOAL_PROFILE_SQL})
SELECT listed.*, risks.* EXCLUDE (plan_kyc_id), goals.* EXCLUDE (plan_kyc_id)
FROM listed JOIN account_plan p ON p.plan_id = listed.plan_id
LEFT JOIN risks ON risks.plan_kyc_id = p.plan_kyc_id LEFT JOIN goals ON goals.plan_kyc_id = p.plan_kyc_id"""
