"""Profile tables as plain SQL, for checking the DataFrame jobs with DuckDB."""

from __future__ import annotations

ADVISOR_OWNED_CLIENTS_SQL = """SELECT DISTINCT c.client_id FROM client c
WHERE c.tax_id IN (SELECT tax_id FROM advisor WHERE tax_id IS NOT NULL AND tax_id <> 0)"""

LATEST_PLAN_KYC_SQL = """SELECT plan_kyc_id, updated_at, horizon_code FROM (
  SELECT plan_kyc_id, updated_at, horizon_code,
         row_number() OVER (PARTITION BY plan_kyc_id ORDER BY updated_at DESC NULLS LAST, horizon_code DESC NULLS LAST) AS rn
  FROM plan_kyc) WHERE rn = 1"""

CLIENT_AGES_SQL = """SELECT client_id,
  CASE WHEN born_at IS NULL OR born_at = TIMESTAMP '1900-01-01 00:00:00' THEN 0 ELSE 2026 - year(born_at) END
    AS calendar_age,
  CASE WHEN born_at IS NULL THEN NULL ELSE 2026 - year(born_at)
       - CASE WHEN born_at + to_years(CAST(2026 - year(born_at) AS INTEGER)) > TIMESTAMP '2026-09-30 12:00:00'
              THEN 1 ELSE 0 END END AS exact_age,
  CASE WHEN born_at IS NULL OR born_at = TIMESTAMP '1900-01-01 00:00:00' THEN NULL ELSE born_at END AS birth_date,
  coalesce(2026 - year(born_at)
       - CASE WHEN born_at + to_years(CAST(2026 - year(born_at) AS INTEGER)) > TIMESTAMP '2026-09-30 12:00:00'
              THEN 1 ELSE 0 END >= 70, false) AS senior
FROM client"""

CLIENT_NAMES_SQL = """SELECT client_id,
  CASE WHEN coalesce(tax_id, 0) = 0 THEN registered_name ELSE last_name || ', ' || first_name END AS client_name
FROM client"""

CLIENT_KYC_PROFILE_SQL = """WITH lbl AS (SELECT DISTINCT upper(trim(domain)) AS d, upper(trim(code)) AS c, label FROM code_label)
SELECT c.client_id, s.label AS personal_income, w.label AS net_worth,
  CASE upper(trim(c.knowledge)) WHEN 'N' THEN 'Poor' WHEN 'M' THEN 'Fair' WHEN 'H' THEN 'Good'
       WHEN 'E' THEN 'Excellent' ELSE trim(c.knowledge) END AS investment_knowledge
FROM client c
LEFT JOIN lbl s ON s.d = 'SALARY' AND s.c = upper(trim(c.salary_code))
LEFT JOIN lbl w ON w.d = 'NET_WORTH' AND w.c = upper(trim(c.net_worth_code))"""

FUND_ASSET_CATEGORY_SQL = """WITH lbl AS (SELECT DISTINCT upper(trim(code)) AS c, extra FROM code_label
             WHERE upper(trim(domain)) = 'ASSET_CLASS')
SELECT f.series_id, f.fund_id, f.asset_class, CASE WHEN l.c IS NULL THEN '' ELSE l.extra END AS asset_category
FROM fund_series f LEFT JOIN lbl l ON l.c = upper(trim(f.asset_class))"""

PLAN_LOANS_SQL = """SELECT plan_id, CAST(generate_subscripts(collateral, 1) AS INTEGER) AS position,
  unnest(collateral, recursive := true)
FROM account_plan WHERE collateral IS NOT NULL AND len(collateral) > 0"""

_CURRENT = """cur AS (
  SELECT k.* FROM plan_kyc k JOIN (
    SELECT plan_kyc_id, updated_at, horizon_code FROM (
      SELECT plan_kyc_id, updated_at, horizon_code,
             row_number() OVER (PARTITION BY plan_kyc_id ORDER BY updated_at DESC NULLS LAST,
                                horizon_code DESC NULLS LAST) AS rn FROM plan_kyc) WHERE rn = 1) l
  ON l.plan_kyc_id = k.plan_kyc_id AND l.updated_at IS NOT DISTINCT FROM k.updated_at
     AND l.horizon_code IS NOT DISTINCT FROM k.horizon_code)"""


def _spread(mix: str, columns: dict[str, str], constants: tuple[str, ...] = ()) -> str:
    cols = ",\n  ".join(
        f"CAST(max(CASE WHEN upper(trim(e.code)) = '{code}' THEN e.percent END) AS SMALLINT) AS {name}"
        for code, name in columns.items()
    )
    consts = "".join(f",\n  CAST(0 AS SMALLINT) AS {c}" for c in constants)
    return f"""WITH {_CURRENT},
el AS (SELECT plan_kyc_id, unnest(CASE WHEN len(coalesce({mix}, [])) = 0 THEN [NULL] ELSE {mix} END) AS e FROM cur)
SELECT plan_kyc_id,
  {cols}{consts}
FROM el GROUP BY plan_kyc_id"""


PLAN_RISK_PROFILE_SQL = _spread("risk_mix", {"10": "risk_low", "20": "risk_low_to_medium", "40": "risk_medium",
                                             "60": "risk_medium_to_high", "80": "risk_high"})

PLAN_GOAL_PROFILE_SQL = _spread("goal_mix", {"L": "obj_sec_capital", "I": "obj_income", "G": "obj_growth",
                                             "M": "obj_max_growth", "S": "obj_speculative"},
                                ("obj_long_term", "obj_medium"))
