"""Small hand-built tables with the declared schemas.

Every row here is made up for the tests: names, codes, ids and amounts are
invented to exercise one rule at a time.
"""

from __future__ import annotations

from datetime import datetime

from auditkit.sources.schemas import SCHEMAS
from auditkit.sources.tables import Tables


def frame(spark, table: str, rows: list[dict]):
    schema = SCHEMAS[table]
    names = schema.fieldNames()
    for r in rows:
        unknown = set(r) - set(names)
        assert not unknown, f"{table}: unknown columns {unknown}"
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def grant(user_id, rep_id=0, is_primary=1):
    return {"user_id": user_id, "rep_id": rep_id, "is_primary": is_primary}


def branch(branch_id, code, kind="M", status="A", head=None, approvers=None, name=None):
    return {
        "branch_id": branch_id, "branch_code": code, "branch_type": kind, "name": name or f"Branch {code}",
        "status": status, "head_code": head, "manager": "Manager", "manager_code": "MGR", "dealer_id": 1,
        "dealer_code": "D1", "region_id": 1, "region_code": "R1", "approvers": approvers,
    }


CODE_LABELS = [
    *[{"domain": "trade_code", "code": str(c), "label": f"Trade {c}"} for c in
      (2111, 2211, 2260, 4511, 4611, 4711, 4910, 4911, 6511, 6611, 7111, 7211, 7312, 7313, 7314, 7315, 9999)],
    *[{"domain": "plan_code", "code": str(c), "label": f"Plan {c}", "extra": f"P{c}"} for c in (1, 2, 18, 41)],
    *[{"domain": "risk", "code": str(c), "label": f"Risk {c}"} for c in (10, 20, 30, 35, 40, 45, 50, 100)],
    {"domain": "horizon", "code": "4", "label": "Long"},
    {"domain": "salary", "code": "1", "label": "Under 30k"},
    {"domain": "asset_class", "code": "AC1", "label": "Equity", "extra": "EQ"},
]


def base_tables(spark, **overrides) -> Tables:
    """A one-branch world: branch M1 (id 1) with one manager grant, one rep, one fund; override any table."""
    frames = {
        "branch_office": [branch(1, "M1", approvers=[grant(100)])],
        "app_user": [{"user_id": 100, "user_name": "Manager One", "branch_id": 1},
                     {"user_id": 900, "user_name": "Head Office", "branch_id": 0}],
        "advisor": [{"rep_id": 7, "rep_code": "R7", "last_name": "Rep", "first_name": "Seven", "trade_watch": 0,
                     "dealer_code": "D1", "branch_id": 1}],
        "fund_series": [{"series_id": 1, "fund_id": 1, "symbol": "F1", "fund_name": "Fund", "fund_type": "EQ",
                         "risk_code": 40, "asset_class": "AC1"}],
        "code_label": CODE_LABELS,
        "client": [{"client_id": 1, "branch_id": 1, "rep_id": 7, "rep_code": "R7", "dealer_code": "D1",
                    "tax_id": 555, "first_name": "Ann", "last_name": "Client", "setup_at": ts("2020-01-01"),
                    "born_at": ts("1980-05-05")}],
        "account_plan": [{"plan_id": 1, "client_id": 1, "plan_code": 1, "status": "A", "setup_at": ts("2020-01-01"),
                          "updated_at": ts("2020-01-01"), "plan_kyc_id": 1}],
        "plan_kyc": [{"plan_kyc_id": 1, "updated_at": ts("2021-01-01"), "horizon_code": 2}],
        "trade": [],
        "order_review": [],
        "audit_log": [],
        "plan_balance": [],
    }
    frames.update(overrides)
    return Tables.of(spark, {name: frame(spark, name, rows) for name, rows in frames.items()})


def trade(trade_id, gross, code=2111, traded="2026-03-01 10:00:00", order_id=None, client_id=1, plan_id=1,
          branch_id=1, series_id=1, wire="W1", net=1.0):
    return {"trade_id": trade_id, "order_id": order_id if order_id is not None else trade_id, "branch_id": branch_id,
            "client_id": client_id, "plan_id": plan_id, "series_id": series_id, "trade_code": code,
            "wire_number": wire, "traded_at": ts(traded), "entered_at": ts(traded), "gross": float(gross),
            "net": net}


def review(review_id, order_id, user_id=100, source="SNAPSHOT", snapshot_id=1, branch_code="M1",
           entered="2026-03-01 10:00:00", primary=1):
    return {"review_id": review_id, "source": source, "order_id": order_id, "snapshot_id": snapshot_id,
            "branch_code": branch_code, "traded_at": ts(entered), "entered_at": ts(entered) if entered else None,
            "tier1_user_id": user_id, "tier1_primary": primary, "tier1_action": "APPROVED"}
