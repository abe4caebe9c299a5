"""Hand-built leverage and KYC cases.  Every row is made up for the test."""

from datetime import date

from fixtures import base_tables, branch, ts

from auditkit.operators.scope import resolve_scope
from auditkit.plans.kyc import KycSampling, KycSettings
from auditkit.plans.leverage import leveraged_plans


def _loan(n):
    return {"loan_number": f"L{n}", "status": "A", "loan_amount": 1000.0 * n}


def test_latest_balance_times_each_loan(spark):
    plans = [
        {"plan_id": 1, "client_id": 1, "plan_code": 18, "status": "A", "setup_at": ts("2026-02-01"),
         "updated_at": ts("2026-02-01"), "collateral": [_loan(1), _loan(2)]},
        {"plan_id": 2, "client_id": 1, "plan_code": 41, "status": "A", "setup_at": ts("2026-03-01"),
         "updated_at": ts("2026-03-01"), "collateral": []},
        {"plan_id": 3, "client_id": 1, "plan_code": 18, "status": "A", "setup_at": ts("2026-03-01"),
         "updated_at": ts("2026-03-01"), "collateral": None},
    ]
    balances = [
        {"plan_id": 1, "balance_date": date(2026, 9, 29), "client_id": 1, "branch_id": 1, "rep_id": 7},
        {"plan_id": 2, "balance_date": date(2026, 9, 29), "client_id": 1, "branch_id": 1, "rep_id": 7},
        {"plan_id": 3, "balance_date": date(2026, 8, 31), "client_id": 1, "branch_id": 1, "rep_id": 7},
    ]
    t = base_tables(spark, account_plan=plans, plan_balance=balances)
    reqs = spark.createDataFrame([("M1", "M1", "Y")], "scope_id string, branch_code string, individual string")
    rows = leveraged_plans(t, resolve_scope(reqs, t.branch_office)).collect()
    assert sorted((r.plan_id, r.loan_number) for r in rows) == sorted([(1, "L1"), (1, "L2"), (2, None)])
    assert {r.plan_type for r in rows} == {"Plan 18", "Plan 41"}


def _audit(audit_id, field, changed, client_id=1, plan_id=None, table="KYC", value="v"):
    return {"audit_id": audit_id, "client_id": client_id, "plan_id": plan_id, "changed_at": ts(changed),
            "activity": "U", "table_name": table, "field": field, "new_value": value, "login": "u"}


def test_kyc_gate_counts_each_branch(spark):
    branches = [branch(1, "M1"), branch(2, "S1", "S", head="M1")]
    clients = [{"client_id": c, "branch_id": b, "rep_id": 7, "rep_code": "R7", "dealer_code": "D1", "tax_id": 1,
                "last_name": "C", "first_name": "F", "setup_at": ts("2015-01-01"), "born_at": ts("1990-01-01")}
               for c, b in ((1, 1), (2, 2))]
    audit = [_audit(i, "WIDTH", f"2026-03-0{i} 10:00:00", client_id=1 if i <= 4 else 2) for i in range(1, 9)]
    t = base_tables(spark, branch_office=branches, client=clients, audit_log=audit)
    reqs = spark.createDataFrame([("g", "M1", "N")], "scope_id string, branch_code string, individual string")
    assert KycSampling(t, reqs).sample.count() == 0
    assert KycSampling(t, reqs, KycSettings(gate_by="scope")).sample.count() == 1


def test_kyc_change_types_and_expansion(spark):
    clients = [{"client_id": 1, "branch_id": 1, "rep_id": 7, "rep_code": "R7", "dealer_code": "D1", "tax_id": 1,
                "last_name": "C", "first_name": "F", "setup_at": ts("2026-03-01 08:00:00"),
                "born_at": ts("1940-01-01")}]
    plans = [{"plan_id": 1, "client_id": 1, "plan_code": 1, "status": "A", "setup_at": ts("2026-03-01 09:00:00"),
              "updated_at": ts("2026-03-01")}]
    audit = [_audit(1, "WIDTH", "2026-03-01 10:00:00", plan_id=1), _audit(1, "HEIGHT", "2026-03-01 10:00:05", plan_id=1),
             _audit(1, "COLOR", "2026-03-01 10:00:06", plan_id=1), _audit(1, "SETUP_DT", "2026-03-01 10:00:07", plan_id=1)]
    audit += [_audit(i, "WIDTH", f"2026-02-0{i} 10:00:00") for i in range(2, 6)]
    t = base_tables(spark, client=clients, account_plan=plans, audit_log=audit + [audit[0]])
    run = KycSampling(t)
    events = {r.audit_id: r.change_type for r in run.events.collect()}
    assert events[1] == "New Client" and events[2] == "KYC Update"
    rows = run.sample.collect()
    assert sorted(r.field for r in rows) == ["COLOR", "HEIGHT", "WIDTH"]
    assert {r.sample_type for r in rows} == {"New Plan/Client Senior 70+"}


def test_kyc_events_over_two_plans_and_new_plans(spark):
    clients = [{"client_id": 1, "branch_id": 1, "rep_id": 7, "rep_code": "R7", "dealer_code": "D1", "tax_id": 1,
                "last_name": "C", "first_name": "F", "setup_at": ts("2015-01-01"), "born_at": ts("1980-01-01")}]
    plans = [{"plan_id": p, "client_id": 1, "plan_code": 1, "status": "A", "setup_at": ts(day), "updated_at": ts(day)}
             for p, day in ((1, "2026-05-04 09:00:00"), (2, "2019-01-01"))]
    audit = [_audit(9, "WIDTH", "2026-05-04 10:00:00", plan_id=1), _audit(9, "WIDTH", "2026-05-04 10:00:00", plan_id=2)]
    audit += [_audit(i, "WIDTH", f"2026-02-0{i} 10:00:00") for i in range(1, 5)]
    run = KycSampling(base_tables(spark, client=clients, account_plan=plans, audit_log=audit))
    types = {(r.audit_id, r.plan_id): r.change_type for r in run.events.collect()}
    assert types == {(9, 1): "New Plan", (9, 2): "KYC Update", **{(i, None): "KYC Update" for i in range(1, 5)}}
    rows = run.report.collect()
    assert sorted((r.audit_id, r.plan_id, r.plan_setup_at) for r in rows) == [(9, 1, ts("2026-05-04 09:00:00")), (9, 2, ts("2019-01-01"))]
    assert {(r.rep_name, r.branch_manager, r.login, r.born_at) for r in rows} == {("Seven Rep", "Manager", "u", ts("1980-01-01"))}
