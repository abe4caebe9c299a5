"""Profiles and approver listings with results worked out by hand.  Every row is made up for the test."""

from fixtures import CODE_LABELS, base_tables, branch, frame, grant, ts

from auditkit.functions.periods import DEFAULT_AS_OF
from auditkit.plans import profiles
from auditkit.plans.approvals import approver_grants
from auditkit.plans.directory import approver_directory


def _mix(**percents):
    return [{"code": code.strip("_"), "percent": percent} for code, percent in percents.items()]


def test_current_plan_profile_with_ties_and_missing_dates(spark):
    kyc = frame(spark, "plan_kyc", [
        {"plan_kyc_id": 1, "updated_at": ts("2021-01-01"), "horizon_code": 5, "risk_mix": _mix(_20=100), "goal_mix": _mix(G=100)},
        {"plan_kyc_id": 1, "updated_at": ts("2022-01-01"), "horizon_code": 1, "risk_mix": _mix(_40=100), "goal_mix": _mix(I=100)},
        {"plan_kyc_id": 1, "updated_at": ts("2022-01-01"), "horizon_code": 3, "risk_mix": _mix(_10=30, _80=70), "goal_mix": _mix(L=40, S=60)},
        {"plan_kyc_id": 2, "updated_at": None, "horizon_code": 5},
        {"plan_kyc_id": 2, "updated_at": ts("2020-01-01"), "horizon_code": None},
    ])
    latest = {r.plan_kyc_id: (r.updated_at, r.horizon_code) for r in profiles.latest_plan_kyc(kyc).collect()}
    assert latest == {1: (ts("2022-01-01"), 3), 2: (ts("2020-01-01"), None)}
    assert sorted(map(tuple, profiles.plan_risk_profile(kyc).collect())) == [(1, 30, None, None, None, 70), (2, *[None] * 5)]
    goals = {r.plan_kyc_id: tuple(r)[1:] for r in profiles.plan_goal_profile(kyc).collect()}
    assert goals == {1: (40, None, None, None, 0, 60, 0), 2: (None, None, None, None, 0, None, 0)}


def test_asset_category_is_blank_only_without_a_listed_class(spark):
    labels = frame(spark, "code_label", [*CODE_LABELS, {"domain": "asset_class", "code": "AC2", "label": "Other"}])
    classes = ["ac1 ", "AC2", "AC9", None]
    funds = frame(spark, "fund_series", [{"series_id": n, "fund_id": n, "asset_class": c} for n, c in enumerate(classes)])
    found = {r.series_id: r.asset_category for r in profiles.fund_asset_category(funds, labels).collect()}
    assert found == {0: "EQ", 1: None, 2: "", 3: ""}


def test_client_labels_and_birth_dates(spark):
    clients = frame(spark, "client", [
        {"client_id": 1, "salary_code": "1", "knowledge": " h ", "born_at": ts("1956-09-30")},
        {"client_id": 2, "salary_code": "9", "knowledge": "Z ", "born_at": ts("1900-01-01")},
        {"client_id": 3},
    ])
    labels = profiles.client_kyc_profile(clients, frame(spark, "code_label", CODE_LABELS)).collect()
    assert sorted(map(tuple, labels)) == [(1, "Under 30k", None, "Good"), (2, None, None, "Z"), (3, None, None, None)]
    ages = profiles.client_ages(clients, DEFAULT_AS_OF).collect()
    assert sorted(map(tuple, ages)) == [
        (1, 70, 70, ts("1956-09-30"), True), (2, 0, 126, None, True), (3, 0, None, None, False)]


def test_loans_keep_their_place(spark):
    loans = [{"loan_number": "B", "loan_amount": 2.0}, {"loan_number": "A", "loan_amount": 1.0}]
    plans = frame(spark, "account_plan", [{"plan_id": 1, "collateral": loans}, {"plan_id": 2, "collateral": []}, {"plan_id": 3}])
    found = profiles.plan_loans(plans).collect()
    assert sorted((r.plan_id, r.position, r.loan_number, r.loan_amount) for r in found) == [(1, 1, "B", 2.0), (1, 2, "A", 1.0)]


def test_grants_and_the_directory_of_valid_approvers(spark):
    grants = [grant(100), grant(900), grant(100, 7, 0), grant(100), grant(555), grant(100, None, None)]
    t = base_tables(spark, branch_office=[branch(1, "M1", approvers=grants), branch(2, "M2")])
    flat = approver_grants(t.branch_office).collect()
    assert sorted((r.position, r.user_id, r.is_primary) for r in flat) == [
        (n + 1, g["user_id"], g["is_primary"]) for n, g in enumerate(grants)]
    listed = approver_directory(t.branch_office, t.app_user).collect()
    assert [(r.branch_code, r.approver_user_id, r.approver_rep_id, r.approver_user_name) for r in listed] == [
        ("M1", 100, 0, "Manager One")] * 2
