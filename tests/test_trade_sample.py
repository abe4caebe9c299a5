"""Hand-built trade-sample cases.  Every table row is made up for the test."""

from dataclasses import replace

from fixtures import base_tables, branch, grant, review, trade, ts
from pyspark.sql import functions as F

from auditkit.operators.rules import DEFAULT_QUOTAS, Quota, RuleBook
from auditkit.plans.trade_sample import TradeSampling, preset

NO_GATE = {k: Quota(q.per_rep, 0) for k, q in DEFAULT_QUOTAS.items()}


def _settings(name="default", gate=False, **kw):
    s = preset(name, **kw)
    if not gate:
        s = replace(s, rules=RuleBook(s.rules.rules, NO_GATE))
    return s


def _reviews(trades, **kw):
    return [review(1000 + t["trade_id"], t["order_id"], **kw) for t in trades]


FUNDS = [
    {"series_id": 1, "fund_id": 1, "symbol": "A", "fund_name": "A", "fund_type": "EQ", "risk_code": 40},
    {"series_id": 2, "fund_id": 2, "symbol": "B", "fund_name": "B", "fund_type": "EQ", "risk_code": 10},
    {"series_id": 3, "fund_id": 3, "symbol": "C", "fund_name": "C", "fund_type": "EQ", "risk_code": 30},
    {"series_id": 4, "fund_id": 4, "symbol": "D", "fund_name": "D", "fund_type": "CMA", "risk_code": 40},
]
PLANS = [
    {"plan_id": 1, "client_id": 1, "plan_code": 1, "status": "A", "setup_at": ts("2020-01-01"),
     "updated_at": ts("2020-01-01"), "plan_kyc_id": 1},
    {"plan_id": 2, "client_id": 1, "plan_code": 18, "status": "A", "setup_at": ts("2020-01-01"),
     "updated_at": ts("2020-01-01"), "plan_kyc_id": 1},
    {"plan_id": 3, "client_id": 1, "plan_code": 1, "status": "A", "setup_at": ts("2026-02-01"),
     "updated_at": ts("2026-02-01"), "plan_kyc_id": 1},
]


def _run(spark, trades, reviews=None, name="default", gate=False, **overrides):
    tables = base_tables(spark, fund_series=FUNDS, account_plan=PLANS, trade=trades,
                         order_review=_reviews(trades) if reviews is None else reviews, **overrides)
    return TradeSampling(tables, settings=_settings(name, gate))


def _sample(run, sample_type):
    rows = run.sample.where(F.col("sample_type") == sample_type).orderBy("sample_sequence").collect()
    return [(r.trade_id, r.rule_id, r.sample_sequence) for r in rows]


def test_lower_ranks_fill_leftover_slots(spark):
    trades = [trade(1, 100, plan_id=2), trade(2, 3000), trade(3, 50000, series_id=2), trade(4, 20000, series_id=2),
              trade(5, 90000, code=7111)]
    run = _run(spark, trades)
    assert _sample(run, "SUPERVISION") == [(1, 102, 1), (2, 103, 2), (3, 105, 3)]


def test_rule_order_per_preset(spark):
    trades = [trade(1, 12000)]
    assert _sample(_run(spark, trades), "SUPERVISION") == [(1, 103, 1)]
    basic = _run(spark, trades, name="basic").sample.where("sample_type = 'SUPERVISION'").first()
    assert (basic.rule_id, basic.rank, basic.order_id, basic.approval_class) == (104, 4, None, None)


def test_amount_thresholds_are_inclusive(spark):
    trades = [trade(1, 4999.99, series_id=3), trade(2, 5000, series_id=3)]
    matches = {r.trade_id: r.rule_id for r in _run(spark, trades).rule_matches.where("sample_type='SUPERVISION'").collect()}
    assert matches == {2: 104}


def test_ties_go_to_the_lower_trade_id(spark):
    trades = [trade(5, 20000), trade(4, 20000)]
    assert _sample(_run(spark, trades), "SUPERVISION")[0][0] == 4


def test_senior_horizon_rule_beats_amount(spark):
    client = [{"client_id": 1, "branch_id": 1, "rep_id": 7, "rep_code": "r7 ", "dealer_code": "D1", "tax_id": 5,
               "first_name": "Old", "last_name": "Client", "setup_at": ts("2000-01-01"), "born_at": ts("1950-01-01")}]
    kyc = [{"plan_kyc_id": 1, "updated_at": ts("2021-01-01"), "horizon_code": 4},
           {"plan_kyc_id": 2, "updated_at": ts("2021-01-01"), "horizon_code": 2}]
    plans = [dict(PLANS[0]), {**PLANS[0], "plan_id": 9, "plan_kyc_id": 2}]
    trades = [trade(1, 100, code=4611), trade(2, 90000, plan_id=9)]
    tables = base_tables(spark, fund_series=FUNDS, account_plan=plans, trade=trades, client=client, plan_kyc=kyc,
                         order_review=_reviews(trades))
    run = TradeSampling(tables, settings=_settings())
    assert _sample(run, "SENIOR") == [(1, 303, 1)]


def test_gate_needs_the_scope_minimum(spark):
    nine = [trade(i, 20000) for i in range(1, 10)]
    assert _run(spark, nine, gate=True).sample.where("sample_type='SUPERVISION'").count() == 0
    ten = [trade(i, 20000) for i in range(1, 11)]
    assert _run(spark, ten, gate=True).sample.where("sample_type='SUPERVISION'").count() == 3


def test_new_account_takes_first_approved_trade(spark):
    trades = [trade(1, 500, plan_id=3, traded="2026-02-02 09:00:00"), trade(2, 700, plan_id=3, traded="2026-02-03 09:00:00")]
    reviews = [review(1, 1, user_id=900), review(2, 2)]
    run = _run(spark, trades, reviews)
    assert [(r.plan_id, r.trade_id) for r in run.new_accounts.collect()] == [(3, 2)]
    first = run.new_accounts_any_approval.collect()
    assert [(r.trade_id, r.approved) for r in first] == [(1, False)]


def test_new_plan_waives_code_list_but_not_cash_funds(spark):
    trades = [trade(1, 10, code=9999, plan_id=3), trade(2, 10, code=9999, plan_id=1),
              trade(3, 10, code=9999, plan_id=3, series_id=4)]
    assert sorted(r.trade_id for r in _run(spark, trades).population.collect()) == [1]


def test_advisor_owned_clients_are_excluded_only_by_default(spark):
    advisors = [{"rep_id": 7, "rep_code": "R7", "last_name": "Rep", "trade_watch": 0, "dealer_code": "D1",
                 "branch_id": 1, "tax_id": 555},
                {"rep_id": 8, "rep_code": "R8", "last_name": "Rep", "trade_watch": 0, "dealer_code": "D1",
                 "branch_id": 1, "tax_id": None}]
    clients = [{"client_id": 1, "branch_id": 1, "rep_code": "R7", "dealer_code": "D1", "tax_id": 555,
                "last_name": "Own", "setup_at": ts("2020-01-01")},
               {"client_id": 2, "branch_id": 1, "rep_code": "R8", "dealer_code": "D1", "tax_id": None,
                "last_name": "Other", "setup_at": ts("2020-01-01")}]
    plans = [dict(PLANS[0]), {**PLANS[0], "plan_id": 5, "client_id": 2}]
    trades = [trade(1, 10), trade(2, 10, client_id=2, plan_id=5)]
    tables = base_tables(spark, advisor=advisors, client=clients, account_plan=plans, trade=trades,
                         order_review=_reviews(trades))
    default = TradeSampling(tables, settings=_settings()).population
    rolling = TradeSampling(tables, settings=_settings("rolling")).population
    assert sorted(r.trade_id for r in default.collect()) == [2]
    assert sorted(r.trade_id for r in rolling.collect()) == [1, 2]


def test_rep_specific_grant_beats_branch_wide_and_order_branch_decides(spark):
    branches = [branch(1, "M1", approvers=[grant(100, 0), grant(100, 7), grant(100, 7)]),
                branch(2, "S1", "S", head="M1", approvers=[grant(200, 0)])]
    users = [{"user_id": 100, "user_name": "Mgr", "branch_id": 1}, {"user_id": 200, "user_name": "Sub", "branch_id": 2}]
    advisors = [{"rep_id": r, "rep_code": f"R{r}", "last_name": "Rep", "trade_watch": 0, "dealer_code": "D1",
                 "branch_id": 1} for r in (7, 8)]
    clients = [{"client_id": c, "branch_id": 1, "rep_code": f"R{r}", "dealer_code": "D1", "tax_id": 9,
                "last_name": "C", "setup_at": ts("2020-01-01")} for c, r in ((1, 7), (2, 8))]
    plans = [dict(PLANS[0]), {**PLANS[0], "plan_id": 5, "client_id": 2}]
    trades = [trade(1, 10), trade(2, 10, client_id=2, plan_id=5), trade(3, 10)]
    reviews = [review(1, 1), review(2, 2), review(3, 3, branch_code="s1")]
    tables = base_tables(spark, branch_office=branches, app_user=users, advisor=advisors, client=clients,
                         account_plan=plans, trade=trades, order_review=reviews)
    approved = {r.trade_id: r.approver_rep_id for r in TradeSampling(tables, settings=_settings()).approved.collect()}
    assert approved == {1: 7, 2: 0}


def test_version_dedup_and_filter_order(spark):
    trades = [trade(1, 10), trade(2, 10)]
    reviews = [
        review(1, 1, snapshot_id=9), review(2, 1, source="ARCHIVE", snapshot_id=1),
        review(3, 1, source="ARCHIVE", snapshot_id=2),
        review(4, 2, snapshot_id=5, entered="2026-04-01 00:00:00"),
        review(5, 2, source="ARCHIVE", snapshot_id=1, entered="2025-10-15 00:00:00"),
    ]
    default = _run(spark, trades, reviews)
    assert sorted((r.order_id, r.review_id) for r in default.orders.collect()) == [(1, 3), (2, 4)]
    rolling = _run(spark, trades, reviews, name="rolling")
    assert sorted((r.order_id, r.review_id) for r in rolling.orders.collect()) == [(1, 3), (2, 5)]
    reviews[-1] = review(5, 2, source="ARCHIVE", snapshot_id=1, entered="2025-01-15 00:00:00")
    rolling_old = _run(spark, trades, reviews, name="rolling")
    assert sorted((r.order_id, r.review_id) for r in rolling_old.orders.collect()) == [(1, 3)]


def test_repeated_trade_rows_count_once(spark):
    trades = [trade(1, 20000), trade(1, 20000), trade(2, 20000)]
    run = _run(spark, trades)
    assert run.population.count() == 2
    assert run.sample.where("sample_type='SUPERVISION'").count() == 2
