"""Reports on trades with results worked out by hand.  Every row is made up for the test."""

from fixtures import base_tables, review, trade, ts

from auditkit.plans.approvals import approval_labels
from auditkit.plans.blotter import trade_blotter
from auditkit.plans.trade_report import REPORT_COLUMNS, trade_sample_report
from auditkit.plans.trade_sample import TradeSampling, supervision_sample_unapproved


def test_the_report_has_the_detail_of_each_selected_trade(spark):
    reviews = [review(n, n) | {"tier1_at": ts("2026-03-02"), "tier2_action": "CONFIRMED", "tier2_at": ts("2026-03-03"), "amount": 5.0}
               for n in range(1, 11)]
    kyc = [{"plan_kyc_id": 1, "updated_at": ts("2021-01-01"), "horizon_code": 4, "risk_mix": [{"code": "10", "percent": 100}],
            "goal_mix": [{"code": "G", "percent": 100}]}]
    trades = [trade(n, 20000 + n, wire=None) for n in range(1, 11)]
    run = TradeSampling(base_tables(spark, trade=trades + trades[:1], order_review=reviews + reviews, plan_kyc=kyc))
    report = trade_sample_report(run)
    assert report.columns == list(REPORT_COLUMNS)
    rows = report.collect()
    assert {(r.sample_type, r.trade_id) for r in rows} == {(r.sample_type, r.trade_id) for r in run.sample.collect()}
    assert len(rows) == run.sample.count()
    row = next(r for r in rows if r.trade_id == 10 and r.sample_type == "SUPERVISION")
    expected = {
        "sample_sequence": 1, "requested_branch_code": "M1", "branch_manager": "Manager", "client_name": "Client, Ann",
        "plan_type": "Plan 1", "rep_name": "Seven Rep", "fund_code": "F1", "asset_category": "EQ", "product_risk": "Risk 40",
        "transaction_type": "Trade 2111", "time_horizon": "Long", "risk_low": 100, "risk_high": None, "obj_growth": 100,
        "obj_medium": 0, "channel": "D", "gross": 20010.0, "net": 1.0, "order_amount": 5.0, "reviewer_name": "Manager One",
        "approver_branch_code": "M1", "branch_review_action": "APPROVED", "branch_review_at": ts("2026-03-02"),
        "head_office_review_action": "CONFIRMED", "head_office_review_at": ts("2026-03-03"),
    }
    assert {name: row[name] for name in expected} == expected


def test_approval_labels_and_coverage(spark):
    trades = [trade(n, 10) for n in range(1, 6)]
    reviews = [review(1, 1), review(2, 2, user_id=900), review(3, 3, user_id=555), review(4, 4, primary=0)]
    run = TradeSampling(base_tables(spark, trade=trades, order_review=reviews))
    labels = approval_labels(run.population, run.orders, run.grants, run.t.app_user).collect()
    assert {r.trade_id: r.approval_source for r in labels} == {1: "BRANCH_MANAGER", 2: "HEAD_OFFICE", 3: "NO_MATCH", 4: "NO_MATCH"}
    assert tuple(run.approval_coverage().first())[1:] == (5, 4, 3, 1)


def test_quotas_with_and_without_enough_candidates(spark):
    def supervision(count):
        trades = [trade(n, 20000) for n in range(count)]
        run = TradeSampling(base_tables(spark, trade=trades, order_review=[review(n, n) for n in range(count)]))
        return [tuple(r)[2:] for r in run.quota_report().where("sample_type = 'SUPERVISION'").collect()]

    assert supervision(9) == [("R7", 9, 0, 3, False)]
    assert supervision(10) == [("R7", 10, 3, 3, True)]


def test_supervision_without_reviews(spark):
    t = base_tables(spark, trade=[trade(n, 20000 + n) for n in range(1, 11)])
    assert sorted((r.sample_sequence, r.trade_id) for r in supervision_sample_unapproved(t).collect()) == [(1, 10), (2, 9), (3, 8)]


def test_blotter_row_of_a_direct_trade(spark):
    trades = [trade(1, 10, wire=None), trade(2, 10) | {"entry_user_id": 100}, trade(3, 10, traded="2025-01-01 00:00:00")]
    rows = {r.trade_id: r for r in trade_blotter(base_tables(spark, trade=trades)).collect()}
    assert sorted(rows) == [1, 2]
    one, two = rows[1], rows[2]
    assert (one.channel, one.transaction_type, one.product_risk, one.asset_category) == ("D", "Trade 2111", "Risk 40", "EQ")
    assert (one.batch_entry, one.entry_user, two.channel, two.batch_entry, two.entry_user) == (True, "Batch User", "W", False, "Manager One")
