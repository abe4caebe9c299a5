"""Hand-built cases of the worklist and of the review report.  Every row is made up for the test."""

from fixtures import base_tables, review, trade, ts

from auditkit.functions.periods import DEFAULT_AS_OF, Period
from auditkit.operators.scope import default_requests, resolve_scope
from auditkit.plans.reviews import review_escalation
from auditkit.plans.worklist import branch_worklist


def test_review_outcomes_and_durations(spark):
    def order(n, hours=None, **more):
        done = ts(f"2026-03-01 {10 + hours}:30:00") if hours is not None else None
        return review(n, n) | {"tier1_at": done} | more

    rows = [order(1, 0), order(2, 1, tier1_action=" pending "), order(3, 4, tier1_action=None, tier2_action="Rejected", tier2_user_id=900),
            order(4, tier1_user_id=None), order(5, 5, tier1_action="REJECTED", tier2_action="escalated", tier2_user_id=900, tier2_at=ts("2026-03-01 14:30:00"))]
    t = base_tables(spark, order_review=rows + rows[:1])
    scope = resolve_scope(default_requests(t.branch_office), t.branch_office)
    found = review_escalation(t.order_review, scope, Period.year_to_date(DEFAULT_AS_OF)).collect()
    assert [tuple(r)[3:] for r in found] == [(5, 1, 1, 2, 2, 1, 3.0, -1.0)]
    none = review_escalation(t.order_review.limit(0), scope, Period.year_to_date(DEFAULT_AS_OF)).collect()
    assert [tuple(r)[3:] for r in none] == [(0, 0, 0, 0, 0, 0, None, None)]


def test_a_trade_with_two_reasons_is_one_item(spark):
    new_plan = {"plan_id": 1, "client_id": 1, "plan_code": 1, "status": "A", "setup_at": ts("2026-02-01"),
                "updated_at": ts("2026-02-01"), "plan_kyc_id": 1}
    plans = [new_plan | {"plan_id": p} for p in range(1, 13)]
    trades = [trade(n, 20000 + n, plan_id=n) for n in range(1, 13)]
    t = base_tables(spark, account_plan=plans, trade=trades, order_review=[review(n, n) for n in range(1, 13)])
    items = {r.item_id: r for r in branch_worklist(t).collect()}
    assert sorted(items) == [10, 11, 12]
    assert "NEW_ACCOUNT" in items[12].reasons and "SUPERVISION" in items[12].reasons
    assert items[12].item_type == "TRADE" and items[12].item_at == ts("2026-03-01 10:00:00")
