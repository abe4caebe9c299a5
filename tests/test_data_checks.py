"""Data checks with results worked out by hand.  Every row is made up for the test."""

from fixtures import base_tables, frame, review, trade

from auditkit.plans import quality


def test_key_problems(spark):
    rows = [{"client_id": 1}, {"client_id": 1}, {"client_id": 1, "status": "A"}, {"client_id": None}, {"client_id": None}, {"client_id": 2}]
    clients = frame(spark, "client", rows)
    assert tuple(quality.key_report(clients, "client", ("client_id",)).first()) == ("client", 6, 2, 2, 1)
    assert tuple(quality.key_report(clients.limit(0), "client", ("client_id",)).first()) == ("client", 0, 0, 0, 0)


def test_references_that_match_nothing(spark):
    t = base_tables(spark, trade=[trade(1, 10), trade(2, 10, client_id=5), trade(3, 10, client_id=5), trade(4, 10, client_id=None)],
                    order_review=[review(1, 1)])
    found = {r.source: (r.rows_checked, r.orphan_rows, r.orphan_values) for r in quality.orphan_references(t).collect()}
    assert found["trade.client_id"] == (3, 2, 1)
    assert found["trade.order_id"] == (4, 3, 3)
    assert found["order_review.order_id"] == (1, 0, 0)
    assert found["audit_log.client_id"] == (0, 0, 0)


def test_orders_with_competing_versions(spark):
    reviews = [review(1, 1), review(2, 1, user_id=900, source="archive ", branch_code="M2"), review(1, 1),
               review(3, 2), review(3, 2), review(4, None), review(5, None)]
    found = quality.order_version_conflicts(frame(spark, "order_review", reviews)).collect()
    assert {r.order_id: tuple(r)[1:] for r in found} == {1: (1, 1, 2, 2, True), None: (2, 0, 1, 1, False)}


def test_trades_whose_order_was_never_reviewed(spark):
    trades = [trade(1, 10), trade(2, 20), trade(2, 20), trade(3, 30, traded="2025-12-31 23:59:59"), trade(4, 40) | {"order_id": None}]
    found = quality.trades_without_review(frame(spark, "trade", trades), frame(spark, "order_review", [review(1, 1), review(2, None)]))
    assert [(r.trade_id, r.gross) for r in found.collect()] == [(2, 20.0)]


def test_clients_whose_representative_is_unclear(spark):
    t = base_tables(spark, client=[
        {"client_id": 1, "rep_code": "r7 ", "rep_id": 7}, {"client_id": 2, "rep_code": " ", "rep_id": 7},
        {"client_id": 3, "rep_code": "R8", "rep_id": 7}, {"client_id": 4, "rep_code": "R7", "rep_id": 8},
        {"client_id": 5, "rep_code": "R7"}, {"client_id": 6}])
    found = {r.client_id: r.reason for r in quality.client_rep_mismatch(t.client, t.advisor).collect()}
    assert found == {2: "no_rep_code", 3: "unknown_rep_code", 4: "id_mismatch", 5: "no_rep_id", 6: "no_rep_code"}
