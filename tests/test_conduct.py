"""Suitability, split trades, monetary units, independence and sample changes, worked out by hand.  Every row is made up for the test."""

import random
from collections import Counter
from datetime import datetime, timedelta

from fixtures import base_tables, review, trade, ts

from auditkit.operators.timeline import microseconds, with_versions
from auditkit.plans.monetary_sample import monetary_unit_sample
from auditkit.plans.reviews import review_independence
from auditkit.plans.sample_changes import selection_changes, store_candidates, stored_candidates
from auditkit.plans.split_trades import find_episodes, split_trades
from auditkit.plans.suitability import kyc_at_trade, trades_after_kyc_change
from auditkit.plans.trade_sample import TradeSampling


def test_versions_in_force_over_long_histories(spark):
    rng = random.Random(1)
    start = datetime(2024, 11, 3, 7)
    moment = lambda: start + timedelta(hours=rng.randrange(8000))
    versions = sorted({(rng.choice([1, 1, 1, 2]), moment()) for _ in range(60)} | {(3, datetime(2030, 1, 1))})
    rows = [(i, rng.choice([1, 1, 2, 3, 4, None]), moment()) for i in range(500)] + [(1000 + i, k, at) for i, (k, at) in enumerate(versions)]
    joined = with_versions(spark.createDataFrame(rows, "id long, k int, at timestamp_ntz"),
                           spark.createDataFrame([(k, at, i) for i, (k, at) in enumerate(versions)], "k int, since timestamp_ntz, number int"), "k", "at", "since")
    found = {r.id: (r.current and (r.current.since, r.current.number), r.next_at) for r in joined.collect()}
    wanted = {}
    for i, key, at in rows:
        held = [(since, n) for n, (k, since) in enumerate(versions) if k == key and since <= at]
        wanted[i] = (max(held, default=None), min((since for k, since in versions if k == key and since > at), default=None))
    assert found == wanted


def test_microseconds_before_and_after_1970(spark):
    moments = [datetime(1969, 12, 31, 23, 59, 59, 999999), datetime(1970, 1, 2), datetime(2026, 9, 30, 12, 0, 0, 5)]
    rows = spark.createDataFrame([(m,) for m in moments], "at timestamp_ntz").select(microseconds("at")).collect()
    assert [r[0] for r in rows] == [(m - datetime(1970, 1, 1)) // timedelta(microseconds=1) for m in moments]


def test_the_profile_at_a_trade_is_not_the_one_of_today(spark):
    mix = lambda code, percent: [{"code": code, "percent": percent}]
    kyc = [{"plan_kyc_id": 1, "updated_at": ts("2026-02-01"), "horizon_code": 1, "risk_mix": mix("10", 100)},
           {"plan_kyc_id": 1, "updated_at": ts("2026-02-01"), "horizon_code": 2, "risk_mix": mix("10 ", 40), "goal_mix": mix("g", 5)},
           {"plan_kyc_id": 1, "updated_at": ts("2026-02-01"), "horizon_code": 2, "risk_mix": mix("10", 60)},
           {"plan_kyc_id": 1, "updated_at": ts("2026-05-01"), "horizon_code": 4}, {"plan_kyc_id": 1, "updated_at": None, "horizon_code": 9}]
    trades = [trade(1, 10, traded="2026-01-31 10:00:00"), trade(2, 10, traded="2026-02-01 00:00:00"), trade(3, 10, traded="2026-07-01 10:00:00")]
    rows = {r.trade_id: r for r in kyc_at_trade(base_tables(spark, plan_kyc=kyc, trade=trades)).collect()}
    assert [(rows[i].kyc_at, rows[i].next_kyc_at, rows[i].horizon_code, rows[i].current_horizon_code, rows[i].risk_low, rows[i].obj_growth) for i in (1, 2, 3)] == [
        (None, ts("2026-02-01"), None, 4, None, None), (ts("2026-02-01"), ts("2026-05-01"), 2, 4, 60, 5), (ts("2026-05-01"), None, 4, 4, None, None)]


def test_trades_in_the_thirty_days_after_a_change(spark):
    change = {"audit_id": 5, "client_id": 1, "plan_id": None, "changed_at": ts("2026-03-01 12:00:00"), "activity": "U", "table_name": "KYC", "field": " salary",
              "new_value": "9", "login": "x"}
    audit = [change, change, change | {"field": "Goal"}, change | {"audit_id": 6, "plan_id": 2}]
    trades = [trade(1, 10, traded="2026-03-01 11:59:59"), trade(2, 10, traded="2026-03-01 12:00:00"), trade(3, 10, traded="2026-03-31 11:59:59"),
              trade(4, 10, traded="2026-03-31 12:00:00")]
    rows = trades_after_kyc_change(base_tables(spark, audit_log=audit, trade=trades + trades)).collect()
    assert sorted((r.audit_id, r.trade_id, r.days_after, tuple(r.fields)) for r in rows) == [(5, 2, 0, ("GOAL", "SALARY")), (5, 3, 29, ("GOAL", "SALARY"))]


def test_small_trades_reach_the_threshold_together(spark):
    trades = [trade(1, 4000, traded="2026-03-01 10:00:00"), trade(2, 3000, traded="2026-03-05 10:00:00"), trade(3, 3000, traded="2026-03-08 09:59:59"),
              trade(4, 9999.99, traded="2026-03-15 09:59:58"), trade(5, 20000, traded="2026-03-15 10:00:00"), trade(6, 9999, code=7111, traded="2026-03-08 10:00:00"),
              trade(7, 5000, traded="2026-05-01 10:00:00"), trade(8, 4999.99, traded="2026-05-01 10:00:00"), trade(9, 5000, traded="2026-05-08 10:00:00")]
    rows = {r.trade_id: (r.episode_from, r.episode_to, r.episode_trades, r.episode_total) for r in split_trades(base_tables(spark, trade=trades)).collect()}
    whole = (ts("2026-03-01 10:00:00"), ts("2026-03-15 09:59:58"), 4, 19999.99)
    assert rows == {1: whole, 2: whole, 3: whole, 4: whole}


def test_episodes_equal_those_found_trade_by_trade(spark):
    rng = random.Random(2)
    day, window = 86_400_000_000, 7 * 86_400_000_000
    rows = sorted((i % 3, rng.randrange(400) * day // 2, rng.choice([1, 2, 4])) for i in range(260))
    from decimal import Decimal

    small = spark.createDataFrame([("s", c, "BUY", i, at, Decimal(v)) for i, (c, at, v) in enumerate(rows)],
                                  "scope_id string, client_id long, trade_kind string, trade_id long, _at long, _amount decimal(18,2)")
    found = {r.trade_id: (r.client_id, r._episode) for r in find_episodes(small, 8, 7).collect()}
    windows = [{j for j, (d, then, _) in enumerate(rows) if d == c and at - window < then <= at} for c, at, _ in rows]
    hits = [w for w in windows if sum(rows[j][2] for j in w) >= 8]
    merged = []
    for hit in hits:
        near = [m for m in merged if m & hit]
        merged = [m for m in merged if not m & hit] + [hit.union(*near)]
    assert len(merged) > 5 and sorted(map(sorted, merged)) == sorted(sorted(i for i in found if found[i] == e) for e in set(found.values()))


def test_every_dollar_has_the_same_chance(spark):
    rng = random.Random(3)
    amounts = {n: rng.choice([0, 0.01, 19.99, 2500, -800.5, 1e7]) for n in range(1, 400)}
    t = base_tables(spark, trade=[trade(n * 1000, gross) for n, gross in amounts.items()])
    for size, start in ((25, 0.5), (7, 0), (40, 0.99)):
        found = {r.trade_id: (r.hits, r.sampling_interval) for r in monetary_unit_sample(t, size=size, start=start).collect()}
        cents = {n * 1000: round(abs(gross) * 100) for n, gross in amounts.items()}
        total, upto, wanted = sum(cents.values()), 0, Counter()
        for n, amount in cents.items():
            wanted[n] = sum(upto * size * 100 <= (100 * i + round(100 * start)) * total < (upto + amount) * size * 100 for i in range(size))
            upto += amount
        assert {n: h for n, (h, _) in found.items()} == {n: h for n, h in wanted.items() if h}
        assert sum(h for h, _ in found.values()) == size and {i for _, i in found.values()} == {total / (100 * size)}
    assert monetary_unit_sample(base_tables(spark, trade=[trade(1, 0)])).count() == 0


def test_reviews_by_the_person_who_entered_the_trade(spark):
    trades = [trade(n, 10) | {"entry_user_id": user} for n, user in ((1, 100), (2, 900), (3, 0), (4, None), (5, 7), (6, 8))]
    tiers = {1: (100, None), 2: (100, 900), 3: (0, 0), 4: (None, None), 5: (100, 100), 6: (100, 900)}
    run = TradeSampling(base_tables(spark, trade=trades, order_review=[review(n, n, user_id=one) | {"tier2_user_id": two} for n, (one, two) in tiers.items()]))
    rows = review_independence(run.population, run.orders).collect()
    assert sorted((r.trade_id, r.entry_is_tier1, r.entry_is_tier2, r.same_reviewer) for r in rows) == [
        (1, True, False, False), (2, False, True, False), (5, False, False, True)]


def test_changes_between_stored_runs(spark, scratch):
    spring, summer = datetime(2026, 4, 1), datetime(2026, 8, 1)
    trades = [trade(n, 20000 + n, traded="2026-03-01 10:00:00") for n in range(1, 11)] + [trade(99, 50000, traded="2026-06-01 10:00:00")]
    t = base_tables(spark, trade=trades, order_review=[review(r["trade_id"], r["trade_id"], entered=f"{r['traded_at']}") for r in trades])
    for as_of in (spring, summer):
        store_candidates(t, scratch, as_of)
    earlier, later = (stored_candidates(spark, scratch, as_of) for as_of in (spring, summer))
    rows = sorted((r.trade_id, r.change, r.reason, r.earlier_sequence, r.later_sequence) for r in selection_changes(earlier, later).where("sample_type = 'SUPERVISION'").collect())
    assert rows == [(8, "DROPPED", "QUOTA", 3, 4), (9, "CHANGED", "SEQUENCE", 2, 3), (10, "CHANGED", "SEQUENCE", 1, 2), (99, "ADDED", "NOT_CANDIDATE", None, 1)]
    back = {(r.trade_id, r.change) for r in selection_changes(later, earlier).where("sample_type = 'SUPERVISION'").collect()}
    assert back == {(8, "ADDED"), (9, "CHANGED"), (10, "CHANGED"), (99, "DROPPED")}
    assert selection_changes(later, later).count() == 0
    before = sorted(map(tuple, earlier.collect()), key=repr)
    store_candidates(t, scratch, summer)
    assert sorted(map(tuple, stored_candidates(spark, scratch, spring).collect()), key=repr) == before
