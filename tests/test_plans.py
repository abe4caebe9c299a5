"""Physical plan checks: no Python UDFs, no Cartesian products, literal top-k limits, pushed-down filters."""

import os

import pytest

from auditkit import jobs
from auditkit.plans.trade_sample import TradeSampling, preset
from auditkit.sources.tables import Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("name", ["trade_sample", "trade_blotter", "kyc_change_sample", "leveraged_plans",
                                  "rule_hit_counts", "trade_sample_population"])
def test_no_python_and_no_cartesian(spark, base, name):
    plan = _plan(getattr(jobs, name)(spark, base))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} uses {bad}"


def test_quota_cut_is_pushed_before_the_shuffle(spark, base):
    # Computed in one go, so the plan reaches from the tables to the sample.
    sample = TradeSampling(Tables(spark, base), settings=preset(materialize=False)).sample
    plan = sample._jdf.queryExecution().sparkPlan().toString().splitlines()
    assert any("WindowGroupLimit" in line and "rep_code" in line for line in plan)
    for table in ("trade.parquet", "order_review.parquet"):
        scans = [line for line in plan if table in line]
        assert scans and all("PushedFilters: [IsNotNull" in line for line in scans)


def test_trade_scan_prunes_columns_and_pushes_the_period(spark, base):
    plan = _plan(jobs.trade_population(spark, base))
    scan = [line for line in plan.splitlines() if "trade.parquet" in line][0]
    assert "PushedFilters" in scan and "traded_at" in scan
    assert "commission_pct" not in scan and "settled_at" not in scan
