"""Laws of the samples on the bundled tables."""

import os

from compare import same_rows

import pytest
from pyspark.sql import functions as F

from auditkit.operators.rules import DEFAULT_RULES, best_rules, best_rules_by_join, rule_book_frame
from auditkit.operators.scope import default_requests
from auditkit.plans.kyc import KycSampling
from auditkit.plans.trade_sample import TradeSampling, preset
from auditkit.sources.tables import Tables


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return Tables(spark, os.path.join(data_dir, "sf0.01"))


@pytest.fixture(scope="module")
def run(tables):
    return TradeSampling(tables, settings=preset("default"))


def test_no_quota_exceeded_and_sequences_run_from_one(run):
    per_group = run.sample.groupBy("scope_id", "sample_type", "rep_code").agg(
        F.count("*").alias("n"), F.max("sample_sequence").alias("top"), F.min("sample_sequence").alias("low")
    ).collect()
    for r in per_group:
        assert r.n == r.top and r.low == 1
        assert r.n <= (3 if r.sample_type == "SUPERVISION" else 1)


def test_selected_rows_equal_the_sample(run):
    selected = run.ranked_population.where("selected").select("scope_id", "sample_type", "trade_id")
    sample = run.sample.select("scope_id", "sample_type", "trade_id")
    assert same_rows(selected, sample)


def test_many_requests_equal_union_of_single_requests(spark, tables, run):
    reqs = default_requests(tables.branch_office).orderBy("scope_id").collect()[:6]
    singles = []
    for r in reqs:
        one = spark.createDataFrame([tuple(r)], "scope_id string, branch_code string, individual string")
        singles += [tuple(x) for x in TradeSampling(tables, one, preset("default")).sample.collect()]
    ids = [r.scope_id for r in reqs]
    together = [tuple(x) for x in run.sample.where(F.col("scope_id").isin(ids)).collect()]
    assert sorted(together, key=repr) == sorted(singles, key=repr)
    assert together


def test_partition_count_does_not_matter(spark, tables, run):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        other = TradeSampling(tables, settings=preset("default")).sample
        assert same_rows(other, run.sample)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_compiled_rules_agree_with_joined_rules(spark, run):
    cols = ["scope_id", "trade_id", "trade_code", "risk_code", "plan_code", "gross", "age", "horizon_code",
            "channel", "trade_watch"]
    approved = run.approved.select(*cols)
    compiled = best_rules(approved, DEFAULT_RULES).select("scope_id", "trade_id", "sample_type", "rule_id")
    joined = best_rules_by_join(approved, rule_book_frame(spark, DEFAULT_RULES)).select(
        "scope_id", "trade_id", "sample_type", "rule_id")
    assert same_rows(compiled, joined)


def test_kyc_sample_respects_cohort_quotas(tables):
    sel = KycSampling(tables).selection
    counts = sel.groupBy("scope_id", "cohort", "rep_id").count().where("count > 1").count()
    assert counts == 0


def test_seeded_sample_is_reproducible_and_sized(run):
    a = run.seeded_random_sample(seed=11)
    b = run.seeded_random_sample(seed=11)
    assert same_rows(a, b)
    sizes = a.groupBy("scope_id", "sample_type", "rep_code").count()
    pop = run.ranked_population.where("gate_passed").groupBy("scope_id", "sample_type", "rep_code").agg(
        F.count("*").alias("n"), F.first("quota").alias("quota"))
    joined = pop.join(sizes, ["scope_id", "sample_type", "rep_code"], "left").collect()
    for r in joined:
        assert (r["count"] or 0) == min(r.n, r.quota)
