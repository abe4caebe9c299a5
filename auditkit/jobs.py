"""Every job as a function of (spark, folder of tables), with default parameters.

Each reads the tables it needs from ``base`` through their declared schemas
and returns the job's result as a lazy DataFrame; nothing is collected.  The
defaults are the reporting date :data:`~auditkit.functions.periods.DEFAULT_AS_OF`
and one group request per main, office, outlet and multilevel branch.  Use the
plan modules directly for other requests, dates or rule books.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditkit.functions.periods import DEFAULT_AS_OF, Period
from auditkit.operators.scope import all_branch_requests, default_requests, resolve_scope
from auditkit.plans import approvals, profiles, quality
from auditkit.plans.batch import batch_outcomes
from auditkit.plans.blotter import trade_blotter as _trade_blotter
from auditkit.plans.blotter import trade_blotter_profiles as _blotter_profiles
from auditkit.plans.directory import approver_directory as _approver_directory
from auditkit.plans.kyc import KycSampling, KycSettings
from auditkit.plans.leverage import branch_listing_scope
from auditkit.plans.leverage import leveraged_plans as _leveraged_plans
from auditkit.plans.population import POPULATION_COLUMNS, PopulationOptions, trade_population as _population
from auditkit.plans import monetary_sample, sample_changes, suitability
from auditkit.plans import split_trades as splits
from auditkit.plans.reviews import review_escalation, review_independence
from auditkit.plans.trade_report import trade_sample_report as _trade_report
from auditkit.plans.trade_sample import TradeSampling, preset
from auditkit.plans.trade_sample import supervision_sample_unapproved as _supervision_unapproved
from auditkit.plans.worklist import branch_worklist
from auditkit.session import shared_folder
from auditkit.sources.tables import Tables


def _tables(spark: SparkSession, base: str) -> Tables:
    return Tables(spark, base)


def _sampling(spark: SparkSession, base: str, name: str = "default", **kw) -> TradeSampling:
    return TradeSampling(_tables(spark, base), settings=preset(name, DEFAULT_AS_OF, **kw))


# -- scope and approvers ---------------------------------------------------------

def branch_scope(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return resolve_scope(default_requests(t.branch_office), t.branch_office).members


def scope_errors(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return resolve_scope(all_branch_requests(t.branch_office), t.branch_office).errors


def approver_scope(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    scope = resolve_scope(default_requests(t.branch_office), t.branch_office)
    return approvals.approver_scope(t.branch_office, t.app_user, scope.members)


def approver_grants(spark: SparkSession, base: str) -> DataFrame:
    return approvals.approver_grants(_tables(spark, base).branch_office).select(
        "branch_id", "branch_code", "position", "user_id", "rep_id", "is_primary"
    )


def approver_directory(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return _approver_directory(t.branch_office, t.app_user)


# -- profiles --------------------------------------------------------------------

def advisor_owned_clients(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return profiles.advisor_owned_clients(t.client, t.advisor)


def latest_plan_kyc(spark: SparkSession, base: str) -> DataFrame:
    return profiles.latest_plan_kyc(_tables(spark, base).plan_kyc)


def client_ages(spark: SparkSession, base: str) -> DataFrame:
    return profiles.client_ages(_tables(spark, base).client, DEFAULT_AS_OF)


def client_names(spark: SparkSession, base: str) -> DataFrame:
    return profiles.client_names(_tables(spark, base).client)


def client_kyc_profile(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return profiles.client_kyc_profile(t.client, t.code_label)


def fund_asset_category(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return profiles.fund_asset_category(t.fund_series, t.code_label)


def plan_loans(spark: SparkSession, base: str) -> DataFrame:
    return profiles.plan_loans(_tables(spark, base).account_plan)


def plan_risk_profile(spark: SparkSession, base: str) -> DataFrame:
    return profiles.plan_risk_profile(_tables(spark, base).plan_kyc)


def plan_goal_profile(spark: SparkSession, base: str) -> DataFrame:
    return profiles.plan_goal_profile(_tables(spark, base).plan_kyc)


# -- populations and orders ------------------------------------------------------

def trade_population(spark: SparkSession, base: str) -> DataFrame:
    return _sampling(spark, base).population.select(*POPULATION_COLUMNS)


def trade_population_rolling(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    scope = resolve_scope(default_requests(t.branch_office), t.branch_office)
    return _population(t, scope.members, PopulationOptions.rolling(DEFAULT_AS_OF)).select(*POPULATION_COLUMNS)


ORDER_OUTPUT = ("scope_id", "order_id", "review_id", "source", "snapshot_id", "branch_code", "entered_at",
                "tier1_user_id", "tier1_primary", "tier1_action")


def order_dedup(spark: SparkSession, base: str) -> DataFrame:
    return _sampling(spark, base).orders.select(*ORDER_OUTPUT)


def order_dedup_before_filter(spark: SparkSession, base: str) -> DataFrame:
    return _sampling(spark, base, "rolling").orders.select(*ORDER_OUTPUT)


def approved_trades(spark: SparkSession, base: str) -> DataFrame:
    return _sampling(spark, base).approved.select(
        "scope_id", "trade_id", "order_id", "review_id", "source", "approver_branch_id", "approver_user_id",
        "approver_rep_id", "reviewer_name", "approval_class",
    )


def approval_source_labels(spark: SparkSession, base: str) -> DataFrame:
    run = _sampling(spark, base)
    return approvals.approval_labels(run.population, run.orders, run.grants, run.t.app_user)


# -- trade samples ---------------------------------------------------------------

def trade_rule_matches(spark: SparkSession, base: str) -> DataFrame:
    return _sampling(spark, base).rule_matches.select(
        "scope_id", "sample_type", "trade_id", "rep_code", "rule_id", "rank", "sub_rank", "gross"
    )


def new_account_initial_trades(spark: SparkSession, base: str) -> DataFrame:
    return _sampling(spark, base).new_accounts.select(
        "scope_id", "plan_id", "trade_id", "rep_code", "traded_at", "gross", "sample_type", "rule_id", "rank"
    )


def new_account_first_trades_any_approval(spark: SparkSession, base: str) -> DataFrame:
    return _sampling(spark, base).new_accounts_any_approval.select(
        "scope_id", "plan_id", "trade_id", "rep_code", "traded_at", "gross", "approved"
    )


def sample_gates(spark: SparkSession, base: str) -> DataFrame:
    return _sampling(spark, base).gates


def trade_sample(spark: SparkSession, base: str) -> DataFrame:
    return _sampling(spark, base).sample


def trade_sample_rolling(spark: SparkSession, base: str) -> DataFrame:
    return _sampling(spark, base, "rolling").sample


def trade_sample_basic(spark: SparkSession, base: str) -> DataFrame:
    return _sampling(spark, base, "basic").sample


def trade_sample_report(spark: SparkSession, base: str) -> DataFrame:
    return _trade_report(_sampling(spark, base))


def trade_sample_population(spark: SparkSession, base: str) -> DataFrame:
    return _sampling(spark, base).ranked_population.select(
        "scope_id", "sample_type", "trade_id", "rep_code", "rule_id", "rank", "sub_rank", "gross",
        F.col("sample_sequence").cast("int").alias("sample_sequence"), "gate_passed", "quota", "selected",
    )


def trade_sample_population_order(spark: SparkSession, base: str) -> DataFrame:
    return _sampling(spark, base).numbered.select(
        "scope_id", "sample_type", "rep_code", "trade_id", "rank", "sub_rank", "gross",
        F.col("sample_sequence").cast("int").alias("sample_sequence"),
    )


def supervision_sample_unapproved(spark: SparkSession, base: str) -> DataFrame:
    return _supervision_unapproved(_tables(spark, base))


def seeded_random_sample(spark: SparkSession, base: str, seed: int = 7) -> DataFrame:
    return _sampling(spark, base).seeded_random_sample(seed)


def sample_quota_report(spark: SparkSession, base: str) -> DataFrame:
    return _sampling(spark, base).quota_report()


def approval_coverage_report(spark: SparkSession, base: str) -> DataFrame:
    return _sampling(spark, base).approval_coverage()


def rule_hit_counts(spark: SparkSession, base: str) -> DataFrame:
    return _sampling(spark, base).rule_hit_counts()


def trade_blotter(spark: SparkSession, base: str) -> DataFrame:
    return _trade_blotter(_tables(spark, base), as_of=DEFAULT_AS_OF)


def trade_blotter_profiles(spark: SparkSession, base: str) -> DataFrame:
    return _blotter_profiles(_tables(spark, base), as_of=DEFAULT_AS_OF)


# -- KYC -------------------------------------------------------------------------

def _kyc(spark: SparkSession, base: str, **kw) -> KycSampling:
    return KycSampling(_tables(spark, base), settings=KycSettings(as_of=DEFAULT_AS_OF, **kw))


def kyc_material_changes(spark: SparkSession, base: str) -> DataFrame:
    return _kyc(spark, base, materialize=False).material_changes


def kyc_change_events(spark: SparkSession, base: str) -> DataFrame:
    return _kyc(spark, base, materialize=False).events.select(
        "scope_id", "audit_id", "client_id", "plan_id", "account_id", "rep_id", "branch_id", "change_at",
        "exact_age", "change_type",
    )


def kyc_branch_gate(spark: SparkSession, base: str) -> DataFrame:
    return _kyc(spark, base, materialize=False).branch_gate


def kyc_event_selection(spark: SparkSession, base: str) -> DataFrame:
    return _kyc(spark, base).selection


def kyc_change_sample(spark: SparkSession, base: str) -> DataFrame:
    return _kyc(spark, base).sample


def kyc_sample_report(spark: SparkSession, base: str) -> DataFrame:
    return _kyc(spark, base).report


def kyc_change_sample_scope_gate(spark: SparkSession, base: str) -> DataFrame:
    return _kyc(spark, base, gate_by="scope").sample.select(
        "scope_id", "branch_code", "rep_code", "client_id", "plan_id", "audit_id", "changed_at", "table_name",
        "field", "new_value", "change_at", "change_type", "sample_type", "sample_sequence",
    )


# -- leveraged plans ---------------------------------------------------------------

def leveraged_plans(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return _leveraged_plans(t, branch_listing_scope(t), DEFAULT_AS_OF)


def leveraged_plans_by_group(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    scope = resolve_scope(default_requests(t.branch_office), t.branch_office)
    return _leveraged_plans(t, scope, DEFAULT_AS_OF)


# -- batch and data checks ---------------------------------------------------------

def branch_audit_worklist(spark: SparkSession, base: str) -> DataFrame:
    return branch_worklist(_tables(spark, base))


def review_escalation_report(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    scope = resolve_scope(default_requests(t.branch_office), t.branch_office)
    return review_escalation(t.order_review, scope, Period.year_to_date(DEFAULT_AS_OF))


def trade_sample_changes(spark: SparkSession, base: str, earlier: datetime = datetime(2026, 6, 30, 12), later: datetime = DEFAULT_AS_OF) -> DataFrame:
    t, folder = _tables(spark, base), f"{shared_folder(spark)}/sample-runs-{uuid.uuid4()}"
    for as_of in (earlier, later):
        sample_changes.store_candidates(t, folder, as_of)
    return sample_changes.selection_changes(*(sample_changes.stored_candidates(spark, folder, as_of) for as_of in (earlier, later)))


def kyc_at_trade(spark: SparkSession, base: str) -> DataFrame:
    return suitability.kyc_at_trade(_tables(spark, base))


def trades_after_kyc_change(spark: SparkSession, base: str) -> DataFrame:
    return suitability.trades_after_kyc_change(_tables(spark, base))


def split_trades(spark: SparkSession, base: str) -> DataFrame:
    return splits.split_trades(_tables(spark, base))


def monetary_unit_sample(spark: SparkSession, base: str) -> DataFrame:
    return monetary_sample.monetary_unit_sample(_tables(spark, base))


def review_independence_report(spark: SparkSession, base: str) -> DataFrame:
    run = _sampling(spark, base)
    return review_independence(run.population, run.orders)


def audit_sample_batch(spark: SparkSession, base: str) -> DataFrame:
    return batch_outcomes(_tables(spark, base), as_of=DEFAULT_AS_OF)


def key_integrity_report(spark: SparkSession, base: str) -> DataFrame:
    return quality.key_integrity_report(_tables(spark, base))


def orphan_references(spark: SparkSession, base: str) -> DataFrame:
    return quality.orphan_references(_tables(spark, base))


def order_version_conflicts(spark: SparkSession, base: str) -> DataFrame:
    return quality.order_version_conflicts(_tables(spark, base).order_review)


def trades_without_review(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return quality.trades_without_review(t.trade, t.order_review, DEFAULT_AS_OF)


def client_rep_mismatch(spark: SparkSession, base: str) -> DataFrame:
    t = _tables(spark, base)
    return quality.client_rep_mismatch(t.client, t.advisor)



# -- incremental tables --------------------------------------------------------------

def _stream_paths(spark: SparkSession, job: str, source: str, *settings: str):
    """Table and checkpoint of a streaming job; other settings or a replaced source file start a new table."""
    from auditkit.streaming.jobs import StreamPaths
    from auditkit.streaming.tables import file_stamp, stream_folder

    folder = stream_folder(spark, job, source, file_stamp(spark, source), *settings)
    return StreamPaths(table=f"{folder}/table", checkpoint=f"{folder}/checkpoint")


def trade_population_incremental(spark: SparkSession, base: str) -> DataFrame:
    from auditkit.sources.tables import table_path
    from auditkit.streaming import jobs as streams
    from auditkit.streaming.tables import file_stamp

    t = _tables(spark, base)
    source = table_path(base, "trade")
    joined = ("branch_office", "client", "account_plan", "fund_series", "code_label", "advisor", "plan_kyc")
    paths = _stream_paths(spark, "trade_population", source, str(DEFAULT_AS_OF), *(file_stamp(spark, table_path(base, name)) for name in joined))
    streams.trade_population_stream(t, streams.read_stream(spark, source, "trade"), paths, DEFAULT_AS_OF)
    return streams.read_population_table(spark, paths.table)


def order_review_stream_dedup(spark: SparkSession, base: str) -> DataFrame:
    from auditkit.sources.tables import table_path
    from auditkit.streaming import jobs as streams

    source = table_path(base, "order_review")
    paths = _stream_paths(spark, "order_review_current", source)
    streams.order_review_current_stream(streams.read_stream(spark, source, "order_review"), paths)
    return streams.read_order_table(spark, paths.table)


def audit_log_stream_material(spark: SparkSession, base: str) -> DataFrame:
    from auditkit.sources.tables import table_path
    from auditkit.streaming import jobs as streams

    source = table_path(base, "audit_log")
    paths = _stream_paths(spark, "audit_material", source)
    streams.audit_material_stream(streams.read_stream(spark, source, "audit_log"), paths)
    return streams.read_audit_table(spark, paths.table)


def plan_kyc_current_upsert(spark: SparkSession, base: str) -> DataFrame:
    from auditkit.sources.tables import table_path
    from auditkit.streaming import jobs as streams

    source = table_path(base, "plan_kyc")
    paths = _stream_paths(spark, "plan_kyc_current", source)
    streams.plan_kyc_current_stream(streams.read_stream(spark, source, "plan_kyc"), paths)
    return streams.read_plan_kyc_table(spark, paths.table)
