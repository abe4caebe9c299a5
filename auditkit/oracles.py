"""Independent SQL formulations of the jobs, for checking them with DuckDB.

Each query's SQL lives beside its DataFrame code (``*_sql.py`` in
:mod:`auditkit.plans`); this module only gathers them by job name.
"""

from auditkit.plans import batch_sql as bsql
from auditkit.plans import conduct_sql as cs
from auditkit.plans import directory_sql as dsql
from auditkit.plans import kyc_sql as ks
from auditkit.plans import leverage_sql as ls
from auditkit.plans import profiles_sql as ps
from auditkit.plans import quality_sql as qs
from auditkit.plans import reviews_sql as rs
from auditkit.plans import trade_sample_sql as ts
from auditkit.plans import worklist_sql as ws

ORACLE_SQL: dict[str, str] = {
    "branch_scope": ts.BRANCH_SCOPE_SQL,
    "scope_errors": ts.SCOPE_ERRORS_SQL,
    "approver_scope": ts.APPROVER_SCOPE_SQL,
    "approver_grants": dsql.APPROVER_GRANTS_SQL,
    "approver_directory": dsql.APPROVER_DIRECTORY_SQL,
    "advisor_owned_clients": ps.ADVISOR_OWNED_CLIENTS_SQL,
    "latest_plan_kyc": ps.LATEST_PLAN_KYC_SQL,
    "client_ages": ps.CLIENT_AGES_SQL,
    "client_names": ps.CLIENT_NAMES_SQL,
    "client_kyc_profile": ps.CLIENT_KYC_PROFILE_SQL,
    "fund_asset_category": ps.FUND_ASSET_CATEGORY_SQL,
    "plan_loans": ps.PLAN_LOANS_SQL,
    "plan_risk_profile": ps.PLAN_RISK_PROFILE_SQL,
    "plan_goal_profile": ps.PLAN_GOAL_PROFILE_SQL,
    "trade_population": ts.TRADE_POPULATION_SQL,
    "trade_population_rolling": ts.TRADE_POPULATION_ROLLING_SQL,
    "order_dedup": ts.ORDER_DEDUP_SQL,
    "order_dedup_before_filter": ts.ORDER_DEDUP_BEFORE_FILTER_SQL,
    "approved_trades": ts.APPROVED_TRADES_SQL,
    "approval_source_labels": ts.APPROVAL_SOURCE_LABELS_SQL,
    "trade_rule_matches": ts.TRADE_RULE_MATCHES_SQL,
    "new_account_initial_trades": ts.NEW_ACCOUNT_INITIAL_TRADES_SQL,
    "new_account_first_trades_any_approval": ts.NEW_ACCOUNT_FIRST_TRADES_ANY_APPROVAL_SQL,
    "sample_gates": ts.SAMPLE_GATES_SQL,
    "trade_sample": ts.TRADE_SAMPLE_SQL,
    "trade_sample_rolling": ts.TRADE_SAMPLE_ROLLING_SQL,
    "trade_sample_basic": ts.TRADE_SAMPLE_BASIC_SQL,
    "trade_sample_population": ts.TRADE_SAMPLE_POPULATION_SQL,
    "trade_sample_population_order": ts.TRADE_SAMPLE_POPULATION_ORDER_SQL,
    "supervision_sample_unapproved": ts.SUPERVISION_SAMPLE_UNAPPROVED_SQL,
    "sample_quota_report": ts.SAMPLE_QUOTA_REPORT_SQL,
    "approval_coverage_report": ts.APPROVAL_COVERAGE_REPORT_SQL,
    "rule_hit_counts": ts.RULE_HIT_COUNTS_SQL,
    "trade_blotter": ts.TRADE_BLOTTER_SQL,
    "trade_blotter_profiles": cs.TRADE_BLOTTER_PROFILES_SQL,
    "kyc_material_changes": ks.KYC_MATERIAL_CHANGES_SQL,
    "kyc_change_events": ks.KYC_CHANGE_EVENTS_SQL,
    "kyc_branch_gate": ks.KYC_BRANCH_GATE_SQL,
    "kyc_event_selection": ks.KYC_EVENT_SELECTION_SQL,
    "kyc_change_sample": ks.KYC_CHANGE_SAMPLE_SQL,
    "kyc_change_sample_scope_gate": ks.KYC_CHANGE_SAMPLE_SCOPE_GATE_SQL,
    "kyc_sample_report": ks.KYC_SAMPLE_REPORT_SQL,
    "leveraged_plans": ls.LEVERAGED_PLANS_SQL,
    "leveraged_plans_by_group": ls.LEVERAGED_PLANS_BY_GROUP_SQL,
    "branch_audit_worklist": ws.BRANCH_AUDIT_WORKLIST_SQL,
    "review_escalation_report": rs.REVIEW_ESCALATION_REPORT_SQL,
    "trade_sample_changes": cs.TRADE_SAMPLE_CHANGES_SQL,
    "kyc_at_trade": cs.KYC_AT_TRADE_SQL,
    "trades_after_kyc_change": cs.TRADES_AFTER_KYC_CHANGE_SQL,
    "split_trades": cs.SPLIT_TRADES_SQL,
    "monetary_unit_sample": cs.MONETARY_UNIT_SAMPLE_SQL,
    "review_independence_report": cs.REVIEW_INDEPENDENCE_REPORT_SQL,
    "key_integrity_report": qs.KEY_INTEGRITY_REPORT_SQL,
    "orphan_references": qs.ORPHAN_REFERENCES_SQL,
    "order_version_conflicts": qs.ORDER_VERSION_CONFLICTS_SQL,
    "trades_without_review": qs.TRADES_WITHOUT_REVIEW_SQL,
    "client_rep_mismatch": qs.CLIENT_REP_MISMATCH_SQL,
    "audit_sample_batch": bsql.AUDIT_SAMPLE_BATCH_SQL,
}
