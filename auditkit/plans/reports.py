"""Written reports: every listing that auditors work from, put in place together.

Each run of :func:`write_reports` is a new version of the output folder.  It
appears when all its tables are complete, with the rows of that run alone, so a
scope that no longer has rows leaves none behind.  Data checks are written
first, and requests that can't be resolved are listed beside the reports.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from auditkit.functions.periods import DEFAULT_AS_OF
from auditkit.operators.scope import default_requests, individual_requests, resolve_scope
from auditkit.plans.approvals import approver_grants
from auditkit.plans.blotter import trade_blotter, trade_blotter_profiles
from auditkit.plans.directory import approver_directory
from auditkit.plans.kyc import KycSampling, KycSettings
from auditkit.plans.leverage import leveraged_plans
from auditkit.plans.profiles import plan_loans
from auditkit.plans.quality import key_integrity_report
from auditkit.plans.trade_sample import TradeSampling, preset
from auditkit.plans.worklist import ORDER as WORKLIST_ORDER
from auditkit.plans.worklist import branch_worklist
from auditkit.sources.sinks import Result, read_table, versions, write_version
from auditkit.sources.tables import Tables

SCOPE = ("scope_id",)
SAMPLE_ORDER = ("scope_id", "sample_type", "rep_code", "sample_sequence")
KYC_ORDER = ("scope_id", "rep_code", "sample_sequence", "audit_id", "field")


@dataclass(frozen=True)
class Report:
    """How a report is built from (tables, requests, reporting date), and how its rows are laid out."""

    build: Callable[[Tables, DataFrame, datetime], DataFrame]
    order_by: tuple[str, ...]
    partition_by: tuple[str, ...] = SCOPE


def _sample(name: str) -> Callable[[Tables, DataFrame, datetime], DataFrame]:
    return lambda t, requests, as_of: TradeSampling(t, requests, preset(name, as_of)).sample


#: The reports by name, in the order in which they are written.
REPORTS: dict[str, Report] = {
    "key_integrity_report": Report(lambda t, requests, as_of: key_integrity_report(t), ("table_name",), ()),
    "request_errors": Report(lambda t, requests, as_of: resolve_scope(requests, t.branch_office).errors, SCOPE, ()),
    "trade_sample": Report(_sample("default"), SAMPLE_ORDER),
    "trade_sample_rolling": Report(_sample("rolling"), SAMPLE_ORDER),
    "trade_sample_basic": Report(_sample("basic"), SAMPLE_ORDER),
    "trade_blotter": Report(lambda t, requests, as_of: trade_blotter(t, requests, as_of), ("scope_id", "traded_at", "trade_id")),
    "trade_blotter_profiles": Report(lambda t, requests, as_of: trade_blotter_profiles(t, requests, as_of), ("scope_id", "traded_at", "trade_id")),
    "kyc_change_sample": Report(lambda t, requests, as_of: KycSampling(t, requests, KycSettings(as_of=as_of)).sample, KYC_ORDER),
    "kyc_sample_report": Report(lambda t, requests, as_of: KycSampling(t, requests, KycSettings(as_of=as_of)).report, KYC_ORDER),
    "leveraged_plans": Report(
        lambda t, requests, as_of: leveraged_plans(t, resolve_scope(individual_requests(requests), t.branch_office), as_of),
        ("scope_id", "branch_code", "rep_code", "plan_id")),
    "branch_audit_worklist": Report(lambda t, requests, as_of: branch_worklist(t, requests, as_of), WORKLIST_ORDER),
    "approver_directory": Report(lambda t, requests, as_of: approver_directory(t.branch_office, t.app_user), ("branch_code", "branch_type"), ()),
    "approver_grants": Report(lambda t, requests, as_of: approver_grants(t.branch_office), ("branch_id", "position"), ()),
    "plan_loans": Report(lambda t, requests, as_of: plan_loans(t.account_plan), ("plan_id", "position"), ()),
}


def write_reports(t: Tables, folder: str, names: Iterable[str] | None = None, requests: DataFrame | None = None,
                  as_of: datetime = DEFAULT_AS_OF) -> str:
    """Write the named reports, or all, as the newest version in ``folder``; returns the version's folder."""
    reqs = requests if requests is not None else default_requests(t.branch_office)
    chosen = set(REPORTS if names is None else names) | {"request_errors"}
    unknown = chosen - set(REPORTS)
    if unknown:
        raise ValueError(f"no such reports: {sorted(unknown)}")

    def result(report: Report) -> Callable[[], Result]:
        return lambda: Result(report.build(t, reqs, as_of), report.order_by, report.partition_by)

    return write_version(t.spark, folder, ((name, result(report)) for name, report in REPORTS.items() if name in chosen))


def read_report(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A report of the newest version in ``folder``."""
    return read_table(spark, f"{versions(spark, folder)[-1]}/{name}")
