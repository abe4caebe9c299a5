"""KYC change samples: the latest know-your-client changes per representative.

The chain, for every requested scope in one job::

    audit log of the period -> material field changes of in-scope clients
      -> change events (field rows collapsed by audit id and owner)
      -> gate: branches with enough events (or whole scopes)
      -> newest regular and newest senior (70+) event per rep
      -> every material field row of the chosen events

Scale notes: the audit log is filtered (period, material fields and tables)
in the scan's stage before it meets the client table in one shuffle join on
client_id.  The dedup of repeated rows and the event collapse both group by
keys that include client_id, which that join's partitioning already
satisfies.  The per-rep selection is a top-1 window with a literal bound
(partial limit before the shuffle).  The chosen events are few, so the
expansion join is planned from runtime sizes by adaptive execution.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditkit.functions import people
from auditkit.functions.codes import code_key, is_blank
from auditkit.functions.periods import DEFAULT_AS_OF, Period
from auditkit.operators import lookups, sampling
from auditkit.operators.ranking import top_k
from auditkit.operators.scope import Scope, default_requests, resolve_scope
from auditkit.session import materialize
from auditkit.sources.tables import Tables

# Audited tables whose changes count as KYC changes.
KYC_TABLES = (
    "KYC_PLN", "PLN_COLLATERAL", "IVR", "CET_EFT", "PLN_BENE", "PLN", "IVR_MKTG", "CET_ADR", "CET_FOREIGN_TAX",
    "KYC", "CET_PHN", "CET_FOREIGN_TAX_STATUS",
)

NEW_CLIENT, NEW_PLAN, KYC_UPDATE = "New Client", "New Plan", "KYC Update"
REGULAR, SENIOR = "regular", "senior"
KYC_SAMPLE = "KYC"
SENIOR_UPDATE = "KYC Update Senior 70+"
SENIOR_NEW = "New Plan/Client Senior 70+"
SENIOR_AGE = 70

AUDIT_COLUMNS = (
    "audit_id", "client_id", "plan_id", "account_id", "user_id", "changed_at", "activity", "table_name", "field",
    "old_value", "new_value",
)
EVENT_KEYS = ("scope_id", "audit_id", "client_id", "plan_id", "account_id", "rep_id", "branch_id")


def material_change(field: str = "field", table_name: str = "table_name", new_value: str = "new_value") -> Column:
    """True for a material KYC field change.

    New value present and not blank; field named, not the user id field, and
    containing neither ``_DT`` (a literal underscore) nor ``DATE``; table one
    of :data:`KYC_TABLES`.  Names compare case-insensitively.
    """
    f = F.upper(F.trim(F.col(field)))
    return (
        F.col(new_value).isNotNull()
        & ~is_blank(new_value)
        & F.col(field).isNotNull()
        & (f != F.lit("USER_SYSID"))
        & ~f.contains("_DT")
        & ~f.contains("DATE")
        & code_key(table_name).isin(list(KYC_TABLES))
    )


@dataclass(frozen=True)
class KycSettings:
    as_of: datetime = DEFAULT_AS_OF
    minimum_events: int = 5
    regular_quota: int = 1
    senior_quota: int = 1
    gate_by: str = "branch"  # "branch" (each member branch) or "scope" (the whole group)
    materialize: bool = True  # store the changes, which gate, selection and report read, once

    @property
    def period(self) -> Period:
        return Period.year_to_date(self.as_of)


class KycSampling:
    """All stages of one KYC change-sample run as lazy DataFrames."""

    def __init__(self, tables: Tables, requests: DataFrame | None = None, settings: KycSettings | None = None):
        self.t = tables
        self.settings = settings or KycSettings()
        self.requests = requests if requests is not None else default_requests(tables.branch_office)

    @cached_property
    def scope(self) -> Scope:
        return resolve_scope(self.requests, self.t.branch_office)

    @cached_property
    def detailed_changes(self) -> DataFrame:
        """Material field rows of the period for clients currently at a member branch, with client, rep and plan."""
        s = self.settings
        audit = self.t.audit_log.where(s.period.contains("changed_at") & material_change())
        clients = self.t.client.select(
            F.col("client_id").alias("_cid"),
            "branch_id",
            "rep_id",
            people.client_name().alias("client_name"),
            people.exact_age(s.as_of).alias("exact_age"),
            F.col("setup_at").alias("client_setup_at"),
            "born_at",
        )
        members = self.scope.members.select("scope_id", F.col("branch_id").alias("_mb"))
        clients = clients.join(members, F.col("branch_id") == F.col("_mb")).drop("_mb")
        rows = audit.join(clients, F.col("client_id") == F.col("_cid")).drop("_cid")
        # Repeated audit rows (equal in every column) count once.
        rows = rows.dropDuplicates([*self.t.audit_log.columns, "scope_id"])
        reps = self.t.advisor.select(F.col("rep_id").alias("_rid"), "rep_code", people.rep_name().alias("rep_name"))
        rows = rows.join(F.broadcast(reps), F.col("rep_id") == F.col("_rid"), "left").drop("_rid")
        plans = self.t.account_plan.select(F.col("plan_id").alias("_pid"), F.col("setup_at").alias("plan_setup_at"))
        rows = lookups.join_optional(rows, plans, "plan_id", "_pid")
        return materialize(rows) if s.materialize else rows

    @cached_property
    def material_changes(self) -> DataFrame:
        return self.detailed_changes.select(
            "scope_id", *AUDIT_COLUMNS, "branch_id", "rep_id", "rep_code", "client_name", "exact_age",
            "client_setup_at", "plan_setup_at",
        )

    @cached_property
    def events(self) -> DataFrame:
        """Field rows collapsed into change events and classified."""
        grouped = self.material_changes.groupBy(*EVENT_KEYS).agg(
            F.min("changed_at").alias("change_at"),
            F.max("client_setup_at").alias("client_setup_at"),
            F.max("plan_setup_at").alias("plan_setup_at"),
            F.max("exact_age").alias("exact_age"),
        )
        change_day = F.to_date("change_at")
        change_type = (
            F.when(F.coalesce(change_day == F.to_date("client_setup_at"), F.lit(False)), F.lit(NEW_CLIENT))
            .when(F.coalesce(change_day == F.to_date("plan_setup_at"), F.lit(False)), F.lit(NEW_PLAN))
            .otherwise(F.lit(KYC_UPDATE))
        )
        return grouped.withColumn("change_type", change_type)

    @cached_property
    def branch_gate(self) -> DataFrame:
        return sampling.gate(self.events, ["scope_id", "branch_id"], F.lit(self.settings.minimum_events),
                             count_name="event_count").drop("minimum")

    @cached_property
    def scope_gate(self) -> DataFrame:
        return sampling.gate(self.events, ["scope_id"], F.lit(self.settings.minimum_events),
                             count_name="event_count").drop("minimum")

    def _gated(self, rows: DataFrame) -> DataFrame:
        """Rows of the branches, or scopes, that have enough events."""
        by_scope = self.settings.gate_by == "scope"
        keys, gate = (["scope_id"], self.scope_gate) if by_scope else (["scope_id", "branch_id"], self.branch_gate)
        return rows.join(gate.where(F.col("passed")).select(*keys), keys, "left_semi")

    @cached_property
    def selection(self) -> DataFrame:
        """Newest events per (scope, cohort, rep) within the quotas, in gated branches or scopes."""
        s = self.settings
        eligible = self._gated(self.events)
        senior = F.coalesce(F.col("exact_age") >= SENIOR_AGE, F.lit(False))
        eligible = eligible.withColumn("cohort", F.when(senior, F.lit(SENIOR)).otherwise(F.lit(REGULAR)))
        quota = F.when(F.col("cohort") == SENIOR, F.lit(s.senior_quota)).otherwise(F.lit(s.regular_quota))
        order = [
            F.col("change_at").desc(), F.col("audit_id").desc(),
            F.col("client_id").asc(), F.col("plan_id").asc(), F.col("account_id").asc(),
        ]
        chosen = top_k(eligible, ["scope_id", "cohort", "rep_id"], order, max(s.senior_quota, s.regular_quota),
                       quota, "sample_sequence")
        sample_type = (
            F.when(F.col("cohort") == REGULAR, F.lit(KYC_SAMPLE))
            .when(F.col("change_type") == KYC_UPDATE, F.lit(SENIOR_UPDATE))
            .otherwise(F.lit(SENIOR_NEW))
        )
        return chosen.select(
            "scope_id", "cohort", "rep_id", F.col("sample_sequence").cast("int").alias("sample_sequence"),
            "audit_id", "client_id", "plan_id", "account_id", "change_at", "change_type",
            sample_type.alias("sample_type"),
        )

    @cached_property
    def report(self) -> DataFrame:
        """The sample with the branch, representative, client, plan and login behind each change."""
        chosen = self.selection.select(
            "scope_id", "audit_id", "change_at", "change_type", "sample_type", "sample_sequence"
        )
        rows = self._gated(self.detailed_changes).join(chosen, ["scope_id", "audit_id"])
        branch = self.t.branch_office.select(
            F.col("branch_id").alias("_bid"), "branch_code", F.col("name").alias("branch_name"),
            F.col("status").alias("branch_status"), F.col("manager").alias("branch_manager"), "dealer_code",
        )
        rows = rows.join(F.broadcast(branch), F.col("branch_id") == F.col("_bid"), "left")
        return rows.select(
            "scope_id", "branch_code", "branch_name", "branch_status", "branch_manager", "dealer_code", "rep_code",
            "rep_name", "client_id", "client_name", "plan_id", "account_id", "user_id", "audit_id", "changed_at",
            "activity", "table_name", "field", "field_type", "old_value", "new_value", "login", "change_at", "born_at",
            "exact_age", "client_setup_at", "plan_setup_at", "change_type", "sample_type", "sample_sequence",
        )

    @cached_property
    def sample(self) -> DataFrame:
        """Every material field row of each chosen event (matched on scope and audit id)."""
        return self.report.select(
            "scope_id", "branch_code", "branch_name", "rep_code", "client_id", "client_name", "plan_id", "audit_id",
            "changed_at", "table_name", "field", "old_value", "new_value", "change_at", "exact_age", "change_type",
            "sample_type", "sample_sequence",
        )

    def stamped_sample(self) -> DataFrame:
        return self.sample.join(self.scope.stamp(), "scope_id")


def stream_material_changes(audit: DataFrame) -> DataFrame:
    """Material field changes of an audit-log stream or table, whatever their date or client."""
    return audit.where(material_change()).select(
        "audit_id", "client_id", "plan_id", "account_id", "changed_at", "table_name", "field", "old_value", "new_value"
    )
