"""Trade samples: which trades of each representative an auditor reviews.

The chain, for every requested scope in one job::

    resolve scope -> trade population -> order versions -> approved trades
      -> best rule per (trade, sample type)  +  first trade of each new plan
      -> gate: drop sample types with too few candidates in the scope
      -> top k per (scope, sample type, rep)

Three presets reproduce the successive versions of the sampler:

* ``default``: year to date, advisor-owned clients excluded, orders filtered
  to scope and period before the version dedup, horizon-tiered senior rules;
* ``rolling``: trailing twelve months, no advisor exclusion, version dedup
  over all versions before the filter, three senior rules;
* ``basic``: single branches (individual mode), trailing twelve months,
  13 trade codes, no order review or approval step, the first rule order.

:class:`TradeSampling` builds each stage once as a lazy DataFrame, so the
tables and reports that read several stages share one plan.  Selection is
deterministic: every window has a total order.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditkit.functions.periods import DEFAULT_AS_OF, Period, ts_literal
from auditkit.operators import sampling
from auditkit.operators.ranking import first_per_key
from auditkit.operators.rules import (
    BASIC_RULES,
    DEFAULT_RULES,
    NEW_ACCOUNT,
    NEW_ACCOUNT_RULE_ID,
    POPULATION_CODES,
    POPULATION_CODES_13,
    ROLLING_RULES,
    SUPERVISION,
    RuleBook,
    all_matching_rules,
    best_rules,
)
from auditkit.operators.scope import Scope, default_requests, individual_requests, resolve_scope
from auditkit.plans import approvals
from auditkit.plans.population import PopulationOptions, trade_population
from auditkit.session import materialize
from auditkit.sources.tables import Tables


@dataclass(frozen=True)
class SampleSettings:
    """Options of one trade-sample run; see the presets below."""

    as_of: datetime = DEFAULT_AS_OF
    rolling: bool = False
    population_codes: tuple[int, ...] = POPULATION_CODES
    exclude_advisor_owned: bool = True
    orders: str | None = "after_filter"  # "after_filter", "before_filter" or None (no approval step)
    rules: RuleBook = field(default=DEFAULT_RULES)
    individual_only: bool = False
    sub_ranks: bool = True
    materialize: bool = True

    @property
    def period(self) -> Period:
        return Period.trailing_months(self.as_of, 12) if self.rolling else Period.year_to_date(self.as_of)

    @property
    def population(self) -> PopulationOptions:
        return PopulationOptions.rolling(self.as_of, self.population_codes, True, self.exclude_advisor_owned) \
            if self.rolling else PopulationOptions.year_to_date(self.as_of, codes=self.population_codes, exclude_advisor_owned=self.exclude_advisor_owned)


def preset(name: str = "default", as_of: datetime = DEFAULT_AS_OF, **overrides) -> SampleSettings:
    """Settings of a named preset: ``default``, ``rolling`` or ``basic``."""
    if name == "default":
        base = SampleSettings(as_of=as_of)
    elif name == "rolling":
        base = SampleSettings(as_of=as_of, rolling=True, exclude_advisor_owned=False, orders="before_filter",
                              rules=ROLLING_RULES)
    elif name == "basic":
        base = SampleSettings(as_of=as_of, rolling=True, population_codes=POPULATION_CODES_13, exclude_advisor_owned=False,
                              orders=None, rules=BASIC_RULES, individual_only=True, sub_ranks=False)
    else:
        raise ValueError(f"unknown preset {name!r}")
    return replace(base, **overrides)


APPROVED_COLUMNS = (
    "scope_id", "trade_id", "order_id", "branch_id", "client_id", "plan_id", "plan_code", "plan_setup_at", "rep_id",
    "rep_code", "trade_watch", "trade_code", "risk_code", "channel", "traded_at", "gross", "age", "horizon_code",
    "plan_kyc_id", "series_id", "review_id", "source", "approver_branch_id", "approver_user_id", "approver_rep_id", "reviewer_name",
    "approval_class",
)

CANDIDATE_COLUMNS = (
    "scope_id", "sample_type", "trade_id", "rep_code", "rule_id", "rank", "sub_rank", "gross",
    "branch_id", "client_id", "plan_id", "order_id", "review_id", "approval_class", "traded_at",
)

SAMPLE_COLUMNS = (
    "scope_id", "sample_type", "rep_code", "sample_sequence", "trade_id", "rule_id", "rank", "sub_rank",
    "rule_description", "gross", "branch_code", "client_id", "plan_id", "order_id", "review_id", "approval_class",
    "period_from", "period_to", "requested_branch_code", "requested_branch_name", "requested_branch_status",
    "requested_branch_manager", "requested_dealer_code",
)


class TradeSampling:
    """All stages of one trade-sample run as lazy DataFrames."""

    def __init__(self, tables: Tables, requests: DataFrame | None = None, settings: SampleSettings | None = None):
        self.t = tables
        self.settings = settings or SampleSettings()
        reqs = requests if requests is not None else default_requests(tables.branch_office)
        self.requests = individual_requests(reqs) if self.settings.individual_only else reqs

    # -- scope -----------------------------------------------------------------
    @cached_property
    def scope(self) -> Scope:
        return resolve_scope(self.requests, self.t.branch_office)

    # -- population and approval -----------------------------------------------
    @cached_property
    def population(self) -> DataFrame:
        return trade_population(self.t, self.scope.members, self.settings.population)

    @cached_property
    def orders(self) -> DataFrame:
        keys = self.scope.member_keys()
        if self.settings.orders == "before_filter":
            return approvals.order_dedup_before_filter(self.t.order_review, keys, self.settings.period)
        return approvals.order_dedup(self.t.order_review, keys, self.settings.period)

    @cached_property
    def grants(self) -> DataFrame:
        return approvals.approver_scope(self.t.branch_office, self.t.app_user, self.scope.members)

    @cached_property
    def approved(self) -> DataFrame:
        """Population rows that pass the approval step (all of them when the preset has none).

        Every later stage (rule matches, new accounts, gates, quotas, reports)
        reads this table, several times over; with ``materialize`` it is
        written once to the session's checkpoint folder, so the joins of
        trades, plans, clients and order versions run once per job and the
        lineage stops here (an executor lost later does not recompute them).
        """
        approved = self._approved().select(*APPROVED_COLUMNS)
        if self.settings.materialize:
            return materialize(approved)
        return approved

    def _approved(self) -> DataFrame:
        if self.settings.orders is None:
            return self.population.select(
                "*",
                F.lit(None).cast("bigint").alias("review_id"),
                F.lit(None).cast("string").alias("source"),
                F.lit(None).cast("bigint").alias("approver_branch_id"),
                F.lit(None).cast("bigint").alias("approver_user_id"),
                F.lit(None).cast("bigint").alias("approver_rep_id"),
                F.lit(None).cast("string").alias("reviewer_name"),
                F.lit(None).cast("string").alias("approval_class"),
            ).withColumn("order_id", F.lit(None).cast("bigint"))
        return approvals.approved_trades(self.population, self.orders, self.grants, self.t.app_user)

    # -- candidates --------------------------------------------------------------
    @cached_property
    def rule_matches(self) -> DataFrame:
        """Best rule per (scope, sample type, trade) among the rule book's rules."""
        matched = best_rules(self.approved, self.settings.rules)
        if not self.settings.sub_ranks:
            matched = matched.withColumn("sub_rank", F.lit(None).cast("int"))
        return matched

    def _first_trades(self, rows: DataFrame) -> DataFrame:
        period = self.settings.period
        new_plans = rows.where(period.contains("plan_setup_at"))
        first = first_per_key(new_plans, ["scope_id", "plan_id"], [F.col("traded_at").asc(), F.col("trade_id").asc()])
        return first.select(
            "*",
            F.lit(NEW_ACCOUNT).alias("sample_type"),
            F.lit(NEW_ACCOUNT_RULE_ID).cast("int").alias("rule_id"),
            F.lit(1).cast("int").alias("rank"),
            F.lit(None).cast("int").alias("sub_rank"),
        )

    @cached_property
    def new_accounts(self) -> DataFrame:
        """The initial (approved) trade of every plan set up in the period."""
        return self._first_trades(self.approved)

    @cached_property
    def new_accounts_any_approval(self) -> DataFrame:
        """The first population trade of every new plan, whatever its review; ``approved`` flags it."""
        first = self._first_trades(self.population)
        if self.settings.orders is None:
            return first.withColumn("approved", F.lit(True))
        ok = self.approved.select("scope_id", "trade_id", F.lit(True).alias("approved"))
        return first.join(ok, ["scope_id", "trade_id"], "left").withColumn(
            "approved", F.coalesce(F.col("approved"), F.lit(False))
        )

    @cached_property
    def candidates(self) -> DataFrame:
        cols = list(CANDIDATE_COLUMNS)
        return self.rule_matches.select(*cols).unionByName(self.new_accounts.select(*cols))

    @cached_property
    def gates(self) -> DataFrame:
        book = self.settings.rules
        return sampling.gate(
            self.candidates, ["scope_id", "sample_type"], book.minimum_column(F.col("sample_type")),
            count_name="candidate_count",
        )

    # -- selection -------------------------------------------------------------
    def _order(self):
        order = [F.col("rank").asc()]
        if self.settings.sub_ranks:
            order.append(F.col("sub_rank").asc_nulls_first())
        return order + [F.col("gross").desc(), F.col("trade_id").asc()]

    @cached_property
    def eligible(self) -> DataFrame:
        """Candidates of the sample types that pass the gate."""
        passed = self.gates.where(F.col("passed")).select("scope_id", "sample_type")
        return self.candidates.join(passed, ["scope_id", "sample_type"], "left_semi")

    @cached_property
    def selected(self) -> DataFrame:
        """The selected candidates with their sequence."""
        book = self.settings.rules
        return sampling.quota_sample(
            self.eligible, ["scope_id", "sample_type", "rep_code"], self._order(),
            book.quota_column(F.col("sample_type")), book.max_quota,
        )

    @cached_property
    def sample(self) -> DataFrame:
        """The selected trades, one row per (scope_id, sample_type, trade_id), with the branch that the request names."""
        return self._report(self.selected).join(self.scope.stamp(), "scope_id").select(*SAMPLE_COLUMNS)

    @cached_property
    def numbered(self) -> DataFrame:
        """Every candidate with its exact place among those of its (scope, sample type, rep)."""
        sub_rank = F.coalesce(F.col("sub_rank"), F.lit(-1)) if self.settings.sub_ranks else F.lit(0)
        band = F.struct("rank", sub_rank.alias("sub_rank"), (-sampling.value_band(F.col("gross"))).alias("gross"))
        return sampling.sequence(self.candidates, ["scope_id", "sample_type", "rep_code"], self._order(), band)

    @cached_property
    def ranked_population(self) -> DataFrame:
        """Every candidate with its sequence, gate result, quota and selected flag."""
        book = self.settings.rules
        gates = self.gates.select("scope_id", "sample_type", F.col("passed").alias("gate_passed"))
        out = self.numbered.join(gates, ["scope_id", "sample_type"], "left").withColumn(
            "gate_passed", F.coalesce(F.col("gate_passed"), F.lit(False))
        ).withColumn("quota", book.quota_column(F.col("sample_type")))
        return out.withColumn("selected", F.col("gate_passed") & (F.col("sample_sequence") <= F.col("quota")))

    def _report(self, chosen: DataFrame) -> DataFrame:
        book = self.settings.rules
        period = self.settings.period
        branch = self.t.branch_office.select(F.col("branch_id").alias("_bid"), F.col("branch_code").alias("branch_code"))
        out = chosen.join(F.broadcast(branch), F.col("branch_id") == F.col("_bid"), "left")
        return out.select(
            "scope_id",
            "sample_type",
            "rep_code",
            F.col("sample_sequence").cast("int").alias("sample_sequence"),
            "trade_id",
            "rule_id",
            "rank",
            "sub_rank",
            book.description_column(F.col("rule_id")).alias("rule_description"),
            "gross",
            "branch_code",
            "client_id",
            "plan_id",
            "order_id",
            "review_id",
            "approval_class",
            ts_literal(period.start).alias("period_from"),
            ts_literal(period.end).alias("period_to"),
        )

    # -- reports -----------------------------------------------------------------
    def rule_hit_counts(self) -> DataFrame:
        """Per scope and rule: trades the rule matches and trades for which it is the best rule."""
        matching = all_matching_rules(self.approved.select(
            "scope_id", "trade_id", "trade_code", "risk_code", "plan_code", "gross", "age", "horizon_code",
            "channel", "trade_watch",
        ), self.settings.rules)
        new = self.new_accounts.select("scope_id", "trade_id", "sample_type", "rule_id")
        all_hits = matching.select("scope_id", "sample_type", "rule_id", "trade_id").unionByName(new)
        hits = all_hits.groupBy("scope_id", "rule_id", "sample_type").agg(F.count("*").alias("matching_trades"))
        best = self.candidates.groupBy("scope_id", "rule_id").agg(F.count("*").alias("best_trades"))
        return hits.join(best, ["scope_id", "rule_id"], "left").select(
            "scope_id", F.col("rule_id").cast("int").alias("rule_id"), "sample_type", "matching_trades",
            F.coalesce(F.col("best_trades"), F.lit(0)).cast("bigint").alias("best_trades"),
        )

    def quota_report(self) -> DataFrame:
        """Per scope, sample type and rep: candidates, selected, quota and gate result."""
        counts = self.candidates.groupBy("scope_id", "sample_type", "rep_code").agg(F.count("*").alias("candidates"))
        gates = self.gates.select("scope_id", "sample_type", F.col("passed").alias("gate_passed"))
        quota = self.settings.rules.quota_column(F.col("sample_type"))
        counts = counts.join(gates, ["scope_id", "sample_type"], "left").withColumn(
            "gate_passed", F.coalesce(F.col("gate_passed"), F.lit(False))
        )
        selected = F.when(F.col("gate_passed"), F.least(F.col("candidates"), quota.cast("bigint"))).otherwise(F.lit(0))
        return counts.select(
            "scope_id", "sample_type", "rep_code", "candidates", selected.cast("bigint").alias("selected"),
            quota.alias("quota"), "gate_passed",
        )

    def approval_coverage(self) -> DataFrame:
        """Per scope: population, trades with a kept order version, primary-reviewed, approved."""
        if self.settings.orders is None:
            raise ValueError("this preset has no approval step")
        judged = approvals.judged_trades(self.population, self.orders, self.grants)
        reviewed = F.col("review_id").isNotNull()
        counts = judged.groupBy("scope_id").agg(
            F.count("*").alias("population"), F.count(F.when(reviewed, 1)).alias("with_order"),
            F.count(F.when(reviewed & F.col("tier1_user_id").isNotNull() & (F.col("tier1_primary") == 1), 1)).alias("primary_reviewed"),
            F.count(F.when(F.col("approved"), 1)).alias("approved"))
        out = self.scope.accepted.select("scope_id").join(counts, "scope_id", "left")
        return out.select(
            "scope_id",
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
              for c in ("population", "with_order", "primary_reviewed", "approved")],
        )

    def seeded_random_sample(self, seed: int = 0, k: int | None = None) -> DataFrame:
        """A reproducible uniform random sample of gated candidates per (scope, sample type, rep)."""
        book = self.settings.rules
        limit = F.lit(k) if k is not None else book.quota_column(F.col("sample_type"))
        bound = k if k is not None else book.max_quota
        return sampling.seeded_sample(
            self.eligible, ["scope_id", "sample_type", "rep_code"], "trade_id", seed, limit, bound
        ).select("scope_id", "sample_type", "rep_code", "trade_id")


def supervision_sample_unapproved(tables: Tables, requests: DataFrame | None = None,
                                  as_of: datetime = DEFAULT_AS_OF, per_rep: int = 3, minimum: int = 10) -> DataFrame:
    """Three supervision trades per rep for every scope, with no order review, approval or advisor exclusion."""
    run = TradeSampling(tables, requests, preset("default", as_of, orders=None, exclude_advisor_owned=False))
    matches = best_rules(run.population, run.settings.rules, [SUPERVISION])
    gate = sampling.gate(matches, ["scope_id"], F.lit(minimum), count_name="candidate_count")
    eligible = matches.join(gate.where(F.col("passed")).select("scope_id"), "scope_id", "left_semi")
    order = [F.col("rank").asc(), F.col("sub_rank").asc_nulls_first(), F.col("gross").desc(), F.col("trade_id").asc()]
    chosen = sampling.quota_sample(eligible, ["scope_id", "rep_code"], order, F.lit(per_rep), per_rep)
    return chosen.select("scope_id", "rep_code", "sample_sequence", "trade_id", "rule_id", "gross")
