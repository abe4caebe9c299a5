"""The trade population: every eligible trade of a period for every requested scope.

This is the input of every trade sample and of the blotter.  The plan:

* the trade scan carries the period test and ``net IS NOT NULL`` as pushed
  Parquet filters and reads only the columns used;
* scope, series, code labels and advisors are small fixed tables, joined as
  broadcasts (no shuffle);
* plans (with their current KYC horizon) and clients are large: each is one
  shuffle join on its key.  The horizon is joined onto plans before trades
  meet them, so the trade side shuffles once per dimension;
* repeated trade rows are dropped on (scope, plan, trade) right after the
  plan join, whose hash partitioning by plan already satisfies that
  aggregation, so the dedup adds no exchange.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditkit.functions import people
from auditkit.functions.codes import code_key, number_key
from auditkit.functions.periods import DEFAULT_AS_OF, Period
from auditkit.operators import lookups
from auditkit.operators.rules import POPULATION_CODES
from auditkit.operators.scope import restrict_to_scope
from auditkit.plans.profiles import latest_plan_kyc
from auditkit.sources.tables import Tables


@dataclass(frozen=True)
class PopulationOptions:
    """How a population is drawn.

    ``codes``: allowed trade codes.  ``waiver``: a plan set up in the period
    waives the code list (never the cash-account test).
    ``exclude_advisor_owned``: drop clients who share an advisor's tax id.
    """

    period: Period
    codes: tuple[int, ...] = POPULATION_CODES
    waiver: bool = True
    exclude_advisor_owned: bool = True

    def __post_init__(self):
        if not isinstance(self.codes, tuple) or not self.codes:
            raise ValueError(f"codes must be a tuple of trade codes, not {self.codes!r}")

    @classmethod
    def year_to_date(cls, as_of: datetime = DEFAULT_AS_OF, **kw) -> PopulationOptions:
        return cls(Period.year_to_date(as_of), **kw)

    @classmethod
    def rolling(cls, as_of: datetime = DEFAULT_AS_OF, codes: tuple[int, ...] = POPULATION_CODES, waiver: bool = True,
                exclude_advisor_owned: bool = False) -> PopulationOptions:
        return cls(Period.trailing_months(as_of, 12), codes, waiver, exclude_advisor_owned)


POPULATION_COLUMNS = (
    "scope_id", "trade_id", "order_id", "branch_id", "client_id", "plan_id", "plan_code", "plan_setup_at",
    "rep_id", "rep_code", "trade_watch", "trade_code", "risk_code", "channel", "traded_at", "gross", "age",
    "horizon_code",
)

# Trade and client columns carried for reports built on the population.
DETAIL_COLUMNS = (
    "series_id", "net", "commission", "deferred_charge", "entry_user_id", "wire_number", "plan_kyc_id",
    "born_at", "tax_id", "first_name", "last_name", "registered_name", "salary_code", "net_worth_code", "knowledge",
)


def advisors_by_code(advisor: DataFrame) -> DataFrame:
    """Advisors keyed by the comparison key of their code (one per key, lowest rep_id)."""
    keyed = advisor.select(
        code_key("rep_code").alias("_rep_key"),
        F.col("rep_id").alias("adv_rep_id"),
        F.col("rep_code").alias("adv_rep_code"),
        F.col("trade_watch").alias("adv_trade_watch"),
    )
    return keyed.groupBy("_rep_key").agg(F.min(F.struct("adv_rep_id", "adv_rep_code", "adv_trade_watch")).alias("_a")).select(
        "_rep_key", "_a.adv_rep_id", "_a.adv_rep_code", "_a.adv_trade_watch"
    )


def trade_population(t: Tables, members: DataFrame, options: PopulationOptions) -> DataFrame:
    """Eligible trades of the period at member branches, one row per (scope_id, trade_id).

    ``members`` is the (scope_id, branch_id) table of the resolved requests.
    """
    period = options.period
    as_of = period.end

    trades = t.trade.where(period.contains("traded_at") & F.col("net").isNotNull()).select(
        "trade_id", "order_id", "branch_id", "client_id", "plan_id", "series_id", "trade_code", "wire_number",
        "traded_at", "gross", "net", "commission", "deferred_charge", "entry_user_id",
    )
    trades = restrict_to_scope(trades, members)

    series = t.fund_series.where(
        F.col("fund_type").isNotNull() & (code_key("fund_type") != F.lit("CMA"))
    ).select("series_id", F.col("risk_code").alias("_fund_risk"))
    risk = lookups.domain(t.code_label, "risk", "_risk").select("_risk_key")
    series = series.join(F.broadcast(risk), number_key("_fund_risk") == F.col("_risk_key"), "left").select(
        "series_id", F.when(F.col("_risk_key").isNotNull(), F.col("_fund_risk")).alias("risk_code")
    )
    trades = trades.join(F.broadcast(series), "series_id")

    trade_codes = lookups.domain(t.code_label, "trade_code", "_tc").select("_tc_key")
    trades = trades.join(F.broadcast(trade_codes), number_key("trade_code") == F.col("_tc_key"), "left_semi")

    plan_codes = lookups.domain(t.code_label, "plan_code", "_pc").select("_pc_key")
    plans = t.account_plan.select(
        "plan_id", "plan_code", F.col("setup_at").alias("plan_setup_at"), "plan_kyc_id"
    ).join(F.broadcast(plan_codes), number_key("plan_code") == F.col("_pc_key"), "left_semi")
    horizon = latest_plan_kyc(t.plan_kyc).select(F.col("plan_kyc_id").alias("_kyc_id"), "horizon_code")
    plans = lookups.join_optional(plans, horizon, "plan_kyc_id", "_kyc_id")

    # Rows equal in trade_id are copies.  They go before the join, whose large plans Spark can then split.
    trades = trades.dropDuplicates(["scope_id", "trade_id"]).join(plans, "plan_id")
    allowed = F.col("trade_code").isin(list(options.codes))
    if options.waiver:
        allowed = allowed | period.contains("plan_setup_at")
    trades = trades.where(allowed)

    clients = t.client.select(
        "client_id", "rep_code", "born_at", "tax_id", "first_name", "last_name", "registered_name",
        "salary_code", "net_worth_code", "knowledge",
    )
    clients = clients.join(F.broadcast(advisors_by_code(t.advisor)), code_key("rep_code") == F.col("_rep_key")).drop(
        "_rep_key", "rep_code"
    )
    if options.exclude_advisor_owned:
        advisor_ids = t.advisor.where(F.col("tax_id").isNotNull() & (F.col("tax_id") != 0)).select(
            F.col("tax_id").alias("_adv_tax")
        ).distinct()
        clients = clients.join(F.broadcast(advisor_ids), F.col("tax_id") == F.col("_adv_tax"), "left_anti")
    trades = trades.join(clients, "client_id")

    return trades.select(
        "scope_id",
        "trade_id",
        "order_id",
        "branch_id",
        "client_id",
        "plan_id",
        "plan_code",
        "plan_setup_at",
        F.col("adv_rep_id").alias("rep_id"),
        F.col("adv_rep_code").alias("rep_code"),
        F.col("adv_trade_watch").alias("trade_watch"),
        "trade_code",
        F.col("risk_code").cast("smallint").alias("risk_code"),
        people.channel().alias("channel"),
        "traded_at",
        "gross",
        people.calendar_age(as_of).alias("age"),
        "horizon_code",
        *DETAIL_COLUMNS,
    )
