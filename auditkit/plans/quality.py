"""Data checks run before the sampling jobs.

These make the data gaps behind dropped trades visible: key problems in each
input table, references that match nothing, orders with competing review
versions, trades whose order was never reviewed and clients whose rep cannot
be resolved.

Scale notes: every count aggregates first (partial aggregation per task), so
a value that repeats a billion times costs one row per task before the
shuffle; reference checks join distinct values, not rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditkit.functions.codes import code_key, is_blank
from auditkit.functions.periods import DEFAULT_AS_OF, Period
from auditkit.sources.schemas import TABLE_KEYS
from auditkit.sources.tables import Tables


def key_report(df: DataFrame, name: str, keys: tuple[str, ...]) -> DataFrame:
    """One row: rows, rows with a NULL key column, repeated rows and conflicting keys."""
    complete = F.lit(True)
    for k in keys:
        complete = complete & F.col(k).isNotNull()
    distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = distinct_rows.groupBy(*keys).agg(F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_variants"))
    totals = per_key.agg(
        F.sum("_n").alias("rows"),
        F.sum(F.when(~complete, F.col("_n"))).alias("null_keys"),
        F.sum(F.col("_n") - F.col("_variants")).alias("repeated_rows"),
        F.count(F.when(complete & (F.col("_variants") >= 2), 1)).alias("conflicting_keys"),
    )
    return totals.select(
        F.lit(name).alias("table_name"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in totals.columns],
    )


def key_integrity_report(t: Tables, tables: tuple[str, ...] | None = None) -> DataFrame:
    """Key checks of every input table, one row per table."""
    names = tables or tuple(TABLE_KEYS)
    reports = [key_report(t.get(n), n, TABLE_KEYS[n]) for n in names]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def _reference(source: DataFrame, value: Column, target: DataFrame, target_value: Column, source_name: str,
               target_name: str) -> DataFrame:
    values = source.select(value.alias("_v")).where(F.col("_v").isNotNull()).groupBy("_v").agg(
        F.count(F.lit(1)).alias("_n")
    )
    targets = target.select(target_value.alias("_t")).where(F.col("_t").isNotNull()).distinct()
    flagged = values.join(targets, F.col("_v") == F.col("_t"), "left")
    orphan = F.col("_t").isNull()
    return flagged.agg(
        F.sum("_n").alias("rows_checked"),
        F.sum(F.when(orphan, F.col("_n")).otherwise(0)).alias("orphan_rows"),
        F.count(F.when(orphan, 1)).alias("orphan_values"),
    ).select(
        F.lit(source_name).alias("source"),
        F.lit(target_name).alias("target"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("rows_checked", "orphan_rows", "orphan_values")],
    )


def orphan_references(t: Tables) -> DataFrame:
    """Per reference between tables: rows checked, rows matching nothing and their distinct values."""
    c = F.col
    refs = [
        (t.trade, c("client_id"), t.client, c("client_id"), "trade.client_id", "client.client_id"),
        (t.trade, c("plan_id"), t.account_plan, c("plan_id"), "trade.plan_id", "account_plan.plan_id"),
        (t.trade, c("series_id"), t.fund_series, c("series_id"), "trade.series_id", "fund_series.series_id"),
        (t.trade, c("branch_id"), t.branch_office, c("branch_id"), "trade.branch_id", "branch_office.branch_id"),
        (t.trade, c("order_id"), t.order_review, c("order_id"), "trade.order_id", "order_review.order_id"),
        (t.order_review, c("order_id"), t.trade, c("order_id"), "order_review.order_id", "trade.order_id"),
        (t.audit_log, c("client_id"), t.client, c("client_id"), "audit_log.client_id", "client.client_id"),
        (t.audit_log, c("plan_id"), t.account_plan, c("plan_id"), "audit_log.plan_id", "account_plan.plan_id"),
        (t.account_plan, c("plan_kyc_id"), t.plan_kyc, c("plan_kyc_id"), "account_plan.plan_kyc_id",
         "plan_kyc.plan_kyc_id"),
        (t.client, code_key("rep_code"), t.advisor, code_key("rep_code"), "client.rep_code", "advisor.rep_code"),
        (t.order_review, code_key("branch_code"), t.branch_office, code_key("branch_code"), "order_review.branch_code",
         "branch_office.branch_code"),
    ]
    parts = [_reference(*r) for r in refs]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def order_version_conflicts(order_review: DataFrame) -> DataFrame:
    """Orders with more than one distinct review version, with what differs between them."""
    source = code_key("source")
    # Most orders have one version.  They go before the distinct counts, which copy every row that is left.
    several = order_review.groupBy("order_id").agg(F.min("review_id").alias("_first"), F.max("review_id").alias("_last"))
    several = several.where("_first < _last").select(F.col("order_id").alias("_several"))
    return (
        order_review.join(several, F.col("order_id").eqNullSafe(F.col("_several")), "left_semi")
        .groupBy("order_id")
        .agg(
            F.countDistinct(F.when(source == "SNAPSHOT", F.col("review_id"))).alias("snapshot_versions"),
            F.countDistinct(F.when(source == "ARCHIVE", F.col("review_id"))).alias("archive_versions"),
            F.countDistinct(code_key("branch_code")).alias("branch_codes"),
            F.countDistinct("tier1_user_id").alias("reviewers"),
        )
        .select(
            "order_id",
            F.col("snapshot_versions").cast("bigint"),
            F.col("archive_versions").cast("bigint"),
            F.col("branch_codes").cast("bigint"),
            F.col("reviewers").cast("bigint"),
            ((F.col("snapshot_versions") > 0) & (F.col("archive_versions") > 0)).alias("in_both"),
        )
    )


def trades_without_review(trade: DataFrame, order_review: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Trades of the year with an order id that no review version carries, in either source."""
    period = Period.year_to_date(as_of)
    trades = trade.where(period.contains("traded_at") & F.col("order_id").isNotNull()).select(
        "trade_id", "order_id", "branch_id", "traded_at", "gross"
    )
    reviewed = order_review.where(F.col("order_id").isNotNull()).select("order_id").distinct()
    missing = trades.join(reviewed, "order_id", "left_anti")
    # Rows equal in trade_id are copies.
    return missing.dropDuplicates(["order_id", "trade_id"]).select("trade_id", "order_id", "branch_id", "traded_at", "gross")


def client_rep_mismatch(client: DataFrame, advisor: DataFrame) -> DataFrame:
    """Clients whose rep cannot be resolved consistently, with the first problem found."""
    reps = advisor.select(code_key("rep_code").alias("_key"), F.col("rep_id").alias("_adv_rep_id"))
    reps = reps.groupBy("_key").agg(F.min("_adv_rep_id").alias("_adv_rep_id"))
    rows = client.select("client_id", "rep_code", "rep_id").join(
        F.broadcast(reps), code_key("rep_code") == F.col("_key"), "left"
    )
    reason = (
        F.when(F.col("rep_code").isNull() | is_blank("rep_code"), F.lit("no_rep_code"))
        .when(F.col("_key").isNull(), F.lit("unknown_rep_code"))
        .when(F.col("rep_id").isNotNull() & (F.col("rep_id") != F.col("_adv_rep_id")), F.lit("id_mismatch"))
        .when(F.col("rep_id").isNull(), F.lit("no_rep_id"))
    )
    return rows.select("client_id", "rep_code", "rep_id", reason.alias("reason")).where(F.col("reason").isNotNull())
