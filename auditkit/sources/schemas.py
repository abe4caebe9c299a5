"""Declared schemas of the input tables.

Every job reads its inputs through these schemas, so a file whose columns or
types drift fails before any sampling runs instead of silently producing a
different sample.  Ids are ``long``, ``_at`` columns are timestamps without a
time zone, money is ``double`` and codes are strings unless stated.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, H, D, TS, DT = StringType(), LongType(), ShortType(), DoubleType(), TimestampNTZType(), DateType()

APPROVER_GRANT = _struct(("user_id", L), ("rep_id", L), ("is_primary", H))

LOAN = _struct(
    ("loan_number", S),
    ("status", S),
    ("institution_code", S),
    ("contact", S),
    ("collateral_code", S),
    ("start_at", TS),
    ("stop_at", TS),
    ("requested_amount", D),
    ("loan_amount", D),
    ("created_at", TS),
    ("updated_at", TS),
)

MIX_ELEMENT = _struct(("code", S), ("percent", H))

SCHEMAS: dict[str, StructType] = {
    "branch_office": _struct(
        ("branch_id", L),
        ("branch_code", S),
        ("branch_type", S),
        ("name", S),
        ("status", S),
        ("head_name", S),
        ("head_code", S),
        ("manager", S),
        ("manager_code", S),
        ("dealer_id", L),
        ("dealer_code", S),
        ("region_id", L),
        ("region_code", S),
        ("approvers", ArrayType(APPROVER_GRANT, True)),
    ),
    "app_user": _struct(("user_id", L), ("user_name", S), ("branch_id", L)),
    "advisor": _struct(
        ("rep_id", L),
        ("rep_code", S),
        ("first_name", S),
        ("last_name", S),
        ("trade_watch", H),
        ("tax_id", L),
        ("dealer_code", S),
        ("branch_id", L),
    ),
    "fund_series": _struct(
        ("series_id", L),
        ("fund_id", L),
        ("symbol", S),
        ("load_type", S),
        ("fund_name", S),
        ("fund_type", S),
        ("risk_code", H),
        ("asset_class", S),
    ),
    "code_label": _struct(("domain", S), ("code", S), ("label", S), ("extra", S)),
    "client": _struct(
        ("client_id", L),
        ("branch_id", L),
        ("rep_id", L),
        ("rep_code", S),
        ("dealer_code", S),
        ("tax_id", L),
        ("first_name", S),
        ("last_name", S),
        ("registered_name", S),
        ("status", S),
        ("setup_at", TS),
        ("stop_at", TS),
        ("born_at", TS),
        ("jurisdiction", S),
        ("owner_type", S),
        ("salary_code", S),
        ("net_worth_code", S),
        ("knowledge", S),
    ),
    "account_plan": _struct(
        ("plan_id", L),
        ("client_id", L),
        ("plan_code", H),
        ("status", S),
        ("setup_at", TS),
        ("closed_at", TS),
        ("updated_at", TS),
        ("plan_kyc_id", L),
        ("administrator", S),
        ("administrator_account", S),
        ("collateral", ArrayType(LOAN, True)),
    ),
    "plan_kyc": _struct(
        ("plan_kyc_id", L),
        ("updated_at", TS),
        ("horizon_code", H),
        ("risk_mix", ArrayType(MIX_ELEMENT, True)),
        ("goal_mix", ArrayType(MIX_ELEMENT, True)),
    ),
    "trade": _struct(
        ("trade_id", L),
        ("order_id", L),
        ("branch_id", L),
        ("client_id", L),
        ("plan_id", L),
        ("series_id", L),
        ("trade_code", H),
        ("wire_number", S),
        ("traded_at", TS),
        ("settled_at", TS),
        ("entered_at", TS),
        ("entry_user_id", L),
        ("gross", D),
        ("net", D),
        ("dealer_commission", D),
        ("deferred_charge", D),
        ("commission", D),
        ("commission_pct", D),
    ),
    "order_review": _struct(
        ("review_id", L),
        ("source", S),
        ("order_id", L),
        ("snapshot_id", L),
        ("branch_code", S),
        ("order_type", S),
        ("amount", D),
        ("traded_at", TS),
        ("entered_at", TS),
        ("tier1_user_id", L),
        ("tier1_primary", H),
        ("tier1_action", S),
        ("tier1_at", TS),
        ("tier2_user_id", L),
        ("tier2_action", S),
        ("tier2_at", TS),
    ),
    "audit_log": _struct(
        ("audit_id", L),
        ("client_id", L),
        ("plan_id", L),
        ("account_id", L),
        ("user_id", L),
        ("changed_at", TS),
        ("activity", S),
        ("table_name", S),
        ("field", S),
        ("field_type", S),
        ("old_value", S),
        ("new_value", S),
        ("login", S),
    ),
    "plan_balance": _struct(
        ("plan_id", L),
        ("balance_date", DT),
        ("client_id", L),
        ("branch_id", L),
        ("rep_id", L),
        ("market_value", D),
        ("book_value", D),
    ),
}

# Natural key of each table, used by the key checks before any job runs.
TABLE_KEYS: dict[str, tuple[str, ...]] = {
    "branch_office": ("branch_id",),
    "app_user": ("user_id",),
    "advisor": ("rep_id",),
    "fund_series": ("series_id",),
    "code_label": ("domain", "code"),
    "client": ("client_id",),
    "account_plan": ("plan_id",),
    "plan_kyc": ("plan_kyc_id", "updated_at"),
    "trade": ("trade_id",),
    "order_review": ("review_id",),
    "audit_log": ("audit_id", "field"),
    "plan_balance": ("plan_id", "balance_date"),
}

REQUEST = _struct(("scope_id", S), ("branch_code", S), ("individual", S))
