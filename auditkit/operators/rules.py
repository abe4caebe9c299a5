"""The rule book: which trades are candidates for which sample type.

Rules are data.  A rule sets some criteria; a criterion left unset matches
anything, and an empty code set matches any code.  For one sample type a
trade takes the first rule it matches in (rank, sub-rank with NULL first,
rule id) order.

Rules are compiled into column expressions: one ordered ``CASE WHEN`` chain
per sample type, evaluated row by row inside whole-stage codegen, followed by
an ``explode`` of the per-type results.  Matching therefore needs no join and
no shuffle, whatever the number of trades.  :func:`rule_book_frame` gives the
same rules as a DataFrame (code sets as arrays) for reports and for checking
the compiled form against a plain join.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUPERVISION, DIRECT, SENIOR, NEW_ACCOUNT = "SUPERVISION", "DIRECT", "SENIOR", "NEW_ACCOUNT"
SAMPLE_TYPES = (SUPERVISION, DIRECT, SENIOR, NEW_ACCOUNT)

# Trade code sets of the default rule book.
BUY = (2111, 2211)
REDEEM = (7111, 7211, 7312, 7313, 7314, 7315)
SWITCH_IN = (4611, 4711, 4910, 4911)
SWITCH = (2260, 4511, 4611, 6511, 6611)
# The first rule book's switch set lacks 2260.
SWITCH_BASIC = (4511, 4611, 6511, 6611)

# Trade codes eligible for a population: the union of the sets above (16
# codes), or the older 13-code list without 4711, 4910 and 4911.
POPULATION_CODES = tuple(sorted(set(BUY) | set(REDEEM) | set(SWITCH_IN) | set(SWITCH)))
POPULATION_CODES_13 = tuple(c for c in POPULATION_CODES if c not in (4711, 4910, 4911))

# Fund risk codes for the "higher risk" and "medium risk" purchase rules.
HIGHER_RISK = (35, 40, 45, 50, 100)
MEDIUM_RISK = (30,)
# Plan codes of leveraged (borrowed-money) accounts.
LEVERAGED_PLAN_CODES = (18, 41)

NEW_ACCOUNT_RULE_ID = 401
NEW_ACCOUNT_DESCRIPTION = "New account initial transaction"


@dataclass(frozen=True)
class Rule:
    rule_id: int
    sample_type: str
    rank: int
    description: str
    sub_rank: int | None = None
    trade_codes: tuple[int, ...] = ()
    risk_codes: tuple[int, ...] = ()
    plan_codes: tuple[int, ...] = ()
    min_gross: float | None = None
    min_age: int | None = None
    horizon_code: int | None = None
    channel: str | None = None
    trade_watch: int | None = None

    @property
    def order_key(self) -> tuple:
        return (self.rank, -1 if self.sub_rank is None else self.sub_rank, self.rule_id)


@dataclass(frozen=True)
class Quota:
    per_rep: int
    minimum: int


@dataclass(frozen=True)
class RuleBook:
    rules: tuple[Rule, ...]
    quotas: dict[str, Quota] = field(default_factory=lambda: dict(DEFAULT_QUOTAS))

    def of_type(self, sample_type: str) -> list[Rule]:
        return sorted((r for r in self.rules if r.sample_type == sample_type), key=lambda r: r.order_key)

    @property
    def sample_types(self) -> list[str]:
        return [s for s in SAMPLE_TYPES if any(r.sample_type == s for r in self.rules)]

    @property
    def max_quota(self) -> int:
        return max(q.per_rep for q in self.quotas.values())

    def quota_column(self, sample_type: Column) -> Column:
        return _lookup(sample_type, {k: q.per_rep for k, q in self.quotas.items()}, "int")

    def minimum_column(self, sample_type: Column) -> Column:
        return _lookup(sample_type, {k: q.minimum for k, q in self.quotas.items()}, "int")

    def description_column(self, rule_id: Column) -> Column:
        mapping = {r.rule_id: r.description for r in self.rules}
        mapping[NEW_ACCOUNT_RULE_ID] = NEW_ACCOUNT_DESCRIPTION
        return _lookup(rule_id, mapping, "string")


def _lookup(key: Column, mapping: dict, dtype: str) -> Column:
    expr = None
    for k, v in mapping.items():
        expr = F.when(key == F.lit(k), F.lit(v)) if expr is None else expr.when(key == F.lit(k), F.lit(v))
    return (expr if expr is not None else F.lit(None)).cast(dtype)


# Per-rep quota and per-scope minimum candidate count of each sample type.
DEFAULT_QUOTAS = {
    SUPERVISION: Quota(3, 10),
    DIRECT: Quota(1, 5),
    SENIOR: Quota(1, 5),
    NEW_ACCOUNT: Quota(1, 5),
}

# The current rule book: supervision, direct and senior rules with horizon tiers.
DEFAULT_RULES = RuleBook((
    Rule(101, SUPERVISION, 1, "Representative under supervision", trade_watch=1),
    Rule(102, SUPERVISION, 2, "Leveraged account", plan_codes=LEVERAGED_PLAN_CODES),
    Rule(103, SUPERVISION, 3, "Purchase higher risk $2,500+", sub_rank=1, trade_codes=BUY, risk_codes=HIGHER_RISK, min_gross=2500),
    Rule(104, SUPERVISION, 3, "Purchase medium risk $5,000+", sub_rank=2, trade_codes=BUY, risk_codes=MEDIUM_RISK, min_gross=5000),
    Rule(105, SUPERVISION, 3, "Purchase $10,000+", sub_rank=3, trade_codes=BUY, min_gross=10000),
    Rule(106, SUPERVISION, 3, "Switch In $10,000+", sub_rank=4, trade_codes=SWITCH_IN, min_gross=10000),
    Rule(107, SUPERVISION, 4, "Redemption $10,000+", trade_codes=REDEEM, min_gross=10000),
    Rule(201, DIRECT, 1, "Non-wired purchase", trade_codes=BUY, channel="D"),
    Rule(202, DIRECT, 2, "Non-wired redemption", trade_codes=REDEEM, channel="D"),
    Rule(203, DIRECT, 3, "Non-wired switch", trade_codes=SWITCH, channel="D"),
    Rule(301, SENIOR, 1, "Senior horizon 4 purchase", trade_codes=BUY, min_age=70, horizon_code=4),
    Rule(302, SENIOR, 2, "Senior horizon 4 redemption", trade_codes=REDEEM, min_age=70, horizon_code=4),
    Rule(303, SENIOR, 3, "Senior horizon 4 switch", trade_codes=SWITCH, min_age=70, horizon_code=4),
    Rule(304, SENIOR, 4, "Senior other horizon purchase", trade_codes=BUY, min_age=70),
    Rule(305, SENIOR, 5, "Senior other horizon redemption", trade_codes=REDEEM, min_age=70),
    Rule(306, SENIOR, 6, "Senior other horizon switch", trade_codes=SWITCH, min_age=70),
))

# The rolling rule book: as the current one, with three senior rules and no horizon tiers.
ROLLING_RULES = RuleBook(tuple(r for r in DEFAULT_RULES.rules if r.sample_type != SENIOR) + (
    Rule(301, SENIOR, 1, "Senior purchase", trade_codes=BUY, min_age=70),
    Rule(302, SENIOR, 2, "Senior redemption", trade_codes=REDEEM, min_age=70),
    Rule(303, SENIOR, 3, "Senior switch", trade_codes=SWITCH, min_age=70),
))

# The first rule book: six supervision ranks without sub-ranks or a switch-in
# rule, and a switch set without 2260.
BASIC_RULES = RuleBook((
    Rule(101, SUPERVISION, 1, "Representative under supervision", trade_watch=1),
    Rule(102, SUPERVISION, 2, "Leveraged account", plan_codes=LEVERAGED_PLAN_CODES),
    Rule(103, SUPERVISION, 3, "Redemption $10,000+", trade_codes=REDEEM, min_gross=10000),
    Rule(104, SUPERVISION, 4, "Purchase $10,000+", trade_codes=BUY, min_gross=10000),
    Rule(105, SUPERVISION, 5, "Purchase medium risk $5,000+", trade_codes=BUY, risk_codes=MEDIUM_RISK, min_gross=5000),
    Rule(106, SUPERVISION, 6, "Purchase higher risk $2,500+", trade_codes=BUY, risk_codes=HIGHER_RISK, min_gross=2500),
    Rule(201, DIRECT, 1, "Non-wired purchase", trade_codes=BUY, channel="D"),
    Rule(202, DIRECT, 2, "Non-wired redemption", trade_codes=REDEEM, channel="D"),
    Rule(203, DIRECT, 3, "Non-wired switch", trade_codes=SWITCH_BASIC, channel="D"),
    Rule(301, SENIOR, 1, "Senior purchase", trade_codes=BUY, min_age=70),
    Rule(302, SENIOR, 2, "Senior redemption", trade_codes=REDEEM, min_age=70),
    Rule(303, SENIOR, 3, "Senior switch", trade_codes=SWITCH_BASIC, min_age=70),
))


def _in_set(col: str, codes: Sequence[int]) -> Column:
    if not codes:
        return F.lit(True)
    # A NULL value fails a non-empty set.
    return F.coalesce(F.col(col).isin(list(codes)), F.lit(False))


def _at_least(col: str, bound) -> Column:
    if bound is None:
        return F.lit(True)
    return F.coalesce(F.col(col) >= F.lit(bound), F.lit(False))


def _equals(col: str, value) -> Column:
    if value is None:
        return F.lit(True)
    return F.coalesce(F.col(col) == F.lit(value), F.lit(False))


def rule_condition(rule: Rule) -> Column:
    """True when a population row meets every criterion the rule sets.

    Expects columns trade_code, risk_code, plan_code, gross, age,
    horizon_code, channel and trade_watch.
    """
    return (
        _in_set("trade_code", rule.trade_codes)
        & _in_set("risk_code", rule.risk_codes)
        & _in_set("plan_code", rule.plan_codes)
        & _at_least("gross", rule.min_gross)
        & _at_least("age", rule.min_age)
        & _equals("horizon_code", rule.horizon_code)
        & _equals("channel", rule.channel)
        & _equals("trade_watch", rule.trade_watch)
    )


_MATCH = T.StructType([
    T.StructField("sample_type", T.StringType()),
    T.StructField("rule_id", T.IntegerType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("sub_rank", T.IntegerType()),
])


def _match_struct(rule: Rule) -> Column:
    return F.struct(
        F.lit(rule.sample_type).alias("sample_type"),
        F.lit(rule.rule_id).cast("int").alias("rule_id"),
        F.lit(rule.rank).cast("int").alias("rank"),
        F.lit(rule.sub_rank).cast("int").alias("sub_rank"),
    )


def best_rule_column(book: RuleBook, sample_type: str) -> Column:
    """The first matching rule of a sample type as a struct, NULL when none matches."""
    expr = None
    for rule in book.of_type(sample_type):
        cond = rule_condition(rule)
        expr = F.when(cond, _match_struct(rule)) if expr is None else expr.when(cond, _match_struct(rule))
    return expr if expr is not None else F.lit(None).cast(_MATCH)


def best_rules(df: DataFrame, book: RuleBook, sample_types: Iterable[str] | None = None) -> DataFrame:
    """One row per (input row, sample type) with its best rule; rows matching nothing of a type drop.

    Adds sample_type, rule_id, rank and sub_rank.  Narrow: no join, no shuffle.
    """
    types = [s for s in (sample_types or book.sample_types) if s != NEW_ACCOUNT]
    per_type = F.array(*[best_rule_column(book, s) for s in types])
    exploded = df.withColumn("_match", F.explode(F.filter(per_type, lambda m: m.isNotNull())))
    return exploded.select(
        *[c for c in df.columns], "_match.sample_type", "_match.rule_id", "_match.rank", "_match.sub_rank"
    )


def all_matching_rules(df: DataFrame, book: RuleBook) -> DataFrame:
    """One row per (input row, rule it matches), best or not.  Adds sample_type and rule_id."""
    structs = [F.when(rule_condition(r), _match_struct(r)) for r in book.rules if r.sample_type != NEW_ACCOUNT]
    exploded = df.withColumn("_match", F.explode(F.filter(F.array(*structs), lambda m: m.isNotNull())))
    return exploded.select(*df.columns, "_match.sample_type", "_match.rule_id", "_match.rank", "_match.sub_rank")


RULE_BOOK_SCHEMA = T.StructType([
    T.StructField("rule_id", T.IntegerType(), False),
    T.StructField("sample_type", T.StringType(), False),
    T.StructField("rank", T.IntegerType(), False),
    T.StructField("sub_rank", T.IntegerType(), True),
    T.StructField("description", T.StringType(), False),
    T.StructField("trade_codes", T.ArrayType(T.IntegerType()), False),
    T.StructField("risk_codes", T.ArrayType(T.IntegerType()), False),
    T.StructField("plan_codes", T.ArrayType(T.IntegerType()), False),
    T.StructField("min_gross", T.DoubleType(), True),
    T.StructField("min_age", T.IntegerType(), True),
    T.StructField("horizon_code", T.IntegerType(), True),
    T.StructField("channel", T.StringType(), True),
    T.StructField("trade_watch", T.IntegerType(), True),
])


def rule_book_frame(spark: SparkSession, book: RuleBook) -> DataFrame:
    """The rule book as a small DataFrame, one row per rule, code sets as arrays."""
    rows = [
        (r.rule_id, r.sample_type, r.rank, r.sub_rank, r.description, list(r.trade_codes), list(r.risk_codes),
         list(r.plan_codes), None if r.min_gross is None else float(r.min_gross), r.min_age, r.horizon_code,
         r.channel, r.trade_watch)
        for r in book.rules
    ]
    return spark.createDataFrame(rows, RULE_BOOK_SCHEMA)


def best_rules_by_join(df: DataFrame, rules: DataFrame) -> DataFrame:
    """The same result as :func:`best_rules`, by a join against the rule book as data.

    A broadcast nested-loop join over a fixed, small rule table; kept as an
    independent formulation to check the compiled form.
    """
    from auditkit.operators.ranking import first_per_key

    def in_set(codes: str, value: str) -> Column:
        return (F.size(codes) == 0) | F.coalesce(F.array_contains(codes, F.col(value).cast("int")), F.lit(False))

    def optional(bound: str, test: Column) -> Column:
        return F.col(bound).isNull() | F.coalesce(test, F.lit(False))

    r = rules.where(F.col("sample_type") != NEW_ACCOUNT).select(
        *[F.col(c).alias(f"r_{c}") for c in rules.columns]
    )
    cond = (
        in_set("r_trade_codes", "trade_code")
        & in_set("r_risk_codes", "risk_code")
        & in_set("r_plan_codes", "plan_code")
        & optional("r_min_gross", F.col("gross") >= F.col("r_min_gross"))
        & optional("r_min_age", F.col("age") >= F.col("r_min_age"))
        & optional("r_horizon_code", F.col("horizon_code") == F.col("r_horizon_code"))
        & optional("r_channel", F.col("channel") == F.col("r_channel"))
        & optional("r_trade_watch", F.col("trade_watch") == F.col("r_trade_watch"))
    )
    joined = df.join(F.broadcast(r), cond, "inner")
    keys = [c for c in ("scope_id", "trade_id") if c in df.columns] + ["r_sample_type"]
    best = first_per_key(joined, keys, [F.col("r_rank"), F.col("r_sub_rank").asc_nulls_first(), F.col("r_rule_id")])
    return best.select(
        *df.columns,
        F.col("r_sample_type").alias("sample_type"),
        F.col("r_rule_id").alias("rule_id"),
        F.col("r_rank").alias("rank"),
        F.col("r_sub_rank").alias("sub_rank"),
    )
