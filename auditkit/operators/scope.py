"""Branch requests and branch scopes.

A request names one branch and a mode: individual (``Y``, the branch alone)
or group (``N``, the branch's main branch and that main's active
sub-branches).  Many requests resolve in one pass; ``scope_id`` is the
request's identity and is carried into every later key, so two requests that
resolve to the same branches never mix their samples.

The branch table is small and fixed, so every join here is a broadcast join
and nothing in this module shuffles.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditkit.functions.codes import blank_to_null, code_key

# Error codes of unresolvable requests, in the order they are checked.
BAD_MODE = 50005
UNKNOWN_BRANCH = 50001
SUB_BRANCH_WITHOUT_HEAD = 50002
HEAD_NOT_MAIN = 50003
EMPTY_SCOPE = 50004

MAIN, SUB_BRANCH, INPUT = "MAIN", "SUB_BRANCH", "INPUT"


def default_requests(branch: DataFrame, types=("M", "O", "T", "N"), individual: str = "N") -> DataFrame:
    """One group request per branch of the given types; ``scope_id`` is the stored code."""
    rows = branch if types is None else branch.where(code_key("branch_type").isin(list(types)))
    return rows.select(
        F.col("branch_code").alias("scope_id"),
        F.col("branch_code"),
        F.lit(individual).alias("individual"),
    )


def all_branch_requests(branch: DataFrame, individual: str = "N") -> DataFrame:
    """One request per branch of every type."""
    return default_requests(branch, types=None, individual=individual)


def individual_requests(requests: DataFrame) -> DataFrame:
    """The same requests, all in individual mode."""
    return requests.withColumn("individual", F.lit("Y"))


def _branch_keys(branch: DataFrame) -> DataFrame:
    return branch.select(
        "branch_id",
        "branch_code",
        "branch_type",
        "name",
        "status",
        "manager",
        "dealer_code",
        "head_code",
        code_key("branch_code").alias("branch_key"),
        code_key("branch_type").alias("type_key"),
        code_key("status").alias("status_key"),
        code_key(blank_to_null("head_code")).alias("head_key"),
    )


def _resolve_requests(requests: DataFrame, branch: DataFrame) -> DataFrame:
    """One row per request with its requested branch, mode, root and check result (before 50004)."""
    keys = _branch_keys(branch)
    req = requests.select(
        "scope_id",
        F.col("branch_code").alias("requested_code"),
        F.upper(F.trim("individual")).alias("mode"),
        code_key("branch_code").alias("request_key"),
    )
    found = keys.select(
        "branch_key",
        F.col("branch_id").alias("requested_branch_id"),
        F.col("branch_code").alias("requested_branch_code"),
        F.col("type_key").alias("requested_type"),
        F.col("head_key").alias("requested_head_key"),
        F.col("name").alias("requested_name"),
        F.col("status").alias("requested_status"),
        F.col("manager").alias("requested_manager"),
        F.col("dealer_code").alias("requested_dealer_code"),
    )
    heads = keys.select(
        F.col("branch_key").alias("head_lookup_key"),
        F.col("type_key").alias("head_type"),
        F.col("branch_code").alias("head_branch_code"),
    )
    r = (
        req.join(F.broadcast(found), req.request_key == found.branch_key, "left")
        .join(F.broadcast(heads), F.col("requested_head_key") == F.col("head_lookup_key"), "left")
    )
    group_sub = (F.col("mode") == "N") & (F.col("requested_type") == "S")
    error = (
        F.when(~F.coalesce(F.col("mode").isin("Y", "N"), F.lit(False)), F.lit(BAD_MODE))
        .when(F.col("requested_branch_id").isNull(), F.lit(UNKNOWN_BRANCH))
        .when(group_sub & F.col("requested_head_key").isNull(), F.lit(SUB_BRANCH_WITHOUT_HEAD))
        .when(group_sub & ~F.coalesce(F.col("head_type") == "M", F.lit(False)), F.lit(HEAD_NOT_MAIN))
    )
    root_key = F.when(group_sub, F.col("requested_head_key")).otherwise(F.col("request_key"))
    root_code = F.when(group_sub, F.col("head_branch_code")).otherwise(F.col("requested_branch_code"))
    return r.select(
        "scope_id",
        "requested_code",
        "mode",
        "requested_branch_id",
        "requested_branch_code",
        "requested_name",
        "requested_status",
        "requested_manager",
        "requested_dealer_code",
        root_key.alias("root_key"),
        root_code.alias("root_code"),
        error.cast("int").alias("error_code"),
    )


def _group_membership(branch: DataFrame) -> DataFrame:
    """For each active branch, the roots it belongs to: itself, and its head if it is a sub-branch."""
    keys = _branch_keys(branch).where(F.col("status_key") == "A")
    roots = F.array_distinct(
        F.array(F.col("branch_key"), F.when(F.col("type_key") == "S", F.col("head_key")))
    )
    return (
        keys.select("branch_id", "branch_code", "branch_type", "branch_key", F.explode(roots).alias("root_key"))
        .where(F.col("root_key").isNotNull())
        .select(
            "root_key",
            "branch_id",
            "branch_code",
            "branch_type",
            F.when(F.col("root_key") == F.col("branch_key"), F.lit(MAIN)).otherwise(F.lit(SUB_BRANCH)).alias("scope_source"),
        )
    )


@dataclass
class Scope:
    """The outcome of resolving a table of requests.

    ``requests``: one row per request with ``error_code`` (NULL when it
    resolves) and the requested branch's stored code, name, status, manager
    and dealer code.  ``members``: one row per (scope_id, member branch) of
    the requests that resolve.
    """

    requests: DataFrame
    members: DataFrame

    @property
    def errors(self) -> DataFrame:
        return self.requests.where(F.col("error_code").isNotNull()).select(
            "scope_id", F.col("requested_code").alias("branch_code"), "error_code"
        )

    @property
    def accepted(self) -> DataFrame:
        return self.requests.where(F.col("error_code").isNull())

    def member_keys(self) -> DataFrame:
        """(scope_id, branch_id, member_key) with the comparison key of the member's code."""
        return self.members.select("scope_id", "branch_id", code_key("branch_code").alias("member_key"))

    def stamp(self) -> DataFrame:
        """The requested branch's fields per accepted request, for stamping report rows."""
        return self.accepted.select(
            "scope_id",
            F.col("requested_branch_code"),
            F.col("requested_name").alias("requested_branch_name"),
            F.col("requested_status").alias("requested_branch_status"),
            F.col("requested_manager").alias("requested_branch_manager"),
            F.col("requested_dealer_code"),
        )


def resolve_scope(requests: DataFrame, branch: DataFrame) -> Scope:
    """Resolve requests to member branches, with one error code per failing request."""
    resolved = _resolve_requests(requests, branch)
    ok = resolved.where(F.col("error_code").isNull())

    individual = (
        ok.where(F.col("mode") == "Y")
        .join(F.broadcast(branch.select("branch_id", "branch_code", "branch_type")),
              F.col("requested_branch_id") == F.col("branch_id"))
        .select("scope_id", "branch_id", "branch_code", "branch_type",
                F.lit(INPUT).alias("scope_source"), "root_code")
    )
    membership = _group_membership(branch)
    group = (
        ok.where(F.col("mode") == "N")
        .select("scope_id", "root_key", "root_code")
        .join(F.broadcast(membership), "root_key")
        .select("scope_id", "branch_id", "branch_code", "branch_type", "scope_source", "root_code")
    )
    members = individual.unionByName(group)

    has_member = members.select("scope_id").distinct()
    empty = resolved.join(has_member, "scope_id", "left_anti").select("scope_id")
    flagged = resolved.join(empty.withColumn("_empty", F.lit(True)), "scope_id", "left").select(
        *[c for c in resolved.columns if c != "error_code"],
        F.coalesce(F.col("error_code"), F.when(F.col("_empty"), F.lit(EMPTY_SCOPE))).cast("int").alias("error_code"),
    )
    return Scope(requests=flagged, members=members)


def restrict_to_scope(df: DataFrame, members: DataFrame, on: str = "branch_id") -> DataFrame:
    """Keep rows of member branches, adding ``scope_id`` (a row repeats per scope it falls in).

    The member table has one row per (request, branch) and is joined as a broadcast.
    """
    m = members.select("scope_id", F.col("branch_id").alias("_member_branch_id"))
    return df.join(m, F.col(on) == F.col("_member_branch_id")).drop("_member_branch_id")
