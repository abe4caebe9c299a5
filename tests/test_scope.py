from fixtures import branch, frame

from auditkit.operators.scope import resolve_scope


def _requests(spark, rows):
    return spark.createDataFrame(rows, "scope_id string, branch_code string, individual string")


def _members(scope):
    return sorted((r.scope_id, r.branch_code, r.scope_source) for r in scope.members.collect())


def _errors(scope):
    return sorted((r.scope_id, r.error_code) for r in scope.errors.collect())


def test_group_and_individual_modes(spark):
    branches = frame(spark, "branch_office", [
        branch(1, "M1"), branch(2, "S1", "S", head="M1"), branch(3, "S2", "S", status="I", head="M1"),
    ])
    reqs = _requests(spark, [("g", "S1", "N"), ("i", " s1 ", "y")])
    scope = resolve_scope(reqs, branches)
    assert _members(scope) == [("g", "M1", "MAIN"), ("g", "S1", "SUB_BRANCH"), ("i", "S1", "INPUT")]
    assert _errors(scope) == []


def test_inactive_main_keeps_active_children(spark):
    branches = frame(spark, "branch_office", [
        branch(1, "M1", status="I"), branch(2, "S1", "S", head="M1 "), branch(3, "S2", "S", status="I", head="M1"),
    ])
    scope = resolve_scope(_requests(spark, [("g", "M1", "N")]), branches)
    assert _members(scope) == [("g", "S1", "SUB_BRANCH")]


def test_errors_in_check_order(spark):
    branches = frame(spark, "branch_office", [
        branch(1, "M1"), branch(2, "O1", "O"), branch(3, "SB", "S", head="  "), branch(4, "SO", "S", head="O1"),
        branch(5, "MX", status="I"), branch(6, "SX", "S", head="ZZ"),
    ])
    reqs = _requests(spark, [
        ("bad_mode", "M1", "X"), ("null_mode", "M1", None), ("unknown", "NOPE", "N"), ("blank_head", "SB", "N"),
        ("head_office", "SO", "N"), ("head_missing", "SX", "N"), ("empty", "MX", "N"), ("ok", "M1", "N"),
        ("individual_sub", "SB", "Y"),
    ])
    scope = resolve_scope(reqs, branches)
    assert _errors(scope) == sorted([
        ("bad_mode", 50005), ("null_mode", 50005), ("unknown", 50001), ("blank_head", 50002),
        ("head_office", 50003), ("head_missing", 50003), ("empty", 50004),
    ])
    assert ("individual_sub", "SB", "INPUT") in _members(scope)


def test_overlapping_requests_keep_their_own_scope(spark):
    branches = frame(spark, "branch_office", [branch(1, "M1"), branch(2, "S1", "S", head="M1")])
    scope = resolve_scope(_requests(spark, [("a", "M1", "N"), ("b", "S1", "N")]), branches)
    assert _members(scope) == [("a", "M1", "MAIN"), ("a", "S1", "SUB_BRANCH"),
                               ("b", "M1", "MAIN"), ("b", "S1", "SUB_BRANCH")]
