"""Written reports: layout, order, and reruns that leave nothing of earlier ones.  Every row is made up for the test."""

import os

import pytest
from fixtures import base_tables, branch, grant, review, trade
from pyspark.sql import functions as F

from auditkit.plans.reports import REPORTS, read_report, write_reports
from auditkit.sources.sinks import Result, read_table, versions, write_version


def two_branches(spark):
    """Branches 007 and M2, whose codes look like a number and like text, with ten trades each."""
    trades = [trade(n, 20000 + n, branch_id=1 + n % 2) for n in range(1, 21)]
    reviews = [review(n, n, branch_code=("007", "M2")[n % 2]) for n in range(1, 21)]
    return base_tables(spark, branch_office=[branch(1, "007", approvers=[grant(100)]), branch(2, "M2", approvers=[grant(100)])], trade=trades, order_review=reviews)


def test_a_version_is_partitioned_ordered_and_replaced_as_a_whole(spark, scratch):
    t = two_branches(spark)
    names = ["trade_sample", "approver_directory"]
    first = write_reports(t, scratch, names)
    assert sorted(os.listdir(first)) == ["approver_directory", "request_errors", "trade_sample"]
    assert {"scope_id=007", "scope_id=M2"} <= set(os.listdir(f"{first}/trade_sample"))
    sample = read_report(spark, scratch, "trade_sample")
    assert {(r.scope_id, r.requested_branch_code, r.requested_branch_name, r.requested_branch_manager) for r in sample.collect()} == {
        ("007", "007", "Branch 007", "Manager"), ("M2", "M2", "Branch M2", "Manager")}
    places = sample.withColumn("file", F.input_file_name()).orderBy("scope_id", "file", F.monotonically_increasing_id())
    rows = [(r.scope_id, r.sample_type, r.rep_code, r.sample_sequence) for r in places.collect()]
    assert rows == sorted(rows) and len(rows) == 6

    requests = spark.createDataFrame([("M2", "M2", "N"), ("x", "nowhere", "N")], "scope_id string, branch_code string, individual string")
    second = write_reports(t, scratch, names, requests)
    assert versions(spark, scratch) == [first, second]
    assert {r.scope_id for r in read_report(spark, scratch, "trade_sample").collect()} == {"M2"}
    assert [tuple(r) for r in read_report(spark, scratch, "request_errors").collect()] == [("x", "nowhere", 50001)]
    assert read_table(spark, f"{first}/trade_sample").where("scope_id = '007'").count() > 0


def test_a_failed_run_leaves_no_version(spark, scratch):
    def fails():
        raise RuntimeError("lost")

    with pytest.raises(RuntimeError):
        write_version(spark, scratch, [("one", lambda: Result(spark.range(3))), ("two", fails)])
    assert versions(spark, scratch) == []
    with pytest.raises(ValueError):
        write_reports(two_branches(spark), scratch, ["no_such_report"])


def test_every_report_can_be_written(spark, scratch, data_dir):
    from auditkit.sources.tables import Tables

    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    version = write_reports(t, scratch)
    assert set(os.listdir(version)) == set(REPORTS)
    for name, report in REPORTS.items():
        written = read_report(spark, scratch, name)
        assert set(report.order_by) <= set(written.columns)
    blotter = read_report(spark, scratch, "trade_blotter")
    assert blotter.select("scope_id", "trade_id").distinct().count() == blotter.count() > 0
