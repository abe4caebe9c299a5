"""Incremental tables: restarts, repeats and late rows.  All files are written by the test from the bundled tables."""

import os

from compare import same_rows

from pyspark.sql import functions as F

from auditkit.plans.approvals import winning_versions
from auditkit.plans.kyc import stream_material_changes
from auditkit.plans.profiles import latest_plan_kyc
from auditkit.plans.trade_sample import TradeSampling, preset
from auditkit.sources.tables import Tables
from auditkit.streaming import jobs as streams
from auditkit.streaming.tables import file_stamp, stream_folder


def _split(df, folder, parts):
    """Write ``df`` as ``parts`` files that arrive one after another."""
    os.makedirs(folder, exist_ok=True)
    for i in range(parts):
        df.where(F.pmod(F.xxhash64(*df.columns), F.lit(parts)) == i).coalesce(1).write.parquet(f"{folder}/part{i}")


def test_order_versions_survive_restart_and_repeats(spark, data_dir, scratch):
    t = Tables(spark, os.path.join(data_dir, "odd"))
    src = os.path.join(scratch, "reviews")
    paths = streams.StreamPaths(os.path.join(scratch, "table"), os.path.join(scratch, "ckpt"))
    reviews = t.order_review
    _split(reviews, os.path.join(src, "a"), 2)
    streams.order_review_current_stream(streams.read_stream(spark, os.path.join(src, "*", "*"), "order_review", 1), paths)
    # Later files repeat every row and add nothing new; the restart resumes from the checkpoint.
    _split(reviews, os.path.join(src, "b"), 2)
    streams.order_review_current_stream(streams.read_stream(spark, os.path.join(src, "*", "*"), "order_review", 1), paths)
    got = streams.read_order_table(spark, paths.table)
    want = winning_versions(reviews).select(*got.columns)
    assert same_rows(got, want)


def test_population_stream_equals_batch(spark, data_dir, scratch):
    t = Tables(spark, os.path.join(data_dir, "odd"))
    src = os.path.join(scratch, "trades")
    _split(t.trade, os.path.join(src, "a"), 3)
    _split(t.trade.limit(50), os.path.join(src, "b"), 1)
    paths = streams.StreamPaths(os.path.join(scratch, "pop"), os.path.join(scratch, "ckpt-pop"))
    stream = streams.read_stream(spark, os.path.join(src, "*", "*"), "trade", 1)
    streams.trade_population_stream(t, stream, paths)
    got = streams.read_population_table(spark, paths.table)
    want = TradeSampling(t, settings=preset("default")).population.select(*got.columns)
    assert got.count() == want.count()
    assert same_rows(got, want)


def test_material_changes_and_current_profiles_survive_restarts(spark, data_dir, scratch):
    t = Tables(spark, os.path.join(data_dir, "odd"))
    for name, run, read, want in (
        ("audit_log", streams.audit_material_stream, streams.read_audit_table, stream_material_changes(t.audit_log.distinct())),
        ("plan_kyc", streams.plan_kyc_current_stream, streams.read_plan_kyc_table, latest_plan_kyc(t.plan_kyc)),
    ):
        src, paths = os.path.join(scratch, name), streams.StreamPaths(os.path.join(scratch, f"{name}-table"), os.path.join(scratch, f"{name}-ckpt"))
        for arrived in ("a", "b"):  # the second time every row comes again
            _split(t.get(name), os.path.join(src, arrived), 2)
            run(streams.read_stream(spark, os.path.join(src, "*", "*"), name, 1), paths)
        assert same_rows(read(spark, paths.table), want)


def test_settings_and_replaced_files_start_a_new_table(spark, scratch):
    path = os.path.join(scratch, "one.parquet")
    with open(path, "w") as file:
        file.write("a")
    stamp = file_stamp(spark, path)
    with open(path, "w") as file:
        file.write("ab")
    assert file_stamp(spark, path) != stamp and file_stamp(spark, scratch) == ""
    assert stream_folder(spark, "job", path) == stream_folder(spark, "job", path) != stream_folder(spark, "job", path, "2026")
