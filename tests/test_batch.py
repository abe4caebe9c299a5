"""The batch writes whole, ordered results, takes up stopped runs and never shows rows of an earlier one."""

import os
import shutil
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from auditkit.operators.scope import default_requests
from auditkit.plans.batch import batch_outcomes, last_run, run_batch
from auditkit.plans.population import PopulationOptions
from auditkit.sources.sinks import read_table
from auditkit.sources.tables import Tables


def test_reruns_equal_fresh_results(spark, data_dir, scratch):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    out = os.path.join(scratch, "batch")
    first = sorted(map(tuple, run_batch(t, out).collect()))
    run = last_run(spark, out)
    assert sorted(map(tuple, batch_outcomes(t).collect())) == first
    for job in ("trade_sample", "kyc_change_sample", "leveraged_plans"):
        assert read_table(spark, os.path.join(run, job)).count() == sum(r[3] for r in first if r[0] == job)
    keys = ["scope_id", "sample_type", "rep_code", "sample_sequence"]
    stored = read_table(spark, os.path.join(run, "trade_sample")).withColumn("file", F.input_file_name())
    rows = [tuple(r[k] for k in keys) for r in stored.orderBy("scope_id", "file", F.monotonically_increasing_id()).collect()]
    assert rows == sorted(rows)

    # The same run, stopped before its last table and its outcomes.
    stopped = os.path.join(out, os.path.basename(run))
    for name in ("outcomes", "leveraged_plans"):
        shutil.move(os.path.join(stopped, name), os.path.join(scratch, name))
    assert sorted(map(tuple, run_batch(t, out).collect())) == first
    assert last_run(spark, out) == run

    early = datetime(2026, 2, 1)
    requests = default_requests(t.branch_office).limit(8)
    again = sorted(map(tuple, run_batch(t, out, requests, early).collect()))
    assert again == sorted(map(tuple, batch_outcomes(t, requests, early).collect()))
    assert last_run(spark, out) != run


def test_codes_must_be_listed():
    assert PopulationOptions.rolling(codes=(4711,)).codes == (4711,)
    with pytest.raises(ValueError):
        PopulationOptions.rolling(codes=13)
