"""Numbering and joins that spread large groups, against plain ones.  All rows are made up for the test."""

import math
import random

from pyspark.sql import functions as F

from auditkit.operators.lookups import join_optional
from auditkit.operators.ranking import sequence_over
from auditkit.operators.sampling import medians, sequence, value_band


def test_sequence_is_exact_for_one_large_group(spark):
    rng = random.Random(3)
    values = [0.0, -0.0, 1e-9, -5.5, 2500.0, 2500.01, 1e18, float("inf"), float("-inf"), float("nan")]
    rows = [("hot" if i % 10 else None, i, rng.choice(values) if i % 3 else rng.uniform(-1e4, 1e4)) for i in range(3000)]
    df = spark.createDataFrame(rows, "rep string, id long, gross double").repartition(7)
    order = [F.col("gross").desc(), F.col("id")]
    found = sequence(df, ["rep"], order, -value_band(F.col("gross")))
    both = found.withColumn("plain", sequence_over(["rep"], order))
    assert both.count() == 3000 and both.where("sample_sequence <> plain").count() == 0


def test_medians(spark):
    rows = [("odd", 3.0), ("odd", -1.0), ("odd", 3.5), ("even", 1.0), ("even", 2.0), ("even", 2.0), ("even", 9.0), ("even", None), ("none", None)]
    found = medians(spark.createDataFrame(rows, "kind string, hours double"), ["kind"], "hours")
    assert {r.kind: r.hours for r in found.collect()} == {"odd": 3.0, "even": 2.0}
    halves = medians(spark.createDataFrame([(1, 1.0), (1, 2.0)], "kind int, hours double"), ["kind"], "hours")
    assert math.isclose(halves.first().hours, 1.5)


def test_rows_without_a_key_stay_and_match_nothing(spark):
    rows = spark.createDataFrame([(1, 10), (2, None), (3, None), (4, 11)], "id long, plan long")
    plans = spark.createDataFrame([(10, "a"), (None, "b")], "other long, name string")
    for threshold in ("-1", "10m"):
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        found = join_optional(rows, plans, "plan", "other")
        assert sorted(map(tuple, found.collect())) == [(1, 10, "a"), (2, None, None), (3, None, None), (4, 11, None)]
