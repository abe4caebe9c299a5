"""The seeded sample picks each candidate at rate k/n over many seeds.  Rows are made up for the test."""

from pyspark.sql import functions as F

from auditkit.operators.sampling import seeded_sample


def test_selection_rate_matches_k_over_n(spark):
    n, k, draws = 10, 3, 2000
    rows = [("g", i) for i in range(n)] + [("h", i) for i in range(2)]
    df = spark.createDataFrame(rows, "grp string, item int")
    # One copy of the candidates per draw; the draw number enters the hash like a seed.
    copies = df.withColumn("draw", F.explode(F.sequence(F.lit(0), F.lit(draws - 1))))
    picks = seeded_sample(copies, ["draw", "grp"], "item", 5, F.lit(k), k)
    counts = {(r.grp, r.item): r["count"] for r in picks.groupBy("grp", "item").count().collect()}
    for i in range(n):
        rate = counts.get(("g", i), 0) / draws
        assert abs(rate - k / n) < 0.05
    assert counts[("h", 0)] == draws and counts[("h", 1)] == draws
    per_draw = picks.groupBy("draw", "grp").count().groupBy("grp").agg(F.min("count"), F.max("count")).collect()
    assert sorted((r.grp, r[1], r[2]) for r in per_draw) == [("g", k, k), ("h", 2, 2)]
