from datetime import datetime

from fixtures import frame, ts
from pyspark.sql import functions as F

from auditkit.functions import people
from auditkit.functions.periods import Period, shift_months
from auditkit.plans.kyc import material_change


def _client(spark, rows):
    base = {"branch_id": 1, "dealer_code": "D", "last_name": "L", "setup_at": ts("2020-01-01")}
    return frame(spark, "client", [{**base, **r} for r in rows])


def test_ages_and_sentinels(spark):
    as_of = datetime(2026, 6, 30, 12)
    df = _client(spark, [
        {"client_id": 1, "born_at": ts("1956-12-31")},
        {"client_id": 2, "born_at": None},
        {"client_id": 3, "born_at": ts("1900-01-01")},
    ])
    got = {r.client_id: (r.c, r.e) for r in df.select(
        "client_id", people.calendar_age(as_of).alias("c"), people.exact_age(as_of).alias("e")).collect()}
    assert got == {1: (70, 69), 2: (0, None), 3: (0, 126)}


def test_exact_age_on_leap_day(spark):
    df = _client(spark, [{"client_id": 1, "born_at": ts("1956-02-29")}])
    row = df.select(people.exact_age(datetime(2026, 2, 28, 12)).alias("e")).first()
    assert row.e == 70


def test_names(spark):
    df = _client(spark, [
        {"client_id": 1, "tax_id": 0, "registered_name": "Reg Name", "first_name": "A", "last_name": "B"},
        {"client_id": 2, "tax_id": 12, "first_name": None, "last_name": "B"},
        {"client_id": 3, "tax_id": 12, "first_name": "Ann ", "last_name": " Lee"},
    ])
    got = {r.client_id: r.n for r in df.select("client_id", people.client_name().alias("n")).collect()}
    assert got == {1: "Reg Name", 2: None, 3: " Lee, Ann "}


def test_knowledge_labels(spark):
    df = spark.createDataFrame([(" n",), ("E",), ("x ",), (None,)], "knowledge string")
    got = [r.k for r in df.select(people.knowledge_label().alias("k")).collect()]
    assert got == ["Poor", "Excellent", "x", None]


def test_material_fields(spark):
    rows = [(f, "KYC", "v") for f in ("SETUP_DT", "MANDATE", "USER_SYSID", None, "WIDTH", "UPDATED", "XDT")]
    rows += [("WIDTH", "kyc", "   "), ("WIDTH", "other", "v"), ("WIDTH", "pln ", "v")]
    df = spark.createDataFrame(rows, "field string, table_name string, new_value string")
    kept = [(r.field, r.table_name) for r in df.where(material_change()).collect()]
    assert kept == [("WIDTH", "KYC"), ("XDT", "KYC"), ("WIDTH", "pln ")]


def test_periods():
    as_of = datetime(2026, 9, 30, 12)
    assert Period.year_to_date(as_of) == Period(datetime(2026, 1, 1), as_of)
    assert Period.trailing_months(as_of).start == datetime(2025, 9, 30, 12)
    assert shift_months(datetime(2024, 3, 31), -1) == datetime(2024, 2, 29)


def test_period_bounds_are_half_open(spark):
    p = Period.year_to_date(datetime(2026, 9, 30, 12))
    df = spark.createDataFrame([(ts("2026-01-01 00:00:00"),), (ts("2026-09-30 12:00:00"),), (ts("2025-12-31 23:59:59"),)],
                               "t timestamp_ntz")
    assert [r.t for r in df.where(p.contains(F.col("t"))).collect()] == [ts("2026-01-01 00:00:00")]
