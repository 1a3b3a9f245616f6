import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import receivables as R
from ledgerloom.testing import assert_same_rows


def test_aging_mart_matches_sql(spark, sf001):
    n = assert_same_rows(R.ar_aging_mart(spark, sf001), R.AR_AGING_MART_SQL, sf001,
                         ["ar_items", "customer_master"])
    assert n > 0


def test_overdue_by_bucket_matches_sql(spark, sf001):
    assert_same_rows(R.ar_overdue_by_type_bucket(spark, sf001),
                     R.AR_OVERDUE_BY_TYPE_BUCKET_SQL, sf001, ["ar_items", "customer_master"])


def test_customer_dimension_matches_sql(spark, sf001):
    assert_same_rows(R.customer_dimension_from_sources(spark, sf001),
                     R.CUSTOMER_DIMENSION_SQL, sf001, ["customer_master"])


def test_aging_buckets_at_edges(spark):
    days = [None, -5, 0, 1, 30, 31, 60, 61, 90, 91, 120, 121, 150, 151, 180, 181, 360, 361]
    df = spark.createDataFrame([(d,) for d in days], "d int")
    got = [r[0] for r in df.select(R.aging_bucket(F.col("d"))).collect()]
    assert got == ["361+", "CURRENT", "CURRENT", "1-30", "1-30", "31-60", "31-60", "61-90",
                   "61-90", "91-120", "91-120", "121-150", "121-150", "151-180", "151-180",
                   "181-360", "181-360", "361+"]


def test_amount_split_law_and_null_due_date(spark, sf001):
    mart = R.ar_aging_mart(spark, sf001)
    bad = mart.filter(F.col("net_due_date").isNotNull() & F.col("amount").isNotNull()
                      & ((F.col("current_amt") + F.col("past_due_amt")) != F.col("amount")))
    assert bad.count() == 0
    nodue = mart.filter(F.col("net_due_date").isNull()).select("aging_bucket", "current_amt",
                                                               "past_due_amt").distinct().collect()
    for r in nodue:
        assert r["aging_bucket"] == "361+" and float(r["current_amt"]) == 0


def test_internal_class_by_name_pattern(spark):
    df = spark.createDataFrame([("E", " interco gmbh "), ("I", None), (None, None), ("E", "Acme")],
                               "t string, n string")
    got = [r[0] for r in df.select(R.customer_class(F.col("t"), F.col("n"))).collect()]
    assert got == ["INTERNAL", "INTERNAL", "EXTERNAL", "EXTERNAL"]


def test_build_writes_and_checks(spark, sf001, scratch):
    target = os.path.join(scratch, "ar_aging")
    report = R.build_aging_mart(spark, sf001, target)
    res = {r["check_name"]: r["status"] for r in report.results.collect()}
    assert res == {"ar_aging_key_unique": "PASS", "ar_aging_key_not_null": "PASS",
                   "ar_aging_bucket_accepted": "PASS", "ar_aging_amount_split": "PASS"}
    from ledgerloom.operators.maintenance import TableVersions
    assert TableVersions(spark, target).read().count() == R.ar_aging_mart(spark, sf001).count()
    assert TableVersions(spark, os.path.join(target + "_checks", "ar_aging_key_unique")).read() \
        is not None


def test_fiscal_calendar_labels(spark):
    cal = R.fiscal_calendar(spark, "2024-02-28", "2024-03-01").collect()
    assert [r["fiscal_period"] for r in cal] == ["2024.02", "2024.02", "2024.03"]
    assert cal[0]["fiscal_year_quarter"] == "2024.Q1" and cal[0]["fiscal_day_key"] == "20240228"


def test_customer_history_matches_sql(spark, sf001):
    assert_same_rows(R.customer_history_scd2(spark, sf001), R.CUSTOMER_HISTORY_SQL, sf001,
                     ["customer_master"])


def test_customer_history_one_current_version(spark, sf001):
    h = R.customer_history_scd2(spark, sf001)
    per_key = h.groupBy(*R.CUSTOMER_KEY).agg(F.sum(F.col("is_current").cast("int")).alias("c"))
    assert per_key.filter("c != 1").count() == 0


def test_incremental_history_equals_full_rebuild(spark, sf001, scratch):
    from ledgerloom.operators.maintenance import TableVersions
    from ledgerloom.plans import loads as L
    cm = spark.read.parquet(sf001 + "/customer_master.parquet")
    early_root = os.path.join(scratch, "early")
    cm.filter(F.col("update_ts") < dt.datetime(2023, 6, 1)).write.parquet(
        os.path.join(early_root, "customer_master.parquet"))
    target = os.path.join(scratch, "history")
    L.load_customer_history(spark, early_root, target)
    L.load_customer_history(spark, sf001, target)
    table = TableVersions(spark, target)
    second = table.read()
    full = R.customer_history_scd2(spark, sf001)
    assert sorted(map(tuple, second.select(*full.columns).collect()), key=str) == \
        sorted(map(tuple, full.collect()), key=str)
    L.load_customer_history(spark, sf001, target)  # rerun on the same extract
    assert sorted(map(tuple, table.read().collect()), key=str) == \
        sorted(map(tuple, second.collect()), key=str)


def test_exposure_and_unmapped_match_sql(spark, sf001):
    assert_same_rows(R.ar_customer_exposure(spark, sf001), R.AR_CUSTOMER_EXPOSURE_SQL, sf001,
                     ["ar_items", "customer_master"])
    assert_same_rows(R.unmapped_customer_hierarchy(spark, sf001),
                     R.UNMAPPED_CUSTOMER_HIERARCHY_SQL, sf001, ["customer_master"])
