"""Builds that resume, exact medians, payment timing and failed logins."""

import dataclasses
import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.medians import exact_median
from ledgerloom.plans import builds, order_to_cash, platform


def test_a_build_reports_its_tables_and_totals_agree(spark, sf0001):
    got = {r.table_name: r for r in builds.finance_marts_build(spark, sf0001).collect()}
    assert len(got) == 6 and {r.status for r in got.values()} == {"SUCCESS"}
    assert got["o2c_reconciliation"].row_count == order_to_cash.recon_from_sources(spark, sf0001).count()
    assert len({got[t].control_total for t in ("o2c_reconciliation", "o2c_customer_summary", "o2c_period_summary")}) == 1


def test_a_retry_builds_only_what_failed_or_was_skipped(spark, scratch):
    calls = []

    def make(name, broken=False):
        def build(session, root, tables):
            calls.append(name)
            if broken:
                raise ValueError("no such source")
            return session.range(3).withColumn("k", F.lit(1) if name == "repeated" else F.col("id"))
        return build

    def marts(broken):
        return [builds.Mart("good", make("good"), ["k"], control="id"), builds.Mart("bad", make("bad", broken), ["k"]),
                builds.Mart("reader", make("reader"), ["k"], ["bad", "good"]), builds.Mart("last", make("last"), ["k"], ["reader"]),
                builds.Mart("repeated", make("repeated"), ["k"])]

    first = builds.build_marts(spark, "", scratch, marts(True))
    assert {r.table_name: (r.status, r.row_count, r.key_failures) for r in builds.table_log(spark, scratch, first).collect()} == {
        "good": ("SUCCESS", 3, 0), "bad": ("ERROR", 0, 0), "reader": ("SKIPPED", 0, 0), "last": ("SKIPPED", 0, 0),
        "repeated": ("FAIL", 3, 3)}
    calls.clear()
    second = builds.build_marts(spark, "", scratch, marts(False)[:4], retry_of=first)
    assert calls == ["bad", "reader", "last"]
    runs = {r.run_id: (r.tables_built, r.tables_failed, r.tables_skipped, r.status)
            for r in spark.read.parquet(f"{scratch}/run_log").collect()}
    assert runs == {first: (2, 2, 2, "ERROR"), second: (3, 0, 0, "SUCCESS")}
    assert dataclasses.is_dataclass(builds.Mart)


@pytest.mark.parametrize("small", [100_000, 10])
def test_medians_are_exact(spark, small):
    draw = random.Random(4)
    groups = {"even": [draw.gauss(0, 9) for _ in range(3_000)], "ties": [float(draw.randint(0, 3)) for _ in range(2_001)],
              "two": [1.0, 4.0], "one": [7.5], None: [2.0, 3.0, 9.0]}
    rows = [(g, v) for g, values in groups.items() for v in values] + [("none", None), ("two", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    got = {r.g: r.m for r in exact_median(df, ["g"], "v", "m", small).collect()}
    assert got == pytest.approx({g: statistics.median(v) for g, v in groups.items()})


def test_payment_timing_and_rolling_days(spark, sf0001):
    got = order_to_cash.payment_timing_buckets(spark, sf0001)
    recon = order_to_cash.recon_from_sources(spark, sf0001).where("invoice_key <> 'NOT_INVOICED'")
    assert got.count() == recon.count() and got.where("at_risk is null or timing_bucket is null").count() == 0
    assert got.where("(payment_date is null) <> (timing_bucket like 'UNPAID%')").count() == 0
    month = [dt.date(2024, m, 5) for m in (1, 2, 4, 5)]
    rows = spark.createDataFrame([("c", "S", month[0], 10), ("c", "S", month[0], 20), ("c", "S", month[1], None),
                                  ("c", "S", month[2], 40), ("c", "S", month[3], 60), (None, "S", month[3], 1)],
                                 "customer_id string, source_system string, order_date date, days_order_to_cash int")
    out = {(r.customer_id, r.order_month.month): (r.paid_rows, r.avg_dso, r.rolling_dso)
           for r in order_to_cash.dso_by_customer_month(rows).collect()}
    assert out == {("c", 1): (2, 15, 15), ("c", 2): (0, None, 15), ("c", 4): (1, 40, 40), ("c", 5): (1, 60, 50), (None, 5): (1, 1, 1)}


def test_a_flagged_user_does_not_hide_an_address(spark):
    """The users and addresses are made up."""
    day = dt.datetime(2024, 12, 1, 8)
    rows = [("ANN", "10.0.0.1")] * 3 + [("ann", "10.0.0.1")] * 4 + [(f"U{k}", "10.0.0.9") for k in range(11)] + [
        (f"V{k}", None) for k in range(12)] + [(f"W{k}", "10.0.0.1") for k in range(5)]
    logins = spark.createDataFrame([(f"{k}", day, u, ip, "NO") for k, (u, ip) in enumerate(rows)],
                                   "login_id string, event_timestamp timestamp_ntz, user_name string, client_ip string, is_success string")
    assert {(r.scope, r.subject, r.failures) for r in platform.failed_logins(logins).collect()} == {
        ("USER", "ANN", 7), ("IP", "10.0.0.9", 11)}
