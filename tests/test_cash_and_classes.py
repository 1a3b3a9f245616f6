"""Cash application, customer classes at order time, the metric cube and month-end aging."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.asof import join_as_of
from ledgerloom.plans import cash, metrics, order_to_cash, receivables
from ledgerloom.testing import assert_same_rows

TABLES = ["sales_orders", "invoices", "payments", "payment_terms", "customer_master", "ar_items"]


@pytest.mark.parametrize("job, sql", [
    (cash.cash_application, cash.CASH_APPLICATION_SQL),
    (order_to_cash.revenue_by_class_at_order, order_to_cash.REVENUE_BY_CLASS_SQL),
    (metrics.o2c_metric_cube, metrics.METRIC_CUBE_SQL),
    (receivables.ar_aging_trend, receivables.AR_AGING_TREND_SQL)])
def test_jobs_equal_their_sql(spark, sf001, job, sql):
    assert assert_same_rows(job(spark, sf001), sql, sf001, TABLES) > 0


def test_a_pool_fills_open_lines_in_order(spark, scratch):
    invoices = spark.createDataFrame(
        [("S", "I", 1, D(100)), ("S", "I", 2, D(50)), ("S", "I", 3, None), ("S", "I", 4, D(80)), ("S", "J", 1, D(10))],
        "source_system string, invoice_id string, invoice_line int, invoice_amount_lcl decimal(18,2)")
    payments = spark.createDataFrame(
        [("a", "S", "I", 1, D(30)), ("b", "S", "I", None, D(100)), ("b", "S", "I", None, D(100)), ("c", "S", "I", 9, D(25)),
         ("d", "S", "J", 1, D(15)), ("e", "S", "J", None, D(5)), ("f", "S", "K", 1, D(7)), ("g", "T", "I", 1, D(-3))],
        "payment_id string, source_system string, invoice_id string, invoice_line int, payment_amount_lcl decimal(18,2)")
    applied = cash.apply_cash(invoices, payments, f"{scratch}/cash")
    got = {(r.invoice_id, r.invoice_line): (r.paid_direct, r.paid_from_pool, r.open_amount) for r in applied.collect()}
    assert got == {("I", 1): (30, 70, 0), ("I", 2): (0, 50, 0), ("I", 3): (0, 0, 0), ("I", 4): (0, 5, 75),
                   ("J", 1): (15, 0, -5)}
    left = {(r.source_system, r.invoice_id): (r.unapplied, r.reason)
            for r in spark.read.parquet(f"{scratch}/cash/unapplied").collect()}
    assert left == {("S", "J"): (5, "MORE_THAN_OPEN"), ("S", "K"): (7, "UNKNOWN_INVOICE"), ("T", "I"): (-3, "UNKNOWN_INVOICE")}


def test_rows_meet_the_state_of_their_own_day(spark):
    day = dt.datetime(2024, 1, 1)
    states = spark.createDataFrame(
        [("a", day + dt.timedelta(days=d, hours=h), v) for d, h, v in ((2, 1, "x"), (2, 9, "y"), (5, 0, None))],
        "k string, since timestamp_ntz, v string")
    rows = spark.createDataFrame([(k, (day + dt.timedelta(days=d)).date() if d is not None else None)
                                  for k, d in (("a", 1), ("a", 2), ("a", 2), ("a", 4), ("a", 6), ("b", 4), (None, 4), ("a", None))],
                                 "k string, day date")
    got = [(r.k, r.day and r.day.day - 1, r.state and r.state.v, r.state is not None)
           for r in join_as_of(rows, states, ["k"], "day", "since").collect()]
    assert sorted(got, key=str) == sorted([("a", 1, None, False), ("a", 2, "y", True), ("a", 2, "y", True), ("a", 4, "y", True),
                                           ("a", 6, None, True), ("b", 4, None, False), (None, 4, None, False),
                                           ("a", None, None, False)], key=str)


def test_a_null_value_is_no_subtotal_in_the_cube(spark):
    rows = spark.createDataFrame([(None, "E", "OPEN", 1), ("DE", "E", "OPEN", 2)],
                                 "customer_country string, customer_type string, reconciliation_status string, x int")
    got = metrics.query_cube(rows, metrics.portfolio_view(), ["rows"], ["Country", "status"]).collect()
    assert {(r.grouped_by, r.customer_country, r.row_count) for r in got if "status" not in r.grouped_by} == {
        ("", None, 2), ("customer_country", None, 1), ("customer_country", "DE", 1)}


def test_the_last_month_of_the_trend_is_the_aging_mart(spark, sf001):
    last = receivables.ar_aging_trend(spark, sf001).where(F.col("month_end") == receivables.AS_OF)
    trend = {r.customer_class: (r.open_items, r.open_amount, r.past_due_amt) for r in last.collect()}
    mart = receivables.ar_aging_mart(spark, sf001).where("posting_date <= '2024-12-31'").groupBy("customer_class").agg(
        F.count("*").alias("n"), F.sum("amount").alias("a"), F.sum("past_due_amt").alias("p")).collect()
    assert trend == {r.customer_class: (r.n, r.a, r.p) for r in mart}
