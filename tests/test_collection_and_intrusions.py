"""Roll rates, expected receipts and streaks of failed logins."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import collection, intrusions, receivables
from ledgerloom.testing import assert_same_rows

TABLES = ["ar_items", "customer_master", "login_history", "query_history"]


@pytest.mark.parametrize("job, sql", [
    (collection.receivables_roll_rates, collection.RECEIVABLES_ROLL_RATES_SQL),
    (collection.cash_receipts_forecast, collection.CASH_RECEIPTS_FORECAST_SQL),
    (intrusions.failed_login_streaks, intrusions.FAILED_LOGIN_STREAKS_SQL)])
def test_jobs_equal_their_sql(spark, sf001, job, sql):
    assert assert_same_rows(job(spark, sf001), sql, sf001, TABLES) > 0


def test_roll_rates_end_in_the_open_amounts_of_each_month(spark, sf001):
    rolled = (collection.receivables_roll_rates(spark, sf001).filter("to_bucket != 'CLEARED'")
              .groupBy("month_end").agg(F.sum("amount")))
    trend = receivables.ar_aging_trend(spark, sf001).groupBy("month_end").agg(F.sum("open_amount"))
    assert {tuple(r) for r in rolled.collect()} == {tuple(r) for r in trend.collect() if r[1]}


def test_a_streak_runs_over_midnight_and_ends_with_a_login(spark):
    # logins and statements made up for this test
    start = dt.datetime(2024, 3, 1, 23, 57)
    tries = [(f"l{n}", start + dt.timedelta(minutes=n), "Eve" if n % 2 else "EVE", f"10.0.0.{n % 3}", "NO") for n in range(6)]
    logins = spark.createDataFrame(
        [("l-", start - dt.timedelta(days=1), "eve", None, "YES"), *tries, ("l6", start + dt.timedelta(hours=1), "eve", "10.0.0.2", "YES"),
         *((f"m{n}", start + dt.timedelta(days=2), "eve", None, "NO") for n in range(7)),
         *((f"n{n}", start, "bob", None, "NO") for n in range(5))],
        "login_id string, event_timestamp timestamp_ntz, user_name string, client_ip string, is_success string")
    queries = spark.createDataFrame(
        [("eve", start, "DROP"), ("eve", start + dt.timedelta(hours=1), "DROP"), ("EVE", start + dt.timedelta(hours=24), "SELECT"),
         ("eve", start + dt.timedelta(hours=25), "DROP"), ("bob", start + dt.timedelta(hours=2), "DROP")],
        "user_name string, start_time timestamp_ntz, query_type string")
    got = {r.first_login_id: tuple(r)[4:] for r in
           intrusions.followed(intrusions.login_streaks(logins), queries).collect()}
    assert got == {"l0": (6, 3, start + dt.timedelta(hours=1), True, 2, 1), "m0": (7, 0, None, None, 0, 0)}
