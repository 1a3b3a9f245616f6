import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.maintenance import TableVersions
from ledgerloom.plans import statements
from ledgerloom.sources.tables import Sources
from ledgerloom.testing import assert_same_rows

TABLES = ["holdings", "nav_prices", "fx_rates", "fund_accounts", "fund_transactions"]


@pytest.mark.parametrize("job, sql", [
    (statements.client_monthly_statement, statements.CLIENT_MONTHLY_STATEMENT_SQL),
    (statements.aum_revisions, statements.AUM_REVISIONS_SQL)])
def test_jobs_equal_their_sql(spark, sf001, job, sql):
    assert assert_same_rows(job(spark, sf001), sql, sf001, TABLES) > 0


def test_published_values_never_change(spark, sf0001, scratch):
    holdings, nav, fx = (Sources(spark, sf0001).raw(t) for t in TABLES[:3])
    table = TableVersions(spark, scratch)
    middle = holdings.agg(F.percentile_approx(F.unix_date("holding_date"), 0.5)).first()[0]
    early = F.unix_date("holding_date") <= middle
    statements.publish(table, holdings.filter(early), nav, fx)
    first, files = table.read(), set(table.files())
    doubled = nav.withColumn("nav_per_unit", (F.col("nav_per_unit") * 2).cast("decimal(18,6)"))
    statements.publish(table, holdings, doubled, fx)
    kept = table.read().filter(early)
    assert files < set(table.files()) and table.read().count() > first.count() > 0
    assert kept.exceptAll(first).isEmpty() and first.exceptAll(kept).isEmpty()


def test_a_month_without_holdings_repeats_the_value(spark):
    day = dt.date
    holdings = spark.createDataFrame(
        [(day(2024, 1, 30), "a", "f", "EUR", D(1), D(1), None), (day(2024, 1, 31), "a", "f", "EUR", D(3), D(1), None),
         (day(2024, 3, 1), "b", "f", "EUR", D(4), D(1), None)],
        "holding_date date, account_id string, fund_id string, currency string, quantity decimal(18,6), "
        "cost_price decimal(18,6), market_value_local decimal(18,2)")
    nav = spark.createDataFrame([("f", d, None, D(10), "EUR") for d in (day(2024, 1, 31), day(2024, 3, 1))],
                                "fund_id string, price_date date, created_ts timestamp_ntz, nav_per_unit decimal(18,6), currency string")
    fx = spark.createDataFrame([], "from_currency string, to_currency string, rate_date date, exchange_rate decimal(18,8)")
    accounts = spark.createDataFrame([("a", "c"), ("d", "e")], "account_id string, client_id string")
    moves = spark.createDataFrame(
        [("t", None, day(2024, 2, 5), "a", "f", "buy", D(7), "EUR"), ("u", None, day(2024, 2, 6), "a", "f", "FEE", D(-2), "EUR")],
        "transaction_id string, updated_ts timestamp_ntz, transaction_date date, account_id string, fund_id string, "
        "transaction_type string, net_amount decimal(18,2), currency string")
    got = {(r.client_id, r.statement_month.month): tuple(r)[2:] for r in
           statements.monthly_statements(holdings, nav, fx, accounts, moves).collect()}
    assert got == {("c", 1): (None, 0, None, 30, 0, 0), ("c", 2): (30, 7, -7, 30, 0, 2), ("c", 3): (30, 0, -30, 0, 0, 0),
                   ("e", 1): (None, 0, None, 0, 0, 0), ("e", 2): (0, 0, 0, 0, 0, 0), ("e", 3): (0, 0, 0, 0, 0, 0)}
