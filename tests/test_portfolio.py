import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerloom.plans import portfolio as P
from ledgerloom.testing import assert_same_rows


def test_valuation_matches_sql(spark, sf001):
    assert_same_rows(P.holdings_valuation(spark, sf001), P.HOLDINGS_VALUATION_SQL, sf001,
                     ["holdings", "nav_prices", "fx_rates"])


def test_classification_matches_sql(spark, sf001):
    assert_same_rows(P.transaction_classification(spark, sf001),
                     P.TRANSACTION_CLASSIFICATION_SQL, sf001, ["fund_transactions", "fx_rates"])


def test_missing_price_and_rate_rules(spark):
    d = dt.date(2024, 7, 1)
    holdings = spark.createDataFrame(
        [(d, "A", "F1", Decimal("10"), Decimal("1"), None, None, "USD", "S", None, None),
         (d, "A", "F2", Decimal("10"), Decimal("1"), None, None, "EUR", "S", None, None),
         (d, "A", "F3", Decimal("10"), None, None, None, None, "S", None, None)],
        "holding_date date, account_id string, fund_id string, quantity decimal(18,6), "
        "cost_price decimal(18,6), cost_value_local decimal(18,2), "
        "market_value_local decimal(18,2), currency string, source_system string, "
        "created_ts timestamp_ntz, updated_ts timestamp_ntz")
    nav = spark.createDataFrame(
        [(d, "F1", Decimal("2.5"), None, None, "USD", "S", dt.datetime(2024, 7, 1, 1)),
         (d, "F1", Decimal("3.5"), None, None, "USD", "S", dt.datetime(2024, 7, 2, 1))],
        "price_date date, fund_id string, nav_per_unit decimal(18,6), "
        "daily_return_pct decimal(10,6), ytd_return_pct decimal(10,6), currency string, "
        "source_system string, created_ts timestamp_ntz")
    fx = spark.createDataFrame([], "rate_date date, from_currency string, to_currency string, "
                                   "exchange_rate decimal(18,8), source_system string, "
                                   "created_ts timestamp_ntz")
    rows = {r["fund_id"]: r for r in P.value_holdings(holdings, nav, fx).collect()}
    assert rows["F1"]["market_value_eur"] == Decimal("35.00")  # restated price wins
    assert rows["F1"]["missing_rate"] and not rows["F1"]["missing_price"]
    assert rows["F2"]["missing_price"] and not rows["F2"]["missing_rate"]
    assert rows["F2"]["market_value_eur"] == Decimal("0.00")
    assert not rows["F3"]["missing_rate"] and rows["F3"]["cost_value_eur"] is None


def test_type_case_and_spaces_do_not_matter(spark, sf001):
    c = P.transaction_classification(spark, sf001)
    types = {r[0] for r in c.select("type").distinct().collect()}
    assert all(t == t.strip().upper() for t in types if t is not None)


def test_aum_reconciles_with_valuation(spark, sf001):
    v = P.holdings_valuation(spark, sf001).agg(F.sum("market_value_eur")).first()[0]
    a = P.aum_summary_from_sources(spark, sf001).agg(F.sum("market_value_eur")).first()[0]
    assert v == a


def test_snapshot_is_one_date(spark, sf001):
    s = P.portfolio_holdings_as_of(spark, sf001)
    assert s.select("snapshot_date").distinct().count() == 1


def test_time_series_first_row_change(spark, sf001):
    ts = P.aum_time_series_from_sources(spark, sf001)
    first = ts.groupBy("client_id", "mandate_type").agg(F.min("holding_date").alias("d"))
    j = ts.join(first, ["client_id", "mandate_type"]).filter(F.col("holding_date") == F.col("d"))
    assert j.filter(F.col("aum_change").isNotNull() | (F.col("aum_change_pct") != 0)).count() == 0


def test_nav_history_matches_sql(spark, sf001):
    assert_same_rows(P.nav_price_history_from_sources(spark, sf001), P.NAV_PRICE_HISTORY_SQL,
                     sf001, ["nav_prices"])


def test_cashflows_match_sql(spark, sf001):
    assert_same_rows(P.cashflow_summary_from_sources(spark, sf001), P.CASHFLOW_SUMMARY_SQL, sf001,
                     ["fund_transactions", "fx_rates"])


def test_account_performance_matches_sql(spark, sf001):
    assert_same_rows(P.account_performance_from_sources(spark, sf001), P.ACCOUNT_PERFORMANCE_SQL,
                     sf001, ["holdings", "nav_prices", "fx_rates", "fund_transactions"])


def test_aum_time_series_matches_sql(spark, sf001):
    assert_same_rows(P.aum_time_series_from_sources(spark, sf001), P.AUM_TIME_SERIES_SQL, sf001,
                     ["holdings", "nav_prices", "fx_rates", "fund_accounts"])


def test_dimension_and_snapshot_match_sql(spark, sf001):
    assert_same_rows(P.account_dimension_from_sources(spark, sf001), P.ACCOUNT_DIMENSION_SQL,
                     sf001, ["fund_accounts"])
    assert_same_rows(P.portfolio_holdings_as_of(spark, sf001), P.HOLDINGS_AS_OF_SQL, sf001,
                     ["holdings", "nav_prices", "fx_rates", "fund_accounts"])
