"""Missing rates, corrected prices, group exposure and queries lost to bad data or timeouts."""

import datetime as dt
from decimal import Decimal as D

import pytest

from ledgerloom.plans import credit, errors, price_quality
from ledgerloom.testing import assert_same_rows

TABLES = ["holdings", "nav_prices", "fx_rates", "customer_master", "ar_items", "sales_orders", "invoices", "query_history"]


@pytest.mark.parametrize("job, sql", [
    (price_quality.fx_rate_gaps, price_quality.FX_RATE_GAPS_SQL),
    (price_quality.nav_restatement_impact, price_quality.NAV_RESTATEMENT_IMPACT_SQL),
    (credit.group_credit_exposure, credit.GROUP_CREDIT_EXPOSURE_SQL),
    (errors.data_error_root_causes, errors.DATA_ERROR_ROOT_CAUSES_SQL),
    (errors.timeout_analysis, errors.TIMEOUT_ANALYSIS_SQL)])
def test_jobs_equal_their_sql(spark, sf001, job, sql):
    assert assert_same_rows(job(spark, sf001), sql, sf001, TABLES) > 0


def day(n):
    return dt.date(2024, 1, n)


def test_gaps_and_restatements_of_few_positions(spark):
    holdings = spark.createDataFrame(
        [(day(3), "a", "f", "USD", D(10), D(1), None), (day(3), "a", "f", "USD", D(10), D(1), None),
         (day(6), "b", "f", "USD", D(5), D(1), None), (day(3), "b", "f", None, D(2), D(1), None)],
        "holding_date date, account_id string, fund_id string, currency string, quantity decimal(18,6), "
        "cost_price decimal(18,6), market_value_local decimal(18,2)")
    nav = spark.createDataFrame(
        [("f", day(3), None, D(2), "USD"), ("f", day(3), dt.datetime(2024, 1, 4), D(3), "USD"), ("f", day(6), None, D(4), "USD"),
         ("g", day(3), None, D(2), "USD"), ("g", day(3), dt.datetime(2024, 1, 4), D(2), "USD")],
        "fund_id string, price_date date, created_ts timestamp_ntz, nav_per_unit decimal(18,6), currency string")
    fx = spark.createDataFrame([("USD", "EUR", day(2), D(2)), ("USD", "EUR", day(5), D(2)), ("USD", "GBP", day(3), D(2))],
                               "from_currency string, to_currency string, rate_date date, exchange_rate decimal(18,8)")
    gaps = {tuple(r) for r in price_quality.rate_gaps(holdings, nav, fx).collect()}
    assert gaps == {("USD", day(3), 1, D(30), day(2)), ("USD", day(4), 0, D(0), day(2)), ("USD", day(6), 1, D(20), day(5))}
    changed = {(r.fund_id, r.restatements, r.positions, r.value_change_eur)
               for r in price_quality.restatement_impact(holdings, nav, fx).collect()}
    assert changed == {("f", 1, 2, D(12)), ("g", 1, 0, D(0))}
    assert price_quality.rate_gaps(holdings.limit(0), nav, fx.limit(0)).isEmpty()
