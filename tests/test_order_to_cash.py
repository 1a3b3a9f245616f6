import datetime as dt

from pyspark.sql import functions as F

from ledgerloom.plans import order_to_cash as O
from ledgerloom.testing import assert_same_rows

O2C_TABLES = ["sales_orders", "invoices", "payments", "payment_terms", "customer_master"]


def test_reconciliation_matches_sql(spark, sf001):
    assert assert_same_rows(O.o2c_reconciliation(spark, sf001), O.RECON_SQL, sf001,
                            O2C_TABLES) > 0


def test_customer_summary_matches_sql(spark, sf001):
    assert_same_rows(O.o2c_customer_summary(spark, sf001), O.CUSTOMER_SUMMARY_SQL, sf001,
                     O2C_TABLES)


def test_period_summary_matches_sql(spark, sf001):
    assert_same_rows(O.o2c_period_summary(spark, sf001), O.PERIOD_SUMMARY_SQL, sf001, O2C_TABLES)


def test_lifecycle_events_match_sql(spark, sf001):
    assert_same_rows(O.o2c_lifecycle_events(spark, sf001), O.LIFECYCLE_EVENTS_SQL, sf001,
                     ["sales_orders", "invoices", "payments"])


def test_current_state_matches_sql(spark, sf001):
    assert_same_rows(O.sales_order_current_state(spark, sf001), O.CURRENT_STATE_SQL, sf001,
                     ["sales_orders"])


def test_recon_keys_unique_and_labels(spark, sf001):
    r = O.o2c_reconciliation(spark, sf001)
    assert r.groupBy(*O.RECON_KEY).count().filter("count > 1").count() == 0
    statuses = {x[0] for x in r.select("reconciliation_status").distinct().collect()}
    assert statuses == {"NOT_INVOICED", "NOT_PAID", "CLOSED", "OPEN"}
    timings = {x[0] for x in r.select("payment_timing").distinct().collect()}
    assert {"ON_TIME", "LATE", "OVERDUE", "CURRENT"} >= timings and len(timings) >= 3


def test_payment_timing_edges(spark):
    df = spark.createDataFrame(
        [(dt.date(2024, 1, 10), dt.date(2024, 1, 10)), (dt.date(2024, 1, 11), dt.date(2024, 1, 10)),
         (None, dt.date(2024, 12, 30)), (None, dt.date(2024, 12, 31)), (None, None)],
        "paid date, due date")
    got = [r[0] for r in df.select(O.payment_timing(F.col("paid"), F.col("due"),
                                                    dt.date(2024, 12, 31))).collect()]
    assert got == ["ON_TIME", "LATE", "OVERDUE", "CURRENT", "CURRENT"]


def test_status_share_sums_to_100(spark, sf001):
    s = O.o2c_status_breakdown(spark, sf001).groupBy("source_system").agg(
        F.sum("share_pct").alias("t")).collect()
    assert all(abs(r["t"] - 100) < 0.1 for r in s)


def test_top_exposures_are_ranked(spark, sf001):
    rows = O.o2c_top_exposures(spark, sf001).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1)) and len(rows) <= 15
    vals = [r["total_outstanding"] for r in rows]
    assert vals == sorted(vals, reverse=True)


def test_reload_keeps_rows_no_longer_produced(spark, sf001):
    out = O.o2c_reload_by_source(spark, sf001)
    assert out.groupBy(*O.RECON_KEY).count().filter("count > 1").count() == 0
    other = out.filter(F.col("source_system") != "EMEA200")
    assert other.filter(F.col("loaded_as_of") != dt.date(2024, 11, 30)).count() == 0


def test_count_drift_flags_missing_system(spark, sf001):
    rows = {r["source_system"]: r for r in O.count_drift_by_system(spark, sf001).collect()}
    assert rows["LATAM400"]["flag"] == "ZERO_ROWS" and rows["LATAM400"]["current_count"] == 0


def test_rows_match_on_odd_tables(spark):
    import os
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same_rows(O.o2c_reconciliation(spark, odd), O.RECON_SQL, odd, O2C_TABLES)


def test_kpis_status_and_exposures_match_sql(spark, sf001):
    assert_same_rows(O.o2c_business_kpis(spark, sf001), O.BUSINESS_KPIS_SQL, sf001, O2C_TABLES)
    assert_same_rows(O.o2c_status_breakdown(spark, sf001), O.STATUS_BREAKDOWN_SQL, sf001,
                     O2C_TABLES)
    assert_same_rows(O.o2c_top_exposures(spark, sf001), O.TOP_EXPOSURES_SQL, sf001, O2C_TABLES)


def test_collection_and_uninvoiced_match_sql(spark, sf001):
    assert_same_rows(O.o2c_collection_performance(spark, sf001), O.COLLECTION_PERFORMANCE_SQL,
                     sf001, O2C_TABLES)
    assert_same_rows(O.o2c_uninvoiced_orders_by_month(spark, sf001), O.UNINVOICED_BY_MONTH_SQL,
                     sf001, O2C_TABLES)


def test_cycle_and_event_analytics_match_sql(spark, sf001):
    assert_same_rows(O.o2c_cycle_analysis(spark, sf001), O.CYCLE_ANALYSIS_SQL, sf001, O2C_TABLES)
    assert_same_rows(O.o2c_event_analytics(spark, sf001), O.EVENT_ANALYTICS_SQL, sf001,
                     ["sales_orders", "invoices", "payments"])


def test_completeness_metrics_and_aging_match_sql(spark, sf001):
    assert_same_rows(O.o2c_completeness_score(spark, sf001), O.COMPLETENESS_SCORE_SQL, sf001,
                     O2C_TABLES)
    assert_same_rows(O.o2c_reconciliation_metrics(spark, sf001), O.RECONCILIATION_METRICS_SQL,
                     sf001, O2C_TABLES)
    assert_same_rows(O.o2c_aging_distribution(spark, sf001), O.AGING_DISTRIBUTION_SQL, sf001,
                     O2C_TABLES)
