from pyspark.sql import functions as F

from ledgerloom.plans import cost as C
from ledgerloom.plans import errors as E
from ledgerloom.plans import workload as WL
from ledgerloom.testing import assert_same_rows


def test_error_classification_matches_sql(spark, sf001):
    assert assert_same_rows(E.error_classification(spark, sf001), E.ERROR_CLASSIFICATION_SQL,
                            sf001, ["query_history"]) > 0


def test_daily_cost_matches_sql(spark, sf001):
    assert_same_rows(C.daily_warehouse_cost_from_sources(spark, sf001),
                     C.DAILY_WAREHOUSE_COST_SQL, sf001, ["query_history"])


def test_queue_analysis_matches_sql(spark, sf001):
    assert_same_rows(WL.queue_analysis_from_sources(spark, sf001), WL.QUEUE_ANALYSIS_SQL, sf001,
                     ["query_history"])


def test_compilation_percentiles_match_sql(spark, sf001):
    assert_same_rows(WL.compilation_percentiles_from_sources(spark, sf001),
                     WL.COMPILATION_PERCENTILES_SQL, sf001, ["query_history"])


def test_category_rules_first_match(spark):
    msgs = ["SQL compilation error: syntax error line 1", "Object 'A.B' does not exist or not authorized.",
            "Insufficient privileges to operate on table 'X'", "NULL result in a non-nullable column",
            "Division by zero", None, "Numeric value 'abc' is not recognized"]
    df = spark.createDataFrame([(m,) for m in msgs], "m string")
    got = [r[0] for r in df.select(E.error_category(F.col("m"))).collect()]
    assert got == ["SYNTAX", "NOT_FOUND", "ACCESS", "NULL_VALUE", "DIVISION", "OTHER", "CONVERSION"]


def test_error_free_days_is_dense(spark, sf001):
    d = E.error_free_days_from_sources(spark, sf001)
    assert d.count() == 31


def test_approx_percentiles_within_rank_bound(spark, sf001):
    qh = E.query_log(spark, sf001)
    approx = WL.approx_compile_percentiles(qh).collect()
    vals = (qh.select(F.to_date("start_time").alias("d"),
                      (F.col("compilation_time") / 1000.0).alias("c"))
            .groupBy("d").agg(F.sort_array(F.collect_list("c")).alias("v")).collect())
    by_day = {r["d"]: r["v"] for r in vals}
    for r in approx:
        v = by_day[r["query_date"]]
        n = len(v)
        for p, col in ((0.5, "p50_s"), (0.95, "p95_s"), (0.99, "p99_s")):
            ranks = [i + 1 for i, x in enumerate(v) if x == r[col]]
            assert ranks and min(abs(k - p * n) for k in ranks) <= 0.01 * n + 1


def test_approx_distinct_users_within_five_percent(spark, sf001):
    raw = E.query_log(spark, sf001).sparkSession.read.parquet(sf001 + "/query_history.parquet")
    approx = {r["query_date"]: r for r in WL.approx_daily_active_users(raw).collect()}
    exact = raw.groupBy(F.to_date("start_time").alias("d")).agg(
        F.count_distinct("user_name").alias("u")).collect()
    for r in exact:
        assert abs(approx[r["d"]]["users"] - r["u"]) <= max(1, round(0.05 * r["u"]))


def test_wait_type_is_largest_wait(spark, sf001):
    w = WL.wait_analysis_from_sources(spark, sf001)
    assert w.filter(F.col("wait_s") <= 5).count() == 0


def test_long_queries_match_sql(spark, sf001):
    assert_same_rows(WL.long_queries_from_sources(spark, sf001), WL.LONG_QUERIES_SQL, sf001,
                     ["query_history"])


def test_concurrency_matches_sql(spark, sf001):
    assert_same_rows(WL.concurrency_peaks_from_sources(spark, sf001), WL.CONCURRENCY_PEAKS_SQL,
                     sf001, ["query_history"])


def test_workload_reports_match_sql(spark, sf001):
    qh = ["query_history"]
    assert_same_rows(E.error_breakdown_from_sources(spark, sf001), E.ERROR_BREAKDOWN_SQL, sf001, qh)
    assert_same_rows(WL.warehouse_utilization_from_sources(spark, sf001),
                     WL.WAREHOUSE_UTILIZATION_SQL, sf001, qh)
    assert_same_rows(WL.wait_analysis_from_sources(spark, sf001), WL.WAIT_ANALYSIS_SQL, sf001, qh)
    assert_same_rows(WL.access_patterns_from_sources(spark, sf001), WL.ACCESS_PATTERNS_SQL,
                     sf001, qh)
    assert_same_rows(WL.role_usage_from_sources(spark, sf001), WL.ROLE_USAGE_SQL, sf001, qh)


def test_rounding_follows_the_stored_binary_value(spark):
    from ledgerloom.functions.columns import round_double
    df = spark.createDataFrame([(1.015,), (0.285,), (2.675,), (-1.015,), (None,)], "x double")
    got = [r[0] for r in df.select(round_double(F.col("x"), 2)).collect()]
    assert got == [1.01, 0.28, 2.68, -1.01, None]


def test_error_rate_and_recurring_errors_match_sql(spark, sf001):
    assert_same_rows(E.daily_error_rate_from_sources(spark, sf001), E.DAILY_ERROR_RATE_SQL,
                     sf001, ["query_history"])
    assert_same_rows(E.recurring_errors_from_sources(spark, sf001), E.RECURRING_ERRORS_SQL,
                     sf001, ["query_history"])


def test_spill_and_ddl_match_sql(spark, sf001):
    assert_same_rows(WL.spill_analysis_from_sources(spark, sf001), WL.SPILL_ANALYSIS_SQL, sf001,
                     ["query_history"])
    assert_same_rows(WL.ddl_changes_from_sources(spark, sf001), WL.DDL_CHANGES_SQL, sf001,
                     ["query_history"])


def test_monthly_cost_and_anomalies_match_sql(spark, sf001):
    assert_same_rows(C.monthly_cost_from_sources(spark, sf001), C.MONTHLY_COST_SQL, sf001,
                     ["query_history"])
    assert_same_rows(C.cost_anomalies_from_sources(spark, sf001), C.COST_ANOMALIES_SQL, sf001,
                     ["query_history"])


def test_cost_by_model_matches_sql(spark, sf001):
    assert_same_rows(C.cost_by_model_from_sources(spark, sf001), C.COST_BY_MODEL_SQL, sf001,
                     ["query_history"])


def test_failure_cost_matches_sql(spark, sf001):
    assert_same_rows(E.failure_cost_from_sources(spark, sf001), E.FAILURE_COST_SQL, sf001,
                     ["query_history"])
