"""Operators without a source table of their own, on small frames built here.

The log rows below (logins, tasks, streams, configuration, run-log text) are
made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from ledgerloom.functions.columns import ts_ntz
from ledgerloom.operators import checks as C
from ledgerloom.operators.maintenance import scd2_dimension
from ledgerloom.plans import metrics as M
from ledgerloom.plans import order_to_cash as O
from ledgerloom.plans import platform as PL
from ledgerloom.plans import quality as Q

T0 = dt.datetime(2024, 12, 31, 10)


def test_payment_buckets(spark):
    d = dt.date(2024, 12, 1)
    df = spark.createDataFrame(
        [(dt.date(2024, 11, 20), d), (d, d), (dt.date(2024, 12, 15), d), (None, d),
         (None, dt.date(2025, 1, 5)), (None, dt.date(2024, 9, 1))], "paid date, due date")
    got = [(r["payment_bucket"], r["at_risk"]) for r in
           O.classify_payments(df, "paid", "due", dt.date(2024, 12, 31)).collect()]
    assert got == [("EARLY", False), ("ON_TIME", False), ("LATE_1_30", False),
                   ("UNPAID_1_30", False), ("UNPAID_CURRENT", False), ("UNPAID_90_PLUS", True)]


def test_semantic_view_matches_report(spark, sf001):
    recon = O.o2c_reconciliation(spark, sf001)
    names = ["total_revenue", "order_count", "invoice_count", "payment_count", "customer_count",
             "total_outstanding", "row_count"]
    got = M.query_metrics(recon, M.reconciliation_view(), ["revenue"] + names[1:], ["system"])
    ref = O.reconciliation_metrics(recon).select("source_system", *names)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, ref.collect()))


def test_top_orders_by_value(spark, sf001):
    rows = O.top_orders_by_value(O.o2c_reconciliation(spark, sf001)).orderBy("rank").collect()
    vals = [r["order_amount_lcl"] for r in rows]
    assert len(rows) == 20 and vals == sorted(vals, reverse=True)


def test_scd2_dimension_marks_deleted_keys(spark):
    h = spark.createDataFrame(
        [("A", T0, None, 1, True, "ACTIVE"), ("B", T0 - dt.timedelta(days=2), T0, 1, False, "HISTORICAL")],
        "k string, valid_from timestamp_ntz, valid_to timestamp_ntz, version_number int, "
        "is_current boolean, version_status string")
    got = {r["k"]: r for r in scd2_dimension(h, ["k"]).collect()}
    assert got["A"]["dimension_status"] == "ACTIVE" and not got["A"]["is_deleted"]
    assert got["B"]["dimension_status"] == "DELETED" and got["B"]["deleted_at"] == T0


def test_aggregate_recency_and_count_checks(spark):
    df = spark.createDataFrame([(1, T0), (2, T0)], "v int, ts timestamp_ntz")
    checks = [C.check_aggregate(df, F.count(F.lit(1)), lo=3, name="min_rows"),
              C.check_recency(df, "ts", 24, ts_ntz("2025-01-01 00:00:00")),
              C.check_equal_counts(df, df.limit(1))]
    res = {r["check_name"]: r["status"] for r in C.run_checks(df, checks, "t").results.collect()}
    assert res == {"min_rows": "FAIL", "recency_ts": "PASS", "row_count_equal": "FAIL"}


def test_row_count_tracking(spark):
    df = spark.createDataFrame([(1, T0)], "v int, ts timestamp_ntz")
    r = Q.row_count_tracking({"t": (df, "raw", "ts")}).first()
    assert r["row_count"] == 1 and r["latest_load"] == T0


def test_logins(spark):
    rows = [(T0, "u1", "10.0.0.1", "JDBC", "PASSWORD", "NO", "bad")] * 6 + \
           [(T0, "u2", "10.0.0.2", "JDBC", "PASSWORD", "YES", None)]
    lg = spark.createDataFrame(rows, "event_timestamp timestamp_ntz, user_name string, "
                                     "client_ip string, reported_client_type string, "
                                     "first_authentication_factor string, is_success string, "
                                     "error_message string")
    s = {r["user_name"]: r for r in PL.login_summary(lg).collect()}
    assert s["u1"]["failure_pct"] == 100.0 and s["u2"]["failures"] == 0
    f = PL.failed_logins(lg).collect()
    assert [(r["scope"], r["subject"]) for r in f] == [("USER", "u1")]


def test_tasks_streams_and_alerts(spark):
    hist = spark.createDataFrame(
        [("t1", T0, T0 + dt.timedelta(seconds=5), T0 + dt.timedelta(seconds=700), "SUCCEEDED"),
         ("t1", T0, T0, T0 + dt.timedelta(seconds=10), "FAILED")],
        "name string, scheduled_time timestamp_ntz, query_start_time timestamp_ntz, "
        "completed_time timestamp_ntz, state string")
    runs, per = PL.task_performance(hist)
    assert runs.orderBy("duration_s").collect()[-1]["duration_tier"] == "VERY_SLOW"
    p = per.first()
    assert p["health"] == "DEGRADED" and p["success_pct"] == 50.0
    deps = {r["name"]: r for r in PL.task_dependencies(spark.createDataFrame(
        [("a", "schedule 5 minutes as select 1"), ("b", "after a as select 2")],
        "name string, definition string")).collect()}
    assert deps["a"]["role"] == "ROOT" and deps["b"]["predecessor"] == "a"
    streams = PL.stream_staleness(spark.createDataFrame(
        [("s1", False, dt.datetime(2025, 1, 1, 12)), ("s2", True, dt.datetime(2025, 2, 1)),
         ("s3", False, dt.datetime(2025, 3, 1))],
        "stream_name string, stale boolean, stale_after timestamp_ntz"))
    st = {r["stream_name"]: r["stream_status"] for r in streams.collect()}
    assert st == {"s1": "EXPIRING", "s2": "STALE", "s3": "HEALTHY"}
    alerts = {r["alert_type"] for r in PL.task_alerts(per, streams).collect()}
    assert alerts == {"TASK_FAILURES", "SLOW_TASK", "STREAM_STALENESS"}


def test_config_resolution_and_changes(spark):
    cfg = spark.createDataFrame(
        [("MODEL", "m1", "WH_L", 1, True, None, None),
         ("LAYER", "core", "WH_M", 2, True, None, None),
         ("DEFAULT", "DEFAULT", "WH_S", 9, True, None, None),
         ("PROJECT", "p", "WH_X", 0, False, None, None)],
        "config_scope string, scope_name string, warehouse_name string, priority bigint, "
        "is_active boolean, effective_from date, effective_to date")
    req = spark.createDataFrame([("r1", "m1", "core", "p", "prod"), ("r2", "m2", "stage", "p", "prod")],
                                "request_id string, model string, layer string, project string, "
                                "environment string")
    got = {r["request_id"]: r["warehouse_name"]
           for r in PL.resolve_config(req, cfg, "2024-12-31", "WH_FALLBACK").collect()}
    assert got == {"r1": "WH_L", "r2": "WH_S"}
    ch = spark.createDataFrame([("MODEL", "m1", "WH_XL", 1, True, None, None),
                                ("MODEL", "m9", "WH_S", 1, True, None, None)], cfg.schema)
    new_cfg, hist = PL.apply_config_changes(cfg.withColumn("updated_at", F.lit(None).cast("timestamp_ntz")), ch)
    kinds = {r["scope_name"]: r["change_type"] for r in hist.collect()}
    assert kinds == {"m1": "UPDATE", "m9": "INSERT"} and new_cfg.count() == 5


def test_parse_run_logs_and_close_runs(spark):
    lines = ["Running with tool=1.7.0 command=run target=prod", "model a ok",
             "ERROR model b failed", "Running with tool=1.7.1 command=test target=dev",
             "WARNING slow test", "done"]
    df = spark.createDataFrame([("f1", i + 1, line) for i, line in enumerate(lines)],
                               "file string, line_no int, line string")
    runs = {r["run_no"]: r for r in PL.parse_run_logs(df).collect()}
    assert runs[1]["error_count"] == 1 and runs[1]["line_count"] == 3
    assert runs[1]["first_error_line"] == "ERROR model b failed" and runs[1]["version"] == "1.7.0"
    assert runs[2]["warning_count"] == 1 and runs[2]["target"] == "dev"
    latest = PL.parse_run_logs(df, mode="LATEST").collect()
    assert [r["run_no"] for r in latest] == [2]
    run_log = spark.createDataFrame([("r1", T0, None, None)],
                                    "run_id string, run_started_at timestamp_ntz, "
                                    "run_ended_at timestamp_ntz, run_status string")
    model_log = spark.createDataFrame(
        [("r1", "SUCCESS", T0 + dt.timedelta(seconds=30)), ("r1", "ERROR", T0 + dt.timedelta(seconds=60))],
        "run_id string, status string, ended_at timestamp_ntz")
    r = PL.close_runs(run_log, model_log).first()
    assert r["run_status"] == "ERROR" and r["run_duration_seconds"] == 60.0 and r["models_run"] == 2
