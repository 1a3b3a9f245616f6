"""Numbering, lineage, exact values, stored schemas and histories on small built tables."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom.functions.columns import numbered_within
from ledgerloom.operators.maintenance import scd2_from_changes, scd2_merge_changes, scd2_snapshot
from ledgerloom.plans import alerts, errors, platform, portfolio, runs, workload
from ledgerloom.sources.tables import SchemaMismatch, read_table

AT = dt.datetime(2024, 1, 1)


def test_numbering_keeps_every_row_of_a_large_group(spark):
    n = 1_000_000
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000)
    rows = spark.range(n).select(
        key.alias("k"), F.expr("timestamp_ntz'2020-01-01 00:00:00' + make_dt_interval(0, 0, id * 37 % 2000003)")
        .alias("t"), "id", F.sha2(F.col("id").cast("string"), 256).alias("payload"))
    out = numbered_within(rows, ["k"], ["t", "id"], "n")
    got = out.groupBy("k").agg(F.count("*").alias("c"), F.min("n").alias("lo"), F.max("n").alias("hi"),
                               F.count_distinct("n").alias("d"))
    assert got.agg(F.sum("c")).first()[0] == n
    assert got.where("lo <> 1 or hi <> c or d <> c").count() == 0
    assert out.select("payload").where("payload is null").count() == 0


def test_lineage_of_a_chain_of_a_hundred_tables(spark):
    deps = spark.createDataFrame([(f"T{k}", [f"T{k - 1}"] if k else []) for k in range(100)],
                                 "target string, sources array<string>")
    last = runs.lineage_depth(deps).where("node = 'T99'").first()
    assert (last.depth, last.upstream, last.is_root, last.is_leaf) == (99, 99, False, True)


def test_values_with_large_rates_and_amounts_are_exact(spark):
    rows = [("123456.654321", "98765.123456", "1500.12345678"), ("99999999.5", "9999999.5", "1.00000001"),
            ("-3.000001", "2.5", "0.12345678"), ("1", "0.005", "1")]
    df = spark.createDataFrame(rows, "q string, p string, r string").select(
        *[F.col(c).cast("decimal(18,8)" if c == "r" else "decimal(18,6)").alias(c) for c in "qpr"])
    got = df.select("q", "p", "r", portfolio.exact_value(F.col("q"), F.col("p"), F.col("r")).alias("v")).collect()
    with decimal.localcontext(prec=80):
        for r in got:
            assert r.v == (r.q * r.p * r.r).quantize(decimal.Decimal("0.01"), decimal.ROUND_HALF_UP)


def test_a_missing_source_column_is_an_error(spark, sf0001, scratch):
    read_table(spark, sf0001, "ar_items").drop("clearing_date").write.parquet(f"{scratch}/ar_items.parquet")
    with pytest.raises(SchemaMismatch, match="clearing_date"):
        read_table(spark, scratch, "ar_items")


def test_query_log_filters_reach_the_scan(spark, sf0001):
    wanted = {runs.model_executions: "database_name,FINDW", errors.error_classification: "execution_status",
              workload.security_alerts_from_sources: "start_time"}
    for job, name in wanted.items():
        plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        pushed = [line for line in plan.split("PushedFilters: ")[1:]]
        assert pushed and all(name in p.split("ReadSchema")[0] for p in pushed), job.__name__


def test_late_change_row_gives_the_same_history_as_a_rebuild(spark):
    rows = [("a", AT, "x"), ("a", AT + dt.timedelta(days=9), "y"), ("b", AT, "x")]
    late = [("a", AT + dt.timedelta(days=4), "z")]
    schema = "k string, t timestamp_ntz, v string"
    first, new = spark.createDataFrame(rows, schema), spark.createDataFrame(late, schema)
    stored = scd2_from_changes(first, ["k"], ["v"], "t")
    merged = scd2_merge_changes(stored, new, ["k"], ["v"], "t")
    whole = scd2_from_changes(first.union(new), ["k"], ["v"], "t")
    assert sorted(map(tuple, merged.collect()), key=str) == sorted(map(tuple, whole.collect()), key=str)
    assert merged.where("k = 'a'").count() == 3


def test_a_late_row_between_absorbed_repeats_gives_the_same_history_as_a_rebuild(spark):
    schema = "k string, t timestamp_ntz, v string"
    first = spark.createDataFrame([("a", AT + dt.timedelta(days=d), v) for d, v in ((0, "x"), (5, "x"), (9, "y"), (70, "y"))], schema)
    late = spark.createDataFrame([("a", AT + dt.timedelta(days=d), v) for d, v in ((4, "z"), (40, None))], schema)
    merged = scd2_merge_changes(scd2_from_changes(first, ["k"], ["v"], "t"), late, ["k"], ["v"], "t", earlier=first)
    got = sorted((r.version_number, r.v, (r.valid_from - AT).days, r.valid_to and (r.valid_to - AT).days) for r in merged.collect())
    assert got == [(1, "x", 0, 4), (2, "z", 4, 5), (3, "x", 5, 9), (4, "y", 9, 40), (5, None, 40, 70), (6, "y", 70, None)]


def test_a_returning_key_continues_its_version_numbers(spark):
    def state(*rows):
        return spark.createDataFrame(rows, "k string, v string")

    at = [F.lit(AT + dt.timedelta(days=d)).cast("timestamp_ntz") for d in range(3)]
    history = scd2_snapshot(None, state(("a", "x"), ("b", "x")), ["k"], ["v"], at[0])
    history = scd2_snapshot(history, state(("b", "x")), ["k"], ["v"], at[1], close_vanished=True)
    history = scd2_snapshot(history, state(("a", "x"), ("b", "x")), ["k"], ["v"], at[2])
    assert {(r.k, r.version_number, r.is_current) for r in history.collect()} == {
        ("a", 1, False), ("a", 2, True), ("b", 1, True)}


def test_closing_a_run_counts_errors_as_failed_models(spark):
    started = spark.createDataFrame([("r", AT)], "run_id string, run_started_at timestamp_ntz")
    models = spark.createDataFrame([("r", s, AT) for s in ("SUCCESS", "ERROR", "SKIPPED")],
                                   "run_id string, status string, ended_at timestamp_ntz")
    run = platform.close_runs(started, models).first()
    assert (run.models_run, run.models_failed, run.models_skipped, run.run_status) == (3, 1, 1, "ERROR")


def test_every_long_query_of_the_day_fires_the_alert(spark, sf0001):
    """150 queries of 301 to 450 seconds, all shorter than 100 older ones."""
    frames = alerts.alert_frames(spark, sf0001)
    recent = spark.range(150).select(F.concat(F.lit("q"), "id").alias("query_id"), (F.col("id") + 301.0).alias(
        "elapsed_s"), F.lit(dt.datetime(2024, 12, 31, 12)).cast("timestamp_ntz").alias("start_time"))
    older = spark.range(100).select(F.concat(F.lit("old"), "id").alias("query_id"), F.lit(9000.0).alias(
        "elapsed_s"), F.lit(dt.datetime(2024, 11, 1)).cast("timestamp_ntz").alias("start_time"))
    fired = alerts.evaluate_alerts(frames | {"long_queries": recent.union(older)}).where(
        "alert_name = 'long_query'").first()
    assert '"matches":150' in fired.condition_value and '"max_value":450' in fired.condition_value
