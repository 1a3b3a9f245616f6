import datetime as dt

from pyspark.sql import functions as F

from ledgerloom.plans import runs as R
from ledgerloom.testing import assert_same_rows


def test_model_executions_match_sql(spark, sf001):
    assert assert_same_rows(R.model_executions(spark, sf001), R.MODEL_EXECUTIONS_SQL, sf001,
                            ["query_history"]) > 0


def test_test_executions_match_sql(spark, sf001):
    assert assert_same_rows(R.test_executions(spark, sf001), R.TEST_EXECUTIONS_SQL, sf001,
                            ["query_history"]) > 0


def _log(spark, rows):
    cols = ("query_id string, query_text string, query_type string, query_tag string, "
            "database_name string, schema_name string, user_name string, role_name string, "
            "warehouse_name string, warehouse_size string, execution_status string, "
            "error_code string, error_message string, start_time timestamp_ntz, "
            "end_time timestamp_ntz, total_elapsed_time bigint, execution_time bigint, "
            "compilation_time bigint, queued_overload_time bigint, "
            "queued_provisioning_time bigint, queued_repair_time bigint, "
            "transaction_blocked_time bigint, rows_produced bigint, bytes_scanned bigint, "
            "bytes_written bigint, bytes_spilled_to_local_storage bigint, "
            "bytes_spilled_to_remote_storage bigint")
    full = []
    for r in rows:
        base = dict(query_type="INSERT", query_tag=None, database_name="FINDW", schema_name="S",
                    user_name="U", role_name="R", warehouse_name="W", warehouse_size="Small",
                    execution_status="SUCCESS", error_code=None, error_message=None,
                    end_time=None, total_elapsed_time=1000, execution_time=1000,
                    compilation_time=0, queued_overload_time=0, queued_provisioning_time=0,
                    queued_repair_time=0, transaction_blocked_time=0, rows_produced=1,
                    bytes_scanned=0, bytes_written=0, bytes_spilled_to_local_storage=0,
                    bytes_spilled_to_remote_storage=0)
        base.update(r)
        full.append(base)
    names = [c.split()[0] for c in cols.split(", ")]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in full], cols)


def test_target_is_name_after_first_keyword(spark):
    t = dt.datetime(2024, 12, 30)
    qh = _log(spark, [
        dict(query_id="1", query_text="MERGE INTO db.s.Target_A t USING (select * from x) s",
             start_time=t),
        dict(query_id="2", query_text="create or replace table DB.S.T2 as select * from a.b.c",
             start_time=t),
        dict(query_id="3", query_text="delete from (select 1)", start_time=t),
        dict(query_id="4", query_text="select * from x", start_time=t),
    ])
    got = {r["query_id"]: (r["target"], r["model_name"])
           for r in R.build_executions(qh).collect()}
    assert got == {"1": ("db.s.Target_A", "target_a"), "2": ("DB.S.T2", "t2"), "3": (None, None)}


def test_histogram_has_all_buckets(spark, sf001):
    h = R.runtime_histogram_from_sources(spark, sf001).collect()
    assert [r["bucket"] for r in h] == ["0-1s", "1-5s", "5-10s", "10-30s", "30-60s", "1-5m", "5m+"]
    assert abs(sum(r["share_pct"] for r in h) - 100) < 0.1


def test_lineage_depth_with_cycle(spark):
    deps = spark.createDataFrame(
        [("B", ["A"]), ("C", ["B", "A"]), ("D", ["C"]), ("X", ["Y"]), ("Y", ["X"]), ("Z", ["Y"])],
        "target string, sources array<string>")
    got = {r["node"]: (r["depth"], r["upstream"], r["is_root"], r["is_leaf"])
           for r in R.lineage_depth(deps).collect()}
    assert got["A"] == (0, 0, True, False)
    assert got["C"] == (2, 2, False, False)
    assert got["D"] == (3, 3, False, True)
    assert got["X"][0] is None and got["Z"][0] is None


def test_run_history_status_rules(spark):
    t = dt.datetime(2024, 12, 31, 10)
    tag = '{"run_id":"r1","project":"p","node":"%s","target":"prod"}'
    qh = _log(spark, [
        dict(query_id="1", query_text="create or replace table a.b.m1 as select 1",
             query_tag=tag % "model.p.m1", start_time=t, end_time=t + dt.timedelta(seconds=5)),
        dict(query_id="2", query_text="select 1 test__unique_m1", query_type="SELECT",
             query_tag=tag % "test.p.m1.unique", start_time=t, rows_produced=3,
             end_time=t + dt.timedelta(seconds=70)),
    ])
    r = R.run_history(R.tagged_statements(qh)).first()
    assert r["status"] == "WARNING" and r["tests_failed"] == 1 and r["duration_tier"] == "NORMAL"
    assert r["is_retry"] and r["success_pct"] == 100.0


def test_run_history_matches_sql(spark, sf001):
    assert_same_rows(R.transform_run_history(spark, sf001), R.TRANSFORM_RUN_HISTORY_SQL, sf001,
                     ["query_history"])


def test_runtime_trend_matches_sql(spark, sf001):
    assert_same_rows(R.model_runtime_trend(spark, sf001), R.MODEL_RUNTIME_TREND_SQL, sf001,
                     ["query_history"])


def test_daily_summary_and_ranking_match_sql(spark, sf001):
    assert_same_rows(R.daily_execution_summary(spark, sf001), R.DAILY_EXECUTION_SUMMARY_SQL,
                     sf001, ["query_history"])
    assert_same_rows(R.model_runtime_ranking(spark, sf001), R.MODEL_RUNTIME_RANKING_SQL, sf001,
                     ["query_history"])


def test_test_summary_and_stale_models_match_sql(spark, sf001):
    assert_same_rows(R.test_summary_from_sources(spark, sf001), R.TEST_SUMMARY_SQL, sf001,
                     ["query_history"])
    assert_same_rows(R.stale_models_from_sources(spark, sf001), R.STALE_MODELS_SQL, sf001,
                     ["query_history"])
