import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.maintenance import DuplicateBatchKeys, SchemaMismatch, TableVersions
from ledgerloom.plans import loads as L
from ledgerloom.plans import order_to_cash as O
from ledgerloom.plans import portfolio as P


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_reconciliation_merge_rerun_changes_nothing(spark, sf0001, scratch):
    target = os.path.join(scratch, "recon")
    rep = L.load_reconciliation(spark, sf0001, target, "run-1", "2025-01-01 00:00:00")
    assert {r["status"] for r in rep.results.collect()} == {"PASS"}
    first = TableVersions(spark, target).read()
    L.load_reconciliation(spark, sf0001, target, "run-2", "2025-01-02 00:00:00")
    second = TableVersions(spark, target).read()
    assert _rows(first) == _rows(second)
    assert set(first.columns) >= {"run_id", "batch_id", "loaded_at", "updated_at"}


def test_reconciliation_merge_keeps_first_load_and_never_deletes(spark, sf0001, scratch):
    target = os.path.join(scratch, "recon")
    # first load from an earlier as-of date, then the current one
    L.load_reconciliation(spark, sf0001, target, "run-1", "2024-12-01 00:00:00",
                          as_of=dt.date(2024, 11, 30))
    before = TableVersions(spark, target).read()
    L.load_reconciliation(spark, sf0001, target, "run-2", "2025-01-01 00:00:00")
    after = TableVersions(spark, target).read()
    assert before.join(after, O.RECON_KEY, "left_anti").count() == 0
    j = before.alias("b").join(after.alias("a"), O.RECON_KEY)
    assert j.filter(F.col("a.loaded_at") != F.col("b.loaded_at")).count() == 0
    changed = j.filter(F.col("a.row_hash") != F.col("b.row_hash"))
    assert changed.filter(F.col("a.run_id") != "run-2").count() == 0


def test_event_append_after_high_water_mark(spark, sf0001, scratch):
    target = os.path.join(scratch, "events")
    L.load_lifecycle_events(spark, sf0001, target)
    n1 = TableVersions(spark, target).read().count()
    L.load_lifecycle_events(spark, sf0001, target)
    stored = TableVersions(spark, target).read()
    assert stored.count() == n1 == O.o2c_lifecycle_events(spark, sf0001).count()
    assert stored.groupBy("event_id").count().filter("count > 1").count() == 0


def test_event_contract_enforced(spark):
    df = spark.createDataFrame([("x",)], "event_id string")
    with pytest.raises(SchemaMismatch):
        L.enforce_contract(df, L.EVENT_CONTRACT)


def test_daily_facts_delete_insert_is_stable(spark, sf001, scratch):
    target = os.path.join(scratch, "daily")
    table = TableVersions(spark, target)
    L.load_daily_facts(spark, sf001, target)
    first = _rows(table.read())
    L.load_daily_facts(spark, sf001, target)
    second = table.read()
    assert first == _rows(second) and len(first) > 0
    assert any(d.startswith("business_date=") for d in os.listdir(table.latest_path()))
    assert set(second.columns) == set(O.o2c_daily_facts(spark, sf001).columns)


def test_aum_merge_adds_new_columns(spark, sf0001, scratch):
    target = os.path.join(scratch, "aum")
    L.load_aum(spark, sf0001, target, "2025-01-01 00:00:00")
    batch = P.aum_from_sources(spark, sf0001).withColumn("source_note", F.lit("restated"))
    L.load_aum(spark, sf0001, target, "2025-01-02 00:00:00", batch=batch)
    stored = TableVersions(spark, target).read()
    assert "source_note" in stored.columns
    assert stored.filter(F.col("created_at") != dt.datetime(2025, 1, 1)).count() == 0
    assert stored.filter(F.col("updated_at") != dt.datetime(2025, 1, 2)).count() == 0


def test_order_state_upsert_rejects_conflicting_batch(spark, sf0001, scratch):
    target = os.path.join(scratch, "orders")
    so = spark.read.parquet(sf0001 + "/sales_orders.parquet")
    L.load_order_state(spark, so, target)
    view = L.order_state_view(spark, target)
    ref = O.sales_order_current_state(spark, sf0001)
    assert _rows(view) == _rows(ref)
    L.load_order_state(spark, so, target)  # replay
    assert _rows(L.order_state_view(spark, target)) == _rows(ref)
    one = so.limit(1)
    bad = one.unionByName(one.withColumn("order_status", F.lit("CHANGED")))
    with pytest.raises(DuplicateBatchKeys):
        L.load_order_state(spark, bad, target)


def test_run_logs_are_idempotent(spark, sf0001, scratch):
    a, b = os.path.join(scratch, "runs"), os.path.join(scratch, "models")
    L.load_run_logs(spark, sf0001, a, b)
    n = (TableVersions(spark, a).read().count(),
         TableVersions(spark, b).read().count())
    L.load_run_logs(spark, sf0001, a, b)
    m = (TableVersions(spark, a).read().count(),
         TableVersions(spark, b).read().count())
    assert n == m and n[0] > 0


def test_cashflow_reload_of_last_days(spark, sf0001, scratch):
    target = os.path.join(scratch, "cash")
    L.load_cashflows(spark, sf0001, target)
    L.load_cashflows(spark, sf0001, target)
    stored = TableVersions(spark, target).read()
    assert _rows(stored) == _rows(P.cashflow_summary_from_sources(spark, sf0001))


def test_half_written_version_is_ignored(spark, scratch):
    target = os.path.join(scratch, "t")
    table = TableVersions(spark, target)
    table.commit(spark.createDataFrame([(1,)], "v int"))
    # a folder left by an attempt that died before completing (no _SUCCESS marker)
    os.makedirs(os.path.join(target, "__commit=v000002_deadbeef"))
    assert [r[0] for r in table.read().collect()] == [1]
    table.commit(spark.createDataFrame([(2,)], "v int"))
    assert [r[0] for r in table.read().collect()] == [2]
    assert os.path.isdir(os.path.join(target, "__commit=v000002_deadbeef"))
