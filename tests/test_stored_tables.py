"""A stored table's versions share files: appends and changes leave untouched files as they are."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.maintenance import SchemaMismatch, TableVersions, merge_upsert
from ledgerloom.plans import alerts, loads


def rows(frame):
    return sorted(map(tuple, frame.collect()), key=str)


def test_append_adds_files_only_and_earlier_versions_stay_readable(spark, scratch):
    table = TableVersions(spark, scratch)
    table.commit(spark.range(10))
    before = set(table.files())
    table.append(spark.range(10, 12))
    after = set(table.files())
    assert before < after and rows(table.read()) == [(n,) for n in sorted(range(12), key=lambda n: str((n,)))]
    assert set(table.files(version=1)) == before and table.read(version=1).count() == 10
    assert table.read(version=7) is None


def test_merge_rewrites_only_files_with_a_key_of_the_batch(spark, scratch):
    table = TableVersions(spark, scratch)
    table.commit(spark.range(0, 5, numPartitions=1).withColumn("v", F.lit("old")))
    table.append(spark.range(5, 10, numPartitions=1).withColumn("v", F.lit("old")))
    first, second = table.files(version=1), table.files()
    batch = spark.createDataFrame([(7, "new", 1), (70, "new", 1), (None, "new", 1)], "id long, v string, extra int")
    table.merge(batch, ["id"], lambda stored, new: merge_upsert(stored, new, ["id"]))
    now = table.files()
    assert set(first) <= set(now) and not (set(second) - set(first)) & set(now)
    got = {r.id: (r.v, r.extra) for r in table.read().collect()}
    assert len(got) == table.read().count() == 12
    assert got[7] == got[70] == got[None] == ("new", 1) and got[1] == got[9] == ("old", None)


def test_partitions_keep_their_values_types_and_column_order(spark, scratch):
    table = TableVersions(spark, f"{scratch}/with space/a=b")
    day = "timestamp_ntz'2024-01-0{} 10:00:00'"
    frame = spark.sql(f"""select * from values ('007', {day.format(1)}, 1), ('a b/c%3A', {day.format(2)}, 2),
                          (null, null, 3) as t(code, at, n)""")
    table.commit(frame, partition_by=["code", "at"])
    table.append(frame.withColumn("n", F.col("n") + 10))
    assert table.read().columns == ["code", "at", "n"] and table.read().dtypes == frame.dtypes
    assert rows(table.read()) == rows(frame.unionByName(frame.withColumn("n", F.col("n") + 10)))
    touched = table.files_of(lambda stored: stored.filter("code = 'a b/c%3A'"))
    assert len(touched) == 2
    table.replace(touched, table.read_files(touched).filter("n = 2"))
    assert sorted(r.n for r in table.read().collect()) == [1, 2, 3, 11, 13]


def test_empty_tables_and_retyped_columns(spark, scratch):
    table = TableVersions(spark, scratch)
    table.append(spark.createDataFrame([], "a int, b string"), partition_by=["b"])
    assert table.read().count() == 0 and table.read().columns == ["a", "b"]
    table.append(spark.createDataFrame([(1, "x")], "a int, b string"))
    assert rows(table.read()) == [(1, "x")]
    table.replace(table.files(), spark.createDataFrame([], "a int, b string"))
    assert table.read().count() == 0
    with pytest.raises(SchemaMismatch):
        table.append(spark.createDataFrame([("1", "x")], "a string, b string"))


def test_refresh_of_recent_days_leaves_files_of_other_days(spark, sf001, scratch):
    table = TableVersions(spark, scratch)
    loads.load_daily_facts(spark, sf001, scratch, days=10)
    before = set(table.files())
    loads.load_daily_facts(spark, sf001, scratch, days=3)
    window = (dt.date(2024, 12, 31) - dt.timedelta(days=3)).isoformat()
    old = {f for f in before if f.split("business_date=")[1][:10] < window}
    assert old and set(table.files()) & before == old
    assert table.read().count() == table.read(version=1).count()


def test_merging_the_same_mart_again_writes_nothing(spark, sf0001, scratch):
    loads.load_reconciliation(spark, sf0001, scratch, "run-1")
    before = os.listdir(scratch)
    loads.load_reconciliation(spark, sf0001, scratch, "run-2")
    assert os.listdir(scratch) == before


def test_client_events_are_appended_once(spark, sf0001, scratch):
    table = TableVersions(spark, scratch)
    loads.load_client_events(spark, sf0001, scratch)
    stored, files = rows(table.read()), set(table.files())
    loads.load_client_events(spark, sf0001, scratch)
    assert stored and rows(table.read()) == stored and files <= set(table.files())


def test_alert_history_keeps_an_alert_once(spark, scratch):
    history = TableVersions(spark, scratch)
    fired = spark.createDataFrame([("a1", "cost_spike"), ("a2", "queue_high")], "alert_id string, alert_name string")
    alerts.append_alert_history(history, fired.limit(1))
    alerts.append_alert_history(history, fired)
    assert sorted(r.alert_id for r in history.read().collect()) == ["a1", "a2"]
    assert history.read().filter("resolved_at is not null").count() == 0
