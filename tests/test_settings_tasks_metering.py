"""Compute settings, task chains and metered cost on small hand-built logs."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import metering, settings, task_chains

DAY = dt.datetime(2024, 10, 1)
CHANGES = ("change_id string, requested_at timestamp_ntz, requested_by string, action string, config_scope string, "
           "scope_name string, warehouse_name string, priority int, is_active boolean, effective_from date, effective_to date")


def at(days, hours=0.0):
    return DAY + dt.timedelta(days=days, hours=hours)


@pytest.fixture(scope="module")
def changes(spark):
    def add(key, days, scope, name, warehouse, priority, active=True, until=None):
        return (key, at(days), "me", "ADD", scope, name, warehouse, priority, active, at(days).date(),
                until and at(until).date())

    def update(key, days, scope, name, warehouse):
        return (key, at(days), "me", "UPDATE", scope, name, warehouse, None, None, None, None)

    rows = [add("1", 0, "DEFAULT", "DEFAULT", "W0", 50), add("2", 1, "MODEL", "m", "W1", 10, until=5),
            update("3", 2, "MODEL", "m", "W2"), update("3", 2, "MODEL", "m", "W2"), update("4", 2, "LAYER", "MART", "W9"),
            add("5", 3, "PROJECT", "p", "W3", 10), add("6", 4, "ENVIRONMENT", "prod", "W4", 1, active=False),
            add("7", 8, "MODEL", "m", "W5", 10)]
    return spark.createDataFrame(rows, CHANGES)


def test_updates_keep_what_they_leave_out_and_unknown_settings_are_reported(changes):
    got = {r.change_id: r for r in settings.change_history(changes).collect()}
    assert [got[k].outcome for k in "1234567"] == ["CREATED", "CREATED", "UPDATED", "UNKNOWN_SETTING", "CREATED", "CREATED",
                                                  "REPLACED"]
    third = got["3"]
    assert (third.old_warehouse_name, third.new_warehouse_name, third.new_priority, third.new_effective_to) == (
        "W1", "W2", 10, at(5).date())
    assert third.valid_until == at(8) and got["7"].new_effective_to is None and got["4"].new_warehouse_name is None


def test_two_half_logs_give_the_settings_of_the_whole(changes):
    whole = settings.settings_after(changes)
    first = settings.settings_after(changes.where("change_id <= '2'"))
    assert sorted(settings.settings_after(changes.where("change_id > '2'"), first).collect(), key=str) == sorted(
        whole.collect(), key=str)


def test_the_setting_of_highest_priority_in_force_is_found(spark, changes):
    requests = spark.createDataFrame(
        [(f"{k}", at(*when), model, "MART", project, "prod", "W2") for k, (when, model, project) in enumerate([
            ((1, 5), "m", "q"), ((2, 5), "m", "q"), ((4, 0), "m", "p"), ((6, 0), "m", "q"), ((6, 0), "x", "p"), ((-1, 0), "m", "p"),
            ((9, 0), "m", "p")])],
        "query_id string, start_time timestamp_ntz, model string, layer string, project string, environment string, "
        "used_warehouse string")
    got = settings.settings_in_force(requests, changes).orderBy("query_id").collect()
    assert [r.configured_warehouse for r in got] == ["W1", "W2", "W2", "W0", "W3", None, "W5"]
    assert [r.as_configured for r in got] == [False, True, True, False, False, None, False]


def test_long_chains_and_cycles_of_tasks(spark):
    def define(name, after):
        clause = f"\n  AFTER d.s.{after}" if after else ""
        return "D", "S", name, f"create task D.S.{name}{clause}\nas\n  call run('after d.s.nothing')"

    rows = [define(f"T{k}", f"t{k - 1}" if k else None) for k in range(100)]
    rows += [define("A", "B"), define("B", "A"), define("C", "A"), define("LOST", "GONE")] + rows[:5]
    got = {r.task[4:]: r for r in task_chains.task_chains(spark.createDataFrame(
        rows, "database_name string, schema_name string, name string, definition string")).collect()}
    assert len(got) == 104
    assert all((got[f"T{k}"].depth, got[f"T{k}"].root) == (k, "D.S.T0") for k in range(100))
    assert (got["T0"].role, got["T9"].role, got["T9"].predecessor) == ("ROOT", "CHILD", "D.S.T8")
    assert {(got[k].role, got[k].depth, got[k].root) for k in "ABC"} == {("CYCLE", None, None)}
    assert (got["LOST"].depth, got["LOST"].root) == (1, "D.S.GONE")


def test_meter_readings_are_shared_by_run_time(spark):
    queries = spark.createDataFrame(
        [("a", "W", at(0, 9.5), at(0, 10.5)), ("b", "W", at(0, 10), at(0, 11)), ("b", "W", at(0, 10), at(0, 11)),
         ("c", "W", at(0, 23.5), at(1, 0.5)), ("d", None, at(0, 9), at(0, 10)), ("e", "V", at(0, 9), at(0, 9))],
        "query_id string, warehouse_name string, start_time timestamp_ntz, end_time timestamp_ntz")
    events = spark.createDataFrame(
        [(f"{k}", "METERING", "W", at(d, h), Decimal(c), s and Decimal(s)) for k, (d, h, c, s) in enumerate(
            [(0, 9, "1", "0.5"), (0, 10, "3", None), (0, 23, "2", None), (1, 0, "1", "0.1"), (1, 5, "4", None)])] + [
            ("x", "RESUME", "W", at(0, 9), None, None)],
        "event_id string, event_name string, warehouse_name string, timestamp timestamp_ntz, "
        "credits_used_compute decimal(18,6), credits_used_cloud_services decimal(18,6)")
    shares = {(r.query_id, r.hour % 24): round(r.credits, 6) for r in metering.query_credits(queries, events).collect()}
    assert shares == {("a", 9): 0.5, ("a", 10): 1.0, ("b", 10): 2.0, ("c", 23): 1.0, ("c", 0): 0.5, ("e", 9): 0.0}
    got = {(r.warehouse_name, r.usage_date.day): r for r in metering.daily_metered_cost(queries, events).collect()}
    first, second = got["W", 1], got["W", 2]
    assert (first.queries, float(first.compute_credits), float(first.used_credits), float(first.idle_credits)) == (3, 6, 4.5, 1.5)
    assert (second.queries, float(second.idle_credits), second.cost_usd) == (1, 4.5, pytest.approx(15.3))


def test_jobs_cover_their_tables(spark, sf0001):
    builds = settings.config_resolution(spark, sf0001)
    assert builds.count() == builds.select("query_id").distinct().count() > 0
    assert builds.where("configured_warehouse is not null").count() > 0
    assert settings.config_change_history(spark, sf0001).count() == spark.read.parquet(
        f"{sf0001}/warehouse_config_changes.parquet").select("change_id").distinct().count()
    assert task_chains.task_dependencies(spark, sf0001).where("role = 'CYCLE'").count() == 0
    total = spark.read.parquet(f"{sf0001}/warehouse_events_history.parquet").where("event_name = 'METERING'").dropDuplicates(
        ["event_id"]).agg(F.sum("credits_used_compute")).first()[0]
    cost = metering.metered_cost(spark, sf0001).agg(F.sum(F.col("used_credits") + F.col("idle_credits"))).first()[0]
    assert cost == total
