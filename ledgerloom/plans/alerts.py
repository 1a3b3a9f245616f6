"""Alerts and health: rule evaluation, alert history, lifecycle, scores, summaries.

Alert rules read the analytic tables of the other modules and reduce each
to a one-row aggregate; the rows are unioned into one history frame.
Severities compare by rank (CRITICAL > HIGH > MEDIUM > LOW), never as
text.  One-row rollups (health score, operations summary) are cross joins
of one-row aggregates, so nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ..functions.columns import as_datetime, count_if, ratio_pct, ts_ntz
from ..operators.maintenance import TableVersions, new_entries
from ..session import fresh_location
from ..sources.tables import Sources
from . import cost, order_to_cash, quality, runs, workload

NOW = _dt.datetime(2025, 1, 1)
SEVERITIES = ("LOW", "MEDIUM", "HIGH", "CRITICAL")
ALERT_SHAPE = ["alert_type", "entity", "severity", "metric_value", "description", "detected_at"]


def severity_rank(sev: Column) -> Column:
    expr = None
    for i, s in enumerate(SEVERITIES, start=1):
        expr = F.when(sev == s, i) if expr is None else expr.when(sev == s, i)
    return expr.otherwise(0)


def rank_severity(rank: Column) -> Column:
    expr = None
    for i, s in enumerate(SEVERITIES, start=1):
        expr = F.when(rank == i, s) if expr is None else expr.when(rank == i, s)
    return expr


# --- health score and operations summary ----------------------------------------------

# Penalty points per alert severity and source.
PENALTIES = {"performance": {"CRITICAL": 15, "HIGH": 8},
             "failures": {"CRITICAL": 20, "HIGH": 10},
             "freshness": {"Stale": 10, "Warning": 5}}


def _points(label: Column, weights: dict[str, int]) -> Column:
    expr = None
    for k, v in weights.items():
        expr = F.when(label == k, v) if expr is None else expr.when(label == k, v)
    return F.coalesce(F.sum(expr.otherwise(0)), F.lit(0))


def health_score(regressions: DataFrame, failures: DataFrame, freshness: DataFrame) -> DataFrame:
    perf = regressions.agg(_points(F.col("severity"), PENALTIES["performance"])
                           .alias("performance_penalty"))
    worst = (failures.groupBy("model_name")
             .agg(F.max(severity_rank(F.col("severity"))).alias("__r"))
             .select(rank_severity(F.col("__r")).alias("severity")))
    fail = worst.agg(_points(F.col("severity"), PENALTIES["failures"]).alias("failure_penalty"))
    fresh = freshness.agg(_points(F.col("status"), PENALTIES["freshness"])
                          .alias("freshness_penalty"))
    j = perf.crossJoin(fail).crossJoin(fresh)
    score = F.greatest(F.lit(0), 100 - F.col("performance_penalty") - F.col("failure_penalty")
                       - F.col("freshness_penalty"))
    status = (F.when(score >= 90, "GREEN").when(score >= 75, "YELLOW").when(score >= 50, "AMBER")
              .otherwise("RED"))
    return j.select(F.col("performance_penalty").cast("int"), F.col("failure_penalty").cast("int"),
                    F.col("freshness_penalty").cast("int"), score.cast("int").alias("health_score"),
                    status.alias("status"))


def operations_summary(execs: DataFrame, tests: DataFrame, completeness: DataFrame,
                       freshness: DataFrame, events: DataFrame, health: DataFrame,
                       now=NOW) -> DataFrame:
    t0 = ts_ntz(as_datetime(now) - _dt.timedelta(hours=24))
    b = execs.filter(F.col("start_time") >= t0).agg(
        F.count(F.lit(1)).alias("builds_24h"), count_if(F.col("status") == "SUCCESS").alias("__bs"))
    t = tests.filter(F.col("start_time") >= t0).agg(
        F.count(F.lit(1)).alias("tests_24h"), count_if(F.col("test_status") == "PASS").alias("__tp"))
    c = completeness.select("completeness_score")
    s = freshness.agg(count_if(F.col("status") == "Stale").alias("stale_sources"))
    last_day = (as_datetime(now) - _dt.timedelta(days=1)).date()
    e = events.agg(count_if(F.col("event_date") == F.lit(last_day)).alias("events_last_day"))
    h = health.select("health_score")
    j = b.crossJoin(t).crossJoin(c).crossJoin(s).crossJoin(e).crossJoin(h)
    return j.select("builds_24h", ratio_pct("__bs", "builds_24h", 2).alias("build_success_pct"),
                    "tests_24h", ratio_pct("__tp", "tests_24h", 2).alias("test_pass_pct"),
                    "completeness_score", "stale_sources", "events_last_day", "health_score")


# --- drift and coverage alerts -------------------------------------------------------------

def drift_and_coverage(ddl: DataFrame, coverage: DataFrame, stale: DataFrame,
                       now=NOW) -> DataFrame:
    """Schema drift (7 days), altered tables (today HIGH), test coverage and model age."""
    now_ts = ts_ntz(as_datetime(now))
    recent = ddl.filter(F.col("start_time") >= now_ts - F.expr("INTERVAL 7 DAYS"))
    drift = (recent.filter(severity_rank(F.col("severity")) >= 2)
             .groupBy("object_name").agg(F.count(F.lit(1)).alias("__n"),
                                         F.max(severity_rank(F.col("severity"))).alias("__r"))
             .select(F.lit("SCHEMA_DRIFT").alias("alert_type"), F.col("object_name").alias("entity"),
                     rank_severity(F.col("__r")).alias("severity"),
                     F.col("__n").cast("double").alias("metric_value"),
                     F.concat(F.col("__n").cast("string"), F.lit(" schema change(s) in 7 days"))
                     .alias("description")))
    altered = (recent.filter(F.col("operation").startswith("ALTER"))
               .groupBy("object_name").agg(F.max("start_time").alias("__last"))
               .select(F.lit("TABLE_ALTERED").alias("alert_type"),
                       F.col("object_name").alias("entity"),
                       F.when(F.col("__last") >= now_ts - F.expr("INTERVAL 24 HOURS"), "HIGH")
                       .otherwise("MEDIUM").alias("severity"),
                       (F.timestamp_diff("MINUTE", F.col("__last"), now_ts) / 60.0)
                       .alias("metric_value"),
                       F.lit("table altered recently").alias("description")))
    none = coverage.filter(F.col("coverage") == "NONE").select(
        F.lit("NO_TESTS").alias("alert_type"), F.col("model_name").alias("entity"),
        F.lit("MEDIUM").alias("severity"), F.lit(0.0).alias("metric_value"),
        F.lit("model has no tests").alias("description"))
    failing = coverage.filter(F.col("pass_pct") < 100).select(
        F.lit("FAILING_TESTS").alias("alert_type"), F.col("model_name").alias("entity"),
        F.lit("HIGH").alias("severity"), F.col("pass_pct").alias("metric_value"),
        F.lit("tests of the model fail").alias("description"))
    aged = stale.filter(F.col("age").isin("STALE", "AGING")).select(
        F.when(F.col("age") == "STALE", "ORPHAN_MODEL").otherwise("STALE_MODEL").alias("alert_type"),
        F.col("model_name").alias("entity"),
        F.when(F.col("age") == "STALE", "MEDIUM").otherwise("LOW").alias("severity"),
        F.col("days_since").cast("double").alias("metric_value"),
        F.lit("model not built recently").alias("description"))
    out = drift.unionByName(altered).unionByName(none).unionByName(failing).unionByName(aged)
    return out.withColumn("detected_at", now_ts)


# --- rule evaluation into an alert history --------------------------------------------------

HISTORY_COLUMNS = ["alert_id", "alert_name", "alert_type", "severity", "alert_message",
                   "condition_value", "threshold_value", "affected_objects", "triggered_at"]


def rule(rows: DataFrame, name: str, alert_type: str, obj: Column, value: Column,
         severity: Column, threshold: float, message: str) -> DataFrame:
    """One history row when ``rows`` is non-empty: worst severity, objects, values."""
    g = rows.agg(F.count(F.lit(1)).alias("__n"),
                 F.max(severity_rank(severity)).alias("__r"),
                 F.array_sort(F.collect_set(obj.cast("string"))).alias("affected_objects"),
                 F.max(value.cast("double")).alias("__max"))
    return g.filter("__n > 0").select(
        F.lit(name).alias("alert_name"), F.lit(alert_type).alias("alert_type"),
        rank_severity(F.col("__r")).alias("severity"),
        F.concat(F.lit(message), F.lit(": "), F.col("__n").cast("string"), F.lit(" match(es)"))
        .alias("alert_message"),
        F.to_json(F.struct(F.col("__n").alias("matches"), F.col("__max").alias("max_value")))
        .alias("condition_value"),
        F.to_json(F.struct(F.lit(threshold).alias("threshold"))).alias("threshold_value"),
        "affected_objects")


def evaluate_alerts(frames: dict[str, DataFrame], now=NOW) -> DataFrame:
    """Evaluate the eleven rules over the analytic tables in ``frames``."""
    now_ts = ts_ntz(as_datetime(now))
    day_ago = now_ts - F.expr("INTERVAL 24 HOURS")
    lit = F.lit
    rules = [
        rule(frames["cost_anomalies"].filter(F.col("direction") == "SPIKE"), "cost_spike", "COST",
             F.col("warehouse_name"), F.col("variance_pct"), F.col("severity"), 25.0,
             "warehouse cost above its 7-day average"),
        rule(frames["cost_by_model"].filter(F.col("cost_usd") > 5), "model_cost_high", "COST",
             F.col("model_name"), F.col("cost_usd"),
             F.when(F.col("cost_usd") > 10, "HIGH").otherwise("MEDIUM"), 5.0,
             "model cost over 7 days above threshold"),
        rule(frames["monthly_cost"].filter(F.col("total_cost") > 100), "monthly_cost_high", "COST",
             F.col("month"), F.col("total_cost"),
             F.when(F.col("total_cost") > 200, "CRITICAL").otherwise("HIGH"), 100.0,
             "monthly cost above budget"),
        rule(frames["queue_analysis"].filter((F.col("avg_queue_s") > 5)
                                             & (F.col("hour_start") >= day_ago)),
             "queue_high", "PERFORMANCE", F.col("warehouse_name"), F.col("avg_queue_s"),
             F.when(F.col("avg_queue_s") > 10, "HIGH").otherwise("MEDIUM"), 5.0,
             "hourly queueing above 5 s in the last day"),
        rule(frames["long_queries"].filter((F.col("elapsed_s") > 300)
                                           & (F.col("start_time") >= day_ago)),
             "long_query", "PERFORMANCE", F.col("query_id"), F.col("elapsed_s"),
             F.when(F.col("elapsed_s") > 600, "HIGH").otherwise("MEDIUM"), 300.0,
             "queries over 5 minutes in the last day"),
        rule(frames["runtime_regressions"], "runtime_regression", "PERFORMANCE",
             F.col("model_name"), F.col("increase_pct"), F.col("severity"), 20.0,
             "model runtime regressed against its baseline"),
        rule(frames["model_runtimes"].filter(F.col("avg_s") > 300), "model_runtime_high",
             "PERFORMANCE", F.col("model_name"), F.col("avg_s"), lit("HIGH"), 300.0,
             "model average runtime above 5 minutes"),
        rule(frames["load_efficiency"].filter(F.col("tier") == "VERY_SLOW"), "inefficient_load",
             "PERFORMANCE", F.col("model_name"), F.col("rows_per_s"), lit("MEDIUM"), 100.0,
             "model loads fewer than 100 rows per second"),
        rule(frames["ddl_changes"].filter((F.col("start_time") >= day_ago)
                                          & (severity_rank(F.col("severity")) >= 3)),
             "schema_drift", "SCHEMA", F.col("object_name"), lit(1), F.col("severity"), 0.0,
             "destructive schema changes in the last day"),
        rule(frames["test_coverage"].filter(F.col("coverage") == "NONE"), "coverage_gap", "QUALITY",
             F.col("model_name"), F.col("test_types"), lit("MEDIUM"), 1.0, "models without tests"),
        rule(frames["integrity"].filter(F.col("status") == "FAIL"), "integrity", "QUALITY",
             F.col("check"), F.col("value"), lit("HIGH"), 0.0, "integrity checks failing"),
    ]
    out = rules[0]
    for r in rules[1:]:
        out = out.unionByName(r)
    return out.select(
        F.md5(F.concat_ws("|", F.col("alert_name"), now_ts.cast("string"))).alias("alert_id"),
        "alert_name", "alert_type", "severity", "alert_message", "condition_value",
        "threshold_value", "affected_objects", now_ts.alias("triggered_at"))


def integrity_results(src: Sources) -> DataFrame:
    pk = quality.pk_validation(src).select(F.concat(F.lit("pk:"), F.col("table_name")).alias("check"),
                                           F.col("duplicates").cast("double").alias("value"),
                                           "status")
    rel = quality.relationship_check(src).select(
        F.concat(F.lit("fk:"), F.col("relationship")).alias("check"),
        F.col("orphan_keys").cast("double").alias("value"), "status")
    return pk.unionByName(rel)


def append_alert_history(history: TableVersions, fired: DataFrame) -> None:
    """Append fired alerts to the stored history; an alert that is already there isn't added again."""
    never = F.lit(None).cast("timestamp_ntz")
    entries = fired.withColumns({"acknowledged_at": never, "resolved_at": never})
    history.append(new_entries(history.read(), entries, ["alert_id"]))


# --- alert lifecycle ------------------------------------------------------------------------

def alert_episodes(alerts: DataFrame, now=NOW, step_hours: int = 1) -> DataFrame:
    """Alert history from hourly alert rows: consecutive hours of one (type, object) form
    one alert, triggered at its first hour and resolved one step after its last hour
    (still open if that is after ``now``).

    Gaps-and-islands over each (type, object) series: the island id is the
    hour index minus the row number, grouped; the window runs per object
    over its alert hours only.
    """
    now_ts = ts_ntz(as_datetime(now))
    idx = (F.unix_micros(F.col("period_start").cast("timestamp")) / (3600 * 1_000_000 * step_hours))
    w = W.partitionBy("alert_type", "object").orderBy("period_start")
    a = (alerts.select("alert_type", "object", "period_start", "severity").distinct()
         .withColumn("__island", idx.cast("long") - F.row_number().over(w)))
    g = a.groupBy("alert_type", "object", "__island").agg(
        F.min("period_start").alias("triggered_at"), F.max("period_start").alias("__last"),
        F.max(severity_rank(F.col("severity"))).alias("__r"))
    resolved = F.col("__last") + F.expr(f"INTERVAL {step_hours} HOURS")
    return g.select(
        F.md5(F.concat_ws("|", "alert_type", "object", F.col("triggered_at").cast("string")))
        .alias("alert_id"), "alert_type", "object", rank_severity(F.col("__r")).alias("severity"),
        "triggered_at", F.lit(None).cast("timestamp_ntz").alias("acknowledged_at"),
        F.when(resolved <= now_ts, resolved).alias("resolved_at"))


def _minutes(a: str, b: str) -> Column:
    return F.timestamp_diff("SECOND", F.col(a), F.col(b)) / 60.0


def alert_lifecycle(history: DataFrame, now=NOW, recent_days: int = 7) -> DataFrame:
    """Per alert type: open, acknowledged and resolved counts, minutes to acknowledge
    and resolve, and the resolution rate; plus unresolved alerts of the last week."""
    now_ts = ts_ntz(as_datetime(now))
    state = (F.when(F.col("resolved_at").isNotNull(), "RESOLVED")
             .when(F.col("acknowledged_at").isNotNull(), "ACKNOWLEDGED").otherwise("OPEN"))
    h = history.withColumn("state", state)
    return h.groupBy("alert_type").agg(
        F.count(F.lit(1)).alias("alerts"), count_if(F.col("state") == "OPEN").alias("open"),
        count_if(F.col("state") == "ACKNOWLEDGED").alias("acknowledged"),
        count_if(F.col("state") == "RESOLVED").alias("resolved"),
        count_if((F.col("state") != "RESOLVED")
                 & (F.col("triggered_at") >= now_ts - F.expr(f"INTERVAL {recent_days} DAYS")))
        .alias("unresolved_recent"),
        F.avg(_minutes("triggered_at", "acknowledged_at")).alias("avg_minutes_to_acknowledge"),
        F.avg(_minutes("triggered_at", "resolved_at")).alias("avg_minutes_to_resolve"),
    ).withColumn("resolution_pct", ratio_pct("resolved", "alerts", 2))


# --- jobs over a folder of source tables -----------------------------------------------

def health_from_sources(spark, root) -> DataFrame:
    execs = runs.executions_from_sources(spark, root)
    return health_score(runs.runtime_regressions(execs), runs.model_failures(execs),
                        quality.source_freshness(Sources(spark, root)))


def operational_health_score(spark, root):
    return health_from_sources(spark, root)


def operational_summary(spark, root):
    src = Sources(spark, root)
    return operations_summary(
        runs.executions_from_sources(spark, root), runs.tests_from_sources(spark, root),
        order_to_cash.o2c_completeness_score(spark, root), quality.source_freshness(src),
        order_to_cash.events_from_sources(spark, root), health_from_sources(spark, root))


def drift_and_coverage_alerts(spark, root):
    qh = runs.query_log(spark, root)
    execs = runs.build_executions(qh)
    return drift_and_coverage(workload.ddl_changes(qh),
                              runs.test_coverage(execs, runs.test_runs(qh)),
                              runs.stale_models(execs)).select(*ALERT_SHAPE)


def alert_frames(spark, root) -> dict[str, DataFrame]:
    qh = runs.query_log(spark, root)
    execs = runs.build_executions(qh)
    daily = cost.daily_warehouse_cost(qh)
    return {
        "cost_anomalies": cost.cost_anomalies(daily),
        "cost_by_model": cost.cost_by_model(execs),
        "monthly_cost": cost.monthly_cost(daily),
        "queue_analysis": workload.queue_analysis(qh),
        "long_queries": qh.withColumn("elapsed_s", F.col("total_elapsed_time") / 1000.0),
        "runtime_regressions": runs.runtime_regressions(execs),
        "model_runtimes": runs.model_runtimes(execs),
        "load_efficiency": runs.load_efficiency(execs),
        "ddl_changes": workload.ddl_changes(qh),
        "test_coverage": runs.test_coverage(execs, runs.test_runs(qh)),
        "integrity": integrity_results(Sources(spark, root)),
    }


def alert_evaluation(spark, root):
    """Evaluate all rules, append what fires to a new stored history and return that history."""
    history = TableVersions(spark, fresh_location(spark, "alert-history"))
    append_alert_history(history, evaluate_alerts(alert_frames(spark, root)))
    return history.read()


def alert_lifecycle_from_sources(spark, root):
    qh = runs.query_log(spark, root)
    hourly = workload.workload_alerts(workload.warehouse_utilization(qh),
                                      workload.queue_analysis(qh), qh)
    return alert_lifecycle(alert_episodes(hourly))



# --- alert families in one shape, and the combined feed --------------------------------------

def stale_source_alerts(freshness: DataFrame, now=NOW) -> DataFrame:
    """Sources not loaded for over 24 h (MEDIUM), 48 h (HIGH) or 72 h (CRITICAL)."""
    h = F.col("hours_since")
    sev = F.when(h > 72, "CRITICAL").when(h > 48, "HIGH").when(h > 24, "MEDIUM")
    return (freshness.withColumn("severity", sev).filter(F.col("severity").isNotNull())
            .select(F.lit("STALE_SOURCE").alias("alert_type"), F.col("table_name").alias("entity"),
                    "severity", h.cast("double").alias("metric_value"),
                    F.concat(F.lit("no load for "), h.cast("string"), F.lit(" hours"))
                    .alias("description"), ts_ntz(as_datetime(now)).alias("detected_at")))


def integrity_alerts(pks: DataFrame, rels: DataFrame, dups: DataFrame, nulls: DataFrame,
                     counts: DataFrame, now=NOW) -> DataFrame:
    """NULL keys CRITICAL; duplicate keys and orphans HIGH; duplicate groups, NULL rates and
    count variance by band."""
    t = ts_ntz(as_datetime(now))
    a = pks.filter(F.col("null_keys") > 0).select(
        F.lit("NULL_KEY").alias("alert_type"), F.col("table_name").alias("entity"),
        F.lit("CRITICAL").alias("severity"), F.col("null_keys").cast("double").alias("metric_value"),
        F.lit("rows with a NULL key part").alias("description"))
    b = pks.filter(F.col("duplicates") > 0).select(
        F.lit("DUPLICATE_KEY").alias("alert_type"), F.col("table_name").alias("entity"),
        F.lit("HIGH").alias("severity"), F.col("duplicates").cast("double").alias("metric_value"),
        F.lit("rows beyond the first of a key").alias("description"))
    c = rels.filter(F.col("orphan_keys") > 0).select(
        F.lit("ORPHAN_KEY").alias("alert_type"), F.col("relationship").alias("entity"),
        F.lit("HIGH").alias("severity"), F.col("orphan_keys").cast("double").alias("metric_value"),
        F.lit("child keys without a parent").alias("description"))
    d = dups.filter(F.col("severity") == "SIGNIFICANT").select(
        F.lit("DUPLICATE_GROUPS").alias("alert_type"), F.col("table_name").alias("entity"),
        F.lit("MEDIUM").alias("severity"),
        F.col("duplicate_groups").cast("double").alias("metric_value"),
        F.lit("key groups of more than two rows").alias("description"))
    e = nulls.filter(F.col("band").isin("HIGH", "CRITICAL")).select(
        F.lit("NULL_RATE").alias("alert_type"),
        F.concat_ws(".", "table_name", "column_name").alias("entity"),
        F.when(F.col("band") == "CRITICAL", "HIGH").otherwise("MEDIUM").alias("severity"),
        F.col("missing_pct").alias("metric_value"),
        F.lit("share of NULL or blank values").alias("description"))
    f = counts.filter(F.col("band").isin("MODERATE_LOSS", "MAJOR_LOSS")).select(
        F.lit("COUNT_VARIANCE").alias("alert_type"),
        F.concat_ws(".", "source_system", "entity").alias("entity"),
        F.when(F.col("band") == "MAJOR_LOSS", "HIGH").otherwise("MEDIUM").alias("severity"),
        F.col("variance_pct").alias("metric_value"),
        F.lit("rows lost between source and mart").alias("description"))
    return a.unionByName(b).unionByName(c).unionByName(d).unionByName(e).unionByName(f) \
        .withColumn("detected_at", t)


def as_alert_shape(df: DataFrame, entity: str, metric: str, time_col: str | None, now=NOW,
                   description: str | None = None) -> DataFrame:
    """Map an alert frame (alert_type, severity, ...) to the common alert shape."""
    t = F.col(time_col) if time_col else ts_ntz(as_datetime(now))
    return df.select("alert_type", F.col(entity).cast("string").alias("entity"), "severity",
                     F.col(metric).cast("double").alias("metric_value"),
                     F.lit(description or "").alias("description") if description is not None
                     else F.concat_ws(" ", "alert_type", F.col(entity).cast("string"))
                     .alias("description"),
                     t.cast("timestamp_ntz").alias("detected_at"))


def alert_feed(feeds: list[DataFrame], min_severity: str = "LOW") -> DataFrame:
    """All alert families in one feed, at or above ``min_severity``, ranked by severity."""
    out = feeds[0].select(*ALERT_SHAPE)
    for f in feeds[1:]:
        out = out.unionByName(f.select(*ALERT_SHAPE))
    floor = SEVERITIES.index(min_severity) + 1
    return (out.withColumn("severity_rank", severity_rank(F.col("severity")))
            .filter(F.col("severity_rank") >= floor))


def alert_feed_from_sources(spark, root):
    """Every alert family over the sources and the query log, in one feed."""
    src = Sources(spark, root)
    qh = runs.query_log(spark, root)
    from . import storage
    fresh = quality.source_freshness(src)
    builds = storage.table_builds(qh)
    growth = storage.storage_growth(builds)
    feeds = [
        stale_source_alerts(fresh),
        integrity_alerts(quality.pk_validation(src), quality.relationship_check(src),
                         quality.duplicate_key_summary(src), quality.null_profile(src),
                         order_to_cash.layer_count_reconciliation(spark, root)),
        drift_and_coverage_alerts(spark, root),
        as_alert_shape(workload.workload_alerts(workload.warehouse_utilization(qh),
                                                workload.queue_analysis(qh), qh),
                       "object", "value", "period_start"),
        as_alert_shape(workload.contention_alerts(workload.concurrency_peaks(qh),
                                                  workload.wait_analysis(qh),
                                                  workload.spill_analysis(qh)),
                       "object", "value", "period_start"),
        as_alert_shape(workload.security_alerts(qh), "user_name", "events", "last_at"),
        storage.storage_alerts(growth, storage.table_sizes(builds), storage.storage_forecast(growth)),
    ]
    return alert_feed(feeds)
