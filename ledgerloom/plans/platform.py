"""Platform telemetry operators: logins, warehouse events, metering, scheduled tasks,
change streams, compute routing and transformation run logs.

These take the platform's own log tables as DataFrames (their columns are
listed on each function); the finance tables carry none of them, so these
operators are exercised by tests on small frames and by callers that have
the logs.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ..functions.columns import as_datetime, count_if, ratio_pct, tiers, ts_ntz
from ..operators.maintenance import merge_upsert
from ..sources.tables import Sources

NOW = _dt.datetime(2025, 1, 1)


# --- logins (event_timestamp, user_name, client_ip, reported_client_type,
#             first_authentication_factor, is_success YES/NO, error_message) ----------------

def login_summary(logins: DataFrame) -> DataFrame:
    """Per day, user, client and method: logins, failures, failure rate, sorted addresses."""
    failed = F.col("is_success") == "NO"
    return logins.groupBy(F.to_date("event_timestamp").alias("login_date"), "user_name",
                          "reported_client_type", "first_authentication_factor").agg(
        F.count(F.lit(1)).alias("logins"), count_if(failed).alias("failures"),
        F.array_sort(F.collect_set("client_ip")).alias("client_ips")
    ).withColumn("failure_pct", ratio_pct("failures", "logins", 2))


def failed_logins(logins: DataFrame, user_limit: int = 5, ip_limit: int = 10) -> DataFrame:
    """Users with more than ``user_limit`` failures a day, else addresses above ``ip_limit``.

    An address is judged by the failures of users that are not flagged themselves on that day.  User names
    compare in upper case and show in their first spelling; failures without an address count for their user only.
    """
    f = (logins.filter(F.col("is_success") == "NO")
         .groupBy(F.to_date("event_timestamp").alias("day"), F.upper("user_name").alias("name"), "client_ip")
         .agg(F.count(F.lit(1)).alias("failures"), F.min("user_name").alias("user_name")))
    users = (f.groupBy("day", "name").agg(F.sum("failures").alias("failures"), F.min("user_name").alias("user_name"))
             .filter(F.col("failures") > user_limit))
    ips = (f.filter(F.col("client_ip").isNotNull()).join(users, ["day", "name"], "left_anti")
           .groupBy("day", "client_ip").agg(F.sum("failures").alias("failures")).filter(F.col("failures") > ip_limit))
    return users.select("day", F.lit("USER").alias("scope"), F.col("user_name").alias("subject"), "failures").unionByName(
        ips.select("day", F.lit("IP").alias("scope"), F.col("client_ip").alias("subject"), "failures"))


def failed_login_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Users, or else addresses, with suspiciously many failed logins on a day."""
    return failed_logins(Sources(spark, root).distinct("login_history"))


def login_summary_from_sources(spark: SparkSession, root: str) -> DataFrame:
    """Logins and failures per day, user, client and method."""
    return login_summary(Sources(spark, root).distinct("login_history"))


# --- warehouse events (timestamp, warehouse_name, event_name, event_reason, size) ------------

EVENT_REASONS = {"WAREHOUSE_RESIZE": "resized", "SUSPEND_WAREHOUSE": "suspended",
                 "RESUME_WAREHOUSE": "resumed", "AUTO_SUSPEND": "suspended when idle",
                 "AUTO_RESUME": "resumed by a query", "MULTICLUSTER_SCALE_OUT": "scaled out",
                 "MULTICLUSTER_SCALE_IN": "scaled in"}


def scaling_events(events: DataFrame, now=NOW, days: int = 14) -> DataFrame:
    t = ts_ntz(as_datetime(now))
    e = events.filter((F.col("timestamp") >= t - F.expr(f"INTERVAL {days} DAYS"))
                      & F.col("event_name").rlike("RESIZE|SUSPEND|RESUME|SCALE"))
    expr = None
    for k, v in {**EVENT_REASONS}.items():
        c = (F.col("event_name") == k) | (F.col("event_reason") == k)
        expr = F.when(c, v) if expr is None else expr.when(c, v)
    return e.withColumn("decoded_reason", expr.otherwise(F.lower(F.col("event_reason"))))


# --- scheduled tasks (name, scheduled_time, query_start_time, completed_time, state,
#                      error_code) and definitions (name, definition) -------------------------

def _secs(a: str, b: str) -> Column:
    return F.timestamp_diff("SECOND", F.col(a), F.col(b)).cast("double")


def task_performance(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per run: duration from scheduled time, start lag and tier; per task: success rate,
    duration statistics and health (>5 failures UNHEALTHY, >0 DEGRADED)."""
    runs = history.select(
        "name", "scheduled_time", "state",
        _secs("scheduled_time", "completed_time").alias("duration_s"),
        _secs("scheduled_time", "query_start_time").alias("start_lag_s"))
    runs = runs.withColumn("duration_tier", tiers(F.col("duration_s"),
                                                  ((600, "VERY_SLOW"), (300, "SLOW"), (60, "NORMAL")),
                                                  "FAST", op=">="))
    per = runs.groupBy("name").agg(
        F.count(F.lit(1)).alias("runs"), count_if(F.col("state") == "SUCCEEDED").alias("succeeded"),
        count_if(F.col("state") == "FAILED").alias("failed"),
        F.avg("duration_s").alias("avg_duration_s"), F.max("duration_s").alias("max_duration_s"),
        F.stddev_samp("duration_s").alias("std_duration_s"))
    per = per.withColumn("success_pct", ratio_pct("succeeded", "runs", 2)).withColumn(
        "health", F.when(F.col("failed") > 5, "UNHEALTHY").when(F.col("failed") > 0, "DEGRADED")
        .otherwise("HEALTHY"))
    return runs, per


def task_dependencies(tasks: DataFrame) -> DataFrame:
    """Predecessor from an AFTER clause; ROOT or CHILD; depth 0 or 1."""
    pred = F.regexp_extract("definition", r"(?i)\bAFTER\s+([A-Za-z0-9_$.]+)", 1)
    return tasks.select("name", F.when(pred != "", pred).alias("predecessor")).withColumns({
        "role": F.when(F.col("predecessor").isNull(), "ROOT").otherwise("CHILD"),
        "depth": F.when(F.col("predecessor").isNull(), 0).otherwise(1)})


def task_alerts(task_stats: DataFrame, streams: DataFrame) -> DataFrame:
    """Failing tasks (>2 HIGH, >5 CRITICAL, else MEDIUM), mean runs over 300 s, and stale or
    expiring streams."""
    f = task_stats.filter(F.col("failed") > 0).select(
        F.lit("TASK_FAILURES").alias("alert_type"), F.col("name").alias("entity"),
        tiers(F.col("failed"), ((5, "CRITICAL"), (2, "HIGH")), "MEDIUM", op=">").alias("severity"),
        F.col("failed").cast("double").alias("metric_value"))
    s = task_stats.filter(F.col("avg_duration_s") > 300).select(
        F.lit("SLOW_TASK").alias("alert_type"), F.col("name").alias("entity"),
        F.lit("MEDIUM").alias("severity"), F.col("avg_duration_s").alias("metric_value"))
    st = streams.filter(F.col("stream_status") != "HEALTHY").select(
        F.lit("STREAM_STALENESS").alias("alert_type"), F.col("stream_name").alias("entity"),
        F.when(F.col("stream_status") == "STALE", "HIGH").otherwise("MEDIUM").alias("severity"),
        F.col("hours_remaining").alias("metric_value"))
    return f.unionByName(s).unionByName(st)


# --- change streams (stream_name, stale boolean, stale_after timestamp) ----------------------

def stream_staleness(streams: DataFrame, now=NOW, warn_hours: int = 24) -> DataFrame:
    """STALE, EXPIRING (within ``warn_hours``) or HEALTHY, with positive hours remaining."""
    t = ts_ntz(as_datetime(now))
    remaining = F.timestamp_diff("MINUTE", t, F.col("stale_after")) / 60.0
    status = (F.when(F.col("stale") | (remaining <= 0), "STALE")
              .when(remaining <= warn_hours, "EXPIRING").otherwise("HEALTHY"))
    return streams.withColumn("hours_remaining", F.greatest(remaining, F.lit(0.0))) \
        .withColumn("stream_status", status)


# --- catalogue (table_name, column_name, data_type, character_maximum_length,
#                numeric_precision, is_nullable, last_altered) --------------------------------

def schema_state(columns: DataFrame, now=NOW) -> tuple[DataFrame, DataFrame]:
    """MD5 signature per column; per table: column count and recency of the last change."""
    sig = F.md5(F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit(""))
                                   for c in ("column_name", "data_type",
                                             "character_maximum_length", "numeric_precision",
                                             "is_nullable")]))
    cols = columns.withColumn("signature", sig)
    t = ts_ntz(as_datetime(now))
    hours = F.timestamp_diff("HOUR", F.col("last_altered"), t)
    tables = cols.groupBy("table_name").agg(F.count(F.lit(1)).alias("columns"),
                                            F.max("last_altered").alias("last_altered"))
    tables = tables.withColumn("altered", F.when(F.timestamp_diff("HOUR", F.col("last_altered"), t) <= 24,
                                                 "LAST_DAY")
                               .when(F.timestamp_diff("HOUR", F.col("last_altered"), t) <= 24 * 7,
                                     "LAST_WEEK")
                               .when(F.timestamp_diff("HOUR", F.col("last_altered"), t) <= 24 * 30,
                                     "LAST_MONTH").otherwise("OLDER"))
    return cols.withColumn("hours_since_altered", hours), tables


def schema_state_report(columns: DataFrame, now=NOW) -> DataFrame:
    """One row per column: its signature, its table's column count and change recency."""
    cols, tables = schema_state(columns, now)
    return cols.join(tables.withColumnRenamed("last_altered", "table_last_altered"),
                     "table_name", "left").select(
        "table_name", "column_name", "data_type", "character_maximum_length",
        "numeric_precision", "is_nullable", "signature", F.col("columns").alias("table_columns"),
        "table_last_altered", "altered")


# --- compute routing (config: config_scope, scope_name, warehouse_name, priority, is_active,
#     effective_from, effective_to; requests: request_id, model, layer, project, environment) --

SCOPES = ("MODEL", "LAYER", "PROJECT", "ENVIRONMENT", "DEFAULT")


def resolve_config(requests: DataFrame, config: DataFrame, as_of, default: str) -> DataFrame:
    """Per request, the active unexpired setting of lowest priority number among the scopes
    that match it (model, layer, project, environment or DEFAULT).

    Each request expands to one row per scope (a fixed five), joined to the
    configuration on (scope, name); the pick is a grouped ``min`` over
    (priority, warehouse), never a collect.
    """
    d = F.lit(as_of if isinstance(as_of, _dt.date) else _dt.date.fromisoformat(as_of))
    cfg = config.filter(F.coalesce(F.col("is_active"), F.lit(False))
                        & (F.col("effective_to").isNull() | (F.col("effective_to") >= d)))
    scope_names = F.array(*[F.struct(F.lit(s).alias("config_scope"),
                                     (F.col(s.lower()) if s != "DEFAULT" else F.lit("DEFAULT"))
                                     .alias("scope_name")) for s in SCOPES])
    exp = requests.select("request_id", F.explode(scope_names).alias("s")).select(
        "request_id", "s.config_scope", "s.scope_name")
    j = exp.join(cfg, ["config_scope", "scope_name"], "inner")
    best = j.groupBy("request_id").agg(
        F.min(F.struct("priority", "warehouse_name", "config_scope")).alias("b"))
    return (requests.join(best, "request_id", "left")
            .select(*requests.columns,
                    F.coalesce(F.col("b.warehouse_name"), F.lit(default)).alias("warehouse_name"),
                    F.col("b.config_scope").alias("matched_scope")))


def apply_config_changes(config: DataFrame, changes: DataFrame, now=NOW
                         ) -> tuple[DataFrame, DataFrame]:
    """Add or update settings; return the new configuration and old/new history rows."""
    keys = ["config_scope", "scope_name"]
    t = ts_ntz(as_datetime(now))
    ch = changes.withColumn("updated_at", t)
    new_cfg = merge_upsert(config, ch, keys, check_unique=True)
    old = config.join(ch.select(*keys), keys, "left_semi").select(
        *keys, F.col("warehouse_name").alias("old_warehouse"), F.col("priority").alias("old_priority"))
    hist = (ch.join(old, keys, "left")
            .select(*keys, "old_warehouse", "old_priority",
                    F.col("warehouse_name").alias("new_warehouse"),
                    F.col("priority").alias("new_priority"), t.alias("changed_at"),
                    F.when(F.col("old_warehouse").isNull(), "INSERT").otherwise("UPDATE")
                    .alias("change_type")))
    return new_cfg, hist


# --- transformation run logs -------------------------------------------------------------------

# A run's first log line names the tool version: "Running with <tool>=<version>".
RUN_HEADER = r"Running with [A-Za-z_-]+=(\S+)"


def parse_run_logs(lines: DataFrame, archived_runs: DataFrame | None = None,
                   mode: str = "ALL") -> DataFrame:
    """Split log text at run headers; count lines, errors and warnings per run.

    ``lines`` has (file, line_no, line).  A run starts at each header line; every
    line belongs to the latest header at or before it in its file (a running
    ``max`` of header positions per file).  With ``archived_runs`` (file, run_no)
    those runs are skipped; ``LATEST`` keeps the last run of each file.
    """
    is_header = F.col("line").rlike(RUN_HEADER)
    w = W.partitionBy("file").orderBy("line_no").rowsBetween(W.unboundedPreceding, W.currentRow)
    tagged = (lines.withColumn("__h", F.when(is_header, F.col("line_no")))
              .withColumn("run_start_line", F.max("__h").over(w))
              .filter(F.col("run_start_line").isNotNull()))
    runs = tagged.groupBy("file", "run_start_line").agg(
        F.count(F.lit(1)).alias("line_count"),
        count_if(F.col("line").rlike(r"(?i)\berror\b")).alias("error_count"),
        count_if(F.col("line").rlike(r"(?i)\bwarn(ing)?\b")).alias("warning_count"),
        F.max(F.regexp_extract("line", RUN_HEADER, 1)).alias("version"),
        F.max(F.regexp_extract("line", r"(?i)\bcommand[=:]\s*(\S+)", 1)).alias("command"),
        F.max(F.regexp_extract("line", r"(?i)\btarget[=:]\s*(\S+)", 1)).alias("target"),
        F.min(F.when(F.col("line").rlike(r"(?i)\berror\b"), F.struct("line_no", "line")))
        .alias("__first_error"))
    runs = runs.withColumn("run_no", F.row_number().over(
        W.partitionBy("file").orderBy("run_start_line")))
    if archived_runs is not None:
        runs = runs.join(archived_runs, ["file", "run_no"], "left_anti")
    if mode == "LATEST":
        last = runs.groupBy("file").agg(F.max("run_no").alias("run_no"))
        runs = runs.join(last, ["file", "run_no"], "inner")
    return runs.select("file", "run_no", "run_start_line", "version",
                       F.when(F.col("command") != "", F.col("command")).alias("command"),
                       F.when(F.col("target") != "", F.col("target")).alias("target"),
                       "line_count", "error_count", "warning_count",
                       F.col("__first_error.line").alias("first_error_line"))


def run_log_report(parsed: DataFrame, run_log: DataFrame, keys: Sequence[str] = ("file",)
                   ) -> DataFrame:
    """FAILED on errors, else WARNING, else SUCCESS; joined (full) to the run history."""
    verdict = (F.when(F.col("error_count") > 0, "FAILED").when(F.col("warning_count") > 0, "WARNING")
               .otherwise("SUCCESS"))
    return parsed.withColumn("log_verdict", verdict).join(run_log, list(keys), "full")


def close_runs(run_log: DataFrame, model_log: DataFrame, now=NOW) -> DataFrame:
    """Close each run: duration, status FAILED if any FAIL, else ERROR if any ERROR, else
    SUCCESS; counts of models run, succeeded, failed (FAIL or ERROR) and skipped."""
    st = F.col("status")
    m = model_log.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("models_run"), count_if(st == "SUCCESS").alias("models_success"),
        count_if(st.isin("FAIL", "ERROR")).alias("models_failed"),
        count_if(st == "ERROR").alias("__errors"),
        count_if(st == "SKIPPED").alias("models_skipped"), F.max("ended_at").alias("__last_end"))
    t = ts_ntz(as_datetime(now))
    j = run_log.join(m, "run_id", "left")
    ended = F.coalesce(F.col("__last_end"), t)
    status = (F.when(F.col("models_failed") > F.col("__errors"), "FAILED").when(F.col("__errors") > 0, "ERROR")
              .otherwise("SUCCESS"))
    return j.select(*[c for c in run_log.columns if c not in ("run_ended_at", "run_status")],
                    ended.alias("run_ended_at"),
                    (F.timestamp_diff("MILLISECOND", F.col("run_started_at"), ended) / 1000.0)
                    .alias("run_duration_seconds"), status.alias("run_status"),
                    *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in
                      ("models_run", "models_success", "models_failed", "models_skipped")])
