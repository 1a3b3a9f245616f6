"""Workload, access and schema-change analytics over the warehouse query log.

Long queries, queueing, compilation, utilization, concurrency, waits,
spill, access patterns, role usage, DDL changes, and the alert rows built
from them.  Everything is a filter plus an aggregate keyed by time bucket
and warehouse, user or role; percentiles are exact (``percentile``) where
the report promises exact values and ``percentile_approx`` where a stated
rank error is allowed, which keeps the per-group buffer bounded.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ..functions.columns import as_datetime, count_if, ratio_pct, tiers, ts_ntz, round_double
from .runs import NOW, days_before, query_log

ALERT_COLUMNS = ["alert_type", "object", "period_start", "value", "threshold", "severity"]


def hour_start(c: str = "start_time") -> Column:
    return F.date_trunc("hour", F.col(c)).cast("timestamp_ntz")


def long_queries(qh: DataFrame, k: int = 100, min_ms: int = 60_000) -> DataFrame:
    """The ``k`` longest queries above ``min_ms`` with severity and dominant phase."""
    q = qh.filter(F.col("total_elapsed_time") > min_ms)
    queue = (F.col("queued_overload_time") + F.col("queued_provisioning_time")
             + F.col("queued_repair_time"))
    order = [F.col("total_elapsed_time").desc(), F.col("query_id").asc()]
    top = q.withColumn("queue_ms", queue).orderBy(*order).limit(k)
    neck = (F.when(F.col("queue_ms") > 0.2 * F.col("execution_time"), "QUEUE")
            .when(F.col("compilation_time") > 0.3 * F.col("total_elapsed_time"), "COMPILATION")
            .otherwise("EXECUTION"))
    secs = F.col("total_elapsed_time") / 1000.0
    sev = tiers(secs, ((600, "CRITICAL"), (300, "HIGH"), (120, "MEDIUM")), "LOW", op=">")
    return top.select(F.row_number().over(W.orderBy(*order)).alias("rank"), "query_id",
                      "user_name", "warehouse_name", "query_type", "start_time",
                      secs.alias("elapsed_s"), "queue_ms",
                      F.col("compilation_time").alias("compilation_ms"),
                      F.col("execution_time").alias("execution_ms"), neck.alias("bottleneck"),
                      sev.alias("severity"))


def queue_analysis(qh: DataFrame) -> DataFrame:
    q = qh.filter(F.col("warehouse_name").isNotNull()).withColumn(
        "queue_s", F.col("queued_overload_time") / 1000.0)
    g = q.groupBy(hour_start().alias("hour_start"), "warehouse_name").agg(
        F.count(F.lit(1)).alias("queries"), F.avg("queue_s").alias("avg_queue_s"),
        F.max("queue_s").alias("max_queue_s"),
        F.percentile("queue_s", 0.95).alias("p95_queue_s"),
        count_if(F.col("queue_s") > 5).alias("__q"))
    status = tiers(F.col("avg_queue_s"), ((30, "CRITICAL"), (10, "HIGH"), (5, "MEDIUM")), "OK",
                   op=">")
    return g.select("hour_start", "warehouse_name", "queries", "avg_queue_s", "max_queue_s",
                    "p95_queue_s", ratio_pct("__q", "queries", 2).alias("queued_share_pct"),
                    status.alias("status"))


def compilation_percentiles(qh: DataFrame) -> DataFrame:
    c = F.col("compilation_time") / 1000.0
    g = qh.groupBy(F.to_date("start_time").alias("query_date")).agg(
        F.count(F.lit(1)).alias("queries"),
        F.percentile(c, F.array(F.lit(0.5), F.lit(0.95), F.lit(0.99))).alias("__p"),
        count_if(c > 5).alias("__slow"))
    g = g.select("query_date", "queries", F.col("__p")[0].alias("p50_s"),
                 F.col("__p")[1].alias("p95_s"), F.col("__p")[2].alias("p99_s"),
                 ratio_pct("__slow", "queries", 2).alias("slow_share_pct"))
    health = tiers(F.col("p95_s"), ((10, "POOR"), (5, "FAIR"), (2, "GOOD")), "EXCELLENT", op=">")
    return g.withColumn("health", health).withColumn(
        "p95_7d", F.avg("p95_s").over(W.orderBy("query_date").rowsBetween(-6, 0)))


def approx_compile_percentiles(qh: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Daily compile-time percentiles from a bounded-size sketch.

    ``percentile_approx`` returns one of the observed values whose rank is
    within ``n / accuracy`` of the exact rank, with a fixed-size buffer per
    group, so a day with billions of queries costs no more memory than a
    small one.
    """
    c = F.col("compilation_time") / 1000.0
    g = qh.groupBy(F.to_date("start_time").alias("query_date")).agg(
        F.count(F.lit(1)).alias("queries"),
        F.percentile_approx(c, [0.5, 0.95, 0.99], accuracy).alias("__p"))
    return g.select("query_date", "queries", F.col("__p")[0].alias("p50_s"),
                    F.col("__p")[1].alias("p95_s"), F.col("__p")[2].alias("p99_s"))


def approx_daily_active_users(qh: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct users, roles and warehouses per day (HyperLogLog++)."""
    return qh.groupBy(F.to_date("start_time").alias("query_date")).agg(
        F.count(F.lit(1)).alias("queries"),
        F.approx_count_distinct("user_name", rsd).alias("users"),
        F.approx_count_distinct("role_name", rsd).alias("roles"),
        F.approx_count_distinct("warehouse_name", rsd).alias("warehouses"))


def warehouse_utilization(qh: DataFrame) -> DataFrame:
    q = qh.filter(F.col("warehouse_name").isNotNull())
    g = q.groupBy(hour_start().alias("hour_start"), "warehouse_name").agg(
        F.count(F.lit(1)).alias("queries"),
        F.sum(F.col("total_elapsed_time") / 1000.0).alias("busy_s"))
    util = round_double(100 * F.col("busy_s") / 3600.0, 2)
    g = g.withColumn("utilization_pct", util)
    tier = tiers(F.col("utilization_pct"), ((80, "HIGH"), (50, "MODERATE"), (20, "LOW")), "IDLE",
                 op=">=")
    g = g.withColumn("tier", tier)
    advice = (F.when(F.col("tier") == "HIGH", "SCALE_UP")
              .when((F.col("tier") == "IDLE") & (F.col("queries") > 10), "SCALE_DOWN")
              .otherwise("KEEP"))
    return g.withColumn("advice", advice)


def concurrency_peaks(qh: DataFrame) -> DataFrame:
    """Starts per minute rolled up to hourly peak, mean and p95 per warehouse.

    Two aggregation levels: per warehouse-minute, then per warehouse-hour.
    """
    q = qh.filter(F.col("warehouse_name").isNotNull())
    m = q.groupBy("warehouse_name", F.date_trunc("minute", "start_time").alias("__min")).agg(
        F.count(F.lit(1)).alias("__starts"),
        count_if(F.col("queued_overload_time") > 0).alias("__queued"))
    g = m.groupBy(F.date_trunc("hour", "__min").cast("timestamp_ntz").alias("hour_start"),
                  "warehouse_name").agg(
        F.count(F.lit(1)).alias("active_minutes"),
        F.max("__starts").alias("peak_per_minute"),
        F.avg("__starts").alias("avg_per_minute"),
        F.percentile("__starts", 0.95).alias("p95_per_minute"),
        F.sum("__queued").alias("queued_queries"))
    pressure = tiers(F.col("peak_per_minute"), ((40, "HIGH"), (20, "MEDIUM")), "LOW", op=">")
    return g.withColumn("pressure", pressure)


WAITS = (("queued_overload_time", "QUEUE"), ("queued_provisioning_time", "PROVISIONING"),
         ("queued_repair_time", "REPAIR"), ("transaction_blocked_time", "LOCK"))


def wait_analysis(qh: DataFrame, min_ms: int = 5_000) -> DataFrame:
    cols = [F.col(c) for c, _ in WAITS]
    cond = None
    for c in cols:
        cond = (c > min_ms) if cond is None else (cond | (c > min_ms))
    q = qh.filter(cond)
    biggest = F.greatest(*cols)
    wtype = None
    for c, label in WAITS:
        wtype = F.when(F.col(c) == biggest, label) if wtype is None else wtype.when(
            F.col(c) == biggest, label)
    total = cols[0] + cols[1] + cols[2] + cols[3]
    wait_s = biggest / 1000.0
    share = F.when(F.col("total_elapsed_time") != 0,
                   round_double(100 * total / F.col("total_elapsed_time"), 2))
    sev = tiers(wait_s, ((60, "CRITICAL"), (30, "HIGH"), (10, "MEDIUM")), "LOW", op=">")
    return q.select("query_id", "start_time", "warehouse_name", "query_type",
                    wtype.alias("wait_type"), wait_s.alias("wait_s"),
                    (total / 1000.0).alias("total_wait_s"), share.alias("wait_share_pct"),
                    sev.alias("severity"))


def spill_analysis(qh: DataFrame) -> DataFrame:
    loc, rem = F.col("bytes_spilled_to_local_storage"), F.col("bytes_spilled_to_remote_storage")
    gb = float(1024 ** 3)
    g = qh.groupBy(F.to_date("start_time").alias("query_date")).agg(
        F.count(F.lit(1)).alias("queries"), count_if(loc > 0).alias("local_spill_queries"),
        count_if(rem > 0).alias("remote_spill_queries"), F.sum(loc / gb).alias("gb_local"),
        F.sum(rem / gb).alias("gb_remote"), count_if((loc > 0) | (rem > 0)).alias("__any"))
    g = g.withColumn("spill_share_pct", ratio_pct("__any", "queries", 2)).drop("__any")
    sev = (F.when(F.col("gb_remote") > 10, "CRITICAL").when(F.col("gb_local") > 50, "HIGH")
           .when(F.col("spill_share_pct") > 20, "MEDIUM").otherwise("OK"))
    return g.withColumn("severity", sev)


def off_hours(ts: Column) -> Column:
    return (F.hour(ts) < 6) | (F.hour(ts) > 22)


def access_patterns(qh: DataFrame) -> DataFrame:
    t = F.col("query_type")
    destructive = t.isin("DROP", "TRUNCATE_TABLE", "DELETE")
    write = t.isin("INSERT", "UPDATE", "MERGE") | t.startswith("CREATE") | t.startswith("ALTER")
    g = qh.groupBy(F.to_date("start_time").alias("access_date"), "user_name", "role_name",
                   "schema_name").agg(
        F.count(F.lit(1)).alias("queries"), F.bool_or(destructive).alias("__d"),
        F.bool_or(write).alias("__w"),
        count_if(off_hours(F.col("start_time"))).alias("off_hours_queries"))
    typ = (F.when(F.col("__d"), "DESTRUCTIVE").when(F.col("__w"), "WRITE").otherwise("READ_ONLY"))
    return g.select("access_date", "user_name", "role_name", "schema_name", "queries",
                    typ.alias("access_type"), "off_hours_queries",
                    (F.col("queries") > 1000).alias("high_volume"))


def role_usage(qh: DataFrame, today="2025-01-01") -> DataFrame:
    g = qh.groupBy("role_name").agg(
        F.count_distinct("user_name").alias("users"),
        F.count_distinct(F.to_date("start_time")).alias("active_days"),
        F.count_distinct("schema_name").alias("schemas"), F.count(F.lit(1)).alias("queries"),
        F.max("start_time").alias("last_used"))
    idle = F.datediff(F.lit(_dt.date.fromisoformat(today)), F.to_date("last_used"))
    g = g.withColumn("idle_days", idle)
    status = tiers(F.col("idle_days"), ((7, "INACTIVE"), (1, "IDLE")), "ACTIVE", op=">")
    name = F.upper("role_name")
    perm = (F.when(name.contains("ADMIN"), "ADMIN")
            .when(name.contains("READ") | name.contains("REPORT") | name.contains("ANALYST"), "READ")
            .otherwise("WRITE"))
    return g.select("role_name", "users", "active_days", "schemas", "queries", "last_used",
                    "idle_days", status.alias("status"), perm.alias("permission_class"))


DDL_OBJECT_REGEX = r"(?i)\b(?:TABLE|VIEW)\s+(?:IF\s+(?:NOT\s+)?EXISTS\s+)?([A-Za-z0-9_$.]+)"


def ddl_changes(qh: DataFrame) -> DataFrame:
    t = F.col("query_type")
    q = qh.filter((F.col("execution_status") == "SUCCESS")
                  & (t.isin("DROP", "TRUNCATE_TABLE", "CREATE_TABLE") | t.startswith("ALTER")))
    obj = F.regexp_extract("query_text", DDL_OBJECT_REGEX, 1)
    sev = (F.when(t == "DROP", "CRITICAL")
           .when(t.isin("ALTER_TABLE_DROP_COLUMN", "ALTER_TABLE_MODIFY_COLUMN"), "HIGH")
           .when(t.startswith("ALTER"), "MEDIUM").otherwise("LOW"))
    return q.select("query_id", "start_time", "user_name", "role_name", t.alias("operation"),
                    F.when(obj != "", F.upper(obj)).alias("object_name"), sev.alias("severity"))


def security_alerts(qh: DataFrame, now=NOW) -> DataFrame:
    st = F.col("start_time")
    now_ts = ts_ntz(as_datetime(now))
    off = (qh.filter((st >= now_ts - F.expr("INTERVAL 24 HOURS")) & off_hours(st))
           .groupBy("user_name").agg(F.count(F.lit(1)).alias("events"),
                                     F.min(st).alias("first_at"), F.max(st).alias("last_at"))
           .filter("events > 5")
           .select(F.lit("OFF_HOURS_ACTIVITY").alias("alert_type"), "user_name", "events",
                   "first_at", "last_at", F.lit("MEDIUM").alias("severity")))
    d = (qh.filter((F.col("execution_status") == "SUCCESS")
                   & F.col("query_type").isin("DROP", "DELETE", "TRUNCATE_TABLE")
                   & (st >= days_before(now, 7)))
         .groupBy("user_name").agg(F.count(F.lit(1)).alias("events"),
                                   F.min(st).alias("first_at"), F.max(st).alias("last_at"),
                                   F.bool_or(F.col("query_type") == "DROP").alias("__drop"))
         .select(F.lit("DESTRUCTIVE_STATEMENTS").alias("alert_type"), "user_name", "events",
                 "first_at", "last_at",
                 F.when(F.col("__drop"), "HIGH").otherwise("MEDIUM").alias("severity")))
    return off.unionByName(d)


def workload_alerts(util: DataFrame, queue: DataFrame, qh: DataFrame) -> DataFrame:
    hi = util.filter(F.col("utilization_pct") > 75).select(
        F.lit("HIGH_UTILIZATION").alias("alert_type"), F.col("warehouse_name").alias("object"),
        F.col("hour_start").alias("period_start"), F.col("utilization_pct").alias("value"),
        F.lit(75.0).alias("threshold"), F.lit("MEDIUM").alias("severity"))
    lo = util.filter((F.col("utilization_pct") < 10) & (F.col("queries") > 10)).select(
        F.lit("LOW_UTILIZATION").alias("alert_type"), F.col("warehouse_name").alias("object"),
        F.col("hour_start").alias("period_start"), F.col("utilization_pct").alias("value"),
        F.lit(10.0).alias("threshold"), F.lit("LOW").alias("severity"))
    qa = queue.filter(F.col("avg_queue_s") > 5).select(
        F.lit("QUEUEING").alias("alert_type"), F.col("warehouse_name").alias("object"),
        F.col("hour_start").alias("period_start"), F.col("avg_queue_s").alias("value"),
        F.lit(5.0).alias("threshold"),
        F.when(F.col("avg_queue_s") > 10, "HIGH").otherwise("MEDIUM").alias("severity"))
    secs = F.col("total_elapsed_time") / 1000.0
    lq = qh.filter(F.col("total_elapsed_time") > 300_000).select(
        F.lit("LONG_QUERY").alias("alert_type"), F.col("query_id").alias("object"),
        hour_start().alias("period_start"), secs.alias("value"), F.lit(300.0).alias("threshold"),
        F.when(secs > 600, "HIGH").otherwise("MEDIUM").alias("severity"))
    return hi.unionByName(lo).unionByName(qa).unionByName(lq)


def contention_alerts(conc: DataFrame, waits: DataFrame, spill: DataFrame) -> DataFrame:
    def sev(value: Column, threshold: float) -> Column:
        return F.when(value > 2 * threshold, "HIGH").otherwise("MEDIUM")

    c = conc.filter(F.col("peak_per_minute") > 40).select(
        F.lit("CONCURRENCY_PEAK").alias("alert_type"), F.col("warehouse_name").alias("object"),
        F.col("hour_start").alias("period_start"),
        F.col("peak_per_minute").cast("double").alias("value"), F.lit(40.0).alias("threshold"),
        sev(F.col("peak_per_minute"), 40).alias("severity"))
    w = waits.filter(F.col("wait_s") > 30).select(
        F.when(F.col("wait_type") == "LOCK", "LOCK_WAIT").otherwise("LONG_WAIT").alias("alert_type"),
        F.col("query_id").alias("object"), hour_start().alias("period_start"),
        F.col("wait_s").alias("value"), F.lit(30.0).alias("threshold"),
        sev(F.col("wait_s"), 30).alias("severity"))
    s = spill.filter(F.col("gb_remote") > 1).select(
        F.lit("REMOTE_SPILL").alias("alert_type"), F.lit("ALL").alias("object"),
        F.col("query_date").cast("timestamp_ntz").alias("period_start"),
        F.col("gb_remote").alias("value"), F.lit(1.0).alias("threshold"),
        sev(F.col("gb_remote"), 1).alias("severity"))
    return c.unionByName(w).unionByName(s)


# --- jobs over a folder of source tables -----------------------------------------------

def long_queries_from_sources(spark, root):
    return long_queries(query_log(spark, root))


def queue_analysis_from_sources(spark, root):
    return queue_analysis(query_log(spark, root))


def compilation_percentiles_from_sources(spark, root):
    return compilation_percentiles(query_log(spark, root))


def approx_compile_percentiles_from_sources(spark, root):
    return approx_compile_percentiles(query_log(spark, root))


def approx_daily_active_users_from_sources(spark, root):
    from ..sources.tables import Sources
    return approx_daily_active_users(Sources(spark, root).raw("query_history"))


def warehouse_utilization_from_sources(spark, root):
    return warehouse_utilization(query_log(spark, root))


def concurrency_peaks_from_sources(spark, root):
    return concurrency_peaks(query_log(spark, root))


def wait_analysis_from_sources(spark, root):
    return wait_analysis(query_log(spark, root))


def spill_analysis_from_sources(spark, root):
    return spill_analysis(query_log(spark, root))


def access_patterns_from_sources(spark, root):
    return access_patterns(query_log(spark, root))


def role_usage_from_sources(spark, root):
    return role_usage(query_log(spark, root))


def ddl_changes_from_sources(spark, root):
    return ddl_changes(query_log(spark, root))


def security_alerts_from_sources(spark, root):
    return security_alerts(query_log(spark, root))


def workload_alerts_from_sources(spark, root):
    qh = query_log(spark, root)
    return workload_alerts(warehouse_utilization(qh), queue_analysis(qh), qh)


def contention_alerts_from_sources(spark, root):
    qh = query_log(spark, root)
    return contention_alerts(concurrency_peaks(qh), wait_analysis(qh), spill_analysis(qh))


QUEUE_ANALYSIS_SQL = """
with q as (select distinct * from query_history where warehouse_name is not null)
select date_trunc('hour', start_time) as hour_start, warehouse_name, count(*) as queries,
       avg(queued_overload_time / 1000.0) as avg_queue_s,
       max(queued_overload_time / 1000.0) as max_queue_s,
       quantile_cont(queued_overload_time / 1000.0, 0.95) as p95_queue_s,
       round(100.0 * count(*) filter (where queued_overload_time / 1000.0 > 5) / count(*), 2)
         as queued_share_pct,
       case when avg(queued_overload_time / 1000.0) > 30 then 'CRITICAL'
            when avg(queued_overload_time / 1000.0) > 10 then 'HIGH'
            when avg(queued_overload_time / 1000.0) > 5 then 'MEDIUM' else 'OK' end as status
from q group by all
"""

COMPILATION_PERCENTILES_SQL = """
with q as (select distinct * from query_history),
g as (
  select start_time::date as query_date, count(*) as queries,
         quantile_cont(compilation_time / 1000.0, 0.5) as p50_s,
         quantile_cont(compilation_time / 1000.0, 0.95) as p95_s,
         quantile_cont(compilation_time / 1000.0, 0.99) as p99_s,
         round(100.0 * count(*) filter (where compilation_time / 1000.0 > 5) / count(*), 2)
           as slow_share_pct
  from q group by all
)
select *, case when p95_s > 10 then 'POOR' when p95_s > 5 then 'FAIR' when p95_s > 2 then 'GOOD'
               else 'EXCELLENT' end as health,
       avg(p95_s) over (order by query_date rows between 6 preceding and current row) as p95_7d
from g
"""

LONG_QUERIES_SQL = """
with q as (select distinct * from query_history where total_elapsed_time > 60000),
t as (select *, queued_overload_time + queued_provisioning_time + queued_repair_time as queue_ms,
             row_number() over (order by total_elapsed_time desc, query_id) as rank
      from q)
select rank::int as rank, query_id, user_name, warehouse_name, query_type, start_time,
       total_elapsed_time / 1000.0 as elapsed_s, queue_ms, compilation_time as compilation_ms,
       execution_time as execution_ms,
       case when queue_ms > 0.2 * execution_time then 'QUEUE'
            when compilation_time > 0.3 * total_elapsed_time then 'COMPILATION'
            else 'EXECUTION' end as bottleneck,
       case when total_elapsed_time / 1000.0 > 600 then 'CRITICAL'
            when total_elapsed_time / 1000.0 > 300 then 'HIGH'
            when total_elapsed_time / 1000.0 > 120 then 'MEDIUM' else 'LOW' end as severity
from t where rank <= 100
"""

CONCURRENCY_PEAKS_SQL = """
with q as (select distinct * from query_history where warehouse_name is not null),
m as (select warehouse_name, date_trunc('minute', start_time) as mi, count(*) as starts,
             count(*) filter (where queued_overload_time > 0) as queued
      from q group by all)
select date_trunc('hour', mi) as hour_start, warehouse_name, count(*) as active_minutes,
       max(starts) as peak_per_minute, avg(starts) as avg_per_minute,
       quantile_cont(starts, 0.95) as p95_per_minute, sum(queued) as queued_queries,
       case when max(starts) > 40 then 'HIGH' when max(starts) > 20 then 'MEDIUM' else 'LOW' end
         as pressure
from m group by all
"""

WAREHOUSE_UTILIZATION_SQL = """
with q as (select distinct * from query_history where warehouse_name is not null),
g as (select date_trunc('hour', start_time) as hour_start, warehouse_name, count(*) as queries,
             sum(total_elapsed_time / 1000.0) as busy_s
      from q group by all),
h as (select *, round(100 * busy_s / 3600.0, 2) as utilization_pct from g),
t as (select *, case when utilization_pct >= 80 then 'HIGH' when utilization_pct >= 50 then 'MODERATE'
                     when utilization_pct >= 20 then 'LOW' else 'IDLE' end as tier from h)
select *, case when tier = 'HIGH' then 'SCALE_UP'
               when tier = 'IDLE' and queries > 10 then 'SCALE_DOWN' else 'KEEP' end as advice
from t
"""

WAIT_ANALYSIS_SQL = """
with q as (select distinct * from query_history
           where queued_overload_time > 5000 or queued_provisioning_time > 5000
              or queued_repair_time > 5000 or transaction_blocked_time > 5000),
w as (select *, greatest(queued_overload_time, queued_provisioning_time, queued_repair_time,
                         transaction_blocked_time) as biggest,
             queued_overload_time + queued_provisioning_time + queued_repair_time
               + transaction_blocked_time as total
      from q)
select query_id, start_time, warehouse_name, query_type,
       case when queued_overload_time = biggest then 'QUEUE'
            when queued_provisioning_time = biggest then 'PROVISIONING'
            when queued_repair_time = biggest then 'REPAIR' else 'LOCK' end as wait_type,
       biggest / 1000.0 as wait_s, total / 1000.0 as total_wait_s,
       case when total_elapsed_time <> 0 then round(100.0 * total / total_elapsed_time, 2) end
         as wait_share_pct,
       case when biggest / 1000.0 > 60 then 'CRITICAL' when biggest / 1000.0 > 30 then 'HIGH'
            when biggest / 1000.0 > 10 then 'MEDIUM' else 'LOW' end as severity
from w
"""

ACCESS_PATTERNS_SQL = """
with q as (select distinct * from query_history)
select start_time::date as access_date, user_name, role_name, schema_name, count(*) as queries,
       case when bool_or(query_type in ('DROP', 'TRUNCATE_TABLE', 'DELETE')) then 'DESTRUCTIVE'
            when bool_or(query_type in ('INSERT', 'UPDATE', 'MERGE') or query_type like 'CREATE%'
                         or query_type like 'ALTER%') then 'WRITE'
            else 'READ_ONLY' end as access_type,
       count(*) filter (where hour(start_time) < 6 or hour(start_time) > 22) as off_hours_queries,
       count(*) > 1000 as high_volume
from q group by all
"""

ROLE_USAGE_SQL = """
with q as (select distinct * from query_history),
g as (select role_name, count(distinct user_name) as users,
             count(distinct start_time::date) as active_days,
             count(distinct schema_name) as schemas, count(*) as queries,
             max(start_time) as last_used from q group by role_name)
select *, date_diff('day', last_used::date, date '2025-01-01')::int as idle_days,
       case when date_diff('day', last_used::date, date '2025-01-01') > 7 then 'INACTIVE'
            when date_diff('day', last_used::date, date '2025-01-01') > 1 then 'IDLE'
            else 'ACTIVE' end as status,
       case when upper(role_name) like '%ADMIN%' then 'ADMIN'
            when upper(role_name) like '%READ%' or upper(role_name) like '%REPORT%'
                 or upper(role_name) like '%ANALYST%' then 'READ'
            else 'WRITE' end as permission_class
from g
"""

SPILL_ANALYSIS_SQL = """
with q as (select distinct * from query_history),
g as (select start_time::date as query_date, count(*) as queries,
             count(*) filter (where bytes_spilled_to_local_storage > 0) as local_spill_queries,
             count(*) filter (where bytes_spilled_to_remote_storage > 0) as remote_spill_queries,
             sum(bytes_spilled_to_local_storage / 1073741824.0) as gb_local,
             sum(bytes_spilled_to_remote_storage / 1073741824.0) as gb_remote,
             round(100.0 * count(*) filter (where bytes_spilled_to_local_storage > 0
                                            or bytes_spilled_to_remote_storage > 0) / count(*), 2)
               as spill_share_pct
      from q group by all)
select *, case when gb_remote > 10 then 'CRITICAL' when gb_local > 50 then 'HIGH'
               when spill_share_pct > 20 then 'MEDIUM' else 'OK' end as severity
from g
"""

DDL_CHANGES_SQL = r"""
with q as (select distinct * from query_history
           where execution_status = 'SUCCESS'
             and (query_type in ('DROP', 'TRUNCATE_TABLE', 'CREATE_TABLE') or query_type like 'ALTER%'))
select query_id, start_time, user_name, role_name, query_type as operation,
       upper(nullif(regexp_extract(query_text,
             '(?i)\b(?:TABLE|VIEW)\s+(?:IF\s+(?:NOT\s+)?EXISTS\s+)?([A-Za-z0-9_$.]+)', 1), ''))
         as object_name,
       case when query_type = 'DROP' then 'CRITICAL'
            when query_type in ('ALTER_TABLE_DROP_COLUMN', 'ALTER_TABLE_MODIFY_COLUMN') then 'HIGH'
            when query_type like 'ALTER%' then 'MEDIUM' else 'LOW' end as severity
from q
"""
