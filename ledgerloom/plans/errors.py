"""Error analytics over the warehouse query log.

Failed statements are classified once by message pattern
(``classify_errors``); the breakdowns, recurring patterns, rates, spikes and
cost of failures are aggregates of that classification.  Calendars of days
or hours are generated from a fixed range (a bounded, known number of rows)
and broadcast for zero-filling; statistics over them are one-row
aggregates joined back by broadcast.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ..functions.columns import (as_datetime, count_if, date_lit, ratio_pct, size_factor, tiers,
                                 ts_ntz)
from .runs import CREDIT_PRICE, NOW, days_before, query_log

# Error category by lower-cased message fragment; the first matching rule wins.
ERROR_RULES = (
    (("syntax error",), "SYNTAX"),
    (("does not exist",), "NOT_FOUND"),
    (("privilege", "not authorized"), "ACCESS"),
    (("invalid identifier",), "IDENTIFIER"),
    (("timeout",), "TIMEOUT"),
    (("out of memory", "resource"), "RESOURCE"),
    (("constraint", "duplicate key"), "CONSTRAINT"),
    (("null",), "NULL_VALUE"),
    (("division by zero",), "DIVISION"),
    (("not recognized", "conversion"), "CONVERSION"),
)
# Categories whose message names the affected object in single quotes.
OBJECT_CATEGORIES = ("NOT_FOUND", "ACCESS", "CONSTRAINT")

ERROR_COLUMNS = ["query_id", "start_time", "user_name", "role_name", "schema_name",
                 "warehouse_name", "warehouse_size", "error_code", "error_message", "category",
                 "affected_object", "recency", "elapsed_ms"]


def error_category(message: Column) -> Column:
    m = F.lower(message)
    expr = None
    for frags, label in ERROR_RULES:
        cond = None
        for f in frags:
            c = m.contains(f)
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise("OTHER")


def hours_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / 3.6e9


def classify_errors(qh: DataFrame, now=NOW) -> DataFrame:
    """Every failed statement with category, affected object and recency."""
    f = qh.filter(F.col("execution_status") != "SUCCESS")
    cat = error_category(F.col("error_message"))
    quoted = F.when(F.col("error_message").rlike("'[^']*'"),
                    F.regexp_extract("error_message", "'([^']*)'", 1))
    hrs = hours_between(F.col("start_time"), ts_ntz(as_datetime(now)))
    recency = tiers(hrs, ((1, "LAST_HOUR"), (6, "LAST_6_HOURS"), (24, "LAST_24_HOURS")), "OLDER")
    return (f.withColumn("category", cat)
            .select("query_id", "start_time", "user_name", "role_name", "schema_name",
                    "warehouse_name", "warehouse_size", "error_code", "error_message", "category",
                    F.when(F.col("category").isin(*OBJECT_CATEGORIES), quoted)
                    .alias("affected_object"),
                    recency.alias("recency"), F.col("total_elapsed_time").alias("elapsed_ms")))


def error_breakdown(errors: DataFrame) -> DataFrame:
    """Per category: count, share, distinct users and objects, span, codes and top user."""
    g = errors.groupBy("category").agg(
        F.count(F.lit(1)).alias("errors"), F.count_distinct("user_name").alias("users"),
        F.count_distinct("affected_object").alias("objects"),
        F.min("start_time").alias("first_seen"), F.max("start_time").alias("last_seen"),
        F.array_sort(F.collect_set("error_code")).alias("error_codes"))
    per_user = errors.groupBy("category", "user_name").agg(F.count(F.lit(1)).alias("__n"))
    wu = W.partitionBy("category").orderBy(F.col("__n").desc(), F.col("user_name").asc_nulls_last())
    top = (per_user.withColumn("__rn", F.row_number().over(wu)).filter("__rn = 1")
           .select("category", F.col("user_name").alias("top_user")))
    total = F.sum("errors").over(W.partitionBy())
    return g.join(top, "category", "left").select(
        "category", "errors", ratio_pct(F.col("errors"), total, 2).alias("share_pct"), "users",
        "objects", "first_seen", "last_seen", "error_codes", "top_user")


def recurring_errors(errors: DataFrame, now=NOW, k: int = 20) -> DataFrame:
    """Most frequent recurring error patterns of the last week."""
    st = F.col("start_time")
    e = errors.withColumn("message_prefix", F.substring("error_message", 1, 200))
    g = e.groupBy("category", "error_code", "message_prefix").agg(
        F.count(F.lit(1)).alias("total"),
        count_if(st >= days_before(now, 7)).alias("last_7d"),
        count_if(st >= days_before(now, 1)).alias("last_24h"),
        F.count_distinct(F.to_date(st)).alias("active_days"),
        F.count_distinct("user_name").alias("users"),
        F.min(st).alias("first_seen"), F.max(st).alias("last_seen")).filter("last_7d >= 1")
    order = [F.col("last_7d").desc(), F.col("total").desc(),
             F.col("message_prefix").asc_nulls_last(), F.col("category").asc_nulls_last(),
             F.col("error_code").asc_nulls_last()]
    top = g.orderBy(*order).limit(k)
    sev = tiers(F.col("last_7d"), ((10, "CRITICAL"), (5, "HIGH"), (2, "MEDIUM")), "LOW", op=">=")
    label = (F.when(F.col("last_24h") >= 5, "SPIKE").when(F.col("active_days") >= 7, "FREQUENT")
             .when(F.col("active_days") >= 2, "RECURRING").otherwise("ISOLATED"))
    return top.select(F.row_number().over(W.orderBy(*order)).alias("rank"), "category",
                      "error_code", "message_prefix", "total", "last_7d", "last_24h",
                      "active_days", "users", "first_seen", "last_seen", sev.alias("severity"),
                      label.alias("pattern_label"))


def daily_error_rate(qh: DataFrame) -> DataFrame:
    """Daily failed share of all queries, same-day numerator and denominator."""
    g = qh.groupBy(F.to_date("start_time").alias("query_date")).agg(
        F.count(F.lit(1)).alias("queries"),
        count_if(F.col("execution_status") != "SUCCESS").alias("errors"))
    g = g.withColumn("error_rate_pct", ratio_pct("errors", "queries", 4))
    w = W.orderBy("query_date")
    return g.select("query_date", "queries", "errors", "error_rate_pct",
                    F.avg("error_rate_pct").over(w.rowsBetween(-6, 0)).alias("rate_7d"),
                    F.stddev_samp("error_rate_pct").over(w.rowsBetween(-29, 0)).alias("rate_std_30"))


def day_calendar(spark: SparkSession, start, end) -> DataFrame:
    """One row per day from ``start`` to ``end`` (bounded by the two dates)."""
    return spark.range(1).select(F.explode(F.sequence(date_lit(start), date_lit(end)))
                                 .alias("calendar_date"))


def error_free_days(errors: DataFrame, start="2024-12-01", end="2024-12-31",
                    user: str = "SVC_TRANSFORM") -> DataFrame:
    """Dense calendar of scheduled-build errors with day score and 7-day mean."""
    cal = day_calendar(errors.sparkSession, start, end)
    g = (errors.filter(F.col("user_name") == user)
         .groupBy(F.to_date("start_time").alias("calendar_date"))
         .agg(F.count(F.lit(1)).alias("__n")))
    j = F.broadcast(cal).join(g, "calendar_date", "left")
    n = F.coalesce(F.col("__n"), F.lit(0)).cast("long")
    score = (F.when(n == 0, 100).when(n < 5, 90).when(n < 20, 70).otherwise(40)).cast("int")
    d = j.select("calendar_date", n.alias("errors"), score.alias("day_score"))
    # dense calendar: 6 preceding rows are the 6 preceding calendar days
    w = W.orderBy("calendar_date").rowsBetween(-6, 0)
    return d.select("calendar_date", "errors", "day_score",
                    F.avg("day_score").over(w).alias("score_7d"),
                    (F.col("errors") == 0).alias("error_free"))


def hourly_error_spikes(errors: DataFrame, start="2024-10-01 00:00:00",
                        end="2024-12-31 23:00:00") -> DataFrame:
    """Hours whose error count exceeds the zero-filled hourly mean by 1, 2 or 3 sigma."""
    spark = errors.sparkSession
    hours = spark.range(1).select(F.explode(F.sequence(
        ts_ntz(start), ts_ntz(end), F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
    g = (errors.groupBy(F.date_trunc("hour", "start_time").cast("timestamp_ntz").alias("hour_start"))
         .agg(F.count(F.lit(1)).alias("__n")))
    filled = (F.broadcast(hours).join(g, "hour_start", "left")
              .select("hour_start", F.coalesce("__n", F.lit(0)).cast("long").alias("errors")))
    stats = filled.agg(F.avg("errors").alias("mean_errors"),
                       F.stddev_samp("errors").alias("std_errors"))
    j = filled.crossJoin(F.broadcast(stats)).filter(
        F.col("errors") > F.col("mean_errors") + F.col("std_errors"))
    lvl = (F.when(F.col("errors") > F.col("mean_errors") + 3 * F.col("std_errors"), 3)
           .when(F.col("errors") > F.col("mean_errors") + 2 * F.col("std_errors"), 2).otherwise(1))
    return j.select("hour_start", "errors", "mean_errors", "std_errors",
                    (F.col("errors") - F.col("mean_errors")).alias("excess"),
                    lvl.cast("int").alias("sigma_level"))


def user_error_profile(errors: DataFrame) -> DataFrame:
    """Per user and category: failures, most common message, warehouses and last time."""
    keys = ["user_name", "category"]
    g = errors.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("errors"),
        F.array_sort(F.collect_set("warehouse_name")).alias("warehouses"),
        F.max("start_time").alias("last_seen"))
    msgs = errors.groupBy(*keys, "error_message").agg(F.count(F.lit(1)).alias("__c"))
    wm = W.partitionBy(*keys).orderBy(F.col("__c").desc(), F.col("error_message").asc_nulls_last())
    top = (msgs.withColumn("__rn", F.row_number().over(wm)).filter("__rn = 1")
           .select(*keys, F.col("error_message").alias("top_message"),
                   F.col("__c").alias("top_message_count")))
    j = g.join(top, [g[k].eqNullSafe(top[k]) for k in keys], "left")
    return j.select(*[g[k] for k in keys], "errors", "top_message", "top_message_count",
                    "warehouses", "last_seen")


def failure_cost(errors: DataFrame, price: float = CREDIT_PRICE,
                 unknown_factor: float = 4.0) -> DataFrame:
    """Compute hours, credits and cost of failed queries per day and category."""
    hrs = F.col("elapsed_ms") / 3.6e6
    return errors.groupBy(F.to_date("start_time").alias("error_date"), "category").agg(
        F.count(F.lit(1)).alias("failures"), F.sum(hrs).alias("hours"),
        F.sum(hrs * size_factor("warehouse_size", unknown_factor)).alias("credits")
    ).withColumn("cost_usd", F.col("credits") * F.lit(price))


# --- jobs over a folder of source tables -----------------------------------------------

# What a failure on bad data says about the data, by error category.
ROOT_CAUSES = {"CONSTRAINT": "DATA INTEGRITY", "NULL_VALUE": "DATA COMPLETENESS", "DIVISION": "DATA VALIDITY",
               "CONVERSION": "DATA FORMAT"}


def root_causes(errors: DataFrame, now=NOW, days: int = 7) -> DataFrame:
    """Failures on bad data with their root cause and the value, column or object that the message quotes."""
    cause = F.create_map(*(F.lit(x) for pair in ROOT_CAUSES.items() for x in pair))[F.col("category")]
    message = F.col("error_message")
    quoted = F.when(message.rlike("'[^']*'"), F.regexp_extract(message, "'([^']*)'", 1))
    return (errors.filter(F.col("category").isin(*ROOT_CAUSES) & (F.col("start_time") >= days_before(now, days)))
            .select("query_id", "start_time", "user_name", "schema_name", "category", cause.alias("root_cause"),
                    F.when(F.col("category") == "DIVISION", "Division by zero in calculation").otherwise(quoted)
                    .alias("detail")))


def lost_queries(qh: DataFrame, now=NOW, days: int = 7) -> DataFrame:
    """Queries that ran out of time or resources, by day, warehouse, schema and type, with the tables they read."""
    tables = F.transform(F.regexp_extract_all("query_text", F.lit(r"(?i)\bfrom\s+([a-z0-9_.]+)"), F.lit(1)), F.upper)
    return (qh.filter((F.col("execution_status") != "SUCCESS") & (F.col("start_time") >= days_before(now, days))
                      & error_category(F.col("error_message")).isin("TIMEOUT", "RESOURCE"))
            .groupBy(F.to_date("start_time").alias("error_date"), "warehouse_name", "schema_name", "query_type")
            .agg(F.count(F.lit(1)).alias("timeouts"), (F.avg("total_elapsed_time") / 1000).alias("avg_runtime_s"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set(tables)))).alias("affected_tables")))


def errors_from_sources(spark, root) -> DataFrame:
    return classify_errors(query_log(spark, root))


def error_classification(spark, root):
    return errors_from_sources(spark, root).select(*ERROR_COLUMNS)


def data_error_root_causes(spark, root):
    """Which data to mend after last week's failures."""
    return root_causes(errors_from_sources(spark, root))


def timeout_analysis(spark, root):
    """Where last week's timeouts happened and which tables to look at."""
    return lost_queries(query_log(spark, root))


def error_breakdown_from_sources(spark, root):
    return error_breakdown(errors_from_sources(spark, root))


def recurring_errors_from_sources(spark, root):
    return recurring_errors(errors_from_sources(spark, root))


def daily_error_rate_from_sources(spark, root):
    return daily_error_rate(query_log(spark, root))


def error_free_days_from_sources(spark, root):
    return error_free_days(errors_from_sources(spark, root))


def hourly_error_spikes_from_sources(spark, root):
    return hourly_error_spikes(errors_from_sources(spark, root))


def user_error_profile_from_sources(spark, root):
    return user_error_profile(errors_from_sources(spark, root))


def failure_cost_from_sources(spark, root):
    return failure_cost(errors_from_sources(spark, root))


ERROR_CLASSIFICATION_SQL = r"""
with q as (select distinct * from query_history where execution_status <> 'SUCCESS'),
c as (
  select *, case
      when lower(error_message) like '%syntax error%' then 'SYNTAX'
      when lower(error_message) like '%does not exist%' then 'NOT_FOUND'
      when lower(error_message) like '%privilege%' or lower(error_message) like '%not authorized%' then 'ACCESS'
      when lower(error_message) like '%invalid identifier%' then 'IDENTIFIER'
      when lower(error_message) like '%timeout%' then 'TIMEOUT'
      when lower(error_message) like '%out of memory%' or lower(error_message) like '%resource%' then 'RESOURCE'
      when lower(error_message) like '%constraint%' or lower(error_message) like '%duplicate key%' then 'CONSTRAINT'
      when lower(error_message) like '%null%' then 'NULL_VALUE'
      when lower(error_message) like '%division by zero%' then 'DIVISION'
      when lower(error_message) like '%not recognized%' or lower(error_message) like '%conversion%' then 'CONVERSION'
      else 'OTHER' end as category,
    date_diff('microsecond', start_time, timestamp '2025-01-01 00:00:00') / 3.6e9 as hrs
  from q
)
select query_id, start_time, user_name, role_name, schema_name, warehouse_name, warehouse_size,
       error_code, error_message, category,
       case when category in ('NOT_FOUND', 'ACCESS', 'CONSTRAINT')
                 and regexp_matches(error_message, '''[^'']*''')
            then regexp_extract(error_message, '''([^'']*)''', 1) end as affected_object,
       case when hrs <= 1 then 'LAST_HOUR' when hrs <= 6 then 'LAST_6_HOURS'
            when hrs <= 24 then 'LAST_24_HOURS' else 'OLDER' end as recency,
       total_elapsed_time as elapsed_ms
from c
"""

ERROR_BREAKDOWN_SQL = f"""
with e as ({ERROR_CLASSIFICATION_SQL}),
g as (select category, count(*) as errors, count(distinct user_name) as users,
             count(distinct affected_object) as objects, min(start_time) as first_seen,
             max(start_time) as last_seen,
             list_sort(list_distinct(list(error_code) filter (where error_code is not null)))
               as error_codes
      from e group by category),
u as (select category, user_name, row_number() over (partition by category
              order by count(*) desc, user_name asc nulls last) as rn
      from e group by category, user_name)
select g.category, errors, round(100.0 * errors / sum(errors) over (), 2) as share_pct, users,
       objects, first_seen, last_seen, error_codes, u.user_name as top_user
from g left join u on g.category = u.category and u.rn = 1
"""

DAILY_ERROR_RATE_SQL = """
with q as (select distinct * from query_history),
g as (select start_time::date as query_date, count(*) as queries,
             count(*) filter (where execution_status <> 'SUCCESS') as errors from q group by all)
select query_date, queries, errors, round(100.0 * errors / queries, 4) as error_rate_pct,
       avg(round(100.0 * errors / queries, 4)) over (order by query_date
           rows between 6 preceding and current row) as rate_7d,
       stddev_samp(round(100.0 * errors / queries, 4)) over (order by query_date
           rows between 29 preceding and current row) as rate_std_30
from g
"""

RECURRING_ERRORS_SQL = f"""
with e as ({ERROR_CLASSIFICATION_SQL}),
g as (select category, error_code, substr(error_message, 1, 200) as message_prefix,
             count(*) as total,
             count(*) filter (where start_time >= timestamp '2024-12-25 00:00:00') as last_7d,
             count(*) filter (where start_time >= timestamp '2024-12-31 00:00:00') as last_24h,
             count(distinct start_time::date) as active_days, count(distinct user_name) as users,
             min(start_time) as first_seen, max(start_time) as last_seen
      from e group by all),
r as (select *, row_number() over (order by last_7d desc, total desc,
                                            message_prefix asc nulls last, category asc nulls last,
                                            error_code asc nulls last) as rank
      from g where last_7d >= 1)
select rank::int as rank, category, error_code, message_prefix, total, last_7d, last_24h,
       active_days, users, first_seen, last_seen,
       case when last_7d >= 10 then 'CRITICAL' when last_7d >= 5 then 'HIGH'
            when last_7d >= 2 then 'MEDIUM' else 'LOW' end as severity,
       case when last_24h >= 5 then 'SPIKE' when active_days >= 7 then 'FREQUENT'
            when active_days >= 2 then 'RECURRING' else 'ISOLATED' end as pattern_label
from r where rank <= 20
"""

FAILURE_COST_SQL = f"""
with e as ({ERROR_CLASSIFICATION_SQL})
select start_time::date as error_date, category, count(*) as failures,
       sum(elapsed_ms / 3600000.0) as hours,
       sum(elapsed_ms / 3600000.0 * case warehouse_size
             when 'X-Small' then 1 when 'Small' then 2 when 'Medium' then 4 when 'Large' then 8
             when 'X-Large' then 16 when '2X-Large' then 32 when '3X-Large' then 64
             when '4X-Large' then 128 else 4 end) as credits,
       sum(elapsed_ms / 3600000.0 * case warehouse_size
             when 'X-Small' then 1 when 'Small' then 2 when 'Medium' then 4 when 'Large' then 8
             when 'X-Large' then 16 when '2X-Large' then 32 when '3X-Large' then 64
             when '4X-Large' then 128 else 4 end) * 3.0 as cost_usd
from e group by all
"""

DATA_ERROR_ROOT_CAUSES_SQL = f"""
select query_id, start_time, user_name, schema_name, category,
       case category when 'CONSTRAINT' then 'DATA INTEGRITY' when 'NULL_VALUE' then 'DATA COMPLETENESS'
                     when 'DIVISION' then 'DATA VALIDITY' else 'DATA FORMAT' end as root_cause,
       case when category = 'DIVISION' then 'Division by zero in calculation'
            when length(error_message) - length(replace(error_message, chr(39), '')) >= 2
            then split_part(error_message, chr(39), 2) end as detail
from ({ERROR_CLASSIFICATION_SQL})
where category in ('CONSTRAINT', 'NULL_VALUE', 'DIVISION', 'CONVERSION') and start_time >= timestamp '2024-12-25'
"""

TIMEOUT_ANALYSIS_SQL = f"""
with lost as (
    select distinct q.* from query_history q join ({ERROR_CLASSIFICATION_SQL}) e using (query_id)
    where e.category in ('TIMEOUT', 'RESOURCE') and q.start_time >= timestamp '2024-12-25')
select cast(start_time as date) as error_date, warehouse_name, schema_name, query_type, count(*) as timeouts,
       avg(total_elapsed_time) / 1000 as avg_runtime_s,
       list_sort(list_distinct(flatten(list(regexp_extract_all(upper(query_text), '\\bFROM\\s+([A-Z0-9_.]+)', 1)))))
           as affected_tables
from lost group by all
"""
