"""Compute cost analytics: credits from query time and warehouse size.

A query's credits are its elapsed hours times the credit rate of its
warehouse size; cost is credits times a price.  The daily per-warehouse
table is the base for monthly totals, anomalies and the scorecard; the
per-model table comes from model builds.  Moving windows run over the
daily aggregate (one row per warehouse and day), partitioned by warehouse.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ..functions.columns import date_lit, size_factor, tiers, round_double
from .runs import (CREDIT_PRICE, MODEL_EXECUTIONS_SQL, NOW, build_executions, days_before,
                   query_log, run_cost)

AS_OF = _dt.date(2024, 12, 31)
MONTHLY_BUDGET = 100.0


def daily_warehouse_cost(qh: DataFrame, price: float = CREDIT_PRICE) -> DataFrame:
    """Credits, cost and data scanned per day and warehouse, with 7-row average and variance."""
    q = qh.filter(F.col("warehouse_name").isNotNull())
    g = q.groupBy(F.to_date("start_time").alias("usage_date"), "warehouse_name").agg(
        F.count(F.lit(1)).alias("queries"),
        F.sum(F.col("total_elapsed_time") / 3.6e6 * size_factor("warehouse_size")).alias("credits"),
        F.sum(F.col("bytes_scanned") / float(1024 ** 3)).alias("gb_scanned"))
    g = g.withColumn("cost_usd", F.col("credits") * F.lit(price))
    w = W.partitionBy("warehouse_name").orderBy("usage_date").rowsBetween(-6, 0)
    g = g.withColumn("cost_7d_avg", F.avg("cost_usd").over(w))
    var = F.when(F.col("cost_7d_avg") != 0, round_double(
        100 * (F.col("cost_usd") - F.col("cost_7d_avg")) / F.col("cost_7d_avg"), 2))
    return g.select("usage_date", "warehouse_name", "queries", "credits", "cost_usd",
                    "gb_scanned", "cost_7d_avg", var.alias("variance_pct"))


def monthly_cost(daily: DataFrame, budget: float = MONTHLY_BUDGET) -> DataFrame:
    g = daily.groupBy(F.trunc("usage_date", "month").alias("month")).agg(
        F.sum("cost_usd").alias("total_cost"),
        F.count_distinct("usage_date").alias("usage_days"))
    prev = F.lag("total_cost").over(W.orderBy("month"))
    status = (F.when(F.col("total_cost") > 2 * budget, "OVER_BUDGET")
              .when(F.col("total_cost") > budget, "NEAR_BUDGET").otherwise("WITHIN_BUDGET"))
    return g.select("month", "total_cost", "usage_days",
                    (F.col("total_cost") / F.col("usage_days")).alias("daily_avg"),
                    round_double(100 * (F.try_divide(F.col("total_cost"), prev) - 1), 2)
                    .alias("mom_change_pct"), status.alias("budget_status"))


def cost_anomalies(daily: DataFrame, as_of=AS_OF, days: int = 3) -> DataFrame:
    lo = F.date_sub(date_lit(as_of), days - 1)
    a = daily.filter((F.col("usage_date") >= lo) & (F.col("usage_date") <= date_lit(as_of))
                     & (F.abs("variance_pct") > 25))
    sev = tiers(F.col("variance_pct"), ((100, "CRITICAL"), (50, "HIGH"), (25, "MEDIUM")), "LOW",
                op=">")
    return a.select("usage_date", "warehouse_name", "cost_usd", "cost_7d_avg", "variance_pct",
                    sev.alias("severity"),
                    F.when(F.col("variance_pct") > 0, "SPIKE").otherwise("DROP").alias("direction"))


def cost_by_model(execs: DataFrame, now=NOW, days: int = 7,
                  price: float = CREDIT_PRICE) -> DataFrame:
    e = execs.filter(F.col("start_time") >= days_before(now, days))
    g = e.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum(run_cost(F.col("runtime_s"), F.col("warehouse_size"), price)).alias("cost_usd"),
        F.sum("rows_affected").alias("__rows"))
    tier = tiers(F.col("cost_usd"), ((10, "HIGH"), (5, "MEDIUM"), (1, "LOW")), "MINIMAL", op=">")
    return g.select(
        "model_name", "runs", "cost_usd", (F.col("cost_usd") / F.col("runs")).alias("cost_per_run"),
        F.when(F.col("__rows") != 0, 1000 * F.col("cost_usd") / F.col("__rows"))
        .alias("cost_per_1k_rows"),
        F.dense_rank().over(W.orderBy(F.col("cost_usd").desc())).cast("int").alias("cost_rank"),
        tier.alias("tier"))


def cost_scorecard(daily: DataFrame, by_model: DataFrame, anomalies: DataFrame,
                   as_of=AS_OF) -> DataFrame:
    """One-row cost health from the daily, per-model and anomaly tables.

    Each input is reduced to a one-row aggregate; the rows are joined by
    broadcast, so nothing is collected to the driver.
    """
    d = as_of if isinstance(as_of, _dt.date) else _dt.date.fromisoformat(as_of)
    totals = daily.groupBy("usage_date").agg(F.sum("cost_usd").alias("total"))
    prior = (totals.filter(F.col("usage_date") < date_lit(d))
             .orderBy(F.col("usage_date").desc()).limit(7))
    month_start = d.replace(day=1)
    next_month = (month_start + _dt.timedelta(days=32)).replace(day=1)
    days_in_month = (next_month - month_start).days
    y = totals.agg(F.sum(F.when(F.col("usage_date") == date_lit(d), F.col("total")))
                   .alias("yesterday_cost"),
                   F.sum(F.when((F.col("usage_date") >= date_lit(month_start))
                                & (F.col("usage_date") <= date_lit(d)), F.col("total")))
                   .alias("mtd_cost"))
    p = prior.agg(F.avg("total").alias("avg_7d"))
    top = (by_model.orderBy(F.col("cost_usd").desc(), F.col("model_name").asc_nulls_last()).limit(10)
           .agg(F.sum("cost_usd").alias("__top")))
    allm = by_model.agg(F.sum("cost_usd").alias("__all"))
    an = anomalies.agg(F.count(F.lit(1)).alias("anomalies"),
                       F.max(F.when(F.col("severity") == "CRITICAL", 1).otherwise(0)).alias("__c"),
                       F.max(F.when(F.col("severity") == "HIGH", 1).otherwise(0)).alias("__h"))
    j = y.crossJoin(p).crossJoin(top).crossJoin(allm).crossJoin(an)
    change = round_double(100 * (F.try_divide(F.col("yesterday_cost"), F.col("avg_7d")) - 1), 2)
    j = j.withColumn("change_pct", change)
    health = (F.when(F.coalesce(F.col("__c"), F.lit(0)) == 1, "CRITICAL")
              .when((F.coalesce(F.col("__h"), F.lit(0)) == 1) | (F.col("change_pct") > 20),
                    "WARNING")
              .when(F.col("change_pct") > 10, "WATCH").otherwise("HEALTHY"))
    return j.select(
        "yesterday_cost", "avg_7d", "change_pct",
        round_double(100 * F.try_divide(F.col("__top"), F.col("__all")), 2).alias("top10_share_pct"),
        "mtd_cost", (F.col("mtd_cost") / d.day * days_in_month).alias("projected_month"),
        F.col("anomalies").cast("long").alias("anomalies"), health.alias("health"))


# --- jobs over a folder of source tables -----------------------------------------------

def daily_from_sources(spark, root) -> DataFrame:
    return daily_warehouse_cost(query_log(spark, root))


def daily_warehouse_cost_from_sources(spark, root):
    return daily_from_sources(spark, root)


def monthly_cost_from_sources(spark, root):
    return monthly_cost(daily_from_sources(spark, root))


def cost_anomalies_from_sources(spark, root):
    return cost_anomalies(daily_from_sources(spark, root))


def cost_by_model_from_sources(spark, root):
    return cost_by_model(build_executions(query_log(spark, root)))


def cost_scorecard_from_sources(spark, root):
    daily = daily_from_sources(spark, root)
    return cost_scorecard(daily, cost_by_model(build_executions(query_log(spark, root))),
                          cost_anomalies(daily))


DAILY_WAREHOUSE_COST_SQL = """
with q as (select distinct * from query_history where warehouse_name is not null),
g as (
  select start_time::date as usage_date, warehouse_name, count(*) as queries,
         sum(total_elapsed_time / 3600000.0 * case warehouse_size
               when 'X-Small' then 1 when 'Small' then 2 when 'Medium' then 4
               when 'Large' then 8 when 'X-Large' then 16 when '2X-Large' then 32
               when '3X-Large' then 64 when '4X-Large' then 128 else 1 end) as credits,
         sum(bytes_scanned / 1073741824.0) as gb_scanned
  from q group by all
),
h as (select *, credits * 3.0 as cost_usd,
             avg(credits * 3.0) over (partition by warehouse_name order by usage_date
                                      rows between 6 preceding and current row) as cost_7d_avg
      from g)
select usage_date, warehouse_name, queries, credits, cost_usd, gb_scanned, cost_7d_avg,
       case when cost_7d_avg <> 0 then round(100 * (cost_usd - cost_7d_avg) / cost_7d_avg, 2) end
         as variance_pct
from h
"""

MONTHLY_COST_SQL = f"""
with d as ({DAILY_WAREHOUSE_COST_SQL}),
g as (select date_trunc('month', usage_date)::date as month, sum(cost_usd) as total_cost,
             count(distinct usage_date) as usage_days from d group by all)
select month, total_cost, usage_days, total_cost / usage_days as daily_avg,
       round(100 * (total_cost / lag(total_cost) over (order by month) - 1), 2) as mom_change_pct,
       case when total_cost > 200 then 'OVER_BUDGET' when total_cost > 100 then 'NEAR_BUDGET'
            else 'WITHIN_BUDGET' end as budget_status
from g
"""

COST_ANOMALIES_SQL = f"""
with d as ({DAILY_WAREHOUSE_COST_SQL})
select usage_date, warehouse_name, cost_usd, cost_7d_avg, variance_pct,
       case when variance_pct > 100 then 'CRITICAL' when variance_pct > 50 then 'HIGH'
            when variance_pct > 25 then 'MEDIUM' else 'LOW' end as severity,
       case when variance_pct > 0 then 'SPIKE' else 'DROP' end as direction
from d where usage_date between date '2024-12-29' and date '2024-12-31' and abs(variance_pct) > 25
"""

COST_BY_MODEL_SQL = f"""
with e as ({MODEL_EXECUTIONS_SQL}),
c as (select *, runtime_s / 3600.0 * case warehouse_size
               when 'X-Small' then 1 when 'Small' then 2 when 'Medium' then 4
               when 'Large' then 8 when 'X-Large' then 16 when '2X-Large' then 32
               when '3X-Large' then 64 when '4X-Large' then 128 else 1 end * 3.0 as cost
      from e where start_time >= timestamp '2024-12-25 00:00:00'),
g as (select model_name, count(*) as runs, sum(cost) as cost_usd, sum(rows_affected) as rws
      from c group by all)
select model_name, runs, cost_usd, cost_usd / runs as cost_per_run,
       case when rws <> 0 then 1000 * cost_usd / rws end as cost_per_1k_rows,
       dense_rank() over (order by cost_usd desc)::int as cost_rank,
       case when cost_usd > 10 then 'HIGH' when cost_usd > 5 then 'MEDIUM' when cost_usd > 1 then 'LOW'
            else 'MINIMAL' end as tier
from g
"""
