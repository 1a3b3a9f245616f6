"""Storage analytics derived from the query log's table builds.

A full rebuild (``CREATE OR REPLACE TABLE ... AS SELECT``) writes the whole
table image, so the bytes and rows it writes are the table's size and row
count from that moment until the next rebuild.  From that:

* ``table_sizes``: each table's current size, tier, density, cost, rank and
  share of storage;
* ``storage_growth``: the database's size at the end of each day (the sum of
  the tables' latest images) and its day-on-day growth;
* ``storage_forecast`` and ``storage_alerts`` on top of the two.

Everything works on per-(table, day) aggregates of the build statements,
whose size is bounded by the catalogue and the calendar, not the log.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ..functions.columns import date_lit, tiers, ts_ntz, round_double
from .runs import NOW, TARGET_REGEX, nullif_empty, query_log

AS_OF = _dt.date(2024, 12, 31)
PRICE_PER_TB_MONTH = 23.0
GB = float(1024 ** 3)
# Size tiers: lower bounds in GB.
SIZE_TIERS = ((100, "XLARGE"), (10, "LARGE"), (1, "MEDIUM"))
ALERT_SHAPE = ["alert_type", "entity", "severity", "metric_value", "description", "detected_at"]


def table_builds(qh: DataFrame) -> DataFrame:
    """Successful full rebuilds: table, time, bytes and rows of the new image."""
    b = qh.filter((F.col("execution_status") == "SUCCESS")
                  & (F.col("query_type") == "CREATE_TABLE_AS_SELECT")
                  & F.col("query_text").ilike("%create%or%replace%table%"))
    return b.select(F.upper(nullif_empty(F.regexp_extract("query_text", TARGET_REGEX, 1)))
                    .alias("table_name"), "start_time", "query_id",
                    F.col("bytes_written").alias("size_bytes"),
                    F.col("rows_produced").alias("row_count")).filter(
        F.col("table_name").isNotNull())


def table_sizes(builds: DataFrame, price: float = PRICE_PER_TB_MONTH) -> DataFrame:
    """Current size of each table from its latest rebuild, ranked with shares."""
    latest = (builds.groupBy("table_name")
              .agg(F.max(F.struct("start_time", "query_id", "size_bytes", "row_count")).alias("b"))
              .select("table_name", F.col("b.start_time").alias("last_rebuilt"),
                      F.col("b.size_bytes").alias("size_bytes"),
                      F.col("b.row_count").alias("row_count")))
    gb = F.col("size_bytes") / GB
    order = W.orderBy(F.col("size_bytes").desc(), F.col("table_name"))
    total = F.sum("size_bytes").over(W.partitionBy())
    running = F.sum("size_bytes").over(order.rowsBetween(W.unboundedPreceding, W.currentRow))
    return latest.select(
        "table_name", "last_rebuilt", "size_bytes", gb.alias("size_gb"), "row_count",
        F.when(F.col("size_bytes") == 0, "EMPTY").otherwise(
            tiers(gb, SIZE_TIERS, "SMALL", op=">=")).alias("size_tier"),
        F.try_divide(F.col("row_count").cast("double"),
                     F.col("size_bytes") / float(1024 ** 2)).alias("rows_per_mb"),
        (F.col("size_bytes") / float(1024 ** 4) * price).alias("monthly_cost_usd"),
        F.rank().over(order).alias("size_rank"),
        round_double(100 * F.try_divide(F.col("size_bytes").cast("double"), total), 2).alias("share_pct"),
        round_double(100 * F.try_divide(running.cast("double"), total), 2).alias("cumulative_share_pct"))


def storage_growth(builds: DataFrame) -> DataFrame:
    """Database size at the end of each day and its day-on-day growth.

    A table's size changes on the days it is rebuilt; the change is the new
    image minus the previous one.  The daily size is the running sum of the
    changes.  The first day has no growth (it is the starting size, not growth).
    """
    daily_img = (builds.groupBy("table_name", F.to_date("start_time").alias("usage_date"))
                 .agg(F.max(F.struct("start_time", "query_id", "size_bytes")).alias("b"))
                 .select("table_name", "usage_date", F.col("b.size_bytes").alias("size_bytes")))
    wt = W.partitionBy("table_name").orderBy("usage_date")
    deltas = daily_img.withColumn(
        "delta", F.col("size_bytes") - F.coalesce(F.lag("size_bytes").over(wt), F.lit(0)))
    per_day = deltas.groupBy("usage_date").agg(F.sum("delta").alias("__delta"))
    cal = (per_day.agg(F.min("usage_date").alias("lo"), F.max("usage_date").alias("hi"))
           .select(F.explode(F.sequence("lo", "hi")).alias("usage_date")))
    days = cal.join(per_day, "usage_date", "left").fillna(0, ["__delta"])
    wd = W.orderBy("usage_date")
    size = F.sum("__delta").over(wd.rowsBetween(W.unboundedPreceding, W.currentRow))
    d = days.withColumn("storage_gb", size / GB)
    prev = F.lag("storage_gb").over(wd)
    d = d.withColumn("growth_gb", F.col("storage_gb") - prev).withColumn(
        "growth_pct", round_double(100 * F.try_divide(F.col("storage_gb") - prev, prev), 4))
    return d.select("usage_date", "storage_gb", "growth_gb", "growth_pct",
                    F.avg("growth_gb").over(wd.rowsBetween(-6, 0)).alias("growth_gb_7d"))


def storage_forecast(growth: DataFrame, as_of=AS_OF, price: float = PRICE_PER_TB_MONTH
                     ) -> DataFrame:
    """Projected size at 30, 90 and 365 days: the largest size of the series' last 3 days
    (up to ``as_of``) plus the mean daily growth of its last 30 days times the horizon."""
    g0 = growth.filter(F.col("usage_date") <= date_lit(as_of))
    last = g0.agg(F.max("usage_date").alias("__last"))
    g = g0.crossJoin(F.broadcast(last)).agg(
        F.max(F.when(F.col("usage_date") > F.date_sub("__last", 3), F.col("storage_gb")))
        .alias("current_gb"),
        F.avg(F.when(F.col("usage_date") > F.date_sub("__last", 30), F.col("growth_gb")))
        .alias("avg_daily_growth_gb"))
    out = g.select("current_gb", F.coalesce("avg_daily_growth_gb", F.lit(0.0))
                   .alias("avg_daily_growth_gb"))
    for n in (30, 90, 365):
        out = out.withColumn(f"projected_{n}d_gb",
                             F.col("current_gb") + F.col("avg_daily_growth_gb") * n)
    out = out.withColumn("projected_365d_cost_usd",
                         F.col("projected_365d_gb") / 1024 * F.lit(price))
    tier = tiers(F.col("projected_365d_gb"), ((10240, "XLARGE"), (1024, "LARGE"), (100, "MEDIUM")),
                 "SMALL", op=">=")
    return out.withColumn("tier", tier)


def storage_alerts(growth: DataFrame, sizes: DataFrame, forecast: DataFrame, now=NOW,
                   days: int = 7) -> DataFrame:
    """Growth above 0.5 GB a day (last week), tables above 10 GB, projected cost above 50."""
    now_ts = ts_ntz(now if isinstance(now, str) else now.strftime("%Y-%m-%d %H:%M:%S"))
    last = F.date_sub(F.to_date(now_ts), days)
    g = growth.filter((F.col("growth_gb") > 0.5) & (F.col("usage_date") >= last)).select(
        F.lit("STORAGE_GROWTH").alias("alert_type"), F.col("usage_date").cast("string")
        .alias("entity"), F.when(F.col("growth_gb") > 2, "HIGH").otherwise("MEDIUM")
        .alias("severity"), F.col("growth_gb").alias("metric_value"),
        F.lit("database grew by more than 0.5 GB in a day").alias("description"))
    t = sizes.filter(F.col("size_gb") > 10).select(
        F.lit("LARGE_TABLE").alias("alert_type"), F.col("table_name").alias("entity"),
        F.when(F.col("size_gb") > 100, "HIGH").otherwise("MEDIUM").alias("severity"),
        F.col("size_gb").alias("metric_value"),
        F.lit("table larger than 10 GB").alias("description"))
    c = forecast.filter(F.col("projected_365d_cost_usd") > 50).select(
        F.lit("PROJECTED_COST").alias("alert_type"), F.lit("DATABASE").alias("entity"),
        F.lit("MEDIUM").alias("severity"), F.col("projected_365d_cost_usd").alias("metric_value"),
        F.lit("projected monthly storage cost above 50").alias("description"))
    return g.unionByName(t).unionByName(c).withColumn("detected_at", now_ts)


# --- jobs over a folder of source tables -----------------------------------------------

def builds_from_sources(spark, root) -> DataFrame:
    return table_builds(query_log(spark, root))


def table_size_ranking(spark, root):
    return table_sizes(builds_from_sources(spark, root))


def storage_growth_from_sources(spark, root):
    return storage_growth(builds_from_sources(spark, root))


def storage_forecast_from_sources(spark, root):
    return storage_forecast(storage_growth(builds_from_sources(spark, root)))


def storage_alerts_from_sources(spark, root):
    b = builds_from_sources(spark, root)
    g = storage_growth(b)
    return storage_alerts(g, table_sizes(b), storage_forecast(g)).select(*ALERT_SHAPE)
