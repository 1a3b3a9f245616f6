"""Metered warehouse credits: what each query and each day cost by the hourly meter readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import Sources

HOUR_MS = 3_600_000
PRICE = 3.0
CREDITS = "decimal(38,6)"


def milliseconds(time: str):
    return F.unix_millis(F.col(time).cast("timestamp"))


def readings(events: DataFrame) -> DataFrame:
    """Compute and service credits per warehouse and hour; a missing service reading counts as 0."""
    return (events.where("event_name = 'METERING'").dropDuplicates(["event_id"])
            .groupBy("warehouse_name", F.floor(milliseconds("timestamp") / HOUR_MS).alias("hour"))
            .agg(*(F.coalesce(F.sum(f"credits_used_{c}"), F.lit(0)).cast(CREDITS).alias(f"{k}_credits")
                   for k, c in (("compute", "compute"), ("service", "cloud_services")))))


def query_credits(queries: DataFrame, events: DataFrame) -> DataFrame:
    """Per query and hour it ran in: its milliseconds there and its share of the hour's compute credits.

    Run times are cut at hour borders.  An hour's reading is shared by run time; what is left of an hour with
    less than an hour of run time was idle and belongs to no query.
    """
    start, end = milliseconds("start_time"), milliseconds("end_time")
    # the hour in which a query ends is not entered if it ends on the border
    hours = F.sequence(F.floor(start / HOUR_MS), F.floor(F.greatest(start, end - 1) / HOUR_MS))
    pieces = (queries.where("warehouse_name is not null").dropDuplicates(["query_id"])
              .select("query_id", "warehouse_name", start.alias("start"), end.alias("end"), F.explode(hours).alias("hour"))
              .withColumn("run_ms", F.greatest(F.lit(0), F.least("end", (F.col("hour") + 1) * HOUR_MS)
                                               - F.greatest("start", F.col("hour") * HOUR_MS))))
    busy = (pieces.groupBy("warehouse_name", "hour").agg(F.sum("run_ms").alias("busy_ms"))
            .join(readings(events), ["warehouse_name", "hour"]))
    share = F.col("run_ms") / F.greatest(F.col("busy_ms"), F.lit(HOUR_MS))
    return pieces.join(busy, ["warehouse_name", "hour"], "left").select(
        "query_id", "warehouse_name", "hour", "run_ms",
        F.coalesce(share * F.col("compute_credits").cast("double"), F.lit(0.0)).alias("credits"))


def daily_metered_cost(queries: DataFrame, events: DataFrame, price: float = PRICE) -> DataFrame:
    """Per day and warehouse: queries, run hours, metered credits, and the compute credits used and idle.

    Used and idle credits add up to the metered ones.  A query counts on each day that it ran.
    """
    day = F.to_date(F.timestamp_seconds(F.col("hour") * 3600)).alias("usage_date")
    used = (query_credits(queries, events).groupBy(day, "warehouse_name")
            .agg(F.count_distinct("query_id").alias("queries"), (F.sum("run_ms") / HOUR_MS).alias("run_hours"),
                 F.sum("credits").cast(CREDITS).alias("used_credits")))
    metered = readings(events).groupBy(day, "warehouse_name").agg(
        *(F.sum(c).cast(CREDITS).alias(c) for c in ("compute_credits", "service_credits")))
    both = metered.join(used, ["usage_date", "warehouse_name"], "full")
    amounts = {c: F.coalesce(c, F.lit(0)).cast(CREDITS) for c in ("compute_credits", "service_credits", "used_credits")}
    return (both.withColumns(amounts).select(
        "usage_date", "warehouse_name", F.coalesce("queries", F.lit(0)).alias("queries"),
        F.coalesce("run_hours", F.lit(0.0)).alias("run_hours"), *amounts,
        (F.col("compute_credits") - F.col("used_credits")).cast(CREDITS).alias("idle_credits"),
        ((F.col("compute_credits") + F.col("service_credits")).cast("double") * price).alias("cost_usd")))


def metered_cost(spark: SparkSession, root: str) -> DataFrame:
    """What every warehouse cost per day by its meter, and how much of it no query used."""
    src = Sources(spark, root)
    return daily_metered_cost(src.raw("query_history").select("query_id", "warehouse_name", "start_time", "end_time"),
                              src.raw("warehouse_events_history"))
