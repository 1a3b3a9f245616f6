"""Looking ahead from open receivables: how they age month by month, and when customers will pay."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ..functions.columns import date_lit
from ..operators.medians import exact_median
from ..sources.tables import Sources
from .receivables import AR_AGING_MART_SQL, AS_OF, aging_bucket, ar_aging_mart, trade_items

CUSTOMER = ["source_system", "customer_num_sk"]


def roll_rates(items: DataFrame, until: str | _dt.date = AS_OF) -> DataFrame:
    """How many items and how much money moved from one aging bucket to the next at every month end.

    Items are first summed by the months in which they open and clear and by due date.  Only these sums, whose
    number depends on the calendar and not on the items, are copied to the months that they stay open.
    """
    last = F.trunc(date_lit(until), "month")
    opened, cleared = F.trunc("posting_date", "month"), F.trunc("clearing_date", "month")
    sums = (items.groupBy(opened.alias("opened"), cleared.alias("cleared"), "net_due_date")
            .agg(F.count(F.lit(1)).alias("items"), F.sum(F.round("amt_usd_me", 2)).alias("amount"))
            .filter((F.col("cleared").isNull() | (F.col("cleared") > F.col("opened"))) & (F.col("opened") <= last)))
    months = F.sequence("opened", F.least("cleared", last), F.expr("interval 1 month"))
    due = F.col("net_due_date")
    month_end = F.last_day("month")
    moved = (sums.withColumn("month", F.explode(months))
             .select(month_end.alias("month_end"),
                     F.when(F.col("month") == F.col("opened"), "NEW")
                     .otherwise(aging_bucket(F.datediff(F.date_sub("month", 1), due))).alias("from_bucket"),
                     F.when(F.col("month") == F.col("cleared"), "CLEARED")
                     .otherwise(aging_bucket(F.datediff(month_end, due))).alias("to_bucket"), "items", "amount")
             .groupBy("month_end", "from_bucket", "to_bucket")
             .agg(F.sum("items").alias("items"), F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("amount")))
    total = F.sum("amount").over(W.partitionBy("month_end", "from_bucket")).cast("double")
    return moved.withColumn("roll_rate", F.when((F.col("from_bucket") != "NEW") & (total != 0),
                                                F.col("amount").cast("double") / total))


def expected_receipts(open_items: DataFrame, items: DataFrame, as_of: str | _dt.date = AS_OF) -> DataFrame:
    """Open amounts by the week in which they should be paid, from each customer's median delay so far.

    Customers that have never paid take the median of all.  Items without a due date and those that should have
    been paid already have no week.
    """
    paid = (items.filter(F.col("clearing_date") <= date_lit(as_of))
            .select(*CUSTOMER, F.datediff("clearing_date", "net_due_date").alias("delay"), F.lit(1).alias("all")))
    usual = exact_median(paid, ["all"], "delay", "usual").agg(F.max("usual").alias("usual"))
    habits = exact_median(paid, CUSTOMER, "delay", "habit")
    delay = F.floor(F.coalesce("habit", "usual", F.lit(0.0))).cast("int")
    expected = F.date_add("net_due_date", delay)
    return (open_items.join(habits, CUSTOMER, "left").crossJoin(F.broadcast(usual))  # one row
            .groupBy("source_system", F.when(expected > date_lit(as_of), F.trunc(expected, "week")).alias("expected_week"))
            .agg(F.count(F.lit(1)).alias("items"),
                 F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("expected_amount")))


def receivables_roll_rates(spark: SparkSession, root: str) -> DataFrame:
    """Roll rates of all trade receivables, the basis for loss provisions."""
    return roll_rates(trade_items(Sources(spark, root).raw("ar_items")))


def cash_receipts_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Cash to expect per system and week."""
    return expected_receipts(ar_aging_mart(spark, root), trade_items(Sources(spark, root).raw("ar_items")))


TRADE_ITEMS_SQL = """select distinct * from ar_items where account_type = 'D'
    and (special_gl_indicator is null or special_gl_indicator not in ('A', 'F', 'G'))"""


def _bucket_sql(day: str) -> str:
    late = f"date_diff('day', net_due_date, {day})"
    edges = (0, 30, 60, 90, 120, 150, 180, 360)
    names = ["CURRENT", *(f"{a + 1}-{b}" for a, b in zip(edges, edges[1:]))]
    whens = " ".join(f"when {late} <= {edge} then '{name}'" for edge, name in zip(edges, names))
    return f"case {whens} else '361+' end"


RECEIVABLES_ROLL_RATES_SQL = f"""
with items as ({TRADE_ITEMS_SQL}),
months as (
    select last_day(cast(m as date)) as month_end, cast(m - interval 1 day as date) as before from (
        select unnest(generate_series(date_trunc('month', min(posting_date)), timestamp '2024-12-01', interval 1 month)) as m
        from items)),
states as (
    select month_end, round(amt_usd_me, 2) as amount,
           posting_date <= before and (clearing_date is null or clearing_date > before) as was_open,
           posting_date <= month_end and (clearing_date is null or clearing_date > month_end) as is_open,
           {_bucket_sql('before')} as earlier, {_bucket_sql('month_end')} as now
    from months, items),
moved as (
    select month_end, case when was_open then earlier else 'NEW' end as from_bucket,
           case when is_open then now else 'CLEARED' end as to_bucket, count(*) as items, coalesce(sum(amount), 0) as amount
    from states where was_open or is_open group by all)
select *, case when from_bucket <> 'NEW' then
    amount::double / nullif(sum(amount) over (partition by month_end, from_bucket), 0)::double end as roll_rate
from moved
"""

CASH_RECEIPTS_FORECAST_SQL = f"""
with paid as (
    select *, date_diff('day', net_due_date, clearing_date) as delay from ({TRADE_ITEMS_SQL})
    where net_due_date is not null and clearing_date <= date '2024-12-31'),
habits as (select source_system, customer_num_sk, median(delay) as habit from paid group by all),
expected as (
    select m.source_system, amount, net_due_date
           + cast(floor(coalesce(habit, (select median(delay) from paid), 0)) as integer) as day
    from ({AR_AGING_MART_SQL}) m left join habits using (source_system, customer_num_sk))
select source_system, case when day > date '2024-12-31' then cast(date_trunc('week', day) as date) end as expected_week,
       count(*) as items, coalesce(sum(amount), 0) as expected_amount
from expected group by all
"""
