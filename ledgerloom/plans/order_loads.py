"""The order table as it stood after each daily load.

Extract rows arrive on the day they were changed.  The stored table keeps every state that a load gave an order
line, with the day of that load, and loads only add rows.  So the table of any day is the latest state per order
line up to that day, and one job can load many days at once.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ..functions.columns import date_lit, latest_per_key
from ..operators.maintenance import TableVersions
from ..session import fresh_location
from ..sources.tables import Sources
from .order_to_cash import ORDER_KEY

STATE = ["customer_id", "order_date", "order_status", "order_amount_lcl", "order_amount_usd", "changed_date"]


def arrivals(orders: DataFrame) -> DataFrame:
    """Order rows with the day on which they arrive; rows without any time arrive before all others."""
    day = F.coalesce(F.to_date(F.coalesce("changed_date", "created_date")), F.to_date(F.lit("0001-01-01")))
    return orders.select(*ORDER_KEY, *STATE, day.alias("load_date"))


def load_orders(table: TableVersions, arrived: DataFrame) -> None:
    """Load arrived rows day by day; a row counts if its change is later than the one stored until then.

    Rows without a change time are older than all others.  Loading the same rows again adds nothing.
    """
    stored = table.read()
    daily = latest_per_key(arrived, [*ORDER_KEY, "load_date"], ["changed_date"]).withColumn("new", F.lit(True))
    if stored is not None:
        known = stored.join(daily.select(*ORDER_KEY), ORDER_KEY, "left_semi").withColumn("new", F.lit(False))
        daily = known.unionByName(daily)
    # stored rows come first within a day, so an equal row that arrives again isn't later
    before = (W.partitionBy(*ORDER_KEY).orderBy("load_date", "new", "changed_date")
              .rowsBetween(W.unboundedPreceding, -1))
    later = F.col("changed_date") > F.max("changed_date").over(before)
    first = F.count(F.lit(1)).over(before) == 0
    dated = F.col("changed_date").isNotNull() & F.max("changed_date").over(before).isNull()
    counted = (daily.withColumn("counts", first | dated | F.coalesce(later, F.lit(False)))
               .filter("new and counts").drop("new", "counts").persist())
    if not counted.isEmpty():
        table.append(counted)
    counted.unpersist()


def orders_after(table: TableVersions, day: _dt.date | str) -> DataFrame:
    """The order table as it stood after the load of ``day``."""
    return latest_per_key(table.read().filter(F.col("load_date") <= date_lit(day)), ORDER_KEY,
                          ["load_date", "changed_date"])


def load_report(table: TableVersions, received: DataFrame) -> DataFrame:
    """What each load received and changed, and the size and open value of the table after it."""
    states = latest_per_key(table.read(), [*ORDER_KEY, "load_date"], ["changed_date"])
    by_line = W.partitionBy(*ORDER_KEY).orderBy("load_date")
    value = F.when(F.col("order_status") == "OPEN", F.col("order_amount_usd"))
    value = F.coalesce(value, F.lit(0)).cast("decimal(38,2)")
    changes = (states.select("load_date", value.alias("value"), F.lag(value).over(by_line).alias("replaced"))
               .groupBy("load_date")
               .agg(F.count_if(F.col("replaced").isNull()).alias("inserted"),
                    F.count("replaced").alias("updated"),
                    F.sum(F.col("value") - F.coalesce("replaced", F.lit(0))).alias("change")))
    so_far = W.orderBy("load_date")  # one row per day
    return (received.groupBy("load_date").agg(F.count(F.lit(1)).alias("rows_received"))
            .join(changes, "load_date", "left")
            .select("load_date", "rows_received", F.coalesce("inserted", F.lit(0)).alias("inserted"),
                    F.coalesce("updated", F.lit(0)).alias("updated"),
                    F.sum(F.coalesce("inserted", F.lit(0))).over(so_far).alias("total_lines"),
                    F.coalesce(F.sum("change").over(so_far), F.lit(0)).cast("decimal(38,2)")
                    .alias("open_amount_usd")))


def order_load_history(spark: SparkSession, root: str) -> DataFrame:
    """Load all order extracts into a new stored table and report each day's load."""
    received = arrivals(Sources(spark, root).distinct("sales_orders"))
    table = TableVersions(spark, fresh_location(spark, "order-loads"))
    load_orders(table, received)
    return load_report(table, received)


# The loads by their definition: after each day, the latest change per order line among all rows so far.
ORDER_LOAD_HISTORY_SQL = """
with arrived as (
    select distinct *, cast(coalesce(changed_date, created_date) as date) as load_date from sales_orders),
days as (select load_date, count(*) as rows_received from arrived group by load_date),
states as (
    select d.load_date, a.source_system, a.order_id, a.order_line,
           arg_max(a, coalesce(a.changed_date, timestamp '0001-01-01')) as row
    from days d join arrived a on a.load_date <= d.load_date
    group by all),
compared as (
    select *, lag(row) over (partition by source_system, order_id, order_line order by load_date) as earlier
    from states)
select load_date, any_value(rows_received) as rows_received,
       count(*) filter (where earlier is null) as inserted,
       count(*) filter (where earlier is not null and earlier is distinct from row) as updated,
       count(*) as total_lines,
       cast(coalesce(sum(row.order_amount_usd) filter (where row.order_status = 'OPEN'), 0) as decimal(38, 2))
           as open_amount_usd
from compared join days using (load_date)
group by load_date
"""
