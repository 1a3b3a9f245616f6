"""Credit exposure per corporate group, over all source systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import Sources
from . import order_to_cash, receivables

MONEY = "decimal(38,2)"
CUSTOMER = ["customer_num_sk", "source_system"]
AMOUNTS = ["receivables_usd", "past_due_usd", "backlog_usd"]


def group_exposure(customers: DataFrame, items: DataFrame, orders: DataFrame, invoices: DataFrame) -> DataFrame:
    """Open receivables plus open order lines without an invoice, by the customers' ultimate parent.

    Customers without a parent are groups of their own.  Amounts of missing or unknown customers form the group
    NULL.  Amounts are summed per customer before any join, so a customer with most rows is no burden.
    """
    zero = F.lit(0)
    line = order_to_cash.ORDER_KEY
    backlog = (orders.filter(F.col("order_status") == "OPEN").join(invoices.select(*line), line, "left_anti")
               .select(F.col("customer_id").alias("customer_num_sk"), "source_system", zero.alias(AMOUNTS[0]),
                       zero.alias(AMOUNTS[1]), F.col("order_amount_usd").alias(AMOUNTS[2])))
    owed = items.select(*CUSTOMER, F.col("amount").alias(AMOUNTS[0]), F.col("past_due_amt").alias(AMOUNTS[1]),
                        zero.alias(AMOUNTS[2]))
    amounts = owed.unionByName(backlog).groupBy(*CUSTOMER).agg(*(F.sum(a).alias(a) for a in AMOUNTS))
    parent = F.trim("mdm_customer_global_ultimate_duns")
    members = customers.select(*CUSTOMER, F.when(parent != "", parent).otherwise(F.col("customer_id")).alias("group_id"))
    groups = (members.join(amounts, CUSTOMER, "full").groupBy("group_id")
              .agg(F.count("group_id").alias("customers"), *(F.coalesce(F.sum(a), zero).cast(MONEY).alias(a) for a in AMOUNTS))
              .withColumn("exposure_usd", (F.col("receivables_usd") + F.col("backlog_usd")).cast(MONEY)))
    total = groups.agg(F.sum("exposure_usd").cast("double").alias("total"))
    share = F.when(F.col("total") != 0, F.col("exposure_usd").cast("double") / F.col("total"))
    return (groups.crossJoin(F.broadcast(total))  # one row
            .withColumn("exposure_share", share).drop("total"))


def group_credit_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Who owes most once all companies of a group are added up."""
    src = Sources(spark, root)
    return group_exposure(receivables.customer_dimension_from_sources(spark, root), receivables.ar_aging_mart(spark, root),
                          order_to_cash.sales_order_current_state(spark, root), src.raw("invoices"))


GROUP_CREDIT_EXPOSURE_SQL = f"""
with customers as ({receivables.CUSTOMER_DIMENSION_SQL}),
groups as (
    select customer_num_sk, source_system,
           coalesce(nullif(trim(mdm_customer_global_ultimate_duns), ''), customer_id) as group_id
    from customers),
current_lines as (
    select * from (select *, row_number() over (partition by source_system, order_id, order_line
                                                order by changed_date desc nulls last) as n from sales_orders)
    where n = 1),
amounts as (
    select customer_num_sk, source_system, amount as owed, past_due_amt as late, 0 as ordered
    from ({receivables.AR_AGING_MART_SQL})
    union all
    select customer_id, source_system, 0, 0, order_amount_usd from current_lines o
    where order_status = 'OPEN' and not exists (
        from invoices i where i.source_system = o.source_system and i.order_id = o.order_id
                          and i.order_line = o.order_line)),
parts as (
    select group_id, 1 as customers, 0 as owed, 0 as late, 0 as ordered from groups
    union all
    select group_id, 0, owed, late, ordered from amounts left join groups using (customer_num_sk, source_system)),
summed as (
    select group_id, sum(customers) as customers, coalesce(sum(owed), 0) as receivables_usd,
           coalesce(sum(late), 0) as past_due_usd, coalesce(sum(ordered), 0) as backlog_usd
    from parts group by group_id)
select *, receivables_usd + backlog_usd as exposure_usd,
       exposure_usd::double / nullif(sum(receivables_usd + backlog_usd) over (), 0)::double as exposure_share
from summed
"""
