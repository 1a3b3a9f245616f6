"""Cash application: which receipt pays which invoice line, and what stays open or unapplied.

A receipt that names a line of its invoice pays that line.  All others of an invoice form a pool that
fills its open lines in order.  Running totals turn the pool and the open lines into intervals on one
axis, and a line gets the part of the pool that overlaps its own interval, so no step depends on another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ..session import fresh_location
from ..sources.tables import Sources

INVOICE = ["source_system", "invoice_id"]
LINE = [*INVOICE, "invoice_line"]
MONEY = "decimal(38,2)"


class CashDoesNotBalance(ValueError):
    """Applied and unapplied cash of a system differ from its receipts."""


def or_zero(amount: str) -> Column:
    return F.coalesce(F.col(amount), F.lit(0)).cast(MONEY)


def receipts_by_target(invoices: DataFrame, payments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(lines with ``paid_direct``, receipts without a valid line as one ``pool`` per invoice)."""
    lines = invoices.dropDuplicates(LINE).select(*LINE, "invoice_amount_lcl")
    receipts = (payments.dropDuplicates(["payment_id"]).groupBy(*LINE)
                .agg(F.sum("payment_amount_lcl").cast(MONEY).alias("paid")))
    direct = lines.join(receipts, LINE, "left").withColumn("paid_direct", or_zero("paid")).drop("paid")
    pools = (receipts.join(lines, LINE, "left_anti").groupBy(*INVOICE)
             .agg(F.sum("paid").cast(MONEY).alias("pool")))
    return direct, pools


def applied_cash(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Per invoice line: its amount, what its own receipts and the pool paid, and what it still owes."""
    lines, pools = receipts_by_target(invoices, payments)
    earlier = W.partitionBy(*INVOICE).orderBy("invoice_line").rowsBetween(W.unboundedPreceding, -1)
    zero = F.lit(0).cast(MONEY)
    return (lines.withColumn("due", F.greatest((or_zero("invoice_amount_lcl") - F.col("paid_direct")).cast(MONEY), zero))
            .withColumn("begins", F.coalesce(F.sum("due").over(earlier), zero).cast(MONEY))
            .join(pools, INVOICE, "left")
            .withColumn("paid_from_pool", F.greatest(
                F.least("due", (or_zero("pool") - F.col("begins")).cast(MONEY)), zero).cast(MONEY))
            .select(*LINE, "invoice_amount_lcl", "paid_direct", "paid_from_pool",
                    (or_zero("invoice_amount_lcl") - F.col("paid_direct") - F.col("paid_from_pool"))
                    .cast(MONEY).alias("open_amount")))


def unapplied_cash(applied: DataFrame, invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Per invoice with cash left over: the pool, what of it was applied, the rest, and why it is left."""
    _, pools = receipts_by_target(invoices, payments)
    used = applied.groupBy(*INVOICE).agg(F.sum("paid_from_pool").cast(MONEY).alias("pool_applied"))
    rest = (F.col("pool") - or_zero("pool_applied")).cast(MONEY)
    return (pools.join(used, INVOICE, "left")
            .select(*INVOICE, "pool", or_zero("pool_applied").alias("pool_applied"), rest.alias("unapplied"),
                    F.when(F.col("pool_applied").isNull(), "UNKNOWN_INVOICE").when(F.col("pool") < 0, "REFUND")
                    .otherwise("MORE_THAN_OPEN").alias("reason"))
            .where("unapplied <> 0"))


def cash_balance(applied: DataFrame, unapplied: DataFrame, payments: DataFrame) -> DataFrame:
    """Per source system: applied, unapplied and received cash, and whether they agree."""
    parts = [applied.select("source_system", (F.col("paid_direct") + F.col("paid_from_pool")).alias("applied")),
             unapplied.select("source_system", "unapplied"),
             payments.dropDuplicates(["payment_id"]).select("source_system", F.col("payment_amount_lcl").alias("received"))]
    sums = None
    for part, name in zip(parts, ("applied", "unapplied", "received")):
        total = part.groupBy("source_system").agg(F.sum(name).cast(MONEY).alias(name))
        sums = total if sums is None else sums.join(total, "source_system", "full")
    return sums.select("source_system", *(or_zero(c).alias(c) for c in ("applied", "unapplied", "received"))) \
        .withColumn("balanced", F.col("applied") + F.col("unapplied") == F.col("received"))


def apply_cash(invoices: DataFrame, payments: DataFrame, target: str) -> DataFrame:
    """Store applied and unapplied cash as new tables under ``target``; fail if they don't add up."""
    spark = invoices.sparkSession
    applied_cash(invoices, payments).write.parquet(f"{target}/applied")
    applied = spark.read.parquet(f"{target}/applied")
    unapplied_cash(applied, invoices, payments).write.parquet(f"{target}/unapplied")
    wrong = cash_balance(applied, spark.read.parquet(f"{target}/unapplied"), payments).where("not balanced").collect()
    if wrong:
        raise CashDoesNotBalance(str(wrong))
    return applied


def cash_application(spark: SparkSession, root: str) -> DataFrame:
    """What every invoice line was paid and still owes, after all receipts are applied."""
    src = Sources(spark, root)
    return apply_cash(src.raw("invoices").select(*LINE, "invoice_amount_lcl"),
                      src.raw("payments").select("payment_id", *LINE, "payment_amount_lcl"),
                      fresh_location(spark, "cash-application"))


CASH_APPLICATION_SQL = """
with lines as (select distinct source_system, invoice_id, invoice_line, invoice_amount_lcl from invoices),
pay as (select distinct payment_id, source_system, invoice_id, invoice_line, payment_amount_lcl from payments),
direct as (
  select l.*, coalesce((select sum(p.payment_amount_lcl) from pay p
    where p.source_system = l.source_system and p.invoice_id = l.invoice_id
      and p.invoice_line = l.invoice_line), 0) as paid_direct from lines l),
pools as (
  select p.source_system, p.invoice_id, sum(p.payment_amount_lcl) as pool from pay p
  where not exists (select 1 from lines l where l.source_system = p.source_system
    and l.invoice_id = p.invoice_id and l.invoice_line = p.invoice_line) group by all),
totals as (
  select d.*, greatest(coalesce(pool, 0), 0) as pool,
         sum(greatest(coalesce(invoice_amount_lcl, 0) - paid_direct, 0)) over (
           partition by d.source_system, d.invoice_id order by invoice_line) as upto,
         greatest(coalesce(invoice_amount_lcl, 0) - paid_direct, 0) as due
  from direct d left join pools using (source_system, invoice_id)),
shared as (select *, least(pool, upto) - least(pool, upto - due) as paid_from_pool from totals)
select source_system, invoice_id, invoice_line, invoice_amount_lcl, paid_direct, paid_from_pool,
       coalesce(invoice_amount_lcl, 0) - paid_direct - paid_from_pool as open_amount from shared
"""
