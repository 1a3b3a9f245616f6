"""Order-to-cash: match order lines to invoices and payments, and report on it.

The reconciliation mart is the centre of this module:

    sales_orders --latest version per line--+
    customer_master --current customer------+--left--> orders
    invoices --distinct, due date by terms--+--left--> x invoices
    payments --distinct---------------------+--left--> x payments = recon

Orders are reduced to one row per line with a partial (map-side)
aggregate, so re-sent lines and exact repeats are collapsed before any
shuffle.  The two left joins shuffle on their keys (adaptive execution
splits a skewed key's partition); the payment-terms table is fixed-size
and broadcast.  Every report below is an aggregate of ``recon`` planned
together with it, so Catalyst prunes the columns a report does not need
down to the Parquet scans.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ..functions.columns import (count_if, date_lit, earliest_per_key, latest_per_key, pipe_key,
                                 ratio_pct, tiers, ts_ntz, round_double)
from ..operators.asof import join_as_of
from ..operators.maintenance import hash_key, reload_source
from ..operators.medians import exact_median
from ..session import stored
from ..sources.tables import Sources
from .receivables import current_customers

AS_OF = _dt.date(2024, 12, 31)
WINDOW_MONTHS = 24
NOT_INVOICED = "NOT_INVOICED"
NOT_PAID = "NOT_PAID"
DEFAULT_TERMS_DAYS = 30

ORDER_KEY = ["source_system", "order_id", "order_line"]
RECON_KEY = ["order_key", "invoice_key", "payment_key"]

# Cycle rating upper bounds on days from order to cash; longer is POOR.
CYCLE_EDGES = ((30, "EXCELLENT"), (60, "GOOD"), (90, "FAIR"))
# Delinquency upper bounds on days past due; longer is DELINQUENT_90_PLUS.
DELINQUENCY_EDGES = ((0, "CURRENT"), (30, "DELINQUENT_1_30"), (60, "DELINQUENT_31_60"),
                     (90, "DELINQUENT_61_90"))
# Past-due buckets of open receivables, upper bounds in days.
OPEN_AGING_EDGES = ((0, "1. Current"), (30, "2. 1-30 Days"), (60, "3. 31-60 Days"),
                    (90, "4. 61-90 Days"))


def window_start(as_of) -> Column:
    """First date kept by the rolling two-year window ending at ``as_of``."""
    return F.add_months(date_lit(as_of), -WINDOW_MONTHS)


# --- staging ---------------------------------------------------------------------

def current_order_lines(orders: DataFrame) -> DataFrame:
    """One row per order line: the latest changed_date wins (NULL oldest)."""
    return latest_per_key(orders, ORDER_KEY, ["changed_date"])


def enrich_orders(orders: DataFrame, customers: DataFrame, as_of=AS_OF) -> DataFrame:
    """Order lines of the window with their key and current customer name."""
    slim = orders.select(*ORDER_KEY, "changed_date", "customer_id", "order_date",
                         "order_amount_lcl")
    cur = current_order_lines(slim.filter(F.col("order_date") >= window_start(as_of)))
    cust = customers.select(F.col("customer_num_sk").alias("customer_id"), "source_system",
                            "customer_name")
    return (cur.join(cust, ["customer_id", "source_system"], "left")
            .withColumn("order_key", pipe_key(*ORDER_KEY)))


def enrich_invoices(invoices: DataFrame, terms: DataFrame, as_of=AS_OF) -> DataFrame:
    """Distinct invoices of the window with their key and due date (terms days, default 30)."""
    inv = (invoices.filter(F.col("invoice_date") >= window_start(as_of))
           .dropDuplicates(["source_system", "invoice_id", "invoice_line"]))
    t = terms.select("payment_terms_code", "source_system", "payment_terms_days")
    return (inv.join(t, ["payment_terms_code", "source_system"], "left")
            .withColumn("invoice_key", pipe_key("source_system", "invoice_id", "invoice_line"))
            .withColumn("due_date", F.date_add(
                "invoice_date", F.coalesce(F.col("payment_terms_days"),
                                           F.lit(DEFAULT_TERMS_DAYS)))))


def enrich_payments(payments: DataFrame, as_of=AS_OF, banks: DataFrame | None = None
                    ) -> DataFrame:
    """Distinct payments of the window; header-level receipts match line 0.

    With ``banks`` (bank_account_id, source_system, bank attributes) the
    bank attributes are looked up (left join).
    """
    p = (payments.filter(F.col("payment_date") >= window_start(as_of))
         .dropDuplicates(["payment_id"])
         .withColumn("payment_key", pipe_key("source_system", "payment_id"))
         .withColumn("match_line", F.coalesce(F.col("invoice_line"), F.lit(0))))
    if banks is not None:
        p = p.join(banks, ["bank_account_id", "source_system"], "left")
    return p


def payment_timing(paid: Column, due: Column, as_of) -> Column:
    """ON_TIME or LATE when paid; OVERDUE when unpaid past due; else CURRENT."""
    return (F.when(paid.isNotNull() & (paid <= due), "ON_TIME")
            .when(paid.isNotNull() & (paid > due), "LATE")
            .when(paid.isNull() & (date_lit(as_of) > due), "OVERDUE")
            .otherwise("CURRENT"))


def classify_payments(df: DataFrame, paid_col: str, due_col: str, as_of=AS_OF,
                      risk_days: int = 60, early_days: int = 7) -> DataFrame:
    """Payment status, timing bucket and at-risk flag of each row.

    Status: ON_TIME or LATE when paid, OVERDUE when unpaid past due, else
    CURRENT.  Bucket: EARLY (paid at least ``early_days`` before due),
    ON_TIME, LATE_1_30 ... LATE_90_PLUS, UNPAID_CURRENT, UNPAID_1_30 ...
    UNPAID_90_PLUS.  At risk: unpaid and ``as_of`` later than due + ``risk_days``.
    """
    paid, due = F.col(paid_col), F.col(due_col)
    late = F.datediff(paid, due)
    open_days = F.datediff(date_lit(as_of), due)
    spans = ((30, "1_30"), (60, "31_60"), (90, "61_90"))
    late_b = tiers(late, spans, "90_PLUS")
    open_b = tiers(open_days, spans, "90_PLUS")
    bucket = (F.when(paid.isNotNull() & (late <= -early_days), "EARLY")
              .when(paid.isNotNull() & (late <= 0), "ON_TIME")
              .when(paid.isNotNull(), F.concat(F.lit("LATE_"), late_b))
              .when(due.isNull() | (open_days <= 0), "UNPAID_CURRENT")
              .otherwise(F.concat(F.lit("UNPAID_"), open_b)))
    return df.withColumns({
        "payment_status": payment_timing(paid, due, as_of),
        "payment_bucket": bucket,
        "at_risk": paid.isNull() & (date_lit(as_of) > F.date_add(due, risk_days)),
    })


def with_collection_days(df: DataFrame, as_of=AS_OF) -> DataFrame:
    """Order-based and invoice-based days sales outstanding and days past due."""
    end = F.coalesce(F.col("payment_date"), date_lit(as_of))
    return df.withColumns({
        "dso_order_based": F.datediff(end, F.col("order_date")),
        "dso_invoice_based": F.datediff(end, F.col("invoice_date")),
        "days_past_due": F.datediff(end, F.col("due_date")),
    })


def reconcile(orders: DataFrame, invoices: DataFrame, payments: DataFrame,
              as_of=AS_OF) -> DataFrame:
    """Order line x matching invoice x matching payment, with cycle measures."""
    o = orders.select("order_key", "source_system", "order_id", "order_line", "customer_id",
                      "customer_name", "order_date", "order_amount_lcl")
    i = invoices.select(F.col("source_system").alias("__is"), F.col("order_id").alias("__io"),
                        F.col("order_line").alias("__il"), "invoice_key", "invoice_id",
                        "invoice_line", "invoice_date", "due_date", "invoice_amount_lcl")
    p = payments.select(F.col("source_system").alias("__ps"), F.col("invoice_id").alias("__pi"),
                        F.col("match_line").alias("__pl"), "payment_key", "payment_date",
                        "clearing_date", "payment_amount_lcl")
    j = o.join(i, (o["source_system"] == i["__is"]) & (o["order_id"] == i["__io"])
               & (o["order_line"] == i["__il"]), "left")
    j = j.join(p, (j["__is"] == p["__ps"]) & (j["invoice_id"] == p["__pi"])
               & (j["invoice_line"] == p["__pl"]), "left")
    has_inv = F.col("invoice_key").isNotNull()
    has_pay = F.col("payment_key").isNotNull()
    zero = F.lit(0).cast("decimal(19,2)")
    return j.select(
        "order_key",
        F.coalesce("invoice_key", F.lit(NOT_INVOICED)).alias("invoice_key"),
        F.coalesce("payment_key", F.lit(NOT_PAID)).alias("payment_key"),
        "source_system", "order_id", "order_line", "customer_id", "customer_name",
        "order_date", "invoice_date", "due_date", "payment_date", "clearing_date",
        "order_amount_lcl", "invoice_amount_lcl", "payment_amount_lcl",
        (F.col("order_amount_lcl") - F.coalesce("invoice_amount_lcl", F.lit(0).cast("decimal(18,2)")))
        .cast("decimal(19,2)").alias("unbilled_amount"),
        F.when(has_inv, (F.col("invoice_amount_lcl")
                         - F.coalesce("payment_amount_lcl", F.lit(0).cast("decimal(18,2)")))
               .cast("decimal(19,2)")).otherwise(zero).alias("outstanding_amount"),
        F.datediff("invoice_date", "order_date").alias("days_order_to_invoice"),
        F.datediff("payment_date", "invoice_date").alias("days_invoice_to_payment"),
        F.datediff("payment_date", "order_date").alias("days_order_to_cash"),
        F.datediff(F.coalesce(F.col("payment_date"), date_lit(as_of)), F.col("due_date"))
        .alias("days_past_due"),
        F.when(~has_inv, NOT_INVOICED).when(~has_pay, NOT_PAID)
        .when(F.col("clearing_date").isNotNull(), "CLOSED").otherwise("OPEN")
        .alias("reconciliation_status"),
        payment_timing(F.col("payment_date"), F.col("due_date"), as_of).alias("payment_timing"))


def recon_from_sources(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    src = Sources(spark, root)
    customers = current_customers(src.raw("customer_master"), cols=["customer_name"])
    orders = enrich_orders(src.raw("sales_orders"), customers, as_of)
    invoices = enrich_invoices(src.raw("invoices"), src.raw("payment_terms"), as_of)
    payments = enrich_payments(src.raw("payments"), as_of)
    return reconcile(orders, invoices, payments, as_of)


# --- reports over the mart --------------------------------------------------------

def _rates(invoices: Column, orders: Column, payments: Column, on_time: Column,
           digits: int) -> list[Column]:
    return [ratio_pct(invoices, orders, digits).alias("billing_rate"),
            ratio_pct(payments, invoices, digits).alias("collection_rate"),
            ratio_pct(on_time, payments, digits).alias("on_time_rate")]


def _key_counts() -> list[Column]:
    return [F.count_distinct("order_key").alias("orders"),
            F.count_distinct(F.when(F.col("invoice_key") != NOT_INVOICED, F.col("invoice_key")))
            .alias("invoices"),
            F.count_distinct(F.when(F.col("payment_key") != NOT_PAID, F.col("payment_key")))
            .alias("payments")]


def _sum38(c: str, alias: str | None = None) -> Column:
    return F.sum(c).cast("decimal(38,2)").alias(alias or c)


def payment_rating(avg_dso: Column) -> Column:
    return tiers(avg_dso, CYCLE_EDGES, "POOR")


def cycle_analysis(recon: DataFrame) -> DataFrame:
    """Closed cycles rated by total days and by delinquency."""
    return (recon.filter(F.col("reconciliation_status") == "CLOSED")
            .select(*RECON_KEY, "source_system", "customer_id", "days_order_to_invoice",
                    "days_invoice_to_payment", "days_order_to_cash", "days_past_due",
                    tiers(F.col("days_order_to_cash"), CYCLE_EDGES, "POOR").alias("cycle_rating"),
                    tiers(F.col("days_past_due"), DELINQUENCY_EDGES, "DELINQUENT_90_PLUS")
                    .alias("delinquency")))


def customer_summary(recon: DataFrame) -> DataFrame:
    """Per customer and system: counts, amounts, DSO statistics, rates and rating."""
    g = recon.groupBy("customer_id", "source_system").agg(
        *_key_counts(),
        _sum38("order_amount_lcl", "total_order_amount"),
        _sum38("invoice_amount_lcl", "total_invoiced"),
        _sum38("payment_amount_lcl", "total_paid"),
        _sum38("outstanding_amount", "total_outstanding"),
        F.avg("days_order_to_cash").alias("avg_dso"),
        F.median("days_order_to_cash").cast("double").alias("median_dso"),
        F.max("days_order_to_cash").alias("max_dso"),
        count_if(F.col("payment_timing") == "ON_TIME").alias("on_time_count"),
        count_if(F.col("payment_timing") == "LATE").alias("late_count"),
        count_if(F.col("payment_timing") == "OVERDUE").alias("overdue_count"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"))
    return g.select("*", *_rates(F.col("invoices"), F.col("orders"), F.col("payments"),
                                 F.col("on_time_count"), 2),
                    payment_rating(F.col("avg_dso")).alias("payment_rating"))


def period_summary(recon: DataFrame) -> DataFrame:
    """Per order month and system: counts, amounts, cycle days, DSO percentiles, rates."""
    g = (recon.withColumn("order_month", F.trunc("order_date", "month"))
         .groupBy("order_month", "source_system").agg(
             *_key_counts(),
             _sum38("order_amount_lcl", "total_order_amount"),
             _sum38("invoice_amount_lcl", "total_invoiced"),
             _sum38("payment_amount_lcl", "total_paid"),
             _sum38("outstanding_amount", "total_outstanding"),
             F.avg("days_order_to_invoice").alias("avg_days_to_invoice"),
             F.avg("days_invoice_to_payment").alias("avg_days_to_pay"),
             F.avg("days_order_to_cash").alias("avg_dso"),
             F.percentile("days_order_to_cash", F.array(F.lit(0.5), F.lit(0.9))).alias("__p"),
             count_if(F.col("payment_timing") == "ON_TIME").alias("__on_time")))
    return g.select(
        "order_month", "source_system", "orders", "invoices", "payments", "total_order_amount",
        "total_invoiced", "total_paid", "total_outstanding", "avg_days_to_invoice",
        "avg_days_to_pay", "avg_dso", F.col("__p")[0].alias("p50_dso"),
        F.col("__p")[1].alias("p90_dso"),
        *_rates(F.col("invoices"), F.col("orders"), F.col("payments"), F.col("__on_time"), 2))


def business_kpis(recon: DataFrame) -> DataFrame:
    """One row of headline indicators."""
    g = recon.agg(
        *_key_counts(),
        F.count_distinct("customer_id").alias("customers"),
        _sum38("order_amount_lcl", "total_order_amount"),
        _sum38("outstanding_amount", "total_outstanding"),
        F.avg("days_order_to_cash").alias("avg_dso"),
        F.percentile("days_order_to_cash", F.array(F.lit(0.5), F.lit(0.9))).alias("__p"),
        F.max("days_order_to_cash").alias("max_dso"),
        count_if(F.col("payment_timing") == "ON_TIME").alias("__on_time"))
    return g.select("orders", "invoices", "payments", "customers", "total_order_amount",
                    "total_outstanding", "avg_dso", F.col("__p")[0].alias("median_dso"),
                    F.col("__p")[1].alias("p90_dso"), "max_dso",
                    *_rates(F.col("invoices"), F.col("orders"), F.col("payments"),
                            F.col("__on_time"), 1))


def aging_distribution(recon: DataFrame) -> DataFrame:
    """Open invoiced receivables in past-due buckets."""
    open_rows = recon.filter((F.col("invoice_key") != NOT_INVOICED)
                             & F.col("reconciliation_status").isin(NOT_PAID, "OPEN"))
    return (open_rows.withColumn("aging_bucket",
                                 tiers(F.col("days_past_due"), OPEN_AGING_EDGES, "5. 90+ Days"))
            .groupBy("aging_bucket")
            .agg(F.count(F.lit(1)).alias("invoice_count"),
                 _sum38("outstanding_amount", "total_outstanding"),
                 F.round(F.avg("outstanding_amount"), 2).cast("decimal(38,2)")
                 .alias("avg_outstanding")))


def top_exposures(recon: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` customers with the largest positive open balance, with a risk label.

    The ranking runs over one row per customer (already aggregated), and
    ``orderBy().limit()`` plans as a per-partition top-k merged once, so no
    task ever holds more than ``k`` rows per partition.
    """
    g = (recon.filter(F.col("reconciliation_status").isin(NOT_PAID, "OPEN")
                      & (F.col("outstanding_amount") > 0))
         .groupBy("customer_id", "source_system")
         .agg(F.count_distinct("order_key").alias("open_orders"),
              _sum38("outstanding_amount", "total_outstanding"),
              round_double(F.avg("days_past_due"), 1).alias("avg_days_past_due"),
              F.max("days_past_due").alias("max_days_past_due")))
    top = g.orderBy(F.col("total_outstanding").desc(), F.col("customer_id").asc_nulls_last(),
                    F.col("source_system").asc_nulls_last()).limit(k)
    w = W.orderBy(F.col("total_outstanding").desc(), F.col("customer_id").asc_nulls_last(),
                  F.col("source_system").asc_nulls_last())
    risk = tiers(F.col("max_days_past_due"),
                 ((90, "High Risk"), (60, "Medium Risk"), (30, "Low Risk")), "Current", op=">")
    return top.select(F.row_number().over(w).alias("rank"), "customer_id", "source_system",
                      "open_orders", "total_outstanding", "avg_days_past_due",
                      "max_days_past_due", risk.alias("risk_status"))


def top_orders_by_value(recon: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` order lines of highest value with their reconciliation state."""
    per_line = recon.groupBy("order_key", "source_system", "customer_id", "order_date").agg(
        F.max("order_amount_lcl").alias("order_amount_lcl"),
        _sum38("outstanding_amount", "total_outstanding"),
        F.max("reconciliation_status").alias("reconciliation_status"))
    order = [F.col("order_amount_lcl").desc_nulls_last(), F.col("order_key")]
    return (per_line.orderBy(*order).limit(k)
            .withColumn("rank", F.row_number().over(W.orderBy(*order))))


def status_breakdown(recon: DataFrame) -> DataFrame:
    """Rows, share and amounts per status and timing within each system.

    The system total is a window over the (small) aggregate, not over the mart.
    """
    g = (recon.groupBy("source_system", "reconciliation_status", "payment_timing")
         .agg(F.count(F.lit(1)).alias("row_count"),
              _sum38("order_amount_lcl", "total_order_amount"),
              _sum38("invoice_amount_lcl", "total_invoiced"),
              _sum38("payment_amount_lcl", "total_paid"),
              _sum38("outstanding_amount", "total_outstanding")))
    tot = F.sum("row_count").over(W.partitionBy("source_system"))
    return g.select("source_system", "reconciliation_status", "payment_timing", "row_count",
                    ratio_pct(F.col("row_count"), tot, 2).alias("share_pct"),
                    "total_order_amount", "total_invoiced", "total_paid", "total_outstanding")


def uninvoiced_by_month(recon: DataFrame, as_of=AS_OF) -> DataFrame:
    """Order lines not yet invoiced per order month and system."""
    g = (recon.filter(F.col("reconciliation_status") == NOT_INVOICED)
         .withColumn("order_month", F.trunc("order_date", "month"))
         .groupBy("order_month", "source_system")
         .agg(F.count_distinct("order_key").alias("order_lines"),
              F.count_distinct("source_system", "order_id").alias("orders"),
              _sum38("unbilled_amount"),
              F.min("order_date").alias("oldest_order_date")))
    return g.withColumn("max_age_days", F.datediff(date_lit(as_of), F.col("oldest_order_date")))


def collection_performance(recon: DataFrame) -> DataFrame:
    """Paid rows per system and timing: counts, amounts, days to pay and share."""
    g = (recon.filter(F.col("payment_key") != NOT_PAID)
         .groupBy("source_system", "payment_timing")
         .agg(F.count_distinct("payment_key").alias("payments"),
              _sum38("payment_amount_lcl", "total_paid"),
              round_double(F.avg("days_invoice_to_payment"), 1).alias("avg_days_to_pay"),
              round_double(F.avg("days_past_due"), 1).alias("avg_days_past_due")))
    # A payment has one timing, so distinct payments of a system add up over timings.
    tot = F.sum("payments").over(W.partitionBy("source_system"))
    return g.select("source_system", "payment_timing", "payments", "total_paid",
                    "avg_days_to_pay", "avg_days_past_due",
                    ratio_pct(F.col("payments"), tot, 2).alias("share_pct"))


def completeness_score(recon: DataFrame) -> DataFrame:
    """One-row completeness of the mart with a weighted score and grade."""
    g = recon.agg(
        F.count(F.lit(1)).alias("total_rows"),
        count_if(F.col("invoice_key") != NOT_INVOICED).alias("__inv"),
        count_if(F.col("payment_key") != NOT_PAID).alias("__pay"),
        count_if(F.col("customer_name").isNotNull()).alias("__cust"),
        count_if(F.col("days_order_to_cash").isNotNull()).alias("__dso"))
    inv = ratio_pct("__inv", "total_rows", None)
    pay = ratio_pct("__pay", "total_rows", None)
    cust = ratio_pct("__cust", "total_rows", None)
    dso = ratio_pct("__dso", "total_rows", None)
    score = 0.4 * cust + 0.3 * inv + 0.2 * pay + 0.1 * dso
    grade = tiers(cust, ((95, "Excellent"), (90, "Good"), (80, "Fair")), "Poor", op=">=")
    return g.select("total_rows", round_double(inv, 1).alias("invoice_rate_pct"),
                    round_double(pay, 1).alias("payment_rate_pct"),
                    round_double(cust, 1).alias("customer_enrichment_pct"),
                    round_double(dso, 1).alias("dso_calculation_pct"),
                    round_double(score, 1).alias("completeness_score"), grade.alias("quality_grade"))


def reconciliation_metrics(recon: DataFrame) -> DataFrame:
    """Named measures per system; distinct counts here include the sentinels."""
    return recon.groupBy("source_system").agg(
        _sum38("order_amount_lcl", "total_revenue"),
        F.avg("order_amount_lcl").cast("double").alias("avg_order_value"),
        F.count_distinct("order_key").alias("order_count"),
        F.count_distinct("invoice_key").alias("invoice_count"),
        F.count_distinct("payment_key").alias("payment_count"),
        F.count_distinct("customer_id").alias("customer_count"),
        _sum38("outstanding_amount", "total_outstanding"),
        _sum38("unbilled_amount", "total_unbilled"),
        F.avg("days_order_to_cash").alias("avg_dso"),
        F.median("days_order_to_cash").cast("double").alias("median_dso"),
        F.avg("days_order_to_invoice").alias("avg_days_to_invoice"),
        F.avg("days_invoice_to_payment").alias("avg_days_to_pay"),
        F.count(F.lit(1)).alias("row_count"))


def customer_metrics(summary: DataFrame) -> DataFrame:
    """Portfolio measures per system over the customer summary; medians are exact at any number of customers."""
    ltv, ar, dso = F.col("total_order_amount"), F.col("total_outstanding"), F.col("avg_dso")
    out = summary.groupBy("source_system").agg(
        F.count(F.lit(1)).alias("customers"),
        _sum38("total_order_amount", "total_ltv"),
        F.avg(ltv).cast("double").alias("avg_ltv"),
        _sum38("total_outstanding", "total_ar"),
        F.avg(ar).cast("double").alias("avg_ar"),
        F.avg(dso).alias("avg_dso"),
        count_if(ltv > 100000).alias("high_value"),
        count_if(dso > 60).alias("at_risk"),
        count_if(dso > 90).alias("high_risk"),
        count_if((ltv > 100000) & (dso > 60)).alias("high_value_at_risk"),
        count_if(ar > 0).alias("with_ar"),
        count_if(F.col("payment_rating") == "EXCELLENT").alias("excellent_payers"),
        count_if(F.col("payment_rating") == "POOR").alias("poor_payers"))
    for column, name in (("total_order_amount", "median_ltv"), ("avg_dso", "median_dso")):
        out = out.join(exact_median(summary, ["source_system"], column, name), "source_system", "left")
    return out.select("source_system", "customers", "total_ltv", "avg_ltv", "median_ltv", "total_ar", "avg_ar", "avg_dso",
                      "median_dso", "high_value", "at_risk", "high_risk", "high_value_at_risk", "with_ar",
                      "excellent_payers", "poor_payers")


def revenue_by_class(lines: DataFrame, customer_master: DataFrame) -> DataFrame:
    """Order value per month, system and the customer's classification on the day of the order.

    Counts too the lines whose customer has another classification by now.  Lines are summed per customer
    and day first, so the customer's history is searched for days, not for lines.
    """
    days = (lines.groupBy("customer_id", "source_system", "order_date")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("order_amount_usd").alias("amount")))
    states = customer_master.select(F.col("customer_num_sk").alias("customer_id"), "source_system", "update_ts",
                                    "customer_classification")
    now = latest_per_key(states, ["customer_id", "source_system"], ["update_ts"]).select(
        "customer_id", "source_system", F.col("customer_classification").alias("class_now"))
    then = join_as_of(days, states, ["customer_id", "source_system"], "order_date", "update_ts")
    moved = F.col("state").isNotNull() & ~F.col("state.customer_classification").eqNullSafe(F.col("class_now"))
    return (then.join(now, ["customer_id", "source_system"], "left")
            .groupBy(F.trunc("order_date", "month").alias("order_month"), "source_system",
                     F.col("state.customer_classification").alias("customer_classification"))
            .agg(F.sum("lines").alias("order_lines"),
                 F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("order_amount_usd"),
                 F.sum(F.when(moved, F.col("lines")).otherwise(0)).alias("reclassified_lines")))


def revenue_by_class_at_order(spark: SparkSession, root: str) -> DataFrame:
    """What each customer class ordered per month, by the class valid when the order was placed."""
    src = Sources(spark, root)
    orders = src.raw("sales_orders").select(*ORDER_KEY, "changed_date", "customer_id", "order_date", "order_amount_usd")
    return revenue_by_class(current_order_lines(orders), src.raw("customer_master"))


REVENUE_BY_CLASS_SQL = """
with lines as (
  select * from (select distinct source_system, order_id, order_line, changed_date, customer_id, order_date,
                        order_amount_usd from sales_orders)
  qualify row_number() over (partition by source_system, order_id, order_line order by changed_date desc nulls last) = 1),
states as (select distinct customer_num_sk, source_system, update_ts, customer_classification from customer_master),
latest as (select * from states qualify row_number() over (
  partition by customer_num_sk, source_system order by update_ts desc) = 1),
met as (
  select l.*, s.update_ts, s.customer_classification, n.customer_classification as class_now
  from lines l
  left join states s on s.customer_num_sk = l.customer_id and s.source_system = l.source_system
    and cast(s.update_ts as date) <= l.order_date
  left join latest n on n.customer_num_sk = l.customer_id and n.source_system = l.source_system
  qualify row_number() over (partition by l.source_system, l.order_id, l.order_line order by s.update_ts desc nulls last) = 1)
select cast(date_trunc('month', order_date) as date) as order_month, source_system, customer_classification,
       count(*) as order_lines, coalesce(sum(order_amount_usd), 0) as order_amount_usd,
       count(*) filter (update_ts is not null and customer_classification is distinct from class_now) as reclassified_lines
from met group by all
"""


# --- lifecycle events ---------------------------------------------------------------

EVENT_COLUMNS = ["event_id", "event_type", "source_system", "entity_id", "entity_line",
                 "event_date", "amount", "currency_code", "customer_id"]
EVENT_KEY = ["event_type", "source_system", "entity_id", "entity_line"]


def event_id(*cols: Column) -> Column:
    """Deterministic event id: MD5 of system, type, entity id and line."""
    return F.md5(F.concat_ws("|", *[F.coalesce(c.cast("string"), F.lit("")) for c in cols]))


def first_order_versions(orders: DataFrame) -> DataFrame:
    """Each order line's first version: smallest changed_date, NULL first."""
    return earliest_per_key(orders, ORDER_KEY, ["changed_date"])


def lifecycle_events(orders: DataFrame, invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """ORDER_CREATED, INVOICE_CREATED and PAYMENT_RECEIVED events, one per entity."""
    o = first_order_versions(orders.select(*ORDER_KEY, "changed_date", "order_date",
                                           "order_amount_lcl", "currency_code", "customer_id"))
    oe = o.select(F.lit("ORDER_CREATED").alias("event_type"), "source_system",
                  F.col("order_id").alias("entity_id"), F.col("order_line").alias("entity_line"),
                  F.col("order_date").alias("event_date"),
                  F.col("order_amount_lcl").alias("amount"), "currency_code", "customer_id")
    ie = (invoices.dropDuplicates(["source_system", "invoice_id", "invoice_line"])
          .select(F.lit("INVOICE_CREATED").alias("event_type"), "source_system",
                  F.col("invoice_id").alias("entity_id"),
                  F.col("invoice_line").alias("entity_line"),
                  F.col("invoice_date").alias("event_date"),
                  F.col("invoice_amount_lcl").alias("amount"), "currency_code",
                  F.lit(None).cast("string").alias("customer_id")))
    pe = (payments.dropDuplicates(["payment_id"])
          .select(F.lit("PAYMENT_RECEIVED").alias("event_type"), "source_system",
                  F.col("payment_id").alias("entity_id"),
                  F.coalesce(F.col("invoice_line"), F.lit(0)).alias("entity_line"),
                  F.col("payment_date").alias("event_date"),
                  F.col("payment_amount_lcl").alias("amount"), "currency_code",
                  F.lit(None).cast("string").alias("customer_id")))
    ev = oe.unionByName(ie).unionByName(pe)
    return ev.select(event_id(F.col("source_system"), F.col("event_type"), F.col("entity_id"),
                              F.col("entity_line")).alias("event_id"), *EVENT_COLUMNS[1:])


def events_from_sources(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return lifecycle_events(src.raw("sales_orders"), src.raw("invoices"), src.raw("payments"))


def event_analytics(events: DataFrame) -> DataFrame:
    g = events.groupBy("event_type", "source_system").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("entity_id").alias("entities"),
        F.count_distinct("customer_id").alias("customers"),
        _sum38("amount", "total_amount"),
        F.min("event_date").alias("first_event_date"),
        F.max("event_date").alias("last_event_date"),
        F.count_distinct("event_date").alias("active_days"))
    return g.withColumn("events_per_day", round_double(F.try_divide(
        F.col("events").cast("double"), F.col("active_days").cast("double")), 2))


def event_timeline(events: DataFrame, as_of=AS_OF, days: int = 30) -> DataFrame:
    """Daily events per type over the last ``days`` days with a running count."""
    start = F.date_sub(date_lit(as_of), days - 1)
    g = (events.filter((F.col("event_date") >= start) & (F.col("event_date") <= date_lit(as_of)))
         .groupBy("event_date", "event_type")
         .agg(F.count(F.lit(1)).alias("events"), _sum38("amount", "total_amount")))
    w = (W.partitionBy("event_type").orderBy("event_date")
         .rowsBetween(W.unboundedPreceding, W.currentRow))
    return g.withColumn("running_events", F.sum("events").over(w))


# --- current state, daily facts, reloads ---------------------------------------------

CURRENT_STATE_COLUMNS = ["source_system", "order_id", "order_line", "customer_id", "order_date",
                         "order_status", "order_amount_lcl", "order_amount_usd", "changed_date",
                         "first_created_date", "versions"]


def order_current_state(orders: DataFrame) -> DataFrame:
    """Current state per order line: latest change wins, with versions and first creation."""
    slim = orders.select(*ORDER_KEY, "changed_date", "customer_id", "order_date", "order_status",
                         "order_amount_lcl", "order_amount_usd", "created_date")
    extra = {"first_created_date": F.min("created_date"),
             # rows equal in (key, changed_date) are copies, so distinct rows of a
             # key are its distinct change times (a NULL time counts once)
             "versions": (F.count_distinct("changed_date")
                          + F.max(F.when(F.col("changed_date").isNull(), 1).otherwise(0)))
             .cast("long")}
    cur = latest_per_key(slim, ORDER_KEY, ["changed_date"], extra)
    return cur.select(*CURRENT_STATE_COLUMNS)


def daily_facts(orders: DataFrame, invoices: DataFrame, payments: DataFrame, terms: DataFrame,
                as_of=AS_OF, days: int | None = 3) -> DataFrame:
    """Recent order lines joined to invoices and payments of the same window."""
    if days is not None:
        lo = F.date_sub(date_lit(as_of), days)
        orders = orders.filter(F.col("order_date") >= lo)
        invoices = invoices.filter(F.col("invoice_date") >= lo)
        payments = payments.filter(F.col("payment_date") >= lo)
    empty_customers = orders.sparkSession.createDataFrame(
        [], "customer_num_sk string, source_system string, customer_name string")
    r = reconcile(enrich_orders(orders, empty_customers, as_of),
                  enrich_invoices(invoices, terms, as_of), enrich_payments(payments, as_of), as_of)
    return r.select(
        F.col("order_date").alias("business_date"), *RECON_KEY, "source_system", "customer_id",
        "order_amount_lcl", "invoice_amount_lcl", "payment_amount_lcl",
        F.when(F.col("invoice_key") != NOT_INVOICED, "INVOICED").otherwise("NOT_INVOICED")
        .alias("invoice_flag"),
        F.when(F.col("payment_key") != NOT_PAID, "PAID").otherwise("UNPAID").alias("payment_flag"))


def reload_by_source(target: DataFrame, batch: DataFrame, source: str) -> DataFrame:
    """Replace one source system's matching keys of a stored mart with a new batch."""
    return reload_source(target, batch, RECON_KEY, source)


# --- sources straight to reports -------------------------------------------------------

def o2c_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return recon_from_sources(spark, root)


def o2c_cycle_analysis(spark, root):
    return cycle_analysis(recon_from_sources(spark, root))


def o2c_customer_summary(spark, root):
    return customer_summary(recon_from_sources(spark, root))


def o2c_period_summary(spark, root):
    return period_summary(recon_from_sources(spark, root))


def o2c_business_kpis(spark, root):
    return business_kpis(recon_from_sources(spark, root))


def o2c_aging_distribution(spark, root):
    return aging_distribution(recon_from_sources(spark, root))


def o2c_top_exposures(spark, root):
    return top_exposures(recon_from_sources(spark, root))


def o2c_status_breakdown(spark, root):
    return status_breakdown(recon_from_sources(spark, root))


def o2c_uninvoiced_orders_by_month(spark, root):
    return uninvoiced_by_month(recon_from_sources(spark, root))


def o2c_collection_performance(spark, root):
    return collection_performance(recon_from_sources(spark, root))


def o2c_completeness_score(spark, root):
    return completeness_score(recon_from_sources(spark, root))


def o2c_reconciliation_metrics(spark, root):
    return reconciliation_metrics(recon_from_sources(spark, root))


def o2c_customer_metrics(spark, root):
    return customer_metrics(stored(customer_summary(recon_from_sources(spark, root)), "customer-summary"))


def payment_timing_buckets(spark: SparkSession, root: str) -> DataFrame:
    """How early or late every invoiced order line was paid, and which open ones are at risk."""
    invoiced = recon_from_sources(spark, root).where(F.col("invoice_key") != NOT_INVOICED)
    return classify_payments(invoiced, "payment_date", "due_date").select(
        *RECON_KEY, "customer_id", "due_date", "payment_date", "outstanding_amount",
        F.col("payment_bucket").alias("timing_bucket"), F.coalesce("at_risk", F.lit(False)).alias("at_risk"))


def dso_by_customer_month(recon: DataFrame) -> DataFrame:
    """Days to cash per customer and order month, and their mean over that month and the two before it."""
    month = F.trunc("order_date", "month")
    by_month = recon.groupBy("customer_id", "source_system", month.alias("order_month")).agg(
        F.count("days_order_to_cash").alias("paid_rows"), F.avg("days_order_to_cash").alias("avg_dso"))
    quarter = (W.partitionBy("customer_id", "source_system")
               .orderBy(F.year("order_month") * 12 + F.month("order_month")).rangeBetween(-2, 0))
    return by_month.withColumn("rolling_dso", F.avg("avg_dso").over(quarter))


def o2c_dso_by_customer_month(spark: SparkSession, root: str) -> DataFrame:
    return dso_by_customer_month(recon_from_sources(spark, root))


def o2c_lifecycle_events(spark, root):
    return events_from_sources(spark, root)


def o2c_event_analytics(spark, root):
    return event_analytics(events_from_sources(spark, root))


def o2c_event_timeline(spark, root):
    return event_timeline(events_from_sources(spark, root))


def sales_order_current_state(spark, root):
    return order_current_state(Sources(spark, root).raw("sales_orders"))


def o2c_daily_facts(spark, root):
    src = Sources(spark, root)
    return daily_facts(src.raw("sales_orders"), src.raw("invoices"), src.raw("payments"),
                       src.raw("payment_terms"))


def o2c_reload_by_source(spark, root, source: str = "EMEA200"):
    """Mart of 2024-11-30 with EMEA200's rows of 2024-12-31 reloaded over it."""
    cols = ["order_key", "invoice_key", "payment_key", "source_system", "reconciliation_status",
            "payment_timing", "outstanding_amount", "days_past_due", "loaded_as_of"]
    old_as_of, new_as_of = _dt.date(2024, 11, 30), AS_OF
    target = recon_from_sources(spark, root, old_as_of).withColumn("loaded_as_of",
                                                                  date_lit(old_as_of))
    batch = recon_from_sources(spark, root, new_as_of).withColumn("loaded_as_of",
                                                                 date_lit(new_as_of))
    return reload_by_source(target.select(*cols), batch.select(*cols), source)


def o2c_enrichment_gaps(spark, root):
    """Failed lookups per system and lookup, as shares of all rows."""
    src = Sources(spark, root)
    cm = src.raw("customer_master").select(F.col("customer_num_sk").alias("customer_id"),
                                           "source_system").distinct()
    orders = src.distinct("sales_orders").select("source_system", "customer_id")
    known = cm.withColumn("__known", F.lit(True))
    o = (orders.join(known, ["customer_id", "source_system"], "left")
         .groupBy("source_system").agg(F.count(F.lit(1)).alias("total_rows"),
                                       count_if(F.col("__known").isNull()).alias("failed_rows"))
         .withColumn("lookup", F.lit("customer")))
    terms = (src.raw("payment_terms").select("payment_terms_code", "source_system").distinct()
             .withColumn("__known", F.lit(True)))
    inv = src.distinct("invoices").select("source_system", "payment_terms_code")
    i = (inv.join(terms, ["payment_terms_code", "source_system"], "left")
         .groupBy("source_system").agg(F.count(F.lit(1)).alias("total_rows"),
                                       count_if(F.col("__known").isNull()).alias("failed_rows"))
         .withColumn("lookup", F.lit("terms")))
    p = (src.distinct("payments").groupBy("source_system")
         .agg(F.count(F.lit(1)).alias("total_rows"),
              count_if(F.col("bank_account_id").isNull()).alias("failed_rows"))
         .withColumn("lookup", F.lit("bank")))
    return (o.unionByName(i).unionByName(p)
            .select("source_system", "lookup", "total_rows", "failed_rows",
                    ratio_pct("failed_rows", "total_rows", 2).alias("failed_pct")))


def count_drift_by_system(spark, root, now="2025-01-01 00:00:00",
                          expected=("NAM100", "EMEA200", "APAC300", "LATAM400"),
                          lag_hours: int = 22):
    """Order-line counts per expected system now against ``lag_hours`` earlier.

    The expected-system list is a parameter-sized table, left-joined so an
    empty system counts 0 rather than vanishing.
    """
    orders = Sources(spark, root).distinct("sales_orders")
    t_now = ts_ntz(now)
    t_prev = t_now - F.expr(f"INTERVAL {lag_hours} HOURS")
    counts = orders.groupBy("source_system").agg(
        count_if(F.col("created_date") <= t_now).alias("current_count"),
        count_if(F.col("created_date") <= t_prev).alias("previous_count"))
    exp = spark.createDataFrame([(s,) for s in expected], "source_system string")
    j = exp.join(counts, "source_system", "left").select(
        "source_system", F.coalesce("current_count", F.lit(0)).cast("long").alias("current_count"),
        F.coalesce("previous_count", F.lit(0)).cast("long").alias("previous_count"))
    growth = round_double(F.try_divide((F.col("current_count") - F.col("previous_count")) * 100.0,
                                  F.col("previous_count").cast("double")), 2)
    return j.withColumn("growth_pct", growth).withColumn(
        "flag", F.when(F.col("current_count") == 0, "ZERO_ROWS")
        .when(F.col("current_count") < F.col("previous_count"), "DROP")
        .when(F.col("growth_pct") > 5, "GROWTH").otherwise("OK"))


def zero_sales_streaks(spark, root, month_start="2024-12-01", month_end="2024-12-31",
                       n: int = 5):
    """Daily external order value per sales org this month; flag runs of ``n`` zero rows."""
    src = Sources(spark, root)
    cur = order_current_state_full(src.raw("sales_orders").select(
        *ORDER_KEY, "changed_date", "customer_id", "sales_org", "order_date", "order_amount_usd"))
    cust = current_customers(src.raw("customer_master"), cols=["customer_type"]).select(
        F.col("customer_num_sk").alias("customer_id"), "source_system", "customer_type")
    o = (cur.filter((F.col("order_date") >= date_lit(month_start))
                    & (F.col("order_date") <= date_lit(month_end)))
         .join(cust, ["customer_id", "source_system"], "left")
         .filter(F.col("customer_type").isNull() | (F.col("customer_type") != "I")))
    g = (o.groupBy("sales_org", "order_date")
         .agg(F.round(F.coalesce(F.sum("order_amount_usd"), F.lit(0)) / 1000000, 2)
              .cast("decimal(20,2)").alias("amount_musd")))
    w = W.partitionBy("sales_org").orderBy("order_date").rowsBetween(-(n - 1), 0)
    zeros = F.sum(F.when(F.col("amount_musd") == 0, 1).otherwise(0)).over(w)
    cnt = F.count(F.lit(1)).over(w)
    return g.withColumn("zero_streak", (zeros == n) & (cnt == n))


def order_current_state_full(orders: DataFrame) -> DataFrame:
    """Latest version of each order line with all its columns."""
    return latest_per_key(orders, ORDER_KEY, ["changed_date"])


def layer_count_reconciliation(spark, root, as_of=AS_OF):
    """Row counts of cleaned sources against the reconciliation mart per system."""
    src = Sources(spark, root)
    lo = window_start(as_of)
    recon = recon_from_sources(spark, root, as_of)
    so = (src.raw("sales_orders").filter(F.col("order_date") >= lo)
          .groupBy("source_system").agg(F.count_distinct("order_id", "order_line").alias("source_count"))
          .withColumn("entity", F.lit("orders")))
    si = (src.raw("invoices").filter(F.col("invoice_date") >= lo)
          .groupBy("source_system")
          .agg(F.count_distinct("invoice_id", "invoice_line").alias("source_count"))
          .withColumn("entity", F.lit("invoices")))
    sp = (src.raw("payments").filter(F.col("payment_date") >= lo)
          .groupBy("source_system").agg(F.count_distinct("payment_id").alias("source_count"))
          .withColumn("entity", F.lit("payments")))
    t = recon.groupBy("source_system").agg(
        F.count_distinct("order_key").alias("orders"),
        F.count_distinct(F.when(F.col("invoice_key") != NOT_INVOICED, F.col("invoice_key")))
        .alias("invoices"),
        F.count_distinct(F.when(F.col("payment_key") != NOT_PAID, F.col("payment_key")))
        .alias("payments"))
    tl = t.selectExpr("source_system",
                      "stack(3, 'orders', orders, 'invoices', invoices, 'payments', payments)"
                      " as (entity, target_count)")
    s = so.unionByName(si).unionByName(sp)
    j = s.join(tl, ["source_system", "entity"], "full").select(
        "source_system", "entity",
        F.coalesce("source_count", F.lit(0)).cast("long").alias("source_count"),
        F.coalesce("target_count", F.lit(0)).cast("long").alias("target_count"))
    j = j.withColumn("variance", F.col("target_count") - F.col("source_count"))
    vp = round_double(F.try_divide(F.col("variance") * 100.0, F.col("source_count").cast("double")), 2)
    return j.withColumn("variance_pct", vp).withColumn(
        "band", F.when(F.col("variance") == 0, "EXACT_MATCH")
        .when(F.col("variance") > 0, "HIGHER_IN_TARGET")
        .when(F.abs(F.col("variance_pct")) < 1, "MINOR_LOSS")
        .when(F.abs(F.col("variance_pct")) < 5, "MODERATE_LOSS").otherwise("MAJOR_LOSS"))


def stored_event_id_unique(events: DataFrame) -> DataFrame:
    """Event ids stored more than once (should be empty)."""
    return events.groupBy("event_id").count().filter("count > 1")


RECON_SQL = """
with o as (
  select * exclude rn from (
    select *, row_number() over (partition by source_system, order_id, order_line
                                 order by changed_date desc nulls last) rn
    from (select distinct * from sales_orders where order_date >= date '2022-12-31'))
  where rn = 1
),
c as (
  select * from (select *, row_number() over (partition by customer_num_sk, source_system
                                              order by update_ts desc) rn
                 from customer_master) where rn = 1
),
i as (
  select distinct i.*, i.invoice_date + coalesce(t.payment_terms_days, 30) as due_date
  from (select distinct * from invoices where invoice_date >= date '2022-12-31') i
  left join payment_terms t
    on i.payment_terms_code = t.payment_terms_code and i.source_system = t.source_system
),
p as (select distinct * from payments where payment_date >= date '2022-12-31'),
j as (
  select o.source_system, o.order_id, o.order_line, o.customer_id, c.customer_name,
         o.order_date, i.invoice_date, i.due_date, p.payment_date, p.clearing_date,
         o.order_amount_lcl, i.invoice_amount_lcl, p.payment_amount_lcl,
         i.invoice_id, i.invoice_line, p.payment_id
  from o
  left join c on o.customer_id = c.customer_num_sk and o.source_system = c.source_system
  left join i on o.source_system = i.source_system and o.order_id = i.order_id
             and o.order_line = i.order_line
  left join p on i.source_system = p.source_system and i.invoice_id = p.invoice_id
             and i.invoice_line = coalesce(p.invoice_line, 0)
)
select source_system || '|' || order_id || '|' || order_line as order_key,
       coalesce(source_system || '|' || invoice_id || '|' || invoice_line, 'NOT_INVOICED')
         as invoice_key,
       coalesce(source_system || '|' || payment_id, 'NOT_PAID') as payment_key,
       source_system, order_id, order_line, customer_id, customer_name, order_date,
       invoice_date, due_date, payment_date, clearing_date, order_amount_lcl,
       invoice_amount_lcl, payment_amount_lcl,
       (order_amount_lcl - coalesce(invoice_amount_lcl, 0))::decimal(19,2) as unbilled_amount,
       case when invoice_id is null then 0::decimal(19,2)
            else (invoice_amount_lcl - coalesce(payment_amount_lcl, 0))::decimal(19,2) end
         as outstanding_amount,
       date_diff('day', order_date, invoice_date)::int as days_order_to_invoice,
       date_diff('day', invoice_date, payment_date)::int as days_invoice_to_payment,
       date_diff('day', order_date, payment_date)::int as days_order_to_cash,
       date_diff('day', due_date, coalesce(payment_date, date '2024-12-31'))::int as days_past_due,
       case when invoice_id is null then 'NOT_INVOICED' when payment_id is null then 'NOT_PAID'
            when clearing_date is not null then 'CLOSED' else 'OPEN' end as reconciliation_status,
       case when payment_date is not null and payment_date <= due_date then 'ON_TIME'
            when payment_date is not null and payment_date > due_date then 'LATE'
            when payment_date is null and date '2024-12-31' > due_date then 'OVERDUE'
            else 'CURRENT' end as payment_timing
from j
"""

CUSTOMER_SUMMARY_SQL = f"""
with r as ({RECON_SQL}),
g as (
  select customer_id, source_system,
         count(distinct order_key) as orders,
         count(distinct case when invoice_key <> 'NOT_INVOICED' then invoice_key end) as invoices,
         count(distinct case when payment_key <> 'NOT_PAID' then payment_key end) as payments,
         sum(order_amount_lcl)::decimal(38,2) as total_order_amount,
         sum(invoice_amount_lcl)::decimal(38,2) as total_invoiced,
         sum(payment_amount_lcl)::decimal(38,2) as total_paid,
         sum(outstanding_amount)::decimal(38,2) as total_outstanding,
         avg(days_order_to_cash) as avg_dso, median(days_order_to_cash)::double as median_dso,
         max(days_order_to_cash) as max_dso,
         count(*) filter (where payment_timing = 'ON_TIME') as on_time_count,
         count(*) filter (where payment_timing = 'LATE') as late_count,
         count(*) filter (where payment_timing = 'OVERDUE') as overdue_count,
         min(order_date) as first_order_date, max(order_date) as last_order_date
  from r group by all
)
select *, round(100.0 * invoices / nullif(orders, 0), 2) as billing_rate,
       round(100.0 * payments / nullif(invoices, 0), 2) as collection_rate,
       round(100.0 * on_time_count / nullif(payments, 0), 2) as on_time_rate,
       case when avg_dso <= 30 then 'EXCELLENT' when avg_dso <= 60 then 'GOOD'
            when avg_dso <= 90 then 'FAIR' else 'POOR' end as payment_rating
from g
"""

PERIOD_SUMMARY_SQL = f"""
with r as ({RECON_SQL})
select date_trunc('month', order_date)::date as order_month, source_system,
       count(distinct order_key) as orders,
       count(distinct case when invoice_key <> 'NOT_INVOICED' then invoice_key end) as invoices,
       count(distinct case when payment_key <> 'NOT_PAID' then payment_key end) as payments,
       sum(order_amount_lcl)::decimal(38,2) as total_order_amount,
       sum(invoice_amount_lcl)::decimal(38,2) as total_invoiced,
       sum(payment_amount_lcl)::decimal(38,2) as total_paid,
       sum(outstanding_amount)::decimal(38,2) as total_outstanding,
       avg(days_order_to_invoice) as avg_days_to_invoice,
       avg(days_invoice_to_payment) as avg_days_to_pay, avg(days_order_to_cash) as avg_dso,
       quantile_cont(days_order_to_cash, 0.5) as p50_dso,
       quantile_cont(days_order_to_cash, 0.9) as p90_dso,
       round(100.0 * count(distinct case when invoice_key <> 'NOT_INVOICED' then invoice_key end)
             / nullif(count(distinct order_key), 0), 2) as billing_rate,
       round(100.0 * count(distinct case when payment_key <> 'NOT_PAID' then payment_key end)
             / nullif(count(distinct case when invoice_key <> 'NOT_INVOICED' then invoice_key end), 0), 2)
         as collection_rate,
       round(100.0 * count(*) filter (where payment_timing = 'ON_TIME')
             / nullif(count(distinct case when payment_key <> 'NOT_PAID' then payment_key end), 0), 2)
         as on_time_rate
from r group by all
"""

LIFECYCLE_EVENTS_SQL = """
with o as (
  select * from (select *, row_number() over (partition by source_system, order_id, order_line
                                              order by changed_date asc nulls first) rn
                 from sales_orders) where rn = 1
),
ev as (
  select 'ORDER_CREATED' as event_type, source_system, order_id as entity_id,
         order_line as entity_line, order_date as event_date, order_amount_lcl as amount,
         currency_code, customer_id from o
  union all
  select distinct 'INVOICE_CREATED', source_system, invoice_id, invoice_line, invoice_date,
         invoice_amount_lcl, currency_code, null from invoices
  union all
  select distinct 'PAYMENT_RECEIVED', source_system, payment_id, coalesce(invoice_line, 0),
         payment_date, payment_amount_lcl, currency_code, null from payments
)
select md5(concat_ws('|', coalesce(source_system, ''), coalesce(event_type, ''),
                     coalesce(entity_id, ''), coalesce(entity_line::varchar, ''))) as event_id,
       * from ev
"""

CURRENT_STATE_SQL = """
with d as (select distinct * from sales_orders),
r as (select *, row_number() over (partition by source_system, order_id, order_line
                                   order by changed_date desc nulls last) rn,
             count(*) over (partition by source_system, order_id, order_line) versions,
             min(created_date) over (partition by source_system, order_id, order_line) fc
      from d)
select source_system, order_id, order_line, customer_id, order_date, order_status,
       order_amount_lcl, order_amount_usd, changed_date, fc as first_created_date, versions
from r where rn = 1
"""

BUSINESS_KPIS_SQL = f"""
with r as ({RECON_SQL}),
g as (select count(distinct order_key) as orders,
             count(distinct case when invoice_key <> 'NOT_INVOICED' then invoice_key end) as invoices,
             count(distinct case when payment_key <> 'NOT_PAID' then payment_key end) as payments,
             count(distinct customer_id) as customers,
             sum(order_amount_lcl)::decimal(38,2) as total_order_amount,
             sum(outstanding_amount)::decimal(38,2) as total_outstanding,
             avg(days_order_to_cash) as avg_dso,
             quantile_cont(days_order_to_cash, 0.5) as median_dso,
             quantile_cont(days_order_to_cash, 0.9) as p90_dso,
             max(days_order_to_cash) as max_dso,
             count(*) filter (where payment_timing = 'ON_TIME') as on_time
      from r)
select orders, invoices, payments, customers, total_order_amount, total_outstanding, avg_dso,
       median_dso, p90_dso, max_dso,
       round(100.0 * invoices / nullif(orders, 0), 1) as billing_rate,
       round(100.0 * payments / nullif(invoices, 0), 1) as collection_rate,
       round(100.0 * on_time / nullif(payments, 0), 1) as on_time_rate
from g
"""

STATUS_BREAKDOWN_SQL = f"""
with r as ({RECON_SQL}),
g as (select source_system, reconciliation_status, payment_timing, count(*) as row_count,
             sum(order_amount_lcl)::decimal(38,2) as total_order_amount,
             sum(invoice_amount_lcl)::decimal(38,2) as total_invoiced,
             sum(payment_amount_lcl)::decimal(38,2) as total_paid,
             sum(outstanding_amount)::decimal(38,2) as total_outstanding
      from r group by all)
select source_system, reconciliation_status, payment_timing, row_count,
       round(100.0 * row_count / sum(row_count) over (partition by source_system), 2) as share_pct,
       total_order_amount, total_invoiced, total_paid, total_outstanding
from g
"""

TOP_EXPOSURES_SQL = f"""
with r as ({RECON_SQL}),
g as (select customer_id, source_system, count(distinct order_key) as open_orders,
             sum(outstanding_amount)::decimal(38,2) as total_outstanding,
             round(avg(days_past_due), 1) as avg_days_past_due,
             max(days_past_due) as max_days_past_due
      from r where reconciliation_status in ('NOT_PAID', 'OPEN') and outstanding_amount > 0
      group by all),
k as (select *, row_number() over (order by total_outstanding desc, customer_id asc nulls last,
                                            source_system asc nulls last) as rank from g)
select rank::int as rank, customer_id, source_system, open_orders, total_outstanding,
       avg_days_past_due, max_days_past_due,
       case when max_days_past_due > 90 then 'High Risk' when max_days_past_due > 60 then 'Medium Risk'
            when max_days_past_due > 30 then 'Low Risk' else 'Current' end as risk_status
from k where rank <= 15
"""

COLLECTION_PERFORMANCE_SQL = f"""
with r as ({RECON_SQL}),
g as (select source_system, payment_timing, count(distinct payment_key) as payments,
             sum(payment_amount_lcl)::decimal(38,2) as total_paid,
             round(avg(days_invoice_to_payment), 1) as avg_days_to_pay,
             round(avg(days_past_due), 1) as avg_days_past_due
      from r where payment_key <> 'NOT_PAID' group by all),
t as (select source_system, count(distinct payment_key) as n from r
      where payment_key <> 'NOT_PAID' group by all)
select g.source_system, payment_timing, payments, total_paid, avg_days_to_pay, avg_days_past_due,
       round(100.0 * payments / t.n, 2) as share_pct
from g join t on g.source_system = t.source_system
"""

UNINVOICED_BY_MONTH_SQL = f"""
with r as ({RECON_SQL})
select date_trunc('month', order_date)::date as order_month, source_system,
       count(distinct order_key) as order_lines, count(distinct order_id) as orders,
       sum(unbilled_amount)::decimal(38,2) as unbilled_amount, min(order_date) as oldest_order_date,
       date_diff('day', min(order_date), date '2024-12-31')::int as max_age_days
from r where reconciliation_status = 'NOT_INVOICED' group by all
"""

ENRICHMENT_GAPS_SQL = """
with o as (select distinct * from sales_orders), i as (select distinct * from invoices),
p as (select distinct * from payments),
cm as (select distinct customer_num_sk, source_system from customer_master),
t as (select distinct payment_terms_code, source_system from payment_terms),
g as (
  select o.source_system, 'customer' as lookup, count(*) as total_rows,
         count(*) filter (where cm.customer_num_sk is null) as failed_rows
  from o left join cm on o.customer_id = cm.customer_num_sk and o.source_system = cm.source_system
  group by 1, 2
  union all
  select i.source_system, 'terms', count(*), count(*) filter (where t.payment_terms_code is null)
  from i left join t on i.payment_terms_code = t.payment_terms_code
                    and i.source_system = t.source_system
  group by 1, 2
  union all
  select source_system, 'bank', count(*), count(*) filter (where bank_account_id is null)
  from p group by 1, 2)
select source_system, lookup, total_rows, failed_rows,
       round(100.0 * failed_rows / total_rows, 2) as failed_pct
from g
"""

CYCLE_ANALYSIS_SQL = f"""
with r as ({RECON_SQL})
select order_key, invoice_key, payment_key, source_system, customer_id, days_order_to_invoice,
       days_invoice_to_payment, days_order_to_cash, days_past_due,
       case when days_order_to_cash <= 30 then 'EXCELLENT' when days_order_to_cash <= 60 then 'GOOD'
            when days_order_to_cash <= 90 then 'FAIR' else 'POOR' end as cycle_rating,
       case when days_past_due <= 0 then 'CURRENT' when days_past_due <= 30 then 'DELINQUENT_1_30'
            when days_past_due <= 60 then 'DELINQUENT_31_60'
            when days_past_due <= 90 then 'DELINQUENT_61_90' else 'DELINQUENT_90_PLUS' end
         as delinquency
from r where reconciliation_status = 'CLOSED'
"""

EVENT_ANALYTICS_SQL = f"""
with e as ({LIFECYCLE_EVENTS_SQL})
select event_type, source_system, count(*) as events, count(distinct entity_id) as entities,
       count(distinct customer_id) as customers, sum(amount)::decimal(38,2) as total_amount,
       min(event_date) as first_event_date, max(event_date) as last_event_date,
       count(distinct event_date) as active_days,
       round(count(*)::double / count(distinct event_date), 2) as events_per_day
from e group by all
"""

COMPLETENESS_SCORE_SQL = f"""
with r as ({RECON_SQL}),
g as (select count(*) as total_rows,
             100.0 * count(*) filter (where invoice_key <> 'NOT_INVOICED') / count(*) as inv,
             100.0 * count(*) filter (where payment_key <> 'NOT_PAID') / count(*) as pay,
             100.0 * count(*) filter (where customer_name is not null) / count(*) as cust,
             100.0 * count(*) filter (where days_order_to_cash is not null) / count(*) as dso
      from r)
select total_rows, round(inv, 1) as invoice_rate_pct, round(pay, 1) as payment_rate_pct,
       round(cust, 1) as customer_enrichment_pct, round(dso, 1) as dso_calculation_pct,
       round(0.4 * cust + 0.3 * inv + 0.2 * pay + 0.1 * dso, 1) as completeness_score,
       case when cust >= 95 then 'Excellent' when cust >= 90 then 'Good' when cust >= 80 then 'Fair'
            else 'Poor' end as quality_grade
from g
"""

RECONCILIATION_METRICS_SQL = f"""
with r as ({RECON_SQL})
select source_system, sum(order_amount_lcl)::decimal(38,2) as total_revenue,
       avg(order_amount_lcl)::double as avg_order_value, count(distinct order_key) as order_count,
       count(distinct invoice_key) as invoice_count, count(distinct payment_key) as payment_count,
       count(distinct customer_id) as customer_count,
       sum(outstanding_amount)::decimal(38,2) as total_outstanding,
       sum(unbilled_amount)::decimal(38,2) as total_unbilled, avg(days_order_to_cash) as avg_dso,
       median(days_order_to_cash)::double as median_dso,
       avg(days_order_to_invoice) as avg_days_to_invoice,
       avg(days_invoice_to_payment) as avg_days_to_pay, count(*) as row_count
from r group by all
"""

AGING_DISTRIBUTION_SQL = f"""
with r as ({RECON_SQL}),
b as (select *, case when days_past_due <= 0 then '1. Current' when days_past_due <= 30 then '2. 1-30 Days'
                     when days_past_due <= 60 then '3. 31-60 Days'
                     when days_past_due <= 90 then '4. 61-90 Days' else '5. 90+ Days' end as aging_bucket
      from r where invoice_key <> 'NOT_INVOICED' and reconciliation_status in ('NOT_PAID', 'OPEN'))
select aging_bucket, count(*) as invoice_count, sum(outstanding_amount)::decimal(38,2) as total_outstanding,
       round(avg(outstanding_amount::decimal(38,6)), 2)::decimal(38,2) as avg_outstanding
from b group by all
"""
