"""Named metrics over named dimensions: a small semantic layer.

A ``SemanticView`` names aggregate expressions (metrics) and grouping
expressions (dimensions) over one table, with synonyms for both.
``query_metrics`` resolves the requested names and runs one
``groupBy().agg()``, so any combination of metrics costs one aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import count_if
from ..sources.tables import Sources
from .order_to_cash import NOT_INVOICED, NOT_PAID, RECON_SQL, recon_from_sources
from .receivables import current_customers


@dataclass(frozen=True)
class SemanticView:
    name: str
    dimensions: dict[str, Column]
    metrics: dict[str, Column]
    synonyms: dict[str, str] = field(default_factory=dict)

    def resolve(self, name: str) -> str:
        key = name.strip().lower()
        key = self.synonyms.get(key, key)
        if key not in self.metrics and key not in self.dimensions:
            raise KeyError(f"{self.name}: unknown metric or dimension {name!r}")
        return key


def query_metrics(df: DataFrame, view: SemanticView, metrics: Sequence[str],
                  dimensions: Sequence[str] = (), where: Column | None = None) -> DataFrame:
    """Aggregate the named metrics by the named dimensions of ``view``."""
    src = df.filter(where) if where is not None else df
    dims = [view.resolve(d) for d in dimensions]
    mets = [view.resolve(m) for m in metrics]
    g = src.groupBy(*[view.dimensions[d].alias(d) for d in dims]) if dims else src.groupBy()
    return g.agg(*[view.metrics[m].alias(m) for m in mets])


def query_cube(df: DataFrame, view: SemanticView, metrics: Sequence[str], dimensions: Sequence[str]) -> DataFrame:
    """The named metrics for every subset of the named dimensions, from one pass over the rows.

    ``grouped_by`` names the subset, joined by commas and empty for the grand total.  Dimensions outside it
    are NULL; inside it, NULL is a value like any other.
    """
    dims = [view.resolve(d) for d in dimensions]
    named = df.withColumns({f"__{d}": view.dimensions[d] for d in dims})
    subset = F.concat_ws(",", *(F.when(F.grouping(f"__{d}") == 0, d) for d in dims))
    out = named.cube(*(f"__{d}" for d in dims)).agg(
        subset.alias("grouped_by"), *(view.metrics[m].alias(m) for m in map(view.resolve, metrics)))
    return out.select("grouped_by", *(F.col(f"__{d}").alias(d) for d in dims), *map(view.resolve, metrics))


def portfolio_view() -> SemanticView:
    """Measures of the reconciliation mart by what its customers are."""
    return SemanticView(
        name="portfolio",
        dimensions={d: F.col(d) for d in ("customer_country", "customer_type", "reconciliation_status")},
        metrics={"order_amount": F.sum("order_amount_lcl").cast("decimal(38,2)"),
                 "outstanding_amount": F.sum("outstanding_amount").cast("decimal(38,2)"),
                 "avg_days_order_to_cash": F.avg("days_order_to_cash"), "row_count": F.count(F.lit(1))},
        synonyms={"revenue": "order_amount", "sales": "order_amount", "receivables": "outstanding_amount",
                  "ar": "outstanding_amount", "dso": "avg_days_order_to_cash", "country": "customer_country",
                  "type": "customer_type", "status": "reconciliation_status", "rows": "row_count"})


def o2c_metric_cube(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, receivables and days to cash by country, customer type and status, with all subtotals."""
    customers = current_customers(Sources(spark, root).raw("customer_master"),
                                  cols=["customer_country", "customer_type"])
    rows = recon_from_sources(spark, root).join(
        customers.select(F.col("customer_num_sk").alias("customer_id"), "source_system", "customer_country",
                         "customer_type"), ["customer_id", "source_system"], "left")
    return query_cube(rows, portfolio_view(), ["revenue", "receivables", "DSO", "rows"],
                      ["country", "type", "status"])


METRIC_CUBE_SQL = f"""
with recon as ({RECON_SQL}),
latest as (select * from customer_master qualify row_number() over (
  partition by customer_num_sk, source_system order by update_ts desc) = 1),
rows as (select r.*, c.customer_country, c.customer_type from recon r left join latest c
  on c.customer_num_sk = r.customer_id and c.source_system = r.source_system)
select concat_ws(',', case when grouping(customer_country) = 0 then 'customer_country' end,
                 case when grouping(customer_type) = 0 then 'customer_type' end,
                 case when grouping(reconciliation_status) = 0 then 'reconciliation_status' end) as grouped_by,
       customer_country, customer_type, reconciliation_status, sum(order_amount_lcl) as order_amount,
       sum(outstanding_amount) as outstanding_amount, avg(days_order_to_cash) as avg_days_order_to_cash,
       count(*) as row_count
from rows group by cube (customer_country, customer_type, reconciliation_status)
"""


def reconciliation_view() -> SemanticView:
    """Measures of the order-to-cash reconciliation mart."""
    return SemanticView(
        name="reconciliation",
        dimensions={"source_system": F.col("source_system"), "customer_id": F.col("customer_id"),
                    "order_month": F.trunc("order_date", "month"),
                    "reconciliation_status": F.col("reconciliation_status"),
                    "payment_timing": F.col("payment_timing")},
        metrics={
            "total_revenue": F.sum("order_amount_lcl").cast("decimal(38,2)"),
            "avg_order_value": F.avg("order_amount_lcl").cast("double"),
            # distinct counts of this view include the sentinel keys
            "order_count": F.count_distinct("order_key"),
            "invoice_count": F.count_distinct("invoice_key"),
            "payment_count": F.count_distinct("payment_key"),
            "customer_count": F.count_distinct("customer_id"),
            "total_outstanding": F.sum("outstanding_amount").cast("decimal(38,2)"),
            "total_unbilled": F.sum("unbilled_amount").cast("decimal(38,2)"),
            "avg_dso": F.avg(F.col("days_order_to_cash")),
            "median_dso": F.median(F.col("days_order_to_cash")).cast("double"),
            "avg_days_to_invoice": F.avg(F.col("days_order_to_invoice")),
            "avg_days_to_pay": F.avg(F.col("days_invoice_to_payment")),
            "row_count": F.count(F.lit(1)),
            "invoiced_orders": F.count_distinct(F.when(F.col("invoice_key") != NOT_INVOICED,
                                                       F.col("order_key"))),
            "paid_invoices": F.count_distinct(F.when(F.col("payment_key") != NOT_PAID,
                                                     F.col("invoice_key"))),
        },
        synonyms={"revenue": "total_revenue", "sales": "total_revenue", "aov": "avg_order_value",
                  "orders": "order_count", "ar": "total_outstanding", "open_ar": "total_outstanding",
                  "dso": "avg_dso", "system": "source_system", "month": "order_month",
                  "status": "reconciliation_status", "customer": "customer_id"})


def customer_view() -> SemanticView:
    """Measures of the per-customer order-to-cash summary."""
    return SemanticView(
        name="customer",
        dimensions={"source_system": F.col("source_system"),
                    "payment_rating": F.col("payment_rating")},
        metrics={
            "customers": F.count(F.lit(1)),
            "total_ltv": F.sum("total_order_amount").cast("decimal(38,2)"),
            "avg_ltv": F.avg("total_order_amount").cast("double"),
            "median_ltv": F.median("total_order_amount").cast("double"),
            "total_ar": F.sum("total_outstanding").cast("decimal(38,2)"),
            "avg_ar": F.avg("total_outstanding").cast("double"),
            "avg_dso": F.avg("avg_dso"),
            "median_dso": F.median("avg_dso").cast("double"),
            "high_value": count_if(F.col("total_order_amount") > 100000),
            "at_risk": count_if(F.col("avg_dso") > 60),
            "high_risk": count_if(F.col("avg_dso") > 90),
            "high_value_at_risk": count_if((F.col("total_order_amount") > 100000)
                                           & (F.col("avg_dso") > 60)),
            "with_ar": count_if(F.col("total_outstanding") > 0),
            "excellent_payers": count_if(F.col("payment_rating") == "EXCELLENT"),
            "poor_payers": count_if(F.col("payment_rating") == "POOR"),
        },
        synonyms={"lifetime_value": "total_ltv", "ltv": "total_ltv", "receivables": "total_ar",
                  "system": "source_system", "rating": "payment_rating"})
