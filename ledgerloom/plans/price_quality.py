"""What missing exchange rates and corrected fund prices do to the value of positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ..sources.tables import Sources
from .portfolio import (HOLDINGS_VALUATION_SQL, POSITION_KEY, REPORTING_CCY, exact_value, rates_into, value_holdings,
                        with_fx)


def rate_gaps(holdings: DataFrame, nav: DataFrame, fx: DataFrame) -> DataFrame:
    """Business days without a rate into the reporting currency, and the positions valued at rate 1 for it.

    The calendar runs from the first to the last day with any rate; days with positions are added to it.
    """
    rates = rates_into(fx).select(F.col("__ccy").alias("currency"), F.col("__rd").alias("gap_date"))
    used = holdings.select("currency", F.col("holding_date").alias("gap_date")).distinct()
    currencies = rates.select("currency").union(used.select("currency")).filter(F.col("currency") != REPORTING_CCY)
    span = rates.agg(F.min("gap_date").alias("first"), F.max("gap_date").alias("last"))
    # the calendar is one row, so each currency gets its days without a shuffle
    days = (currencies.distinct().crossJoin(F.broadcast(span))
            .select("currency", F.explode(F.sequence("first", "last")).alias("gap_date"))
            .filter(F.weekday("gap_date") < 5))
    known = rates.withColumn("rate_date", F.col("gap_date"))
    listed = (days.unionByName(used).unionByName(rates).distinct().filter(F.col("currency") != REPORTING_CCY)
              .join(known, ["currency", "gap_date"], "left"))
    earlier = W.partitionBy("currency").orderBy("gap_date")  # one row per day
    gaps = (listed.withColumn("previous_rate_date", F.max("rate_date").over(earlier))
            .filter(F.col("rate_date").isNull()))
    guessed = (value_holdings(holdings, nav, fx).filter("missing_rate")
               .groupBy("currency", F.col("holding_date").alias("gap_date"))
               .agg(F.count(F.lit(1)).alias("positions"), F.sum("market_value_eur").alias("value")))
    return (gaps.join(guessed, ["currency", "gap_date"], "left")
            .select("currency", "gap_date", F.coalesce("positions", F.lit(0)).alias("positions"),
                    F.coalesce("value", F.lit(0)).cast("decimal(38,2)").alias("fallback_value_eur"),
                    "previous_rate_date"))


def restatement_impact(holdings: DataFrame, nav: DataFrame, fx: DataFrame) -> DataFrame:
    """Fund prices delivered more than once, and what the last one changed in the value of that day's positions."""
    delivery = F.struct("created_ts", "nav_per_unit")  # a price without a delivery time counts as the earliest
    prices = (nav.groupBy("fund_id", "price_date")
              .agg(F.min(delivery)["nav_per_unit"].alias("first_nav"), F.max(delivery)["nav_per_unit"].alias("final_nav"),
                   (F.count(F.lit(1)) - 1).alias("restatements"))
              .filter("restatements > 0"))
    held = (holdings.dropDuplicates(POSITION_KEY).withColumn("price_date", F.col("holding_date"))
            .join(prices, ["fund_id", "price_date"]))
    change = (exact_value(F.col("quantity"), F.col("final_nav"), F.col("fx_rate"))
              - exact_value(F.col("quantity"), F.col("first_nav"), F.col("fx_rate")))
    changes = (with_fx(held, "currency", "price_date", fx).groupBy("fund_id", "price_date")
               .agg(F.count(F.lit(1)).alias("positions"), F.sum(change).alias("change")))
    return (prices.join(changes, ["fund_id", "price_date"], "left")
            .select("fund_id", "price_date", "first_nav", "final_nav", "restatements",
                    F.coalesce("positions", F.lit(0)).alias("positions"),
                    F.coalesce("change", F.lit(0)).cast("decimal(38,2)").alias("value_change_eur")))


def fx_rate_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Rates to ask the provider for, with the positions that wait for them."""
    src = Sources(spark, root)
    return rate_gaps(src.raw("holdings"), src.raw("nav_prices"), src.raw("fx_rates"))


def nav_restatement_impact(spark: SparkSession, root: str) -> DataFrame:
    """Which price corrections matter enough to reissue client reports."""
    src = Sources(spark, root)
    return restatement_impact(src.raw("holdings"), src.raw("nav_prices"), src.raw("fx_rates"))


FX_RATE_GAPS_SQL = f"""
with valued as ({HOLDINGS_VALUATION_SQL}),
rates as (select distinct from_currency as currency, rate_date from fx_rates where to_currency = 'EUR'),
calendar as (
    select cast(unnest(generate_series(min(rate_date), max(rate_date), interval 1 day)) as date) as day from rates),
wanted as (
    select c.currency, day
    from (select currency from rates union select currency from holdings) c, calendar where isodow(day) <= 5
    union select currency, holding_date from holdings)
select currency, day as gap_date,
       (select count(*) from valued v where v.currency = w.currency and v.holding_date = w.day) as positions,
       coalesce((select sum(market_value_eur) from valued v where v.currency = w.currency and v.holding_date = w.day), 0)
           as fallback_value_eur,
       (select max(rate_date) from rates r where r.currency = w.currency and rate_date < day) as previous_rate_date
from wanted w
where currency <> 'EUR' and not exists (from rates r where r.currency = w.currency and r.rate_date = w.day)
"""

NAV_RESTATEMENT_IMPACT_SQL = """
with ordered as (
    select *, row_number() over (partition by fund_id, price_date order by created_ts nulls first) as n,
           count(*) over (partition by fund_id, price_date) as deliveries
    from nav_prices),
prices as (
    select a.fund_id, a.price_date, a.nav_per_unit as first_nav, b.nav_per_unit as final_nav, a.deliveries
    from ordered a join ordered b using (fund_id, price_date)
    where a.deliveries > 1 and a.n = 1 and b.n = b.deliveries),
held as (
    select distinct h.*, case when h.currency = 'EUR' then 1 else coalesce(f.exchange_rate, 1) end as rate
    from holdings h left join fx_rates f
    on f.from_currency = h.currency and f.to_currency = 'EUR' and f.rate_date = h.holding_date)
select fund_id, price_date, first_nav, final_nav, deliveries - 1 as restatements, count(account_id) as positions,
       coalesce(sum(round(quantity::decimal(38,6) * final_nav::decimal(38,6) * rate::decimal(38,8), 2)
                    - round(quantity::decimal(38,6) * first_nav::decimal(38,6) * rate::decimal(38,8), 2)), 0)
           as value_change_eur
from prices left join (select fund_id, holding_date as price_date, account_id, quantity, rate from held)
using (fund_id, price_date)
group by all
"""
