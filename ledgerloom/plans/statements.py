"""What clients are told about their portfolios: monthly statements, and values revised after publication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ..operators.maintenance import TableVersions
from ..session import fresh_location
from ..sources.tables import Sources
from .portfolio import HOLDINGS_VALUATION_SQL, POSITION_KEY, classify_transactions, value_holdings

MONEY = "decimal(38,2)"


def monthly_statements(holdings: DataFrame, nav: DataFrame, fx: DataFrame, accounts: DataFrame,
                       transactions: DataFrame) -> DataFrame:
    """Opening and closing value per client and month, and the flows, income and fees between them.

    Only positions of each month's last holding date are valued.  A month without holdings repeats the value of
    the month before.
    """
    owners = accounts.select("account_id", "client_id").distinct()
    month = F.trunc("holding_date", "month").alias("statement_month")
    dates = holdings.groupBy(month).agg(F.max("holding_date").alias("holding_date"))  # one row per month
    closing = (value_holdings(holdings.join(F.broadcast(dates), "holding_date", "left_semi"), nav, fx)
               .join(owners, "account_id").groupBy("client_id", month)
               .agg(F.sum("market_value_eur").alias("value")))
    amount, category = F.col("net_amount_eur"), F.col("flow_category")
    flows = (classify_transactions(transactions, fx).join(owners, "account_id")
             .groupBy("client_id", F.trunc("transaction_date", "month").alias("statement_month"))
             .agg(F.sum("flow_amount_eur").alias("net_flows"), F.sum(F.when(category == "INCOME", amount)).alias("dividends"),
                  F.sum(F.when(category == "COST", F.abs(amount))).alias("fees")))
    span = dates.agg(F.min("statement_month").alias("first"), F.max("statement_month").alias("last"))
    months = (span.filter("first is not null")
              .select(F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("statement_month"))
              .join(dates, "statement_month", "left"))
    so_far = W.partitionBy("client_id").orderBy("statement_month")  # one row per month
    own = F.when(F.col("holding_date").isNotNull(), F.coalesce("value", F.lit(0)))
    known = (accounts.select("client_id").distinct().crossJoin(F.broadcast(months))
             .join(closing, ["client_id", "statement_month"], "left")
             .join(flows, ["client_id", "statement_month"], "left")
             .withColumn("closing_value", F.last(own, ignorenulls=True).over(so_far).cast(MONEY))
             .withColumn("opening_value", F.lag("closing_value").over(so_far)))
    flow, income, fees = (F.coalesce(c, F.lit(0)).cast(MONEY) for c in ("net_flows", "dividends", "fees"))
    return known.select("client_id", "statement_month", "opening_value", flow.alias("net_flows"),
                        (F.col("closing_value") - F.col("opening_value") - flow).cast(MONEY).alias("investment_result"),
                        "closing_value", income.alias("dividends"), fees.alias("fees"))


def known_by_midnight(rows: DataFrame, day: str) -> DataFrame:
    """Rows that were there when their day ended; those without a creation time count as there."""
    created = F.col("created_ts")
    return rows.filter(created.isNull() | (created < F.date_add(day, 1).cast("timestamp_ntz")))


def publish(table: TableVersions, holdings: DataFrame, nav: DataFrame, fx: DataFrame) -> None:
    """Store each day's positions as valued at its end; days that are stored already never change."""
    valued = value_holdings(known_by_midnight(holdings, "holding_date"), known_by_midnight(nav, "price_date"),
                            known_by_midnight(fx, "rate_date"))
    stored = table.read()
    if stored is not None:
        valued = valued.join(stored.select("holding_date").distinct(), "holding_date", "left_anti")
    table.append(valued.select(*POSITION_KEY, "nav_per_unit", "market_value_eur"))


def revisions(published: DataFrame, final: DataFrame) -> DataFrame:
    """Accounts and days whose value or positions changed after publication."""
    before = published.select(*POSITION_KEY, F.struct("nav_per_unit", "market_value_eur").alias("was"))
    both = F.col("was").isNotNull() & F.col("now").isNotNull()
    repriced = both & ~F.col("was.nav_per_unit").eqNullSafe(F.col("now.nav_per_unit"))
    return (final.select(*POSITION_KEY, F.struct("nav_per_unit", "market_value_eur").alias("now"))
            .join(before, POSITION_KEY, "full").groupBy("holding_date", "account_id")
            .agg(F.coalesce(F.sum("was.market_value_eur"), F.lit(0)).cast(MONEY).alias("published_aum"),
                 F.coalesce(F.sum("now.market_value_eur"), F.lit(0)).cast(MONEY).alias("final_aum"),
                 F.count_if(F.col("was").isNull()).alias("late_positions"), F.count_if(repriced).alias("repriced_positions"))
            .withColumn("revision", (F.col("final_aum") - F.col("published_aum")).cast(MONEY))
            .filter("late_positions > 0 or repriced_positions > 0 or revision != 0")
            .select("holding_date", "account_id", "published_aum", "final_aum", "revision", "late_positions",
                    "repriced_positions"))


def client_monthly_statement(spark: SparkSession, root: str) -> DataFrame:
    """Statements of all clients and months."""
    src = Sources(spark, root)
    return monthly_statements(*(src.raw(t) for t in ("holdings", "nav_prices", "fx_rates", "fund_accounts",
                                                     "fund_transactions")))


def aum_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Publish every day's values into new storage and compare them with what is known now."""
    tables = [Sources(spark, root).raw(t) for t in ("holdings", "nav_prices", "fx_rates")]
    published = TableVersions(spark, fresh_location(spark, "published-aum"))
    publish(published, *tables)
    return revisions(published.read(), value_holdings(*tables))


CLIENT_MONTHLY_STATEMENT_SQL = f"""
with valued as ({HOLDINGS_VALUATION_SQL}),
months as (
    select cast(unnest(generate_series(date_trunc('month', min(holding_date)), date_trunc('month', max(holding_date)),
                                       interval 1 month)) as date) as month from holdings),
dated as (select month, (select max(holding_date) from holdings where holding_date <= last_day(month)) as day from months),
closed as (
    select c.client_id, month, coalesce(sum(v.market_value_eur), 0) as closing_value
    from (select distinct client_id from fund_accounts) c cross join dated
    left join (select v.*, a.client_id from valued v join fund_accounts a using (account_id)) v
    on v.client_id = c.client_id and v.holding_date = day
    group by all),
latest as (select * from fund_transactions qualify row_number() over (
    partition by transaction_id order by updated_ts desc nulls last) = 1),
booked as (
    select a.client_id, cast(date_trunc('month', transaction_date) as date) as month, upper(trim(transaction_type)) as type,
           round(net_amount * case when t.currency = 'EUR' then 1 else coalesce(exchange_rate, 1) end, 2) as eur
    from latest t join fund_accounts a using (account_id)
    left join (select distinct from_currency, rate_date, exchange_rate from fx_rates where to_currency = 'EUR') f
    on f.from_currency = t.currency and f.rate_date = t.transaction_date),
flows as (
    select client_id, month,
           sum(case when type in ('BUY', 'TRANSFER_IN') then abs(eur) when type in ('SELL', 'TRANSFER_OUT') then -abs(eur) end)
               as net_flows,
           sum(eur) filter (where type = 'DIVIDEND') as dividends, sum(abs(eur)) filter (where type = 'FEE') as fees
    from booked group by all),
opened as (select *, lag(closing_value) over (partition by client_id order by month) as opening_value from closed)
select client_id, month as statement_month, opening_value, coalesce(net_flows, 0) as net_flows,
       closing_value - opening_value - coalesce(net_flows, 0) as investment_result, closing_value,
       coalesce(dividends, 0) as dividends, coalesce(fees, 0) as fees
from opened left join flows using (client_id, month)
"""


def _by_midnight_sql(valuation: str) -> str:
    for table, day in (("holdings", "holding_date"), ("nav_prices", "price_date"), ("fx_rates", "rate_date")):
        known = f"select * from {table} where created_ts is null or created_ts < {day} + 1"
        valuation = valuation.replace(f"from {table}", f"from ({known}) {table}")
    return valuation


AUM_REVISIONS_SQL = f"""
with final as ({HOLDINGS_VALUATION_SQL}), published as ({_by_midnight_sql(HOLDINGS_VALUATION_SQL)}),
compared as (
    select f.holding_date, f.account_id, coalesce(sum(p.market_value_eur), 0) as published_aum,
           sum(f.market_value_eur) as final_aum, count(*) filter (where p.fund_id is null) as late_positions,
           count(*) filter (where p.fund_id is not null and f.nav_per_unit is distinct from p.nav_per_unit)
               as repriced_positions
    from final f left join published p using (holding_date, account_id, fund_id) group by all)
select holding_date, account_id, published_aum, final_aum, final_aum - published_aum as revision, late_positions,
       repriced_positions
from compared where late_positions > 0 or repriced_positions > 0 or final_aum <> published_aum
"""
