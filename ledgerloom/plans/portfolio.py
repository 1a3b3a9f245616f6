"""Asset management: valuation at NAV and FX, AUM, flows, performance, clients.

    holdings --distinct--+
    nav_prices --latest delivery per fund-day--+--left (fund, date)--+
    fx_rates --rate into EUR per currency-day----------left (ccy, date)--> valuation
    valuation --+-- fund_accounts --> aum_summary --> time series, overview
    fund_transactions --latest correction--> classification --> cash flows, events

Prices and rates are exact-date lookups joined on equality keys.  No size
hint is given: the planner broadcasts a side whose estimated size is under
``spark.sql.autoBroadcastJoinThreshold`` and adaptive execution re-checks
the measured size at run time, falling back to a sort-merge join when a
price or rate history outgrows the threshold.

Money is decimal throughout.  Quantity x NAV x FX needs 56 digits at the
declared precisions, beyond Spark's 38, so the operands are narrowed to
the widths real values use (value below 10^14, rate below 1000) and the
product keeps all 20 fraction digits before the single half-up rounding.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ..functions.columns import count_if, date_lit, latest_per_key, tiers, round_double
from ..sources.tables import Sources

AS_OF = _dt.date(2024, 12, 31)
REPORTING_CCY = "EUR"

# Transaction type -> flow category.
FLOW_CATEGORIES = {"BUY": "INFLOW", "TRANSFER_IN": "INFLOW", "SELL": "OUTFLOW",
                   "TRANSFER_OUT": "OUTFLOW", "DIVIDEND": "INCOME", "FEE": "COST"}

# Client size tiers: lower bounds of AUM in the reporting currency.
CLIENT_TIERS = ((100_000_000, "TIER_1"), (10_000_000, "TIER_2"), (1_000_000, "TIER_3"))

POSITION_KEY = ["holding_date", "account_id", "fund_id"]


def exact_value(quantity: Column, price: Column, rate: Column) -> Column:
    """round(quantity x price x rate, 2) computed without intermediate rounding.

    The whole and the fractional part of quantity x price are converted apart, since
    the product of all three has more digits than a decimal holds.
    """
    local = quantity.cast("decimal(18,6)") * price.cast("decimal(18,6)")
    whole = F.floor(local)
    rate = rate.cast("decimal(18,8)")
    converted = ((whole.cast("decimal(19,0)") * rate).cast("decimal(24,8)")
                 + (local - whole).cast("decimal(12,12)") * rate)
    return F.round(converted, 2).cast("decimal(18,2)")


def latest_nav(nav: DataFrame) -> DataFrame:
    """One price per fund and day: the latest delivery (restatements win)."""
    return latest_per_key(nav.select("fund_id", "price_date", "created_ts", "nav_per_unit",
                                     "currency"), ["fund_id", "price_date"], ["created_ts"])


def rates_into(fx: DataFrame, ccy: str = REPORTING_CCY) -> DataFrame:
    return (fx.filter(F.col("to_currency") == ccy)
            .dropDuplicates(["from_currency", "to_currency", "rate_date"])
            .select(F.col("from_currency").alias("__ccy"), F.col("rate_date").alias("__rd"),
                    F.col("exchange_rate").alias("__rate")))


def with_fx(df: DataFrame, ccy_col: str, date_col: str, fx: DataFrame,
            ccy: str = REPORTING_CCY) -> DataFrame:
    """Add ``fx_rate`` (1 when absent, for the reporting currency or a NULL currency)
    and ``missing_rate`` (a needed rate that is absent)."""
    r = rates_into(fx, ccy)
    j = df.join(r, (df[ccy_col] == r["__ccy"]) & (df[date_col] == r["__rd"]), "left")
    needs = F.col(ccy_col).isNotNull() & (F.col(ccy_col) != ccy)
    return (j.withColumn("fx_rate", F.when(needs & F.col("__rate").isNotNull(), F.col("__rate"))
                         .otherwise(F.lit(1).cast("decimal(18,8)")).cast("decimal(18,8)"))
            .withColumn("missing_rate", needs & F.col("__rate").isNull())
            .drop("__ccy", "__rd", "__rate"))


def value_holdings(holdings: DataFrame, nav: DataFrame, fx: DataFrame,
                   ccy: str = REPORTING_CCY) -> DataFrame:
    """Value each position from same-day NAV and FX; flag missing prices and rates."""
    pos = holdings.dropDuplicates(POSITION_KEY).select(
        *POSITION_KEY, "currency", "quantity", "cost_price", "market_value_local")
    p = latest_nav(nav).select(F.col("fund_id").alias("__f"), F.col("price_date").alias("__d"),
                               "nav_per_unit")
    j = pos.join(p, (pos["fund_id"] == p["__f"]) & (pos["holding_date"] == p["__d"]), "left")
    j = with_fx(j, "currency", "holding_date", fx, ccy)
    nav_or_0 = F.coalesce(F.col("nav_per_unit"), F.lit(0).cast("decimal(18,6)"))
    return j.select(
        *POSITION_KEY, "currency", "quantity", "nav_per_unit", "fx_rate",
        exact_value(F.col("quantity"), nav_or_0, F.col("fx_rate")).alias("market_value_eur"),
        exact_value(F.col("quantity"), F.col("cost_price"), F.col("fx_rate"))
        .alias("cost_value_eur"),
        F.col("nav_per_unit").isNull().alias("missing_price"), "missing_rate",
        "market_value_local")


VALUATION_COLUMNS = ["holding_date", "account_id", "fund_id", "currency", "quantity",
                     "nav_per_unit", "fx_rate", "market_value_eur", "cost_value_eur",
                     "missing_price", "missing_rate"]


def nav_price_history(nav: DataFrame) -> DataFrame:
    """Clean NAV series with restatement counts and day-on-day change.

    The price table has one row per fund and business day, so the window
    per fund holds one row per price date.
    """
    cur = latest_per_key(nav.select("fund_id", "price_date", "created_ts", "nav_per_unit",
                                    "currency"), ["fund_id", "price_date"], ["created_ts"],
                         {"versions": F.count(F.lit(1))})
    w = W.partitionBy("fund_id").orderBy("price_date")
    prev_nav = F.lag("nav_per_unit").over(w)
    return cur.select(
        "fund_id", "price_date", "nav_per_unit", "currency", "versions",
        (F.col("versions") > 1).alias("restated"),
        F.lag("price_date").over(w).alias("prev_price_date"),
        round_double(100 * (F.try_divide(F.col("nav_per_unit").cast("double"),
                                    prev_nav.cast("double")) - 1), 6).alias("nav_change_pct"))


def flow_category(t: Column) -> Column:
    expr = None
    for k, v in FLOW_CATEGORIES.items():
        expr = F.when(t == k, v) if expr is None else expr.when(t == k, v)
    return expr.otherwise("OTHER")


def classify_transactions(txn: DataFrame, fx: DataFrame, ccy: str = REPORTING_CCY) -> DataFrame:
    """Latest correction of each transaction, categorised, with signed EUR flows."""
    cur = latest_per_key(txn.select("transaction_id", "updated_ts", "transaction_date",
                                    "account_id", "fund_id", "transaction_type", "net_amount",
                                    "currency"), ["transaction_id"], ["updated_ts"])
    cur = with_fx(cur, "currency", "transaction_date", fx, ccy)
    typ = F.upper(F.trim(F.col("transaction_type")))
    eur = F.round(F.col("net_amount") * F.col("fx_rate"), 2).cast("decimal(18,2)")
    c = cur.withColumn("type", typ).withColumn("flow_category", flow_category(typ)) \
        .withColumn("net_amount_eur", eur)
    flow = (F.when(F.col("net_amount").isNull(), F.lit(None))
            .when(F.col("flow_category") == "INFLOW", F.abs("net_amount_eur"))
            .when(F.col("flow_category") == "OUTFLOW", -F.abs("net_amount_eur"))
            .otherwise(F.lit(0)).cast("decimal(18,2)"))
    return c.select("transaction_id", "transaction_date", "account_id", "fund_id", "type",
                    "flow_category", "net_amount", "fx_rate", "net_amount_eur",
                    flow.alias("flow_amount_eur"))


def account_dimension(accounts: DataFrame, as_of=AS_OF) -> DataFrame:
    """Accounts with client attributes, fee percentage and calendar-year age."""
    return accounts.select(
        "account_id", "client_id", F.trim("client_name").alias("client_name"), "client_type",
        "mandate_type", "base_currency", "benchmark_id", "inception_date",
        (F.col("management_fee_bps") / 100).cast("decimal(7,4)").alias("fee_pct"),
        (F.year(date_lit(as_of)) - F.year("inception_date")).cast("int").alias("account_age_years"),
        "is_active")


def aum_summary(valued: DataFrame, accounts: DataFrame) -> DataFrame:
    """AUM per date, account and fund with client and mandate."""
    a = accounts.select("account_id", "client_id", "mandate_type")
    return valued.join(a, "account_id", "left").select(
        *POSITION_KEY, "client_id", "mandate_type", "market_value_eur", "cost_value_eur",
        (F.col("market_value_eur") - F.col("cost_value_eur")).cast("decimal(19,2)")
        .alias("unrealized_pnl"),
        F.lit(1).cast("long").alias("positions"), "nav_per_unit")


def _s38(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,2)")


def cashflow_summary(classified: DataFrame) -> DataFrame:
    """Daily flows per account and fund; NULL amounts skipped in sums but counted."""
    cat = F.col("flow_category")
    return classified.groupBy("transaction_date", "account_id", "fund_id").agg(
        _s38(F.when(cat == "INFLOW", F.col("flow_amount_eur"))).alias("gross_inflow"),
        count_if(cat == "INFLOW").alias("inflow_count"),
        _s38(F.when(cat == "OUTFLOW", F.abs("flow_amount_eur"))).alias("gross_outflow"),
        count_if(cat == "OUTFLOW").alias("outflow_count"),
        _s38(F.when(cat == "INCOME", F.col("net_amount_eur"))).alias("dividends"),
        _s38(F.when(cat == "COST", F.abs("net_amount_eur"))).alias("fees"),
        F.count_distinct("transaction_id").alias("transactions"),
    ).select("transaction_date", "account_id", "fund_id", "gross_inflow", "inflow_count",
             "gross_outflow", "outflow_count",
             (F.col("gross_inflow") - F.col("gross_outflow")).cast("decimal(38,2)")
             .alias("net_flow"), "dividends", "fees", "transactions")


def account_performance(valued: DataFrame, classified: DataFrame) -> DataFrame:
    """Per account: opening/closing/average AUM, P&L, simple return, flows and trades."""
    daily = valued.groupBy("account_id", "holding_date").agg(
        F.sum("market_value_eur").alias("aum"), F.sum("cost_value_eur").alias("cost"))
    acc = daily.groupBy("account_id").agg(
        F.min("holding_date").alias("first_date"), F.max("holding_date").alias("last_date"),
        F.min_by("aum", "holding_date").alias("opening_aum"),
        F.max_by("aum", "holding_date").alias("closing_aum"),
        F.avg(F.col("aum").cast("double")).alias("avg_aum"),
        F.max_by("cost", "holding_date").alias("closing_cost"))
    rng = acc.select("account_id", F.col("first_date").alias("__f"),
                     F.col("last_date").alias("__l"))
    t = classified.join(rng, "account_id", "inner").filter(
        F.col("transaction_date").between(F.col("__f"), F.col("__l")))
    cat = F.col("flow_category")
    flows = t.groupBy("account_id").agg(
        F.sum("flow_amount_eur").alias("net_flows"),
        F.sum(F.when(cat == "INCOME", F.col("net_amount_eur"))).alias("dividends"),
        F.sum(F.when(cat == "COST", F.abs("net_amount_eur"))).alias("fees"),
        count_if(F.col("type").isin("BUY", "SELL")).alias("trades"))
    j = acc.join(flows, "account_id", "left")
    ret = F.when(F.col("opening_aum") > 0, round_double(
        (F.col("closing_aum") - F.col("opening_aum")).cast("double")
        / F.col("opening_aum").cast("double"), 4)).otherwise(F.lit(0.0))
    z = F.lit(0).cast("decimal(38,2)")
    return j.select(
        "account_id", "first_date", "last_date",
        F.datediff("last_date", "first_date").alias("period_days"),
        F.col("opening_aum").cast("decimal(38,2)").alias("opening_aum"),
        F.col("closing_aum").cast("decimal(38,2)").alias("closing_aum"), "avg_aum",
        F.col("closing_cost").cast("decimal(38,2)").alias("closing_cost"),
        (F.col("closing_aum") - F.col("closing_cost")).cast("decimal(38,2)")
        .alias("unrealized_pnl"),
        ret.alias("return_ratio"),
        F.coalesce(F.col("net_flows").cast("decimal(38,2)"), z).alias("net_flows"),
        F.coalesce(F.col("dividends").cast("decimal(38,2)"), z).alias("dividends"),
        F.coalesce(F.col("fees").cast("decimal(38,2)"), z).alias("fees"),
        F.coalesce(F.col("trades"), F.lit(0)).cast("long").alias("trades"))


def holdings_as_of(valued: DataFrame, accounts: DataFrame, as_of=AS_OF) -> DataFrame:
    """All positions of the single latest holding date on or before ``as_of``.

    The snapshot date is a one-row aggregate joined back by broadcast; it is
    never collected to the driver.
    """
    v = valued.filter(F.col("holding_date") <= date_lit(as_of))
    snap = v.agg(F.max("holding_date").alias("snapshot_date"))
    rows = v.join(F.broadcast(snap), v["holding_date"] == snap["snapshot_date"], "inner")
    a = accounts.select("account_id", "client_id", "mandate_type")
    pnl = (F.col("market_value_eur") - F.col("cost_value_eur")).cast("decimal(19,2)")
    pct = F.when(F.col("cost_value_eur") > 0, round_double(
        100 * F.col("pnl").cast("double") / F.col("cost_value_eur").cast("double"), 2)
    ).otherwise(F.lit(0.0))
    return (rows.join(a, "account_id", "left").withColumn("pnl", pnl)
            .select("snapshot_date", "account_id", "fund_id", "client_id", "mandate_type",
                    "quantity", "market_value_eur", "cost_value_eur", "pnl",
                    pct.alias("pnl_pct")))


def aum_time_series(aum: DataFrame) -> DataFrame:
    """Daily AUM per client and mandate with day-on-day change and calendar attributes."""
    g = aum.groupBy("holding_date", "client_id", "mandate_type").agg(
        F.sum("market_value_eur").cast("decimal(38,2)").alias("aum"),
        F.count_distinct("account_id").alias("accounts"))
    w = W.partitionBy("client_id", "mandate_type").orderBy("holding_date")
    prev = F.lag("aum").over(w)
    change = (F.col("aum") - prev).cast("decimal(38,2)")
    d = F.col("holding_date")
    return g.select(
        "holding_date", "client_id", "mandate_type", "aum", "accounts",
        change.alias("aum_change"),
        F.when(prev.isNull() | (prev == 0), F.lit(0.0)).otherwise(
            round_double(100 * change.cast("double") / prev.cast("double"), 4)).alias("aum_change_pct"),
        F.trunc(d, "month").alias("month_start"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        (F.dayofweek(d) - 1).alias("weekday"),
        (d == F.last_day(d)).alias("month_end"))


def client_overview(accounts: DataFrame, aum: DataFrame, cashflows: DataFrame,
                    classified: DataFrame) -> DataFrame:
    """Per client: latest AUM and breadth, flows, trades, return and size tier."""
    latest = aum.agg(F.max("holding_date").alias("latest_date"))
    acct = accounts.select("account_id", "client_id")
    last = (aum.drop("client_id").join(F.broadcast(latest),
                                       aum["holding_date"] == latest["latest_date"], "inner")
            .join(acct, "account_id", "inner")
            .groupBy("client_id").agg(
                F.sum("market_value_eur").alias("__mv"), F.sum("cost_value_eur").alias("__cost"),
                F.count_distinct("account_id").alias("accounts"),
                F.count_distinct("fund_id").alias("funds"),
                F.count_distinct("mandate_type").alias("mandates")))
    flows = (cashflows.join(acct, "account_id", "inner").groupBy("client_id")
             .agg(F.sum("net_flow").alias("__flows")))
    trades = (classified.filter(F.col("type").isin("BUY", "SELL")).join(acct, "account_id", "inner")
              .groupBy("client_id").agg(F.count(F.lit(1)).alias("__trades")))
    clients = accounts.select("client_id").distinct().crossJoin(F.broadcast(latest))
    j = clients.join(last, "client_id", "left").join(flows, "client_id", "left") \
        .join(trades, "client_id", "left")
    aum_v = F.coalesce(F.col("__mv"), F.lit(0)).cast("decimal(38,2)")
    ret = F.when(F.col("__cost") > 0, round_double(
        100 * (F.col("__mv") - F.col("__cost")).cast("double") / F.col("__cost").cast("double"),
        2)).otherwise(F.lit(0.0))
    return j.select(
        "client_id", "latest_date", aum_v.alias("aum"),
        F.coalesce("accounts", F.lit(0)).cast("long").alias("accounts"),
        F.coalesce("funds", F.lit(0)).cast("long").alias("funds"),
        F.coalesce("mandates", F.lit(0)).cast("long").alias("mandates"),
        ret.alias("unrealized_return_pct"),
        F.coalesce(F.col("__flows"), F.lit(0)).cast("decimal(38,2)").alias("net_flows"),
        F.coalesce("__trades", F.lit(0)).cast("long").alias("trades"),
        tiers(aum_v, CLIENT_TIERS, "TIER_4", op=">=").alias("tier"))


def client_events(classified: DataFrame, accounts: DataFrame) -> DataFrame:
    """One activity event per transaction, keyed by a digest of id and type."""
    a = accounts.select("account_id", "client_id")
    j = classified.join(a, "account_id", "left")
    desc = F.concat_ws(" ", F.col("type"), F.lit("of"),
                       F.coalesce(F.col("net_amount_eur").cast("string"), F.lit("unknown")),
                       F.lit("EUR in fund"), F.col("fund_id"), F.lit("for account"),
                       F.col("account_id"))
    return j.select(
        "transaction_id",
        F.md5(F.concat_ws("|", F.col("transaction_id"), F.coalesce("type", F.lit(""))))
        .alias("event_id"),
        F.col("type").alias("event_type"), F.col("transaction_date").alias("event_date"),
        "account_id", "client_id", "fund_id", F.col("net_amount_eur").alias("amount_eur"),
        desc.alias("description"))


def aum_reconciliation(holdings: DataFrame, fx: DataFrame, aum: DataFrame,
                       tolerance_pct: float = 1.0) -> DataFrame:
    """Custody market value against the AUM mart per account and date; list breaks."""
    pos = holdings.dropDuplicates(POSITION_KEY)
    src = (with_fx(pos, "currency", "holding_date", fx)
           .groupBy("holding_date", "account_id")
           .agg(F.sum(F.col("market_value_local") * F.col("fx_rate")).alias("__s")))
    mart = aum.groupBy("holding_date", "account_id").agg(F.sum("market_value_eur").alias("__m"))
    j = src.join(mart, ["holding_date", "account_id"], "full")
    s = F.coalesce(F.col("__s"), F.lit(0)).cast("double")
    m = F.coalesce(F.col("__m"), F.lit(0)).cast("double")
    out = j.select("holding_date", "account_id", s.alias("source_value"),
                   m.alias("mart_value"), (m - s).alias("diff"))
    pct = F.when(F.col("source_value") == 0, F.lit(100.0)).otherwise(
        100 * F.abs(F.col("diff")) / F.abs(F.col("source_value")))
    return out.withColumn("diff_pct", pct).filter(F.col("diff_pct") > tolerance_pct)


# --- jobs over a folder of source tables -----------------------------------------------

def valuation_from_sources(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return value_holdings(src.raw("holdings"), src.raw("nav_prices"), src.raw("fx_rates"))


def classification_from_sources(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    return classify_transactions(src.raw("fund_transactions"), src.raw("fx_rates"))


def aum_from_sources(spark: SparkSession, root: str) -> DataFrame:
    return aum_summary(valuation_from_sources(spark, root),
                       Sources(spark, root).raw("fund_accounts"))


def holdings_valuation(spark, root):
    return valuation_from_sources(spark, root).select(*VALUATION_COLUMNS)


def nav_price_history_from_sources(spark, root):
    return nav_price_history(Sources(spark, root).raw("nav_prices"))


def transaction_classification(spark, root):
    return classification_from_sources(spark, root)


def account_dimension_from_sources(spark, root):
    return account_dimension(Sources(spark, root).raw("fund_accounts"))


def aum_summary_from_sources(spark, root):
    return aum_from_sources(spark, root)


def cashflow_summary_from_sources(spark, root):
    return cashflow_summary(classification_from_sources(spark, root))


def account_performance_from_sources(spark, root):
    return account_performance(valuation_from_sources(spark, root),
                               classification_from_sources(spark, root))


def portfolio_holdings_as_of(spark, root):
    return holdings_as_of(valuation_from_sources(spark, root),
                          Sources(spark, root).raw("fund_accounts"))


def aum_time_series_from_sources(spark, root):
    return aum_time_series(aum_from_sources(spark, root))


def client_overview_from_sources(spark, root):
    cls = classification_from_sources(spark, root)
    return client_overview(Sources(spark, root).raw("fund_accounts"), aum_from_sources(spark, root),
                           cashflow_summary(cls), cls)


def client_events_from_sources(spark, root):
    return client_events(classification_from_sources(spark, root),
                         Sources(spark, root).raw("fund_accounts"))


def aum_reconciliation_check(spark, root):
    src = Sources(spark, root)
    return aum_reconciliation(src.raw("holdings"), src.raw("fx_rates"), aum_from_sources(spark, root))


HOLDINGS_VALUATION_SQL = """
with pos as (select distinct * from holdings),
nav as (select * from (select *, row_number() over (partition by fund_id, price_date
                                                    order by created_ts desc) rn
                       from nav_prices) where rn = 1),
fx as (select distinct from_currency, rate_date, exchange_rate from fx_rates
       where to_currency = 'EUR'),
j as (
  select p.holding_date, p.account_id, p.fund_id, p.currency, p.quantity, p.cost_price,
         n.nav_per_unit,
         case when p.currency is null or p.currency = 'EUR' or f.exchange_rate is null
              then 1::decimal(18,8) else f.exchange_rate end as fx_rate,
         (p.currency is not null and p.currency <> 'EUR' and f.exchange_rate is null)
           as missing_rate
  from pos p
  left join nav n on p.fund_id = n.fund_id and p.holding_date = n.price_date
  left join fx f on p.currency = f.from_currency and p.holding_date = f.rate_date
)
select holding_date, account_id, fund_id, currency, quantity, nav_per_unit, fx_rate,
       round(quantity::decimal(38,6) * coalesce(nav_per_unit, 0)::decimal(38,6)
             * fx_rate::decimal(38,8), 2)::decimal(18,2) as market_value_eur,
       round(quantity::decimal(38,6) * cost_price::decimal(38,6)
             * fx_rate::decimal(38,8), 2)::decimal(18,2) as cost_value_eur,
       nav_per_unit is null as missing_price, missing_rate
from j
"""

TRANSACTION_CLASSIFICATION_SQL = """
with t as (select * from (select *, row_number() over (partition by transaction_id
                                                       order by updated_ts desc) rn
                          from fund_transactions) where rn = 1),
fx as (select distinct from_currency, rate_date, exchange_rate from fx_rates
       where to_currency = 'EUR'),
j as (
  select t.*, upper(trim(t.transaction_type)) as type,
         case when t.currency is null or t.currency = 'EUR' or f.exchange_rate is null
              then 1::decimal(18,8) else f.exchange_rate end as fx_rate
  from t left join fx f on t.currency = f.from_currency and t.transaction_date = f.rate_date
),
k as (
  select *, case when type in ('BUY', 'TRANSFER_IN') then 'INFLOW'
                 when type in ('SELL', 'TRANSFER_OUT') then 'OUTFLOW'
                 when type = 'DIVIDEND' then 'INCOME' when type = 'FEE' then 'COST'
                 else 'OTHER' end as flow_category,
         round(net_amount * fx_rate, 2)::decimal(18,2) as net_amount_eur
  from j
)
select transaction_id, transaction_date, account_id, fund_id, type, flow_category, net_amount,
       fx_rate, net_amount_eur,
       (case when net_amount is null then null
             when flow_category = 'INFLOW' then abs(net_amount_eur)
             when flow_category = 'OUTFLOW' then -abs(net_amount_eur)
             else 0 end)::decimal(18,2) as flow_amount_eur
from k
"""

NAV_PRICE_HISTORY_SQL = """
with r as (select *, row_number() over (partition by fund_id, price_date order by created_ts desc) rn,
                  count(*) over (partition by fund_id, price_date) versions
           from nav_prices),
c as (select fund_id, price_date, nav_per_unit, currency, versions from r where rn = 1)
select fund_id, price_date, nav_per_unit, currency, versions, versions > 1 as restated,
       lag(price_date) over w as prev_price_date,
       round(100 * (nav_per_unit::double / lag(nav_per_unit) over w - 1), 6) as nav_change_pct
from c window w as (partition by fund_id order by price_date)
"""

CASHFLOW_SUMMARY_SQL = f"""
with c as ({TRANSACTION_CLASSIFICATION_SQL})
select transaction_date, account_id, fund_id,
       coalesce(sum(case when flow_category = 'INFLOW' then flow_amount_eur end), 0)::decimal(38,2)
         as gross_inflow,
       count(*) filter (where flow_category = 'INFLOW') as inflow_count,
       coalesce(sum(case when flow_category = 'OUTFLOW' then abs(flow_amount_eur) end), 0)::decimal(38,2)
         as gross_outflow,
       count(*) filter (where flow_category = 'OUTFLOW') as outflow_count,
       (coalesce(sum(case when flow_category = 'INFLOW' then flow_amount_eur end), 0)
        - coalesce(sum(case when flow_category = 'OUTFLOW' then abs(flow_amount_eur) end), 0))::decimal(38,2)
         as net_flow,
       coalesce(sum(case when flow_category = 'INCOME' then net_amount_eur end), 0)::decimal(38,2)
         as dividends,
       coalesce(sum(case when flow_category = 'COST' then abs(net_amount_eur) end), 0)::decimal(38,2)
         as fees,
       count(distinct transaction_id) as transactions
from c group by all
"""

ACCOUNT_PERFORMANCE_SQL = f"""
with v as ({HOLDINGS_VALUATION_SQL}),
c as ({TRANSACTION_CLASSIFICATION_SQL}),
d as (select account_id, holding_date, sum(market_value_eur) as aum, sum(cost_value_eur) as cost
      from v group by all),
a as (select account_id, min(holding_date) as first_date, max(holding_date) as last_date,
             arg_min(aum, holding_date) as opening_aum, arg_max(aum, holding_date) as closing_aum,
             avg(aum::double) as avg_aum, arg_max(cost, holding_date) as closing_cost
      from d group by all),
f as (select a.account_id, sum(flow_amount_eur) as net_flows,
             sum(case when flow_category = 'INCOME' then net_amount_eur end) as dividends,
             sum(case when flow_category = 'COST' then abs(net_amount_eur) end) as fees,
             count(*) filter (where type in ('BUY', 'SELL')) as trades
      from a join c on c.account_id = a.account_id
                   and c.transaction_date between a.first_date and a.last_date
      group by all)
select a.account_id, first_date, last_date, date_diff('day', first_date, last_date)::int as period_days,
       opening_aum::decimal(38,2) as opening_aum, closing_aum::decimal(38,2) as closing_aum, avg_aum,
       closing_cost::decimal(38,2) as closing_cost,
       (closing_aum - closing_cost)::decimal(38,2) as unrealized_pnl,
       case when opening_aum > 0 then round((closing_aum - opening_aum)::double / opening_aum::double, 4)
            else 0 end as return_ratio,
       coalesce(net_flows, 0)::decimal(38,2) as net_flows,
       coalesce(dividends, 0)::decimal(38,2) as dividends,
       coalesce(fees, 0)::decimal(38,2) as fees, coalesce(trades, 0) as trades
from a left join f on a.account_id = f.account_id
"""

AUM_TIME_SERIES_SQL = f"""
with v as ({HOLDINGS_VALUATION_SQL}),
a as (select v.*, f.client_id, f.mandate_type from v left join fund_accounts f
        on v.account_id = f.account_id),
g as (select holding_date, client_id, mandate_type, sum(market_value_eur)::decimal(38,2) as aum,
             count(distinct account_id) as accounts from a group by all),
l as (select *, lag(aum) over (partition by client_id, mandate_type order by holding_date) as prev
      from g)
select holding_date, client_id, mandate_type, aum, accounts, (aum - prev)::decimal(38,2) as aum_change,
       case when prev is null or prev = 0 then 0
            else round(100 * (aum - prev)::double / prev::double, 4) end as aum_change_pct,
       date_trunc('month', holding_date)::date as month_start,
       strftime(holding_date, '%Y-%m') as year_month, dayofweek(holding_date)::int as weekday,
       holding_date = last_day(holding_date) as month_end
from l
"""

ACCOUNT_DIMENSION_SQL = """
select account_id, client_id, trim(client_name) as client_name, client_type, mandate_type,
       base_currency, benchmark_id, inception_date,
       (management_fee_bps / 100)::decimal(7,4) as fee_pct,
       (2024 - year(inception_date))::int as account_age_years, is_active
from fund_accounts
"""

HOLDINGS_AS_OF_SQL = f"""
with v as ({HOLDINGS_VALUATION_SQL}),
s as (select max(holding_date) as d from v where holding_date <= date '2024-12-31')
select v.holding_date as snapshot_date, v.account_id, v.fund_id, f.client_id, f.mandate_type,
       quantity, market_value_eur, cost_value_eur,
       (market_value_eur - cost_value_eur)::decimal(19,2) as pnl,
       case when cost_value_eur > 0
            then round(100 * (market_value_eur - cost_value_eur)::double / cost_value_eur::double, 2)
            else 0 end as pnl_pct
from v join s on v.holding_date = s.d left join fund_accounts f on v.account_id = f.account_id
"""
