"""Receivables: open items, customer dimension, fiscal calendar and aging.

The aging mart answers "how much does each customer owe, how late, and in
which fiscal period was it posted" as of a date.  It is built from the
receivable line items and the customer master extract:

    ar_items --open_receivables--> items --+
    customer_master --customer_dimension---+--ar_aging--> mart
    fiscal_calendar (generated) -----------+

Both joins are left joins on the item side.  The customer side is a
per-key aggregate of the master extract (one row per customer and system)
and is joined by a shuffle join, which adaptive execution can turn into a
broadcast at run time when it turns out small; the calendar is generated
from a fixed day range, so its size is known and it is broadcast.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ..functions.columns import as_date, date_lit, latest_per_key, pipe_key, tiers
from ..operators import checks as C
from ..operators.maintenance import full_refresh, scd2_from_changes, scd2_merge_changes
from ..sources.tables import Sources

AS_OF = _dt.date(2024, 12, 31)

# Special ledger indicators whose items are not trade receivables.
EXCLUDED_SPECIAL_GL = ("A", "F", "G")

# Name fragment that marks an intercompany customer.
INTERNAL_NAME_PATTERNS = ("INTERCO",)

# Aging bucket upper bounds in days late, in order; later days are '361+'.
AGING_EDGES = ((0, "CURRENT"), (30, "1-30"), (60, "31-60"), (90, "61-90"), (120, "91-120"),
               (150, "121-150"), (180, "151-180"), (360, "181-360"))
AGING_LAST = "361+"
AGING_BUCKETS = tuple(label for _, label in AGING_EDGES) + (AGING_LAST,)

ITEM_KEY = ["source_system", "company_code", "accounting_doc", "account_doc_line_item",
            "fiscal_year"]


def open_receivables(ar: DataFrame, systems: list[str] | None = None) -> DataFrame:
    """Uncleared customer items (account type D), trade ledger only, one per item key."""
    cond = (F.col("clearing_date").isNull() & (F.col("account_type") == "D")
            & (F.col("special_gl_indicator").isNull()
               | ~F.col("special_gl_indicator").isin(*EXCLUDED_SPECIAL_GL)))
    if systems:
        cond = cond & F.col("source_system").isin(*systems)
    return ar.filter(cond).dropDuplicates(ITEM_KEY)


def internal_customer(customer_type: Column, customer_name: Column,
                      patterns=INTERNAL_NAME_PATTERNS) -> Column:
    """True for intercompany customers: type I or a name containing a pattern."""
    name = F.upper(F.trim(customer_name))
    cond = customer_type == "I"
    for p in patterns:
        cond = cond | name.contains(p)
    return F.coalesce(cond, F.lit(False))


def customer_class(customer_type: Column, customer_name: Column) -> Column:
    return F.when(internal_customer(customer_type, customer_name), "INTERNAL").otherwise("EXTERNAL")


def current_customers(customer_master: DataFrame, with_versions: bool = False,
                      cols: list[str] | None = None) -> DataFrame:
    """Latest row of each (customer_num_sk, source_system) by update_ts.

    With ``with_versions`` the number of distinct rows of the key is added
    (rows equal in key and update_ts are copies, so that is the number of
    distinct update times), computed in the same aggregate.  ``cols`` limits
    the carried columns, so the scan reads only those.
    """
    keys = ["customer_num_sk", "source_system"]
    if cols is not None:
        customer_master = customer_master.select(*keys, "update_ts",
                                                 *[c for c in cols if c not in keys + ["update_ts"]])
    extra = {"versions": F.count_distinct("update_ts")} if with_versions else None
    return latest_per_key(customer_master, keys, ["update_ts"], extra)


def customer_dimension(customer_master: DataFrame) -> DataFrame:
    """Current customer per number and system, with composite id and class."""
    cur = current_customers(customer_master, with_versions=True,
                            cols=["customer_name", "customer_type", "customer_country",
                                  "customer_classification", "mdm_customer_global_ultimate_duns"])
    return cur.select(
        pipe_key("customer_num_sk", "source_system").alias("customer_id"),
        "customer_num_sk", "source_system", "customer_name", "customer_type",
        customer_class(F.col("customer_type"), F.col("customer_name")).alias("customer_class"),
        "customer_country", "customer_classification", "mdm_customer_global_ultimate_duns",
        "update_ts", F.col("versions").cast("long").alias("versions"))


def fiscal_calendar(spark: SparkSession, start: str | _dt.date = "2020-01-01",
                    end: str | _dt.date = "2026-12-31") -> DataFrame:
    """One row per day: keys and labels of its fiscal (= calendar) period."""
    s, e = as_date(start), as_date(end)
    days = (e - s).days + 1
    d = F.date_add(date_lit(s), F.col("id").cast("int"))
    return (spark.range(0, days, numPartitions=1).select(d.alias("fiscal_date"))
            .select(
                "fiscal_date",
                F.date_format("fiscal_date", "yyyyMMdd").alias("fiscal_day_key"),
                F.year("fiscal_date").alias("fiscal_year"),
                F.month("fiscal_date").alias("fiscal_period_int"),
                F.date_format("fiscal_date", "yyyy.MM").alias("fiscal_period"),
                (F.year("fiscal_date") * 100 + F.month("fiscal_date")).alias("fiscal_year_period_int"),
                F.concat(F.year("fiscal_date").cast("string"), F.lit(".Q"),
                         F.quarter("fiscal_date").cast("string")).alias("fiscal_year_quarter"),
                F.date_format("fiscal_date", "EEEE").alias("day_name")))


def with_fiscal_period(df: DataFrame, date_col: str, calendar: DataFrame,
                       cols=("fiscal_period",)) -> DataFrame:
    """Look up fiscal period columns for ``date_col``; NULL outside the calendar.

    The calendar is a bounded day range (a few thousand rows), so it is
    broadcast and the large side is never shuffled for this lookup.
    """
    cal = calendar.select(F.col("fiscal_date").alias("__fd"), *cols)
    return (df.join(F.broadcast(cal), df[date_col] == cal["__fd"], "left").drop("__fd"))


def aging_bucket(days_late: Column) -> Column:
    """Aging label; a NULL lateness falls through to the last bucket."""
    return tiers(days_late, AGING_EDGES, AGING_LAST)


def ar_aging(items: DataFrame, customers: DataFrame, calendar: DataFrame,
             as_of: str | _dt.date = AS_OF) -> DataFrame:
    """The aging mart: one row per open item with class, period and lateness."""
    cust = customers.select("customer_num_sk", "source_system",
                            F.col("customer_name"), F.col("customer_type"))
    j = items.join(cust, ["customer_num_sk", "source_system"], "left")
    j = with_fiscal_period(j, "posting_date", calendar)
    days_late = F.datediff(date_lit(as_of), F.col("net_due_date"))
    amount = F.round(F.col("amt_usd_me"), 2).cast("decimal(23,2)")
    zero = F.lit(0).cast("decimal(23,2)")
    return (j.withColumn("days_late", days_late)
            .withColumn("amount", amount)
            .select(
                *ITEM_KEY, "customer_num_sk", "customer_name",
                customer_class(F.col("customer_type"), F.col("customer_name")).alias("customer_class"),
                "posting_date", "net_due_date", "fiscal_period",
                F.col("days_late").cast("int").alias("days_late"),
                aging_bucket(F.col("days_late")).alias("aging_bucket"),
                F.when(F.col("days_late") > 0, "YES").otherwise("NO").alias("past_due_flag"),
                "amount",
                F.when(F.col("days_late") <= 0, F.col("amount")).otherwise(zero).alias("current_amt"),
                F.when(F.col("days_late") > 0, F.col("amount")).otherwise(zero).alias("past_due_amt"))
            .select("source_system", "company_code", "accounting_doc", "account_doc_line_item",
                    "fiscal_year", "customer_num_sk", "customer_name", "customer_class",
                    "posting_date", "net_due_date", "fiscal_period", "days_late", "aging_bucket",
                    "past_due_flag", "amount", "current_amt", "past_due_amt"))


def overdue_by_type_bucket(mart: DataFrame) -> DataFrame:
    """How much is open, current and overdue per customer class and bucket."""
    return (mart.groupBy("customer_class", "aging_bucket")
            .agg(F.count(F.lit(1)).alias("items"),
                 F.sum("amount").cast("decimal(38,2)").alias("amount"),
                 F.sum("current_amt").cast("decimal(38,2)").alias("current_amt"),
                 F.sum("past_due_amt").cast("decimal(38,2)").alias("past_due_amt")))


def customer_exposure(mart: DataFrame) -> DataFrame:
    """Open exposure per customer and fiscal period, current against past due."""
    g = (mart.groupBy("source_system", "customer_num_sk", "fiscal_period")
         .agg(F.first("customer_class", ignorenulls=True).alias("customer_class"),
              F.count(F.lit(1)).alias("open_items"),
              F.sum("amount").cast("decimal(38,2)").alias("open_amount"),
              F.sum("current_amt").cast("decimal(38,2)").alias("current_amt"),
              F.sum("past_due_amt").cast("decimal(38,2)").alias("past_due_amt"),
              F.max("days_late").alias("max_days_late")))
    return g.withColumn(
        "past_due_share",
        F.when(F.col("open_amount") != 0,
               F.col("past_due_amt").cast("double") / F.col("open_amount").cast("double")))


def trade_items(ar: DataFrame) -> DataFrame:
    """Customer items of the trade ledger, cleared or not, one per item key."""
    special = F.col("special_gl_indicator")
    return ar.filter((F.col("account_type") == "D") & (special.isNull() | ~special.isin(*EXCLUDED_SPECIAL_GL))
                     ).dropDuplicates(ITEM_KEY)


def aging_trend(items: DataFrame, customers: DataFrame, until: str | _dt.date = AS_OF) -> DataFrame:
    """Open, current and past-due receivables at every month end, per customer class.

    An item changes the sums at three month ends at most: when it is first open, first past due, and first
    cleared.  These changes are summed per customer, then per class, and running totals over the months
    give each month end, so no item is copied to the months it stays open.
    """
    cleared = F.coalesce(F.last_day("clearing_date"), F.lit(_dt.date(9999, 12, 31)))
    # the first month end behind the due date
    late = F.last_day(F.date_add("net_due_date", 1))
    amount = F.round(F.col("amt_usd_me"), 2).cast("decimal(23,2)")
    spans = (items.select("customer_num_sk", "source_system", amount.alias("amount"), cleared.alias("cleared"),
                          F.last_day("posting_date").alias("posted"), late.alias("late"))
             .where("cleared > posted"))

    def change(when: Column, sign: int, of_open: bool, of_current: bool, of_late: bool, applies: Column) -> Column:
        own = F.col("amount") * sign
        parts = (("open_items", F.lit(sign), of_open), ("open_amount", own, of_open),
                 ("current_amt", own, of_current), ("past_due_amt", own, of_late))
        return F.when(applies, F.struct(when.alias("month_end"), *(
            F.when(F.lit(known), value).alias(name) for name, value, known in parts)))

    posted, cleared, late = F.col("posted"), F.col("cleared"), F.col("late")
    due, begins, turns = late.isNotNull(), late <= posted, (late > posted) & (late < cleared)
    changes = F.array(
        change(posted, 1, True, False, False, F.lit(True)), change(cleared, -1, True, False, False, F.lit(True)),
        change(posted, 1, False, True, False, due & ~begins),
        change(F.least(late, cleared), -1, False, True, False, due & ~begins),
        change(F.greatest(late, posted), 1, False, False, True, begins | turns),
        change(cleared, -1, False, False, True, begins | turns))
    sums = ["open_items", "open_amount", "current_amt", "past_due_amt"]
    totals = [F.sum(c).alias(c) for c in sums]
    by_customer = (spans.select("customer_num_sk", "source_system", F.explode(changes).alias("c"))
                   .where(F.col("c.month_end") <= F.last_day(date_lit(until)))
                   .groupBy("customer_num_sk", "source_system", F.col("c.month_end").alias("month_end"))
                   .agg(*(F.sum(f"c.{c}").alias(c) for c in sums)))
    named = customers.select("customer_num_sk", "source_system",
                             customer_class(F.col("customer_type"), F.col("customer_name")).alias("customer_class"))
    steps = (by_customer.join(named, ["customer_num_sk", "source_system"], "left")
             .groupBy("month_end", F.coalesce("customer_class", F.lit("EXTERNAL")).alias("customer_class")).agg(*totals))
    months = (items.agg(F.min("posting_date").alias("first")).where("first is not null")
              .select(F.explode(F.sequence(F.trunc("first", "month"), F.trunc(date_lit(until), "month"),
                                           F.expr("interval 1 month"))).alias("month"))
              .select(F.last_day("month").alias("month_end"),
                      F.explode(F.array(F.lit("EXTERNAL"), F.lit("INTERNAL"))).alias("customer_class")))
    months_of_class = W.partitionBy("customer_class").orderBy("month_end")
    share = F.try_divide(F.col("past_due_amt").cast("double"), F.col("open_amount").cast("double"))
    return (months.join(steps, ["month_end", "customer_class"], "left")
            .select("month_end", "customer_class",
                    F.coalesce(F.sum("open_items").over(months_of_class), F.lit(0)).cast("long").alias("open_items"),
                    *(F.coalesce(F.sum(c).over(months_of_class), F.lit(0)).cast("decimal(38,2)").alias(c)
                      for c in sums[1:]))
            .withColumn("past_due_share", share)
            .withColumn("share_change", F.col("past_due_share") - F.lag("past_due_share").over(months_of_class)))


def mart_checks(mart: DataFrame) -> list:
    """Checks on the written aging mart."""
    law = ((F.col("current_amt") + F.col("past_due_amt")) == F.col("amount"))
    return [
        C.check_unique(mart, ITEM_KEY, name="ar_aging_key_unique"),
        C.check_not_null(ITEM_KEY, name="ar_aging_key_not_null"),
        C.check_accepted_values("aging_bucket", AGING_BUCKETS, name="ar_aging_bucket_accepted"),
        C.check_expression(F.when(F.col("net_due_date").isNotNull()
                                  & F.col("amount").isNotNull(), law),
                           name="ar_aging_amount_split"),
    ]


# --- jobs over a folder of source tables -----------------------------------

def aging_mart_from_sources(spark: SparkSession, root: str,
                            as_of: str | _dt.date = AS_OF) -> DataFrame:
    src = Sources(spark, root)
    items = open_receivables(src.raw("ar_items"))
    customers = current_customers(src.raw("customer_master"),
                                  cols=["customer_name", "customer_type"])
    return ar_aging(items, customers, fiscal_calendar(spark), as_of)


def build_aging_mart(spark: SparkSession, root: str, target: str,
                     as_of: str | _dt.date = AS_OF) -> C.CheckReport:
    """Write the aging mart as the next version of ``target`` and check what was written.

    Failing rows of each check are stored under ``target + '_checks'``.
    """
    mart = aging_mart_from_sources(spark, root, as_of)
    written = spark.read.parquet(
        full_refresh(mart, target, cluster_by=["source_system", "customer_num_sk"]))
    report = C.run_checks(written, mart_checks(written), "ar_aging_mart",
                          store=target.rstrip("/") + "_checks")
    return report


def ar_aging_mart(spark: SparkSession, root: str) -> DataFrame:
    return aging_mart_from_sources(spark, root)


def ar_aging_trend(spark: SparkSession, root: str) -> DataFrame:
    """How the past-due share of each customer class moved from month end to month end."""
    src = Sources(spark, root)
    return aging_trend(trade_items(src.raw("ar_items")), current_customers(
        src.raw("customer_master"), cols=["customer_name", "customer_type"]))


AR_AGING_TREND_SQL = """
with items as (select distinct * from ar_items where account_type = 'D'
                 and (special_gl_indicator is null or special_gl_indicator not in ('A', 'F', 'G'))),
latest as (select * from customer_master qualify row_number() over (
  partition by customer_num_sk, source_system order by update_ts desc) = 1),
classed as (select i.*, round(amt_usd_me, 2) as amount,
  case when customer_type = 'I' or upper(trim(customer_name)) like '%INTERCO%' then 'INTERNAL' else 'EXTERNAL' end as class
  from items i left join latest c using (customer_num_sk, source_system)),
months as (select last_day(cast(m as date)) as month_end, class from (
  select unnest(generate_series(date_trunc('month', min(posting_date)), timestamp '2024-12-01', interval 1 month)) as m
  from items), (values ('EXTERNAL'), ('INTERNAL')) v(class)),
snaps as (
  select month_end, m.class as customer_class, count(c.amount) + count(*) filter (c.posting_date is not null and c.amount is null) as open_items,
         coalesce(sum(amount), 0) as open_amount,
         coalesce(sum(amount) filter (net_due_date >= month_end), 0) as current_amt,
         coalesce(sum(amount) filter (net_due_date < month_end), 0) as past_due_amt
  from months m left join classed c on c.class = m.class and c.posting_date <= month_end
    and (c.clearing_date is null or c.clearing_date > month_end) group by all),
shares as (select *, case when open_amount <> 0 then past_due_amt::double / open_amount::double end as past_due_share from snaps)
select *, past_due_share - lag(past_due_share) over (partition by customer_class order by month_end) as share_change from shares
"""


def ar_overdue_by_type_bucket(spark: SparkSession, root: str) -> DataFrame:
    return overdue_by_type_bucket(aging_mart_from_sources(spark, root))


def ar_customer_exposure(spark: SparkSession, root: str) -> DataFrame:
    return customer_exposure(aging_mart_from_sources(spark, root))


def customer_dimension_from_sources(spark: SparkSession, root: str) -> DataFrame:
    return customer_dimension(Sources(spark, root).raw("customer_master"))


def unmapped_customer_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    """Current external customers with no group parent in master data."""
    cur = current_customers(Sources(spark, root).raw("customer_master"),
                            cols=["customer_name", "customer_type", "customer_country",
                                  "mdm_customer_global_ultimate_duns",
                                  "mdm_customer_global_ultimate_name"])
    return (cur.filter(F.col("mdm_customer_global_ultimate_duns").isNull()
                       & F.col("mdm_customer_global_ultimate_name").isNull()
                       & ~internal_customer(F.col("customer_type"), F.col("customer_name")))
            .select("customer_num_sk", "source_system", "customer_name", "customer_country",
                    "update_ts"))


# Customer attributes whose change opens a new type-2 version.
CUSTOMER_TRACKED = ["customer_name", "customer_type", "customer_country",
                    "customer_classification", "mdm_customer_global_ultimate_duns"]
CUSTOMER_KEY = ["customer_num_sk", "source_system"]


def customer_history(customer_master: DataFrame) -> DataFrame:
    """Type-2 history of customers from the change rows of the master extract."""
    return scd2_from_changes(customer_master, CUSTOMER_KEY, CUSTOMER_TRACKED, "update_ts")


def advance_customer_history(history: DataFrame | None, customer_master: DataFrame,
                             earlier: DataFrame | None = None) -> DataFrame:
    """Next state of a stored customer history given a (possibly repeated) extract and the earlier ones."""
    return scd2_merge_changes(history, customer_master, CUSTOMER_KEY, CUSTOMER_TRACKED,
                              "update_ts", earlier)


def customer_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    return customer_history(Sources(spark, root).raw("customer_master"))


AR_AGING_MART_SQL = """
with items as (
  select distinct * from ar_items
  where clearing_date is null and account_type = 'D'
    and (special_gl_indicator is null or special_gl_indicator not in ('A','F','G'))
),
cust as (
  select * from (
    select *, row_number() over (partition by customer_num_sk, source_system
                                 order by update_ts desc) rn
    from customer_master) where rn = 1
),
j as (
  select i.*, c.customer_name, c.customer_type,
         date_diff('day', i.net_due_date, date '2024-12-31') as days_late,
         cast(round(i.amt_usd_me, 2) as decimal(23,2)) as amount
  from items i left join cust c
    on i.customer_num_sk = c.customer_num_sk and i.source_system = c.source_system
)
select source_system, company_code, accounting_doc, account_doc_line_item, fiscal_year,
       customer_num_sk, customer_name,
       case when customer_type = 'I' or upper(trim(customer_name)) like '%INTERCO%'
            then 'INTERNAL' else 'EXTERNAL' end as customer_class,
       posting_date, net_due_date,
       case when posting_date between date '2020-01-01' and date '2026-12-31'
            then strftime(posting_date, '%Y.%m') end as fiscal_period,
       cast(days_late as integer) as days_late,
       case when days_late <= 0 then 'CURRENT' when days_late <= 30 then '1-30'
            when days_late <= 60 then '31-60' when days_late <= 90 then '61-90'
            when days_late <= 120 then '91-120' when days_late <= 150 then '121-150'
            when days_late <= 180 then '151-180' when days_late <= 360 then '181-360'
            else '361+' end as aging_bucket,
       case when days_late > 0 then 'YES' else 'NO' end as past_due_flag,
       amount,
       case when days_late <= 0 then amount else 0 end::decimal(23,2) as current_amt,
       case when days_late > 0 then amount else 0 end::decimal(23,2) as past_due_amt
from j
"""

AR_OVERDUE_BY_TYPE_BUCKET_SQL = f"""
with mart as ({AR_AGING_MART_SQL})
select customer_class, aging_bucket, count(*) as items,
       cast(sum(amount) as decimal(38,2)) as amount,
       cast(sum(current_amt) as decimal(38,2)) as current_amt,
       cast(sum(past_due_amt) as decimal(38,2)) as past_due_amt
from mart group by all
"""

CUSTOMER_DIMENSION_SQL = """
with d as (select distinct * from customer_master),
r as (select *, row_number() over (partition by customer_num_sk, source_system
                                   order by update_ts desc) rn,
             count(*) over (partition by customer_num_sk, source_system) versions
      from d)
select customer_num_sk || '|' || source_system as customer_id, customer_num_sk, source_system,
       customer_name, customer_type,
       case when customer_type = 'I' or upper(trim(customer_name)) like '%INTERCO%'
            then 'INTERNAL' else 'EXTERNAL' end as customer_class,
       customer_country, customer_classification, mdm_customer_global_ultimate_duns,
       update_ts, versions
from r where rn = 1
"""

CUSTOMER_HISTORY_SQL = """
with d as (select distinct customer_num_sk, source_system, update_ts, customer_name, customer_type,
                  customer_country, customer_classification, mdm_customer_global_ultimate_duns
           from customer_master),
l as (select *, lag(customer_name) over w as p1, lag(customer_type) over w as p2,
             lag(customer_country) over w as p3, lag(customer_classification) over w as p4,
             lag(mdm_customer_global_ultimate_duns) over w as p5,
             row_number() over w as rn
      from d window w as (partition by customer_num_sk, source_system order by update_ts)),
o as (select * from l
      where rn = 1 or customer_name is distinct from p1 or customer_type is distinct from p2
         or customer_country is distinct from p3 or customer_classification is distinct from p4
         or mdm_customer_global_ultimate_duns is distinct from p5)
select customer_num_sk, source_system, update_ts as valid_from,
       lead(update_ts) over w as valid_to,
       row_number() over w as version_number,
       lead(update_ts) over w is null as is_current,
       case when lead(update_ts) over w is null then 'ACTIVE' else 'HISTORICAL' end as version_status,
       customer_name, customer_type, customer_country, customer_classification,
       mdm_customer_global_ultimate_duns
from o window w as (partition by customer_num_sk, source_system order by update_ts)
"""

AR_CUSTOMER_EXPOSURE_SQL = f"""
with mart as ({AR_AGING_MART_SQL}),
g as (select source_system, customer_num_sk, fiscal_period,
             first(customer_class) as customer_class, count(*) as open_items,
             sum(amount)::decimal(38,2) as open_amount, sum(current_amt)::decimal(38,2) as current_amt,
             sum(past_due_amt)::decimal(38,2) as past_due_amt, max(days_late) as max_days_late
      from mart group by source_system, customer_num_sk, fiscal_period)
select *, case when open_amount <> 0 then past_due_amt::double / open_amount::double end
          as past_due_share
from g
"""

UNMAPPED_CUSTOMER_HIERARCHY_SQL = """
with c as (select * from (select *, row_number() over (partition by customer_num_sk, source_system
                                                       order by update_ts desc) rn
                          from customer_master) where rn = 1)
select customer_num_sk, source_system, customer_name, customer_country, update_ts
from c
where mdm_customer_global_ultimate_duns is null and mdm_customer_global_ultimate_name is null
  and not coalesce(customer_type = 'I' or upper(trim(customer_name)) like '%INTERCO%', false)
"""
