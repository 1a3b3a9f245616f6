import datetime as dt

from pyspark.sql import functions as F

from ledgerloom.operators.maintenance import TableVersions
from ledgerloom.plans import order_loads as loads
from ledgerloom.plans.order_to_cash import ORDER_KEY, sales_order_current_state
from ledgerloom.sources.tables import Sources
from ledgerloom.testing import assert_same_rows


def test_history_matches_sql(spark, sf001):
    assert_same_rows(loads.order_load_history(spark, sf001), loads.ORDER_LOAD_HISTORY_SQL, sf001, ["sales_orders"])


def test_loads_in_parts_and_again_give_the_same_table(spark, sf001, scratch):
    received = loads.arrivals(Sources(spark, sf001).distinct("sales_orders"))
    whole, parts = TableVersions(spark, f"{scratch}/whole"), TableVersions(spark, f"{scratch}/parts")
    loads.load_orders(whole, received)
    middle = dt.date(2024, 1, 15)
    loads.load_orders(parts, received.filter(F.col("load_date") <= middle))
    early = set(parts.files())
    loads.load_orders(parts, received)
    once = parts.files()
    loads.load_orders(parts, received)
    assert parts.files() == once and early < set(once)
    assert whole.read().exceptAll(parts.read()).isEmpty() and parts.read().exceptAll(whole.read()).isEmpty()
    columns = [*ORDER_KEY, *loads.STATE]
    final, current = (t.select(*columns) for t in (loads.orders_after(whole, "2100-01-01"),
                                                   sales_order_current_state(spark, sf001)))
    assert final.exceptAll(current).isEmpty() and current.exceptAll(final).isEmpty()


def test_table_of_any_day_and_late_rows(spark, scratch):
    columns = ("source_system string, order_id string, order_line int, customer_id string, order_date date, "
               "order_status string, order_amount_lcl decimal(18,2), order_amount_usd decimal(18,2), "
               "created_date timestamp_ntz, changed_date timestamp_ntz")
    orders = spark.sql("""select 'A', 'o1', 1, 'c', date'2024-01-01', status, 1.00, usd, created, changed from values
        ('OPEN', 10.00, timestamp_ntz'2024-01-01 08:00:00', null),
        ('OPEN', 12.00, timestamp_ntz'2024-01-01 08:00:00', timestamp_ntz'2024-01-03 09:00:00'),
        ('PAID', 12.00, timestamp_ntz'2024-01-01 08:00:00', timestamp_ntz'2024-01-03 10:00:00'),
        ('OPEN', 99.00, timestamp_ntz'2024-01-05 08:00:00', null) as t(status, usd, created, changed)""")
    received = loads.arrivals(spark.createDataFrame([], columns).unionAll(orders))
    table = TableVersions(spark, scratch)
    loads.load_orders(table, received)
    state = {day: [(r.order_status, float(r.order_amount_usd)) for r in loads.orders_after(table, day).collect()]
             for day in ("2023-12-31", "2024-01-02", "2024-01-03", "2024-01-09")}
    assert state == {"2023-12-31": [], "2024-01-02": [("OPEN", 10.0)], "2024-01-03": [("PAID", 12.0)],
                     "2024-01-09": [("PAID", 12.0)]}
    report = [tuple(r)[1:5] + (float(r.open_amount_usd),) for r in loads.load_report(table, received)
              .orderBy("load_date").collect()]
    assert report == [(1, 1, 0, 1, 10.0), (2, 0, 1, 1, 0.0), (1, 0, 0, 1, 0.0)]
