import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ledgerloom.operators.maintenance import TableVersions
from ledgerloom.plans import order_to_cash as O
from ledgerloom.plans import workload as WL
from ledgerloom.streaming import jobs as S


def split_table(src_root, name, dst_root, parts, order_by=None):
    """Copy one table into ``parts`` files of a folder, in row order or by ``order_by``."""
    t = pq.read_table(os.path.join(src_root, f"{name}.parquet"))
    if order_by:
        t = t.sort_by(order_by)
    os.makedirs(os.path.join(dst_root, f"{name}.parquet"), exist_ok=True)
    step = -(-t.num_rows // parts)
    for i in range(parts):
        pq.write_table(t.slice(i * step, step),
                       os.path.join(dst_root, f"{name}.parquet", f"part-{i:03d}.parquet"))


def test_event_stream_equals_batch_across_restart(spark, sf0001, scratch):
    data = os.path.join(scratch, "data")
    for t in ("sales_orders", "invoices", "payments"):
        # the extracts' rows arrive in creation order, spread over three files each
        split_table(sf0001, t, data, 3, order_by="created_date")
    sink, ck, ctl = (os.path.join(scratch, x) for x in ("sink", "ck", "ctl"))
    S.order_to_cash_events(spark, data, sink, ck, ctl, files_per_batch=1)
    S.order_to_cash_events(spark, data, sink, ck, ctl, files_per_batch=1)  # restart, no new input
    S.signal_end_of_input(spark, ctl)
    S.order_to_cash_events(spark, data, sink, ck, ctl, files_per_batch=1)
    got = spark.read.parquet(sink)
    ref = O.o2c_lifecycle_events(spark, sf0001)
    assert got.select(*ref.columns).exceptAll(ref).count() == 0
    assert ref.exceptAll(got.select(*ref.columns)).count() == 0
    assert got.groupBy("event_id").count().filter("count > 1").count() == 0


def test_upsert_stream_replay_changes_nothing(spark, sf0001, scratch):
    data = os.path.join(scratch, "data")
    split_table(sf0001, "sales_orders", data, 4)
    state, ck = os.path.join(scratch, "state"), os.path.join(scratch, "ck")
    S.order_upsert(spark, data, state, ck, files_per_batch=1)
    table = TableVersions(spark, state)
    got = S.current_state_view(table.read())
    ref = O.sales_order_current_state(spark, sf0001)
    assert got.columns == ref.columns
    assert got.exceptAll(ref).count() == 0 and ref.exceptAll(got).count() == 0
    # replaying an already committed batch id is skipped
    latest = table.latest_path()
    S.order_upsert(spark, data, state, ck, files_per_batch=1)
    assert table.latest_path() == latest


def test_queue_alert_stream_equals_batch(spark, sf0001, scratch):
    data = os.path.join(scratch, "data")
    split_table(sf0001, "query_history", data, 3)
    sink, ck, ctl = (os.path.join(scratch, x) for x in ("sink", "ck", "ctl"))
    S.queue_alerts(spark, data, sink, ck, ctl, files_per_batch=1)
    S.signal_end_of_input(spark, ctl)
    S.queue_alerts(spark, data, sink, ck, ctl, files_per_batch=1)
    got = {tuple(r) for r in spark.read.parquet(sink)
           .select("window_start", "warehouse_name", "queries").collect()}
    ref = {tuple(r) for r in WL.queue_analysis_from_sources(spark, sf0001)
           .filter("avg_queue_s > 5").select("hour_start", "warehouse_name", "queries").collect()}
    assert got == ref and got
