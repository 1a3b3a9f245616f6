"""Structured Streaming forms of the incremental jobs.

* ``order_to_cash_events``: lifecycle events from the order, invoice and
  payment extracts read as streams; each event key is emitted once, an
  order line's event taken from its earliest version even when that
  version arrives late.  The state is a streaming aggregate per event key
  and creation time, released once the watermark passes that time.
* ``order_upsert``: each micro-batch of order-line extract rows is merged
  into a versioned current-state table; a replayed batch id is skipped.
* ``queue_alerts``: hourly tumbling windows of queue time per warehouse,
  emitted once each, after the watermark passes the window end.

Event time must be ``TIMESTAMP`` for a watermark, so the zone-less source
timestamps are converted with the session zone set to UTC for the run.

Every job also reads a *control* stream: a folder into which
``signal_end_of_input`` drops one row with a far-future event time.  That
row advances the watermark past all data, which closes the last windows
and releases all state.  A long-running deployment never needs it; a
bounded run (replaying a history, a test) uses it to obtain final results.
"""

from __future__ import annotations

import datetime as _dt
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.maintenance import TableVersions
from ..plans.order_to_cash import event_id
from ..sources.schemas import QUERY_HISTORY, SALES_ORDERS, SCHEMAS
from ..sources.tables import enforce_schema

END_OF_INPUT = _dt.datetime(2200, 1, 1)
CONTROL_SCHEMA = T.StructType([T.StructField("event_time", T.TimestampType())])


def stream_source_path(spark: SparkSession, root: str, name: str) -> str:
    """The table's folder, or a one-file glob when the table is a single file."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return path if fs.getFileStatus(p).isDirectory() else path[:-1] + "[t]"


def read_stream(spark: SparkSession, root: str, name: str, files_per_batch: int | None = None
                ) -> DataFrame:
    enforce_schema(spark, root, name)
    r = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(stream_source_path(spark, root, name))


def control_stream(spark: SparkSession, control_dir: str) -> DataFrame:
    return spark.readStream.schema(CONTROL_SCHEMA).parquet(control_dir)


def signal_end_of_input(spark: SparkSession, control_dir: str) -> None:
    """Drop the end-of-input row into a control folder."""
    (spark.createDataFrame([(END_OF_INPUT,)], CONTROL_SCHEMA)
     .write.mode("append").parquet(control_dir))


def ensure_control_dir(spark: SparkSession, control_dir: str) -> None:
    """A control folder must exist (with a schema) before a stream can read it."""
    spark.createDataFrame([], CONTROL_SCHEMA).write.mode("append").parquet(control_dir)


class utc_session:
    """Run a block with the session zone set to UTC, restoring it afterwards."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def __enter__(self):
        self.old = self.spark.conf.get("spark.sql.session.timeZone")
        self.spark.conf.set("spark.sql.session.timeZone", "UTC")
        return self

    def __exit__(self, *exc):
        self.spark.conf.set("spark.sql.session.timeZone", self.old)
        return False


def _event_time(c: str) -> F.Column:
    return F.col(c).cast("timestamp").alias("event_time")


# --- lifecycle events ------------------------------------------------------------------

EVENT_KEY = ["event_type", "source_system", "entity_id", "entity_line"]
EVENT_SCHEMA = T.StructType([
    T.StructField("event_type", T.StringType()), T.StructField("source_system", T.StringType()),
    T.StructField("entity_id", T.StringType()), T.StructField("entity_line", T.IntegerType()),
    T.StructField("event_date", T.DateType()), T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("currency_code", T.StringType()), T.StructField("customer_id", T.StringType()),
])
_CANDIDATE_SCHEMA = T.StructType(EVENT_SCHEMA.fields + [
    T.StructField("version_ts", T.TimestampNTZType()), T.StructField("event_time", T.TimestampType())])


def event_candidates(orders: DataFrame, invoices: DataFrame, payments: DataFrame,
                     control: DataFrame | None, watermark: str) -> DataFrame:
    """Every extract row as a candidate event, with its version time and event time.

    Each extract keeps its own watermark (the query's watermark is the
    minimum of the three), so an extract read behind the others never has
    its rows dropped as late.  The end-of-input row joins every extract, so
    it advances all three watermarks.
    """
    none_s = F.lit(None).cast("string")
    o = orders.select(F.lit("ORDER_CREATED").alias("event_type"), "source_system",
                      F.col("order_id").alias("entity_id"), F.col("order_line").alias("entity_line"),
                      F.col("order_date").alias("event_date"),
                      F.col("order_amount_lcl").alias("amount"), "currency_code", "customer_id",
                      F.col("changed_date").alias("version_ts"), _event_time("created_date"))
    i = invoices.select(F.lit("INVOICE_CREATED").alias("event_type"), "source_system",
                        F.col("invoice_id").alias("entity_id"),
                        F.col("invoice_line").alias("entity_line"),
                        F.col("invoice_date").alias("event_date"),
                        F.col("invoice_amount_lcl").alias("amount"), "currency_code",
                        none_s.alias("customer_id"),
                        F.lit(None).cast("timestamp_ntz").alias("version_ts"),
                        _event_time("created_date"))
    p = payments.select(F.lit("PAYMENT_RECEIVED").alias("event_type"), "source_system",
                        F.col("payment_id").alias("entity_id"),
                        F.coalesce(F.col("invoice_line"), F.lit(0)).alias("entity_line"),
                        F.col("payment_date").alias("event_date"),
                        F.col("payment_amount_lcl").alias("amount"), "currency_code",
                        none_s.alias("customer_id"),
                        F.lit(None).cast("timestamp_ntz").alias("version_ts"),
                        _event_time("created_date"))
    marker = None
    if control is not None:
        marker = control.select(*[F.lit(None).cast(f.dataType).alias(f.name)
                                  for f in _CANDIDATE_SCHEMA.fields if f.name != "event_time"],
                                "event_time")
    branches = []
    for b in (o, i, p):
        if marker is not None:
            b = b.unionByName(marker)
        branches.append(b.withWatermark("event_time", watermark))
    return branches[0].unionByName(branches[1]).unionByName(branches[2])


_EVENT_COLS = [f.name for f in EVENT_SCHEMA.fields]


def earliest_versions(cand: DataFrame) -> DataFrame:
    """One event per key and creation time: its earliest version (no version first).

    An event's creation time is its event time, and re-sent versions of an
    order line keep the line's creation time, so grouping by key and event
    time gathers all versions of an event in one streaming aggregate.  In
    append mode each group is emitted once, when the watermark passes its
    event time, i.e. after every (late) version has arrived.  The aggregate
    stays in the JVM and combines partially before the shuffle.
    """
    best = F.min(F.struct(F.col("version_ts").isNotNull().alias("has_version"), "version_ts",
                          "event_date", "amount", "currency_code", "customer_id"))
    g = cand.groupBy(*EVENT_KEY, "event_time").agg(
        best.alias("v"), F.max(F.col("event_type").isNotNull()).alias("is_event"))
    # filtering on an aggregate output keeps the filter above the watermark, so the
    # end-of-input row still advances it
    return g.filter(F.col("is_event")).select(
        *EVENT_KEY, *[F.col(f"v.{c}").alias(c) for c in _EVENT_COLS if c not in EVENT_KEY])


def order_to_cash_events(spark: SparkSession, root: str, sink: str, checkpoint: str,
                         control_dir: str, watermark_days: int = 90,
                         files_per_batch: int | None = None):
    """Run the lifecycle-event stream until the available input is processed."""
    ensure_control_dir(spark, control_dir)
    with utc_session(spark):
        cand = event_candidates(read_stream(spark, root, "sales_orders", files_per_batch),
                                read_stream(spark, root, "invoices", files_per_batch),
                                read_stream(spark, root, "payments", files_per_batch),
                                control_stream(spark, control_dir), f"{watermark_days} days")
        events = earliest_versions(cand)
        # the stored events carry their id, computed as in the batch event table; each
        # event date is written by one task, so a partition gets one file per batch
        events = events.select(
            event_id(F.col("source_system"), F.col("event_type"), F.col("entity_id"),
                     F.col("entity_line")).alias("event_id"), *_EVENT_COLS
        ).repartition("event_date")
        q = (events.writeStream.format("parquet").option("path", sink)
             .option("checkpointLocation", checkpoint).partitionBy("event_date")
             .outputMode("append").trigger(availableNow=True).start())
        q.awaitTermination()
    return q


# --- order current state ---------------------------------------------------------------

ORDER_KEY = ["source_system", "order_id", "order_line"]
_STATE_VALUE_COLS = ["customer_id", "order_date", "order_status", "order_amount_lcl",
                     "order_amount_usd", "changed_date"]
CURRENT_STATE_COLUMNS = ORDER_KEY + _STATE_VALUE_COLS + ["first_created_date", "versions"]
ORDER_STATE_SCHEMA = T.StructType(
    [f for f in SALES_ORDERS.fields if f.name in ORDER_KEY + _STATE_VALUE_COLS]
    + [T.StructField("first_created_date", T.TimestampNTZType()),
       T.StructField("seen_changes", T.ArrayType(T.TimestampNTZType())),
       T.StructField("seen_null_change", T.BooleanType())])


def _batch_state(batch: DataFrame) -> DataFrame:
    """One row per order line of a batch: latest change, first creation, change times seen."""
    latest = F.max(F.struct(*[F.col(c) for c in ["changed_date"] + _STATE_VALUE_COLS[:-1]]))
    g = batch.groupBy(*ORDER_KEY).agg(
        latest.alias("__l"), F.min("created_date").alias("first_created_date"),
        F.array_sort(F.collect_set("changed_date")).alias("seen_changes"),
        F.max(F.col("changed_date").isNull()).alias("seen_null_change"))
    return g.select(*ORDER_KEY, *[F.col(f"__l.{c}").alias(c) for c in _STATE_VALUE_COLS],
                    "first_created_date", "seen_changes", "seen_null_change")


def merge_order_state(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch into the stored state: a row is replaced only by a later change
    (NULL older than any time), so arrival order does not matter."""
    b = _batch_state(batch)
    cols = [c for c in ORDER_STATE_SCHEMA.names if c not in ORDER_KEY]
    t = state.select(*ORDER_KEY, F.struct(*cols).alias("t"))
    n = b.select(*ORDER_KEY, F.struct(*cols).alias("n"))
    j = t.join(n, ORDER_KEY, "full")
    tv, nv = F.col("t.changed_date"), F.col("n.changed_date")
    take_n = F.col("t").isNull() | (F.col("n").isNotNull() & nv.isNotNull()
                                    & (tv.isNull() | (nv > tv)))
    pick = F.when(take_n, F.col("n")).otherwise(F.col("t"))
    merged = j.select(*ORDER_KEY, pick.alias("p"), "t", "n")
    return merged.select(
        *ORDER_KEY, *[F.col(f"p.{c}").alias(c) for c in _STATE_VALUE_COLS],
        F.least(F.col("t.first_created_date"), F.col("n.first_created_date"))
        .alias("first_created_date"),
        F.array_sort(F.array_union(F.coalesce(F.col("t.seen_changes"), F.array()),
                                   F.coalesce(F.col("n.seen_changes"), F.array())))
        .alias("seen_changes"),
        (F.coalesce(F.col("t.seen_null_change"), F.lit(False))
         | F.coalesce(F.col("n.seen_null_change"), F.lit(False))).alias("seen_null_change"))


def upsert_order_state(table: TableVersions, batch: DataFrame, version: int | None = None) -> str:
    """Merge a batch into the stored order lines; files without one of its lines stay as they are."""
    nothing = batch.sparkSession.createDataFrame([], ORDER_STATE_SCHEMA)
    return table.merge(batch, ORDER_KEY, lambda rows, new: merge_order_state(nothing if rows is None else rows, new),
                       version)


def current_state_view(state: DataFrame) -> DataFrame:
    versions = (F.size("seen_changes") + F.col("seen_null_change").cast("int")).cast("long")
    return state.select(*ORDER_KEY, *_STATE_VALUE_COLS, "first_created_date",
                        versions.alias("versions"))


def order_upsert(spark: SparkSession, root: str, table_root: str, checkpoint: str,
                 files_per_batch: int | None = None):
    """Upsert each micro-batch into a versioned state table, idempotently per batch id."""
    table = TableVersions(spark, table_root)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if not table.has_version(version):  # else committed before a restart: replay changes nothing
            upsert_order_state(table, batch, version)

    q = (read_stream(spark, root, "sales_orders", files_per_batch).writeStream
         .foreachBatch(upsert).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return q


# --- hourly queue alerts -----------------------------------------------------------------

QUEUE_ALERT_COLUMNS = ["window_start", "window_end", "warehouse_name", "queries", "avg_queue_s",
                       "max_queue_s", "severity"]


def queue_alert_windows(qh: DataFrame, control: DataFrame | None, watermark: str = "2 days",
                        threshold_s: float = 5.0, high_s: float = 10.0) -> DataFrame:
    q = qh.select("query_id", "warehouse_name", "queued_overload_time", _event_time("start_time"))
    if control is not None:
        q = q.unionByName(control.select(F.lit(None).cast("string").alias("query_id"),
                                         F.lit(None).cast("string").alias("warehouse_name"),
                                         F.lit(None).cast("long").alias("queued_overload_time"),
                                         "event_time"))
    q = (q.withWatermark("event_time", watermark).dropDuplicatesWithinWatermark(["query_id"])
         .filter(F.col("warehouse_name").isNotNull()))
    g = q.groupBy(F.window("event_time", "1 hour"), "warehouse_name").agg(
        F.count(F.lit(1)).alias("queries"),
        F.avg(F.col("queued_overload_time") / 1000.0).alias("avg_queue_s"),
        F.max(F.col("queued_overload_time") / 1000.0).alias("max_queue_s"))
    return (g.filter(F.col("avg_queue_s") > threshold_s)
            .select(F.col("window.start").cast("timestamp_ntz").alias("window_start"),
                    F.col("window.end").cast("timestamp_ntz").alias("window_end"),
                    "warehouse_name", "queries", "avg_queue_s", "max_queue_s",
                    F.when(F.col("avg_queue_s") > high_s, "HIGH").otherwise("MEDIUM")
                    .alias("severity")))


def queue_alerts(spark: SparkSession, root: str, sink: str, checkpoint: str, control_dir: str,
                 files_per_batch: int | None = None):
    ensure_control_dir(spark, control_dir)
    with utc_session(spark):
        out = queue_alert_windows(read_stream(spark, root, "query_history", files_per_batch),
                                  control_stream(spark, control_dir))
        q = (out.writeStream.format("parquet").option("path", sink)
             .option("checkpointLocation", checkpoint).outputMode("append")
             .trigger(availableNow=True).start())
        q.awaitTermination()
    return q


# --- bounded runs returning the final result ---------------------------------------------

def _scratch(spark: SparkSession, name: str) -> str:
    from ..session import fresh_location
    return fresh_location(spark, name)


def stream_o2c_events(spark: SparkSession, root: str) -> DataFrame:
    """Run the event stream over the extracts, stop, restart from the checkpoint with
    the end-of-input signal, and return everything the sink holds."""
    base = _scratch(spark, "o2c-events")
    sink, ck, ctl = f"{base}/events", f"{base}/checkpoint", f"{base}/control"
    order_to_cash_events(spark, root, sink, ck, ctl)
    signal_end_of_input(spark, ctl)
    order_to_cash_events(spark, root, sink, ck, ctl)
    return spark.read.parquet(sink).select(*_EVENT_COLS)


def stream_order_upsert(spark: SparkSession, root: str) -> DataFrame:
    base = _scratch(spark, "order-upsert")
    order_upsert(spark, root, f"{base}/state", f"{base}/checkpoint")
    return current_state_view(TableVersions(spark, f"{base}/state").read(ORDER_STATE_SCHEMA))


def stream_queue_alerts(spark: SparkSession, root: str) -> DataFrame:
    base = _scratch(spark, "queue-alerts")
    sink, ck, ctl = f"{base}/alerts", f"{base}/checkpoint", f"{base}/control"
    queue_alerts(spark, root, sink, ck, ctl)
    signal_end_of_input(spark, ctl)
    queue_alerts(spark, root, sink, ck, ctl)
    return spark.read.parquet(sink).select(*QUEUE_ALERT_COLUMNS)
