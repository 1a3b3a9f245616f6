"""Loading the marts into stored tables: replace, merge, append, delete+insert.

Each job computes its batch with the module that owns the mart, finds the
stored files that the batch touches, computes their next rows with an operator
of ``operators.maintenance`` and stores these in place of the touched files
(never overwriting what is being read).  Re-running a job on unchanged inputs
leaves every stored row as it was.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import as_datetime, date_lit, ts_ntz
from ..operators import checks as C
from ..operators.maintenance import (SchemaMismatch, TableVersions, assert_unique_batch, delete_insert,
                                     merge_upsert, new_entries, row_hash, rows_after)
from ..sources.tables import Sources
from . import order_to_cash as O
from . import portfolio as P
from . import receivables as R
from . import runs

AUDIT = ["run_id", "batch_id", "loaded_at", "updated_at"]


def contract_violations(df: DataFrame, contract: T.StructType, ordered: bool = True) -> list[str]:
    """Differences between a frame's columns and a contract of names and types."""
    got = [(f.name, f.dataType) for f in df.schema.fields]
    want = [(f.name, f.dataType) for f in contract.fields]
    out = []
    if ordered and [n for n, _ in got] != [n for n, _ in want]:
        out.append(f"column order {[n for n, _ in got]} != {[n for n, _ in want]}")
    gd, wd = dict(got), dict(want)
    out += [f"missing {n}" for n in wd if n not in gd]
    out += [f"unexpected {n}" for n in gd if n not in wd]
    out += [f"{n}: {gd[n].simpleString()} != {wd[n].simpleString()}" for n in wd
            if n in gd and gd[n] != wd[n]]
    return out


def enforce_contract(df: DataFrame, contract: T.StructType) -> DataFrame:
    bad = contract_violations(df, contract)
    if bad:
        raise SchemaMismatch("; ".join(bad))
    return df


# --- reconciliation mart: merge on the three keys with audit columns ----------------------

def merge_with_audit(stored: DataFrame | None, batch: DataFrame, keys: Sequence[str],
                     run_id: str, model: str, now) -> DataFrame:
    """Merge a batch into a stored mart that carries audit columns.

    Matched rows whose business columns changed take the new values, the run
    and batch ids and a new update time, keeping their first load time;
    unchanged rows stay exactly as stored; new keys are inserted; nothing is
    deleted.  Changes are detected by a hash of the business columns.
    """
    keys = list(keys)
    business = [c for c in batch.columns if c not in keys]
    t = ts_ntz(as_datetime(now))
    b = batch.withColumn("row_hash", row_hash(keys + business)).withColumns({
        "run_id": F.lit(run_id), "batch_id": F.md5(F.lit(run_id + model)),
        "loaded_at": t, "updated_at": t})
    if stored is None:
        return b
    cols = b.columns
    s = stored.select(*keys, F.struct(*[c for c in cols if c not in keys]).alias("s"))
    n = b.select(*keys, F.struct(*[c for c in cols if c not in keys]).alias("n"))
    j = s.join(n, keys, "full")
    same = F.col("s.row_hash") == F.col("n.row_hash")
    take_new = F.col("s").isNull() | (F.col("n").isNotNull() & ~same)
    out = []
    for c in cols:
        if c in keys:
            out.append(F.col(c))
        elif c == "loaded_at":
            out.append(F.coalesce(F.col("s.loaded_at"), F.col("n.loaded_at")).alias(c))
        else:
            out.append(F.when(take_new, F.col(f"n.{c}")).otherwise(F.col(f"s.{c}")).alias(c))
    return j.select(*out)


def new_or_changed(stored: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Batch rows that ``merge_with_audit`` has not stored with the same values."""
    values = [*keys, *(c for c in batch.columns if c not in keys)]
    return (batch.withColumn("row_hash", row_hash(values))
            .join(stored.select(*keys, "row_hash"), [*keys, "row_hash"], "left_anti").select(*batch.columns))


def load_reconciliation(spark: SparkSession, root: str, target: str, run_id: str,
                        now="2025-01-01 00:00:00", as_of=O.AS_OF) -> C.CheckReport:
    """Merge the new and changed rows of the reconciliation mart into ``target`` and check its keys."""
    table = TableVersions(spark, target)
    batch, stored = O.recon_from_sources(spark, root, as_of), table.read()

    def merge(rows: DataFrame | None, changes: DataFrame) -> DataFrame:
        return merge_with_audit(rows, changes, O.RECON_KEY, run_id, "o2c_reconciliation", now)

    if stored is None:
        table.commit(merge(None, batch))
    else:
        changed = new_or_changed(stored, batch, O.RECON_KEY).persist()
        if not changed.isEmpty():
            table.merge(changed, O.RECON_KEY, merge)
        changed.unpersist()
    written = table.read()
    return C.run_checks(written, [C.check_unique(written, O.RECON_KEY, name="recon_keys_unique"),
                                  C.check_not_null(O.RECON_KEY, name="recon_keys_not_null")],
                        "o2c_reconciliation")


# --- event tables: append after the stored high-water mark --------------------------------

EVENT_CONTRACT = T.StructType([
    T.StructField("event_id", T.StringType()), T.StructField("event_type", T.StringType()),
    T.StructField("source_system", T.StringType()), T.StructField("entity_id", T.StringType()),
    T.StructField("entity_line", T.IntegerType()), T.StructField("event_date", T.DateType()),
    T.StructField("amount", T.DecimalType(18, 2)), T.StructField("currency_code", T.StringType()),
    T.StructField("customer_id", T.StringType())])


def load_lifecycle_events(spark: SparkSession, root: str, target: str) -> str:
    """Append events dated after the stored maximum; no event id twice; contract enforced."""
    table = TableVersions(spark, target)
    batch = enforce_contract(O.events_from_sources(spark, root), EVENT_CONTRACT)
    return table.append(rows_after(table.read(), batch, "event_date", id_cols=["event_id"]))


def load_client_events(spark: SparkSession, root: str, target: str) -> str:
    table = TableVersions(spark, target)
    batch = P.client_events_from_sources(spark, root)
    return table.append(rows_after(table.read(), batch, "event_date", id_cols=["event_id"]))


# --- delete + insert -----------------------------------------------------------------------

def load_daily_facts(spark: SparkSession, root: str, target: str, as_of=O.AS_OF,
                     days: int = 3) -> str:
    """Replace stored facts of the window that the batch carries.

    The table is partitioned by date, so files of dates before the window stay untouched.
    """
    table = TableVersions(spark, target)
    src = Sources(spark, root)
    batch = O.daily_facts(src.raw("sales_orders"), src.raw("invoices"), src.raw("payments"),
                          src.raw("payment_terms"), as_of, days)
    lo = F.date_sub(date_lit(as_of), days)
    in_window = F.col("business_date") >= lo
    if table.read() is None:
        return table.commit(batch, partition_by=["business_date"])
    recent = table.files_of(lambda rows: rows.filter(in_window))
    return table.replace(recent, delete_insert(table.read_files(recent), batch, O.RECON_KEY, in_window))


def load_cashflows(spark: SparkSession, root: str, target: str, days: int = 3) -> str:
    """Delete and re-insert the last ``days`` transaction days present in the batch."""
    table = TableVersions(spark, target)
    batch = P.cashflow_summary_from_sources(spark, root)
    last_days = (batch.select("transaction_date").distinct()
                 .orderBy(F.col("transaction_date").desc()).limit(days))
    recent = batch.join(F.broadcast(last_days), "transaction_date", "left_semi")
    if table.read() is None:
        return table.commit(batch, partition_by=["transaction_date"])
    held = table.files_of(lambda rows: rows.join(F.broadcast(last_days), "transaction_date", "left_semi"))
    kept = table.read_files(held).join(F.broadcast(last_days), "transaction_date", "left_anti")
    return table.replace(held, kept.unionByName(recent))


# --- merges --------------------------------------------------------------------------------

AUM_KEY = ["holding_date", "account_id", "fund_id"]


def load_aum(spark: SparkSession, root: str, target: str, now="2025-01-01 00:00:00",
             batch: DataFrame | None = None) -> str:
    """Merge AUM rows on their key, updating values and keeping creation time.

    Columns new in the batch are added to the stored table (NULL for old rows).
    """
    table = TableVersions(spark, target)
    t = ts_ntz(as_datetime(now))
    b = (batch if batch is not None else P.aum_from_sources(spark, root)) \
        .withColumn("created_at", t).withColumn("updated_at", t)
    return table.merge(b, AUM_KEY, lambda rows, new: new if rows is None else merge_upsert(rows, new, AUM_KEY))


def load_order_state(spark: SparkSession, batch: DataFrame, target: str) -> str:
    """Upsert extract rows into the order current-state table, latest change winning.

    A batch holding one order line twice with different values is rejected.
    """
    keys = O.ORDER_KEY + ["changed_date"]
    assert_unique_batch(batch, keys)
    table = TableVersions(spark, target)
    from ..streaming.jobs import upsert_order_state
    return upsert_order_state(table, batch)


def order_state_view(spark: SparkSession, target: str) -> DataFrame:
    from ..streaming.jobs import current_state_view
    return current_state_view(TableVersions(spark, target).read())


def load_customer_history(spark: SparkSession, root: str, target: str) -> str:
    """Advance the stored customer history with the master extract's change rows."""
    table = TableVersions(spark, target)
    nxt = R.advance_customer_history(table.read(), Sources(spark, root).raw("customer_master"))
    return table.commit(nxt)


# --- run logs --------------------------------------------------------------------------------

def load_run_logs(spark: SparkSession, root: str, run_log: str, model_log: str) -> tuple[str, str]:
    """Append one closed row per run and one row per model statement, idempotent on ids."""
    st = runs.tagged_statements(runs.query_log(spark, root))
    runs_t, models_t = TableVersions(spark, run_log), TableVersions(spark, model_log)
    run_rows = runs.run_history(st)
    model_rows = st.filter(F.col("is_model")).select(
        F.col("query_id").alias("log_id"), "run_id", "project", "model",
        F.col("execution_status").alias("status"), "error_message",
        F.col("start_time").alias("started_at"), F.col("end_time").alias("ended_at"),
        (F.col("total_elapsed_time") / 1000.0).alias("execution_seconds"),
        F.col("rows_produced").alias("rows_affected"))
    a = runs_t.append(new_entries(runs_t.read(), run_rows, ["run_id"]))
    b = models_t.append(new_entries(models_t.read(), model_rows, ["log_id"]))
    return a, b
