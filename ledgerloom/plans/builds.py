"""Building the finance marts in the order of what they read, with a log that lets a failed build resume.

Each table is written to a new folder of its run, so a build never touches what an earlier one stored.  The
log under the target keeps one row per table and run; a retry takes over what succeeded before.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_location
from . import order_to_cash as otc
from . import receivables as ar

LOGGED = ("run_id string, table_name string, location string, started_at timestamp_ntz, ended_at timestamp_ntz, "
          "row_count long, key_failures long, control_total decimal(38,2), status string, error string")
RUN = ("run_id string, started_at timestamp_ntz, ended_at timestamp_ntz, tables_built int, tables_failed int, "
       "tables_skipped int, status string")


@dataclass(frozen=True)
class Mart:
    """A stored table: how it is made from the source folder and the tables it reads, and what proves it."""

    name: str
    build: Callable[[SparkSession, str, dict[str, DataFrame]], DataFrame]
    key: Sequence[str]
    reads: Sequence[str] = field(default=())
    control: str | None = None


FINANCE_MARTS = (
    Mart("customer_dimension", lambda s, root, _: ar.customer_dimension_from_sources(s, root), ar.CUSTOMER_KEY),
    Mart("ar_aging_mart", lambda s, root, _: ar.ar_aging_mart(s, root), ar.ITEM_KEY, control="amount"),
    Mart("o2c_reconciliation", lambda s, root, _: otc.recon_from_sources(s, root), otc.RECON_KEY,
         control="outstanding_amount"),
    Mart("o2c_cycle_analysis", lambda s, root, t: otc.cycle_analysis(t["o2c_reconciliation"]), otc.RECON_KEY,
         ["o2c_reconciliation"]),
    Mart("o2c_customer_summary", lambda s, root, t: otc.customer_summary(t["o2c_reconciliation"]),
         ["customer_id", "source_system"], ["o2c_reconciliation"], "total_outstanding"),
    Mart("o2c_period_summary", lambda s, root, t: otc.period_summary(t["o2c_reconciliation"]),
         ["order_month", "source_system"], ["o2c_reconciliation"], "total_outstanding"),
)


def clock() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


def proven(table: DataFrame, mart: Mart) -> tuple[int, int, object]:
    """(rows, rows whose key occurs more than once, control total) of a stored table, in one pass."""
    control = F.sum(mart.control) if mart.control else F.lit(None)
    keys = table.groupBy(*mart.key).agg(F.count(F.lit(1)).alias("n"), control.cast("decimal(38,2)").alias("total"))
    row = keys.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)),
                   F.sum("total").cast("decimal(38,2)")).first()
    return row[0], row[1], row[2]


def build_marts(spark: SparkSession, root: str, target: str, marts: Sequence[Mart] = FINANCE_MARTS,
                retry_of: str | None = None) -> str:
    """Build ``marts`` in the given order, log run and tables under ``target``, and return the run's id.

    A table that breaks is logged as ERROR, and those that read it as SKIPPED; a table with repeated keys is
    stored and logged as FAIL, and its readers are skipped too.  ``retry_of`` names an earlier run: tables that
    succeeded there are taken over, and only the others are built.
    """
    run_id, started = uuid.uuid4().hex[:12], clock()
    done = {} if retry_of is None else {r.table_name: r for r in table_log(spark, target, retry_of).collect()
                                        if r.status == "SUCCESS"}
    tables = {name: spark.read.parquet(r.location) for name, r in done.items()}
    rows, built = [], []
    for mart in marts:
        if mart.name in done:
            rows.append((run_id, *done[mart.name][1:]))
            continue
        begun, location = clock(), f"{target}/{run_id}/{mart.name}"
        if any(name not in tables for name in mart.reads):
            rows.append((run_id, mart.name, None, begun, begun, 0, 0, None, "SKIPPED", None))
            continue
        try:
            mart.build(spark, root, tables).write.parquet(location)
            table = spark.read.parquet(location)
            count, failures, total = proven(table, mart)
        except Exception as error:  # whatever breaks one table must not stop the others
            rows.append((run_id, mart.name, None, begun, clock(), 0, 0, None, "ERROR", str(error)[:1000]))
            continue
        built.append(mart.name)
        if not failures:
            tables[mart.name] = table
        rows.append((run_id, mart.name, location, begun, clock(), count, failures, total,
                     "FAIL" if failures else "SUCCESS", None))
    states = [r[8] for r in rows]
    failed, skipped = states.count("ERROR") + states.count("FAIL"), states.count("SKIPPED")
    run = (run_id, started, clock(), len(built), failed, skipped, "ERROR" if failed or skipped else "SUCCESS")
    spark.createDataFrame(rows, LOGGED).coalesce(1).write.mode("append").parquet(f"{target}/table_log")
    spark.createDataFrame([run], RUN).coalesce(1).write.mode("append").parquet(f"{target}/run_log")
    return run_id


def table_log(spark: SparkSession, target: str, run_id: str) -> DataFrame:
    return spark.read.parquet(f"{target}/table_log").where(F.col("run_id") == run_id)


def finance_marts_build(spark: SparkSession, root: str) -> DataFrame:
    """Build all finance marts into new storage and report each table: rows, key failures, control total."""
    target = fresh_location(spark, "finance-marts")
    return table_log(spark, target, build_marts(spark, root, target)).select(
        "table_name", "row_count", "key_failures", "control_total", "status")
