"""Data quality over the raw sources: checks, key health, NULL profile,
referential integrity, freshness, a scorecard, and ingest with quarantine.

Every profile is a handful of aggregates per table: one pass computes all
counts of a table (``count_if`` per column or rule), and ``stack`` turns
the one-row result into one row per column or check.  Referential checks
are anti joins of distinct keys, so a key repeated many times in the child
is shuffled once per map task, not once per row.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import as_datetime, count_if, ratio_pct, ts_ntz, round_double
from ..operators import checks as C
from ..sources.schemas import COPY_KEYS, SCHEMAS
from ..sources.tables import Sources, enforce_schema
from . import order_to_cash as O2C

NOW = _dt.datetime(2025, 1, 1)

PRIMARY_KEYS = {
    "sales_orders": ["source_system", "order_id", "order_line"],
    "invoices": ["source_system", "invoice_id", "invoice_line"],
    "payments": ["payment_id"],
    "ar_items": ["source_system", "company_code", "accounting_doc", "account_doc_line_item",
                 "fiscal_year"],
    "customer_master": ["customer_num_sk", "source_system"],
    "holdings": ["holding_date", "account_id", "fund_id"],
    "fund_transactions": ["transaction_id"],
    "query_history": ["query_id"],
}
# Duplicate detection keys: as the primary keys, but customer versions are distinct rows.
DUPLICATE_KEYS = {**PRIMARY_KEYS,
                  "customer_master": ["customer_num_sk", "source_system", "update_ts"]}

# Child columns -> parent table and columns.
RELATIONSHIPS = (
    ("invoices", ["source_system", "order_id"], "sales_orders", ["source_system", "order_id"]),
    ("payments", ["source_system", "invoice_id"], "invoices", ["source_system", "invoice_id"]),
    ("sales_orders", ["source_system", "customer_id"], "customer_master",
     ["source_system", "customer_num_sk"]),
    ("ar_items", ["source_system", "customer_num_sk"], "customer_master",
     ["source_system", "customer_num_sk"]),
    ("holdings", ["fund_id"], "nav_prices", ["fund_id"]),
    ("holdings", ["account_id"], "fund_accounts", ["account_id"]),
    ("fund_transactions", ["account_id"], "fund_accounts", ["account_id"]),
)

# Load-time column and freshness class of each source.
FRESHNESS = {
    "sales_orders": ("created_date", "transactional"),
    "invoices": ("created_date", "transactional"),
    "payments": ("created_date", "transactional"),
    "ar_items": ("load_ts", "transactional"),
    "customer_master": ("update_ts", "master"),
    "fund_accounts": ("update_ts", "master"),
    "payment_terms": ("update_ts", "reference"),
    "holdings": ("created_ts", "transactional"),
    "fund_transactions": ("created_ts", "transactional"),
    "nav_prices": ("created_ts", "reference"),
    "fx_rates": ("created_ts", "reference"),
    "query_history": ("end_time", "transactional"),
}

TRANSACTION_TYPES = ("BUY", "SELL", "TRANSFER_IN", "TRANSFER_OUT", "DIVIDEND", "FEE")


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def any_null(cols: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def pk_health(df: DataFrame, keys: Sequence[str], table: str) -> DataFrame:
    """Rows, distinct non-NULL keys, duplicates and NULL keys of one table, in one pass."""
    g = df.agg(F.count(F.lit(1)).alias("rows"), count_if(any_null(keys)).alias("null_keys"),
               F.count_distinct(*[F.col(k) for k in keys]).alias("distinct_keys"))
    dup = F.col("rows") - F.col("null_keys") - F.col("distinct_keys")
    return g.select(
        F.lit(table).alias("table_name"), "rows", "distinct_keys", dup.alias("duplicates"),
        "null_keys", ratio_pct("distinct_keys", "rows", 2).alias("uniqueness_pct"),
        F.when((dup == 0) & (F.col("null_keys") == 0), "PASS").otherwise("FAIL").alias("status"))


def pk_validation(src: Sources, keys: dict[str, list[str]] = PRIMARY_KEYS) -> DataFrame:
    return _union([pk_health(src.raw(t), k, t) for t, k in keys.items()])


def duplicate_health(df: DataFrame, keys: Sequence[str], table: str) -> DataFrame:
    """Duplicate groups, their rows and the largest group, via a two-level aggregate."""
    per_key = df.filter(~any_null(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    g = per_key.agg(count_if(F.col("__n") > 1).alias("duplicate_groups"),
                    F.sum(F.when(F.col("__n") > 1, F.col("__n")).otherwise(0)).alias("duplicate_rows"),
                    F.max("__n").alias("__max"))
    largest = F.greatest(F.coalesce("__max", F.lit(1)), F.lit(1)).cast("long")
    sev = (F.when(F.col("duplicate_groups") == 0, "NONE")
           .when(largest <= 2, "MINOR").otherwise("SIGNIFICANT"))
    return g.select(F.lit(table).alias("table_name"),
                    F.col("duplicate_groups").cast("long").alias("duplicate_groups"),
                    F.coalesce("duplicate_rows", F.lit(0)).cast("long").alias("duplicate_rows"),
                    largest.alias("largest_group"), sev.alias("severity"))


def duplicate_key_summary(src: Sources, keys: dict[str, list[str]] = DUPLICATE_KEYS) -> DataFrame:
    return _union([duplicate_health(src.raw(t), k, t) for t, k in keys.items()])


NULL_BANDS = ((1, "LOW"), (5, "MEDIUM"), (20, "HIGH"))


def null_profile_table(df: DataFrame, table: str) -> DataFrame:
    """NULL-or-blank rate of every column of one table in a single aggregate."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    names = []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f.name)
        missing = c.isNull()
        if isinstance(f.dataType, T.StringType):
            missing = missing | (F.trim(c) == "")
        aggs.append(count_if(missing).alias(f"__m{i}"))
        names.append(f.name)
    g = df.agg(*aggs)
    stack = ", ".join(f"'{n}', __m{i}" for i, n in enumerate(names))
    u = g.selectExpr("__rows as rows", f"stack({len(names)}, {stack}) as (column_name, missing)")
    pct = ratio_pct("missing", "rows", 2)
    band = F.when(F.col("missing") == 0, "NONE")
    for edge, label in NULL_BANDS:
        band = band.when(pct < edge, label)
    return u.select(F.lit(table).alias("table_name"), "column_name", "rows",
                    F.col("missing").cast("long").alias("missing"), pct.alias("missing_pct"),
                    band.otherwise("CRITICAL").alias("band"))


def null_profile(src: Sources, tables=("sales_orders", "invoices", "payments")) -> DataFrame:
    return _union([null_profile_table(src.raw(t), t) for t in tables])


def relationship_row(child: DataFrame, parent: DataFrame, child_cols, parent_cols,
                     name: str) -> DataFrame:
    ck = child.filter(~any_null(child_cols)).groupBy(*child_cols).agg(
        F.count(F.lit(1)).alias("__rows"))
    pk = parent.select(*[F.col(p).alias(c) for p, c in zip(parent_cols, child_cols)]).distinct()
    orphans = ck.join(pk, list(child_cols), "left_anti")
    counts = ck.agg(F.count(F.lit(1)).alias("child_keys"))
    pcount = pk.agg(F.count(F.lit(1)).alias("parent_keys"))
    o = orphans.agg(F.count(F.lit(1)).alias("orphan_keys"),
                    F.coalesce(F.sum("__rows"), F.lit(0)).alias("orphan_rows"))
    return counts.crossJoin(pcount).crossJoin(o).select(
        F.lit(name).alias("relationship"), "child_keys", "parent_keys", "orphan_keys",
        F.col("orphan_rows").cast("long").alias("orphan_rows"),
        F.when(F.col("orphan_keys") == 0, "PASS").otherwise("FAIL").alias("status"))


def relationship_name(child: str, cols: Sequence[str], parent: str) -> str:
    return f"{child}.{','.join(cols)}->{parent}"


def relationship_check(src: Sources, rels=RELATIONSHIPS) -> DataFrame:
    return _union([relationship_row(src.raw(c), src.raw(p), cc, pc, relationship_name(c, cc, p))
                   for c, cc, p, pc in rels])


# Freshness limits in hours: (fresh up to, warning up to); None = never stale.
FRESHNESS_LIMITS = {"transactional": (24, 48), "master": (48, 72), "reference": (72, None)}


def source_freshness(src: Sources, now=NOW) -> DataFrame:
    now_ts = ts_ntz(as_datetime(now))
    rows = []
    for table, (col, cls) in FRESHNESS.items():
        rows.append(src.raw(table).agg(F.max(col).alias("last_load"))
                    .select(F.lit(table).alias("table_name"), F.lit(cls).alias("source_class"),
                            "last_load"))
    u = _union(rows)
    hours = F.timestamp_diff("HOUR", F.date_trunc("hour", "last_load").cast("timestamp_ntz"),
                             F.date_trunc("hour", now_ts).cast("timestamp_ntz"))
    u = u.withColumn("hours_since", hours.cast("long"))
    status = None
    for cls, (fresh, warn) in FRESHNESS_LIMITS.items():
        is_cls = F.col("source_class") == cls
        h = F.col("hours_since")
        lab = F.when(h <= fresh, "Fresh")
        lab = lab.when(h <= warn, "Warning").otherwise("Stale") if warn is not None \
            else lab.otherwise("Warning")
        status = F.when(is_cls, lab) if status is None else status.when(is_cls, lab)
    return u.withColumn("status", status)


def quality_scorecard(completeness: DataFrame, counts: DataFrame, nulls: DataFrame,
                      pks: DataFrame) -> DataFrame:
    c = completeness.select(F.col("completeness_score").alias("completeness"))
    cp = counts.agg((100.0 * count_if(F.col("band") == "EXACT_MATCH") / F.count(F.lit(1)))
                    .alias("counts_pass_pct"))
    npct = nulls.agg((100.0 * count_if(F.col("band").isin("NONE", "LOW")) / F.count(F.lit(1)))
                     .alias("nulls_pass_pct"))
    pp = pks.agg((100.0 * count_if(F.col("status") == "PASS") / F.count(F.lit(1)))
                 .alias("pk_pass_pct"))
    j = c.crossJoin(cp).crossJoin(npct).crossJoin(pp)
    score = round_double(0.3 * F.col("completeness") + 0.3 * F.col("counts_pass_pct")
                    + 0.2 * F.col("nulls_pass_pct") + 0.2 * F.col("pk_pass_pct"), 1)
    grade = (F.when(score >= 95, "A").when(score >= 90, "B").when(score >= 80, "C")
             .otherwise("D"))
    return j.select("completeness", "counts_pass_pct", "nulls_pass_pct", "pk_pass_pct",
                    score.alias("overall_score"), grade.alias("grade"))


# --- declared checks on the raw sources -------------------------------------------------

def source_checks(src: Sources) -> list[tuple[str, DataFrame, list]]:
    """(table, frame, checks) for every declared source check."""
    so, inv, pay = src.raw("sales_orders"), src.raw("invoices"), src.raw("payments")
    return [
        ("sales_orders", so, [
            C.check_not_null(["customer_id"], name="orders_customer_not_null"),
            C.check_unique(so, PRIMARY_KEYS["sales_orders"], name="orders_key_unique",
                           severity="warn")]),
        ("invoices", inv, [
            C.check_accepted_values("invoice_status", ["POSTED", "CANCELLED"],
                                    name="invoice_status_accepted"),
            C.check_relationship(inv, so, ["source_system", "order_id"],
                                 ["source_system", "order_id"], name="invoice_order_exists")]),
        ("payments", pay, [
            C.check_relationship(pay, inv, ["source_system", "invoice_id"],
                                 ["source_system", "invoice_id"], name="payment_invoice_exists"),
            C.RowCheck("payment_amount_non_negative", F.col("payment_amount_lcl") < 0)]),
        ("ar_items", src.raw("ar_items"), [
            C.check_not_null(["net_due_date"], name="ar_due_date_not_null", severity="warn")]),
        ("holdings", src.raw("holdings"), [
            C.RowCheck("holding_quantity_non_negative", F.col("quantity") < 0)]),
        ("fund_transactions", src.raw("fund_transactions"), [
            C.RowCheck("transaction_type_accepted",
                       ~F.coalesce(F.col("transaction_type").isin(*TRANSACTION_TYPES),
                                   F.lit(False)), severity="warn")]),
    ]


def run_source_checks(src: Sources, store: str | None = None) -> DataFrame:
    """One result per declared check; with ``store``, failing rows go to store/<check>."""
    reports = [C.run_checks(df, checks, table, store=store)
               for table, df, checks in source_checks(src)]
    return _union([r.results for r in reports])


def check_sources_or_fail(spark: SparkSession, root: str, store: str) -> DataFrame:
    """Run the source checks, store failing rows and fail on error-severity failures."""
    res = run_source_checks(Sources(spark, root), store).cache()
    C.raise_on_errors(res)
    return res


# --- ingest with quarantine -------------------------------------------------------------

INGEST_TABLES = ("sales_orders", "invoices", "payments")
BUSINESS_DATE = {"sales_orders": "order_date", "invoices": "invoice_date",
                 "payments": "payment_date"}


def ingest_outcomes(src: Sources) -> dict[str, DataFrame]:
    """Per extract: distinct rows with their copy count and first failing reason.

    Identical rows are collapsed by an aggregate on the copy key (partial,
    map-side), keeping the count; all but one copy of each are
    ``duplicate_row`` and the kept copy is judged by the table's rules.
    """
    so, inv, pay = src.raw("sales_orders"), src.raw("invoices"), src.raw("payments")
    out = {}

    def collapse(df: DataFrame, name: str) -> DataFrame:
        keys = COPY_KEYS[name]
        rest = [c for c in df.columns if c not in keys]
        return df.groupBy(*keys).agg(*[F.first(c).alias(c) for c in rest],
                                     F.count(F.lit(1)).alias("__copies")).select(
            *df.columns, "__copies")

    o = collapse(so, "sales_orders")
    out["sales_orders"] = o.withColumn(
        "__reason", F.when(F.col("customer_id").isNull(), "missing_customer")
        .when(F.col("order_amount_usd").isNull(), "missing_usd_amount"))
    first_order = so.groupBy("source_system", "order_id").agg(
        F.min("order_date").alias("__first_order"))
    i = collapse(inv, "invoices").join(first_order, ["source_system", "order_id"], "left")
    out["invoices"] = i.withColumn(
        "__reason", F.when(F.col("__first_order").isNull(), "orphan_invoice")
        .when(F.col("invoice_date") < F.col("__first_order"), "invoice_before_order")
    ).drop("__first_order")
    inv_keys = inv.select("source_system", "invoice_id").distinct().withColumn("__inv", F.lit(1))
    p = collapse(pay, "payments").join(inv_keys, ["source_system", "invoice_id"], "left")
    out["payments"] = p.withColumn(
        "__reason", F.when(F.col("__inv").isNull(), "orphan_payment")
        .when(F.col("clearing_date").isNull() & F.coalesce(F.col("cleared_flag"), F.lit(False)),
              "inconsistent_clearing")).drop("__inv")
    return out


def ingest_report(src: Sources) -> DataFrame:
    """Rows per table and outcome; the rows of a table add up to its raw row count."""
    parts = []
    for name, df in ingest_outcomes(src).items():
        dup = df.filter(F.col("__copies") > 1).agg(
            F.sum(F.col("__copies") - 1).alias("rows")).select(
            F.lit(name).alias("table_name"), F.lit("duplicate_row").alias("outcome"), "rows")
        judged = df.groupBy(F.coalesce("__reason", F.lit("ACCEPTED")).alias("outcome")).agg(
            F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "outcome",
                                                   "rows")
        parts += [dup.filter(F.col("rows").isNotNull()), judged]
    return _union(parts).select("table_name", "outcome", F.col("rows").cast("long").alias("rows"))


def ingest_sources(spark: SparkSession, root: str, accepted_root: str,
                   quarantine_root: str) -> DataFrame:
    """Ingest the order, invoice and payment extracts.

    Accepted rows are appended to ``accepted_root/<table>`` partitioned by
    business date, rejected rows with their reason to
    ``quarantine_root/<table>``.  Rows already ingested (same copy key) are
    skipped, so a rerun over the same files adds nothing.
    """
    src = Sources(spark, root)
    for name in INGEST_TABLES:
        enforce_schema(spark, root, name)
    for name, df in ingest_outcomes(src).items():
        keys = COPY_KEYS[name]
        cols = [c for c in df.columns if not c.startswith("__")]
        acc = df.filter(F.col("__reason").isNull()).select(*cols)
        dups = (df.filter(F.col("__copies") > 1)
                .withColumn("__i", F.explode(F.sequence(F.lit(2), F.col("__copies"))))
                .select(*cols, F.lit("duplicate_row").alias("reason")))
        rej = df.filter(F.col("__reason").isNotNull()).select(
            *cols, F.col("__reason").alias("reason")).unionByName(dups)
        acc_path = f"{accepted_root.rstrip('/')}/{name}"
        q_path = f"{quarantine_root.rstrip('/')}/{name}"
        if _exists(spark, acc_path):
            acc = _anti_null_safe(acc, spark.read.parquet(acc_path).select(*keys).distinct(), keys)
        if _exists(spark, q_path):
            seen = spark.read.parquet(q_path).select(*keys, "reason").distinct()
            rej = _anti_null_safe(rej, seen, keys + ["reason"])
        acc.write.mode("append").partitionBy(BUSINESS_DATE[name]).parquet(acc_path)
        rej.write.mode("append").parquet(q_path)
    return ingest_report(src)


def _anti_null_safe(df: DataFrame, seen: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key (NULL equal to NULL) is not in ``seen``."""
    s = seen.select(*[F.col(k).alias(f"__s_{k}") for k in keys])
    cond = None
    for k in keys:
        c = df[k].eqNullSafe(s[f"__s_{k}"])
        cond = c if cond is None else (cond & c)
    return df.join(s, cond, "left_anti")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


# --- jobs over a folder of source tables -----------------------------------------------

def source_quality_checks(spark, root):
    return run_source_checks(Sources(spark, root))


def pk_validation_from_sources(spark, root):
    return pk_validation(Sources(spark, root))


def duplicate_key_summary_from_sources(spark, root):
    return duplicate_key_summary(Sources(spark, root))


def null_profile_from_sources(spark, root):
    return null_profile(Sources(spark, root))


def relationship_check_from_sources(spark, root):
    return relationship_check(Sources(spark, root))


def source_freshness_from_sources(spark, root):
    return source_freshness(Sources(spark, root))


def quality_scorecard_from_sources(spark, root):
    src = Sources(spark, root)
    return quality_scorecard(O2C.o2c_completeness_score(spark, root),
                             O2C.layer_count_reconciliation(spark, root), null_profile(src),
                             pk_validation(src))


def o2c_source_ingest(spark, root):
    return ingest_report(Sources(spark, root))


PK_VALIDATION_SQL = " union all ".join(
    f"""select '{t}' as table_name, count(*) as rows,
       count(distinct case when {' and '.join(f'{k} is not null' for k in ks)}
                           then ({', '.join(ks)}) end) as distinct_keys,
       count(*) - count(*) filter (where {' or '.join(f'{k} is null' for k in ks)})
         - count(distinct case when {' and '.join(f'{k} is not null' for k in ks)}
                               then ({', '.join(ks)}) end) as duplicates,
       count(*) filter (where {' or '.join(f'{k} is null' for k in ks)}) as null_keys,
       round(100.0 * count(distinct case when {' and '.join(f'{k} is not null' for k in ks)}
                                         then ({', '.join(ks)}) end) / count(*), 2)
         as uniqueness_pct,
       case when count(*) - count(distinct case when {' and '.join(f'{k} is not null' for k in ks)}
                                                then ({', '.join(ks)}) end) = 0
            then 'PASS' else 'FAIL' end as status
from {t}""" for t, ks in PRIMARY_KEYS.items())


# --- audit columns of written marts --------------------------------------------------------

def audit_validation(mart: DataFrame, table: str, run_col: str = "run_id",
                     batch_col: str | None = "batch_id", loaded_col: str = "loaded_at",
                     updated_col: str = "updated_at") -> DataFrame:
    """Populated shares of the audit columns, distinct runs and batches, load range, validity."""
    n = F.count(F.lit(1))
    aggs = [n.alias("rows"),
            ratio_pct(F.count(run_col), n, 2).alias("run_id_pct"),
            ratio_pct(F.count(batch_col) if batch_col else F.lit(None), n, 2).alias("batch_id_pct"),
            ratio_pct(F.count(loaded_col), n, 2).alias("loaded_at_pct"),
            ratio_pct(F.count(updated_col), n, 2).alias("updated_at_pct"),
            F.count_distinct(run_col).alias("distinct_runs"),
            (F.count_distinct(batch_col) if batch_col else F.lit(None).cast("long"))
            .alias("distinct_batches"),
            F.min(loaded_col).alias("first_loaded_at"), F.max(loaded_col).alias("last_loaded_at"),
            count_if(F.col(updated_col) < F.col(loaded_col)).alias("__bad_order")]
    g = mart.agg(*aggs)
    valid = ((F.col("run_id_pct") == 100) & (F.col("loaded_at_pct") == 100)
             & (F.col("updated_at_pct") == 100) & (F.col("__bad_order") == 0)
             & (F.coalesce(F.col("batch_id_pct"), F.lit(100.0)) == 100))
    return g.select(F.lit(table).alias("table_name"), *[c for c in g.columns if c != "__bad_order"],
                    F.when(valid, "VALID").otherwise("INVALID").alias("status"))


def audit_column_validation(spark, root, run_id: str = "scheduled-run",
                            now="2025-01-01 00:00:00"):
    """Audit columns of the reconciliation and AUM marts as a load writes them."""
    from .loads import merge_with_audit
    from . import portfolio as P
    recon = merge_with_audit(None, O2C.recon_from_sources(spark, root), O2C.RECON_KEY, run_id,
                             "o2c_reconciliation", now)
    t = ts_ntz(as_datetime(now))
    aum = (P.aum_from_sources(spark, root)
           .withColumns({"run_id": F.lit(run_id), "loaded_at": t, "updated_at": t}))
    return audit_validation(recon, "o2c_reconciliation").unionByName(
        audit_validation(aum, "aum_summary", batch_col=None))


# --- validation history --------------------------------------------------------------------

VALIDATION_COLUMNS = ["validation_id", "validation_date", "module", "row_seq", "payload",
                      "highlight", "verdict"]


def record_validation(results: DataFrame, highlight: Column, history: DataFrame | None,
                      module: str, as_of, order_by: Sequence[str], allow_empty: bool = False
                      ) -> DataFrame:
    """Store each result row as JSON under the day's next validation id, with a verdict.

    The verdict is FAIL when any row is highlighted, ERROR when there are no
    rows (unless the module allows that), else PASS.  The next id and the
    verdict are one-row aggregates joined back, never collected.
    """
    spark = results.sparkSession
    day = F.lit(as_of if isinstance(as_of, _dt.date) else _dt.date.fromisoformat(as_of))
    if history is None:
        history = spark.createDataFrame([], "validation_id int, validation_date date, "
                                            "module string, row_seq int, payload string, "
                                            "highlight boolean, verdict string")
    next_id = (history.filter((F.col("validation_date") == day) & (F.col("module") == module))
               .agg((F.coalesce(F.max("validation_id"), F.lit(0)) + 1).alias("validation_id")))
    from pyspark.sql import Window as W
    rows = results.select(F.to_json(F.struct(*results.columns)).alias("payload"),
                          F.coalesce(highlight, F.lit(False)).alias("highlight"),
                          F.row_number().over(W.orderBy(*order_by)).alias("row_seq"))
    summary = rows.agg(F.count(F.lit(1)).alias("__n"), F.bool_or("highlight").alias("__any"))
    verdict = (F.when(F.coalesce(F.col("__any"), F.lit(False)), "FAIL")
               .when((F.col("__n") == 0) & F.lit(not allow_empty), "ERROR").otherwise("PASS"))
    body = rows.crossJoin(F.broadcast(next_id)).crossJoin(F.broadcast(summary))
    new = body.select(F.col("validation_id").cast("int"), day.alias("validation_date"),
                      F.lit(module).alias("module"), F.col("row_seq").cast("int"), "payload",
                      "highlight", verdict.alias("verdict"))
    if not allow_empty:
        # an empty run still leaves one row carrying its ERROR verdict
        marker = (next_id.crossJoin(summary).filter(F.col("__n") == 0)
                  .select(F.col("validation_id").cast("int"), day.alias("validation_date"),
                          F.lit(module).alias("module"), F.lit(0).alias("row_seq"),
                          F.lit(None).cast("string").alias("payload"),
                          F.lit(False).alias("highlight"), F.lit("ERROR").alias("verdict")))
        new = new.unionByName(marker)
    return history.select(*VALIDATION_COLUMNS).unionByName(new.select(*VALIDATION_COLUMNS))


def validation_history_record(spark, root, as_of="2025-01-01"):
    """Record the day's order-count drift check as validation history."""
    drift = O2C.count_drift_by_system(spark, root)
    return record_validation(drift, F.col("flag") != "OK", None, "count_drift_by_system", as_of,
                             ["source_system"])


def row_count_tracking(tables: dict[str, tuple[DataFrame, str, str]]) -> DataFrame:
    """Row count and latest load time per table and layer: {name: (frame, layer, ts_col)}."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"), F.max(ts).alias("latest_load"))
             .select(F.lit(name).alias("table_name"), F.lit(layer).alias("layer"), "row_count",
                     F.col("latest_load").cast("timestamp_ntz").alias("latest_load"))
             for name, (df, layer, ts) in tables.items()]
    return _union(parts)

DUPLICATE_KEY_SUMMARY_SQL = " union all ".join(
    f"""select '{t}' as table_name,
       count(*) filter (where n > 1) as duplicate_groups,
       coalesce(sum(n) filter (where n > 1), 0) as duplicate_rows,
       greatest(coalesce(max(n), 1), 1) as largest_group,
       case when count(*) filter (where n > 1) = 0 then 'NONE'
            when greatest(coalesce(max(n), 1), 1) <= 2 then 'MINOR' else 'SIGNIFICANT' end
         as severity
from (select {', '.join(ks)}, count(*) as n from {t}
      where {' and '.join(f'{k} is not null' for k in ks)} group by all)"""
    for t, ks in DUPLICATE_KEYS.items())


def _null_profile_sql(table: str) -> str:
    parts = []
    for f in SCHEMAS[table].fields:
        miss = f"{f.name} is null" + (f" or trim({f.name}) = ''"
                                     if isinstance(f.dataType, T.StringType) else "")
        parts.append(f"select '{table}' as table_name, '{f.name}' as column_name, count(*) as rows, "
                     f"count(*) filter (where {miss}) as missing from {table}")
    return " union all ".join(parts)


NULL_PROFILE_SQL = f"""
with m as ({' union all '.join(_null_profile_sql(t) for t in ('sales_orders', 'invoices', 'payments'))})
select table_name, column_name, rows, missing, round(100.0 * missing / rows, 2) as missing_pct,
       case when missing = 0 then 'NONE' when round(100.0 * missing / rows, 2) < 1 then 'LOW'
            when round(100.0 * missing / rows, 2) < 5 then 'MEDIUM'
            when round(100.0 * missing / rows, 2) < 20 then 'HIGH' else 'CRITICAL' end as band
from m
"""

RELATIONSHIP_CHECK_SQL = " union all ".join(
    f"""select '{relationship_name(c, cc, p)}' as relationship,
       (select count(*) from (select distinct {', '.join(cc)} from {c}
                              where {' and '.join(f'{x} is not null' for x in cc)})) as child_keys,
       (select count(*) from (select distinct {', '.join(pc)} from {p})) as parent_keys,
       count(*) as orphan_keys, coalesce(sum(n), 0) as orphan_rows,
       case when count(*) = 0 then 'PASS' else 'FAIL' end as status
from (select {', '.join(cc)}, count(*) as n from {c} k
      where {' and '.join(f'{x} is not null' for x in cc)}
        and not exists (select 1 from {p} q where {' and '.join(f'k.{a} = q.{b}' for a, b in zip(cc, pc))})
      group by all)"""
    for c, cc, p, pc in RELATIONSHIPS)

SOURCE_FRESHNESS_SQL = f"""
with l as ({' union all '.join(f"select '{t}' as table_name, '{cls}' as source_class, max({c}) as last_load from {t}" for t, (c, cls) in FRESHNESS.items())}),
h as (select *, date_diff('hour', date_trunc('hour', last_load),
                          timestamp '2025-01-01 00:00:00') as hours_since from l)
select table_name, source_class, last_load, hours_since,
       case when source_class = 'transactional' then
                 case when hours_since <= 24 then 'Fresh' when hours_since <= 48 then 'Warning'
                      else 'Stale' end
            when source_class = 'master' then
                 case when hours_since <= 48 then 'Fresh' when hours_since <= 72 then 'Warning'
                      else 'Stale' end
            else case when hours_since <= 72 then 'Fresh' else 'Warning' end end as status
from h
"""
