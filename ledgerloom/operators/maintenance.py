"""Table maintenance: refresh, merge, append, delete+insert, type-2 history.

Parquet has no row-level updates, so every operator here is a pure
function ``(stored rows, batch) -> next rows``.  ``TableVersions`` finds the
stored files that a batch touches; only their rows go through the operator
and into new files, and no location is overwritten while a plan reads it.
Each operator is one or two joins on the table key, so the cost is a shuffle
of both sides on the key -- the same a warehouse MERGE pays.
"""

from __future__ import annotations

import datetime as _dt
import json
import re
import uuid
from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import ts_ntz
from ..sources.tables import SchemaMismatch


class DuplicateBatchKeys(ValueError):
    pass


# --- writing ------------------------------------------------------------------

def full_refresh(df: DataFrame, location: str, cluster_by: Sequence[str] | None = None,
                 partition_by: Sequence[str] | None = None) -> str:
    """Replace the table at ``location`` by committing the frame as its next version.

    Clustering gives each file a range of the columns' values and sorts the rows within it, so that
    Parquet min/max statistics let later scans skip files and row groups.  Rows with one very frequent value
    are spread over several files by their hash.  Earlier versions stay in place (readers of them are
    undisturbed); nothing is deleted.
    """
    out = df if not cluster_by else (df.repartitionByRange(*cluster_by, F.xxhash64(*df.columns))
                                     .sortWithinPartitions(*cluster_by))
    return TableVersions(df.sparkSession, location).commit(out, partition_by=partition_by)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


class TableVersions:
    """A table stored as numbered, immutable versions under one folder.

    A version is a new folder plus the files that it takes over from earlier versions.  So ``append`` writes
    new rows only, ``replace`` rewrites only the files that hold changed rows, and ``commit`` stores a whole
    new state, which also joins small files.  Readers of earlier versions are unaffected and nothing is ever
    deleted.

    A version counts once its folder holds Spark's ``_SUCCESS`` marker, so an attempt that died half-way is
    ignored and never blocks the next one, which writes to a folder of its own.  One writer at a time is
    expected.  The list of files passes through Spark's driver, never their rows.
    """

    ABOUT = "_version.json"
    FOLDER = "__commit"  # folders are named like partitions, so that one scan can read several of them

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _folders(self) -> list[tuple[int, str, bool]]:
        fs, p = _fs(self.spark, self.root)
        if not fs.exists(p):
            return []
        jvm = self.spark.sparkContext._jvm
        out = []
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            number = re.fullmatch(rf"{self.FOLDER}=v(\d+)_\w+", name)
            if number:
                done = fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))
                out.append((int(number[1]), name, bool(done)))
        return sorted(out)

    def _find(self, version: int | None = None) -> str | None:
        """Folder of the latest version, or of ``version``."""
        done = [(v, name) for v, name, ok in self._folders() if ok and version in (None, v)]
        return max(done)[1] if done else None

    def latest_path(self) -> str | None:
        """Folder with the rows that the latest version wrote itself; ``read`` gives all of its rows."""
        name = self._find()
        return name and f"{self.root}/{name}"

    def has_version(self, version: int) -> bool:
        return self._find(version) is not None

    def _about(self, name: str) -> dict:
        fs, p = _fs(self.spark, f"{self.root}/{name}/{self.ABOUT}")
        stream = fs.open(p)
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(
                stream, "UTF-8"))
        finally:
            stream.close()

    def _files_in(self, part: str) -> list[str]:
        fs, p = _fs(self.spark, f"{self.root}/{part}")
        found, files = fs.listFiles(p, True), []
        while found.hasNext():
            path = found.next().getPath()
            if not path.getName().startswith(("_", ".")):
                files.append(self._relative(path.toString()))
        return files

    def _relative(self, path: str) -> str:
        return path[path.rindex(f"/{self.FOLDER}=") + 1:]

    def files(self, version: int | None = None) -> list[str]:
        """Data files of a version (the latest by default), relative to the table's folder."""
        name = self._find(version)
        if name is None:
            return []
        return sorted(f for part in [*self._about(name)["carried"], name] for f in self._files_in(part))

    def read(self, schema: T.StructType | None = None, version: int | None = None) -> DataFrame | None:
        """The latest version, or ``version``, with the columns it was written with; an empty frame of
        ``schema`` (``None`` without one) when there is no such version."""
        name = self._find(version)
        if name is None:
            return None if schema is None else self.spark.createDataFrame([], schema)
        about = self._about(name)
        return self._frame([*about["carried"], name], T.StructType.fromJson(about["schema"]))

    def _frame(self, parts: Sequence[str], schema: T.StructType) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], schema)
        return (self.spark.read.schema(T.StructType([*schema.fields, T.StructField(self.FOLDER, T.StringType())]))
                .option("basePath", self.root).parquet(*(f"{self.root}/{part}" for part in parts))
                .select(*schema.names))

    def files_of(self, chosen: Callable[[DataFrame], DataFrame]) -> list[str]:
        """Files of the latest version with rows that ``chosen``, a filter or semi join, keeps."""
        rows = chosen(self.read().withColumn("__file", F.col("_metadata.file_path")))
        return sorted(self._relative(unquote(r[0])) for r in rows.select("__file").distinct().collect())

    def read_files(self, files: Sequence[str]) -> DataFrame:
        """All rows in some files of the latest version."""
        return self._frame(files, T.StructType.fromJson(self._about(self._find())["schema"]))

    def commit(self, df: DataFrame, partition_by: Sequence[str] | None = None,
               version: int | None = None) -> str:
        """Store ``df`` as the whole next version (or as ``version``)."""
        return self._write(df, df.schema, [], list(partition_by or []), version)

    def append(self, df: DataFrame, partition_by: Sequence[str] | None = None,
               version: int | None = None) -> str:
        """Add rows; every stored file stays as it is.  ``partition_by`` counts for the first version."""
        return self.replace([], df, partition_by, version)

    def replace(self, files: Sequence[str], df: DataFrame, partition_by: Sequence[str] | None = None,
                version: int | None = None) -> str:
        """Put ``df`` in the place of some files of the latest version; the others stay as they are.

        Columns that are new in ``df`` are NULL in the rows of other files.
        """
        name = self._find()
        if name is None:
            return self.commit(df, partition_by, version)
        about, gone = self._about(name), set(files)
        known = T.StructType.fromJson(about["schema"])
        types = {f.name: f.dataType for f in known.fields}
        retyped = [f.name for f in df.schema.fields if types.get(f.name, f.dataType) != f.dataType]
        if retyped:
            raise SchemaMismatch(f"retyped columns: {retyped}")
        schema = T.StructType(known.fields + [f for f in df.schema.fields if f.name not in types])
        carried = []
        for part in [*about["carried"], name]:
            if any(f == part or f.startswith(f"{part}/") for f in gone):
                carried += [f for f in self._files_in(part) if f not in gone]
            else:
                carried.append(part)
        return self._write(df, schema, carried, about["partition_by"], version)

    def merge(self, batch: DataFrame, keys: Sequence[str],
              merged: Callable[[DataFrame | None, DataFrame], DataFrame], version: int | None = None) -> str:
        """Merge a batch into the files that hold one of its keys; the others stay as they are.

        ``merged`` gets the rows of those files (``None`` before the first version) and the batch, and returns
        what to store instead.
        """
        if self._find() is None:
            return self.commit(merged(None, batch), version=version)
        touched = self.files_of(lambda rows: rows.join(batch.select(*keys), list(keys), "left_semi"))
        return self.replace(touched, merged(self.read_files(touched), batch), version=version)

    def _write(self, df: DataFrame, schema: T.StructType, carried: list[str], partition_by: list[str],
               version: int | None) -> str:
        folders = self._folders()
        number = version if version is not None else (
            max(v for v, _, _ in folders) + 1 if folders else 1)
        path = f"{self.root}/{self.FOLDER}=v{number:06d}_{uuid.uuid4().hex[:8]}"
        # written before the data, whose _SUCCESS marker completes the version
        fs, p = _fs(self.spark, f"{path}/{self.ABOUT}")
        out = fs.create(p, True)
        try:
            out.write(bytearray(json.dumps({"schema": schema.jsonValue(), "partition_by": partition_by,
                                            "carried": carried}).encode("utf-8")))
        finally:
            out.close()
        # the folder name is new (random token), so appending into it replaces nothing
        w = df.write.mode("append")
        (w.partitionBy(*partition_by) if partition_by else w).parquet(path)
        return path


# --- hashing and audit columns ---------------------------------------------------

def row_hash(cols: Sequence[str]) -> Column:
    """MD5 of the columns as strings joined by '||', NULL rendered as '__NULL__'."""
    return F.md5(F.concat_ws("||", *[F.coalesce(F.col(c).cast("string"), F.lit("__NULL__"))
                                     for c in cols]))


def hash_key(cols: Sequence[str]) -> Column:
    """MD5 surrogate key of the columns joined by '|', NULL rendered as empty."""
    return F.md5(F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit(""))
                                    for c in cols]))


def with_row_hash(df: DataFrame, cols: Sequence[str] | None = None,
                  exclude: Sequence[str] = (), name: str = "row_hash") -> DataFrame:
    use = [c for c in (cols or df.columns) if c not in set(exclude)]
    return df.withColumn(name, row_hash(use))


def with_hash_key(df: DataFrame, cols: Sequence[str], name: str = "hash_key") -> DataFrame:
    return df.withColumn(name, hash_key(cols))


AUDIT_COLUMNS = ["run_id", "batch_id", "loaded_at", "created_at", "updated_at", "model_name",
                 "environment"]


def with_audit_columns(df: DataFrame, run_id: str, model: str,
                       now: str | _dt.datetime, environment: str = "prod") -> DataFrame:
    """Run id, batch id = MD5(run id || model), load/create/update times, model, environment."""
    t = ts_ntz(now)
    return df.withColumns({
        "run_id": F.lit(run_id),
        "batch_id": F.md5(F.lit(run_id + model)),
        "loaded_at": t,
        "created_at": t,
        "updated_at": t,
        "model_name": F.lit(model),
        "environment": F.lit(environment),
    })


# --- schema evolution ---------------------------------------------------------------

def align_schema(target: DataFrame, batch: DataFrame, policy: str = "fail"
                 ) -> tuple[DataFrame, DataFrame]:
    """Reconcile a batch's columns with the stored table's.

    ``fail`` rejects any added, removed or retyped column.
    ``append_new_columns`` adds the batch's new columns to the target
    (NULL for old rows); removed columns become NULL in the batch.
    """
    tgt = {f.name: f.dataType for f in target.schema.fields}
    bat = {f.name: f.dataType for f in batch.schema.fields}
    retyped = [c for c in bat if c in tgt and tgt[c] != bat[c]]
    if policy == "fail":
        if set(tgt) != set(bat) or retyped:
            raise SchemaMismatch(f"batch columns differ from the table: "
                                 f"added={sorted(set(bat) - set(tgt))} "
                                 f"removed={sorted(set(tgt) - set(bat))} retyped={retyped}")
        return target, batch.select(*target.columns)
    if policy != "append_new_columns":
        raise ValueError(f"unknown schema policy {policy!r}")
    if retyped:
        raise SchemaMismatch(f"retyped columns: {retyped}")
    new_t = target
    for c in bat:
        if c not in tgt:
            new_t = new_t.withColumn(c, F.lit(None).cast(bat[c]))
    new_b = batch
    for c in tgt:
        if c not in bat:
            new_b = new_b.withColumn(c, F.lit(None).cast(tgt[c]))
    return new_t, new_b.select(*new_t.columns)


# --- merge, append, delete+insert ------------------------------------------------------

def assert_unique_batch(batch: DataFrame, keys: Sequence[str]) -> None:
    """Reject a batch holding one key twice with different values.

    Exact repeats are allowed (and dropped by the caller).  The check is one
    aggregate; only the number of offending keys reaches the driver.
    """
    n = (batch.dropDuplicates().groupBy(*keys).count().filter("count > 1")
         .limit(1).count())
    if n:
        raise DuplicateBatchKeys(f"batch holds a key of {list(keys)} with different values")


def merge_upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                 update_cols: Sequence[str] | None = None,
                 keep_cols: Sequence[str] = ("created_at",),
                 check_unique: bool = True) -> DataFrame:
    """MERGE: matched keys take the batch's ``update_cols``, new keys insert.

    Nothing is deleted.  ``keep_cols`` (for example the first load time)
    keep the stored value on matched rows.  Implemented as one full outer
    join on the key with presence flags.
    """
    keys = list(keys)
    if check_unique:
        assert_unique_batch(batch, keys)
    batch = batch.dropDuplicates()
    target, batch = align_schema(target, batch, "append_new_columns")
    cols = [c for c in target.columns if c not in keys]
    upd = set(update_cols) if update_cols is not None else set(cols) - set(keep_cols)
    t = target.select(*keys, *[F.col(c).alias(f"__t_{c}") for c in cols],
                      F.lit(True).alias("__in_t"))
    b = batch.select(*keys, *[F.col(c).alias(f"__b_{c}") for c in cols],
                     F.lit(True).alias("__in_b"))
    j = t.join(b, keys, "full")
    out = []
    for c in cols:
        tc, bc = F.col(f"__t_{c}"), F.col(f"__b_{c}")
        if c in upd:
            out.append(F.when(F.col("__in_b"), bc).otherwise(tc).alias(c))
        else:
            out.append(F.when(F.col("__in_t"), tc).otherwise(bc).alias(c))
    return j.select(*keys, *out).select(*target.columns)


def rows_after(target: DataFrame | None, batch: DataFrame, ts_col: str,
               id_cols: Sequence[str] | None = None) -> DataFrame:
    """Batch rows strictly after the stored maximum of ``ts_col``.

    An empty target takes everything.  With ``id_cols``, rows whose id is
    already stored are skipped too, so no id is stored twice.  The maximum
    is a one-row aggregate joined by broadcast, never collected.
    """
    if target is None:
        return batch
    hw = target.agg(F.max(ts_col).alias("__hw"))
    fresh = (batch.crossJoin(F.broadcast(hw))
             .filter(F.col("__hw").isNull() | (F.col(ts_col) > F.col("__hw"))).drop("__hw"))
    if id_cols:
        fresh = fresh.join(target.select(*id_cols), list(id_cols), "left_anti")
    return fresh.select(*batch.columns)


def delete_insert(target: DataFrame | None, batch: DataFrame, keys: Sequence[str],
                  predicate: Column | None = None) -> DataFrame:
    """Delete stored rows that match a batch key (and ``predicate``), insert the batch.

    Stored rows outside the predicate or without a batch key stay, even if
    upstream no longer produces them.
    """
    if target is None:
        return batch
    keys = list(keys)
    bk = batch.select(*keys).distinct().withColumn("__hit", F.lit(True))
    j = target.join(bk, keys, "left")
    drop = F.col("__hit").isNotNull()
    if predicate is not None:
        drop = drop & F.coalesce(predicate, F.lit(False))
    kept = j.filter(~drop).drop("__hit")
    return kept.unionByName(batch.select(*target.columns))


def reload_source(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                  source: str = "ALL", source_col: str = "source_system") -> DataFrame:
    """Reload one source's rows: ``ALL`` inserts only unseen keys;
    a named source replaces that source's matching keys and inserts its new ones.
    """
    keys = list(keys)
    if source == "ALL":
        new = batch.join(target.select(*keys), keys, "left_anti")
        return target.unionByName(new.select(*target.columns))
    b = batch.filter(F.col(source_col) == source)
    kept = target.join(b.select(*keys), keys, "left_anti")
    return kept.unionByName(b.select(*target.columns))


def new_entries(log: DataFrame | None, entries: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Log entries whose id is not logged yet, each once."""
    entries = entries.dropDuplicates(list(id_cols))
    return entries if log is None else entries.join(log.select(*id_cols), list(id_cols), "left_anti")


# --- type-2 history ----------------------------------------------------------------

SCD2_META = ["valid_from", "valid_to", "version_number", "is_current", "version_status"]


def _changed(cols: Sequence[str], a: str, b: str) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | ~F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}"))
    return cond


def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else (cond & e)
    return cond


def _with_neighbours(rows: DataFrame, keys: Sequence[str], ts_col: str, before: dict[str, Column],
                     after: dict[str, Column]) -> DataFrame:
    """Add to each row of a key, ordered by time, a value of the row before and of the row after it.

    Rows look at their neighbours inside a month; the first and last row of a month find theirs in a small
    table with one row per key and month.  So a key with very many rows is spread over its months.  The
    number of the row within its key is added as ``__number``.
    """
    months = rows.withColumn("__month", F.year(ts_col) * 12 + F.month(ts_col))
    inside = W.partitionBy(*keys, "__month").orderBy(ts_col)
    over = W.partitionBy(*keys).orderBy("__month")
    edges = (months.groupBy(*keys, "__month")
             .agg(F.count(F.lit(1)).alias("__n"),
                  *(F.max_by(c, ts_col).alias(f"__last_{n}") for n, c in before.items()),
                  *(F.min_by(c, ts_col).alias(f"__first_{n}") for n, c in after.items()))
             .select(*(F.col(k).alias(f"__edge_{k}") for k in keys), F.col("__month").alias("__edge_month"),
                     F.coalesce(F.sum("__n").over(over.rowsBetween(W.unboundedPreceding, -1)), F.lit(0)).alias("__earlier"),
                     *(F.lag(f"__last_{n}").over(over).alias(f"__last_{n}") for n in before),
                     *(F.lead(f"__first_{n}").over(over).alias(f"__first_{n}") for n in after)))
    same = [F.col(k).eqNullSafe(F.col(f"__edge_{k}")) for k in keys]
    return (months.withColumns({f"__in_{n}": F.lag(c).over(inside) for n, c in before.items()}
                               | {f"__in_{n}": F.lead(c).over(inside) for n, c in after.items()}
                               | {"__within": F.row_number().over(inside)})
            .join(edges, same + [F.col("__month").eqNullSafe(F.col("__edge_month"))])
            .select(*rows.columns, (F.col("__within") + F.col("__earlier")).alias("__number"),
                    *(F.coalesce(f"__in_{n}", f"__last_{n}").alias(n) for n in before),
                    *(F.coalesce(f"__in_{n}", f"__first_{n}").alias(n) for n in after)))


def scd2_from_changes(changes: DataFrame, keys: Sequence[str], tracked: Sequence[str],
                      ts_col: str) -> DataFrame:
    """Type-2 versions from a change log of full row states.

    Rows of a key ordered by ``ts_col``; a row opens a version when a tracked value differs (null-safely)
    from the previous row, else it is absorbed.  A version ends where the next one begins.
    """
    keys = list(keys)
    d = changes.select(*keys, ts_col, *tracked).dropDuplicates(keys + [ts_col])
    state = F.struct(*tracked)
    opens = (_with_neighbours(d, keys, ts_col, {"__previous": state}, {})
             .filter(F.col("__previous").isNull() | ~F.col("__previous").eqNullSafe(state)).select(*d.columns))
    out = _with_neighbours(opens, keys, ts_col, {}, {"valid_to": F.col(ts_col)})
    return (out.withColumn("valid_from", F.col(ts_col))
            .withColumn("version_number", F.col("__number").cast("int"))
            .withColumn("is_current", F.col("valid_to").isNull())
            .withColumn("version_status",
                        F.when(F.col("is_current"), "ACTIVE").otherwise("HISTORICAL"))
            .select(*keys, *SCD2_META, *tracked))


def scd2_snapshot(history: DataFrame | None, current: DataFrame, keys: Sequence[str],
                  tracked: Sequence[str], now_col: Column,
                  close_vanished: bool = False) -> DataFrame:
    """Advance a type-2 history by one snapshot of current states.

    New key: open a version.  A tracked change: close the open version at
    ``now_col`` and open a new one.  Unchanged: nothing.  With
    ``close_vanished`` a key missing from ``current`` has its open version
    closed.  Rerunning with the same snapshot changes nothing.
    """
    keys = list(keys)
    cur = current.select(*keys, *tracked).dropDuplicates(keys)
    if history is None:
        return (cur.select(*keys, now_col.alias("valid_from"),
                           F.lit(None).cast("timestamp_ntz").alias("valid_to"),
                           F.lit(1).alias("version_number"), F.lit(True).alias("is_current"),
                           F.lit("ACTIVE").alias("version_status"), *tracked))
    openv = history.filter(F.col("is_current"))
    closed = history.filter(~F.col("is_current"))
    o = openv.select(*keys, F.struct(*openv.columns).alias("o"))
    c = cur.select(*keys, F.struct(*cur.columns).alias("c"))
    last = history.groupBy(*keys).agg(F.max("version_number").alias("__last"))
    j = o.join(c, keys, "full").join(last, keys, "left")
    is_new = F.col("o").isNull()
    vanished = F.col("c").isNull()
    changed = ~is_new & ~vanished & _changed(tracked, "o", "c")
    keep_open = ~is_new & ~vanished & ~changed
    # rows carried over unchanged
    carry = j.filter(keep_open | (vanished & F.lit(not close_vanished))).select("o.*")
    # open versions that close now
    closing = j.filter(changed | (vanished & F.lit(close_vanished))).select("o.*") \
        .withColumn("valid_to", now_col).withColumn("is_current", F.lit(False)) \
        .withColumn("version_status", F.lit("HISTORICAL"))
    opening = j.filter(is_new | changed).select(
        *[F.col(f"c.{k}").alias(k) for k in keys], now_col.alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
        (F.coalesce(F.col("__last"), F.lit(0)) + 1).alias("version_number"),
        F.lit(True).alias("is_current"), F.lit("ACTIVE").alias("version_status"),
        *[F.col(f"c.{t}").alias(t) for t in tracked])
    cols = history.columns
    return (closed.select(*cols).unionByName(carry.select(*cols))
            .unionByName(closing.select(*cols)).unionByName(opening.select(*cols)))


def scd2_merge_changes(history: DataFrame | None, changes: DataFrame, keys: Sequence[str],
                       tracked: Sequence[str], ts_col: str, earlier: DataFrame | None = None) -> DataFrame:
    """Maintain a type-2 history incrementally from change rows.

    Keys with change rows are rebuilt, so a row that arrives late opens its version where it belongs; other
    keys keep their stored versions.  Replaying the same rows changes nothing.

    ``earlier`` holds the change rows merged before.  A version doesn't show the repeats it absorbed, and a
    late row may fall between two of them; with ``earlier`` the result then equals a rebuild from all rows.
    Without it, the stored versions stand for their keys' earlier rows.
    """
    keys = list(keys)
    if history is None:
        return scd2_from_changes(changes, keys, tracked, ts_col)
    touched = changes.select(*keys).distinct()
    if earlier is None:
        earlier = history.withColumn(ts_col, F.col("valid_from"))
    known = earlier.join(touched, keys, "left_semi").select(*keys, ts_col, *tracked)
    rebuilt = scd2_from_changes(known.unionByName(changes.select(*keys, ts_col, *tracked)),
                                keys, tracked, ts_col)
    return (history.join(touched, keys, "left_anti").select(*history.columns)
            .unionByName(rebuilt.select(*history.columns)))


def scd2_dimension(history: DataFrame, keys: Sequence[str], active_col: str | None = None
                   ) -> DataFrame:
    """Dimension view of a type-2 history.

    Version key = key + valid_from to the second; ``is_current``; a key with
    no open version is deleted: its last version gets ``is_deleted`` and
    ``deleted_at`` (= its valid_to); ``is_active`` from ``active_col`` (True
    without one); status ACTIVE, INACTIVE, DELETED or HISTORICAL.  The
    per-key facts are a grouped aggregate joined back.
    """
    keys = list(keys)
    per_key = history.groupBy(*keys).agg(
        F.max(F.col("is_current").cast("int")).alias("__has_open"),
        F.max("valid_from").alias("__last_from"))
    j = history.join(per_key, keys, "left")
    last = F.col("valid_from") == F.col("__last_from")
    deleted = (F.col("__has_open") == 0) & last
    active = F.coalesce(F.col(active_col), F.lit(True)) if active_col else F.lit(True)
    vkey = F.concat_ws("|", *[F.col(k).cast("string") for k in keys],
                       F.date_format("valid_from", "yyyy-MM-dd HH:mm:ss"))
    status = (F.when(deleted, "DELETED").when(F.col("is_current") & active, "ACTIVE")
              .when(F.col("is_current"), "INACTIVE").otherwise("HISTORICAL"))
    return j.select(*history.columns, vkey.alias("version_key"), deleted.alias("is_deleted"),
                    F.when(deleted, F.col("valid_to")).alias("deleted_at"),
                    active.alias("is_active"), status.alias("dimension_status"))


def load_diff(before: DataFrame, after: DataFrame, keys: Sequence[str], ts_col: str) -> DataFrame:
    """Label each partition key RELOADED, UNCHANGED or NEW by its latest load time."""
    keys = list(keys)
    b = before.groupBy(*keys).agg(F.max(ts_col).alias("before_ts"))
    a = after.groupBy(*keys).agg(F.max(ts_col).alias("after_ts"))
    j = a.join(b, keys, "full")
    return j.withColumn("load_status",
                        F.when(F.col("before_ts").isNull(), "NEW")
                        .when(F.col("after_ts").isNull(), "REMOVED")
                        .when(F.col("after_ts") > F.col("before_ts"), "RELOADED")
                        .otherwise("UNCHANGED"))
