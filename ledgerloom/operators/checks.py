"""Declarative data checks.

Each check turns a table into its failing rows; ``run_checks`` counts the
failures of many checks in one pass, labels each result PASS, WARN or FAIL
by severity and threshold, and can store the failing rows of each check.
Counting happens in a single aggregate over the table, so a list of checks
costs one scan, not one scan per check.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class RowCheck:
    """A check that fails every row matching ``failing``.

    ``failing`` is a Column predicate over the table's rows; NULL counts as
    passing.  ``where`` narrows the checked rows.
    """
    name: str
    failing: Column
    severity: str = "error"
    where: Column | None = None
    fail_above: int = 0


@dataclass(frozen=True)
class FrameCheck:
    """A check whose failing rows need more than a row predicate (keys, joins)."""
    name: str
    failing_rows: DataFrame
    severity: str = "error"
    fail_above: int = 0
    table_name: str | None = None


@dataclass
class CheckReport:
    results: DataFrame
    failing: dict[str, DataFrame] = field(default_factory=dict)


def check_not_null(cols: Sequence[str], name: str | None = None, **kw) -> RowCheck:
    cond = None
    for c in cols:
        cond = F.col(c).isNull() if cond is None else (cond | F.col(c).isNull())
    return RowCheck(name or f"not_null_{'_'.join(cols)}", cond, **kw)


def check_accepted_values(c: str, values: Sequence, name: str | None = None, **kw) -> RowCheck:
    return RowCheck(name or f"accepted_values_{c}",
                    F.col(c).isNotNull() & ~F.col(c).isin(*values), **kw)


def check_expression(expr: Column, name: str, **kw) -> RowCheck:
    """Rows for which ``expr`` is false (NULL passes)."""
    return RowCheck(name, F.coalesce(~expr, F.lit(False)), **kw)


def check_between(c: str, lo=None, hi=None, name: str | None = None, **kw) -> RowCheck:
    v = F.col(c)
    cond = F.lit(False)
    if lo is not None:
        cond = cond | (v < lo)
    if hi is not None:
        cond = cond | (v > hi)
    return RowCheck(name or f"between_{c}", F.coalesce(cond, F.lit(False)), **kw)


def unique_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose key (all parts non-NULL) occurs more than once."""
    k = list(keys)
    nn = df
    for c in k:
        nn = nn.filter(F.col(c).isNotNull())
    dup_keys = nn.groupBy(*k).count().filter("count > 1").select(*k)
    return nn.join(dup_keys, k, "left_semi")


def relationship_violations(child: DataFrame, parent: DataFrame,
                            child_cols: Sequence[str], parent_cols: Sequence[str]) -> DataFrame:
    """Child rows with a non-NULL key that has no parent row."""
    cc, pc = list(child_cols), list(parent_cols)
    kids = child
    for c in cc:
        kids = kids.filter(F.col(c).isNotNull())
    parents = parent.select(*[F.col(p).alias(f"__p{i}") for i, p in enumerate(pc)]).distinct()
    cond = [kids[c] == parents[f"__p{i}"] for i, c in enumerate(cc)]
    return kids.join(parents, cond, "left_anti")


def check_unique(df: DataFrame, keys: Sequence[str], name: str | None = None, **kw) -> FrameCheck:
    return FrameCheck(name or f"unique_{'_'.join(keys)}", unique_violations(df, keys), **kw)


def check_relationship(child: DataFrame, parent: DataFrame, child_cols: Sequence[str],
                       parent_cols: Sequence[str], name: str | None = None, **kw) -> FrameCheck:
    return FrameCheck(name or f"relationship_{'_'.join(child_cols)}",
                      relationship_violations(child, parent, child_cols, parent_cols), **kw)


def check_aggregate(df: DataFrame, measure: Column, lo=None, hi=None,
                    name: str = "aggregate_in_range", **kw) -> FrameCheck:
    """Fails (one row) when an aggregate of the table, e.g. ``F.count(F.lit(1))`` or
    ``F.avg(col)``, lies outside [lo, hi]."""
    v = df.agg(measure.alias("value"))
    cond = F.lit(False)
    if lo is not None:
        cond = cond | (F.col("value") < lo)
    if hi is not None:
        cond = cond | (F.col("value") > hi)
    return FrameCheck(name, v.filter(F.coalesce(cond, F.lit(True))), **kw)


def check_equal_counts(df: DataFrame, other: DataFrame, name: str = "row_count_equal",
                       **kw) -> FrameCheck:
    """Fails (one row) when two tables have different row counts."""
    a = df.agg(F.count(F.lit(1)).alias("rows"))
    b = other.agg(F.count(F.lit(1)).alias("other_rows"))
    return FrameCheck(name, a.crossJoin(b).filter(F.col("rows") != F.col("other_rows")), **kw)


def check_recency(df: DataFrame, col: str, max_age_hours: float, now: Column,
                  name: str | None = None, **kw) -> FrameCheck:
    """Fails (one row) when the newest ``col`` is older than ``max_age_hours`` before ``now``."""
    newest = df.agg(F.max(col).alias("newest"))
    age = F.timestamp_diff("SECOND", F.col("newest"), now) / 3600.0
    return FrameCheck(name or f"recency_{col}",
                      newest.filter(F.col("newest").isNull() | (age > max_age_hours)), **kw)


RESULT_SCHEMA = T.StructType([
    T.StructField("check_name", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("failures", T.LongType()),
    T.StructField("status", T.StringType()),
])


def _status(failures: Column, severity: Column, fail_above: Column) -> Column:
    return (F.when(failures <= fail_above, "PASS")
            .when(severity == "warn", "WARN").otherwise("FAIL"))


def run_checks(df: DataFrame, checks: Sequence[RowCheck | FrameCheck], table_name: str,
               store: str | None = None) -> CheckReport:
    """Evaluate checks over ``df``: one result row per check.

    Row checks are counted together in one aggregate; frame checks count
    their own failing rows.  With ``store``, each check's failing rows are
    committed as a new version of the table ``store/<check name>``.
    """
    spark = df.sparkSession
    row_checks = [c for c in checks if isinstance(c, RowCheck)]
    frame_checks = [c for c in checks if isinstance(c, FrameCheck)]
    parts: list[DataFrame] = []
    failing: dict[str, DataFrame] = {}
    if row_checks:
        aggs = []
        for c in row_checks:
            cond = c.failing if c.where is None else (c.where & c.failing)
            aggs.append(F.count(F.when(F.coalesce(cond, F.lit(False)), 1)).alias(c.name))
            failing[c.name] = df.filter(F.coalesce(cond, F.lit(False)))
        counts = df.agg(*aggs)
        stack = ", ".join(f"'{c.name}', '{c.severity}', {c.fail_above}, `{c.name}`"
                          for c in row_checks)
        parts.append(counts.selectExpr(
            f"stack({len(row_checks)}, {stack}) as (check_name, severity, fail_above, failures)"))
    for c in frame_checks:
        failing[c.name] = c.failing_rows
        parts.append(c.failing_rows.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(c.name).alias("check_name"), F.lit(c.severity).alias("severity"),
            F.lit(c.fail_above).alias("fail_above"), "failures"))
    if not parts:
        return CheckReport(spark.createDataFrame([], RESULT_SCHEMA), {})
    res = parts[0]
    for p in parts[1:]:
        res = res.unionByName(p)
    res = res.select(
        "check_name", F.lit(table_name).alias("table_name"), "severity",
        F.col("failures").cast("long").alias("failures"),
        _status(F.col("failures"), F.col("severity"), F.col("fail_above")).alias("status"))
    if store:
        from .maintenance import TableVersions
        for name, rows in failing.items():
            TableVersions(spark, f"{store.rstrip('/')}/{name}").commit(rows)
    return CheckReport(res, failing)


class CheckFailed(RuntimeError):
    pass


def raise_on_errors(results: DataFrame) -> None:
    """Fail the run when any error-severity check failed (reads a small result)."""
    bad = [r["check_name"] for r in
           results.filter((F.col("status") == "FAIL")).select("check_name").collect()]
    if bad:
        raise CheckFailed("failed checks: " + ", ".join(sorted(bad)))
