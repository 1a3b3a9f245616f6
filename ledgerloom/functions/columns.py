"""Column expressions shared by the jobs.

All of these return Spark ``Column`` objects, so they stay inside
whole-stage code generation; none evaluates Python per row.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_ntz(value: str | _dt.datetime) -> Column:
    """A zone-less timestamp literal (the tables store local wall-clock time)."""
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(value)).cast("timestamp_ntz")


def as_date(value: str | _dt.date) -> _dt.date:
    return _dt.date.fromisoformat(value) if isinstance(value, str) else value


def as_datetime(value: str | _dt.datetime) -> _dt.datetime:
    if isinstance(value, str):
        return _dt.datetime.fromisoformat(value)
    return value


def date_lit(value: str | _dt.date) -> Column:
    return F.lit(as_date(value))


def pipe_key(*cols: ColumnOrName) -> Column:
    """Business key joined with '|'; a NULL part makes the key NULL."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit("|"))
        parts.append(col(c).cast("string"))
    return F.concat(*parts)


def tiers(value: Column, edges: Sequence[tuple[float, str]], otherwise: str,
          op: str = "<=") -> Column:
    """First-match label: ``value <op> edge`` for each (edge, label) in order.

    A NULL value matches no tier and falls to ``otherwise``.
    """
    expr = None
    for edge, label in edges:
        cond = {"<=": value <= edge, "<": value < edge, ">": value > edge,
                ">=": value >= edge}[op]
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(otherwise) if expr is not None else F.lit(otherwise)


def first_match(rules: Iterable[tuple[Column, str]], otherwise: str | None) -> Column:
    """``CASE WHEN c1 THEN l1 WHEN c2 THEN l2 ... ELSE otherwise``."""
    expr = None
    for cond, label in rules:
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(F.lit(otherwise)) if expr is not None else F.lit(otherwise)


def round_double(c: ColumnOrName, digits: int) -> Column:
    """Round a double half away from zero, on its binary value.

    ``F.round`` on a double rounds the shortest decimal rendering (1.015 ->
    1.02 although the stored value is 1.01499...); this rounds the stored
    value as most SQL engines and Python do (1.015 -> 1.01).  Decimal
    amounts keep ``F.round``, which is exact on them.
    """
    m = float(10 ** digits)
    x = col(c).cast("double") * F.lit(m)
    return F.signum(x) * F.floor(F.abs(x) + F.lit(0.5)) / F.lit(m)


def ratio_pct(num: ColumnOrName, den: ColumnOrName, digits: int | None = 2) -> Column:
    """100 * num / den as a double, NULL on a zero or NULL denominator."""
    r = F.try_divide(col(num).cast("double") * F.lit(100.0), col(den).cast("double"))
    return round_double(r, digits) if digits is not None else r


def safe_div(num: ColumnOrName, den: ColumnOrName) -> Column:
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def distinct_non_sentinel(c: ColumnOrName, *sentinels: str) -> Column:
    cc = col(c)
    return F.count_distinct(F.when(~cc.isin(*sentinels), cc)) if sentinels else F.count_distinct(cc)


def latest_per_key(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str],
                   extra_aggs: dict[str, Column] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order_cols`` (NULL oldest).

    Implemented as a grouped ``max`` over a struct whose leading fields are
    the ordering columns.  Unlike a ``row_number`` window this aggregates
    partially on the map side, so a key holding a large share of the rows
    never lands whole in one task; ties among rows equal in the ordering
    columns are resolved by the remaining columns, deterministically.
    ``extra_aggs`` adds per-key aggregates computed in the same pass.
    """
    return _pick_per_key(df, keys, order_cols, F.max, extra_aggs)


def _pick_per_key(df, keys, order_cols, pick, extra_aggs):
    rest = [c for c in df.columns if c not in keys and c not in order_cols]
    packed = F.struct(*[F.col(c) for c in list(order_cols) + rest])
    extra = extra_aggs or {}
    out = df.groupBy(*keys).agg(pick(packed).alias("__row"),
                                *[e.alias(n) for n, e in extra.items()])
    cols = [F.col(k) for k in keys] + [F.col(f"__row.{c}").alias(c)
                                       for c in list(order_cols) + rest]
    return out.select(*cols, *extra.keys()).select(*df.columns, *extra.keys())


def earliest_per_key(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str],
                     extra_aggs: dict[str, Column] | None = None) -> DataFrame:
    """One row per key: the row with the smallest ``order_cols`` (NULL first)."""
    return _pick_per_key(df, keys, order_cols, F.min, extra_aggs)


# Compute credits per hour of warehouse time, by warehouse size label.
WAREHOUSE_SIZE_FACTORS = {
    "X-Small": 1, "Small": 2, "Medium": 4, "Large": 8, "X-Large": 16,
    "2X-Large": 32, "3X-Large": 64, "4X-Large": 128,
}


def size_factor(size: ColumnOrName, unknown: float = 1.0) -> Column:
    """Credits per hour for a warehouse size; other or NULL sizes get ``unknown``."""
    c = col(size)
    expr = None
    for label, factor in WAREHOUSE_SIZE_FACTORS.items():
        cond = c == label
        expr = F.when(cond, F.lit(float(factor))) if expr is None else expr.when(cond, F.lit(float(factor)))
    return expr.otherwise(F.lit(float(unknown)))


def json_field(c: ColumnOrName, field: str) -> Column:
    """A top-level field of a JSON object string, NULL for other text."""
    return F.get_json_object(col(c), f"$.{field}")


def numbered_within(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str],
                    name: str = "row_number") -> DataFrame:
    """Add ``name`` = 1, 2, ... in ``order_cols`` order within each ``keys`` group.

    Equal to ``row_number()`` over a window, but a group holding a large share
    of all rows is not sent to one task: ``order_cols`` begins with a date or
    time, rows are numbered inside each (group, month), and a month's numbers
    are shifted by the group's rows in earlier months.  The offsets take one
    row per group and month.  ``order_cols`` must order the rows of a group
    totally (add a unique tie-breaker).
    """
    when = F.col(order_cols[0])
    months = df.withColumn("__month", F.year(when) * 12 + F.month(when))
    before = W.partitionBy(*keys).orderBy("__month").rowsBetween(W.unboundedPreceding, -1)
    offsets = (months.groupBy(*keys, "__month").agg(F.count(F.lit(1)).alias("__count"))
               .withColumn("__before", F.coalesce(F.sum("__count").over(before), F.lit(0)))
               .select(*[F.col(k).alias(f"__offset_{i}") for i, k in enumerate(keys)],
                       F.col("__month").alias("__offset_month"), "__before"))
    same = [F.col(k).eqNullSafe(F.col(f"__offset_{i}")) for i, k in enumerate(keys)]
    inside = W.partitionBy(*keys, "__month").orderBy(*order_cols)
    return (months.withColumn("__inside", F.row_number().over(inside))
            .join(offsets, same + [F.col("__month").eqNullSafe(F.col("__offset_month"))])
            .select(*df.columns, (F.col("__inside") + F.col("__before")).cast("long").alias(name)))
