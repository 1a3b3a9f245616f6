"""As-of join: each row meets the state of its key that was valid on the row's own day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ..functions.columns import latest_per_key


def join_as_of(rows: DataFrame, states: DataFrame, keys: Sequence[str], day: str, since: str,
               name: str = "state") -> DataFrame:
    """Add ``name``, the last state of the key that began on or before the row's ``day``.

    ``states`` has the keys, the time ``since`` that a state began, and its columns, which become the fields
    of ``name``; the struct is NULL for rows without a state, as for rows with a NULL key or day.

    Both sides are first reduced to one row per key and day, inside each input task.  The search runs over
    these, and rows find their state by key and day, so a key with most of the rows spreads over its days.
    """
    keys = list(keys)
    fields = [c for c in states.columns if c not in keys]
    daily = latest_per_key(states.withColumn("__day", F.to_date(since)), [*keys, "__day"], [since])
    asked = rows.select(*keys, F.col(day).alias("__day")).where(F.col(day).isNotNull()).distinct()
    both = (daily.select(*keys, "__day", F.struct(*fields).alias(name), F.lit(False).alias("__asked"))
            .unionByName(asked.withColumn("__asked", F.lit(True)), allowMissingColumns=True))
    # on the same day, the state counts as there before the row
    so_far = W.partitionBy(*keys).orderBy("__day", "__asked").rowsBetween(W.unboundedPreceding, 0)
    found = (both.withColumn(name, F.last(name, ignorenulls=True).over(so_far)).where("__asked")
             .select(*keys, F.col("__day").alias(day), name))
    return rows.join(found, [*keys, day], "left")
