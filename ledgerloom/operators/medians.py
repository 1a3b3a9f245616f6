"""Exact medians of groups too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

SMALL_GROUP = 100_000
# The sketch misses a rank by one in ACCURACY at most, ten times less than the margin around the middle.
ACCURACY, MARGIN = 100_000, 0.0001


def exact_median(df: DataFrame, group: Sequence[str], column: str, name: str,
                 small: int = SMALL_GROUP) -> DataFrame:
    """Per group the median of ``column`` as a double, the midpoint of both middle values; NULLs don't count.

    A sketch of each group gives two values that enclose the middle.  The values below are only counted, and
    those between, a five-thousandth of the group and their repeats, are counted per value and put in order.
    Groups of up to ``small`` values are taken whole.
    """
    group = list(group)
    values = df.select(*group, F.col(column).alias("__v")).where("__v is not null")
    spread = F.percentile_approx("__v", [0.5 - MARGIN, 0.5 + MARGIN], ACCURACY)
    whole = F.col("__n") <= small
    middle = (values.groupBy(*group).agg(F.count(F.lit(1)).alias("__n"), spread.alias("__p"), F.min("__v").alias("__min"),
                                         F.max("__v").alias("__max"))
              .select(*(F.col(g).alias(f"__g_{g}") for g in group), "__n",
                      F.when(whole, F.col("__min")).otherwise(F.col("__p")[0]).alias("__low"),
                      F.when(whole, F.col("__max")).otherwise(F.col("__p")[1]).alias("__high")))
    same = [F.col(g).eqNullSafe(F.col(f"__g_{g}")) for g in group]
    # all values below the middle fall into one row
    counted = (values.join(middle, same).where("__v <= __high")
               .groupBy(*group, "__n", F.when(F.col("__v") >= F.col("__low"), F.col("__v")).alias("__v"))
               .agg(F.count(F.lit(1)).alias("__times"))
               .withColumn("__upto", F.sum("__times").over(W.partitionBy(*group).orderBy(F.asc_nulls_first("__v")))))
    first, second = (F.min(F.when(F.col("__upto") >= rank, F.col("__v"))).cast("double")
                     for rank in (F.expr("(__n + 1) div 2"), F.expr("__n div 2 + 1")))
    return counted.groupBy(*group).agg(((first + second) / 2).alias(name))
