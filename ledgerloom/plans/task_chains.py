"""Chains of scheduled tasks: where each task stands behind the one that starts its chain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stored
from ..sources.tables import Sources

# The task named after AFTER, in the part of a definition before its statement.
PREDECESSOR = r"(?i)\bafter\s+([A-Za-z0-9_$.]+)"


def full_name(*parts: str):
    return F.upper(F.concat_ws(".", *parts))


def task_chains(tasks: DataFrame) -> DataFrame:
    """Per task: its predecessor, role (ROOT, CHILD or CYCLE), root and depth below it (0 for a root).

    ``tasks`` has database_name, schema_name, name and definition; repeats count once.  A predecessor that is
    no known task is taken as a root.  Tasks in a cycle, or behind one, have no root and no depth.

    Every task first points to its predecessor.  Then all pointers double their reach at once, so a chain of
    n tasks takes log2(n) joins and no pair of tasks is listed that isn't needed.
    """
    head = F.get(F.split("definition", r"(?i)\n\s*as\b"), F.lit(0))
    before = F.regexp_extract(head, PREDECESSOR, 1)
    known = stored(tasks.groupBy(full_name("database_name", "schema_name", "name").alias("task"))
                   .agg(F.max(F.when(before != "", F.upper(before))).alias("predecessor")), "tasks")
    reach = known.select("task", F.coalesce("predecessor", "task").alias("at"),
                         F.when(F.col("predecessor").isNull(), 0).otherwise(1).cast("long").alias("depth"))
    count = known.count()
    for _ in range(count.bit_length()):
        further = reach.select(F.col("task").alias("at"), F.col("at").alias("__at"), F.col("depth").alias("__depth"))
        reach = stored(reach.join(further, "at", "left").select(
            "task", F.coalesce("__at", "at").alias("at"), (F.col("depth") + F.coalesce("__depth", F.lit(0))).alias("depth"),
            (F.coalesce("__depth", F.lit(0)) > 0).alias("moved")), "task-reach")
        if not reach.where("moved").limit(1).count():
            break
    endless = F.col("depth") > count
    role = F.when(endless, "CYCLE").when(F.col("predecessor").isNull(), "ROOT").otherwise("CHILD")
    return known.join(reach, "task").select(
        "task", "predecessor", role.alias("role"), F.when(~endless, F.col("at")).alias("root"),
        F.when(~endless, F.col("depth")).alias("depth"))


def task_dependencies(spark: SparkSession, root: str) -> DataFrame:
    """What every scheduled task waits for, and how deep it stands in its chain."""
    return task_chains(Sources(spark, root).raw("task_history").select(
        "database_name", "schema_name", "name", "definition"))
