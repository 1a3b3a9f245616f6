"""Compute settings: which warehouse a build should have used, and how the settings changed.

Settings are kept as a log of requests.  An ADD makes or replaces the setting of a scope and name; an UPDATE
changes it, and keeps the fields it leaves NULL.  Replaying the log gives every version of every setting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ..functions.columns import json_field
from ..sources.tables import Sources

SETTING = ["config_scope", "scope_name"]
FIELDS = ["warehouse_name", "priority", "is_active", "effective_from", "effective_to"]
# Of settings with equal priority, the narrowest scope counts.
SCOPES = ("MODEL", "LAYER", "PROJECT", "ENVIRONMENT", "DEFAULT")


def change_history(changes: DataFrame, settings: DataFrame | None = None) -> DataFrame:
    """One row per request: the setting before and after it, until when that held, and what became of it.

    ``outcome`` is CREATED, REPLACED, UPDATED, or UNKNOWN_SETTING for updates of settings that were never
    made; these change nothing and have no new values.  ``settings`` are the ``settings_after`` an earlier part
    of the log, so a log can be replayed in parts.
    """
    log = changes.dropDuplicates(["change_id"]).select("change_id", "requested_at", "requested_by", "action", *SETTING, *FIELDS)
    if settings is not None:
        log = log.unionByName(settings.select("change_id", "requested_at", F.lit("KEPT").alias("action"), *SETTING, *FIELDS),
                              allowMissingColumns=True)
    order = W.partitionBy(*SETTING).orderBy("requested_at", "change_id")
    made = log.withColumn("made", F.count(F.when(F.col("action") != "UPDATE", 1)).over(order))
    since_made = W.partitionBy(*SETTING, "made").orderBy("requested_at", "change_id")
    known = F.col("made") > 0
    state = made.select("change_id", "requested_at", "requested_by", "action", *SETTING, "made", *(
        F.when(known, F.last(c, ignorenulls=True).over(since_made)).alias(f"new_{c}") for c in FIELDS))
    outcome = (F.when(~known, "UNKNOWN_SETTING").when(F.col("action") == "UPDATE", "UPDATED")
               .when(F.col("made") > 1, "REPLACED").otherwise("CREATED"))
    return (state.select("*", outcome.alias("outcome"),
                         *(F.lag(f"new_{c}").over(order).alias(f"old_{c}") for c in FIELDS),
                         F.lead("requested_at").over(order).alias("valid_until"))
            .where("action <> 'KEPT'" if settings is not None else "true")
            .select("change_id", "requested_at", "requested_by", *SETTING, "outcome",
                    *(f"old_{c}" for c in FIELDS), *(f"new_{c}" for c in FIELDS), "valid_until"))


def settings_after(changes: DataFrame, settings: DataFrame | None = None) -> DataFrame:
    """The settings in force once all ``changes`` are applied to ``settings``, with their latest change."""
    history = change_history(changes, settings).where("outcome <> 'UNKNOWN_SETTING'")
    latest = history.select("change_id", "requested_at", *SETTING, *(F.col(f"new_{c}").alias(c) for c in FIELDS))
    if settings is not None:
        latest = latest.unionByName(settings)
    row = F.struct("requested_at", "change_id", *FIELDS)
    return latest.groupBy(*SETTING).agg(F.max(row).alias("s")).select("s.change_id", "s.requested_at", *SETTING,
                                                                     *(f"s.{c}" for c in FIELDS))


def build_requests(query_log: DataFrame) -> DataFrame:
    """Tagged model builds with what a setting can name: model, layer, project and environment."""
    node = F.split(json_field("query_tag", "node"), r"\.")
    return (query_log.where(json_field("query_tag", "node").startswith("model."))
            .dropDuplicates(["query_id"])
            .select("query_id", "start_time", F.get(node, F.lit(2)).alias("model"),
                    F.element_at(F.split("schema_name", "_"), -1).alias("layer"), F.get(node, F.lit(1)).alias("project"),
                    json_field("query_tag", "target").alias("environment"), F.col("warehouse_name").alias("used_warehouse")))


def settings_in_force(requests: DataFrame, changes: DataFrame) -> DataFrame:
    """Per request the setting that applied when it ran: its warehouse, scope, name and priority.

    A setting applies if it names the request's model, layer, project or environment, or is a default, and is
    active on that day.  The smallest priority wins, then the narrowest scope, then the latest change.
    Requests without any setting have NULLs.

    Requests and versions meet by scope, name and day, so the default setting, which matches every request,
    is spread over the days.
    """
    days = requests.agg(F.to_date(F.min("start_time")), F.to_date(F.max("start_time"))).first()
    earliest, latest = (F.lit(d).cast("date") for d in days)
    begins = F.to_date("requested_at")
    first = F.greatest(begins, earliest, "new_effective_from")
    last = F.least(F.to_date("valid_until"), latest, "new_effective_to")
    versions = (change_history(changes).where("outcome <> 'UNKNOWN_SETTING' and new_is_active")
                .where(first <= last).select(*SETTING, F.explode(F.sequence(first, last)).alias("day"), "requested_at",
                                             "valid_until", "new_warehouse_name", "new_priority"))
    names = [F.struct(F.lit(rank).alias("rank"), F.lit(scope).alias("config_scope"),
                      (F.lit("DEFAULT") if scope == "DEFAULT" else F.col(scope.lower())).alias("scope_name"))
             for rank, scope in enumerate(SCOPES)]
    asked = requests.select("query_id", "start_time", F.to_date("start_time").alias("day"), F.inline(F.array(*names)))
    valid = (F.col("start_time") >= F.col("requested_at")) & (
        F.col("valid_until").isNull() | (F.col("start_time") < F.col("valid_until")))
    best = (asked.join(versions, [*SETTING, "day"]).where(valid)
            .withColumn("age", -F.unix_micros(F.col("requested_at").cast("timestamp")))
            .groupBy("query_id").agg(F.min(F.struct(F.coalesce("new_priority", F.lit(2**31 - 1)).alias("priority"), "rank", "age",
                                                    "new_warehouse_name", *SETTING)).alias("s")))
    return (requests.join(best, "query_id", "left")
            .select(*requests.columns, F.col("s.new_warehouse_name").alias("configured_warehouse"),
                    "s.config_scope", "s.scope_name", "s.priority",
                    (F.col("used_warehouse") == F.col("s.new_warehouse_name")).alias("as_configured")))


def config_change_history(spark: SparkSession, root: str) -> DataFrame:
    """What every requested change of a compute setting did."""
    return change_history(Sources(spark, root).raw("warehouse_config_changes"))


def config_resolution(spark: SparkSession, root: str) -> DataFrame:
    """The warehouse that was set for every model build when it ran, and whether the build used it."""
    src = Sources(spark, root)
    log = src.raw("query_history").select("query_id", "start_time", "query_tag", "schema_name", "warehouse_name")
    return settings_in_force(build_requests(log), src.raw("warehouse_config_changes"))
