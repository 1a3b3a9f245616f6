"""Run and test analytics over the warehouse query log.

Model builds and data tests are recognised in the query log by statement
text and query tag; every report here is an aggregate of those two
derived tables.  The query log is the largest input, so each report is
shaped to reduce it early: the filters (database, status, time window)
and the column pruning reach the Parquet scan, repeats are removed by the
query id alone, and windows (moving averages, baselines, ranks) run only
over per-day or per-model aggregates, never over raw log rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ..functions.columns import (as_datetime, count_if, json_field, numbered_within, ratio_pct,
                                 size_factor, tiers, ts_ntz, round_double)
from ..session import stored
from ..sources.tables import Sources, distinct_rows

NOW = _dt.datetime(2025, 1, 1)
CREDIT_PRICE = 3.0
BUILD_DATABASE = "FINDW"

# Statement shapes of a model build: words in order, anything between.
BUILD_PATTERNS = ("%create%or%replace%table%", "%create%or%replace%view%", "%insert%into%",
                  "%merge%into%", "%delete%from%")
# The dotted object name after the first TABLE, VIEW, INTO or FROM word.
TARGET_REGEX = r"(?i)\b(?:TABLE|VIEW|INTO|FROM)\s+([A-Za-z0-9_$.]+)"
# Names read by a statement: after FROM or JOIN.
SOURCE_REGEX = r"(?i)\b(?:FROM|JOIN)\s+([A-Za-z0-9_$.]+)"
# First three-part dotted name in a test statement.
THREE_PART_REGEX = r"([A-Za-z0-9_$]+)\.([A-Za-z0-9_$]+)\.([A-Za-z0-9_$]+)"
# Test type by text pattern, first match wins.
TEST_TYPE_PATTERNS = (("%not%null%", "not_null_test"), ("%unique%", "unique_test"),
                      ("%relationships%", "relationships_test"),
                      ("%accepted_values%", "accepted_values_test"),
                      ("%expect%", "expectations_test"))

BUILD_COLUMNS = ["query_id", "start_time", "end_time", "user_name", "warehouse_name",
                 "warehouse_size", "schema_name", "query_type", "status", "target", "model_name",
                 "runtime_s", "compile_s", "rows_affected", "bytes_scanned", "run_id", "project"]
TEST_COLUMNS = ["query_id", "start_time", "test_type", "model_name", "test_status",
                "rows_produced", "runtime_s", "run_id"]


def days_before(now, days: int) -> Column:
    return ts_ntz(as_datetime(now) - _dt.timedelta(days=days))


def seconds_between(start: Column, end: Column) -> Column:
    """Fractional seconds between two zone-less timestamps."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / 1e6


def query_log(spark: SparkSession, root: str) -> DataFrame:
    """Distinct query-log rows (repeats share their query id)."""
    return Sources(spark, root).distinct("query_history")


def nullif_empty(c: Column) -> Column:
    return F.when(c != "", c)


def build_executions(qh: DataFrame, now=NOW, days: int | None = 90,
                     database: str = BUILD_DATABASE) -> DataFrame:
    """Model build statements with target, model, status, runtime, rows and run id.

    Keeps error columns and statement text for the reports that need them.
    """
    text = F.col("query_text")
    is_build = None
    for p in BUILD_PATTERNS:
        c = text.ilike(p)
        is_build = c if is_build is None else (is_build | c)
    cond = ((F.col("database_name") == database) & F.col("execution_status").isin("SUCCESS", "FAIL")
            & is_build)
    if days is not None:
        cond = cond & (F.col("start_time") >= days_before(now, days))
    target = nullif_empty(F.regexp_extract(text, TARGET_REGEX, 1))
    return (qh.filter(cond)
            .withColumn("target", target)
            .select("query_id", "start_time", "end_time", "user_name", "warehouse_name",
                    "warehouse_size", "schema_name", "query_type",
                    F.col("execution_status").alias("status"), "target",
                    F.lower(F.element_at(F.split("target", r"\."), -1)).alias("model_name"),
                    (F.col("total_elapsed_time") / 1000.0).alias("runtime_s"),
                    (F.col("compilation_time") / 1000.0).alias("compile_s"),
                    F.col("rows_produced").alias("rows_affected"), "bytes_scanned",
                    json_field("query_tag", "run_id").alias("run_id"),
                    json_field("query_tag", "project").alias("project"),
                    "error_code", "error_message", "query_text"))


def test_type(text: Column) -> Column:
    expr = None
    for pat, label in TEST_TYPE_PATTERNS:
        expr = F.when(text.ilike(pat), label) if expr is None else expr.when(text.ilike(pat), label)
    return expr.otherwise("generic_test")


def test_runs(qh: DataFrame, now=NOW, days: int | None = 90) -> DataFrame:
    """Data-test statements typed by pattern and judged PASS, FAIL or ERROR."""
    cond = (F.col("query_type") == "SELECT") & F.col("query_text").ilike("%test\\_\\_%")
    if days is not None:
        cond = cond & (F.col("start_time") >= days_before(now, days))
    status = (F.when(F.col("execution_status") != "SUCCESS", "ERROR")
              .when(F.col("rows_produced") > 0, "FAIL").otherwise("PASS"))
    model = nullif_empty(F.regexp_extract("query_text", THREE_PART_REGEX, 3))
    return qh.filter(cond).select(
        "query_id", "start_time", test_type(F.col("query_text")).alias("test_type"),
        F.lower(model).alias("model_name"), status.alias("test_status"), "rows_produced",
        (F.col("total_elapsed_time") / 1000.0).alias("runtime_s"),
        json_field("query_tag", "run_id").alias("run_id"))


def run_cost(runtime_s: Column, size: Column, price: float = CREDIT_PRICE) -> Column:
    return runtime_s / 3600.0 * size_factor(size) * F.lit(price)


def daily_summary(execs: DataFrame, now=NOW, days: int = 30) -> DataFrame:
    """Daily build health with seven-row moving averages (rows, not calendar days).

    The moving window runs over one row per day, so a single partition of
    at most ``days`` rows.
    """
    e = execs.filter(F.col("start_time") >= days_before(now, days))
    g = (e.groupBy(F.to_date("start_time").alias("execution_date"))
         .agg(F.count_distinct("model_name").alias("models_run"),
              count_if(F.col("status") == "SUCCESS").alias("successes"),
              count_if(F.col("status") == "FAIL").alias("failures"),
              F.count(F.lit(1)).alias("total_runs"),
              F.avg("runtime_s").alias("avg_runtime_s"),
              F.max("runtime_s").alias("max_runtime_s"),
              F.sum("rows_affected").alias("total_rows"),
              (F.sum("runtime_s") / 60.0).alias("runtime_minutes")))
    w = W.orderBy("execution_date").rowsBetween(-6, 0)
    g = g.withColumn("success_pct", ratio_pct("successes", "total_runs", 2))
    return g.select("execution_date", "models_run", "successes", "failures", "total_runs",
                    "avg_runtime_s", "max_runtime_s", "total_rows", "success_pct",
                    F.avg("success_pct").over(w).alias("success_pct_7d"), "runtime_minutes",
                    F.avg("runtime_minutes").over(w).alias("runtime_minutes_7d"))


PERFORMANCE_TIERS = ((300, "CRITICAL"), (60, "SLOW"), (10, "MODERATE"))
PRIORITY_TIERS = ((3600, "HIGH"), (600, "MEDIUM"))


def model_runtimes(execs: DataFrame, now=NOW, days: int = 7) -> DataFrame:
    """Runs, failures and runtimes of each model."""
    e = execs.filter(F.col("start_time") >= days_before(now, days))
    return e.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("runs"), count_if(F.col("status") == "FAIL").alias("failures"),
        F.avg("runtime_s").alias("avg_s"), F.min("runtime_s").alias("min_s"),
        F.max("runtime_s").alias("max_s"), F.sum("runtime_s").alias("total_s"))


def runtime_ranking(execs: DataFrame, now=NOW, days: int = 7, k: int = 20) -> DataFrame:
    """The ``k`` slowest models by average runtime with tier and priority."""
    g = model_runtimes(execs, now, days)
    order = [F.col("avg_s").desc(), F.col("model_name").asc_nulls_last()]
    top = g.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(W.orderBy(*order)).alias("rank"), "model_name", "runs", "failures",
        "avg_s", "min_s", "max_s", "total_s",
        tiers(F.col("avg_s"), PERFORMANCE_TIERS, "FAST", op=">").alias("performance_tier"),
        tiers(F.col("total_s"), PRIORITY_TIERS, "LOW", op=">").alias("priority"))


def runtime_trend(execs: DataFrame) -> DataFrame:
    """Daily mean runtime per model with a 7-row average and a baseline 7..13 rows back."""
    g = execs.groupBy("model_name", F.to_date("start_time").alias("run_date")).agg(
        F.count(F.lit(1)).alias("runs"), F.avg("runtime_s").alias("avg_runtime_s"))
    w = W.partitionBy("model_name").orderBy("run_date")
    ma = F.avg("avg_runtime_s").over(w.rowsBetween(-6, 0))
    base = F.avg("avg_runtime_s").over(w.rowsBetween(-13, -7))
    g = g.withColumn("ma7_s", ma).withColumn("baseline_s", base)
    trend = (F.when(F.col("baseline_s").isNull(), "INSUFFICIENT_DATA")
             .when(F.col("ma7_s") > 1.5 * F.col("baseline_s"), "DEGRADED")
             .when(F.col("ma7_s") > 1.2 * F.col("baseline_s"), "SLOWING")
             .when(F.col("ma7_s") < 0.8 * F.col("baseline_s"), "IMPROVED").otherwise("STABLE"))
    return g.withColumn("trend", trend)


def runtime_regressions(execs: DataFrame, now=NOW) -> DataFrame:
    """Models whose last-day mean exceeds the baseline week by over 20 %, with sigma severity."""
    st = F.col("start_time")
    in_base = (st >= days_before(now, 14)) & (st < days_before(now, 7))
    in_recent = (st >= days_before(now, 1)) & (st < ts_ntz(as_datetime(now)))
    rt = F.col("runtime_s")
    g = (execs.filter(in_base | in_recent).groupBy("model_name").agg(
        count_if(in_base).alias("baseline_runs"),
        F.avg(F.when(in_base, rt)).alias("baseline_mean_s"),
        F.stddev_samp(F.when(in_base, rt)).alias("baseline_std_s"),
        count_if(in_recent).alias("recent_runs"),
        F.avg(F.when(in_recent, rt)).alias("recent_mean_s"))
        .filter((F.col("baseline_runs") > 0) & (F.col("recent_runs") > 0)))
    z = F.when(F.col("baseline_std_s").isNotNull() & (F.col("baseline_std_s") != 0),
               (F.col("recent_mean_s") - F.col("baseline_mean_s")) / F.col("baseline_std_s"))
    out = (g.filter(F.col("recent_mean_s") > 1.2 * F.col("baseline_mean_s"))
           .withColumn("increase_pct", round_double(
               100 * (F.col("recent_mean_s") / F.col("baseline_mean_s") - 1), 2))
           .withColumn("z", z))
    sev = tiers(F.col("z"), ((3, "CRITICAL"), (2, "HIGH"), (1, "MEDIUM")), "LOW", op=">=")
    return out.select("model_name", "baseline_runs", "baseline_mean_s", "baseline_std_s",
                      "recent_runs", "recent_mean_s", "increase_pct", "z", sev.alias("severity"))


def model_failures(execs: DataFrame, now=NOW, days: int = 7) -> DataFrame:
    """Failed builds in the window with the model's failure count and severity.

    The per-model count is an aggregate joined back null-safely, so a model
    with very many failures is counted map-side rather than in one window task.
    """
    f = execs.filter((F.col("status") == "FAIL") & (F.col("start_time") >= days_before(now, days)))
    counts = f.groupBy("model_name").agg(F.count(F.lit(1)).alias("failures_7d")) \
        .withColumnRenamed("model_name", "__m")
    j = f.join(counts, f["model_name"].eqNullSafe(counts["__m"]), "left")
    sev = tiers(F.col("failures_7d"), ((5, "CRITICAL"), (3, "HIGH")), "MEDIUM", op=">=")
    return j.select("query_id", "model_name", "start_time", "run_id", "error_code",
                    "error_message", "failures_7d", sev.alias("severity"))


# Runtime histogram bucket upper bounds (exclusive), in seconds.
RUNTIME_BUCKETS = ((1, "0-1s"), (5, "1-5s"), (10, "5-10s"), (30, "10-30s"), (60, "30-60s"),
                   (300, "1-5m"))
RUNTIME_LAST = "5m+"


def runtime_histogram(execs: DataFrame) -> DataFrame:
    """Counts and shares of builds over fixed runtime buckets; empty buckets included."""
    spark = execs.sparkSession
    labels = [label for _, label in RUNTIME_BUCKETS] + [RUNTIME_LAST]
    buckets = spark.createDataFrame([(i, b) for i, b in enumerate(labels)],
                                    "__ord int, bucket string")
    e = execs.withColumn("bucket", tiers(F.col("runtime_s"), RUNTIME_BUCKETS, RUNTIME_LAST, op="<"))
    g = e.groupBy("bucket").agg(F.count(F.lit(1)).alias("__n"),
                                F.avg("runtime_s").alias("avg_runtime_s"))
    total = e.agg(F.count(F.lit(1)).alias("__total"))
    j = (F.broadcast(buckets).join(g, "bucket", "left").crossJoin(F.broadcast(total)))
    n = F.coalesce(F.col("__n"), F.lit(0)).cast("long")
    return j.orderBy("__ord").select("bucket", n.alias("executions"),
                                     ratio_pct(n, F.col("__total"), 2).alias("share_pct"),
                                     "avg_runtime_s")


def week_over_week(execs: DataFrame, now=NOW, price: float = CREDIT_PRICE) -> DataFrame:
    """This week against last week for builds, one row per metric."""
    st = F.col("start_time")
    this = (st >= days_before(now, 7)) & (st < ts_ntz(as_datetime(now)))
    last = (st >= days_before(now, 14)) & (st < days_before(now, 7))
    cost = run_cost(F.col("runtime_s"), F.col("warehouse_size"), price)
    g = execs.filter(this | last).agg(
        F.count_distinct(F.when(this, F.col("model_name"))).cast("double").alias("m_t"),
        F.count_distinct(F.when(last, F.col("model_name"))).cast("double").alias("m_l"),
        F.coalesce(F.sum(F.when(this, F.col("runtime_s"))) / 60.0, F.lit(0.0)).alias("r_t"),
        F.coalesce(F.sum(F.when(last, F.col("runtime_s"))) / 60.0, F.lit(0.0)).alias("r_l"),
        count_if(this & (F.col("status") == "FAIL")).cast("double").alias("f_t"),
        count_if(last & (F.col("status") == "FAIL")).cast("double").alias("f_l"),
        F.coalesce(F.sum(F.when(this, cost)), F.lit(0.0)).alias("c_t"),
        F.coalesce(F.sum(F.when(last, cost)), F.lit(0.0)).alias("c_l"))
    u = g.selectExpr("stack(4, 'models_run', m_t, m_l, 'runtime_minutes', r_t, r_l, "
                     "'failures', f_t, f_l, 'cost_usd', c_t, c_l) as (metric, this_week, last_week)")
    chg = F.when(F.col("last_week") != 0, round_double(
        100 * (F.col("this_week") - F.col("last_week")) / F.col("last_week"), 2))
    return u.withColumn("change_pct", chg)


def execution_timeline(execs: DataFrame) -> DataFrame:
    """Within each run: offset from the run's first start, step and builds remaining.

    Steps are numbered with a skew-safe numbering, so one very large run is
    spread over many tasks instead of one window partition.
    """
    e = execs.filter(F.col("run_id").isNotNull()).select("run_id", "query_id", "model_name",
                                                         "start_time")
    runs = e.groupBy("run_id").agg(F.min("start_time").alias("run_start"),
                                   F.count(F.lit(1)).alias("__n"))
    j = numbered_within(e, ["run_id"], ["start_time", "query_id"], "step").join(
        runs, "run_id", "inner")
    return j.select("run_id", "query_id", "model_name", "start_time", "run_start",
                    seconds_between(F.col("run_start"), F.col("start_time")).alias("offset_s"),
                    F.col("step").cast("int").alias("step"),
                    (F.col("__n") - F.col("step")).cast("int").alias("steps_remaining"))


EFFICIENCY_TIERS = ((50000, "EXCELLENT"), (10000, "GOOD"), (1000, "FAIR"), (100, "SLOW"))


def load_strategy(schema: Column) -> Column:
    return (F.when(schema.endswith("_STAGE"), "VIEW").when(schema.endswith("_CORE"), "INCREMENTAL")
            .when(schema.endswith("_EVENTS"), "APPEND").otherwise("FULL_REFRESH"))


def load_efficiency(execs: DataFrame, now=NOW, days: int = 7,
                    price: float = CREDIT_PRICE) -> DataFrame:
    """Per model and schema: rows per second, seconds and cost per thousand rows."""
    e = execs.filter((F.col("status") == "SUCCESS") & (F.col("rows_affected") > 0)
                     & (F.col("start_time") >= days_before(now, days)))
    g = e.groupBy("model_name", "schema_name").agg(
        F.count(F.lit(1)).alias("runs"), F.sum("rows_affected").alias("total_rows"),
        F.sum("runtime_s").alias("total_s"),
        F.sum(run_cost(F.col("runtime_s"), F.col("warehouse_size"), price)).alias("__cost"))
    rps = F.try_divide(F.col("total_rows").cast("double"), F.col("total_s"))
    return g.select(
        "model_name", "schema_name", load_strategy(F.col("schema_name")).alias("load_strategy"),
        "runs", "total_rows", "total_s", rps.alias("rows_per_s"),
        F.try_divide(1000 * F.col("total_s"), F.col("total_rows").cast("double"))
        .alias("s_per_1k_rows"),
        F.try_divide(1000 * F.col("__cost"), F.col("total_rows").cast("double"))
        .alias("cost_per_1k_rows"),
        tiers(rps, EFFICIENCY_TIERS, "VERY_SLOW", op=">=").alias("tier"))


def test_summary(tests: DataFrame) -> DataFrame:
    g = tests.groupBy("test_type").agg(
        F.count(F.lit(1)).alias("total"), count_if(F.col("test_status") == "PASS").alias("passed"),
        count_if(F.col("test_status") == "FAIL").alias("failed"),
        count_if(F.col("test_status") == "ERROR").alias("errored"))
    g = g.withColumn("pass_pct", ratio_pct("passed", "total", 2))
    health = (F.when(F.col("pass_pct") == 100, "Excellent").when(F.col("pass_pct") >= 95, "Good")
              .when(F.col("pass_pct") >= 90, "Fair").otherwise("Poor"))
    return g.withColumn("health", health)


def test_trend(tests: DataFrame) -> DataFrame:
    g = tests.groupBy(F.to_date("start_time").alias("test_date")).agg(
        F.count(F.lit(1)).alias("total"), count_if(F.col("test_status") == "PASS").alias("passed"),
        count_if(F.col("test_status") == "FAIL").alias("failed"),
        count_if(F.col("test_status") == "ERROR").alias("errored"))
    g = g.withColumn("pass_pct", ratio_pct("passed", "total", 2))
    g = g.withColumn("pass_pct_7d", F.avg("pass_pct").over(W.orderBy("test_date").rowsBetween(-6, 0)))
    gate = tiers(F.col("pass_pct"), ((98, "GREEN"), (95, "YELLOW"), (90, "ORANGE")), "RED", op=">=")
    d = F.col("pass_pct") - F.col("pass_pct_7d")
    direction = F.when(d > 2, "IMPROVING").when(d < -2, "DECLINING").otherwise("STABLE")
    return g.select("test_date", "total", "passed", "failed", "errored", "pass_pct",
                    "pass_pct_7d", gate.alias("gate"), direction.alias("direction"),
                    ratio_pct("failed", "total", 2).alias("fail_share_pct"),
                    ratio_pct("errored", "total", 2).alias("error_share_pct"))


def recurring_test_failures(tests: DataFrame, now=NOW, days: int = 14) -> DataFrame:
    f = tests.filter(F.col("test_status").isin("FAIL", "ERROR")
                     & (F.col("start_time") >= days_before(now, days)))
    g = f.groupBy("model_name", "test_type").agg(
        F.count_distinct(F.to_date("start_time")).alias("fail_days"),
        F.count(F.lit(1)).alias("failures"), F.min("start_time").alias("first_failure"),
        F.max("start_time").alias("last_failure")).filter(F.col("fail_days") >= 2)
    sev = tiers(F.col("fail_days"), ((7, "CRITICAL"), (4, "HIGH")), "MEDIUM", op=">=")
    return g.withColumn("severity", sev)


def test_coverage(execs: DataFrame, tests: DataFrame) -> DataFrame:
    models = execs.filter(F.col("model_name").isNotNull()).select("model_name").distinct()
    t = tests.filter(F.col("model_name").isNotNull()).groupBy("model_name").agg(
        F.count_distinct("test_type").alias("test_types"), F.count(F.lit(1)).alias("test_runs"),
        count_if(F.col("test_status") == "PASS").alias("__pass"))
    j = models.join(t, "model_name", "left")
    types = F.coalesce(F.col("test_types"), F.lit(0)).cast("long")
    cov = (F.when(types == 0, "NONE").when(types == 1, "LOW").when(types <= 4, "MODERATE")
           .otherwise("GOOD"))
    return j.select("model_name", types.alias("test_types"),
                    F.coalesce(F.col("test_runs"), F.lit(0)).cast("long").alias("test_runs"),
                    ratio_pct("__pass", "test_runs", 2).alias("pass_pct"), cov.alias("coverage"))


def model_dependencies(execs: DataFrame) -> DataFrame:
    """Tables read by each target's latest build statement, with a complexity label."""
    e = execs.filter(F.col("target").isNotNull()).withColumn("target", F.upper("target"))
    latest = (e.groupBy("target").agg(F.max(F.struct("start_time", "query_id", "model_name",
                                                     "query_text")).alias("r"))
              .select("target", "r.query_id", "r.model_name", "r.query_text"))
    names = F.regexp_extract_all("query_text", F.lit(SOURCE_REGEX), F.lit(1))
    srcs = F.array_sort(F.array_distinct(F.filter(
        F.transform(names, lambda x: F.upper(x)),
        lambda x: (x != F.col("target")) & ~x.startswith("("))))
    out = latest.withColumn("sources", srcs).withColumn("source_count",
                                                        F.size("sources").cast("int"))
    cx = tiers(F.col("source_count"), ((5, "HIGH"), (3, "MEDIUM"), (1, "LOW")), "SIMPLE", op=">")
    return out.select("target", "model_name", "query_id", "sources", "source_count",
                      cx.alias("complexity"))


def lineage_depth(deps: DataFrame) -> DataFrame:
    """Depth, upstream count and root/leaf flags of every table in the build lineage.

    Paths double in length each round until no new one is found, so a chain of
    any length takes a logarithmic number of joins.  The edge list is one row per
    (source, target) table pair, bounded by the catalogue, not by log volume.
    Each round stores its result so the plan stays short.
    Nodes on or downstream of a cycle get a NULL depth.
    """
    edges = stored(deps.select(F.explode("sources").alias("src"), F.col("target").alias("dst"))
                   .distinct(), "lineage")
    nodes = (edges.select(F.col("src").alias("node"))
             .union(edges.select(F.col("dst").alias("node")))
             .union(deps.select(F.col("target").alias("node"))).distinct())
    reach = longest_paths(edges, with_length=False)
    cyclic = reach.filter(F.col("src") == F.col("dst")).select(F.col("src").alias("c"))
    tainted = (cyclic.select(F.col("c").alias("node"))
               .union(reach.join(cyclic, reach["src"] == cyclic["c"])
                      .select(F.col("dst").alias("node"))).distinct())
    clean_edges = (edges.join(tainted.withColumnRenamed("node", "src"), "src", "left_anti")
                   .join(tainted.withColumnRenamed("node", "dst"), "dst", "left_anti"))
    longest = (longest_paths(clean_edges, with_length=True).groupBy(F.col("dst").alias("node"))
               .agg(F.max("length").alias("depth")))
    depth = (nodes.join(tainted, "node", "left_anti").join(longest, "node", "left")
             .select("node", F.coalesce("depth", F.lit(0)).alias("depth")))
    upstream = reach.groupBy(F.col("dst").alias("node")).agg(
        F.count_distinct("src").alias("upstream"))
    has_in = edges.select(F.col("dst").alias("node")).distinct().withColumn("__in", F.lit(True))
    has_out = edges.select(F.col("src").alias("node")).distinct().withColumn("__out", F.lit(True))
    return (nodes.join(depth, "node", "left").join(upstream, "node", "left")
            .join(has_in, "node", "left").join(has_out, "node", "left")
            .select("node", F.col("depth").cast("int").alias("depth"),
                    F.coalesce("upstream", F.lit(0)).cast("long").alias("upstream"),
                    F.col("__in").isNull().alias("is_root"),
                    F.col("__out").isNull().alias("is_leaf")))


def longest_paths(edges: DataFrame, with_length: bool) -> DataFrame:
    """(src, dst, length) for every pair that a path connects; edges without cycles if lengths count."""
    paths, before = edges.select("src", "dst", F.lit(1).alias("length")), None
    while True:
        left, right = paths.alias("l"), paths.alias("r")
        longer = left.join(right, F.col("l.dst") == F.col("r.src")).select(
            "l.src", "r.dst", (F.col("l.length") + F.col("r.length")).alias("length"))
        length = F.max("length") if with_length else F.lit(1)
        paths = stored(paths.union(longer).groupBy("src", "dst").agg(length.alias("length")), "lineage")
        now = paths.agg(F.count(F.lit(1)), F.sum("length")).first()
        if now == before:
            return paths
        before = now


def tagged_statements(qh: DataFrame) -> DataFrame:
    """Statements of scheduled transformation runs, from their JSON query tag."""
    tag = F.col("query_tag")
    return (qh.withColumn("run_id", json_field(tag, "run_id"))
            .filter(F.col("run_id").isNotNull())
            .withColumn("project", json_field(tag, "project"))
            .withColumn("node", json_field(tag, "node"))
            .withColumn("is_model", F.col("node").startswith("model."))
            .withColumn("is_test", F.col("node").startswith("test."))
            .withColumn("model", F.element_at(F.split("node", r"\."), 3)))


DURATION_TIERS = ((600, "VERY_SLOW"), (300, "SLOW"), (60, "NORMAL"))


def run_history(statements: DataFrame) -> DataFrame:
    """One closed row per scheduled run with counts, real status and deviation."""
    ok = F.col("execution_status") == "SUCCESS"
    m, t = F.col("is_model"), F.col("is_test")
    g = statements.groupBy("run_id").agg(
        F.max("project").alias("project"), F.min("start_time").alias("started_at"),
        F.max("end_time").alias("ended_at"), count_if(m).alias("models_run"),
        count_if(m & ~ok).alias("models_failed"), count_if(t).alias("tests_run"),
        count_if(t & (~ok | (F.col("rows_produced") > 0))).alias("tests_failed"))
    g = g.withColumn("duration_s", seconds_between(F.col("started_at"), F.col("ended_at")))
    status = (F.when(F.col("models_failed") > 0, "FAILED")
              .when(F.col("tests_failed") > 0, "WARNING").otherwise("SUCCESS"))
    succ = F.when(F.col("models_run") > 0, round_double(
        100.0 * (F.col("models_run") - F.col("models_failed")) / F.col("models_run"), 2))
    dev = F.col("duration_s") - F.avg("duration_s").over(W.partitionBy("project"))
    return g.select("run_id", "project", "started_at", "ended_at", "duration_s", "models_run",
                    "models_failed", "tests_run", "tests_failed", status.alias("status"),
                    succ.alias("success_pct"),
                    tiers(F.col("duration_s"), DURATION_TIERS, "FAST", op=">=").alias("duration_tier"),
                    dev.alias("deviation_s"), (F.col("models_run") < 10).alias("is_retry"))


def retry_candidates(statements: DataFrame, runs: DataFrame, now=NOW,
                     max_failures: int = 3, within_hours: int = 24) -> DataFrame:
    """Failed models of each project's latest run, if it failed recently and not too often."""
    w = W.partitionBy("project").orderBy(F.col("started_at").desc(), F.col("run_id").desc())
    r = runs.withColumn("__rn", F.row_number().over(w))
    first_ok = (r.filter(F.col("status") != "FAILED").groupBy("project")
                .agg(F.min("__rn").alias("__ok")))
    counts = r.groupBy("project").agg(F.count(F.lit(1)).alias("__n"))
    latest = (r.filter(F.col("__rn") == 1).join(first_ok, "project", "left")
              .join(counts, "project", "left")
              .withColumn("consecutive_failures",
                          F.coalesce(F.col("__ok") - 1, F.col("__n")).cast("int")))
    now_ts = ts_ntz(as_datetime(now))
    cand = latest.filter((F.col("status") == "FAILED")
                         & (F.col("ended_at") >= now_ts - F.expr(f"INTERVAL {within_hours} HOURS"))
                         & (F.col("consecutive_failures") < max_failures))
    failed = statements.filter(F.col("is_model") & (F.col("execution_status") != "SUCCESS"))
    return (failed.join(cand.select("run_id", "consecutive_failures"), "run_id", "inner")
            .groupBy("project", "model").agg(
                F.first("run_id").alias("run_id"),
                F.max(F.struct("start_time", "error_code")).alias("__s"),
                F.first("consecutive_failures").alias("consecutive_failures"))
            .select("project", "run_id", "model", F.col("__s.start_time").alias("failed_at"),
                    F.col("__s.error_code").alias("error_code"), "consecutive_failures"))


def model_scorecard(ranking: DataFrame, trend: DataFrame, efficiency: DataFrame) -> DataFrame:
    latest_trend = (trend.groupBy("model_name").agg(F.max(F.struct("run_date", "trend")).alias("t"))
                    .select(F.col("model_name").alias("__tm"), F.col("t.trend").alias("trend")))
    # the model's efficiency row with most rows, ties by schema name
    we = W.partitionBy("model_name").orderBy(F.col("total_rows").desc(),
                                             F.col("schema_name").asc_nulls_last())
    eff = (efficiency.withColumn("__rn", F.row_number().over(we)).filter("__rn = 1")
           .select(F.col("model_name").alias("__em"), F.col("tier").alias("efficiency_tier")))
    j = (ranking.join(latest_trend, ranking["model_name"].eqNullSafe(latest_trend["__tm"]), "left")
         .join(eff, ranking["model_name"].eqNullSafe(eff["__em"]), "left"))
    health = (F.when(F.col("trend") == "DEGRADED", "DEGRADING")
              .when(F.col("performance_tier").isin("CRITICAL", "SLOW"), "SLOW")
              .when(F.col("efficiency_tier").isin("SLOW", "VERY_SLOW"), "INEFFICIENT")
              .when(F.col("performance_tier") == "FAST", "HEALTHY").otherwise("NORMAL"))
    return j.select("rank", "model_name", "performance_tier", "trend", "efficiency_tier",
                    health.alias("health"))


def stale_models(execs: DataFrame, today="2025-01-01") -> DataFrame:
    g = execs.filter(F.col("model_name").isNotNull()).groupBy("model_name").agg(
        F.max("start_time").alias("last_built"), F.count(F.lit(1)).alias("builds"))
    days = F.datediff(F.lit(_dt.date.fromisoformat(today)), F.to_date("last_built"))
    age = tiers(days, ((30, "STALE"), (14, "AGING"), (7, "MODERATE")), "ACTIVE", op=">")
    return g.select("model_name", "last_built", "builds", days.alias("days_since"),
                    age.alias("age"))


def model_log_summary(statements: DataFrame) -> DataFrame:
    s = statements.filter(F.col("is_model"))
    failed = F.col("execution_status") != "SUCCESS"
    rt = F.col("total_elapsed_time") / 1000.0
    g = s.groupBy("project", "model").agg(
        F.count(F.lit(1)).alias("executions"), count_if(failed).alias("failures"),
        F.avg(rt).alias("avg_runtime_s"), F.max(rt).alias("max_runtime_s"),
        F.count_distinct("run_id").alias("runs"),
        F.max(F.when(failed, F.struct("start_time", "run_id"))).alias("__f"))
    return g.select("project", "model", "executions", "failures", "avg_runtime_s",
                    "max_runtime_s", "runs", F.col("__f.run_id").alias("last_failure_run_id"),
                    F.col("__f.start_time").alias("last_failure_at"))


# --- jobs over a folder of source tables -----------------------------------------------

def executions_from_sources(spark, root) -> DataFrame:
    return build_executions(query_log(spark, root))


def tests_from_sources(spark, root) -> DataFrame:
    return test_runs(query_log(spark, root))


def model_executions(spark, root):
    return executions_from_sources(spark, root).select(*BUILD_COLUMNS)


def test_executions(spark, root):
    return tests_from_sources(spark, root).select(*TEST_COLUMNS)


def daily_execution_summary(spark, root):
    return daily_summary(executions_from_sources(spark, root))


def model_runtime_ranking(spark, root):
    return runtime_ranking(executions_from_sources(spark, root))


def model_runtime_trend(spark, root):
    return runtime_trend(executions_from_sources(spark, root))


def runtime_regressions_from_sources(spark, root):
    return runtime_regressions(executions_from_sources(spark, root))


def model_failures_from_sources(spark, root):
    return model_failures(executions_from_sources(spark, root))


def runtime_histogram_from_sources(spark, root):
    return runtime_histogram(executions_from_sources(spark, root))


def week_over_week_from_sources(spark, root):
    return week_over_week(executions_from_sources(spark, root))


def run_execution_timeline(spark, root):
    return execution_timeline(executions_from_sources(spark, root))


def load_efficiency_from_sources(spark, root):
    return load_efficiency(executions_from_sources(spark, root))


def test_summary_from_sources(spark, root):
    return test_summary(tests_from_sources(spark, root))


def test_trend_from_sources(spark, root):
    return test_trend(tests_from_sources(spark, root))


def recurring_test_failures_from_sources(spark, root):
    return recurring_test_failures(tests_from_sources(spark, root))


def test_coverage_from_sources(spark, root):
    return test_coverage(executions_from_sources(spark, root), tests_from_sources(spark, root))


def model_dependencies_from_sources(spark, root):
    return model_dependencies(executions_from_sources(spark, root))


def model_lineage_depth(spark, root):
    return lineage_depth(model_dependencies(executions_from_sources(spark, root)))


def transform_run_history(spark, root):
    return run_history(tagged_log(spark, root))


def retry_candidates_from_sources(spark, root):
    st = tagged_log(spark, root)
    return retry_candidates(st, run_history(st))


def model_scorecard_from_sources(spark, root):
    e = executions_from_sources(spark, root)
    return model_scorecard(runtime_ranking(e), runtime_trend(e), load_efficiency(e))


def stale_models_from_sources(spark, root):
    return stale_models(executions_from_sources(spark, root))


def tagged_log(spark, root) -> DataFrame:
    """Distinct tagged statements; untagged rows go before the dedupe."""
    return distinct_rows(tagged_statements(Sources(spark, root).raw("query_history")), "query_history")


def model_log_summary_from_sources(spark, root):
    return model_log_summary(tagged_log(spark, root))


MODEL_EXECUTIONS_SQL = r"""
with q as (select distinct * from query_history),
b as (
  select *, nullif(regexp_extract(query_text, '(?i)\b(?:TABLE|VIEW|INTO|FROM)\s+([A-Za-z0-9_$.]+)', 1), '')
              as target
  from q
  where database_name = 'FINDW' and execution_status in ('SUCCESS', 'FAIL')
    and start_time >= timestamp '2024-10-03 00:00:00'
    and (query_text ilike '%create%or%replace%table%' or query_text ilike '%create%or%replace%view%'
         or query_text ilike '%insert%into%' or query_text ilike '%merge%into%'
         or query_text ilike '%delete%from%')
)
select query_id, start_time, end_time, user_name, warehouse_name, warehouse_size, schema_name,
       query_type, execution_status as status, target,
       lower(string_split(target, '.')[-1]) as model_name,
       total_elapsed_time / 1000.0 as runtime_s, compilation_time / 1000.0 as compile_s,
       rows_produced as rows_affected, bytes_scanned,
       json_extract_string(try_cast(query_tag as json), '$.run_id') as run_id,
       json_extract_string(try_cast(query_tag as json), '$.project') as project
from b
"""

TEST_EXECUTIONS_SQL = r"""
with q as (select distinct * from query_history)
select query_id, start_time,
       case when query_text ilike '%not%null%' then 'not_null_test'
            when query_text ilike '%unique%' then 'unique_test'
            when query_text ilike '%relationships%' then 'relationships_test'
            when query_text ilike '%accepted_values%' then 'accepted_values_test'
            when query_text ilike '%expect%' then 'expectations_test'
            else 'generic_test' end as test_type,
       lower(nullif(regexp_extract(query_text, '([A-Za-z0-9_$]+)\.([A-Za-z0-9_$]+)\.([A-Za-z0-9_$]+)', 3), ''))
         as model_name,
       case when execution_status <> 'SUCCESS' then 'ERROR' when rows_produced > 0 then 'FAIL'
            else 'PASS' end as test_status,
       rows_produced, total_elapsed_time / 1000.0 as runtime_s,
       json_extract_string(try_cast(query_tag as json), '$.run_id') as run_id
from q
where query_type = 'SELECT' and start_time >= timestamp '2024-10-03 00:00:00'
  and lower(query_text) like '%test\_\_%' escape '\'
"""

TRANSFORM_RUN_HISTORY_SQL = """
with q as (select distinct * from query_history),
s as (select *, json_extract_string(try_cast(query_tag as json), '$.run_id') as run_id,
             json_extract_string(try_cast(query_tag as json), '$.project') as project,
             json_extract_string(try_cast(query_tag as json), '$.node') as node
      from q),
t as (select * from s where run_id is not null),
g as (select run_id, max(project) as project, min(start_time) as started_at,
             max(end_time) as ended_at,
             date_diff('microsecond', min(start_time), max(end_time)) / 1e6 as duration_s,
             count(*) filter (where node like 'model.%') as models_run,
             count(*) filter (where node like 'model.%' and execution_status <> 'SUCCESS')
               as models_failed,
             count(*) filter (where node like 'test.%') as tests_run,
             count(*) filter (where node like 'test.%'
                              and (execution_status <> 'SUCCESS' or rows_produced > 0)) as tests_failed
      from t group by run_id)
select run_id, project, started_at, ended_at, duration_s, models_run, models_failed, tests_run,
       tests_failed,
       case when models_failed > 0 then 'FAILED' when tests_failed > 0 then 'WARNING'
            else 'SUCCESS' end as status,
       case when models_run > 0 then round(100.0 * (models_run - models_failed) / models_run, 2)
            end as success_pct,
       case when duration_s >= 600 then 'VERY_SLOW' when duration_s >= 300 then 'SLOW'
            when duration_s >= 60 then 'NORMAL' else 'FAST' end as duration_tier,
       duration_s - avg(duration_s) over (partition by project) as deviation_s,
       models_run < 10 as is_retry
from g
"""

MODEL_RUNTIME_TREND_SQL = f"""
with e as ({MODEL_EXECUTIONS_SQL}),
g as (select model_name, start_time::date as run_date, count(*) as runs,
             avg(runtime_s) as avg_runtime_s from e group by all),
w as (select *, avg(avg_runtime_s) over (partition by model_name order by run_date
                                         rows between 6 preceding and current row) as ma7_s,
             avg(avg_runtime_s) over (partition by model_name order by run_date
                                      rows between 13 preceding and 7 preceding) as baseline_s
      from g)
select *, case when baseline_s is null then 'INSUFFICIENT_DATA'
               when ma7_s > 1.5 * baseline_s then 'DEGRADED'
               when ma7_s > 1.2 * baseline_s then 'SLOWING'
               when ma7_s < 0.8 * baseline_s then 'IMPROVED' else 'STABLE' end as trend
from w
"""

DAILY_EXECUTION_SUMMARY_SQL = f"""
with e as ({MODEL_EXECUTIONS_SQL}),
g as (select start_time::date as execution_date, count(distinct model_name) as models_run,
             count(*) filter (where status = 'SUCCESS') as successes,
             count(*) filter (where status = 'FAIL') as failures, count(*) as total_runs,
             avg(runtime_s) as avg_runtime_s, max(runtime_s) as max_runtime_s,
             sum(rows_affected) as total_rows,
             round(100.0 * count(*) filter (where status = 'SUCCESS') / count(*), 2) as success_pct,
             sum(runtime_s) / 60.0 as runtime_minutes
      from e where start_time >= timestamp '2024-12-02 00:00:00' group by all)
select execution_date, models_run, successes, failures, total_runs, avg_runtime_s, max_runtime_s,
       total_rows, success_pct,
       avg(success_pct) over (order by execution_date rows between 6 preceding and current row)
         as success_pct_7d,
       runtime_minutes,
       avg(runtime_minutes) over (order by execution_date rows between 6 preceding and current row)
         as runtime_minutes_7d
from g
"""

MODEL_RUNTIME_RANKING_SQL = f"""
with e as ({MODEL_EXECUTIONS_SQL}),
g as (select model_name, count(*) as runs, count(*) filter (where status = 'FAIL') as failures,
             avg(runtime_s) as avg_s, min(runtime_s) as min_s, max(runtime_s) as max_s,
             sum(runtime_s) as total_s
      from e where start_time >= timestamp '2024-12-25 00:00:00' group by model_name),
r as (select *, row_number() over (order by avg_s desc, model_name asc nulls last) as rank from g)
select rank::int as rank, model_name, runs, failures, avg_s, min_s, max_s, total_s,
       case when avg_s > 300 then 'CRITICAL' when avg_s > 60 then 'SLOW'
            when avg_s > 10 then 'MODERATE' else 'FAST' end as performance_tier,
       case when total_s > 3600 then 'HIGH' when total_s > 600 then 'MEDIUM' else 'LOW' end
         as priority
from r where rank <= 20
"""

TEST_SUMMARY_SQL = f"""
with t as ({TEST_EXECUTIONS_SQL}),
g as (select test_type, count(*) as total, count(*) filter (where test_status = 'PASS') as passed,
             count(*) filter (where test_status = 'FAIL') as failed,
             count(*) filter (where test_status = 'ERROR') as errored from t group by all)
select *, round(100.0 * passed / total, 2) as pass_pct,
       case when round(100.0 * passed / total, 2) = 100 then 'Excellent'
            when round(100.0 * passed / total, 2) >= 95 then 'Good'
            when round(100.0 * passed / total, 2) >= 90 then 'Fair' else 'Poor' end as health
from g
"""

STALE_MODELS_SQL = f"""
with e as ({MODEL_EXECUTIONS_SQL}),
g as (select model_name, max(start_time) as last_built, count(*) as builds from e
      where model_name is not null group by all)
select *, date_diff('day', last_built::date, date '2025-01-01')::int as days_since,
       case when date_diff('day', last_built::date, date '2025-01-01') > 30 then 'STALE'
            when date_diff('day', last_built::date, date '2025-01-01') > 14 then 'AGING'
            when date_diff('day', last_built::date, date '2025-01-01') > 7 then 'MODERATE'
            else 'ACTIVE' end as age
from g
"""
