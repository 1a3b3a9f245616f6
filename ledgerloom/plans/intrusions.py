"""Long streaks of failed logins, and what the user did after getting in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ..sources.tables import Sources

DESTRUCTIVE = ("DROP", "TRUNCATE_TABLE", "DELETE")


def login_streaks(logins: DataFrame, least: int = 6) -> DataFrame:
    """Runs of at least ``least`` failures of a user, and the successful login that ends each.

    The successes before a login number its streak.  They are counted within each day and added up over the
    days, so a user with very many logins is spread over the days.
    """
    success = F.when(F.col("is_success") == "NO", 0).otherwise(1)
    rows = logins.select(F.upper("user_name").alias("user_name"), F.to_date("event_timestamp").alias("day"),
                         "event_timestamp", "login_id", "client_ip", success.alias("success"))
    user_days = ["user_name", "day"]
    earlier = W.partitionBy("user_name").orderBy("day").rowsBetween(W.unboundedPreceding, -1)
    days = (rows.groupBy(*user_days).agg(F.sum("success").alias("n"))
            .select(*user_days, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    so_far = W.partitionBy(*user_days).orderBy("event_timestamp", "login_id").rowsBetween(W.unboundedPreceding, -1)
    numbered = (rows.withColumn("inside", F.coalesce(F.sum("success").over(so_far), F.lit(0)))
                .join(days, user_days).withColumn("streak", F.col("before") + F.col("inside")))
    failed, entered = F.col("success") == 0, F.col("success") == 1
    time = F.col("event_timestamp")
    by_address = numbered.groupBy("user_name", "streak", "client_ip").agg(
        F.count_if(failed).alias("failures"), F.min(F.when(failed, F.struct("event_timestamp", "login_id"))).alias("first"),
        F.max(F.when(failed, time)).alias("last"), F.max(F.when(entered, time)).alias("entered_at"))
    known, tried = F.col("client_ip").isNotNull(), F.col("failures") > 0
    return (by_address.groupBy("user_name", "streak")
            .agg(F.min("first").alias("first"), F.max("last").alias("last_failure"), F.sum("failures").alias("failures"),
                 F.count_if(known & tried).alias("addresses"), F.max("entered_at").alias("entered_at"),
                 F.max(F.when(known & F.col("entered_at").isNotNull(), tried)).alias("same_address"))
            .filter(F.col("failures") >= least)
            .select(F.col("first.login_id").alias("first_login_id"), "user_name",
                    F.col("first.event_timestamp").alias("first_failure"), "last_failure", "failures", "addresses",
                    "entered_at", "same_address"))


def followed(streaks: DataFrame, queries: DataFrame) -> DataFrame:
    """Add the number of statements, and of destructive ones, that the user ran in the 24 hours after getting in."""
    until = F.col("entered_at") + F.expr("interval 24 hours")
    # the 24 hours touch two days, which makes the range join an ordinary one
    watched = streaks.filter("entered_at is not null").select(
        "first_login_id", "user_name", "entered_at", until.alias("until"),
        F.explode(F.sequence(F.to_date("entered_at"), F.to_date(until))).alias("day"))
    ran = queries.select(F.upper("user_name").alias("user_name"), F.to_date("start_time").alias("day"), "start_time",
                         "query_type")
    counts = (watched.join(ran, ["user_name", "day"]).filter("start_time >= entered_at and start_time < until")
              .groupBy("first_login_id")
              .agg(F.count(F.lit(1)).alias("statements"), F.count_if(F.col("query_type").isin(*DESTRUCTIVE)).alias("harmful")))
    return (streaks.join(counts, "first_login_id", "left")
            .select(*streaks.columns, F.coalesce("statements", F.lit(0)).alias("statements_after"),
                    F.coalesce("harmful", F.lit(0)).alias("destructive_after")))


def failed_login_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Streaks that look like guessed passwords, with the damage that may have followed."""
    src = Sources(spark, root)
    return followed(login_streaks(src.distinct("login_history")), src.distinct("query_history"))


FAILED_LOGIN_STREAKS_SQL = """
with logins as (select distinct * replace (upper(user_name) as user_name) from login_history),
numbered as (
    select *, is_success is not distinct from 'NO' as failed,
           count(*) filter (where is_success is distinct from 'NO') over (
               partition by user_name order by event_timestamp, login_id
               rows between unbounded preceding and current row exclude current row) as streak
    from logins),
streaks as (
    select arg_min(login_id, (event_timestamp, login_id)) as first_login_id, user_name, streak,
           min(event_timestamp) as first_failure, max(event_timestamp) as last_failure, count(*) as failures,
           count(distinct client_ip) as addresses, list(client_ip) as ips
    from numbered where failed group by user_name, streak having count(*) > 5),
ended as (
    select s.*, n.event_timestamp as entered_at,
           case when n.client_ip is not null then list_contains(ips, n.client_ip) end as same_address
    from streaks s left join numbered n on n.user_name = s.user_name and n.streak = s.streak and not n.failed),
queries as (select distinct * from query_history)
select first_login_id, e.user_name, first_failure, last_failure, failures, addresses, entered_at, same_address,
       count(q.query_id) as statements_after,
       count(*) filter (where q.query_type in ('DROP', 'TRUNCATE_TABLE', 'DELETE')) as destructive_after
from ended e left join queries q on upper(q.user_name) = e.user_name and q.start_time >= entered_at
                                and q.start_time < entered_at + interval 24 hours
group by all
"""
