"""Warehouse usage reports over a job log.

A ``SCRIPT`` job's bytes are the sum of its child statements, so counting
both would double the volume: script parents are left out and their
children counted. Days are calendar days in the reporting zone, which moves
with daylight-saving time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart.functions.columns import gib, local_date, local_midnight, safe_ratio, seconds_between
from clickmart.operators.relational import global_top_n, running_total

DEFAULT_SINCE = "2025-02-01"
DEFAULT_TZ = "America/Los_Angeles"


def billable_jobs(jobs: DataFrame, since: str = DEFAULT_SINCE, tz: str = DEFAULT_TZ) -> DataFrame:
    """Finished query jobs created from local midnight of ``since`` on, without script parents."""
    kept = jobs.where(
        (F.col("creation_time") >= local_midnight(since, tz))
        & (F.col("job_type") == F.lit("QUERY"))
        & (F.col("state") == F.lit("DONE"))
        & ~F.col("statement_type").eqNullSafe(F.lit("SCRIPT"))
    )
    return kept.withColumn("usage_date", local_date("creation_time", tz))


def query_usage(jobs: DataFrame, since: str = DEFAULT_SINCE, tz: str = DEFAULT_TZ) -> DataFrame:
    """Daily and cumulative scanned and billed GiB, newest day first.

    The cumulative column sums bytes and rounds last. Its window runs over the
    daily rollup, one row per day, so the single partition it needs stays
    small whatever the size of the job log.
    """
    daily = (
        billable_jobs(jobs, since, tz)
        .groupBy("usage_date")
        .agg(
            F.count(F.lit(1)).alias("query_jobs"),
            F.sum(F.coalesce("total_bytes_processed", F.lit(0))).alias("bytes_processed"),
            F.sum(F.coalesce("total_bytes_billed", F.lit(0))).alias("bytes_billed"),
        )
    )
    return daily.select(
        "usage_date",
        "query_jobs",
        gib("bytes_processed").alias("gib_processed"),
        gib("bytes_billed").alias("gib_billed"),
        gib(running_total("bytes_billed", "usage_date")).alias("cumulative_gib_billed"),
    ).orderBy(F.desc("usage_date"))


# Comments and quoted texts of a query, found from left to right; the group is the quote that opened one.
COMMENT_OR_QUOTED = r"""--[^\n]*|/\*(?s:.*?)(?:\*/|\z)|(['"])(?s:.*?)(?:\1|\z)"""


def query_pattern(query: str = "query") -> F.Column:
    """A query's text without comments, literals and layout, so that recurring queries read alike."""
    # After this no quote is left but those that stand for a quoted text, each behind a space put there.
    text = F.regexp_replace(query, COMMENT_OR_QUOTED, " $1")
    text = F.regexp_replace(text, """ ['"]""", "?")
    text = F.regexp_replace(F.regexp_replace(text, "[0-9]+", "?"), "[ \\t\\n\\r\\f]+", " ")
    return F.translate(F.trim(text), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def query_pattern_costs(jobs: DataFrame, since: str = DEFAULT_SINCE, tz: str = DEFAULT_TZ) -> DataFrame:
    """Jobs, accounts, billed GiB and share of the bill per query pattern."""
    kept = billable_jobs(jobs, since, tz)
    per = kept.groupBy(query_pattern().alias("pattern")).agg(
        F.count(F.lit(1)).alias("query_jobs"),
        F.count_distinct("user_email").alias("accounts"),
        F.sum(F.coalesce("total_bytes_billed", F.lit(0))).alias("bytes_billed"),
    )
    # One-row side: the whole bill.
    total = kept.agg(F.sum("total_bytes_billed").alias("all_bytes"))
    return per.join(F.broadcast(total), how="inner", on=F.lit(True)).select(
        "pattern", "query_jobs", "accounts", gib("bytes_billed").alias("gib_billed"),
        safe_ratio("bytes_billed", "all_bytes").alias("share_of_total"),
    )


def usage_by_user(jobs: DataFrame, since: str = DEFAULT_SINCE, tz: str = DEFAULT_TZ) -> DataFrame:
    """Billed GiB per day and submitting account, with the account's share of the day."""
    per_user = (
        billable_jobs(jobs, since, tz)
        .groupBy("usage_date", "user_email")
        .agg(
            F.count(F.lit(1)).alias("query_jobs"),
            F.sum(F.coalesce("total_bytes_billed", F.lit(0))).alias("bytes_billed"),
        )
    )
    day_total = F.sum("bytes_billed").over(Window.partitionBy("usage_date"))
    return per_user.select(
        "usage_date",
        "user_email",
        "query_jobs",
        gib("bytes_billed").alias("gib_billed"),
        safe_ratio("bytes_billed", day_total).alias("share_of_day"),
    )


def slot_hours_daily(jobs: DataFrame, since: str = DEFAULT_SINCE, tz: str = DEFAULT_TZ) -> DataFrame:
    """Slot hours and mean run time of counted jobs per day and priority."""
    both = F.col("start_time").isNotNull() & F.col("end_time").isNotNull()
    return (
        billable_jobs(jobs, since, tz)
        .groupBy("usage_date", "priority")
        .agg(
            F.count(F.lit(1)).alias("query_jobs"),
            (F.sum(F.coalesce("total_slot_ms", F.lit(0))) / F.lit(3_600_000.0)).alias("slot_hours"),
            F.avg(F.when(both, seconds_between("end_time", "start_time"))).alias("average_seconds"),
        )
    )


def slot_demand_hourly(jobs: DataFrame, since: str = DEFAULT_SINCE, tz: str = DEFAULT_TZ) -> DataFrame:
    """Average and greatest number of slots, and most jobs at once, in every hour (UTC) in which a counted job runs.

    A job holds its slot time spread evenly over its run. Runs are cut at full
    hours, so that each hour is summed up on its own: the changes of all jobs at
    one instant are added first, and a running sum over the instants shows the
    peaks.
    """
    begin, end = F.unix_micros("start_time"), F.unix_micros("end_time")
    hour = F.lit(3_600_000_000)
    runs = billable_jobs(jobs, since, tz).where("end_time > start_time")
    runs = runs.select(begin.alias("begin"), end.alias("end"), (F.coalesce("total_slot_ms", F.lit(0)) * 1000 / (end - begin)).alias("slots"))
    hours = F.sequence(F.floor(F.col("begin") / hour), F.floor((F.col("end") - 1) / hour))
    parts = runs.withColumn("hour", F.explode(hours)).select(
        "hour", "slots", F.greatest("begin", F.col("hour") * hour).alias("begin"), F.least("end", (F.col("hour") + 1) * hour).alias("end")
    )

    def change(at: str, sign: int, used: Column) -> Column:
        return F.struct(F.col(at).alias("at"), (F.col("slots") * sign).alias("slots"), F.lit(sign).alias("jobs"), used.alias("used"))

    used = F.col("slots") * (F.col("end") - F.col("begin")) / hour
    changes = parts.select("hour", F.inline(F.array(change("begin", 1, used), change("end", -1, F.lit(0.0)))))
    instants = changes.groupBy("hour", "at").agg(F.sum("slots").alias("slots"), F.sum("jobs").alias("jobs"), F.sum("used").alias("used"))
    so_far = Window.partitionBy("hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    running = instants.select("hour", "used", F.sum("slots").over(so_far).alias("slots"), F.sum("jobs").over(so_far).alias("jobs"))
    return running.groupBy("hour").agg(F.sum("used"), F.max("slots"), F.max("jobs")).toDF(
        "hour", "average_slots", "peak_slots", "peak_jobs"
    ).select(F.timestamp_micros(F.col("hour") * hour).alias("hour_start"), "average_slots", "peak_slots", "peak_jobs")


def top_expensive_jobs(
    jobs: DataFrame, n: int = 25, since: str = DEFAULT_SINCE, tz: str = DEFAULT_TZ
) -> DataFrame:
    """The ``n`` counted jobs with most billed bytes, ties to the least job id."""
    kept = billable_jobs(jobs, since, tz).where(F.col("total_bytes_billed").isNotNull())
    top = global_top_n(kept, [F.desc("total_bytes_billed"), F.asc("job_id")], n)
    return top.select(
        "rank", "job_id", "user_email", "usage_date", "statement_type", gib("total_bytes_billed").alias("gib_billed")
    )


def job_errors_daily(jobs: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Failed finished jobs per local day, job type and error reason."""
    failed = jobs.where((F.col("state") == F.lit("DONE")) & F.col("error_reason").isNotNull())
    return failed.groupBy(local_date("creation_time", tz).alias("usage_date"), "job_type", "error_reason").agg(
        F.count(F.lit(1)).alias("failed_jobs"), F.count_distinct("user_email").alias("accounts")
    )


def cache_hit_daily(jobs: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Share of finished query jobs answered from the result cache, per local day."""
    done = jobs.where((F.col("job_type") == F.lit("QUERY")) & (F.col("state") == F.lit("DONE")))
    daily = done.groupBy(local_date("creation_time", tz).alias("usage_date")).agg(
        F.count(F.lit(1)).alias("queries"), F.count_if(F.col("cache_hit")).alias("cache_hits")
    )
    return daily.select("usage_date", "queries", "cache_hits", safe_ratio("cache_hits", "queries").alias("hit_rate"))


def script_child_rollup(jobs: DataFrame) -> DataFrame:
    """Each script job's billed bytes against the sum over its child statements."""
    scripts = jobs.where(F.col("statement_type") == F.lit("SCRIPT")).select(
        "job_id", F.col("total_bytes_billed").alias("parent_bytes_billed")
    )
    children = (
        jobs.where(F.col("parent_job_id").isNotNull())
        .groupBy(F.col("parent_job_id").alias("job_id"))
        .agg(
            F.count(F.lit(1)).alias("children"),
            F.sum(F.coalesce("total_bytes_billed", F.lit(0))).alias("children_bytes_billed"),
        )
    )
    joined = scripts.join(children, "job_id", "left")
    return joined.select(
        "job_id",
        F.coalesce("children", F.lit(0)).cast("long").alias("children"),
        "parent_bytes_billed",
        F.coalesce("children_bytes_billed", F.lit(0)).cast("long").alias("children_bytes_billed"),
        (F.col("parent_bytes_billed") == F.coalesce("children_bytes_billed", F.lit(0))).alias("matches"),
    )


# Reference SQL (DuckDB, over a view named query_jobs) for the usage report.
QUERY_USAGE_SQL = """WITH kept AS (
  SELECT CAST(timezone('America/Los_Angeles', creation_time) AS DATE) AS usage_date, *
  FROM query_jobs
  WHERE creation_time >= timezone('America/Los_Angeles', TIMESTAMP '2025-02-01 00:00:00')
    AND job_type = 'QUERY' AND state = 'DONE'
    AND (statement_type IS NULL OR statement_type <> 'SCRIPT')
),
d AS (
  SELECT usage_date, count(*) AS query_jobs,
    sum(coalesce(total_bytes_processed, 0)) AS bp, sum(coalesce(total_bytes_billed, 0)) AS bb
  FROM kept GROUP BY usage_date
)
SELECT usage_date, query_jobs::BIGINT AS query_jobs,
  round(bp::DECIMAL(38,0) / 1073741824, 2)::DOUBLE AS gib_processed,
  round(bb::DECIMAL(38,0) / 1073741824, 2)::DOUBLE AS gib_billed,
  round(sum(bb) OVER (ORDER BY usage_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DECIMAL(38,0)
    / 1073741824, 2)::DOUBLE AS cumulative_gib_billed
FROM d ORDER BY usage_date DESC"""
