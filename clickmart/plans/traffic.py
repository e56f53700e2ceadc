"""Traffic, engagement and acquisition reports over flat events and sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.functions.columns import (
    composite_key,
    first_non_null,
    local_date,
    local_hour,
    money,
    parse_yyyymmdd,
    safe_ratio,
    seconds_between,
    strip_query_string,
    week_start,
)
from clickmart.operators.relational import global_top_n
from clickmart.plans.funnel import identified_events

REPORT_TZ = "America/Los_Angeles"


def _sum_money(c: str) -> F.Column:
    return F.sum(money(c)).cast("double")


def page_views(events: DataFrame) -> DataFrame:
    """Page-view rows with a location, plus ``page``: the location without its query string."""
    return events.where(
        (F.col("event_name") == F.lit("page_view")) & F.col("page_location").isNotNull()
    ).withColumn("page", strip_query_string("page_location"))


def top_pages(events: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most viewed pages, with viewers and sessions; ties to the least page."""
    per_page = page_views(events).groupBy("page").agg(
        F.count(F.lit(1)).alias("views"),
        F.count_distinct("user_pseudo_id").alias("users"),
        F.count_distinct("user_pseudo_id", "ga_session_id").alias("sessions"),
    )
    top = global_top_n(per_page, [F.desc("views"), F.asc("page")], n)
    return top.select("rank", "page", "views", "users", "sessions")


def approx_top_pages(events: DataFrame, share: float = 0.0075) -> DataFrame:
    """Pages holding at least ``share`` of all page views, with their view counts.

    Counting per page aggregates map-side, so the shuffle carries at most one
    row per page and task; the total is a one-row aggregate. The counts are
    exact, which satisfies any heavy-hitter error bound.
    """
    views = page_views(events)
    per_page = views.groupBy("page").agg(F.count(F.lit(1)).alias("views_estimate"))
    total = views.agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_page.join(F.broadcast(total), how="inner", on=F.lit(True))
        .where(F.col("views_estimate") >= F.col("_n") * F.lit(share))
        .select("page", "views_estimate")
    )


def approx_daily_users(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users per date and traffic source (HyperLogLog++, relative error ``rsd``)."""
    return events.groupBy("event_date", "traffic_source").agg(
        F.approx_count_distinct("user_pseudo_id", rsd).alias("users_estimate")
    )


def hourly_traffic_profile(events: DataFrame, tz: str = REPORT_TZ) -> DataFrame:
    """Events, users and purchases by local day of week (1 = Sunday) and hour."""
    return events.groupBy(
        F.dayofweek(local_date("event_timestamp", tz)).alias("day_of_week"),
        local_hour("event_timestamp", tz).alias("hour"),
    ).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_pseudo_id").alias("users"),
        F.count_if(F.col("event_name") == F.lit("purchase")).alias("purchase_events"),
    )


def device_browser_mix(events: DataFrame) -> DataFrame:
    """Daily events, users and sessions by device category, operating system and browser."""
    return events.groupBy("event_date", "device_category", "operating_system", "browser").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_pseudo_id").alias("users"),
        F.count_distinct("user_pseudo_id", "ga_session_id").alias("sessions"),
    )


def session_engagement(events: DataFrame) -> DataFrame:
    """Per session: events, page views, engaged time, duration and whether it counted as engaged."""
    per = identified_events(events).groupBy("user_pseudo_id", "ga_session_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_name") == F.lit("page_view")).alias("page_views"),
        F.sum(F.coalesce("engagement_time_msec", F.lit(0))).cast("long").alias("engagement_msec"),
        F.min("event_timestamp").alias("_first"),
        F.max("event_timestamp").alias("_last"),
        (F.count_if(F.col("session_engaged") == F.lit("1")) > 0).alias("engaged"),
        F.min("event_date").alias("session_date"),
    )
    return per.select(
        composite_key("user_pseudo_id", "ga_session_id").alias("session_key"),
        "events",
        "page_views",
        "engagement_msec",
        seconds_between("_last", "_first").alias("duration_seconds"),
        "engaged",
        "session_date",
    )


def bounce_rate_daily(events: DataFrame) -> DataFrame:
    """Share of each session date's sessions that never became engaged."""
    daily = session_engagement(events).groupBy("session_date").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if(~F.col("engaged")).alias("bounces")
    )
    return daily.select("session_date", "sessions", "bounces", safe_ratio("bounces", "sessions").alias("bounce_rate"))


def channel_conversion_daily(sessions: DataFrame) -> DataFrame:
    """Sessions, purchasing sessions, conversion rate and revenue per day, source and medium."""
    daily = sessions.groupBy("session_date", "traffic_source", "traffic_medium").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("has_valid_purchase")).alias("purchase_sessions"),
        _sum_money("purchase_revenue").alias("revenue"),
    )
    return daily.select(
        "session_date",
        "traffic_source",
        "traffic_medium",
        "sessions",
        "purchase_sessions",
        safe_ratio("purchase_sessions", "sessions").alias("conversion_rate"),
        "revenue",
    )


# Per-session extras computed in the session funnel's own aggregation pass.
def landing_page_extras() -> dict:
    return {
        "_landing": first_non_null("page_location", "event_timestamp"),
        "_engaged": F.count_if(F.col("session_engaged") == F.lit("1")) > 0,
    }


def landing_page_performance(sessions: DataFrame) -> DataFrame:
    """Sessions, engaged and purchasing sessions and revenue by landing page (query string removed)."""
    return sessions.groupBy(strip_query_string("_landing").alias("landing_page")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("_engaged")).alias("engaged_sessions"),
        F.count_if(F.col("has_valid_purchase")).alias("purchase_sessions"),
        _sum_money("purchase_revenue").alias("revenue"),
    )


def visitor_extras() -> dict:
    return {"_first_number": F.min("ga_session_number")}


def new_vs_returning(sessions: DataFrame) -> DataFrame:
    """Sessions, users, purchasing sessions and revenue per day for new, returning and unknown visitors."""
    n = F.col("_first_number")
    visitor = F.when(n.isNull(), F.lit("unknown")).when(n == 1, F.lit("new")).otherwise(F.lit("returning"))
    return sessions.groupBy("session_date", visitor.alias("visitor_type")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("user_pseudo_id").alias("users"),
        F.count_if(F.col("has_valid_purchase")).alias("purchase_sessions"),
        _sum_money("purchase_revenue").alias("revenue"),
    )


def campaign_extras() -> dict:
    return {"_campaign": first_non_null("traffic_campaign", "event_timestamp")}


def campaign_performance(sessions: DataFrame) -> DataFrame:
    """Daily sessions, cart sessions, purchasing sessions and revenue per first-touch campaign."""
    return sessions.groupBy("session_date", F.col("_campaign").alias("campaign")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("has_add_to_cart")).alias("cart_sessions"),
        F.count_if(F.col("has_valid_purchase")).alias("purchase_sessions"),
        _sum_money("purchase_revenue").alias("revenue"),
    )


def top_users_by_events(events: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` busiest browser ids (monitors and bots stand out) and their share of all rows."""
    per_user = (
        events.where(F.col("user_pseudo_id").isNotNull())
        .groupBy("user_pseudo_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("ga_session_id").alias("sessions"),
            F.min("event_timestamp").alias("first_seen"),
            F.max("event_timestamp").alias("last_seen"),
        )
    )
    top = global_top_n(per_user, [F.desc("events"), F.asc("user_pseudo_id")], n)
    total = events.agg(F.count(F.lit(1)).alias("_all"))
    # Both sides are bounded: n rows against one row.
    joined = top.join(F.broadcast(total), how="inner", on=F.lit(True))
    return joined.select(
        "rank", "user_pseudo_id", "events", "sessions", "first_seen", "last_seen",
        safe_ratio("events", "_all").alias("share"),
    )


def weekly_cohort_retention(sessions: DataFrame) -> DataFrame:
    """Users active per week since the week of their first session, against the cohort size."""
    s = sessions.select("user_pseudo_id", week_start(parse_yyyymmdd("session_date")).alias("week"))
    cohorts = s.groupBy("user_pseudo_id").agg(F.min("week").alias("cohort_week"))
    active = s.distinct().join(cohorts, "user_pseudo_id")
    active = active.withColumn(
        "week_number", (F.datediff("week", "cohort_week") / F.lit(7)).cast("int")
    )
    counts = active.groupBy("cohort_week", "week_number").agg(F.count(F.lit(1)).alias("active_users"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_users"))
    return counts.join(sizes, "cohort_week").select(
        "cohort_week",
        "week_number",
        "active_users",
        "cohort_users",
        safe_ratio("active_users", "cohort_users").alias("retention"),
    )


def approx_session_duration_quantiles(sessions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per session date: exact session count and approximate 50th, 90th and 99th percentile durations."""
    duration = seconds_between("session_ended_at", "session_started_at")
    q = F.percentile_approx(duration, [0.5, 0.9, 0.99], accuracy)
    daily = sessions.groupBy("session_date").agg(F.count(F.lit(1)).alias("sessions"), q.alias("q"))
    return daily.select(
        "session_date",
        "sessions",
        F.col("q")[0].alias("p50_seconds"),
        F.col("q")[1].alias("p90_seconds"),
        F.col("q")[2].alias("p99_seconds"),
    )
