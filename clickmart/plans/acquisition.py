"""What acquisition channels are worth: journeys that lead to orders, and the value of users as they age."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart.functions.columns import money
from clickmart.operators.sequence import hour_bucket, with_previous, with_running_max

WEEK_MICROS = 7 * 24 * 3600 * 1_000_000

# How long after a session an order still counts as brought in by it.
LOOKBACK_MICROS = 90 * 24 * 3600 * 1_000_000


def until_last_sale(steps: DataFrame, sales: DataFrame) -> DataFrame:
    """The sessions of ``steps`` up to their user's last one with a sale; none of users who never buy.

    ``sales`` holds every session with its ``place`` in time and, if it sold
    something, the same as ``sale``. Sessions meet the last sale by user and
    hour, so that those of one user stay spread over tasks.
    """
    # Sessions without a start have an hour too, for the join to keep them.
    hour = F.coalesce(hour_bucket("session_started_at"), F.lit(-1)).alias("hour")
    hours = sales.groupBy("user_pseudo_id", hour).agg(F.max("sale").alias("sale"))
    last = F.max("sale").over(Window.partitionBy("user_pseudo_id"))
    hours = hours.select("user_pseudo_id", "hour", last.alias("final_sale")).where("final_sale IS NOT NULL")
    within = steps.withColumn("hour", hour).join(hours, ["user_pseudo_id", "hour"]).where("place <= final_sale")
    return within.select(*steps.columns)


def session_attribution_paths(sessions: DataFrame) -> DataFrame:
    """Every converting journey: its sessions' channels in order, and the sales of the session that ends it.

    A journey holds a session with a valid purchase and all the user's sessions
    since the one before it. Journeys are numbered within hours and stitched,
    so a user with very many sessions is spread over tasks. Only sessions that
    lead to a sale are gathered.
    """
    channel = F.concat(
        F.coalesce("traffic_source", F.lit("(not set)")), F.lit("/"), F.coalesce("traffic_medium", F.lit("(not set)"))
    )
    place = F.struct("session_started_at", "ga_session_id")
    steps = sessions.select(
        "user_pseudo_id", "ga_session_id", "session_started_at", "first_valid_purchase_at", "transactions", "purchase_revenue",
        place.alias("place"), channel.alias("channel"), F.coalesce("has_valid_purchase", F.lit(False)).alias("converted"),
        F.when(F.col("has_valid_purchase"), place).alias("sale"),
    )
    order, hour = ["session_started_at", "ga_session_id"], hour_bucket("session_started_at")
    numbered = with_running_max(steps, ["user_pseudo_id"], order, "sale", hour, "last_sale")
    numbered = with_previous(numbered, ["user_pseudo_id"], order, ["last_sale"], hour)
    journeys = until_last_sale(numbered, steps).groupBy("user_pseudo_id", F.col("prev_last_sale").alias("after")).agg(
        F.array_sort(F.collect_list(F.struct(*order, "channel"))).alias("steps"),
        F.max(F.when(F.col("converted"), F.struct(*order, "first_valid_purchase_at", "transactions", "purchase_revenue"))).alias("last"),
    )
    return journeys.select(
        "user_pseudo_id",
        "last.ga_session_id",
        F.array_join("steps.channel", ">").alias("path"),
        F.size("steps").cast("long").alias("sessions"),
        F.col("steps")[0]["session_started_at"].alias("started_at"),
        F.col("last.first_valid_purchase_at").alias("converted_at"),
        "last.transactions",
        F.col("last.purchase_revenue").alias("revenue"),
    )


def channel_lifetime_value(events: DataFrame, sessions: DataFrame, transactions: DataFrame) -> DataFrame:
    """Users, buyers and revenue per first channel by weeks since the first session.

    A user counts at an age only if observed that long. Users and sales are
    first counted by the ages between which they count, and only these few
    counts are spread over the weeks.
    """
    first = sessions.groupBy("user_pseudo_id").agg(
        F.min(F.struct("session_started_at", "ga_session_id", "traffic_source", "traffic_medium")).alias("first")
    )
    # One-row side: when observation ended.
    end = events.agg(F.unix_micros(F.max("event_timestamp")).alias("end"))
    start = F.unix_micros("first.session_started_at")
    users = first.join(F.broadcast(end), how="inner", on=F.lit(True)).select(
        "user_pseudo_id", "first.traffic_source", "first.traffic_medium", start.alias("start"),
        F.floor((F.col("end") - start) / F.lit(WEEK_MICROS)).cast("int").alias("until"),
    )
    users = users.where("until >= 1")
    age = F.floor((F.unix_micros("transaction_timestamp") - F.col("start")) / F.lit(WEEK_MICROS)).cast("int") + F.lit(1)
    sales = transactions.select("user_pseudo_id", "transaction_timestamp", money("purchase_revenue").alias("paid")).join(users, "user_pseudo_id")
    channel = ["traffic_source", "traffic_medium", "until"]
    sales = sales.withColumn("since", F.greatest(age, F.lit(1))).where("since <= until")
    buyers = sales.groupBy("user_pseudo_id", *channel).agg(F.min("since").alias("since"))
    counts = (
        users.select(*channel, F.lit(1).alias("since"), F.lit(1).alias("user"))
        .unionByName(buyers.select(*channel, "since", F.lit(1).alias("buyer")), allowMissingColumns=True)
        .unionByName(sales.select(*channel, "since", "paid"), allowMissingColumns=True)
        .groupBy(*channel, "since")
        .agg(F.sum("user").alias("user"), F.sum("buyer").alias("buyer"), F.sum("paid").alias("paid"))
    )
    weekly = counts.withColumn("age_weeks", F.explode(F.sequence("since", "until")))
    return weekly.groupBy("traffic_source", "traffic_medium", "age_weeks").agg(
        F.sum("user").alias("users"),
        F.coalesce(F.sum("buyer"), F.lit(0)).alias("buyers"),
        F.coalesce(F.sum("paid").cast("double"), F.lit(0.0)).alias("revenue"),
    ).withColumn("revenue_per_user", F.col("revenue") / F.col("users"))


def url_parameter(url: Column, name: str) -> Column:
    """The first value of a query parameter as written; empty without a value, null if the parameter is absent."""
    page = F.substring_index(url, "#", 1)
    query = F.when(F.instr(page, "?") > 0, F.regexp_replace(page, r"(?s)^[^?]*\?", ""))
    entry = F.get(F.filter(F.split(query, "&"), lambda x: F.substring_index(x, "=", 1) == F.lit(name)), F.lit(0))
    return F.when(F.instr(entry, "=") > 0, F.regexp_replace(entry, r"(?s)^[^=]*=", "")).when(entry.isNotNull(), F.lit(""))


def url_host(url: Column) -> Column:
    """The host of a URL in lower case; empty if there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")))


def entry_channels(events: DataFrame) -> DataFrame:
    """``(user_pseudo_id, ga_session_id, source, medium)`` of sessions that a campaign or another site brought in."""
    referrer = F.col("page_referrer")
    viewed = events.where("user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL AND page_location IS NOT NULL")
    first = viewed.groupBy("user_pseudo_id", "ga_session_id").agg(
        F.min(F.struct("event_timestamp", "page_location", referrer.isNull().alias("none"), "page_referrer")).alias("e")
    )
    page, campaign = F.col("e.page_location"), url_parameter(F.col("e.page_location"), "utm_source")
    medium, host = url_parameter(page, "utm_medium"), url_host(F.col("e.page_referrer"))
    tagged = F.coalesce(campaign != "", F.lit(False))
    return first.where(tagged | ((host != "") & (host != url_host(page)))).select(
        "user_pseudo_id",
        "ga_session_id",
        F.when(tagged, campaign).otherwise(host).alias("source"),
        F.when(~tagged, F.lit("referral")).when(medium != "", medium).otherwise(F.lit("(none)")).alias("medium"),
    )


def last_non_direct_attribution(events: DataFrame, sessions: DataFrame, transactions: DataFrame) -> DataFrame:
    """Every order credited to the latest session, at most 90 days before it, that a campaign or another site brought in.

    Sessions and orders are laid on one time line per user, cut into hours, so
    that no order meets all sessions of its user. Orders without such a session
    are direct.
    """
    started = sessions.select("user_pseudo_id", "ga_session_id", "session_started_at")
    brought = entry_channels(events).join(started, ["user_pseudo_id", "ga_session_id"]).select(
        "user_pseudo_id",
        F.col("session_started_at").alias("at"),
        F.struct(F.unix_micros("session_started_at").alias("at"), "ga_session_id", "source", "medium").alias("session"),
    )
    orders = transactions.select(
        "user_pseudo_id", F.col("transaction_timestamp").alias("at"), "transaction_id", F.col("purchase_revenue").alias("revenue")
    )
    line = brought.unionByName(orders.where("user_pseudo_id IS NOT NULL"), allowMissingColumns=True)
    line = with_running_max(line, ["user_pseudo_id"], ["at"], "session", hour_bucket("at"), "last")
    line = line.where("transaction_id IS NOT NULL").select("transaction_id", "revenue", "at", "last")
    credited = line.unionByName(
        orders.where("user_pseudo_id IS NULL").select("transaction_id", "revenue", "at"), allowMissingColumns=True
    )
    recent = F.coalesce(F.unix_micros("at") - F.col("last.at") <= F.lit(LOOKBACK_MICROS), F.lit(False))
    return credited.select(
        "transaction_id",
        F.when(recent, F.col("last.source")).otherwise(F.lit("(direct)")).alias("source"),
        F.when(recent, F.col("last.medium")).otherwise(F.lit("(none)")).alias("medium"),
        F.when(recent, F.col("last.ga_session_id")).alias("ga_session_id"),
        "revenue",
    )
