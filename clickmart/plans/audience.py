"""Whom the shop reaches: active users, exact counts for every roll-up, repeat buyers, and how sure conversion rates are."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart.functions.columns import MICROS_PER_DAY, money, safe_ratio
from clickmart.operators.relational import running_total, top_n_per_group
from clickmart.plans.commerce import SEGMENT

# Trailing days over which a user counts as active.
ACTIVE_DAYS = {"users_1d": 1, "users_7d": 7, "users_28d": 28}

ROLLUP_KEY = ["period_type", "period", "level", *SEGMENT]

CHANNEL = ["traffic_source", "traffic_medium"]
# Redraws behind an interval, and the buyers that a channel needs for one.
REDRAWS, LEAST_BUYERS = 4000, 20


def active_users(events: DataFrame) -> DataFrame:
    """Users active on each date, in the 7 and in the 28 days ending with it; dates without events are listed too.

    A user who was active on a day counts from then on until the window has
    passed or the next active day takes over. So every user's day adds one at
    its start and takes one away at its end, and a running sum over the dates
    gives exact distinct counts without comparing days with each other.
    """
    dated = events.select("user_pseudo_id", F.try_to_timestamp("event_date", F.lit("yyyyMMdd")).cast("date").alias("day"))
    ends = dated.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL")
    calendar = ends.select(F.explode(F.sequence("first", "last")).alias("activity_date"))

    days = Window.partitionBy("user_pseudo_id").orderBy("day")
    active = dated.where("user_pseudo_id IS NOT NULL AND day IS NOT NULL").distinct()
    active = active.select("day", F.lead("day").over(days).alias("next"), F.lag("day").over(days).isNull().cast("int").alias("is_new"))

    def change(day: Column, new: Column, **counts: int) -> Column:
        return F.struct(day.alias("activity_date"), new.alias("new_users"), *[F.lit(counts.get(n, 0)).alias(n) for n in ACTIVE_DAYS])

    changes = [change(F.col("day"), F.col("is_new"), **dict.fromkeys(ACTIVE_DAYS, 1))]
    changes += [change(F.least("next", F.date_add("day", n)), F.lit(0), **{name: -1}) for name, n in ACTIVE_DAYS.items()]
    daily = active.select(F.inline(F.array(*changes))).groupBy("activity_date")
    daily = daily.agg(*[F.sum(c).alias(c) for c in (*ACTIVE_DAYS, "new_users")])

    # One row per date, so the running sum's single partition stays small.
    counts = calendar.join(daily, "activity_date", "left").select(
        "activity_date",
        *[F.coalesce(running_total(c, "activity_date"), F.lit(0)).cast("long").alias(c) for c in ACTIVE_DAYS],
        F.coalesce("new_users", F.lit(0)).cast("long").alias("new_users"),
    )
    return counts.withColumn("stickiness", safe_ratio("users_1d", "users_28d"))


def period_rows() -> Column:
    """A row's three periods: its day, its month and all time."""
    periods = {"day": F.col("event_date"), "month": F.substring("event_date", 1, 6), "all": F.lit("all")}
    return F.array(*[F.struct(F.lit(kind).alias("period_type"), period.alias("period")) for kind, period in periods.items()])


def level_rows() -> Column:
    """A row's 16 levels of detail, one for every subset of the segment columns."""
    subsets = [[c for k, c in enumerate(SEGMENT) if mask >> k & 1] for mask in range(2 ** len(SEGMENT))]
    return F.array(
        *[
            F.struct(
                F.lit(",".join(subset)).alias("level"),
                *[(F.col(c) if c in subset else F.lit(None).cast("string")).alias(c) for c in SEGMENT],
            )
            for subset in subsets
        ]
    )


def at_all_levels(rows: DataFrame, *keep: str) -> DataFrame:
    """Every row once for each of its 48 roll-ups, with the columns to ``keep``."""
    return rows.select(*keep, *SEGMENT, F.inline(period_rows())).select(*keep, "period_type", "period", F.inline(level_rows()))


def distinct_per_rollup(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    """For every roll-up the number ``name`` of distinct ``keys`` among the rows, in parts that add up.

    Once rows are placed by their keys, all repeats of a key meet in one task.
    Where a key has a single segment in a period, as nearly all have, it counts
    once at each level, so such keys are counted first and then spread over the
    levels. Only keys with several segments are compared level by level.
    """
    rows = rows.where(" AND ".join(f"{k} IS NOT NULL" for k in keys)).select("event_date", *SEGMENT, *keys).distinct()
    each = rows.repartition(*keys).select(*keys, *SEGMENT, F.inline(period_rows())).distinct()
    segments = F.count("*").over(Window.partitionBy(*keys, "period_type", "period"))
    one_level = F.array(F.struct(F.lit(None).cast("string").alias("level"), *SEGMENT))
    levels = F.when(F.col("segments") == 1, one_level).otherwise(level_rows())
    placed = each.withColumn("segments", segments).select(*keys, "period_type", "period", F.inline(levels)).distinct()
    counts = placed.groupBy(*ROLLUP_KEY).agg(F.count("*").alias(name))
    own_level = F.array(F.struct("level", *SEGMENT))
    return counts.select("period_type", "period", name, F.inline(F.when(F.col("level").isNull(), level_rows()).otherwise(own_level)))


def audience_rollups(events: DataFrame, transactions: DataFrame) -> DataFrame:
    """Users, sessions, purchasers and sales of every period and combination of segment values, at all levels of detail.

    Distinct counts don't add up, so each level is counted on its own. A roll-up
    is listed if an event falls in it; null segment values are values of their
    own.
    """
    sales = transactions.withColumnRenamed("transaction_date", "event_date")
    sums = sales.groupBy("event_date", *SEGMENT).agg(F.count("*").alias("n"), F.sum(money("purchase_revenue")).alias("revenue"))
    seen = events.select("event_date", *SEGMENT).distinct()
    parts = [
        at_all_levels(seen).withColumn("seen", F.lit(1)),
        distinct_per_rollup(events, ["user_pseudo_id"], "users"),
        distinct_per_rollup(events, ["user_pseudo_id", "ga_session_id"], "sessions"),
        distinct_per_rollup(sales, ["user_pseudo_id"], "purchasers"),
        at_all_levels(sums, "n", "revenue").groupBy(*ROLLUP_KEY).agg(
            F.sum("n").alias("transactions"), F.sum("revenue").alias("purchase_revenue")
        ),
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    counts = ["users", "sessions", "purchasers", "transactions"]
    merged = rows.groupBy(*ROLLUP_KEY).agg(F.max("seen").alias("seen"), *[F.sum(c).alias(c) for c in (*counts, "purchase_revenue")])
    return merged.where("seen = 1").select(
        *ROLLUP_KEY,
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
        F.coalesce(F.col("purchase_revenue").cast("double"), F.lit(0.0)).alias("purchase_revenue"),
    )


def repeat_purchase_curve(events: DataFrame, transactions: DataFrame) -> DataFrame:
    """Share of buyers who order again within so many days of their first order.

    Buyers who haven't yet are watched until the last event of the log. They
    count as at risk up to that day and not as lost (the Kaplan-Meier estimate),
    so that recent buyers don't lower the curve.
    """
    orders = transactions.where("user_pseudo_id IS NOT NULL").select("user_pseudo_id", "transaction_timestamp")
    first_two = top_n_per_group(orders, ["user_pseudo_id"], [F.col("transaction_timestamp")], 2)
    buyers = first_two.groupBy("user_pseudo_id").agg(
        F.min("transaction_timestamp").alias("first"), F.max("transaction_timestamp").alias("last"), (F.count("*") > 1).alias("again")
    )
    watched = events.agg(F.max("event_timestamp").alias("end"))
    until = F.when(F.col("again"), F.col("last")).otherwise(F.col("end"))
    day = F.floor((F.unix_micros(until) - F.unix_micros("first")) / F.lit(MICROS_PER_DAY)).cast("int")
    days = buyers.join(F.broadcast(watched), how="inner", on=F.lit(True)).groupBy(day.alias("day"))
    days = days.agg(F.count_if("again").alias("repeated"), F.count_if(~F.col("again")).alias("left_unobserved"))

    # One row per day since a first order, so these windows stay small.
    later = Window.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    days = days.withColumn("at_risk", F.sum(F.col("repeated") + F.col("left_unobserved")).over(later))
    not_yet = F.product(1 - F.col("repeated") / F.col("at_risk")).over(earlier)
    return days.select("day", "at_risk", "repeated", "left_unobserved", (1 - not_yet).alias("repeat_share"))


def redrawn_rates(users: np.ndarray, sessions: np.ndarray, purchases: np.ndarray, redraws: int = REDRAWS) -> np.ndarray:
    """Conversion rates when all users are drawn anew with replacement, each with all their sessions.

    The arrays describe groups of users alike in sessions and purchases, so only
    the number drawn from each group matters.
    """
    rng = np.random.default_rng(0)
    to_draw, left = np.full(redraws, users.sum()), users.sum()
    all_sessions, all_purchases = np.zeros(redraws), np.zeros(redraws)
    for n, own_sessions, own_purchases in zip(users, sessions, purchases, strict=True):
        drawn = rng.binomial(to_draw, n / left)
        all_sessions += drawn * own_sessions
        all_purchases += drawn * own_purchases
        to_draw, left = to_draw - drawn, left - n
    return all_purchases / all_sessions


def channel_conversion_intervals(sessions: DataFrame) -> DataFrame:
    """Each channel's session conversion rate with its 95% interval.

    Sessions of one user are alike, so chance lies in the users: the interval
    comes from drawing whole users anew. Channels with fewer than 20 buyers have
    none.
    """
    per_user = sessions.groupBy(*CHANNEL, "user_pseudo_id").agg(
        F.count("*").alias("sessions"), F.count_if("has_valid_purchase").alias("purchases")
    )
    alike = per_user.groupBy(*CHANNEL, "sessions", "purchases").agg(F.count("*").alias("users"))

    def rate(groups: pd.DataFrame) -> pd.DataFrame:
        groups = groups.sort_values(["sessions", "purchases"])
        users, own_sessions, own_purchases = (groups[c].to_numpy() for c in ("users", "sessions", "purchases"))
        low = high = None
        if users[own_purchases > 0].sum() >= LEAST_BUYERS:
            low, high = np.percentile(redrawn_rates(users, own_sessions, own_purchases), [2.5, 97.5])
        total, bought = int(users @ own_sessions), int(users @ own_purchases)
        channel = [groups[c].iloc[0] for c in CHANNEL]
        return pd.DataFrame([[*channel, total, int(users.sum()), bought, bought / total, low, high]])

    return alike.groupBy(*CHANNEL).applyInPandas(
        rate,
        "traffic_source string, traffic_medium string, sessions long, users long, purchase_sessions long, "
        "conversion_rate double, rate_low double, rate_high double",
    )
