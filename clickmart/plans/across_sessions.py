"""Paths to an order that span sessions: how far users get, and which product list led to a sale."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart.functions.columns import first_non_null, money, normalize_name, safe_ratio
from clickmart.operators.sequence import HOUR_MICROS, hour_bucket, with_running_max
from clickmart.plans.funnel import STAGES
from clickmart.plans.reports import kept_item_name

STEPS = [stage[0] for stage in STAGES]
WEEK_MICROS = 7 * 24 * HOUR_MICROS
CHANNEL = ["traffic_source", "traffic_medium"]


def funnel_steps(events: DataFrame, transactions_df: DataFrame) -> DataFrame:
    """``(user_pseudo_id, ga_session_id, step, at)`` of every funnel step; orders are the last step."""
    number = F.array_position(F.array(*[F.lit(s) for s in STEPS[:-1]]), F.col("event_name")).cast("int")
    who = ["user_pseudo_id", "ga_session_id"]
    before = events.where(F.col("event_name").isin(STEPS[:-1])).select(*who, number.alias("step"), F.unix_micros("event_timestamp").alias("at"))
    orders = transactions_df.select(*who, F.lit(len(STEPS)).alias("step"), F.unix_micros("transaction_timestamp").alias("at"))
    return before.unionByName(orders).where("user_pseudo_id IS NOT NULL AND at IS NOT NULL")


def _runs_by_hour(steps: DataFrame, group: list[str]) -> DataFrame:
    """What each hour of a group adds to its paths, in a row of fixed size.

    ``end_i_k`` is the earliest time by which steps i to k can be done in order
    within the hour, ``start_i_k`` the latest time at which they can begin. Both
    grow from runs that are one step shorter.
    """
    hour = Window.partitionBy(*group, "_hour")
    step, at = F.col("step"), F.col("at")
    rows, names = steps.withColumn("_hour", F.floor(at / HOUR_MICROS)), []
    for longer in range(len(STEPS)):
        runs = {}
        for i in range(1, len(STEPS) - longer + 1):
            k = i + longer
            last = step == k if i == k else (step == k) & (at >= F.col(f"end_{i}_{k - 1}"))
            first = step == i if i == k else (step == i) & (at <= F.col(f"start_{i + 1}_{k}"))
            runs[f"end_{i}_{k}"] = F.min(F.when(last, at)).over(hour)
            runs[f"start_{i}_{k}"] = F.max(F.when(first, at)).over(hour)
        rows, names = rows.withColumns(runs), [*names, *runs]
    return rows.groupBy(*group, "_hour").agg(*[F.max(c).alias(c) for c in names])


def funnel_depth(steps: DataFrame, group: list[str], within: int = WEEK_MICROS) -> DataFrame:
    """The last step that each group reaches by a path of all steps up to it, as ``depth`` (0 if it never starts).

    The times of a path never decrease, and it takes ``within`` microseconds at
    most (an hour or more). Any occurrence of a step may serve. A group's events
    are first summed up by hour in separate tasks, so the task that walks through
    a busy group's hours sees one row for each. The walk keeps, for every step,
    the latest start of a path that has come so far.
    """
    numbers = range(1, len(STEPS) + 1)

    def walk(state: Column, hour: Column) -> Column:
        starts, depths = [], [state["depth"]]
        for k in numbers:
            begun = hour[f"start_1_{k}"]
            found = [begun, state[f"s{k}"]]
            depths.append(F.when(begun.isNotNull(), F.lit(k)))
            for i in range(1, k):
                end, start = hour[f"end_{i + 1}_{k}"], state[f"s{i}"]
                found.append(F.when(end.isNotNull(), start))
                depths.append(F.when(end - start <= within, F.lit(k)))
            starts.append(F.greatest(*found).alias(f"s{k}"))
        return F.struct(F.greatest(*depths).alias("depth"), *starts)

    runs = _runs_by_hour(steps, group)
    hours = F.sort_array(F.collect_list(F.struct(*[c for c in runs.columns if c not in group])))
    nothing = F.struct(F.lit(0).alias("depth"), *[F.lit(None).cast("long").alias(f"s{k}") for k in numbers])
    return runs.groupBy(*group).agg(hours.alias("hours")).select(*group, F.aggregate("hours", nothing, walk)["depth"].alias("depth"))


def user_funnel(events: DataFrame, transactions_df: DataFrame) -> DataFrame:
    """Users per first channel who get to each step within a week, over all their sessions and within a single one."""
    steps = funnel_steps(events, transactions_df)
    users = funnel_depth(steps, ["user_pseudo_id"]).where("depth > 0")
    sessions = funnel_depth(steps.where("ga_session_id IS NOT NULL"), ["user_pseudo_id", "ga_session_id"])
    single = sessions.groupBy("user_pseudo_id").agg(F.max("depth").alias("session_depth"))
    channels = events.where("user_pseudo_id IS NOT NULL").groupBy("user_pseudo_id")
    channels = channels.agg(*[first_non_null(c, "event_timestamp").alias(c) for c in CHANNEL])
    reached = users.join(single, "user_pseudo_id", "left").join(channels, "user_pseudo_id").groupBy(*CHANNEL)
    counts = reached.agg(
        *[F.count_if(F.col("depth") >= k).alias(f"users{k}") for k in range(1, len(STEPS) + 1)],
        *[F.count_if(F.col("session_depth") >= k).alias(f"single{k}") for k in range(1, len(STEPS) + 1)],
    )
    rows = [
        F.struct(
            F.lit(k).alias("step"),
            F.lit(name).alias("step_name"),
            F.col(f"users{k}").alias("users"),
            F.col(f"single{k}").alias("one_session_users"),
            safe_ratio(f"users{k}", "users1").alias("rate"),
        )
        for k, name in enumerate(STEPS, 1)
    ]
    return counts.select(*CHANNEL, F.inline(F.array(*rows)))


def item_list_revenue(items: DataFrame, transactions_df: DataFrame, line_items: DataFrame) -> DataFrame:
    """Clicks of each product list, and the sales of products that their buyers last clicked there.

    Sales follow the folded product name, since bought variants have item ids of
    their own. Sales without an earlier click stand in a row without a list.
    """
    product = F.when(kept_item_name(), normalize_name("item_name")).alias("product")
    clicks = items.where("event_name = 'select_item' AND item_list_name IS NOT NULL AND item_list_name != '(not set)'")
    own = clicks.select("user_pseudo_id", product, F.col("event_timestamp").alias("at"), "item_list_name")
    own = own.where("user_pseudo_id IS NOT NULL AND product IS NOT NULL").groupBy("user_pseudo_id", "product", "at")
    own = own.agg(F.min("item_list_name").alias("name")).withColumn("click", F.struct("at", "name")).drop("name")

    buyers = transactions_df.select("transaction_id", "user_pseudo_id")
    sales = line_items.join(buyers, "transaction_id").select(
        "user_pseudo_id", product, F.col("transaction_timestamp").alias("at"), "transaction_id", "quantity", "item_revenue"
    )
    both = sales.unionByName(own, allowMissingColumns=True)
    credited = with_running_max(both, ["user_pseudo_id", "product"], ["at"], "click", hour_bucket("at"), "last_click")
    credited = credited.where("transaction_id IS NOT NULL").groupBy(F.col("last_click.name").alias("item_list_name"))
    credited = credited.agg(
        F.count_distinct("transaction_id").alias("transactions"),
        F.sum("quantity").alias("units"),
        F.sum(money("item_revenue")).alias("revenue"),
    )
    shown = clicks.groupBy("item_list_name").agg(F.count("*").alias("clicks"))
    lists = shown.unionByName(credited, allowMissingColumns=True).groupBy("item_list_name").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("clicks", "transactions", "units")],
        F.coalesce(F.sum("revenue").cast("double"), F.lit(0.0)).alias("item_revenue"),
    )
    return lists.withColumn("revenue_per_click", safe_ratio("item_revenue", "clicks"))
