"""Session funnel and its daily rollup.

A session is the ``(user_pseudo_id, ga_session_id)`` pair that arrives with
the data; no inactivity gap is computed here. Each stage time is the first
occurrence of its event in the session, pivoted out in a single aggregation
(no self-joins). The last stage is the first *canonical transaction* of the
session, taken from the deduplicated transaction table.

Flags follow SQL three-valued logic: a view without a cart gives a null
``reached_ordered_cart``, no view gives false. They are counted with
``count_if``, where null is not true.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.functions.columns import composite_key, count_true, first_non_null, money, zero_if_null
from clickmart.plans.commerce import SEGMENT

# Funnel stages in order: (event name, stage time column, reach flag, ordered flag, adjacent flag).
# The last stage is the first valid transaction rather than a raw event.
STAGES = [
    ("view_item", "first_view_item_at", "has_view_item", None, None),
    ("add_to_cart", "first_add_to_cart_at", "has_add_to_cart", "reached_ordered_cart", "progressed_view_to_cart"),
    (
        "begin_checkout",
        "first_begin_checkout_at",
        "has_begin_checkout",
        "reached_ordered_checkout",
        "progressed_cart_to_checkout",
    ),
    (
        "add_shipping_info",
        "first_add_shipping_info_at",
        "has_add_shipping_info",
        "reached_ordered_shipping",
        "progressed_checkout_to_shipping",
    ),
    (
        "add_payment_info",
        "first_add_payment_info_at",
        "has_add_payment_info",
        "reached_ordered_payment",
        "progressed_shipping_to_payment",
    ),
    (
        "purchase",
        "first_valid_purchase_at",
        "has_valid_purchase",
        "completed_ordered_funnel",
        "progressed_payment_to_purchase",
    ),
]

SESSION_FUNNEL_COLUMNS = (
    [
        "session_key",
        "user_pseudo_id",
        "ga_session_id",
        "session_date",
        "session_started_at",
        "session_ended_at",
    ]
    + SEGMENT
    + [s[1] for s in STAGES]
    + [s[2] for s in STAGES]
    + [s[3] for s in STAGES if s[3]]
    + [s[4] for s in STAGES if s[4]]
    + ["transactions", "purchase_revenue"]
)


# Least bigint session id; its negation does not fit, so its key has a single pair.
_MIN_ID = -(2**63)


def identified_events(events: DataFrame) -> DataFrame:
    """Events that can join a session: both the user and the session id are present."""
    return events.where(F.col("user_pseudo_id").isNotNull() & F.col("ga_session_id").isNotNull())


def reach_flags(times: list[str]) -> list[Column]:
    return [F.col(t).isNotNull() for t in times]


def ordered_flags(times: list[str]) -> list[Column]:
    """Flag i (from the second stage): first stage present and every stage so far no earlier than the one before."""
    flags = []
    acc = F.col(times[0]).isNotNull()
    for prev, cur in zip(times, times[1:]):
        acc = acc & (F.col(cur) >= F.col(prev))
        flags.append(acc)
    return flags


def adjacent_flags(times: list[str]) -> list[Column]:
    """Flag i: the previous stage present and this stage no earlier than it."""
    return [F.col(prev).isNotNull() & (F.col(cur) >= F.col(prev)) for prev, cur in zip(times, times[1:])]


def session_rollup(events: DataFrame, extra: list[Column] | None = None) -> DataFrame:
    """Per-session times, first-touch segment and first time of each event stage.

    ``extra`` adds more aggregate expressions to the same pass.
    """
    aggs = [
        F.min("event_date").alias("session_date"),
        F.min("event_timestamp").alias("session_started_at"),
        F.max("event_timestamp").alias("session_ended_at"),
        *[first_non_null(c, "event_timestamp").alias(c) for c in SEGMENT],
        *[
            F.min(F.when(F.col("event_name") == F.lit(name), F.col("event_timestamp"))).alias(t)
            for name, t, *_ in STAGES[:-1]
        ],
        *(extra or []),
    ]
    return identified_events(events).groupBy("user_pseudo_id", "ga_session_id").agg(*aggs)


def session_sales(transactions_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Canonical transactions rolled up per session key, addressed by every session pair with that key.

    A session key is ``user-id`` as text. It names one (user, session id)
    pair, except that a user ending in ``-`` with a positive id and the same
    user without that ``-`` with the negated id write the same text
    (``"a-" , 5`` and ``"a", -5`` both give ``a--5``). Sales are grouped by
    the key's canonical pair (the one with a non-negative id) and then
    addressed to each pair that writes the key, at most two. Sessions can
    therefore join on their raw pair, keeping the partitioning of the
    session aggregation, and still match by key text. Rows that differ in ``by``
    are kept apart.
    """
    u, s = F.col("user_pseudo_id"), F.col("ga_session_id")
    flips = (s < F.lit(0)) & (s != F.lit(_MIN_ID))
    canonical = transactions_df.where(u.isNotNull() & s.isNotNull()).select(
        *by,
        F.when(flips, F.concat(u, F.lit("-"))).otherwise(u).alias("user_pseudo_id"),
        F.when(flips, -s).otherwise(s).alias("ga_session_id"),
        "transaction_timestamp",
        "purchase_revenue",
    )
    per_key = canonical.groupBy(*by, "user_pseudo_id", "ga_session_id").agg(
        F.min("transaction_timestamp").alias("first_valid_purchase_at"),
        F.count(F.lit(1)).alias("transactions"),
        F.sum(money("purchase_revenue")).alias("purchase_revenue"),
    )
    twin = u.endswith("-") & (s > F.lit(0))
    pairs = F.array(
        F.struct(u.alias("u"), s.alias("s")),
        F.when(twin, F.struct(u.substr(F.lit(1), F.length(u) - F.lit(1)).alias("u"), (-s).alias("s"))),
    )
    return (
        per_key.select(*by, F.explode(pairs).alias("_p"), "first_valid_purchase_at", "transactions", "purchase_revenue")
        .where(F.col("_p").isNotNull())
        .select(
            *by,
            F.col("_p.u").alias("user_pseudo_id"),
            F.col("_p.s").alias("ga_session_id"),
            "first_valid_purchase_at",
            "transactions",
            "purchase_revenue",
        )
    )


def sessions_users_of_sale(u: Column | str = "user_pseudo_id", s: Column | str = "ga_session_id") -> Column:
    """Users whose sessions can take a sale of pair (u, s): those of the pairs writing its session key."""
    u = F.col(u) if isinstance(u, str) else u
    s = F.col(s) if isinstance(s, str) else s
    return F.array_compact(
        F.array(
            u,
            F.when((s < F.lit(0)) & (s != F.lit(_MIN_ID)), F.concat(u, F.lit("-"))),
            F.when(u.endswith("-") & (s > F.lit(0)), u.substr(F.lit(1), F.length(u) - F.lit(1))),
        )
    )


def session_funnel(
    events: DataFrame, transactions_df: DataFrame, extra: dict[str, Column] | None = None
) -> DataFrame:
    """One row per session: times, segment, six stage times, 16 flags and sales.

    Sales are matched by session key text; sessions join them on their raw
    pair, so the join reuses the session aggregation's partitioning instead
    of shuffling the sessions again (see ``session_sales``).
    ``extra`` maps column names to further per-session aggregates computed in
    the same pass; they are appended after the standard columns.
    """
    extra = extra or {}
    return sessions_with_sales(session_rollup(events, [c.alias(n) for n, c in extra.items()]), transactions_df, list(extra))


def sessions_with_sales(
    sessions: DataFrame, transactions_df: DataFrame, extra: list[str] | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """The session funnel from sessions that are rolled up already; ``extra`` names further columns to keep.

    Sessions and sales match only if they agree in ``by`` too.
    """
    sales = session_sales(transactions_df, by)
    combined = sessions.join(sales, [*by, "user_pseudo_id", "ga_session_id"], "left")
    times = [s[1] for s in STAGES]
    ordered = ordered_flags(times)
    adjacent = adjacent_flags(times)
    return combined.select(
        *by,
        composite_key("user_pseudo_id", "ga_session_id").alias("session_key"),
        "user_pseudo_id",
        "ga_session_id",
        "session_date",
        "session_started_at",
        "session_ended_at",
        *SEGMENT,
        *times,
        *[f.alias(s[2]) for f, s in zip(reach_flags(times), STAGES)],
        *[f.alias(s[3]) for f, s in zip(ordered, STAGES[1:])],
        *[f.alias(s[4]) for f, s in zip(adjacent, STAGES[1:])],
        zero_if_null("transactions").cast("long").alias("transactions"),
        zero_if_null("purchase_revenue").cast("double").alias("purchase_revenue"),
        *(extra or []),
    )


FUNNEL_COUNTS = [
    ("view_item_sessions", "has_view_item"),
    ("add_to_cart_sessions", "has_add_to_cart"),
    ("begin_checkout_sessions", "has_begin_checkout"),
    ("shipping_sessions", "has_add_shipping_info"),
    ("payment_sessions", "has_add_payment_info"),
    ("valid_purchase_sessions", "has_valid_purchase"),
]
ORDERED_COUNTS = [
    ("ordered_cart_sessions", "reached_ordered_cart"),
    ("ordered_checkout_sessions", "reached_ordered_checkout"),
    ("ordered_shipping_sessions", "reached_ordered_shipping"),
    ("ordered_payment_sessions", "reached_ordered_payment"),
    ("completed_ordered_funnel_sessions", "completed_ordered_funnel"),
]
ADJACENT_COUNTS = [
    ("view_to_cart_sessions", "progressed_view_to_cart"),
    ("cart_to_checkout_sessions", "progressed_cart_to_checkout"),
    ("checkout_to_shipping_sessions", "progressed_checkout_to_shipping"),
    ("shipping_to_payment_sessions", "progressed_shipping_to_payment"),
    ("payment_to_purchase_sessions", "progressed_payment_to_purchase"),
]

FUNNEL_KEY = ["session_date"] + SEGMENT


def funnel_performance(sessions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Funnel counts per session date and segment (nulls form groups), for each value of ``by``; counts only, no rates."""
    aggs = [
        F.count(F.lit(1)).alias("total_sessions"),
        F.count_distinct("user_pseudo_id").alias("users"),
        *[count_true(F.col(flag)).alias(name) for name, flag in FUNNEL_COUNTS],
        F.count_distinct(F.when(F.col("has_valid_purchase"), F.col("user_pseudo_id"))).alias("purchasers"),
        *[count_true(F.col(flag)).alias(name) for name, flag in ORDERED_COUNTS],
        *[count_true(F.col(flag)).alias(name) for name, flag in ADJACENT_COUNTS],
        F.sum("transactions").cast("long").alias("transactions"),
        F.sum(money("purchase_revenue")).cast("double").alias("purchase_revenue"),
    ]
    return sessions.groupBy(*by, *FUNNEL_KEY).agg(*aggs)


FUNNEL_PERFORMANCE_COLUMNS = (
    FUNNEL_KEY
    + ["total_sessions", "users"]
    + [n for n, _ in FUNNEL_COUNTS]
    + ["purchasers"]
    + [n for n, _ in ORDERED_COUNTS]
    + [n for n, _ in ADJACENT_COUNTS]
    + ["transactions", "purchase_revenue"]
)


def funnel_invariant_violations(funnel: DataFrame) -> DataFrame:
    """Rows of the funnel table breaking any of the 29 consistency rules; a comparison with null is no break."""
    return funnel.where(funnel_rules_broken())


def funnel_rules_broken() -> Column:
    """True for a funnel row that breaks any of the 29 consistency rules between its counts."""
    c = F.col
    reach = [n for n, _ in FUNNEL_COUNTS]
    rules: list[Column] = []
    for m in ["total_sessions", "users", *reach, "purchasers", "transactions", "purchase_revenue"]:
        rules.append(c(m) < 0)
    for m in reach:
        rules.append(c(m) > c("total_sessions"))
    rules.append(c("purchasers") > c("valid_purchase_sessions"))
    rules.append(c("transactions") < c("valid_purchase_sessions"))
    ordered = ["view_item_sessions"] + [n for n, _ in ORDERED_COUNTS]
    for prev, cur in zip(ordered, ordered[1:]):
        rules.append(c(cur) > c(prev))
    for (name, _), start in zip(ADJACENT_COUNTS, reach[:-1]):
        rules.append(c(name) > c(start))
    return reduce(lambda a, b: a | b, [F.coalesce(r, F.lit(False)) for r in rules])


def funnel_stage_rates_weekly(funnel: DataFrame) -> DataFrame:
    """Weekly ordered-funnel conversion rates summed over all segments; each rate null when its divisor is 0."""
    from clickmart.functions.columns import parse_yyyymmdd, safe_ratio, week_start

    weekly = funnel.groupBy(week_start(parse_yyyymmdd("session_date")).alias("week")).agg(
        F.sum("total_sessions").cast("long").alias("sessions"),
        F.sum("view_item_sessions").cast("long").alias("views"),
        F.sum("ordered_cart_sessions").cast("long").alias("cart"),
        F.sum("ordered_checkout_sessions").cast("long").alias("checkout"),
        F.sum("ordered_shipping_sessions").cast("long").alias("shipping"),
        F.sum("ordered_payment_sessions").cast("long").alias("payment"),
        F.sum("completed_ordered_funnel_sessions").cast("long").alias("purchase"),
    )
    steps = ["sessions", "views", "cart", "checkout", "shipping", "payment", "purchase"]
    names = ["view_rate", "cart_rate", "checkout_rate", "shipping_rate", "payment_rate", "purchase_rate"]
    return weekly.select(
        "week",
        *steps,
        *[safe_ratio(cur, prev).alias(n) for n, prev, cur in zip(names, steps, steps[1:])],
    )


def session_funnel_sql(events_flat_sql: str, transactions_sql: str) -> str:
    """DuckDB text of the session funnel over flat-event and transaction queries."""
    seg = ",\n  ".join(
        f"min(struct_pack(t := event_timestamp, v := {c})) FILTER (WHERE {c} IS NOT NULL).v AS {c}" for c in SEGMENT
    )
    stage = ",\n  ".join(
        f"min(event_timestamp) FILTER (WHERE event_name = '{name}') AS {t}" for name, t, *_ in STAGES[:-1]
    )
    times = [s[1] for s in STAGES]
    reach = ", ".join(f"{t} IS NOT NULL AS {s[2]}" for t, s in zip(times, STAGES))
    ordered = []
    for i in range(1, len(times)):
        parts = [f"{times[0]} IS NOT NULL"] + [f"{times[j]} >= {times[j - 1]}" for j in range(1, i + 1)]
        ordered.append(f"({' AND '.join(parts)}) AS {STAGES[i][3]}")
    adjacent = [
        f"({times[i - 1]} IS NOT NULL AND {times[i]} >= {times[i - 1]}) AS {STAGES[i][4]}"
        for i in range(1, len(times))
    ]
    return f"""WITH ev AS ({events_flat_sql}),
tx AS ({transactions_sql}),
s AS (
  SELECT user_pseudo_id, ga_session_id,
  min(event_date) AS session_date, min(event_timestamp) AS session_started_at,
  max(event_timestamp) AS session_ended_at,
  {seg},
  {stage}
  FROM ev WHERE user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL
  GROUP BY user_pseudo_id, ga_session_id
),
st AS (
  SELECT session_key, min(transaction_timestamp) AS first_valid_purchase_at, count(*) AS transactions,
    sum(purchase_revenue::DECIMAL(28,6)) AS purchase_revenue
  FROM tx GROUP BY session_key
),
c AS (
  SELECT s.user_pseudo_id || '-' || CAST(s.ga_session_id AS VARCHAR) AS session_key, s.*,
    st.first_valid_purchase_at, coalesce(st.transactions, 0)::BIGINT AS transactions,
    coalesce(st.purchase_revenue, 0)::DOUBLE AS purchase_revenue
  FROM s LEFT JOIN st ON st.session_key = s.user_pseudo_id || '-' || CAST(s.ga_session_id AS VARCHAR)
)
SELECT session_key, user_pseudo_id, ga_session_id, session_date, session_started_at, session_ended_at,
  {', '.join(SEGMENT)}, {', '.join(times)},
  {reach},
  {', '.join(ordered)},
  {', '.join(adjacent)},
  transactions, purchase_revenue
FROM c"""


def funnel_performance_sql(session_funnel_sql_text: str) -> str:
    counts = ",\n  ".join(
        f"count(*) FILTER (WHERE {flag})::BIGINT AS {name}" for name, flag in FUNNEL_COUNTS
    )
    ordered = ",\n  ".join(f"count(*) FILTER (WHERE {flag})::BIGINT AS {name}" for name, flag in ORDERED_COUNTS)
    adjacent = ",\n  ".join(f"count(*) FILTER (WHERE {flag})::BIGINT AS {name}" for name, flag in ADJACENT_COUNTS)
    return f"""WITH sf AS ({session_funnel_sql_text})
SELECT {', '.join(FUNNEL_KEY)},
  count(*)::BIGINT AS total_sessions,
  count(DISTINCT user_pseudo_id)::BIGINT AS users,
  {counts},
  count(DISTINCT CASE WHEN has_valid_purchase THEN user_pseudo_id END)::BIGINT AS purchasers,
  {ordered},
  {adjacent},
  sum(transactions)::BIGINT AS transactions,
  sum(purchase_revenue::DECIMAL(28,6))::DOUBLE AS purchase_revenue
FROM sf GROUP BY ALL"""


def _default_sql():
    from clickmart.plans.commerce import TRANSACTIONS_SQL
    from clickmart.plans.events import EVENTS_FLAT_SQL

    return session_funnel_sql(EVENTS_FLAT_SQL, TRANSACTIONS_SQL)


# Reference SQL (DuckDB) for the session funnel and the funnel table of the default build.
SESSION_FUNNEL_SQL = _default_sql()
FUNNEL_PERFORMANCE_SQL = funnel_performance_sql(SESSION_FUNNEL_SQL)
