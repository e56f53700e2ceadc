"""Deduplicated transactions and their line items.

A checkout confirmation page can fire the purchase event several times for
one order. The canonical transaction is the earliest valid purchase event of
each raw transaction id. Deduplication is an aggregation (``min`` of a
struct ordered by time, then event key, then the remaining columns), not a
window: it combines map-side, so an order id repeated millions of times is
reduced inside each task before the shuffle and never lands whole in one
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.functions.columns import (
    composite_key,
    is_blank,
    seconds_between,
    trim_unicode,
    utc_date,
    zero_if_null,
)
from clickmart.operators.relational import repeat_rows
from clickmart.plans.events import LINE_ITEM_FIELDS

PLACEHOLDER_ID = "(not set)"

SEGMENT = ["traffic_source", "traffic_medium", "device_category", "country"]

# Columns of the purchase event carried into the transaction, after the ordering keys.
_CARRIED = [
    "event_date",
    "user_pseudo_id",
    "ga_session_id",
    "traffic_source",
    "traffic_medium",
    "traffic_campaign",
    "platform",
    "device_category",
    "country",
    "region",
    "city",
    "purchase_revenue",
    "total_item_quantity",
    "unique_items",
]

TRANSACTION_COLUMNS = [
    "transaction_id",
    "purchase_event_key",
    "transaction_date",
    "transaction_timestamp",
    "user_pseudo_id",
    "ga_session_id",
    "session_key",
    "traffic_source",
    "traffic_medium",
    "traffic_campaign",
    "platform",
    "device_category",
    "country",
    "region",
    "city",
    "purchase_revenue",
    "total_item_quantity",
    "unique_items",
]


def valid_transaction_id(c: Column | str = "transaction_id") -> Column:
    """Not null, not blank, and not the ``(not set)`` placeholder in any case or padding."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & ~is_blank(c) & (F.lower(trim_unicode(c)) != F.lit(PLACEHOLDER_ID))


def rejection_reason(c: Column | str = "transaction_id") -> Column:
    """Why a purchase's transaction id is rejected: ``missing``, ``blank`` or ``placeholder``; null when valid."""
    c = F.col(c) if isinstance(c, str) else c
    return (
        F.when(c.isNull(), F.lit("missing"))
        .when(is_blank(c), F.lit("blank"))
        .when(F.lower(trim_unicode(c)) == F.lit(PLACEHOLDER_ID), F.lit("placeholder"))
    )


def valid_purchases(events: DataFrame) -> DataFrame:
    return events.where((F.col("event_name") == F.lit("purchase")) & valid_transaction_id())


def _purchase_struct() -> Column:
    return F.struct(F.col("event_timestamp"), F.col("event_key"), *[F.col(c) for c in _CARRIED])


def canonical_purchases(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``(transaction_id, t)`` where ``t`` is the struct of the earliest valid purchase row of the id, for each value of ``by``."""
    return valid_purchases(events).groupBy(*by, "transaction_id").agg(F.min(_purchase_struct()).alias("t"))


def transactions(events: DataFrame) -> DataFrame:
    """One row per valid raw transaction id, taken from its earliest purchase event."""
    return transactions_of(canonical_purchases(events))


def transactions_of(canonical: DataFrame, *keep: str) -> DataFrame:
    """Transactions from their canonical purchases, with any columns of these to ``keep``."""
    t = F.col("t")
    return canonical.select(
        *keep,
        F.col("transaction_id"),
        t["event_key"].alias("purchase_event_key"),
        t["event_date"].alias("transaction_date"),
        t["event_timestamp"].alias("transaction_timestamp"),
        t["user_pseudo_id"].alias("user_pseudo_id"),
        t["ga_session_id"].alias("ga_session_id"),
        composite_key(t["user_pseudo_id"], t["ga_session_id"]).alias("session_key"),
        *[t[c].alias(c) for c in ["traffic_source", "traffic_medium", "traffic_campaign", "platform"]],
        *[t[c].alias(c) for c in ["device_category", "country", "region", "city"]],
        zero_if_null(t["purchase_revenue"]).cast("double").alias("purchase_revenue"),
        zero_if_null(t["total_item_quantity"]).cast("long").alias("total_item_quantity"),
        zero_if_null(t["unique_items"]).cast("long").alias("unique_items"),
    )


def transaction_items(transactions_df: DataFrame, items: DataFrame) -> DataFrame:
    """Purchase items of each transaction's canonical event.

    Every stored copy of an exactly repeated canonical event contributes its
    items. Only purchase items enter the join, so the shuffle carries a small
    fraction of the item table.
    """
    purchase_items = items.where(F.col("event_name") == F.lit("purchase"))
    tx = transactions_df.select(
        "transaction_id",
        F.col("purchase_event_key").alias("event_key"),
        "transaction_timestamp",
    )
    joined = tx.join(purchase_items.drop("transaction_id"), "event_key", "inner")
    return joined.select(
        composite_key("transaction_id", "item_index").alias("transaction_item_key"),
        "transaction_id",
        F.col("event_key").alias("purchase_event_key"),
        "transaction_timestamp",
        utc_date("transaction_timestamp").alias("purchase_date"),
        "item_index",
        *LINE_ITEM_FIELDS,
    )


def duplicate_purchases(events: DataFrame) -> DataFrame:
    """Valid purchase rows that deduplication discarded, against their transaction's canonical event.

    A row identical to the canonical one is one of its exact copies: all but
    one copy are listed. Copies are counted with an aggregation and
    re-emitted in bounded chunks, so a huge group of copies is never
    numbered inside one task.
    """
    vp = valid_purchases(events).select("transaction_id", _purchase_struct().alias("row"))
    canon = canonical_purchases(events)
    joined = vp.join(canon, "transaction_id", "inner")
    same = F.col("row").eqNullSafe(F.col("t"))
    discarded = joined.where(~same).select("transaction_id", "row", "t")
    copies = (
        joined.where(same)
        .groupBy("transaction_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("t").alias("t"))
        .where(F.col("_n") > 1)
        .select("transaction_id", F.col("t").alias("row"), "t", (F.col("_n") - 1).alias("_n"))
    )
    extra = repeat_rows(copies, "_n").drop("_n")
    out = discarded.unionByName(extra)
    r, t = F.col("row"), F.col("t")
    return out.select(
        "transaction_id",
        r["event_key"].alias("event_key"),
        r["event_timestamp"].alias("event_timestamp"),
        r["user_pseudo_id"].alias("user_pseudo_id"),
        r["purchase_revenue"].alias("purchase_revenue"),
        t["event_key"].alias("canonical_event_key"),
        seconds_between(r["event_timestamp"], t["event_timestamp"]).alias("seconds_after"),
    )


# DuckDB pattern for Unicode white space at either end of a string.
UNICODE_EDGE_SPACE_SQL = r"'^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$'"


def trim_sql(expr: str) -> str:
    return f"regexp_replace({expr}, {UNICODE_EDGE_SPACE_SQL}, '', 'g')"


def transactions_sql(events_flat_sql: str) -> str:
    """DuckDB text of the deduplicated transaction table over a flat-event query."""
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in ["event_timestamp", "event_key", *_CARRIED])
    return f"""WITH ev AS ({events_flat_sql}),
valid AS (
  SELECT * FROM ev
  WHERE event_name = 'purchase' AND transaction_id IS NOT NULL
    AND {trim_sql('transaction_id')} <> ''
    AND lower({trim_sql('transaction_id')}) <> '(not set)'
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY {order}) AS rn FROM valid
)
SELECT transaction_id, event_key AS purchase_event_key, event_date AS transaction_date,
  event_timestamp AS transaction_timestamp, user_pseudo_id, ga_session_id,
  user_pseudo_id || '-' || CAST(ga_session_id AS VARCHAR) AS session_key,
  traffic_source, traffic_medium, traffic_campaign, platform, device_category, country, region, city,
  coalesce(purchase_revenue, 0)::DOUBLE AS purchase_revenue,
  coalesce(total_item_quantity, 0)::BIGINT AS total_item_quantity,
  coalesce(unique_items, 0)::BIGINT AS unique_items
FROM ranked WHERE rn = 1"""


def transaction_items_sql(events_flat_sql: str, event_items_sql: str) -> str:
    fields = ", ".join(f"i.{f}" for f in LINE_ITEM_FIELDS)
    return f"""WITH t AS ({transactions_sql(events_flat_sql)}),
i AS ({event_items_sql})
SELECT t.transaction_id || '-' || CAST(i.item_index AS VARCHAR) AS transaction_item_key,
  t.transaction_id, t.purchase_event_key, t.transaction_timestamp,
  CAST(t.transaction_timestamp AS DATE) AS purchase_date,
  i.item_index, {fields}
FROM t JOIN i ON t.purchase_event_key = i.event_key AND i.event_name = 'purchase'"""


def _default_sql():
    from clickmart.plans.events import EVENT_ITEMS_SQL, EVENTS_FLAT_SQL

    return EVENTS_FLAT_SQL, EVENT_ITEMS_SQL


# Reference SQL (DuckDB) for the transaction and line-item tables of the default build.
TRANSACTIONS_SQL = transactions_sql(_default_sql()[0])
TRANSACTION_ITEMS_SQL = transaction_items_sql(*_default_sql())
