"""Audits of the raw export and of the models: the dirt the reports must survive.

Each audit is an aggregation over the raw rows or a model, grouped so that
repeated rows, hot users and hot keys are combined map-side before any
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.functions.columns import is_blank, money, normalize_name, parse_yyyymmdd
from clickmart.plans.commerce import rejection_reason
from clickmart.plans.events import EVENTS_FLAT_COLUMNS, FLAT_PARAMS, event_key
from clickmart.sources.schemas import WEB_EVENT


def unsessioned_events(events: DataFrame) -> DataFrame:
    """Per event date with any: events lacking a user, lacking a session id, such purchases, all events."""
    no_user = F.col("user_pseudo_id").isNull()
    no_session = F.col("user_pseudo_id").isNotNull() & F.col("ga_session_id").isNull()
    daily = events.groupBy("event_date").agg(
        F.count_if(no_user).alias("missing_user"),
        F.count_if(no_session).alias("missing_session"),
        F.count_if((no_user | no_session) & (F.col("event_name") == F.lit("purchase"))).alias("missing_purchases"),
        F.count(F.lit(1)).alias("total_events"),
    )
    return daily.where((F.col("missing_user") + F.col("missing_session")) > 0)


def purchase_quarantine(events: DataFrame) -> DataFrame:
    """Purchase rows whose transaction id fails validation, with the reason (missing, blank, placeholder)."""
    reason = rejection_reason("transaction_id")
    return events.where((F.col("event_name") == F.lit("purchase")) & reason.isNotNull()).select(
        "event_key", "event_date", "event_timestamp", "user_pseudo_id", "transaction_id", reason.alias("reason")
    )


def product_name_variants(items: DataFrame) -> DataFrame:
    """Raw spellings folding into each product key, item rows, and the most common spelling.

    Counting per (key, spelling) first keeps the second aggregation at one
    row per spelling, however many rows a popular product has.
    """
    named = items.where(F.col("item_name").isNotNull() & ~is_blank("item_name"))
    spellings = named.groupBy(normalize_name("item_name").alias("product_key"), "item_name").agg(
        F.count(F.lit(1)).alias("n")
    )
    return spellings.groupBy("product_key").agg(
        F.count(F.lit(1)).alias("raw_names"),
        F.sum("n").cast("long").alias("item_rows"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("item_name").alias("name")))["name"].alias(
            "most_common_name"
        ),
    )


def row_fingerprint(cols: list[str]) -> Column:
    """SHA-256 of whole rows, so that rows with the same fingerprint are the same.

    It is taken of the row written as JSON with its nulls, nested ones included:
    a value that moves between two nullable columns changes it. Grouping by the
    fingerprint shuffles 32 bytes per distinct row rather than the whole nested
    row.
    """
    options = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    return F.unhex(F.sha2(F.to_json(F.struct(*cols), options), 256))


def event_key_collisions(events: DataFrame) -> DataFrame:
    """Event keys held by several rows; ``distinct_rows`` of 1 means exact repeats."""
    return (
        events.where(F.col("event_key").isNotNull())
        .groupBy("event_key")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(row_fingerprint(EVENTS_FLAT_COLUMNS)).alias("distinct_rows"),
        )
        .where(F.col("rows") > 1)
    )


def late_events_audit(raw: DataFrame) -> DataFrame:
    """Events delivered in another shard than their own date, per (shard, event date) pair."""
    moved = raw.where(F.col("shard_date") != F.col("event_date"))
    pairs = moved.groupBy("shard_date", "event_date").agg(F.count(F.lit(1)).alias("events"))
    return pairs.select(
        "shard_date",
        "event_date",
        "events",
        F.datediff(parse_yyyymmdd("shard_date"), parse_yyyymmdd("event_date")).cast("int").alias("lag_days"),
    )


def duplicate_event_rows(raw: DataFrame) -> DataFrame:
    """Raw rows occurring more than once in full (nested values compared whole, nulls equal).

    Rows are grouped by their fingerprint, so only the fingerprint and the
    three reported columns travel through the shuffle.
    """
    cols = [f.name for f in WEB_EVENT.fields]
    copies = (
        raw.groupBy(row_fingerprint(cols).alias("_row"))
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.any_value("shard_date").alias("shard_date"),
            F.any_value("event_name").alias("event_name"),
            F.any_value(event_key()).alias("event_key"),
        )
        .where(F.col("copies") > 1)
    )
    return copies.select("shard_date", "event_name", "event_key", "copies")


_SLOTS = ["string_value", "int_value", "float_value", "double_value"]


def param_slot_mismatches(raw: DataFrame) -> DataFrame:
    """Entries of the flattened parameters whose value sits in another slot than the one read."""
    expected = F.create_map(*[x for k, slot in [("is_active_user", "string_value"), *FLAT_PARAMS] for x in (F.lit(k), F.lit(slot))])
    entries = raw.select("event_date", F.explode("event_params").alias("p"))
    entries = entries.select(
        "event_date",
        F.col("p.key").alias("param_key"),
        F.col("p.value").alias("v"),
        F.element_at(expected, F.col("p.key")).alias("expected_slot"),
    ).where(F.col("expected_slot").isNotNull())
    found = F.coalesce(*[F.when(F.col("v")[s].isNotNull(), F.lit(s)) for s in _SLOTS])
    expected_null = F.coalesce(
        *[F.when(F.col("expected_slot") == F.lit(s), F.col("v")[s].isNull()) for s in _SLOTS]
    )
    mismatched = entries.where(expected_null & found.isNotNull()).withColumn("found_slot", found)
    return mismatched.groupBy("event_date", "param_key", "found_slot").agg(
        F.first("expected_slot").alias("expected_slot"), F.count(F.lit(1)).alias("entries")
    ).select("event_date", "param_key", "expected_slot", "found_slot", "entries")


def event_param_profile(raw: DataFrame) -> DataFrame:
    """Every parameter key: events and entries carrying it, repeats within an event, filled slots.

    Per-key counts inside one event are computed in the row itself, so only
    one row per (event, distinct key) is shuffled, pre-aggregated per task.
    """
    keys = F.transform("event_params", lambda p: p["key"])

    def filled(slot: str):
        return lambda p: p["value"][slot].isNotNull()

    def per_key(k: Column) -> Column:
        of_key = F.filter("event_params", lambda p: p["key"].eqNullSafe(k))
        return F.struct(
            k.alias("param_key"),
            F.size(of_key).alias("n"),
            *[F.size(F.filter(of_key, filled(s))).alias(s) for s in _SLOTS],
        )

    per_event = raw.select(F.explode(F.transform(F.array_distinct(keys), per_key)).alias("k")).select("k.*")
    return per_event.groupBy("param_key").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("n").cast("long").alias("entries"),
        F.count_if(F.col("n") >= 2).alias("repeated_in_event"),
        *[F.sum(s).cast("long").alias(s.replace("_value", "_values")) for s in _SLOTS],
    )


def transaction_revenue_audit(transactions: DataFrame, transaction_items: DataFrame) -> DataFrame:
    """Transactions whose order revenue differs from their line-item total by more than half a cent."""
    totals = transaction_items.groupBy("transaction_id").agg(
        F.sum(money(F.coalesce("item_revenue", F.lit(0.0)))).alias("items_total"),
        F.count(F.lit(1)).alias("item_rows"),
    )
    joined = transactions.select("transaction_id", "purchase_revenue").join(totals, "transaction_id", "left")
    item_total = F.round(F.coalesce("items_total", money(F.lit(0))), 2)
    diff = money("purchase_revenue") - item_total
    return joined.where(F.abs(diff) > F.lit(0.005)).select(
        "transaction_id",
        "purchase_revenue",
        item_total.cast("double").alias("item_revenue_total"),
        F.coalesce("item_rows", F.lit(0)).cast("long").alias("item_rows"),
        diff.cast("double").alias("difference"),
    )


def cross_midnight_sessions(events: DataFrame) -> DataFrame:
    """Sessions whose events carry more than one event date."""
    from clickmart.functions.columns import composite_key
    from clickmart.plans.funnel import identified_events

    per = identified_events(events).groupBy("user_pseudo_id", "ga_session_id").agg(
        F.min("event_date").alias("session_date"),
        F.max("event_date").alias("last_event_date"),
        F.count_distinct("event_date").alias("dates"),
        F.count(F.lit(1)).alias("events"),
    )
    return per.where(F.col("dates") > 1).select(
        composite_key("user_pseudo_id", "ga_session_id").alias("session_key"),
        "session_date",
        "last_event_date",
        "dates",
        "events",
    )

