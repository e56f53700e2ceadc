"""Ordered journeys: page-to-page moves, gap-based sessions and channel paths.

All order-dependent steps use the bucketed operators of
``clickmart.operators.sequence`` so that a user or session holding a large
share of all events is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.operators.sequence import hour_bucket, with_previous, with_running_max
from clickmart.operators.sequence import with_next
from clickmart.plans.funnel import identified_events
from clickmart.plans.traffic import page_views

INACTIVITY_GAP_MICROS = 30 * 60 * 1_000_000


def page_transitions(events: DataFrame) -> DataFrame:
    """Moves from one viewed page to the next within a session, with the sessions showing each move.

    Views are ordered by time, then event key; views tied on both (a batch of
    events sharing a timestamp) are ordered by page, so the result is
    deterministic.
    """
    views = identified_events(page_views(events)).select(
        "user_pseudo_id", "ga_session_id", "event_timestamp", "event_key", "page"
    )
    moves = with_next(
        views,
        ["user_pseudo_id", "ga_session_id"],
        ["event_timestamp", "event_key", "page"],
        ["page"],
        hour_bucket("event_timestamp"),
    ).where(F.col("next_page").isNotNull())
    return moves.groupBy(F.col("page").alias("from_page"), F.col("next_page").alias("to_page")).agg(
        F.count(F.lit(1)).alias("transitions"),
        F.count_distinct("user_pseudo_id", "ga_session_id").alias("sessions"),
    )


def inactivity_sessions(events: DataFrame, gap_micros: int = INACTIVITY_GAP_MICROS) -> DataFrame:
    """Sessions rebuilt per user from event times: a new one starts after more than the gap of silence."""
    ev = events.where(F.col("user_pseudo_id").isNotNull()).select(
        "user_pseudo_id", "event_timestamp", "ga_session_id", F.unix_micros("event_timestamp").alias("_us")
    )
    with_prev = with_previous(ev, ["user_pseudo_id"], ["_us"], ["_us"], hour_bucket("event_timestamp"))
    starts = with_prev.withColumn(
        "_start",
        F.when(
            F.col("prev__us").isNull() | ((F.col("_us") - F.col("prev__us")) > F.lit(gap_micros)), F.col("_us")
        ),
    )
    labelled = with_running_max(
        starts, ["user_pseudo_id"], ["_us"], "_start", hour_bucket("event_timestamp"), "_session"
    )
    sessions = labelled.groupBy("user_pseudo_id", "_session").agg(
        F.min("event_timestamp").alias("session_start"),
        F.max("event_timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("ga_session_id").alias("session_ids"),
    )
    return sessions.select("user_pseudo_id", "session_start", "session_end", "events", "session_ids")
