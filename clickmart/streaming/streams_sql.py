"""DuckDB reference SQL for the final state of each streamed table.

Once every file has been processed, a streamed table equals its batch
model over the same input, so the reference is the batch SQL over the
whole streamed table (all shards).
"""

from __future__ import annotations

from clickmart.plans.commerce import transactions_sql
from clickmart.plans.events import event_items_select_sql, events_flat_select_sql
from clickmart.plans.funnel import funnel_performance_sql, session_funnel_sql
from clickmart.plans.usage import QUERY_USAGE_SQL

_DAILY_FLAT = events_flat_select_sql("web_events")
_LIVE_FLAT = events_flat_select_sql("web_events_intraday")
_LIVE_TX = transactions_sql(_LIVE_FLAT)
_LIVE_SESSIONS = session_funnel_sql(_LIVE_FLAT, _LIVE_TX)

STREAM_EVENTS_FLAT_SQL = _DAILY_FLAT

STREAM_EVENT_ITEMS_SQL = event_items_select_sql("web_events")

STREAM_TRANSACTIONS_SQL = transactions_sql(_DAILY_FLAT)

STREAM_INTRADAY_UPSERT_SQL = f"SELECT DISTINCT * FROM ({events_flat_select_sql('web_events_intraday', extra=', shard_date')})"

STREAM_DAILY_TRAFFIC_SQL = f"""WITH ev AS ({_LIVE_FLAT})
SELECT event_date, traffic_source, traffic_medium, device_category, country, count(*)::BIGINT AS event_count,
  count(DISTINCT user_pseudo_id)::BIGINT AS users,
  count(DISTINCT struct_pack(u := user_pseudo_id, s := ga_session_id))
      FILTER (WHERE user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL)::BIGINT
    AS sessions,
  count(*) FILTER (WHERE event_name = 'purchase')::BIGINT AS purchase_events
FROM ev GROUP BY ALL"""

STREAM_SESSION_FUNNEL_SQL = _LIVE_SESSIONS

STREAM_FUNNEL_PERFORMANCE_SQL = funnel_performance_sql(_LIVE_SESSIONS)

STREAM_QUERY_USAGE_SQL = QUERY_USAGE_SQL
