"""DuckDB reference SQL for the audits and checks, over views of the raw tables."""

from __future__ import annotations

from clickmart.plans.events import EVENTS_FLAT_SQL
from clickmart.plans.funnel import FUNNEL_PERFORMANCE_SQL

UNSESSIONED_EVENTS_SQL = f"""WITH ev AS ({EVENTS_FLAT_SQL})
SELECT event_date,
  count(*) FILTER (WHERE user_pseudo_id IS NULL)::BIGINT AS missing_user,
  count(*) FILTER (WHERE user_pseudo_id IS NOT NULL AND ga_session_id IS NULL)::BIGINT AS missing_session,
  count(*) FILTER (WHERE (user_pseudo_id IS NULL OR ga_session_id IS NULL) AND event_name = 'purchase')::BIGINT
    AS missing_purchases,
  count(*)::BIGINT AS total_events
FROM ev GROUP BY event_date
HAVING count(*) FILTER (WHERE user_pseudo_id IS NULL OR ga_session_id IS NULL) > 0"""

LATE_EVENTS_AUDIT_SQL = """SELECT shard_date, event_date, count(*)::BIGINT AS events,
  date_diff('day', strptime(event_date, '%Y%m%d')::DATE, strptime(shard_date, '%Y%m%d')::DATE)::INTEGER AS lag_days
FROM web_events WHERE shard_date <> event_date GROUP BY shard_date, event_date"""

CROSS_MIDNIGHT_SESSIONS_SQL = f"""WITH ev AS ({EVENTS_FLAT_SQL})
SELECT user_pseudo_id || '-' || CAST(ga_session_id AS VARCHAR) AS session_key,
  min(event_date) AS session_date, max(event_date) AS last_event_date,
  count(DISTINCT event_date)::BIGINT AS dates, count(*)::BIGINT AS events
FROM ev WHERE user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL
GROUP BY user_pseudo_id, ga_session_id HAVING count(DISTINCT event_date) > 1"""

FUNNEL_GRAIN_VIOLATIONS_SQL = f"""WITH f AS ({FUNNEL_PERFORMANCE_SQL})
SELECT session_date, traffic_source, traffic_medium, device_category, country, count(*)::BIGINT AS row_count
FROM f GROUP BY ALL HAVING count(*) > 1"""

FUNNEL_INVARIANT_VIOLATIONS_SQL = f"""WITH f AS ({FUNNEL_PERFORMANCE_SQL})
SELECT * FROM f WHERE coalesce(
  total_sessions < 0 OR users < 0 OR view_item_sessions < 0 OR add_to_cart_sessions < 0
  OR begin_checkout_sessions < 0 OR shipping_sessions < 0 OR payment_sessions < 0
  OR valid_purchase_sessions < 0 OR purchasers < 0 OR transactions < 0 OR purchase_revenue < 0
  OR view_item_sessions > total_sessions OR add_to_cart_sessions > total_sessions
  OR begin_checkout_sessions > total_sessions OR shipping_sessions > total_sessions
  OR payment_sessions > total_sessions OR valid_purchase_sessions > total_sessions
  OR purchasers > valid_purchase_sessions OR transactions < valid_purchase_sessions
  OR ordered_cart_sessions > view_item_sessions OR ordered_checkout_sessions > ordered_cart_sessions
  OR ordered_shipping_sessions > ordered_checkout_sessions OR ordered_payment_sessions > ordered_shipping_sessions
  OR completed_ordered_funnel_sessions > ordered_payment_sessions
  OR view_to_cart_sessions > view_item_sessions OR cart_to_checkout_sessions > add_to_cart_sessions
  OR checkout_to_shipping_sessions > begin_checkout_sessions OR shipping_to_payment_sessions > shipping_sessions
  OR payment_to_purchase_sessions > payment_sessions, false)"""
