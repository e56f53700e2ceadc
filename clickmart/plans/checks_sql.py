"""DuckDB reference SQL for the feed merge and for browser ids stitched into people."""

from __future__ import annotations

from clickmart.plans.events import EVENTS_FLAT_SQL, events_flat_select_sql

INTRADAY_MERGE_SQL = f"""{events_flat_select_sql('web_events', extra=', shard_date')}
UNION ALL
{events_flat_select_sql('web_events_intraday', 'WHERE shard_date NOT IN (SELECT DISTINCT shard_date FROM web_events)', extra=', shard_date')}"""

CROSS_DEVICE_USERS_SQL = f"""WITH RECURSIVE ev AS ({EVENTS_FLAT_SQL}),
ids AS (SELECT DISTINCT user_pseudo_id AS u FROM ev WHERE user_pseudo_id IS NOT NULL),
links AS (
  SELECT DISTINCT user_pseudo_id AS u, transaction_id AS t FROM ev
  WHERE event_name = 'purchase' AND user_pseudo_id IS NOT NULL AND transaction_id IS NOT NULL
    AND regexp_replace(transaction_id, '^[\\s\\x{{0B}}\\x{{85}}\\pZ]+|[\\s\\x{{0B}}\\x{{85}}\\pZ]+$', '', 'g') <> ''
    AND lower(regexp_replace(transaction_id, '^[\\s\\x{{0B}}\\x{{85}}\\pZ]+|[\\s\\x{{0B}}\\x{{85}}\\pZ]+$', '', 'g'))
      <> '(not set)'
),
pairs AS (SELECT a.u AS a, b.u AS b FROM links a JOIN links b USING (t)),
reach(a, b) AS (
  SELECT u, u FROM ids
  UNION
  SELECT r.a, p.b FROM reach r JOIN pairs p ON r.b = p.a
),
comp AS (SELECT a AS user_pseudo_id, min(b) AS component_id FROM reach GROUP BY a)
SELECT user_pseudo_id, component_id, count(*) OVER (PARTITION BY component_id)::BIGINT AS component_size FROM comp"""
