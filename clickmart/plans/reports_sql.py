"""DuckDB reference SQL for traffic, product and job-log reports, over views of the raw tables."""

from __future__ import annotations

from clickmart.plans.commerce import TRANSACTION_ITEMS_SQL, TRANSACTIONS_SQL
from clickmart.plans.events import EVENT_ITEMS_SQL, EVENTS_FLAT_SQL
from clickmart.plans.funnel import SESSION_FUNNEL_SQL

TOP_PAGES_SQL = f"""WITH ev AS ({EVENTS_FLAT_SQL}),
p AS (
  SELECT split_part(page_location, '?', 1) AS page, count(*) AS views,
    count(DISTINCT user_pseudo_id) AS users,
    count(DISTINCT struct_pack(u := user_pseudo_id, s := ga_session_id))
      FILTER (WHERE user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL)
      AS sessions
  FROM ev WHERE event_name = 'page_view' AND page_location IS NOT NULL GROUP BY 1
)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY views DESC, page)::INTEGER AS rank, page, views::BIGINT AS views,
    users::BIGINT AS users, sessions::BIGINT AS sessions FROM p
) WHERE rank <= 20"""

DEVICE_BROWSER_MIX_SQL = f"""WITH ev AS ({EVENTS_FLAT_SQL})
SELECT event_date, device_category, operating_system, browser, count(*)::BIGINT AS events,
  count(DISTINCT user_pseudo_id)::BIGINT AS users,
  count(DISTINCT struct_pack(u := user_pseudo_id, s := ga_session_id))
      FILTER (WHERE user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL)::BIGINT
    AS sessions
FROM ev GROUP BY ALL"""

HOURLY_TRAFFIC_PROFILE_SQL = f"""WITH ev AS (
  SELECT timezone('America/Los_Angeles', to_timestamp(event_timestamp / 1000000.0)) AS local_ts, user_pseudo_id, event_name
  FROM web_events WHERE shard_date BETWEEN '20241101' AND '20250131'
)
SELECT (dayofweek(local_ts) + 1)::INTEGER AS day_of_week, hour(local_ts)::INTEGER AS hour,
  count(*)::BIGINT AS events, count(DISTINCT user_pseudo_id)::BIGINT AS users,
  count(*) FILTER (WHERE event_name = 'purchase')::BIGINT AS purchase_events
FROM ev GROUP BY ALL"""

SESSION_ENGAGEMENT_SQL = f"""WITH ev AS ({EVENTS_FLAT_SQL})
SELECT user_pseudo_id || '-' || CAST(ga_session_id AS VARCHAR) AS session_key, count(*)::BIGINT AS events,
  count(*) FILTER (WHERE event_name = 'page_view')::BIGINT AS page_views,
  sum(coalesce(engagement_time_msec, 0))::BIGINT AS engagement_msec,
  (epoch_us(max(event_timestamp)) - epoch_us(min(event_timestamp))) / 1000000.0 AS duration_seconds,
  coalesce(bool_or(session_engaged = '1'), false) AS engaged
FROM ev WHERE user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL
GROUP BY user_pseudo_id, ga_session_id"""

CHANNEL_CONVERSION_DAILY_SQL = f"""WITH s AS ({SESSION_FUNNEL_SQL})
SELECT session_date, traffic_source, traffic_medium, count(*)::BIGINT AS sessions,
  count(*) FILTER (WHERE has_valid_purchase)::BIGINT AS purchase_sessions,
  (count(*) FILTER (WHERE has_valid_purchase))::DOUBLE / count(*) AS conversion_rate,
  sum(purchase_revenue::DECIMAL(28,6))::DOUBLE AS revenue
FROM s GROUP BY ALL"""

WEEKLY_COHORT_RETENTION_SQL = f"""WITH s AS (
  SELECT user_pseudo_id, date_trunc('week', strptime(session_date, '%Y%m%d'))::DATE AS week
  FROM ({SESSION_FUNNEL_SQL})
),
c AS (SELECT user_pseudo_id, min(week) AS cohort_week FROM s GROUP BY 1),
a AS (
  SELECT c.cohort_week, (date_diff('day', c.cohort_week, s.week) // 7)::INTEGER AS week_number,
    count(DISTINCT s.user_pseudo_id) AS active_users
  FROM s JOIN c USING (user_pseudo_id) GROUP BY 1, 2
),
z AS (SELECT cohort_week, count(*) AS cohort_users FROM c GROUP BY 1)
SELECT a.cohort_week, a.week_number, a.active_users::BIGINT AS active_users, z.cohort_users::BIGINT AS cohort_users,
  a.active_users::DOUBLE / z.cohort_users AS retention
FROM a JOIN z USING (cohort_week)"""

ITEM_PRICE_RANGES_SQL = f"""WITH i AS ({EVENT_ITEMS_SQL})
SELECT item_id, min(price) AS min_price, max(price) AS max_price, count(DISTINCT price)::BIGINT AS distinct_prices,
  min(event_date) AS first_seen, max(event_date) AS last_seen, count(DISTINCT price) > 1 AS price_changed
FROM i WHERE item_id IS NOT NULL AND price IS NOT NULL GROUP BY item_id"""

CATEGORY_REVENUE_SQL = f"""WITH t AS ({TRANSACTION_ITEMS_SQL})
SELECT purchase_date, item_category, count(*)::BIGINT AS item_rows, sum(coalesce(quantity, 0))::BIGINT AS units,
  sum(coalesce(item_revenue, 0)::DECIMAL(28,6))::DOUBLE AS revenue
FROM t GROUP BY ALL"""

GEO_REVENUE_SQL = f"""WITH t AS ({TRANSACTIONS_SQL})
SELECT country, region, city, count(*)::BIGINT AS transactions, count(DISTINCT user_pseudo_id)::BIGINT AS purchasers,
  sum(purchase_revenue::DECIMAL(28,6))::DOUBLE AS revenue,
  (sum(purchase_revenue::DECIMAL(28,6)) / count(*))::DOUBLE AS average_order_value
FROM t GROUP BY ALL"""

USER_PURCHASE_SUMMARY_SQL = f"""WITH t AS ({TRANSACTIONS_SQL})
SELECT user_pseudo_id, count(*)::BIGINT AS transactions, sum(purchase_revenue::DECIMAL(28,6))::DOUBLE AS revenue,
  min(transaction_timestamp) AS first_purchase_at, max(transaction_timestamp) AS last_purchase_at,
  count(DISTINCT transaction_date)::BIGINT AS active_days, count(*) > 1 AS repeat_buyer
FROM t WHERE user_pseudo_id IS NOT NULL GROUP BY user_pseudo_id"""

_BILLABLE = """SELECT *, CAST(timezone('America/Los_Angeles', creation_time) AS DATE) AS usage_date FROM query_jobs
  WHERE creation_time >= timezone('America/Los_Angeles', TIMESTAMP '2025-02-01 00:00:00')
    AND job_type = 'QUERY' AND state = 'DONE' AND (statement_type IS NULL OR statement_type <> 'SCRIPT')"""

BILLABLE_JOBS_SQL = _BILLABLE

USAGE_BY_USER_SQL = f"""WITH k AS ({_BILLABLE}),
u AS (SELECT usage_date, user_email, count(*) AS query_jobs, sum(coalesce(total_bytes_billed, 0)) AS bb
  FROM k GROUP BY ALL)
SELECT usage_date, user_email, query_jobs::BIGINT AS query_jobs,
  round(bb::DECIMAL(38,0) / 1073741824, 2)::DOUBLE AS gib_billed,
  bb::DOUBLE / nullif(sum(bb) OVER (PARTITION BY usage_date), 0) AS share_of_day
FROM u"""

SLOT_HOURS_DAILY_SQL = f"""WITH k AS ({_BILLABLE})
SELECT usage_date, priority, count(*)::BIGINT AS query_jobs,
  sum(coalesce(total_slot_ms, 0)) / 3600000.0 AS slot_hours,
  avg((epoch_us(end_time) - epoch_us(start_time)) / 1000000.0) AS average_seconds
FROM k GROUP BY ALL"""

TOP_EXPENSIVE_JOBS_SQL = f"""WITH k AS ({_BILLABLE})
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY total_bytes_billed DESC, job_id)::INTEGER AS rank, job_id, user_email,
    usage_date, statement_type, round(total_bytes_billed::DECIMAL(38,0) / 1073741824, 2)::DOUBLE AS gib_billed
  FROM k WHERE total_bytes_billed IS NOT NULL
) WHERE rank <= 25"""

JOB_ERRORS_DAILY_SQL = """SELECT CAST(timezone('America/Los_Angeles', creation_time) AS DATE) AS usage_date, job_type,
  error_reason, count(*)::BIGINT AS failed_jobs, count(DISTINCT user_email)::BIGINT AS accounts
FROM query_jobs WHERE state = 'DONE' AND error_reason IS NOT NULL GROUP BY ALL"""

CACHE_HIT_DAILY_SQL = """SELECT CAST(timezone('America/Los_Angeles', creation_time) AS DATE) AS usage_date,
  count(*)::BIGINT AS queries, count(*) FILTER (WHERE cache_hit)::BIGINT AS cache_hits,
  (count(*) FILTER (WHERE cache_hit))::DOUBLE / count(*) AS hit_rate
FROM query_jobs WHERE job_type = 'QUERY' AND state = 'DONE' GROUP BY ALL"""

SCRIPT_CHILD_ROLLUP_SQL = """SELECT p.job_id, count(c.job_id)::BIGINT AS children, p.total_bytes_billed AS parent_bytes_billed,
  coalesce(sum(coalesce(c.total_bytes_billed, 0)), 0)::BIGINT AS children_bytes_billed,
  p.total_bytes_billed = coalesce(sum(coalesce(c.total_bytes_billed, 0)), 0) AS matches
FROM query_jobs p LEFT JOIN query_jobs c ON c.parent_job_id = p.job_id
WHERE p.statement_type = 'SCRIPT' GROUP BY p.job_id, p.total_bytes_billed"""
