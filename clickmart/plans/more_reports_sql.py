"""DuckDB reference SQL for the remaining exact audits and reports, over views of the raw tables."""

from __future__ import annotations

from clickmart.plans.commerce import TRANSACTION_ITEMS_SQL, TRANSACTIONS_SQL, transactions_sql, trim_sql
from clickmart.plans.events import EVENT_ITEMS_SQL, EVENTS_FLAT_COLUMNS, EVENTS_FLAT_SQL, events_flat_select_sql
from clickmart.plans.funnel import FUNNEL_PERFORMANCE_SQL, SESSION_FUNNEL_SQL

# Product key of an item name, as DuckDB text.
_PRODUCT_KEY = f"lower(regexp_replace({trim_sql('item_name')}, '[ \\t\\n\\r\\f]+', ' ', 'g'))"
_KEPT_NAME = f"item_name IS NOT NULL AND {trim_sql('item_name')} <> '' AND item_name <> '(not set)'"

PURCHASE_QUARANTINE_SQL = f"""WITH ev AS ({EVENTS_FLAT_SQL})
SELECT event_key, event_date, event_timestamp, user_pseudo_id, transaction_id,
  CASE WHEN transaction_id IS NULL THEN 'missing'
       WHEN {trim_sql('transaction_id')} = '' THEN 'blank'
       ELSE 'placeholder' END AS reason
FROM ev WHERE event_name = 'purchase' AND (transaction_id IS NULL OR {trim_sql('transaction_id')} = ''
  OR lower({trim_sql('transaction_id')}) = '(not set)')"""

DUPLICATE_PURCHASES_SQL = f"""WITH ev AS ({EVENTS_FLAT_SQL}),
tx AS ({TRANSACTIONS_SQL}),
valid AS (
  SELECT * FROM ev WHERE event_name = 'purchase' AND transaction_id IS NOT NULL
    AND {trim_sql('transaction_id')} <> '' AND lower({trim_sql('transaction_id')}) <> '(not set)'
),
numbered AS (
  SELECT v.*, row_number() OVER (
    PARTITION BY v.transaction_id ORDER BY v.event_timestamp, v.event_key NULLS FIRST, v.event_date,
      v.user_pseudo_id NULLS FIRST, v.ga_session_id NULLS FIRST, v.traffic_source NULLS FIRST,
      v.traffic_medium NULLS FIRST, v.traffic_campaign NULLS FIRST, v.platform NULLS FIRST,
      v.device_category NULLS FIRST, v.country NULLS FIRST, v.region NULLS FIRST, v.city NULLS FIRST,
      v.purchase_revenue NULLS FIRST, v.total_item_quantity NULLS FIRST, v.unique_items NULLS FIRST) AS rn
  FROM valid v
)
SELECT n.transaction_id, n.event_key, n.event_timestamp, n.user_pseudo_id, n.purchase_revenue,
  t.purchase_event_key AS canonical_event_key,
  (epoch_us(n.event_timestamp) - epoch_us(t.transaction_timestamp)) / 1000000.0 AS seconds_after
FROM numbered n JOIN tx t USING (transaction_id) WHERE n.rn > 1"""

PRODUCT_NAME_VARIANTS_SQL = f"""WITH i AS ({EVENT_ITEMS_SQL}),
s AS (
  SELECT {_PRODUCT_KEY} AS product_key, item_name, count(*) AS n
  FROM i WHERE item_name IS NOT NULL AND {trim_sql('item_name')} <> '' GROUP BY 1, 2
)
SELECT product_key, count(*)::BIGINT AS raw_names, sum(n)::BIGINT AS item_rows,
  arg_min(item_name, struct_pack(a := -n, b := item_name)) AS most_common_name
FROM s GROUP BY product_key"""

EVENT_KEY_COLLISIONS_SQL = f"""WITH ev AS ({EVENTS_FLAT_SQL}),
d AS (SELECT {', '.join(EVENTS_FLAT_COLUMNS)}, count(*) AS n FROM ev WHERE event_key IS NOT NULL GROUP BY ALL)
SELECT event_key, sum(n)::BIGINT AS rows, count(*)::BIGINT AS distinct_rows
FROM d GROUP BY event_key HAVING sum(n) > 1"""

DUPLICATE_EVENT_ROWS_SQL = """WITH d AS (
  SELECT event_date, event_timestamp, event_name, event_params, user_pseudo_id, user_first_touch_timestamp,
    platform, traffic_source, device, geo, ecommerce, items, shard_date, count(*) AS copies
  FROM web_events GROUP BY ALL HAVING count(*) > 1
)
SELECT shard_date, event_name,
  user_pseudo_id || '-' || CAST(event_timestamp AS VARCHAR) || '-' || event_name AS event_key,
  copies::BIGINT AS copies
FROM d"""

PARAM_SLOT_MISMATCHES_SQL = """WITH e AS (
  SELECT event_date, unnest(event_params) AS p FROM web_events
),
x AS (
  SELECT event_date, p.key AS param_key,
    CASE WHEN p.key IN ('ga_session_id', 'ga_session_number', 'engagement_time_msec') THEN 'int_value'
         WHEN p.key IN ('is_active_user', 'page_location', 'page_title', 'page_referrer', 'session_engaged')
         THEN 'string_value' END AS expected_slot,
    CASE WHEN p.value.string_value IS NOT NULL THEN 'string_value'
         WHEN p.value.int_value IS NOT NULL THEN 'int_value'
         WHEN p.value.float_value IS NOT NULL THEN 'float_value'
         WHEN p.value.double_value IS NOT NULL THEN 'double_value' END AS found_slot,
    CASE WHEN p.key IN ('ga_session_id', 'ga_session_number', 'engagement_time_msec')
         THEN p.value.int_value IS NULL ELSE p.value.string_value IS NULL END AS expected_missing
  FROM e
)
SELECT event_date, param_key, expected_slot, found_slot, count(*)::BIGINT AS entries
FROM x WHERE expected_slot IS NOT NULL AND expected_missing AND found_slot IS NOT NULL
GROUP BY ALL"""

EVENT_PARAM_PROFILE_SQL = """WITH r AS (SELECT row_number() OVER () AS rid, event_params FROM web_events),
e AS (SELECT rid, unnest(event_params) AS p FROM r),
k AS (
  SELECT rid, p.key AS param_key, count(*) AS n,
    count(p.value.string_value) AS s, count(p.value.int_value) AS i,
    count(p.value.float_value) AS f, count(p.value.double_value) AS d
  FROM e GROUP BY rid, p.key
)
SELECT param_key, count(*)::BIGINT AS events, sum(n)::BIGINT AS entries,
  count(*) FILTER (WHERE n >= 2)::BIGINT AS repeated_in_event,
  sum(s)::BIGINT AS string_values, sum(i)::BIGINT AS int_values,
  sum(f)::BIGINT AS float_values, sum(d)::BIGINT AS double_values
FROM k GROUP BY param_key"""

TRANSACTION_REVENUE_AUDIT_SQL = f"""WITH t AS ({TRANSACTIONS_SQL}),
i AS ({TRANSACTION_ITEMS_SQL}),
s AS (
  SELECT transaction_id, sum(coalesce(item_revenue, 0)::DECIMAL(28,6)) AS total, count(*) AS item_rows
  FROM i GROUP BY transaction_id
),
j AS (
  SELECT t.transaction_id, t.purchase_revenue, round(coalesce(s.total, 0), 2) AS item_total,
    coalesce(s.item_rows, 0) AS item_rows
  FROM t LEFT JOIN s USING (transaction_id)
)
SELECT transaction_id, purchase_revenue, item_total::DOUBLE AS item_revenue_total, item_rows::BIGINT AS item_rows,
  (purchase_revenue::DECIMAL(28,6) - item_total)::DOUBLE AS difference
FROM j WHERE abs(purchase_revenue::DECIMAL(28,6) - item_total) > 0.005"""

_SESSIONS_WITH_EXTRAS = f"""WITH ev AS ({EVENTS_FLAT_SQL}),
sf AS ({SESSION_FUNNEL_SQL}),
x AS (
  SELECT user_pseudo_id || '-' || CAST(ga_session_id AS VARCHAR) AS session_key,
    min(struct_pack(t := event_timestamp, v := page_location)) FILTER (WHERE page_location IS NOT NULL).v AS landing,
    min(struct_pack(t := event_timestamp, v := traffic_campaign)) FILTER (WHERE traffic_campaign IS NOT NULL).v
      AS campaign,
    coalesce(bool_or(session_engaged = '1'), false) AS engaged,
    min(ga_session_number) AS first_number
  FROM ev WHERE user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL
  GROUP BY user_pseudo_id, ga_session_id
),
s AS (SELECT sf.*, x.landing, x.campaign, x.engaged, x.first_number FROM sf JOIN x USING (session_key))"""

LANDING_PAGE_PERFORMANCE_SQL = f"""{_SESSIONS_WITH_EXTRAS}
SELECT split_part(landing, '?', 1) AS landing_page, count(*)::BIGINT AS sessions,
  count(*) FILTER (WHERE engaged)::BIGINT AS engaged_sessions,
  count(*) FILTER (WHERE has_valid_purchase)::BIGINT AS purchase_sessions,
  sum(purchase_revenue::DECIMAL(28,6))::DOUBLE AS revenue
FROM s GROUP BY 1"""

NEW_VS_RETURNING_SQL = f"""{_SESSIONS_WITH_EXTRAS}
SELECT session_date,
  CASE WHEN first_number IS NULL THEN 'unknown' WHEN first_number = 1 THEN 'new' ELSE 'returning' END AS visitor_type,
  count(*)::BIGINT AS sessions, count(DISTINCT user_pseudo_id)::BIGINT AS users,
  count(*) FILTER (WHERE has_valid_purchase)::BIGINT AS purchase_sessions,
  sum(purchase_revenue::DECIMAL(28,6))::DOUBLE AS revenue
FROM s GROUP BY 1, 2"""

CAMPAIGN_PERFORMANCE_SQL = f"""{_SESSIONS_WITH_EXTRAS}
SELECT session_date, campaign, count(*)::BIGINT AS sessions,
  count(*) FILTER (WHERE has_add_to_cart)::BIGINT AS cart_sessions,
  count(*) FILTER (WHERE has_valid_purchase)::BIGINT AS purchase_sessions,
  sum(purchase_revenue::DECIMAL(28,6))::DOUBLE AS revenue
FROM s GROUP BY 1, 2"""

BOUNCE_RATE_DAILY_SQL = f"""{_SESSIONS_WITH_EXTRAS}
SELECT session_date, count(*)::BIGINT AS sessions, count(*) FILTER (WHERE NOT engaged)::BIGINT AS bounces,
  (count(*) FILTER (WHERE NOT engaged))::DOUBLE / count(*) AS bounce_rate
FROM s GROUP BY 1"""

TOP_USERS_BY_EVENTS_SQL = f"""WITH ev AS ({EVENTS_FLAT_SQL}),
u AS (
  SELECT user_pseudo_id, count(*) AS events, count(DISTINCT ga_session_id) AS sessions,
    min(event_timestamp) AS first_seen, max(event_timestamp) AS last_seen
  FROM ev WHERE user_pseudo_id IS NOT NULL GROUP BY 1
),
n AS (SELECT count(*) AS total FROM ev)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY events DESC, user_pseudo_id)::INTEGER AS rank, user_pseudo_id,
    events::BIGINT AS events, sessions::BIGINT AS sessions, first_seen, last_seen, events::DOUBLE / n.total AS share
  FROM u, n
) WHERE rank <= 20"""

PAGE_TRANSITIONS_SQL = f"""WITH ev AS ({EVENTS_FLAT_SQL}),
v AS (
  SELECT user_pseudo_id, ga_session_id, split_part(page_location, '?', 1) AS page,
    lead(split_part(page_location, '?', 1)) OVER (
      PARTITION BY user_pseudo_id, ga_session_id
      ORDER BY event_timestamp, event_key, split_part(page_location, '?', 1)) AS next_page
  FROM ev WHERE event_name = 'page_view' AND page_location IS NOT NULL
    AND user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL
)
SELECT page AS from_page, next_page AS to_page, count(*)::BIGINT AS transitions,
  count(DISTINCT struct_pack(u := user_pseudo_id, s := ga_session_id))::BIGINT AS sessions
FROM v WHERE next_page IS NOT NULL GROUP BY 1, 2"""

INACTIVITY_SESSIONS_SQL = f"""WITH ev AS ({EVENTS_FLAT_SQL}),
g AS (
  SELECT user_pseudo_id, event_timestamp, ga_session_id,
    CASE WHEN lag(event_timestamp) OVER w IS NULL
           OR epoch_us(event_timestamp) - epoch_us(lag(event_timestamp) OVER w) > 1800000000 THEN 1 ELSE 0 END
      AS starts
  FROM ev WHERE user_pseudo_id IS NOT NULL
  WINDOW w AS (PARTITION BY user_pseudo_id ORDER BY event_timestamp)
),
n AS (
  SELECT *, sum(starts) OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp, starts DESC
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM g
)
SELECT user_pseudo_id, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end,
  count(*)::BIGINT AS events, count(DISTINCT ga_session_id)::BIGINT AS session_ids
FROM n GROUP BY user_pseudo_id, sid"""

FUNNEL_STAGE_RATES_WEEKLY_SQL = f"""WITH f AS ({FUNNEL_PERFORMANCE_SQL}),
w AS (
  SELECT date_trunc('week', strptime(session_date, '%Y%m%d'))::DATE AS week,
    sum(total_sessions)::BIGINT AS sessions, sum(view_item_sessions)::BIGINT AS views,
    sum(ordered_cart_sessions)::BIGINT AS cart, sum(ordered_checkout_sessions)::BIGINT AS checkout,
    sum(ordered_shipping_sessions)::BIGINT AS shipping, sum(ordered_payment_sessions)::BIGINT AS payment,
    sum(completed_ordered_funnel_sessions)::BIGINT AS purchase
  FROM f GROUP BY 1
)
SELECT week, sessions, views, cart, checkout, shipping, payment, purchase,
  views::DOUBLE / nullif(sessions, 0) AS view_rate, cart::DOUBLE / nullif(views, 0) AS cart_rate,
  checkout::DOUBLE / nullif(cart, 0) AS checkout_rate, shipping::DOUBLE / nullif(checkout, 0) AS shipping_rate,
  payment::DOUBLE / nullif(shipping, 0) AS payment_rate, purchase::DOUBLE / nullif(payment, 0) AS purchase_rate
FROM w"""

ITEM_LIST_PERFORMANCE_SQL = f"""WITH i AS ({EVENT_ITEMS_SQL})
SELECT event_date, item_list_name,
  count(*) FILTER (WHERE event_name = 'view_item_list')::BIGINT AS impressions,
  count(*) FILTER (WHERE event_name = 'select_item')::BIGINT AS selections,
  (count(*) FILTER (WHERE event_name = 'select_item'))::DOUBLE
    / nullif(count(*) FILTER (WHERE event_name = 'view_item_list'), 0) AS selection_rate
FROM i WHERE event_name IN ('view_item_list', 'select_item') AND item_list_name IS NOT NULL
  AND item_list_name <> '(not set)'
GROUP BY 1, 2"""

PROMOTION_PERFORMANCE_SQL = f"""WITH i AS ({EVENT_ITEMS_SQL})
SELECT promotion_id, promotion_name, creative_slot,
  count(*) FILTER (WHERE event_name = 'view_promotion')::BIGINT AS views,
  count(*) FILTER (WHERE event_name = 'select_promotion')::BIGINT AS selects,
  count(DISTINCT user_pseudo_id)::BIGINT AS users,
  (count(*) FILTER (WHERE event_name = 'select_promotion'))::DOUBLE
    / nullif(count(*) FILTER (WHERE event_name = 'view_promotion'), 0) AS select_rate
FROM i WHERE event_name IN ('view_promotion', 'select_promotion') AND promotion_id IS NOT NULL
  AND promotion_id <> '(not set)'
GROUP BY 1, 2, 3"""

ABANDONED_CART_ITEMS_SQL = f"""WITH i AS ({EVENT_ITEMS_SQL}),
sf AS ({SESSION_FUNNEL_SQL}),
a AS (SELECT user_pseudo_id, ga_session_id FROM sf WHERE has_add_to_cart AND NOT has_valid_purchase)
SELECT {_PRODUCT_KEY} AS product_key,
  count(DISTINCT i.user_pseudo_id || '-' || CAST(i.ga_session_id AS VARCHAR))::BIGINT AS abandoned_sessions,
  count(*)::BIGINT AS cart_item_rows,
  sum(coalesce(price, 0)::DECIMAL(28,6) * coalesce(quantity, 1))::DOUBLE AS cart_value
FROM i JOIN a USING (user_pseudo_id, ga_session_id)
WHERE event_name = 'add_to_cart' AND {_KEPT_NAME}
GROUP BY 1"""

STAGE_PATHS_SQL = f"""WITH sf AS ({SESSION_FUNNEL_SQL}),
st AS (
  SELECT session_key, purchase_revenue, unnest([
    struct_pack(t := first_view_item_at, i := 0, n := 'view_item'),
    struct_pack(t := first_add_to_cart_at, i := 1, n := 'add_to_cart'),
    struct_pack(t := first_begin_checkout_at, i := 2, n := 'begin_checkout'),
    struct_pack(t := first_add_shipping_info_at, i := 3, n := 'add_shipping_info'),
    struct_pack(t := first_add_payment_info_at, i := 4, n := 'add_payment_info'),
    struct_pack(t := first_valid_purchase_at, i := 5, n := 'purchase')]) AS s
  FROM sf
),
p AS (
  SELECT session_key, any_value(purchase_revenue) AS purchase_revenue,
    coalesce(string_agg(s.n, '>' ORDER BY s.t, s.i) FILTER (WHERE s.t IS NOT NULL), '') AS path
  FROM st GROUP BY session_key
)
SELECT path, count(*)::BIGINT AS sessions, sum(purchase_revenue::DECIMAL(28,6))::DOUBLE AS revenue
FROM p GROUP BY path"""

BASKET_PAIRS_SQL = f"""WITH t AS ({TRANSACTION_ITEMS_SQL}),
b AS (
  SELECT DISTINCT transaction_id, {_PRODUCT_KEY} AS product FROM t
  WHERE item_name IS NOT NULL AND {trim_sql('item_name')} <> ''
),
n AS (SELECT count(DISTINCT transaction_id) AS baskets FROM b),
p AS (
  SELECT x.product AS product_a, y.product AS product_b, count(*) AS transactions
  FROM b x JOIN b y ON x.transaction_id = y.transaction_id AND x.product < y.product
  GROUP BY 1, 2 HAVING count(*) >= 2
)
SELECT product_a, product_b, transactions::BIGINT AS transactions, transactions::DOUBLE / n.baskets AS support
FROM p, n"""
