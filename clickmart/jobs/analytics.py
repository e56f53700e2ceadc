"""Jobs for the audits, traffic, product and job-log reports.

Each takes a Spark session and the folder of raw tables and returns the
report as a DataFrame. ``start`` and ``end`` (inclusive ISO dates) choose the
daily shards it reads; None leaves that side open. Reports that keep
a side table (the purchase quarantine) store it under the warehouse
directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickmart.jobs.models import ModelGraph, query_jobs
from clickmart.plans import acquisition, across_sessions, audience, audits, journeys, products, traffic, usage
from clickmart.plans.commerce import duplicate_purchases as discarded_purchases
from clickmart.plans.events import event_items
from clickmart.plans.funnel import funnel_stage_rates_weekly as weekly_rates
from clickmart.plans.funnel import session_funnel
from clickmart.sources.io import DEFAULT_END, DEFAULT_START
from clickmart.sources.tables import publish_table


def _graph(spark: SparkSession, data_dir: str, start: str | None, end: str | None) -> ModelGraph:
    return ModelGraph(spark, data_dir, start, end)


def _items(graph: ModelGraph, *fields: str) -> DataFrame:
    """Event items with only the item fields a report reads."""
    return event_items(graph.raw, fields)


# Audits of the raw export and the models.


def unsessioned_events(
    spark: SparkSession, data_dir: str, start: str | None = DEFAULT_START, end: str | None = DEFAULT_END
) -> DataFrame:
    """Per event date with any: events lacking a user, lacking a session id, such purchases, all events."""
    return audits.unsessioned_events(_graph(spark, data_dir, start, end).events_flat)


def duplicate_purchases(
    spark: SparkSession, data_dir: str, start: str | None = DEFAULT_START, end: str | None = DEFAULT_END
) -> DataFrame:
    """Valid purchase rows that deduplication discarded, each against its transaction's canonical event."""
    return discarded_purchases(_graph(spark, data_dir, start, end).events_flat)


def purchase_quarantine(
    spark: SparkSession, data_dir: str, start: str | None = DEFAULT_START, end: str | None = DEFAULT_END
) -> DataFrame:
    """Store purchase rows with an unusable transaction id in their own table, apart from valid purchases."""
    return publish_table(audits.purchase_quarantine(_graph(spark, data_dir, start, end).events_flat), "purchase_quarantine")


def product_name_variants(
    spark: SparkSession, data_dir: str, start: str | None = DEFAULT_START, end: str | None = DEFAULT_END
) -> DataFrame:
    """Raw spellings folding into each product key, item rows, and the most common spelling."""
    return audits.product_name_variants(_items(_graph(spark, data_dir, start, end), "item_name"))


def event_key_collisions(
    spark: SparkSession, data_dir: str, start: str | None = DEFAULT_START, end: str | None = DEFAULT_END
) -> DataFrame:
    """Event keys held by several rows; ``distinct_rows`` of 1 means exact repeats."""
    return audits.event_key_collisions(_graph(spark, data_dir, start, end).events_flat)


def late_events_audit(
    spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Events delivered in another shard than their own date, per (shard, event date) pair."""
    return audits.late_events_audit(_graph(spark, data_dir, start, end).raw)


def duplicate_event_rows(
    spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Raw rows occurring more than once in full (nested values compared whole, nulls equal)."""
    return audits.duplicate_event_rows(_graph(spark, data_dir, start, end).raw)


def param_slot_mismatches(
    spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Entries of the flattened parameters whose value sits in another slot than the one read."""
    return audits.param_slot_mismatches(_graph(spark, data_dir, start, end).raw)


def event_param_profile(
    spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Every parameter key: events and entries carrying it, repeats within an event, filled slots."""
    return audits.event_param_profile(_graph(spark, data_dir, start, end).raw)


def transaction_revenue_audit(
    spark: SparkSession, data_dir: str, start: str | None = DEFAULT_START, end: str | None = DEFAULT_END
) -> DataFrame:
    """Transactions whose order revenue differs from their line-item total by more than half a cent."""
    g = _graph(spark, data_dir, start, end)
    return audits.transaction_revenue_audit(g.transactions, g.transaction_items)


def cross_midnight_sessions(
    spark: SparkSession, data_dir: str, start: str | None = DEFAULT_START, end: str | None = DEFAULT_END
) -> DataFrame:
    """Sessions whose events carry more than one event date."""
    return audits.cross_midnight_sessions(_graph(spark, data_dir, start, end).events_flat)


# Traffic and engagement.


def top_pages(
    spark: SparkSession, data_dir: str, start: str | None = DEFAULT_START, end: str | None = DEFAULT_END
) -> DataFrame:
    """The twenty most viewed pages (query string removed), with viewers and sessions; ties to the least page."""
    return traffic.top_pages(_graph(spark, data_dir, start, end).events_flat)


def approx_top_pages(
    spark: SparkSession, data_dir: str, start: str | None = DEFAULT_START, end: str | None = DEFAULT_END
) -> DataFrame:
    """Pages holding at least 0.75% of all page views, with their view counts."""
    return traffic.approx_top_pages(_graph(spark, data_dir, start, end).events_flat)


def approx_daily_users(
    spark: SparkSession, data_dir: str, start: str | None = DEFAULT_START, end: str | None = DEFAULT_END
) -> DataFrame:
    """Estimated distinct users per date and traffic source (HyperLogLog++, 1% relative error)."""
    return traffic.approx_daily_users(_graph(spark, data_dir, start, end).events_flat)


def hourly_traffic_profile(
    spark: SparkSession, data_dir: str, start: str | None = DEFAULT_START, end: str | None = DEFAULT_END
) -> DataFrame:
    """Events, users and purchases by local day of week (1 = Sunday) and hour."""
    return traffic.hourly_traffic_profile(_graph(spark, data_dir, start, end).events_flat)


def device_browser_mix(
    spark: SparkSession, data_dir: str, start: str | None = DEFAULT_START, end: str | None = DEFAULT_END
) -> DataFrame:
    """Daily events, users and sessions by device category, operating system and browser."""
    return traffic.device_browser_mix(_graph(spark, data_dir, start, end).events_flat)


def session_engagement(
    spark: SparkSession, data_dir: str, start: str | None = DEFAULT_START, end: str | None = DEFAULT_END
) -> DataFrame:
    """Per session: events, page views, engaged time, duration and whether it counted as engaged."""
    return traffic.session_engagement(_graph(spark, data_dir, start, end).events_flat).drop("session_date")


def bounce_rate_daily(
    spark: SparkSession, data_dir: str, start: str | None = DEFAULT_START, end: str | None = DEFAULT_END
) -> DataFrame:
    """Share of each session date's sessions that never became engaged."""
    return traffic.bounce_rate_daily(_graph(spark, data_dir, start, end).events_flat)


def channel_conversion_daily(
    spark: SparkSession, data_dir: str, start: str | None = DEFAULT_START, end: str | None = DEFAULT_END
) -> DataFrame:
    """Sessions, purchasing sessions, conversion rate and revenue per day, source and medium."""
    return traffic.channel_conversion_daily(_graph(spark, data_dir, start, end).session_funnel)


def _sessions_with(graph: ModelGraph, extra: dict) -> DataFrame:
    """The session funnel with more columns per session."""
    return session_funnel(graph.events_flat, graph.transactions, extra)


def landing_page_performance(
    spark: SparkSession, data_dir: str, start: str | None = DEFAULT_START, end: str | None = DEFAULT_END
) -> DataFrame:
    """Sessions, engaged and purchasing sessions and revenue by landing page (query string removed)."""
    return traffic.landing_page_performance(_sessions_with(_graph(spark, data_dir, start, end), traffic.landing_page_extras()))


def new_vs_returning(
    spark: SparkSession, data_dir: str, start: str | None = DEFAULT_START, end: str | None = DEFAULT_END
) -> DataFrame:
    """Sessions, users, purchasing sessions and revenue per day for new, returning and unknown visitors."""
    return traffic.new_vs_returning(_sessions_with(_graph(spark, data_dir, start, end), traffic.visitor_extras()))


def campaign_performance(
    spark: SparkSession, data_dir: str, start: str | None = DEFAULT_START, end: str | None = DEFAULT_END
) -> DataFrame:
    """Daily sessions, cart sessions, purchasing sessions and revenue per first-touch campaign."""
    return traffic.campaign_performance(_sessions_with(_graph(spark, data_dir, start, end), traffic.campaign_extras()))


def top_users_by_events(
    spark: SparkSession, data_dir: str, start: str | None = DEFAULT_START, end: str | None = DEFAULT_END
) -> DataFrame:
    """The twenty busiest browser ids (monitors and bots stand out) and their share of all rows."""
    return traffic.top_users_by_events(_graph(spark, data_dir, start, end).events_flat)


def weekly_cohort_retention(
    spark: SparkSession, data_dir: str, start: str | None = DEFAULT_START, end: str | None = DEFAULT_END
) -> DataFrame:
    """Users active per week since the week of their first session, against the cohort size."""
    return traffic.weekly_cohort_retention(_graph(spark, data_dir, start, end).session_funnel)


def approx_session_duration_quantiles(
    spark: SparkSession, data_dir: str, start: str | None = DEFAULT_START, end: str | None = DEFAULT_END
) -> DataFrame:
    """Per session date: exact session count and approximate 50th, 90th and 99th percentile durations."""
    return traffic.approx_session_duration_quantiles(_graph(spark, data_dir, start, end).session_funnel)


def page_transitions(
    spark: SparkSession, data_dir: str, start: str | None = DEFAULT_START, end: str | None = DEFAULT_END
) -> DataFrame:
    """Moves from one viewed page to the next within a session, with the sessions showing each move."""
    return journeys.page_transitions(_graph(spark, data_dir, start, end).events_flat)


def inactivity_sessions(
    spark: SparkSession, data_dir: str, start: str | None = DEFAULT_START, end: str | None = DEFAULT_END
) -> DataFrame:
    """Sessions rebuilt per user from event times: a new one starts after more than the gap of silence."""
    return journeys.inactivity_sessions(_graph(spark, data_dir, start, end).events_flat)


def funnel_stage_rates_weekly(
    spark: SparkSession, data_dir: str, start: str | None = DEFAULT_START, end: str | None = DEFAULT_END
) -> DataFrame:
    """Weekly conversion rates between consecutive stages of the ordered funnel, over all segments."""
    return weekly_rates(_graph(spark, data_dir, start, end).funnel_performance)


# Products and customers.


def top_products_daily(
    spark: SparkSession, data_dir: str, start: str | None = DEFAULT_START, end: str | None = DEFAULT_END
) -> DataFrame:
    """The ten best-selling products of each day by item revenue."""
    return products.top_products_daily(_graph(spark, data_dir, start, end).product_performance)


def item_list_performance(
    spark: SparkSession, data_dir: str, start: str | None = DEFAULT_START, end: str | None = DEFAULT_END
) -> DataFrame:
    """Daily impressions, selections and selection rate of each product list."""
    return products.item_list_performance(_items(_graph(spark, data_dir, start, end), "item_list_name"))


def promotion_performance(
    spark: SparkSession, data_dir: str, start: str | None = DEFAULT_START, end: str | None = DEFAULT_END
) -> DataFrame:
    """Views, selections, reach and selection rate of each promotion creative."""
    return products.promotion_performance(
        _items(_graph(spark, data_dir, start, end), "promotion_id", "promotion_name", "creative_slot")
    )


def item_price_ranges(
    spark: SparkSession, data_dir: str, start: str | None = DEFAULT_START, end: str | None = DEFAULT_END
) -> DataFrame:
    """Observed price range and first and last sighting of each item id."""
    return products.item_price_ranges(_items(_graph(spark, data_dir, start, end), "item_id", "price"))


def abandoned_cart_items(
    spark: SparkSession, data_dir: str, start: str | None = DEFAULT_START, end: str | None = DEFAULT_END
) -> DataFrame:
    """Products added to carts in sessions that never purchased: sessions, cart rows, listed value."""
    g = _graph(spark, data_dir, start, end)
    return products.abandoned_cart_items(_items(g, "item_name", "price", "quantity"), g.session_funnel)


def category_revenue(
    spark: SparkSession, data_dir: str, start: str | None = DEFAULT_START, end: str | None = DEFAULT_END
) -> DataFrame:
    """Daily line items, units and item revenue per top-level category of canonical purchases."""
    return products.category_revenue(_graph(spark, data_dir, start, end).transaction_items)


def approx_price_quantiles(
    spark: SparkSession, data_dir: str, start: str | None = DEFAULT_START, end: str | None = DEFAULT_END
) -> DataFrame:
    """Per product: exact purchased-row count and approximate median and 90th percentile unit price."""
    return products.approx_price_quantiles(_graph(spark, data_dir, start, end).transaction_items)


def geo_revenue(
    spark: SparkSession, data_dir: str, start: str | None = DEFAULT_START, end: str | None = DEFAULT_END
) -> DataFrame:
    """Deduplicated sales by country, region and city over the whole range."""
    return products.geo_revenue(_graph(spark, data_dir, start, end).transactions)


def user_purchase_summary(
    spark: SparkSession, data_dir: str, start: str | None = DEFAULT_START, end: str | None = DEFAULT_END
) -> DataFrame:
    """Per buyer: orders, revenue, first and last purchase, active days and repeat-buyer flag."""
    return products.user_purchase_summary(_graph(spark, data_dir, start, end).transactions)


def stage_paths(
    spark: SparkSession, data_dir: str, start: str | None = DEFAULT_START, end: str | None = DEFAULT_END
) -> DataFrame:
    """How often each order of first-reached stages occurs, with its revenue."""
    return products.stage_paths(_graph(spark, data_dir, start, end).session_funnel)


def basket_pairs(
    spark: SparkSession, data_dir: str, start: str | None = DEFAULT_START, end: str | None = DEFAULT_END
) -> DataFrame:
    """Unordered product pairs bought together in at least two transactions, with their support."""
    return products.basket_pairs(_graph(spark, data_dir, start, end).transaction_items)


def basket_pairs_lift(
    spark: SparkSession, data_dir: str, start: str | None = DEFAULT_START, end: str | None = DEFAULT_END
) -> DataFrame:
    """Products bought together, rated by confidence and lift."""
    return products.basket_pairs_lift(_graph(spark, data_dir, start, end).transaction_items)


def session_attribution_paths(
    spark: SparkSession, data_dir: str, start: str | None = DEFAULT_START, end: str | None = DEFAULT_END
) -> DataFrame:
    """Channels of every journey that led to an order, in order, with its revenue."""
    return acquisition.session_attribution_paths(_graph(spark, data_dir, start, end).session_funnel)


def last_non_direct_attribution(
    spark: SparkSession, data_dir: str, start: str | None = DEFAULT_START, end: str | None = DEFAULT_END
) -> DataFrame:
    """Every order with the channel of the session that last brought its buyer in."""
    g = _graph(spark, data_dir, start, end)
    return acquisition.last_non_direct_attribution(g.events_flat, g.session_funnel, g.transactions)


def channel_lifetime_value(
    spark: SparkSession, data_dir: str, start: str | None = DEFAULT_START, end: str | None = DEFAULT_END
) -> DataFrame:
    """Buyers and revenue per user of each acquisition channel by weeks since the first session."""
    g = _graph(spark, data_dir, start, end)
    return acquisition.channel_lifetime_value(g.events_flat, g.session_funnel, g.transactions)


# Audience.


def user_funnel(
    spark: SparkSession, data_dir: str, start: str | None = DEFAULT_START, end: str | None = DEFAULT_END
) -> DataFrame:
    """How many users of each channel get from product view to order within a week, in one session or over several."""
    g = _graph(spark, data_dir, start, end)
    return across_sessions.user_funnel(g.events_flat, g.transactions)


def item_list_revenue(
    spark: SparkSession, data_dir: str, start: str | None = DEFAULT_START, end: str | None = DEFAULT_END
) -> DataFrame:
    """Sales credited to the product list where the buyer last clicked the product."""
    g = _graph(spark, data_dir, start, end)
    return across_sessions.item_list_revenue(_items(g, "item_name", "item_list_name"), g.transactions, g.transaction_items)


def active_users(
    spark: SparkSession, data_dir: str, start: str | None = DEFAULT_START, end: str | None = DEFAULT_END
) -> DataFrame:
    """Users active on each date, in its 7 and in its 28 trailing days, and users seen for the first time."""
    g = _graph(spark, data_dir, start, end)
    return audience.active_users(g.events_flat)


def audience_rollups(
    spark: SparkSession, data_dir: str, start: str | None = DEFAULT_START, end: str | None = DEFAULT_END
) -> DataFrame:
    """Exact users, sessions, purchasers and sales by day, month and in all, at every level of segment detail."""
    g = _graph(spark, data_dir, start, end)
    return audience.audience_rollups(g.events_flat, g.transactions)


def repeat_purchase_curve(
    spark: SparkSession, data_dir: str, start: str | None = DEFAULT_START, end: str | None = DEFAULT_END
) -> DataFrame:
    """Share of buyers who order again within so many days, allowing for those whose first order is recent."""
    g = _graph(spark, data_dir, start, end)
    return audience.repeat_purchase_curve(g.events_flat, g.transactions)


def channel_conversion_intervals(
    spark: SparkSession, data_dir: str, start: str | None = DEFAULT_START, end: str | None = DEFAULT_END
) -> DataFrame:
    """Session conversion rate of each channel with its 95% interval."""
    g = _graph(spark, data_dir, start, end)
    return audience.channel_conversion_intervals(g.session_funnel)


# Job log.


def billable_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished query jobs the usage report counts: created from 2025-02-01 (Los Angeles), no script parents."""
    return usage.billable_jobs(query_jobs(spark, data_dir))


def query_pattern_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each recurring query costs, however its literals, comments and layout vary."""
    return usage.query_pattern_costs(query_jobs(spark, data_dir))


def usage_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed GiB per day and submitting account, with the account's share of the day."""
    return usage.usage_by_user(query_jobs(spark, data_dir))


def slot_hours_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slot hours and mean run time of counted jobs per day and priority."""
    return usage.slot_hours_daily(query_jobs(spark, data_dir))


def slot_demand_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average and peak slots and most jobs at once per hour, to size reserved capacity."""
    return usage.slot_demand_hourly(query_jobs(spark, data_dir))


def top_expensive_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 counted query jobs with the most billed bytes, ties to the least job id."""
    return usage.top_expensive_jobs(query_jobs(spark, data_dir))


def job_errors_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed finished jobs per local day, job type and error reason."""
    return usage.job_errors_daily(query_jobs(spark, data_dir))


def cache_hit_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of finished query jobs answered from the result cache, per local day."""
    return usage.cache_hit_daily(query_jobs(spark, data_dir))


def script_child_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each script job's billed bytes against the sum over its child statements."""
    return usage.script_child_rollup(query_jobs(spark, data_dir))


# Graphs and models.


def cross_device_users(
    spark: SparkSession, data_dir: str, start: str | None = DEFAULT_START, end: str | None = DEFAULT_END
) -> DataFrame:
    """Browser ids stitched into people: ids sharing a valid transaction id fall in one component."""
    from clickmart.plans.identity import cross_device_users as stitch

    return stitch(_graph(spark, data_dir, start, end).events_flat)


def product_identity_map(
    spark: SparkSession, data_dir: str, start: str | None = DEFAULT_START, end: str | None = DEFAULT_END
) -> DataFrame:
    """The product behind every item id, over all names and ids it is connected with."""
    from clickmart.plans.identity import product_identity_map as identify

    return identify(_items(_graph(spark, data_dir, start, end), "item_id", "item_name"))


def page_rank(
    spark: SparkSession, data_dir: str, start: str | None = DEFAULT_START, end: str | None = DEFAULT_END
) -> DataFrame:
    """PageRank of pages over the graph of page-to-page moves within sessions, weighted by move counts."""
    from clickmart.plans.identity import page_rank as rank_pages

    return rank_pages(journeys.page_transitions(_graph(spark, data_dir, start, end).events_flat))


def purchase_propensity(
    spark: SparkSession, data_dir: str, start: str | None = DEFAULT_START, end: str | None = DEFAULT_END
) -> DataFrame:
    """Purchase probability of each session from 2025-01-01 on, from a model trained on earlier sessions."""
    from clickmart.plans.modeling import purchase_propensity as propensity

    g = _graph(spark, data_dir, start, end)
    return propensity(g.events_flat, g.session_funnel)


def customer_segments(
    spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Recency, frequency and monetary value of each buyer, scored 1-5 by quintile, and a named segment."""
    from clickmart.plans.modeling import customer_segments as segments

    return segments(_graph(spark, data_dir, start, end).transactions)


def daily_revenue_anomalies(
    spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Days whose revenue or order count sits more than 3 standard deviations from the trailing 28-day mean."""
    from clickmart.plans.modeling import daily_revenue_anomalies as anomalies

    return anomalies(_graph(spark, data_dir, start, end).transactions)


def revenue_forecast(
    spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Daily revenue for the 14 days after the data ends: linear trend plus day-of-week effects, with a 95% band."""
    from clickmart.plans.modeling import revenue_forecast as forecast

    return forecast(_graph(spark, data_dir, start, end).transactions)


def markov_channel_attribution(
    spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Conversions and revenue credited to channels by their removal effect in a first-order Markov chain."""
    from clickmart.plans.modeling import markov_channel_attribution as attribution

    return attribution(_graph(spark, data_dir, start, end).session_funnel)


def product_recommendations(
    spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Top 10 new products per user, scored by same-session co-occurrence with the products they touched."""
    from clickmart.plans.modeling import product_recommendations as recommend

    return recommend(_items(_graph(spark, data_dir, start, end), "item_name"))
