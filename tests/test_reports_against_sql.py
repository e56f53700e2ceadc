"""Audits, checks and reports agree with their DuckDB reference SQL."""

from __future__ import annotations

import pytest

from clickmart.jobs import analytics, build
from clickmart.plans import audits_sql, checks_sql, more_reports_sql, reports_sql
from tests.compare import assert_same_rows, duck_connection

CASES = [
    (analytics.unsessioned_events, audits_sql.UNSESSIONED_EVENTS_SQL),
    (analytics.late_events_audit, audits_sql.LATE_EVENTS_AUDIT_SQL),
    (analytics.cross_midnight_sessions, audits_sql.CROSS_MIDNIGHT_SESSIONS_SQL),
    (build.funnel_grain_violations, audits_sql.FUNNEL_GRAIN_VIOLATIONS_SQL),
    (build.funnel_invariant_violations, audits_sql.FUNNEL_INVARIANT_VIOLATIONS_SQL),
    (analytics.top_pages, reports_sql.TOP_PAGES_SQL),
    (analytics.device_browser_mix, reports_sql.DEVICE_BROWSER_MIX_SQL),
    (analytics.hourly_traffic_profile, reports_sql.HOURLY_TRAFFIC_PROFILE_SQL),
    (analytics.session_engagement, reports_sql.SESSION_ENGAGEMENT_SQL),
    (analytics.channel_conversion_daily, reports_sql.CHANNEL_CONVERSION_DAILY_SQL),
    (analytics.weekly_cohort_retention, reports_sql.WEEKLY_COHORT_RETENTION_SQL),
    (analytics.item_price_ranges, reports_sql.ITEM_PRICE_RANGES_SQL),
    (analytics.category_revenue, reports_sql.CATEGORY_REVENUE_SQL),
    (analytics.geo_revenue, reports_sql.GEO_REVENUE_SQL),
    (analytics.user_purchase_summary, reports_sql.USER_PURCHASE_SUMMARY_SQL),
    (analytics.billable_jobs, reports_sql.BILLABLE_JOBS_SQL),
    (analytics.usage_by_user, reports_sql.USAGE_BY_USER_SQL),
    (analytics.slot_hours_daily, reports_sql.SLOT_HOURS_DAILY_SQL),
    (analytics.top_expensive_jobs, reports_sql.TOP_EXPENSIVE_JOBS_SQL),
    (analytics.job_errors_daily, reports_sql.JOB_ERRORS_DAILY_SQL),
    (analytics.cache_hit_daily, reports_sql.CACHE_HIT_DAILY_SQL),
    (analytics.script_child_rollup, reports_sql.SCRIPT_CHILD_ROLLUP_SQL),
    (analytics.purchase_quarantine, more_reports_sql.PURCHASE_QUARANTINE_SQL),
    (analytics.duplicate_purchases, more_reports_sql.DUPLICATE_PURCHASES_SQL),
    (analytics.product_name_variants, more_reports_sql.PRODUCT_NAME_VARIANTS_SQL),
    (analytics.event_key_collisions, more_reports_sql.EVENT_KEY_COLLISIONS_SQL),
    (analytics.duplicate_event_rows, more_reports_sql.DUPLICATE_EVENT_ROWS_SQL),
    (analytics.param_slot_mismatches, more_reports_sql.PARAM_SLOT_MISMATCHES_SQL),
    (analytics.event_param_profile, more_reports_sql.EVENT_PARAM_PROFILE_SQL),
    (analytics.transaction_revenue_audit, more_reports_sql.TRANSACTION_REVENUE_AUDIT_SQL),
    (analytics.landing_page_performance, more_reports_sql.LANDING_PAGE_PERFORMANCE_SQL),
    (analytics.new_vs_returning, more_reports_sql.NEW_VS_RETURNING_SQL),
    (analytics.campaign_performance, more_reports_sql.CAMPAIGN_PERFORMANCE_SQL),
    (analytics.bounce_rate_daily, more_reports_sql.BOUNCE_RATE_DAILY_SQL),
    (analytics.top_users_by_events, more_reports_sql.TOP_USERS_BY_EVENTS_SQL),
    (analytics.page_transitions, more_reports_sql.PAGE_TRANSITIONS_SQL),
    (analytics.inactivity_sessions, more_reports_sql.INACTIVITY_SESSIONS_SQL),
    (analytics.funnel_stage_rates_weekly, more_reports_sql.FUNNEL_STAGE_RATES_WEEKLY_SQL),
    (analytics.item_list_performance, more_reports_sql.ITEM_LIST_PERFORMANCE_SQL),
    (analytics.promotion_performance, more_reports_sql.PROMOTION_PERFORMANCE_SQL),
    (analytics.abandoned_cart_items, more_reports_sql.ABANDONED_CART_ITEMS_SQL),
    (analytics.stage_paths, more_reports_sql.STAGE_PATHS_SQL),
    (analytics.basket_pairs, more_reports_sql.BASKET_PAIRS_SQL),
    (build.merge_intraday, checks_sql.INTRADAY_MERGE_SQL),
    (analytics.cross_device_users, checks_sql.CROSS_DEVICE_USERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, job, sql):
    data_dir = f"{data_root}/odd"
    assert_same_rows(job(spark, data_dir), duck_connection(data_dir), sql)
