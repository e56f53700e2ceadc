"""Reports on journeys, user value, product groups, baskets, query patterns and months equal plain Python versions."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest

from clickmart.jobs import analytics, build
from clickmart.jobs.models import ModelGraph
from clickmart.plans import usage
from clickmart.plans.products import basket_products


@pytest.fixture(scope="module")
def models(spark, data_root):
    g = ModelGraph(spark, f"{data_root}/sf0.001")
    g.sessions, g.sales = g.session_funnel.collect(), g.transactions.collect()
    return g


def by_user(sessions):
    users = defaultdict(list)
    for s in sorted(sessions, key=lambda s: (s.session_started_at, s.ga_session_id)):
        users[s.user_pseudo_id].append(s)
    return users


def test_attribution_paths(spark, data_root, models):
    want = {}
    for user, own in by_user(models.sessions).items():
        steps = []
        for s in own:
            steps.append(f"{s.traffic_source or '(not set)'}/{s.traffic_medium or '(not set)'}")
            if s.has_valid_purchase:
                want[user, s.ga_session_id] = (">".join(steps), len(steps), s.first_valid_purchase_at, s.purchase_revenue)
                steps = []
    got = analytics.session_attribution_paths(spark, f"{data_root}/sf0.001").collect()
    assert {(r.user_pseudo_id, r.ga_session_id): (r.path, r.sessions, r.converted_at, r.revenue) for r in got} == want
    assert len(got) == len(want) > 0


def test_only_sessions_that_lead_to_a_sale_are_gathered(spark):
    from pyspark.sql import functions as F

    from clickmart.plans.acquisition import until_last_sale

    # Made-up sessions: a buyer who comes back after the last order, and a user who never buys.
    rows = [("buyer", n, 3000 * n, n in (2, 4)) for n in range(1, 8)] + [("visitor", n, 60 * n, False) for n in range(50)]
    steps = spark.createDataFrame(rows, "user_pseudo_id string, ga_session_id long, at long, sold boolean").select(
        "user_pseudo_id", "ga_session_id", F.timestamp_seconds("at").alias("session_started_at"), "sold"
    )
    steps = steps.withColumn("place", F.struct("session_started_at", "ga_session_id")).withColumn("sale", F.expr("IF(sold, place, NULL)"))
    got = until_last_sale(steps, steps).collect()
    assert sorted((r.user_pseudo_id, r.ga_session_id) for r in got) == [("buyer", n) for n in range(1, 5)]


def test_channel_lifetime_value(spark, data_root, models):
    end = models.events_flat.agg({"event_timestamp": "max"}).first()[0]
    sales, want = defaultdict(list), defaultdict(lambda: [0, 0, 0.0])
    for t in models.sales:
        sales[t.user_pseudo_id].append(t)
    for user, own in by_user(models.sessions).items():
        start, age = own[0].session_started_at, 1
        while start + timedelta(weeks=age) <= end:
            paid = [t.purchase_revenue or 0 for t in sales[user] if t.transaction_timestamp < start + timedelta(weeks=age)]
            row = want[own[0].traffic_source, own[0].traffic_medium, age]
            row[0], row[1], row[2] = row[0] + 1, row[1] + bool(paid), row[2] + sum(paid)
            age += 1
    got = analytics.channel_lifetime_value(spark, f"{data_root}/sf0.001").collect()
    assert len(got) == len(want) > 0
    for r in got:
        assert [r.users, r.buyers, r.revenue] == pytest.approx(want[r.traffic_source, r.traffic_medium, r.age_weeks])


def test_products_share_ids_over_names(spark):
    from clickmart.plans.identity import product_identity_map

    rows = [("1", "Cup"), ("1-red", " cup"), ("1-red", "Red Cup"), ("2", "Red  cup"), ("3", "(not set)"), ("4", None), (" ", "Cup")]
    got = product_identity_map(spark.createDataFrame([*rows, *rows], "item_id string, item_name string")).collect()
    assert {tuple(r) for r in got} == {
        ("1", "cup", 3, 2), ("1-red", "cup", 3, 2), ("2", "cup", 3, 2), ("3", None, 1, 0), ("4", None, 1, 0)
    }
    assert len(got) == 5


def test_basket_pairs_lift(spark, data_root, models):
    baskets = defaultdict(set)
    for r in basket_products(models.transaction_items).collect():
        baskets[r.transaction_id].add(r.product)
    single = Counter(p for b in baskets.values() for p in b)
    both = Counter(pair for b in baskets.values() for pair in combinations(sorted(b), 2))
    want = {
        (a, b): [n, n / len(baskets), n / single[a], n / single[b], n * len(baskets) / single[a] / single[b]]
        for (a, b), n in both.items()
        if n > 1
    }
    got = {(r[0], r[1]): list(r[2:]) for r in analytics.basket_pairs_lift(spark, f"{data_root}/sf0.001").collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_query_patterns(spark):
    texts = {
        "SELECT 'it -- is', \"a/*b\" FROM t_20240101 -- 'x\n  WHERE a=12": "select ?, ? from t_? where a=?",
        "/* 'open */SELECT\t1 /*/ 'never closed": "select ?",
        "select 'never closed -- 5": "select ?",
        "  É -1--": "É -?",
        "a''b": "a?b",
        None: None,
    }
    rows = spark.createDataFrame([(t,) for t in texts], "query string").select("query", usage.query_pattern().alias("p"))
    assert {r.query: r.p for r in rows.collect()} == texts


def test_months_are_built_from_their_own_tables(spark, data_root):
    folder = f"{data_root}/sf0.001"
    got = {r.month: r for r in build.monthly_report(spark, folder).collect()}
    assert sorted(got) == ["202411", "202412", "202501"]
    g = ModelGraph(spark, folder, "2024-12-01", "2024-12-31")
    december = got["202412"]
    assert december.events == g.events_flat.count()
    assert (december.sessions, december.transactions) == (g.session_funnel.count(), g.transactions.count())
    assert got["202411"].revenue_ratio is None
    assert december.revenue_ratio == pytest.approx(december.revenue / got["202411"].revenue)


def test_only_daily_tables_in_range_are_opened(spark, data_root):
    from clickmart.sources.io import read_daily_tables, read_web_events, store_daily_tables

    folder = store_daily_tables(read_web_events(spark, f"{data_root}/sf0.001/web_events.parquet"), "daily_tables_test")
    days = read_daily_tables(spark, folder, "2024-11-29", "2024-12-02")
    opened = {re.search(r"events_(\d{8})", f)[1] for f in days.inputFiles()}
    assert opened == {"20241129", "20241130", "20241201", "20241202"}
    assert days.count() == ModelGraph(spark, f"{data_root}/sf0.001", "2024-11-29", "2024-12-02").raw.count()


def test_orders_go_to_the_last_session_that_was_not_direct(spark):
    from clickmart.plans.acquisition import last_non_direct_attribution

    # Made-up visits: (user, session, day, page, referrer).
    visits = [
        ("u", 1, 1, "https://shop.test/?utm_source=mail&utm_medium=&utm_source=x#?utm_source=y", None),
        ("u", 2, 5, "https://shop.test/a", "https://Blog.test?q"),
        ("u", 3, 6, "https://shop.test/a?utm_source", "https://SHOP.test/b"),
        ("v", 1, 1, "https://shop.test/?a=b=c&utm_source=ad=1&utm_medium=cpc", "https://blog.test/"),
        ("w", 1, 1, "https://shop.test/", None),
    ]
    day = "timestamp '2025-01-01' + make_dt_interval(day)"
    rows = spark.createDataFrame(visits, "user_pseudo_id string, ga_session_id long, day int, page_location string, page_referrer string")
    events = rows.selectExpr("*", f"{day} AS event_timestamp")
    sessions = rows.selectExpr("user_pseudo_id", "ga_session_id", f"{day} AS session_started_at")
    orders = [("early", "u", 0), ("mail", "u", 4), ("blog", "u", 5), ("later", "u", 7), ("edge", "v", 91), ("old", "v", 92), ("w", "w", 2), ("nobody", None, 3)]
    orders = spark.createDataFrame(orders, "transaction_id string, user_pseudo_id string, day int")
    orders = orders.selectExpr("transaction_id", "user_pseudo_id", f"{day} AS transaction_timestamp", "1.5D AS purchase_revenue")
    got = {r[0]: tuple(r)[1:] for r in last_non_direct_attribution(events, sessions, orders).collect()}
    direct = ("(direct)", "(none)", None, 1.5)
    blog = ("blog.test", "referral", 2, 1.5)
    assert got == {
        "early": direct, "mail": ("mail", "(none)", 1, 1.5), "blog": blog, "later": blog,
        "edge": ("ad=1", "cpc", 1, 1.5), "old": direct, "w": direct, "nobody": direct,
    }
