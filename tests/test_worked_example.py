"""A fifteen-event shop day worked out by hand, through every model.

Two users complete or partly complete checkouts, one order confirmation is
reloaded (a duplicate purchase), one purchase has a placeholder order id,
one event lacks a session id and one purchase lacks revenue. All events are
``organic`` / ``desktop`` / ``US``; the source varies.
"""

from __future__ import annotations

import datetime as dt

import pytest

from clickmart.jobs.models import ModelGraph
from clickmart.sources.schemas import WEB_EVENT


def _event(user, sid, day, hh, mm, name, source=None, txn=None, revenue=None, items=()):
    ts = dt.datetime(2020, 11, day, hh, mm, tzinfo=dt.timezone.utc)
    micros = int(ts.timestamp()) * 1_000_000
    params = [] if sid is None else [{"key": "ga_session_id", "value": {"int_value": sid}}]
    item_rows = []
    for it in items:
        name_, id_ = it[0], it[1]
        qty, rev = (it[2], it[3]) if len(it) > 2 else (None, None)
        item_rows.append({"item_name": name_, "item_id": id_, "quantity": qty, "item_revenue": rev})
    ecommerce = {"transaction_id": txn, "purchase_revenue": revenue} if name == "purchase" else None
    date = f"202011{day:02d}"
    return {
        "event_date": date,
        "event_timestamp": micros,
        "event_name": name,
        "event_params": params,
        "user_pseudo_id": user,
        "traffic_source": {"source": source, "medium": "organic"},
        "device": {"category": "desktop"},
        "geo": {"country": "US"},
        "ecommerce": ecommerce,
        "items": item_rows,
        "shard_date": date,
    }


MUG, CAP = ("Blue Mug", "P1"), ("Cap", "P2")

ROWS = [
    _event("u1", 1, 27, 10, 0, "view_item", items=[MUG, CAP]),
    _event("u1", 1, 27, 10, 1, "add_to_cart", "search", items=[(" blue   MUG ", "P1")]),
    _event("u1", 1, 27, 10, 1, "begin_checkout", "search", items=[MUG]),
    _event("u1", 1, 27, 10, 3, "add_shipping_info", "search"),
    _event("u1", 1, 27, 10, 4, "add_payment_info", "search"),
    _event("u1", 1, 27, 10, 5, "purchase", "search", "T1", 30.0, [("Blue Mug", "S1", 2, 20.0), ("Cap", "S2", 1, 10.0)]),
    _event("u1", 1, 27, 10, 6, "purchase", "search", "T1", 30.0, [("Blue Mug", "S1", 2, 20.0), ("Cap", "S2", 1, 10.0)]),
    _event("u2", 1, 27, 23, 50, "add_to_cart", items=[CAP]),
    _event("u2", 1, 27, 23, 51, "view_item", items=[("(not set)", "P9"), ("(Not Set)", "P9")]),
    _event("u2", 1, 27, 23, 52, "add_to_cart", items=[CAP]),
    _event("u2", 1, 28, 0, 5, "purchase", None, "T2", 10.0, [("Cap", "S2", 1, 10.0)]),
    _event("u3", 7, 28, 9, 0, "view_item", "search", items=[MUG, MUG]),
    _event("u3", 7, 28, 9, 1, "purchase", "search", " (Not Set) ", 99.0, [("Blue Mug", "S1", 1, 99.0)]),
    _event("u4", None, 28, 12, 0, "page_view", "search"),
    _event("u5", 2, 28, 13, 0, "purchase", "search", "T3", None),
]


@pytest.fixture(scope="module")
def graph(spark):
    raw = spark.createDataFrame(ROWS, WEB_EVENT)
    return ModelGraph(spark, raw=raw, start=None, end=None)


def test_flat_and_items(graph):
    assert graph.events_flat.count() == 15
    assert graph.event_items.count() == 16


def test_transactions_keep_earliest_valid_purchase(graph):
    rows = {r.transaction_id: r for r in graph.transactions.collect()}
    assert set(rows) == {"T1", "T2", "T3"}
    assert rows["T1"].purchase_revenue == 30.0
    assert rows["T1"].transaction_timestamp == dt.datetime(2020, 11, 27, 10, 5)
    assert rows["T3"].purchase_revenue == 0.0
    assert rows["T2"].session_key == "u2-1"


def test_transaction_items_keys(graph):
    keys = sorted(r.transaction_item_key for r in graph.transaction_items.collect())
    assert keys == ["T1-0", "T1-1", "T2-0"]


def test_session_funnel_flags(graph):
    rows = {r.session_key: r for r in graph.session_funnel.collect()}
    assert set(rows) == {"u1-1", "u2-1", "u3-7", "u5-2"}
    u1, u2, u3, u5 = rows["u1-1"], rows["u2-1"], rows["u3-7"], rows["u5-2"]
    assert (u1.session_date, u1.traffic_source) == ("20201127", "search")
    assert (u1.reached_ordered_cart, u1.progressed_cart_to_checkout, u1.completed_ordered_funnel) == (True, True, True)
    assert (u1.transactions, u1.purchase_revenue) == (1, 30.0)
    assert (u2.session_date, u2.traffic_source) == ("20201127", None)
    assert (u2.reached_ordered_cart, u2.progressed_cart_to_checkout, u2.completed_ordered_funnel) == (False, None, False)
    assert (u2.transactions, u2.purchase_revenue) == (1, 10.0)
    assert (u3.reached_ordered_cart, u3.progressed_cart_to_checkout, u3.completed_ordered_funnel) == (None, False, None)
    assert (u3.transactions, u3.purchase_revenue) == (0, 0.0)
    assert (u5.reached_ordered_cart, u5.progressed_cart_to_checkout, u5.completed_ordered_funnel) == (False, False, False)
    assert (u5.transactions, u5.purchase_revenue) == (1, 0.0)


def test_daily_performance(graph):
    got = sorted(
        (r.event_date, r.traffic_source or "", r.event_count, r.users, r.sessions, r.purchase_events, r.purchasers,
         r.transactions, r.purchase_revenue)
        for r in graph.daily_performance.collect()
    )
    assert got == [
        ("20201127", "", 4, 2, 2, 0, 0, 0, 0.0),
        ("20201127", "search", 6, 1, 1, 2, 1, 1, 30.0),
        ("20201128", "", 1, 1, 1, 1, 1, 1, 10.0),
        ("20201128", "search", 4, 3, 2, 2, 1, 1, 0.0),
    ]


def test_funnel_performance(graph):
    got = sorted(
        (r.session_date, r.traffic_source or "", r.total_sessions, r.view_item_sessions, r.add_to_cart_sessions,
         r.valid_purchase_sessions, r.completed_ordered_funnel_sessions, r.purchase_revenue)
        for r in graph.funnel_performance.collect()
    )
    assert got == [
        ("20201127", "", 1, 1, 1, 1, 0, 10.0),
        ("20201127", "search", 1, 1, 1, 1, 1, 30.0),
        ("20201128", "search", 2, 1, 0, 1, 0, 0.0),
    ]


def test_product_performance(graph):
    got = {
        (str(r.event_date), r.product_key): (
            r.product_name, r.observed_item_ids, r.product_view_events, r.add_to_cart_events,
            r.begin_checkout_events, r.product_transactions, r.units_purchased, r.item_revenue,
            r.cart_events_per_view_event, r.transactions_per_view_event, r.revenue_per_view_event,
        )
        for r in graph.product_performance.collect()
    }
    assert got == {
        ("2020-11-27", "blue mug"): ("Blue Mug", 2, 1, 1, 1, 1, 2, 20.0, 1.0, 1.0, 20.0),
        ("2020-11-27", "cap"): ("Cap", 2, 1, 2, 0, 1, 1, 10.0, 2.0, 1.0, 10.0),
        ("2020-11-27", "(not set)"): ("(Not Set)", 1, 1, 0, 0, 0, 0, 0.0, 0.0, 0.0, 0.0),
        ("2020-11-28", "blue mug"): ("Blue Mug", 1, 1, 0, 0, 0, 0, 0.0, 0.0, 0.0, 0.0),
        ("2020-11-28", "cap"): ("Cap", 1, 0, 0, 0, 1, 1, 10.0, None, None, None),
    }


def test_quality_checks_pass(graph):
    from clickmart.plans.checks import quality_report

    models = {n: getattr(graph, n) for n in [
        "events_flat", "event_items", "transactions", "transaction_items", "session_funnel",
        "daily_performance", "funnel_performance", "product_performance"]}
    report = quality_report(models).collect()
    assert len(report) == 53
    failing = [(r.table_name, r.check_name, r.column_name) for r in report if r.failures]
    # u4's page view has no session id; it lacks nothing the checks require.
    assert failing == []


def test_repeated_requested_parameter_fails_the_job(spark):
    from pyspark.errors import PySparkException
    from py4j.protocol import Py4JJavaError

    row = dict(ROWS[0])
    row["event_params"] = [
        {"key": "ga_session_id", "value": {"int_value": 1}},
        {"key": "ga_session_id", "value": {"int_value": 2}},
    ]
    raw = spark.createDataFrame([row], WEB_EVENT)
    with pytest.raises((PySparkException, Py4JJavaError)):
        ModelGraph(spark, raw=raw, start=None, end=None).events_flat.collect()


def test_repeated_other_parameter_and_wrong_slot_are_tolerated(spark):
    row = dict(ROWS[0])
    row["event_params"] = [
        {"key": "engaged_session_event", "value": {"int_value": 1}},
        {"key": "engaged_session_event", "value": {"int_value": 1}},
        {"key": "ga_session_id", "value": {"string_value": "1"}},
        {"key": "page_title", "value": {"string_value": "Mugs"}},
    ]
    raw = spark.createDataFrame([row], WEB_EVENT)
    got = ModelGraph(spark, raw=raw, start=None, end=None).events_flat.collect()[0]
    assert got.ga_session_id is None
    assert got.page_title == "Mugs"


def test_sessions_take_sales_by_key_text(spark):
    """Pairs writing the same key text share its sales, as a join on the key would."""
    from clickmart.plans.funnel import session_funnel

    t0 = dt.datetime(2024, 12, 1, 10, 0)
    least = -(2**63)
    # Made-up sessions: ("a-", 5) and ("a", -5) both write "a--5"; the others are plain.
    pairs = [("a-", 5), ("a", -5), ("b", 7), ("b", 0), ("c-", 0), ("c", least)]
    events = spark.createDataFrame(
        [("20241201", t0, "page_view", u, s, None, None, None, None) for u, s in pairs],
        "event_date string, event_timestamp timestamp, event_name string, user_pseudo_id string, "
        "ga_session_id long, traffic_source string, traffic_medium string, device_category string, country string",
    )
    tx_rows = [("a", -5, 10.0), ("a-", 5, 1.0), ("b", 7, 2.5), ("c", least, 4.0), ("x", 1, 9.0)]
    tx = spark.createDataFrame(
        [(u, s, t0 + dt.timedelta(minutes=i), r) for i, (u, s, r) in enumerate(tx_rows)],
        "user_pseudo_id string, ga_session_id long, transaction_timestamp timestamp, purchase_revenue double",
    )
    rows = session_funnel(events, tx).select("user_pseudo_id", "ga_session_id", "transactions", "purchase_revenue")
    got = {(r.user_pseudo_id, r.ga_session_id): (r.transactions, r.purchase_revenue) for r in rows.collect()}

    def key(u, s):
        return f"{u}-{s}"

    want = {}
    for u, s in pairs:
        matched = [r for tu, ts, r in tx_rows if key(tu, ts) == key(u, s)]
        want[(u, s)] = (len(matched), float(sum(matched)))
    assert got == want
    assert got[("a-", 5)] == got[("a", -5)] == (2, 11.0)
