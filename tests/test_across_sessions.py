"""Funnels over several sessions and sales by product list agree with plain searches through all events."""

from __future__ import annotations

from collections import defaultdict

import numpy as np

from clickmart.jobs import analytics
from clickmart.jobs.models import ModelGraph
from clickmart.operators.sequence import HOUR_MICROS
from clickmart.plans.across_sessions import STEPS, WEEK_MICROS, funnel_depth
from tests.compare import normalize_rows


def deepest(steps):
    """Last step that any view leads to, by the earliest next step each time."""
    best = 0
    for start in {at for step, at in steps if step == 1}:
        at, depth = start, 1
        while later := [t for step, t in steps if step == depth + 1 and at <= t <= start + WEEK_MICROS]:
            at, depth = min(later), depth + 1
        best = max(best, depth)
    return best


def test_funnel_depth(spark):
    rng = np.random.default_rng(4)
    rows = [
        (user, int(rng.integers(1, 7)), int(rng.integers(0, 40)) * HOUR_MICROS * (1, 12)[user % 2] // 2)
        for user in range(400)
        for _ in range(rng.integers(1, 25))
    ]
    rows += [(-1, 1, 0), (-1, 2, WEEK_MICROS), (-2, 1, 0), (-2, 2, WEEK_MICROS + 1), (-3, 2, 5)]
    own = defaultdict(list)
    for user, *step in rows:
        own[user].append(step)
    want = {user: deepest(steps) for user, steps in own.items()}
    assert set(want.values()) == set(range(7))
    assert (want[-1], want[-2], want[-3]) == (2, 1, 0)
    assert dict(funnel_depth(spark.createDataFrame(rows, "user long, step int, at long"), ["user"]).collect()) == want


def micros(moment):
    return round(moment.timestamp() * 1e6)


def test_user_funnel(spark, data_root):
    for folder in ("odd", "sf0.001"):
        g = ModelGraph(spark, f"{data_root}/{folder}")
        everything, sessions, channels = defaultdict(list), defaultdict(list), defaultdict(dict)
        events = sorted(g.events_flat.where("user_pseudo_id IS NOT NULL").collect(), key=lambda e: e.event_timestamp)
        found = [(e, STEPS.index(e.event_name) + 1, e.event_timestamp) for e in events if e.event_name in STEPS[:-1]]
        found += [(t, 6, t.transaction_timestamp) for t in g.transactions.collect()]
        for row, step, at in found:
            everything[row.user_pseudo_id].append((step, micros(at)))
            if row.ga_session_id is not None:
                sessions[row.user_pseudo_id, row.ga_session_id].append((step, micros(at)))
        for e in events:
            for c in ("traffic_source", "traffic_medium"):
                if e[c] is not None:
                    first = channels[e.user_pseudo_id].setdefault(c, (e.event_timestamp, e[c]))
                    channels[e.user_pseudo_id][c] = min(first, (e.event_timestamp, e[c]))
        single = defaultdict(int)
        for (user, _), steps in sessions.items():
            single[user] = max(single[user], deepest(steps))
        counts = defaultdict(lambda: np.zeros((6, 2), int))
        for user, steps in everything.items():
            if user is not None and (depth := deepest(steps)):
                channel = tuple(channels[user].get(c, (None, None))[1] for c in ("traffic_source", "traffic_medium"))
                counts[channel][:depth, 0] += 1
                counts[channel][: single[user], 1] += 1
        want = [
            (*channel, k + 1, STEPS[k], int(users), int(ones), float(users / table[0, 0]))
            for channel, table in counts.items()
            for k, (users, ones) in enumerate(table)
        ]
        assert want
        assert normalize_rows(analytics.user_funnel(spark, f"{data_root}/{folder}").collect()) == normalize_rows(want)


def fold(name):
    return " ".join(name.split()).lower() if name and name.strip() and name != "(not set)" else None


def test_item_list_revenue(spark, data_root):
    for folder in ("odd", "sf0.01"):
        g = ModelGraph(spark, f"{data_root}/{folder}")
        lists, clicks = defaultdict(lambda: [0, set(), 0, 0.0]), defaultdict(list)
        for i in g.event_items.where("event_name = 'select_item'").collect():
            if i.item_list_name not in (None, "(not set)"):
                lists[i.item_list_name][0] += 1
                clicks[i.user_pseudo_id, fold(i.item_name)].append((i.event_timestamp, i.item_list_name))
        buyers = {t.transaction_id: t.user_pseudo_id for t in g.transactions.collect()}
        for sale in g.transaction_items.collect():
            key = (buyers[sale.transaction_id], fold(sale.item_name))
            before = [c for c in clicks[key] if c[0] <= sale.transaction_timestamp] if None not in key else []
            last = max((at for at, _ in before), default=None)
            row = lists[min((name for at, name in before if at == last), default=None)]
            row[1].add(sale.transaction_id)
            row[2] += sale.quantity or 0
            row[3] += sale.item_revenue or 0
        want = [(name, n, len(orders), units, value, value / n if n else None) for name, (n, orders, units, value) in lists.items()]
        assert sum(bool(orders) for _, _, orders, *_ in want) > 1 or folder == "odd"
        assert normalize_rows(analytics.item_list_revenue(spark, f"{data_root}/{folder}").collect(), 4) == normalize_rows(want, 4)
