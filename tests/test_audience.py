"""Audience reports agree with plain Python over the rows of the models they read."""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from clickmart.jobs import analytics
from clickmart.jobs.models import ModelGraph
from clickmart.plans import audience
from clickmart.plans.commerce import SEGMENT
from tests.compare import normalize_rows


@pytest.fixture(scope="module")
def models(spark, data_root):
    g = ModelGraph(spark, f"{data_root}/odd")
    return g.events_flat.collect(), g.transactions.collect()


def test_active_users(spark):
    start = date(2025, 1, 1)
    rng = np.random.default_rng(2)
    days = [(f"u{u}", start + timedelta(int(d))) for u in range(60) for d in rng.integers(0, 70, rng.integers(1, 9))]
    days = [(u, d) for u, d in days if d != date(2025, 2, 3)]
    rows = [(u, d.strftime("%Y%m%d")) for u, d in days] * 2 + [(None, "20250320"), ("u1", "20251301"), ("u2", ""), ("u3", "soon")]
    got = audience.active_users(spark.createDataFrame(rows, "user_pseudo_id string, event_date string")).collect()
    first = {u: min(d for v, d in days if v == u) for u, _ in days}
    assert [r.activity_date for r in got] == [min(first.values()) + timedelta(k) for k in range(len(got))]
    assert got[-1].activity_date == date(2025, 3, 20)
    for r in got:
        counts = [len({u for u, d in days if timedelta(0) <= r.activity_date - d < timedelta(n)}) for n in (1, 7, 28)]
        assert [r.users_1d, r.users_7d, r.users_28d] == counts
        assert r.new_users == sum(d == r.activity_date for d in first.values())
        assert r.stickiness == (counts[0] / counts[2] if counts[2] else None)


def test_audience_rollups(spark, data_root, models):
    events, sales = models
    groups = defaultdict(lambda: [set(), set(), set(), 0, 0.0])

    def keys(row, day):
        for kind, period in (("day", day), ("month", day[:6]), ("all", "all")):
            for n in range(len(SEGMENT) + 1):
                for subset in itertools.combinations(SEGMENT, n):
                    yield (kind, period, ",".join(subset), *(row[c] if c in subset else None for c in SEGMENT))

    for e in events:
        for key in keys(e, e.event_date):
            groups[key][0].add(e.user_pseudo_id)
            groups[key][1].add((e.user_pseudo_id, e.ga_session_id))
    for t in sales:
        for key in keys(t, t.transaction_date):
            if key in groups:
                groups[key][2].add(t.user_pseudo_id)
                groups[key][3] += 1
                groups[key][4] += t.purchase_revenue
    want = [(*k, len(u - {None}), sum(None not in x for x in s), len(p - {None}), n, r) for k, (u, s, p, n, r) in groups.items()]
    assert normalize_rows(analytics.audience_rollups(spark, f"{data_root}/odd").collect(), 4) == normalize_rows(want, 4)


def test_repeat_purchase_curve(spark, data_root, models):
    events, sales = models
    end = max(e.event_timestamp for e in events)
    orders = defaultdict(list)
    for t in sales:
        if t.user_pseudo_id is not None:
            orders[t.user_pseudo_id].append(t.transaction_timestamp)
    repeated, left = Counter(), Counter()
    for times in orders.values():
        first, *more = sorted(times)
        (repeated if more else left)[((more or [end])[0] - first) // timedelta(days=1)] += 1
    not_yet, want = 1.0, []
    for day in sorted(repeated.keys() | left.keys()):
        at_risk = sum(n for c in (repeated, left) for d, n in c.items() if d >= day)
        not_yet *= 1 - repeated[day] / at_risk
        want.append((day, at_risk, repeated[day], left[day], 1 - not_yet))
    assert normalize_rows(analytics.repeat_purchase_curve(spark, f"{data_root}/odd").collect()) == normalize_rows(want)


def test_channel_conversion_intervals(spark):
    rng = np.random.default_rng(5)
    users = [(f"u{u}", int(n), int(rng.binomial(n, 0.3))) for u, n in enumerate(rng.integers(1, 6, 300))]
    rows = [("a", None, u, k < bought) for u, n, bought in users for k in range(n)]
    rows += [(None, "b", f"v{k}", k % 20 == 0) for k in range(300)]
    names = "traffic_source string, traffic_medium string, user_pseudo_id string, has_valid_purchase boolean"
    got = {r.traffic_source: r for r in audience.channel_conversion_intervals(spark.createDataFrame(rows, names)).collect()}
    n, bought = (np.array([u[k] for u in users]) for k in (1, 2))
    picks = rng.integers(0, 300, (20_000, 300))
    low, high = np.percentile(bought[picks].sum(axis=1) / n[picks].sum(axis=1), [2.5, 97.5])
    a = got["a"]
    assert (a.sessions, a.users, a.purchase_sessions) == (n.sum(), 300, bought.sum()) and a.conversion_rate == bought.sum() / n.sum()
    assert abs(a.rate_low - low) < 0.05 * (high - low) and abs(a.rate_high - high) < 0.05 * (high - low)
    assert (got[None].purchase_sessions, got[None].rate_low, got[None].rate_high) == (15, None, None)


def test_slot_demand_hourly(spark, data_root):
    hour = timedelta(hours=1)
    table = spark.createDataFrame(
        [
            # Made-up jobs: back to back, over an hour's end, at the same instant, and ones that don't count.
            ("a", datetime(2025, 2, 3, 1, 0), datetime(2025, 2, 3, 1, 30), 3_600_000),
            ("b", datetime(2025, 2, 3, 1, 30), datetime(2025, 2, 3, 3, 0), 5_400_000),
            ("c", datetime(2025, 2, 3, 1, 30), datetime(2025, 2, 3, 1, 45), None),
            ("d", datetime(2025, 2, 3, 5, 0), datetime(2025, 2, 3, 5, 0), 10),
            ("e", None, datetime(2025, 2, 3, 5, 0), 10),
        ],
        "job_id string, start_time timestamp, end_time timestamp, total_slot_ms long",
    ).selectExpr("*", "timestamp'2025-02-03' AS creation_time", "'QUERY' AS job_type", "'DONE' AS state", "'SELECT' AS statement_type")
    from clickmart.plans.usage import slot_demand_hourly

    got = sorted(tuple(r) for r in slot_demand_hourly(table).collect())
    first = datetime(2025, 2, 3, 1)
    assert got == [(first, 1.5, 2.0, 2), (first + hour, 1.0, 1.0, 1)]
    report = analytics.slot_demand_hourly(spark, f"{data_root}/odd").collect()
    hours = sum(r.slot_hours for r in analytics.slot_hours_daily(spark, f"{data_root}/odd").collect())
    assert 0 < sum(r.average_slots for r in report) <= hours * (1 + 1e-9)
    assert all(r.peak_slots >= r.average_slots * (1 - 1e-9) and r.peak_jobs >= 1 for r in report)
