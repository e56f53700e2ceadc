"""Reports without one exact answer: approximation bounds, a direct PageRank solve, held-out accuracy, properties."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from clickmart.functions.columns import seconds_between, strip_query_string
from clickmart.jobs import analytics
from clickmart.jobs.models import ModelGraph


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def graph(spark, data_dir):
    return ModelGraph(spark, data_dir)


def _quantile_ok(values, v, q, slack=0.01):
    values = np.asarray(values, dtype=float)
    below = np.mean(values < v)
    at_or_below = np.mean(values <= v)
    return below <= q + slack and at_or_below >= q - slack


def test_approx_daily_users_within_bounds(spark, data_dir, graph):
    est = {(r.event_date, r.traffic_source): r.users_estimate for r in analytics.approx_daily_users(spark, data_dir).collect()}
    exact = {
        (r.event_date, r.traffic_source): r.n
        for r in graph.events_flat.groupBy("event_date", "traffic_source")
        .agg(F.count_distinct("user_pseudo_id").alias("n"))
        .collect()
    }
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert abs(est[k] - n) <= max(2, 0.05 * n), k


def test_approx_session_duration_quantiles_within_bounds(spark, data_dir, graph):
    got = {r.session_date: r for r in analytics.approx_session_duration_quantiles(spark, data_dir).collect()}
    durations = {}
    for r in graph.session_funnel.select(
        "session_date", seconds_between("session_ended_at", "session_started_at").alias("d")
    ).collect():
        durations.setdefault(r.session_date, []).append(r.d)
    assert set(got) == set(durations)
    for day, values in durations.items():
        row = got[day]
        assert row.sessions == len(values)
        for q, v in [(0.5, row.p50_seconds), (0.9, row.p90_seconds), (0.99, row.p99_seconds)]:
            assert _quantile_ok(values, v, q), (day, q)


def test_approx_top_pages_bounds(spark, data_dir, graph):
    views = graph.events_flat.where(
        (F.col("event_name") == "page_view") & F.col("page_location").isNotNull()
    ).select(strip_query_string("page_location").alias("page"))
    exact = {r.page: r["count"] for r in views.groupBy("page").count().collect()}
    n = sum(exact.values())
    got = {r.page: r.views_estimate for r in analytics.approx_top_pages(spark, data_dir).collect()}
    for page, c in exact.items():
        if c >= 0.01 * n:
            assert page in got
        if c < 0.005 * n:
            assert page not in got
    for page, est in got.items():
        assert abs(est - exact[page]) <= 0.001 * n


def test_page_rank_solves_the_linear_system(spark, data_dir):
    ranks = {r.page: r.rank for r in analytics.page_rank(spark, data_dir).collect()}
    moves = analytics.page_transitions(spark, data_dir).collect()
    pages = sorted({m.from_page for m in moves} | {m.to_page for m in moves})
    assert set(ranks) == set(pages)
    idx = {p: i for i, p in enumerate(pages)}
    n = len(pages)
    w = np.zeros((n, n))
    for m in moves:
        w[idx[m.from_page], idx[m.to_page]] += m.transitions
    out = w.sum(axis=1)
    m = np.zeros((n, n))
    for i in range(n):
        m[:, i] = w[i] / out[i] if out[i] > 0 else 1.0 / n
    want = np.linalg.solve(np.eye(n) - 0.85 * m, np.full(n, 0.15 / n))
    got = np.array([ranks[p] for p in pages])
    assert abs(got.sum() - 1.0) < 1e-8
    assert np.max(np.abs(got - want)) < 1e-8


def test_purchase_propensity_ranks_held_out_sessions(spark, data_dir, graph):
    scores = analytics.purchase_propensity(spark, data_dir)
    labels = graph.session_funnel.select("session_key", F.col("has_valid_purchase").cast("double").alias("label"), "session_date")
    later = labels.where(F.col("session_date") >= "20250101")
    joined = scores.join(later, "session_key")
    assert joined.count() == later.count() == scores.count()
    assert scores.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(joined)
    assert auc >= 0.70


def test_customer_segments_cover_every_buyer_once(spark, data_dir, graph):
    seg = analytics.customer_segments(spark, data_dir)
    buyers = graph.transactions.where(F.col("user_pseudo_id").isNotNull()).select("user_pseudo_id").distinct()
    assert seg.count() == buyers.count() == seg.select("user_pseudo_id").distinct().count()
    assert seg.where(~F.col("r_score").between(1, 5) | ~F.col("f_score").between(1, 5) | ~F.col("m_score").between(1, 5)).count() == 0
    # Recency scores fall as recency grows.
    rows = seg.select("recency_days", "r_score").collect()
    assert all(a.r_score >= b.r_score for a in rows for b in rows if a.recency_days < b.recency_days)


def test_daily_revenue_anomalies_cover_every_day(spark, data_dir, graph):
    out = analytics.daily_revenue_anomalies(spark, data_dir)
    daily = graph.transactions.groupBy("transaction_date").agg(F.sum("purchase_revenue").alias("r")).collect()
    got = {str(r.event_date).replace("-", ""): r for r in out.collect()}
    for d in daily:
        assert abs(got[d.transaction_date].revenue - d.r) < 1e-6
    first_week = sorted(got)[:7]
    assert not any(got[d].is_anomaly for d in first_week)


def test_revenue_forecast_follows_the_data(spark, data_dir, graph):
    out = analytics.revenue_forecast(spark, data_dir).orderBy("forecast_date").collect()
    assert len(out) == 14
    last = graph.transactions.agg(F.max("transaction_date")).first()[0]
    assert str(out[0].forecast_date).replace("-", "") > last
    assert all(r.lower_revenue <= r.forecast_revenue <= r.upper_revenue for r in out)


def test_markov_attribution_shares_all_conversions(spark, data_dir, graph):
    out = analytics.markov_channel_attribution(spark, data_dir).collect()
    conversions = graph.session_funnel.where("has_valid_purchase").count()
    assert abs(sum(r.attributed_conversions for r in out) - conversions) < 1e-6
    assert all(0 <= r.removal_effect <= 1 for r in out)


def _brute_force_recommendations(touched_rows, n=10):
    from collections import defaultdict
    from itertools import combinations

    sessions, mine = defaultdict(set), defaultdict(set)
    for user, session, product in touched_rows:
        if session is not None:
            sessions[session].add(product)
        mine[user].add(product)
    co = defaultdict(int)
    for basket in sessions.values():
        for a, b in combinations(sorted(basket), 2):
            co[(a, b)] += 1
            co[(b, a)] += 1
    neighbours = defaultdict(dict)
    for (a, b), k in co.items():
        neighbours[a][b] = k
    out = {}
    for user, products in mine.items():
        score = defaultdict(int)
        for p in products:
            for c, k in neighbours[p].items():
                if c not in products:
                    score[c] += k
        ranked = sorted(score.items(), key=lambda kv: (-kv[1], kv[0]))[:n]
        for i, (c, k) in enumerate(ranked, 1):
            out[(user, i)] = (c, k)
    return out


def test_only_candidates_that_can_reach_the_top_are_looked_up(spark):
    from clickmart.plans.modeling import possible_candidates

    # Made-up lists: every product has one strong neighbour in common with the others and one of its own.
    products = [f"p{k}" for k in range(40)]
    mine = spark.createDataFrame([("u", p) for p in products], "user_pseudo_id string, product string")
    rows = [row for p in products for row in ((p, "common", 9, 1), (p, f"own {p}", 1, 2))]
    listed = spark.createDataFrame(rows, "product string, candidate string, together long, _nr int")
    got = possible_candidates(mine, listed, neighbours=2, n=1).collect()
    assert [tuple(r) for r in got] == [("u", "common", 360, 360)]


def _removal_effects_by_resolving(states, counts):
    """Each channel's removal effect by rebuilding the chain without it and solving again."""
    from clickmart.plans.modeling import CONVERSION, NULL, START

    def conversion(removed):
        idx = {s: i for i, s in enumerate(states)}
        q = np.zeros((len(states), len(states)))
        r = np.zeros(len(states))
        out = np.zeros(len(states))
        for (src, dst), n in counts.items():
            out[idx[src]] += n
            if src == removed:
                continue
            if dst == CONVERSION:
                r[idx[src]] += n
            elif dst not in (NULL, removed):
                q[idx[src], idx[dst]] += n
        out[out == 0] = 1.0
        p = np.linalg.solve(np.eye(len(states)) - q / out[:, None], r / out)
        return p[idx[START]]

    base = conversion(None)
    return base, {c: 1.0 - conversion(c) / base for c in states if c != START}


def test_removal_effects_match_resolving_without_each_channel(spark, data_dir, graph):
    from clickmart.plans.modeling import CONVERSION, NULL, START, journey_steps, removal_effects

    # A small made-up chain with loops, a channel that only leads to null and one never left.
    made_up = {
        (START, "a"): 5, (START, "b"): 3, ("a", "b"): 2, ("b", "a"): 1, ("a", CONVERSION): 2,
        ("b", CONVERSION): 1, ("a", NULL): 1, ("b", "c"): 2, ("c", NULL): 2, (START, "d"): 1, ("d", "d"): 1,
        ("d", CONVERSION): 1,
    }
    steps = journey_steps(graph.session_funnel).collect()
    real = {(r.src, r.dst): r.n for r in steps}
    for counts in (made_up, real):
        channels = sorted({s for s, _ in counts if s != START} | {d for _, d in counts if d not in (CONVERSION, NULL)})
        states = [START, *channels]
        base, effects = removal_effects(states, counts)
        want_base, want = _removal_effects_by_resolving(states, counts)
        assert base == pytest.approx(want_base, rel=1e-9)
        assert set(effects) == set(want)
        for c in want:
            assert effects[c] == pytest.approx(want[c], rel=1e-7, abs=1e-9)


def _daily_series(graph):
    import datetime as dt
    from decimal import Decimal

    rows = graph.transactions.select("transaction_date", "purchase_revenue").collect()
    revenue, orders = {}, {}
    for r in rows:
        day = dt.date(int(r.transaction_date[:4]), int(r.transaction_date[4:6]), int(r.transaction_date[6:]))
        revenue[day] = revenue.get(day, Decimal(0)) + Decimal(repr(r.purchase_revenue))
        orders[day] = orders.get(day, 0) + 1
    first, last = min(revenue), max(revenue)
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    return days, [float(revenue.get(d, 0)) for d in days], [orders.get(d, 0) for d in days]


def test_daily_revenue_anomalies_match_a_direct_computation(spark, data_dir, graph):
    import statistics

    days, revenue, orders = _daily_series(graph)
    got = {r.event_date: r for r in analytics.daily_revenue_anomalies(spark, data_dir).collect()}
    assert sorted(got) == days

    def z(values, i):
        prior = values[max(0, i - 28) : i]
        if len(prior) < 2:
            return None
        sd = statistics.stdev(prior)
        return None if sd == 0 else (values[i] - statistics.fmean(prior)) / sd

    for i, d in enumerate(days):
        rz, tz = z(revenue, i), z(orders, i)
        n = min(i, 28)
        want = n >= 7 and ((rz is not None and abs(rz) > 3) or (tz is not None and abs(tz) > 3))
        assert got[d].is_anomaly == want
        if rz is None:
            assert got[d].revenue_z is None
        else:
            assert got[d].revenue_z == pytest.approx(rz, rel=1e-6, abs=1e-9)


def test_revenue_forecast_matches_least_squares(spark, data_dir, graph):
    import datetime as dt

    days, revenue, _ = _daily_series(graph)

    def row(d):
        dow = (d.isoweekday() % 7) + 1  # 1 = Sunday, as Spark numbers days
        return [1.0, float((d - days[0]).days)] + [1.0 if dow == k else 0.0 for k in range(2, 8)]

    x = np.array([row(d) for d in days])
    beta, *_ = np.linalg.lstsq(x, np.array(revenue), rcond=None)
    sigma = float(np.sqrt(np.mean((x @ beta - np.array(revenue)) ** 2)))
    out = analytics.revenue_forecast(spark, data_dir).orderBy("forecast_date").collect()
    for i, r in enumerate(out, 1):
        d = days[-1] + dt.timedelta(days=i)
        assert r.forecast_date == d
        want = float(np.array(row(d)) @ beta)
        assert r.forecast_revenue == pytest.approx(want, rel=1e-6, abs=1e-6)
        assert r.upper_revenue - r.forecast_revenue == pytest.approx(1.96 * sigma, rel=1e-6, abs=1e-6)


def test_attribution_by_rounds_equals_the_matrix(spark):
    from clickmart.plans.modeling import CONVERSION, NULL, START, removal_effects, removal_effects_by_rounds

    counts = {
        (START, "a"): 6, (START, "b"): 3, (START, "d"): 1, ("a", "b"): 2, ("a", "a"): 1, ("a", CONVERSION): 2, ("a", NULL): 6,
        ("b", "a"): 1, ("b", "c"): 2, ("b", NULL): 5, ("c", CONVERSION): 3, ("c", "b"): 1, ("d", NULL): 1,
    }
    steps = spark.createDataFrame([(*k, n) for k, n in counts.items()], "src string, dst string, n long")
    want = removal_effects([START, "a", "b", "c", "d"], counts)[1]
    got = {r.channel: r.removal_effect for r in removal_effects_by_rounds(steps).collect()}
    assert got.keys() == want.keys() and all(abs(got[c] - want[c]) < 1e-7 for c in want)
    lost = steps.where(f"dst != '{CONVERSION}'")
    assert set(removal_effects_by_rounds(lost).toPandas()["removal_effect"]) == {0.0}
