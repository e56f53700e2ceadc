"""Daily and product reports, and the checks over all models, agree with plain Python over the rows of the models below."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from clickmart.jobs import analytics, core
from clickmart.jobs.models import ModelGraph
from tests.compare import normalize_rows


def exact(value) -> Decimal:
    return Decimal(repr(value or 0))


def product_rows(items, sales):
    """Product performance of the rows of ``event_items`` and ``transactions``."""
    order_of = {t.purchase_event_key: t.transaction_id for t in sales if t.purchase_event_key is not None}
    counted = {"view_item": 0, "add_to_cart": 1, "begin_checkout": 2}
    groups = defaultdict(list)
    for i in items:
        name = (i.item_name or "").strip()
        usable = name and i.item_name != "(not set)"
        if usable and (i.event_name in counted or i.event_name == "purchase" and i.event_key in order_of):
            groups[i.event_date, re.sub("[ \\t\\n\\r\\f]+", " ", name).lower()].append(i)
    for (day, product), own in groups.items():
        events = [{i.event_key for i in own if i.event_name == n} - {None} for n in counted]
        views, carts, checkouts = map(len, events)
        bought = [i for i in own if i.event_name == "purchase"]
        orders = len({order_of[i.event_key] for i in bought})
        revenue = sum((exact(i.item_revenue) for i in bought), Decimal()).quantize(Decimal("0.01"), ROUND_HALF_UP)
        ratios = [float(x) / views if views else None for x in (carts, orders, revenue)]
        ids = len({i.item_id for i in own} - {None})
        top_name = max((i.item_name for i in own), key=str.encode)
        units = sum(i.quantity or 0 for i in bought)
        yield (f"{day}|{product}", day, product, top_name, ids, views, carts, checkouts, orders, units, float(revenue), *ratios)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_product_performance(spark, folder):
    g = ModelGraph(spark, folder)
    want = list(product_rows(g.event_items.collect(), g.transactions.collect()))
    assert normalize_rows(core.product_performance(spark, folder).collect()) == normalize_rows(want)
    by_day = defaultdict(list)
    for _, day, product, *rest in want:
        if rest[7] > 0:
            by_day[day].append((-rest[7], -rest[6], product))
    best = [(d, n, p, -r, -u) for d, rows in by_day.items() for n, (r, u, p) in enumerate(sorted(rows)[:10], 1)]
    assert normalize_rows(analytics.top_products_daily(spark, folder).collect()) == normalize_rows(best)
