"""Cart alerts equal a plain search through all distinct rows of the feed, whatever the batches."""

from __future__ import annotations

import json
import tempfile
from collections import defaultdict
from datetime import timedelta

from pyspark.sql import functions as F

from clickmart.plans.events import events_flat
from clickmart.sources.io import read_web_events
from clickmart.streaming.alerts import stream_cart_alerts
from tests.compare import normalize_rows


def alerts(raw):
    """Alerts over raw rows, worked out session by session."""
    whole = F.to_json(F.struct(*raw.columns), {"ignoreNullFields": "false"}).alias("whole")
    rows = {r.whole: r for r in events_flat(raw.withColumn("whole", whole), keep=["whole"]).collect()}
    sessions = defaultdict(lambda: ([], []))
    for text, r in rows.items():
        if None not in (r.user_pseudo_id, r.ga_session_id):
            carts, orders = sessions[r.user_pseudo_id, r.ga_session_id]
            if r.event_name == "add_to_cart":
                carts.append((r.event_timestamp, json.loads(text)["items"]))
            elif r.event_name == "purchase" and (r.transaction_id or "").strip().lower() not in ("", "(not set)"):
                orders.append(r.event_timestamp)
    now = max(r.event_timestamp for r in rows.values())
    for session, (carts, orders) in sessions.items():
        last = max((at for at, _ in carts), default=None)
        if last and last + timedelta(minutes=30) <= now and not any(at >= last for at in orders):
            left = [i for at, items in carts if not orders or at > max(orders) for i in items]
            value = sum((i["price"] or 0) * (1 if i["quantity"] is None else i["quantity"]) for i in left)
            yield (*session, last, last + timedelta(minutes=30), len(left), value)


def test_alerts_follow_the_feed(spark, data_root):
    for source in ("odd", "sf0.01"):
        folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        path = f"{folder}/web_events_intraday.parquet"
        raw = read_web_events(spark, f"{data_root}/{source}/web_events_intraday.parquet")
        # Rows in random order, and a tenth of them delivered again in the last file.
        parts = [raw.where(F.pmod(F.xxhash64("event_timestamp", "user_pseudo_id"), F.lit(3)) == k) for k in range(3)]
        parts[2] = parts[2].unionByName(parts[0].where(F.pmod("event_timestamp", F.lit(10)) == 0))
        for k in (0, 1):
            parts[k].coalesce(1).write.mode("append").parquet(path)
        for last in (False, True):
            if last:
                parts[2].coalesce(1).write.mode("append").parquet(path)
            want = normalize_rows(alerts(read_web_events(spark, path)), 4)
            assert want
            for _ in range(2):
                assert normalize_rows(stream_cart_alerts(spark, folder, max_files=1).collect(), 4) == want


def test_orders_withdraw_and_additions_postpone(spark, data_root):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = f"{folder}/web_events_intraday.parquet"
    raw = read_web_events(spark, f"{data_root}/sf0.01/web_events.parquet").where(
        "event_name = 'add_to_cart' AND user_pseudo_id IS NOT NULL AND exists(event_params, p -> p.key = 'ga_session_id')"
    )
    cart = spark.createDataFrame(raw.limit(1).collect(), raw.schema)

    def deliver(name, minute):
        # Made-up moments and order id.
        event = cart.withColumn("event_name", F.lit(name)).withColumn("event_timestamp", F.lit(minute * 60_000_000))
        event = event.withColumn("ecommerce", F.col("ecommerce").withField("transaction_id", F.lit("t1")))
        event.write.mode("append").parquet(path)
        return [r.minute for r in stream_cart_alerts(spark, folder).selectExpr("unix_seconds(alert_at) div 60 AS minute").collect()]

    assert deliver("add_to_cart", 10) == []
    assert deliver("page_view", 39) == []
    assert deliver("page_view", 40) == [40]
    assert deliver("add_to_cart", 20) == []
    assert deliver("page_view", 55) == [50]
    assert deliver("purchase", 15) == [50]
    assert deliver("purchase", 20) == []
