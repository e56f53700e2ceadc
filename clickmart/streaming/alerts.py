"""Alerts on carts that their visitors left without an order, from the live feed."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.functions.columns import money, params_map
from clickmart.plans.audits import row_fingerprint
from clickmart.plans.commerce import valid_transaction_id
from clickmart.sources.io import table_path
from clickmart.sources.schemas import WEB_EVENT
from clickmart.streaming.incremental import (
    foreach_batch_stream,
    land_batch,
    read_landed,
    read_state,
    read_table_stream,
    replace_report_partitions,
    stream_locations,
    touched_partitions,
)

SESSION = ["user_pseudo_id", "ga_session_id"]
WAIT = "INTERVAL 30 MINUTES"
# Sessions of one hour share a partition, since their ids are start times in seconds. Other ids only spread more widely.
PARTITIONS, HOUR_SECONDS = 1024, 3600


def cart_events(raw: DataFrame) -> DataFrame:
    """Cart additions and valid orders of identified sessions, each distinct row once, with the items' number and value."""
    cost = F.aggregate(
        "items",
        money(F.lit(0)),
        lambda total, i: money(total + money(F.coalesce(i["price"], F.lit(0.0))) * F.coalesce(i["quantity"], F.lit(1))),
    )
    order = (F.col("event_name") == "purchase") & valid_transaction_id("ecommerce.transaction_id")
    rows = raw.where((F.col("event_name") == "add_to_cart") | order).select(
        "user_pseudo_id",
        params_map(["ga_session_id"])["ga_session_id"]["int_value"].alias("ga_session_id"),
        (F.col("event_name") == "purchase").alias("is_order"),
        F.timestamp_micros("event_timestamp").alias("at"),
        F.coalesce(F.size("items"), F.lit(0)).alias("items"),
        F.coalesce(cost, money(F.lit(0))).alias("value"),
        row_fingerprint(raw.columns).alias("row"),
    )
    hour = F.pmod(F.floor(F.col("ga_session_id") / HOUR_SECONDS), F.lit(PARTITIONS)).cast("int")
    return rows.where("user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL").withColumn("part", hour).distinct()


def session_carts(rows: DataFrame) -> DataFrame:
    """One row per session with a cart: its last addition, its last order, and what was added since that order."""
    orders = rows.where("is_order").groupBy("part", *SESSION).agg(F.max("at").alias("last_order_at"))
    carts = rows.where("NOT is_order").distinct().join(orders, ["part", *SESSION], "left")
    is_open = F.col("last_order_at").isNull() | (F.col("at") > F.col("last_order_at"))
    return carts.groupBy("part", *SESSION).agg(
        F.max("at").alias("last_cart_at"),
        F.max("last_order_at").alias("last_order_at"),
        F.sum(F.when(is_open, F.col("items"))).alias("cart_items"),
        F.sum(F.when(is_open, F.col("value"))).cast("double").alias("cart_value"),
    )


def stream_cart_alerts(
    spark: SparkSession, data_dir: str, table: str = "web_events_intraday", max_files: int | None = None
) -> DataFrame:
    """Sessions whose last cart addition is 30 minutes old in event time, and that no order has followed.

    A batch stores its cart additions and orders and renews the carts of
    sessions from the same hours. The feed's latest event time is the clock: any
    event moves it on, so a cart becomes an alert without another event of its
    session. A further addition postpones the alert and an order withdraws it,
    however late it arrives. A replayed batch writes the same rows again.
    """
    src = table_path(data_dir, table)
    out, ck = stream_locations(spark, "stream_cart_alerts", src)
    landing, carts, clock = f"{out}/landing", f"{out}/carts", f"{out}/clock"
    landed_schema = cart_events(spark.createDataFrame([], WEB_EVENT)).schema

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = cart_events(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            land_batch(rows, batch_id, landing, "part")
            parts = touched_partitions(rows, "part")
        finally:
            rows.unpersist()
        if parts:
            landed = read_landed(spark, landing, landed_schema, "part", parts)
            replace_report_partitions(session_carts(landed), carts, "part")
        latest = batch.agg(F.timestamp_micros(F.max("event_timestamp")).alias("now"))
        latest.write.mode("overwrite").parquet(f"{clock}/batch_id={batch_id}")

    foreach_batch_stream(read_table_stream(spark, src, WEB_EVENT, max_files), ck, handle)
    state = read_state(spark, carts, session_carts(spark.createDataFrame([], landed_schema)).schema)
    now = read_state(spark, clock, spark.createDataFrame([], "now timestamp").schema).agg(F.max("now").alias("now"))
    waiting = state.where("last_order_at IS NULL OR last_order_at < last_cart_at")
    alerts = waiting.withColumn("alert_at", F.col("last_cart_at") + F.expr(WAIT))
    due = alerts.join(F.broadcast(now), F.col("alert_at") <= F.col("now"))
    return due.select(*SESSION, "last_cart_at", "alert_at", "cart_items", "cart_value")
