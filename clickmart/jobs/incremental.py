"""Reporting models that are updated with each daily export instead of being rebuilt.

An export is read once. What later loads may need from it is stored: counts and
times per visit, and the items of product events. Each load then renews the
partitions of the five models that its export touches, earlier dates included
where late events or replaced orders change them.

Exports that wait together are loaded in one pass. A partition is stored once for
every load that touches it, with the rows that it holds after that load. So the
jobs don't grow in number with the exports, and their work is that of loading
these one after another.

Rows go to new folders, and a load counts from the moment its log row is
written, which lists the folders of all tables. So a pass that stops halfway
changes nothing and is simply done again, and all models change together.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickmart.functions.columns import first_non_null, money, parse_yyyymmdd, zero_if_null
from clickmart.jobs.models import ModelGraph
from clickmart.plans.commerce import SEGMENT, TRANSACTION_COLUMNS, canonical_purchases, transactions_of
from clickmart.plans.events import events_flat
from clickmart.plans.funnel import STAGES, funnel_performance, identified_events, sessions_with_sales
from clickmart.plans.reports import (
    DAILY_KEY,
    PRODUCT_EVENTS,
    PRODUCT_ITEM_FIELDS,
    kept_item_name,
    product_performance,
    traffic_of_parts,
    traffic_with_sales,
)
from clickmart.sources.io import DEFAULT_END, DEFAULT_START, is_folder, read_web_events, table_path
from clickmart.sources.schemas import WEB_EVENT
from clickmart.streaming.incremental import stream_locations

MODELS = ["transactions", "session_funnel", "daily_performance", "funnel_performance", "product_performance"]
SESSION = ["user_pseudo_id", "ga_session_id"]
STAGE_TIMES = [(name, time) for name, time, *_ in STAGES[:-1]]
LOG = """last_shard string, events long, new_sessions long, reopened_sessions long, new_transactions long,
    replaced_transactions long, revenue double"""
# Sessions are kept by the day in their id, a start time in seconds. Ids of another kind only spread more widely.
DAY_SECONDS, SESSION_PARTS, NO_SESSION = 86_400, 4096, "none"
# The load of all rows that were stored earlier; it sorts before any other.
EARLIER = ""


class Tables:
    """The folders that hold the current rows of each table, by partition, and those written since by load."""

    def __init__(self, spark: SparkSession, root: str, folders: dict[str, dict[str, list[str]]]):
        self.spark, self.root, self.folders = spark, root, folders
        self.written: dict[tuple[str, str], dict[str, str]] = {}
        self.replaced: dict[str, set[tuple[str, str]]] = {}

    def rows(self, table: str, schema: StructType, parts: set[str] | None = None) -> DataFrame:
        """Stored rows of a table, or of some of its partitions."""
        held = self.folders.get(table, {})
        folders = [f for part in sorted(held) if parts is None or part in parts for f in held[part]]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def add(self, table: str, rows: DataFrame, part: Column, replaced: set[tuple[str, str]] | None = None) -> DataFrame:
        """Store the rows of each ``load`` by partition, beside those held or in place of ``replaced`` (load, partition)."""
        folder = f"{self.root}/{table}/{uuid.uuid4().hex}"
        placed = rows.withColumn("part", part).hint("rebalance", "load", "part")
        placed.write.partitionBy("load", "part").parquet(folder)
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        system = path(folder).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        for status in system.globStatus(path(folder, "load=*/part=*")):
            found = status.getPath()
            load, name = found.getParent().getName().removeprefix("load="), found.getName().removeprefix("part=")
            self.written.setdefault((load, table), {})[name] = found.toString()
        self.replaced[table] = replaced or set()
        return self.spark.read.schema(rows.schema).parquet(folder).select(*rows.columns)

    def finish(self, load: str) -> None:
        """Make the folders of a load current."""
        for table, replaced in self.replaced.items():
            gone = {part for at, part in replaced if at == load}
            held = {part: old for part, old in self.folders.get(table, {}).items() if part not in gone}
            new = self.written.get((load, table), {})
            self.folders[table] = held | {part: [*held.get(part, []), f] for part, f in new.items()}


def session_part(session_id: Column | str = "ga_session_id") -> Column:
    """Partition of a session; both pairs that can write one session key share it."""
    session_id = F.col(session_id) if isinstance(session_id, str) else session_id
    day = F.pmod(F.floor(F.abs(session_id / DAY_SECONDS)), F.lit(SESSION_PARTS))
    return F.coalesce(day.cast("string"), F.lit(NO_SESSION))


def visits(events: DataFrame) -> DataFrame:
    """Counts and times per load, date, segment, user and session, from which traffic and sessions can be put together."""
    at = F.col("event_timestamp")
    return events.groupBy("load", *DAILY_KEY, *SESSION).agg(
        F.count("*").alias("events"),
        F.count_if(F.col("event_name") == "purchase").alias("purchases"),
        F.min(at).alias("started_at"),
        F.max(at).alias("ended_at"),
        *[F.min(F.when(F.col("event_name") == name, at)).alias(time) for name, time in STAGE_TIMES],
    )


def sessions_of(visits: DataFrame) -> DataFrame:
    """Sessions as they are after each load, rolled up from their visits."""
    return identified_events(visits).groupBy("load", *SESSION).agg(
        F.min("event_date").alias("session_date"),
        F.min("started_at").alias("session_started_at"),
        F.max("ended_at").alias("session_ended_at"),
        *[first_non_null(c, "started_at").alias(c) for c in SEGMENT],
        *[F.min(time).alias(time) for _, time in STAGE_TIMES],
    )


def at_once(*steps: Callable[[], Any]) -> list[Any]:
    """Results of steps that don't need each other, so that their small jobs share the cluster."""
    with ThreadPoolExecutor(len(steps)) as pool:
        return [started.result() for started in [pool.submit(step) for step in steps]]


def since_load(new: DataFrame, stored: DataFrame) -> DataFrame:
    """New and stored rows, each with the load ``since`` which it counts; none of them is ever replaced."""
    both = new.withColumnRenamed("load", "since").unionByName(stored.withColumn("since", F.lit(EARLIER)))
    return both.withColumn("until", F.lit(None).cast("string"))


def after_loads(rows: DataFrame, part: Column, touched: set[tuple[str, str]]) -> DataFrame:
    """The rows of every ``touched`` (load, partition) as they stand after that load.

    Rows count from the load ``since`` to the one before ``until``.
    """
    # One pair for each load and date that it touches.
    pairs = rows.sparkSession.createDataFrame(sorted(touched), "load string, _part string")
    placed = rows.withColumn("_part", part).join(F.broadcast(pairs), "_part")
    return placed.where("since <= load AND (until IS NULL OR load < until)").drop("_part", "since", "until")


def order_versions(events: DataFrame, stored: DataFrame) -> DataFrame:
    """Every order from the load that brought it, and again from each load whose earlier purchase event replaces it.

    ``t`` is its purchase event from then on and ``old`` the one before.
    """
    found = canonical_purchases(events, ["load"]).unionByName(stored.select("transaction_id", "t", F.lit(EARLIER).alias("load")))
    by_load = Window.partitionBy("transaction_id").orderBy("load")
    best = found.withColumn("t", F.min("t").over(by_load)).withColumn("old", F.lag("t").over(by_load))
    changes = best.where("old IS NULL OR t < old").withColumn("until", F.lead("load").over(by_load))
    return changes.withColumnRenamed("load", "since")


def load_exports(events: DataFrame, loads: list[str], tables: Tables) -> list[dict[str, Any]]:
    """Bring all models up to date with the events of each ``load``; returns what each of them changed."""
    order_schema = transactions_of(canonical_purchases(events), "t").schema
    orders = order_versions(events, tables.rows("transactions", order_schema)).persist(StorageLevel.MEMORY_AND_DISK)
    changed = orders.where(F.col("since") > EARLIER)
    sales = transactions_of(orders, "t", "since", "until")
    seen = visits(events)
    items = events.where(F.col("event_name").isin(PRODUCT_EVENTS)).select(
        "load", parse_yyyymmdd("event_date").alias("event_date"), "event_key", "event_name", F.inline("items")
    )
    items = items.where(kept_item_name())
    day, visit_schema = F.col("event_date").cast("string"), seen.drop("load").schema

    def order_changes() -> dict[str, dict[str, Any]]:
        t, old = F.col("t"), F.col("old")
        same_event = t["event_timestamp"].eqNullSafe(old["event_timestamp"]) & t["event_key"].eqNullSafe(old["event_key"])

        def revenue(event: Column) -> Column:
            return F.coalesce(F.sum(F.when(event.isNotNull(), money(zero_if_null(event["purchase_revenue"])))), F.lit(0))

        # Dates and days of sessions: a bounded number of values.
        found = orders.groupBy("since").agg(
            F.count_if(old.isNull()).alias("new_transactions"),
            F.count_if(old.isNotNull() & ~same_event).alias("replaced_transactions"),
            (revenue(t) - revenue(old)).alias("revenue"),
            F.array_union(F.collect_set(t["event_date"]), F.collect_set(old["event_date"])).alias("dates"),
            F.array_union(*[F.collect_set(F.when(v.isNotNull(), session_part(v["ga_session_id"]))) for v in (t, old)]).alias("parts"),
        )
        return {r.since: r.asDict() for r in found.collect()}

    def add_visits() -> tuple[DataFrame, list[Any]]:
        new = tables.add("visits", seen, session_part())
        return new, new.groupBy("load", "event_date", session_part().alias("part")).agg(F.sum("events").alias("events")).collect()

    def add_items() -> DataFrame:
        # Bought items lie apart, so that those of a changed order are found without reading the others.
        kind = F.when(F.col("event_name") == "purchase", F.lit("bought")).otherwise(F.lit("shown"))
        return tables.add("items", items, F.concat_ws(" ", day, kind))

    def update_orders() -> None:
        tables.add("transactions", after_loads(sales, F.col("transaction_date"), order_dates), F.col("transaction_date"), order_dates)

    def update_sessions() -> dict[str, Any]:
        touched = {(r.load, r.part) for r in counts} | {(k, part) for k, r in by_load.items() for part in r["parts"]}
        touched = {(k, part) for k, part in touched if part != NO_SESSION}
        parts = {part for _, part in touched}
        held = since_load(new_visits, tables.rows("visits", visit_schema, parts))
        rolled = sessions_of(after_loads(held, session_part(), touched))
        funnel = sessions_with_sales(rolled, after_loads(sales, session_part(), touched), by=["load"])
        new = tables.add("session_funnel", funnel, session_part(), touched)

        # A partition's sessions count until the next load that touches it.
        turns = defaultdict(lambda: [EARLIER])
        for k, part in sorted(touched):
            turns[part].append(k)
        ends = [(part, *pair) for part, at in turns.items() for pair in zip(at, at[1:])]
        ends = tables.spark.createDataFrame(ends, "_part string, since string, until string")
        before = tables.rows("session_funnel", funnel.drop("load").schema)
        versions = since_load(new, before).drop("until").withColumn("_part", session_part())
        versions = versions.join(F.broadcast(ends), ["_part", "since"], "left").drop("_part")
        # One pair for each load and date.
        dates = versions.select("session_date", F.explode(F.array("since", "until")).alias("load")).where(F.col("load") > EARLIER)
        dates = {(r.load, r.session_date) for r in dates.distinct().collect()}
        affected = after_loads(versions, F.col("session_date"), dates)
        tables.add("funnel_performance", funnel_performance(affected, ["load"]), F.col("session_date"), dates)

        loads_of = identified_events(held).groupBy(*SESSION).agg(F.min("since").alias("first"), F.collect_set("since").alias("loads"))
        each = loads_of.select("first", F.explode("loads").alias("load")).groupBy("load")
        is_new = F.col("load") == F.col("first")
        return {r.load: r for r in each.agg(F.count_if(is_new).alias("new"), F.count_if(~is_new).alias("reopened")).collect()}

    def update_days() -> None:
        dates = order_dates | {(r.load, r.event_date) for r in counts}
        held = since_load(new_visits, tables.rows("visits", visit_schema))
        traffic = traffic_of_parts(after_loads(held, F.col("event_date"), dates), ["load"])
        of_dates = after_loads(sales, F.col("transaction_date"), dates).drop("t")
        tables.add("daily_performance", traffic_with_sales(traffic, of_dates, ["load"]), F.col("event_date"), dates)

    def update_products() -> None:
        schema = items.drop("load").schema
        keys = changed.select(F.col("since").alias("load"), F.explode(F.array("t.event_key", "old.event_key")).alias("event_key"))
        held = tables.folders.get("items", {})
        is_bought = F.col("event_name") == "purchase"
        bought = since_load(new_items.where(is_bought), tables.rows("items", schema, {p for p in held if p.endswith("bought")}))
        sold = bought.join(keys, "event_key").where("since <= load").select("load", day.alias("day"))
        dates = {(r.load, r.day) for r in new_items.select("load", day.alias("day")).union(sold).distinct().collect()}
        days = {d for _, d in dates}
        affected = after_loads(since_load(new_items, tables.rows("items", schema, {p for p in held if p.split()[0] in days})), day, dates)
        wanted = affected.where(is_bought).select("load", F.col("event_key").alias("purchase_event_key")).distinct()
        of_items = sales.join(wanted, "purchase_event_key").where("since <= load AND (until IS NULL OR load < until)")
        tables.add("product_performance", product_performance(affected, of_items, ["load"]), day, dates)

    try:
        by_load, (new_visits, counts), new_items = at_once(order_changes, add_visits, add_items)
        revenue = by_load.pop(EARLIER, {"revenue": 0})["revenue"]
        order_dates = {(k, date) for k, r in by_load.items() for date in r["dates"]}
        sessions, *_ = at_once(update_sessions, update_orders, update_days, update_products)
    finally:
        orders.unpersist()
    log = []
    for load in loads:
        order, session = by_load.get(load), sessions.get(load)
        revenue += order["revenue"] if order else 0
        tables.finish(load)
        log.append({
            "last_shard": load,
            "events": sum(r.events for r in counts if r.load == load),
            "new_sessions": session.new if session else 0,
            "reopened_sessions": session.reopened if session else 0,
            "new_transactions": order["new_transactions"] if order else 0,
            "replaced_transactions": order["replaced_transactions"] if order else 0,
            "revenue": float(revenue),
            "folders": json.dumps(tables.folders),
        })
    return log


def _state(spark: SparkSession, data_dir: str, after: str | None = None) -> tuple[str, DataFrame, Tables]:
    """Where the models of a data folder lie, the log of loads, and the tables after the last of them or the one named ``after``."""
    root, _ = stream_locations(spark, "incremental_build", table_path(data_dir, "web_events"))
    schema = f"{LOG}, folders string"
    log = spark.read.schema(schema).parquet(f"{root}/loads") if is_folder(spark, f"{root}/loads") else spark.createDataFrame([], schema)
    last = log.where(F.col("last_shard") == after if after else F.lit(True)).orderBy(F.desc("last_shard")).first()
    return root, log, Tables(spark, root, json.loads(last.folders) if last else {})


def stored_models(spark: SparkSession, data_dir: str, after: str | None = None) -> dict[str, DataFrame]:
    """The five models as the last finished load left them, or the one whose last shard is ``after``."""
    _, _, tables = _state(spark, data_dir, after)
    empty = ModelGraph(spark, raw=spark.createDataFrame([], WEB_EVENT))
    return {name: tables.rows(name, getattr(empty, name).schema) for name in MODELS}


def incremental_build(
    spark: SparkSession,
    data_dir: str,
    start: str | None = DEFAULT_START,
    end: str | None = DEFAULT_END,
    daily_from: str = "20250101",
) -> DataFrame:
    """Load every export not loaded yet, in order, and return the log of all loads.

    Shards before ``daily_from`` make up one load, and each later one is a load
    of its own. Shards up to the last loaded one are left alone.
    """
    raw = read_web_events(spark, table_path(data_dir, "web_events"), start, end)
    root, log, tables = _state(spark, data_dir)
    done = log.agg(F.max("last_shard")).first()[0] or EARLIER
    # One value per day.
    shards = sorted(r[0] for r in raw.select("shard_date").distinct().collect() if r[0] > done)
    history = [s for s in shards if s < daily_from]
    loads = history[-1:] + [s for s in shards if s >= daily_from]
    if loads:
        load = F.when(F.col("shard_date") < daily_from, F.lit(loads[0])).otherwise(F.col("shard_date"))
        items = F.arrays_zip(*[F.col(f"items.{f}").alias(f) for f in PRODUCT_ITEM_FIELDS])
        exports = raw.where(F.col("shard_date") > done).withColumn("load", load).withColumn("items", items)
        events = events_flat(exports, keep=["load", "items"])
        carried = [c for c in TRANSACTION_COLUMNS if c in events.columns]
        events = events.select("load", "event_date", "event_timestamp", "event_name", "event_key", *carried, "items")
        events = events.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rows = load_exports(events, loads, tables)
        finally:
            events.unpersist()
        spark.createDataFrame(rows, f"{LOG}, folders string").coalesce(1).write.mode("append").parquet(f"{root}/loads")
    return _state(spark, data_dir)[1].drop("folders")
