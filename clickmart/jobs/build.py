"""Whole-project builds, partial refreshes, the live-feed merge and the data checks.

``full_build`` composes every model, publishes it, runs the 53 checks and
reports row counts. ``refresh_daily_performance`` rebuilds a range of dates
from their shards only and swaps just those date partitions of the stored
table. ``merge_intraday`` folds the live feed into a flat event table that is
replaced as a unit, so reruns never duplicate rows.
"""

from __future__ import annotations

from calendar import monthrange
from datetime import datetime, timedelta
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickmart.functions.columns import money
from clickmart.jobs.models import ModelGraph
from clickmart.operators.quality import revenue_reconciliation as reconcile
from clickmart.plans import checks
from clickmart.plans.events import events_flat as flatten
from clickmart.plans.funnel import funnel_invariant_violations as funnel_rules
from clickmart.sources.io import (
    DEFAULT_END,
    DEFAULT_START,
    daily_tables,
    publish_view,
    read_web_events,
    store_daily_tables,
    table_path,
)
from clickmart.sources.tables import publish_table, replace_partitions

VIEW_MODELS = ["events_flat", "event_items", "transactions", "transaction_items", "session_funnel"]
TABLE_MODELS = ["daily_performance", "funnel_performance", "product_performance"]
MODEL_ORDER = VIEW_MODELS + TABLE_MODELS

# Stored tables are partitioned by their date so that a range refresh can replace single days.
TABLE_PARTITIONS = {"daily_performance": "event_date"}

# Daily tables that one task writes side by side; rows of further days are sorted first.
OPEN_DAYS = 400


def store_model(df: DataFrame, name: str) -> DataFrame:
    """Store a mart as a table (the daily table partitioned by date, one file per date)."""
    return publish_table(df, name, partition_by=TABLE_PARTITIONS.get(name), file_per_partition=True)


def lazy_models(
    spark: SparkSession, data_dir: str, start: str | None = DEFAULT_START, end: str | None = DEFAULT_END
) -> dict[str, DataFrame]:
    """The eight models over one data folder, sharing one model graph.

    Because every model that reads transactions reads the same plan of
    them, adaptive execution runs that shuffle once and reuses its output
    wherever a report needs it again.
    """
    g = ModelGraph(spark, data_dir, start, end)
    return {name: getattr(g, name) for name in MODEL_ORDER}


def full_build(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Build, publish and check all eight models; return ``(model_name, row_count)``.

    The transaction table feeds four models and the session funnel feeds the
    funnel table and the checks, so both are persisted for the duration of
    the build (recomputed from lineage if an executor is lost). Check
    failures are stored in the ``quality_report`` table, never raised.
    """
    kwargs = {k: v for k, v in (("start", start), ("end", end)) if v is not None}
    g = ModelGraph(spark, data_dir, **kwargs)
    tx = g.transactions.persist(StorageLevel.MEMORY_AND_DISK)
    g.transactions = tx
    sf = g.session_funnel.persist(StorageLevel.MEMORY_AND_DISK)
    g.session_funnel = sf
    try:
        models = {name: publish_view(getattr(g, name), name) for name in VIEW_MODELS}
        models.update({name: store_model(getattr(g, name), name) for name in TABLE_MODELS})
        publish_table(checks.quality_report(models), "quality_report")
        counts = [(name, models[name].count()) for name in MODEL_ORDER]
    finally:
        sf.unpersist()
        tx.unpersist()
    return spark.createDataFrame(counts, "model_name string, row_count bigint")


def daily_performance_window(
    spark: SparkSession, data_dir: str, start: str = "2024-11-29", end: str = "2024-12-02"
) -> DataFrame:
    """Daily performance rebuilt from a short window of shards only (a cheap pre-check of grains)."""
    return publish_table(ModelGraph(spark, data_dir, start, end).daily_performance, "daily_performance_window")


def refresh_daily_performance(spark: SparkSession, data_dir: str, start: str, end: str) -> DataFrame:
    """Recompute daily performance from shards ``start``..``end`` and replace only those dates.

    Rows the partial rebuild produces for dates before ``start`` (late
    events delivered inside the window) are discarded; stored dates outside the
    range are left as they were, and those inside that get no rows are emptied. Rerunning gives the same table.
    """
    first, last = datetime.fromisoformat(start), datetime.fromisoformat(end)
    dates = [(first + timedelta(days)).strftime("%Y%m%d") for days in range((last - first).days + 1)]
    return replace_partitions(
        ModelGraph(spark, data_dir, start, end).daily_performance,
        "daily_performance",
        TABLE_PARTITIONS["daily_performance"],
        dates,
        file_per_partition=True,
    )


def marts_range_refresh(
    spark: SparkSession, data_dir: str, start: str = "2025-01-01", end: str = "2025-01-31"
) -> DataFrame:
    """Store the full daily performance table, then refresh January from its own shards."""
    store_model(ModelGraph(spark, data_dir).daily_performance, "daily_performance")
    return refresh_daily_performance(spark, data_dir, start, end)


def merged_events(daily_raw: DataFrame, live_raw: DataFrame) -> DataFrame:
    """Flat events of the daily export plus live-feed shards that the export does not yet hold."""
    exported = daily_raw.select("shard_date").distinct()
    live = live_raw.join(exported, "shard_date", "left_anti")
    return flatten(daily_raw, keep=["shard_date"]).unionByName(flatten(live, keep=["shard_date"]))


def merge_intraday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the merged flat event table, one partition per shard.

    A rerun or a restart after a failure replaces the table instead of adding rows.
    """
    daily = read_web_events(spark, table_path(data_dir, "web_events"))
    live = read_web_events(spark, table_path(data_dir, "web_events_intraday"))
    return publish_table(merged_events(daily, live), "events_flat_merged", "shard_date")


def sessions_by_date(events: DataFrame, name: str) -> DataFrame:
    """Sessions, buying sessions, orders and revenue per session date, in columns that begin with ``name``."""
    daily = ModelGraph.over_events(events).session_funnel.groupBy("session_date")
    return daily.agg(
        F.count("*").alias(f"{name}_sessions"),
        F.count_if("has_valid_purchase").alias(f"{name}_purchase_sessions"),
        F.sum("transactions").alias(f"{name}_transactions"),
        F.sum(money("purchase_revenue")).alias(f"{name}_revenue"),
    )


def day_close_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each date's sessions, orders and revenue were by the live feed, and are by the finished export.

    The flat events of the daily export and the live feed are stored by shard.
    Then every shard with a finished export is replaced by it as a whole, live
    rows that the export lacks included; shards that are still live stay. The
    first version of the table remains readable, so both are compared at the
    end. Sessions can span shards, so all dates are compared.
    """
    daily, live, final = (
        read_web_events(spark, table_path(data_dir, f"web_events{suffix}")) for suffix in ("", "_intraday", "_final")
    )
    before = publish_table(flatten(daily.unionByName(live), keep=["shard_date"]), "event_log", "shard_date")
    # One value per day.
    exported = {r.shard_date for r in final.select("shard_date").distinct().collect()}
    exported |= {r.shard_date for r in live.select("shard_date").distinct().join(daily, "shard_date", "left_semi").collect()}
    finished = daily.unionByName(final).where(F.col("shard_date").isin(list(exported)))
    after = replace_partitions(flatten(finished, keep=["shard_date"]), "event_log", "shard_date", sorted(exported))
    # Each log names its own columns, so that one aggregation puts them side by side.
    both = sessions_by_date(before, "live").unionByName(sessions_by_date(after, "final"), allowMissingColumns=True)
    counts = [f"{log}_{c}" for c in ("sessions", "purchase_sessions", "transactions") for log in ("live", "final")]
    revenue = ["live_revenue", "final_revenue"]
    return both.groupBy("session_date").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in counts],
        *[F.coalesce(F.sum(c).cast("double"), F.lit(0.0)).alias(c) for c in revenue],
    )


def quality_report(
    spark: SparkSession, data_dir: str, start: str | None = DEFAULT_START, end: str | None = DEFAULT_END
) -> DataFrame:
    """Failure count of each of the 53 checks over freshly built models."""
    return checks.quality_report(lazy_models(spark, data_dir, start, end))


def not_null_violations(
    spark: SparkSession, data_dir: str, start: str | None = DEFAULT_START, end: str | None = DEFAULT_END
) -> DataFrame:
    """Null counts of the 46 required columns of six models, 0 included."""
    return checks.not_null_violations(lazy_models(spark, data_dir, start, end))


def unique_key_violations(
    spark: SparkSession, data_dir: str, start: str | None = DEFAULT_START, end: str | None = DEFAULT_END
) -> DataFrame:
    """Repeated values of the three columns declared unique, with how many rows hold each."""
    return checks.unique_key_violations(lazy_models(spark, data_dir, start, end))


def daily_grain_violations(
    spark: SparkSession, data_dir: str, start: str | None = DEFAULT_START, end: str | None = DEFAULT_END
) -> DataFrame:
    """Date and segment combinations held by more than one row of the daily table."""
    return checks.daily_grain_violations(ModelGraph(spark, data_dir, start, end).daily_performance)


def funnel_grain_violations(
    spark: SparkSession, data_dir: str, start: str | None = DEFAULT_START, end: str | None = DEFAULT_END
) -> DataFrame:
    """Session date and segment combinations held by more than one row of the funnel table."""
    return checks.funnel_grain_violations(ModelGraph(spark, data_dir, start, end).funnel_performance)


def funnel_invariant_violations(
    spark: SparkSession, data_dir: str, start: str | None = DEFAULT_START, end: str | None = DEFAULT_END
) -> DataFrame:
    """Funnel table rows that break any of the 29 consistency rules between their counts."""
    return funnel_rules(ModelGraph(spark, data_dir, start, end).funnel_performance)


def revenue_reconciliation(
    spark: SparkSession, data_dir: str, start: str | None = DEFAULT_START, end: str | None = DEFAULT_END
) -> DataFrame:
    """Product item revenue against transaction revenue, returned only when they differ by more than 0.1%."""
    g = ModelGraph(spark, data_dir, start, end)
    return reconcile(g.product_performance, g.transactions)


def monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic, orders and product revenue by month, each month built from its own daily tables only.

    The export is first stored as one table per shard. Late events count in the
    month that delivered them.
    """
    # A task keeps the files of all its days open. Otherwise Spark would first sort its nested rows by day, in memory.
    writer = spark.newSession()
    writer.conf.set("spark.sql.maxConcurrentOutputFileWriters", OPEN_DAYS)
    folder = store_daily_tables(read_web_events(writer, table_path(data_dir, "web_events")), "daily_tables")
    months = sorted({(day.year, day.month) for day in daily_tables(spark, folder)})
    parts = []
    for year, month in months:
        last = monthrange(year, month)[1]
        g = ModelGraph(spark, folder, f"{year:04}-{month:02}-01", f"{year:04}-{month:02}-{last}")
        parts += [
            part.withColumn("month", F.lit(f"{year:04}{month:02}"))
            for part in (
                g.events_flat.agg(F.count("*").alias("events"), F.count_distinct("user_pseudo_id").alias("users")),
                g.session_funnel.agg(F.count("*").alias("sessions"), F.count_if("has_valid_purchase").alias("purchase_sessions")),
                g.transactions.agg(F.count("*").alias("transactions"), F.sum(money("purchase_revenue")).alias("revenue")),
                g.product_performance.agg(F.sum(money("item_revenue")).alias("item_revenue")),
            )
        ]
    counts, sums = ["events", "users", "sessions", "purchase_sessions", "transactions"], ["revenue", "item_revenue"]
    empty = spark.createDataFrame([], "month string, " + ", ".join([f"{c} long" for c in counts] + [f"{c} decimal(38,6)" for c in sums]))
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts, empty)
    report = rows.groupBy("month").agg(
        *[F.sum(c).alias(c) for c in counts], *[F.coalesce(F.sum(c).cast("double"), F.lit(0.0)).alias(c) for c in sums]
    )
    # One row per month, so the window's single partition stays small.
    by_month = Window.orderBy("month")
    number = F.substring("month", 1, 4).cast("int") * 12 + F.substring("month", 5, 2).cast("int")
    before = F.when(number - F.lag(number).over(by_month) == 1, F.lag("revenue").over(by_month))
    return report.withColumn("revenue_ratio", F.when(before != 0, F.col("revenue") / before))
