"""Jobs that build and publish the eight reporting models and the usage report.

Each job takes a Spark session and the folder holding the raw tables
(``web_events.parquet``, ``query_jobs.parquet``, ...), builds its model over
the default range of shards, publishes it, and returns it as a DataFrame.
Staging and intermediate models are exposed as views; the three marts are
stored as Parquet tables under the session's warehouse directory, replacing
their previous contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickmart.jobs.models import ModelGraph, query_jobs
from clickmart.plans import usage
from clickmart.sources.io import DEFAULT_END, DEFAULT_START, publish_view
from clickmart.sources.tables import publish_table


def events_flat(
    spark: SparkSession, data_dir: str, start: str | None = DEFAULT_START, end: str | None = DEFAULT_END
) -> DataFrame:
    """Flat event table: one row of 29 columns per raw event of the range."""
    return publish_view(ModelGraph(spark, data_dir, start, end).events_flat, "events_flat")


def event_items(
    spark: SparkSession, data_dir: str, start: str | None = DEFAULT_START, end: str | None = DEFAULT_END
) -> DataFrame:
    """One row per item of every raw event in the range, with its position."""
    return publish_view(ModelGraph(spark, data_dir, start, end).event_items, "event_items")


def transactions(
    spark: SparkSession, data_dir: str, start: str | None = DEFAULT_START, end: str | None = DEFAULT_END
) -> DataFrame:
    """Deduplicated transactions: the earliest valid purchase event of each raw id."""
    return publish_view(ModelGraph(spark, data_dir, start, end).transactions, "transactions")


def transaction_items(
    spark: SparkSession, data_dir: str, start: str | None = DEFAULT_START, end: str | None = DEFAULT_END
) -> DataFrame:
    """Purchase line items of each transaction's canonical event."""
    return publish_view(ModelGraph(spark, data_dir, start, end).transaction_items, "transaction_items")


def session_funnel(
    spark: SparkSession, data_dir: str, start: str | None = DEFAULT_START, end: str | None = DEFAULT_END
) -> DataFrame:
    """Per-session stage times, funnel flags and sales."""
    return publish_view(ModelGraph(spark, data_dir, start, end).session_funnel, "session_funnel")


def daily_performance(
    spark: SparkSession, data_dir: str, start: str | None = DEFAULT_START, end: str | None = DEFAULT_END
) -> DataFrame:
    """Stored table of daily traffic and sales per acquisition segment."""
    return publish_table(
        ModelGraph(spark, data_dir, start, end).daily_performance,
        "daily_performance",
        partition_by="event_date",
        file_per_partition=True,
    )


def funnel_performance(
    spark: SparkSession, data_dir: str, start: str | None = DEFAULT_START, end: str | None = DEFAULT_END
) -> DataFrame:
    """Stored table of funnel counts per session date and segment."""
    return publish_table(ModelGraph(spark, data_dir, start, end).funnel_performance, "funnel_performance")


def product_performance(
    spark: SparkSession, data_dir: str, start: str | None = DEFAULT_START, end: str | None = DEFAULT_END
) -> DataFrame:
    """Stored table of daily product activity, sales and per-view ratios."""
    return publish_table(ModelGraph(spark, data_dir, start, end).product_performance, "product_performance")


def query_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily and cumulative scan volume of counted query jobs, newest day first."""
    return usage.query_usage(query_jobs(spark, data_dir))
