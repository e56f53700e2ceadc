"""The model graph over one data folder.

``ModelGraph`` wires the raw scans to the eight models so that each job
builds only what it needs and shares sub-plans (the transaction table feeds
four models). Nothing runs until an action is called on a model.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from clickmart.plans import commerce, events, funnel, reports
from clickmart.sources.io import (
    DEFAULT_END,
    DEFAULT_START,
    daily_tables,
    read_daily_tables,
    read_query_jobs,
    read_web_events,
    table_path,
)


class ModelGraph:
    """Lazily built models over the ``web_events`` export of ``data_dir``.

    ``start`` and ``end`` select shards by ``shard_date`` (inclusive ISO
    dates); ``None`` reads every shard. A folder that holds tables named
    ``events_YYYYMMDD`` is read by these. ``raw`` replaces the scan with a
    DataFrame of raw rows (for example a live feed).
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str | None = None,
        start: str | None = DEFAULT_START,
        end: str | None = DEFAULT_END,
        raw: DataFrame | None = None,
        table: str = "web_events",
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.start = start
        self.end = end
        self._raw = raw
        self.table = table

    @classmethod
    def over_events(cls, events: DataFrame) -> ModelGraph:
        """The models that read flat events only, over events that are stored already."""
        graph = cls(events.sparkSession)
        graph.events_flat = events
        return graph

    @cached_property
    def raw(self) -> DataFrame:
        if self._raw is not None:
            return self._raw
        if self.table == "web_events" and daily_tables(self.spark, self.data_dir):
            return read_daily_tables(self.spark, self.data_dir, self.start, self.end)
        return read_web_events(self.spark, table_path(self.data_dir, self.table), self.start, self.end)

    @cached_property
    def events_flat(self) -> DataFrame:
        return events.events_flat(self.raw)

    @cached_property
    def event_items(self) -> DataFrame:
        return events.event_items(self.raw)

    @cached_property
    def product_items(self) -> DataFrame:
        """Event items with only the fields the product reports read."""
        return events.event_items(self.raw, reports.PRODUCT_ITEM_FIELDS)

    @cached_property
    def transactions(self) -> DataFrame:
        return commerce.transactions(self.events_flat)

    @cached_property
    def transaction_items(self) -> DataFrame:
        line_items = events.event_items(self.raw, events.LINE_ITEM_FIELDS)
        return commerce.transaction_items(self.transactions, line_items)

    @cached_property
    def session_funnel(self) -> DataFrame:
        return funnel.session_funnel(self.events_flat, self.transactions)

    @cached_property
    def daily_performance(self) -> DataFrame:
        return reports.daily_performance(self.events_flat, self.transactions)

    @cached_property
    def funnel_performance(self) -> DataFrame:
        return funnel.funnel_performance(self.session_funnel)

    @cached_property
    def product_performance(self) -> DataFrame:
        return reports.product_performance(self.product_items, self.transactions)


def query_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_query_jobs(spark, table_path(data_dir, "query_jobs"))
