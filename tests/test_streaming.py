"""Streamed tables equal their batch versions whatever the batch split, across restarts.

The odd-rows tables are cut into four files in random order; three are
streamed one file per micro-batch, the job is run again (a restart that must
add nothing), then the fourth file arrives and the job resumes.
"""

from __future__ import annotations

import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from clickmart.plans.events import events_flat
from clickmart.plans.usage import query_usage
from clickmart.streaming import jobs
from tests.compare import normalize_rows

TABLES = ["web_events", "web_events_intraday", "query_jobs"]


@pytest.fixture(scope="module")
def feed(spark, data_root):
    """A data folder whose tables are folders of part files; returns (folder, add_last_part)."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    parts = {}
    for t in TABLES:
        df = spark.read.parquet(f"{data_root}/odd/{t}.parquet").withColumn("_part", F.floor(F.rand(5) * 4))
        parts[t] = df
        for k in (2, 0, 1):
            df.where(F.col("_part") == k).drop("_part").coalesce(1).write.mode("append").parquet(f"{folder}/{t}.parquet")

    def add_last_part():
        for t in TABLES:
            parts[t].where(F.col("_part") == 3).drop("_part").coalesce(1).write.mode("append").parquet(
                f"{folder}/{t}.parquet"
            )

    return folder, add_last_part


def _rows(df, cols=None):
    return normalize_rows([tuple(r) for r in (df.select(*cols) if cols else df).collect()])


def test_sales_reach_the_buckets_of_every_pair_writing_their_key(spark):
    from clickmart.streaming.incremental import key_bucket
    from clickmart.streaming.keyed import transactions_for_user_buckets, user_buckets_of_transactions

    # Made-up transactions: ("a", -5) writes the same session key as ("a-", 5); ("b", 7) is plain.
    tx = spark.createDataFrame(
        [("t1", "a", -5), ("t2", "b", 7), ("t3", None, 3)],
        "transaction_id string, user_pseudo_id string, ga_session_id long",
    )
    bucket = {u: spark.range(1).select(key_bucket(F.lit(u)).alias("b")).first().b for u in ["a", "a-", "b"]}
    assert set(user_buckets_of_transactions(tx)) == {bucket["a"], bucket["a-"], bucket["b"]}
    picked = {r.transaction_id for r in transactions_for_user_buckets(tx, [bucket["a-"]]).collect()}
    assert "t1" in picked
    assert "t3" not in picked
    if bucket["b"] not in (bucket["a-"], bucket["a"]):
        assert "t2" not in picked


def test_streams_read_a_folder_named_by_uri(spark, data_root):
    folder = f"{data_root}/sf0.001"
    assert jobs.stream_events_flat(spark, f"file://{folder}").count() == jobs.stream_events_flat(spark, folder).count() > 0


def test_replayed_batch_finds_every_owner_of_its_sales(spark):
    from clickmart.sources.schemas import WEB_EVENT
    from clickmart.streaming.keyed import TransactionState

    schema = events_flat(spark.createDataFrame([], WEB_EVENT)).schema

    def purchase(user, second):
        # Made-up order: the same id bought by two browser ids.
        known = {
            "event_name": "purchase",
            "transaction_id": "t1",
            "user_pseudo_id": user,
            "ga_session_id": 1,
            "event_timestamp": datetime(2025, 1, 1, 0, 0, second),
            "event_key": f"{user}-{second}",
        }
        return spark.createDataFrame([tuple(known.get(c) for c in schema.names)], schema)

    state = TransactionState(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), schema)
    state.update(purchase("a", 9), 0)
    for _ in range(2):
        found = state.update(purchase("b", 3), 1)
        assert {r.user_pseudo_id for r in found.collect()} == {"a", "b"}
        assert [r.user_pseudo_id for r in state.read().collect()] == ["b"]


def test_streams_without_matching_rows_return_empty_tables(spark, data_root):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    views = spark.read.parquet(f"{data_root}/sf0.001/web_events.parquet").where("event_name = 'scroll'").limit(5)
    views.withColumn("user_pseudo_id", F.lit(None).cast("string")).write.parquet(f"{folder}/web_events.parquet")
    for name in ("stream_transactions", "stream_session_funnel", "stream_funnel_performance", "stream_product_performance"):
        assert getattr(jobs, name)(spark, folder, table="web_events").count() == 0, name
