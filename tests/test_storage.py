"""Stored tables: layout and replacement."""

from __future__ import annotations

import tempfile
import uuid
from collections import Counter

from pyspark.sql import functions as F

from clickmart.jobs import build, core
from clickmart.sources.tables import new_version, publish_table, read_table, replace_partitions


def _files_per_date(stored):
    return Counter(file.rsplit("/", 2)[1] for file in stored.inputFiles())


def test_daily_table_holds_one_file_per_date(spark, data_root):
    stored = core.daily_performance(spark, f"{data_root}/sf0.01")
    dates = {r.event_date for r in stored.select("event_date").distinct().collect()}
    assert _files_per_date(stored) == {f"event_date={d}": 1 for d in dates}


def test_tables_keep_their_rows_for_earlier_readers(spark, data_root):
    refreshed = build.marts_range_refresh(spark, f"{data_root}/sf0.001")
    before = Counter(refreshed.collect())
    assert core.daily_performance(spark, f"{data_root}/odd").count() != 0
    assert Counter(refreshed.collect()) == before


def test_unfinished_writes_do_not_count(spark):
    table = f"unfinished_{uuid.uuid4().hex}"
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "day string, n int")
    assert read_table(spark, table, rows.schema).count() == 0
    publish_table(rows, table, "day")
    rows.where("n = 1").write.parquet(new_version(spark, table, whole=True) + "/day=c")
    found = replace_partitions(rows.withColumn("n", F.col("n") + 5), table, "day", ["b"])
    assert sorted(found.collect()) == [("a", 1), ("b", 7)]
    assert sorted(replace_partitions(rows.limit(0), table, "day", ["a"]).collect()) == [("b", 7)]
    assert publish_table(rows.limit(0), table, "day").count() == 0


def test_range_refresh_empties_dates_its_shards_hold_no_rows_for(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.001/web_events.parquet").where("event_date = '20241220'").limit(30)
    moved = [("20250105", "20241231"), ("20250110", "20250110"), ("20241215", "20241215")]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for event_date, shard in moved:
        part = rows.withColumn("event_date", F.lit(event_date)).withColumn("shard_date", F.lit(shard))
        part.write.mode("append").parquet(f"{folder}/web_events.parquet")
    assert {r.event_date for r in core.daily_performance(spark, folder).collect()} == {d for d, _ in moved}
    for _ in range(2):
        assert {r.event_date for r in build.marts_range_refresh(spark, folder).collect()} == {"20250110", "20241215"}


def test_range_refresh_keeps_one_file_per_date_and_is_repeatable(spark, data_root):
    data = f"{data_root}/sf0.01"
    first = Counter(map(tuple, build.marts_range_refresh(spark, data).collect()))
    again = Counter(map(tuple, build.marts_range_refresh(spark, data).collect()))
    assert first == again
    assert set(_files_per_date(spark.table("daily_performance")).values()) == {1}
