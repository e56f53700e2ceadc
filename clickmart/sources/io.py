"""Reading the raw exports and publishing models as views.

``read_web_events`` accepts either one Parquet file or a folder of daily
shards (``shard_date=YYYYMMDD/``). The inclusive date range is applied to the
shard column, which Spark turns into partition pruning on a partitioned
folder and into a pushed Parquet row-group filter on a flat file.
``read_daily_tables`` reads an export kept as one table per day.
"""

from __future__ import annotations

import re
import uuid
from contextlib import suppress
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.functions.columns import date_suffix
from clickmart.sources.schemas import QUERY_JOB, WEB_EVENT

DEFAULT_START = "2024-11-01"
DEFAULT_END = "2025-01-31"


def read_web_events(
    spark: SparkSession, path: str, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Raw nested events of the shards from ``start`` to ``end`` (ISO dates, inclusive)."""
    df = spark.read.schema(WEB_EVENT).parquet(path)
    return restrict_shards(df, start, end)


def daily_tables(spark: SparkSession, folder: str) -> dict[date, str]:
    """Paths of the tables ``events_YYYYMMDD`` in a folder, by date; other names are left out."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    system = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = {}
    for status in system.listStatus(place) if is_folder(spark, folder) else []:
        name = status.getPath().getName()
        if re.fullmatch(r"events_\d{8}", name):
            with suppress(ValueError):
                found[datetime.strptime(name[-8:], "%Y%m%d").date()] = status.getPath().toString()
    return found


def read_daily_tables(spark: SparkSession, folder: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Raw events of the tables ``events_YYYYMMDD`` from ``start`` to ``end`` (ISO dates, inclusive); no other is opened."""
    paths = [p for d, p in daily_tables(spark, folder).items() if (start or "") <= d.isoformat() <= (end or "9999")]
    return spark.read.schema(WEB_EVENT).parquet(*paths) if paths else spark.createDataFrame([], WEB_EVENT)


def store_daily_tables(raw: DataFrame, name: str) -> str:
    """Store raw events as one table ``events_YYYYMMDD`` per shard, in a new folder under the warehouse; returns the folder."""
    spark = raw.sparkSession
    folder = f"{warehouse_root(spark)}/{name}/{uuid.uuid4().hex}"
    table = F.concat(F.lit("events_"), F.col("shard_date"))
    raw.where("shard_date IS NOT NULL").withColumn("table", table).write.partitionBy("table").parquet(folder)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    system = path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for status in system.listStatus(path(folder)):
        written = status.getPath().getName()
        if written.startswith("table="):
            system.rename(status.getPath(), path(folder, written.removeprefix("table=")))
    return folder


def restrict_shards(df: DataFrame, start: str | None, end: str | None) -> DataFrame:
    if start is not None:
        df = df.where(F.col("shard_date") >= F.lit(date_suffix(start)))
    if end is not None:
        df = df.where(F.col("shard_date") <= F.lit(date_suffix(end)))
    return df


def read_query_jobs(spark: SparkSession, path: str) -> DataFrame:
    """The warehouse job log, one row per job."""
    return spark.read.schema(QUERY_JOB).parquet(path)


def table_path(data_dir: str, name: str) -> str:
    """Location of a named input table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder of the file system it names, which need not be the driver's own disk."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(system.exists(place) and system.getFileStatus(place).isDirectory())


def warehouse_root(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for streaming checkpoints and lineage cuts.

    Uses the cluster's ``spark.checkpoint.dir`` (or the session's streaming
    checkpoint location); only when neither is set does it fall back to a
    folder under the warehouse directory.
    """
    for key in ("spark.checkpoint.dir", "spark.sql.streaming.checkpointLocation"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    value = spark.sparkContext.getCheckpointDir()
    if value:
        return value.rstrip("/")
    return warehouse_root(spark) + "/_checkpoints"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Use the cluster's checkpoint directory; only when none is set, point it at the shared checkpoint root."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(spark) + "/lineage")


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a model by name without storing rows."""
    df.createOrReplaceTempView(name)
    return df
