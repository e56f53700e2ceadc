"""Stored tables that can be replaced while they are being read.

Every write goes to a new folder ``version=...`` of the table, and a DataFrame
reads the folders that were current when it was made. So a job that publishes a
table again, wholly or some partitions of it, never takes files away from an
earlier reader. Spark marks a finished write with a file ``_SUCCESS``; a version
without one doesn't count, so a write that stops halfway changes nothing.

Old versions are kept. Delete them by the retention rules of your storage, once
nobody reads them any more.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickmart.sources.io import warehouse_root


def new_version(spark: SparkSession, name: str, whole: bool) -> str:
    """A folder for the next version; names sort by time and tell whether it holds the whole table or some partitions."""
    return f"{warehouse_root(spark)}/{name}/version={time.time_ns():020}-{'whole' if whole else 'part'}-{uuid.uuid4().hex[:8]}"


def current_folders(spark: SparkSession, name: str) -> list[str]:
    """The folders that make up a table now: the latest one of every partition, back to the last whole version."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    root = path(f"{warehouse_root(spark)}/{name}")
    system = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found: dict[str, str] = {}
    versions = [v.getPath().getName() for v in system.listStatus(root)] if system.exists(root) else []
    for version in sorted((v for v in versions if v.startswith("version=")), reverse=True):
        inside = {f.getPath().getName(): f.getPath().toString() for f in system.listStatus(path(root, version))}
        if "_SUCCESS" not in inside:
            continue
        partitions = {k: v for k, v in inside.items() if "=" in k}
        found = {**(partitions or {"": path(root, version).toString()}), **found}
        if "-whole-" in version:
            break
    return [found[k] for k in sorted(found)]


def read_table(spark: SparkSession, name: str, schema: StructType) -> DataFrame:
    """The rows that a stored table holds now; empty if it was never written."""
    folders = current_folders(spark, name)
    if not folders:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).option("basePath", f"{warehouse_root(spark)}/{name}").parquet(*folders)
    return rows.select(*schema.names)


def publish_table(df: DataFrame, name: str, partition_by: str | None = None, file_per_partition: bool = False) -> DataFrame:
    """Store a model as Parquet in place of all rows the table held, expose it by name and return the stored rows.

    ``file_per_partition`` gathers each partition's rows in one task before
    writing, one file per partition instead of one per task and partition; use
    it for aggregated tables whose partitions are small.
    """
    spark = df.sparkSession
    rows = df.repartition(partition_by) if partition_by and file_per_partition else df
    writer = rows.write.partitionBy(partition_by) if partition_by else rows.write
    writer.parquet(new_version(spark, name, whole=True))
    return exposed(spark, name, df.schema)


def replace_partitions(
    df: DataFrame, name: str, partition_by: str, values: list[str], file_per_partition: bool = False
) -> DataFrame:
    """Replace the partitions ``values`` of a stored table by the rows of ``df``; the other partitions stay as they are.

    Other rows of ``df`` are left out, and a partition without rows becomes
    empty. Doing it again leaves the same table.
    """
    spark = df.sparkSession
    folder = new_version(spark, name, whole=False)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    system = path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for value in values:
        system.mkdirs(path(folder, f"{partition_by}={value}"))
    rows = df.where(F.col(partition_by).isin(values))
    rows = rows.repartition(partition_by) if file_per_partition else rows
    rows.write.mode("append").partitionBy(partition_by).parquet(folder)
    return exposed(spark, name, df.schema)


def exposed(spark: SparkSession, name: str, schema: StructType) -> DataFrame:
    """The stored rows, also as a view of the table's name."""
    stored = read_table(spark, name, schema)
    stored.createOrReplaceTempView(name)
    return stored
