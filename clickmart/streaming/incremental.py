"""Structured Streaming jobs that keep the flat tables and reports current.

Append-only outputs (flat events, items, the deduplicated live feed) use
the file sink, whose commit log makes each micro-batch land exactly once
across restarts.

Reports whose rows change as data arrives use ``foreachBatch`` with a
land-then-recompute scheme:

1. the micro-batch's prepared rows are written to a landing table,
   partitioned by the report's key partition and by batch id, with dynamic
   partition overwrite, so a replayed batch rewrites its own folders
   instead of adding rows;
2. only the key partitions the batch touched (dates, or hash buckets of a
   key) are recomputed from the landing table, with partition pruning;
3. those partitions of the report are replaced with dynamic partition
   overwrite.

Exact distinct counts and earliest-row deduplication, which streaming
aggregations do not support, therefore stay exact whatever the arrival
order or batch sizes, and the work per batch grows with the partitions it
touches rather than with the whole history.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from clickmart.sources.io import checkpoint_root, is_folder, warehouse_root

# Number of hash buckets used to partition keyed state (transactions, sessions).
KEY_BUCKETS = 64


def read_table_stream(spark: SparkSession, path: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """A Parquet table as a stream with a declared schema; ``path`` is a folder or a single file."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if path.endswith(".parquet") and not is_folder(spark, path):
        folder, name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def stream_locations(spark: SparkSession, name: str, source: str) -> tuple[str, str]:
    """``(output folder, checkpoint folder)`` of a streaming job over ``source``.

    Locations are keyed by the source, so restarting a job on the same input
    resumes its checkpoint, while another input gets its own state.
    """
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    return f"{warehouse_root(spark)}/{name}/{tag}", f"{checkpoint_root(spark)}/{name}/{tag}"


def append_stream(stream: DataFrame, output: str, checkpoint: str, partition_by: list[str] | None = None) -> None:
    """Write an append-only stream to Parquet, processing everything available, then stop."""
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.trigger(availableNow=True).start(output).awaitTermination()


def foreach_batch_stream(
    stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None]
) -> None:
    """Run ``handler(batch, batch_id)`` for each micro-batch of everything available, then stop."""
    (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def land_batch(batch: DataFrame, batch_id: int, landing: str, partition_col: str) -> None:
    """Write a micro-batch under ``landing/<partition>=<v>/batch_id=<id>``; a replay overwrites the same folders."""
    (
        batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col, "batch_id")
        .parquet(landing)
    )


def touched_partitions(batch: DataFrame, partition_col: str) -> list:
    """Distinct partition values of a batch (dates or hash buckets: a bounded list)."""
    return [r[0] for r in batch.select(partition_col).distinct().collect()]


def read_landed(
    spark: SparkSession, landing: str, schema: StructType, partition_col: str, values: list, before: int | None = None
) -> DataFrame:
    """Landed rows of the given partitions, and of batches ``before`` one, if given (pruned at the folder level)."""
    full = StructType(list(schema.fields)).add("batch_id", LongType())
    rows = spark.read.schema(full).parquet(landing).where(F.col(partition_col).isin(values))
    return (rows if before is None else rows.where(F.col("batch_id") < before)).drop("batch_id")


def read_state(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A table that a stream maintains; empty with the declared schema while no batch has written it."""
    return spark.read.schema(schema).parquet(path) if is_folder(spark, path) else spark.createDataFrame([], schema)


def replace_report_partitions(df: DataFrame, output: str, partition_col: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(output)
    )


def with_int_column(schema: StructType, name: str) -> StructType:
    return StructType(list(schema.fields)).add(name, IntegerType())


def key_bucket(*cols: str | F.Column) -> F.Column:
    """Stable hash bucket of a key, used to partition keyed state."""
    parts = [F.col(c) if isinstance(c, str) else c for c in cols]
    return F.pmod(F.xxhash64(*parts), F.lit(KEY_BUCKETS)).cast("int")
