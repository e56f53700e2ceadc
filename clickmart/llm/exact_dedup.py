"""Exact deduplication with streaming state that never expires.

A stream of key rows feeds one piece of state per content digest, kept on disk
by RocksDB: how many documents share the digest, the stable id of the one that
stays, and the locator of its content. State without expiry lets a later run
recognise documents that arrived long ago.

A digest is only a hint. Documents that hit one are fetched and grouped by their
full text, so two texts that merely share a digest stay apart.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.llm.batches import documents, stored, without
from clickmart.sources.io import checkpoint_root

# State goes to disk. Preallocated log files would take 4 MB for each of many small stores.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LARGEST_GROUPS = 1000


def normalised(text: Column) -> Column:
    """The text that decides equality: null read as empty, A to Z in lower case, nothing else changed."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def digest_state(spark: SparkSession, keys_folder: str, home: str) -> DataFrame:
    """Run the stream over key rows ``(doc_id, digest, locator)`` to its end and return ``(digest, group_size, keep)``.

    The stream's checkpoint and the states it emits live in ``home``. Run again
    with the same ``home`` after more key files have arrived, it goes on from
    its state. Micro-batches write to a folder named by their number, so a
    repeated batch replaces its own rows.
    """
    before = {key: spark.conf.get(key, None) for key in STATE_SETTINGS}
    for key, value in STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        states = (
            spark.readStream.schema("doc_id long, digest string, locator string")
            .parquet(keys_folder)
            .groupBy("digest")
            .agg(F.count("*").alias("group_size"), F.max(F.struct("doc_id", "locator")).alias("keep"))
        )

        def land(batch: DataFrame, number: int) -> None:
            batch.write.mode("overwrite").parquet(f"{home}/states/batch={number}")

        query = (
            states.writeStream.outputMode("update")
            .option("checkpointLocation", f"{home}/stream")
            .foreachBatch(land)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    emitted = spark.read.schema(
        "digest string, group_size long, keep struct<doc_id: long, locator: string>, batch int"
    ).parquet(f"{home}/states")
    latest = emitted.groupBy("digest").agg(F.max(F.struct("group_size", "keep")).alias("s"))
    return latest.select("digest", "s.group_size", "s.keep")


def join_groups(keys: DataFrame, groups: DataFrame) -> DataFrame:
    """``keys`` with the columns of their digest's group.

    Fewer than ``LARGEST_GROUPS`` groups can each hold more than that fraction of
    all rows. They are sent to every task, so that their rows stay where they are.
    """
    large = F.col("group_size") * LARGEST_GROUPS > keys.count()
    hot = F.broadcast(groups.where(large))
    return keys.join(hot, "digest").unionByName(keys.join(hot, "digest", "left_anti").join(groups.where(~large), "digest"))


def mark_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest=sha256) -> DataFrame:
    """One row per document: which document of equal text stays, and how many share the text.

    Columns: ``doc_id``, ``keep_id`` (the largest id of the group), ``group_size``,
    ``kept``, ``text_sha256`` (of the normalised text) and ``keep_locator`` (the
    file that holds the kept text, empty if ``docs`` isn't read from files).

    Texts are equal when identical after lower-casing A to Z. Null equals
    empty. Ids are unique; rows that repeat an id and text are marked alike.
    Other columns are ignored. ``digest`` maps the normalised text to the
    state's key.
    """
    spark = docs.sparkSession
    home = f"{checkpoint_root(spark)}/exact_dedup/{uuid.uuid4().hex}"
    rows = docs.select(
        F.col(f"`{id_col}`").cast("long").alias("doc_id"),
        normalised(F.col(f"`{text_col}`")).alias("text"),
        F.input_file_name().alias("locator"),
    )
    text = F.col("text")
    keys = rows.select("doc_id", digest(text).alias("digest"), sha256(text).alias("text_sha256"), "locator")
    keys.write.parquet(f"{home}/keys")
    keys = spark.read.schema(keys.schema).parquet(f"{home}/keys").drop("locator")
    marked = stored(join_groups(keys, stored(digest_state(spark, f"{home}/keys", home))))

    # Full bytes decide: the documents behind every hit are grouped by their text.
    hits = marked.where("group_size > 1").select("doc_id").distinct()
    texts = rows.select("doc_id", digest(text).alias("digest"), "text", "locator").join(hits, "doc_id", "left_semi")
    by_text = texts.groupBy("digest", "text").agg(F.count("*").alias("group_size"), F.max(F.struct("doc_id", "locator")).alias("keep"))
    mixed = stored(by_text.groupBy("digest").agg(F.count("*").alias("texts")).where("texts > 1").select("digest"))
    if not mixed.isEmpty():
        apart = texts.join(mixed, "digest", "left_semi")
        apart = apart.select("doc_id", "digest", "text").join(by_text, ["digest", "text"])
        apart = apart.withColumn("text_sha256", sha256(text)).select(marked.columns)
        marked = marked.join(mixed, "digest", "left_anti").select(apart.columns).union(apart)
    return marked.select(
        "doc_id",
        F.col("keep.doc_id").alias("keep_id"),
        "group_size",
        (F.col("doc_id") == F.col("keep.doc_id")).alias("kept"),
        "text_sha256",
        F.col("keep.locator").alias("keep_locator"),
    )


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents whose text another document with a larger id repeats; all columns are kept."""
    return without(docs, mark_duplicates(docs, id_col, text_col).where(~F.col("kept")), id_col)


def deduplicated_corpus(spark, data_dir: str) -> DataFrame:
    """Every document with the group of equal texts it belongs to."""
    return mark_duplicates(documents(spark, data_dir))
