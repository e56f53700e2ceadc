"""Helpers for tasks that read a text column as Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.sources.io import ensure_checkpoint_dir

# Characters of text that a task turns into Python or numpy objects at once; hashing their words takes about 40 bytes each.
SLICE_CHARS, HASH_CHARS = 1_000_000, 500_000


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(doc_id, text)`` with null texts read as empty; every other column is left out."""
    return docs.select(
        F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text")
    )


def text_slices(batches: Iterator[pa.RecordBatch], chars: int = SLICE_CHARS) -> Iterator[tuple[list[int], list[str]]]:
    """Ids and texts of consecutive rows, cut so that a slice holds about ``chars`` characters or one row."""
    for batch in batches:
        ids, texts, size = [], [], 0
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            value = text.as_py() or ""
            ids.append(doc_id)
            texts.append(value)
            size += len(value)
            if size >= chars:
                yield ids, texts
                ids, texts, size = [], [], 0
        if ids:
            yield ids, texts


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once into the cluster's shared checkpoint folder, so a lost executor costs no recomputation."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def without(docs: DataFrame, dropped: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs``, with all their columns, but for the ids in column ``doc_id`` of ``dropped``."""
    return docs.alias("doc").join(dropped.select("doc_id").alias("dropped"), F.col(f"doc.`{id_col}`") == F.col("dropped.doc_id"), "left_anti")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
