"""Exact co-occurrence counts of items across groups (baskets, sessions).

For items ``a < b`` the count is the number of groups holding both. Each task
lists the pairs of its groups with numpy, a bounded number at a time, and adds
up equal ones before they are shuffled. The work therefore follows the sizes of
the groups and not the width of the catalogue. A group of many items is cut into
blocks, and every pair of blocks is a task's work of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Items of a group compared in one piece, rows whose pairs are counted together, and pairs listed at a time.
BLOCK_ITEMS, CHUNK_ROWS, MAX_PAIRS = 2048, 50_000, 2_000_000


def _pair_counts(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Partial counts of the item pairs of whole pieces, sorted by piece and block.

    In a piece of one block, a row pairs with all rows after it. In a piece of two
    blocks, a row of the first block pairs with all rows of the second.
    """
    key = rows[["g", "a", "b"]]
    piece = np.cumsum((key != key.shift()).any(axis=1).to_numpy())
    item, names = pd.factorize(rows["i"].to_numpy(), sort=True)
    in_first = (rows["own"] == rows["a"]).to_numpy()
    start, end = np.searchsorted(piece, piece), np.searchsorted(piece, piece, side="right")
    second = start + np.bincount(piece, in_first).astype(np.int64)[piece]
    two_blocks = (rows["a"] != rows["b"]).to_numpy()
    first = np.where(two_blocks, np.where(in_first, second, end), np.arange(len(rows)) + 1)
    upto = np.cumsum(end - first)
    begin = 0
    while begin < len(rows):
        before = upto[begin - 1] if begin else 0
        stop = max(begin + 1, int(np.searchsorted(upto, before + MAX_PAIRS, side="right")))
        counts = (end - first)[begin:stop]
        left = np.repeat(np.arange(begin, stop), counts)
        right = np.arange(len(left)) - np.repeat(np.cumsum(counts) - counts, counts) + first[left]
        low, high = np.minimum(item[left], item[right]), np.maximum(item[left], item[right])
        pairs, n = np.unique(low * len(names) + high, return_counts=True)
        if len(pairs):
            yield pd.DataFrame({"item_a": names[pairs // len(names)], "item_b": names[pairs % len(names)], "n": n})
        begin = stop


def _stream_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Count pairs in chunks of sorted rows that never part a piece."""
    waiting: list[pd.DataFrame] = []
    held = 0
    for batch in batches:
        waiting.append(batch)
        held += len(batch)
        if held >= CHUNK_ROWS:
            rows = pd.concat(waiting, ignore_index=True)
            last = (rows[["g", "a", "b"]] == rows[["g", "a", "b"]].iloc[-1]).all(axis=1)
            yield from _pair_counts(rows[~last])
            waiting, held = [rows[last]], int(last.sum())
    if held:
        yield from _pair_counts(pd.concat(waiting, ignore_index=True))


def cooccurrence_counts(df: DataFrame, group_col: str, item_col: str, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """``(item_a, item_b, together)`` for every pair ``item_a < item_b`` (binary order) sharing a group.

    Null groups and null items are ignored; repeated ``(group, item)`` rows
    count once.
    """
    items = (
        df.where(F.col(group_col).isNotNull() & F.col(item_col).isNotNull())
        .select(F.col(group_col).cast("string").alias("g"), F.col(item_col).cast("string").alias("i"))
        .distinct()
    )
    # Few groups are large, so this side is usually small enough for adaptive execution to broadcast.
    large = items.groupBy("g").agg(F.ceil(F.count("*") / F.lit(block_items)).cast("int").alias("blocks")).where("blocks > 1")
    blocks = F.coalesce("blocks", F.lit(1))
    placed = items.join(large, "g", "left").select("g", "i", F.pmod(F.xxhash64("i"), blocks).cast("int").alias("own"), blocks.alias("blocks"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pieces = placed.select("g", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "own", "i")
    pieces = pieces.repartition("g", "a", "b").sortWithinPartitions("g", "a", "b", "own")
    partial = pieces.mapInPandas(_stream_pairs, "item_a string, item_b string, n long")
    return partial.groupBy("item_a", "item_b").agg(F.sum("n").cast("long").alias("together"))
