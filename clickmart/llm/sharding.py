"""Deal a corpus into shards of nearly equal bytes without parting equal texts.

Equal texts form one atomic group. Groups are ordered by the SHA-256 digest of
their text, and every shard is a contiguous range of that order, so a shard is
fully described by the digest it starts at and rows need no join to find theirs.

The cuts are minimax: a binary search finds the smallest capacity for which
filling shards greedily, in order, needs no more than the allowed number. The
search never sees all groups. It works on a summary of digest ranges, and only
ranges in which a cut could fall are opened further, so the driver holds a few
thousand numbers whatever the corpus size.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart.llm.batches import documents, stored

# Hex digits of the digest in the first summary (4,096 ranges) and digits added when a range is opened.
FIRST_DIGITS, MORE_DIGITS = 3, 2

# Rows numbered by one window partition, on average.
ROWS_PER_BLOCK = 50_000


class DigestRanges:
    """Consecutive digest ranges with their bytes and number of groups, in digest order."""

    def __init__(self, ranges: list[tuple[str, int, int]]):
        self.ranges = sorted(ranges)
        self.ends = list(accumulate(size for _, size, _ in self.ranges))

    def greedy_cuts(self, capacity: int, shards: int, divisible: bool, start: int = 0) -> list[int]:
        """Byte positions where greedily filled shards end; fewer positions than ``shards`` if a group is too large.

        Ranges of several groups count as one group, or, if ``divisible``, as if they could be cut anywhere. The
        first gives a capacity that surely suffices, the second one that is surely needed.
        """
        cuts, at = [], start
        for _ in range(shards):
            reach = at + capacity
            k = bisect_right(self.ends, reach)
            best = self.ends[k - 1] if k else 0
            if divisible and k < len(self.ranges) and self.ranges[k][2] > 1:
                best = reach
            if best <= at and at < self.ends[-1]:
                return cuts
            at = max(at, best)
            cuts.append(at)
        return cuts

    def fits(self, capacity: int, shards: int, divisible: bool, start: int = 0) -> bool:
        cuts = self.greedy_cuts(capacity, shards, divisible, start)
        return start >= self.ends[-1] or bool(cuts) and cuts[-1] >= self.ends[-1]

    def smallest_capacity(self, shards: int, divisible: bool) -> int:
        low, high = -(-self.ends[-1] // shards), self.ends[-1]
        while low < high:
            middle = (low + high) // 2
            if self.fits(middle, shards, divisible):
                high = middle
            else:
                low = middle + 1
        return low

    def where_cuts_may_fall(self, needed: int, enough: int, shards: int) -> list[str]:
        """Prefixes of the ranges of several groups in which an optimal cut could lie."""
        low = self.greedy_cuts(needed, shards, divisible=False)
        high = self.greedy_cuts(enough, shards, divisible=True)
        low += [low[-1] if low else 0] * (len(high) - len(low))
        found = set()
        for a, b in zip(low, high, strict=False):
            for k in range(bisect_right(self.ends, a), min(bisect_left(self.ends, b) + 1, len(self.ranges))):
                if self.ranges[k][2] > 1:
                    found.add(self.ranges[k][0])
        return sorted(found)

    def even_starts(self, capacity: int, shards: int) -> list[str]:
        """First digest of shards 1, 2, ...: cuts nearest to an even split that keep every shard within ``capacity``."""
        starts, at, total = [], 0, self.ends[-1]
        for left in range(shards, 1, -1):
            first = bisect_right(self.ends, at)
            last = bisect_right(self.ends, at + capacity)
            target = at + (total - at) / left
            options = sorted(self.ends[first:last], key=lambda end: abs(end - target))
            at = next((end for end in options if self.fits(capacity, left - 1, False, end)), total)
            k = bisect_right(self.ends, at)
            starts.append(self.ranges[k][0] if k < len(self.ranges) else "g")
        return starts


def shard_starts(groups: DataFrame, shards: int) -> list[str]:
    """Digest prefixes at which shards 1, 2, ... begin; ``groups`` has one row per text: ``(digest, bytes)``."""

    def summary(rows: DataFrame, digits: int) -> list[tuple[str, int, int]]:
        prefix = F.substring("digest", 1, digits).alias("prefix")
        return [tuple(r) for r in rows.groupBy(prefix).agg(F.sum("bytes"), F.count("*")).collect()]

    digits = FIRST_DIGITS
    found = DigestRanges(summary(groups, digits))
    if not found.ranges:
        return ["g"] * (shards - 1)
    while True:
        needed, enough = found.smallest_capacity(shards, True), found.smallest_capacity(shards, False)
        to_open = found.where_cuts_may_fall(needed, enough, shards) if needed < enough else []
        if not to_open:
            return found.even_starts(enough, shards)
        opened = set(to_open)
        by_length: dict[int, list[str]] = {}
        for prefix in to_open:
            by_length.setdefault(len(prefix), []).append(prefix)
        ranges = [r for r in found.ranges if r[0] not in opened]
        for length, prefixes in by_length.items():
            inside = groups.where(F.substring("digest", 1, length).isin(prefixes))
            ranges += summary(inside, length + MORE_DIGITS)
        found = DigestRanges(ranges)


def shard_of(digest: Column, starts: list[str]) -> Column:
    """Number of shard starts at or before a digest."""
    return sum((F.when(digest >= F.lit(s), 1).otherwise(0) for s in starts), F.lit(0)).cast("int")


def shard_documents(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its shard and its place in the shard.

    Columns: ``doc_id``, ``size`` (UTF-8 bytes plus 1), ``text_crc32``, ``law``
    (``bytes``: shards have nearly equal bytes), ``shard``, ``slot`` (0, 1, ...
    without gaps in each shard), ``grown_shard`` (null: adding a shard moves
    rows between all shards).

    The largest shard is as small as any contiguous split allows. A null text
    counts as an empty one. Equal texts share a shard, even if they outweigh
    all others. Empty input gives an empty result; shards may stay empty when
    there are fewer groups than shards. Other columns are ignored.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    rows = stored(
        docs.select(
            F.col(f"`{id_col}`").alias("doc_id"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.sha2(text, 256).alias("digest"),
        )
    )
    groups = stored(rows.groupBy("digest").agg(F.sum("size").alias("bytes")))
    placed = rows.withColumn("shard", shard_of(F.col("digest"), shard_starts(groups, shards)))

    blocks = max(8, -(-rows.count() // (ROWS_PER_BLOCK * shards)))
    placed = placed.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int"))
    earlier = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("shard", "block")
        .agg(F.count("*").alias("n"))
        .select("shard", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    )
    inside = Window.partitionBy("shard", "block").orderBy("doc_id", "digest")
    return (
        placed.withColumn("place", F.row_number().over(inside) - 1)
        .join(offsets, ["shard", "block"])
        .select(
            "doc_id",
            "size",
            "text_crc32",
            F.lit("bytes").alias("law"),
            "shard",
            (F.col("before") + F.col("place")).cast("long").alias("slot"),
            F.lit(None).cast("int").alias("grown_shard"),
        )
    )


def sharded_corpus(spark, data_dir: str) -> DataFrame:
    """All documents dealt into eight shards of nearly equal bytes."""
    return shard_documents(documents(spark, data_dir), shards=8)
