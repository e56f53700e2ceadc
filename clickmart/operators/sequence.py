"""Order-dependent operators over groups that may be huge (a monitor user, a bot session).

A plain window ``PARTITION BY group ORDER BY time`` sends a whole group to
one task. Here the window is partitioned by ``(group, time bucket)``
instead, and the one row per bucket that needs a neighbour from another
bucket is stitched with a second window over a bucket-level table (one row
per group and bucket, so small even for a hot group). The result equals the
plain window's as long as the bucket is monotone in the first ordering
column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000


def hour_bucket(ts: str) -> Column:
    """Hour-long buckets of a timestamp column, monotone in it."""
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(HOUR_MICROS))


def with_next(
    df: DataFrame, group: list[str], order: list[str], values: list[str], bucket: Column, prefix: str = "next_"
) -> DataFrame:
    """Add ``prefix + v`` holding ``v`` of the following row in ``order`` within ``group`` (null for the last row)."""
    row = F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_v_{c}") for c in values])
    b = df.withColumn("_bucket", bucket).withColumn("_row", row)
    w = Window.partitionBy(*group, "_bucket").orderBy(*order)
    inside = b.withColumn("_next", F.lead("_row").over(w))
    firsts = b.groupBy(*group, "_bucket").agg(F.min("_row").alias("_first"))
    stitched = firsts.withColumn(
        "_next_bucket_first", F.lead("_first").over(Window.partitionBy(*group).orderBy("_bucket"))
    ).select(*group, "_bucket", "_next_bucket_first")
    # The window has placed the rows by these keys already, so that only the edges move.
    out = inside.join(stitched, [*group, "_bucket"], "left").withColumn("_next", F.coalesce("_next", "_next_bucket_first"))
    return out.select(
        *[c for c in df.columns], *[F.col("_next")[f"_v_{c}"].alias(prefix + c) for c in values]
    )


def with_previous(
    df: DataFrame, group: list[str], order: list[str], values: list[str], bucket: Column, prefix: str = "prev_"
) -> DataFrame:
    """Add ``prefix + v`` holding ``v`` of the preceding row in ``order`` within ``group`` (null for the first row)."""
    row = F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_v_{c}") for c in values])
    b = df.withColumn("_bucket", bucket).withColumn("_row", row)
    w = Window.partitionBy(*group, "_bucket").orderBy(*order)
    inside = b.withColumn("_prev", F.lag("_row").over(w))
    lasts = b.groupBy(*group, "_bucket").agg(F.max("_row").alias("_last"))
    stitched = lasts.withColumn(
        "_prev_bucket_last", F.lag("_last").over(Window.partitionBy(*group).orderBy("_bucket"))
    ).select(*group, "_bucket", "_prev_bucket_last")
    out = inside.join(stitched, [*group, "_bucket"], "left").withColumn("_prev", F.coalesce("_prev", "_prev_bucket_last"))
    return out.select(
        *[c for c in df.columns], *[F.col("_prev")[f"_v_{c}"].alias(prefix + c) for c in values]
    )


def with_running_max(
    df: DataFrame, group: list[str], order: list[str], value: str, bucket: Column, name: str
) -> DataFrame:
    """Add ``name``: the greatest non-null ``value`` over rows up to this one within ``group``.

    Rows tied with this one on ``order`` count as "up to" (a range frame), so
    the result does not depend on how ties happen to be ordered.
    """
    b = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(*group, "_bucket").orderBy(*order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    inside = b.withColumn("_in", F.max(value).over(w))
    per_bucket = b.groupBy(*group, "_bucket").agg(F.max(value).alias("_bmax"))
    earlier = per_bucket.withColumn(
        "_before",
        F.max("_bmax").over(Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
    ).select(*group, "_bucket", "_before")
    joined = inside.join(earlier, [*group, "_bucket"], "left")
    return joined.select(*df.columns, F.greatest("_in", "_before").alias(name))
