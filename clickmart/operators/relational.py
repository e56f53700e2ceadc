"""Relational building blocks used across the models."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest number of copies one input row expands to in a single step.
REPEAT_CHUNK = 10_000


def repeat_rows(df: DataFrame, count_col: str, chunk: int = REPEAT_CHUNK) -> DataFrame:
    """Emit each row ``count_col`` times (0 or null emits nothing).

    Expansion happens in two steps: a row first becomes one row per chunk of
    at most ``chunk`` copies, those chunk rows are spread over the cluster,
    and then each expands locally. No task ever builds an array longer than
    ``chunk``, however large the count.
    """
    n = F.coalesce(F.col(count_col), F.lit(0)).cast("long")
    chunks = df.where(n > 0).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(n / F.lit(chunk)).cast("long") - 1))
    )
    chunks = chunks.withColumn(
        "_size", F.least(F.lit(chunk).cast("long"), n - F.col("_chunk") * F.lit(chunk))
    )
    spread = chunks.repartition(F.xxhash64(*(F.col(f"`{c}`") for c in df.columns)), F.col("_chunk"))
    return spread.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_size")))).drop(
        "_chunk", "_size", "_copy"
    )


def null_safe_condition(left: DataFrame, right: DataFrame, keys: list[str], null_safe: list[str]) -> Column:
    """Join condition: plain equality on ``keys``, null-safe equality on ``null_safe``."""
    conds = [left[k] == right[k] for k in keys] + [left[k].eqNullSafe(right[k]) for k in null_safe]
    return reduce(lambda a, b: a & b, conds)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: list[str], null_safe: list[str], how: str = "left"
) -> DataFrame:
    """Join in which null values of the ``null_safe`` dimensions match each other.

    Spark still plans this as an equi-join (the null-safe keys are rewritten
    to a value plus a null flag), so it shuffles or broadcasts like any other
    equi-join.
    """
    cond = null_safe_condition(left, right, keys, null_safe)
    right_rest = [c for c in right.columns if c not in set(keys) | set(null_safe)]
    return left.join(right, cond, how).select(
        *[left[c] for c in left.columns], *[right[c] for c in right_rest]
    )


def running_total(value: str, order: str) -> Column:
    """Cumulative sum in ``order`` over an explicit rows frame.

    The window has no partition, so it is only for inputs with a bounded
    number of rows (one per day, for instance).
    """
    w = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(value).over(w)


def top_n_per_group(
    df: DataFrame, group: list[str], order: list[Column], n: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``n`` rows of each group in ``order``, numbered from 1.

    Spark plans the filter on ``row_number`` as a group limit on both sides of
    the shuffle, so each task forwards at most ``n`` rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order) if group else Window.orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def global_top_n(df: DataFrame, order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of the whole input, numbered from 1.

    ``orderBy().limit()`` runs as a per-task top-k followed by one merge of
    ``n`` rows per task, so the ranking step only ever sees a bounded input.
    """
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.withColumn(rank_col, F.row_number().over(w).cast("int"))
