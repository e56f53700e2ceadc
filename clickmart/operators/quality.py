"""Data-quality checks that return violations as DataFrames.

Every check is a distributed aggregation; only the small per-check counts
ever reach the driver (and only when the caller collects them). An empty
result, or a failure count of 0, means the check passes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.functions.columns import money


def null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column with the number of rows where it is null (0 included), in one pass."""
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return wide.unpivot([], columns, "column_name", "null_rows")


def check_not_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows where any of ``columns`` is null."""
    return df.where(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns]))


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """Non-null values held by more than one row, as text, with their number of rows."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def grain_violations(df: DataFrame, key: list[str]) -> DataFrame:
    """Key combinations (nulls equal to each other) held by more than one row."""
    return df.groupBy(*key).agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1)


def revenue_reconciliation(
    product_performance: DataFrame, transactions: DataFrame, tolerance: float = 0.001
) -> DataFrame:
    """Total product item revenue against total transaction revenue.

    Returns the single comparison row only when the relative difference
    exceeds ``tolerance``; a zero or null transaction total makes the ratio
    null and the check pass. Both totals come from one aggregation over the
    union of the two inputs, so no join is needed.
    """
    both = product_performance.select(
        money("item_revenue").alias("item_revenue"), F.lit(None).cast("decimal(28,6)").alias("purchase_revenue")
    ).unionByName(
        transactions.select(
            F.lit(None).cast("decimal(28,6)").alias("item_revenue"), money("purchase_revenue").alias("purchase_revenue")
        )
    )
    totals = both.agg(
        F.sum("item_revenue").cast("double").alias("item_revenue"),
        F.sum("purchase_revenue").cast("double").alias("purchase_revenue"),
    )
    diff = F.col("item_revenue") - F.col("purchase_revenue")
    out = totals.select(
        "item_revenue",
        "purchase_revenue",
        diff.alias("revenue_difference"),
        F.try_divide(F.abs(diff), F.abs(F.col("purchase_revenue"))).alias("relative_difference"),
    )
    return out.where(F.col("relative_difference") > F.lit(tolerance))


def check_counts_in_one_pass(
    df: DataFrame,
    not_null: list[str],
    key: list[str] | None = None,
    key_nulls_match: bool = True,
    rule: Column | None = None,
    totals: dict[str, Column] | None = None,
) -> DataFrame:
    """Failure counts of several checks on one table from a single aggregation.

    Returns one row with ``null_<column>`` for each required column,
    ``repeated_keys`` when ``key`` is given (key values held by more than one
    row; with ``key_nulls_match=False`` a key containing a null is never
    counted, as for a uniqueness check), ``broken_rows`` when ``rule`` is
    given (rows where it is true), and one exact sum per entry of
    ``totals``. With a key, rows are first combined per key (partial
    aggregation before the shuffle), so the table is read and shuffled once
    for all of its checks.
    """
    totals = totals or {}
    row_level = [F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in not_null]
    if rule is not None:
        row_level.append(F.count_if(rule).alias("broken_rows"))
    row_level += [F.sum(expr).alias(name) for name, expr in totals.items()]
    if not key:
        return df.agg(*row_level)
    per_key = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_rows"), *row_level)
    repeated = F.col("_rows") > 1
    if not key_nulls_match:
        for k in key:
            repeated = repeated & F.col(k).isNotNull()
    combined = [F.coalesce(F.sum(f"null_{c}"), F.lit(0)).cast("long").alias(f"null_{c}") for c in not_null]
    combined.append(F.count_if(repeated).alias("repeated_keys"))
    if rule is not None:
        combined.append(F.coalesce(F.sum("broken_rows"), F.lit(0)).cast("long").alias("broken_rows"))
    combined += [F.sum(name).alias(name) for name in totals]
    return per_key.agg(*combined)
