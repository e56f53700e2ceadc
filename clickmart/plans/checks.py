"""The project's 53 data checks over the built models.

46 not-null checks, 3 uniqueness checks, two grain checks, the 29 funnel
consistency rules (one check) and revenue reconciliation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.functions.columns import money
from clickmart.operators.quality import (
    check_counts_in_one_pass,
    grain_violations,
    null_counts,
    repeated_values,
)
from clickmart.plans.funnel import FUNNEL_KEY, funnel_rules_broken
from clickmart.plans.reports import DAILY_KEY

# Columns each model declares required, in declaration order.
NOT_NULL = {
    "events_flat": ["event_key", "event_date", "event_name", "user_pseudo_id"],
    "transactions": [
        "transaction_id",
        "transaction_date",
        "transaction_timestamp",
        "user_pseudo_id",
        "ga_session_id",
        "session_key",
        "purchase_revenue",
    ],
    "session_funnel": ["session_key", "user_pseudo_id", "ga_session_id", "session_date", "transactions", "purchase_revenue"],
    "daily_performance": ["event_date", "event_count", "users", "sessions", "transactions", "purchase_revenue"],
    "funnel_performance": [
        "session_date",
        "total_sessions",
        "users",
        "view_item_sessions",
        "add_to_cart_sessions",
        "begin_checkout_sessions",
        "shipping_sessions",
        "payment_sessions",
        "valid_purchase_sessions",
        "purchasers",
        "transactions",
        "purchase_revenue",
    ],
    "product_performance": [
        "product_performance_key",
        "event_date",
        "product_key",
        "product_name",
        "observed_item_ids",
        "product_view_events",
        "add_to_cart_events",
        "begin_checkout_events",
        "product_transactions",
        "units_purchased",
        "item_revenue",
    ],
}

# Columns each model declares unique.
UNIQUE = [
    ("transactions", "transaction_id"),
    ("session_funnel", "session_key"),
    ("product_performance", "product_performance_key"),
]


def not_null_violations(models: dict[str, DataFrame]) -> DataFrame:
    """Null counts of the 46 required columns: (table_name, column_name, null_rows)."""
    parts = [
        null_counts(models[table], cols).select(F.lit(table).alias("table_name"), "column_name", "null_rows")
        for table, cols in NOT_NULL.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def unique_key_violations(models: dict[str, DataFrame]) -> DataFrame:
    """Repeated non-null values of the three unique columns."""
    parts = [
        repeated_values(models[table], column).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "occurrences"
        )
        for table, column in UNIQUE
    ]
    return reduce(DataFrame.unionByName, parts)


def daily_grain_violations(daily: DataFrame) -> DataFrame:
    return grain_violations(daily, DAILY_KEY)


def funnel_grain_violations(funnel: DataFrame) -> DataFrame:
    return grain_violations(funnel, FUNNEL_KEY)


def quality_report(models: dict[str, DataFrame], tolerance: float = 0.001) -> DataFrame:
    """One row per check, 53 rows: (table_name, check_name, column_name, failures); 0 means pass.

    Each model is read once: its not-null counts, its uniqueness or grain
    check, its row rules and the totals that reconciliation compares come
    out of one aggregation per model. The six one-row results are then put
    side by side and unpivoted into the report.
    """
    unique = dict(UNIQUE)
    grain = {"daily_performance": (DAILY_KEY, "daily_grain"), "funnel_performance": (FUNNEL_KEY, "funnel_grain")}
    rules = {"funnel_performance": funnel_rules_broken()}
    totals = {
        "transactions": {"revenue_total": money("purchase_revenue")},
        "product_performance": {"revenue_total": money("item_revenue")},
    }
    lines: list[Column] = []
    wide: DataFrame | None = None
    for table, required in NOT_NULL.items():
        if table in unique:
            key, nulls_match = [unique[table]], False
        elif table in grain:
            key, nulls_match = grain[table][0], True
        else:
            key, nulls_match = None, True
        counts = check_counts_in_one_pass(
            models[table], required, key, nulls_match, rules.get(table), totals.get(table)
        )
        counts = counts.select(*[F.col(c).alias(f"{table}__{c}") for c in counts.columns])
        wide = counts if wide is None else wide.join(F.broadcast(counts), how="inner", on=F.lit(True))
        lines += [_line(table, "not_null", c, f"{table}__null_{c}") for c in required]
        if table in unique:
            lines.append(_line(table, "unique", unique[table], f"{table}__repeated_keys"))
        if table in grain:
            lines.append(_line(table, grain[table][1], None, f"{table}__repeated_keys"))
        if table in rules:
            lines.append(_line(table, "funnel_invariants", None, f"{table}__broken_rows"))
    item = F.col("product_performance__revenue_total").cast("double")
    purchase = F.col("transactions__revenue_total").cast("double")
    off = F.try_divide(F.abs(item - purchase), F.abs(purchase)) > F.lit(tolerance)
    lines.append(
        _line("product_performance", "revenue_reconciliation", None, F.when(off, F.lit(1)).otherwise(F.lit(0)))
    )
    return wide.select(F.inline(F.array(*lines)))


def _line(table: str, check: str, column: str | None, failures: Column | str) -> Column:
    return F.struct(
        F.lit(table).alias("table_name"),
        F.lit(check).alias("check_name"),
        F.lit(column).cast("string").alias("column_name"),
        (F.col(failures) if isinstance(failures, str) else failures).cast("long").alias("failures"),
    )
