"""Keyed-bucket state for streamed reports whose rows depend on other rows.

A late purchase can change which event is a transaction's canonical one,
which moves sales between sessions and products. State is therefore kept
in hash buckets of the key that makes each report row complete:

* transactions by transaction id (``_tb``),
* events and sessions by user (``_ub``): all sessions of a user share a
  bucket, so distinct users per report row add up exactly across buckets,
* product items by product key (``_pb``): every row of a product is in one
  bucket, so each bucket's product rows are final.

Each micro-batch lands its rows (replay-safe, see ``incremental``), updates
the transaction buckets it touched, and rebuilds only the session or product
buckets reached by its own rows or by any landed purchase of its
transactions. Only bucket numbers (at most ``KEY_BUCKETS`` of them) ever reach the
driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickmart.functions.columns import normalize_name
from clickmart.plans.commerce import transactions, valid_purchases
from clickmart.plans.funnel import sessions_users_of_sale
from clickmart.plans.reports import PRODUCT_EVENTS, kept_item_name
from clickmart.streaming.incremental import (
    key_bucket,
    land_batch,
    read_landed,
    read_state,
    replace_report_partitions,
    touched_partitions,
    with_int_column,
)


def bucket_list(df: DataFrame, col: str) -> list[int]:
    return sorted(r[0] for r in df.select(col).distinct().collect() if r[0] is not None)


class TransactionState:
    """Canonical transactions kept in ``_tb`` buckets under ``root``."""

    def __init__(self, spark: SparkSession, root: str, flat_schema: StructType):
        self.spark = spark
        self.landing = root + "/purchases_landing"
        self.table = root + "/transactions"
        self.landed_schema = with_int_column(flat_schema, "_tb")
        self.table_schema = with_int_column(transactions(spark.createDataFrame([], flat_schema)).schema, "_tb")

    def read(self) -> DataFrame:
        return read_state(self.spark, self.table, self.table_schema)

    def update(self, flat: DataFrame, batch_id: int) -> DataFrame | None:
        """Land the batch's valid purchases and rebuild the buckets they fall in.

        Returns every landed purchase of the batch's transactions, or None when
        the batch holds none. Each owner a transaction has had or has now is
        among them, so a batch replayed after a stop finds the same sessions
        and products to rebuild, whatever the stopped attempt had written.
        """
        vp = valid_purchases(flat).withColumn("_tb", key_bucket("transaction_id"))
        land_batch(vp, batch_id, self.landing, "_tb")
        buckets = bucket_list(vp, "_tb")
        if not buckets:
            return None
        landed = read_landed(self.spark, self.landing, self.landed_schema, "_tb", buckets)
        rebuilt = transactions(landed).withColumn("_tb", key_bucket("transaction_id"))
        replace_report_partitions(rebuilt, self.table, "_tb")
        return landed.join(vp.select("transaction_id").distinct(), "transaction_id", "left_semi")


def user_buckets_of_transactions(rows: DataFrame) -> list[int]:
    """User buckets holding the sessions that sales of these purchases can go to."""
    users = rows.where(F.col("user_pseudo_id").isNotNull() & F.col("ga_session_id").isNotNull()).select(
        F.explode(sessions_users_of_sale()).alias("_user")
    )
    return bucket_list(users.withColumn("_ub", key_bucket("_user")), "_ub")


def transactions_for_user_buckets(tx: DataFrame, buckets: list[int]) -> DataFrame:
    """Transactions whose sales can reach a session of a user in ``buckets``."""
    reach = F.transform(sessions_users_of_sale(), lambda u: key_bucket(u))
    return tx.where(F.exists(reach, lambda b: b.isin(buckets)))


def product_items(items: DataFrame) -> DataFrame:
    """Item rows the product report can use, with their product key and its bucket."""
    kept = items.where(F.col("event_name").isin(PRODUCT_EVENTS) & kept_item_name())
    return kept.withColumn("product_key", normalize_name("item_name")).withColumn("_pb", key_bucket("product_key"))


def land_and_touch(batch_rows: DataFrame, batch_id: int, landing: str, col: str) -> list[int]:
    land_batch(batch_rows, batch_id, landing, col)
    return touched_partitions(batch_rows, col)
