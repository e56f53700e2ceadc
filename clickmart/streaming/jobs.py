"""Streaming jobs over the raw tables, runnable as ``job(spark, data_dir)``.

Each job reads its table as a stream with the declared schema, processes
everything available (``availableNow``, at most ``max_files`` new files per
micro-batch when given), and returns the maintained table.
State and progress live in a checkpoint keyed by the source, so running the
job again resumes where it stopped and neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickmart.functions.columns import gib
from clickmart.plans.commerce import TRANSACTION_COLUMNS, transactions, valid_purchases
from clickmart.plans.events import event_items, events_flat
from clickmart.plans.reports import DAILY_KEY, traffic_of_parts
from clickmart.plans.usage import billable_jobs, query_usage
from clickmart.sources.io import is_folder, table_path
from clickmart.sources.schemas import QUERY_JOB, WEB_EVENT
from clickmart.streaming.incremental import (
    append_stream,
    foreach_batch_stream,
    key_bucket,
    land_batch,
    read_landed,
    read_state,
    read_table_stream,
    replace_report_partitions,
    stream_locations,
    touched_partitions,
    with_int_column,
)


def _static_schema(spark: SparkSession, build) -> StructType:
    """Schema of a transformation, taken from an empty static input."""
    return build(spark.createDataFrame([], WEB_EVENT)).schema


def stream_events_flat(
    spark: SparkSession, data_dir: str, table: str = "web_events", max_files: int | None = None
) -> DataFrame:
    """Continuously flatten raw events into an append-only flat event table."""
    src = table_path(data_dir, table)
    out, ck = stream_locations(spark, "stream_events_flat", src)
    append_stream(events_flat(read_table_stream(spark, src, WEB_EVENT, max_files)), out, ck)
    return read_state(spark, out, _static_schema(spark, events_flat))


def stream_event_items(
    spark: SparkSession, data_dir: str, table: str = "web_events", max_files: int | None = None
) -> DataFrame:
    """Continuously unnest the items of raw events into an append-only item table."""
    src = table_path(data_dir, table)
    out, ck = stream_locations(spark, "stream_event_items", src)
    append_stream(event_items(read_table_stream(spark, src, WEB_EVENT, max_files)), out, ck)
    return read_state(spark, out, _static_schema(spark, event_items))


def _flat_with_shard(raw: DataFrame) -> DataFrame:
    return events_flat(raw, keep=["shard_date"])


def stream_intraday_upsert(
    spark: SparkSession, data_dir: str, table: str = "web_events_intraday", max_files: int | None = None
) -> DataFrame:
    """Load the live feed into a flat table holding each distinct row once, even when rows are redelivered.

    A batch's rows are compared with the stored rows of their own shards only,
    so that no state outlives a day's feed. A replayed batch leaves out what it
    stored itself and writes the same rows again.
    """
    src = table_path(data_dir, table)
    out, ck = stream_locations(spark, "live_rows", src)
    schema = _static_schema(spark, _flat_with_shard)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = _flat_with_shard(batch).distinct().persist(StorageLevel.MEMORY_AND_DISK)
        try:
            shards = touched_partitions(rows, "shard_date")
            new = rows
            if is_folder(spark, out):
                stored = read_landed(spark, out, schema, "shard_date", shards, before=batch_id)
                # As structs, rows are equal where their nulls are too.
                whole = F.struct(*schema.names).alias("row")
                new = rows.select(whole).join(stored.select(whole), "row", "left_anti").select("row.*")
            land_batch(new, batch_id, out, "shard_date")
        finally:
            rows.unpersist()

    foreach_batch_stream(read_table_stream(spark, src, WEB_EVENT, max_files), ck, handle)
    return read_state(spark, out, schema).select(*schema.names)


def _traffic_parts(events: DataFrame) -> DataFrame:
    """Events and purchases per date, segment, user and session: all that daily traffic needs, in far fewer rows."""
    return events.groupBy(*DAILY_KEY, "user_pseudo_id", "ga_session_id").agg(
        F.count("*").alias("events"), F.count_if(F.col("event_name") == "purchase").alias("purchases")
    )


def stream_daily_traffic(
    spark: SparkSession, data_dir: str, table: str = "web_events_intraday", max_files: int | None = None
) -> DataFrame:
    """Keep exact daily traffic counts per date and segment current; late rows update their date.

    A batch is summed up by user and session before it lands, and the dates it
    touches are counted from such sums.
    """
    src = table_path(data_dir, table)
    out, ck = stream_locations(spark, "live_traffic", src)
    landing = out + "_landing"
    landed_schema = _static_schema(spark, lambda r: _traffic_parts(events_flat(r)))

    def handle(batch: DataFrame, batch_id: int) -> None:
        parts = _traffic_parts(events_flat(batch)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            land_batch(parts, batch_id, landing, "event_date")
            dates = touched_partitions(parts, "event_date")
        finally:
            parts.unpersist()
        if dates:
            landed = read_landed(spark, landing, landed_schema, "event_date", dates)
            replace_report_partitions(traffic_of_parts(landed), out, "event_date")

    foreach_batch_stream(read_table_stream(spark, src, WEB_EVENT, max_files), ck, handle)
    schema = traffic_of_parts(spark.createDataFrame([], landed_schema)).schema
    return read_state(spark, out, schema).select(*schema.fieldNames())


def stream_transactions(
    spark: SparkSession, data_dir: str, table: str = "web_events", max_files: int | None = None
) -> DataFrame:
    """Maintain deduplicated transactions from streamed purchases, upserting by transaction id.

    Valid purchases land in hash buckets of their transaction id; each batch
    recomputes the canonical row of the buckets it touched, so a late but
    earlier purchase replaces the stored one.
    """
    src = table_path(data_dir, table)
    out, ck = stream_locations(spark, "stream_transactions", src)
    landing = out + "_landing"
    flat_schema = _static_schema(spark, events_flat)
    landed_schema = with_int_column(flat_schema, "_bucket")

    def handle(batch: DataFrame, batch_id: int) -> None:
        vp = valid_purchases(events_flat(batch)).withColumn("_bucket", key_bucket("transaction_id"))
        vp = vp.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            land_batch(vp, batch_id, landing, "_bucket")
            buckets = touched_partitions(vp, "_bucket")
        finally:
            vp.unpersist()
        if buckets:
            landed = read_landed(spark, landing, landed_schema, "_bucket", buckets)
            canonical = transactions(landed).withColumn("_bucket", key_bucket("transaction_id"))
            replace_report_partitions(canonical, out, "_bucket")

    foreach_batch_stream(read_table_stream(spark, src, WEB_EVENT, max_files), ck, handle)
    schema = with_int_column(transactions(spark.createDataFrame([], flat_schema)).schema, "_bucket")
    return read_state(spark, out, schema).select(*TRANSACTION_COLUMNS)


def stream_query_usage(
    spark: SparkSession, data_dir: str, max_files: int | None = None
) -> DataFrame:
    """Keep the daily usage report current from the job log read as a stream.

    Daily sums are recomputed for the days a batch touches; the cumulative
    column is then rebuilt over the daily table (one row per day), so a late
    job updates its day and every later running total.
    """
    src = table_path(data_dir, "query_jobs")
    out, ck = stream_locations(spark, "stream_query_usage", src)
    landing, daily_path = out + "_landing", out + "_daily"
    kept_cols = ["usage_date", "job_id", "total_bytes_processed", "total_bytes_billed"]
    landed_schema = billable_jobs(spark.createDataFrame([], QUERY_JOB)).select(*kept_cols).schema

    def handle(batch: DataFrame, batch_id: int) -> None:
        kept = billable_jobs(batch).select(*kept_cols).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            land_batch(kept, batch_id, landing, "usage_date")
            days = touched_partitions(kept, "usage_date")
        finally:
            kept.unpersist()
        if not days:
            return
        landed = read_landed(spark, landing, landed_schema, "usage_date", days)
        daily = landed.groupBy("usage_date").agg(
            F.count(F.lit(1)).alias("query_jobs"),
            F.sum(F.coalesce("total_bytes_processed", F.lit(0))).alias("bytes_processed"),
            F.sum(F.coalesce("total_bytes_billed", F.lit(0))).alias("bytes_billed"),
        )
        replace_report_partitions(daily, daily_path, "usage_date")
        all_days = spark.read.parquet(daily_path)
        running = F.sum("bytes_billed").over(
            Window.orderBy("usage_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        report = all_days.select(
            "usage_date",
            "query_jobs",
            gib("bytes_processed").alias("gib_processed"),
            gib("bytes_billed").alias("gib_billed"),
            gib(running).alias("cumulative_gib_billed"),
        )
        report.write.mode("overwrite").parquet(out)

    foreach_batch_stream(read_table_stream(spark, src, QUERY_JOB, max_files), ck, handle)
    schema = query_usage(spark.createDataFrame([], QUERY_JOB)).schema
    return read_state(spark, out, schema).orderBy(F.desc("usage_date"))


# Reports whose rows depend on the canonical transaction of other rows.


def _session_state(spark: SparkSession, root: str):
    """An updater that keeps the session funnel in user buckets; returns the rebuilt buckets."""
    from clickmart.plans.funnel import identified_events, session_funnel
    from clickmart.streaming.keyed import (
        TransactionState,
        land_and_touch,
        transactions_for_user_buckets,
        user_buckets_of_transactions,
    )

    flat_schema = _static_schema(spark, events_flat)
    tx_state = TransactionState(spark, root, flat_schema)
    ev_landing, sessions = root + "/events_landing", root + "/sessions"
    ev_schema = with_int_column(flat_schema, "_ub")

    def update(flat: DataFrame, batch_id: int) -> list[int]:
        changed = tx_state.update(flat, batch_id)
        ident = identified_events(flat).withColumn("_ub", key_bucket("user_pseudo_id"))
        affected = set(land_and_touch(ident, batch_id, ev_landing, "_ub"))
        if changed is not None:
            affected |= set(user_buckets_of_transactions(changed))
        if affected:
            buckets = sorted(affected)
            events = read_landed(spark, ev_landing, ev_schema, "_ub", buckets).drop("_ub")
            tx = transactions_for_user_buckets(tx_state.read().drop("_tb"), buckets)
            rebuilt = session_funnel(events, tx).withColumn("_ub", key_bucket("user_pseudo_id"))
            replace_report_partitions(rebuilt, sessions, "_ub")
        return sorted(affected)

    def read() -> DataFrame:
        schema = with_int_column(
            session_funnel(spark.createDataFrame([], flat_schema), spark.createDataFrame([], tx_state.table_schema)).schema,
            "_ub",
        )
        return read_state(spark, sessions, schema)

    return update, read


def stream_session_funnel(
    spark: SparkSession, data_dir: str, table: str = "web_events_intraday", max_files: int | None = None
) -> DataFrame:
    """Maintain per-session funnel rows from the live feed, upserted by session.

    Sessions are kept in user buckets; a batch rebuilds the buckets of its
    own events and of users whose transactions it changed, so late events and
    late earlier purchases both land in the right session.
    """
    from clickmart.plans.funnel import SESSION_FUNNEL_COLUMNS

    src = table_path(data_dir, table)
    out, ck = stream_locations(spark, "stream_session_funnel", src)
    update, read = _session_state(spark, out)

    def handle(batch: DataFrame, batch_id: int) -> None:
        flat = events_flat(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            update(flat, batch_id)
        finally:
            flat.unpersist()

    foreach_batch_stream(read_table_stream(spark, src, WEB_EVENT, max_files), ck, handle)
    return read().select(*SESSION_FUNNEL_COLUMNS)


def _funnel_partials(sessions: DataFrame) -> DataFrame:
    """Funnel counts per user bucket, date and segment; they add up exactly across buckets."""
    from clickmart.functions.columns import money
    from clickmart.plans.funnel import ADJACENT_COUNTS, FUNNEL_COUNTS, FUNNEL_KEY, ORDERED_COUNTS

    flags = FUNNEL_COUNTS + ORDERED_COUNTS + ADJACENT_COUNTS
    return sessions.groupBy("_ub", *FUNNEL_KEY).agg(
        F.count(F.lit(1)).alias("total_sessions"),
        F.count_distinct("user_pseudo_id").alias("users"),
        F.count_distinct(F.when(F.col("has_valid_purchase"), F.col("user_pseudo_id"))).alias("purchasers"),
        *[F.count_if(F.col(flag)).alias(name) for name, flag in flags],
        F.sum("transactions").alias("transactions"),
        F.sum(money("purchase_revenue")).alias("purchase_revenue"),
    )


def stream_funnel_performance(
    spark: SparkSession, data_dir: str, table: str = "web_events_intraday", max_files: int | None = None
) -> DataFrame:
    """Keep the funnel table current from the live feed.

    The session state is kept as in ``stream_session_funnel``; per user
    bucket the funnel counts are stored as partial sums (users are whole
    within a bucket, so distinct counts add up), and the table is their sum.
    A late event that moves a session to another date rewrites its bucket's
    partials, so only the final state counts.
    """
    from clickmart.plans.funnel import FUNNEL_KEY, FUNNEL_PERFORMANCE_COLUMNS

    src = table_path(data_dir, table)
    out, ck = stream_locations(spark, "stream_funnel_performance", src)
    update, read = _session_state(spark, out)
    partials_path = out + "/partials"

    def handle(batch: DataFrame, batch_id: int) -> None:
        flat = events_flat(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            buckets = update(flat, batch_id)
        finally:
            flat.unpersist()
        if buckets:
            partial = _funnel_partials(read().where(F.col("_ub").isin(buckets)))
            replace_report_partitions(partial, partials_path, "_ub")

    foreach_batch_stream(read_table_stream(spark, src, WEB_EVENT, max_files), ck, handle)
    partials = read_state(spark, partials_path, _funnel_partials(read()).schema)
    measures = [c for c in FUNNEL_PERFORMANCE_COLUMNS if c not in FUNNEL_KEY]
    totals = partials.groupBy(*FUNNEL_KEY).agg(
        *[F.sum(c).cast("double" if c == "purchase_revenue" else "long").alias(c) for c in measures]
    )
    return totals.select(*FUNNEL_PERFORMANCE_COLUMNS)


def stream_product_performance(
    spark: SparkSession, data_dir: str, table: str = "web_events_intraday", max_files: int | None = None
) -> DataFrame:
    """Keep the daily product table current from the live feed.

    Product item rows are kept in product-key buckets, and purchase items
    also by event key so that the products of a transaction whose canonical
    event changed can be found. A batch rebuilds the product buckets of its
    own items and of those purchases.
    """
    from clickmart.plans.reports import PRODUCT_ITEM_FIELDS, product_performance
    from clickmart.streaming.keyed import TransactionState, bucket_list, land_and_touch, product_items

    src = table_path(data_dir, table)
    out, ck = stream_locations(spark, "stream_product_performance", src)
    flat_schema = _static_schema(spark, events_flat)
    tx_state = TransactionState(spark, out, flat_schema)
    items_landing, keys_landing, table_out = out + "/items_landing", out + "/purchase_keys_landing", out + "/products"

    def items_of(raw: DataFrame) -> DataFrame:
        return product_items(event_items(raw, PRODUCT_ITEM_FIELDS))

    items_schema = _static_schema(spark, items_of)
    keys_schema = _static_schema(
        spark, lambda r: items_of(r).select("event_key", "_pb").withColumn("_eb", key_bucket("event_key"))
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            changed = tx_state.update(events_flat(batch), batch_id)
            items = items_of(batch)
            affected = set(land_and_touch(items, batch_id, items_landing, "_pb"))
            keys = (
                items.where(F.col("event_name") == F.lit("purchase"))
                .select("event_key", "_pb")
                .withColumn("_eb", key_bucket("event_key"))
            )
            land_and_touch(keys, batch_id, keys_landing, "_eb")
        finally:
            batch.unpersist()
        if changed is not None:
            moved = changed.select("event_key").where(F.col("event_key").isNotNull())
            moved = moved.withColumn("_eb", key_bucket("event_key"))
            ebs = bucket_list(moved, "_eb")
            if ebs:
                landed_keys = read_landed(spark, keys_landing, keys_schema, "_eb", ebs)
                affected |= set(bucket_list(landed_keys.join(moved.drop("_eb"), "event_key", "left_semi"), "_pb"))
        if affected:
            buckets = sorted(affected)
            items = read_landed(spark, items_landing, items_schema, "_pb", buckets)
            rebuilt = product_performance(items, tx_state.read().drop("_tb")).withColumn(
                "_pb", key_bucket("product_key")
            )
            # A row without a product stands for each bucket, so that one whose last product is gone is replaced too.
            stand_ins = spark.createDataFrame([(b,) for b in buckets], "_pb int")
            replace_report_partitions(rebuilt.unionByName(stand_ins, allowMissingColumns=True), table_out, "_pb")

    foreach_batch_stream(read_table_stream(spark, src, WEB_EVENT, max_files), ck, handle)
    empty_items = spark.createDataFrame([], items_schema)
    schema = with_int_column(
        product_performance(empty_items, spark.createDataFrame([], tx_state.table_schema)).schema, "_pb"
    )
    return read_state(spark, table_out, schema).where(F.col("product_key").isNotNull()).drop("_pb")
