"""Flat event and event-item tables from the nested export.

Both are narrow projections of the raw rows (no shuffle): parameters are
resolved with array lookups inside the row, structs are flattened by field
access, and items are unnested with their position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.functions.columns import composite_key, params_map, parse_yyyymmdd
from clickmart.sources.schemas import ITEM_FIELDS

# Parameters that the flat table resolves, with the typed slot each is read from.
FLAT_PARAMS = [
    ("ga_session_id", "int_value"),
    ("ga_session_number", "int_value"),
    ("page_location", "string_value"),
    ("page_title", "string_value"),
    ("page_referrer", "string_value"),
    ("engagement_time_msec", "int_value"),
    ("session_engaged", "string_value"),
]

# Struct fields copied into the flat table, as (output name, nested source field).
FLAT_STRUCT_FIELDS = [
    ("traffic_source", "traffic_source.source"),
    ("traffic_medium", "traffic_source.medium"),
    ("traffic_campaign", "traffic_source.name"),
    ("device_category", "device.category"),
    ("operating_system", "device.operating_system"),
    ("device_language", "device.language"),
    ("browser", "device.web_info.browser"),
    ("country", "geo.country"),
    ("region", "geo.region"),
    ("city", "geo.city"),
    ("transaction_id", "ecommerce.transaction_id"),
    ("purchase_revenue", "ecommerce.purchase_revenue"),
    ("total_item_quantity", "ecommerce.total_item_quantity"),
    ("unique_items", "ecommerce.unique_items"),
]

EVENTS_FLAT_COLUMNS = (
    [
        "event_date",
        "event_timestamp",
        "event_name",
        "user_pseudo_id",
        "user_first_touch_timestamp",
        "is_active_user",
        "platform",
    ]
    + [name for name, _ in FLAT_PARAMS]
    + [name for name, _ in FLAT_STRUCT_FIELDS]
    + ["event_key"]
)

# Item fields carried into transaction line items.
LINE_ITEM_FIELDS = ITEM_FIELDS[:15]


def event_key() -> Column:
    """``user-rawmicros-name`` from the raw columns; null when any part is null."""
    return composite_key("user_pseudo_id", F.col("event_timestamp").cast("string"), "event_name")


def events_flat(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One flat row per raw event row, 29 columns.

    ``keep`` names extra raw columns to carry along unchanged (for example
    ``shard_date``).
    """
    params = [("is_active_user", "string_value"), *FLAT_PARAMS]
    p = F.col("_params")
    cols = [
        F.col("event_date"),
        F.timestamp_micros("event_timestamp").alias("event_timestamp"),
        F.col("event_name"),
        F.col("user_pseudo_id"),
        F.col("user_first_touch_timestamp"),
        p["is_active_user"]["string_value"].alias("is_active_user"),
        F.col("platform"),
    ]
    cols += [p[k][slot].alias(k) for k, slot in FLAT_PARAMS]
    cols += [F.col(src).alias(name) for name, src in FLAT_STRUCT_FIELDS]
    cols.append(event_key().alias("event_key"))
    cols += [F.col(c) for c in keep or []]
    return raw.withColumn("_params", params_map([k for k, _ in params])).select(*cols)


def event_items(raw: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """One row per element of ``items``, with its 0-based position and event context.

    ``fields`` limits the item fields carried (default: all 19). With a
    subset, the items are unnested from ``arrays_zip`` of the chosen fields,
    which lets the Parquet scan read only those nested columns.
    """
    fields = list(fields) if fields is not None else list(ITEM_FIELDS)
    if len(fields) == len(ITEM_FIELDS):
        items = F.col("items")
    else:
        items = F.arrays_zip(*[F.col(f"items.{f}").alias(f) for f in fields])
    context = [
        parse_yyyymmdd("event_date").alias("event_date"),
        F.timestamp_micros("event_timestamp").alias("event_timestamp"),
        F.col("event_name"),
        F.col("user_pseudo_id"),
        params_map(["ga_session_id"])["ga_session_id"]["int_value"].alias("ga_session_id"),
        F.col("ecommerce.transaction_id").alias("transaction_id"),
        event_key().alias("event_key"),
    ]
    exploded = raw.select(*context, F.posexplode(items).alias("item_index", "item"))
    return exploded.select(
        composite_key("event_key", "item_index").alias("event_item_key"),
        "event_date",
        "event_timestamp",
        "event_name",
        "user_pseudo_id",
        "ga_session_id",
        "transaction_id",
        "event_key",
        F.col("item_index").cast("long").alias("item_index"),
        *[F.col("item")[f].alias(f) for f in fields],
    )


def _param_sql(key: str, slot: str) -> str:
    return f"list_filter(event_params, lambda p: p.key = '{key}')[1].value.{slot}"


def events_flat_select_sql(source: str, where: str = "", extra: str = "") -> str:
    """DuckDB text of the flat-event projection over ``source``."""
    params = ",\n  ".join(f"{_param_sql(k, s)} AS {k}" for k, s in FLAT_PARAMS)
    structs = ",\n  ".join(f"{src} AS {name}" for name, src in FLAT_STRUCT_FIELDS)
    return f"""SELECT
  event_date,
  make_timestamp(event_timestamp) AS event_timestamp,
  event_name,
  user_pseudo_id,
  user_first_touch_timestamp,
  {_param_sql('is_active_user', 'string_value')} AS is_active_user,
  platform,
  {params},
  {structs},
  user_pseudo_id || '-' || CAST(event_timestamp AS VARCHAR) || '-' || event_name AS event_key{extra}
FROM {source}
{where}"""


# Shard range of the default build, as DuckDB text.
DEFAULT_SHARDS_SQL = "WHERE shard_date BETWEEN '20241101' AND '20250131'"

# Reference SQL (DuckDB, over a view named web_events) for the flat event table.
EVENTS_FLAT_SQL = events_flat_select_sql("web_events", DEFAULT_SHARDS_SQL)


def event_items_select_sql(source: str, where: str = "") -> str:
    """DuckDB text of the item unnesting over ``source``."""
    fields = ",\n  ".join(f"item.{f} AS {f}" for f in ITEM_FIELDS)
    return f"""SELECT
  event_key || '-' || CAST(item_index AS VARCHAR) AS event_item_key,
  event_date, event_timestamp, event_name, user_pseudo_id, ga_session_id, transaction_id, event_key,
  item_index,
  {fields}
FROM (
  SELECT
    strptime(event_date, '%Y%m%d')::DATE AS event_date,
    make_timestamp(event_timestamp) AS event_timestamp,
    event_name,
    user_pseudo_id,
    {_param_sql('ga_session_id', 'int_value')} AS ga_session_id,
    ecommerce.transaction_id AS transaction_id,
    user_pseudo_id || '-' || CAST(event_timestamp AS VARCHAR) || '-' || event_name AS event_key,
    unnest(items) AS item,
    unnest(range(len(items)))::BIGINT AS item_index
  FROM {source}
  {where}
)"""


# Reference SQL (DuckDB) for the event item table.
EVENT_ITEMS_SQL = event_items_select_sql("web_events", DEFAULT_SHARDS_SQL)
