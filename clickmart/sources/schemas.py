"""Declared input schemas.

Raw exports are always read with these schemas instead of an inferred one:
inference costs an extra pass over the files, silently changes types when a
shard happens to hold only nulls, and turns ``YYYYMMDD`` partition folder
values into integers.
"""

from __future__ import annotations

from pyspark.sql import types as T

PARAM_VALUE = T.StructType(
    [
        T.StructField("string_value", T.StringType()),
        T.StructField("int_value", T.LongType()),
        T.StructField("float_value", T.DoubleType()),
        T.StructField("double_value", T.DoubleType()),
    ]
)

EVENT_PARAM = T.StructType(
    [T.StructField("key", T.StringType()), T.StructField("value", PARAM_VALUE)]
)

ITEM = T.StructType(
    [
        T.StructField("item_id", T.StringType()),
        T.StructField("item_name", T.StringType()),
        T.StructField("item_brand", T.StringType()),
        T.StructField("item_variant", T.StringType()),
        T.StructField("item_category", T.StringType()),
        T.StructField("item_category2", T.StringType()),
        T.StructField("item_category3", T.StringType()),
        T.StructField("item_category4", T.StringType()),
        T.StructField("item_category5", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("item_revenue", T.DoubleType()),
        T.StructField("item_list_id", T.StringType()),
        T.StructField("item_list_name", T.StringType()),
        T.StructField("item_list_index", T.StringType()),
        T.StructField("promotion_id", T.StringType()),
        T.StructField("promotion_name", T.StringType()),
        T.StructField("creative_name", T.StringType()),
        T.StructField("creative_slot", T.StringType()),
    ]
)

ITEM_FIELDS = [f.name for f in ITEM.fields]

WEB_EVENT = T.StructType(
    [
        T.StructField("event_date", T.StringType()),
        T.StructField("event_timestamp", T.LongType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("event_params", T.ArrayType(EVENT_PARAM)),
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField("user_first_touch_timestamp", T.LongType()),
        T.StructField("platform", T.StringType()),
        T.StructField(
            "traffic_source",
            T.StructType(
                [
                    T.StructField("source", T.StringType()),
                    T.StructField("medium", T.StringType()),
                    T.StructField("name", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "device",
            T.StructType(
                [
                    T.StructField("category", T.StringType()),
                    T.StructField("operating_system", T.StringType()),
                    T.StructField("language", T.StringType()),
                    T.StructField(
                        "web_info",
                        T.StructType([T.StructField("browser", T.StringType())]),
                    ),
                ]
            ),
        ),
        T.StructField(
            "geo",
            T.StructType(
                [
                    T.StructField("country", T.StringType()),
                    T.StructField("region", T.StringType()),
                    T.StructField("city", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "ecommerce",
            T.StructType(
                [
                    T.StructField("transaction_id", T.StringType()),
                    T.StructField("purchase_revenue", T.DoubleType()),
                    T.StructField("total_item_quantity", T.LongType()),
                    T.StructField("unique_items", T.LongType()),
                ]
            ),
        ),
        T.StructField("items", T.ArrayType(ITEM)),
        T.StructField("shard_date", T.StringType()),
    ]
)

QUERY_JOB = T.StructType(
    [
        T.StructField("job_id", T.StringType()),
        T.StructField("creation_time", T.TimestampType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("end_time", T.TimestampType()),
        T.StructField("project_id", T.StringType()),
        T.StructField("user_email", T.StringType()),
        T.StructField("job_type", T.StringType()),
        T.StructField("statement_type", T.StringType()),
        T.StructField("priority", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("parent_job_id", T.StringType()),
        T.StructField("query", T.StringType()),
        T.StructField("cache_hit", T.BooleanType()),
        T.StructField("total_bytes_processed", T.LongType()),
        T.StructField("total_bytes_billed", T.LongType()),
        T.StructField("total_slot_ms", T.LongType()),
        T.StructField("error_reason", T.StringType()),
    ]
)
