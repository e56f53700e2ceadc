"""Graph views of the clickstream: people behind browser ids, products behind item ids, and important pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.functions.columns import normalize_name, trim_unicode
from clickmart.operators.graph import connected_components, pagerank
from clickmart.plans.commerce import valid_purchases
from clickmart.sources.io import ensure_checkpoint_dir


def cross_device_users(events: DataFrame) -> DataFrame:
    """Browser ids stitched into people: ids sharing a valid transaction id fall in one component.

    Every non-null id is a vertex; ids without a shared order form a
    component of their own.
    """
    users = events.where(F.col("user_pseudo_id").isNotNull()).select(
        F.col("user_pseudo_id").alias("vertex")
    ).distinct()
    links = valid_purchases(events).where(F.col("user_pseudo_id").isNotNull()).select(
        F.col("user_pseudo_id").alias("vertex"), F.col("transaction_id").alias("link")
    )
    linked = connected_components(links)
    labels = users.join(linked, "vertex", "left").select(
        F.col("vertex").alias("user_pseudo_id"), F.coalesce("component", "vertex").alias("component_id")
    )
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component_id").select("user_pseudo_id", "component_id", "component_size")


def page_rank(transitions: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of pages over the weighted graph of page-to-page moves."""
    edges = transitions.select(
        F.col("from_page").alias("src"), F.col("to_page").alias("dst"), F.col("transitions").cast("double").alias("weight")
    )
    return pagerank(edges, damping).select(F.col("node").alias("page"), "rank")


def product_identity_map(items: DataFrame) -> DataFrame:
    """One product for every item id: ids that share a name, directly or over other ids and names, belong together.

    Names are compared as product keys, ids as written. Missing, empty and
    placeholder names link nothing; an id without a name is a group of its own.
    """
    ensure_checkpoint_dir(items.sparkSession)
    unusable = ["", "(not set)"]
    name = normalize_name("item_name")
    pairs = items.where(F.col("item_id").isNotNull() & ~F.lower(trim_unicode("item_id")).isin(unusable)).select(
        "item_id", F.when(~name.isin(unusable), name).alias("name")
    )
    pairs = pairs.distinct().checkpoint()
    linked = connected_components(
        pairs.where("name IS NOT NULL").select(F.col("item_id").alias("vertex"), F.col("name").alias("link"))
    )
    labelled = pairs.join(linked.withColumnRenamed("vertex", "item_id"), "item_id", "left").select(
        "item_id", "name", F.coalesce("component", "item_id").alias("component")
    )
    groups = labelled.groupBy("component").agg(
        F.min("name").alias("product"), F.count_distinct("item_id").alias("item_ids"), F.count_distinct("name").alias("names")
    )
    ids = labelled.select("item_id", "component").distinct()
    return ids.join(groups, "component").select("item_id", "product", "item_ids", "names")
