"""Product, merchandising and customer reports over items and transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.functions.columns import is_blank, money, normalize_name, safe_ratio
from clickmart.operators.relational import top_n_per_group
from clickmart.plans.reports import kept_item_name


def top_products_daily(product_performance: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best-selling products of each day by item revenue."""
    selling = product_performance.where(F.col("item_revenue") > 0)
    top = top_n_per_group(
        selling, ["event_date"], [F.desc("item_revenue"), F.desc("units_purchased"), F.asc("product_key")], n
    )
    return top.select("event_date", F.col("rank").cast("int"), "product_key", "item_revenue", "units_purchased")


def item_list_performance(items: DataFrame) -> DataFrame:
    """Daily impressions, selections and selection rate of each product list."""
    lists = items.where(
        F.col("event_name").isin("view_item_list", "select_item")
        & F.col("item_list_name").isNotNull()
        & (F.col("item_list_name") != F.lit("(not set)"))
    )
    daily = lists.groupBy("event_date", "item_list_name").agg(
        F.count_if(F.col("event_name") == F.lit("view_item_list")).alias("impressions"),
        F.count_if(F.col("event_name") == F.lit("select_item")).alias("selections"),
    )
    return daily.select(
        "event_date", "item_list_name", "impressions", "selections",
        safe_ratio("selections", "impressions").alias("selection_rate"),
    )


def promotion_performance(items: DataFrame) -> DataFrame:
    """Views, selections, reach and selection rate of each promotion creative."""
    promos = items.where(
        F.col("event_name").isin("view_promotion", "select_promotion")
        & F.col("promotion_id").isNotNull()
        & (F.col("promotion_id") != F.lit("(not set)"))
    )
    per = promos.groupBy("promotion_id", "promotion_name", "creative_slot").agg(
        F.count_if(F.col("event_name") == F.lit("view_promotion")).alias("views"),
        F.count_if(F.col("event_name") == F.lit("select_promotion")).alias("selects"),
        F.count_distinct("user_pseudo_id").alias("users"),
    )
    return per.select(
        "promotion_id", "promotion_name", "creative_slot", "views", "selects", "users",
        safe_ratio("selects", "views").alias("select_rate"),
    )


def item_price_ranges(items: DataFrame) -> DataFrame:
    """Observed price range and first and last sighting of each item id."""
    priced = items.where(F.col("item_id").isNotNull() & F.col("price").isNotNull())
    per = priced.groupBy("item_id").agg(
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.count_distinct("price").alias("distinct_prices"),
        F.min("event_date").alias("first_seen"),
        F.max("event_date").alias("last_seen"),
    )
    return per.withColumn("price_changed", F.col("distinct_prices") > 1)


def abandoned_cart_items(items: DataFrame, sessions: DataFrame) -> DataFrame:
    """Products added to carts in sessions that never purchased: sessions, cart rows, listed value."""
    abandoned = sessions.where(F.col("has_add_to_cart") & ~F.col("has_valid_purchase")).select(
        "user_pseudo_id", "ga_session_id"
    )
    carts = items.where((F.col("event_name") == F.lit("add_to_cart")) & kept_item_name())
    carts = carts.join(abandoned, ["user_pseudo_id", "ga_session_id"], "left_semi")
    value = money(F.coalesce("price", F.lit(0.0))) * F.coalesce("quantity", F.lit(1))
    return carts.groupBy(normalize_name("item_name").alias("product_key")).agg(
        F.count_distinct("user_pseudo_id", "ga_session_id").alias("abandoned_sessions"),
        F.count(F.lit(1)).alias("cart_item_rows"),
        F.sum(value).cast("double").alias("cart_value"),
    )


def category_revenue(transaction_items: DataFrame) -> DataFrame:
    """Daily line items, units and item revenue per top-level category of canonical purchases."""
    return transaction_items.groupBy("purchase_date", "item_category").agg(
        F.count(F.lit(1)).alias("item_rows"),
        F.sum(F.coalesce("quantity", F.lit(0))).cast("long").alias("units"),
        F.sum(money(F.coalesce("item_revenue", F.lit(0.0)))).cast("double").alias("revenue"),
    )


def approx_price_quantiles(transaction_items: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per product: exact purchased-row count and approximate median and 90th percentile unit price."""
    rows = transaction_items.where(F.col("price").isNotNull() & kept_item_name())
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    per = rows.groupBy(normalize_name("item_name").alias("product_key")).agg(
        F.count(F.lit(1)).alias("rows"), q.alias("q")
    )
    return per.select("product_key", "rows", F.col("q")[0].alias("p50_price"), F.col("q")[1].alias("p90_price"))


def geo_revenue(transactions: DataFrame) -> DataFrame:
    """Deduplicated sales by country, region and city over the whole range."""
    per = transactions.groupBy("country", "region", "city").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct("user_pseudo_id").alias("purchasers"),
        F.sum(money("purchase_revenue")).alias("_revenue"),
    )
    return per.select(
        "country", "region", "city", "transactions", "purchasers",
        F.col("_revenue").cast("double").alias("revenue"),
        (F.col("_revenue") / F.col("transactions")).cast("double").alias("average_order_value"),
    )


def user_purchase_summary(transactions: DataFrame) -> DataFrame:
    """Per buyer: orders, revenue, first and last purchase, active days and repeat-buyer flag."""
    per = (
        transactions.where(F.col("user_pseudo_id").isNotNull())
        .groupBy("user_pseudo_id")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.sum(money("purchase_revenue")).cast("double").alias("revenue"),
            F.min("transaction_timestamp").alias("first_purchase_at"),
            F.max("transaction_timestamp").alias("last_purchase_at"),
            F.count_distinct("transaction_date").alias("active_days"),
        )
    )
    return per.withColumn("repeat_buyer", F.col("transactions") > 1)


# Stage names in funnel order, with the session funnel column holding each stage's first time.
STAGE_TIMES = [
    ("view_item", "first_view_item_at"),
    ("add_to_cart", "first_add_to_cart_at"),
    ("begin_checkout", "first_begin_checkout_at"),
    ("add_shipping_info", "first_add_shipping_info_at"),
    ("add_payment_info", "first_add_payment_info_at"),
    ("purchase", "first_valid_purchase_at"),
]


def stage_paths(sessions: DataFrame) -> DataFrame:
    """How often each order of first-reached stages occurs, with its revenue.

    The path is built inside each row (sort the reached stages by time, ties
    in funnel order), so only one row per session is aggregated.
    """
    reached = F.array(
        *[
            F.when(F.col(t).isNotNull(), F.struct(F.col(t).alias("t"), F.lit(i).alias("i"), F.lit(n).alias("n")))
            for i, (n, t) in enumerate(STAGE_TIMES)
        ]
    )
    ordered = F.array_sort(F.filter(reached, lambda x: x.isNotNull()))
    path = F.array_join(F.transform(ordered, lambda x: x["n"]), ">")
    return sessions.groupBy(path.alias("path")).agg(
        F.count(F.lit(1)).alias("sessions"), F.sum(money("purchase_revenue")).cast("double").alias("revenue")
    )


def basket_products(transaction_items: DataFrame) -> DataFrame:
    """Distinct ``(transaction_id, product)`` pairs of canonical purchases with a usable item name."""
    named = transaction_items.where(F.col("item_name").isNotNull() & ~is_blank("item_name"))
    return named.select("transaction_id", normalize_name("item_name").alias("product")).distinct()


def basket_pairs(transaction_items: DataFrame, min_transactions: int = 2) -> DataFrame:
    """Unordered product pairs bought together in at least ``min_transactions`` transactions, with support."""
    from clickmart.operators.cooccurrence import cooccurrence_counts

    baskets = basket_products(transaction_items)
    pairs = cooccurrence_counts(baskets, "transaction_id", "product").where(
        F.col("together") >= min_transactions
    )
    total = baskets.agg(F.count_distinct("transaction_id").alias("_baskets"))
    # One-row side: the number of baskets.
    joined = pairs.join(F.broadcast(total), how="inner", on=F.lit(True))
    return joined.select(
        F.col("item_a").alias("product_a"),
        F.col("item_b").alias("product_b"),
        F.col("together").alias("transactions"),
        safe_ratio("together", "_baskets").alias("support"),
    )


def basket_pairs_lift(transaction_items: DataFrame, min_transactions: int = 2) -> DataFrame:
    """Pairs of ``basket_pairs`` with the confidence of each direction and their lift over chance."""
    pairs = basket_pairs(transaction_items, min_transactions)
    baskets = basket_products(transaction_items)
    holding = baskets.groupBy("product").agg(F.count(F.lit(1)).cast("double").alias("n"))
    total = baskets.agg(F.count_distinct("transaction_id").alias("baskets"))
    rated = pairs.join(holding.select(F.col("product").alias("product_a"), F.col("n").alias("n_a")), "product_a")
    rated = rated.join(holding.select(F.col("product").alias("product_b"), F.col("n").alias("n_b")), "product_b")
    # One-row side: the number of baskets.
    return rated.join(F.broadcast(total), how="inner", on=F.lit(True)).select(
        "product_a", "product_b", "transactions", "support",
        (F.col("transactions") / F.col("n_a")).alias("confidence_a_to_b"),
        (F.col("transactions") / F.col("n_b")).alias("confidence_b_to_a"),
        (F.col("transactions").cast("double") * F.col("baskets") / (F.col("n_a") * F.col("n_b"))).alias("lift"),
    )
