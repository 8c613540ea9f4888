"""Shop analytics: top products per client, product and category reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.operators.topk import top_k_rows

COUNTED_TYPES = ["view", "purchase"]
TOP_COLUMNS = ["client_id", "product_id", "category_id", "category_code", "event_count"]


def user_product_counts(events: DataFrame, types: list[str] = COUNTED_TYPES) -> DataFrame:
    """Counted events per (user_id, product_id); repeated rows each count.

    The type filter is pushed into the Parquet scan, and map-side partial
    aggregation collapses each task's rows before the shuffle.
    """
    return (
        events.where(F.col("event_type").isin(*types))
        .groupBy("user_id", "product_id")
        .agg(F.count(F.lit(1)).alias("event_count"))
    )


def top_products(
    events: DataFrame,
    devices: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    k: int = 5,
) -> DataFrame:
    """Each client's ``k`` most viewed or purchased products, with categories.

    Events belong to users, so every device of a user shares the user's
    counts and ranking.  The ranking therefore runs once per user, before the
    fan-out to devices: the window is partitioned by user and Spark's
    group-limit keeps only ``k`` rows per user on each side of the shuffle.
    Ties rank by ``product_id`` ascending, nulls last.  A ranked product with
    no products row, or whose category is missing, keeps its slot but yields
    no row; a product in two categories yields two rows.
    """
    return top_products_from_counts(user_product_counts(events), devices, products, categories, k)


def top_products_from_counts(
    counts: DataFrame,
    devices: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    k: int = 5,
) -> DataFrame:
    """``top_products`` from precomputed (user_id, product_id, event_count) rows."""
    ranked = top_k_rows(
        counts,
        ["user_id"],
        [F.col("event_count").desc(), F.col("product_id").asc_nulls_last()],
        k,
    )
    clients = devices.where(F.col("user_id").isNotNull()).select("user_id", "client_id")
    return (
        ranked.join(clients, "user_id")
        .join(products.select("product_id", "category_id"), "product_id")
        .join(categories.select("category_id", "category_code"), "category_id")
        .select(*TOP_COLUMNS)
    )


def ranked_document_products(
    event_docs: DataFrame, product_docs: DataFrame, user_docs: DataFrame, k: int
) -> DataFrame:
    """Rows of the document pipeline: counts joined to products, ranked per user, then devices.

    Categories are attached before ranking, so a product in two categories
    takes two slots and unknown products drop out before ranking.  As with
    ``top_products`` all devices of a user share one ranking, so it is
    computed per user and fanned out to the embedded devices afterwards.
    """
    counts = user_product_counts(event_docs)
    with_products = counts.join(
        product_docs.select("product_id", "category_id", "category_code"), "product_id"
    )
    ranked = top_k_rows(
        with_products,
        ["user_id"],
        [
            F.col("event_count").desc(),
            F.col("product_id").asc_nulls_last(),
            F.col("category_id").asc_nulls_last(),
        ],
        k,
        rank="rank",
    )
    devices = user_docs.select("user_id", F.explode("devices").alias("d")).select(
        "user_id", F.col("d.client_id").alias("client_id")
    )
    return ranked.join(devices, "user_id")


def top_products_documents(
    event_docs: DataFrame, product_docs: DataFrame, user_docs: DataFrame, k: int = 5
) -> DataFrame:
    """Top ``k`` products per client on the document collections, sorted by client."""
    rows = ranked_document_products(event_docs, product_docs, user_docs, k)
    return rows.orderBy("client_id", "rank").select(*TOP_COLUMNS)


def recommendation_lists(
    event_docs: DataFrame, product_docs: DataFrame, user_docs: DataFrame, k: int = 3
) -> DataFrame:
    """One row per client with its top ``k`` products as an array in rank order.

    Each array holds at most ``k`` elements, so the per-client collect is
    bounded.
    """
    rows = ranked_document_products(event_docs, product_docs, user_docs, k)
    item = F.struct(
        F.col("rank"),
        F.struct("product_id", "category_id", "category_code", "event_count").alias("item"),
    )
    return (
        rows.groupBy("client_id")
        .agg(F.sort_array(F.collect_list(item)).alias("ranked"))
        .select("client_id", F.transform("ranked", lambda x: x["item"]).alias("recommendations"))
        .orderBy("client_id")
    )


def product_event_counts(shop_events: DataFrame) -> DataFrame:
    """Views, cart additions, removals and purchases per product, with distinct users.

    The distinct-user count is a two-level aggregate: per (product, user)
    first, then per product, so one popular product is spread over many
    tasks by its users.
    """
    kinds = {"views": "view", "carts": "cart", "removals": "remove_from_cart", "purchases": "purchase"}
    per_user = shop_events.groupBy("product_id", "user_id").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(F.col("event_type") == v).alias(k) for k, v in kinds.items()],
    )
    return per_user.groupBy("product_id").agg(
        F.sum("n").alias("events"),
        *[F.sum(k).alias(k) for k in kinds],
        F.count("user_id").alias("users"),
    )


def category_revenue(events: DataFrame, categories: DataFrame) -> DataFrame:
    """Purchase count, priced count, exact revenue and distinct buyers per category.

    ``events`` is raw shop events with the parsed price in ``price`` and the
    raw ``category_id``; buyers are counted with a two-level aggregate.
    """
    purchases = events.where(F.col("event_type") == "purchase")
    per_buyer = purchases.groupBy("category_id", "user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("price").alias("priced"),
        F.sum("price").alias("revenue"),
    )
    per_category = per_buyer.groupBy("category_id").agg(
        F.sum("n").alias("purchases"),
        F.sum("priced").alias("priced"),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
        F.count("user_id").alias("buyers"),
    )
    return per_category.join(categories, "category_id", "left").select(
        "category_id", "category_code", "purchases", "priced", "revenue", "buyers"
    )


def price_quantiles_by_category(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th-percentile purchase price per category.

    ``percentile_approx`` keeps a bounded Greenwald-Khanna summary per group;
    its answer is an observed value whose rank is within ``n / accuracy`` of
    the exact rank, well inside one percent.
    """
    priced = events.where((F.col("event_type") == "purchase") & F.col("price").isNotNull())
    return priced.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.percentile_approx("price", 0.5, accuracy).cast("decimal(19,2)").alias("median_price"),
        F.percentile_approx("price", 0.9, accuracy).cast("decimal(19,2)").alias("p90_price"),
    )


def session_summary(events: DataFrame) -> DataFrame:
    """One row per shopping session: user, size, time span, purchases, distinct products.

    Sessions are short, but a session id may still be hot; the distinct
    product count is taken per (session, product) first so no session's rows
    gather in one task.
    """
    sessions = events.where(F.col("user_session").isNotNull())
    per_product = sessions.groupBy("user_session", "product_id").agg(
        F.min("user_id").alias("user_id"),
        F.count(F.lit(1)).alias("n"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        F.count_if(F.col("event_type") == "purchase").alias("purchases"),
    )
    return per_product.groupBy("user_session").agg(
        F.min("user_id").alias("user_id"),
        F.sum("n").alias("events"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum("purchases").alias("purchases"),
        F.count("product_id").alias("products"),
    )

