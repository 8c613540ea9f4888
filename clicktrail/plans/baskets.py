"""Products that belong together, and what each user may want next, learned from shop sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.operators.joins import join_hot_keys
from clicktrail.operators.topk import top_k_rows
from clicktrail.plans.products import COUNTED_TYPES
from clicktrail.session import stored

# A session with more products than this is compared in blocks, each pair of blocks for itself.
BLOCK_PRODUCTS = 500


def session_products(events: DataFrame) -> DataFrame:
    """Distinct (user_session, product_id) of views and purchases."""
    return (
        events.where(F.col("event_type").isin(*COUNTED_TYPES) & F.col("user_session").isNotNull() & F.col("product_id").isNotNull())
        .select("user_session", "product_id")
        .distinct()
    )


def products_together(held: DataFrame, block_products: int = BLOCK_PRODUCTS) -> DataFrame:
    """In how many sessions each two products meet: ``low`` < ``high`` and ``together``.

    ``held`` has distinct (user_session, product_id) rows.  The products of a
    large session are dealt into blocks, and every two of its blocks meet by
    themselves, so one task never pairs more than about ``block_products``
    squared products of a session, and every pair meets exactly once.
    """
    large = (
        held.groupBy("user_session").agg(F.count(F.lit(1)).alias("_held")).where(F.col("_held") > block_products)
        .select("user_session", F.ceil(F.col("_held") / block_products).cast("int").alias("_blocks"))
    )
    # One row for at least ``block_products`` rows of ``held``.
    dealt = held.join(F.broadcast(large), "user_session", "left").select(
        "user_session", "product_id", F.coalesce("_blocks", F.lit(1)).alias("_blocks")
    ).withColumn("_own", F.pmod(F.xxhash64("product_id"), F.col("_blocks")).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    lows = dealt.select("user_session", F.col("product_id").alias("low"), F.col("_own").alias("_a"), every.alias("_b"))
    highs = dealt.select("user_session", F.col("product_id").alias("high"), F.col("_own").alias("_b"), every.alias("_a"))
    return (
        lows.join(highs, ["user_session", "_a", "_b"])
        .where("low < high")
        .groupBy("low", "high")
        .agg(F.count(F.lit(1)).alias("together"))
    )


def related_products(events: DataFrame, k: int = 10, block_products: int = BLOCK_PRODUCTS) -> DataFrame:
    """For each product, the ``k`` others that share most sessions with it.

    A session holds a product that was viewed or purchased in it, however
    often.  Ties go to the smaller product id.  ``sessions`` counts those that
    hold the product.
    """
    held = stored(session_products(events), "session_products")
    pairs = stored(products_together(held, block_products), "products_together")
    both = F.array(
        F.struct(F.col("low").alias("product_id"), F.col("high").alias("related_product_id")),
        F.struct(F.col("high").alias("product_id"), F.col("low").alias("related_product_id")),
    )
    ranked = top_k_rows(
        pairs.select(F.inline(both), F.col("together").alias("sessions_together")),
        ["product_id"],
        [F.col("sessions_together").desc(), F.col("related_product_id").asc()],
        k,
        rank="rank",
    )
    sessions = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("sessions"))
    return ranked.join(sessions, "product_id").select(
        "product_id", "related_product_id", "rank", "sessions_together", "sessions"
    )


def recommend_products(events: DataFrame, k: int = 10, days: int = 30, own_share: float = 0.2) -> DataFrame:
    """For each user, the ``k`` products that they are likeliest to want next.

    Learns from events with a time more than ``days`` before the latest.  A
    product scores by how often sessions with the user's own products held it
    too, weighted by how much of the user's activity each of these makes up; a
    user's own products count as held together with themselves ``own_share``
    of the time.  How popular a product is with everyone is added, so that
    users with little history get popular products.  Ties go to the smaller
    product id.  Returns ``user_id``, ``rank``, ``product_id`` and ``score``.
    """
    timed = events.where("event_time IS NOT NULL AND product_id IS NOT NULL AND user_id IS NOT NULL")
    latest = timed.agg(F.max("event_time").cast("string")).first()[0]
    cutoff = F.lit(latest).cast("timestamp_ntz") - F.make_dt_interval(F.lit(days))
    past = timed.where(F.col("event_time") < cutoff)
    counts = stored(past.groupBy("user_id", "product_id").agg(F.count(F.lit(1)).alias("n")), "user_products")
    totals = counts.groupBy("product_id").agg(F.sum("n").alias("n"))
    rows = counts.agg(F.sum("n")).first()[0]
    if not rows:
        return counts.select("user_id", F.lit(1).alias("rank"), "product_id", F.lit(0.0).alias("score")).limit(0)
    share = (F.col("n") / F.lit(float(rows))).alias("popularity")
    popularity = totals.select("product_id", share)
    # These few rows complete the lists of all users.
    popular = [r["product_id"] for r in totals.orderBy(F.col("n").desc(), "product_id").limit(k).collect()]

    related = related_products(past, k).select(
        "product_id", "related_product_id", (F.col("sessions_together") / F.col("sessions")).alias("chance")
    )
    itself = counts.select("product_id").distinct().select(
        "product_id", F.col("product_id").alias("related_product_id"), F.lit(own_share).alias("chance")
    )
    activity = counts.groupBy("user_id").agg(F.sum("n").alias("all"))
    weighted = counts.join(activity, "user_id").select("user_id", "product_id", (F.col("n") / F.col("all")).alias("weight"))
    found = join_hot_keys(stored(weighted, "user_interests"), related.unionByName(itself), "product_id").select(
        "user_id", F.col("related_product_id").alias("product_id"), (F.col("weight") * F.col("chance")).alias("score")
    )
    filled = activity.select("user_id", F.explode(F.array(*map(F.lit, popular))).alias("product_id"), F.lit(0.0).alias("score"))
    scored = found.unionByName(filled).groupBy("user_id", "product_id").agg(F.sum("score").alias("score"))
    return top_k_rows(
        scored.join(popularity, "product_id").select("user_id", "product_id", (F.col("score") + F.col("popularity")).alias("score")),
        ["user_id"],
        [F.col("score").desc(), F.col("product_id").asc()],
        k,
        rank="rank",
    ).select("user_id", "rank", "product_id", "score")
