"""Who buys: value scores, retention by cohort, and clients to remind of their cart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.functions import parse_time, percentage, user_id_of
from clicktrail.operators.ranking import rows_below
from clicktrail.session import stored

LEVELS = 5
OPT_OUTS = ["unsubscribed_at", "complained_at", "hard_bounced_at"]


def level(buyers: DataFrame, value: str, count: int, levels: int = LEVELS) -> Column:
    """From 1 to ``levels``: in which equal share of all buyers a value starts, the lowest being 1.

    Only the lowest value of each level is needed to rate every buyer, so the
    ranking stays with the distinct values and a few of them come back.
    """
    reached = 1 + F.floor(levels * F.col("below") / F.lit(max(count, 1)))
    lowest = rows_below(buyers, value).agg(
        *[F.min(F.when(reached >= k, F.col(value))).cast("string").alias(str(k)) for k in range(2, levels + 1)]
    ).first()
    kind = buyers.schema[value].dataType
    return sum(
        (F.coalesce(F.col(value) >= F.lit(v).cast(kind), F.lit(False)).cast("int") for v in lowest if v is not None), F.lit(1)
    )


def buyer_value_scores(events: DataFrame) -> DataFrame:
    """Rate every buyer from 1 to 5 by last purchase, number of purchases and money spent.

    A score is 1 plus the number of full fifths of all buyers whose value is
    strictly lower, so equal values score equally.  A buyer whose purchases
    have no time comes before all others; missing prices count nothing.
    """
    buyers = stored(
        events.where("event_type = 'purchase' AND user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(
            F.max("event_time").alias("last_purchase"),
            F.count(F.lit(1)).alias("purchases"),
            F.coalesce(F.sum("price"), F.lit(0)).cast("decimal(38,2)").alias("spent"),
        ),
        "buyers",
    )
    count = buyers.count()
    return buyers.select(
        "*",
        level(buyers, "last_purchase", count).alias("recency_score"),
        level(buyers, "purchases", count).alias("frequency_score"),
        level(buyers, "spent", count).alias("money_score"),
    )


def buyer_retention(first_purchases: DataFrame, events: DataFrame) -> DataFrame:
    """Of the users who first purchased in a month, the share that purchased again in each later month.

    ``first_purchases`` is the raw table; a user's first purchase is the
    earliest over all their clients.  Months without a purchase have no row.
    """
    cohorts = (
        first_purchases.select(user_id_of("client_id").alias("user_id"), parse_time("first_purchase_date").alias("first"))
        .where("user_id IS NOT NULL AND first IS NOT NULL")
        .groupBy("user_id")
        .agg(F.trunc(F.min("first").cast("date"), "month").alias("cohort_month"))
    )
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_users"))
    month = F.trunc(F.col("event_time").cast("date"), "month")
    active = (
        events.where("event_type = 'purchase' AND event_time IS NOT NULL").select("user_id", month.alias("month")).distinct()
    )
    since = 12 * (F.year("month") - F.year("cohort_month")) + F.month("month") - F.month("cohort_month")
    return (
        active.join(cohorts, "user_id")
        .groupBy("cohort_month", since.cast("int").alias("months_since"))
        .agg(F.count(F.lit(1)).alias("buyers"))
        .where("months_since > 0")
        .join(sizes, "cohort_month")
        .select(
            "cohort_month", "months_since", "cohort_users", "buyers",
            percentage("buyers", "cohort_users").alias("retention_percentage"),
        )
    )


def abandoned_cart_audience(events: DataFrame, messages: DataFrame) -> DataFrame:
    """Clients to remind of products that their user put in the cart and neither removed nor bought since.

    The latest ``cart`` event of a product decides, and a removal or purchase
    at the same time or later cancels it, in any session.  Clients that
    unsubscribed, complained or bounced for good are left out.
    """
    at, kind = F.col("event_time"), F.col("event_type")
    carted = F.when(kind == "cart", at)
    left = (
        events.where(at.isNotNull() & kind.isin("cart", "remove_from_cart", "purchase"))
        .groupBy("user_id", "product_id")
        .agg(
            F.max(F.when(kind == "cart", F.struct(at.alias("at"), "price"))).alias("cart"),
            F.max(F.when(carted.isNull(), at)).alias("done_at"),
        )
        .where("cart IS NOT NULL AND user_id IS NOT NULL AND product_id IS NOT NULL AND (done_at IS NULL OR done_at < cart.at)")
        .select("user_id", "product_id", F.col("cart.at").alias("carted_at"), F.col("cart.price").alias("price"))
    )
    refused = F.lit(False)
    for column in OPT_OUTS:
        refused = refused | F.col(column).isNotNull()
    clients = (
        messages.groupBy("client_id").agg(F.max(refused).alias("refused")).where("NOT refused")
        .select("client_id", user_id_of("client_id").alias("user_id"))
    )
    return left.join(clients, "user_id").select("client_id", "product_id", "user_id", "carted_at", "price")
