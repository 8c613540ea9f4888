"""Last-touch revenue attribution: which campaign message preceded each purchase.

Each shop purchase (a ``purchase`` event with a parsed time and a user) is
credited to the latest message sent to the same user at or before the
purchase and less than ``window_days`` days earlier; messages sent at the
same instant go to the smallest campaign key.  Purchases with no such
message are not attributed.  The result has one row per campaign key.

This is an as-of join.  It is written as equi-joins on (user, day): a
purchase looks at the ``window_days`` previous days, where only the last
message of each (user, day) can matter, and at its own day, where it sees
that day's messages up to its time.  So no user's whole message history is
ever paired with their purchases, and the per-day reduction is a combining
aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.operators.dedup import keep_first


def _micros(ts: F.Column) -> F.Column:
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def campaign_revenue_attribution(
    events: DataFrame, messages: DataFrame, campaigns: DataFrame, window_days: int = 7
) -> DataFrame:
    """Attributed purchases, revenue and buyers per campaign key.

    ``events`` are typed shop events carrying ``src_ord`` (one id per row),
    ``messages`` typed messages with ``user_id`` added, ``campaigns`` the
    campaigns table (only known keys are credited).
    """
    purchases = events.where(
        (F.col("event_type") == "purchase") & F.col("event_time").isNotNull() & F.col("user_id").isNotNull()
    ).select(
        F.col("src_ord").alias("pid"), "user_id", F.col("event_time").alias("t"), "price",
        F.to_date("event_time").alias("day"),
    )
    known = campaigns.select("campaign_type_id").distinct()
    touches = (
        messages.where(F.col("sent_at").isNotNull() & F.col("user_id").isNotNull())
        .join(known, "campaign_type_id", "left_semi")
        .groupBy("user_id", "sent_at")
        .agg(F.min("campaign_type_id").alias("key"))
        .withColumns({"day": F.to_date("sent_at"), "us": _micros(F.col("sent_at"))})
    )
    day_last = keep_first(
        touches.select("user_id", "day", "us", "sent_at", "key"), ["user_id", "day"], [-F.col("us")]
    )
    earlier_days = purchases.withColumn(
        "day", F.explode(F.sequence(F.date_sub("day", window_days), F.date_sub("day", 1)))
    ).join(day_last, ["user_id", "day"])
    same_day = purchases.join(touches, ["user_id", "day"]).where(F.col("sent_at") <= F.col("t"))
    cols = ["pid", "user_id", "t", "price", "us", "sent_at", "key"]
    candidates = earlier_days.select(*cols).unionByName(same_day.select(*cols)).where(
        F.col("t") < F.col("sent_at") + F.make_dt_interval(F.lit(window_days))
    )
    credited = keep_first(candidates, ["pid"], [-F.col("us"), F.col("key")])
    per_buyer = credited.groupBy("key", "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("price").alias("revenue")
    )
    return per_buyer.groupBy(F.col("key").alias("campaign_type_id")).agg(
        F.sum("n").cast("bigint").alias("purchases"),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
        F.count(F.lit(1)).alias("buyers"),
    )
