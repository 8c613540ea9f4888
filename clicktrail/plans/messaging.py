"""Message analytics: engagement funnel, daily sends, best send hours and load quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.functions import composite_key, device_id_of, parse_time, user_id_of
from clicktrail.schemas import MESSAGE_TIMES
from clicktrail.session import stored

FUNNEL_STEPS = {
    "opened": ["opened_first_time_at"],
    "clicked": ["clicked_first_time_at"],
    "purchased": ["purchased_at"],
    "unsubscribed": ["unsubscribed_at"],
    "bounced": ["hard_bounced_at", "soft_bounced_at"],
    "complained": ["complained_at"],
}


def campaign_engagement_funnel(messages: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per campaign key: distinct messages sent, opened, clicked, bought from, and so on.

    Messages are first reduced to one row per (campaign key, message id) with
    a flag per step, which both deduplicates reused ids and spreads a very
    large campaign over many tasks; the per-key counts are then plain sums.
    """
    def any_set(cols: list[str]) -> F.Column:
        hit = F.lit(False)
        for c in cols:
            hit = hit | F.col(c).isNotNull()
        return F.max(hit.cast("int"))

    per_message = (
        messages.where(F.col("message_id").isNotNull())
        .groupBy("campaign_type_id", "message_id")
        .agg(*[any_set(cols).alias(step) for step, cols in FUNNEL_STEPS.items()])
    )
    keys = campaigns.select("campaign_type_id").distinct()
    return (
        per_message.join(keys, "campaign_type_id", "left_semi")
        .groupBy("campaign_type_id")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            *[F.sum(step).cast("bigint").alias(step) for step in FUNNEL_STEPS],
        )
    )


def daily_sends_by_channel(messages: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Messages sent and distinct clients reached per UTC day and channel.

    Messages join the distinct (key, channel) pairs of the campaigns, so a
    key listed under two channels counts under each.  Distinct clients use a
    two-level aggregate keyed by (day, channel, client).
    """
    channels = campaigns.select("campaign_type_id", "channel").distinct()
    sent = messages.where(F.col("sent_at").isNotNull()).select(
        "campaign_type_id", "client_id", F.to_date("sent_at").alias("day")
    )
    per_client = (
        sent.join(channels, "campaign_type_id")
        .groupBy("day", "channel", "client_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_client.groupBy("day", "channel").agg(
        F.sum("n").cast("bigint").alias("messages"), F.count("client_id").alias("clients")
    )


def quarantine_reasons(raw_messages: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Raw messages with ``reason``: why the row is refused, or null when it loads.

    Checks run in order and the first failure wins: a client id that does
    not decode to a user and a device; an unparseable send time; another
    non-empty time that does not parse; a campaign key with no exact match;
    a message id shared with a row of different content.
    """
    raw_cols = [c for c in raw_messages.columns if c != "src_ord"]
    key = composite_key("message_type", "campaign_id")
    known_keys = campaigns.select(F.col("campaign_type_id").alias("_key"), F.lit(True).alias("_known")).distinct()
    # An id is reused with different content exactly when the smallest and
    # largest of its whole rows differ: one aggregate, partially combined
    # before the shuffle, instead of a distinct over every column.
    row = F.struct(*[F.col(c) for c in raw_cols])
    contents = raw_messages.groupBy("message_id").agg(
        (~F.min(row).eqNullSafe(F.max(row))).alias("_conflict")
    )
    bad_time = F.lit(False)
    for c in MESSAGE_TIMES[1:]:
        bad_time = bad_time | ((F.coalesce(F.col(c), F.lit("")) != "") & parse_time(c).isNull())
    checked = raw_messages.withColumn("_key", key).join(known_keys, "_key", "left").join(
        contents, "message_id", "left"
    )
    reason = (
        F.when(user_id_of("client_id").isNull() | device_id_of("client_id").isNull(), F.lit("bad_client"))
        .when(parse_time("sent_at").isNull(), F.lit("bad_sent_at"))
        .when(bad_time, F.lit("bad_time"))
        .when(F.col("_known").isNull(), F.lit("unknown_campaign"))
        .when(F.coalesce(F.col("_conflict"), F.lit(False)), F.lit("conflicting_id"))
    )
    extra = ["src_ord"] if "src_ord" in raw_messages.columns else []
    return checked.select(*raw_cols, *extra, reason.alias("reason"))


def client_engagement_history(messages: DataFrame, first_purchases: DataFrame) -> DataFrame:
    """Per client of the messages: send span, message and engagement counts, first purchase.

    ``messages`` is the typed messages table and ``first_purchases`` the raw
    first-purchase rows.  Counts are over message rows (repeats count);
    ``first_purchase_date`` is the earliest parsed date recorded for the
    client, or null.  One aggregate per client, combined map-side, so a
    heavy client costs no more than its partial sums.
    """
    per_client = messages.groupBy("client_id").agg(
        F.min("sent_at").alias("first_sent_at"),
        F.max("sent_at").alias("last_sent_at"),
        F.count(F.lit(1)).alias("messages"),
        F.count("opened_first_time_at").alias("opened"),
        F.count("clicked_first_time_at").alias("clicked"),
        F.count("purchased_at").alias("purchased"),
    )
    earliest = first_purchases.groupBy("client_id").agg(
        F.min(parse_time("first_purchase_date")).alias("first_purchase_date")
    )
    return per_client.join(earliest, "client_id", "left").select(
        "client_id",
        user_id_of("client_id").alias("user_id"),
        "first_sent_at",
        "last_sent_at",
        "messages",
        "opened",
        "clicked",
        "purchased",
        "first_purchase_date",
    )


def client_send_hours(messages: DataFrame) -> DataFrame:
    """Per client of the typed messages, the UTC hour at which it opens most of them.

    Repeated rows count once.  Ties go to the hour with more opens over all
    clients, then to the earlier one; a client that opened nothing gets the
    hour with most opens of all.  Also returns the client's ``opens`` and its
    ``opens_in_hour``.
    """
    opened = messages.where(F.col("opened_first_time_at").isNotNull()).distinct().select(
        "client_id", F.hour("opened_first_time_at").alias("hour"), F.lit(1).alias("n")
    )
    every_client = messages.select("client_id", F.lit(None).cast("int").alias("hour"), F.lit(0).alias("n"))
    by_hour = stored(
        opened.unionByName(every_client).groupBy("client_id", "hour").agg(F.sum("n").alias("n")), "opens_by_hour"
    )
    # At most 24 rows.
    totals = by_hour.where("hour IS NOT NULL").groupBy("hour").agg(F.sum("n").alias("total"))
    busiest = totals.agg(F.min_by("hour", F.struct(-F.col("total"), "hour")).alias("hour"))
    best = F.min_by(F.struct("hour", "n"), F.struct(-F.col("n"), -F.coalesce("total", F.lit(0)), "hour"))
    return (
        by_hour.join(F.broadcast(totals), "hour", "left")
        .groupBy("client_id")
        .agg(best.alias("best"), F.sum("n").alias("opens"))
        .select(
            "client_id",
            F.coalesce("best.hour", busiest.scalar()).alias("send_hour"),
            "opens",
            F.col("best.n").alias("opens_in_hour"),
        )
    )
