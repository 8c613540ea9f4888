"""What surrounds a message: how many came before it, and whether friends bought too."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.functions import percentage
from clicktrail.operators.joins import join_hot_keys
from clicktrail.operators.ranking import running_totals
from clicktrail.plans.friends import adjacency
from clicktrail.session import stored

OUTCOMES = {
    "opened": "opened_first_time_at", "clicked": "clicked_first_time_at",
    "purchased": "purchased_at", "unsubscribed": "unsubscribed_at",
}
GROUP = ["campaign_id", "campaign_type", "channel"]


def message_load_effect(messages: DataFrame, days: int = 7) -> DataFrame:
    """How messages fared, by the number of messages that the client got in the ``days`` before.

    Rows equal in all columns are one message.  Messages sent at the same
    instant do not count for each other; one sent exactly ``days`` earlier
    does.

    Along the messages of all clients in order of client and time, the number
    sought is the difference of two running totals: at the message, and at the
    start of its time span.  Ranges of that order are counted side by side, so
    a client with very many messages is spread over tasks.
    """
    sent = messages.where("sent_at IS NOT NULL").distinct()
    moments = stored(
        sent.groupBy("client_id", "sent_at").agg(
            F.count(F.lit(1)).alias("messages"), *[F.count(c).alias(n) for n, c in OUTCOMES.items()]
        ),
        "sending_moments",
    )
    # At one instant the starts of spans come before the messages, which they include.
    marks = F.array(
        F.struct(F.col("sent_at").alias("at"), F.lit(1).alias("is_message"), F.col("messages").alias("sent")),
        F.struct((F.col("sent_at") - F.make_dt_interval(F.lit(days))).alias("at"), F.lit(0).alias("is_message"), F.lit(0).cast("long").alias("sent")),
    )
    placed = running_totals(moments.select("*", F.inline(marks)), ["client_id", "at", "is_message"], "sent")
    signed = F.when(F.col("is_message") == 1, F.col("before")).otherwise(-F.col("before"))
    counts = ["messages", *OUTCOMES]
    return (
        placed.groupBy("client_id", "sent_at")
        .agg(F.sum(signed).alias("earlier_messages"), *[F.first(c).alias(c) for c in counts])
        .groupBy("earlier_messages")
        .agg(*[F.sum(c).alias(c) for c in counts])
    )


def campaign_friend_effect(
    messages: DataFrame, devices: DataFrame, campaigns: DataFrame, user_friends: DataFrame, most_friends: int = 1_000_000
) -> DataFrame:
    """Per campaign, how often recipients buy when a friend bought from it too, and when none did.

    Campaigns, recipients and buyers are those of ``campaign_conversion``.
    Each link between a recipient and a friend who bought anything is followed
    from the side with fewer campaigns: from what the friend bought, or from
    what the recipient got.  So there are never more steps than the smaller
    side of each link has campaigns, even between people who take part in very
    many.  A user with more than ``most_friends`` steps has them dealt over tasks.
    """
    keys = campaigns.select("campaign_type_id", *GROUP).distinct()
    # Missing parts of a campaign's key are equal here, so a campaign is compared as one value.
    people = stored(
        messages.select("client_id", "campaign_type_id", "purchased_at")
        .join(devices.select("client_id", "user_id"), "client_id")
        .join(keys, "campaign_type_id")
        .groupBy(F.struct(*GROUP).alias("campaign"), "user_id")
        .agg(F.max(F.col("purchased_at").isNotNull().cast("int")).alias("bought")),
        "campaign_recipients",
    )
    buyers = people.where("bought = 1").select("campaign", F.col("user_id").alias("friend_id"))
    links = stored(
        adjacency(user_friends)
        .select(F.col("src").alias("user_id"), F.col("dst").alias("friend_id"))
        .join(people.groupBy("user_id").agg(F.count(F.lit(1)).alias("got")), "user_id")
        .join(buyers.groupBy("friend_id").agg(F.count(F.lit(1)).alias("bought")), "friend_id"),
        "friend_links",
    )
    from_friend = join_hot_keys(links.where("bought <= got"), buyers, "friend_id", most_friends, "bought")
    from_recipient = join_hot_keys(
        links.where("bought > got"), people.select("campaign", "user_id"), "user_id", most_friends, "got"
    ).join(buyers, ["campaign", "friend_id"], "left_semi")
    influenced = (
        from_friend.select("campaign", "user_id")
        .unionByName(from_recipient.select("campaign", "user_id"))
        .select("*", F.lit(None).cast("int").alias("bought"), F.lit(1).alias("friend"))
    )
    known = F.col("user_id").isNotNull()
    bought, friend = F.col("bought") == 1, F.col("friend") == 1
    return (
        people.withColumn("friend", F.lit(0))
        .unionByName(influenced)
        .groupBy("campaign", "user_id")
        .agg(F.max("bought").alias("bought"), F.max("friend").alias("friend"))
        .where("bought IS NOT NULL")
        .groupBy("campaign")
        .agg(
            F.count_if(known & friend).alias("with_friend"),
            F.count_if(known & friend & bought).alias("with_friend_bought"),
            F.count_if(known & ~friend).alias("without_friend"),
            F.count_if(known & ~friend & bought).alias("without_friend_bought"),
        )
        .select(
            "campaign.*",
            "with_friend", "with_friend_bought", percentage("with_friend_bought", "with_friend").alias("with_friend_percentage"),
            "without_friend", "without_friend_bought",
            percentage("without_friend_bought", "without_friend").alias("without_friend_percentage"),
        )
    )
