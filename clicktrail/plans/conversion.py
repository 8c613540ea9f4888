"""Campaign conversion: how many reached users went on to purchase.

All variants count distinct people per campaign with a two-level aggregate:
first one row per (campaign key, person) carrying a "purchased" flag, then a
plain count and sum per campaign.  That avoids ``count(DISTINCT)`` (which
plans an ``Expand`` that multiplies rows) and spreads a very large campaign
over many tasks, because the first shuffle is keyed by campaign *and*
person.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.functions import percentage

RESULT_COLUMNS = [
    "campaign_id",
    "campaign_type",
    "channel",
    "users_received",
    "users_purchased",
    "purchase_percentage",
]


def reached_people(messages: DataFrame, person: str, purchased: F.Column) -> DataFrame:
    """One row per (campaign_type_id, person) with ``purchased`` true if any message bought."""
    return messages.groupBy("campaign_type_id", person).agg(
        F.max(purchased.cast("int")).alias("purchased")
    )


def summarise(people: DataFrame, campaigns: DataFrame, person: str, rounding: str, on_zero) -> DataFrame:
    """Per-campaign counts from (campaign key, person, purchased) rows.

    ``campaigns`` holds (campaign_type_id, campaign_id, campaign_type,
    channel); a key with several rows yields several groups.  The per-person
    rows are unique within a group, so a plain count equals a distinct count.
    """
    groups = campaigns.select("campaign_type_id", "campaign_id", "campaign_type", "channel").distinct()
    counted = (
        people.join(groups, "campaign_type_id")
        .groupBy("campaign_id", "campaign_type", "channel")
        .agg(
            F.count(person).alias("users_received"),
            F.coalesce(F.sum(F.when(F.col(person).isNotNull(), F.col("purchased"))), F.lit(0))
            .cast("bigint")
            .alias("users_purchased"),
        )
    )
    return counted.withColumn(
        "purchase_percentage",
        percentage("users_purchased", "users_received", rounding=rounding, on_zero=on_zero),
    ).orderBy(F.col("purchase_percentage").desc_nulls_last())


def campaign_conversion(messages: DataFrame, devices: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Distinct users reached and purchasing per (campaign_id, campaign_type, channel).

    ``messages`` is the typed messages table, ``devices`` the user_devices
    table and ``campaigns`` the campaigns table.  Messages that match no
    device or no campaign drop out.  A user reached on two devices counts
    once.  The percentage is exact, rounded half up to two places, and null
    when no user was reached.
    """
    # Join first, then aggregate once per (campaign key, user): a client
    # rarely receives one campaign twice, so aggregating per client first
    # would add a shuffle without shrinking the data.  The join is planned
    # by size (broadcast only when the devices side is small).
    joined = messages.select("client_id", "campaign_type_id", "purchased_at").join(
        devices.select("client_id", "user_id"), "client_id"
    )
    per_user = reached_people(joined, "user_id", F.col("purchased_at").isNotNull())
    return summarise(per_user, campaigns, "user_id", "half_up", None).select(*RESULT_COLUMNS)


def campaign_conversion_documents(message_docs: DataFrame, campaign_docs: DataFrame) -> DataFrame:
    """Conversion on the document collections, counting clients rather than users.

    Each message document joins the campaign document whose ``_id`` is its
    composite ``campaign_id``.  Percentages are rounded half even and are 0
    when nobody was reached.
    """
    messages = message_docs.select(
        F.col("campaign_id").alias("campaign_type_id"), "client_id", "purchased_at"
    )
    people = reached_people(messages, "client_id", F.col("purchased_at").isNotNull())
    campaigns = campaign_docs.select(
        F.col("_id").alias("campaign_type_id"), "campaign_id", "campaign_type", "channel"
    )
    return summarise(people, campaigns, "client_id", "half_even", F.lit(0)).select(*RESULT_COLUMNS)


def campaign_conversion_graph(
    campaign_nodes: DataFrame,
    message_nodes: DataFrame,
    sent_message_edges: DataFrame,
    user_received_edges: DataFrame,
) -> DataFrame:
    """Conversion on the property graph.

    Matches ``(campaign)-[:SENT_MESSAGE]->(message)`` and optionally
    ``(user)-[:RECEIVED]->(message)``.  A campaign whose messages reach no
    known user is kept with 0, 0 and a percentage of 0.
    """
    sent = sent_message_edges.select(F.col("src").alias("campaign_type_id"), F.col("dst").alias("message_id"))
    bought = message_nodes.select("message_id", F.col("purchased_at").isNotNull().alias("bought"))
    receivers = user_received_edges.select(F.col("src").alias("user_id"), F.col("dst").alias("message_id"))
    matched = sent.join(bought, "message_id").join(receivers, "message_id", "left")
    people = reached_people(matched, "user_id", F.col("bought"))
    campaigns = campaign_nodes.select("campaign_type_id", "campaign_id", "campaign_type", "channel")
    return summarise(people, campaigns, "user_id", "half_up", F.lit(0)).select(*RESULT_COLUMNS)


def approx_campaign_reach(
    messages: DataFrame,
    devices: DataFrame,
    campaigns: DataFrame,
    log_entries: int = 14,
) -> DataFrame:
    """Campaign conversion with approximate distinct user counts.

    Each campaign keeps two theta sketches of ``2 ** log_entries`` entries at
    most instead of shuffling one row per user, so the largest campaigns cost
    no more than small ones.  A sketch that is not full is exact, and a full
    one of the default size is off by about 0.8%.
    """
    group = ["campaign_id", "campaign_type", "channel"]
    joined = (
        messages.select("client_id", "campaign_type_id", F.col("purchased_at").isNotNull().alias("bought"))
        .join(devices.select("client_id", "user_id"), "client_id")
        .join(
            campaigns.select("campaign_type_id", *group).distinct(),
            "campaign_type_id",
        )
        .select(*group, "user_id", "bought")
    )
    def users(condition: F.Column) -> F.Column:
        sketch = F.theta_sketch_agg(F.when(condition, F.col("user_id")), log_entries)
        return F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("double")

    out = joined.groupBy(*group).agg(
        users(F.lit(True)).alias("users_received_est"), users(F.col("bought")).alias("users_purchased_est")
    )
    return out.withColumn(
        "purchase_percentage_est",
        F.when(
            F.col("users_received_est") != 0,
            F.lit(100.0) * F.col("users_purchased_est") / F.col("users_received_est"),
        ),
    )
