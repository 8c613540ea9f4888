"""Normalisation: the five raw inputs to the ten relational tables.

Each builder takes raw DataFrames (as returned by
``clicktrail.sources.raw.read_raw_inputs``) and returns one table.  Builders
whose rule depends on file order read the ``src_ord`` column of their input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.functions import (
    clean_price_decimal,
    composite_key,
    device_id_of,
    parse_flag,
    parse_time,
    user_id_of,
)
from clicktrail.operators.dedup import distinct_rows, keep_most_complete
from clicktrail.schemas import MESSAGE_TIMES, SUBJECT_FLAGS
from clicktrail.sources.raw import ORDER

DEVICE_COLUMNS = [
    "client_id",
    "user_id",
    "device_id",
    "first_purchase_date",
    "platform",
    "email_provider",
    "stream",
]


def build_users(messages: DataFrame, first_purchases: DataFrame) -> DataFrame:
    """Distinct user ids decoded from the client ids of messages and first purchases.

    A client that does not decode yields one null user.  The decode runs
    before the shuffle, so map-side partial aggregation shrinks both inputs to
    their distinct users first.
    """
    ids = messages.select("client_id").unionByName(first_purchases.select("client_id"))
    return ids.select(user_id_of("client_id").alias("user_id")).distinct()


def device_candidates(messages: DataFrame) -> DataFrame:
    """Distinct device rows of messages, with the file position of their first message."""
    return (
        messages.groupBy("client_id", "platform", "email_provider", "stream")
        .agg(F.min(ORDER).alias("message_ord"))
        .withColumns({"user_id": user_id_of("client_id"), "device_id": device_id_of("client_id")})
    )


def first_purchase_dates(first_purchases: DataFrame) -> DataFrame:
    """Distinct parsed (client, first purchase date) pairs with their first file position."""
    return (
        first_purchases.select("client_id", parse_time("first_purchase_date").alias("first_purchase_date"), ORDER)
        .groupBy("client_id", "first_purchase_date")
        .agg(F.min(ORDER).alias("purchase_ord"))
    )


def pick_devices(candidates: DataFrame, dates: DataFrame) -> DataFrame:
    """One device row per client: the most complete candidate, kept whole.

    Every candidate is paired with every first-purchase date of its client
    (or with null).  Ties go to the candidate whose first message came
    earliest, then to the earliest first-purchase row.
    """
    paired = candidates.join(dates, "client_id", "left")
    return keep_most_complete(
        paired.select(*DEVICE_COLUMNS, "message_ord", "purchase_ord"),
        ["client_id"],
        DEVICE_COLUMNS,
        ["message_ord", "purchase_ord"],
    ).select(*DEVICE_COLUMNS)


def build_user_devices(messages: DataFrame, first_purchases: DataFrame) -> DataFrame:
    """One device row per client seen in messages, with its first purchase date."""
    return pick_devices(device_candidates(messages), first_purchase_dates(first_purchases))


def build_user_friends(friends: DataFrame) -> DataFrame:
    """Distinct undirected friend pairs with the smaller id first; self-pairs stay.

    A pair with a missing id is kept as listed, so the audits can report it.
    """
    a, b = F.col("friend1"), F.col("friend2")
    either_null = a.isNull() | b.isNull()
    return friends.select(
        F.when(either_null, a).otherwise(F.least(a, b)).alias("user_id_1"),
        F.when(either_null, b).otherwise(F.greatest(a, b)).alias("user_id_2"),
    ).distinct()


def build_categories(shop_events: DataFrame) -> DataFrame:
    """One row per category with its smallest non-null code (binary order)."""
    return shop_events.groupBy("category_id").agg(F.min("category_code").alias("category_code"))


def build_products(shop_events: DataFrame) -> DataFrame:
    """One row per ``<product_id>_<category_id>``, preferring a row with a brand.

    Among equally complete candidates the one seen first in file order wins.
    """
    candidates = distinct_rows(shop_events, ["product_id", "brand", "category_id"], first=ORDER)
    keyed = candidates.withColumn("id", composite_key("product_id", "category_id"))
    return keep_most_complete(
        keyed.select("id", "product_id", "brand", "category_id", ORDER),
        ["id"],
        ["product_id", "brand", "category_id"],
        [ORDER],
    ).select("id", "product_id", "brand", "category_id")


def build_events(shop_events: DataFrame, keep_order: bool = False) -> DataFrame:
    """Typed shop events: parsed time and price, six columns, every row kept.

    An input that carries ``client_id`` instead of ``user_id`` has the user
    decoded from it.
    """
    user = F.col("user_id") if "user_id" in shop_events.columns else user_id_of("client_id")
    cols = [
        parse_time("event_time").alias("event_time"),
        F.col("event_type"),
        F.col("product_id"),
        user.alias("user_id"),
        F.col("user_session"),
        clean_price_decimal("price").alias("price"),
    ]
    if keep_order:
        cols.append(F.col(ORDER))
    return shop_events.select(*cols)


def campaign_key() -> F.Column:
    """``<campaign_type>_<id>`` of a raw campaign row, with no trimming or case change."""
    return composite_key("campaign_type", "id")


def campaign_rows(campaigns: DataFrame) -> DataFrame:
    """Distinct campaign rows, each with the file position of its first copy."""
    return (
        campaigns.select(
            campaign_key().alias("campaign_type_id"),
            F.col("id").alias("campaign_id"),
            "campaign_type",
            "channel",
            "topic",
            "position",
            ORDER,
        )
        .groupBy("campaign_type_id", "campaign_id", "campaign_type", "channel", "topic", "position")
        .agg(F.min(ORDER).alias(ORDER))
    )


def build_campaigns(campaigns: DataFrame) -> DataFrame:
    """Distinct campaigns over all six columns, keyed by ``<type>_<id>``."""
    return campaign_rows(campaigns).drop(ORDER)


def build_messages(messages: DataFrame, keep_order: bool = False, extra: Sequence[str] = ()) -> DataFrame:
    """Typed messages: eleven parsed times and the campaign key, every row kept.

    ``extra`` names raw columns to pass on as they are.
    """
    cols = [
        F.col("message_id"),
        F.col("client_id"),
        composite_key("message_type", "campaign_id").alias("campaign_type_id"),
        *[parse_time(c).alias(c) for c in MESSAGE_TIMES],
    ]
    if keep_order:
        cols.append(F.col(ORDER))
    return messages.select(*cols, *extra)


def bulk_attribute_rows(campaigns: DataFrame) -> DataFrame:
    """Distinct parsed bulk attributes, each with the file position of its first copy."""
    parsed = campaigns.where(F.col("campaign_type") == "bulk").select(
        campaign_key().alias("campaign_type_id"),
        parse_time("started_at").alias("started_at"),
        parse_time("finished_at").alias("finished_at"),
        F.col("total_count"),
        parse_flag("ab_test").alias("ab_test"),
        parse_flag("warmup_mode").alias("warmup_mode"),
        F.col("hour_limit"),
        parse_flag("is_test").alias("is_test"),
        F.col(ORDER),
    )
    cols = [c for c in parsed.columns if c != ORDER]
    return distinct_rows(parsed, cols, first=ORDER)


def build_bulk_attributes(campaigns: DataFrame) -> DataFrame:
    """Distinct schedule, volume and test settings of bulk campaigns."""
    return bulk_attribute_rows(campaigns).drop(ORDER)


def subject_attribute_rows(campaigns: DataFrame) -> DataFrame:
    """Distinct parsed subject attributes, each with the file position of its first copy."""
    parsed = campaigns.select(
        campaign_key().alias("campaign_type_id"),
        F.col("subject_length"),
        *[parse_flag(c).alias(c) for c in SUBJECT_FLAGS],
        F.col(ORDER),
    )
    cols = [c for c in parsed.columns if c != ORDER]
    return distinct_rows(parsed, cols, first=ORDER)


def build_subject_attributes(campaigns: DataFrame) -> DataFrame:
    """Distinct subject length and six subject flags, for every campaign type."""
    return subject_attribute_rows(campaigns).drop(ORDER)

