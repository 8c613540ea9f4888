"""Declared schemas of the raw inputs and of the normalised tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The eleven message time columns, in table order.
MESSAGE_TIMES = [
    "sent_at",
    "opened_first_time_at",
    "opened_last_time_at",
    "clicked_first_time_at",
    "clicked_last_time_at",
    "unsubscribed_at",
    "hard_bounced_at",
    "soft_bounced_at",
    "complained_at",
    "blocked_at",
    "purchased_at",
]

# The six subject-line flags of a campaign.
SUBJECT_FLAGS = [
    "subject_with_personalization",
    "subject_with_deadline",
    "subject_with_emoji",
    "subject_with_bonuses",
    "subject_with_discount",
    "subject_with_saleout",
]

# The three bulk-campaign flags.
BULK_FLAGS = ["ab_test", "warmup_mode", "is_test"]


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, D, B, T = StringType(), LongType(), IntegerType(), DoubleType(), BooleanType(), TimestampNTZType()
MONEY = DecimalType(19, 2)

RAW_MESSAGES = _struct(
    ("message_id", S),
    ("campaign_id", L),
    ("message_type", S),
    ("client_id", L),
    ("platform", S),
    ("email_provider", S),
    ("stream", S),
    *[(c, S) for c in MESSAGE_TIMES],
)

RAW_CAMPAIGNS = _struct(
    ("id", L),
    ("campaign_type", S),
    ("channel", S),
    ("topic", S),
    ("position", I),
    ("started_at", S),
    ("finished_at", S),
    ("total_count", L),
    ("ab_test", S),
    ("warmup_mode", S),
    ("hour_limit", D),
    ("is_test", S),
    ("subject_length", L),
    *[(c, S) for c in SUBJECT_FLAGS],
)

RAW_FIRST_PURCHASES = _struct(("client_id", L), ("first_purchase_date", S))

RAW_SHOP_EVENTS = _struct(
    ("event_time", S),
    ("event_type", S),
    ("product_id", L),
    ("category_id", L),
    ("category_code", S),
    ("brand", S),
    ("price", S),
    ("user_id", L),
    ("user_session", S),
)

RAW_FRIENDS = _struct(("friend1", L), ("friend2", L))

RAW_BENCH_RUNS = _struct(("query", S), ("run", I), ("postgres", D), ("mongodb", D), ("orioledb", D))

RAW_SCHEMAS = {
    "messages": RAW_MESSAGES,
    "campaigns": RAW_CAMPAIGNS,
    "first_purchases": RAW_FIRST_PURCHASES,
    "shop_events": RAW_SHOP_EVENTS,
    "friends": RAW_FRIENDS,
    "bench_runs": RAW_BENCH_RUNS,
}

USERS = _struct(("user_id", L))
USER_FRIENDS = _struct(("user_id_1", L), ("user_id_2", L))
EVENTS = _struct(
    ("event_time", T),
    ("event_type", S),
    ("product_id", L),
    ("user_id", L),
    ("user_session", S),
    ("price", MONEY),
)
CATEGORIES = _struct(("category_id", L), ("category_code", S))
PRODUCTS = _struct(("id", S), ("product_id", L), ("brand", S), ("category_id", L))
CAMPAIGNS = _struct(
    ("campaign_type_id", S),
    ("campaign_id", L),
    ("campaign_type", S),
    ("channel", S),
    ("topic", S),
    ("position", I),
)
USER_DEVICES = _struct(
    ("client_id", L),
    ("user_id", L),
    ("device_id", L),
    ("first_purchase_date", T),
    ("platform", S),
    ("email_provider", S),
    ("stream", S),
)
MESSAGES = _struct(
    ("message_id", S),
    ("client_id", L),
    ("campaign_type_id", S),
    *[(c, T) for c in MESSAGE_TIMES],
)
BULK_ATTRIBUTES = _struct(
    ("campaign_type_id", S),
    ("started_at", T),
    ("finished_at", T),
    ("total_count", L),
    ("ab_test", B),
    ("warmup_mode", B),
    ("hour_limit", D),
    ("is_test", B),
)
SUBJECT_ATTRIBUTES = _struct(
    ("campaign_type_id", S),
    ("subject_length", L),
    *[(c, B) for c in SUBJECT_FLAGS],
)

# The ten normalised tables, parents before children.
TABLES = {
    "users": USERS,
    "categories": CATEGORIES,
    "campaigns": CAMPAIGNS,
    "user_friends": USER_FRIENDS,
    "events": EVENTS,
    "products": PRODUCTS,
    "user_devices": USER_DEVICES,
    "messages": MESSAGES,
    "bulk_campaign_attributes": BULK_ATTRIBUTES,
    "campaign_subject_attributes": SUBJECT_ATTRIBUTES,
}

# A message document as written to JSON: sent_at wrapped as {"$date": iso}.
MESSAGE_DOCUMENT = _struct(
    ("_id", S),
    ("campaign_id", S),
    ("client_id", L),
    ("sent_at", _struct(("$date", S))),
    *[(c, S) for c in MESSAGE_TIMES[1:]],
)

# Column order of the devices CSV export, which differs from the table's.
DEVICES_CSV = _struct(
    ("client_id", L),
    ("user_id", L),
    ("device_id", L),
    ("platform", S),
    ("email_provider", S),
    ("stream", S),
    ("first_purchase_date", T),
)
