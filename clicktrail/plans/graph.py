"""Property graph: one node table per label and one edge table per relationship.

Node tables hold one row per node key.  Edge tables hold ``src`` and
``dst`` keys and are resolved against the node tables with semi joins, so an
edge exists only between existing nodes.  Merging rules follow the usual
graph-store semantics: ``MERGE`` keeps the first row per key and never
changes an existing node; ``MATCH ... SET`` overwrites matched nodes, null
included, and ignores unknown keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.operators.dedup import apply_to_repeats, keep_first, keep_last
from clicktrail.operators.joins import keep_known
from clicktrail.operators.merge import merge_insert_absent, update_matched
from clicktrail.operators.sets import symmetrize_pairs
from clicktrail.schemas import MESSAGE_TIMES, SUBJECT_FLAGS
from clicktrail.sources.raw import ORDER

BULK_PROPERTIES = ["started_at", "finished_at", "total_count", "ab_test", "warmup_mode", "hour_limit", "is_test"]
SUBJECT_PROPERTIES = ["subject_length", *SUBJECT_FLAGS]

# Optional flag of messages: false where no other message has the same id, so
# that neither the node nor the edges of the message can repeat.
REPEATED = "id_repeats"


def resolve_endpoints(edges: DataFrame, src_nodes: DataFrame, src_key: str, dst_nodes: DataFrame, dst_key: str) -> DataFrame:
    """Keep an edge only when both of its endpoints exist as nodes (two semi joins)."""
    kept = edges.join(src_nodes.select(F.col(src_key).alias("src")), "src", "left_semi").join(
        dst_nodes.select(F.col(dst_key).alias("dst")), "dst", "left_semi"
    )
    return kept.select(*edges.columns)


def user_nodes(users: DataFrame) -> DataFrame:
    """One node per distinct non-null user id."""
    return users.where(F.col("user_id").isNotNull()).select("user_id").distinct()


def category_nodes(categories: DataFrame) -> DataFrame:
    """One node per category, carrying its code; merging repeats adds nothing."""
    rows = categories.withColumn("_ord", F.lit(0))
    return merge_insert_absent(None, rows, ["category_id"], ["_ord"]).drop("_ord")


def product_nodes(products: DataFrame) -> DataFrame:
    """One node per product id; the row with the smallest composite id (as text) wins."""
    rows = products.select("product_id", "brand", F.col("id").alias("composite_id"), "category_id")
    return keep_first(rows.where(F.col("product_id").isNotNull()), ["product_id"], ["composite_id"])


def campaign_nodes(campaign_rows: DataFrame, bulk_rows: DataFrame, subject_rows: DataFrame) -> DataFrame:
    """One node per campaign key with bulk and subject attributes as flat properties.

    All inputs carry ``src_ord`` (first file position of each distinct row).
    The earliest campaign row creates the node (empty topic becomes null);
    then the attribute rows are applied in order of first appearance, so the
    last one per key wins and a null in it clears the property.
    """
    base = keep_first(campaign_rows, ["campaign_type_id"], [ORDER]).select(
        "campaign_type_id",
        "campaign_id",
        "campaign_type",
        "channel",
        F.nullif(F.col("topic"), F.lit("")).alias("topic"),
        "position",
        *[F.lit(None).cast(bulk_rows.schema[c].dataType).alias(c) for c in BULK_PROPERTIES],
        *[F.lit(None).cast(subject_rows.schema[c].dataType).alias(c) for c in SUBJECT_PROPERTIES],
    )
    bulk = keep_last(bulk_rows, ["campaign_type_id"], ORDER).select("campaign_type_id", *BULK_PROPERTIES)
    subject = keep_last(subject_rows, ["campaign_type_id"], ORDER).select("campaign_type_id", *SUBJECT_PROPERTIES)
    with_bulk = update_matched(base, bulk, ["campaign_type_id"], BULK_PROPERTIES)
    return update_matched(with_bulk, subject, ["campaign_type_id"], SUBJECT_PROPERTIES)


def repeat_flag(messages: DataFrame) -> list[str]:
    """The flag of repeated ids, if ``messages`` carries it."""
    return [c for c in messages.columns if c == REPEATED]


def message_nodes(messages: DataFrame) -> DataFrame:
    """One node per message id; its first row in file order supplies the eleven times.

    ``messages`` is the typed messages table carrying ``src_ord``.
    """
    rows = messages.select("message_id", *MESSAGE_TIMES, ORDER, *repeat_flag(messages)).where(F.col("message_id").isNotNull())
    return apply_to_repeats(rows, REPEATED, lambda df: keep_first(df, ["message_id"], [ORDER])).drop(ORDER)


def device_nodes(devices: DataFrame) -> DataFrame:
    """One node per client, carrying only its user id (null when it did not decode)."""
    return devices.select("client_id", "user_id").where(F.col("client_id").isNotNull())


def friend_edges(user_friends: DataFrame, users: DataFrame) -> DataFrame:
    """FRIEND_WITH in both directions between known users; a self-pair gives one edge."""
    known = users.select("user_id")
    pairs = resolve_endpoints(
        user_friends.select(F.col("user_id_1").alias("src"), F.col("user_id_2").alias("dst")),
        known,
        "user_id",
        known,
        "user_id",
    )
    return symmetrize_pairs(pairs, "src", "dst")


def belongs_to_edges(products: DataFrame, product_nodes_df: DataFrame, categories: DataFrame) -> DataFrame:
    """BELONGS_TO from a product node to every category of its product rows."""
    edges = products.select(F.col("product_id").alias("src"), F.col("category_id").alias("dst")).distinct()
    return resolve_endpoints(edges, product_nodes_df, "product_id", categories, "category_id")


def sent_message_edges(messages: DataFrame, campaigns: DataFrame) -> DataFrame:
    """SENT_MESSAGE from a campaign node to each message sent under its exact key.

    Every message with an id has a node, so only the campaign is looked up.
    """
    sent = messages.where(F.col("message_id").isNotNull())
    edges = sent.select(F.col("campaign_type_id").alias("src"), F.col("message_id").alias("dst"), *repeat_flag(sent))
    known = edges.join(campaigns.select(F.col("campaign_type_id").alias("src")), "src", "left_semi")
    return apply_to_repeats(known, REPEATED, DataFrame.distinct)


def has_device_edges(devices: DataFrame, users: DataFrame) -> DataFrame:
    """HAS_DEVICE from a known user to each of its devices."""
    edges = devices.select(F.col("user_id").alias("src"), F.col("client_id").alias("dst")).distinct()
    return resolve_endpoints(edges, users, "user_id", devices, "client_id")


def device_received_edges(messages: DataFrame, devices: DataFrame) -> DataFrame:
    """RECEIVED from a device node to each message with an id sent to it."""
    received = messages.where(F.col("message_id").isNotNull())
    edges = received.select(F.col("client_id").alias("src"), F.col("message_id").alias("dst"), *repeat_flag(received))
    return apply_to_repeats(keep_known(edges, "src", devices, "client_id"), REPEATED, DataFrame.distinct)


def user_received_edges(messages: DataFrame, devices: DataFrame, users: DataFrame) -> DataFrame:
    """RECEIVED from a user to each message with an id, derived through the receiving device.

    A user reached on two devices by one message id gets one edge.  Devices
    of unknown users are dropped before the messages are joined, as there are
    far fewer devices than messages.
    """
    owned = devices.select("client_id", "user_id").join(users.select("user_id"), "user_id", "left_semi")
    flag = repeat_flag(messages)
    received = messages.select("client_id", "message_id", *flag).where(F.col("message_id").isNotNull())
    edges = received.join(owned, "client_id").select(F.col("user_id").alias("src"), F.col("message_id").alias("dst"), *flag)
    return apply_to_repeats(edges, REPEATED, DataFrame.distinct)


def performed_event_edges(events: DataFrame, users: DataFrame) -> DataFrame:
    """PERFORMED_EVENT from a user to a product, one per event row (parallel edges stay).

    Every product id of the events has a node, so only the user is looked up
    and no task gathers the events of a popular product.  The events stay
    where they are unless very many of their users are unknown; then adaptive
    execution can split the events of one very busy user.
    """
    edges = events.where(F.col("product_id").isNotNull()).select(
        F.col("user_id").alias("src"),
        F.col("product_id").alias("dst"),
        "event_time",
        "event_type",
        "user_session",
        F.col("price").cast("double").alias("price"),
    )
    return keep_known(edges, "src", users, "user_id")
