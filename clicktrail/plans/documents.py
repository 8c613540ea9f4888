"""Document collections: nested users, products, events, campaigns and messages.

Each builder returns a DataFrame whose rows are documents: nested
``StructType`` / ``ArrayType`` columns stand in for sub-documents and
arrays.  Times inside documents are ISO-8601 text, and "date" fields are
wrapped as ``{"$date": iso}`` the way extended JSON writes them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from clicktrail.functions import clean_price_double, iso_text, parse_time
from clicktrail.operators.dedup import keep_first, keep_last
from clicktrail.operators.joins import lookup_nested
from clicktrail.operators.sets import symmetrize_pairs
from clicktrail.schemas import MESSAGE_TIMES, SUBJECT_FLAGS
from clicktrail.sources.raw import ORDER

# Fields of an embedded device, in document order.
DEVICE_FIELDS = ["device_id", "first_purchase_date", "platform", "email_provider", "stream", "client_id"]

def document_id(identity: Column) -> Column:
    """A 24-hex-digit document id: the identity number in hexadecimal, zero padded.

    Distinct identities give distinct ids and the same identity always gives
    the same id, so reloads are repeatable.
    """
    return F.lower(F.lpad(F.hex(identity.cast("bigint")), 24, "0"))


def wrap_date(ts: Column) -> Column:
    """``{"$date": iso}`` for a timestamp, or a null struct when it is null."""
    return F.when(ts.isNotNull(), F.struct(iso_text(ts).alias("$date")))


def unwrap_date(doc_date: Column) -> Column:
    """The ISO text inside a ``{"$date": iso}`` struct."""
    return doc_date.getField("$date")


def user_documents(users: DataFrame, user_friends: DataFrame, devices: DataFrame) -> DataFrame:
    """One document per non-null user with a sorted friend list and its devices.

    ``friends`` holds the distinct ids paired with the user in either
    position (a self-pair adds the user once; unknown users are kept).
    ``devices`` is ordered by ``client_id``, with ``device_id`` -1 and
    ``stream`` '' when missing.  Both arrays are ``[]`` when empty.  Each
    array is gathered per user after the pairs were deduplicated, so only
    the document's own elements meet in one task.
    """
    known = users.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    pairs = symmetrize_pairs(user_friends, "user_id_1", "user_id_2").select(
        F.col("user_id_1").alias("user_id"), F.col("user_id_2").alias("friend")
    )
    friends = pairs.groupBy("user_id").agg(F.sort_array(F.collect_list("friend")).alias("friends"))
    device_rows = devices.where(F.col("user_id").isNotNull()).select(
        "user_id",
        F.coalesce("device_id", F.lit(-1).cast("bigint")).alias("device_id"),
        iso_text("first_purchase_date").alias("first_purchase_date"),
        "platform",
        "email_provider",
        F.coalesce("stream", F.lit("")).alias("stream"),
        "client_id",
    )
    with_friends = known.join(friends, "user_id", "left")
    with_devices = lookup_nested(
        with_friends, device_rows, "user_id", "user_id", "devices", DEVICE_FIELDS, order="client_id"
    )
    return with_devices.select(
        document_id(F.col("user_id")).alias("_id"),
        "user_id",
        F.coalesce("friends", F.array().cast(ArrayType(LongType()))).alias("friends"),
        "devices",
    )


def product_documents(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product documents keyed by the composite id, with the category code inlined."""
    return products.join(categories, "category_id", "left").select(
        F.col("id").alias("_id"), "product_id", "brand", "category_id", "category_code"
    )


def event_documents(shop_events: DataFrame) -> DataFrame:
    """Typed event documents from raw shop events carrying ``src_ord``.

    ``_id`` derives from the row's file position, so repeated rows stay
    separate documents and every load gives the same ids.  ``price`` is the
    raw text without ``$`` and ``,`` as an unrounded double.
    """
    return shop_events.select(
        document_id(F.col(ORDER)).alias("_id"),
        wrap_date(parse_time("event_time")).alias("event_time"),
        "event_type",
        "product_id",
        "user_id",
        "user_session",
        clean_price_double("price").alias("price"),
    )


def campaign_documents(campaign_rows: DataFrame, bulk_rows: DataFrame, subject_rows: DataFrame) -> DataFrame:
    """One campaign document per campaign key, with optional attribute sub-documents.

    Inputs carry ``src_ord``, the file position of each distinct row's first
    copy.  The first listed row of a key supplies the campaign fields, as a
    unique ``_id`` keeps the first insert.  For the attribute tables a later
    row replaces an earlier one.  Missing flags become false, and a key with
    no attribute row has a null sub-document.
    """
    base = keep_first(campaign_rows, ["campaign_type_id"], [ORDER]).drop(ORDER)
    bulk = keep_last(bulk_rows, ["campaign_type_id"], ORDER).select(
        "campaign_type_id",
        F.struct(
            iso_text("started_at").alias("started_at"),
            iso_text("finished_at").alias("finished_at"),
            F.col("total_count"),
            F.coalesce("ab_test", F.lit(False)).alias("ab_test"),
            F.coalesce("warmup_mode", F.lit(False)).alias("warmup_mode"),
            F.col("hour_limit"),
            F.coalesce("is_test", F.lit(False)).alias("is_test"),
        ).alias("bulk_attributes"),
    )
    subject = keep_last(subject_rows, ["campaign_type_id"], ORDER).select(
        "campaign_type_id",
        F.struct(
            F.col("subject_length"),
            *[F.coalesce(c, F.lit(False)).alias(c) for c in SUBJECT_FLAGS],
        ).alias("subject_attributes"),
    )
    return (
        base.join(bulk, "campaign_type_id", "left")
        .join(subject, "campaign_type_id", "left")
        .select(
            F.col("campaign_type_id").alias("_id"),
            "campaign_id",
            "campaign_type",
            "channel",
            "topic",
            "position",
            "bulk_attributes",
            "subject_attributes",
        )
    )


def message_documents(messages: DataFrame) -> DataFrame:
    """One document per typed message row, with a wrapped send date and ten ISO times.

    ``campaign_id`` holds the composite campaign key; ``client_id`` stays an
    exact 64-bit integer.  A ``src_ord`` column, when present, is carried
    along for ordered exports.
    """
    extra = [ORDER] if ORDER in messages.columns else []
    return messages.select(
        F.col("message_id").alias("_id"),
        F.col("campaign_type_id").alias("campaign_id"),
        "client_id",
        wrap_date(F.col("sent_at")).alias("sent_at"),
        *[iso_text(c).alias(c) for c in MESSAGE_TIMES[1:]],
        *extra,
    )

