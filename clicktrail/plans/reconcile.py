"""Compare what the relational tables, the document collections and the property graph hold."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.operators.sets import union_all


def record_keys(records: Mapping[str, tuple[DataFrame, Column | str]]) -> DataFrame:
    """``entity`` and ``record_key`` of every record with a key, the key as text."""
    return union_all(
        *[
            df.select(F.lit(entity).alias("entity"), (F.col(key) if isinstance(key, str) else key).cast("string").alias("record_key"))
            for entity, (df, key) in records.items()
        ]
    ).where(F.col("record_key").isNotNull())


def friendships(df: DataFrame, a: str, b: str) -> tuple[DataFrame, str]:
    """Each pair of users once, whichever way round it is listed, as ``smaller|larger``."""
    pairs = df.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    key = F.concat_ws("|", F.least(a, b).cast("string"), F.greatest(a, b).cast("string"))
    return pairs.select(key.alias("pair")).distinct(), "pair"


def reconcile_stores(
    tables: Mapping[str, DataFrame], documents: Mapping[str, DataFrame], graph: Mapping[str, DataFrame]
) -> DataFrame:
    """Every record that the three stores do not hold equally often, with its count in each.

    Pass the stores as read back.  Records are counted by key, before the
    shuffle too, so the many events of one user cost no task more than a count.
    """
    users = documents["users"]
    stores = {
        "in_tables": record_keys({
            "users": (tables["users"], "user_id"),
            "devices": (tables["user_devices"], "client_id"),
            "campaigns": (tables["campaigns"], "campaign_type_id"),
            "products": (tables["products"], "product_id"),
            "messages": (tables["messages"], "message_id"),
            "events": (tables["events"], "user_id"),
            "friendships": friendships(tables["user_friends"], "user_id_1", "user_id_2"),
        }),
        "in_documents": record_keys({
            "users": (users, "user_id"),
            "devices": (users.select(F.explode("devices.client_id").alias("client_id")), "client_id"),
            "campaigns": (documents["campaigns"], "_id"),
            "products": (documents["products"], "product_id"),
            "messages": (documents["messages"], "_id"),
            "events": (documents["events"], "user_id"),
            "friendships": friendships(users.select("user_id", F.explode("friends").alias("friend")), "user_id", "friend"),
        }),
        "in_graph": record_keys({
            "users": (graph["user_nodes"], "user_id"),
            "devices": (graph["device_nodes"], "client_id"),
            "campaigns": (graph["campaign_nodes"], "campaign_type_id"),
            "products": (graph["product_nodes"], "product_id"),
            "messages": (graph["message_nodes"], "message_id"),
            "events": (graph["performed_event_edges"], "src"),
            "friendships": friendships(graph["friend_edges"], "src", "dst"),
        }),
    }
    every = union_all(*[keys.withColumn("store", F.lit(store)) for store, keys in stores.items()])
    counts = every.groupBy("entity", "record_key").agg(*[F.count_if(F.col("store") == s).alias(s) for s in stores])
    return counts.where("in_tables != in_documents OR in_tables != in_graph")
