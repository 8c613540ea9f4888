"""Edges of very popular products and very busy users are spread over tasks."""

from __future__ import annotations

from pyspark.sql import functions as F

from clicktrail.plans import graph
from clicktrail.session import stored

SPLIT_SMALL_PARTITIONS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20000",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20000",
}


def tasks_of(spark, busy_user_share: int, product: str) -> tuple[int, int]:
    """Rows of the edges of the busiest user or product, and the number of tasks that returned them."""
    events = spark.range(0, 200_000, 1, 16).select(
        F.when(F.col("id") % 100 < busy_user_share, 7).otherwise(F.col("id") % 5000).alias("user_id"),
        F.expr(product).alias("product_id"),
        F.timestamp_seconds("id").alias("event_time"),
        F.lit("view").alias("event_type"),
        F.sha2(F.col("id").cast("string"), 256).alias("user_session"),
        F.lit(1.5).alias("price"),
    )
    users = stored(spark.range(5000).withColumnRenamed("id", "user_id"), "users")
    kept = {name: spark.conf.get(name, None) for name in SPLIT_SMALL_PARTITIONS}
    try:
        for name, value in SPLIT_SMALL_PARTITIONS.items():
            spark.conf.set(name, value)
        edges = graph.performed_event_edges(events, users)
        hot = edges.withColumn("task", F.spark_partition_id()).where("src = 7 OR dst = 3")
        # The session is read too, so that the rows have their real width.
        row = hot.agg(F.count("user_session").alias("n"), F.count_distinct("task").alias("tasks")).first()
        return row["n"], row["tasks"]
    finally:
        for name, value in kept.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_events_of_one_product_are_spread_over_tasks(spark):
    rows, tasks = tasks_of(spark, 0, "3")
    assert rows == 200_000 and tasks >= 8


def test_events_of_one_busy_user_are_spread_over_tasks(spark):
    rows, tasks = tasks_of(spark, 60, "id + 10")
    assert rows >= 120_000 and tasks >= 4
