"""Rows whose key no other row has are left out of deduplication, which changes no result."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clicktrail.operators.dedup import mark_repeats
from clicktrail.operators.joins import keep_known
from clicktrail.plans import graph
from clicktrail.schemas import MESSAGE_TIMES
from tests.compare import rows_of


@pytest.fixture(scope="module")
def messages(spark):
    """Made-up messages: 1 and 2 come twice, 2 to two clients of one user; the last client is unknown."""
    rows = [("1", 11, "bulk_1"), ("1", 11, "bulk_1"), ("2", 11, "bulk_1"), ("2", 12, "bulk_2"), ("3", 12, "bulk_2"), ("4", 99, "x_1")]
    df = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "message_id string, client_id long, campaign_type_id string, src_ord long")
    return df.withColumns({c: F.timestamp_seconds("src_ord").cast("timestamp_ntz") for c in MESSAGE_TIMES})


def test_only_rows_with_a_key_of_their_own_are_unmarked(messages):
    marked = mark_repeats(messages, ["message_id"], "again").select("src_ord", "again")
    assert sorted(map(tuple, marked.collect())) == [(i, i < 4) for i in range(6)]


def test_marked_messages_give_the_same_graph(spark, messages):
    users = spark.createDataFrame([(1,)], "user_id long")
    devices = spark.createDataFrame([(11, 1), (12, 1)], "client_id long, user_id long")
    campaigns = spark.createDataFrame([("bulk_1",), ("bulk_2",)], "campaign_type_id string")
    marked = mark_repeats(messages, ["message_id"], graph.REPEATED)
    for build, nodes, rows in [
        (graph.message_nodes, [], 4),
        (graph.sent_message_edges, [campaigns], 4),
        (graph.device_received_edges, [devices], 4),
        (graph.user_received_edges, [devices, users], 3),
    ]:
        got = build(marked, *nodes)
        assert got.count() == rows
        assert rows_of(got) == rows_of(build(messages, *nodes))


def test_known_keys_are_kept_as_by_a_semi_join(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, "c"), (3, "d")], "k int, v string")
    for known, kept in [([1, 1, 3, None], ["a", "a", "d"]), ([1, 2, 3], ["a", "a", "b", "d"]), ([], [])]:
        keys = spark.createDataFrame([(k,) for k in known], "key int")
        assert sorted(r["v"] for r in keep_known(df, "k", keys, "key").collect()) == kept


def test_rows_stay_in_their_tasks_when_all_keys_are_known(spark):
    df = spark.range(0, 1000, 1, 7).withColumn("before", F.spark_partition_id())
    kept = keep_known(df, "id", spark.range(2000), "id").withColumn("after", F.spark_partition_id())
    assert kept.where("before = after").count() == 1000
