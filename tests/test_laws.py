"""Laws the jobs promise, checked on the test tables."""

from __future__ import annotations

import math
import tempfile

import pytest
from pyspark.sql import functions as F

from clicktrail import runs
from clicktrail.functions import clean_price_decimal
from tests.compare import rows_of


def test_purchasers_never_exceed_recipients(spark, sf001):
    conv = runs.campaign_conversion(spark, sf001)
    assert conv.where(F.col("users_purchased") > F.col("users_received")).count() == 0


def test_friend_edges_are_symmetric(spark, sf001):
    edges = runs.friend_edges(spark, sf001)
    flipped = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    assert edges.exceptAll(flipped).count() == 0


def test_two_hop_reach_covers_friends(spark, sf001):
    reach = runs.friend_reach_two_hops(spark, sf001)
    assert reach.where(F.col("friends") > F.col("reach_2")).count() == 0


def test_conversion_does_not_depend_on_partition_count(spark, sf0001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = rows_of(runs.campaign_conversion(spark, sf0001))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = rows_of(runs.campaign_conversion(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many


def test_approximate_reach_tolerances(spark, sf001):
    exact = runs.campaign_conversion(spark, sf001)
    est = runs.approx_campaign_reach(spark, sf001)
    key = ["campaign_id", "campaign_type", "channel"]
    joined = exact.join(est, key, "full").collect()
    assert all(r["users_received"] is not None and r["users_received_est"] is not None for r in joined)
    errors = []
    for r in joined:
        for exact_value, estimate in [
            (r["users_received"], r["users_received_est"]),
            (r["users_purchased"], r["users_purchased_est"]),
        ]:
            if exact_value < 100:
                assert estimate == exact_value
            err = abs(estimate - exact_value) / max(exact_value, 1)
            assert err <= 0.10
            errors.append(err)
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_price_quantiles_within_rank_tolerance(spark, sf001):
    quantiles = {r["category_id"]: r for r in runs.price_quantiles_by_category(spark, sf001).collect()}
    raw = spark.read.parquet(f"{sf001}/shop_events.parquet")
    events = raw.select("category_id", "event_type", clean_price_decimal("price").alias("price")).where(
        (F.col("event_type") == "purchase") & F.col("price").isNotNull()
    )
    # The lists are small on the test tables; gather them only to check ranks.
    prices = events.groupBy("category_id").agg(F.sort_array(F.collect_list("price")).alias("p")).collect()
    assert len(prices) == len(quantiles)
    for row in prices:
        got, values = quantiles[row["category_id"]], row["p"]
        n = len(values)
        assert got["purchases"] == n
        assert got["median_price"] <= got["p90_price"]
        for q, value in [(0.5, got["median_price"]), (0.9, got["p90_price"])]:
            assert value in values
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)
