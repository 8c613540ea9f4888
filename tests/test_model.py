"""The purchase-propensity model scores every message and beats chance on held-out messages."""

from __future__ import annotations

from pyspark.sql import functions as F

from clicktrail import runs
from clicktrail.plans import propensity


def test_every_message_scored_and_holdout_auc(spark, sf001):
    scored = runs.purchase_propensity_model(spark, sf001).cache()
    messages = spark.read.parquet(f"{sf001}/messages.parquet")
    assert scored.count() == messages.count()
    assert scored.where(F.col("purchase_score").isNull() | (F.col("purchase_score") < 0) | (F.col("purchase_score") > 1)).count() == 0
    held = scored.where(F.col("split") == "holdout").count()
    assert 0.1 * scored.count() < held < 0.3 * scored.count()
    assert propensity.holdout_auc(scored) > 0.65
    scored.unpersist()
