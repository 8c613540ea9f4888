"""Raw messages are split into loadable and refused rows, and none gets lost."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from clicktrail import runs
from clicktrail.plans import messaging, normalize
from clicktrail.schemas import RAW_CAMPAIGNS, RAW_MESSAGES
from tests.compare import rows_of

CLIENT = 1515915621000001001


def message(message_id, **values):
    base = dict.fromkeys(RAW_MESSAGES.names)
    base |= {"message_id": message_id, "campaign_id": 1, "message_type": "bulk", "client_id": CLIENT, "sent_at": "2022-01-03 10:00:00"}
    return base | values


def test_the_first_failed_check_is_the_reason(spark):
    rows = [
        message("good"),
        message("twice"), message("twice"),
        message("client", client_id=12345678901, sent_at="n/a"),
        message("sent", sent_at="n/a", purchased_at="never"),
        message("time", purchased_at="never", campaign_id=9),
        message("blank", purchased_at=""),
        message("campaign", message_type="Bulk"),
        message("reused"), message("reused", platform="tablet"),
    ]
    campaign = dict.fromkeys(RAW_CAMPAIGNS.names) | {"id": 1, "campaign_type": "bulk"}
    campaigns = normalize.build_campaigns(spark.createDataFrame([campaign], RAW_CAMPAIGNS).withColumn("src_ord", F.lit(0)))
    checked = messaging.quarantine_reasons(spark.createDataFrame(rows, RAW_MESSAGES), campaigns)
    assert sorted((r["message_id"], r["reason"] or "") for r in checked.collect()) == [
        ("blank", ""), ("campaign", "unknown_campaign"), ("client", "bad_client"), ("good", ""),
        ("reused", "conflicting_id"), ("reused", "conflicting_id"), ("sent", "bad_sent_at"), ("time", "bad_time"),
        ("twice", ""), ("twice", ""),
    ]


def test_clean_and_refused_rows_together_are_the_input(spark, sf0001):
    refused = runs.quarantine_raw_messages(spark, sf0001)
    assert refused.columns == [*RAW_MESSAGES.names, "reason"]
    assert refused.where("reason IS NULL").count() == 0 < refused.count()
    folder = os.path.dirname(os.path.dirname(refused.inputFiles()[0]))
    clean = spark.read.schema(refused.schema).parquet(f"{folder}/outcome=clean")
    raw = spark.read.parquet(f"{sf0001}/messages.parquet")
    assert rows_of(clean.unionByName(refused).drop("reason")) == rows_of(raw)
