"""The log that holds the state of streaming merges."""

from __future__ import annotations

import os
import tempfile

import pytest

from clicktrail.schemas import RAW_MESSAGES, USER_DEVICES
from clicktrail.streaming import jobs
from clicktrail.streaming.store import ChangeLog, latest_row
from tests.compare import rows_of


def open_log(spark, root, snapshot_every=3):
    schema = spark.createDataFrame([], "k string, v long").schema
    return ChangeLog(spark, root, {"t": (schema, latest_row("k"))}, snapshot_every)


def put(spark, log, batch, rows):
    log.write(batch, {"t": spark.createDataFrame(rows, "k string, v long")})


def test_later_rows_replace_earlier_ones_across_snapshots_and_restarts(spark):
    root = tempfile.mkdtemp(prefix="clicktrail-log-")
    log, expected = open_log(spark, root), {}
    assert log.read("t").count() == 0
    for batch in range(8):
        if batch == 5:
            log = open_log(spark, root)
        rows = [("same", batch), (None, -batch), (f"k{batch % 4}", 10 * batch)]
        put(spark, log, batch, rows)
        expected |= dict(rows)
        assert {r["k"]: r["v"] for r in log.read("t").collect()} == expected
        assert log.read("t").count() == len(expected)


def test_a_batch_writes_only_what_it_changed(spark):
    root = tempfile.mkdtemp(prefix="clicktrail-log-")
    log = open_log(spark, root, snapshot_every=100)
    put(spark, log, 0, [(f"k{i}", i) for i in range(1000)])
    put(spark, log, 1, [("k5", -5)])
    assert log.changes("t").where("_batch = 1").count() == 1
    assert log.read("t").count() == 1000 and log.read("t").where("v < 0").count() == 1


def test_a_repeated_or_unfinished_batch_counts_once(spark):
    root = tempfile.mkdtemp(prefix="clicktrail-log-")
    log = open_log(spark, root)
    for batch in (0, 1, 2, 2, 3, 3):
        put(spark, log, batch, [("a", batch), (f"b{batch}", batch)])
    assert rows_of(log.changes("t").where("_batch = 3").drop("_batch")) == [("a", 3), ("b3", 3)]
    # Rows whose marker was never written, as after a crash.
    spark.createDataFrame([("lost", 1, 4)], "k string, v long, _batch long").write.parquet(f"{root}/4-changes-x/t")
    assert {r["k"]: r["v"] for r in log.read("t").collect()} == {"a": 3, "b0": 0, "b1": 1, "b2": 2, "b3": 3}


def test_replaced_folders_of_this_run_are_deleted(spark):
    root = tempfile.mkdtemp(prefix="clicktrail-log-")
    log = open_log(spark, root)
    for batch in range(7):
        put(spark, log, batch, [("a", batch)])
    batches = sorted(int(name.split("-")[0]) for name in os.listdir(root) if name != "committed")
    assert batches == [5, 6]
    assert rows_of(log.read("t")) == [("a", 6)]


@pytest.mark.parametrize("job", ["devices", "nodes", "hours"])
def test_jobs_without_any_input_return_an_empty_table(spark, job):
    base = tempfile.mkdtemp(prefix="clicktrail-none-")
    os.makedirs(f"{base}/in")
    state = f"{base}/state", f"{base}/checkpoint"
    if job == "devices":
        got = jobs.upsert_user_devices(spark, f"{base}/in", "m-*.parquet", "p-*.parquet", *state)
        assert got.schema.names == USER_DEVICES.names
    elif job == "nodes":
        got = jobs.merge_message_nodes(spark, f"{base}/in", "m-*.parquet", *state)
    else:
        got = jobs.event_counts_by_hour(spark, f"{base}/in", "e-*.parquet", *state)
    assert got.count() == 0


def test_a_client_without_id_keeps_its_device_row(spark):
    """Null ids form one client, in the stream as in the batch build."""
    base = tempfile.mkdtemp(prefix="clicktrail-null-")
    rows = [dict.fromkeys(RAW_MESSAGES.names) | {"message_id": "m", "platform": p} for p in (None, "tablet")]
    spark.createDataFrame(rows, RAW_MESSAGES).coalesce(1).write.parquet(f"{base}/in/messages.parquet")
    got = jobs.upsert_user_devices(
        spark, f"{base}/in", "messages.parquet", "none.parquet", f"{base}/state", f"{base}/checkpoint"
    )
    assert [(r["client_id"], r["platform"]) for r in got.collect()] == [(None, "tablet")]
