"""Streaming jobs: stopped and restarted part-way, they end equal to the batch jobs.

The smallest test tables are split into ordered files; the first files are
streamed, the job stops, the remaining files arrive, and the job resumes from
its checkpoint.  Each job's final table must equal its batch counterpart.
"""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from clicktrail import runs
from clicktrail.plans import graph, normalize
from clicktrail.streaming import jobs
from tests.compare import rows_of

PIECES = 4


def split_table(src: str, folder: str, name: str, pieces: int = PIECES) -> list[str]:
    """Write ``src`` as ``pieces`` contiguous files named in file order; return their paths."""
    table = pq.read_table(src)
    size = -(-table.num_rows // pieces)
    paths = []
    for i in range(pieces):
        path = os.path.join(folder, f"{name}-{i:02d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def staged(sf0001):
    """Split inputs in a fresh folder, with the later half kept aside until the restart."""
    base = tempfile.mkdtemp(prefix="clicktrail-stream-")
    full = os.path.join(base, "full")
    os.makedirs(full)
    for name in ["messages", "first_purchases", "shop_events", "campaigns", "friends"]:
        if name in ("campaigns", "friends"):
            pq.write_table(pq.read_table(f"{sf0001}/{name}.parquet"), os.path.join(full, f"{name}.parquet"))
        else:
            split_table(f"{sf0001}/{name}.parquet", full, name)
    return base, full


def arrive(full: str, live: str, names: list[str], upto: int) -> None:
    """Make the first ``upto`` files of each split table visible in ``live``."""
    os.makedirs(live, exist_ok=True)
    for name in names:
        for i in range(upto):
            target = os.path.join(live, f"{name}-{i:02d}.parquet")
            if not os.path.exists(target):
                os.link(os.path.join(full, f"{name}-{i:02d}.parquet"), target)
                os.utime(target, (1_000_000 + i, 1_000_000 + i))


def run_twice(full, names, job):
    """Run ``job(live_folder)`` on half the files, then again after the rest arrived."""
    live = tempfile.mkdtemp(prefix="clicktrail-live-")
    arrive(full, live, names, PIECES // 2)
    job(live).collect()
    arrive(full, live, names, PIECES)
    return job(live)


def batch_tables(spark, full):
    """Batch tables over the same split files (files in path order give file order)."""
    from clicktrail.sources.raw import read_table
    from clicktrail.schemas import RAW_SCHEMAS

    def read(name):
        return read_table(spark, os.path.join(full, f"{name}-*.parquet"), RAW_SCHEMAS[name])

    return read("messages"), read("first_purchases"), read("shop_events")


def test_ingest_messages_survives_restart(spark, staged):
    base, full = staged
    out = tempfile.mkdtemp(prefix="clicktrail-out-")
    got = run_twice(
        full, ["messages"],
        lambda live: jobs.ingest_messages(spark, live, "messages-*.parquet", f"{out}/t", f"{out}/ck", max_files=1),
    )
    messages, _, _ = batch_tables(spark, full)
    assert rows_of(got) == rows_of(normalize.build_messages(messages))


def test_upsert_devices_equals_batch(spark, staged):
    base, full = staged
    out = tempfile.mkdtemp(prefix="clicktrail-out-")
    got = run_twice(
        full, ["messages", "first_purchases"],
        lambda live: jobs.upsert_user_devices(
            spark, live, "messages-*.parquet", "first_purchases-*.parquet", f"{out}/s", f"{out}/ck", max_files=1
        ).select(*normalize.DEVICE_COLUMNS),
    )
    messages, purchases, _ = batch_tables(spark, full)
    assert rows_of(got) == rows_of(normalize.build_user_devices(messages, purchases))


def test_merge_message_nodes_equals_batch(spark, staged):
    base, full = staged
    out = tempfile.mkdtemp(prefix="clicktrail-out-")
    got = run_twice(
        full, ["messages"],
        lambda live: jobs.merge_message_nodes(spark, live, "messages-*.parquet", f"{out}/s", f"{out}/ck", max_files=1),
    )
    messages, _, _ = batch_tables(spark, full)
    assert rows_of(got) == rows_of(graph.message_nodes(normalize.build_messages(messages, keep_order=True)))


def test_streaming_conversion_equals_batch(spark, staged, sf0001):
    base, full = staged
    out = tempfile.mkdtemp(prefix="clicktrail-out-")
    t = runs.Tables(spark, sf0001)
    devices, campaigns = t.user_devices(), t.campaigns()
    got = run_twice(
        full, ["messages"],
        lambda live: jobs.campaign_conversion(
            spark, live, "messages-*.parquet", devices, campaigns, f"{out}/s", f"{out}/ck", max_files=1
        ),
    )
    assert rows_of(got) == rows_of(runs.campaign_conversion(spark, sf0001))


def test_streaming_top_products_equals_batch(spark, staged, sf0001):
    base, full = staged
    out = tempfile.mkdtemp(prefix="clicktrail-out-")
    t = runs.Tables(spark, sf0001)
    got = run_twice(
        full, ["shop_events"],
        lambda live: jobs.top_products(
            spark, live, "shop_events-*.parquet", t.user_devices(), t.products(), t.categories(),
            f"{out}/s", f"{out}/ck", max_files=1,
        ),
    )
    assert rows_of(got) == rows_of(runs.top_products(spark, sf0001))
