"""Jobs on tables stored as several files, and text that must survive a CSV round trip."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
import pytest

from clicktrail import runs

TABLES = ["messages", "campaigns", "first_purchases", "shop_events", "friends"]
JOBS = [
    "build_user_devices", "build_products", "campaign_conversion", "export_messages_csv_parts",
    "ingest_messages_incremental", "upsert_user_devices_incremental", "event_counts_by_hour",
]


@pytest.fixture(scope="module")
def split(sf0001, tmp_path_factory):
    """The smallest tables, each as a folder of three files in the order of its rows."""
    root = tmp_path_factory.mktemp("split")
    for name in TABLES:
        table = pq.read_table(f"{sf0001}/{name}.parquet")
        os.makedirs(root / f"{name}.parquet")
        size = -(-table.num_rows // 3)
        for i in range(3):
            pq.write_table(table.slice(i * size, size), root / f"{name}.parquet" / f"part-{i}.parquet")
    return str(root)


@pytest.mark.parametrize("job", JOBS)
def test_split_tables_give_the_same_rows(spark, sf0001, split, job):
    one, several = (getattr(runs, job)(spark, folder) for folder in (sf0001, split))
    assert sorted(map(str, one.collect())) == sorted(map(str, several.collect()))


def test_split_tables_are_scanned_once(spark, sf0001, split):
    for job in ("build_messages", "campaign_conversion"):
        scans = [getattr(runs, job)(spark, d)._jdf.queryExecution().executedPlan().toString().count("FileScan") for d in (sf0001, split)]
        assert scans[0] == scans[1]


def test_numbering_the_rows_of_several_files_moves_none(spark, split):
    numbered = runs.Tables(spark, split).raw.messages
    assert "Exchange hashpartitioning" not in numbered._jdf.queryExecution().executedPlan().toString()
