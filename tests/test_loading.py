"""The load that enforces constraints, and raw CSV input, on small rows made up for the tests."""

from __future__ import annotations

import csv
import os

import pytest
from clicktrail.plans import loading
from clicktrail.schemas import RAW_SCHEMAS
from clicktrail.sources.raw import ORDER, read_csv_table

COUNTS = ["rows_loaded", "null_rows", "orphan_rows", "repeated_rows"]


@pytest.fixture
def tables(spark):
    """One user is missing, so its device is refused, and with the device its messages."""
    frames = {
        "users": ([(1,), (2,), (None,)], "user_id long"),
        "categories": ([(7, "a.b"), (None, "c")], "category_id long, category_code string"),
        "campaigns": ([("b_1", 1, "b", "mail", "old", 5), ("b_1", 1, "b", "mail", "new", 4), ("b_2", 2, "b", None, "x", 6)],
                      f"campaign_type_id string, campaign_id long, campaign_type string, channel string, topic string, {ORDER} long"),
        "user_friends": ([(1, 2), (1, 3), (None, 1)], "user_id_1 long, user_id_2 long"),
        "events": ([(1, "view"), (1, "view"), (3, "view"), (None, "cart")], "user_id long, event_type string"),
        "products": ([("5_7", 5, 7), ("5_8", 5, 8), ("6_nan", 6, None)], "id string, product_id long, category_id long"),
        "user_devices": ([(11, 1), (31, 3), (99, None)], "client_id long, user_id long"),
        "messages": ([("m", 11, "b_1", 3), ("m", 11, "b_1", 2), ("m", 31, "b_1", 1), ("n", 11, "b_2", 4), ("o", 11, None, 5), (None, 77, "b_1", 6)],
                     f"message_id string, client_id long, campaign_type_id string, {ORDER} long"),
        "bulk_campaign_attributes": ([("b_1", 3), ("b_9", 4)], "campaign_type_id string, total_count long"),
        "campaign_subject_attributes": ([], "campaign_type_id string, subject_length long"),
    }
    return {name: spark.createDataFrame(rows, schema) for name, (rows, schema) in frames.items()}


def counts(report):
    return {r["table_name"]: tuple(r[c] for c in COUNTS) for r in report.collect()}


def test_refusals_reach_the_children(spark, tables, tmp_path):
    place = ("constrained", f"{tmp_path}/shop", f"{tmp_path}/refused")
    first = counts(loading.load_constrained_tables(tables, *place))
    assert first == {
        "users": (2, 1, 0, 0), "categories": (1, 1, 0, 0), "campaigns": (1, 1, 0, 1), "user_friends": (1, 1, 1, 0),
        "events": (2, 1, 1, 0), "products": (2, 0, 1, 0), "user_devices": (1, 1, 1, 0), "messages": (2, 1, 2, 1),
        "bulk_campaign_attributes": (1, 0, 1, 0), "campaign_subject_attributes": (0, 0, 0, 0),
    }
    assert spark.table("constrained.campaigns").first()["topic"] == "new"
    assert sorted(r.message_id for r in spark.table("constrained.messages").collect()) == ["m", "o"]
    reasons = spark.read.parquet(f"{tmp_path}/refused/messages").groupBy("reason").count().collect()
    assert {r["reason"]: r["count"] for r in reasons} == {"null": 1, "orphan": 2, "repeated": 1}

    # A new session's catalogue knows no table, yet the rows are there.
    for name in tables:
        spark.sql(f"DROP TABLE constrained.{name}")
    again = counts(loading.load_constrained_tables(tables, *place))
    assert {n: c[0] for n, c in again.items() if c[0]} == {"events": 2}
    assert again["messages"] == (0, 1, 2, 3)
    assert spark.table("constrained.users").count() == 2 and spark.table("constrained.events").count() == 4


# Text that CSV readers often damage.
AWKWARD = [" a ", 'say "hi"', "a,b", "line\nbreak", "back\\slash", '\\"', "é中", "\ttab", "carriage\r\nreturn", None, "nan", "null", "-"]


def write(path, header, rows):
    with open(path, "w", newline="", encoding="utf-8") as f:
        out = csv.writer(f, lineterminator="\n", quoting=csv.QUOTE_MINIMAL)
        out.writerow(header)
        out.writerows(rows)


def test_csv_text_and_order_survive(spark, tmp_path):
    schema = RAW_SCHEMAS["first_purchases"]
    rows = [(9_007_199_254_740_993 + i, text) for i, text in enumerate(AWKWARD * 3)]
    os.makedirs(tmp_path / "split.csv")
    write(tmp_path / "whole.csv", schema.fieldNames(), rows)
    for i in range(4):
        # The fields of a table may be in any order.
        write(tmp_path / "split.csv" / f"part-{i}.csv", schema.fieldNames()[::-1], [r[::-1] for r in rows[i * 10 : i * 10 + 10]])
    for name in ("whole.csv", "split.csv"):
        got = read_csv_table(spark, f"{tmp_path}/{name}", schema).repartition(3).orderBy(ORDER).drop(ORDER)
        assert list(map(tuple, got.collect())) == rows
