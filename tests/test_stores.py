"""The graph's import files hold the graph, and the comparison of the stores finds every difference."""

from __future__ import annotations

import csv
import glob
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clicktrail import runs
from clicktrail.plans import graph_import, messaging, reconcile
from clicktrail.schemas import MESSAGES
from tests.compare import rows_of


def fields_of(folder: str) -> list[list[str]]:
    rows = []
    for path in glob.glob(f"{folder}/data/*.csv"):
        with open(path, newline="") as file:
            rows += csv.reader(file)
    return rows


def test_import_files_keep_text_exactly(spark):
    """Made-up products whose text a careless writer would break."""
    brands = ["plain", 'a "quoted" one', "two\nlines", "comma, here", " spaces ", "", None, "\\", 'ends with \\"']
    nodes = spark.createDataFrame(
        [(i, b, f"{i}_1", 1) for i, b in enumerate(brands)], "product_id bigint, brand string, composite_id string, category_id bigint"
    )
    edge = spark.sql("SELECT 5L AS src, 6L AS dst, TIMESTAMP_NTZ'2022-01-03 10:00:00.5' AS event_time, 'view' AS event_type, 's' AS user_session, 2.5D AS price")
    out = tempfile.mkdtemp(prefix="clicktrail-import-")
    for _ in range(2):  # the second run replaces the files of the first
        report = graph_import.export_graph_import_files({"product_nodes": nodes, "performed_event_edges": edge}, out).collect()
    assert [tuple(r) for r in report] == [
        ("product_nodes", "product_id:ID(Product),brand:string,composite_id:string,category_id:long", 9, 34),
        ("performed_event_edges",
         ":START_ID(User),:END_ID(Product),event_time:datetime,event_type:string,user_session:string,price:double", 1, 6),
    ]
    assert sorted(fields_of(f"{out}/product_nodes")) == [[str(i), b or "", f"{i}_1", "1"] for i, b in enumerate(brands)]
    assert fields_of(f"{out}/performed_event_edges") == [["5", "6", "2022-01-03T10:00:00.500000", "view", "s", "2.5"]]


def test_every_edge_of_the_import_files_has_both_nodes(spark, sf0001):
    out = tempfile.mkdtemp(prefix="clicktrail-import-")
    report = {r["entity"]: r["rows"] for r in runs.export_graph_import_files(spark, sf0001, out).collect()}
    assert report == {r["entity"]: r["rows"] for r in runs.build_property_graph(spark, sf0001).collect()}
    ids = {}
    for name, (label, key) in graph_import.NODE_LABELS.items():
        header = open(glob.glob(f"{out}/{name}/header/*.txt")[0]).read().strip().split(",")
        at = header.index(f"{key}:ID({label})")
        ids[label] = Counter(row[at] for row in fields_of(f"{out}/{name}"))
    for name, (start, end) in graph_import.EDGE_LABELS.items():
        rows = fields_of(f"{out}/{name}")
        assert len(rows) == report[name]
        assert all(ids[start][r[0]] == 1 and ids[end][r[1]] == 1 for r in rows), name


@pytest.fixture(scope="module")
def stores(spark, sf0001):
    t = runs.Tables(spark, sf0001)
    g = runs.Graph(t)
    return t.all(), runs.Collections(t).all(), g.nodes() | g.edges()


def test_stores_differ_exactly_where_counts_of_keys_differ(spark, sf0001, stores):
    tables, documents, graph = stores

    def count(df, key):
        return Counter(str(r[0]) for r in df.select(key).collect() if r[0] is not None)

    def pairs(df, a, b):
        return Counter({"|".join(map(str, sorted(r))) for r in df.select(a, b).collect() if None not in r})

    users = documents["users"]
    expected = {
        "users": (count(tables["users"], "user_id"), count(users, "user_id"), count(graph["user_nodes"], "user_id")),
        "devices": (count(tables["user_devices"], "client_id"), count(users.select(F.explode("devices.client_id").alias("c")), "c"),
                    count(graph["device_nodes"], "client_id")),
        "campaigns": (count(tables["campaigns"], "campaign_type_id"), count(documents["campaigns"], "_id"),
                      count(graph["campaign_nodes"], "campaign_type_id")),
        "products": (count(tables["products"], "product_id"), count(documents["products"], "product_id"),
                     count(graph["product_nodes"], "product_id")),
        "messages": (count(tables["messages"], "message_id"), count(documents["messages"], "_id"), count(graph["message_nodes"], "message_id")),
        "events": (count(tables["events"], "user_id"), count(documents["events"], "user_id"), count(graph["performed_event_edges"], "src")),
        "friendships": (pairs(tables["user_friends"], "user_id_1", "user_id_2"),
                        pairs(users.select("user_id", F.explode("friends").alias("f")), "user_id", "f"), pairs(graph["friend_edges"], "src", "dst")),
    }
    rows = sorted(
        (entity, key, *counts)
        for entity, held in expected.items()
        for key in set().union(*held)
        if len(set(counts := tuple(h[key] for h in held))) > 1
    )
    assert rows and sorted(tuple(r) for r in runs.reconcile_stores(spark, sf0001).collect()) == rows


def test_a_lost_record_is_found(stores):
    tables, documents, graph = stores
    lost = graph["campaign_nodes"].agg(F.min("campaign_type_id")).first()[0]
    damaged = graph | {"campaign_nodes": graph["campaign_nodes"].where(F.col("campaign_type_id") != lost)}
    found = reconcile.reconcile_stores(tables, documents, damaged).where(F.col("record_key") == lost).first()
    assert found["entity"] == "campaigns" and found["in_documents"] == 1 and found["in_graph"] == 0


def test_send_hours_match_a_plain_count(spark, sf0001):
    messages = runs.Tables(spark, sf0001).messages()
    opens, clients = {}, {r[0] for r in messages.select("client_id").collect()}
    for row in set(messages.where("opened_first_time_at IS NOT NULL").collect()):
        opens.setdefault(row["client_id"], Counter())[row["opened_first_time_at"].hour] += 1
    total = sum(opens.values(), Counter())
    busiest = min(total, key=lambda h: (-total[h], h))
    expected = []
    for client in clients:
        own = opens.get(client, Counter())
        hour = min(own, key=lambda h: (-own[h], -total[h], h)) if own else busiest
        expected.append((client, hour, own.total(), own[hour]))
    assert sorted(tuple(r) for r in runs.client_send_hours(spark, sf0001).collect()) == sorted(expected)


def test_send_hour_is_null_where_nobody_opened_anything(spark):
    rows = [dict.fromkeys(MESSAGES.names) | {"client_id": c} for c in (1, 1, None)]
    assert rows_of(messaging.client_send_hours(spark.createDataFrame(rows, MESSAGES))) == sorted(
        [(1, None, 0, 0), (None, None, 0, 0)], key=str
    )
