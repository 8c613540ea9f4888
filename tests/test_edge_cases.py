"""Hand-written edge cases for the column functions, operators and jobs.

All rows here are made up for the tests; ids follow the client-id layout
(prefix 151591562, nine user digits, device digits).
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from clicktrail.functions import (
    clean_price_decimal,
    composite_key,
    decode_client_id,
    parse_flag,
    parse_time,
    percentage,
)
from clicktrail.operators.merge import merge_insert_absent, update_matched
from clicktrail.plans import conversion, documents, graph, normalize, products
from clicktrail.schemas import RAW_CAMPAIGNS, RAW_FIRST_PURCHASES, RAW_MESSAGES, RAW_SHOP_EVENTS, USER_DEVICES


def raw(spark, schema, rows):
    """A raw input frame from dicts, with ``src_ord`` as the list position."""
    names = schema.fieldNames()
    data = [tuple(r.get(n) for n in names) + (i,) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, StructType(schema.fields + [StructField("src_ord", LongType())]))


def message(client_id, campaign_id=1, message_type="bulk", message_id=None, **times):
    row = {
        "message_id": message_id or f"m-{client_id}-{campaign_id}-{len(times)}",
        "campaign_id": campaign_id,
        "message_type": message_type,
        "client_id": client_id,
        "sent_at": times.pop("sent_at", "2022-01-03 10:00:00"),
    }
    row.update(times)
    return row


def test_decode_client_ids(spark):
    ids = [1515915625651478852, 151591562565147885, 15159156212, 151591562, 999, None]
    df = spark.createDataFrame([(i,) for i in ids], "client_id bigint")
    got = [tuple(r) for r in df.select(*decode_client_id("client_id").values()).collect()]
    assert got == [
        (True, 565147885, 2),
        (True, 565147885, None),
        (True, 12, None),
        (True, None, None),
        (False, None, None),
        (None, None, None),
    ]


def test_composite_key_writes_nan_for_missing_part(spark):
    df = spark.createDataFrame([(7, None), (7, 2)], "a bigint, b bigint")
    assert [r[0] for r in df.select(composite_key("a", "b")).collect()] == ["7_nan", "7_2"]


def test_parse_time_forms(spark):
    texts = [
        "2019-10-01 00:00:04 UTC",
        "2019-10-01T03:00:04+03:00",
        "2019-10-01T00:00:04-01:30",
        "2021-06-16",
        "2022-01-01 10:00:00.5",
        "junk",
        "",
        "NaT",
        "0000-00-00 00:00:00",
        "2022-02-30 10:00:00",
        "2022-01-01T10:00:00",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_time("s")).collect()]
    assert got == [
        dt.datetime(2019, 10, 1, 0, 0, 4),
        dt.datetime(2019, 10, 1, 0, 0, 4),
        dt.datetime(2019, 10, 1, 1, 30, 4),
        dt.datetime(2021, 6, 16),
        dt.datetime(2022, 1, 1, 10, 0, 0, 500000),
        None,
        None,
        None,
        None,
        None,
        None,
    ]


def test_parse_time_ignores_session_time_zone(spark):
    df = spark.createDataFrame([("2022-03-13 02:30:00",), ("2022-03-13T02:30:00+00:00",)], "s string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = [r[0] for r in df.select(parse_time("s")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [dt.datetime(2022, 3, 13, 2, 30)] * 2


def test_clean_price(spark):
    df = spark.createDataFrame([("$1,234.50",), ("abc",), ("12,5",), ("",), ("0.125",), ("N/A",)], "p string")
    got = [r[0] for r in df.select(clean_price_decimal("p")).collect()]
    assert got == [Decimal("1234.50"), None, Decimal("125.00"), None, Decimal("0.13"), None]


def test_parse_flag(spark):
    df = spark.createDataFrame([("True",), ("true",), ("False",), ("",), (" FALSE ",), ("yes",), (None,)], "f string")
    assert [r[0] for r in df.select(parse_flag("f")).collect()] == [True, True, False, None, False, None, None]


def test_percentage_rounding(spark):
    df = spark.createDataFrame([(1, 32), (23, 160), (0, 0), (1, 1)], "n bigint, d bigint")
    got = df.select(
        percentage("n", "d", rounding="half_up"),
        percentage("n", "d", rounding="half_even", on_zero=F.lit(0)),
    ).collect()
    assert [tuple(r) for r in got] == [
        (Decimal("3.13"), Decimal("3.12")),
        (Decimal("14.38"), Decimal("14.38")),
        (None, Decimal("0.00")),
        (Decimal("100.00"), Decimal("100.00")),
    ]


def test_devices_keep_first_of_equally_complete_rows(spark):
    c = 1515915621000000011
    msgs = raw(spark, RAW_MESSAGES, [message(c, platform="desktop"), message(c, stream="email")])
    fps = raw(spark, RAW_FIRST_PURCHASES, [{"client_id": 1515915621000000022, "first_purchase_date": "2021-05-01"}])
    devices = normalize.build_user_devices(msgs, fps).collect()
    assert len(devices) == 1
    assert devices[0]["platform"] == "desktop" and devices[0]["stream"] is None
    users = {r[0] for r in normalize.build_users(msgs, fps).collect()}
    assert users == {100000001, 100000002}


def test_friend_pairs_and_edges(spark):
    friends = spark.createDataFrame([(2, 1), (1, 2), (3, 3)], "friend1 bigint, friend2 bigint")
    pairs = normalize.build_user_friends(friends)
    assert sorted(tuple(r) for r in pairs.collect()) == [(1, 2), (3, 3)]
    users = spark.createDataFrame([(1,), (2,), (3,)], "user_id bigint")
    edges = sorted(tuple(r) for r in graph.friend_edges(pairs, users).collect())
    assert edges == [(1, 2), (2, 1), (3, 3)]


def test_category_code_is_smallest(spark):
    events = spark.createDataFrame([(5, None), (5, "b"), (5, "a")], "category_id bigint, category_code string")
    assert normalize.build_categories(events).collect()[0]["category_code"] == "a"


def test_campaign_id_shared_by_two_types(spark):
    camps = raw(spark, RAW_CAMPAIGNS, [
        {"id": 1, "campaign_type": "bulk", "channel": "email"},
        {"id": 1, "campaign_type": "trigger", "channel": "sms"},
    ])
    keys = sorted(r[0] for r in normalize.build_campaigns(camps).collect())
    assert keys == ["bulk_1", "trigger_1"]


def test_user_document_without_friends_or_devices(spark):
    users = spark.createDataFrame([(7,)], "user_id bigint")
    friends = spark.createDataFrame([], "user_id_1 bigint, user_id_2 bigint")
    devices = spark.createDataFrame([], USER_DEVICES)
    doc = documents.user_documents(users, friends, devices).collect()[0]
    assert doc["friends"] == [] and doc["devices"] == []
    assert len(doc["_id"]) == 24


def test_trigger_campaign_document_flags_default_false(spark):
    camps = raw(spark, RAW_CAMPAIGNS, [{"id": 4, "campaign_type": "trigger", "channel": "sms", "position": 2}])
    doc = documents.campaign_documents(
        normalize.campaign_rows(camps), normalize.bulk_attribute_rows(camps), normalize.subject_attribute_rows(camps)
    ).collect()[0]
    assert doc["bulk_attributes"] is None
    assert all(v is False for k, v in doc["subject_attributes"].asDict().items() if k != "subject_length")


def test_update_matched_clears_with_null(spark):
    target = spark.createDataFrame([("k", "old"), ("j", "keep")], "key string, v string")
    updates = spark.createDataFrame([("k", None), ("unknown", "x")], "key string, v string")
    got = sorted(tuple(r) for r in update_matched(target, updates, ["key"], ["v"]).collect())
    assert got == [("j", "keep"), ("k", None)]


def test_merge_insert_absent_is_idempotent(spark):
    target = spark.createDataFrame([("a", 1, 0)], "id string, v int, o int")
    incoming = spark.createDataFrame([("a", 9, 1), ("b", 2, 3), ("b", 5, 2)], "id string, v int, o int")
    once = merge_insert_absent(target, incoming, ["id"], ["o"])
    twice = merge_insert_absent(once, incoming, ["id"], ["o"])
    assert sorted(tuple(r) for r in once.collect()) == [("a", 1, 0), ("b", 5, 2)]
    assert sorted(tuple(r) for r in twice.collect()) == sorted(tuple(r) for r in once.collect())


def _two_clients(spark):
    user_clients = [1515915621000000051, 1515915621000000052]
    msgs = raw(spark, RAW_MESSAGES, [
        message(user_clients[0], purchased_at="2022-01-04 10:00:00"),
        message(user_clients[1]),
    ])
    camps = raw(spark, RAW_CAMPAIGNS, [{"id": 1, "campaign_type": "bulk", "channel": "email"}])
    fps = raw(spark, RAW_FIRST_PURCHASES, [])
    return msgs, camps, fps


def test_one_user_two_clients_counts_once_for_users_twice_for_clients(spark):
    msgs, camps, fps = _two_clients(spark)
    typed = normalize.build_messages(msgs)
    devices = normalize.build_user_devices(msgs, fps)
    on_tables = conversion.campaign_conversion(typed, devices, normalize.build_campaigns(camps)).collect()[0]
    assert (on_tables["users_received"], on_tables["users_purchased"], on_tables["purchase_percentage"]) == (1, 1, Decimal("100.00"))
    docs = documents.message_documents(typed)
    camp_docs = documents.campaign_documents(
        normalize.campaign_rows(camps), normalize.bulk_attribute_rows(camps), normalize.subject_attribute_rows(camps)
    )
    on_documents = conversion.campaign_conversion_documents(docs, camp_docs).collect()[0]
    assert (on_documents["users_received"], on_documents["users_purchased"], on_documents["purchase_percentage"]) == (2, 1, Decimal("50.00"))


def test_campaign_with_only_unknown_clients(spark):
    msgs = raw(spark, RAW_MESSAGES, [message(999, campaign_id=2)])
    camps = raw(spark, RAW_CAMPAIGNS, [{"id": 2, "campaign_type": "bulk", "channel": "sms"}])
    typed = normalize.build_messages(msgs, keep_order=True)
    devices = spark.createDataFrame([], USER_DEVICES)
    assert conversion.campaign_conversion(typed.drop("src_ord"), devices, normalize.build_campaigns(camps)).count() == 0
    users = spark.createDataFrame([], "user_id bigint")
    nodes = graph.campaign_nodes(
        normalize.campaign_rows(camps), normalize.bulk_attribute_rows(camps), normalize.subject_attribute_rows(camps)
    )
    message_nodes = graph.message_nodes(typed)
    sent = graph.sent_message_edges(typed, nodes)
    received = graph.user_received_edges(typed, graph.device_nodes(devices), users)
    on_graph = conversion.campaign_conversion_graph(nodes, message_nodes, sent, received).collect()
    assert [(r["users_received"], r["users_purchased"], r["purchase_percentage"]) for r in on_graph] == [(0, 0, Decimal("0.00"))]


def test_top_products_slots_with_two_category_product(spark):
    user = 100000007
    client = 1515915621000000071
    rows = []
    # Product 1 is the most viewed and sits in two categories; 2..6 follow.
    for product, times in [(1, 6), (2, 5), (3, 4), (4, 3), (5, 2), (6, 1)]:
        for _ in range(times):
            rows.append({"event_time": "2022-01-03 10:00:00 UTC", "event_type": "view", "product_id": product,
                         "category_id": 10 + product, "price": "1.00", "user_id": user, "user_session": None})
    rows.append({"event_time": "2022-01-03 10:00:00 UTC", "event_type": "cart", "product_id": 1,
                 "category_id": 99, "price": "1.00", "user_id": user, "user_session": None})
    events_raw = raw(spark, RAW_SHOP_EVENTS, rows)
    devices = spark.createDataFrame([(client, user)], "client_id bigint, user_id bigint")
    prods = normalize.build_products(events_raw)
    cats = normalize.build_categories(events_raw)
    ranked_then_joined = products.top_products(normalize.build_events(events_raw), devices, prods, cats).collect()
    assert len(ranked_then_joined) == 6 and len({r["product_id"] for r in ranked_then_joined}) == 5
    user_docs = spark.createDataFrame(
        [(user, [(client,)])], "user_id bigint, devices array<struct<client_id:bigint>>"
    )
    joined_then_ranked = products.top_products_documents(
        documents.event_documents(events_raw), documents.product_documents(prods, cats), user_docs
    ).collect()
    assert len(joined_then_ranked) == 5 and len({r["product_id"] for r in joined_then_ranked}) == 4


def test_repeated_event_gives_parallel_edges(spark):
    row = {"event_time": "2022-01-03 10:00:00", "event_type": "view", "product_id": 3, "category_id": 4,
           "price": "2.5", "user_id": 100000001, "user_session": "s"}
    events_raw = raw(spark, RAW_SHOP_EVENTS, [row, row])
    users = spark.createDataFrame([(100000001,)], "user_id bigint")
    assert graph.performed_event_edges(normalize.build_events(events_raw), users).count() == 2


def _clean_world(spark):
    """Made-up valid inputs: one device per user, known campaigns, one category per product."""
    clients = [1515915621000001001 + 10 * i for i in range(6)]
    msgs, events = [], []
    for i, client in enumerate(clients):
        for campaign in (1, 2):
            bought = "2022-01-05 10:00:00" if (i + campaign) % 3 == 0 else None
            msgs.append(message(client, campaign_id=campaign, message_id=f"m{i}-{campaign}", purchased_at=bought))
        user = int(str(client)[9:18])
        for product in range(1, 8):
            for _ in range((i + product) % 4):
                events.append({"event_time": "2022-01-03 10:00:00 UTC", "event_type": "view", "product_id": product,
                               "category_id": 100 + product, "category_code": f"c{product}", "price": "1.00",
                               "user_id": user, "user_session": f"s{i}"})
    camps = [{"id": c, "campaign_type": "bulk", "channel": ch} for c, ch in ((1, "email"), (2, "sms"))]
    return (
        raw(spark, RAW_MESSAGES, msgs),
        raw(spark, RAW_CAMPAIGNS, camps),
        raw(spark, RAW_FIRST_PURCHASES, []),
        raw(spark, RAW_SHOP_EVENTS, events),
    )


def test_conversion_variants_agree_on_clean_data(spark):
    msgs, camps, fps, _ = _clean_world(spark)
    typed = normalize.build_messages(msgs, keep_order=True)
    devices = normalize.build_user_devices(msgs, fps)
    campaigns = normalize.build_campaigns(camps)
    on_tables = sorted(tuple(r) for r in conversion.campaign_conversion(typed.drop("src_ord"), devices, campaigns).collect())
    camp_docs = documents.campaign_documents(
        normalize.campaign_rows(camps), normalize.bulk_attribute_rows(camps), normalize.subject_attribute_rows(camps)
    )
    on_documents = sorted(tuple(r) for r in conversion.campaign_conversion_documents(documents.message_documents(typed.drop("src_ord")), camp_docs).collect())
    nodes = graph.campaign_nodes(
        normalize.campaign_rows(camps), normalize.bulk_attribute_rows(camps), normalize.subject_attribute_rows(camps)
    )
    message_nodes = graph.message_nodes(typed)
    users = graph.user_nodes(normalize.build_users(msgs, fps))
    sent = graph.sent_message_edges(typed, nodes)
    received = graph.user_received_edges(typed, graph.device_nodes(devices), users)
    on_graph = sorted(tuple(r) for r in conversion.campaign_conversion_graph(nodes, message_nodes, sent, received).collect())
    assert len(on_tables) == 2 and on_tables == on_graph
    # One device per user: counting clients gives the same numbers (rounding aside).
    assert [r[:5] for r in on_tables] == [r[:5] for r in on_documents]


def test_top_product_variants_agree_with_one_category_per_product(spark):
    msgs, _, fps, events_raw = _clean_world(spark)
    devices = normalize.build_user_devices(msgs, fps)
    prods = normalize.build_products(events_raw)
    cats = normalize.build_categories(events_raw)
    ranked_then_joined = sorted(tuple(r) for r in products.top_products(normalize.build_events(events_raw), devices, prods, cats).collect())
    user_docs = documents.user_documents(
        normalize.build_users(msgs, fps), spark.createDataFrame([], "user_id_1 bigint, user_id_2 bigint"), devices
    )
    joined_then_ranked = sorted(tuple(r) for r in products.top_products_documents(
        documents.event_documents(events_raw), documents.product_documents(prods, cats), user_docs
    ).collect())
    assert ranked_then_joined and ranked_then_joined == joined_then_ranked


def test_last_touch_attribution_boundaries(spark):
    from clicktrail.plans import attribution

    user = 100000009
    client = 1515915621000000091
    msgs = raw(spark, RAW_MESSAGES, [
        message(client, campaign_id=5, message_type="bulk", message_id="a", sent_at="2022-01-01 00:00:00"),
        message(client, campaign_id=3, message_type="bulk", message_id="b", sent_at="2022-01-10 12:00:00"),
        message(client, campaign_id=4, message_type="bulk", message_id="c", sent_at="2022-01-10 12:00:00"),
        message(client, campaign_id=9, message_type="bulk", message_id="d", sent_at="2022-01-20 00:00:00"),
    ])
    camps = raw(spark, RAW_CAMPAIGNS, [{"id": i, "campaign_type": "bulk", "channel": "email"} for i in (3, 4, 5)])
    buys = [
        ("2021-12-31 23:00:00", "1.00"),  # before any message: not attributed
        ("2022-01-08 00:00:00", "2.00"),  # exactly seven days after bulk_5: outside the window
        ("2022-01-07 23:59:59", "3.00"),  # just inside bulk_5's window
        ("2022-01-10 12:00:00", "4.00"),  # same instant as bulk_3 and bulk_4: smallest key
        ("2022-01-21 00:00:00", "5.00"),  # latest message bulk_9 is unknown; bulk_3 is 10 days old
    ]
    events_raw = raw(spark, RAW_SHOP_EVENTS, [
        {"event_time": t, "event_type": "purchase", "product_id": 1, "category_id": 2, "price": p,
         "user_id": user, "user_session": "s"} for t, p in buys
    ])
    typed = normalize.build_messages(msgs).withColumn("user_id", F.lit(user).cast("bigint"))
    got = attribution.campaign_revenue_attribution(
        normalize.build_events(events_raw, keep_order=True), typed, normalize.build_campaigns(camps)
    ).collect()
    assert sorted((r["campaign_type_id"], r["purchases"], r["revenue"]) for r in got) == [
        ("bulk_3", 1, Decimal("4.00")),
        ("bulk_5", 1, Decimal("3.00")),
    ]


def test_conversion_reports_on_hand_made_campaigns(spark):
    """Two campaigns and four clients of three users, with the expected rows worked out by hand."""
    messages = spark.createDataFrame(
        [("bulk_1", 11, "x"), ("bulk_1", 12, None), ("bulk_1", 21, None), ("bulk_1", 99, "x"), ("trigger_1", 31, "x"), ("bulk_7", 31, "x")],
        "campaign_type_id string, client_id long, purchased_at string",
    )
    devices = spark.createDataFrame([(11, 1), (12, 1), (21, 2), (31, 3)], "client_id long, user_id long")
    campaigns = spark.createDataFrame(
        [("bulk_1", 1, "bulk", "email"), ("trigger_1", 1, "trigger", "sms"), ("bulk_2", 2, "bulk", "email")],
        "campaign_type_id string, campaign_id long, campaign_type string, channel string",
    )
    got = conversion.campaign_conversion(messages, devices, campaigns).collect()
    rows = [(r.campaign_id, r.campaign_type, r.channel, r.users_received, r.users_purchased, float(r.purchase_percentage)) for r in got]
    assert rows == [(1, "trigger", "sms", 1, 1, 100.0), (1, "bulk", "email", 2, 1, 50.0)]
    rough = conversion.approx_campaign_reach(messages, devices, campaigns).collect()
    assert {(r.campaign_type, r.users_received_est, r.users_purchased_est) for r in rough} == {("trigger", 1.0, 1.0), ("bulk", 2.0, 1.0)}
