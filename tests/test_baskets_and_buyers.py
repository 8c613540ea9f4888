"""Baskets, recommendations, buyers and message load on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from clicktrail import runs
from clicktrail.operators.joins import join_hot_keys
from clicktrail.plans import baskets, buyers, exposure
from clicktrail.schemas import MESSAGE_TIMES

EVENTS = "event_time timestamp_ntz, event_type string, product_id long, user_id long, user_session string, price decimal(19,2)"
DAY = dt.datetime(2022, 3, 1)


def event(user, product, kind="view", day=0.0, session=None, price=None):
    return (DAY + dt.timedelta(days=day), kind, product, user, session or f"s{user}", price and Decimal(price))


def test_a_large_session_is_split_and_counts_stay_exact(spark):
    rng = random.Random(1)
    sessions = {"large": set(range(3000)), **{f"s{i}": set(rng.sample(range(60), rng.randrange(1, 8))) for i in range(80)}}
    held = spark.createDataFrame([(s, p) for s, ps in sessions.items() for p in ps], "user_session string, product_id long")
    together = baskets.products_together(held, block_products=200)
    want = Counter(p for s, ps in sessions.items() if s != "large" for p in permutations(sorted(ps), 2) if p[0] < p[1])
    assert together.agg(F.count("*"), F.sum("together")).first()[:] == (3000 * 2999 // 2, 3000 * 2999 // 2 + want.total())
    assert {(r.low, r.high): r.together - 1 for r in together.where("together > 1").collect()} == dict(want)


def test_related_products_of_repeated_and_incomplete_rows(spark):
    rows = [event(1, 5), event(1, 5), event(1, 6, "purchase"), event(1, 7, "cart"), event(2, 6), event(2, 8), event(2, 5)]
    rows += [(DAY, "view", 9, 3, None, None), (DAY, "view", 5, 3, None, None), (DAY, None, 9, 1, "s1", None)]
    got = baskets.related_products(spark.createDataFrame(rows, EVENTS), k=1)
    assert sorted(map(tuple, got.collect())) == [(5, 6, 1, 2, 2), (6, 5, 1, 2, 2), (8, 5, 1, 1, 1)]


def test_recommendations_hit_and_vary(spark, sf001):
    """They reach a quarter of the hits of the most popular products, without being the same for everyone."""
    events = runs.Tables(spark, sf001).events().where("event_time IS NOT NULL")
    lists = defaultdict(list)
    for r in baskets.recommend_products(events).orderBy("user_id", "rank").collect():
        lists[r.user_id].append((r["rank"], r.product_id, r.score))
    rows = [(r.event_time, r.user_id, r.product_id) for r in events.select("event_time", "user_id", "product_id").collect()]
    cutoff = max(t for t, *_ in rows) - dt.timedelta(days=30)
    past, later = [r for r in rows if r[0] < cutoff], [r for r in rows if r[0] >= cutoff]
    assert lists.keys() == {u for _, u, _ in past}
    for items in lists.values():
        assert [i[0] for i in items] == list(range(1, 11)) and len({i[1] for i in items}) == 10
        assert [i[2] for i in items] == sorted((i[2] for i in items), reverse=True)
    popular = {p for p, _ in Counter(p for *_, p in past).most_common(10)}
    hits = sum(p in {i[1] for i in lists.get(u, [])} for _, u, p in later)
    assert 4 * hits >= sum(p in popular for _, u, p in later if u in lists)
    sets = Counter(frozenset(i[1] for i in items) for items in lists.values())
    assert 2 * max(sets.values()) <= len(lists)


def test_recommendations_of_few_products(spark):
    rows = [event(1, 5), event(2, 6), event(2, 6, day=50), event(3, 7, day=50)]
    got = baskets.recommend_products(spark.createDataFrame(rows, EVENTS)).collect()
    assert sorted((r.user_id, r["rank"], r.product_id) for r in got) == [(1, 1, 5), (1, 2, 6), (2, 1, 6), (2, 2, 5)]
    assert baskets.recommend_products(spark.createDataFrame([event(1, 5)], EVENTS)).count() == 0


def test_equal_buyers_score_equally(spark):
    rows = [event(u, 1, "purchase", day=u // 4, price="2.50") for u in range(20)] + [event(30, 1, "purchase", price=None)]
    rows.append((None, "purchase", 1, 31, None, Decimal("9.00")))
    got = {r.user_id: r for r in buyers.buyer_value_scores(spark.createDataFrame(rows, EVENTS)).collect()}
    last = {u: r.last_purchase or dt.datetime.min for u, r in got.items()}
    for u, r in got.items():
        assert r.recency_score == 1 + 5 * sum(v < last[u] for v in last.values()) // len(got)
        assert r.money_score == 1 + 5 * sum(o.spent < r.spent for o in got.values()) // len(got)
        assert r.frequency_score == 1
    assert got[30].spent == 0 and got[31].recency_score == 1
    assert buyers.buyer_value_scores(spark.createDataFrame([], EVENTS)).count() == 0


def test_carts_cancelled_at_the_same_time(spark):
    rows = [event(100000001, 1, "cart", price="3.00"), event(100000001, 1, "cart", price="4.00"), event(100000001, 1, "purchase", -1)]
    rows += [event(100000001, 2, "cart"), event(100000001, 2, "remove_from_cart", session="other")]
    rows += [event(100000001, 3, "cart"), event(100000001, 3, "purchase", 1), event(100000001, 3, "cart", 2)] * 2
    sent = [{"client_id": 1515915621000000011}, {"client_id": 1515915621000000012}, {"client_id": 1515915621000000012, "complained_at": DAY}]
    messages = spark.createDataFrame(
        [(m["client_id"], m.get("complained_at"), None, None) for m in sent],
        "client_id long, complained_at timestamp_ntz, unsubscribed_at timestamp_ntz, hard_bounced_at timestamp_ntz",
    )
    got = buyers.abandoned_cart_audience(spark.createDataFrame(rows, EVENTS), messages).collect()
    assert sorted((r.client_id, r.product_id, r.carted_at, r.price) for r in got) == [
        (1515915621000000011, 1, DAY, Decimal("4.00")), (1515915621000000011, 3, DAY + dt.timedelta(days=2), None),
    ]


def test_users_with_several_clients_are_in_one_cohort(spark):
    firsts = [(1515915621000000011, "2022-02-05"), (1515915621000000012, "2022-01-31 23:59:59"), (1515915621000000021, "2022-01-01"), (5, "2022-01-01")]
    rows = [event(100000001, 1, "purchase", d) for d in (0, 1, 31)] + [event(100000002, 1, "purchase", -50), event(7, 1, "purchase")]
    got = buyers.buyer_retention(spark.createDataFrame(firsts, "client_id long, first_purchase_date string"), spark.createDataFrame(rows, EVENTS))
    january = dt.date(2022, 1, 1)
    assert sorted(map(tuple, got.collect())) == [(january, 2, 2, 1, Decimal("50.00")), (january, 3, 2, 1, Decimal("50.00"))]


@pytest.fixture(scope="module")
def heavy_client(spark):
    """One client gets most messages; some are sent at the same instant, exactly a week apart, or listed twice."""
    rng = random.Random(6)
    week, tick = dt.timedelta(days=7), dt.timedelta(microseconds=1)
    rows = [(f"m{i}", 1 if i % 8 else i, DAY + dt.timedelta(hours=rng.randrange(1500))) for i in range(900)]
    rows += [("a", 2, DAY), ("b", 2, DAY), ("c", 2, DAY + week), ("d", 2, DAY + week + tick), ("e", 2, DAY + week - tick), ("e", 2, DAY + week - tick)]
    schema = "message_id string, client_id long, campaign_type_id string, " + ", ".join(f"{c} timestamp_ntz" for c in MESSAGE_TIMES)
    empty = [None] * (len(MESSAGE_TIMES) - 1)
    frame = spark.createDataFrame([(i, c, "k", t, *empty) for i, c, t in rows] + [("x", 1, "k", None, *empty)], schema)
    return set(rows), frame


def test_messages_of_the_week_before(spark, heavy_client):
    rows, messages = heavy_client
    week = dt.timedelta(days=7)
    want = Counter(sum(c == o and dt.timedelta(0) < t - s <= week for _, o, s in rows) for _, c, t in rows)
    got = exposure.message_load_effect(messages).collect()
    assert {r.earlier_messages: r.messages for r in got} == dict(want)


def test_a_hot_key_is_dealt_over_tasks(spark):
    many = spark.createDataFrame([(1, i) for i in range(1000)] + [(2, i) for i in range(5)] + [(None, 3), (4, 4)], "key int, v int")
    few = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d"), (3, "e")], "key int, w string")
    got = join_hot_keys(many, few, "key", most_rows=50)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, many.join(few, "key").collect()))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tasks = join_hot_keys(many, few, "key", most_rows=50).where("key = 1").groupBy(F.spark_partition_id()).count().count()
        assert tasks > 4
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_a_join_is_spread_by_the_rows_it_gives(spark):
    """Few rows that meet many, none of them with a frequent key."""
    many = spark.range(40).selectExpr("id AS key", "id AS item", "100L AS met")
    few = spark.range(4000).selectExpr("id % 40 AS key", "id AS other")
    got = join_hot_keys(many, few, "key", most_rows=400, matches="met")
    assert got.count() == 4000
    assert got.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] <= 1200


@pytest.mark.parametrize("most_friends", [2, 1_000_000])
def test_friend_effect_matches_a_plain_count(spark, most_friends):
    """Made-up people in many campaigns, so that links are followed from both sides."""
    got = {(c, u): (c * u) % 3 == 0 for u in range(1, 13) for c in range(1, 9) if (c + u) % (u % 4 + 1) == 0}
    pairs = {(a, b) for a in range(1, 13) for b in range(a + 1, 13) if (a * b) % 5 == 1}
    messages = spark.createDataFrame(
        [(u, f"bulk_{c}", "2022-01-03" if bought else None) for (c, u), bought in got.items()],
        "client_id long, campaign_type_id string, purchased_at string",
    )
    devices = spark.range(1, 13).selectExpr("id AS client_id", "id AS user_id")
    campaigns = spark.range(1, 9).selectExpr(
        "concat('bulk_', id) AS campaign_type_id", "id AS campaign_id", "'bulk' AS campaign_type", "CAST(NULL AS STRING) AS channel"
    )
    friends = spark.createDataFrame(sorted(pairs), "user_id_1 long, user_id_2 long")
    expected = {}
    for (c, u), bought in got.items():
        near = any(got.get((c, a + b - u)) for a, b in pairs if u in (a, b))
        row = expected.setdefault(c, [0, 0, 0, 0])
        row[0 if near else 2] += 1
        row[1 if near else 3] += bought
    result = exposure.campaign_friend_effect(messages, devices, campaigns, friends, most_friends).collect()
    counts = ["with_friend", "with_friend_bought", "without_friend", "without_friend_bought"]
    assert {r["campaign_id"]: [r[n] for n in counts] for r in result} == expected
