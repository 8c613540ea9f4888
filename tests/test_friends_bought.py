"""Products that friends bought: people with many friends and purchases are counted once for a group."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from clicktrail.plans import friends


def made_up_graph() -> tuple[set, list]:
    """Friendships in both directions and purchases, made up; users 1 to 3 have many of both."""
    draw = random.Random(5)
    pairs = {(draw.randrange(60), draw.randrange(60)) for _ in range(60)}
    pairs |= {(hub, draw.randrange(60)) for hub in (1, 2, 3) for _ in range(40)}
    bought = [(draw.randrange(60), draw.randrange(50)) for _ in range(80)]
    bought += [(hub, draw.randrange(50)) for hub in (1, 2, 3) for _ in range(45)]
    return pairs | {(b, a) for a, b in pairs}, bought


def best_products(pairs: set, bought: list, k: int) -> set:
    """The expected rows, found by going through every friend of every user."""
    products, out = defaultdict(set), set()
    for user, product in bought:
        products[user].add(product)
    buyers = Counter(p for owned in products.values() for p in owned)
    for user in {a for a, _ in pairs}:
        counts = Counter(p for a, b in pairs if a == user != b for p in products[b] if p not in products[user])
        ranked = sorted(counts, key=lambda p: (-counts[p], -buyers[p], p))[:k]
        out |= {(user, p, i, counts[p], buyers[p]) for i, p in enumerate(ranked, 1)}
    return out


@pytest.mark.parametrize("most_pairs", [0, 30, 300, 10**9])
def test_hubs_change_no_result(spark, most_pairs):
    pairs, bought = made_up_graph()
    edges = spark.createDataFrame(sorted(pairs), "src long, dst long")
    events = spark.createDataFrame([(*b, "purchase") for b in bought] + [(9, 1, "view")], "src long, dst long, event_type string")
    found = [tuple(r) for r in friends.products_friends_bought(edges, events, 5, most_pairs).collect()]
    assert len(found) == len(set(found)) and set(found) == best_products(pairs, bought, 5)
