"""Connected components against a union-find, on made-up graphs of awkward shapes."""

from __future__ import annotations

import random

from clicktrail.operators.components import connected_components


def union_find(pairs):
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in pairs:
        if a is not None and b is not None and a != b:
            a, b = sorted((root(a), root(b)))
            parent[b] = a
    return {x: root(x) for x in parent}


def test_components_of_paths_stars_and_random_graphs(spark):
    rng = random.Random(5)
    path = list(range(100, 160))
    rng.shuffle(path)
    pairs = list(zip(path, path[1:]))
    pairs += [(999, x) for x in range(200, 400)]  # a star whose centre is its largest vertex
    pairs += [(1000, x) for x in range(1001, 1100)]
    pairs += [(rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(120)]
    pairs += [(7, 7), (None, 8), (9, None), (1000, 1001), (1001, 1000)]
    got = connected_components(spark.createDataFrame(pairs, "a long, b long"), "a", "b").collect()
    assert len(got) == len({r.vertex for r in got})
    assert {r.vertex: r.component for r in got} == union_find(pairs)


def test_no_edges(spark):
    none = spark.createDataFrame([(1, 1)], "a long, b long")
    assert connected_components(none, "a", "b").count() == 0
