"""Connected components of an undirected graph of any size and shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.session import stored


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Label every vertex of ``edges`` with the smallest vertex it can reach.

    ``a`` and ``b`` are the endpoint columns, of one orderable type; self-loops,
    repeated and null endpoints are ignored.  Returns ``vertex`` and
    ``component``, one row per vertex that has an edge to another vertex.

    Alternates the large-star and small-star steps of Kiveris et al. (2014)
    until every component is a star, which takes a logarithmic number of
    rounds.  The centre of a large component then holds a large share of the
    edges.  Links and smallest neighbours are therefore written to the shared
    folder before they are joined: both sides of the join are dealt out
    afresh, and adaptive execution can split the centre's edges over tasks.
    """
    links = stored(
        edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("high") != F.col("low")))
        .distinct(),
        "components",
    )
    while True:
        # For each vertex: the smallest vertex around, its links down, and its links up.
        around = stored(
            links.select(F.col("high").alias("vertex"), F.col("low").alias("seen"), F.lit(1).alias("down"))
            .unionByName(links.select(F.col("low").alias("vertex"), F.col("low").alias("seen"), F.lit(0).alias("down")))
            .groupBy("vertex")
            .agg(F.min("seen").alias("centre"), F.sum("down").alias("down"), F.count_if(F.col("down") == 0).alias("up")),
            "components",
        )
        if around.where("down > 1 OR down = 1 AND up > 0").isEmpty():
            break
        # Large star: every larger neighbour moves to the smallest vertex around.
        moved = stored(
            links.join(around, links["low"] == around["vertex"]).select("high", F.col("centre").alias("low")).distinct(),
            "components",
        )
        # Small star: a vertex and its smaller neighbours move to the smallest of them.
        lowest = stored(
            moved.groupBy(F.col("high").alias("vertex")).agg(F.min("low").alias("centre")), "components"
        )
        links = stored(
            moved.join(lowest, moved["high"] == lowest["vertex"])
            .where(F.col("low") != F.col("centre"))
            .select(F.col("low").alias("high"), F.col("centre").alias("low"))
            .unionByName(lowest.select(F.col("vertex").alias("high"), F.col("centre").alias("low")))
            .distinct(),
            "components",
        )
    leaves = links.select(F.col("high").alias("vertex"), F.col("low").alias("component"))
    return leaves.unionByName(leaves.select(F.col("component").alias("vertex"), "component").distinct())
