"""Friendship graph analytics: components, two-hop reach and friend counts.

The friendship graph is undirected; its vertices are the user ids that
appear in a friend pair (known users or not) and its edges are the pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.operators.components import connected_components
from clicktrail.operators.sets import symmetrize_pairs, union_all
from clicktrail.operators.topk import top_k_rows
from clicktrail.session import stored


def adjacency(user_friends: DataFrame) -> DataFrame:
    """Distinct directed (src, dst) neighbour pairs in both directions, without self-loops."""
    pairs = user_friends.select(F.col("user_id_1").alias("src"), F.col("user_id_2").alias("dst"))
    return symmetrize_pairs(pairs, "src", "dst").where(F.col("src") != F.col("dst"))


def vertices(user_friends: DataFrame) -> DataFrame:
    """Every user id that appears in a pair, self-pairs included."""
    ids = user_friends.select(F.col("user_id_1").alias("user_id")).unionByName(
        user_friends.select(F.col("user_id_2").alias("user_id"))
    )
    return ids.where(F.col("user_id").isNotNull()).distinct()


def friend_components(user_friends: DataFrame) -> DataFrame:
    """Label every vertex with the smallest id in its connected component.

    Returns ``user_id``, ``component_id`` and ``component_size``.  Labels are
    stored before the sizes are joined back, so the members of a component
    that holds much of the graph can be split over tasks.
    """
    pairs = user_friends.select("user_id_1", "user_id_2")
    labels = connected_components(pairs, "user_id_1", "user_id_2")
    labelled = stored(
        vertices(user_friends)
        .join(labels.withColumnRenamed("vertex", "user_id"), "user_id", "left")
        .select("user_id", F.coalesce("component", "user_id").alias("component_id")),
        "friend_components",
    )
    sizes = stored(
        labelled.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size")), "component_sizes"
    )
    return labelled.join(sizes, "component_id").select("user_id", "component_id", "component_size")


def friend_reach_two_hops(user_friends: DataFrame, hub_degree: int = 1000) -> DataFrame:
    """Distinct friends and distinct vertices within two hops of every vertex, exactly.

    ``reach(u)`` is ``N(u)`` plus the neighbours of every neighbour.  Pairs
    are enumerated only through *ordinary* middle vertices (degree at most
    ``hub_degree``), so no group emits more than ``hub_degree ** 2`` pairs.
    A *hub* middle vertex would pair all of its neighbours, so hubs are
    counted differently:

    * ``B(u)``, the union of the neighbourhoods of the hubs next to ``u``,
      depends only on that set of hubs; its size is computed once per
      distinct hub set, by exploding each set into its hubs' neighbours.
    * The enumerated part ``A(u)`` is reduced to the elements not already in
      ``B(u)``: an element ``x`` is in ``B(u)`` exactly when one of the hubs
      next to ``x`` is next to ``u``, a join bounded by the hubs per vertex.

    ``reach_2 = |A(u) minus B(u)| + |B(u)|``, less ``u`` itself, which is in
    ``B(u)`` whenever ``u`` has a hub neighbour.
    """
    adj = adjacency(user_friends)
    degree = adj.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    hubs = degree.where(F.col("deg") > hub_degree).select(F.col("src").alias("hub"))
    ordinary_mid = adj.join(hubs.withColumnRenamed("hub", "src"), "src", "left_anti")
    # A(u): direct neighbours, and two-hop vertices through ordinary middles.
    two_hop = (
        adj.select(F.col("src").alias("u"), F.col("dst").alias("mid"))
        .join(ordinary_mid.select(F.col("src").alias("mid"), F.col("dst").alias("x")), "mid")
        .where(F.col("u") != F.col("x"))
        .select("u", "x")
    )
    enumerated = adj.select(F.col("src").alias("u"), F.col("dst").alias("x")).unionByName(two_hop).distinct()
    # Hubs next to each vertex.
    hub_links = adj.join(hubs.withColumnRenamed("hub", "dst"), "dst", "left_semi")
    near_hubs = hub_links.select(F.col("src").alias("u"), F.col("dst").alias("hub"))
    # |B(u)| per distinct hub set.
    hub_sets = near_hubs.groupBy("u").agg(F.sort_array(F.collect_list("hub")).alias("hub_set"))
    set_sizes = (
        hub_sets.select("hub_set").distinct()
        .select("hub_set", F.explode("hub_set").alias("hub"))
        .join(adj.select(F.col("src").alias("hub"), F.col("dst").alias("x")), "hub")
        .select("hub_set", "x")
        .distinct()
        .groupBy("hub_set")
        .agg(F.count(F.lit(1)).alias("b_size"))
    )
    b_size = hub_sets.join(set_sizes, "hub_set").select("u", "b_size")
    # Elements of A(u) that are also in B(u).
    hubs_of_x = near_hubs.select(F.col("u").alias("x"), "hub")
    covered = enumerated.join(hubs_of_x, "x").join(near_hubs, ["u", "hub"], "left_semi").select("u", "x").distinct()
    only_a = (
        enumerated.join(covered, ["u", "x"], "left_anti").groupBy("u").agg(F.count(F.lit(1)).alias("a_only"))
    )
    friends = degree.select(F.col("src").alias("user_id"), F.col("deg").alias("friends"))
    return (
        vertices(user_friends)
        .join(friends, "user_id", "left")
        .join(only_a.withColumnRenamed("u", "user_id"), "user_id", "left")
        .join(b_size.withColumnRenamed("u", "user_id"), "user_id", "left")
        .select(
            "user_id",
            F.coalesce("friends", F.lit(0)).cast("bigint").alias("friends"),
            (
                F.coalesce("a_only", F.lit(0))
                + F.when(F.col("b_size").isNotNull(), F.col("b_size") - 1).otherwise(F.lit(0))
            )
            .cast("bigint")
            .alias("reach_2"),
        )
    )


def user_friend_counts(users: DataFrame, user_friends: DataFrame) -> DataFrame:
    """Per known user: distinct other ids paired with them, and how many of those are known users."""
    known = users.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    adj = adjacency(user_friends)
    flagged = adj.join(
        known.select(F.col("user_id").alias("dst"), F.lit(1).alias("known")), "dst", "left"
    )
    counts = flagged.groupBy(F.col("src").alias("user_id")).agg(
        F.count(F.lit(1)).alias("friend_count"),
        F.coalesce(F.sum("known"), F.lit(0)).cast("bigint").alias("known_friend_count"),
    )
    return known.join(counts, "user_id", "left").select(
        "user_id",
        F.coalesce("friend_count", F.lit(0)).cast("bigint").alias("friend_count"),
        F.coalesce("known_friend_count", F.lit(0)).cast("bigint").alias("known_friend_count"),
    )


def products_friends_bought(
    friend_edges: DataFrame, event_edges: DataFrame, k: int = 10, most_pairs: int = 100_000
) -> DataFrame:
    """For each user, the ``k`` products that most of their friends bought and they did not.

    Ties go to the product with more buyers in the whole graph, then to the
    smaller id.  Telling every friend of a buyer about each of their products
    makes friends x products pairs, so the pairs of a few people who have many
    of both would outgrow the input.  Buyers with more than ``most_pairs`` are
    hubs: users next to the same hubs form a group, and what these hubs bought
    is counted and ranked once for the group.  Of that ranking a user needs only
    ``k`` places plus one for each product they own, as products that other
    friends bought too get the hubs' count added.  What a user bought joins the
    last grouping, so their own products drop out without another join.
    """
    bought = stored(
        event_edges.where("event_type = 'purchase'").select(F.col("src").alias("buyer"), F.col("dst").alias("product_id")).distinct(),
        "bought_products",
    )
    buyers = stored(bought.groupBy("product_id").agg(F.count("*").alias("buyers")), "product_buyers")
    rated = stored(bought.join(buyers, "product_id"), "rated_purchases")
    friends = friend_edges.where("src != dst").select(F.col("src").alias("user_id"), F.col("dst").alias("buyer"))
    owned = rated.groupBy("buyer").agg(F.count("*").alias("owned"))
    friends = stored(friends.join(owned.select("buyer"), "buyer", "left_semi"), "buying_friends")
    hubs = stored(
        friends.groupBy("buyer").agg(F.count("*").alias("friends")).join(owned, "buyer")
        .where(F.col("friends") * F.col("owned") > most_pairs).select("buyer"),
        "hub_buyers",
    )
    near = stored(
        friends.join(hubs, "buyer", "left_semi").groupBy("user_id").agg(F.sort_array(F.collect_list("buyer")).alias("hubs")),
        "near_hubs",
    )
    groups = stored(near.groupBy("hubs").agg(F.min("user_id").alias("hub_group")), "hub_groups")
    members = stored(near.join(groups, "hubs").select("user_id", "hub_group"), "hub_group_members")
    order = [F.desc("friends_bought"), F.desc("buyers"), F.asc("product_id")]
    by_hubs = stored(
        groups.select("hub_group", F.explode("hubs").alias("buyer")).join(rated, "buyer")
        .groupBy("hub_group", "product_id")
        .agg(F.count("*").alias("friends_bought"), F.max("buyers").alias("buyers"))
        .withColumn("place", F.row_number().over(Window.partitionBy("hub_group").orderBy(*order))),
        "bought_by_hubs",
    )
    by_others = (
        friends.join(hubs, "buyer", "left_anti").join(rated, "buyer")
        .groupBy("user_id", "product_id")
        .agg(F.count("*").alias("others"), F.max("buyers").alias("buyers"))
        .join(members, "user_id", "left")
        .join(by_hubs.select("hub_group", "product_id", "friends_bought"), ["hub_group", "product_id"], "left")
        .select("user_id", "product_id", (F.col("others") + F.coalesce("friends_bought", F.lit(0))).alias("friends_bought"), "buyers")
    )
    places = F.sequence(F.lit(1), (k + F.coalesce("owned", F.lit(0))).cast("int"))
    best_by_hubs = (
        members.join(owned.withColumnRenamed("buyer", "user_id"), "user_id", "left")
        .select("user_id", "hub_group", F.explode(places).alias("place"))
        .join(by_hubs, ["hub_group", "place"])
        .select("user_id", "product_id", "friends_bought", "buyers")
    )
    own = rated.select(F.col("buyer").alias("user_id"), "product_id", F.lit(0).alias("friends_bought"), "buyers")
    counts = (
        union_all(
            by_others.withColumn("own", F.lit(False)), best_by_hubs.withColumn("own", F.lit(False)), own.withColumn("own", F.lit(True))
        )
        .groupBy("user_id", "product_id")
        .agg(F.max("friends_bought").alias("friends_bought"), F.max("buyers").alias("buyers"), F.bool_or("own").alias("own"))
        .where("NOT own")
    )
    return top_k_rows(counts, ["user_id"], order, k, "rank").select("user_id", "product_id", "rank", "friends_bought", "buyers")
