"""What quality filters remove, alone and together, in every order they could run in.

A document that fails several filters is removed by whichever comes first, so
what a filter costs depends on its place.  The sets of filters already applied
form a lattice, and each order is a path through it that adds one filter at a
time.  Documents are counted once for each combination of filters they fail.
Counting paths forward and backward tells how many orders pass each edge, which
weights the removals on it for the Shapley value; the steps of a single order
are read from the edges on its path.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.session import stored

SPACE = "\t\n\x0b\f\r "
COUNTS = ["documents", "good", "toxic"]


def text_checks(min_words: int, min_distinct: int, max_capitals: int, symbols: str) -> dict[str, Column]:
    """Failure conditions of texts: short, repetitive, shouting, holding symbols.

    They read the columns ``text`` and ``words``.  ``min_distinct`` is the
    least percentage of words that differ, ``max_capitals`` the greatest
    percentage of characters from A to Z, and ``symbols`` a pattern.
    """
    text, words = F.col("text"), F.col("words")
    count = F.size(words) - (words[0] == "").cast("int")
    return {
        "A": count < min_words,
        "B": 100 * F.size(F.array_distinct(words)) < min_distinct * count,
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > max_capitals * F.length(text),
        "D": text.rlike(symbols),
    }


def failure_cases(docs: DataFrame, labels: DataFrame, checks: Mapping[str, Column], part: str) -> DataFrame:
    """How many documents of each part fail each combination of filters.

    ``checks`` are conditions on ``text`` and ``words``, its parts between white
    space (one empty part if there are none).  A last filter is added that
    fails every text which a smaller ``doc_id`` has already.  Returns ``part``,
    ``fails`` (bit ``i`` for filter ``i``) and the counts ``documents``,
    ``good`` (labelled quality 1) and ``toxic`` (labelled toxic 1).

    Null texts are empty and null parts the empty string.  A missing id comes
    after all others; of rows that share both text and id one counts as the
    first.  A document labelled repeatedly has its highest labels.

    The same texts fail the same conditions, so the repeats are the documents
    without the first of each text: two plain counts, and no join that would
    bring all copies of a text together.
    """
    texts = docs.select("doc_id", F.coalesce(F.col(part), F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    fails = sum((F.coalesce(c, F.lit(False)).cast("int") * (1 << i) for i, c in enumerate(checks.values())), F.lit(0))
    marked = texts.withColumn("words", F.split(F.btrim("text", F.lit(SPACE)), f"[{SPACE}]+")).select(
        "doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), fails.alias("fails")
    )
    known = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    rows = stored(
        marked.join(known, "doc_id", "left").select(
            "doc_id", "part", "digest", "fails",
            F.coalesce((F.col("quality") == 1).cast("int"), F.lit(0)).alias("good"),
            F.coalesce((F.col("toxic") == 1).cast("int"), F.lit(0)).alias("toxic"),
        ),
        "filter_failures",
    )
    repeat = 1 << len(checks)
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "part", "good", "toxic", "fails")
    firsts = rows.groupBy("digest").agg(F.min(place).alias("first")).select("first.*")

    def counted(of: DataFrame, mask: Column, sign: int) -> DataFrame:
        sums = [F.count(F.lit(1)), F.sum("good"), F.sum("toxic")]
        return of.groupBy("part", mask.alias("fails")).agg(*[(sign * s).alias(c) for s, c in zip(sums, COUNTS)])

    every = counted(rows, F.col("fails") + repeat, 1)
    return (
        every.unionByName(counted(firsts, F.col("fails") + repeat, -1))
        .unionByName(counted(firsts, F.col("fails"), 1))
        .groupBy("part", "fails")
        .agg(*[F.sum(c).alias(c) for c in COUNTS])
        .where("documents > 0")
    )


def orders_through(filters: int) -> dict[tuple[int, int], int]:
    """How many orders pass each edge ``(filters applied, filter added)`` of the lattice.

    Each state's orders are the sum over the states before it, and those that
    lead on from it the sum over the states after it.
    """
    everything = (1 << filters) - 1
    reaching, leaving = {0: 1}, {everything: 1}
    for state in range(1, everything + 1):
        reaching[state] = sum(reaching[state ^ 1 << f] for f in range(filters) if state >> f & 1)
    for state in range(everything - 1, -1, -1):
        leaving[state] = sum(leaving[state | 1 << f] for f in range(filters) if not state >> f & 1)
    return {
        (state, f): reaching[state] * leaving[state | 1 << f]
        for state in range(everything)
        for f in range(filters)
        if not state >> f & 1
    }


def edge_effects(cases: DataFrame, filters: int) -> DataFrame:
    """What each filter does after each set of earlier ones, for each part.

    Returns ``part``, ``state``, ``filter``, the counts ``kept``, ``removed``,
    ``redundant`` (fail it, but are gone already), ``unique_fails`` (fail
    nothing else), ``good_lost`` and ``toxic_lost``, and ``shapley``: the
    filter's removals summed over all orders.
    """
    edges = F.array(
        *[
            F.struct(F.lit(s).alias("state"), F.lit(f).alias("filter"), F.lit(n).cast("long").alias("orders"))
            for (s, f), n in orders_through(filters).items()
        ]
    )
    bit = F.call_function("shiftleft", F.lit(1), F.col("filter"))
    failing = F.col("fails").bitwiseAND(bit) != 0
    gone = F.col("fails").bitwiseAND(F.col("state")) != 0

    def total(condition: Column, count: str = "documents") -> Column:
        return F.sum(F.when(condition, F.col(count)).otherwise(0))

    effects = (
        cases.select("part", "fails", *COUNTS, F.inline(edges))
        .groupBy("part", "state", "filter", "orders")
        .agg(
            total(~failing & ~gone).alias("kept"),
            total(failing & ~gone).alias("removed"),
            total(failing & gone).alias("redundant"),
            total(F.col("fails") == bit).alias("unique_fails"),
            total(failing & ~gone, "good").alias("good_lost"),
            total(failing & ~gone, "toxic").alias("toxic_lost"),
        )
    )
    values = effects.groupBy("part", "filter").agg(F.sum(F.col("removed") * F.col("orders")).alias("shapley"))
    return effects.drop("orders").join(values, ["part", "filter"])


def order_steps(effects: DataFrame, names: Sequence[str]) -> DataFrame:
    """The effects along every order: ``filter_order`` (the names joined) and ``step`` (from 1) are added.

    There are as many orders as permutations, so this is for a handful of
    filters; ``edge_effects`` alone serves more.
    """
    paths: dict[tuple[int, int], list[str]] = {}
    for order in permutations(range(len(names))):
        state = 0
        for f in order:
            paths.setdefault((state, f), []).append("".join(names[i] for i in order))
            state |= 1 << f
    passing = F.create_map(*[F.lit(x) for (s, f), orders in paths.items() for x in (s * len(names) + f, ",".join(orders))])
    along = F.element_at(passing, F.col("state") * len(names) + F.col("filter"))
    return effects.select(
        "part",
        F.explode(F.split(along, ",")).alias("filter_order"),
        (F.bit_count("state") + 1).cast("int").alias("step"),
        "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley",
    )
