"""Mix document sources to target weights with integer block quotas.

Sainte-Lague apportionment gives each source, and then each shard of a source,
a whole number of equal blocks of words: the next block always goes to the
highest quotient ``target / (2 * blocks + 1)``.  Documents stand in a seeded
order inside their shard, and the quota takes the shard's words from the front,
going round again where a source is repeated.
"""

from __future__ import annotations

import heapq
import re
from fractions import Fraction
from itertools import islice

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from clicktrail.session import stored

WORD = r"[^\x20\x09-\x0D]+"
WORDS = re.compile(WORD)


def apportion(targets: list[int], blocks: int, most: list[int] | None = None) -> list[int]:
    """Deal ``blocks`` out in proportion to ``targets`` by highest quotients; ties go to the first.

    No entry gets more than its ``most``, where given.
    """
    total = sum(targets)
    most = most or [blocks] * len(targets)
    if not total:
        return [0] * len(targets)
    # The start is never above the end result, and a few blocks per entry below it.
    divisor = Fraction(total, max(1, blocks - (len(targets) + 1) // 2))
    taken = [min(m, max(0, round(t / divisor - Fraction(1, 2)))) for t, m in zip(targets, most)]
    heap = [(-Fraction(t, 2 * n + 1), i) for i, (t, n) in enumerate(zip(targets, taken)) if t and n < most[i]]
    heapq.heapify(heap)
    for _ in range(blocks - sum(taken)):
        if not heap:
            break
        i = heapq.heappop(heap)[1]
        taken[i] += 1
        if taken[i] < most[i]:
            heapq.heappush(heap, (-Fraction(targets[i], 2 * taken[i] + 1), i))
    return taken


def capped_targets(sizes: list[int], weights: list[float], total: float, max_repeats: float) -> list[float]:
    """Share ``total`` by weight; what exceeds ``max_repeats`` times a size is shared again among the others."""
    targets, open_ = [0.0] * len(sizes), {i for i, n in enumerate(sizes) if n}
    while open_:
        rest = total - sum(targets[i] for i in range(len(sizes)) if i not in open_)
        weight = sum(weights[i] for i in open_)
        full = {i for i in open_ if rest * weights[i] / weight > max_repeats * sizes[i]}
        for i in full or open_:
            targets[i] = float(max_repeats * sizes[i]) if full else rest * weights[i] / weight
        open_ -= full or open_
    return targets


def word_count(text: Column) -> Column:
    """Words of a text, separated by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    max_repeats: int = 3,
    block_words: int = 16,
    shard_words: int = 2_000_000,
    seed: int = 17,
) -> DataFrame:
    """How many words a mix takes of every document.

    Sources, sorted by code point with null last, weigh ``weights`` in turn,
    repeating, and share as many words as all documents have, but at most
    ``max_repeats`` times their own.  Returns one row per row of ``docs``:
    ``doc_id``, ``text_hash``, ``size``, ``source_size``, ``target`` (of its
    source) and ``taken``, which is at most ``max_repeats * size``.  The same
    documents give the same mix on every run.

    The list of sources with their sizes passes through the driver, which
    holds one row per source; a source with many words is dealt out to shards
    of about ``shard_words``, so no source is ordered in one task.
    """
    spark = docs.sparkSession
    words = stored(
        docs.select("doc_id", "source", F.xxhash64("text").alias("text_hash"), word_count(F.col("text")).alias("size")),
        "mix_words",
    )
    sizes = words.groupBy("source").agg(F.sum("size").alias("source_size")).collect()
    sizes = sorted(sizes, key=lambda r: (r["source"] is None, r["source"] or ""))
    own = [r["source_size"] for r in sizes]
    targets = capped_targets(own, [weights[i % len(weights)] for i in range(len(own))], sum(own), max_repeats)
    quotas = apportion(
        [round(t) for t in targets], round(sum(targets) / block_words), [max_repeats * n // block_words for n in own]
    )
    plan = spark.createDataFrame(
        [(r["source"], n, t, q, 1 + n // shard_words) for r, n, t, q in zip(sizes, own, targets, quotas)],
        "source string, source_size long, target double, quota long, shards long",
    )
    order = F.xxhash64("doc_id", "text_hash", F.lit(seed))
    dealt = words.join(plan, words["source"].eqNullSafe(plan["source"])).select(
        plan["source"], "doc_id", "text_hash", "size", "source_size", "target", "quota",
        order.alias("place"), F.pmod(F.xxhash64("doc_id", F.lit(seed)), "shards").alias("shard"),
    )

    def shard_quotas(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("shard")
        sizes = [int(n) for n in rows["shard_size"]]
        taken = apportion(sizes, int(rows["quota"].iloc[0]), [-(-max_repeats * n // block_words) for n in sizes])
        return rows.assign(words=[min(q * block_words, max_repeats * n) for q, n in zip(taken, sizes)])[
            ["source", "shard", "shard_size", "words"]
        ]

    shards = (
        dealt.groupBy("source", "shard").agg(F.sum("size").alias("shard_size"), F.first("quota").alias("quota"))
        .groupBy("source").applyInPandas(shard_quotas, "source string, shard long, shard_size long, words long")
    )
    before = Window.partitionBy("source", "shard").orderBy("place", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = dealt.withColumn("start", F.coalesce(F.sum("size").over(before), F.lit(0)))
    rounds = F.coalesce(F.expr("words div shard_size"), F.lit(0))
    rest = F.col("words") - rounds * F.col("shard_size")
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("start")))
    same = placed["source"].eqNullSafe(shards["source"]) & (placed["shard"] == shards["shard"])
    return placed.join(shards, same).select(
        "doc_id", "text_hash", "size", "source_size", "target", (rounds * F.col("size") + part).alias("taken")
    )


def take_mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed documents themselves, with the columns of ``docs``.

    A document comes once for every full time its words are taken, and its
    first words once more for the rest.  ``n_chars``, if there is such a
    column, is set to the new length.
    """
    takes = mix(docs, **options)
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))
    # Rows repeated exactly differ only in what is taken of them, so they share it.
    shares = takes.where("taken > 0").groupBy("doc_id", "text_hash").agg(
        F.max("size").alias("size"), F.sum("taken").alias("taken")
    )
    same = Window.partitionBy("id", "hash").orderBy("id")
    taken = (
        rows.join(shares, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash")))
        .withColumn("repeat", F.row_number().over(same)).where("repeat = 1")
        .select("doc", "size", "taken", F.explode(F.expr("sequence(0, (taken - 1) div size)")).alias("copy"))
    )
    left = F.least(F.col("size"), F.col("taken") - F.col("copy") * F.col("size"))
    # Only cut texts go through Python.
    cut = first_words(F.when(left < F.col("size"), F.col("doc.text")), left)
    taken = taken.withColumn("new_text", F.coalesce(cut, "doc.text"))
    changed = {"text": F.col("new_text"), "n_chars": F.length("new_text").cast(dict(docs.dtypes).get("n_chars", "long"))}
    return taken.select(*[changed.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


@F.pandas_udf(StringType())
def first_words(text: pd.Series, words: pd.Series) -> pd.Series:
    """The beginning of each text, up to the end of its n-th word."""

    def cut(text: str | None, n: int) -> str | None:
        if text is None:
            return None
        last = next(islice(WORDS.finditer(text), n - 1, None), None) if n > 0 else None
        return text[: last.end()] if last else text if n > 0 else ""

    return pd.Series([cut(t, n) for t, n in zip(text, words)], dtype=object)
