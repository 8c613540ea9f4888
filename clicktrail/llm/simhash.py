"""Near-duplicate documents by SimHash, searched with vantage points.

Fingerprints are compared by Hamming distance.  The search is a vantage-point
tree of two kinds of level:

* The upper levels deal fingerprints out to shards.  The bits are cut into
  segments, and a pair within ``max_bits`` differs in at most ``max_bits`` of
  them, so some choice of the other segments agrees: there both fingerprints
  lie at equal distance from *every* vantage point, and the triangle bound
  leaves one shard to look in for each choice.  More segments make shards
  more selective, so the number of segments follows the number of
  fingerprints; the result is the same for any number.
* Inside a shard, fingerprints lie in rings around a vantage point, by
  distance of all 64 bits.  As ``|d(x, v) - d(y, v)| <= d(x, y)``, a query
  looks only at the rings within ``max_bits`` of its own.

A shard reports a star for each group of close fingerprints rather than all
of their pairs, so large groups of near copies stay linear.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.operators.components import connected_components
from clicktrail.session import stored

SEED = 42
BITS = 64
# Shingles hashed at a time, so that one very long text stays small in memory.
BLOCK = 100_000
SPACE = 32
# Lower-cases A-Z and turns every ASCII white space into a space.
FOLD = bytes(
    SPACE if b == SPACE or 9 <= b <= 13 else b + 32 if 65 <= b <= 90 else b for b in range(256)
)
LANES = np.arange(8, dtype=np.uint64)[:, None]
LOW_BITS = np.uint64(0x0101010101010101)
EMPTY = np.empty(0, np.uint64)


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text; 0 where it is null or has no word.

    Every shingle of ``shingle_words`` lower-cased words, joined by spaces, is
    hashed with XXH64; a shorter text is one shingle.  A bit is set if more
    than half of the hashes, repeats included, set it.
    """
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass").translate(FOLD), np.uint8)
    space = data == SPACE
    starts_word = ~space & np.concatenate(([True], space[:-1]))[: len(data)]
    if not starts_word.any():
        return 0
    # One space between words: drop spaces that follow a space, and leading ones.
    data = data[~space | np.concatenate(([False], ~space[:-1]))]
    words = data.tobytes().rstrip(b" ")
    gaps = np.flatnonzero(np.frombuffer(words, np.uint8) == SPACE)
    starts, ends = np.concatenate(([0], gaps + 1)), np.concatenate((gaps, [len(words)]))
    width = min(shingle_words, len(starts))
    starts, ends = starts[: len(starts) - width + 1], ends[width - 1 :]
    digest, ones = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    for at in range(0, len(starts), BLOCK):
        spans = zip(starts[at : at + BLOCK].tolist(), ends[at : at + BLOCK].tolist())
        hashes = np.array([digest(words[a:b], SEED) for a, b in spans], np.uint64)
        # Add up eight bits of each hash at a time, one to a byte, at most 255 hashes to a sum.
        lanes = (hashes >> LANES) & LOW_BITS
        sums = np.add.reduceat(lanes, np.arange(0, len(hashes), 255), axis=1)
        ones += sums.view(np.uint8).reshape(8, -1, 8).sum(axis=1, dtype=np.int64).T.reshape(-1)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view(np.uint64)[0])


def with_fingerprint(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``fp`` (the fingerprint as a signed 64-bit number) of every row."""

    @F.pandas_udf("long")
    def fingerprints(text: pd.Series) -> pd.Series:
        found = np.array([fingerprint(t, shingle_words) for t in text], np.uint64)
        return pd.Series(found.view(np.int64))

    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), fingerprints("text").alias("fp"))


def shard_masks(max_bits: int, segments: int) -> list[int]:
    """Bit masks of every choice of ``segments - max_bits`` segments, as signed numbers."""
    edges = [BITS * i // segments for i in range(segments + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(choice) for choice in combinations(parts, segments - max_bits)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def segments_for(fingerprints: int, max_bits: int, shard_size: int) -> int:
    """The fewest segments whose shards hold about ``shard_size`` fingerprints or less."""
    segments = max_bits + 1
    while fingerprints >> (BITS * (segments - max_bits) // segments) > shard_size and segments < 2 * max_bits + 2:
        segments += 1
    return segments


def link_shard(points: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect whatever chains of distinct fingerprints within ``max_bits`` connect.

    Every group is a star around its smallest signed number, so that groups
    which overlap in several shards are joined in few steps.
    """
    from_first = np.bitwise_count(points ^ points[0])
    order = np.argsort(from_first, kind="stable")
    points, rings = points[order], from_first[order].astype(np.int64)
    links = []
    while len(points) > 1:
        queries, group = [(points[0], rings[0])], [points[:1]]
        points, rings = points[1:], rings[1:]
        while queries and len(points):
            query, ring = queries.pop()
            a, b = np.searchsorted(rings, (ring - max_bits, ring + max_bits + 1))
            near = a + np.flatnonzero(np.bitwise_count(points[a:b] ^ query) <= max_bits)
            if len(near):
                group.append(points[near])
                queries += zip(points[near], rings[near])
                points, rings = np.delete(points, near), np.delete(rings, near)
        if len(group) > 1:
            members = np.sort(np.concatenate(group).view(np.int64)).tolist()
            links += [(members[0], x) for x in members[1:]]
    return links


def link_fingerprints(distinct: DataFrame, max_bits: int, shard_size: int = 4000) -> DataFrame:
    """Pairs ``a``, ``b`` of the distinct fingerprints ``fp`` that connect all within ``max_bits`` bits.

    The pairs connect exactly what steps of ``max_bits`` or fewer connect, but
    need not be such steps themselves.  A pair may come more than once.
    """
    masks = shard_masks(max_bits, segments_for(distinct.count(), max_bits, shard_size))
    keys = F.array(*[F.struct(F.lit(i).alias("choice"), F.col("fp").bitwiseAND(m).alias("value"))
                     for i, m in enumerate(masks)])
    dealt = distinct.where("fp IS NOT NULL").select("fp", F.explode(keys).alias("key")).select("fp", "key.*")

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def report(shard: np.ndarray) -> pd.DataFrame | None:
            # Small shards are settled by one table of distances.
            if len(shard) < 2 or (
                len(shard) <= 64
                and np.count_nonzero(np.bitwise_count(shard[:, None] ^ shard) <= max_bits) == len(shard)
            ):
                return None
            pairs = np.array(link_shard(shard, max_bits), np.int64).reshape(-1, 2)
            return pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]}) if len(pairs) else None

        held, last = [], None
        for batch in batches:
            fp = batch["fp"].to_numpy().view(np.uint64)
            choice, value = batch["choice"].to_numpy(), batch["value"].to_numpy()
            cuts = np.flatnonzero((choice[1:] != choice[:-1]) | (value[1:] != value[:-1])) + 1
            for a, b in zip([0, *cuts], [*cuts, len(fp)]):
                if a < b:
                    if (choice[a], value[a]) != last:
                        if held and (found := report(np.concatenate(held))) is not None:
                            yield found
                        held, last = [], (choice[a], value[a])
                    held.append(fp[a:b])
        if held and (found := report(np.concatenate(held))) is not None:
            yield found

    return (
        dealt.repartition("choice", "value").sortWithinPartitions("choice", "value")
        .mapInPandas(link, "a long, b long")
    )


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of ``max_bits`` bits or fewer.

    Returns one row per row of ``docs``: ``doc_id``, ``text_hash``, ``fp``,
    ``group_fp``, a fingerprint that names the group, and ``component_id``, the
    smallest ``doc_id`` of the group.  Texts that are
    null or have no word share fingerprint 0 and are linked like any others.
    A null ``doc_id`` is never the smallest unless the group has no other.
    """
    rows = stored(with_fingerprint(docs, shingle_words), "fingerprints")
    firsts = stored(rows.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "fingerprint_firsts")
    linked = stored(
        connected_components(link_fingerprints(firsts.select("fp"), max_bits), "a", "b")
        .withColumnRenamed("vertex", "fp").join(firsts, "fp"),
        "linked_fingerprints",
    )
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    # One row per fingerprint, stored: the copies of one text may be split over tasks.
    labels = stored(
        firsts.join(linked.join(smallest, "component").select("fp", "component", "component_id"), "fp", "left").select(
            "fp",
            F.coalesce("component", "fp").alias("group_fp"),
            F.when(F.col("component").isNull(), F.col("first_id")).otherwise(F.col("component_id")).alias("component_id"),
        ),
        "fingerprint_labels",
    )
    return rows.join(labels, "fp").select("doc_id", "text_hash", "fp", "group_fp", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Keep one document of each near-duplicate group: that with the smallest ``doc_id``.

    Where several rows share that id, the one with the smallest text hash
    stays, and a row repeated exactly stays once.  All columns are kept.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("first")
    kept = groups.groupBy("group_fp").agg(first).select(
        F.col("first.doc_id").alias("kept_id"), F.col("first.text_hash").alias("kept_hash")
    ).distinct()
    # The document travels as one struct, so its own columns may have any names.
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))
    same = Window.partitionBy("id", "hash").orderBy("id")
    return (
        rows.join(kept, F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("hash") == F.col("kept_hash")))
        .withColumn("copy", F.row_number().over(same))
        .where("copy = 1")
        .select("doc.*")
    )
