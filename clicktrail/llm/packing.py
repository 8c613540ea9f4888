"""Pack documents into training sequences of bounded length with little padding.

Documents longer than a sequence are cut into full sequences and a rest.  The
rests are dealt into groups of bounded size, and each group is divided between
as few sequences as its tokens need, by Karmarkar and Karp's differencing: two
partial divisions at a time are merged, the fullest sequences of one with the
emptiest of the other, so that their imbalances cancel.  The sequences come out
nearly equal, and one more is used whenever the fullest would overflow.  A few
documents are cut into small pieces that even out the last differences.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import count
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.batches import portions
from clicktrail.llm.encoding import encoder
from clicktrail.operators.ranking import with_positions
from clicktrail.session import stored

# Most pieces that one task divides at once.
GROUP_PIECES = 4096
# One in so many documents is cut small, into pieces of so many tokens.
SMALL_SHARE, SMALL_TOKENS = 64, 32
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def even_parts(sizes: np.ndarray, parts: int) -> np.ndarray:
    """Divide items of some sizes into ``parts`` with nearly equal sums; returns each item's part.

    A partial division holds the sums of its non-empty parts, largest first
    and less what all parts have in common, and for each the item or merged
    items in it.
    """
    order = count()
    heap = [(-int(s), next(order), np.array([s]), np.array([i])) for i, s in enumerate(sizes)]
    heapq.heapify(heap)
    merged: list[tuple[int, int]] = []
    while len(heap) > 1:
        (_, _, a, own), (_, _, b, other) = heapq.heappop(heap), heapq.heappop(heap)
        both = max(0, len(a) + len(b) - parts)
        # The smallest parts of one meet the largest of the other's smallest.
        alone, rest = len(a) - both, len(b) - both
        sums = np.concatenate((a[:alone], a[alone:] + b[rest:][::-1], b[:rest]))
        new = len(sizes) + len(merged) + np.arange(both)
        merged += zip(own[alone:].tolist(), other[rest:][::-1].tolist())
        items = np.concatenate((own[:alone], new, other[:rest]))
        by_sum = np.argsort(-sums, kind="stable")
        sums, items = sums[by_sum], items[by_sum]
        if len(sums) == parts:
            sums = sums - sums[-1]
        heapq.heappush(heap, (-int(sums[0]), next(order), sums, items))
    part = np.zeros(len(sizes) + len(merged), np.int64)
    if heap:
        part[heap[0][3]] = np.arange(len(heap[0][3]))
    for i in range(len(merged) - 1, -1, -1):
        part[list(merged[i])] = part[len(sizes) + i]
    return part[: len(sizes)]


def fewest_parts(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Divide items into as few parts as differencing fits into ``capacity``; returns each item's part."""
    parts = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        part = even_parts(sizes, parts)
        if not len(sizes) or np.bincount(part, sizes).max() <= capacity:
            return part
        parts += 1


def cuts(tokens: int, capacity: int, small: bool) -> Iterator[tuple[int, int]]:
    """Where a document's pieces start and end: full sequences, then the rest."""
    full = tokens - tokens % capacity
    for start in range(0, full, capacity):
        yield start, start + capacity
    step = SMALL_TOKENS if small else capacity
    for start in range(full, tokens, step):
        yield start, min(start + step, tokens)


def cut_documents(docs: DataFrame, tokenizer_json: str, capacity: int, end_id: int, keep_ids: bool = False) -> DataFrame:
    """Encode all documents, an end id after each, and cut them into pieces of at most ``capacity``.

    Returns ``doc_id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``
    (with the end id) and, if asked for, the piece's ``ids``.
    """
    sent = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(sent.value).encode
        for batch in batches:
            first = 0
            for texts in portions(batch.column("text")):
                ids, ends = encode(texts)
                ids, ends = np.insert(ids, ends, end_id).astype("<u4"), ends + np.arange(1, len(ends) + 1)
                data, own = memoryview(ids).cast("B"), batch.column("doc_id").slice(first, len(texts))
                rows, begin = [], 0
                for i, (doc_id, end) in enumerate(zip(own.to_pylist(), ends.tolist())):
                    small = doc_id is not None and crc32(b"%d" % doc_id) % SMALL_SHARE == 0
                    for a, b in cuts(end - begin, capacity, small):
                        rows.append((i, a, b - a, crc32(data[4 * (begin + a) : 4 * (begin + b)]), end - begin))
                    begin = end
                table = np.array(rows, np.int64).reshape(-1, 5).T
                columns = [own.take(pa.array(table[0])), *map(pa.array, table[1:])]
                if keep_ids:
                    at = pa.array(np.append(0, np.cumsum(table[2])), pa.int32())
                    columns.append(pa.ListArray.from_arrays(at, pa.array(ids.astype(np.int32))))
                yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in schema.split(", ")])
                first += len(texts)

    schema = PIECES + ", ids array<int>" * keep_ids
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, schema)


def pack_documents(
    docs: DataFrame, tokenizer_json: str, capacity: int = 4096, end_id: int = 0, keep_ids: bool = False
) -> DataFrame:
    """Assign every token id of all documents to a place in a sequence of at most ``capacity``.

    Returns the pieces of ``cut_documents`` with ``sequence_id`` and
    ``offset``, the piece's place in its sequence, which has no gaps.
    Sequence ids are unique but leave numbers out.  Null texts are empty, so
    they hold the end id alone; each row is a document, also where ids repeat
    or are null.

    Pieces are ordered by length and dealt to the groups in turn, so groups
    are of equal size and mix whatever the documents, and one task divides at
    most ``GROUP_PIECES``.
    """
    pieces = stored(cut_documents(docs, tokenizer_json, capacity, end_id, keep_ids), "pieces")
    placed = with_positions(pieces, [F.col("length").desc(), F.col("doc_id").asc(), F.col("start").asc(), F.col("ids_crc32").asc()])
    full = pieces.where(F.col("length") == capacity).count()
    groups = max(1, -(-(pieces.count() - full) // GROUP_PIECES))
    schema = placed.drop("position").schema.add("sequence_id", "long").add("offset", "long")

    def divide(group: pa.Table) -> pa.Table:
        sizes = group.column("length").to_numpy()
        part = fewest_parts(sizes, capacity)
        order = np.argsort(part, kind="stable")
        before = np.cumsum(sizes[order]) - sizes[order]
        opens = np.append(True, np.diff(part[order]) != 0)
        offset = np.empty(len(sizes), np.int64)
        offset[order] = before - np.maximum.accumulate(np.where(opens, before, 0))
        ids = full + (group.column("position")[0].as_py() - full) % groups * GROUP_PIECES + part
        return group.drop("position").append_column("sequence_id", pa.array(ids)).append_column("offset", pa.array(offset))

    alone = placed.where(F.col("position") < full).withColumn("sequence_id", F.col("position")).withColumn("offset", F.lit(0).cast("long"))
    shared = placed.where(F.col("position") >= full).groupBy(((F.col("position") - full) % groups).alias("_group"))
    return alone.drop("position").unionByName(shared.applyInArrow(divide, schema))


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of every sequence, from pieces packed with ``keep_ids``: ``sequence_id`` and ``ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))
