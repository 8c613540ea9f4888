"""Find documents that contain benchmark items, also with words replaced.

Spaced seeds: a fixed mask picks five words of a window and ignores the ones
between, so a replaced word spoils only the windows whose mask picks it.
Masked windows of benchmark and documents are joined by hash, and around each
hit the two texts are compared word by word.

The benchmark is sent to the tasks in blocks of bounded size, each with its
own pass over the documents, so documents are never shuffled and a benchmark
of any size works.  Usual benchmarks are one block.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.llm import ids

WORDS = re.compile(r"\w+")
# Positions that each mask picks; the positions between are ignored.
MASKS = ((0, 1, 2, 3, 4), (0, 1, 3, 4, 6), (0, 2, 3, 5, 7))
MIX = np.uint64(0x9E3779B97F4A7C15)
TABLE_BITS = np.uint64(22)


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash for each lower-cased word of a text, comparable within one process."""
    words = WORDS.findall((text or "").lower())
    return np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)


def seeds(words: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
    """The hash of what ``mask`` picks from each window of ``words``."""
    windows = max(0, len(words) - mask[-1])
    total = np.zeros(windows, np.uint64)
    for position in mask:
        total = (total ^ words[position : position + windows]) * MIX
        total ^= total >> np.uint64(29)
    return total


class Benchmark:
    """Benchmark items indexed by their masked windows."""

    def __init__(self, items: list[tuple[str | None, str]], window_words: int, min_share: float):
        self.ids, self.window_words, self.min_share = [i for i, _ in items], window_words, min_share
        self.words = [word_hashes(t) for _, t in items]
        self.index = []
        for mask in MASKS:
            found = [seeds(w, mask) for w in self.words]
            keys = np.concatenate(found) if found else np.empty(0, np.uint64)
            order = np.argsort(keys, kind="stable")
            item = np.repeat(np.arange(len(found)), [len(x) for x in found])[order]
            at = np.concatenate([np.arange(len(x)) for x in found] or [np.empty(0, int)])[order]
            # A table of leading bits answers most lookups at once.
            table = np.zeros(1 << int(TABLE_BITS), bool)
            table[keys >> (np.uint64(64) - TABLE_BITS)] = True
            self.index.append((mask, keys[order], item, at, table))

    def overlaps(self, text: str | None) -> list[tuple[str | None, int, int, int]]:
        """Item id, words that agree, words compared and first word of the text, of every item found."""
        words, pairs = word_hashes(text), set()
        for mask, keys, item, at, table in self.index:
            found = seeds(words, mask)
            hits = np.flatnonzero(table[found >> (np.uint64(64) - TABLE_BITS)])
            first, last = np.searchsorted(keys, found[hits]), np.searchsorted(keys, found[hits], "right")
            for hit, a, b in zip(hits[last > first], first[last > first], last[last > first]):
                pairs.update(zip(item[a:b].tolist(), (hit - at[a:b]).tolist()))
        best: dict[int, tuple[str | None, int, int, int]] = {}
        for i, shift in sorted(pairs):
            own = self.words[i]
            start, end = max(0, -shift), min(len(own), len(words) - shift)
            size = min(self.window_words, len(own))
            if end - start < size * self.min_share:
                continue
            same = np.zeros(len(own), np.int64)
            same[start:end] = own[start:end] == words[start + shift : end + shift]
            sums = np.concatenate(([0], np.cumsum(same)))
            agree = sums[size:] - sums[:-size]
            if agree.max() >= self.min_share * size and agree.max() > best.get(i, (0, 0))[1]:
                best[i] = (self.ids[i], int(agree.max()), size, max(0, int(agree.argmax()) + shift))
        return list(best.values())


def blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[tuple[str | None, str]]]:
    """The items of a benchmark in blocks of about ``block_chars`` characters."""
    items = ids.as_text(benchmark.where("text IS NOT NULL").select("item_id", "text"), "item_id")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = 1 + chars // block_chars
    for part in range(parts):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()]


def benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 50, min_share: float = 0.8, block_chars: int = 20_000_000
) -> DataFrame:
    """Benchmark items found in documents: ``doc_id``, ``item_id``, ``agreeing``, ``compared``, ``first_word``.

    An item (``item_id``, ``text``) is found where ``min_share`` of the words
    agree, position by position, over ``window_words`` of its words or over
    the whole item if it is shorter.  One row per row of ``docs`` and item; the
    best place counts.  Null texts, and items of fewer than five words, which
    no mask fits, are never found.
    """
    spark, found = docs.sparkSession, None
    schema = "doc_id string, item_id string, agreeing long, compared long, first_word long"
    for items in blocks(benchmark, block_chars):
        sent = spark.sparkContext.broadcast(items)

        def search(batches: Iterator[pd.DataFrame], sent=sent) -> Iterator[pd.DataFrame]:
            known = Benchmark(sent.value, window_words, min_share)
            for batch in batches:
                rows = [(d, *o) for d, t in zip(batch["doc_id"], batch["text"]) for o in known.overlaps(t)]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "agreeing", "compared", "first_word"])

        part = ids.as_numbers(ids.as_text(docs.select("doc_id", "text")).mapInPandas(search, schema), "doc_id", "item_id")
        found = part if found is None else found.unionByName(part)
    return found


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 50, min_share: float = 0.8, block_chars: int = 20_000_000
) -> DataFrame:
    """The rows of ``docs``, all columns, in which no benchmark item is found."""
    for items in blocks(benchmark, block_chars):
        sent = docs.sparkSession.sparkContext.broadcast(items)

        @F.pandas_udf("boolean")
        def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            known = Benchmark(sent.value, window_words, min_share)
            for texts in batches:
                yield pd.Series([not known.overlaps(t) for t in texts], dtype=bool)

        docs = docs.where(clean("text"))
    return docs
