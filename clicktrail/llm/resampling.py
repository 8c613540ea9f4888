"""Importance resampling: draw the documents that look most like a target text.

Words and short runs of words are features, hashed into a fixed number of
buckets.  A bucket's gain compares how common it is in the target with how
common it is in the corpus; a document's weight is the mean gain of its
features.  Adding noise from a Gumbel distribution to the weights and taking
the highest sums draws without replacement, in proportion to the exponentials
of the weights.

Texts are handled column-wise, a batch at a time: Arrow splits them and numbers
the distinct words, so that each word is hashed once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.batches import portions
from clicktrail.operators.ranking import with_positions
from clicktrail.session import stored

# What separates words, once A to Z are lower case: ASCII other than digits and letters.
BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SCALE = 1000


def features(texts: pa.Array, longest_run: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The buckets of all features, how many features each text has, and how many words."""
    lists = pc.split_pattern_regex(pc.ascii_lower(texts), BREAK)
    coded = pc.list_flatten(lists).dictionary_encode()
    words, codes = coded.dictionary.cast(pa.binary()).to_pylist(), np.asarray(coded.indices, np.int64)
    # Separators at either end of a text leave an empty word.
    real = np.array([bool(w) for w in words], bool)[codes]
    counts = np.concatenate(([0], np.cumsum(real)))[np.asarray(lists.offsets) - lists.offsets[0].as_py()]
    codes, sizes = codes[real], np.diff(counts)
    text_of = np.repeat(np.arange(len(sizes)), sizes)
    hashes = np.fromiter(map(crc32, words), np.int64, len(words))
    runs, found, owners = codes, [hashes[codes] % buckets], [text_of]
    for length in range(2, longest_run + 1):
        # A run one word longer: the run that starts here, with the word after it.
        inside = text_of[: 1 - length] == text_of[length - 1 :]
        pairs = (runs[: len(inside)] * len(words) + codes[length - 1 :])[inside]
        distinct, numbered = np.unique(pairs, return_inverse=True)
        hashes = np.array([crc32(b" " + words[p % len(words)], int(hashes[p // len(words)])) for p in distinct.tolist()], np.int64)
        runs = np.zeros(len(inside), np.int64)
        runs[inside] = numbered
        found.append(hashes[numbered] % buckets)
        owners.append(text_of[: len(inside)][inside])
    order = np.argsort(np.concatenate(owners), kind="stable") if longest_run > 1 else slice(None)
    owner = np.concatenate(owners)
    return np.concatenate(found)[order], np.bincount(owner, minlength=len(sizes)), sizes


def bucket_counts(docs: DataFrame, longest_run: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for texts in portions(batch.column("text")):
                total += np.bincount(features(texts, longest_run, buckets)[0], minlength=buckets)
        yield pa.RecordBatch.from_pydict({"bucket": np.flatnonzero(total), "count": total[total > 0]})

    sums = docs.select("text").where("text IS NOT NULL").mapInArrow(count, "bucket long, count long")
    out = np.zeros(buckets, np.int64)
    for row in sums.groupBy("bucket").agg(F.sum("count").alias("count")).collect():
        out[row["bucket"]] = row["count"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's gain in thousandths, rounded down: the log of its smoothed share of the target over that of the corpus."""
    buckets, all_corpus, all_target = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array(
        [
            math.floor(SCALE * math.log((t + 1) * (all_corpus + buckets) / ((s + 1) * (all_target + buckets))))
            for s, t in zip(corpus.tolist(), target.tolist())
        ],
        np.int64,
    )


def weigh(docs: DataFrame, gains: np.ndarray, longest_run: int) -> DataFrame:
    """``doc_id``, ``n_features``, ``n_words`` and ``weight``, the mean gain rounded down, of every document."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for texts in portions(batch.column("text")):
                found, counts, words = features(pc.fill_null(texts, ""), longest_run, len(gains))
                ends = np.cumsum(counts)
                sums = np.concatenate(([0], np.cumsum(gains[found])))
                total = sums[ends] - sums[ends - counts]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(start, len(texts)),
                        pa.array(counts, pa.int64()),
                        pa.array(words, pa.int64()),
                        pa.array(np.where(counts > 0, total // np.maximum(counts, 1), 0), pa.int64()),
                    ],
                    ["doc_id", "n_features", "n_words", "weight"],
                )
                start += len(texts)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(score, "doc_id long, n_features long, n_words long, weight long")


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int,
    longest_run: int = 2,
    buckets: int = 10_000,
    min_words: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Draw ``percent`` of the documents that have ``min_words``, those like ``target`` more often.

    Features are all runs of up to ``longest_run`` words.  Returns every
    document's ``doc_id``, ``n_features``, ``weight``, ``score`` (the weight
    with its noise, which depends on ``seed`` and ``doc_id`` alone) and
    ``rank``: 1, 2, 3 ... in the order of the draw, null if not drawn.

    Null texts have no features, and documents without features weigh 0.
    Ties go to the smaller ``doc_id``, a missing one last; rows that share an
    id have the same noise and are drawn each for itself.  Only the counts of
    the buckets come to the driver.
    """
    gains = bucket_gains(bucket_counts(docs, longest_run, buckets), bucket_counts(target, longest_run, buckets))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + F.lit(0.5)) / F.lit(float(1 << 32))
    noise = F.floor(-SCALE * F.log(-F.log(uniform)))
    scored = stored(weigh(docs, gains, longest_run).withColumn("score", F.col("weight") + noise), "resampling_scores")
    enough = F.col("n_words") >= min_words
    drawn = scored.where(enough).count() * percent // 100
    placed = with_positions(scored, [enough.desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_last()])
    return placed.select(
        "doc_id", "n_features", "weight", "score", F.when(F.col("position") < drawn, F.col("position") + 1).alias("rank")
    )
