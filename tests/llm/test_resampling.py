"""Importance resampling against a plain version that handles one word at a time."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pyarrow as pa
import pytest

from clicktrail.llm import batches, resampling

WORDS = "sun Moon star É river, 42nd x\x00y a-b ß   field".split(" ")
DOCS = "doc_id long, text string, score double, rank int, weight string, position int"


def plain_buckets(text, longest_run, buckets):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = [" ".join(words[i : i + n]) for n in range(1, longest_run + 1) for i in range(len(words) - n + 1)]
    return [crc32(r.encode()) % buckets for r in runs], len(words)


def plain_draw(docs, target, percent, longest_run, buckets, min_words, seed):
    found = [plain_buckets(t, longest_run, buckets) for _, t in docs]
    corpus = Counter(b for f, _ in found for b in f)
    wanted = Counter(b for t in target for b in plain_buckets(t, longest_run, buckets)[0])
    s, t = sum(corpus.values()) + buckets, sum(wanted.values()) + buckets
    rows = []
    for (i, _), (f, words) in zip(docs, found):
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * s / ((corpus[b] + 1) * t))) for b in f]
        weight = sum(gains) // len(f) if f else 0
        h = int(hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append([i, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, words])
    able = sorted((r for r in rows if r[5] >= min_words), key=lambda r: (-r[3], r[0] is None, r[0] or 0, r[1:3]))
    for rank, row in enumerate(able[: percent * len(able) // 100], 1):
        row[4] = rank
    return rows


def texts():
    rng = random.Random(5)
    docs = [(i, " ".join(rng.choices(WORDS, k=rng.randrange(60)))) for i in range(150)]
    docs += [(200, None), (201, ""), (202, " ... "), (203, "word " * 60_000), (2**60 + 1, "sun sun moon star river"), (None, "field " * 9)]
    return docs + [(7, docs[7][1]), (None, "field " * 9), (8, "another text under a used id, long enough to be drawn")]


@pytest.mark.parametrize("longest_run", [1, 2, 3])
def test_draw_matches_the_plain_version(spark, longest_run):
    options = dict(percent=35, longest_run=longest_run, buckets=50, min_words=5, seed=9)
    target = ["river star river", None, "", "the MOON over the field"]
    docs = spark.createDataFrame([(*d, 0.5, 1, "clash", 2) for d in texts()], DOCS).repartition(3)
    got = resampling.resample(docs, spark.createDataFrame([(t, 1) for t in target], "text string, item_id int"), **options)
    want = [r[:5] for r in plain_draw(texts(), target, **options)]
    # Rows that are equal but for their rank may take each other's.
    key = lambda r: [(x is None, x or 0) for x in r]
    assert sorted(map(list, got.collect()), key=key) == sorted(want, key=key)


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert resampling.resample(none, none, percent=10).count() == 0
    some = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    assert [r["rank"] for r in resampling.resample(some, none, percent=100, min_words=1).collect()] == [1]


def test_portions_hold_every_text_once():
    column = pa.array(["a" * 10, None, "", "b" * 50, "c", "d" * 9, "e"])
    parts = list(batches.portions(column.slice(1), most_bytes=10))
    assert [t for p in parts for t in p.to_pylist()] == column.to_pylist()[1:]
    assert [len(p) for p in parts] == [2, 1, 2, 1]
