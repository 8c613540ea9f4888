"""Remove passages that repeat within and across documents.

Lines are cut further at sentence ends, so that a passage pasted into the middle
of a paragraph is found as well.  Short sentences are too common to compare one
by one, so each is taken together with its neighbours; a whole line counts at any
length.  These units are normalised and hashed, equal digests are grouped over all
documents, the occurrence that ranks first stays, and all others are cut out, with
their original offsets on record.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.llm import ids
from clicktrail.session import stored

SENTENCES = re.compile(r"[^\n]*?(?:[.!?](?=\s)|(?=\n)|\Z)")
NOT_WORDS = re.compile(r"[\W_]+")


def units(text: str | None, min_words: int) -> list[tuple[int, int, bytes]]:
    """Start, end and 128-bit digest of each unit of a text.

    Units are whole lines of any length, and the shortest runs of sentences with
    ``min_words`` words or more that start or end at each sentence.  So they cover
    every sentence of a passage that has ``min_words`` words, wherever it starts.
    """
    text, at, line = text or "", 0, 0
    pieces: list[tuple[int, int, str, int]] = []
    lines: dict[int, list[int]] = {}
    for match in SENTENCES.finditer(text):
        words = NOT_WORDS.sub(" ", match.group().lower()).strip()
        if words:
            line += text.count("\n", at, match.start())
            at = match.end()
            lines.setdefault(line, []).append(len(pieces))
            pieces.append((match.start(), at, words, words.count(" ") + 1))
    runs = dict.fromkeys((i[0], i[-1]) for i in lines.values() if sum(pieces[n][3] for n in i) < min_words)
    for i, (*_, size) in enumerate(pieces):
        for step in (1, -1) if size < min_words else (1,):
            end, total = i, size
            while total < min_words and 0 <= end + step < len(pieces):
                end += step
                total += pieces[end][3]
            if total >= min_words:
                runs[min(i, end), max(i, end)] = None
    return [
        (pieces[a][0], pieces[b][1], xxhash.xxh3_128_digest(" ".join(p[2] for p in pieces[a : b + 1]).encode("utf-8", "replace")))
        for a, b in runs
    ]


def repeated_units(docs: DataFrame, min_words: int = 8) -> DataFrame:
    """Every unit that repeats an earlier one.

    Returns ``doc_id``, ``text_hash``, ``start``, ``end`` (character offsets in
    the original text) and ``first_id``, the document that keeps the unit.
    Occurrences rank by ``doc_id`` (null last), text hash and offset.  Rows
    repeated exactly count as one document.  Case, punctuation and spacing are
    ignored.  Units may overlap; one that overlaps its own first occurrence
    starts where that ends.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (i, h, *u) for i, h, t in zip(batch["doc_id"], batch["text_hash"], batch["text"]) for u in units(t, min_words)
            ]
            yield pd.DataFrame(rows, columns=["doc_id", "text_hash", "start", "end", "digest"])

    rows = ids.as_text(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text"))
    found = stored(
        ids.as_numbers(rows.mapInPandas(cut, "doc_id string, text_hash long, start int, end int, digest binary")), "text_units"
    )
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash", "start", "end")
    # Stored, and with unique digests: the occurrences of a very common line may be split over tasks.
    firsts = stored(
        found.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("final"))
        .where(F.col("first") != F.col("final")).select("digest", "first"),
        "first_units",
    )
    same = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash"))
    start = F.when(same, F.greatest("start", "first.end")).otherwise(F.col("start")).alias("start")
    return (
        found.join(firsts, "digest").where(place != F.col("first"))
        .select("doc_id", "text_hash", start, "end", F.col("first.doc_id").alias("first_id")).distinct()
    )


def remove_repeats(docs: DataFrame, min_words: int = 8) -> DataFrame:
    """The documents that repeat earlier passages, without those passages.

    Returns ``doc_id``, ``text`` (what is left) and ``removed``, an array of
    ``start``, ``end`` and ``first_id`` in the order of the original text, without overlaps.
    Documents without a repeated passage are not listed: they stay as they are.
    """
    spans = F.array_sort(F.collect_list(F.struct("start", "end", "first_id"))).alias("removed")
    cuts = repeated_units(docs, min_words).groupBy("doc_id", "text_hash").agg(spans)
    cuts = cuts.select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), "removed")

    def rest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, cuts = [], []
            for text, removed in zip(batch["text"], batch["removed"]):
                left, apart, at = [], [], 0
                for r in removed:
                    if r["end"] > at:
                        start = max(at, r["start"])
                        left.append(text[at:start])
                        apart.append({**r, "start": start})
                        at = r["end"]
                texts.append("".join([*left, text[at:]]))
                cuts.append(apart)
            yield batch.assign(text=texts, removed=cuts)

    hit = docs.select("doc_id", "text").join(
        cuts, F.col("doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("text") == F.col("hash"))
    )
    return ids.as_numbers(
        ids.as_text(hit.select("doc_id", "text", "removed")).mapInPandas(
            rest, "doc_id string, text string, removed array<struct<start int, end int, first_id long>>"
        )
    )
