"""Language identification by compression.

A text compresses best with a dictionary of its own language.  Each language
gets a raw-content zstandard dictionary of sample text; a document is encoded
with every dictionary, and the smallest total names its language.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.llm import ids
from clicktrail.llm.sampling import bounded_sample

UNKNOWN = "und"
NOT_LETTERS = re.compile(r"[\W\d_]+")
# Long texts are encoded in blocks, so that all of a text is held against the
# dictionary and not against its own beginning.
BLOCK_BYTES = 8192
LEVEL = 5
# Turns a relative difference in size into odds for the score.
SHARPNESS = 40.0


def letters(text: str | None) -> str:
    """The lower-cased words of a text without digits and punctuation; empty where it has no letter."""
    found = NOT_LETTERS.sub(" ", (text or "").lower())
    return found if any(map(str.isalpha, found)) else ""


def learn_dictionaries(
    labelled: DataFrame, dictionary_bytes: int = 65536, excerpt_chars: int = 400
) -> dict[str, bytes]:
    """One dictionary per language from the columns ``doc_id``, ``text`` and ``lang``.

    Rows with a null text or language teach nothing.  Each dictionary is made
    of excerpts, from anywhere in a text, of a bounded sample of documents:
    about twice as many as fill ``dictionary_bytes``.
    """
    known = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "lang", "text")
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - excerpt_chars, F.lit(1)))
    excerpts = bounded_sample(known, "lang", 2 * dictionary_bytes // excerpt_chars).select(
        "lang", F.substring("text", start.cast("int") + 1, F.lit(excerpt_chars)).alias("excerpt")
    )
    samples: dict[str, list[str]] = {}
    for row in excerpts.collect():
        samples.setdefault(row["lang"], []).append(letters(row["excerpt"]))
    return {k: "\n".join(v).encode("utf-8", "replace")[:dictionary_bytes] for k, v in sorted(samples.items())}


def identify_language(docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = 0.01) -> DataFrame:
    """``doc_id``, ``nearest``, ``lang``, ``margin`` and ``score`` of every row of ``docs``.

    ``nearest`` is the language with the smallest encoding (ties go to the
    first by name), or ``und`` where the text is null or has no letter.
    ``margin`` is how much larger the second smallest is, relative to the
    smallest; ``lang`` is ``und`` where that is under ``min_margin``, else
    ``nearest``.  ``score`` runs from 0 to 1.  Without any dictionary every
    text is ``und``.
    """

    def classify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, encoders = list(dictionaries), []
        for content in dictionaries.values():
            raw = zstandard.ZstdCompressionDict(content or b" ", dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            raw.precompute_compress(level=LEVEL)
            encoders.append(
                zstandard.ZstdCompressor(level=LEVEL, dict_data=raw, write_content_size=False, write_dict_id=False)
            )

        def nearest(text: str | None) -> tuple[str, float, float]:
            data = letters(text).encode("utf-8", "replace")
            if not data or not encoders:
                return UNKNOWN, 0.0, 0.0
            blocks = [data[a : a + BLOCK_BYTES] for a in range(0, len(data), BLOCK_BYTES)]
            sizes = np.array([sum(len(e.compress(b)) for b in blocks) for e in encoders], float)
            over = sizes / sizes.min() - 1
            margin = float(np.sort(over)[1]) if len(over) > 1 else 1.0
            return names[int(sizes.argmin())], margin, float(1 / np.exp(-SHARPNESS * over).sum())

        for batch in batches:
            found = pd.DataFrame([nearest(t) for t in batch["text"]], columns=["nearest", "margin", "score"])
            yield batch[["doc_id"]].assign(**{c: found[c].to_numpy() for c in found})

    found = ids.as_text(docs.select("doc_id", "text")).mapInPandas(
        classify, "doc_id string, nearest string, margin double, score double"
    )
    return (
        ids.as_numbers(found)
        .withColumn("lang", F.when(F.col("margin") < min_margin, UNKNOWN).otherwise(F.col("nearest")))
        .select("doc_id", "nearest", "lang", "margin", "score")
    )
