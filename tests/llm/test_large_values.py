"""Ids beyond the exact range of floating point come back unchanged, and long texts take time in proportion."""

from __future__ import annotations

import time

import pandas as pd
import pytest

from clicktrail.llm import (
    decontamination, jobs, langid, mixing, packing, pseudonyms, resampling, simhash, substrings, tokens, toxicity,
)

# Neighbouring ids that floating point cannot tell apart, with a null among them.  Text and numbers are made up.
LARGE = [2**60 + 1, 2**60 + 2, 2**60 + 3, None]
TEXT = "the quick brown fox jumps over the lazy dog near the river bank on 1999-12-31 and again on the next day"
ITEMS = [(2**60 + 5, TEXT), (None, "another item that is not found in any of these documents at all")]

OPERATORS = {
    "near duplicates": lambda docs, _: simhash.near_duplicate_groups(docs),
    "language": lambda docs, _: langid.identify_language(docs, {"en": b"the quick brown fox", "de": b"der schnelle"}),
    "toxicity": lambda docs, _: toxicity.score_toxicity(docs, toxicity.Lexicon({" fox ": 1.0})),
    "decontamination": lambda docs, items: decontamination.benchmark_overlaps(docs, items),
    "mixing": lambda docs, _: mixing.mix(docs),
    "pseudonyms": lambda docs, _: pseudonyms.replace_personal_data(docs, b"key"),
    "token files": lambda docs, _: tokens.read_token_files(tokens.write_token_files(docs, jobs.tokenizer_json())),
    "packing": lambda docs, _: packing.pack_documents(docs, jobs.tokenizer_json("word_bpe_49k"), capacity=4096),
    "resampling": lambda docs, items: resampling.resample(docs, items, percent=50),
}


@pytest.fixture(scope="module")
def tables(spark):
    docs = spark.createDataFrame([(i, TEXT, "a") for i in LARGE], "doc_id long, text string, source string").coalesce(1)
    return docs, spark.createDataFrame(ITEMS, "item_id long, text string").coalesce(1)


@pytest.mark.parametrize("name", OPERATORS)
def test_large_ids_are_exact(tables, name):
    rows = OPERATORS[name](*tables).collect()
    assert {r.doc_id for r in rows} == set(LARGE)
    if name == "decontamination":
        assert {r.item_id for r in rows} == {2**60 + 5}


def test_repeats_under_large_ids_are_found(tables):
    rows = substrings.remove_repeats(tables[0]).collect()
    assert {r.doc_id for r in rows} == set(LARGE[1:])
    assert {cut.first_id for r in rows for cut in r.removed} == {LARGE[0]}


def seconds(work, size):
    """The least of three timings."""
    taken = []
    for _ in range(3):
        began = time.perf_counter()
        work(size)
        taken.append(time.perf_counter() - began)
    return min(taken)


@pytest.mark.parametrize("work", [
    lambda n: mixing.first_words.func(pd.Series(["word " * n]), pd.Series([n - 1])),
    lambda n: pseudonyms.pseudonymise("on 1999-12-31 or " * (n // 100), b"key"),
], ids=["first words", "pseudonyms"])
def test_long_texts_take_time_in_proportion(work):
    assert seconds(work, 1_000_000) < 4 * seconds(work, 500_000) + 0.1


def test_first_words_keep_the_space_between():
    texts = pd.Series([" a\tb  c ", "a b", "", "a b", None], dtype=object)
    assert mixing.first_words.func(texts, pd.Series([2, 5, 1, 0, 3])).tolist() == [" a\tb", "a b", "", "", None]
