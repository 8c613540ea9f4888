"""The corpus operators applied to whole tables: one function of ``(spark, input_dir)`` each.

The input folder holds ``documents``, ``labels``, ``benchmark``, ``embeddings``
and ``pages`` as Parquet tables named ``<table>.parquet``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.llm import (
    decontamination, filter_audit, langid, mixing, packing, pseudonyms, resampling, search, simhash, substrings, tokens, toxicity, warc,
)
from clicktrail.sources.raw import table_path


def read(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Table ``name`` of an input folder."""
    return spark.read.parquet(table_path(input_dir, name))


def fold_of(folds: int):
    """The fold a document belongs to, by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def near_duplicate_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every document with its SimHash and its group of near duplicates."""
    groups = simhash.near_duplicate_groups(read(spark, input_dir, "documents"), shingle_words=4, max_bits=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of the labels."""
    docs = read(spark, input_dir, "documents")
    held_out = F.coalesce(fold_of(4) == 2, F.lit(False))
    found = langid.identify_language(docs, langid.learn_dictionaries(docs.where(~held_out)))
    return found.select(
        "doc_id", held_out.alias("held_out"), F.col("nearest").alias("lang_pred"), "score", F.col("lang").alias("lang_sure")
    )


def toxicity_lexicon(docs: DataFrame, labels: DataFrame) -> toxicity.Lexicon:
    """A lexicon learned from the labels of the documents outside the held-out third."""
    return toxicity.learn_lexicon(toxicity.labelled_sample(docs, labels.where(fold_of(3) != 1)))


def document_toxicity(spark: SparkSession, input_dir: str) -> DataFrame:
    """The toxicity of every document, learned from two thirds of the labels."""
    docs = read(spark, input_dir, "documents")
    scores = toxicity.score_toxicity(docs, toxicity_lexicon(docs, read(spark, input_dir, "labels")))
    return scores.select(
        "doc_id",
        F.coalesce(fold_of(3) == 1, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
        "hits",
    )


def repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Documents that repeat passages of earlier ones, with those passages cut out."""
    return substrings.remove_repeats(read(spark, input_dir, "documents"))


def benchmark_leaks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, and which."""
    return decontamination.benchmark_overlaps(read(spark, input_dir, "documents"), read(spark, input_dir, "benchmark"))


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """How many words a mix of the sources, weighted 5, 2 and 1 in turn, takes of every document."""
    return mixing.mix(read(spark, input_dir, "documents"), weights=(5, 2, 1), max_repeats=3).select(
        "doc_id", "size", "source_size", "target", "taken"
    )


def pseudonymised_documents(spark: SparkSession, input_dir: str, key: bytes | None = None) -> DataFrame:
    """Documents with personal data, their values replaced under ``key``.

    Without a key, that in the environment variable ``PSEUDONYM_KEY`` is used,
    or else a published one, which is fit for trials only.
    """
    key = key or os.environ.get("PSEUDONYM_KEY", "trial key").encode()
    return pseudonyms.replace_personal_data(read(spark, input_dir, "documents"), key)


def nearest_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """The 20 best matches, by inner product in steps of 1/64, of every twentieth embedding."""
    known = read(spark, input_dir, "embeddings").where(
        "embedding IS NOT NULL AND NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('inf'))"
    )
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("long"))
    return search.top_by_inner_product(known.select("vec_id", steps.alias("vector")), F.col("vec_id") % 20 == 0, k=20)


def tokenizer_json(name: str = "byte_bpe_50k") -> str:
    """The content of a tokenizer file from the folder ``TOKENIZER_DIR`` names."""
    return Path(os.environ["TOKENIZER_DIR"], f"{name}.json").read_text(encoding="utf-8")


def token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write the token ids of all documents to binary files; returns what the files hold."""
    return tokens.read_token_files(tokens.write_token_files(read(spark, input_dir, "documents"), tokenizer_json()))


def page_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write all pages to web archives; returns the records read back."""
    return warc.read_archives(warc.write_archives(read(spark, input_dir, "pages")))


def filter_interactions(spark: SparkSession, input_dir: str) -> DataFrame:
    """What five filters remove from each language's documents, step by step in all 120 orders.

    They drop texts that are short (A), repetitive (B), in capitals (C), hold
    markup symbols (D) or repeat an earlier document (E).
    """
    checks = filter_audit.text_checks(min_words=200, min_distinct=50, max_capitals=3, symbols="[#$%&*|]")
    cases = filter_audit.failure_cases(read(spark, input_dir, "documents"), read(spark, input_dir, "labels"), checks, "lang")
    return filter_audit.order_steps(filter_audit.edge_effects(cases, 5), "ABCDE")


def resampled_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Draw a tenth of the documents, those whose words resemble the benchmark's more often."""
    return resampling.resample(
        read(spark, input_dir, "documents"), read(spark, input_dir, "benchmark"), percent=10, longest_run=1, seed=2024
    )


def packed_sequences(spark: SparkSession, input_dir: str) -> DataFrame:
    """Where each document's token ids go in training sequences of 4096."""
    return packing.pack_documents(read(spark, input_dir, "documents"), tokenizer_json("word_bpe_49k"), capacity=4096, end_id=2)
