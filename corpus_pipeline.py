"""Prepare a corpus for training: filter, deduplicate, decontaminate, mix, and write token ids.

Each stage takes the session, the documents its predecessor kept and the input
folder, and returns documents with the same columns; the last returns what the
token files hold.  Between stages the documents are written as Parquet and
read again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktrail.llm import decontamination, jobs, mixing, simhash, tokens, toxicity
from clicktrail.session import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity lexicon rejects."""
    lexicon = jobs.toxicity_lexicon(docs, jobs.read(spark, sf_dir, "labels"))
    return toxicity.drop_toxic(docs, lexicon, threshold=0.7)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.drop_contaminated(docs, jobs.read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's share of the mix, repeating small sources up to three times."""
    return mixing.take_mix(docs, weights=(5, 2, 1), max_repeats=3)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token ids of the mix to binary files."""
    return tokens.read_token_files(tokens.write_token_files(docs, jobs.tokenizer_json()))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, one after the other, from the table ``documents``."""
    docs = jobs.read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), f"corpus_{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
