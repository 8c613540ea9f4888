"""Encoding by words gives the ids of whole texts, and packing places every id once."""

from __future__ import annotations

import random
from collections import defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models

from clicktrail.llm import encoding, jobs, packing

# Signs that tokenizers treat in special ways; the texts made of them are nonsense made up for the test.
SIGNS = [" "] * 8 + [
    "  ", "\n", "\t", "\x1f", " ", "'s", "'", "é", "ß", "½", "<|endoftext|>", "<|ENDOFTEXT|>", "中", "12", "don't", "Sun", "!",
    "İ", "Σ", "ΑΣ", "́", "̸", "=", "#", "a", ".", "...", "|", "É", "ﬁ", "Å", "\x01", "",
]


@pytest.mark.parametrize("name", ["byte_bpe_50k", "word_bpe_49k"])
def test_ids_are_those_of_whole_texts(name):
    model = jobs.tokenizer_json(name)
    plain, encode = Tokenizer.from_str(model), encoding.Encoder(model).encode
    rng = random.Random(11)
    texts = ["".join(rng.choice(SIGNS) for _ in range(rng.randrange(20))) for _ in range(6000)] + [None, "", " "]
    for at in range(0, len(texts), 100):
        some = texts[at : at + 100]
        ids, ends = encode(pa.array(some, pa.string()))
        for text, a, b in zip(some, np.append(0, ends), ends, strict=False):
            assert ids[a:b].tolist() == plain.encode(text or "", add_special_tokens=False).ids, repr(text)


def test_other_tokenizers_encode_whole_texts():
    model = Tokenizer(models.WordLevel({"a b": 3, "?": 1}, unk_token="?")).to_str()
    ids, ends = encoding.Encoder(model).encode(pa.array(["a b", None, "c"]))
    assert (ids.tolist(), ends.tolist()) == ([3, 1], [1, 1, 2])


def test_words_are_forgotten_when_there_are_too_many(monkeypatch):
    monkeypatch.setattr(encoding, "KNOWN_BYTES", 10)
    model = jobs.tokenizer_json()
    encode, plain = encoding.Encoder(model).encode, Tokenizer.from_str(model)
    for text in ("one two three four", "three five six seven", "one two"):
        assert encode(pa.array([text]))[0].tolist() == plain.encode(text).ids


@pytest.mark.parametrize("parts", [1, 2, 7, 40])
def test_parts_are_nearly_equal(parts):
    sizes = np.random.default_rng(parts).integers(1, 1000, 400)
    part = packing.even_parts(sizes, parts)
    sums = np.bincount(part, sizes, minlength=parts)
    assert sums.sum() == sizes.sum() and len(sums) == parts
    assert sums.max() - sums.min() < 60


def test_as_many_parts_as_the_capacity_needs():
    sizes = np.array([6, 6, 6, 6, 6])
    part = packing.fewest_parts(sizes, 10)
    assert sorted(part.tolist()) == [0, 1, 2, 3, 4]
    assert packing.fewest_parts(np.array([5, 5, 4, 6, 10]), 10).max() == 2
    assert packing.fewest_parts(np.array([], np.int64), 10).tolist() == []


def documents():
    rng = random.Random(2)
    word = lambda: rng.choice(["sun", "River", "stone,", "été", "42"])
    rows = [(i, " ".join(word() for _ in range(rng.randrange(1, 90))), 5, "clash") for i in range(400)]
    rows += [(500, None, 1, None), (501, "", 1, None), (2**60 + 1, "word " * 40_000, 1, None), (None, "no id", 1, None)]
    return rows + [(None, "no id", 1, None), rows[3], (3, "another text under a used id", 1, None)]


def test_sequences_hold_every_id_once(spark):
    model = jobs.tokenizer_json("word_bpe_49k")
    docs = spark.createDataFrame(documents(), "doc_id long, text string, length int, offset string").repartition(3)
    packed = packing.pack_documents(docs, model, capacity=256, end_id=2, keep_ids=True)
    rows, whole = packed.collect(), {r.sequence_id: r.ids for r in packing.sequences(packed).collect()}
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        ids = whole[r.sequence_id][r.offset : r.offset + r.length]
        assert ids == r.ids and r.ids_crc32 == crc32(np.array(ids, "<u4").tobytes())
        pieces[r.doc_id].append((r.doc_tokens, r.start, tuple(ids)))
    for s, places in sequences.items():
        places.sort()
        assert [o for o, _ in places] == [0, *np.cumsum([n for _, n in places])[:-1].tolist()]
        assert len(whole[s]) == sum(n for _, n in places) <= 256
    plain, expected = Tokenizer.from_str(model), defaultdict(list)
    for doc_id, text, *_ in documents():
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        small = doc_id is not None and crc32(str(doc_id).encode()) % packing.SMALL_SHARE == 0
        expected[doc_id] += [(len(ids), a, tuple(ids[a:b])) for a, b in packing.cuts(len(ids), 256, small)]
    assert {k: sorted(v) for k, v in pieces.items()} == {k: sorted(v) for k, v in expected.items()}
    total = sum(r.length for r in rows)
    assert 256 * len(sequences) < 1.05 * total  # short sequences of few documents are harder to fill


def test_groups_do_not_share_sequences(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 50)
    docs = spark.createDataFrame([r[:2] for r in documents()[:300]], "doc_id long, text string")
    rows = packing.pack_documents(docs, jobs.tokenizer_json("word_bpe_49k"), capacity=128).collect()
    fill = defaultdict(int)
    for r in rows:
        fill[r.sequence_id] += r.length
    assert max(fill.values()) <= 128


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(none, jobs.tokenizer_json("word_bpe_49k")).count() == 0
