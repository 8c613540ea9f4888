"""Encode many texts with a tokenizer, each distinct word once.

Most tokenizers first cut a text into pieces and then encode every piece by
itself, so a word has the same ids wherever it stands.  For two common kinds
the places where a text may be cut are known, and texts are handled as columns:
cut them into words, number the distinct ones, encode those not seen before,
and put the ids together.  All other texts and tokenizers are encoded whole.
The ids are always those of the whole text.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from clicktrail.llm.batches import portions

# Byte-level tokenizers start a new piece at every space that touches no other white space.
LOOSE_SPACE = r" (?:[\x09-\x0d\x1c-\x1f\x{85}\pZ]|\z)|[\x09-\x0d\x1c-\x1f\x{85}\pZ] "
# Pieces of a word tokenizer that drops white space: after letters, other signs start a new piece.
WORD_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_STEPS = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]
SIGN_AFTER_LETTER = r"([^\PLİ])([#$%&*.,;:!?|])"  # İ ends in a mark in lower case
# Letters that stay one letter in lower case.
ONE_PIECE = r"\A[A-Za-zÀ-ÖØ-Þß-öø-ÿ]+\z"
KNOWN_BYTES = 16_000_000
# A tokenizer holds a hundred bytes and more for every letter of a text while it encodes it.
NEW_BYTES = 250_000

Ids = tuple[np.ndarray, np.ndarray]


class Known:
    """Words seen before and their ids, in columns; holds about ``KNOWN_BYTES`` of words."""

    def __init__(self, encode: Callable[[pa.Array], Ids]):
        self.encode = encode
        self.forget()

    def forget(self) -> None:
        """Start again with no words."""
        self.words = pa.array([], pa.string())
        self.ids, self.sizes = np.empty(0, "<u4"), np.empty(0, np.int64)

    def places(self, words: pa.Array) -> np.ndarray:
        """Where each of some distinct words stands; new ones are encoded and added."""
        if self.words.nbytes > KNOWN_BYTES:
            self.forget()
        found = pc.index_in(words, value_set=self.words)
        new, at = words.filter(pc.is_null(found)), pc.fill_null(found, -1).to_numpy().astype(np.int64)
        if len(new):
            at[at < 0] = len(self.words) + np.arange(len(new))
            ids, sizes = zip(*map(self.encode, portions(new, NEW_BYTES)))
            self.words = pa.concat_arrays([self.words, new])
            self.ids, self.sizes = np.concatenate((self.ids, *ids)), np.concatenate((self.sizes, *sizes))
        return at


def put_together(tables: list[Known], places: np.ndarray) -> Ids:
    """The ids of a sequence of words, and where each word's end.  Places in later tables follow those in the first."""
    ids = np.concatenate([t.ids for t in tables])
    sizes = np.concatenate([t.sizes for t in tables])
    starts, counts = (np.cumsum(sizes) - sizes)[places], sizes[places]
    ends = np.cumsum(counts)
    index = np.repeat(starts - ends + counts, counts)
    index += np.arange(len(index))
    return ids[index], ends


class Encoder:
    """Encodes columns of texts as ``Tokenizer.encode(text, add_special_tokens=False)`` does."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the tasks run in parallel already
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        config = json.loads(tokenizer_json)
        tokens = sorted(self.tokenizer.get_vocab().items(), key=lambda t: t[1])
        self.marked = np.zeros(tokens[-1][1] + 1 if tokens else 1, bool)
        names = [re.escape(t["content"]) for t in config.get("added_tokens") or []]
        self.special = "|".join(names)
        plain = not config.get("truncation") and not config.get("padding")
        cut, steps = config.get("pre_tokenizer") or {}, config.get("normalizer") or {}
        self.by_word = None
        if plain and not steps and cut.get("type") == "ByteLevel" and cut.get("use_regex") and not cut.get("add_prefix_space"):
            self.by_word, self.whole_if = self.spaced, LOOSE_SPACE
            self.marked[[i for t, i in tokens if t.startswith("Ġ")]] = True  # stands for a space
            self.tables = [Known(self.encode_spaced), Known(self.encode_each)]
        suffix = config["model"].get("end_of_word_suffix")
        if plain and suffix and steps.get("normalizers") == WORD_STEPS and drops_space(cut):
            self.by_word, self.whole_if = self.unspaced, self.special
            self.marked[[i for t, i in tokens if t.endswith(suffix)]] = True
            self.tables = [Known(self.encode_unspaced)]

    def encode_each(self, words: pa.Array) -> Ids:
        """Encode each text by itself."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words.to_pylist(), add_special_tokens=False)]
        sizes = np.array([len(f) for f in found], np.int64)
        return np.array([i for f in found for i in f], "<u4"), sizes

    def encode_spaced(self, words: pa.Array) -> Ids:
        """Encode words that follow a space: in one text, which falls apart at its spaces."""
        text = " " + " ".join(words.to_pylist())
        ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
        return ids, np.diff(np.append(np.flatnonzero(self.marked[ids]), len(ids)))

    def encode_unspaced(self, words: pa.Array) -> Ids:
        """Encode words between white space: those of one piece in one text, which falls apart at the ends of words."""
        single = pc.match_substring_regex(words, ONE_PIECE)
        text = " ".join(words.filter(single).to_pylist())
        ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
        others, other_sizes = self.encode_each(words.filter(pc.invert(single)))
        # Back into the order of the words.
        one = single.to_numpy(zero_copy_only=False)
        sizes = np.empty(len(words), np.int64)
        sizes[one] = np.diff(np.append(-1, np.flatnonzero(self.marked[ids])))
        sizes[~one] = other_sizes
        out, of_one = np.empty(sizes.sum(), "<u4"), np.repeat(one, sizes)
        out[of_one], out[~of_one] = ids, others
        return out, sizes

    def spaced(self, texts: pa.Array) -> Ids:
        """Encode texts that fall apart at their spaces; a text's first word has none before it."""
        lists = pc.split_pattern(texts, " ")
        offsets, words = np.asarray(lists.offsets) - lists.offsets[0].as_py(), lists.flatten()
        first = np.zeros(len(words), bool)
        first[offsets[:-1]] = True
        later = words.filter(pa.array(~first)).dictionary_encode()
        opening = words.filter(pa.array(first)).dictionary_encode()
        places = np.empty(len(words), np.int64)
        places[~first] = self.tables[0].places(later.dictionary)[np.asarray(later.indices)]
        places[first] = len(self.tables[0].words) + self.tables[1].places(opening.dictionary)[np.asarray(opening.indices)]
        ids, ends = put_together(self.tables, places)
        return ids, ends[offsets[1:] - 1]

    def unspaced(self, texts: pa.Array) -> Ids:
        """Encode texts whose white space is dropped."""
        lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.replace_substring_regex(texts, SIGN_AFTER_LETTER, r"\1 \2")))
        offsets, words = np.asarray(lists.offsets) - lists.offsets[0].as_py(), lists.flatten().dictionary_encode()
        ids, ends = put_together(self.tables, self.tables[0].places(words.dictionary)[np.asarray(words.indices)])
        return ids, np.append(0, ends)[offsets[1:]]

    def encode(self, texts: pa.Array) -> Ids:
        """The ids of all texts in a row, and where each text's end; null texts are empty."""
        texts = pc.fill_null(texts, "")
        if not len(texts):
            return np.empty(0, "<u4"), np.empty(0, np.int64)
        if self.by_word is None:
            ids, sizes = self.encode_each(texts)
            return ids, np.cumsum(sizes)
        whole = np.zeros(len(texts), bool)
        if self.whole_if:
            whole = pc.match_substring_regex(texts, self.whole_if, ignore_case=True).to_numpy(zero_copy_only=False)
        if not whole.any():
            return self.by_word(texts)
        apart, sizes = self.encode_each(texts.filter(pa.array(whole)))
        rest, ends = self.by_word(texts.filter(pa.array(~whole))) if not whole.all() else (apart[:0], sizes[:0])
        counts = np.empty(len(texts), np.int64)
        counts[whole], counts[~whole] = sizes, np.diff(np.append(0, ends)) if len(ends) else ends
        out, from_whole = np.empty(counts.sum(), "<u4"), np.repeat(whole, counts)
        out[from_whole], out[~from_whole] = apart, rest
        return out, np.cumsum(counts)


def drops_space(pre_tokenizer: dict) -> bool:
    """Whether a tokenizer keeps only the pieces of ``WORD_PIECES``, as bytes."""
    steps = pre_tokenizer.get("pretokenizers") or [{}, {}]
    cut, level = steps[0], steps[-1]
    return (
        len(steps) == 2
        and cut.get("type") == "Split"
        and cut.get("pattern") == {"Regex": WORD_PIECES}
        and (cut.get("behavior"), cut.get("invert")) == ("Removed", True)
        and level.get("type") == "ByteLevel"
        and not level.get("use_regex")
        and not level.get("add_prefix_space")
    )


@lru_cache(1)
def encoder(tokenizer_json: str) -> Encoder:
    """The process's encoder for a tokenizer file's content; it keeps the words it has seen."""
    return Encoder(tokenizer_json)
