"""Toxicity scores from a weighted lexicon.

Texts are folded first, so that look-alike letters and digits ("1d10t") read
like the plain word.  One Aho-Corasick pass finds every lexicon term; a term
inside an exception phrase does not count.  The weights found are divided by
the root of the text's length, which keeps single hits in long texts low, and
a logistic curve turns the result into a score.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.llm import ids
from clicktrail.llm.sampling import bounded_sample
from clicktrail.session import stored

# Characters that stand for a Latin letter: digits and signs, then Cyrillic and Greek look-alikes.
LOOKALIKES = {
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s",
    "l": "i", "|": "i",
    "а": "a", "в": "b", "с": "c", "е": "e", "н": "h", "і": "i", "ј": "j", "к": "k", "м": "m", "о": "o",
    "р": "p", "ѕ": "s", "т": "t", "у": "y", "х": "x",
    "α": "a", "β": "b", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
}
# Accented and full-width letters, by their Unicode decomposition, and invisible characters.
FOLD = {
    c: "".join(LOOKALIKES.get(b, b) for b in unicodedata.normalize("NFKD", chr(c)) if not unicodedata.combining(b))
    for c in [*range(0xAA, 0x250), *range(0x1E00, 0x1F00), *range(0xFF01, 0xFF5F)]
    if chr(c).isalnum()
}
FOLD |= {ord(a): b for a, b in LOOKALIKES.items()} | dict.fromkeys([0xAD, 0x200B, 0x200C, 0x200D, 0xFEFF])
NOT_WORDS = re.compile(r"[\W_]+")


def folded(text: str | None) -> str:
    """The folded words of a text, each with a space before it and one space at the end."""
    return f" {NOT_WORDS.sub(' ', (text or '').lower().translate(FOLD)).strip()} "


@dataclass(frozen=True)
class Lexicon:
    """Weights of folded terms, phrases that excuse them, and the curve from weight to score.

    A term starts with a space, as it matches at the start of a word, and ends
    with one where it must be the whole word.
    """

    weights: dict[str, float]
    exceptions: tuple[str, ...] = ()
    slope: float = 1.0
    offset: float = -2.0


def matcher(lexicon: Lexicon):
    """A function from a text to the summed weight of its terms, divided by the root of its words."""
    automaton = ahocorasick.Automaton()
    for term, weight in lexicon.weights.items():
        automaton.add_word(term, (len(term), weight))
    for phrase in lexicon.exceptions:
        if folded(phrase).strip():
            automaton.add_word(folded(phrase), (len(folded(phrase)), None))
    automaton.make_automaton()

    def weigh(text: str | None) -> tuple[float, int]:
        words = folded(text)
        found = [(end - size + 1, end, weight) for end, (size, weight) in automaton.iter(words)] if len(automaton) else []
        excused = [(a, b) for a, b, weight in found if weight is None]
        hits = [
            weight for a, b, weight in found
            if weight is not None and not any(x <= a and b <= y for x, y in excused)
        ]
        return sum(hits) / math.sqrt(max(1, words.count(" ") - 1)), len(hits)

    return weigh


def word_starts(text: str | None, shortest: int = 3, longest: int = 8) -> set[str]:
    """Terms that a text could teach: its folded words and their beginnings."""
    words = set(folded(text).split())
    return {f" {w} " for w in words if len(w) >= shortest} | {
        f" {w[:n]}" for w in words for n in range(shortest, min(len(w), longest) + 1)
    }


def count_terms(rows: DataFrame, most: int = 500_000) -> DataFrame:
    """In how many documents each term occurs: ``term``, and ``good_0``, ``bad_0``, ``good_1``, ``bad_1`` by ``half``.

    A task holds about ``most`` terms at a time.
    """
    names = ["good_0", "bad_0", "good_1", "bad_1"]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: list[Counter[str]] = [Counter() for _ in names]

        def counted() -> pd.DataFrame:
            terms = list(set().union(*seen))
            found = pd.DataFrame({"term": terms} | {n: [s[t] for t in terms] for n, s in zip(names, seen)})
            return found.astype({"term": str} | dict.fromkeys(names, "int64"))

        for batch in batches:
            for text, toxic, half in zip(batch["text"], batch["toxic"], batch["half"]):
                seen[2 * half + toxic].update(word_starts(text))
                if sum(map(len, seen)) > most:
                    yield counted()
                    seen = [Counter() for _ in names]
        yield counted()

    found = rows.select("text", F.col("toxic").cast("int"), F.col("half").cast("int"))
    found = found.mapInPandas(count, "term string, " + ", ".join(f"{n} long" for n in names))
    return found.groupBy("term").agg(*[F.sum(n).alias(n) for n in names])


def choose_terms(docs: dict[str, int], odds: dict[str, float], min_odds: float) -> set[str]:
    """Terms to keep out of words and their beginnings, so that no word counts twice.

    A term gives way to a longer one that most of its documents share.  Of the
    rest, a term stays if its ``odds`` suffice, unless longer terms that stay
    already account for half of its documents; then it would add other words.
    """
    longest = {}
    for term in sorted(docs, key=len, reverse=True):
        longest.setdefault(term, term)
        for n in range(4, len(term)):
            if term[:n] in docs and docs[term] >= 0.8 * docs[term[:n]]:
                longest.setdefault(term[:n], term)
    kept: set[str] = set()
    for term in sorted(set(longest.values()), key=len, reverse=True):
        longer = {t for t in kept if t.startswith(term)}
        if odds[term] >= min_odds and sum(docs[t] for t in longer) < 0.5 * docs[term]:
            kept = kept - longer | {term}
    return kept


def fit_curve(x: np.ndarray, y: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and offset of a lightly regularised logistic curve through weights and labels.

    Both classes count equally, however many of each were drawn.
    """
    design, beta = np.column_stack([x, np.ones(len(x))]), np.array([1.0, -2.0])
    share = np.where(y == 1, len(y) / (2 * y.sum()), len(y) / (2 * (1 - y).sum()))
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        gradient = design.T @ (share * (p - y)) + 0.05 * (beta - [1.0, -2.0])
        curvature = (design * (share * p * (1 - p))[:, None]).T @ design + 0.05 * np.eye(2)
        beta = beta - np.clip(np.linalg.solve(curvature, gradient), -2, 2)
    return float(max(beta[0], 0.0)), float(beta[1])


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int = 10_000) -> DataFrame:
    """Texts to learn from: ``doc_id``, ``text`` and ``toxic`` of about ``per_class`` documents labelled 0 and as many labelled 1.

    The sample is drawn from ``labels`` alone, which are small, and its ids are
    sent to where the texts are read.  Classes with fewer documents are taken
    whole.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    drawn = bounded_sample(known, "toxic", per_class)
    texts = docs.where("text IS NOT NULL").select("doc_id", "text")
    return stored(texts.join(F.broadcast(drawn), "doc_id"), "toxicity_sample")


def learn_lexicon(
    labelled: DataFrame, min_docs: int = 4, min_odds: float = 20.0, exceptions: Iterable[str] = ()
) -> Lexicon:
    """A lexicon from the columns ``doc_id``, ``text`` and ``toxic`` (0 or 1) of a sample of labelled documents.

    A term needs to occur in ``min_docs`` toxic documents, however many there
    are, so that insults of rare languages and topics are learned too, and
    ``min_odds`` times as often there as in the others.  The curve from weight
    to score must not see terms on the texts that taught them.  So each half of
    the documents is also weighed with terms of the other half alone, and these
    weights set the curve.  Rows with a null text or label teach nothing.
    Without toxic rows the lexicon is empty and every text scores low.
    """
    half = F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2))
    rows = labelled.where("text IS NOT NULL AND toxic IN (0, 1)").select("doc_id", "text", "toxic", half.alias("half"))
    sizes = {(r["half"], r["toxic"]): r["count"] for r in rows.groupBy("half", "toxic").count().collect()}
    counts = stored(count_terms(rows), "toxic_terms")
    excused = tuple(exceptions)

    def terms(halves: tuple[int, ...]) -> dict[str, float]:
        """Terms that these halves of the documents teach, with their weights."""
        bad, good = (sum(F.col(f"{kind}_{h}") for h in halves) for kind in ("bad", "good"))
        clean, toxic = (1 + sum(sizes.get((h, c), 0) for h in halves) for c in (0, 1))
        odds = (bad + 0.5) / (good + 0.5) * (clean / toxic)
        found = counts.where((2 * bad >= min_docs * len(halves)) & (odds >= min_odds)).select("term", bad.alias("bad"), odds.alias("odds")).collect()
        docs, strength = {r["term"]: r["bad"] for r in found}, {r["term"]: r["odds"] for r in found}
        return {t: math.log(strength[t]) for t in choose_terms(docs, strength, min_odds)}

    by_half = [Lexicon(terms((1 - h,)), excused) for h in (0, 1)]

    @F.pandas_udf("double")
    def weight(text: pd.Series, half: pd.Series) -> pd.Series:
        weigh = [matcher(lexicon) for lexicon in by_half]
        return pd.Series([weigh[h](t)[0] for t, h in zip(text, half)], dtype=float)

    points = rows.select("toxic", weight("text", "half").alias("weight")).collect()
    slope, offset = 1.0, -2.0
    if len({p["toxic"] for p in points}) == 2:
        slope, offset = fit_curve(np.array([p["weight"] for p in points]), np.array([p["toxic"] for p in points], float))
    return Lexicon(terms((0, 1)), excused, slope, offset)


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1), ``weight`` and ``hits`` (terms counted) of every row of ``docs``.

    Null and empty texts have no hits and get the lowest score there is.
    """

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weigh = matcher(lexicon)
        for batch in batches:
            found = np.array([weigh(t) for t in batch["text"]], float).reshape(-1, 2)
            odds = np.clip(lexicon.slope * found[:, 0] + lexicon.offset, -500, 500)
            yield batch[["doc_id"]].assign(score=1 / (1 + np.exp(-odds)), weight=found[:, 0], hits=found[:, 1].astype(int))

    rows = ids.as_text(docs.select("doc_id", "text"))
    return ids.as_numbers(rows.mapInPandas(score, "doc_id string, score double, weight double, hits long"))


def drop_toxic(docs: DataFrame, lexicon: Lexicon, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs``, all columns, whose text scores under ``threshold``."""

    @F.pandas_udf("boolean")
    def clean(text: pd.Series) -> pd.Series:
        weigh = matcher(lexicon)
        limit = math.log(threshold / (1 - threshold))
        return pd.Series([lexicon.slope * weigh(t)[0] + lexicon.offset < limit for t in text], dtype=bool)

    return docs.where(clean("text"))
