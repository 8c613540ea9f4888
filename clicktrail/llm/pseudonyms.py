"""Replace personal numbers, dates and addresses by keyed pseudonyms of the same format.

A value is checked first (card numbers by their check digit, dates by the
calendar, and so on), so other numbers stay.  A Feistel network then permutes
it within all values of its format.  The same value gets the same pseudonym in
every document, and the key undoes it.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from datetime import date
from hashlib import blake2b
from operator import itemgetter
from string import ascii_lowercase, ascii_uppercase, digits

import pandas as pd
from pyspark.sql import DataFrame

from clicktrail.llm import ids

ROUNDS = 10
FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()


def permute(value: int, size: int, key: bytes, undo: bool = False) -> int:
    """A keyed permutation of ``0 .. size - 1``: a balanced Feistel network with cycle walking."""
    half = max(1, (size - 1).bit_length() + 1 >> 1)
    mask, width = (1 << half) - 1, (half + 7) // 8

    def mixed(part: int, turn: int) -> int:
        message = turn.to_bytes(1, "big") + part.to_bytes(width, "big")
        found = b"".join(blake2b(message + bytes([i]), key=key).digest() for i in range(width // 64 + 1))
        return int.from_bytes(found[:width], "big") & mask

    while True:
        left, right = value >> half, value & mask
        for turn in reversed(range(ROUNDS)) if undo else range(ROUNDS):
            if undo:
                left, right = right ^ mixed(left, turn), left
            else:
                left, right = right, left ^ mixed(right, turn)
        value = left << half | right
        if value < size:
            return value


def permute_signs(text: str, key: bytes, undo: bool = False) -> str:
    """Permute the ASCII letters and digits of a text; case, length and all other signs stay."""
    kinds = [next((k for k in (digits, ascii_lowercase, ascii_uppercase) if c in k), c) for c in text]
    value, size = 0, 1
    for c, kind in zip(text, kinds):
        value, size = value * len(kind) + kind.index(c), size * len(kind)
    value, out = permute(value, size, key, undo) if size > 1 else 0, []
    for kind in reversed(kinds):
        value, i = divmod(value, len(kind))
        out.append(kind[i])
    return "".join(reversed(out))


def check_digit(payload: str) -> str:
    """The Luhn check digit of a number without one."""
    doubled = [int(c) * (1 + (i % 2 == 0)) for i, c in enumerate(reversed(payload))]
    return str(-sum(n // 10 + n % 10 for n in doubled) % 10)


def refill(text: str, new: str) -> str:
    """``text`` with its digits replaced in order by those of ``new``."""
    left = iter(new)
    return "".join(next(left) if c in digits else c for c in text)


def only_digits(text: str) -> str:
    """The ASCII digits of a text."""
    return "".join(c for c in text if c in digits)


def card(text: str, key: bytes, undo: bool) -> str | None:
    """Card numbers keep their first digit and a right check digit."""
    number = only_digits(text)
    if check_digit(number[:-1]) != number[-1] or len(set(number)) == 1:
        return None
    payload = number[0] + permute_signs(number[1:-1], key, undo)
    return refill(text, payload + check_digit(payload))


def phone(text: str, key: bytes, undo: bool) -> str:
    """North American numbers keep the country code.

    Area codes that start with 2 to 9 are permuted among themselves, and so are
    those with 0 or 1, which are not given out but written all the same.
    """
    number = only_digits(text)
    prefix, own = number[:-10], int(number[-10:])
    low, size = (0, 2 * 10**9) if own < 2 * 10**9 else (2 * 10**9, 8 * 10**9)
    return refill(text, f"{prefix}{permute(own - low, size, key, undo) + low:010}")


def social(text: str, key: bytes, undo: bool) -> str | None:
    """US social security numbers, permuted within the areas that are given out."""

    def valid(n: str) -> bool:
        return n[:3] not in ("000", "666") and n[0] != "9" and n[3:5] != "00" and n[5:] != "0000"

    number = only_digits(text)
    if not valid(number):
        return None
    while True:
        number = permute_signs(number, key, undo)
        if valid(number):
            return refill(text, number)


def address(text: str, key: bytes, undo: bool) -> str | None:
    """IPv4 addresses, permuted among all with four parts up to 255."""
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return None
    value = permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key, undo)
    return ".".join(map(str, value.to_bytes(4, "big")))


def mail(text: str, key: bytes, undo: bool) -> str:
    """Mail addresses keep their domain; the name is permuted."""
    name, _, domain = text.partition("@")
    return f"{permute_signs(name, key, undo)}@{domain}"


def calendar(text: str, key: bytes, undo: bool) -> str | None:
    """Dates from 1900 to 2099, permuted among those written in the same way.

    The order is year-month-day or day.month.year; with slashes also
    month/day/year, where day/month/year is no date.  Parts keep their width.
    """
    sign = next(c for c in text if c not in digits)
    parts = text.split(sign)
    widths = [len(p) for p in parts]

    def read(order: str) -> int | None:
        found = dict(zip(order, map(int, parts)))
        try:
            day = date(found["y"], found["m"], found["d"]).toordinal()
        except ValueError:
            return None
        return day if FIRST_DAY <= day <= LAST_DAY else None

    orders = ["ymd"] if widths[0] == 4 else ["dmy", "mdy"] if sign == "/" else ["dmy"]
    order = next((o for o in orders if read(o) is not None), None)
    if order is None:
        return None
    day = read(order)
    while True:
        day = FIRST_DAY + permute(day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, undo)
        new = date.fromordinal(day)
        values = {"y": new.year, "m": new.month, "d": new.day}
        shown = [f"{values[o]:0{width}}" for o, width in zip(order, widths)]
        if [len(p) for p in shown] == widths and (order != "mdy" or new.day > 12):
            return sign.join(shown)


# Each kind has the shape of its values and the function that checks and permutes one.
KINDS: dict[str, tuple[str, Callable[[str, bytes, bool], str | None]]] = {
    "mail": (r"(?<![\w.+-])[A-Za-z0-9][\w.+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", mail),
    "card": (r"(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-])", card),
    "phone": (r"(?<![\w.-])(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\w-])", phone),
    "social": (r"(?<![\w.-])\d{3}-\d{2}-\d{4}(?![\w-])", social),
    "date": (r"(?<![\w.-])(?:\d{4}([-/])\d{1,2}\1\d{1,2}|\d{1,2}([./])\d{1,2}\2\d{4})(?![\w-])", calendar),
    "address": (r"(?<![\w.-])\d{1,3}(?:\.\d{1,3}){3}(?![\w-]|\.\d)", address),
}
PATTERNS = [(kind, re.compile(shape, re.ASCII), swap) for kind, (shape, swap) in KINDS.items()]
MAYBE = re.compile(r"[0-9@]")


def pseudonymise(text: str, key: bytes, undo: bool = False) -> tuple[str, dict[str, int]]:
    """A text with pseudonyms (or, with ``undo``, the original again), and how many of each kind."""
    spans: list[tuple[int, int, str, str]] = []
    if MAYBE.search(text):
        for kind, shape, swap in PATTERNS:
            # Values of one kind come in order and apart, so only the nearest of the other kinds can overlap.
            own, earlier = blake2b(key + kind.encode(), digest_size=32).digest(), len(spans)
            for match in shape.finditer(text):
                a, b = match.span()
                at = bisect_left(spans, b, hi=earlier, key=itemgetter(0))
                if not at or spans[at - 1][1] <= a:
                    new = swap(match.group(), own, undo)
                    if new is not None:
                        spans.append((a, b, new, kind))
            spans.sort()
    ends, counts, out = [0, *(s[1] for s in spans)], {}, []
    for end, (a, _, new, kind) in zip(ends, spans):
        out += [text[end:a], new]
        counts[kind] = counts.get(kind, 0) + 1
    return "".join([*out, text[ends[-1] :]]), counts


def replace_personal_data(docs: DataFrame, key: bytes, undo: bool = False) -> DataFrame:
    """The documents that hold personal data: ``doc_id``, ``text`` with pseudonyms, and ``replaced``.

    ``replaced`` counts the values by kind: mail and IPv4 addresses, card,
    phone and social security numbers, and dates.  Documents without any are
    not listed: they stay as they are.  So do null and empty texts.
    """

    def swap(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(d, *pseudonymise(t, key, undo)) for d, t in zip(batch["doc_id"], batch["text"])]
            yield pd.DataFrame([f for f in found if f[2]], columns=["doc_id", "text", "replaced"])

    rows = ids.as_text(docs.where("text IS NOT NULL").select("doc_id", "text"))
    return ids.as_numbers(rows.mapInPandas(swap, "doc_id string, text string, replaced map<string,int>"))
