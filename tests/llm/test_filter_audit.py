"""The filter interaction audit against running the filters in every order, one document at a time."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations
from math import factorial

import pytest

from clicktrail.llm import filter_audit

DOCS = "doc_id long, text string, lang string, part string, quality int, words string, fails int"
LABELS = "doc_id long, quality int, toxic int, text string"
CHECKS = dict(min_words=4, min_distinct=60, max_capitals=10, symbols="[#$%&*|]")


def rows():
    """Texts made up to fail each combination of filters, with null, empty, long and repeated ones."""
    texts = [
        "one two three four five", "one two", "one one one one one", "ONE TWO three four five", "a | b c d e", None, "",
        " \t\n", " x \x1f y z w", "A B C D #", "x " * 50_000, "one two three four five", "one two", "", "a | b c d e",
        " one two three four five",
    ]
    docs = [(i, t, "en" if i % 3 else None, "clash", 7, "clash", 3) for i, t in enumerate(texts)]
    docs += [(i + 20, t, "de", None, None, None, None) for i, t in enumerate(texts[:9])]
    return docs + [(None, "one two", "de", None, None, None, None), (None, "only here #", "", None, None, None, None)]


def labels():
    return [(i, i % 2, i % 5 == 0 and 1 or 0, "x") for i in range(0, 25, 2)] + [(4, 1, 1, None), (None, 1, 1, None), (3, None, 1, None)]


def failed(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 4,
        "B": 100 * len(set(words)) < 60 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": bool(re.search("[#$%&*|]", text)),
    }


def by_running_filters(docs, known):
    """Every order's steps, by sending each document through the filters."""
    quality, toxic = (Counter({i: 1 for i, *v in known if i is not None and v[k] == 1}) for k in (0, 1))
    smallest = {}
    for i, text, *_ in docs:
        if i is not None:
            smallest[text or ""] = min(i, smallest.get(text or "", i))
    seen, table = set(), Counter()
    for i, text, lang, *_ in sorted(docs, key=lambda d: (d[0] is None, d[0] or 0)):
        fails = {k for k, v in failed(text or "").items() if v} | ({"E"} if (text or "") in seen else set())
        seen.add(text or "")
        for order in map("".join, permutations("ABCDE")):
            gone = False
            for step, f in enumerate(order, 1):
                here = f in fails and not gone
                counts = dict(
                    kept=not gone and f not in fails, removed=here, redundant=f in fails and gone, unique_fails=fails == {f},
                    good_lost=here and quality[i], toxic_lost=here and toxic[i],
                )
                for name, value in counts.items():
                    table[lang or "", order, step, name] += int(value)
                table[lang or "", f, "shapley"] += here
                gone = gone or here
    return table


def test_every_order_matches_running_it(spark):
    docs = spark.createDataFrame(rows(), DOCS).repartition(3)
    cases = filter_audit.failure_cases(docs, spark.createDataFrame(labels(), LABELS), filter_audit.text_checks(**CHECKS), "lang")
    got = filter_audit.order_steps(filter_audit.edge_effects(cases, 5), "ABCDE").collect()
    want = by_running_filters(rows(), labels())
    assert len(got) == len({(r.part, r.filter_order, r.step) for r in got}) == 3 * 120 * 5
    for r in got:
        for name in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"):
            assert r[name] == want[r.part, r.filter_order, r.step, name], (r, name)
        assert r.shapley == want[r.part, r.filter_order[r.step - 1], "shapley"]


def test_rows_with_the_same_text_and_id_count_once_as_first(spark):
    docs = spark.createDataFrame([(1, "a b c d e", "en")] * 3, "doc_id long, text string, lang string")
    none = spark.createDataFrame([], LABELS)
    cases = filter_audit.failure_cases(docs, none, filter_audit.text_checks(**CHECKS), "lang").collect()
    assert {(r.fails, r.documents) for r in cases} == {(0, 1), (16, 2)}


def test_no_documents(spark):
    cases = filter_audit.failure_cases(
        spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS), filter_audit.text_checks(**CHECKS), "lang"
    )
    assert filter_audit.order_steps(filter_audit.edge_effects(cases, 5), "ABCDE").count() == 0


@pytest.mark.parametrize("filters", [1, 2, 5, 9])
def test_orders_through_edges(filters):
    counts = filter_audit.orders_through(filters)
    assert counts == {
        (s, f): factorial(s.bit_count()) * factorial(filters - s.bit_count() - 1)
        for s in range(1 << filters) for f in range(filters) if not s >> f & 1
    }
