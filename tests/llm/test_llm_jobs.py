"""The corpus operators against plain brute-force versions, on small made-up tables with odd rows."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict
from datetime import date
from hashlib import sha256
from io import BytesIO
from zlib import crc32

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from clicktrail.llm import (
    decontamination, jobs, langid, mixing, pseudonyms, search, simhash, substrings, tokens, toxicity, warc,
)

WORDS = "sun moon star river stone field cloud winter summer garden window table paper letter music colour".split()
DOCS = "doc_id long, text string, lang string, source string, n_chars long, score double, rank int, hash string"


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


def row(doc_id, text, source="a", lang="en"):
    return (doc_id, text, lang, source, None if text is None else len(text), 0.5, 1, "x")


def odd_rows():
    """Null, empty, very long and repeated texts, repeated and null ids."""
    rng = random.Random(3)
    long_text = sentence(rng, 30_000)
    rows = [row(i, sentence(rng, 30)) for i in range(40)]
    near = sentence(rng, 400).split()
    for i in range(40, 60):
        near[i] = "changed"
        rows.append(row(i, " ".join(near), "b"))
    rows += [row(60, None), row(61, ""), row(62, " \n\t"), row(63, "one two"), row(64, long_text, None)]
    rows += [row(65, rows[0][1]), row(0, rows[0][1]), row(0, rows[0][1]), row(5, "another text under a used id", "c")]
    return rows + [row(None, "a text without an id", "c"), row(None, None, None, None)]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(odd_rows(), DOCS).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def plain_fingerprint(text, k):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i : i + k]) for i in range(len(words) - k + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(prints, bits):
    """Index of the first member of each one's group, by comparing all pairs."""
    parent = list(range(len(prints)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= bits:
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return [root(i) for i in range(len(prints))]


def test_fingerprints_match_the_definition():
    rng = random.Random(1)
    for _ in range(300):
        text = "".join(rng.choice("aBÉ \n\t  xyzß \x1f") for _ in range(rng.randrange(60)))
        assert simhash.fingerprint(text, 4) == plain_fingerprint(text, 4)
    text = " ".join(rng.choice(["ab", "cd", "ef"]) for _ in range(3000))
    assert simhash.fingerprint(text, 4) == plain_fingerprint(text, 4)


@pytest.mark.parametrize("shard_size", [1, 4000])
def test_linked_fingerprints_form_the_same_groups_as_all_pairs(spark, shard_size):
    rng = random.Random(2)
    prints = set()
    for _ in range(120):
        x = rng.getrandbits(64)
        for _ in range(rng.choice([1, 1, 2, 30])):
            prints.add(x)
            for bit in rng.sample(range(64), rng.randrange(1, 6)):
                x ^= 1 << bit
    prints = sorted(prints)
    df = spark.createDataFrame([(int(np.uint64(p).view(np.int64)),) for p in prints], "fp long")
    links = simhash.link_fingerprints(df, 4, shard_size).collect()
    assert len(links) < 8 * len(prints)
    index = {int(np.uint64(p).view(np.int64)): i for i, p in enumerate(prints)}
    parent = list(range(len(prints)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for r in links:
        a, b = sorted((root(index[r.a]), root(index[r.b])))
        parent[b] = a
    assert [root(i) for i in range(len(prints))] == groups_of(prints, 4)


def test_near_duplicate_groups(odd, none):
    rows = [(r[0], r[1]) for r in odd_rows()]
    first = groups_of([plain_fingerprint(t, 4) for _, t in rows], 4)
    smallest = defaultdict(list)
    for (doc_id, _), g in zip(rows, first):
        smallest[g] += [doc_id] if doc_id is not None else []
    expected = Counter((doc_id, min(smallest[g], default=None)) for (doc_id, _), g in zip(rows, first))
    got = simhash.near_duplicate_groups(odd).collect()
    assert Counter((r.doc_id, r.component_id) for r in got) == expected
    kept = simhash.drop_near_duplicates(odd)
    assert kept.columns == odd.columns
    assert kept.count() == len(set(first))
    assert simhash.near_duplicate_groups(none).count() == simhash.drop_near_duplicates(none).count() == 0


LANGUAGES = {"en": "the and of that with house water", "de": "der und nicht mit haus wasser auf", "fr": "le et pas avec maison eau sur"}


def test_language_of_unseen_texts(spark, none):
    rng = random.Random(4)

    def text(lang, n):
        return " ".join(rng.choice(LANGUAGES[lang].split()) for _ in range(n))

    known = [(i, text(k, 40), k) for i in range(60) for k in LANGUAGES] + [(1, None, "en"), (2, "x", None)]
    dictionaries = langid.learn_dictionaries(spark.createDataFrame(known, "doc_id long, text string, lang string"))
    assert sorted(dictionaries) == sorted(LANGUAGES)
    new = [(i, text(k, 12).upper()) for i in range(30) for k in LANGUAGES]
    odd = [(900, None), (901, ""), (902, "12 345 !?"), (None, "house"), (903, text("de", 50_000))]
    df = spark.createDataFrame(new + odd, "doc_id long, text string")
    got = langid.identify_language(df, dictionaries).collect()
    right = sum(r.nearest == k for r, k in zip(got, [k for _ in range(30) for k in LANGUAGES]))
    assert right >= 88
    assert all(0 <= r.score <= 1 for r in got)
    last = {r.doc_id: r for r in got[90:]}
    assert last[900].nearest == last[901].nearest == last[902].nearest == "und" and last[903].nearest == "de"
    assert langid.learn_dictionaries(none) == {}
    assert {r.nearest for r in langid.identify_language(df, {}).collect()} == {"und"}


def test_toxicity_of_unseen_texts(spark, none):
    """Made-up insults, in plain and disguised spelling."""
    rng = random.Random(5)

    def text(bad, n=60):
        words = sentence(rng, n).split()
        for _ in range(3 * bad):
            words[rng.randrange(n)] = rng.choice(["blorpface", "zunkhead", "grimwit"])
        return " ".join(words)

    known = [(i, text(i % 5 == 0), int(i % 5 == 0)) for i in range(600)] + [(1, None, 1), (2, "x", None)]
    df = spark.createDataFrame(known, "doc_id long, text string, toxic int")
    lexicon = toxicity.learn_lexicon(df, exceptions=["grimwit sonata"])
    new = [(i, text(i % 2), i % 2) for i in range(200)]
    got = toxicity.score_toxicity(spark.createDataFrame(new, "doc_id long, text string, toxic int"), lexicon).collect()
    assert sum((r.score >= 0.7) == n[2] for r, n in zip(got, new)) >= 196
    weigh = toxicity.matcher(lexicon)
    assert weigh("you Bl0rpf@ce and ZUNKHEAD")[1] == weigh("blоrpfacе zunkhead")[1] == 2  # Cyrillic letters among them
    assert weigh("the grimwit sonata")[1] == 0 and weigh("a grimwit")[1] == 1
    assert weigh("a grimwit")[0] > weigh("a grimwit " + "word " * 500)[0]
    odd = toxicity.score_toxicity(spark.createDataFrame([(1, None), (None, "")], "doc_id long, text string"), lexicon)
    assert all(0 <= r.score < 0.7 for r in odd.collect())
    empty = toxicity.learn_lexicon(none.selectExpr("doc_id", "text", "rank AS toxic"))
    assert empty.weights == {} and toxicity.drop_toxic(df, empty).count() == len(known)


def test_rare_insults_are_learned_however_many_texts_are_toxic(spark):
    """Made-up insults, one of them in 16 of 1000 toxic texts."""
    rng = random.Random(15)
    bad = {i: "snorfel" if i < 64 else "blorpface" for i in range(0, 4000, 4)}
    known = [(i, f"{sentence(rng, 10)} {bad.get(i, 'word')}", int(i in bad)) for i in range(4000)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(known, "doc_id long, text string, toxic int"))
    weigh = toxicity.matcher(lexicon)
    assert weigh("you snorfel")[1] == weigh("you blorpface")[1] == 1 and weigh("a word")[1] == 0


def test_repeated_passages_are_cut_once(spark, odd, none):
    rng = random.Random(6)
    passage = ". ".join(sentence(rng, 15).capitalize() for _ in range(5)) + "."
    texts = {i: f"{sentence(rng, 30)}. {passage} {sentence(rng, 20)}" if i % 2 else sentence(rng, 50) for i in range(10)}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r for r in substrings.remove_repeats(df).collect()}
    assert sorted(got) == [3, 5, 7, 9]
    for i, r in got.items():
        text, at = "", 0
        for cut in r.removed:
            assert cut.first_id == 1 and texts[i][cut.start : cut.end].strip() in passage
            text, at = text + texts[i][at : cut.start], cut.end
        assert r.text == text + texts[i][at:] and passage[:60] not in r.text
    assert {r.doc_id for r in substrings.remove_repeats(odd).collect()} == {65}
    assert substrings.remove_repeats(none).count() == 0


def test_short_lines_and_sentences_are_cut_with_their_passage(spark):
    rng = random.Random(16)
    passage = "Yes. No. It was late in the evening when they came home again. Why not? So it goes.\nGood night. The end."
    texts = {i: f"{sentence(rng, 12)}. {passage} {sentence(rng, 12)}.\nAll rights reserved\n{sentence(rng, 3)}" for i in range(3)}
    texts[3] = "Ha ha ha. " * 5
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r for r in substrings.remove_repeats(df).collect()}
    assert sorted(got) == [1, 2, 3]
    for i in (1, 2):
        first, _, last = texts[i].partition(f" {passage}")
        assert got[i].text == first + last.replace("All rights reserved", "")
        assert all(a.end <= b.start for a, b in zip(got[i].removed, got[i].removed[1:]))
    assert got[3].text == "Ha ha ha. " * 3  # the first run of eight words stays whole


def test_benchmark_items_are_found_with_replaced_words(spark, odd, none):
    rng = random.Random(7)
    items = [(i, sentence(rng, rng.choice([12, 40, 90]))) for i in range(30)] + [(30, None), (31, "too short")]
    rows, expected = [], set()
    for i in range(60):
        words = sentence(rng, 80).split()
        if i % 2:
            item = items[i // 2][1].split()
            for at in range(7, len(item), 8):
                item[at] = "replaced"
            words[20:20] = item
            expected.add((i, i // 2))
        rows.append((i, " ".join(words).upper()))
    docs, benchmark = (spark.createDataFrame(x, s) for x, s in ((rows, "doc_id long, text string"), (items, "item_id long, text string")))
    for block_chars in (20_000_000, 1500):
        got = decontamination.benchmark_overlaps(docs, benchmark, block_chars=block_chars).collect()
        assert {(r.doc_id, r.item_id) for r in got} == expected
        assert decontamination.drop_contaminated(docs, benchmark, block_chars=block_chars).count() == 30
    assert decontamination.benchmark_overlaps(odd, benchmark).count() == 0
    assert decontamination.drop_contaminated(odd, benchmark.limit(0)).count() == odd.count()
    assert decontamination.drop_contaminated(none, benchmark).columns == none.columns


def test_apportionment_gives_each_block_to_the_highest_quotient():
    rng = random.Random(8)
    for _ in range(500):
        targets, blocks = [rng.randrange(50) for _ in range(rng.randrange(1, 7))], rng.randrange(60)
        expected = [0] * len(targets)
        for _ in range(blocks if sum(targets) else 0):
            best = max(range(len(targets)), key=lambda i: (targets[i] / (2 * expected[i] + 1), -i))
            expected[best] += 1
        assert mixing.apportion(targets, blocks) == expected


@pytest.mark.parametrize("shard_words", [1000, 20_000_000])
def test_mix_meets_its_targets(odd, none, shard_words):
    got = mixing.mix(odd, shard_words=shard_words).collect()
    sizes = Counter()
    for r in odd_rows():
        sizes[r[3]] += len((r[1] or "").split())
    assert len(got) == len(odd_rows()) and all(0 <= r.taken <= 3 * r.size for r in got)
    total = sum(sizes.values())
    # Sources a, b, c and null weigh 5, 2, 1 and 5; the level at which the capped shares fill the total is found by halving.
    low, high = 0.0, 10.0 * total
    for _ in range(200):
        level = (low + high) / 2
        targets = {k: min(3.0 * sizes[k], level * w) for k, w in zip(["a", "b", "c", None], [5, 2, 1, 5])}
        low, high = (level, high) if sum(targets.values()) < total else (low, level)
    by_size = {sizes[k]: k for k in sizes}
    taken = Counter()
    for r in got:
        assert math.isclose(r.target, targets[by_size[r.source_size]])
        taken[by_size[r.source_size]] += r.taken
    assert all(abs(taken[k] - targets[k]) <= 16 for k in sizes)
    again = mixing.mix(odd.repartition(7), shard_words=shard_words).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, got))
    assert mixing.mix(none).count() == 0


def test_taken_documents_hold_the_words_of_the_mix(odd, none):
    mixed = mixing.take_mix(odd)
    assert mixed.columns == odd.columns and mixing.take_mix(none).columns == none.columns
    words = sum(len(r.text.split()) for r in mixed.collect())
    assert words == sum(r.taken for r in mixing.mix(odd).collect())


def test_pseudonyms_keep_format_and_links(spark, none):
    """Made-up personal data."""
    text = (
        "Card 4227025300029028, call +1 (216) 555-4155 or 216-555-4155, mail a.b9@mail7.example.com from 49.242.246.194, "
        "number 123-45-6789, born 1984-02-29 or 03.04.1999; not 4227025300029029, 2.0, 1999-02-30 or 1.2.3.4.5."
    )
    new, counts = pseudonyms.pseudonymise(text, b"key")
    assert counts == {"card": 1, "phone": 2, "mail": 1, "address": 1, "social": 1, "date": 2}
    assert new.endswith("not 4227025300029029, 2.0, 1999-02-30 or 1.2.3.4.5.")
    assert pseudonyms.pseudonymise(new, b"key", undo=True)[0] == text
    phones = re.findall(r"\(?(\d{3})\)?[ -](\d{3})-(\d{4})", new)
    assert phones[0] == phones[1] != ("216", "555", "4155")
    assert date.fromisoformat(re.search(r"born (\S+)", new)[1])
    number = re.search(r"Card (\d{16}),", new)[1]
    assert pseudonyms.check_digit(number[:-1]) == number[-1]
    for size in (1, 2, 3, 10, 1000):
        assert sorted(pseudonyms.permute(i, size, b"k") for i in range(size)) == list(range(size))
    df = spark.createDataFrame([(1, text), (2, "clean 12"), (3, None), (None, "x@example.org")], "doc_id long, text string")
    got = {r.doc_id: r.text for r in pseudonyms.replace_personal_data(df, b"key").collect()}
    assert set(got) == {1, None} and got[1] == new
    assert pseudonyms.replace_personal_data(none, b"key").count() == 0


def test_phone_numbers_with_any_area_code_are_replaced():
    """Made-up numbers."""
    for text in ("+1 (017) 555-7713", "(100) 555-0100", "000-000-0000", "+1 999 555 0199"):
        new, counts = pseudonyms.pseudonymise(text, b"key")
        assert counts == {"phone": 1} and new != text and re.sub(r"\d", "0", new) == re.sub(r"\d", "0", text)
        assert pseudonyms.pseudonymise(new, b"key", undo=True)[0] == text


def test_dates_in_either_order_are_replaced():
    """Made-up dates."""
    for text in ("12/25/1999", "3/14/1999", "12/31/2099", "3/4/1999", "25/12/1999", "7.11.1980", "2001/2/28", "03/04/1999"):
        for key in (b"a", b"b", b"c"):
            new, counts = pseudonyms.pseudonymise(text, key)
            assert counts == {"date": 1} and re.sub(r"\d", "0", new) == re.sub(r"\d", "0", text)
            assert pseudonyms.pseudonymise(new, key, undo=True)[0] == text
    for text in ("13/13/1999", "2/30/1999", "12.25.1999", "1/2/1899"):
        assert pseudonyms.pseudonymise(text, b"key") == (text, {})


@pytest.mark.parametrize("scale", [10, 10**9])
@pytest.mark.parametrize("block_rows", [50, 4096])
def test_top_matches_equal_brute_force(spark, scale, block_rows):
    rng = random.Random(9)
    vectors = {i: [rng.randrange(-scale, scale) for _ in range(6)] for i in range(300)}
    vectors |= {i: list(vectors[i - 100]) for i in range(300, 330)}  # ties
    rows = [*vectors.items(), (5, vectors[5]), (20, vectors[7]), (20, vectors[20]), (400, None), (None, vectors[1])]
    rows += [(420, [1, None, 2, 3, 4, 5]), (440, [1, 2])]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = search.top_by_inner_product(df, df["vec_id"] % 20 == 0, k=7, block_rows=block_rows).collect()
    whole, expected = [r for r in rows if r[1] and None not in r[1]], Counter()
    for own, (q, vector) in enumerate(whole):
        if q is not None and q % 20 == 0:
            others = [(i, v) for n, (i, v) in enumerate(whole) if n != own and len(v) == len(vector)]
            scores = [(-sum(a * b for a, b in zip(vector, v)), i is None, i) for i, v in others]
            expected.update((q, n + 1, i, -s) for n, (s, _, i) in enumerate(sorted(scores, key=lambda x: (x[:2], x[2] or 0))[:7]))
    assert Counter(map(tuple, got)) == expected


def test_pivots_exclude_most_candidates():
    """Vectors around a few centres, made up: far fewer than all are evaluated, and none of the best is lost."""
    rng = np.random.default_rng(3)
    points = rng.integers(-60, 60, (12, 64))[rng.integers(0, 12, 3000)] + rng.integers(-25, 25, (3000, 64))
    (inside, out), evaluated = search.standing(points, points[:48]), 0
    for i in range(0, 3000, 100):
        bound = inside @ inside[i] + out * out[i] + 1
        best, seen = search.best_rows(points[i], bound, points, np.arange(3000), 20)
        scores = points @ points[i]
        assert [s for s, _ in best] == sorted(scores.tolist(), reverse=True)[:20]
        evaluated += seen
    assert evaluated < 0.3 * 30 * 3000


def test_search_of_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert search.top_by_inner_product(none, none["vec_id"] % 20 == 0).count() == 0


def test_token_planes_and_files_return_the_same_ids():
    rng = np.random.default_rng(1)
    docs = [(i, rng.integers(0, 50_000, n).astype("<u4")) for i, n in enumerate([1, 0, 700, 3, 5000, 128])]
    docs[1] = (None, docs[1][1])
    for kind in tokens.PLANES:
        file = BytesIO()
        file.close, file.size = lambda: None, lambda file=file: len(file.getvalue())
        writer = tokens.Writer(file, kind, block_ids=64)
        for doc_id, ids in docs:
            writer.add([doc_id], [len(ids)], ids)
        writer.close()
        for (doc_id, pieces, length), (own, ids) in zip(tokens.Reader(file).documents(), docs, strict=True):
            assert doc_id == own and length == len(ids)
            assert np.array_equal(np.concatenate([np.empty(0, "<u4"), *pieces]), ids)


def test_token_files_of_odd_documents(odd, none):
    model = jobs.tokenizer_json()
    plain = Tokenizer.from_str(model)
    got = tokens.read_token_files(tokens.write_token_files(odd, model, "bit", block_ids=1000)).collect()
    expected = Counter()
    for r in odd_rows():
        ids = np.array([*plain.encode(r[1] or "", add_special_tokens=False).ids, 0], "<u4")
        expected[r[0], len(ids), crc32(ids.tobytes())] += 1
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in got) == expected
    got.sort(key=lambda r: r.start)
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])[:-1].tolist()]
    ids = [r.doc_id for r in got]
    assert ids == sorted(ids, key=lambda i: -1 if i is None else i)
    assert tokens.read_token_files(tokens.write_token_files(none, model)).count() == 0


def test_archives_return_every_page(spark):
    rng = random.Random(10)
    same, big = "s" * 100, "".join(rng.choice(WORDS) for _ in range(60_000))
    rows = [(i, f"http://example.org/{i}", sentence(rng, 40) + "é\r\n\r\n") for i in range(5, 30)]
    rows += [(3, "http://example.org/\r\nWARC-Type: other", same), (2, None, same), (40, "u", same), (2, None, same)]
    rows += [(41, "u", "short"), (42, "u", "short"), (43, "u", None), (44, "u", ""), (None, "u", same), (45, "u", big), (46, "u", big)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    expected = Counter()
    for page_id, _, html in rows:
        data = (html or "").encode()
        first = {same: 2, big: 45}.get(html)
        first = None if first == page_id else first
        expected[page_id, len(data), sha256(data).hexdigest(), "revisit" if first else "response", first] += 1
    got = warc.read_archives(warc.write_archives(pages)).drop("path").collect()
    assert Counter(map(tuple, got)) == expected
    assert warc.read_archives(warc.write_archives(pages.limit(0))).count() == 0


def test_damaged_archives_are_refused():
    data = bytearray(b"".join(warc.record("1", "u", b"payload" * 100, None)))
    with pytest.raises(ValueError):
        list(warc.Archive(BytesIO(bytes(data[:-20]))).records())
    import gzip

    other = gzip.compress(gzip.decompress(bytes(data)).replace(b"payloadpayload", b"payloadPAYLOAD", 1))
    with pytest.raises(ValueError):
        list(warc.Archive(BytesIO(other)).records())


def test_pipeline_keeps_the_columns_of_documents(spark, odd):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    docs = odd
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == odd.columns
    assert corpus_pipeline.STAGES[-1][1](spark, docs, folder).count() == docs.count()
    assert corpus_pipeline.run(spark, folder).count() > 0
