"""Phrases against a plain count of everything, and the filters that count them."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from taxilake.llm import collocations as col
from taxilake.llm.quotient_filter import Layout, QuotientFilter


def pieces_of(text):
    lowered = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
    return [re.findall(r"[^\x20\x09]+", piece) for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered)]


def plainly(rows, least, best):
    total, seen = Counter(), defaultdict(Counter)
    for lang, text in rows:
        for words in pieces_of(text):
            total[lang or "und"] += len(words)
            for size in range(1, 6):
                seen[lang or "und"].update(zip(*(words[k:] for k in range(size)), strict=False))
    out = []
    for lang, counts in seen.items():
        phrases = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        held = Counter()
        for p, a in phrases.items():
            for size in range(2, len(p)):
                for at in range(len(p) - size + 1):
                    held[p[at:at + size]] = max(held[p[at:at + size]], a)
        rows = []
        for p, a in phrases.items():
            if held[p] < a:
                score, _, l, r = min((1000 * a * total[lang] // (counts[p[:k]] * counts[p[k:]]), k, counts[p[:k]], counts[p[k:]])
                                     for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, rank, p.decode(), -a, l, r, total[lang], -score)
                for rank, (score, a, p, l, r) in enumerate(sorted(rows)[:best], 1)]
    return sorted(out)


@pytest.mark.parametrize(("which", "least", "best"), [("sf0.001", 20, 2000), ("sf0.01", 100, 2000), ("odd", 5, 40)])
def test_phrases_equal_a_plain_count(spark, tables_root, which, least, best):
    docs = spark.read.parquet(f"{tables_root}/{which}/documents.parquet")
    expected = plainly([(row.lang, row.text) for row in docs.select("lang", "text").collect()], least, best)
    assert len(expected) > 50
    assert sorted(map(tuple, col.collocations(docs, least, best).collect())) == expected


def test_odd_rows(spark):
    rows = [(None, None), ("en", ""), (None, "New york new YORK, york. é x"), ("en", "a a a a a"), ("en", "a a\x0ba\ta"),
            ("en", "., ;:"), ("fr", "new york " * 40_000), ("en", "x y\nx y\rx y?x y")]
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "lang string, text string, a int, word string")
    assert sorted(map(tuple, col.collocations(docs, 2, 10).collect())) == plainly(rows, 2, 10)
    assert col.collocations(docs.where("false")).count() == 0
    assert col.collocations(docs.where("text = ''")).count() == 0


def test_scores_beyond_64_bits(spark):
    a, n, l, r = 3 * 10**12, 9 * 10**13, 7 * 10**12, 5 * 10**12 + 1
    phrases = spark.createDataFrame([([1, 2], a, n)], "ids array<long>, a long, n long")
    words = spark.createDataFrame([([1], l), ([2], r)], "ids array<long>, a long")
    assert col.best_cuts(phrases, words).first().score == 1000 * a * n // (l * r)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from("aBé .,\n\t\x0b!"), max_size=12), max_size=5))
def test_words_and_where_phrases_end(texts):
    words, codes = col.phrase_words(pa.array(["left out", *texts], pa.string())[1:])
    names = words.to_pylist()
    found = " ".join("|" if code < 0 else names[code] for code in codes)
    expected = [" ".join(piece) for text in texts for piece in pieces_of(text) if piece]
    assert found == " | ".join(expected)


@settings(max_examples=100, deadline=None)
@given(st.integers(2, 5), st.integers(8, 32), st.integers(0, 12), st.data())
def test_filters_lose_nothing(words, id_bits, range_bits, data):
    layout = Layout(words, id_bits, range_bits)
    ngram = st.tuples(*[st.one_of(st.integers(1, 3), st.integers(1, 2**id_bits - 1))] * words)
    shards = data.draw(st.lists(st.lists(ngram, min_size=1, max_size=20), min_size=1, max_size=4))
    ranges = defaultdict(list)
    for shard in shards:
        columns = [np.array(column, np.uint32) for column in zip(*shard, strict=True)]
        for place, *packed in QuotientFilter.of(layout.permuted(columns)).packed(layout):
            ranges[place].append(QuotientFilter.unpacked(layout, place, *packed))
    found = {}
    for filters in ranges.values():
        whole = QuotientFilter.merged(filters)
        rows = zip(*(column.tolist() for column in layout.restored(whole.numbers)), strict=True)
        found.update(zip(rows, whole.counts.tolist(), strict=True))
    assert found == Counter(ngram for shard in shards for ngram in shard)
