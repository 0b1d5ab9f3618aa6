"""Corpus operators against brute force and held-out labels, with odd rows and empty tables."""

from __future__ import annotations

import math
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from taxilake.llm import (
    html_extraction, language_id, near_duplicates, quality, similar_vectors, url_filter, vector_search)

#: Made-up rows: null and empty texts, repeated rows, a null id, and a column named like a result.
ODD = [(1, None, "x"), (2, "", "x"), (3, "one two three", "x"), (4, "One two THREE", "x"), (4, "one two three", "x"),
       (None, "no id at all", "x"), (5, "word " * 20_000, None)]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame(ODD, "doc_id long, text string, score string")


def words(text):
    return [w.lower() if w.isascii() else bytes(c + 32 * (65 <= c <= 90) for c in w.encode()).decode()
            for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]


def components(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_near_duplicates_equal_brute_force(spark, small_dir, odd_docs):
    base = " ".join(f"w{i}" for i in range(60))
    made = [(9000 + i, base.replace(f"w{3 * i} ", "new ") if i else base, "y") for i in range(8)]
    docs = (spark.read.parquet(f"{small_dir}/documents.parquet").selectExpr("doc_id + 100 AS doc_id", "text", "lang AS score")
            .unionByName(odd_docs.where("doc_id IS NOT NULL")).unionByName(spark.createDataFrame(made, odd_docs.schema)))
    sets = {}
    for row in docs.collect():
        w = words(row.text)
        sets.setdefault(row.doc_id, set()).update(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4)) if w)
    ids = sorted(sets)
    links = [(a, b) for k, a in enumerate(ids) for b in ids[:k]
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    expected = components(ids, links)
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    assert {i: (len(sets[i]), expected[i], expected[i] == i) for i in ids} == {
        i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()}


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 16))
    x[100:160] = x[:60] + rng.normal(size=(60, 16)) * 0.05
    x[160] = x[0]
    rows = [(i, [float(v) for v in row]) for i, row in enumerate(x)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    x = x.astype(np.float32).astype(float)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.95) & ~np.eye(300, dtype=bool)
    expected = components(range(300), zip(*np.nonzero(near), strict=True))
    found = {r.vec_id: r for r in similar_vectors.linked_vectors(vectors).collect()}
    assert len(found) == 304 and all(found[i].kept and found[i].n_links == 0 for i, _ in odd)
    right = [found[i].n_links == near[i].sum() and found[i].component_id == expected[i] for i in range(300)]
    assert np.mean(right) >= 0.9

    whole = vector_search.usable_vectors(vectors).withColumn(
        "embedding", F.transform("embedding", lambda v: F.floor(v * 4).cast("double")))
    scores = np.floor(x * 4).astype(int)
    scores = np.vstack([scores, np.zeros((1, 16), int)]) @ np.vstack([scores, np.zeros((1, 16), int)]).T
    ids = np.array([*range(300), 901])
    top = vector_search.top_k_search(whole, whole.where("vec_id % 50 = 0"), 5).collect()
    best = [(int(q), n + 1, int(ids[j]), int(scores[q, j])) for q in range(0, 300, 50)
            for n, j in enumerate([j for j in np.lexsort((ids, -scores[q])) if j != q][:5])]
    assert sorted(tuple(r) for r in top) == best


def test_quality_and_language_on_held_out_rows(spark, tables_root, odd_docs):
    folder = f"{tables_root}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    judged = quality.document_quality_job(spark, folder).join(labels, "doc_id").where("held_out").collect()
    assert np.mean([r.predicted == r.quality for r in judged]) > 0.9
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    named = language_id.document_language_job(spark, folder).join(docs, "doc_id").where("held_out").collect()
    assert np.mean([r.lang_pred == r.lang for r in named]) > 0.95
    model = language_id.train_languages(docs)
    odd = [(r.lang_pred == "und") for r in language_id.identify_languages(odd_docs, model).collect()]
    assert odd == [not re.search("[a-z]", text or "") for _, text, _ in ODD]
    none = quality.train_quality(docs, labels.limit(0))
    assert {r.score for r in quality.score_quality(odd_docs, none).collect()} == {0.5}


def test_site_frame_is_removed(spark):
    page = ("<html><head><title>t</title></head><body><nav>menu</nav><div class='x'>Same frame</div><div>Story {0} &amp; "
            "<b>bo</b>ld<br>next</div><div id=comments>me too</div><script>var a='</p>'</script><footer>f</footer>")
    rows = [(i, f"https://a.test/{i}", page.format(i)) for i in range(20)] + [
        (50, None, None), (51, "x", ""), (52, "https://b.test/", "<p>Only  one<p>page <foo"), (53, "https://a.test/", "plain")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in html_extraction.extract_main_text(pages).collect()}
    assert found == {**{i: f"Story {i} & bold next" for i in range(20)}, 50: "", 51: "", 52: "Only one page", 53: "plain"}


def test_url_rules_and_classifier(spark):
    cases = {  # made-up urls
        "https://example.org/es/1": ("example.org/es/", "block"), "https://www.EXAMPLE.org/en/12?x": ("example.org/en/1", "block"),
        "https://notexample.org/es/1": ("org/", "allow"), "http://a.com/de/x": ("com/de/", "block"),
        "http://casino-pills.net/en/5": (None, "block"), "http://library.net/books": (None, "allow")}
    urls = [*cases, None, "no scheme"]
    pages = spark.createDataFrame([(i, url) for i, url in enumerate(urls)], "page_id long, url string")
    found = url_filter.judge_urls(pages, url_filter.train_url_classifier(url_filter.labelled_urls(spark))).collect()
    assert [(r.rule, r.verdict) for r in found[:6]] == list(cases.values())
    assert [(r.host, r.path) for r in found[6:]] == [("", ""), ("", "")]


def test_pipeline_ends_in_sequences_of_distinct_documents(spark, small_dir):
    packed = corpus_pipeline.run(spark, small_dir)
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    kept = packed.select("doc_id").distinct().count()
    assert 0 < kept < docs.count()
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0
