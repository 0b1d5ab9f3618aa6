"""Merging by an index of pairs against the public tokenizer library."""

from __future__ import annotations

import hashlib
import os
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from taxilake.llm import word_merging

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
#: Made-up texts with awkward white space, scripts, contractions and special tokens.
ODD = ["", None, " ", "  a  b ", "a\n b\tc", "it's 12 o'clock!!", "naïve CAFÉ é 漢字 😀 x", "ΑΣ ΣΑ", "\x1c\x1d a\x1fb", "  　",
       "a b  c", "x<|endoftext|>y <|startoftext|><|ENDOFTEXT|>", "aaaa aaaaaaa", "x\x0b\x0cy\r\n", "long word " * 3000, "İstanbul ǅ"]


@pytest.fixture(scope="module")
def exact():
    return Tokenizer.from_file(PATH)


@pytest.fixture(scope="module")
def encoder():
    with open(PATH, encoding="utf-8") as file:
        return word_merging.WordEncoder(file.read())


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from("aeinrsthldéßS'.!1́ 漢"), max_size=30), max_size=4))
def test_merging_equals_the_library(encoder, exact, texts):
    assert encoder.encode(texts) == [exact.encode(text, add_special_tokens=False).ids for text in texts]


def test_columns_equal_the_library(spark, small_dir, exact):
    rows = [(i, text, "kept out") for i, text in enumerate(ODD)] + [(0, "", "again"), (None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    docs = docs.unionByName(spark.read.parquet(f"{small_dir}/documents.parquet").selectExpr(
        "doc_id + 1000 AS doc_id", "text", "lang AS token_ids"))
    expected = [(row.doc_id, exact.encode(row.text or "", add_special_tokens=False).ids) for row in docs.collect()]
    encoded = word_merging.encode_texts(docs, PATH)
    assert [tuple(row) for row in encoded.collect()] == expected
    texts = [exact.decode(ids, skip_special_tokens=False) for _, ids in expected]
    assert [row.decoded for row in word_merging.decode_ids(encoded, PATH).collect()] == texts
    digests = [(doc_id, len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                hashlib.sha256(text.encode()).hexdigest()) for (doc_id, ids), text in zip(expected, texts, strict=True)]
    assert [tuple(row) for row in word_merging.encoding_digests(docs, PATH).collect()] == digests
    assert word_merging.encoding_digests(docs.where("false"), PATH).count() == 0


def test_time_grows_with_length(encoder, exact):
    spent = []
    for size in (100_000, 400_000):
        word = "".join(chr(97 + i * i % 26) for i in range(size))
        start = time.process_time()
        ids = encoder.encode([word])[0]
        spent.append(time.process_time() - start)
        assert ids == exact.encode(word, add_special_tokens=False).ids
    assert spent[1] < 8 * spent[0]
