"""Encoding, decoding and packing against the public tokenizer libraries."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pandas as pd
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from taxilake.llm import byte_pair, packing

FOLDER = os.environ["TOKENIZER_DIR"]
MULTI = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
PLAIN = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
#: Made-up texts with awkward white space, scripts, contractions and a special token's string.
ODD = ["", None, " ", "  a  b ", "a\n b\tc", "it's 12 o'clock!!", "naïve café 漢字 😀 x", "\x01 a b", "a\x01b c",
       "<|endoftext|> b", "tail ", " head", "aaaa aaaaaaa", "x\n\n", "line one\nline two  \n", "long word " * 3000]


@pytest.fixture(scope="module")
def bpe():
    return byte_pair.ByteBpe(byte_pair.read_ranks(MULTI))


@pytest.fixture(scope="module")
def exact():
    return tiktoken.Encoding("exact", pat_str=byte_pair.SPLIT_PATTERN, mergeable_ranks=byte_pair.read_ranks(MULTI),
                             special_tokens={})


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, text, "kept out") for i, text in enumerate(ODD)] + [(0, "", "again"), (None, "no id", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, token_ids string")


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.sampled_from("aeinrst hldéß'.!1\n \t漢"), max_size=40))
def test_encoder_equals_merging(bpe, exact, text):
    assert bpe.encode(text) == exact.encode_ordinary(text)
    assert bpe.decode(bpe.encode(text)) == text.encode()


def test_encoded_column_round_trip(spark, odd_docs, exact):
    encoded = byte_pair.encode_texts(odd_docs, MULTI)
    ids = [(r.doc_id, r.token_ids) for r in encoded.collect()]
    assert ids == [(r.doc_id, exact.encode_ordinary(r.text or "")) for r in odd_docs.collect()]
    decoded = byte_pair.decode_ids(encoded, MULTI).collect()
    assert [bytes(r.decoded) for r in decoded] == [(r.text or "").encode() for r in odd_docs.collect()]


def test_digests(odd_docs, exact):
    for row, doc in zip(byte_pair.encoding_digests(odd_docs, MULTI).collect(), odd_docs.collect(), strict=True):
        ids = exact.encode_ordinary(doc.text or "")
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256((doc.text or "").encode()).hexdigest()


def test_packing_is_whole_gapless_and_tight(spark, small_dir, odd_docs):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    docs = docs.unionByName(odd_docs.selectExpr("doc_id + 1000000 AS doc_id", "text"))
    rows = packing.pack_documents(docs, PLAIN).collect()
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    expected = []
    for row in docs.collect():
        ids = [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 0]
        first = len(ids) % 2048 or 2048
        cuts = [0, *range(first, len(ids) + 1, 2048)]
        expected += [(row.doc_id, k, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes()))
                     for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
    found = [(r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows]
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    packed = pd.DataFrame([r.asDict() for r in rows])
    for _, sequence in packed.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]]
        assert sequence["length"].sum() <= 2048
    assert packed["sequence_id"].nunique() <= -(-packed["length"].sum() // 2048) * 1.02 + 1


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(none, PLAIN).count() == 0
    assert byte_pair.encoding_digests(none, MULTI).count() == 0
