"""Encoding and decoding against the tokenizers library and hand-made odd texts."""

import random
import time

from hypothesis import given, settings
from hypothesis import strategies as st
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Row
from tokenizers import Tokenizer

from quillspark.llm import bpe

ODD = [None, "", "   ", "Hello  WORLD's don't 123", "a <|endoftext|> b<|startoftext|>", "ΣΑΣ İz",
       "été ẛ̣", "ab" * 4000, "日本語 🙂🙂!!??", "\x1c\x85​ a b",
       "'S 'T he'LL", "½ ② ٣٤ 𝔄", "\x00 x", "aaaa aaaaa banana bananana"]


@pytest.fixture(scope="module")
def vocabulary():
    with open(bpe.vocabulary_path(), encoding="utf-8") as file:
        return bpe.Vocabulary(file.read())


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(bpe.vocabulary_path())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def check(vocabulary, library, texts):
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    for text, raw, back in zip(texts, ids.to_pylist(), vocabulary.decode(ids).to_pylist()):
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(raw, "<u4").tolist() == expected, text
        assert back == library.decode(expected, skip_special_tokens=False)


def test_odd_texts(vocabulary, library):
    check(vocabulary, library, ODD)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(max_size=40), max_size=5))
def test_any_text(vocabulary, library, texts):
    check(vocabulary, library, texts)


def test_every_character(vocabulary, library):
    letters = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    # Between letters, digits and signs it shows what the character counts as.
    check(vocabulary, library, ["".join(f"a{c}a1{c}1!{c}! " for c in letters[k:k + 5000]) for k in range(0, len(letters), 5000)])


def test_very_long_words(vocabulary, library):
    rng = random.Random(5)
    begin = time.monotonic()
    check(vocabulary, library, ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=200_000)), "a" * 3_000_000, "ab" * 100_001, "!?" * 99_999])
    assert time.monotonic() - begin < 60


def test_forgetting_pieces_changes_nothing(vocabulary, library, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED", 3)
    monkeypatch.setattr(bpe, "TEXT_BYTES", 20)
    check(vocabulary, library, ODD)


def test_rows_stay_and_clashing_columns_are_replaced(spark):
    docs = spark.createDataFrame(
        [Row(doc_id=1, text="One two", token_ids="x"), Row(doc_id=1, text="One two", token_ids="x"),
         Row(doc_id=None, text=None, token_ids=None)], "doc_id long, text string, token_ids string")
    rows = bpe.with_tokens(docs, bpe.vocabulary_path()).orderBy("doc_id").collect()
    assert [r.decoded for r in rows] == ["", "one</w> two</w>", "one</w> two</w>"]
    digests = bpe.token_digests(docs, bpe.vocabulary_path()).orderBy("doc_id").collect()
    assert [r.n_tokens for r in digests] == [0, 2, 2]
    assert bpe.token_digests(docs.limit(0), bpe.vocabulary_path()).count() == 0
