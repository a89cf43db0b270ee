"""Packed sequences hold every token of every document once, in order and without padding."""

import numpy as np
import pytest
from tokenizers import Tokenizer

from quillspark.llm import packing, tokens

# Made up, with control strings and odd white space inside.
TEXTS = [None, "", " ", "one two  three\n\n four", "a<|endoftext|> b  <|endoftext|>", "x\x1c y!\x1f !\xa0 \x85z  ", "word " * 3000,
         "日本語 テキスト 🙂", "q" * 5000, "\u3000\u2003a \u1680 \tb\u200b c\u2028", "don't  've 12 345 ½"]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(packing.vocabulary_path())
    tokenizer.no_truncation()
    return tokenizer


@pytest.mark.parametrize("length", [1024, 16, 1])
def test_every_token_lies_in_one_place(spark, library, length):
    texts = TEXTS * (3 if length > 1 else 1)
    rows = spark.createDataFrame([(k, t, "x", 5) for k, t in enumerate(texts)],
                                 "doc_id long, text string, ids string, start int").repartition(5)
    pieces = packing.pack(rows, packing.vocabulary_path(), length).collect()
    wanted = {k: library.encode(t or "", add_special_tokens=False).ids + [0] for k, t in enumerate(texts)}
    got, places = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert ids and len(got.setdefault(p.doc_id, [])) == p.start and p.doc_tokens == len(wanted[p.doc_id])
        got[p.doc_id] += ids
        places.setdefault(p.sequence_id, []).append((p.offset, len(ids)))
    assert got == wanted
    assert sorted(places) == list(range(len(places)))
    for k, own in places.items():
        end = 0
        for offset, n in sorted(own):
            assert offset == end
            end += n
        assert end == length or end < length and end & (end - 1) == 0 and k >= sum(map(len, wanted.values())) // length


def test_sequences_are_whole(spark):
    rows = spark.createDataFrame([(k % 3, t) for k, t in enumerate(TEXTS)], "doc_id long, text string")
    pieces = packing.pack(rows, packing.vocabulary_path(), 64)
    made = packing.sequences(pieces).collect()
    assert sum(len(s.ids) for s in made) == sum(len(p.ids) for p in pieces.collect())
    assert all(s.documents[0].offset == 0 for s in made)


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(none, packing.vocabulary_path()).count() == 0


def test_very_many_blanks(library):
    own = tokens.encoder(packing.vocabulary_path())
    for text in ("x" + " " * 2_000_000 + "y <|endoftext|>", *(t or "" for t in TEXTS)):
        assert own.encode([text])[0].tolist() == library.encode(text, add_special_tokens=False).ids
