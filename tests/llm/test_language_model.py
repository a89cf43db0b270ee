"""Counts and frequency scores against a dictionary, and the model on held-out text."""

from collections import Counter
from math import log10
import random
import re

import numpy as np
import pytest

from quillspark.llm import language_model as lm

ODD = [None, "", " \n", "One one ONE two", "new new", "word " * 3000]


def split(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, n string, row long").repartition(3)


def prose(rng):
    """Made-up text in one of two languages, which only the context tells."""
    kind = rng.choice("ab")
    return " ".join(f"{kind}{min(int(rng.expovariate(0.1)), 200)}" for _ in range(60))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    return [prose(rng) for _ in range(900)] + ODD


def test_base_scores(spark, texts, monkeypatch):
    monkeypatch.setattr(lm, "HEAD", 50)  # so that most words need looking up
    monkeypatch.setattr(lm, "SYMBOLS", 30)
    counts = Counter(w for t in texts[300:] for w in split(t))
    total, kinds = sum(counts.values()), len(counts)
    got = {r.doc_id: r for r in lm.score_texts(table(spark, texts), table(spark, texts[300:])).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        own, r = split(text), got[i]
        expected = sum(log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(expected, rel=1e-9) and r.score < 0


def test_model_beats_frequencies_on_new_text(spark, texts):
    rng = random.Random(9)
    new = lm.score_texts(table(spark, [prose(rng) for _ in range(100)]), table(spark, texts)).collect()
    assert sum(r.score for r in new) > sum(r.base_score for r in new) + 5 * len(new)


def test_learns_from_long_texts(spark):
    rng = random.Random(3)
    long = [" ".join(f"{kind}{min(int(rng.expovariate(0.1)), 200)}" for _ in range(20_000)) for kind in "ab" * 5]
    new = lm.score_texts(table(spark, [prose(rng) for _ in range(100)]), table(spark, long)).collect()
    assert sum(r.score for r in new) > sum(r.base_score for r in new) + 5 * len(new)


def test_words_with_vectors_grow_with_the_corpus(spark):
    text = " ".join(f"w{k}" for k in range(1500))
    few, many = (lm.vocabulary(lm.word_counts(table(spark, [text] * n))) for n in (10, 100))
    assert (few.symbol != lm.RARE).sum() == lm.SYMBOLS - 2 and (many.symbol != lm.RARE).sum() == 1500


@pytest.mark.parametrize("size", [20, 300])
def test_probabilities_add_up_to_one(size):
    rng = np.random.default_rng(1)
    symbols, bounds = rng.integers(0, size, 3000), np.array([0, 1000, 3000])
    vectors, log_share = lm.start(np.bincount(symbols, minlength=size))
    squares = lm.Vectors(*(np.full(part.shape, 1e-3, np.float32) for part in vectors))
    lm.fit(vectors, squares, log_share, symbols, bounds, rng)
    first, second = (np.repeat(v, size) for v in np.divmod(np.arange(400), 20))
    logs = lm.normalised(vectors).after(np.tile(np.arange(size), 400), first, second)
    assert np.allclose(np.exp(logs).reshape(400, size).sum(axis=1), 1, atol=1e-4)


def test_empty_tables(spark):
    rows = lm.score_texts(table(spark, ["a b"]), table(spark, []).limit(0)).collect()
    assert (rows[0].n_tokens, rows[0].n_known, rows[0].train_tokens, rows[0].base_score) == (3, 0, 0, 0)
    assert lm.score_texts(table(spark, []), table(spark, ["a b"])).count() == 0
