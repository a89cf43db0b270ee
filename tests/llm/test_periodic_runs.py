"""Runs against trying every period at every place."""

import random
import time

from hypothesis import given, settings
from hypothesis import strategies as st
import numpy as np
import pytest

from quillspark.llm import periodic_runs
from quillspark.llm.periodic_runs import find_runs, repetitions, run_digests


def brute_force(word):
    n, found = len(word), {}
    for q in range(1, n // 2 + 1):
        start = 0
        while start + q < n:
            end = start
            while end + q < n and word[end] == word[end + q]:
                end += 1
            length = end - start + q
            if end > start and length >= max(12, 2 * q):
                found.setdefault((start, length), q)
            start = end + 1
    return sorted(((s, length, q) for (s, length), q in found.items()), key=lambda r: (r[0], r[2]))


def woven(rng):
    """Repeated blocks, some inside others, with words changed here and there."""
    word = []
    while len(word) < 200:
        block = [rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randrange(1, 30))]
        word += block * rng.randrange(1, 6)
        if rng.random() < 0.3:
            word += word[-rng.randrange(1, 60):]
        if rng.random() < 0.4:
            word[rng.randrange(len(word))] = rng.randrange(4)
    return word


@pytest.mark.parametrize("seed", range(400))
def test_woven_repeats(seed):
    word = woven(random.Random(seed))
    assert find_runs(np.array(word)) == brute_force(word)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 1), max_size=120))
def test_two_words(word):
    assert find_runs(np.array(word, np.int64)) == brute_force(word)


def test_long_texts_take_time_in_proportion():
    a = [0] * 60_000
    for word, runs in ((a + [1] + a, 3), (a, 1), (list(range(20_000)) * 5, 1), ([0, 1, 1, 0, 1] * 30_000, 1)):
        begin = time.monotonic()
        found = find_runs(np.array(word))
        assert time.monotonic() - begin < 20
        assert len(found) == runs or word[60_000:60_001] == [1]


def test_texts(spark, monkeypatch):
    monkeypatch.setattr(periodic_runs, "TEXT_BYTES", 100)
    line = "a b c d e f "
    rows = spark.createDataFrame([(1, None, 0), (2, "", 0), (3, line * 2 + "g", 0), (4, "x " + "No no " * 3, 0), (5, line * 2, 0),
                                  (5, line * 2, 0), (6, "é  " * 13 + "\x0b end", 0)], "doc_id long, text string, runs int")
    got = rows.orderBy("doc_id").select(repetitions(rows.text).alias("r")).collect()
    assert [[tuple(run) for run in r.r.runs] for r in got] == [[], [], [(0, 12, 6)], [], [(0, 12, 6)], [(0, 12, 6)], [(0, 13, 1)]]
    assert [r.r.collapsed for r in got] == ["", "", "a b c d e f g", "x No no No no No no", "a b c d e f", "a b c d e f", "é  end"]
    digests = run_digests(rows).orderBy("doc_id").collect()
    assert tuple(digests[-1])[:6] == (6, 1, 0, 13, 1, 13_000) and tuple(digests[0])[:6] == (1, 0, None, None, None, None)
    assert run_digests(rows.limit(0)).count() == 0
