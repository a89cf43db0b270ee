"""Planted and reworded benchmark items in made-up documents."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quillspark.llm import decontamination as dc


def prose(rng, n):
    return [f"w{min(int(rng.expovariate(0.002)), 6000)}" for _ in range(n)]


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(8)
    items = [prose(rng, rng.randrange(15, 60)) for _ in range(60)]
    planted, docs = set(), []
    for i in range(600):
        text = prose(rng, rng.choice([20, 100, 800]))
        if i % 4 == 0:
            k = rng.randrange(len(items))
            passage = [w if rng.random() > 0.12 else "other" for w in items[k][:-4]] + items[k][-4:]
            at = rng.randrange(len(text))
            text[at:at] = passage if i % 8 else items[k]
            planted.add((i, k))
        if ("w1", "w2") in zip(text, text[1:]):
            planted.add((i, 91))
        docs.append((i, " ".join(text).upper() if i % 3 else ", ".join(text), "x"))
    docs += [(700, None, "x"), (701, "", "x"), (702, "w1 " * 40_000, "x")]
    return (spark.createDataFrame(docs, "doc_id long, text string, item_id string"),
            spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(items)] + [(90, None), (91, "w1 w2")],
                                  "item_id long, text string"), planted)


def found(docs, benchmark):
    hits = dc.leaks(F.col("text"), docs, benchmark)
    return {(r.doc_id, f.item_id) for r in docs.select("doc_id", hits.alias("f")).collect() for f in r.f}


def test_finds_planted_items_and_nothing_else(tables):
    docs, benchmark, planted = tables
    got = found(docs, benchmark)
    assert len(got & planted) >= 0.95 * len(planted) and not got - planted


def test_a_benchmark_in_parts_gives_the_same(tables, monkeypatch):
    docs, benchmark, planted = tables
    monkeypatch.setattr(dc, "ITEMS", 25)
    got = found(docs, benchmark)
    assert len(got & planted) >= 0.95 * len(planted) and not got - planted


def test_common_subsequence():
    rng = np.random.default_rng(0)
    for _ in range(200):
        a, b = rng.integers(0, 5, rng.integers(1, 12)), rng.integers(0, 5, rng.integers(0, 12))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i in range(len(a)):
            for j in range(len(b)):
                table[i + 1, j + 1] = table[i, j] + 1 if a[i] == b[j] else max(table[i, j + 1], table[i + 1, j])
        assert dc.common_subsequence(len(a), dc.word_bits(a), b.tolist()) == table[-1, -1]


def test_empty_tables(tables):
    docs, benchmark, _ = tables
    assert found(docs.limit(0), benchmark) == set()
    assert found(docs.limit(3), benchmark.limit(0)) == set()


@pytest.mark.parametrize("n", [1, 3, 40])
def test_an_item_in_most_documents(spark, n):
    rng = random.Random(2)
    item = " ".join(prose(rng, 30))
    docs = spark.createDataFrame([(i, " ".join(prose(rng, 50)) + " " + item) for i in range(n)] + [(n, "w1 w2 w3")] * (n > 1),
                                 "doc_id long, text string")
    assert found(docs, spark.createDataFrame([(5, item)], "item_id long, text string")) == {(i, 5) for i in range(n)}


def test_short_items_and_scripts_without_spaces(spark):
    long = "中国的首都是哪里？答案是北京"
    items = [(1, "Capital of France? Paris"), (2, "首都是东京"), (3, long), (4, None)]
    docs = [(1, "so: capital of FRANCE, Paris."), (2, "capital of"), (3, "France Paris"), (4, "日本首都是东京。"),
            (5, "问：" + long + "。完"), (6, None), (7, "Paris of capital France")]
    got = found(spark.createDataFrame(docs, "doc_id long, text string"),
                spark.createDataFrame(items, "item_id long, text string"))
    assert got == {(1, 1), (4, 2), (5, 3)}
