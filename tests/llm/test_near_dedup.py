"""Groups of near duplicates against comparing all pairs of shingle sets."""

import random
import re

import pytest

from quillspark.llm import near_dedup
from quillspark.llm.components import components


def shingle_set(text, size):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i:i + size]) for i in range(max(len(found) - size + 1, min(len(found), 1)))}


def brute_force(rows, size, percent):
    sets = {i: shingle_set(t, size) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(i for i in sets if sets[i])
    for k, a in enumerate(ids):
        for b in ids[:k]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {(i, len(sets[i]), find(i)) for i in sets}


def copies(rng, n, length, most):
    base = [f"w{rng.randrange(5000)}" for _ in range(length)]
    for _ in range(n):
        text = list(base)
        for _ in range(rng.randrange(most)):
            text[rng.randrange(length)] = f"x{rng.randrange(5000)}"
        yield " ".join(text)


@pytest.mark.parametrize("size,percent", [(3, 85), (5, 80)])
def test_all_links_are_found(spark, monkeypatch, size, percent):
    monkeypatch.setattr(near_dedup, "SEARCHERS", 4)  # so that a key's rows need several tasks
    monkeypatch.setattr(near_dedup, "OTHERS", 16)
    rng = random.Random(size)
    texts = [t for _ in range(60) for t in copies(rng, 3, rng.choice([8, 40, 200]), 6)]
    texts += copies(rng, 250, 120, 14)  # a hot group that falls apart at its rim
    texts += ["same words here"] * 40 + [None, "", " \n", "one", "ONE", "one two", "a " * 30_000]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, digest string, n int")
    got = near_dedup.near_duplicates(table.repartition(4), size=size, percent=percent).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == brute_force(rows, size, percent)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got) and len(got) == len(rows)


def test_repeated_and_null_ids(spark):
    rows = spark.createDataFrame([(3, "a b c d"), (3, "a b c d"), (4, "a b c d"), (None, "a b c d"), (None, None)],
                                 "doc_id long, text string")
    got = [(r.doc_id, r.component_id, r.kept) for r in near_dedup.near_duplicates(rows).collect()]
    assert sorted(got, key=str) == sorted([(3, 3, True)] * 2 + [(4, 3, False)] + [(None, None, True)] * 2, key=str)
    assert near_dedup.near_duplicates(rows.limit(0)).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(0, k) for k in range(1, 50)] + [(60, 61), (61, 60), (70, 70)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "x long, y long")).collect()}
    assert got == {**{i: 100 for i in range(100, 141)}, **{k: 0 for k in range(50)}, 60: 60, 61: 60}
