"""Copies found by block naming against a dictionary of whole texts."""

import hashlib
import random
import re

from quillspark.llm import exact_dedup

SCHEMA = "doc_id long, text string, name string, row long, blocks int"


def brute_force(rows):
    groups = {}
    for n, (doc_id, text) in enumerate(rows):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id, n))
    return sorted((doc_id, min(g)[1], len(g), hashlib.sha256(k.encode()).hexdigest())
                  for k, g in groups.items() for _, doc_id, _ in g)


def found(spark, rows, **options):
    table = spark.createDataFrame([(i, t, "x", 1, 2) for i, t in rows], SCHEMA).repartition(5)
    return exact_dedup.copies(table, **options).collect()


def test_random_texts_with_small_blocks(spark):
    random.seed(3)
    texts = ["".join(random.choice("aab \n") for _ in range(random.choice([0, 3, 8, 40, 41])))
             for _ in range(300)] + [None, "", " ", "é🙂 é", "é🙂é"]
    rows = list(enumerate(texts))
    got = found(spark, rows, block_bytes=4)
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == brute_force(rows)
    assert all(r.kept == (r.doc_id == r.keep_id) for r in got)


def test_long_copies_in_a_hot_group(spark):
    long = "word " * 30_000
    rows = [(i, long if i % 3 else f"{i} {long}") for i in range(60)]
    got = found(spark, rows)
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == brute_force(rows)


def test_repeated_rows_and_null_ids_keep_one(spark):
    got = found(spark, [(7, "a b"), (7, "a b"), (None, "ab"), (None, None), (8, "c")], carry="name")
    kept = sorted((r.doc_id is None, r.doc_id or 0) for r in got if r.kept)
    assert kept == [(False, 7), (False, 8), (True, 0)] and len(got) == 5
    assert {r.carried for r in got} == {"x"}
    assert {r.keep_id for r in got if r.doc_id == 7} == {7}


def test_empty_table(spark):
    assert found(spark, []) == []
