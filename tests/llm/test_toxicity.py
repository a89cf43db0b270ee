"""Held-out accuracy on made-up documents in which single sentences are toxic."""

import random

import pytest
from pyspark.sql import Row

from quillspark.llm import toxicity

BAD = ["vilegit", "nastorak", "grumpost"]  # made-up insults


def document(rng, toxic):
    sentences = [" ".join(f"w{rng.randrange(300)}" for _ in range(8)) for _ in range(rng.randrange(1, 12))]
    if toxic:
        k = rng.randrange(len(sentences))
        sentences[k] += f" {rng.choice(BAD)}{rng.choice(['', 'en', 'ly', '!'])}"
    return ". ".join(sentences) + "."


@pytest.fixture(scope="module")
def labelled():
    rng = random.Random(5)
    return [Row(doc_id=i, text=document(rng, i % 5 == 0), toxic=int(i % 5 == 0)) for i in range(1200)]


def test_learns_from_labels_and_finds_the_sentence(spark, labelled):
    rows = spark.createDataFrame(labelled)
    seen = rows.where("doc_id < 800")
    model = toxicity.learn(seen.select("doc_id", "text"), seen.select("doc_id", "toxic"))
    new = rows.where("doc_id >= 800").withColumn("t", toxicity.toxicity(rows.text, model)).collect()
    assert sum((r.t.score >= toxicity.THRESHOLD) == r.toxic for r in new) / len(new) > 0.97
    for r in new:
        for s in r.t.sentences if r.toxic else []:
            assert any(bad in r.text[s.start:s.end] for bad in BAD) and "." not in r.text[s.start:s.end - 1]
    assert sum(len(r.t.sentences) for r in new if r.toxic) > 70


def test_odd_rows(spark, labelled):
    rows = spark.createDataFrame([(1, None, "a"), (1, "", "b"), (None, " \n", "c"), (2, "word " * 50_000, "d")],
                                 "doc_id long, text string, score string")
    empty = toxicity.learn(rows.limit(0), spark.createDataFrame([], "doc_id long, toxic int"))
    for r in rows.select("doc_id", toxicity.toxicity(rows.text, empty).alias("t")).collect():
        assert 0 <= r.t.score < toxicity.THRESHOLD and r.t.sentences == []


def test_long_clean_texts_are_not_toxic(spark, labelled):
    rows = spark.createDataFrame(labelled)
    trained = toxicity.learn(rows.select("doc_id", "text"), rows.select("doc_id", "toxic"))
    untrained = toxicity.learn(rows.limit(0), spark.createDataFrame([], "doc_id long, toxic int"))
    clean = spark.createDataFrame([("A clean sentence. " * 50_000,)], "text string")
    for model in (trained, untrained):
        assert clean.select(toxicity.toxicity(clean.text, model)["score"]).first()[0] == 0


def test_long_texts_teach_whole_and_under_any_partitioning(spark, labelled):
    long = [Row(doc_id=r.doc_id, text="calm words here. " * 4000 + r.text, toxic=r.toxic) for r in labelled[:400]]
    rows = spark.createDataFrame(long)
    models = [toxicity.learn(rows.select("doc_id", "text").repartition(k), rows.select("doc_id", "toxic")) for k in (1, 5)]
    assert (models[0].weights == models[1].weights).all() and models[0].bias == models[1].bias
    new = spark.createDataFrame(labelled[400:])
    right = [(r.t.score >= toxicity.THRESHOLD) == r.toxic for r in new.withColumn("t", toxicity.toxicity(new.text, models[0])).collect()]
    assert sum(right) / len(right) > 0.95
