"""Words are counted inside each document, and wide tables are formed with one shuffle."""

import math

import pytest

from quillspark.operators import text as tx


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_terms_are_counted_inside_each_document(spark):
    docs = spark.createDataFrame([(1, "b a b"), (2, None), (3, " "), (4, "a")], "id long, text string")
    counts = tx.term_counts(tx.tokenized(docs, "id", "text"), "id")
    assert sorted(map(tuple, counts.collect())) == [(1, "a", 1, 3), (1, "b", 2, 3), (4, "a", 1, 1)]
    assert "Aggregate" not in _plan(counts) and "Exchange" not in _plan(counts)


def test_pivot_sends_rows_once(spark):
    scores = spark.createDataFrame([(1, "a", 0.5), (1, "b", 1.0), (2, "c", 2.0)], "id long, word string, tf_idf double")
    wide = tx.pivot_terms(scores, "id", ["a", "b"])
    assert _plan(wide).count("Exchange hashpartitioning") == 1
    assert [tuple(r) for r in wide.collect()] == [(1, 0.5, 1.0)]
    assert tx.pivot_terms(scores, "id", []).columns == ["id"]


def test_documents_are_scored_and_widened_row_by_row(spark):
    docs = spark.createDataFrame([(1, 5, "b a b"), (2, 4, None), (3, 3, "c"), (4, 2, "a")], "id long, stars int, text string")
    counted = tx.with_counted_terms(tx.tokenized(docs, "id", "text", keep=("stars",)))
    vocab = tx.fetch_vocabulary(tx.term_counts(counted, "id"), 2)
    assert vocab == [("a", 2), ("b", 1)]
    scores = tx.score_with_vocabulary(counted, vocab, tx.corpus_size(docs))
    wide = tx.pivot_terms(scores.drop("n_tokens"), "id", ["a", "b"])
    assert "Aggregate" not in _plan(wide) and "Exchange" not in _plan(wide)
    half, quarter = math.log(2), math.log(4)
    assert sorted(map(tuple, wide.collect())) == [
        (1, 5, pytest.approx(half / 3), pytest.approx(quarter * 2 / 3)), (2, 4, 0.0, 0.0), (3, 3, 0.0, 0.0), (4, 2, half, 0.0)]
    assert tx.score_with_vocabulary(counted, [], tx.corpus_size(docs)).count() == 4


def test_copies_of_a_document_are_counted_together_on_request(spark):
    docs = spark.createDataFrame([(1, "b a b"), (1, "b a b"), (2, "a")], "id long, text string")
    counts = tx.term_counts(tx.tokenized(docs, "id", "text"), "id", repeated_ids=True)
    assert sorted(map(tuple, counts.collect())) == [(1, "a", 2, 3), (1, "b", 4, 3), (2, "a", 1, 1)]
