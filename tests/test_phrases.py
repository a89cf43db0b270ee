"""Fixed expressions and the phrase index, against SQL and small made-up reviews."""

import datetime as dt

import pytest

from quillspark.operators.phrases import PhraseIndex, fixed_expressions
from quillspark.plans import phrases
from quillspark.session import new_work_dir
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", [("review_fixed_expressions", phrases.REVIEW_FIXED_EXPRESSIONS_SQL),
                                      ("review_phrase_lookup", phrases.REVIEW_PHRASE_LOOKUP_SQL)])
def test_matches_expected_sql(spark, data_root, folder, name, sql):
    data_dir = f"{data_root}/{folder}"
    assert_matches_sql(getattr(phrases, name)(spark, data_dir), sql, data_dir, rel=1e-6, abs_=1e-6)


def test_only_pairs_beyond_chance_count(spark):
    # Made-up reviews: "hot tub" is a set expression, "a b" and "b a" are neighbours by chance.
    rows = [("a a b b a",)] * 9 + [("hot tub",)] * 6 + [(None,), ("",), ("one",)]
    got = fixed_expressions(spark.createDataFrame(rows, "t string"), "t").collect()
    assert [(r.word_a, r.word_b, r.n_pairs) for r in got] == [("hot", "tub", 6)]
    assert fixed_expressions(spark.createDataFrame([], "t string"), "t").count() == 0


def test_index_answers_alike_for_any_batches(spark):
    day = [dt.datetime(2025, 1, k) for k in range(1, 5)]
    # Made-up reviews, with a replaced version, a repeated row and one that arrives out of order.
    rows = [(1, day[0], "OK, ok ok!"), (1, day[1], "fine"), (2, day[1], "a clean\nroom"), (2, day[0], "ok ok"),
            (3, day[2], None), (3, day[1], "clean room"), (4, day[3], "ok ok ok"), (4, day[3], "ok ok ok"), (5, day[0], "room clean")]
    wanted = ["clean room", "ok ok", "Fine", "", "never said"]
    for batches in ([rows], [rows[:1], rows[1:4], rows[4:], rows[4:7]], [rows[::-1][:5], rows[::-1][5:]]):
        index = PhraseIndex(spark, new_work_dir(spark, "index"), buckets=4)
        for batch in batches:
            index.add(spark.createDataFrame(batch, "id long, at timestamp, text string"), "id", "at", "text")
        assert sorted(map(tuple, index.find(wanted).collect())) == [("Fine", 1, 1), ("clean room", 2, 1), ("ok ok", 4, 2)]
    assert index.find([""]).count() == 0
