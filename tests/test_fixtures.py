"""Small hand-made inputs with known answers, including NULLs, repeats and junk."""

import math

import pytest
from pyspark.sql import functions as F

from quillspark.ml import linear as lin
from quillspark.ml.store import LinearModelSpec
from quillspark.operators import relational as rel
from quillspark.operators import tags as tg
from quillspark.operators import text as tx

ARTISTS = "artist_mb string, tags_lastfm string, scrobbles_lastfm int"


def test_rows_at_max_returns_all_ties(spark):
    df = spark.createDataFrame([("a", "rock;pop", 10), ("b", "rock; pop;", 30),
                                ("c", "rock;rock", 30), ("d", "", 5), ("e", None, None)], ARTISTS)
    got = sorted(r.artist_mb for r in rel.rows_at_max(df, "scrobbles_lastfm").collect())
    assert got == ["b", "c"]


def test_rows_at_max_of_all_null_column_is_empty(spark):
    df = spark.createDataFrame([("a", None, None), ("b", None, None)], ARTISTS)
    assert rel.rows_at_max(df, "scrobbles_lastfm").count() == 0


def test_tag_counts_exact_and_trimmed(spark):
    df = spark.createDataFrame([("a", "rock;pop", 10), ("b", "rock; pop;", 30),
                                ("c", "rock;rock", 30), ("d", "", 5), ("e", None, None)], ARTISTS)
    exact = {r.tag: r.cnt for r in tg.tag_counts(df, "tags_lastfm").collect()}
    assert exact == {"rock": 4, "pop": 1, " pop": 1}
    trimmed = {r.tag: r.cnt for r in tg.tag_counts(df, "tags_lastfm", trim=True).collect()}
    assert trimmed == {"rock": 4, "pop": 2}


def test_top_tag_ties_go_to_smaller_tag(spark):
    df = spark.createDataFrame([("a", "b;a", 1), ("b", "a;b", 2)], ARTISTS)
    assert [tuple(r) for r in tg.top_tags(df, "tags_lastfm", 1).collect()] == [("a", 2)]


def test_normalised_tags_merge_case_and_blanks(spark):
    df = spark.createDataFrame(
        [("m1", "Rock; rock ;POP", 10), ("m1", "Rock; rock ;POP", 10), ("m2", "rock", None)],
        "mbid string, tags_lastfm string, scrobbles_lastfm int")
    got = {r.tag: (r.n_items, r.n_score) for r in
           tg.tag_item_counts(df, "tags_lastfm", "mbid", "scrobbles_lastfm").collect()}
    assert got == {"rock": (2, 10), "pop": (1, 10)}


def test_tag_pairs_count_each_artist_once(spark):
    rows = [(f"m{i}", "a;b;c", 1) for i in range(5)] + [("m0", "a;b;c", 1), ("m9", "a;b", 1)]
    df = spark.createDataFrame(rows, "mbid string, tags_lastfm string, scrobbles_lastfm int")
    got = {(r.tag_a, r.tag_b): r.n_items for r in
           tg.tag_pair_counts(df, "tags_lastfm", "mbid", min_items=5).collect()}
    assert got == {("a", "b"): 6, ("a", "c"): 5, ("b", "c"): 5}


# Made-up review texts for the test.
DOCS = [(1, "Good hotel, good  view!"), (2, "bad hotel"), (3, "view view")]


def _scores(df):
    return {(r[0], r.word): r.tf_idf for r in df.collect()}


def test_tfidf_as_specified(spark):
    docs = spark.createDataFrame(DOCS, "id long, text string")
    got = _scores(tx.tfidf(docs, "id", "text", vocab_size=1000))
    want = {(1, "good"): 0.549306, (1, "hotel"): 0.101366, (1, "view"): 0.101366,
            (2, "bad"): 0.549306, (2, "hotel"): 0.202733, (3, "view"): 0.405465}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-6)


def test_tfidf_as_coded(spark):
    docs = spark.createDataFrame(DOCS, "id long, text string")
    got = _scores(tx.tfidf_as_coded(docs, "id", "text"))
    want = {(1, "good"): 0.219722, (1, "ood"): 0.219722, (1, ""): 0.219722,
            (1, "hotel"): 0.081093, (1, "view"): 0.081093, (2, "bad"): 0.549306,
            (2, "hotel"): 0.202733, (3, "view"): 0.810930}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-6)


def test_tfidf_odd_documents(spark):
    docs = spark.createDataFrame(
        [(1, "Same words"), (2, None), (3, "!!! ... ???"), (4, "same\tWORDS\nagain"), (5, "")],
        "id long, text string")
    got = _scores(tx.tfidf(docs, "id", "text", vocab_size=1000))
    # N = 5 counts the NULL, punctuation-only and empty documents too.
    assert got[(1, "same")] == pytest.approx(0.5 * math.log(5 / 2))
    assert got[(4, "again")] == pytest.approx(1 / 3 * math.log(5))
    assert {k[0] for k in got} == {1, 4}
    everywhere = spark.createDataFrame([(1, "x y"), (2, "x")], "id long, text string")
    assert _scores(tx.tfidf(everywhere, "id", "text"))[(2, "x")] == 0.0


def test_vocabulary_ties_break_by_term(spark):
    docs = spark.createDataFrame([(1, "b a"), (2, "c")], "id long, text string")
    got = _scores(tx.tfidf(docs, "id", "text", vocab_size=2))
    assert {k[1] for k in got} == {"a", "b"}


def test_all_null_rows_are_dropped(spark):
    df = spark.createDataFrame([(None, None), (1, None), (None, "x")], "a int, b string")
    assert rel.drop_empty_rows(df).count() == 2


def test_pivot_prefixes_columns_and_fills_zero(spark):
    scores = spark.createDataFrame([(1, "id", 0.5), (2, "", 0.25)],
                                   "id long, word string, tf_idf double")
    wide = tx.pivot_terms(scores, "id", ["id", ""])
    assert wide.columns == ["id", "t_id", "t_"]
    assert sorted(tuple(r) for r in wide.collect()) == [(1, 0.5, 0.0), (2, 0.0, 0.25)]


# Six applicant rows holding all four range extremes, with the predictions of a known
# model whose age and bmi ranges are refitted on these rows (age 18-64, bmi 17.29-53.13).
GOLDEN = [(37, 1, 22.705, 3, 0, 5853.444961), (25, 0, 42.13, 1, 0, 8504.992975),
          (52, 1, 41.8, 2, 1, 39373.802822), (64, 1, 36.96, 2, 1, 40770.806935),
          (28, 0, 17.29, 0, 0, 469.657392), (18, 1, 53.13, 0, 0, 9594.550356)]
WEIGHTS = [11517.748832689835, -275.6528209108604, 11904.40422708334, 535.7843823458309,
           23957.87135773601]
BIAS = -2034.2010501140644


def test_golden_predictions_with_input_scaling(spark):
    df = spark.createDataFrame([(i,) + tuple(float(v) for v in r[:5]) for i, r in enumerate(GOLDEN)],
                               "quote_id long, age double, sex double, bmi double, "
                               "children double, smoker double")
    spec = LinearModelSpec(["age", "sex", "bmi", "children", "smoker"], WEIGHTS, BIAS)
    ranges = {0: (df.agg(F.min("age")).scalar(), df.agg(F.max("age")).scalar()),
              2: (df.agg(F.min("bmi")).scalar(), df.agg(F.max("bmi")).scalar())}
    got = dict(df.select("quote_id", spec.predict(ranges).alias("p")).collect())
    for i, r in enumerate(GOLDEN):
        assert got[i] == pytest.approx(r[5], abs=1e-4)


VECS = [([0.3, 0.5, 0.1], 0.53), ([0.4, 1.0, 0.7], 0.41), ([0.5, 0.6, 0.7], 0.44)]


def test_one_gradient_step_from_zeros(spark):
    df = spark.createDataFrame(VECS, "features array<double>, targets double")
    fit = lin.gradient_step(df, lin.array_features("features", 3), "targets", [0.0] * 3, 0.0, 0.1)
    assert fit.weights.tolist() == pytest.approx([0.0362, 0.0626, 0.0432], abs=1e-12)
    assert fit.bias == pytest.approx(0.092, abs=1e-12)
    m = lin.moments(df, lin.array_features("features", 3), "targets")
    assert lin.descend(m, 0.1, 1).theta.tolist() == pytest.approx([0.0362, 0.0626, 0.0432, 0.092])


def test_prediction_from_arrays(spark):
    df = spark.createDataFrame([(v,) for v, _ in VECS] + [(None,), ([1.0, None, 1.0],),
                                                         ([1.0, 1.0],)], "f array<double>")
    got = [r.p for r in df.select(lin.predict_array("f", [1.0, 0.2, 0.6], 1.0).alias("p")).collect()]
    assert got[:3] == pytest.approx([1.46, 2.02, 2.04])
    assert got[3:] == [None, None, None]


def test_r2_is_null_for_constant_labels_and_can_be_negative(spark):
    same = spark.createDataFrame([(1.0, 0.0), (1.0, 2.0)], "y double, p double")
    assert lin.r2_score(same, "y", "p").first().r2 is None
    bad = spark.createDataFrame([(1.0, 5.0), (2.0, -5.0)], "y double, p double")
    assert lin.r2_score(bad, "y", "p").first().r2 < 0
