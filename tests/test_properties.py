"""Laws and tolerances: exact splits, stable ids, estimates, estimator and persistence."""

import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from quillspark.ml import linear as lin
from quillspark.ml.estimator import ArrayToVector, GDRegressionModel, GDRegressor
from quillspark.ml.split import expand_split, ordered_split
from quillspark.ml.store import load_model_csv, save_model_csv
from quillspark.operators.ids import with_file_row_ids
from quillspark.plans import catalogue, regression, reviews
from quillspark.sources.synthetic import linear_dataset


def _tmp():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_ordered_split_is_exact_with_a_hot_key(spark, parts):
    # Key 5 holds a third of all rows; copies of one key are identical.
    keys = list(range(20)) * 2 + [5] * 21
    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(parts)
    split = ordered_split(df, ["k"], 0.2)
    rows = expand_split(split, ["k"]).collect()
    n, k = len(keys), math.floor(0.2 * len(keys))
    assert len(rows) == n
    val = sorted(r.k for r in rows if r.split == "validation")
    train = sorted(r.k for r in rows if r.split == "train")
    assert len(val) == k
    assert sorted(val + train) == sorted(keys)
    assert max(val) <= min(train)


@pytest.mark.parametrize("parts", [1, 6])
def test_ordered_split_narrows_to_the_boundary(spark, monkeypatch, parts):
    from quillspark.ml import split as sp
    monkeypatch.setattr(sp, "RANGES", 3)
    monkeypatch.setattr(sp, "FEW", 4)
    keys = [(k % 97, k % 3) for k in range(500)] + [(29, 1)] * 200
    df = spark.createDataFrame(keys, "k long, j long").repartition(parts)
    for share in (0, 0.3, 0.5, 0.999, 1):
        got = {(r.k, r.j): r.n_val for r in ordered_split(df, ["k", "j"], share).collect()}
        first = sorted(keys)[:math.floor(share * len(keys))]
        assert got == {key: first.count(key) for key in set(keys)}


def test_shuffled_split_sizes(spark, sf001):
    df = regression.insurance_shuffled_split(spark, sf001)
    n = spark.read.parquet(f"{sf001}/insurance.parquet").count()
    assert df.where("split = 'validation'").count() == math.floor(0.2 * n)


def test_row_ids_are_unique_and_stable(spark, sf001):
    df = reviews.review_row_ids(spark, sf001)
    raw = spark.read.parquet(f"{sf001}/reviews.parquet")
    assert df.count() == raw.count() == df.select("row_id").distinct().count()
    assert df.join(df.select("row_id"), "row_id").count() == df.count()
    assert df.drop("row_id").exceptAll(raw.select(*reviews.REVIEW_COLUMNS)).count() == 0
    again = with_file_row_ids(spark.read.parquet(f"{sf001}/reviews.parquet").repartition(5))
    a = {r.row_id: r.review_id for r in df.select("row_id", "review_id").collect()}
    b = {r.row_id: r.review_id for r in again.select("row_id", "review_id").collect()}
    assert a == b


def test_matrix_unpivots_to_the_long_scores(spark, sf001):
    wide = reviews.review_tfidf_matrix(spark, sf001)
    terms = [c[2:] for c in wide.columns if c.startswith("t_")]
    assert len(terms) == 100
    long = {(r.review_id, r.word): r.tf_idf for r in reviews.review_tfidf(spark, sf001).collect()}
    for r in wide.collect():
        for t in terms:
            assert r[f"t_{t}"] == pytest.approx(long.get((r.review_id, t), 0.0), abs=1e-12)
    assert {k[0] for k in long} == {r.review_id for r in wide.collect()}


def test_approximate_counts_within_their_error(spark, sf001):
    exact_terms = reviews.review_document_frequency(spark, sf001)
    n_terms = reviews.approx_distinct_review_terms(spark, sf001).first().n_terms
    assert abs(n_terms - exact_terms.count()) <= 0.02 * exact_terms.count()

    raw = spark.read.parquet(f"{sf001}/reviews.parquet")
    exact = {r.hotel_id: r.n for r in raw.groupBy("hotel_id").agg(
        F.countDistinct("review_id").alias("n")).collect()}
    est = {r.hotel_id: r.n_reviews for r in reviews.approx_hotel_review_counts(spark, sf001).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[h] - exact[h]) <= 0.05 * exact[h] for h in exact)

    tags_exact = {r.tag: r.n_artists for r in
                  catalogue.normalized_tag_artist_counts(spark, sf001).collect()}
    tags_est = {r.tag: r.n_artists for r in
                catalogue.approx_tag_artist_counts(spark, sf001).collect()}
    assert tags_est == tags_exact  # every tag here has fewer items than the exact range

    df = {r.word: r.num_docs for r in exact_terms.collect()}
    top = reviews.approx_top_review_terms(spark, sf001).collect()
    d100 = sorted(df.values(), reverse=True)[99]
    assert len(top) == 100
    assert all(df[r.word] >= 0.98 * d100 and abs(r.num_docs - df[r.word]) <= 0.02 * df[r.word]
               for r in top)
    assert {w for w, c in df.items() if c >= 1.02 * d100} <= {r.word for r in top}


def test_charge_quantiles_within_rank_error(spark, sf001):
    vals = sorted(r.charges for r in spark.read.parquet(f"{sf001}/insurance.parquet")
                  .where("charges IS NOT NULL").collect())
    n = len(vals)
    for r in regression.approx_charge_quantiles(spark, sf001).collect():
        target = math.ceil(r.p * n)
        positions = [i + 1 for i, v in enumerate(vals) if v == r.value]
        assert positions and min(abs(p - target) for p in positions) <= 0.001 * n + 1


def test_least_squares_matches_numpy(spark, sf001):
    got = [r.value for r in regression.charges_least_squares_fit(spark, sf001).orderBy("pos").collect()]
    split = regression.policy_split(regression.complete_policies(
        spark.read.parquet(f"{sf001}/insurance.parquet"))).where("n_train > 0").toPandas()
    for c in ["age", "bmi"]:
        lo, hi = split[c].min(), split[c].max()
        split[c] = (split[c] - lo) / (hi - lo)
    X = np.column_stack([np.repeat(split[regression.FEATURES].to_numpy(), split.n_train, axis=0),
                         np.ones(int(split.n_train.sum()))])
    y = np.repeat(split["charges"].to_numpy(), split.n_train)
    want, *_ = np.linalg.lstsq(X, y, rcond=None)
    mse = lambda th: float(np.mean((X @ th - y) ** 2))
    assert mse(np.array(got)) <= 1.0001 * mse(want)


def test_estimator_recovers_hidden_weights(spark):
    data = linear_dataset(spark, 100_000, [1.5, 0.3, -0.7])
    model = GDRegressor(labelCol="targets", stepSize=0.1, maxIter=1000, seed=7).fit(data)
    assert model.weights == pytest.approx([1.5, 0.3, -0.7], abs=1e-3)
    assert model.intercept == pytest.approx(0.0, abs=1e-3)
    assert model.numSkipped == 0


def test_estimator_rejects_arrays_and_reports_skips(spark):
    df = spark.createDataFrame([([0.1, 0.2], 1.0), ([0.3, None], 2.0), (None, 1.0),
                                ([0.5, 0.5], None), ([0.2, 0.4], 3.0)],
                               "features array<double>, label double")
    with pytest.raises(TypeError):
        GDRegressor().fit(df)
    vec = ArrayToVector(inputCol="features", outputCol="v", size=2).transform(df)
    model = GDRegressor(featuresCol="v", maxIter=5).fit(vec)
    assert model.numSkipped == 3


def test_estimator_params_and_copy(spark):
    est = GDRegressor().setStepSize(0.5).setMaxIter(3).setLabelCol("y")
    clone = est.copy({est.maxIter: 9})
    assert (clone.getStepSize(), clone.getMaxIter(), clone.getLabelCol()) == (0.5, 9, "y")
    assert est.getMaxIter() == 3


def test_model_and_pipeline_round_trips(spark):
    root = _tmp()
    data = linear_dataset(spark, 2_000, [1.5, 0.3, -0.7], vector=False)
    model = GDRegressionModel([1.0, 0.2, 0.6], 1.0).setFeaturesCol("features")
    model.save(root + "/m")
    loaded = GDRegressionModel.load(root + "/m")
    a = [r.preds for r in model.transform(data).orderBy("id").collect()]
    b = [r.preds for r in loaded.transform(data).orderBy("id").collect()]
    assert a == b
    pipe = Pipeline(stages=[ArrayToVector(inputCol="features", outputCol="v", size=3),
                            GDRegressor(featuresCol="v", labelCol="targets", stepSize=0.1,
                                        maxIter=200)])
    pipe.save(root + "/p")
    fitted = Pipeline.load(root + "/p").fit(data)
    fitted.save(root + "/pm")
    again = PipelineModel.load(root + "/pm")
    x = [r.preds for r in fitted.transform(data).orderBy("id").collect()]
    y = [r.preds for r in again.transform(data).orderBy("id").collect()]
    assert x == y


def test_model_csv_files_keep_full_precision(spark):
    root = _tmp() + "/model"
    w = [1 / 3, -2.0000000000000004, 1e-300, 12345.678901234567]
    save_model_csv(spark, w, math.pi, root)
    assert load_model_csv(spark, root, 4) == (w, math.pi)
    assert os.path.isdir(root + "/weights") and os.path.isdir(root + "/bias")


def test_points_jobs_recover_the_planted_model(spark, sf001):
    coefs = [r.coefficient for r in regression.gd_regressor_fit(spark, sf001).orderBy("pos").collect()]
    assert coefs == pytest.approx([1.5, 0.3, -0.7, 0.0], abs=1e-3)
    preds = regression.stage_chain_persistence(spark, sf001).join(
        spark.read.parquet(f"{sf001}/points.parquet"), "point_id").collect()
    for r in preds:
        ok = r.features is not None and len(r.features) == 3 and None not in r.features
        if not ok:
            assert r.preds is None
        else:
            x = r.features
            assert r.preds == pytest.approx(1.5 * x[0] + 0.3 * x[1] - 0.7 * x[2], abs=0.004)


def test_rating_model_is_least_squares_on_training_rows(spark, sf001):
    preds = regression.review_rating_regression(spark, sf001)
    rated = reviews.current_reviews(spark, sf001, cols=("review_id", "rating")) \
        .where("rating IS NOT NULL")
    n = rated.count()
    assert preds.count() == math.floor(0.2 * n)
    cut = sorted(r.review_id for r in rated.collect())[math.floor(0.2 * n) - 1]
    assert preds.agg(F.max("review_id")).first()[0] == cut


def test_solvers_agree(spark):
    from quillspark.ml.linear import array_features, fit_linear
    data = linear_dataset(spark, 500, [1.5, 0.3, -0.7], vector=False)
    xs = array_features("features", 3)
    a = fit_linear(data, xs, "targets", 0.1, 15, solver="moments")
    b = fit_linear(data, xs, "targets", 0.1, 15, solver="batch")
    assert a.theta.tolist() == pytest.approx(b.theta.tolist(), abs=1e-12)
    with pytest.raises(ValueError):
        fit_linear(data, xs, "targets", solver="newton")


def test_features_and_label_and_assemble(spark):
    from pyspark.ml.functions import array_to_vector
    from quillspark.ml.features import assemble, features_and_label
    df = spark.createDataFrame([(1, 2.0, None, 5.0), (2, 1.0, 3.0, 6.0)],
                               "id long, a double, b double, y double")
    rows = features_and_label(df, key=["id"]).orderBy("id").collect()
    assert [(r.features, r.label) for r in rows] == [([2.0, None], 5.0), ([1.0, 3.0], 6.0)]
    v = df.withColumn("v", array_to_vector(F.array(F.lit(0.5), F.lit(0.25))))
    out, dim = assemble(v, ["v", "a", "y"])
    assert dim == 4
    assert out.orderBy("id").first().features == [0.5, 0.25, 2.0, 5.0]


def test_rating_model_quality_on_a_large_corpus(spark, data_root):
    sf01 = f"{data_root}/sf0.1"
    y = reviews.current_reviews(spark, sf01, cols=("review_id", "rating")).where("rating IS NOT NULL")
    assert y.count() >= 10_000
    preds = regression.review_rating_regression(spark, sf01)
    r2 = lin.r2_score(preds.join(y, "review_id"), "rating", "prediction").first().r2
    assert r2 >= 0.3


@pytest.mark.parametrize("parts", [1, 4])
def test_ordered_row_ids_number_rows_exactly(spark, parts):
    from quillspark.ml.split import ordered_row_ids
    # Key 7 holds a third of the rows; two rows share key 3 but differ in their text.
    rows = [(k, f"r{k}") for k in range(30)] + [(7, "r7")] * 15 + [(3, "other")]
    df = spark.createDataFrame(rows, "k long, t string").repartition(parts)
    got = ordered_row_ids(df, ["k"]).collect()
    assert sorted(r.row_id for r in got) == list(range(1, len(rows) + 1))
    ordered = [(r.k, r.t) for r in sorted(got, key=lambda r: r.row_id)]
    assert ordered == sorted(rows)


def test_r2_is_null_for_equal_labels(spark):
    rows = spark.createDataFrame([(1234.56, float(k), 1) for k in range(7)], "y double, x double, n long")
    assert lin.r2_scores(rows, "y", {"m": F.col("x")}, "n") == (7, {"m": None})
    assert lin.r2_history(rows, ["x"], "y", {100: np.array([1.0, 0.0])}, "n") == [(100, None)]


def test_r2_of_nearly_equal_labels(spark):
    rows = spark.createDataFrame([(1e9 + k, 1e9 + k + 0.5) for k in range(10)], "y double, p double")
    assert lin.r2_scores(rows, "y", {"m": F.col("p")})[1]["m"] == pytest.approx(1 - 2.5 / 82.5)


@pytest.mark.parametrize("wide", [2, 13])
def test_rows_with_a_missing_value_are_left_out_whole(spark, wide):
    full = [tuple(float(i * j % 7) for j in range(wide + 1)) for i in range(30)]
    holes = [tuple(None if j == k else 1.0 for j in range(wide + 1)) for k in range(wide + 1)]
    names = [f"c{j}" for j in range(wide + 1)]
    schema = ", ".join(f"{n} double" for n in names)
    m = [lin.moments(spark.createDataFrame(rows, schema), names[:-1], names[-1]) for rows in (full, full + holes)]
    assert np.allclose(m[0].G, m[1].G) and np.allclose(m[0].c, m[1].c) and m[0].n == m[1].n == 30


def test_vectors_of_mixed_sizes_fail_the_fit(spark):
    from pyspark.ml.linalg import Vectors
    rows = spark.createDataFrame([(Vectors.dense([1.0, 2.0]), 1.0), (Vectors.dense([1.0]), 1.0)], ["features", "label"])
    with pytest.raises(ValueError, match="1 to 2 values"):
        GDRegressor().fit(rows)


def test_lengths_of_missing_text_with_ansi_mode_off(spark):
    from quillspark.functions.text import distinct_term_count, token_count
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        row = spark.createDataFrame([(None,)], "t array<string>").select(token_count("t"), distinct_term_count("t")).first()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert tuple(row) == (0, 0)
