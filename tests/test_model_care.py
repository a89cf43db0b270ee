"""Drift, cross-validation and the model in force, against SQL and row-by-row computation."""

import datetime
import hashlib

import duckdb
import numpy as np
import pytest

from quillspark.ml.robust import least_absolute
from quillspark.ml.store import load_ranges
from quillspark.operators import relational
from quillspark.plans import model_care as care
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", [("quote_feature_drift", care.QUOTE_FEATURE_DRIFT_SQL),
                                      ("quotes_model_in_force", care.QUOTES_MODEL_IN_FORCE_SQL),
                                      ("quote_price_ranges", care.QUOTE_PRICE_RANGES_SQL)])
def test_matches_expected_sql(spark, data_root, folder, name, sql):
    data_dir = f"{data_root}/{folder}"
    assert_matches_sql(getattr(care, name)(spark, data_dir), sql, data_dir, rel=1e-9, abs_=1e-9)


def test_drift_of_equal_and_missing_sides(spark):
    old = spark.createDataFrame([(1.0, None), (2.0, None)], "a double, b double")
    new = spark.createDataFrame([("x", 1.0, 5.0), ("x", 2.0, None), ("y", None, None), ("z", 9.0, 1.0)], "m string, a double, b double")
    got = {(r.month, r.feature): tuple(r)[2:] for r in care.feature_drift(new, old, ["a", "b"], care.F.col("m")).collect()}
    assert got == {("x", "a"): (2, 0, 0, 0.0), ("x", "b"): (2, 1, 0, None), ("y", "a"): (1, 1, 0, None),
                   ("y", "b"): (1, 1, 0, None), ("z", "a"): (1, 0, 1, 1.0), ("z", "b"): (1, 0, 0, None)}


def test_running_count_over_many_ranges(spark):
    rng = np.random.default_rng(1)
    rows = {(k, float(v)): int(n) for k, v, n in zip(rng.integers(0, 2, 3000).tolist(), rng.normal(size=3000), rng.integers(0, 9, 3000))}
    table = spark.createDataFrame([(k, v, n) for (k, v), n in rows.items()], "k long, v double, n long")
    for r in relational.running_count(table, ["k"], "v", "n").collect():
        upto = sum(n for (k, v), n in rows.items() if k == r.k and v <= r.v)
        assert (r.below, r.upto) == (upto - r.n, upto)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cross_validation_matches_descent_over_rows(spark, data_root, monkeypatch, tmp_path, folder):
    monkeypatch.setattr(care, "new_work_dir", lambda spark, label: str(tmp_path / "out"))
    got = {r.step_size: r for r in care.charges_cross_validation(spark, f"{data_root}/{folder}").collect()}
    rows = duckdb.sql(f"""SELECT policy_id, age, sex, bmi, children, smoker, charges FROM '{data_root}/{folder}/insurance.parquet'
        WHERE age + sex + bmi + children + smoker + charges IS NOT NULL""").fetchnumpy()
    x = np.stack([np.asarray(rows[c], float) for c in care.FEATURES], axis=1)
    y = np.asarray(rows["charges"], float)
    fold = np.array([int(hashlib.md5(f"42:{k}".encode()).hexdigest()[:8], 16) % 5 for k in rows["policy_id"]])
    means = {}
    for step in care.STEP_SIZES:
        scores = []
        for k in range(5):
            train, test = fold != k, fold == k
            if not test.any() or not train.any() or y[test].min() == y[test].max():
                continue
            z = x.copy()
            for c in (0, 2):
                low, high = x[train, c].min(), x[train, c].max()
                z[:, c] = (x[:, c] - low) / (high - low) if high > low else 0.0
            w, b = np.zeros(5), 0.0
            for _ in range(1000):
                off = z[train] @ w + b - y[train]
                w, b = w - step * 2 * z[train].T @ off / train.sum(), b - step * 2 * off.mean()
            off = z[test] @ w + b - y[test]
            scores.append(1 - (off ** 2).sum() / ((y[test] - y[test].mean()) ** 2).sum())
        means[step] = np.mean(scores)
        assert got[step].mean_r2 == pytest.approx(means[step], rel=1e-7)
    assert [s for s, r in got.items() if r.best] == [max(means, key=lambda s: (means[s], -s))]
    ranges = load_ranges(spark, str(tmp_path / "out"))
    assert ranges["bmi"] == (x[:, 2].min(), x[:, 2].max())
    assert spark.read.csv(str(tmp_path / "out" / "folds"), header=True).count() == 3 * len(set(fold.tolist()))


def test_later_models_and_ties(spark):
    day = datetime.datetime(2025, 1, 31, 12)
    hour = datetime.timedelta(hours=1)
    models = [("a", day), ("b", day), ("c", day + hour), ("d", day + 800 * hour), ("e", day + 9000 * hour)]
    asked = [(1, day - hour), (2, day), (3, day + hour), (4, day + 799 * hour), (5, day + 800 * hour), (5, day + 801 * hour)]
    table = spark.createDataFrame(models, "model_id string, trained_at timestamp")
    requests = spark.createDataFrame(asked, "id long, at timestamp")
    got = sorted((r.id, r.model_id) for r in care.in_force(requests, "at", table).collect())
    assert got == [(1, None), (2, "b"), (3, "c"), (4, "c"), (5, "d"), (5, "d")]
    assert care.in_force(requests.limit(0), "at", table).count() == 0


def test_least_absolute_error_is_the_least_of_all_lines(spark):
    rng = np.random.default_rng(3)
    x, y, n = rng.normal(size=40), rng.normal(size=40), rng.integers(1, 4, 40)
    # A best line goes through two of the points.
    least = min((n * np.abs(y - y[i] - (y[j] - y[i]) / (x[j] - x[i]) * (x - x[i]))).sum() for i in range(40) for j in range(i))
    rows = spark.createDataFrame(list(zip(x.tolist(), y.tolist(), n.tolist())), "x double, y double, n long")
    fit = least_absolute(rows, ["x"], "y", "n")
    assert (n * np.abs(y - fit.weights[0] * x - fit.bias)).sum() <= 1.0001 * least


def test_wrong_entries_do_not_sway_the_median_fit(spark):
    # Made-up policies on a line; every tenth charge is entered with a digit too many.
    rows = [(float(k), (3.0 * k + 7) * (10 if k % 10 == 0 else 1), 1) for k in range(100)]
    fit = least_absolute(spark.createDataFrame(rows, "x double, y double, n long"), ["x"], "y", "n")
    assert fit.theta == pytest.approx([3, 7], abs=0.02)
    same = spark.createDataFrame([(1.0, 5.0, 2)], "x double, y double, n long")
    assert least_absolute(same, ["x"], "y", "n").theta.sum() == pytest.approx(5)


def test_margin_needs_enough_rows(spark):
    rows = spark.createDataFrame([(float(k), 1) for k in range(1, 10)], "e double, n long")
    assert care.error_margin(rows, care.F.col("e"), "n") == 9.0
    assert care.error_margin(rows.where("e < 9"), care.F.col("e"), "n") is None
    assert care.error_margin(rows.where("e = 4").withColumn("n", care.F.lit(10)), care.F.col("e"), "n") == 4.0
