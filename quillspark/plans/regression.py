"""Linear-model jobs: policy charges, applicant scoring, labelled vectors and embeddings.

Every job takes ``(spark, data_dir)``.  Policy rows sharing ``policy_id`` are copies, so the
charges jobs work on distinct policies weighted by their number of copies; sums, means
and the validation split are the same as over the original rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.functions.hashing import md5_prefix_key
from quillspark.ml import linear as lin
from quillspark.ml.features import assemble, features_and_label
from quillspark.ml.estimator import ArrayToVector, GDRegressionModel, GDRegressor
from quillspark.ml.scaling import fit_ranges, min_max_scale, scaled
from quillspark.ml.split import expand_split, ordered_split
from quillspark.ml.store import (
    LinearModelSpec,
    load_model_csv,
    load_model_row,
    load_ranges,
    save_model_csv,
    save_ranges,
)
from quillspark.operators import relational as rel
from quillspark.operators import text as tx
from quillspark.session import new_work_dir, read_table
from quillspark.storage import stored
from quillspark.sources.files import read_numeric_csv, write_csv, write_predictions

FEATURES = ["age", "sex", "bmi", "children", "smoker"]
SCALED = ["age", "bmi"]
LABEL = "charges"
LEARNING_RATE = 0.1
EPOCHS = 1000
LOG_EVERY = 100
VAL_SIZE = 0.2
SHUFFLE_SEED = 42
CHARGES_MODEL = "charges-gd-v1"
UNSCALED_MODEL = "charges-unscaled"
POINTS_MODEL = "points-gd-v1"
POINT_DIM = 3
EMBEDDING_DIM = 64


def _coef_rows(spark, weights, bias, names=None, value="coefficient"):
    """Coefficients as rows ``(pos, [name,] value)``, the intercept last."""
    vals = [float(w) for w in weights] + [float(bias)]
    if names is None:
        return spark.createDataFrame(list(enumerate(vals)), f"pos int, {value} double")
    labels = list(names) + ["bias"]
    return spark.createDataFrame([(i, labels[i], v) for i, v in enumerate(vals)],
                                 f"pos int, name string, {value} double")


# ---------------------------------------------------------------------------------------
# Policies: preparation and the training job


def complete_policies(df: DataFrame) -> DataFrame:
    """Rows with every feature and the label present (entry errors and repeats stay)."""
    cond = F.lit(True)
    for c in FEATURES + [LABEL]:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def policy_split(policies: DataFrame) -> DataFrame:
    """Distinct policies with ``n_val``/``n_train`` copies: the first fifth by policy_id
    validates."""
    return ordered_split(policies, ["policy_id"], VAL_SIZE, carry=FEATURES + [LABEL])


def _scaled_inputs(ranges):
    return [scaled(c, *ranges[c]) if c in ranges else F.col(c).cast("double") for c in FEATURES]


def train_charges(policies: DataFrame, lr: float = LEARNING_RATE, epochs: int = EPOCHS,
                  every: int = LOG_EVERY):
    """Split, scale on training ranges, descend from zeros, score validation R² history.

    Returns ``(fit, ranges, history)``; one scan for the training moments and one
    aggregate for all validation scores.
    """
    split = policy_split(complete_policies(policies))
    train = split.where(F.col("n_train") > 0)
    val = split.where(F.col("n_val") > 0)
    ranges = fit_ranges(train, SCALED)
    xs = _scaled_inputs(ranges)
    fit = lin.descend(lin.moments(train, xs, LABEL, weight="n_train"), lr, epochs, every=every)
    history = lin.r2_history(val, xs, LABEL, fit.snapshots, weight="n_val")
    return fit, ranges, history


def history_lines(history) -> list[str]:
    """Validation log lines, ``Epoch <epoch>: R2 score <r2 with 6 decimals>``."""
    return [f"Epoch {e}: R2 score {'nan' if r is None else f'{r:.6f}'}" for e, r in history]


def save_training(spark: SparkSession, fit, ranges, history, folder: str) -> None:
    """Weights and bias as two one-line CSV files, the ranges beside them, and the log."""
    save_model_csv(spark, fit.weights.tolist(), fit.bias, folder)
    save_ranges(spark, ranges, folder)
    spark.createDataFrame([(line,) for line in history_lines(history)], "value string") \
        .coalesce(1).write.text(f"{folder}/validation_log")


def train_entry(spark: SparkSession, csv_path: str, model_dir: str):
    """Train entry point: read the labelled numeric file (header skipped, every column a
    double, malformed values fail the job), train, and save the model files."""
    policies = read_numeric_csv(spark, csv_path, ["policy_id"] + FEATURES + [LABEL])
    policies = policies.withColumn("policy_id", F.col("policy_id").cast("long"))
    fit, ranges, history = train_charges(policies)
    save_training(spark, fit, ranges, history, model_dir)
    return fit, ranges, history


def insurance_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the policies as a numeric file, train the charges model from it and save it;
    returns its weights and bias as six rows."""
    root = new_work_dir(spark, "charges-model")
    write_csv(read_table(spark, data_dir, "insurance").select("policy_id", *FEATURES, LABEL), f"{root}/policies")
    fit, _, _ = train_entry(spark, f"{root}/policies", f"{root}/model")
    return _coef_rows(spark, fit.weights, fit.bias, FEATURES, "value")


def charges_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the charges model from a policy file, then score a quote file with the saved
    model; returns the predictions as written."""
    root = new_work_dir(spark, "charges-refresh")
    write_csv(read_table(spark, data_dir, "insurance").select("policy_id", *FEATURES, LABEL), f"{root}/policies")
    write_csv(read_table(spark, data_dir, "quotes").select("quote_id", *FEATURES), f"{root}/quotes")
    train_entry(spark, f"{root}/policies", f"{root}/model")
    weights, bias = load_model_csv(spark, f"{root}/model", len(FEATURES))
    ranges = load_ranges(spark, f"{root}/model")
    low, high = ([ranges.get(f, (None, None))[k] for f in FEATURES] for k in (0, 1))
    quotes = read_numeric_csv(spark, f"{root}/quotes", ["quote_id", *FEATURES])
    preds = score_quotes(quotes.withColumn("quote_id", F.col("quote_id").cast("long")),
                         LinearModelSpec(FEATURES, weights, bias, low, high))
    return _write_and_reread(spark, preds, "quote-predictions")


def insurance_validation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation R² after every 100 descent updates of the charges training."""
    _, _, history = train_charges(read_table(spark, data_dir, "insurance"))
    spark.createDataFrame([(line,) for line in history_lines(history)], "value string") \
        .coalesce(1).write.text(new_work_dir(spark, "validation-log"))
    return spark.createDataFrame([(int(e), r) for e, r in history], "epoch int, r2 double")


def charges_least_squares_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact least-squares charges model on the same split and scaling as training."""
    split = policy_split(complete_policies(read_table(spark, data_dir, "insurance")))
    train = split.where(F.col("n_train") > 0)
    xs = _scaled_inputs(fit_ranges(train, SCALED))
    fit = lin.least_squares(lin.moments(train, xs, LABEL, weight="n_train"))
    return _coef_rows(spark, fit.weights, fit.bias, FEATURES, "value")


def insurance_column_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum and maximum of age and bmi over all policies."""
    return rel.column_ranges(read_table(spark, data_dir, "insurance"), SCALED)


def insurance_min_max_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policies with age and bmi rescaled to [0, 1] over the whole table."""
    df = read_table(spark, data_dir, "insurance").select("policy_id", *FEATURES, LABEL)
    return min_max_scale(df, SCALED)


def insurance_ordered_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every policy row labelled validation (first fifth by policy_id) or train."""
    split = ordered_split(read_table(spark, data_dir, "insurance"), ["policy_id"], VAL_SIZE)
    return expand_split(split, ["policy_id"])


def insurance_shuffled_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact-size split after a seeded shuffle: ordered by ``md5`` of seed and policy_id."""
    df = read_table(spark, data_dir, "insurance").select("policy_id")
    df = df.withColumn("h", md5_prefix_key(SHUFFLE_SEED, "policy_id"))
    return expand_split(ordered_split(df, ["h", "policy_id"], VAL_SIZE), ["policy_id", "h"])


def insurance_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features ``[age, sex, bmi, children, smoker]`` and the charges label per row."""
    df = read_table(spark, data_dir, "insurance")
    return features_and_label(df, label=LABEL, key=["policy_id"], features=FEATURES)


# ---------------------------------------------------------------------------------------
# Stored charges models


def _models(spark, data_dir):
    return read_table(spark, data_dir, "linear_models")


def _write_and_reread(spark: SparkSession, preds: DataFrame, label: str) -> DataFrame:
    path = new_work_dir(spark, label)
    write_predictions(preds, path)
    return spark.read.schema("quote_id long, prediction double").option("header", True) \
        .option("mode", "FAILFAST").csv(path)


def score_quotes(quotes: DataFrame, spec: LinearModelSpec, ranges=None) -> DataFrame:
    """``(quote_id, prediction)`` for every quote."""
    return quotes.select("quote_id", spec.predict(ranges).alias("prediction"))


def insurance_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply entry point: score quotes with the stored model and its own training ranges,
    write one keyed CSV row per quote, and return what was written."""
    spec = load_model_row(_models(spark, data_dir), CHARGES_MODEL)
    preds = score_quotes(read_table(spark, data_dir, "quotes"), spec)
    return _write_and_reread(spark, preds, "quote-predictions")


def insurance_apply_input_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score quotes refitting age and bmi scaling on the scored rows themselves."""
    spec = load_model_row(_models(spark, data_dir), CHARGES_MODEL)
    quotes = read_table(spark, data_dir, "quotes")
    ranges = {i: (quotes.agg(F.min(spec.feature_names[i])).scalar(),
                  quotes.agg(F.max(spec.feature_names[i])).scalar())
              for i in spec.scaled_positions()}
    return _write_and_reread(spark, score_quotes(quotes, spec, ranges), "quote-predictions")


def quotes_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score quotes with the unscaled stored model on raw features."""
    spec = load_model_row(_models(spark, data_dir), UNSCALED_MODEL)
    return score_quotes(read_table(spark, data_dir, "quotes"), spec)


def model_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored model as weights and bias CSV files, read them back and score."""
    spec = load_model_row(_models(spark, data_dir), CHARGES_MODEL)
    folder = new_work_dir(spark, "model-csv")
    save_model_csv(spark, spec.weights, spec.bias, folder)
    weights, bias = load_model_csv(spark, folder, len(spec.weights))
    reloaded = LinearModelSpec(spec.feature_names, weights, bias, spec.scale_min, spec.scale_max)
    return score_quotes(read_table(spark, data_dir, "quotes"), reloaded)


def insurance_r2_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """R² of the unscaled stored model over every complete policy row."""
    spec = load_model_row(_models(spark, data_dir), UNSCALED_MODEL)
    rows = complete_policies(read_table(spark, data_dir, "insurance"))
    return lin.r2_score(rows.withColumn("_yhat", spec.predict()), LABEL, "_yhat")


def insurance_validate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """R² of the stored charges model on the held-out first fifth of the policies."""
    spec = load_model_row(_models(spark, data_dir), CHARGES_MODEL)
    val = policy_split(complete_policies(read_table(spark, data_dir, "insurance"))) \
        .where(F.col("n_val") > 0)
    n_rows, r2 = lin.r2_scores(val, LABEL, {CHARGES_MODEL: spec.predict()}, "n_val")
    return spark.createDataFrame([(n_rows, r2[CHARGES_MODEL])], "n_rows long, r2 double")


def charges_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """R² of every stored charges model on the same held-out first fifth of the policies.

    Each model scores with its own stored ranges (raw features where it has none).  The
    model table is a small catalogue of coefficient rows; all models are scored in one
    aggregate over the validation rows, one R² expression per model.
    """
    models = _models(spark, data_dir).where(F.col("label") == LABEL)
    ids = sorted(r.model_id for r in models.select("model_id").collect())
    specs = {m: load_model_row(models, m) for m in ids}
    val = policy_split(complete_policies(read_table(spark, data_dir, "insurance"))) \
        .where(F.col("n_val") > 0)
    n_rows, r2 = lin.r2_scores(val, LABEL, {m: spec.predict() for m, spec in specs.items()}, "n_val")
    return spark.createDataFrame([(m, n_rows, r2[m]) for m in ids], "model_id string, n_rows long, r2 double")


def approx_charge_quantiles(spark: SparkSession, data_dir: str,
                            probs=(0.1, 0.25, 0.5, 0.75, 0.9)) -> DataFrame:
    """Charges quantiles from one mergeable sketch (rank error at most n / 10,000)."""
    ins = read_table(spark, data_dir, "insurance").where(F.col(LABEL).isNotNull())
    q = ins.agg(F.percentile_approx(LABEL, list(probs), 10_000).alias("v"))
    zipped = q.select(F.explode(F.arrays_zip(
        F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("v").alias("value"))))
    return zipped.select(F.col("col.p").alias("p"), F.col("col.value").alias("value"))


# ---------------------------------------------------------------------------------------
# Labelled vectors


def _points(spark, data_dir):
    return read_table(spark, data_dir, "points")


def valid_points(points: DataFrame) -> DataFrame:
    """Points with a label and exactly three non-NULL feature values."""
    return points.where(lin.valid_array("features", POINT_DIM) & F.col("targets").isNotNull())


def points_assembled_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features and label of every valid point in one vector, as the regressor reads them."""
    points = vectorizer().transform(_points(spark, data_dir))
    joined, _ = assemble(points, ["fvec", "targets"], "res")
    return joined.where("res IS NOT NULL AND targets IS NOT NULL").select("point_id", "res")


def points_mse_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-squared-error gradient of the stored points model over all valid points."""
    spec = load_model_row(_models(spark, data_dir), POINTS_MODEL)
    g = lin.gradient(valid_points(_points(spark, data_dir)),
                     lin.array_features("features", POINT_DIM), "targets", spec.weights, spec.bias)
    return _coef_rows(spark, g[:-1], g[-1], value="gradient")


def points_gradient_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """One descent update from zero coefficients at rate 0.1."""
    fit = lin.gradient_step(valid_points(_points(spark, data_dir)),
                            lin.array_features("features", POINT_DIM), "targets",
                            [0.0] * POINT_DIM, 0.0, LEARNING_RATE)
    return _coef_rows(spark, fit.weights, fit.bias)


def points_fit_linear(spark: SparkSession, data_dir: str, iters: int = 20) -> DataFrame:
    """Twenty full-batch descent updates from zeros at rate 0.1."""
    m = lin.moments(valid_points(_points(spark, data_dir)),
                    lin.array_features("features", POINT_DIM), "targets")
    fit = lin.descend(m, LEARNING_RATE, iters)
    return _coef_rows(spark, fit.weights, fit.bias)


def regressor() -> GDRegressor:
    """The estimator as the points jobs configure it."""
    return GDRegressor(featuresCol="fvec", labelCol="targets", predictionCol="preds",
                       stepSize=LEARNING_RATE, maxIter=EPOCHS, seed=42)


def vectorizer() -> ArrayToVector:
    """Array features to vectors; NULL unless exactly three non-NULL values."""
    return ArrayToVector(inputCol="features", outputCol="fvec", size=POINT_DIM)


def gd_regressor_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the descent estimator on the points; returns weights then intercept."""
    model = regressor().fit(vectorizer().transform(_points(spark, data_dir)))
    return _coef_rows(spark, model.weights, model.intercept)


def _stored_points_model(spark, data_dir) -> GDRegressionModel:
    spec = load_model_row(_models(spark, data_dir), POINTS_MODEL)
    return GDRegressionModel(spec.weights, spec.bias).setFeaturesCol("features") \
        .setPredictionCol("preds")


def gd_model_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append ``preds`` from the stored points model, keeping every input column."""
    return _stored_points_model(spark, data_dir).transform(_points(spark, data_dir))


def gd_model_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the stored points model, load it by path in a fresh session and score."""
    path = new_work_dir(spark, "gd-model")
    _stored_points_model(spark, data_dir).save(path)
    fresh = spark.newSession()
    loaded = GDRegressionModel.read().session(fresh).load(path)
    return loaded.transform(read_table(fresh, data_dir, "points")).select("point_id", "preds")


def stage_chain_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save/load an unfitted and a fitted pipeline with the estimator, score with the last."""
    root = new_work_dir(spark, "gd-pipeline")
    points = vectorizer().transform(_points(spark, data_dir))
    Pipeline(stages=[regressor()]).save(root + "/unfitted")
    fitted = Pipeline.load(root + "/unfitted").fit(points.where("fvec IS NOT NULL AND targets IS NOT NULL"))
    fitted.save(root + "/fitted")
    return PipelineModel.load(root + "/fitted").transform(points).select("point_id", "preds")


def embedding_gd_fit(spark: SparkSession, data_dir: str, iters: int = 20) -> DataFrame:
    """Twenty descent updates on 64-value embeddings; the moments come from per-partition
    matrix products summed by Spark (65 x 65 numbers reach the driver)."""
    emb = read_table(spark, data_dir, "embeddings")
    arr = F.col("embedding").cast("array<double>")
    rows = emb.where(lin.valid_array(arr, EMBEDDING_DIM) & F.col("label").isNotNull()) \
        .select(arr.alias("x"), F.col("label").cast("double").alias("y"))
    m = lin.moments(rows, lin.array_features("x", EMBEDDING_DIM), "y")
    fit = lin.descend(m, LEARNING_RATE, iters)
    return _coef_rows(spark, fit.weights, fit.bias)


# ---------------------------------------------------------------------------------------
# Star rating from review TF-IDF


def review_rating_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ratings of the held-out first fifth of rated reviews (by review_id) from
    their TF-IDF over the top 100 terms, with the least-squares model of the rest."""
    from quillspark.plans.reviews import VOCAB_SIZE, current_reviews

    docs = current_reviews(spark, data_dir, cols=("review_id", "rating", "review"))
    rated = stored(docs.where(F.col("rating").isNotNull()).select("review_id"), "rated")
    split = ordered_split(rated, ["review_id"], VAL_SIZE).drop("cnt")
    # A review's rating, side and words stay in one row from here on, so wide rows are never shuffled.
    tok = tx.tokenized(docs.join(split, "review_id", "left"), "review_id", "review", keep=("rating", "n_val", "n_train"))
    # Both the vocabulary and the scores come from these counts: texts are tokenised once.
    counted = stored(tx.with_counted_terms(tok), "term-counts")
    vocab = tx.fetch_vocabulary(tx.term_counts(counted, "review_id"), VOCAB_SIZE)
    scores = tx.score_with_vocabulary(counted.where(F.col("n_val").isNotNull()), vocab, tx.corpus_size(counted))
    terms = [w for w, _ in vocab]
    cols = [f"t_{t}" for t in terms]
    # Fitting and scoring both read the feature table.
    data = stored(tx.pivot_terms(scores, "review_id", terms), "features")
    fit = lin.least_squares(lin.moments(data.where(F.col("n_train") > 0), cols, "rating",
                                        weight="n_train"))
    val = data.where(F.col("n_val") > 0)
    return val.select("review_id", lin.dot(cols, fit.weights, fit.bias).alias("prediction"))




# ---------------------------------------------------------------------------------------
# Expected results of the jobs above, as SQL for DuckDB.

_COMPLETE = ("age IS NOT NULL AND sex IS NOT NULL AND bmi IS NOT NULL AND children IS NOT NULL"
             " AND smoker IS NOT NULL AND charges IS NOT NULL")

_SPLIT = f"""
rows AS (SELECT *, row_number() OVER (ORDER BY policy_id) AS rn,
                floor(0.2 * count(*) OVER ()) AS k
         FROM insurance WHERE {_COMPLETE}),
train AS (SELECT * FROM rows WHERE rn > k),
val AS (SELECT * FROM rows WHERE rn <= k),
rng AS (SELECT min(age) AS a0, max(age) AS a1, min(bmi) AS b0, max(bmi) AS b1 FROM train),
scaled AS (
  SELECT CASE WHEN a1 = a0 THEN 0.0 ELSE (age - a0) / (a1 - a0) END AS x1, sex AS x2,
         CASE WHEN b1 = b0 THEN 0.0 ELSE (bmi - b0) / (b1 - b0) END AS x3, children AS x4,
         smoker AS x5, charges AS y, rn <= k AS is_val
  FROM rows, rng)"""


def _descent_sql(source: str, dim: int, lr: float, iters: int) -> str:
    """Recursive CTE ``gd(it, w1..wd, b)``: full-batch descent over ``source(x1..xd, y)``."""
    ws = [f"w{i}" for i in range(1, dim + 1)]
    pred = " + ".join(f"w{i} * x{i}" for i in range(1, dim + 1)) + " + b"
    zero = ", ".join(["0.0::DOUBLE"] * (dim + 1))
    upd = ", ".join([f"w{i} - {lr} * avg(2 * x{i} * ({pred} - y))" for i in range(1, dim + 1)]
                    + [f"b - {lr} * avg(2 * ({pred} - y))"])
    cols = ", ".join(ws + ["b"])
    return (f"gd(it, {cols}) AS (SELECT 0, {zero} UNION ALL "
            f"SELECT it + 1, {upd} FROM gd, {source} WHERE it < {iters} GROUP BY it, {cols})")


INSURANCE_COLUMN_RANGES_SQL = """
SELECT min(age) AS age_min, max(age) AS age_max, min(bmi) AS bmi_min, max(bmi) AS bmi_max
FROM insurance"""

INSURANCE_MIN_MAX_SCALED_SQL = """
WITH r AS (SELECT min(age) AS a0, max(age) AS a1, min(bmi) AS b0, max(bmi) AS b1 FROM insurance)
SELECT policy_id, CASE WHEN a1 = a0 THEN 0.0 ELSE (age - a0) / (a1 - a0) END AS age, sex,
       CASE WHEN b1 = b0 THEN 0.0 ELSE (bmi - b0) / (b1 - b0) END AS bmi, children, smoker, charges
FROM insurance, r"""

INSURANCE_ORDERED_SPLIT_SQL = """
SELECT policy_id, CASE WHEN row_number() OVER (ORDER BY policy_id)
                            <= floor(0.2 * count(*) OVER ()) THEN 'validation' ELSE 'train' END AS split
FROM insurance"""

INSURANCE_SHUFFLED_SPLIT_SQL = """
WITH h AS (SELECT policy_id,
    CAST(('0x' || substr(md5('42:' || CAST(policy_id AS VARCHAR)), 1, 8)) AS BIGINT) AS h FROM insurance)
SELECT policy_id, h, CASE WHEN row_number() OVER (ORDER BY h, policy_id)
                               <= floor(0.2 * count(*) OVER ()) THEN 'validation' ELSE 'train' END AS split
FROM h"""

INSURANCE_TRAIN_SQL = f"""
WITH RECURSIVE {_SPLIT},
fit AS (SELECT * FROM scaled WHERE NOT is_val),
{_descent_sql("fit", 5, 0.1, 1000)},
last AS (SELECT * FROM gd WHERE it = 1000)
SELECT * FROM (
  SELECT 0 AS pos, 'age' AS name, w1 AS value FROM last UNION ALL
  SELECT 1, 'sex', w2 FROM last UNION ALL SELECT 2, 'bmi', w3 FROM last UNION ALL
  SELECT 3, 'children', w4 FROM last UNION ALL SELECT 4, 'smoker', w5 FROM last UNION ALL
  SELECT 5, 'bias', b FROM last)"""

INSURANCE_VALIDATION_HISTORY_SQL = f"""
WITH RECURSIVE {_SPLIT},
fit AS (SELECT * FROM scaled WHERE NOT is_val),
{_descent_sql("fit", 5, 0.1, 1000)},
v AS (SELECT * FROM scaled WHERE is_val),
vbar AS (SELECT avg(y) AS ybar FROM v)
SELECT CAST(it AS INTEGER) AS epoch,
       CASE WHEN sum((y - ybar) * (y - ybar)) > 0 THEN
         1 - sum(power(y - (w1 * x1 + w2 * x2 + w3 * x3 + w4 * x4 + w5 * x5 + b), 2))
             / sum((y - ybar) * (y - ybar)) END AS r2
FROM gd, v, vbar WHERE it > 0 AND it % 100 = 0 GROUP BY it"""

_MODEL = "(SELECT * FROM linear_models WHERE model_id = '{m}')"

_STORED_SCALED_PRED = f"""
  m.weights[1] * (age - m.scale_min[1]) / (m.scale_max[1] - m.scale_min[1]) + m.weights[2] * sex
  + m.weights[3] * (bmi - m.scale_min[3]) / (m.scale_max[3] - m.scale_min[3])
  + m.weights[4] * children + m.weights[5] * smoker + m.bias"""

INSURANCE_APPLY_SQL = f"""
SELECT quote_id, {_STORED_SCALED_PRED} AS prediction
FROM quotes, {_MODEL.format(m='charges-gd-v1')} m"""

MODEL_CSV_ROUNDTRIP_SQL = INSURANCE_APPLY_SQL

INSURANCE_APPLY_INPUT_SCALED_SQL = f"""
WITH r AS (SELECT min(age) AS a0, max(age) AS a1, min(bmi) AS b0, max(bmi) AS b1 FROM quotes)
SELECT quote_id,
  m.weights[1] * CASE WHEN a1 = a0 THEN 0.0 ELSE (age - a0) / (a1 - a0) END + m.weights[2] * sex
  + m.weights[3] * CASE WHEN b1 = b0 THEN 0.0 ELSE (bmi - b0) / (b1 - b0) END
  + m.weights[4] * children + m.weights[5] * smoker + m.bias AS prediction
FROM quotes, r, {_MODEL.format(m='charges-gd-v1')} m"""

_RAW_PRED = """m.weights[1] * age + m.weights[2] * sex + m.weights[3] * bmi
  + m.weights[4] * children + m.weights[5] * smoker + m.bias"""

QUOTES_PREDICT_SQL = f"""
SELECT quote_id, {_RAW_PRED} AS prediction FROM quotes, {_MODEL.format(m='charges-unscaled')} m"""

INSURANCE_R2_SCORE_SQL = f"""
WITH p AS (SELECT charges AS y, {_RAW_PRED} AS yhat
           FROM insurance, {_MODEL.format(m='charges-unscaled')} m WHERE {_COMPLETE})
SELECT count(*) AS n_rows, CASE WHEN var_pop(y) > 0 THEN 1 - avg((y - yhat) * (y - yhat)) / var_pop(y) END AS r2
FROM p"""

INSURANCE_VALIDATE_MODEL_SQL = f"""
WITH rows AS (SELECT *, row_number() OVER (ORDER BY policy_id) AS rn,
                     floor(0.2 * count(*) OVER ()) AS k FROM insurance WHERE {_COMPLETE}),
p AS (SELECT charges AS y, {_STORED_SCALED_PRED} AS yhat
      FROM rows, {_MODEL.format(m='charges-gd-v1')} m WHERE rn <= k)
SELECT count(*) AS n_rows, CASE WHEN var_pop(y) > 0 THEN 1 - avg((y - yhat) * (y - yhat)) / var_pop(y) END AS r2
FROM p"""

_POINTS = """pts AS (SELECT features[1] AS x1, features[2] AS x2, features[3] AS x3, targets AS y
  FROM points WHERE targets IS NOT NULL AND len(features) = 3
  AND features[1] IS NOT NULL AND features[2] IS NOT NULL AND features[3] IS NOT NULL)"""

POINTS_MSE_GRADIENT_SQL = f"""
WITH {_POINTS}, m AS {_MODEL.format(m='points-gd-v1')},
e AS (SELECT x1, x2, x3, m.weights[1] * x1 + m.weights[2] * x2 + m.weights[3] * x3 + m.bias - y AS err
      FROM pts, m)
SELECT 0 AS pos, avg(2 * x1 * err) AS gradient FROM e UNION ALL
SELECT 1, avg(2 * x2 * err) FROM e UNION ALL SELECT 2, avg(2 * x3 * err) FROM e UNION ALL
SELECT 3, avg(2 * err) FROM e"""

_COEF4 = """SELECT 0 AS pos, w1 AS coefficient FROM last UNION ALL SELECT 1, w2 FROM last
UNION ALL SELECT 2, w3 FROM last UNION ALL SELECT 3, b FROM last"""

POINTS_GRADIENT_STEP_SQL = f"""
WITH RECURSIVE {_POINTS}, {_descent_sql("pts", 3, 0.1, 1)}, last AS (SELECT * FROM gd WHERE it = 1)
{_COEF4}"""

POINTS_FIT_LINEAR_SQL = f"""
WITH RECURSIVE {_POINTS}, {_descent_sql("pts", 3, 0.1, 20)}, last AS (SELECT * FROM gd WHERE it = 20)
{_COEF4}"""

GD_MODEL_TRANSFORM_SQL = f"""
SELECT point_id, features, targets,
  CASE WHEN len(features) = 3 AND features[1] IS NOT NULL AND features[2] IS NOT NULL
       AND features[3] IS NOT NULL
  THEN m.weights[1] * features[1] + m.weights[2] * features[2] + m.weights[3] * features[3] + m.bias
  END AS preds
FROM points, {_MODEL.format(m='points-gd-v1')} m"""

GD_MODEL_PERSISTENCE_SQL = f"SELECT point_id, preds FROM ({GD_MODEL_TRANSFORM_SQL})"

INSURANCE_FEATURE_VECTORS_SQL = """
SELECT policy_id, [age, sex, bmi, children, smoker] AS features, charges AS label FROM insurance"""


def _embedding_sql(iters: int = 20) -> str:
    d = EMBEDDING_DIM
    xs = ", ".join(f"CAST(embedding[{i}] AS DOUBLE) AS x{i}" for i in range(1, d + 1))
    nonnull = " AND ".join(f"embedding[{i}] IS NOT NULL" for i in range(1, d + 1))
    src = (f"emb AS (SELECT {xs}, CAST(label AS DOUBLE) AS y FROM embeddings "
           f"WHERE label IS NOT NULL AND len(embedding) = {d} AND {nonnull})")
    coef = " UNION ALL ".join(f"SELECT {i - 1} AS pos, w{i} AS coefficient FROM last"
                              for i in range(1, d + 1))
    return (f"WITH RECURSIVE {src}, {_descent_sql('emb', d, 0.1, iters)}, "
            f"last AS (SELECT * FROM gd WHERE it = {iters}) "
            f"SELECT * FROM ({coef} UNION ALL SELECT {d}, b FROM last)")


# Built by a rule: one column per embedding dimension.
EMBEDDING_GD_FIT_SQL = _embedding_sql()


def apply_entry(spark: SparkSession, quotes_path: str, models_path: str, model_id: str,
                out_path: str) -> None:
    """Apply entry point: score a Parquet table of quotes with one stored model (scaled by
    the model's own training ranges) and write ``quote_id,prediction`` CSV with a header."""
    spec = load_model_row(spark.read.parquet(models_path), model_id)
    write_predictions(score_quotes(spark.read.parquet(quotes_path), spec), out_path)


def main(argv=None) -> None:
    """``python -m quillspark.plans.regression train|apply ...``"""
    import argparse

    from quillspark.session import default_session

    parser = argparse.ArgumentParser(prog="quillspark.plans.regression")
    sub = parser.add_subparsers(dest="command", required=True)
    train = sub.add_parser("train", help="train the charges model from a labelled CSV file")
    train.add_argument("--input", required=True)
    train.add_argument("--model-dir", required=True)
    apply = sub.add_parser("apply", help="score quotes with a stored model")
    apply.add_argument("--quotes", required=True)
    apply.add_argument("--models", required=True)
    apply.add_argument("--model-id", default=CHARGES_MODEL)
    apply.add_argument("--out", required=True)
    args = parser.parse_args(argv)
    spark = default_session("quillspark-regression")
    if args.command == "train":
        fit, _, history = train_entry(spark, args.input, args.model_dir)
        for line in history_lines(history):
            print(line)
    else:
        apply_entry(spark, args.quotes, args.models, args.model_id, args.out)


if __name__ == "__main__":
    main()

CHARGES_MODEL_COMPARISON_SQL = f"""
WITH rows AS (SELECT *, row_number() OVER (ORDER BY policy_id) AS rn,
                     floor(0.2 * count(*) OVER ()) AS k FROM insurance WHERE {_COMPLETE}),
v AS (SELECT * FROM rows WHERE rn <= k),
m AS (SELECT * FROM linear_models WHERE label = 'charges'),
p AS (
  SELECT m.model_id, v.charges AS y,
    m.weights[1] * CASE WHEN m.scale_min[1] IS NULL THEN v.age
                        ELSE (v.age - m.scale_min[1]) / (m.scale_max[1] - m.scale_min[1]) END
    + m.weights[2] * v.sex
    + m.weights[3] * CASE WHEN m.scale_min[3] IS NULL THEN v.bmi
                          ELSE (v.bmi - m.scale_min[3]) / (m.scale_max[3] - m.scale_min[3]) END
    + m.weights[4] * v.children + m.weights[5] * v.smoker + m.bias AS yhat
  FROM v, m)
SELECT model_id, count(*) AS n_rows,
       CASE WHEN var_pop(y) > 0 THEN 1 - avg((y - yhat) * (y - yhat)) / var_pop(y) END AS r2
FROM p GROUP BY model_id"""

CHARGES_MODEL_REFRESH_SQL = f"""
WITH RECURSIVE {_SPLIT},
fit AS (SELECT * FROM scaled WHERE NOT is_val),
{_descent_sql("fit", 5, 0.1, 1000)},
last AS (SELECT * FROM gd WHERE it = 1000)
SELECT quote_id, w1 * CASE WHEN a1 = a0 THEN 0.0 ELSE (age - a0) / (a1 - a0) END + w2 * sex
       + w3 * CASE WHEN b1 = b0 THEN 0.0 ELSE (bmi - b0) / (b1 - b0) END + w4 * children + w5 * smoker + b AS prediction
FROM quotes, rng, last"""

POINTS_ASSEMBLED_VECTORS_SQL = """
SELECT point_id, list_append(features, targets) AS res FROM points
WHERE targets IS NOT NULL AND len(features) = 3 AND len(list_filter(features, lambda x: x IS NOT NULL)) = 3"""
