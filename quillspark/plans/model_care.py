"""Looking after the charges model: is it still fit for today's applicants, which step size trains it
best, and which model priced a past quote?"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillspark.functions.dates import utc_date
from quillspark.functions.hashing import md5_prefix_key
from quillspark.ml import linear as lin
from quillspark.ml.robust import least_absolute
from quillspark.ml.scaling import fit_ranges, scaled
from quillspark.ml.store import load_model_row, save_model_csv, save_ranges
from quillspark.operators.relational import running_count
from quillspark.plans.regression import CHARGES_MODEL, FEATURES, LABEL, SCALED, SHUFFLE_SEED, complete_policies, policy_split
from quillspark.session import new_work_dir, read_table
from quillspark.storage import stored

STEP_SIZES = (0.001, 0.01, 0.1)
FOLDS = 5
UPDATES = 1000


def _month(ts) -> Column:
    return F.trunc(utc_date(ts), "month")


# ---------------------------------------------------------------------------------------
# Drift


def feature_drift(quotes: DataFrame, policies: DataFrame, features: list[str], month: Column) -> DataFrame:
    """How far the values of each feature in each month's quotes lie from those in ``policies``.

    ``distance`` is the greatest gap between the two cumulative distributions.  It only needs to be looked
    for at the month's own values and right below them.  Both sides are first reduced to distinct values
    with counts, and added up range by range, so no task ever sees a whole feature.
    """
    def long(df: DataFrame, *keys: Column) -> DataFrame:
        pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"))
                                    for f in features]))
        keep = [k.alias("month") for k in keys]
        names = [*(["month"] if keys else []), "feature", "value"]
        return df.select(*keep, pairs.alias("p")).select(*names[:-2], "p.*").groupBy(*names).agg(F.count("*").alias("n"))

    asked = stored(long(quotes, month), "quote-values")
    known = long(policies).where("value IS NOT NULL")
    # Values that only quotes have count 0 policies.
    values = known.unionByName(asked.where("value IS NOT NULL").select("feature", "value", F.lit(0).cast("long").alias("n")))
    reference = running_count(values.groupBy("feature", "value").agg(F.sum("n").alias("n")), ["feature"], "value", "n").select(
        "feature", "value", F.col("below").alias("r_below"), F.col("upto").alias("r_upto"), F.col("total").alias("r_total"))
    own = running_count(asked.where("value IS NOT NULL"), ["month", "feature"], "value", "n")
    gap = F.greatest(*[F.abs(F.col(f"r_{side}") / F.col("r_total") - F.col(side) / F.col("total")) for side in ("below", "upto")])
    outside = (F.col("r_upto") == 0) | (F.col("r_below") == F.col("r_total"))
    distance = own.join(reference, ["feature", "value"]).where("r_total > 0").groupBy("month", "feature").agg(
        F.max(gap).alias("distance"), F.sum(F.when(outside, F.col("n")).otherwise(0)).alias("n_outside"))
    counts = asked.groupBy("month", "feature").agg(
        F.sum("n").alias("n_quotes"), F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("n_missing"))
    return counts.join(distance, ["month", "feature"], "left").select(
        "month", "feature", "n_quotes", "n_missing", F.coalesce("n_outside", F.lit(0)).cast("long").alias("n_outside"), "distance")


def quote_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month by month, how far applicants have moved away from the policies the model learned from."""
    return feature_drift(read_table(spark, data_dir, "quotes"), read_table(spark, data_dir, "insurance"),
                         FEATURES, _month("requested_at"))


QUOTE_FEATURE_DRIFT_SQL = """
WITH q AS (
  SELECT CAST(date_trunc('month', requested_at) AS DATE) AS month,
         unnest(['age', 'sex', 'bmi', 'children', 'smoker']) AS feature,
         unnest([age, sex, bmi, children, smoker]) AS value
  FROM quotes),
r AS (
  SELECT unnest(['age', 'sex', 'bmi', 'children', 'smoker']) AS feature,
         unnest([age, sex, bmi, children, smoker]) AS value
  FROM insurance),
grid AS (
  SELECT m.month, p.feature, p.value,
         (SELECT count(*) FROM q WHERE q.month = m.month AND q.feature = p.feature AND q.value = p.value) AS nq,
         (SELECT count(*) FROM r WHERE r.feature = p.feature AND r.value = p.value) AS nr
  FROM (SELECT DISTINCT month FROM q) m,
       (SELECT feature, value FROM q WHERE value IS NOT NULL UNION SELECT feature, value FROM r WHERE value IS NOT NULL) p),
shares AS (
  SELECT month, feature,
         sum(nq) OVER w / nullif(sum(nq) OVER (PARTITION BY month, feature), 0) AS share_q,
         sum(nr) OVER w / nullif(sum(nr) OVER (PARTITION BY month, feature), 0) AS share_r
  FROM grid WINDOW w AS (PARTITION BY month, feature ORDER BY value)),
gaps AS (SELECT month, feature, max(abs(share_q - share_r)) AS distance FROM shares GROUP BY ALL),
ends AS (SELECT feature, min(value) AS low, max(value) AS high FROM r GROUP BY feature)
SELECT q.month, q.feature, count(*) AS n_quotes, count(*) FILTER (q.value IS NULL) AS n_missing,
       count(*) FILTER (q.value < low OR q.value > high) AS n_outside, any_value(distance) AS distance
FROM q LEFT JOIN ends USING (feature) LEFT JOIN gaps USING (month, feature)
GROUP BY q.month, q.feature
"""


# ---------------------------------------------------------------------------------------
# Choice of the step size


def _scaled_moments(m: lin.Moments, ranges: dict[int, tuple[float, float]]) -> lin.Moments:
    """The moments that the rows would have after min-max scaling of some features."""
    turn = np.eye(m.dim + 1)
    for k, (low, high) in ranges.items():
        turn[k] = 0.0
        if high > low:
            turn[k, k], turn[k, -1] = 1 / (high - low), -low / (high - low)
    return lin.Moments(turn @ m.G @ turn.T, turn @ m.c, m.n, m.syy)


def cross_validate(policies: DataFrame, fold: Column, step_sizes=STEP_SIZES, updates: int = UPDATES
                   ) -> tuple[dict[float, dict[int, float | None]], Callable[[float], tuple[lin.Fit, dict]]]:
    """R² of every step size on every fold, after training on the other folds; and a function that trains
    on all rows with a step size and returns the fit with its scaling ranges by place.

    One pass over the rows finds the sums of each fold; training sums are those of the other folds added
    up, and scaling is applied to the sums.  A fold whose labels are all equal, or without other folds to
    train on, has no R².  So has one for which descent diverges.
    """
    bounds = [f(c).cast("double") for c in (*SCALED, LABEL) for f in (F.min, F.max)]
    folds = lin.moments_by(policies, fold, FEATURES, LABEL, bounds)

    def train(used: list, step: float):
        total = lin.Moments(*(sum(getattr(m, part) for m, _ in used) for part in ("G", "c", "n", "syy")))
        ranges = {FEATURES.index(c): (min(e[2 * k] for _, e in used), max(e[2 * k + 1] for _, e in used))
                  for k, c in enumerate(SCALED)}
        return lin.descend(_scaled_moments(total, ranges), step, updates), ranges

    def r2(k: int, step: float) -> float | None:
        own, (*_, low, high) = folds[k]
        others = [folds[j] for j in sorted(folds) if j != k]
        if low == high or not others:
            return None
        try:
            fit, ranges = train(others, step)
        except FloatingPointError:
            return None
        m, theta = _scaled_moments(own, ranges), fit.theta
        spread = m.syy - m.c[-1] ** 2 / m.n
        return float(1 - (theta @ m.G @ theta - 2 * theta @ m.c + m.syy) / spread)

    return ({step: {k: r2(k, step) for k in sorted(folds)} for step in step_sizes},
            lambda step: train([folds[k] for k in sorted(folds)], step))


def charges_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean R² of each step size over five folds of the policies, and which is best.

    Also writes every fold's R², and the model trained on all policies with the best step size together
    with its scaling ranges, to a new folder under the work folder.
    """
    policies = complete_policies(read_table(spark, data_dir, "insurance"))
    scores, refit = cross_validate(policies, md5_prefix_key(SHUFFLE_SEED, "policy_id") % FOLDS)
    folder = new_work_dir(spark, "charges-cross-validation")
    report = [(step, int(k), r2) for step, by_fold in scores.items() for k, r2 in by_fold.items()]
    spark.createDataFrame(report, "step_size double, fold int, r2 double").coalesce(1).write.csv(f"{folder}/folds", header=True)
    means = {}
    for step, by_fold in scores.items():
        known = [r2 for r2 in by_fold.values() if r2 is not None]
        means[step] = sum(known) / len(known) if known else None
    best = max((step for step in means if means[step] is not None), key=lambda step: (means[step], -step), default=None)
    if best is not None:
        fit, ranges = refit(best)
        save_model_csv(spark, fit.weights.tolist(), fit.bias, folder)
        save_ranges(spark, {FEATURES[k]: r for k, r in ranges.items()}, folder)
    return spark.createDataFrame([(step, mean, step == best) for step, mean in means.items()],
                                 "step_size double, mean_r2 double, best boolean")


# ---------------------------------------------------------------------------------------
# The model in force


def in_force(requests: DataFrame, at: str, models: DataFrame) -> DataFrame:
    """Add to each request the columns of the model with the greatest ``trained_at`` not later than ``at``
    (ties: the greater model_id); all are NULL where there was none.

    A model is in force until the next one is trained.  These spans are laid out by calendar month, and
    requests join on their month, so neither side is ever compared as a whole with the other.
    """
    last = requests.agg(F.max(at)).first()[0]
    newest = models.groupBy("trained_at").agg(F.max_by(F.struct(*models.columns), "model_id").alias("m")).select("m.*")
    # Models are few; their requests never pass through this window.
    until = F.lead("trained_at").over(Window.orderBy("trained_at"))
    spans = newest.withColumn("_until", until).where(F.col("trained_at") <= F.lit(last)).withColumn("_month", F.explode(
        F.sequence(_month("trained_at"), _month(F.least(F.coalesce("_until", F.lit(last)), F.lit(last))), F.expr("INTERVAL 1 MONTH"))))
    r, m = requests.withColumn("_month", _month(at)).alias("r"), spans.alias("m")
    ruled = ((F.col("r._month") == F.col("m._month")) & (F.col(f"r.{at}") >= F.col("m.trained_at"))
             & (F.col("m._until").isNull() | (F.col(f"r.{at}") < F.col("m._until"))))
    return r.join(m, ruled, "left").select(*[f"r.{c}" for c in requests.columns], *[f"m.{c}" for c in models.columns])


def predict_by_row(features: list[str]) -> Column:
    """Prediction of the model that stands in the row itself (feature_names, weights, bias, scale_min,
    scale_max) for the row's ``features``; NULL if an input that the model needs is missing."""
    inputs = F.create_map(*[part for f in features for part in (F.lit(f), F.col(f).cast("double"))])

    def term(name: Column, k: Column) -> Column:
        x, low, high = F.try_element_at(inputs, name), F.get("scale_min", k), F.get("scale_max", k)
        inside = F.when(x.isNotNull(), F.coalesce((x - low) / F.nullif(high - low, F.lit(0.0)), F.lit(0.0)))
        return F.get("weights", k) * F.when(low.isNotNull() & high.isNotNull(), inside).otherwise(x)

    return F.aggregate(F.transform("feature_names", term), F.lit(0.0), lambda a, b: a + b) + F.col("bias")


def quotes_model_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every quote scored by the charges model that was in force when it was requested."""
    models = read_table(spark, data_dir, "linear_models").where(F.col("label") == LABEL).select(
        "model_id", "feature_names", "weights", "bias", "scale_min", "scale_max", "trained_at")
    quotes = read_table(spark, data_dir, "quotes").select("quote_id", "requested_at", *FEATURES)
    return in_force(quotes, "requested_at", models).select("quote_id", "model_id", predict_by_row(FEATURES).alias("prediction"))


QUOTES_MODEL_IN_FORCE_SQL = """
WITH used AS (
  SELECT q.*, (SELECT m.model_id FROM linear_models m WHERE m.label = 'charges' AND m.trained_at <= q.requested_at
               ORDER BY m.trained_at DESC, m.model_id DESC LIMIT 1) AS model_id
  FROM quotes q),
terms AS (
  SELECT u.quote_id, u.model_id, m.bias, unnest(m.weights) AS w,
         unnest(list_transform(m.feature_names, lambda f: CASE f WHEN 'age' THEN u.age WHEN 'sex' THEN u.sex WHEN 'bmi' THEN u.bmi
                                                     WHEN 'children' THEN u.children WHEN 'smoker' THEN u.smoker END)) AS x,
         unnest(coalesce(m.scale_min, list_transform(m.weights, lambda w: CAST(NULL AS DOUBLE)))) AS low,
         unnest(coalesce(m.scale_max, list_transform(m.weights, lambda w: CAST(NULL AS DOUBLE)))) AS high
  FROM used u JOIN linear_models m USING (model_id)),
sums AS (
  SELECT quote_id, CASE WHEN count(x) = count(*) THEN any_value(bias) + sum(w * CASE
           WHEN low IS NULL OR high IS NULL THEN x WHEN low = high THEN 0.0 ELSE (x - low) / (high - low) END) END AS prediction
  FROM terms GROUP BY quote_id)
SELECT quote_id, model_id, prediction FROM used LEFT JOIN sums USING (quote_id)
"""


# ---------------------------------------------------------------------------------------
# Wrong entries, and ranges instead of single figures


def charges_median_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The charges model with the least mean absolute error, which a few wrongly entered charges can't sway.

    Its R² on the held-out policies is written to a new folder under the work folder.
    """
    split = stored(policy_split(complete_policies(read_table(spark, data_dir, "insurance"))), "policies")
    train = split.where("n_train > 0")
    ranges = fit_ranges(train, SCALED)
    xs = [scaled(c, *ranges[c]) if c in ranges else F.col(c).cast("double") for c in FEATURES]
    fit = least_absolute(train, xs, LABEL, "n_train")
    n_rows, r2 = lin.r2_scores(split.where("n_val > 0"), LABEL, {"r2": lin.dot(xs, fit.weights, fit.bias)}, "n_val")
    spark.createDataFrame([(n_rows, r2["r2"])], "n_rows long, r2 double").coalesce(1).write.csv(
        new_work_dir(spark, "median-fit-validation"), header=True)
    rows = zip(range(len(FEATURES) + 1), [*FEATURES, "bias"], fit.theta.tolist())
    return spark.createDataFrame(list(rows), "pos int, name string, value double")


def error_margin(rows: DataFrame, error: Column, n: str, tenths: int = 9) -> float | None:
    """The smallest error that at least ``tenths`` tenths of all rows, and of one row to come, stay within.

    ``n`` counts the copies of each row.  None if there are too few rows to tell.
    """
    errors = rows.groupBy(F.lit(0).alias("all"), error.alias("error")).agg(F.sum(n).alias("n"))
    known = errors.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    place = -(-tenths * (known + 1) // 10)
    if place > known:
        return None
    return running_count(errors, ["all"], "error", "n").where(F.col("upto") >= place).agg(F.min("error")).first()[0]


def quote_price_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every quote with the range that nine tenths of charges fall into, judged by the stored model's errors
    on the held-out policies."""
    spec = load_model_row(read_table(spark, data_dir, "linear_models"), CHARGES_MODEL)
    held_out = policy_split(complete_policies(read_table(spark, data_dir, "insurance"))).where("n_val > 0")
    margin = F.lit(error_margin(held_out, F.abs(F.col(LABEL) - spec.predict()), "n_val")).cast("double")
    quotes = read_table(spark, data_dir, "quotes").select("quote_id", spec.predict().alias("prediction"))
    return quotes.select("*", (F.col("prediction") - margin).alias("low"), (F.col("prediction") + margin).alias("high"))


_STORED_PREDICTION = """m.weights[1] * (age - m.scale_min[1]) / (m.scale_max[1] - m.scale_min[1]) + m.weights[2] * sex
  + m.weights[3] * (bmi - m.scale_min[3]) / (m.scale_max[3] - m.scale_min[3]) + m.weights[4] * children + m.weights[5] * smoker + m.bias"""

QUOTE_PRICE_RANGES_SQL = f"""
WITH m AS (SELECT * FROM linear_models WHERE model_id = 'charges-gd-v1'),
policies AS (
  SELECT *, row_number() OVER (ORDER BY policy_id) AS place, count(*) OVER () AS n FROM insurance
  WHERE age + sex + bmi + children + smoker + charges IS NOT NULL),
errors AS (SELECT abs(charges - ({_STORED_PREDICTION})) AS error FROM policies, m WHERE place <= floor(0.2 * n)),
margin AS (SELECT list_sort(list(error))[CAST(ceil(9 * (count(*) + 1) / 10) AS INTEGER)] AS margin FROM errors),
priced AS (SELECT quote_id, {_STORED_PREDICTION} AS prediction FROM quotes, m)
SELECT quote_id, prediction, prediction - margin AS low, prediction + margin AS high FROM priced, margin
"""
