"""Linear-model jobs against SQL stating their results (row-by-row descent in DuckDB)."""

import pytest

from quillspark.plans import regression as g
from tests.oracle import assert_matches_sql

CASES = [
    ("insurance_column_ranges", g.INSURANCE_COLUMN_RANGES_SQL, 1e-12),
    ("insurance_min_max_scaled", g.INSURANCE_MIN_MAX_SCALED_SQL, 1e-12),
    ("insurance_ordered_split", g.INSURANCE_ORDERED_SPLIT_SQL, 1e-12),
    ("insurance_shuffled_split", g.INSURANCE_SHUFFLED_SPLIT_SQL, 1e-12),
    ("insurance_train", g.INSURANCE_TRAIN_SQL, 1e-7),
    ("insurance_validation_history", g.INSURANCE_VALIDATION_HISTORY_SQL, 1e-7),
    ("insurance_apply", g.INSURANCE_APPLY_SQL, 1e-12),
    ("insurance_apply_input_scaled", g.INSURANCE_APPLY_INPUT_SCALED_SQL, 1e-12),
    ("quotes_predict", g.QUOTES_PREDICT_SQL, 1e-12),
    ("model_csv_roundtrip", g.MODEL_CSV_ROUNDTRIP_SQL, 1e-12),
    ("insurance_r2_score", g.INSURANCE_R2_SCORE_SQL, 1e-9),
    ("insurance_validate_model", g.INSURANCE_VALIDATE_MODEL_SQL, 1e-9),
    ("charges_model_comparison", g.CHARGES_MODEL_COMPARISON_SQL, 1e-9),
    ("points_mse_gradient", g.POINTS_MSE_GRADIENT_SQL, 1e-9),
    ("points_gradient_step", g.POINTS_GRADIENT_STEP_SQL, 1e-9),
    ("points_fit_linear", g.POINTS_FIT_LINEAR_SQL, 1e-9),
    ("points_assembled_vectors", g.POINTS_ASSEMBLED_VECTORS_SQL, 1e-12),
    ("charges_model_refresh", g.CHARGES_MODEL_REFRESH_SQL, 1e-7),
    ("gd_model_transform", g.GD_MODEL_TRANSFORM_SQL, 1e-12),
    ("gd_model_persistence", g.GD_MODEL_PERSISTENCE_SQL, 1e-12),
    ("embedding_gd_fit", g.EMBEDDING_GD_FIT_SQL, 1e-8),
]


@pytest.mark.parametrize("name,sql,tol", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, data_root, folder, name, sql, tol):
    data_dir = f"{data_root}/{folder}"
    assert_matches_sql(getattr(g, name)(spark, data_dir), sql, data_dir, rel=tol, abs_=tol)
