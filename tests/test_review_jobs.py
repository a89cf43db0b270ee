"""Review jobs against the SQL that states their results, on the sf0.01 tables and on a small copy with NULLs and repeats."""

import pytest

from quillspark.plans import reviews as r
from tests.oracle import assert_matches_sql

CASES = [
    ("review_tfidf", r.REVIEW_TFIDF_SQL),
    ("review_tfidf_as_coded", r.REVIEW_TFIDF_AS_CODED_SQL),
    ("top_review_terms", r.TOP_REVIEW_TERMS_SQL),
    ("review_term_pivot", r.REVIEW_TERM_PIVOT_SQL),
    ("review_tokens", r.REVIEW_TOKENS_SQL),
    ("review_term_counts", r.REVIEW_TERM_COUNTS_SQL),
    ("review_lengths", r.REVIEW_LENGTHS_SQL),
    ("review_term_frequency", r.REVIEW_TERM_FREQUENCY_SQL),
    ("review_document_frequency", r.REVIEW_DOCUMENT_FREQUENCY_SQL),
    ("review_corpus_size", r.REVIEW_CORPUS_SIZE_SQL),
    ("review_terms_for_ids", r.REVIEW_TERMS_FOR_IDS_SQL),
    ("review_dedup", r.REVIEW_DEDUP_SQL),
    ("review_upsert", r.REVIEW_UPSERT_SQL),
    ("review_csv_roundtrip", r.REVIEW_CSV_ROUNDTRIP_SQL),
    ("hotel_tfidf", r.HOTEL_TFIDF_SQL),
    ("rating_top_terms", r.RATING_TOP_TERMS_SQL),
    ("document_tfidf", r.DOCUMENT_TFIDF_SQL),
    ("hotel_monthly_rating_trend", r.HOTEL_MONTHLY_RATING_TREND_SQL),
    ("review_search", r.REVIEW_SEARCH_SQL),
    ("rising_review_terms", r.RISING_REVIEW_TERMS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, data_root, folder, name, sql):
    data_dir = f"{data_root}/{folder}"
    assert_matches_sql(getattr(r, name)(spark, data_dir), sql, data_dir)
