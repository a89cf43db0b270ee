"""Physical plans of the main jobs: native expressions only, no pair-producing joins."""

import pytest

from quillspark.plans import catalogue, regression, reviews

JOBS = [
    (reviews, "review_tfidf"), (reviews, "review_tfidf_as_coded"), (reviews, "hotel_tfidf"),
    (reviews, "rating_top_terms"), (reviews, "review_term_pivot"), (reviews, "document_tfidf"),
    (reviews, "review_dedup"), (reviews, "review_row_ids"), (reviews, "approx_top_review_terms"),
    (catalogue, "top_artists_per_top_tag"), (catalogue, "normalized_tag_artist_counts"),
    (catalogue, "tag_pair_counts"), (catalogue, "max_scrobble_artists"),
    (catalogue, "csv_file_head_lines"), (regression, "insurance_ordered_split"),
    (regression, "quotes_predict"), (regression, "gd_model_transform"),
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", JOBS, ids=[j[1] for j in JOBS])
def test_plan_is_native_and_pair_free(spark, sf001, module, name):
    plan = _plan(getattr(module, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans {bad}"


def test_scans_read_only_needed_columns_and_push_filters(spark, sf001):
    plan = _plan(reviews.review_terms_for_ids(spark, sf001, ids=[1, 2, 3]))
    assert "PushedFilters: [In(review_id" in plan
    assert "ReadSchema: struct<review_id:bigint,review:string,ingested_at:timestamp>" in plan
    plan = _plan(catalogue.catalogue_column_ranges(spark, sf001))
    assert "ReadSchema: struct<listeners_lastfm:int,scrobbles_lastfm:int>" in plan


def test_term_counts_reuse_the_version_shuffle(spark, sf001):
    plan = _plan(reviews.review_term_counts(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 1


def test_top_k_per_group_is_limited_before_its_shuffle(spark, sf001):
    plan = _plan(catalogue.top_artists_per_top_tag(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_reviews_are_tokenised_once(spark, sf001):
    """The counts are stored first, so no tokenising step is left in the final plan."""
    plan = _plan(reviews.review_tfidf(spark, sf001))
    assert "split(" not in plan and "Generate explode" not in plan
