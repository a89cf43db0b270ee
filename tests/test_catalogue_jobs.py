"""Catalogue jobs against the SQL that states their results, on the sf0.01 tables and on a small copy with NULLs and repeats."""

import pytest

from quillspark.plans import catalogue as c
from tests.oracle import assert_matches_sql

CASES = [
    ("artist_csv_load", c.ARTIST_CSV_LOAD_SQL),
    ("artist_csv_validated_load", c.ARTIST_CSV_VALIDATED_LOAD_SQL),
    ("artist_catalogue_append", c.ARTIST_CATALOGUE_APPEND_SQL),
    ("artist_catalogue_overwrite", c.ARTIST_CATALOGUE_OVERWRITE_SQL),
    ("catalogue_drop_empty_rows", c.CATALOGUE_DROP_EMPTY_ROWS_SQL),
    ("max_scrobble_artists", c.MAX_SCROBBLE_ARTISTS_SQL),
    ("lastfm_tag_counts", c.LASTFM_TAG_COUNTS_SQL),
    ("lastfm_tag_counts_trimmed", c.LASTFM_TAG_COUNTS_TRIMMED_SQL),
    ("top_lastfm_tag", c.TOP_LASTFM_TAG_SQL),
    ("top_artists_per_top_tag", c.TOP_ARTISTS_PER_TOP_TAG_SQL),
    ("normalized_tag_artist_counts", c.NORMALIZED_TAG_ARTIST_COUNTS_SQL),
    ("tag_pair_counts", c.TAG_PAIR_COUNTS_SQL),
    ("tag_pair_lift", c.TAG_PAIR_LIFT_SQL),
    ("catalogue_column_ranges", c.CATALOGUE_COLUMN_RANGES_SQL),
    ("artist_tags_exploded", c.ARTIST_TAGS_EXPLODED_SQL),
    ("csv_file_head_lines", c.CSV_FILE_HEAD_LINES_SQL),
    ("csv_file_tail_lines", c.CSV_FILE_TAIL_LINES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[x[0] for x in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, data_root, folder, name, sql):
    data_dir = f"{data_root}/{folder}"
    assert_matches_sql(getattr(c, name)(spark, data_dir), sql, data_dir)
