"""Small tables, made up for the test, with results worked out by hand."""

import datetime as dt
from math import log

import pytest

from quillspark.operators.merge import BucketedMergeTable, buckets_for
from quillspark.operators.tags import approx_tag_item_counts
from quillspark.plans import catalogue, regression, reviews
from quillspark.sources.artist_lines import ARTIST_SCHEMA
from quillspark.sources.catalog import new_name

DAY = dt.datetime(2025, 1, 1)
REVIEWS = "review_id long, hotel_id long, rating int, review string, posted_at timestamp, ingested_at timestamp"


@pytest.fixture(scope="module")
def review_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("reviews"))
    rows = [(1, 10, 5, "pool pool view", DAY, DAY), (2, 10, 1, "Noise!", DAY, DAY), (3, 20, 5, "view bar", DAY, DAY),
            (3, 20, 5, "view", DAY, DAY - dt.timedelta(1)), (4, 30, None, None, DAY, DAY)]
    spark.createDataFrame(rows, REVIEWS).write.parquet(f"{folder}/reviews.parquet")
    return folder


def test_words_of_each_hotel(spark, review_dir):
    # Three hotels: "view" is in two of them, every other word in one.
    got = {(r.hotel_id, r["rank"], r.word): r.tf_idf for r in reviews.hotel_tfidf(spark, review_dir).collect()}
    assert got == pytest.approx({
        (10, 1, "pool"): 2 / 4 * log(3), (10, 2, "noise"): 1 / 4 * log(3), (10, 3, "view"): 1 / 4 * log(3 / 2),
        (20, 1, "bar"): 1 / 2 * log(3), (20, 2, "view"): 1 / 2 * log(3 / 2)})


def test_words_of_each_rating(spark, review_dir):
    # Two ratings; the review without one doesn't count.
    got = [(r.rating, r["rank"], r.word, r.tf_idf) for r in reviews.rating_top_terms(spark, review_dir).collect()]
    assert sorted(got) == [(1, 1, "noise", log(2)), (5, 1, "pool", pytest.approx(2 / 5 * log(2))),
                           (5, 2, "view", pytest.approx(2 / 5 * log(2))), (5, 3, "bar", pytest.approx(1 / 5 * log(2)))]


def test_words_are_ranked_in_each_task_before_they_meet(spark, sf001):
    plan = reviews.rating_top_terms(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.fixture(scope="module")
def artist_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("artists"))
    rows = [("a", "Ann", "rock;pop", 5), ("b", "Bob", "rock; pop", 9), ("c", "Cid", "rock", 9), ("d", "Dee", "", None)]
    names = [f.name for f in ARTIST_SCHEMA]
    table = [tuple({"mbid": m, "artist_mb": n, "tags_lastfm": t, "scrobbles_lastfm": s}.get(c) for c in names)
             for m, n, t, s in rows]
    spark.createDataFrame(table, ARTIST_SCHEMA).write.parquet(f"{folder}/artists.parquet")
    return folder


def test_most_played_artist_of_each_tag(spark, artist_dir):
    # " pop" with its blank is another tag than "pop", and sorts first among the tags seen once.
    got = [tuple(r) for r in catalogue.top_artists_per_top_tag(spark, artist_dir).orderBy("tag_rank").collect()]
    assert got == [(1, "rock", "b", "Bob", 9), (2, " pop", "b", "Bob", 9), (3, "pop", "a", "Ann", 5)]


def test_artist_records_of_two_sources(spark, tmp_path):
    values = {"mbid": "a", "artist_mb": "Ann ", "artist_lastfm": "ann", "country_mb": "Peru",
              "country_lastfm": "Chile; Peru", "tags_mb": "Rock; pop", "tags_lastfm": "rock;", "ambiguous_artist": "TRUE"}
    names = [f.name for f in ARTIST_SCHEMA]
    rows = [tuple(values.get(n) for n in names)] * 2 + [tuple({"mbid": "b", "artist_mb": "B"}.get(n) for n in names)]
    spark.createDataFrame(rows, ARTIST_SCHEMA).write.parquet(f"{tmp_path}/artists.parquet")
    got = sorted(tuple(r) for r in catalogue.artist_source_merge(spark, str(tmp_path)).collect())
    assert got == [("a", "Ann ", True, ["Chile", "Peru"], True, ["pop", "rock"], None, None, True),
                   ("b", "B", None, [], None, [], None, None, None)]


def test_preview_shows_rows_of_the_table(spark, artist_dir):
    shown = catalogue.artist_preview(spark, artist_dir, n=3).collect()
    everything = spark.read.parquet(f"{artist_dir}/artists.parquet").collect()
    assert len(shown) == 3 and set(shown) <= set(everything)


def test_sketched_counts_of_large_tags_are_close(spark):
    rows = spark.range(60_000).selectExpr("cast(id as string) AS mbid", "if(id % 3 = 0, 'rock;pop', 'pop') AS tags")
    got = {r.tag: r.n_items for r in approx_tag_item_counts(rows, "tags", "mbid").collect()}
    assert got["pop"] == pytest.approx(60_000, rel=0.06) and got["rock"] == pytest.approx(20_000, rel=0.06)
    assert got["pop"] != 60_000 or got["rock"] != 20_000  # estimates, not counts


def test_apply_entry_writes_one_line_for_each_quote(spark, sf0001, tmp_path):
    regression.apply_entry(spark, f"{sf0001}/quotes.parquet", f"{sf0001}/linear_models.parquet",
                           regression.CHARGES_MODEL, f"{tmp_path}/out")
    written = spark.read.schema("quote_id long, prediction double").option("header", True).csv(f"{tmp_path}/out")
    expected = regression.insurance_apply(spark, sf0001)
    assert sorted(map(str, written.collect())) == sorted(map(str, expected.collect()))


def test_a_merge_that_stops_half_way_loses_nothing(spark, tmp_path):
    rows = spark.createDataFrame([(k, 1, "old") for k in range(40)], "id long, version int, text string")
    table = BucketedMergeTable.create(spark, new_name("half_way"), rows.schema, f"{tmp_path}/t", "id", "version", 4)
    table.merge(rows)
    newer = spark.createDataFrame([(k, 2, "new") for k in range(0, 60, 2)], rows.schema)
    real, calls = spark.sql, []

    class Stopping:
        """The session, until the third catalog update."""

        def __getattr__(self, name):
            return getattr(spark, name)

        def sql(self, text):
            calls.append(text)
            if len(calls) == 3:
                raise RuntimeError("stopped")
            return real(text)

    table.spark = Stopping()
    with pytest.raises(RuntimeError):
        table.merge(newer)
    table.spark = spark
    spark.catalog.refreshTable(table.name)
    assert {r.id for r in table.read().collect()} >= set(range(40))
    table.merge(newer)
    assert {r.id: r.text for r in table.read().collect()} == {
        **{k: "old" for k in range(1, 40, 2)}, **{k: "new" for k in range(0, 60, 2)}}


def test_a_small_merge_reads_only_its_partitions(spark, tmp_path):
    rows = spark.createDataFrame([(k, 1) for k in range(200)], "id long, version int")
    table = BucketedMergeTable.create(spark, new_name("small"), rows.schema, f"{tmp_path}/t", "id", "version", 16)
    table.merge(rows)
    before = {r.bucket: r.f for r in _files(spark, table)}
    table.merge(spark.createDataFrame([(3, 2)], rows.schema))
    after = {r.bucket: r.f for r in _files(spark, table)}
    assert sum(before[b] != after[b] for b in before) == 1 and table.read().count() == 200


def test_every_bucket_is_merged_by_a_task_of_its_own(spark, tmp_path):
    rows = spark.createDataFrame([(k, 1) for k in range(200)], "id long, version int")
    table = BucketedMergeTable.create(spark, new_name("dealt"), rows.schema, f"{tmp_path}/t", "id", "version", 16)
    table.merge(rows)
    tasks = [r.f.rsplit("/", 1)[1].split("-")[1] for r in _files(spark, table)]
    assert len(tasks) == len(set(tasks)) == 16


def test_larger_tables_get_more_buckets():
    assert [buckets_for(n) for n in (0, 16_000_000, 16_000_001, 160_000_000)] == [64, 64, 65, 640]


def _files(spark, table):
    return spark.table(table.name).selectExpr("bucket", "_metadata.file_path AS f").distinct().collect()
