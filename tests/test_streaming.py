"""Stream jobs on landing folders the tests fill themselves, with a restart in between."""

import datetime as dt
import os
import tempfile

from pyspark.sql import types as T

from quillspark.ml.store import LinearModelSpec
from quillspark.operators.merge import BucketedMergeTable
from quillspark.streaming import feeds

SCHEMA = T.StructType([
    T.StructField("review_id", T.LongType()), T.StructField("hotel_id", T.LongType()),
    T.StructField("rating", T.IntegerType()), T.StructField("review", T.StringType()),
    T.StructField("posted_at", T.TimestampType()), T.StructField("ingested_at", T.TimestampType())])


def _t(day, hour=0):
    return dt.datetime(2025, 1, 1) + dt.timedelta(days=day, hours=hour)


# Made-up review feed for the test: a re-delivery, a correction, a row 10 days late.
WAVE1 = [(1, 10, 5, "great stay", _t(0), _t(0, 1)), (1, 10, 5, "great stay", _t(0), _t(0, 1)),
         (2, 10, 2, "noisy room", _t(0), _t(0, 2))]
WAVE2 = [(1, 10, 3, "great stay. Update: cold", _t(0), _t(1)), (3, 11, None, None, _t(1), _t(1, 3)),
         (4, 10, 4, "late but fine", _t(0), _t(10)), (5, 11, 1, "dirty", _t(20), _t(20, 1))]


def _land(spark, rows, folder, name):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _dirs():
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return root + "/landing", root + "/sink", root + "/ckpt", root


def test_dedup_append_survives_restart(spark):
    landing, sink, ckpt, _ = _dirs()
    for wave in (WAVE1, WAVE2):
        _land(spark, wave, landing, "w")
        feeds.run(feeds.dedup_reviews(feeds.read_feed(spark, landing, SCHEMA), sink, ckpt))
    got = sorted(tuple(r) for r in spark.read.parquet(sink).collect())
    assert got == sorted(set(WAVE1 + WAVE2))


def test_upsert_keeps_latest_version(spark):
    landing, _, ckpt, root = _dirs()
    table = BucketedMergeTable.create(spark, "reviews_stream_test", SCHEMA, root + "/t",
                                      key="review_id", version="ingested_at", buckets=4)
    for wave in (WAVE1, WAVE2, [WAVE1[0]]):  # the last wave re-sends an old version
        _land(spark, wave, landing, "w")
        feeds.run(feeds.upsert_reviews(feeds.read_feed(spark, landing, SCHEMA), table, ckpt))
    got = {r.review_id: r.review for r in table.read().collect()}
    assert got == {1: "great stay. Update: cold", 2: "noisy room", 3: None, 4: "late but fine",
                   5: "dirty"}


def test_daily_counts_drop_late_rows_and_close_days(spark):
    landing, sink, ckpt, _ = _dirs()
    heartbeat = (None, None, None, None, _t(60), _t(60))  # moves event time only
    for wave in (WAVE1, WAVE2, [heartbeat], [heartbeat]):
        _land(spark, wave, landing, "w")
        feeds.run(feeds.daily_hotel_counts(feeds.read_feed(spark, landing, SCHEMA), sink, ckpt))
    got = {(r.hotel_id, str(r.day)): (r.n_rows, r.n_reviews, r.avg_rating)
           for r in spark.read.parquet(sink).collect()}
    assert got == {(10, "2025-01-01"): (3, 2, 10 / 3), (11, "2025-01-02"): (1, 1, None),
                   (11, "2025-01-21"): (1, 1, 1.0)}


def test_a_posting_date_far_ahead_closes_no_open_day(spark):
    landing, sink, ckpt, _ = _dirs()
    heartbeat = (None, None, None, None, _t(60), _t(60))
    # Made-up entry error: posted decades after it arrived.
    wrong = (6, 10, 1, "from the future", _t(27000), _t(1))
    early = (7, 10, 5, "dated ten days ahead", _t(12), _t(2))
    for wave in ([wrong, early], WAVE1, [(8, 10, 4, "fine", _t(12), _t(12, 3))], [heartbeat], [heartbeat]):
        _land(spark, wave, landing, "w")
        feeds.run(feeds.daily_hotel_counts(feeds.read_feed(spark, landing, SCHEMA), sink, ckpt))
    got = {str(r.day): (r.n_rows, r.n_reviews, r.avg_rating) for r in spark.read.parquet(sink).collect()}
    assert got == {"2025-01-01": (2, 2, 3.5), "2025-01-13": (2, 2, 4.5)}


def test_quote_scoring_is_exactly_once(spark):
    landing, sink, ckpt, _ = _dirs()
    schema = "quote_id long, age double, requested_at timestamp"
    spec = LinearModelSpec(["age"], [2.0], 1.0, [10.0], [20.0])
    for i, rows in enumerate(([(1, 15.0, _t(0)), (2, None, _t(0))], [(3, 30.0, _t(1))])):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(landing)
        feeds.run(feeds.score_quotes(feeds.read_feed(spark, landing, spark.createDataFrame(
            [], schema).schema), spec, sink, ckpt))
    got = dict(tuple(r) for r in spark.read.parquet(sink).collect())
    assert got == {1: 2.0, 2: None, 3: 5.0}


def test_utc_days_do_not_depend_on_the_session_time_zone(spark):
    from quillspark.functions.dates import utc_date, utc_day_start
    df = spark.createDataFrame([(dt.datetime(2025, 1, 1, 23, 30),)], "ts timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        r = df.select(utc_date("ts").alias("d"), utc_day_start("ts", 8).alias("c")).first()
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        r2 = df.select(utc_date("ts").alias("d"), utc_day_start("ts", 8).alias("c")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert r.d == r2.d and r.c == r2.c


def test_a_first_delivery_that_comes_days_late_is_kept(spark):
    landing, sink, ckpt, _ = _dirs()
    late = (9, 10, 5, "late", _t(0), _t(1))
    for wave in ([(8, 10, 5, "on time", _t(40), _t(40))], [(7, 10, 5, "next", _t(41), _t(41))], [late, late]):
        _land(spark, wave, landing, "w")
        feeds.run(feeds.dedup_reviews(feeds.read_feed(spark, landing, SCHEMA), sink, ckpt))
    assert sorted(r.review_id for r in spark.read.parquet(sink).collect()) == [7, 8, 9]


def test_daily_counts_keep_two_states_only(spark):
    landing, sink, ckpt, _ = _dirs()
    _land(spark, WAVE1, landing, "w")
    feeds.run(feeds.daily_hotel_counts(feeds.read_feed(spark, landing, SCHEMA), sink, ckpt))
    assert sorted(f for f in os.listdir(ckpt + "/state") if f.isdigit()) == ["0", "1"]
