"""Incremental TF-IDF equals the batch computation after any batches, replays included."""

import datetime as dt
import os
import tempfile

import pytest

from quillspark.operators import text as tx
from quillspark.operators.versions import latest_per_key
from quillspark.streaming.tfidf import IncrementalTfidf

SCHEMA = "review_id long, review string, ingested_at timestamp"


def _t(day):
    return dt.datetime(2025, 1, 1) + dt.timedelta(days=day)


# Made-up review versions for the test: corrections, an older version arriving late,
# a re-delivery, NULL and empty texts.
BATCHES = [
    [(1, "Good hotel, good view", _t(0)), (2, "bad hotel", _t(0)), (3, "view view", _t(0))],
    [(2, "bad hotel. Update: rude staff", _t(2)), (4, None, _t(2)), (5, "", _t(2))],
    [(2, "an old version", _t(1)), (3, "view view", _t(0)), (6, "Good good staff", _t(3))],
    [(1, "fine", _t(4)), (4, "finally some text", _t(4))],
    [(1, None, _t(5)), (2, "", _t(5)), (3, None, _t(5))],
]


def _scores(df):
    return {(r.review_id, r.word): r.tf_idf for r in df.collect()}


def _expected(spark, upto):
    rows = [r for b in BATCHES[:upto] for r in b]
    docs = latest_per_key(spark.createDataFrame(rows, SCHEMA), "review_id", "ingested_at")
    return _scores(tx.tfidf(docs, "review_id", "review", vocab_size=3))


@pytest.mark.parametrize("replay", [False, True])
def test_state_matches_batch_tfidf(spark, replay):
    state = IncrementalTfidf(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), buckets=4,
                             vocab_size=3)
    for i, rows in enumerate(BATCHES):
        batch = spark.createDataFrame(rows, SCHEMA)
        state.apply(batch, i)
        if replay:
            state.apply(batch, i)
        got, want = _scores(state.scores()), _expected(spark, i + 1)
        assert got.keys() == want.keys()
        for k in want:
            assert got[k] == pytest.approx(want[k], abs=1e-12)


def _files(root):
    return {os.path.join(d, f) for d, _, names in os.walk(root) for f in names if f.startswith("part-")}


def test_a_batch_rewrites_nothing_that_earlier_ones_wrote(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    state = IncrementalTfidf(spark, root, buckets=4)
    schema = "review_id long, review string, ingested_at timestamp"
    state.apply(spark.createDataFrame([(i, "good view", dt.datetime(2025, 1, 1)) for i in range(9)], schema), 0)
    before = {f: os.stat(f).st_mtime_ns for f in _files(root)}
    state.apply(spark.createDataFrame([(i, "bad view", dt.datetime(2025, 1, 2)) for i in range(9)], schema), 1)
    assert before == {f: os.stat(f).st_mtime_ns for f in before if os.path.exists(f)}
    assert {r.word for r in state.scores().collect()} == {"bad", "view"}
