"""Readers, writers and catalog tables on small files the tests write themselves."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quillspark.plans import regression
from quillspark.sources import catalog
from quillspark.sources.artist_lines import parse_lines, validate_lines
from quillspark.sources.files import (
    read_csv,
    read_delimited,
    read_lines,
    read_numeric_csv,
    write_csv,
)


def _dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _write(path, text):
    with open(path, "w", newline="") as fh:
        fh.write(text)


def test_delimited_read_without_quoting_keeps_header_as_data(spark):
    d = _dir()
    _write(f"{d}/a.csv", 'foo,bar\n1,"x,y"\n2,\nnot_a_number,z\n')
    schema = T.StructType([T.StructField("foo", T.IntegerType()),
                           T.StructField("bar", T.StringType())])
    rows = [tuple(r) for r in read_delimited(spark, f"{d}/a.csv", schema).collect()]
    assert rows == [(None, "bar"), (1, '"x'), (2, None), (None, "z")]


def test_hive_default_delimiter(spark):
    d = _dir()
    _write(f"{d}/p.txt", "1\x01one\n2\x01two, too\n")
    schema = T.StructType([T.StructField("foo", T.IntegerType()),
                           T.StructField("bar", T.StringType())])
    got = read_delimited(spark, f"{d}/p.txt", schema, sep="\x01").collect()
    assert [tuple(r) for r in got] == [(1, "one"), (2, "two, too")]


def test_numeric_csv_fails_on_malformed_values(spark):
    d = _dir()
    _write(f"{d}/ok.csv", "age,charges\n30,100.5\n40,200\n")
    _write(f"{d}/bad.csv", "age,charges\n30,abc\n")
    ok = read_numeric_csv(spark, f"{d}/ok.csv", ["age", "charges"]).collect()
    assert [tuple(r) for r in ok] == [(30.0, 100.5), (40.0, 200.0)]
    with pytest.raises(Exception):
        read_numeric_csv(spark, f"{d}/bad.csv", ["age", "charges"]).collect()


def test_csv_round_trip_keeps_text_nulls_and_microseconds(spark):
    d = _dir()
    # Made-up texts for the test: quotes, commas, line breaks, blanks, non-Latin letters.
    rows = [(1, 'He said "hi", then\nleft.  ', "2025-01-01 00:00:00.123456"),
            (2, "", "2025-06-30 23:59:59.000001"), (3, None, "2026-12-31 12:00:00"),
            (4, "  Çà et là — 東京 🙂 ", "2025-03-03 03:03:03.5")]
    df = spark.createDataFrame(rows, "id long, text string, ts string") \
        .withColumn("ts", F.to_timestamp("ts"))
    write_csv(df, f"{d}/out")
    back = read_csv(spark, f"{d}/out")
    types = dict(back.dtypes)
    assert (types["text"], types["ts"]) == ("string", "timestamp")
    assert sorted(back.collect()) == sorted(df.collect())


def test_read_lines(spark):
    d = _dir()
    _write(f"{d}/l.txt", "a\n\nb\r\n")
    assert [r.value for r in read_lines(spark, f"{d}/l.txt").collect()] == ["a", "", "b"]


def test_catalogue_line_parsing(spark):
    # Made-up catalogue lines for the test.
    good = "c7e3b2a2-fea9-469c-9a87-34676d530000,A,a,,,,rock;pop,12,+34,FALSE"
    lines = [(1, "mbid,artist_mb,artist_lastfm,country_mb,country_lastfm,tags_mb,tags_lastfm,"
                 "listeners_lastfm,scrobbles_lastfm,ambiguous_artist"),
             (2, good + "\r"), (3, ""), (4, "\r"), (5, "x,y"),
             (6, "C7E3B2A2-fea9-469c-9a87-34676d530000,A,a,,,,t,1,2,F"),
             (7, "c7e3b2a2-fea9-469c-9a87-34676d530000,,a,,,,t,1,2,F"),
             (8, "c7e3b2a2-fea9-469c-9a87-34676d530000,A,a,,,,t,3.4e+05,99999999999,F"),
             (9, good + ",extra")]
    df = spark.createDataFrame(lines, "line_id long, line string")
    parsed = {r.line_id: r for r in parse_lines(df).collect()}
    assert set(parsed) == {1, 2, 5, 6, 7, 8, 9}
    assert parsed[1].mbid == "mbid" and parsed[1].listeners_lastfm is None
    assert (parsed[2].listeners_lastfm, parsed[2].scrobbles_lastfm) == (12, 34)
    assert parsed[2].ambiguous_artist == "FALSE" and parsed[2].country_mb is None
    assert parsed[5].artist_mb == "y" and parsed[5].artist_lastfm is None
    assert (parsed[8].listeners_lastfm, parsed[8].scrobbles_lastfm) == (None, None)
    checked = {r.line_id: (r.status, r.reason) for r in validate_lines(df).collect()}
    assert 1 not in checked
    assert checked == {2: ("rejected", "count"), 3: ("rejected", "empty"), 4: ("rejected", "empty"),
                       5: ("rejected", "field_count"), 6: ("rejected", "mbid"),
                       7: ("rejected", "name"), 8: ("rejected", "count"),
                       9: ("rejected", "field_count")}


def test_tables_append_and_replace_atomically(spark):
    d = _dir()
    df = spark.createDataFrame([(1, "a")], "foo int, bar string")
    catalog.create_table(spark, "pokes", df.schema, f"{d}/pokes")
    assert "pokes" in catalog.list_tables(spark)
    catalog.load_append(df, "pokes")
    catalog.load_append(df, "pokes")
    spark.catalog.refreshTable("pokes")
    assert spark.table("pokes").count() == 2
    before = spark.table("pokes")
    new_loc = catalog.load_overwrite(spark, spark.createDataFrame([(2, "b")], df.schema), "pokes")
    assert [tuple(r) for r in spark.table("pokes").collect()] == [(2, "b")]
    assert before.count() == 2  # a reader planned before the swap still sees the old rows
    assert os.path.isdir(new_loc.replace("file:", ""))
    catalog.load_overwrite(spark, spark.createDataFrame([(2, "b")], df.schema), "pokes")
    assert [tuple(r) for r in spark.table("pokes").collect()] == [(2, "b")]


def test_train_entry_writes_model_files(spark, sf001):
    d = _dir()
    src = spark.read.parquet(f"{sf001}/insurance.parquet")
    regression.complete_policies(src).select("policy_id", *regression.FEATURES, "charges") \
        .coalesce(1).write.csv(f"{d}/policies", header=True)
    fit, ranges, history = regression.train_entry(spark, f"{d}/policies", f"{d}/model")
    got = [r.value for r in regression.insurance_train(spark, sf001).orderBy("pos").collect()]
    assert got == pytest.approx(fit.weights.tolist() + [fit.bias], rel=1e-9)
    for part in ("weights", "bias", "ranges", "validation_log"):
        assert os.path.isdir(f"{d}/model/{part}")
    log = [r.value for r in spark.read.text(f"{d}/model/validation_log").collect()]
    assert len(log) == 10 and log[0].startswith("Epoch 100: R2 score ")
