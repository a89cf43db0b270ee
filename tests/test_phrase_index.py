"""The phrase index is written in one pass over the texts."""

import datetime as dt
import tempfile

from quillspark.operators import phrases


def test_indexing_reads_every_text_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def note(text):
        seen.add(1)
        return text

    docs = spark.createDataFrame([(i, dt.datetime(2025, 1, 1), f"word{i} ok") for i in range(20)],
                                 "id long, at timestamp, text string")
    udf = spark.udf.register("note", note)
    index = phrases.PhraseIndex(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), buckets=4)
    index.add(docs.select("id", "at", udf("text").alias("text")), "id", "at", "text")
    assert seen.value == 20
    assert [tuple(r) for r in index.find(["word7 ok"]).collect()] == [("word7 ok", 7, 1)]
