"""Structured Streaming jobs over landing folders of Parquet or line files.

Each job takes the landing folder, a sink and a checkpoint location, runs until the data
available now is processed (``availableNow``) or continuously (``processing_time``), and
can be stopped and started again: progress lives in the checkpoint, and every sink is
either Spark's exactly-once file sink or an idempotent merge keyed per micro-batch.
Days are UTC dates whatever the session time zone is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quillspark.functions.dates import utc_date, utc_day_start
from quillspark.functions.tags import split_tags
from quillspark.functions.text import word_tokens
from quillspark.ml import linear as lin
from quillspark.ml.store import LinearModelSpec
from quillspark.operators.merge import BucketedMergeTable
from quillspark.operators.text import explode_words
from quillspark.session import path_exists
from quillspark.sources.artist_lines import ARTIST_COLUMNS, validate_lines


def read_feed(spark: SparkSession, folder: str, schema: T.StructType,
              max_files: int | None = None) -> DataFrame:
    """Stream of the Parquet files landing in ``folder``, oldest first.

    No file is too old to be read: by default Spark skips files modified a week before the
    newest one it has seen.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def _start(writer, checkpoint: str, processing_time: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = (writer.trigger(processingTime=processing_time) if processing_time
              else writer.trigger(availableNow=True))
    return writer.start()


def run(query: StreamingQuery, wait: bool = True) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish (re-raising its failure)."""
    if wait:
        query.awaitTermination()
    return query


# ---------------------------------------------------------------------------------------
# Review feed


def dedup_reviews(feed: DataFrame, sink: str, checkpoint: str,
                  processing_time: str | None = None, max_lag: str | None = None) -> StreamingQuery:
    """Append each delivered review row once to a Parquet folder.

    Re-deliveries repeat ``(review_id, ingested_at)``.  All keys seen are remembered, which is
    exact for any order of arrival; with ``max_lag`` those older than that behind the newest
    row are forgotten and rows that late are dropped.  The file sink and the checkpoint make
    the output exactly-once across restarts.
    """
    rows = feed.where(F.col("review_id").isNotNull())
    if max_lag:
        rows = rows.withWatermark("ingested_at", max_lag)
    out = rows.dropDuplicates(["review_id", "ingested_at"])
    return _start(out.writeStream.format("parquet").option("path", sink).outputMode("append"),
                  checkpoint, processing_time)


def upsert_reviews(feed: DataFrame, table: BucketedMergeTable, checkpoint: str,
                   processing_time: str | None = None,
                   after_merge: Callable[[int], None] | None = None) -> StreamingQuery:
    """Merge every micro-batch into a keyed review table (latest ``ingested_at`` wins).

    The merge is idempotent, so a batch replayed after a failure changes nothing.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch.where(F.col("review_id").isNotNull()))
        if after_merge is not None:
            after_merge(batch_id)

    return _start(feed.writeStream.foreachBatch(merge), checkpoint, processing_time)


def day_close(posted_at) -> F.Column:
    """End of the UTC day of ``posted_at`` plus 7 days: on-time rows arrive before it."""
    return utc_day_start(posted_at, plus_days=8)


def daily_hotel_counts(feed: DataFrame, sink: str, checkpoint: str,
                       processing_time: str | None = None, slack: str = "1 day") -> StreamingQuery:
    """Per hotel and posting day: rows, distinct reviews and mean rating of on-time rows.

    A row is late when it arrives more than 7 days after the end of its posting day; late
    rows are dropped by a per-row rule, so the result does not depend on batch sizes.
    A day's group is emitted, and its state dropped, once rows have arrived that are ``slack``
    younger than the day's close.  Arrival times alone move this clock: a row with a posting date
    far ahead opens its own day and closes no other.  ``slack`` must cover how far rows are out of
    order, and the arrival times in one file.
    """
    rows = feed.withColumn("close_at", day_close("posted_at")).withWatermark("close_at", "0 seconds")
    # The feed's arrival times as a second stream: of two watermarks the lower one holds.  Its rows
    # have no review id, written so that the optimizer can't tell and leave the stream out.
    no_id = F.nullif(F.col("hotel_id"), F.col("hotel_id"))
    clock = feed.select("ingested_at", "hotel_id").withColumn("close_at", F.col("ingested_at")) \
        .withWatermark("close_at", slack).select("close_at", "ingested_at", no_id.alias("review_id"))
    rows = rows.unionByName(clock, allowMissingColumns=True)
    # One expression over the event-time column: a filter that does not mention it would
    # be pushed below the watermark and remove heartbeats before they move it.
    keep = F.when(F.col("review_id").isNull(), F.lit(False)) \
        .otherwise(F.col("ingested_at") <= F.col("close_at"))
    on_time = rows.where(keep)
    # Two chained aggregations instead of a set of ids per (hotel, day): state is spread
    # over (hotel, day, review) keys, so a hotel holding a large share of rows never
    # becomes one huge state value.  Both emit when the watermark passes the day's close.
    # A review's few versions are a set, in which re-deliveries vanish without a state of their own.
    versions = F.collect_set(F.struct("ingested_at", "rating"))
    per_review = (on_time.groupBy("hotel_id", utc_date("posted_at").alias("day"), "close_at", "review_id")
                  .agg(versions.alias("versions"))
                  .withColumn("ratings", F.filter("versions.rating", lambda r: r.isNotNull())))
    rating_sum = F.aggregate("ratings", F.lit(0).cast("long"), lambda total, r: total + r)
    counts = (per_review.groupBy("hotel_id", "day", "close_at")
              .agg(F.sum(F.size("versions")).cast("long").alias("n_rows"),
                   F.count(F.lit(1)).alias("n_reviews"),
                   (F.sum(rating_sum) / F.nullif(F.sum(F.size("ratings")), F.lit(0))).alias("avg_rating"))
              .drop("close_at"))
    return _start(counts.writeStream.format("parquet").option("path", sink)
                  .outputMode("append"), checkpoint, processing_time)


def daily_term_counts(feed: DataFrame, table: BucketedMergeTable, checkpoint: str,
                      processing_time: str | None = None, max_lag: str | None = None
                      ) -> StreamingQuery:
    """Running word counts per posting day; late rows count too.

    Counts are kept per (day, word) in state and each updated count is merged into a
    keyed table (the batch id orders the versions, so replays are harmless).  Without
    ``max_lag`` the re-delivery check remembers every ``(review_id, ingested_at)`` seen,
    which is exact for any arrival order; with it, keys older than the lag behind the
    newest ``ingested_at`` are forgotten (use when copies are known to arrive within it).
    """
    rows = feed.where(F.col("review_id").isNotNull())
    if max_lag:
        rows = rows.withWatermark("ingested_at", max_lag)
    rows = rows.dropDuplicates(["review_id", "ingested_at"])
    words = explode_words(rows.select(utc_date("posted_at").alias("day"),
                                      word_tokens("review").alias("tokens")))
    counts = words.groupBy("day", "word").agg(F.count(F.lit(1)).alias("n"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch.withColumn("batch_id", F.lit(batch_id).cast("long")))

    return _start(counts.writeStream.outputMode("update").foreachBatch(merge), checkpoint,
                  processing_time)


# ---------------------------------------------------------------------------------------
# Quotes, labelled vectors, catalogue files


def score_quotes(feed: DataFrame, spec: LinearModelSpec, sink: str, checkpoint: str,
                 processing_time: str | None = None) -> StreamingQuery:
    """Append ``(quote_id, prediction)`` for every arriving quote, exactly once.

    ``spec`` is loaded once per run by the caller and compiled into the projection.
    """
    preds = feed.select("quote_id", spec.predict().alias("prediction"))
    return _start(preds.writeStream.format("parquet").option("path", sink)
                  .outputMode("append"), checkpoint, processing_time)


def batch_schema(schema: T.StructType) -> T.StructType:
    """``schema`` with the batch that a row came in, by which stream tables are partitioned."""
    return T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])


def load_artist_files(lines: DataFrame, catalogue: str, quarantine: str, checkpoint: str,
                      processing_time: str | None = None) -> StreamingQuery:
    """Validate arriving catalogue lines and add them to two tables: loaded and rejected rows.

    Both tables are partitioned by ``batch_id`` (:func:`batch_schema`).  A batch replayed after
    a failure replaces its own partition instead of adding to it.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        checked = validate_lines(batch, keep=("line_id", "file_name")).persist()
        loaded = checked.where("status = 'loaded'").select("line_id", *ARTIST_COLUMNS)
        rejected = checked.where("status = 'rejected'").select(
            "line_id", "file_name", F.col("_line").alias("line"), "reason")
        for rows, table in ((loaded, catalogue), (rejected, quarantine)):
            batch.sparkSession.sql(f"INSERT OVERWRITE {table} PARTITION (batch_id={batch_id}) SELECT * FROM {{rows}}",
                                   rows=rows)
        checked.unpersist()

    return _start(lines.writeStream.foreachBatch(write), checkpoint, processing_time)


def artist_tag_counts(lines: DataFrame, table: BucketedMergeTable, checkpoint: str,
                      processing_time: str | None = None) -> StreamingQuery:
    """Running counts of exact tags over the loaded lines of arriving catalogue files."""
    checked = validate_lines(lines, keep=("line_id",)).where("status = 'loaded'")
    tags = explode_words(checked.select(split_tags("tags_lastfm").alias("tags")), "tags", "tag") \
        .where(F.col("tag") != "")
    counts = tags.groupBy("tag").agg(F.count(F.lit(1)).alias("cnt"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch.withColumn("batch_id", F.lit(batch_id).cast("long")))

    return _start(counts.writeStream.outputMode("update").foreachBatch(merge), checkpoint,
                  processing_time)


def descend_per_batch(feed: DataFrame, dim: int, history: str, checkpoint: str,
                      lr: float = 0.1, steps: int = 1,
                      processing_time: str | None = None) -> StreamingQuery:
    """Continue gradient descent on every micro-batch of labelled vectors.

    Coefficients after each batch are stored as one row ``(batch_id, weights, bias)`` in
    the ``history`` folder; a batch starts from the row of the greatest earlier batch id
    (zeros for the first), runs ``steps`` full-batch updates on its own rows (one pass for
    its moments) and overwrites its own row, so replays are harmless.
    """
    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.where(lin.valid_array("features", dim) & F.col("targets").isNotNull())
        m = lin.moments(rows, lin.array_features("features", dim), "targets")
        theta0 = [0.0] * (dim + 1)
        if path_exists(spark, history):
            prev = (spark.read.parquet(history).where(F.col("batch_id") < batch_id)
                    .orderBy(F.col("batch_id").desc()).limit(1).collect())
            if prev:
                theta0 = list(prev[0].weights) + [prev[0].bias]
        if m.n > 0:
            fit = lin.descend(m, lr, steps, theta0=theta0)
            weights, bias = fit.weights.tolist(), fit.bias
        else:
            weights, bias = theta0[:-1], theta0[-1]
        spark.createDataFrame([(batch_id, [float(w) for w in weights], float(bias), int(m.n))],
                              "batch_id long, weights array<double>, bias double, n_rows long") \
            .coalesce(1).write.mode("overwrite").parquet(f"{history}/batch={batch_id}")

    return _start(feed.writeStream.foreachBatch(update), checkpoint, processing_time)


def maintain_tfidf(feed: DataFrame, state, checkpoint: str,
                   processing_time: str | None = None) -> StreamingQuery:
    """Keep an :class:`~quillspark.streaming.tfidf.IncrementalTfidf` current: each
    micro-batch tokenises only the documents it changes."""
    return _start(feed.writeStream.foreachBatch(state.apply), checkpoint, processing_time)
