"""TF-IDF kept current from a feed of document versions, one micro-batch at a time.

State lives in three Parquet tables on shared storage, to which every batch adds one folder:

* ``texts``    -- ``(id, version, replaces, n_tokens, terms)``: documents that were new or newer
  than before, with the number of occurrences of each term;
* ``replaced`` -- ``(id, version)``: the rows of ``texts`` that a later version took over from;
* ``changes``  -- ``(word, d)``: by how much the batch changed each document frequency.

A batch tokenises only the documents it changes and rewrites nothing, so its cost doesn't grow
with the rows that earlier batches wrote.  It looks only at batches before its own and writes its
own folders anew when it is replayed, so replays never count twice.  Scores are read from these
tables: the vocabulary is the top of the summed changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.operators import text as tx
from quillspark.operators.versions import latest_per_key
from quillspark.session import path_exists


class IncrementalTfidf:
    """Specified TF-IDF (top-``vocab_size`` vocabulary, ``tf * ln(N / df)``) over the
    latest version of every document seen so far.

    A batch is dealt by document id to ``buckets`` tasks.
    """

    def __init__(self, spark: SparkSession, root: str, id_col: str = "review_id",
                 text_col: str = "review", version_col: str = "ingested_at",
                 buckets: int = 64, vocab_size: int = 100):
        self.spark, self.root = spark, root.rstrip("/")
        self.id, self.text, self.version = id_col, text_col, version_col
        self.buckets, self.vocab_size = buckets, vocab_size
        key = f"`{id_col}` long, `{version_col}` timestamp"
        self._schemas = {
            "texts": f"{key}, replaces timestamp, n_tokens long, terms array<struct<word: string, n: long>>, batch_id long",
            "replaced": f"{key}, batch_id long",
            "changes": "word string, d long, batch_id long"}

    def _table(self, name: str) -> DataFrame:
        path = f"{self.root}/{name}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], self._schemas[name])
        return self.spark.read.schema(self._schemas[name]).parquet(path)

    def _write(self, name: str, rows: DataFrame, batch_id: int) -> DataFrame:
        """Make ``rows`` the batch's part of a table, and read them back."""
        rows.write.mode("overwrite").parquet(f"{self.root}/{name}/batch_id={batch_id}")
        return self._table(name).where(F.col("batch_id") == batch_id)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Bring the state up to date with one batch of rows (idempotent per batch id)."""
        earlier = self._table("texts").where(F.col("batch_id") < batch_id)
        known = earlier.groupBy(self.id).agg(F.max(self.version).alias("replaces"))
        rows = batch.where(F.col(self.id).isNotNull()).select(self.id, self.text, self.version)
        fresh = latest_per_key(rows.repartition(self.buckets, self.id), self.id, self.version)
        changed = fresh.join(known, self.id, "left").where(
            F.col("replaces").isNull() | (F.col(self.version) > F.col("replaces")))
        counted = tx.with_counted_terms(tx.tokenized(changed, self.id, self.text, keep=(self.version, "replaces")))
        texts = self._write("texts", counted, batch_id)
        gone = self._write("replaced", texts.where("replaces IS NOT NULL").select(
            self.id, F.col("replaces").alias(self.version)), batch_id).drop("batch_id")

        def words(docs: DataFrame, d: int) -> DataFrame:
            return tx.explode_words(docs.select(F.col("terms.word").alias("words")), "words").withColumn("d", F.lit(d))

        changes = words(texts, 1).unionByName(words(earlier.join(gone, [self.id, self.version], "left_semi"), -1))
        self._write("changes", changes.groupBy("word").agg(F.sum("d").alias("d")).where("d != 0"), batch_id)

    def scores(self) -> DataFrame:
        """``(id, word, tf_idf)`` for every current document and vocabulary term in it."""
        current = self._table("texts").join(self._table("replaced").drop("batch_id"), [self.id, self.version], "left_anti")
        frequencies = self._table("changes").groupBy("word").agg(F.sum("d").alias("num_docs"))
        vocab = tx.top_terms(frequencies.where("num_docs > 0"), self.vocab_size)
        terms = tx.explode_words(current.select(self.id, "n_tokens", "terms"), "terms", "term").select(
            self.id, "n_tokens", "term.*")
        scored = tx.restrict_vocabulary(terms, vocab)
        return scored.select(self.id, "word", tx.tfidf_weight(
            tx.term_frequency(scored), F.col("num_docs"), tx.corpus_size(current)).alias("tf_idf"))
