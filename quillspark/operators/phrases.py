"""Words that stand next to each other: fixed expressions, and a stored index that finds phrases."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.functions.text import word_tokens
from quillspark.operators.text import explode_words
from quillspark.storage import stored


def word_pairs(docs: DataFrame, text: str) -> DataFrame:
    """``(word_a, word_b)``: every two neighbouring words of each text, in order."""
    tokens, most = F.col("tokens"), F.greatest(F.size("tokens") - 1, F.lit(0))
    pairs = F.zip_with(F.slice(tokens, 1, most), F.slice(tokens, F.lit(2), most),
                       lambda a, b: F.struct(a.alias("word_a"), b.alias("word_b")))
    return explode_words(docs.select(word_tokens(text).alias("tokens")).select(pairs.alias("pairs")), "pairs", "p").select("p.*")


def fixed_expressions(docs: DataFrame, text: str, min_pairs: int = 5, min_score: float = 10.83) -> DataFrame:
    """``(word_a, word_b, n_pairs, score)``: word pairs found more often than chance would put them together.

    ``score`` is the likelihood ratio of "b depends on whether a stands before it" against "it doesn't",
    from the four counts of pairs with or without each word in its place; 10.83 is exceeded by chance
    once in a thousand pairs.
    """
    counts = stored(word_pairs(docs, text).groupBy("word_a", "word_b").agg(F.count(F.lit(1)).alias("n_pairs")), "word-pairs")
    first = stored(counts.groupBy("word_a").agg(F.sum("n_pairs").alias("n_a")), "first-words")
    second = stored(counts.groupBy("word_b").agg(F.sum("n_pairs").alias("n_b")), "second-words")
    total = first.agg(F.coalesce(F.sum("n_a"), F.lit(0))).first()[0]
    both, a, b, n = F.col("n_pairs"), F.col("n_a"), F.col("n_b"), F.lit(total)

    def cell(seen: Column, row: Column, column: Column) -> Column:
        expected = row.cast("double") * column / n
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    score = 2 * (cell(both, a, b) + cell(a - both, a, n - b) + cell(b - both, n - a, b) + cell(n - a - b + both, n - a, n - b))
    exact = "decimal(19,0)"
    often = both.cast(exact) * n.cast(exact) > a.cast(exact) * b.cast(exact)
    return (counts.where(both >= min_pairs).join(first, "word_a").join(second, "word_b").where(often)
            .select("word_a", "word_b", "n_pairs", score.alias("score")).where(F.col("score") >= min_score))


class PhraseIndex:
    """A stored index of the words of keyed texts, with their places, that answers exact phrases.

    ``postings`` has one row for each place of a word, in partitions by word, sorted; ``versions`` has one
    row for each text ever added.  Adding texts only appends to both tables.  A text replaced by a later
    version stays in ``postings`` but no longer counts, so the order and size of additions don't matter,
    and adding a batch again changes nothing.
    """

    POSTINGS = "bucket int, word string, key long, version timestamp, place int"

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 64):
        self.spark, self.folder, self.buckets = spark, folder, buckets

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("word"), F.lit(self.buckets)).cast("int")

    def add(self, docs: DataFrame, key: str, version: str, text: str) -> None:
        rows = docs.select(F.col(key).cast("long").alias("key"), F.col(version).alias("version"), text)
        places = rows.select("key", "version", F.posexplode_outer(word_tokens(text)).alias("place", "word")).where("word IS NOT NULL")
        # Every task writes few partitions, and Spark splits one that a common word makes large.  Ranges would
        # spread it too, but to find their bounds Spark splits all texts into words once more.
        (places.withColumn("bucket", self._bucket()).hint("rebalance", "bucket")
         .sortWithinPartitions("bucket", "word", "key").write.mode("append").partitionBy("bucket").parquet(f"{self.folder}/postings"))
        # Last: texts count from here on.
        rows.select("key", "version").write.mode("append").parquet(f"{self.folder}/versions")

    def find(self, phrases: Sequence[str]) -> DataFrame:
        """``(phrase, key, n)``: how often each phrase begins in each current text that holds it."""
        asked = self.spark.createDataFrame([(p,) for p in dict.fromkeys(phrases)], "phrase string")
        wanted = asked.select("phrase", F.posexplode(word_tokens("phrase")).alias("at", "word")).withColumn("bucket", self._bucket())
        words = wanted.collect()  # of the phrases asked for
        sizes = {r.phrase: r.at + 1 for r in words}
        size = F.element_at(F.create_map(*[F.lit(v) for item in sizes.items() for v in item]), F.col("phrase")) if sizes else F.lit(0)
        postings = self.spark.read.schema(self.POSTINGS).parquet(f"{self.folder}/postings").where(
            F.col("bucket").isin(sorted({r.bucket for r in words})) & F.col("word").isin(sorted({r.word for r in words})))
        starts = (postings.join(F.broadcast(wanted.drop("bucket")), "word")
                  .groupBy("phrase", "key", "version", (F.col("place") - F.col("at")).alias("start"))
                  .agg(F.count_distinct("at").alias("held")).where(F.col("held") == size))
        found = starts.groupBy("phrase", "key", "version").agg(F.count(F.lit(1)).alias("n"))
        current = self.spark.read.schema("key long, version timestamp").parquet(f"{self.folder}/versions").groupBy("key").agg(
            F.max("version").alias("version"))
        return found.join(current, ["key", "version"]).select("phrase", "key", "n")
