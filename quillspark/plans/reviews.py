"""Jobs over the hotel review feed: versions, tokens, term statistics and TF-IDF.

Every job takes ``(spark, data_dir)`` and reads the ``reviews`` table from ``data_dir``.
A review's current version is its row with the greatest ``ingested_at``; rows sharing
``review_id`` and ``ingested_at`` are re-deliveries of one row.  The SQL constants below
state the same results for DuckDB over the tables registered as views under their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillspark.functions.dates import utc_date
from quillspark.functions.text import word_tokens
from quillspark.operators import text as tx
from quillspark.operators.ids import with_file_row_ids
from quillspark.operators.merge import BucketedMergeTable, buckets_for
from quillspark.operators.versions import drop_redeliveries, latest_per_key
from quillspark.session import new_work_dir, read_table, table_path
from quillspark.storage import stored
from quillspark.sources.catalog import new_name
from quillspark.sources.files import read_csv, write_csv

REVIEW_COLUMNS = ["review_id", "hotel_id", "rating", "review", "posted_at", "ingested_at"]
VOCAB_SIZE = 100
SEARCH_PHRASES = ("dirty noisy room", "friendly helpful staff", "great breakfast view")
PIVOT_TERMS = ["great", "clean", "staff", "breakfast", "dirty", "rude"]


def current_reviews(spark: SparkSession, data_dir: str, cols=("review_id", "review")
                    ) -> DataFrame:
    """Current version of every review, projected to ``cols`` (one row per review_id)."""
    raw = read_table(spark, data_dir, "reviews")
    keep = list(dict.fromkeys(["review_id", *cols, "ingested_at"]))
    return latest_per_key(raw.select(*keep), "review_id", "ingested_at").select(*cols)


def _counts(spark, data_dir):
    tok = tx.tokenized(current_reviews(spark, data_dir), "review_id", "review")
    return tx.term_counts(tok, "review_id")


def review_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF of every current review over the 100 terms found in most reviews."""
    return tx.tfidf(current_reviews(spark, data_dir), "review_id", "review", VOCAB_SIZE)


def review_tfidf_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip-first TF-IDF: strip before lower-casing, keep '' tokens, tf over distinct terms."""
    return tx.tfidf_as_coded(current_reviews(spark, data_dir), "review_id", "review")


def top_review_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 terms found in the most reviews, numbered 1-100."""
    top = tx.top_terms(tx.document_frequency(_counts(spark, data_dir)), VOCAB_SIZE)
    return tx.ranked(top).select("rank", "word", "num_docs")


def review_tfidf_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide review-by-term TF-IDF table over the top 100 terms, absent cells 0.0.

    The vocabulary becomes column names, so it is fetched first (at most 100 rows with
    their document frequencies); the scoring pass then reuses those numbers.
    """
    docs = current_reviews(spark, data_dir)
    # Both the vocabulary and the scores come from these counts: texts are tokenised once.
    counted = stored(tx.with_counted_terms(tx.tokenized(docs, "review_id", "review")), "term-counts")
    vocab = tx.fetch_vocabulary(tx.term_counts(counted, "review_id"), VOCAB_SIZE)
    terms = [w for w, _ in vocab]
    listed = counted.where(F.exists("terms", lambda t: t.word.isin(terms)))
    scores = tx.score_with_vocabulary(listed, vocab, tx.corpus_size(counted))
    return tx.pivot_terms(scores.drop("n_tokens"), "review_id", terms)


def review_term_pivot(spark: SparkSession, data_dir: str, terms=tuple(PIVOT_TERMS)
                      ) -> DataFrame:
    """Wide TF-IDF table over a given term list; documents without any of them give no row."""
    docs = current_reviews(spark, data_dir)
    tok = tx.tokenized(docs, "review_id", "review")
    # Both the frequencies and the scores come from these counts: texts are tokenised once.
    counts = stored(tx.term_counts(tok, "review_id").where(F.col("word").isin(list(terms))), "term-counts")
    scored = counts.join(F.broadcast(tx.document_frequency(counts)), "word")
    scores = scored.select("review_id", "word", tx.tfidf_weight(
        tx.term_frequency(scored), F.col("num_docs"), tx.corpus_size(docs)).alias("tf_idf"))
    return tx.pivot_terms(scores, "review_id", list(terms))


def review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token occurrence of the current reviews, with its 1-based position."""
    tok = tx.tokenized(current_reviews(spark, data_dir), "review_id", "review")
    return tx.explode_tokens(tok, "review_id", with_pos=True)


def review_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each term in each current review."""
    return _counts(spark, data_dir).select("review_id", "word", "n")


def review_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and distinct-term count of every current review (0 when text is NULL)."""
    tok = tx.tokenized(current_reviews(spark, data_dir), "review_id", "review",
                       distinct_terms=True)
    return tx.doc_lengths(tok, "review_id")


def review_term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term frequency under both normalisations: per token and per distinct term."""
    tok = tx.tokenized(current_reviews(spark, data_dir), "review_id", "review",
                       distinct_terms=True)
    c = tx.term_counts(tok, "review_id")
    return c.select("review_id", "word", tx.term_frequency(c, "tokens").alias("tf_tokens"),
                    tx.term_frequency(c, "distinct").alias("tf_terms"))


def review_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of current reviews containing each term."""
    return tx.document_frequency(_counts(spark, data_dir))


def review_corpus_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """N of inverse document frequency (distinct review_id) and the raw row count."""
    raw = read_table(spark, data_dir, "reviews").select("review_id")
    per_id = raw.groupBy("review_id").agg(F.count(F.lit(1)).alias("rows"))
    return per_id.agg(F.count(F.lit(1)).alias("n_docs"),
                      F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("n_rows"))


def smallest_review_ids(spark: SparkSession, data_dir: str, k: int = 5) -> list[int]:
    """The ``k`` smallest review ids (a bounded top-k fetched to the driver)."""
    ids = read_table(spark, data_dir, "reviews").select("review_id").distinct()
    return [r.review_id for r in ids.orderBy("review_id").limit(k).collect()]


def review_terms_for_ids(spark: SparkSession, data_dir: str, ids=None) -> DataFrame:
    """Term counts of the listed reviews; by default the five smallest review ids.

    The id filter is pushed below the version window (it is on the window's partition
    key) into the Parquet scan, so only those reviews are read.
    """
    ids = list(ids) if ids is not None else smallest_review_ids(spark, data_dir)
    raw = read_table(spark, data_dir, "reviews").where(F.col("review_id").isin(ids))
    docs = latest_per_key(raw.select("review_id", "review", "ingested_at"),
                          "review_id", "ingested_at")
    tok = tx.tokenized(docs, "review_id", "review")
    return tx.term_counts(tok, "review_id").select("review_id", "word", "n")


def review_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivered row once: re-deliveries collapse, corrections stay as their own rows."""
    raw = read_table(spark, data_dir, "reviews").select(*REVIEW_COLUMNS)
    return drop_redeliveries(raw, "review_id", "ingested_at")


def review_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review row, repeats included, with a stable unique 64-bit ``row_id``.

    The id is derived from the row's file and position in it, so recomputing the
    DataFrame, or joining it with itself, gives every row the same id again.
    """
    df = with_file_row_ids(spark.read.parquet(table_path(data_dir, "reviews")))
    return df.select("row_id", *REVIEW_COLUMNS)


def review_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into a review table keyed by review_id, keeping the latest version.

    The feed comes in two deliveries, split at the middle of its arrival times: the second
    inserts new reviews and updates those that the table holds by then.
    """
    feed = read_table(spark, data_dir, "reviews").select(*REVIEW_COLUMNS)
    table = BucketedMergeTable.create(spark, new_name("reviews_current"), feed.schema,
                                      new_work_dir(spark, "review-table"), key="review_id", version="ingested_at",
                                      buckets=buckets_for(feed.count()))
    first, last = feed.agg(F.min("ingested_at"), F.max("ingested_at")).first()
    if first is not None:
        middle = F.lit(first + (last - first) / 2)
        table.merge(feed.where(F.col("ingested_at") <= middle))
        table.merge(feed.where(F.col("ingested_at") > middle))
    return table.read().select(*REVIEW_COLUMNS)


def review_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed as CSV with a header and read it back with inferred types."""
    path = new_work_dir(spark, "reviews-csv")
    source = read_table(spark, data_dir, "reviews").select(*REVIEW_COLUMNS)
    write_csv(source, path)
    back = read_csv(spark, path)
    # Inference sees only the text: a column that is entirely NULL comes back as string.
    # Reconcile with the schema that was written.
    return back.select(*[F.col(f.name).cast(f.dataType) for f in source.schema.fields])


def hotel_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hotel's 10 most characteristic words; a hotel's reviews form one document."""
    docs = current_reviews(spark, data_dir, cols=("hotel_id", "review"))
    return tx.group_top_terms(docs, "hotel_id", "review", 10)


def rating_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 words that set each star rating apart; one document per rating."""
    docs = current_reviews(spark, data_dir, cols=("rating", "review"))
    return tx.group_top_terms(docs.where(F.col("rating").isNotNull()), "rating", "review", 20)


def hotel_monthly_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hotel and UTC posting month: current reviews and their mean rating.

    Each review counts once, in its current version (a correction replaces the rating it
    corrects); ``avg_rating`` is over the non-NULL ratings and NULL when there are none.
    One shuffle resolves versions; the monthly counts are partially aggregated, so a hotel
    holding a large share of the feed is pre-counted inside every task.
    """
    docs = current_reviews(spark, data_dir, cols=("review_id", "hotel_id", "rating", "posted_at"))
    month = F.trunc(utc_date("posted_at"), "month")
    return (docs.groupBy("hotel_id", month.alias("month"))
            .agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("rating").alias("avg_rating")))


def review_search(spark: SparkSession, data_dir: str, phrases=SEARCH_PHRASES, k: int = 10) -> DataFrame:
    """The ``k`` current reviews that match each phrase best, by the TF-IDF of its words.

    Only the phrases' own words leave a review's row, so little is shuffled.
    """
    given = spark.createDataFrame([(p,) for p in phrases], "phrase string")
    words = given.select("phrase", F.explode(F.array_distinct(word_tokens("phrase"))).alias("word"))
    docs = current_reviews(spark, data_dir)
    wanted = F.array(*[F.lit(r.word) for r in words.select("word").distinct().collect()])
    tokens = docs.select("review_id", word_tokens("review").alias("tokens"))
    found = (tokens.select("review_id", F.size("tokens").alias("n_tokens"), F.explode_outer(
        F.filter("tokens", lambda t: F.array_contains(wanted, t))).alias("word")).where("word IS NOT NULL")
        .groupBy("review_id", "n_tokens", "word").agg(F.count("*").alias("n")))
    weights = found.groupBy("word").agg(F.log(tx.corpus_size(docs).cast("double") / F.count("*")).alias("idf"))
    scores = (found.join(F.broadcast(words.join(weights, "word")), "word").groupBy("phrase", "review_id")
              .agg(F.sum(F.col("n") / F.col("n_tokens") * F.col("idf")).alias("score")))
    order = Window.partitionBy("phrase").orderBy(F.round("score", 9).desc(), "review_id")
    return (scores.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
            .select("phrase", "rank", "review_id", "score"))


def rising_review_terms(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per month, the ``k`` words whose share of reviews grew most against the month before."""
    docs = current_reviews(spark, data_dir, cols=("review_id", "review", "posted_at")).select(
        F.trunc(utc_date("posted_at"), "month").alias("month"), F.array_distinct(word_tokens("review")).alias("tokens"))
    sizes = docs.groupBy("month").agg(F.count("*").alias("docs"))
    counts = tx.explode_words(docs).groupBy("month", "word").agg(F.count("*").alias("num_docs"))

    def month_later(table: DataFrame, column: str) -> DataFrame:
        return table.withColumn("month", F.add_months("month", 1)).withColumnRenamed(column, f"{column}_before")

    both = (counts.join(sizes, "month").join(month_later(sizes, "docs"), "month")
            .join(month_later(counts, "num_docs"), ["month", "word"], "left").na.fill(0, ["num_docs_before"]))
    # Within a month all changes have the same denominator, so this compares them exactly.
    rise = F.col("num_docs") * F.col("docs_before") - F.col("num_docs_before") * F.col("docs")
    share = F.col("num_docs") / F.col("docs")
    order = Window.partitionBy("month").orderBy(F.col("rise").desc(), "word")
    return (both.withColumn("rise", rise).where("rise > 0")
            .withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
            .select("month", "rank", "word", "num_docs", share.alias("share"),
                    (share - F.col("num_docs_before") / F.col("docs_before")).alias("change")))


def document_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """The specified TF-IDF over the multilingual ``documents`` table (one row per doc_id)."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return tx.tfidf(docs, "doc_id", "text", VOCAB_SIZE, repeated_ids=True)


def approx_distinct_review_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated vocabulary size: one HyperLogLog++ sketch (0.5% standard error)."""
    docs = current_reviews(spark, data_dir)
    words = tx.explode_words(docs.select(word_tokens("review").alias("tokens")))
    return words.agg(F.approx_count_distinct("word", 0.005).cast("long").alias("n_terms"))


def approx_top_review_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms in the most reviews from a single pass over each document's distinct terms.

    Each current document contributes its distinct terms (deduplicated inside the row),
    and one partially aggregated count per term follows: no (document, term) shuffle.
    """
    docs = current_reviews(spark, data_dir)
    terms = tx.explode_words(docs.select(F.array_distinct(word_tokens("review")).alias("tokens")))
    df_ = terms.groupBy("word").agg(F.count(F.lit(1)).alias("num_docs"))
    return tx.top_terms(df_, VOCAB_SIZE).select("word", "num_docs")


def approx_hotel_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct reviews per hotel; sketches merge map-side, so hot hotels are cheap."""
    raw = read_table(spark, data_dir, "reviews").select("hotel_id", "review_id")
    return raw.groupBy("hotel_id").agg(
        F.round(F.theta_sketch_estimate(F.theta_sketch_agg("review_id", 14))).cast("long")
        .alias("n_reviews"))


# ---------------------------------------------------------------------------------------
# Expected results of the jobs above, as SQL for DuckDB.

_CURRENT = """
docs AS (
  SELECT review_id, hotel_id, rating, review FROM reviews
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) = 1
), tok AS (
  SELECT review_id, hotel_id, rating, list_filter(string_split(regexp_replace(regexp_replace(
      lower(review), '[\\t\\r\\n]', ' ', 'g'), '[^a-z0-9 ]', '', 'g'), ' '), lambda x: x <> '') AS tokens
  FROM docs
), counts AS (
  SELECT review_id, word, count(*) AS n, any_value(len(tokens)) AS n_tokens,
         any_value(len(list_distinct(tokens))) AS n_terms
  FROM (SELECT review_id, tokens, unnest(tokens) AS word FROM tok) GROUP BY review_id, word
), dfreq AS (
  SELECT word, count(*) AS num_docs FROM counts GROUP BY word
), vocab AS (
  SELECT word, num_docs FROM dfreq ORDER BY num_docs DESC, word LIMIT 100
)"""

REVIEW_TFIDF_SQL = "WITH" + _CURRENT + """
SELECT c.review_id, c.word, c.n / c.n_tokens * ln((SELECT count(*) FROM docs) / v.num_docs) AS tf_idf
FROM counts c JOIN vocab v USING (word)"""

TOP_REVIEW_TERMS_SQL = "WITH" + _CURRENT + """
SELECT CAST(row_number() OVER (ORDER BY num_docs DESC, word) AS INTEGER) AS rank, word, num_docs
FROM vocab"""

REVIEW_TERM_COUNTS_SQL = "WITH" + _CURRENT + " SELECT review_id, word, n FROM counts"

REVIEW_LENGTHS_SQL = "WITH" + _CURRENT + """
SELECT review_id, coalesce(len(tokens), 0) AS n_tokens,
       coalesce(len(list_distinct(tokens)), 0) AS n_terms FROM tok"""

REVIEW_TERM_FREQUENCY_SQL = "WITH" + _CURRENT + """
SELECT review_id, word, n / n_tokens AS tf_tokens, n / n_terms AS tf_terms FROM counts"""

REVIEW_DOCUMENT_FREQUENCY_SQL = "WITH" + _CURRENT + " SELECT word, num_docs FROM dfreq"

REVIEW_TOKENS_SQL = "WITH" + _CURRENT + """
SELECT review_id, CAST(pos AS INTEGER) AS pos, tokens[pos] AS token
FROM (SELECT review_id, tokens, unnest(range(1, len(tokens) + 1)) AS pos FROM tok)"""

REVIEW_CORPUS_SIZE_SQL = """
SELECT count(DISTINCT review_id) AS n_docs, count(*) AS n_rows FROM reviews"""

REVIEW_TERMS_FOR_IDS_SQL = "WITH" + _CURRENT + """
SELECT review_id, word, n FROM counts
WHERE review_id IN (SELECT DISTINCT review_id FROM reviews ORDER BY review_id LIMIT 5)"""

REVIEW_DEDUP_SQL = "SELECT DISTINCT * FROM reviews"

REVIEW_UPSERT_SQL = """
SELECT review_id, hotel_id, rating, review, posted_at, ingested_at FROM reviews
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) = 1"""

REVIEW_CSV_ROUNDTRIP_SQL = "SELECT * FROM reviews"

REVIEW_TFIDF_AS_CODED_SQL = """
WITH docs AS (
  SELECT review_id, review FROM reviews
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) = 1
), tok AS (
  SELECT review_id, string_split(lower(regexp_replace(review, '[^a-z0-9 ]', '', 'g')), ' ') AS tokens
  FROM docs
), counts AS (
  SELECT review_id, word, count(*) AS n, any_value(len(list_distinct(tokens))) AS n_terms
  FROM (SELECT review_id, tokens, unnest(tokens) AS word FROM tok) GROUP BY review_id, word
), dfreq AS (SELECT word, count(*) AS num_docs FROM counts GROUP BY word)
SELECT c.review_id, c.word, c.n / c.n_terms * ln((SELECT count(*) FROM docs) / d.num_docs) AS tf_idf
FROM counts c JOIN dfreq d USING (word)"""

REVIEW_TERM_PIVOT_SQL = "WITH" + _CURRENT + """,
picked AS (SELECT * FROM counts WHERE word IN ('great','clean','staff','breakfast','dirty','rude')),
pdf AS (SELECT word, count(*) AS num_docs FROM picked GROUP BY word),
scored AS (SELECT p.review_id, p.word, p.n / p.n_tokens * ln((SELECT count(*) FROM docs) / d.num_docs) AS s
           FROM picked p JOIN pdf d USING (word))
SELECT review_id,
  coalesce(max(s) FILTER (WHERE word = 'great'), 0.0) AS t_great,
  coalesce(max(s) FILTER (WHERE word = 'clean'), 0.0) AS t_clean,
  coalesce(max(s) FILTER (WHERE word = 'staff'), 0.0) AS t_staff,
  coalesce(max(s) FILTER (WHERE word = 'breakfast'), 0.0) AS t_breakfast,
  coalesce(max(s) FILTER (WHERE word = 'dirty'), 0.0) AS t_dirty,
  coalesce(max(s) FILTER (WHERE word = 'rude'), 0.0) AS t_rude
FROM scored GROUP BY review_id"""

_GROUP_TOP = """
WITH docs AS (
  SELECT review_id, hotel_id, rating, review FROM reviews
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) = 1
), occ AS (
  SELECT {g} AS g, unnest(list_filter(string_split(regexp_replace(regexp_replace(
      lower(review), '[\\t\\r\\n]', ' ', 'g'), '[^a-z0-9 ]', '', 'g'), ' '), lambda x: x <> '')) AS word
  FROM docs {where}
), counts AS (SELECT g, word, count(*) AS n FROM occ GROUP BY g, word),
tot AS (SELECT g, sum(n) AS total FROM counts GROUP BY g),
dfreq AS (SELECT word, count(*) AS num_docs FROM counts GROUP BY word),
ng AS (SELECT count(DISTINCT {g}) AS n FROM docs {where}),
scored AS (
  SELECT c.g, c.word, c.n / t.total * ln((SELECT n FROM ng) / d.num_docs) AS tf_idf
  FROM counts c JOIN tot t USING (g) JOIN dfreq d USING (word)
)
SELECT g AS {g}, CAST(rank AS INTEGER) AS rank, word, tf_idf FROM (
  SELECT *, row_number() OVER (PARTITION BY g ORDER BY tf_idf DESC, word) AS rank FROM scored)
WHERE rank <= {k}"""

HOTEL_TFIDF_SQL = _GROUP_TOP.format(g="hotel_id", where="", k=10)
RATING_TOP_TERMS_SQL = _GROUP_TOP.format(g="rating", where="WHERE rating IS NOT NULL", k=20)

DOCUMENT_TFIDF_SQL = """
WITH tok AS (
  SELECT doc_id, list_filter(string_split(regexp_replace(regexp_replace(
      lower(text), '[\\t\\r\\n]', ' ', 'g'), '[^a-z0-9 ]', '', 'g'), ' '), lambda x: x <> '') AS tokens
  FROM documents
), counts AS (
  SELECT doc_id, word, count(*) AS n, any_value(len(tokens)) AS n_tokens
  FROM (SELECT doc_id, tokens, unnest(tokens) AS word FROM tok) GROUP BY doc_id, word
), dfreq AS (SELECT word, count(*) AS num_docs FROM counts GROUP BY word),
vocab AS (SELECT word, num_docs FROM dfreq ORDER BY num_docs DESC, word LIMIT 100)
SELECT c.doc_id, c.word, c.n / c.n_tokens * ln((SELECT count(*) FROM documents) / v.num_docs) AS tf_idf
FROM counts c JOIN vocab v USING (word)"""

HOTEL_MONTHLY_RATING_TREND_SQL = """
WITH cur AS (
  SELECT review_id, hotel_id, rating, posted_at FROM reviews
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) = 1)
SELECT hotel_id, CAST(date_trunc('month', posted_at) AS DATE) AS month, count(*) AS n_reviews,
       avg(rating) AS avg_rating
FROM cur GROUP BY hotel_id, CAST(date_trunc('month', posted_at) AS DATE)"""

REVIEW_SEARCH_SQL = "WITH" + _CURRENT.rstrip() + """,
phrases AS (SELECT unnest(['dirty noisy room', 'friendly helpful staff', 'great breakfast view']) AS phrase),
wanted AS (SELECT DISTINCT phrase, unnest(string_split(phrase, ' ')) AS word FROM phrases),
freq AS (SELECT word, count(*) AS num_docs FROM counts GROUP BY word),
scores AS (
  SELECT phrase, review_id, sum(n / n_tokens * ln((SELECT count(*) FROM docs) / num_docs)) AS score
  FROM wanted JOIN counts USING (word) JOIN freq USING (word) GROUP BY phrase, review_id)
SELECT phrase, CAST(row_number() OVER (PARTITION BY phrase ORDER BY round(score, 9) DESC, review_id) AS INTEGER) AS rank,
       review_id, score
FROM scores QUALIFY rank <= 10"""

RISING_REVIEW_TERMS_SQL = """
WITH docs AS (
  SELECT CAST(date_trunc('month', posted_at) AS DATE) AS month, list_distinct(list_filter(string_split(regexp_replace(
      regexp_replace(lower(review), '[\\t\\r\\n]', ' ', 'g'), '[^a-z0-9 ]', '', 'g'), ' '), lambda x: x <> '')) AS tokens
  FROM (SELECT * FROM reviews QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) = 1)
), sizes AS (SELECT month, count(*) AS n FROM docs GROUP BY month),
counts AS (SELECT month, word, count(*) AS d FROM (SELECT month, unnest(tokens) AS word FROM docs) GROUP BY month, word),
rise AS (
  SELECT c.month, c.word, c.d AS num_docs, c.d / s.n AS share, c.d / s.n - coalesce(b.d, 0) / p.n AS change,
         c.d * p.n - coalesce(b.d, 0) * s.n AS exact
  FROM counts c JOIN sizes s USING (month) JOIN sizes p ON p.month = c.month - INTERVAL 1 MONTH
  LEFT JOIN counts b ON b.month = p.month AND b.word = c.word)
SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY exact DESC, word) AS INTEGER) AS rank,
       word, num_docs, share, change
FROM rise WHERE exact > 0 QUALIFY rank <= 10"""
