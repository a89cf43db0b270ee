"""Jobs over phrases in the current hotel reviews: set expressions, and an index for exact phrases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.operators import phrases as ph
from quillspark.plans.reviews import current_reviews
from quillspark.session import new_work_dir, read_table

PHRASES = ("changed my mind", "clean room", "not clean", "Check-in desk", "ok ok")


def review_fixed_expressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word pairs that stand together in reviews far more often than chance would put them."""
    return ph.fixed_expressions(current_reviews(spark, data_dir), "review")


def review_phrase_lookup(spark: SparkSession, data_dir: str, phrases=PHRASES) -> DataFrame:
    """Current reviews that hold each phrase word for word, found in a stored index alone.

    The index is written from the first half of the feed (by arrival time) and then updated with the rest.
    """
    feed = read_table(spark, data_dir, "reviews").select("review_id", "review", "ingested_at")
    index = ph.PhraseIndex(spark, new_work_dir(spark, "phrase-index"))
    first, last = feed.agg(F.min("ingested_at"), F.max("ingested_at")).first()
    middle = F.lit(first + (last - first) / 2 if first is not None else None).cast("timestamp")
    early = F.coalesce(F.col("ingested_at") <= middle, F.lit(True))
    for delivery in (feed.where(early), feed.where(~early)):
        index.add(delivery, "review_id", "ingested_at", "review")
    return index.find(phrases).withColumnRenamed("key", "review_id")


_TOKENS = r"""list_filter(string_split(regexp_replace(regexp_replace(lower({text}), '[\t\r\n]', ' ', 'g'), '[^a-z0-9 ]', '', 'g'), ' '),
      lambda x: x <> '')"""

_CURRENT = f"""docs AS (
  SELECT review_id, {_TOKENS.format(text='review')} AS tokens FROM reviews
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) = 1)"""

REVIEW_FIXED_EXPRESSIONS_SQL = f"""
WITH {_CURRENT},
pairs AS (SELECT tokens[i] AS word_a, tokens[i + 1] AS word_b FROM (SELECT tokens, unnest(range(1, len(tokens))) AS i FROM docs)),
counts AS (SELECT word_a, word_b, count(*) AS o FROM pairs GROUP BY ALL),
cells AS (
  SELECT word_a, word_b, o, CAST(sum(o) OVER (PARTITION BY word_a) AS DOUBLE) AS a,
         CAST(sum(o) OVER (PARTITION BY word_b) AS DOUBLE) AS b, CAST(sum(o) OVER () AS DOUBLE) AS n
  FROM counts),
scores AS (
  SELECT *, 2 * (o * ln(o * n / (a * b)) + CASE WHEN a > o THEN (a - o) * ln((a - o) * n / (a * (n - b))) ELSE 0 END
    + CASE WHEN b > o THEN (b - o) * ln((b - o) * n / ((n - a) * b)) ELSE 0 END
    + CASE WHEN n - a - b + o > 0 THEN (n - a - b + o) * ln((n - a - b + o) * n / ((n - a) * (n - b))) ELSE 0 END) AS score
  FROM cells WHERE o >= 5 AND o * n > a * b)
SELECT word_a, word_b, o AS n_pairs, score FROM scores WHERE score >= 10.83
"""

REVIEW_PHRASE_LOOKUP_SQL = f"""
WITH {_CURRENT},
phrases AS (
  SELECT phrase, {_TOKENS.format(text='phrase')} AS words
  FROM (SELECT unnest(['changed my mind', 'clean room', 'not clean', 'Check-in desk', 'ok ok']) AS phrase)),
starts AS (SELECT review_id, tokens, unnest(range(1, len(tokens) + 1)) AS i FROM docs)
SELECT phrase, review_id, count(*) AS n
FROM starts JOIN phrases ON tokens[i] = words[1] AND tokens[i:i + len(words) - 1] = words
GROUP BY phrase, review_id
"""
