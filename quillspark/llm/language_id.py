"""The language of texts and web pages, from all evidence at once.

By Bayes' rule the probabilities of four kinds of evidence are multiplied:

- the text: character trigrams, with frequencies learned from labelled texts;
- the language that the page's markup declares;
- the suffix of its address, such as ``fr``;
- its host: hosts mostly keep to one language.

How often markup and suffixes tell the truth, and which languages a host writes in, is counted
over all rows by grouped aggregation, taking each row's most likely language by its text alone.
A host with few rows leans on its domain, and a domain on the whole table.  A row's own count is
taken off its host's first.  Missing evidence says nothing; a row with none has the most common
language.
"""

from __future__ import annotations

from collections.abc import Iterator

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.llm.html_text import main_text
from quillspark.storage import stored
from quillspark.llm.words import slices, utf8
from quillspark.session import read_table

BUCKETS = 1 << 16
# Labelled texts to learn from: about so many, the same number for each language.
MOST_ROWS, FEWEST_ROWS = 8000, 50
TEXT_BYTES = 4 << 20
# Rows that a host's domain, and a domain's whole table, count for in its mixture.
PRIOR_ROWS = 5.0

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
_FOLD[[9, 10, 11, 12, 13]] = 32


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of the three bytes from each byte on (``BUCKETS`` where a text ends before),
    and where each text begins."""
    data, limits = utf8(texts)
    if len(data) < 3:
        return np.full(len(data), BUCKETS), limits
    letters = _FOLD[data]
    code = (letters[:-2] << np.uint32(16) | letters[1:-1] << np.uint32(8) | letters[2:]) * np.uint32(0x9E3779B1)
    code = np.append(code >> np.uint32(16), [BUCKETS, BUCKETS]).astype(np.int64)
    for back in (1, 2):
        code[np.maximum(limits[1:] - back, 0)] = BUCKETS
    return code, limits


def learn(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages, and the log-frequency of each trigram in each, from columns doc_id, text and lang."""
    labelled = docs.where("lang IS NOT NULL AND text != ''")
    counts = dict(map(tuple, labelled.groupBy("lang").count().collect()))
    names = sorted(counts)
    each = max(FEWEST_ROWS, MOST_ROWS // max(1, len(names)))
    one_in = F.coalesce(*[F.when(F.col("lang") == name, max(1, counts[name] // each)) for name in names], F.lit(1))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(names), BUCKETS + 1), np.int64)
        for batch in batches:
            own = batch.column("at").to_numpy()
            for start, part in slices(batch.column("text"), TEXT_BYTES):
                code, limits = _trigrams(part)
                at = np.repeat(own[start:start + len(part)], np.diff(limits))
                sums += np.bincount(at * (BUCKETS + 1) + code, minlength=sums.size).reshape(sums.shape)
        at, bucket = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(bucket), pa.array(sums[at, bucket])], ["at", "bucket", "n"])

    place = F.array_position(F.array(*map(F.lit, names)), F.col("lang")) - 1 if names else F.lit(0)
    counts = (labelled.where(F.pmod(F.xxhash64("doc_id"), one_in) == 0).select("text", place.cast("long").alias("at"))
              .mapInArrow(count, "at long, bucket long, n long").groupBy("at", "bucket").agg(F.sum("n").alias("n")).toArrow())
    table = np.zeros((len(names), BUCKETS + 1), np.float32)
    n = np.full(table.shape, 0.1)
    n[counts["at"].to_numpy(), counts["bucket"].to_numpy()] += counts["n"].to_numpy()
    table[:, :BUCKETS] = np.log(n[:, :BUCKETS] / n[:, :BUCKETS].sum(axis=1, keepdims=True))
    return names, table


def _likelihoods(text: Column, table: np.ndarray) -> Column:
    """Log-likelihood of each text in each language.  A letter is in three trigrams, so their
    sum is divided by three."""
    @F.arrow_udf("array<double>")
    def score(texts: pa.Array) -> pa.Array:
        out = []
        for _, part in slices(texts, TEXT_BYTES):
            code, limits = _trigrams(part)
            sums = [np.diff(np.concatenate([[0.0], np.cumsum(row[code], dtype=np.float64)])[limits]) / 3 for row in table]
            out += np.stack(sums, axis=1).tolist() if sums else [[]] * len(part)
        return pa.array(out, pa.list_(pa.float64()))

    return score(text)


def _counts(rows: DataFrame, keys: list[str], names: list[str], label: str) -> DataFrame:
    """How many rows of each group are in each language by their text; stored, so that a join
    can split the rows of a large group."""
    columns = [F.count(F.when(F.col("text_lang") == name, 1)).cast("double") for name in names]
    return stored(rows.where(" AND ".join(f"{k} IS NOT NULL" for k in keys)).groupBy(*keys)
                  .agg(F.array(*columns).alias(label)), label)


def _mixed(own: Column, above: Column) -> Column:
    """Shares of each language in a group, leaning on the shares one level up."""
    total = F.aggregate(own, F.lit(0.0), lambda a, b: a + b)
    return F.zip_with(own, above, lambda n, share: (n + PRIOR_ROWS * share) / (total + PRIOR_ROWS))


def identify(rows: DataFrame, names: list[str], table: np.ndarray) -> DataFrame:
    """Add ``lang``, its ``probability`` and ``text_lang`` (by the text alone) to rows with the
    columns text, declared, suffix, host and domain; these five are dropped."""
    best = F.array_position("likelihood", F.array_max("likelihood")).cast("int")
    languages = F.array(*map(F.lit, names))
    scored = stored(rows.withColumn("likelihood", _likelihoods(F.coalesce("text", F.lit("")), table)).drop("text")
                    .withColumn("text_lang", F.when(F.array_min("likelihood") < F.array_max("likelihood"),
                                                    F.get(languages, best - 1))), "language-evidence")
    total = scored.agg(*[F.count(F.when(F.col("text_lang") == n, 1)) for n in names]).first()
    everywhere = F.array(*[F.lit((n + 1.0) / (sum(total) + len(names))) for n in total])
    none = F.array_repeat(F.lit(0.0), len(names))
    joined = scored
    for keys, label in ((["domain"], "in_domain"), (["domain", "host"], "in_host"), (["declared"], "in_declared"),
                        (["suffix"], "in_suffix")):
        joined = joined.join(_counts(scored, keys, names, label), keys, "left")
    own = F.transform(languages, lambda n: F.when(n == F.col("text_lang"), 1.0).otherwise(0.0))

    def others(label: str) -> Column:
        return F.zip_with(F.coalesce(label, none), own, lambda n, mine: F.greatest(n - mine, F.lit(0.0)))

    host = _mixed(others("in_host"), _mixed(others("in_domain"), everywhere))
    # What a declaration or suffix says is its group's shares against those of the whole table.
    evidence = [F.col("likelihood"), F.transform(host, lambda p: F.log(p))] + [
        F.zip_with(_mixed(others(label), everywhere), everywhere, lambda p, q: F.log(p / q))
        for label in ("in_declared", "in_suffix")]
    posterior = reduce(lambda a, b: F.zip_with(a, b, lambda x, y: x + y), evidence)
    decided = joined.select("*", posterior.alias("posterior")).withColumn("top", F.array_max("posterior"))
    weight = F.aggregate("posterior", F.lit(0.0), lambda a, x: a + F.exp(x - F.col("top")))
    return decided.select(
        *[c for c in rows.columns if c not in ("text", "declared", "suffix", "host", "domain")],
        F.get(languages, F.array_position("posterior", F.col("top")).cast("int") - 1).alias("lang"),
        (1 / weight).alias("probability"), "text_lang")


def page_evidence(pages: DataFrame) -> DataFrame:
    """page_id with main text, declared language, suffix, host and domain of web pages."""
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z]+://([^/:?#]+)", 1))
    declared = F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), r"""(?i)<html[^>]*\slang=["']?([a-z]+)""", 1))
    known = F.when(host != "", host)
    return pages.select("page_id", main_text(F.col("html")).alias("text"), F.when(declared != "", declared).alias("declared"),
                        F.element_at(F.split(known, r"\."), -1).alias("suffix"), known.alias("host"),
                        F.regexp_extract(known, r"([^.]+\.[^.]+)$", 1).alias("domain"))


def text_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document (by its text and source) and of every web page."""
    docs = read_table(spark, data_dir, "documents")
    none = F.lit(None).cast("string")
    texts = docs.select("doc_id", F.lit(None).cast("long").alias("page_id"), "text", none.alias("declared"),
                        none.alias("suffix"), F.col("source").alias("host"), F.lit("documents").alias("domain"))
    pages = page_evidence(read_table(spark, data_dir, "pages")).withColumn("doc_id", F.lit(None).cast("long"))
    return identify(texts.unionByName(pages), *learn(docs))
