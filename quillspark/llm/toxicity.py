"""Toxic documents, and the sentences that make them so, learned from document labels alone.

Multiple-instance learning: a document is toxic if any of its sentences is.  Each sentence
gets a probability from the words in it, and the document's is their noisy-or,
``1 - prod(1 - p)``.  Training pushes document probabilities towards document labels; which
sentence is to blame comes out by itself.  A sentence without any telling feature has no chance of
being toxic, so clean documents of any length score 0.

Features are words and word beginnings, so that endings of a known stem count too.  Null texts
count as empty; a text without words scores 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.llm.words import slices, words
from quillspark.session import read_table
from quillspark.storage import stored

BUCKETS = 1 << 18
HEADS = (4, 5)
THRESHOLD = 0.3
# Labelled rows that training takes at most, and the longest text (characters) among them.
MOST_ROWS = 8000
# Likelihood ratio from which a feature may count: about one chance hit in a hundred thousand.
TELLING = 20.0
TEXT_BYTES = 4 << 20

_STOPS = np.zeros(256, bool)
_STOPS[list(b".!?\n")] = True


class Sentences(NamedTuple):
    """``features[:, w]`` are the buckets of word w; sentence s has the words from ``first[s]``
    on, and text t the sentences ``bounds[t]:bounds[t + 1]``."""

    features: np.ndarray
    first: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    limits: np.ndarray


def sentences(texts: pa.Array) -> Sentences:
    w = words(texts, HEADS)
    stops = np.concatenate([[0], np.cumsum(_STOPS[w.data])])[w.starts]
    new = np.diff(stops, prepend=-1) > 0
    new[w.bounds[:-1][w.bounds[:-1] < len(new)]] = True
    # A word said many times over counts once.
    kept = new.copy()
    kept[1:] |= w.hashes[1:] != w.hashes[:-1]
    first = np.flatnonzero(new[kept])
    bounds = np.concatenate([[0], np.cumsum(kept)])[w.bounds]
    hashes = np.vstack([w.hashes[None], w.heads + np.arange(1, len(HEADS) + 1, dtype=np.uint64)[:, None]])
    return Sentences((hashes[:, kept] % np.uint64(BUCKETS)).astype(np.int64), first,
                     np.searchsorted(first, bounds), w.starts[kept], w.ends[kept], w.data, w.limits)


class Model(NamedTuple):
    weights: np.ndarray
    bias: float

    def logits(self, s: Sentences) -> np.ndarray:
        """Log-odds of each sentence; minus infinity where no feature is telling."""
        if not len(s.first):
            return np.zeros(0)
        telling = np.logical_or.reduceat((self.weights[s.features] > 0).any(axis=0), s.first)
        return np.where(telling, self.sums(s.features, s.first), -np.inf)

    def sums(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        return np.add.reduceat(self.weights[features].sum(axis=0, dtype=np.float64), first) + self.bias


def _softplus(z: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, z)


def _chance(z: np.ndarray) -> np.ndarray:
    return np.exp(-_softplus(-z))


def _document_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0.0], np.cumsum(values)])[bounds])


def _seen(s: Sentences, label: np.ndarray) -> np.ndarray:
    """In how many clean and toxic texts each feature stands."""
    seen = np.zeros((2, BUCKETS), np.int64)
    owner = np.repeat(np.arange(len(label)), np.diff(np.append(s.first, s.features.shape[1])[s.bounds]))
    for f in s.features:
        pairs = np.unique(owner * BUCKETS + f)
        for k in (0, 1):
            seen[k] += np.bincount(pairs[label[pairs // BUCKETS] == k] % BUCKETS, minlength=BUCKETS)
    return seen


def _telling(seen: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """Log-odds of the features found in toxic documents far more often than chance would put
    them there (by a likelihood ratio test), 0 for all others."""
    share = documents[1] / max(documents.sum(), 1)
    expected = np.stack([1 - share, share]).reshape(2, 1) * seen.sum(axis=0)
    ratio = 2 * (seen * np.log(np.maximum(seen, 1) / np.maximum(expected, 1e-9))).sum(axis=0)
    odds = np.log((seen[1] + 0.5) / (seen[0] + 0.5)) - np.log((documents[1] + 0.5) / (documents[0] + 0.5))
    return np.where((ratio > TELLING) & (odds > 0), odds, 0.0)


def _telling_words(s: Sentences, weights: np.ndarray) -> Iterator[tuple[bytes, list[int]]]:
    """What a text teaches: the features of its words that have a telling one, and how many such words
    each sentence has.  All else has no part in a score."""
    words_ = np.flatnonzero((weights[s.features] > 0).any(axis=0))
    sentence = np.searchsorted(s.first, words_, "right") - 1
    edges = np.searchsorted(sentence, s.bounds)
    for a, z in zip(edges[:-1].tolist(), edges[1:].tolist()):
        yield s.features[:, words_[a:z]].astype("<i4").tobytes(), np.unique(sentence[a:z], return_counts=True)[1].tolist()


def fit(features: list[np.ndarray], sizes: list[list[int]], toxic: np.ndarray, weights: np.ndarray,
        epochs: int = 8, batch: int = 256, rate: float = 0.1) -> Model:
    """Fit the telling features' weights by stochastic descent with a step size for each (Adagrad).

    ``features`` and ``sizes`` are those of :func:`_telling_words` for each text.
    """
    order = np.random.default_rng(0).permutation(len(toxic))
    batches = []
    for rows in np.array_split(order, max(1, len(order) // batch)):
        words_ = np.array([n for r in rows for n in sizes[r]], np.int64)
        if len(words_):
            batches.append((np.concatenate([features[r] for r in rows], axis=1), np.cumsum(words_) - words_, words_,
                            np.concatenate([[0], np.cumsum([len(sizes[r]) for r in rows])]), toxic[rows]))
    bias, telling = -9.0, weights > 0
    squares, bias_squares = np.full(BUCKETS, 1e-4), 1e-2
    for _ in range(epochs):
        for f, first, words_, bounds, label in batches:
            z = Model(weights, bias).sums(f, first)
            # -log of the chance that no sentence is toxic
            total = np.maximum(_document_sums(_softplus(z), bounds), 1e-9)
            slope = np.where(label == 1, -1 / np.expm1(np.minimum(total, 50)), 1.0) / len(label)
            change = np.repeat(slope, np.diff(bounds)) * _chance(z)
            by_word = np.repeat(change, words_)
            gradient = telling * sum(np.bincount(row, by_word, BUCKETS) for row in f)
            squares += gradient ** 2
            weights = weights - rate * gradient / np.sqrt(squares)
            bias_squares += change.sum() ** 2
            bias -= rate * change.sum() / np.sqrt(bias_squares)
    return Model(weights.astype(np.float32), float(bias))


def learn(docs: DataFrame, labels: DataFrame, most_rows: int = MOST_ROWS) -> Model:
    """Train on up to ``most_rows`` labelled documents, chosen by a hash of their doc_id.

    Whole texts are read in Spark tasks; only counts of features and the telling words reach the driver.
    """
    chosen = (labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "toxic").limit(most_rows))
    rows = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                  .select(F.xxhash64("doc_id", "text").alias("key"), "text", (F.col("toxic") == 1).cast("int").alias("toxic")), "labelled-texts")

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Sentences]]:
        for batch in batches:
            for start, part in slices(batch.column("text"), TEXT_BYTES):
                yield batch.slice(start, len(part)), sentences(part)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, BUCKETS), np.int64)
        for batch, s in parts(batches):
            seen += _seen(s, batch.column("toxic").to_numpy())
        toxic, feature = np.nonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(toxic), pa.array(feature), pa.array(seen[toxic, feature])], ["toxic", "feature", "n"])

    counts = rows.mapInArrow(count, "toxic long, feature long, n long").groupBy("toxic", "feature").agg(F.sum("n").alias("n")).toArrow()
    seen, documents = np.zeros((2, BUCKETS)), np.zeros(2)
    seen[counts["toxic"].to_numpy(), counts["feature"].to_numpy()] = counts["n"].to_numpy()
    for toxic, n in rows.groupBy("toxic").count().collect():
        documents[toxic] = n
    weights = _telling(seen, documents)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, s in parts(batches):
            features, sizes = zip(*_telling_words(s, weights))
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("toxic"), pa.array(features, pa.binary()),
                                              pa.array(sizes, pa.list_(pa.int64()))], ["key", "toxic", "features", "sizes"])

    picked = rows.mapInArrow(pick, "key long, toxic int, features binary, sizes array<long>").toArrow().sort_by([("key", "ascending"), ("toxic", "ascending")])
    features = [np.frombuffer(f.as_py(), "<i4").reshape(len(HEADS) + 1, -1) for f in picked["features"]]
    return fit(features, picked["sizes"].to_pylist(), picked["toxic"].to_numpy(), weights)


def _score(texts: pa.Array, model: Model) -> Iterator[tuple[float, list[dict]]]:
    for _, part in slices(texts, TEXT_BYTES):
        s = sentences(part)
        z = model.logits(s)
        scores = -np.expm1(-_document_sums(_softplus(z), s.bounds))
        chance = _chance(z)
        blamed = [[] for _ in range(len(part))]
        worst = np.flatnonzero(chance >= THRESHOLD)
        if len(worst):
            letters = np.concatenate([[0], np.cumsum((s.data & 0xC0) != 0x80)])
            last = np.append(s.first[1:], s.features.shape[1])[worst] - 1
            owner = np.searchsorted(s.bounds, worst, "right") - 1
            before = letters[s.limits[owner]]
            for t, a, z_, p in zip(owner.tolist(), (letters[s.starts[s.first[worst]]] - before).tolist(),
                                   (letters[s.ends[last]] - before).tolist(), chance[worst].tolist()):
                blamed[t].append({"start": a, "end": z_, "score": p})
        yield from zip(np.clip(scores, 0, 1).tolist(), blamed)


def toxicity(text: Column, model: Model) -> Column:
    """Struct of ``score`` (0 to 1) and ``sentences``: start, end (characters) and score of
    every sentence that is toxic by itself."""
    kind = "score double, sentences array<struct<start:int,end:int,score:double>>"

    @F.arrow_udf(kind)
    def score_texts(texts: pa.Array) -> pa.Array:
        scores, blamed = zip(*_score(texts, model)) if len(texts) else ((), ())
        place = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
        return pa.StructArray.from_arrays(
            [pa.array(scores, pa.float64()), pa.array(blamed, pa.list_(place))], ["score", "sentences"])

    return score_texts(text)


def remainder(doc_id: Column, parts: int) -> Column:
    """Which of ``parts`` a document falls into, by the CRC of its id as text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % parts


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, having learned from the labels of three quarters of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = remainder(F.col("doc_id"), 4) == 2
    model = learn(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), model).alias("t")).select(
        "doc_id", "held_out", F.col("t.score").alias("score"),
        (F.col("t.score") >= THRESHOLD).cast("int").alias("predicted"), F.col("t.sentences").alias("sentences"))
