"""Score texts with a log-bilinear language model, and with plain word frequencies.

The model predicts a word from the two before it.  Each word has a vector as context and one as
target; the context vectors, each turned by a matrix for its distance, add up to a prediction
whose product with the target vector is the word's score.  It is trained by noise-contrastive
estimation: tell real next words from words drawn by frequency, which needs no normalisation.

All training texts take part.  Every Spark task goes through its share of them with a copy of the
vectors; the changes are summed up block by block, and the next round starts from the result.

Afterwards probabilities are normalised exactly, in two steps: first among classes of words with
similar target vectors, then among the words of one class.  Each step compares about as many
vectors as the square root of their number.

The number of words with vectors grows with the square root of the training tokens.  All others
share one symbol, and the symbol's probability is divided among them by their smoothed counts.
Null texts count as empty; every text ends with an end token.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.storage import stored
from quillspark.llm.toxicity import remainder
from quillspark.llm.words import slices, words
from quillspark.session import read_table

# The end token's place among word hashes, and its symbol; it also stands before a text.
END, END_SYMBOL, RARE = np.int64(0), 1, 0
# Symbols at up to ``FEW_TOKENS`` training tokens (four times the tokens have twice the symbols),
# and words whose counts every task holds at least.
SYMBOLS, FEW_TOKENS, HEAD = 1024, 1 << 16, 1 << 18
# A round trains on one of ``PARTS`` parts of the texts; small tables are gone through repeatedly.
PARTS, ENOUGH_TOKENS, MOST_PASSES = 4, 1 << 22, 4
# Changes of a word that occurs up to so often in a round add up; those of others are averaged.
STEADY = 50
# Numbers in a block of changes, and tokens that a task trains on at once.
BLOCK, CHUNK = 1 << 14, 1 << 20
# Frequent symbols that are classes by themselves.
SINGLE = 128
TEXT_BYTES = 4 << 20
# Predictions that are compared with targets at once.
STEP = 512
# Distinct words that a task counts before it hands them on.
COUNTED = 1 << 20


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of each text with an end token after them, and where each text begins."""
    w = words(texts)
    return (np.insert(w.hashes.view(np.int64), w.bounds[1:], END),
            w.bounds + np.arange(len(w.bounds)))


def _sum_by_word(word: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(word, kind="stable")
    first = np.flatnonzero(np.diff(word[order], prepend=~word[order[:1]]) != 0)
    return word[order][first], np.add.reduceat(n[order], first)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[tuple[np.ndarray, np.ndarray]] = []
    size = 0

    def merged() -> pa.RecordBatch:
        word, n = _sum_by_word(*map(np.concatenate, zip(*held)))
        return pa.RecordBatch.from_arrays([pa.array(word), pa.array(n)], ["word", "n"])

    for batch in batches:
        for _, part in slices(batch.column("text"), TEXT_BYTES):
            held.append(np.unique(tokens(part)[0], return_counts=True))
            size += len(held[-1][0])
            if size > COUNTED:
                yield merged()
                held, size = [], 0
    if held:
        yield merged()


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n): occurrences of every word hash in all texts, the end token included."""
    return docs.select("text").mapInArrow(_count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Vocabulary(NamedTuple):
    """Sorted word hashes with counts and symbols, and totals over all words and rare ones."""

    word: np.ndarray
    n: np.ndarray
    symbol: np.ndarray
    total: int
    kinds: int
    rare_total: int
    rare_kinds: int
    size: int

    def find(self, word: np.ndarray) -> np.ndarray:
        """Places of the words, or -1."""
        if not len(self.word):
            return np.full(len(word), -1)
        at = np.minimum(np.searchsorted(self.word, word), len(self.word) - 1)
        return np.where(self.word[at] == word, at, -1)

    def symbols(self, at: np.ndarray, word: np.ndarray) -> np.ndarray:
        known = np.where(at >= 0, self.symbol[at], RARE) if len(self.word) else np.zeros(len(at), np.int64)
        return np.where(word == END, END_SYMBOL, known)

    def frequencies(self) -> np.ndarray:
        """Occurrences of each symbol."""
        counts = np.zeros(self.size)
        named = self.symbol != RARE
        counts[self.symbol[named]] = self.n[named]
        counts[END_SYMBOL] = self.n[self.word == END].sum()
        counts[RARE] = self.rare_total
        return counts


def vocabulary(counts: DataFrame) -> Vocabulary:
    total, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    size = int(SYMBOLS * max(1.0, total / FEW_TOKENS) ** 0.5)
    # The lowest count from which at most so many words remain, to a sixteenth of a power of two.
    level = F.floor(16 * F.log2("n"))
    lowest, held = 0, 0
    for at, words_ in sorted(map(tuple, counts.groupBy(level).count().collect()), reverse=True):
        held += words_
        if held > max(HEAD, 2 * size):
            lowest = at + 1
            break
    top = counts.where((level >= lowest) | (F.col("word") == F.lit(int(END)))).toArrow()
    order = np.lexsort((top["word"].to_numpy(), -top["n"].to_numpy()))
    word, n = top["word"].to_numpy()[order], top["n"].to_numpy()[order]
    own = (np.cumsum(word != END) <= size - 2) & (word != END)
    symbol = np.where(own, np.cumsum(own) + END_SYMBOL, RARE)
    named = own | (word == END)
    order = np.argsort(word)
    return Vocabulary(word[order], n[order], symbol[order], int(total), int(kinds),
                      int(total - n[named].sum()), int(kinds - named.sum()), size)


class Model(NamedTuple):
    """Vectors ready for scoring.  ``before[k][v]`` is what symbol v adds to a prediction k + 1 places
    on; class c has the symbols ``members[bounds[c]:bounds[c + 1]]``."""

    before: np.ndarray
    target: np.ndarray
    bias: np.ndarray
    members: np.ndarray
    bounds: np.ndarray
    class_of: np.ndarray
    class_target: np.ndarray
    class_bias: np.ndarray

    def log_probabilities(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Log-probability (base e) of each symbol after the two before it."""
        return self.after(symbols, *_contexts(symbols, bounds))

    def after(self, symbols: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Log-probability of each symbol after (..., second, first)."""
        # The same two words often stand before others: each such pair is compared with the classes once.
        pairs, at = np.unique(first * len(self.bias) + second, return_inverse=True)
        predicted = self.before[0][pairs // len(self.bias)] + self.before[1][pairs % len(self.bias)]
        kind = self.class_of[symbols]
        out = _scores(predicted, at, self.class_target, self.class_bias, kind)
        out -= _log_totals(predicted, self.class_target, self.class_bias)[at]
        # The words of each class, and for them each pair once again.
        order = np.flatnonzero(np.diff(self.bounds)[kind] > 1)
        place = kind[order] * len(pairs) + at[order]
        by_place = np.argsort(place, kind="stable")
        order, place = order[by_place], place[by_place]
        new = np.diff(place, prepend=-1) > 0
        contexts, totals = place[new] % max(len(pairs), 1), np.empty(new.sum())
        edges = np.searchsorted(place[new], np.arange(len(self.bounds)) * len(pairs))
        for c in np.flatnonzero(np.diff(edges)):
            own, use = self.members[self.bounds[c]:self.bounds[c + 1]], slice(edges[c], edges[c + 1])
            totals[use] = _log_totals(predicted[contexts[use]], self.target[own], self.bias[own])
        out[order] += _scores(predicted, at[order], self.target, self.bias, symbols[order]) - totals[np.cumsum(new) - 1]
        return out


def _scores(predicted: np.ndarray, at: np.ndarray, target: np.ndarray, bias: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Score of each chosen target for the prediction at its place."""
    out = np.empty(len(at))
    for k in range(0, len(at), STEP):
        use = slice(k, k + STEP)
        out[use] = np.einsum("ij,ij->i", predicted[at[use]], target[chosen[use]]) + bias[chosen[use]]
    return out


def _log_totals(predicted: np.ndarray, target: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Log of each prediction's sum of exponentials over all targets, in blocks that fit the processor's cache."""
    out, across = np.empty(len(predicted)), np.ascontiguousarray(target.T)
    for k in range(0, len(predicted), STEP):
        scores = predicted[k:k + STEP] @ across
        scores += bias
        high = scores.max(axis=1)
        scores -= high[:, None]
        out[k:k + STEP] = high + np.log(np.exp(scores, out=scores).sum(axis=1))
    return out


def _contexts(symbols: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The symbols one and two places before each; end tokens stand before a text."""
    start = bounds[:-1]
    first = np.concatenate([[END_SYMBOL], symbols[:-1]]).astype(np.int64)
    first[start] = END_SYMBOL
    second = np.concatenate([[END_SYMBOL], first[:-1]]).astype(np.int64)
    second[start] = END_SYMBOL
    return first, second


class Vectors(NamedTuple):
    context: np.ndarray
    target: np.ndarray
    bias: np.ndarray
    turns: np.ndarray

    def copy(self) -> Vectors:
        return Vectors(*(part.copy() for part in self))


def start(frequency: np.ndarray, width: int = 32) -> tuple[Vectors, np.ndarray]:
    """Vectors before training, and the log-share of each symbol among all tokens."""
    rng = np.random.default_rng(2)
    log_share = np.log((frequency + 0.5) / (frequency + 0.5).sum()).astype(np.float32)
    context, target = (rng.normal(0, 0.1, (len(frequency), width)).astype(np.float32) for _ in range(2))
    return Vectors(context, target, log_share.copy(), np.stack([np.eye(width, dtype=np.float32)] * 2)), log_share


def fit(vectors: Vectors, squares: Vectors, log_share: np.ndarray, symbols: np.ndarray, bounds: np.ndarray,
        rng: np.random.Generator, batch: int = 1024, noise: int = 128, rate: float = 0.2) -> None:
    """Go through the tokens once by noise-contrastive estimation, changing ``vectors`` and the sums
    of ``squares`` by Adagrad steps."""
    context, target, bias, turns = vectors
    contexts = _contexts(symbols, bounds)
    cumulative = np.cumsum(np.exp(log_share, dtype=np.float64))
    log_noise = np.float32(np.log(noise)) + log_share

    def step(k: int, gradient: np.ndarray, rows) -> None:
        total = squares[k][rows] + gradient ** 2
        squares[k][rows] = total
        vectors[k][rows] -= rate * gradient / np.sqrt(total)

    order = rng.permutation(len(symbols))
    for at in range(0, len(order), batch):
        use = order[at:at + batch]
        word, before = symbols[use], [c[use] for c in contexts]
        drawn = np.minimum(np.searchsorted(cumulative, rng.random(noise)), len(bias) - 1)
        near = [context[b] for b in before]
        predicted = sum(v @ t for v, t in zip(near, turns))
        # Each real word stands against ``noise`` drawn ones, which the batch shares.
        real = (predicted * target[word]).sum(axis=1) + bias[word] - log_noise[word]
        false = predicted @ target[drawn].T + bias[drawn] - log_noise[drawn]
        up = (-1 / (1 + np.exp(np.clip(real, -30, 30)))).astype(np.float32) / batch
        down = (1 / (1 + np.exp(-np.clip(false, -30, 30)))).astype(np.float32) / batch
        back = up[:, None] * target[word] + down @ target[drawn]
        both = np.concatenate([word, drawn])
        for k, rows, gradient in (
                (1, both, np.concatenate([up[:, None] * predicted, down.T @ predicted])),
                (0, np.concatenate(before), np.concatenate([back @ t.T for t in turns])),
                (2, both, np.concatenate([up, down.sum(axis=0)]))):
            by_row = np.argsort(rows, kind="stable")
            first = np.flatnonzero(np.diff(rows[by_row], prepend=-1))
            step(k, np.add.reduceat(gradient[by_row], first), rows[by_row][first])
        for k, v in enumerate(near):
            step(3, v.T @ back, k)


def normalised(vectors: Vectors) -> Model:
    """Deal the symbols into classes by halving them again and again across their widest spread."""
    context, target, bias, turns = vectors
    size = len(bias)
    order = np.argsort(-bias, kind="stable")
    groups = [order[SINGLE:]] if size > SINGLE else []
    while groups and len(groups[0]) > max(1, size ** 0.5):
        halves = []
        for group in groups:
            spread = target[group] - target[group].mean(axis=0)
            along = spread @ np.linalg.eigh(spread.T @ spread)[1][:, -1]
            by_place = group[np.argsort(along, kind="stable")]
            halves += [by_place[len(group) // 2:], by_place[:len(group) // 2]]
        groups = [half for half in halves if len(half)]
    groups = [order[k:k + 1] for k in range(min(SINGLE, size))] + groups
    class_target, class_bias = np.zeros((len(groups), target.shape[1]), np.float32), np.zeros(len(groups), np.float32)
    for k, group in enumerate(groups):
        high = bias[group].max()
        weight = np.exp(bias[group] - high)
        class_bias[k] = high + np.log(weight.sum())
        weight /= weight.sum()
        class_target[k] = weight @ target[group]
    sizes = [len(group) for group in groups]
    class_of = np.empty(size, np.int64)
    class_of[np.concatenate(groups)] = np.repeat(np.arange(len(groups)), sizes)
    return Model(context @ turns, target, bias, np.concatenate(groups), np.concatenate([[0], np.cumsum(sizes)]),
                 class_of, class_target, class_bias)


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Symbols and text bounds of about ``CHUNK`` tokens at once."""
    held, size = [], 0

    def joined() -> tuple[np.ndarray, np.ndarray]:
        return (np.frombuffer(b"".join(held), "<u4").astype(np.int64),
                np.concatenate([[0], np.cumsum([len(h) // 4 for h in held])]).astype(np.int64))

    for batch in batches:
        for text in batch.column("s"):
            held.append(text.as_py())
            size += len(held[-1]) // 4
            if size >= CHUNK:
                yield joined()
                held, size = [], 0
    if held:
        yield joined()


def _changes(texts: DataFrame, vectors: Vectors, log_share: np.ndarray) -> tuple[np.ndarray, int]:
    """The summed changes that all tasks make to copies of the vectors, and the number of tasks."""
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = None
        for symbols, bounds in _unpacked(batches):
            if own is None:
                own, rng = vectors.copy(), np.random.default_rng(len(symbols))
                squares = Vectors(*(np.full(part.shape, 1e-3, np.float32) for part in own))
            fit(own, squares, log_share, symbols, bounds, rng)
        if own is not None:
            change = np.concatenate([(new - old).ravel() for new, old in zip(own, vectors)])
            for at in range(0, len(change), BLOCK):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([at]), pa.array([1]), pa.array([change[at:at + BLOCK].tobytes()])], ["at", "n", "part"])

    def add(blocks: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(part.as_buffer(), np.float32) for part in blocks["part"])
        return pa.table({"at": blocks["at"][:1], "n": [len(blocks)], "part": [total.tobytes()]})

    kind = "at long, n long, part binary"
    blocks = texts.mapInArrow(train, kind).groupBy("at").applyInArrow(add, kind).toArrow().sort_by("at")
    if not len(blocks):
        return np.zeros(sum(part.size for part in vectors), np.float32), 1
    return np.concatenate([np.frombuffer(p.as_buffer(), np.float32) for p in blocks["part"]]), blocks["n"][0].as_py()


def learn(docs: DataFrame, known: Vocabulary) -> Model:
    """Train on all texts, in rounds of Spark tasks."""
    @F.arrow_udf("binary")
    def as_symbols(texts: pa.Array) -> pa.Array:
        out = []
        for _, part in slices(texts, TEXT_BYTES):
            word, bounds = tokens(part)
            own = known.symbols(known.find(word), word).astype("<u4")
            out += [own[a:z].tobytes() for a, z in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
        return pa.array(out, pa.binary())

    frequency = known.frequencies()
    vectors, log_share = start(frequency)
    if not known.total:
        return normalised(vectors)
    texts = stored(docs.select((F.monotonically_increasing_id() % PARTS).alias("round"), as_symbols("text").alias("s")),
                   "symbols")
    # One copy of the vectors for each core, however many files there are.
    tasks = docs.sparkSession.sparkContext.defaultParallelism
    passes = min(MOST_PASSES, max(1, ENOUGH_TOKENS // known.total))
    for k in range(PARTS * passes):
        change, copies = _changes(texts.where(F.col("round") == k % PARTS).select("s").coalesce(tasks), vectors, log_share)
        shared = np.clip(frequency / PARTS / STEADY, 1, copies).astype(np.float32)
        at = 0
        for part, by in zip(vectors, (shared[:, None], shared[:, None], shared, np.float32(copies))):
            part += change[at:at + part.size].reshape(part.shape) / by
            at += part.size
    return normalised(vectors)


def _score(text: Column, known: Vocabulary, model: Model) -> Column:
    """Sums over the tokens whose counts are at hand, and the hashes of all other words.

    ``base`` adds log10(count + 0.5) of all, ``rare`` of those without a symbol, and ``model``
    the log10 probabilities of symbols.
    """
    @F.arrow_udf("n_tokens long, n_known long, base double, rare double, n_rare long, model double, others array<long>")
    def score(texts: pa.Array) -> pa.Array:
        out: list[list] = [[] for _ in range(7)]
        others, sizes = [], []
        for _, part in slices(texts, TEXT_BYTES):
            word, bounds = tokens(part)
            at = known.find(word)
            symbols = known.symbols(at, word)
            counted = at >= 0
            weight = np.where(counted, np.log10(known.n[at] + 0.5), 0.0) if len(known.n) else np.zeros(len(at))
            rare = symbols == RARE
            other = ~counted & (word != END)
            logs = model.log_probabilities(symbols, bounds) / np.log(10)
            sums = [np.add.reduceat(v.astype(np.float64), bounds[:-1])
                    for v in (np.ones(len(word)), counted, weight, weight * rare, rare, logs, other)]
            for column, values in zip(out, sums):
                column.append(values)
            others.append(word[other])
        columns = [np.concatenate(c) if c else np.zeros(0) for c in out]
        sizes = np.concatenate([[0], np.cumsum(columns[6])]).astype(np.int32)
        rest = pa.ListArray.from_arrays(pa.array(sizes), pa.array(np.concatenate(others) if others else [], pa.int64()))
        whole = (0, 1, 4)
        return pa.StructArray.from_arrays(
            [pa.array(c.astype(np.int64) if k in whole else c) for k, c in enumerate(columns[:6])] + [rest],
            ["n_tokens", "n_known", "base", "rare", "n_rare", "model", "others"])

    return score(text)


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score every row of ``docs`` by what ``training`` (doc_id, text) teaches.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens that occur in training),
    ``train_tokens``, ``base_score`` (log10 probability by smoothed word frequency alone) and
    ``score`` (the model's log10 probability of the whole text).
    """
    counts = stored(word_counts(training), "counts")
    known = vocabulary(counts)
    model = learn(training, known)
    # Row numbers are stable from here on, as the table is stored.
    scored = stored(docs.select("doc_id", F.monotonically_increasing_id().alias("row"),
                                _score(F.col("text"), known, model).alias("s")).select("doc_id", "row", "s.*"), "scores")
    looked_up = (scored.select("row", F.explode("others").alias("word")).join(counts, "word", "left")
                 .groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("more"),
                                     F.count("n").alias("found")))
    more, found = F.coalesce("more", F.lit(0.0)), F.coalesce("found", F.lit(0))
    all_words = float(np.log10(known.total + 0.5 * (known.kinds + 1)))
    rare_words = float(np.log10(known.rare_total + 0.5 * (known.rare_kinds + 1)))
    return scored.join(looked_up, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + found).alias("n_known"),
        F.lit(known.total).cast("long").alias("train_tokens"),
        (F.col("base") + more + _unseen_end(known) - F.col("n_tokens") * all_words).alias("base_score"),
        (F.col("model") + F.col("rare") + more - F.col("n_rare") * rare_words).alias("score"))


def _unseen_end(known: Vocabulary) -> float:
    """What the end token adds to a base sum where no training text has shown one."""
    return 0.0 if known.total else float(np.log10(0.5))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, having learned from four fifths of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = remainder(F.col("doc_id"), 5) == 1
    scores = score_texts(docs, docs.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
