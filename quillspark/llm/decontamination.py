"""Find benchmark items in documents, also reworded ones.

Benchmark texts are cut into short passages, weighted by TF-IDF with document frequencies over
the whole corpus.  A randomised singular value decomposition of these passages, whose products
are summed up over Spark partitions, gives a small latent space.  Every document is cut into
passages of the same length, and those whose latent vector points the same way as a benchmark
passage's are candidates.  There the words decide: most of the item's words must follow each
other in the same order, its ending (where the answer stands) included.

Items of fewer than ``SHORTEST`` words are found where all their words follow each other exactly.

Words are runs of letters and digits in any case; in scripts written without spaces, each
character is a word.  Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.llm.words import SIGNS, mix, slices, utf8, words
from quillspark.session import read_table

# A passage is two steps long.
STEP = 8
RANK, SPARE = 128, 10
SHORTEST = 8
# A candidate's vector has this cosine with an item's passage and covers this part of its length.
COSINE, COVER = 0.6, 0.5
SHARE, ANSWER_SHARE = 0.7, 0.6
# Items searched for at once; their words and vectors go to every task.
ITEMS = 2000
TEXT_BYTES = 1 << 20
LEAST_IDF = 0.1
# Characters of scripts without spaces, their punctuation, and the bytes that these begin with.
UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
WIDE_SIGNS = r"[\x{3000}-\x{3004}\x{3008}-\x{3020}\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}\x{FF61}-\x{FF65}]"
_WIDE = np.zeros(256, bool)
_WIDE[[0xE0, 0xE1, *range(0xE3, 0xEA), 0xEF, 0xF0]] = True


class Vocabulary(NamedTuple):
    """Sorted word hashes of a set of items, and the inverse document frequency of each."""

    word: np.ndarray
    idf: np.ndarray

    def find(self, word: np.ndarray) -> np.ndarray:
        """Places of the words, or -1 for those unknown."""
        at = np.minimum(np.searchsorted(self.word, word), len(self.word) - 1)
        return np.where(self.word[at] == word, at, -1)


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    if _WIDE[utf8(texts)[0]].any():
        texts = pc.replace_substring_regex(pc.replace_substring_regex(texts, WIDE_SIGNS, " "), UNSPACED, r" \1 ")
    w = words(texts, blank=SIGNS)
    return w.hashes, w.bounds


def _vocabulary(docs: DataFrame, word: np.ndarray) -> Vocabulary:
    """Count in how many documents each word occurs."""
    everywhere = Vocabulary(word, np.ones(len(word)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(len(word), np.int64), 0
        for batch in batches:
            rows += len(batch)
            for _, part in slices(batch.column("text"), TEXT_BYTES):
                hashes, bounds = _words(part)
                at = everywhere.find(hashes)
                owner = np.repeat(np.arange(len(part)), np.diff(bounds))
                seen = np.unique(owner[at >= 0] * len(word) + at[at >= 0])
                total += np.bincount(seen % len(word), minlength=len(word))
        place = np.append(np.flatnonzero(total), -1)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(np.append(total[place[:-1]], rows))], ["at", "n"])

    found = docs.select("text").mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    at, n = found["at"].to_numpy(), found["n"].to_numpy()
    rows, frequency = int(n[at < 0].sum()), np.zeros(len(word))
    frequency[at[at >= 0]] = n[at >= 0]
    # Words of an item that stands in every document still count a little.
    return Vocabulary(word, np.log((rows + 1) / (frequency + 1)) + LEAST_IDF)


def _passages(texts: pa.Array, known: Vocabulary, table: np.ndarray,
              least: float = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sums of ``table``'s rows over the words of each passage; its text and first word.

    Passages whose sum can't be as long as ``least`` are left out: no sum is longer than the
    lengths of its parts together.
    """
    hashes, bounds = _words(texts)
    sizes = np.diff(bounds)
    steps = -(-sizes // STEP)
    at = known.find(hashes)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    starts = np.concatenate([[0], np.cumsum(steps)])
    step = starts[owner] + (np.arange(len(hashes)) - bounds[owner]) // STEP
    at, step = at[at >= 0], step[at >= 0]
    text = np.repeat(np.arange(len(sizes)), steps)
    number = np.arange(starts[-1]) - starts[text]
    last = number == steps[text] - 1
    use = ~last | (number == 0)  # a text of one step is a passage by itself
    if least:
        reach = np.bincount(step, np.linalg.norm(table, axis=1)[at], len(text) + 1)
        use &= reach[:-1] + np.where(last, 0, reach[1:]) >= least
        needed = np.append(use, False)
        needed[1:] |= use & ~last
        at, step = at[needed[step]], step[needed[step]]
    sums = np.zeros((len(text) + 1, table.shape[1]), np.float32)
    place = np.arange(len(step)) - np.searchsorted(step, step)
    for k in range(STEP):  # every step at most once each time
        sums[step[place == k]] += table[at[place == k]]
    use = np.flatnonzero(use)
    both = use[~last[use]]
    whole = sums[use]
    whole[~last[use]] += sums[both + 1]  # the next step belongs to the same text
    return whole, text[use], bounds[text[use]] + number[use] * STEP


def _decompose(items: DataFrame, known: Vocabulary) -> np.ndarray:
    """Leading right singular vectors of the items' TF-IDF passages, by randomised subspace
    iteration: each Spark partition adds its share of ``A.T @ (A @ basis)``."""
    size = len(known.word)
    width = min(RANK + SPARE, size)
    basis = np.random.default_rng(3).normal(size=(size, width)).astype(np.float32)

    def applied(basis: np.ndarray) -> np.ndarray:
        def product(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((size, width), np.float32)
            for batch in batches:
                for _, part in slices(batch.column("text"), TEXT_BYTES):
                    weighted = known.idf.astype(np.float32)[:, None]
                    sums, text, first = _passages(part, known, weighted * basis)
                    hashes, bounds = _words(part)
                    at = known.find(hashes)
                    for row, t, a in zip(sums, text, first):
                        own = at[a:min(a + 2 * STEP, bounds[t + 1])]
                        np.add.at(total, own[own >= 0], weighted[own[own >= 0]] * row)
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["part"])

        parts = items.select("text").mapInArrow(product, "part binary").toArrow()["part"]
        return sum((np.frombuffer(p.as_buffer(), np.float32).reshape(size, width) for p in parts),
                   np.zeros((size, width), np.float32))

    for _ in range(3):
        basis = np.linalg.qr(applied(basis))[0]
    values, turn = np.linalg.eigh(basis.T @ applied(basis))
    return basis @ turn[:, np.argsort(-values)[:RANK]]


def word_bits(words_: np.ndarray) -> dict[int, int]:
    """Each word's places as bits."""
    bits: dict[int, int] = {}
    for k, word in enumerate(words_.tolist()):
        bits[word] = bits.get(word, 0) | 1 << k
    return bits


def common_subsequence(size: int, bits: dict[int, int], other: list[int], least: float = 0) -> int:
    """Length of the longest common subsequence of ``other`` and the ``size`` words of ``bits``;
    0 if it can't reach ``least``."""
    hits = [bits[word] for word in other if word in bits]
    if len(hits) < least:
        return 0
    row = full = (1 << size) - 1
    for places in hits:
        hit = row & places
        row = (row + hit | row - hit) & full
    return size - row.bit_count()


class Index(NamedTuple):
    """All that a task needs to search its documents for a set of items."""

    known: Vocabulary
    vectors: np.ndarray  # of words
    passages: np.ndarray  # unit vectors of the items' passages
    lengths: np.ndarray  # before they became unit vectors
    owner: np.ndarray  # the item of each passage
    ids: list
    sizes: list[int]  # words of each item
    bits: list[dict[int, int]]  # where each item has which word
    answers: list[dict[int, int]]  # the same for its last words

    def search(self, texts: pa.Array) -> list[list[dict]]:
        out: list[list[dict]] = []
        sizes = np.array(self.sizes)
        # Which item has which word; the last column stands for unknown words.
        has = np.zeros((len(sizes), len(self.known.word) + 1), bool)
        for item, bits in enumerate(self.bits):
            has[item, self.known.find(np.array(list(bits), np.uint64))] = True
        for _, part in slices(texts, TEXT_BYTES):
            found: list[dict[int, dict]] = [{} for _ in range(len(part))]
            hashes, bounds = _words(part)
            place = self.known.find(hashes)
            sums, text, first = _passages(part, self.known, self.vectors, COVER * self.lengths.min())
            length = np.linalg.norm(sums, axis=1)
            for k in range(0, len(sums), 4096):
                along = sums[k:k + 4096] @ self.passages.T
                close = (along > COSINE * length[k:k + 4096, None]) & (along > COVER * self.lengths)
                p, q = np.nonzero(close)
                # Several passages of one item can be close to the same place.
                once = np.unique(p * len(self.ids) + self.owner[q])
                p, item = once // len(self.ids), once % len(self.ids)
                a, z = self._around(sizes[item], bounds[text[k + p]], bounds[text[k + p] + 1], first[k + p])
                ends = np.cumsum(z - a)
                word = place[np.arange(ends[-1] if len(ends) else 0) + np.repeat(z - ends, z - a)]
                hits = np.diff(np.concatenate([[0], np.cumsum(has[np.repeat(item, z - a), word])])[np.append(0, ends)])
                enough = hits >= SHARE * sizes[item]
                for p, item in zip(p[enough].tolist(), item[enough].tolist()):
                    t = int(text[k + p])
                    if item not in found[t]:
                        share = self._share(item, hashes, bounds[t], bounds[t + 1], int(first[k + p]))
                        if share:
                            found[t][item] = {"item_id": self.ids[item], "share": share}
            out += [[f[i] for i in sorted(f)] for f in found]
        return out

    @staticmethod
    def _around(size, begin, end, at):
        """Limits of the words around ``at`` among which an item of ``size`` words must stand."""
        return np.maximum(begin, at - size), np.minimum(end, at + 2 * STEP + size)

    def _share(self, item: int, hashes: np.ndarray, begin: int, end: int, at: int) -> float:
        """The part of the item's words that stand around ``at`` in their order, or 0 if they
        are too few or lack the ending."""
        size, answer = self.sizes[item], _answer_size(self.sizes[item])
        around = hashes[slice(*self._around(size, begin, end, at))].tolist()
        found = common_subsequence(size, self.bits[item], around, SHARE * size)
        if found < SHARE * size or common_subsequence(answer, self.answers[item], around) < ANSWER_SHARE * answer:
            return 0.0
        return found / size


def _runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words from each place on."""
    total = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for k in range(size):
        total = mix(total + hashes[k:k + len(total)])
    return total


class Phrases(NamedTuple):
    """Short items, by their number of words and the hash of all of them."""

    items: dict[int, dict[int, list]]

    def search(self, texts: pa.Array) -> list[list[dict]]:
        out: list[list[dict]] = []
        for _, part in slices(texts, TEXT_BYTES):
            found: list[set] = [set() for _ in range(len(part))]
            hashes, bounds = _words(part)
            for size, items in self.items.items():
                runs = _runs(hashes, size)
                at = np.flatnonzero(np.isin(runs, np.array(list(items), np.uint64)))
                text = np.searchsorted(bounds, at, "right") - 1
                inside = at + size <= bounds[text + 1]
                for t, run in zip(text[inside].tolist(), runs[at[inside]].tolist()):
                    found[t].update(items[run])
            out += [[{"item_id": i, "share": 1.0} for i in sorted(f, key=lambda i: (i is None, i))] for f in found]
        return out


def short_items(items: DataFrame) -> Phrases | None:
    """The items too short for passages, or None if there are none."""
    rows = items.select("item_id", "text").toArrow()
    hashes, bounds = _words(rows["text"].combine_chunks())
    short: dict[int, dict[int, list]] = {}
    for item, a, z in zip(rows["item_id"].to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
        if 0 < z - a < SHORTEST:
            short.setdefault(z - a, {}).setdefault(int(_runs(hashes[a:z], z - a)[0]), []).append(item)
    return Phrases(short) if short else None


def _answer_size(size: int) -> int:
    return max(3, size // 5)


def build_index(docs: DataFrame, items: DataFrame) -> Index | None:
    """Index ``items`` (at most some thousands), or None if none is long enough."""
    rows = items.select("item_id", "text").toArrow()
    texts = rows["text"].combine_chunks()
    hashes, bounds = _words(texts)
    long = np.flatnonzero(np.diff(bounds) >= SHORTEST)
    if not len(long):
        return None
    known = _vocabulary(docs, np.unique(hashes))
    vectors = (known.idf[:, None] * _decompose(items, known)).astype(np.float32)
    texts = texts.take(pa.array(long))
    sums, owner, _ = _passages(texts, known, vectors)
    lengths = np.linalg.norm(sums, axis=1)
    longest = np.zeros(len(long))
    np.maximum.at(longest, owner, lengths)
    use = (lengths > 0) & (lengths >= longest[owner] / 2)  # not the few words left over at an end
    own = [hashes[bounds[k]:bounds[k + 1]] for k in long]
    return Index(known, vectors, sums[use] / lengths[use, None], lengths[use], owner[use],
                 [rows["item_id"][int(k)].as_py() for k in long], [len(w) for w in own],
                 [word_bits(w) for w in own], [word_bits(w[-_answer_size(len(w)):]) for w in own])


def leaks(text: Column, docs: DataFrame, benchmark: DataFrame) -> Column:
    """An array of (item_id, share) for each text: the benchmark items in it, and the part of
    their words found.  ``docs`` gives the document frequencies.

    A large benchmark is searched for in several parts, so no index outgrows a task.
    """
    parts = -(-benchmark.count() // ITEMS)
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(max(parts, 1)))
    found = [F.from_json(F.lit("[]"), "array<struct<item_id:long,share:double>>")]
    for k in range(parts):
        items = benchmark.where(part == k)
        for index in (build_index(docs, items), short_items(items)):
            if index:
                found.append(_search(index)(text))
    return F.concat(*found)


def _search(index: Index | Phrases):
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("share", pa.float64())]))

    @F.arrow_udf("array<struct<item_id:long,share:double>>")
    def search(texts: pa.Array) -> pa.Array:
        return pa.array(index.search(texts), kind)

    return search


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that stands in it."""
    docs = read_table(spark, data_dir, "documents")
    found = leaks(F.col("text"), docs, read_table(spark, data_dir, "benchmark"))
    return docs.select("doc_id", F.explode(found).alias("f")).select("doc_id", "f.item_id", "f.share")
