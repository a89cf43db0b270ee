"""Align the tokens of two vocabularies over the same text.

Both encodings of a text cover the same bytes.  All documents of a batch are merged in lockstep: one
numpy array holds each document's place in its first encoding, another the place in its second, and
every step links the two tokens at hand, then moves past the one that ends first, or past both where
they end together, which is a cut.  Documents that are through drop out of the arrays.  A long document
is entered at several places at once, as the tokens at any byte are known without those before.

Links are then counted by pair of ids over the whole corpus.  The pairs that occur most, a fixed number
at most, go to every task; all others are joined.

Texts that are null or empty, or that one of the vocabularies doesn't give back byte by byte, have no
tokens.  Repeated rows are documents like others.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.llm.counts import frequent, summed
from quillspark.llm.tokens import Encoder
from quillspark.llm.words import slices, utf8
from quillspark.session import read_table
from quillspark.storage import stored

# A document is entered anew after so many tokens of its first encoding.
LANE = 128
# Bits for an id of the second vocabulary in the number of a pair.
ID_BITS = 24
# Pairs whose counts every task holds at most.
HEAD = 1 << 18
TEXT_BYTES = 1 << 20


class Bytes(NamedTuple):
    """The bytes of each token of a vocabulary."""

    flat: np.ndarray
    begins: np.ndarray
    sizes: np.ndarray

    @staticmethod
    def of(tokens: list[bytes]) -> Bytes:
        flat, limits = utf8(pa.array(tokens, pa.binary()))
        return Bytes(flat, limits[:-1], np.diff(limits))

    def spelled(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all ids in a row, and where each id's end."""
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        return self.flat[np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.begins[ids] - ends + sizes, sizes)], ends


class Vocabularies:
    """The byte-level vocabulary and the one of pieces in a folder."""

    def __init__(self, folder: str):
        self.first = Encoder(os.path.join(folder, "byte_bpe_50k.json"), plain=True)
        self.second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
        self.first_bytes = Bytes.of(self.first.spelling)
        pieces = [self.second.id_to_piece(k) for k in range(self.second.get_piece_size())]
        self.second_bytes = Bytes.of([bytes([int(p[3:5], 16)]) if self.second.is_byte(k) else p.replace("▁", " ").encode()
                                      for k, p in enumerate(pieces)])
        #: Each id as text, followed by each of the marks that can stand after it.
        most = max(self.first.size, len(pieces))
        self.written = pa.array([f"{k}{mark}" for mark in (",", "|", ";", "") for k in range(most)])
        self.most = most

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, ...]:
        """Ids, byte ends and text limits by the first vocabulary, then by the second."""
        spaced = [" " + text if text else "" for text in texts]
        source, limits = utf8(pa.array(spaced, pa.large_string()))
        first, first_limits = self.first.encode(spaced)
        pieces = self.second.encode([text or "" for text in texts], num_threads=1)
        second = np.fromiter((k for own in pieces for k in own), np.int32)
        second_limits = np.concatenate([[0], np.cumsum([len(own) for own in pieces], dtype=np.int64)])
        same = np.ones(len(texts), bool)
        for ids, own, spelling in ((first, first_limits, self.first_bytes), (second, second_limits, self.second_bytes)):
            raw, ends = spelling.spelled(ids)
            if len(raw) == len(source) and (raw == source).all() and (np.concatenate([[0], ends])[own] == limits).all():
                continue
            places = np.concatenate([[0], ends])[own]
            same &= [np.array_equal(raw[a:z], source[b:y]) for a, z, b, y in zip(places, places[1:], limits, limits[1:])]
        out: list[np.ndarray] = []
        for ids, own, spelling in ((first, first_limits, self.first_bytes), (second, second_limits, self.second_bytes)):
            sizes = np.diff(own) * same
            ids = ids[np.repeat(same, np.diff(own))]
            out += [ids, np.cumsum(spelling.sizes[ids]), np.concatenate([[0], np.cumsum(sizes)])]
        return tuple(out)


def lockstep(first: np.ndarray, second: np.ndarray, lane: int = LANE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge two rising lists of byte ends that both end at the same byte.

    Returns the places of linked tokens in the first and in the second list, in no particular order,
    and which of the links end together.
    """
    i = np.arange(0, len(first), lane)
    stop = np.minimum(i + lane, len(first))
    j = np.searchsorted(second, np.concatenate([[0], first])[i], "right")
    links = [(i[:0], j[:0], np.zeros(0, bool))]
    while len(i):
        a, b = first[i], second[j]
        links.append((i, j, a == b))
        i, j = i + (a <= b), j + (b <= a)
        going = i < stop
        if not going.all():
            i, j, stop = i[going], j[going], stop[going]
    return tuple(map(np.concatenate, zip(*links)))


def _groups(v: Vocabularies, a: np.ndarray, b: np.ndarray, limits: np.ndarray, cut_a: np.ndarray,
            cut_b: np.ndarray) -> pa.Array:
    """All groups as text, like ``a1,a2|b1;a3|b2,b3``, one for each stretch of tokens between ``limits``."""
    before = np.concatenate([[0], cut_b + 1])  # tokens of b up to the end of each group
    last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    last_a[cut_a], last_b[cut_b] = 1, 1
    token = np.empty(len(a) + len(b), np.int32)
    token[np.arange(len(a)) + before[np.cumsum(last_a) - last_a]] = a + v.most * last_a
    token[np.arange(len(b)) + (cut_a + 1)[np.cumsum(last_b) - last_b]] = b + 2 * v.most * last_b
    final = limits[1:][np.diff(limits) > 0] - 1
    token[final] += v.most
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(limits, pa.int32()), v.written.take(pa.array(token))), "")


def align_texts(v: Vocabularies, texts: list[str | None]) -> list[pa.Array]:
    """The columns of :func:`align` for some texts."""
    a, end_a, limit_a, b, end_b, limit_b = v.encode(texts)
    i, j, together = lockstep(end_a, end_b)
    cut = np.sort(i[together])
    written = _groups(v, a, b, limit_a + limit_b, cut, np.sort(j[together]))
    text = np.searchsorted(limit_a, i, "right") - 1
    pair = a[i].astype(np.int64) << ID_BITS | b[j]
    order = np.lexsort((pair, text))
    pair, text = pair[order], text[order]
    first = np.flatnonzero((np.diff(pair, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
    times = np.diff(np.append(first, len(pair)))
    own = np.searchsorted(text[first], np.arange(len(texts) + 1)).tolist()
    numbers = [np.diff(limit_a), np.diff(limit_b), np.diff(np.searchsorted(cut, limit_a)), np.bincount(text, minlength=len(texts))]
    return [*(pa.array(n, pa.int64()) for n in numbers), written,
            *(pa.array([column[s:e].astype("<i8").tobytes() for s, e in zip(own, own[1:])], pa.binary())
              for column in (pair[first], times))]


@lru_cache(maxsize=2)
def load(folder: str) -> Vocabularies:
    """Both vocabularies from a folder that every worker has (one load for each worker)."""
    return Vocabularies(folder)


def align(docs: DataFrame, folder: str) -> DataFrame:
    """How the tokens of each row of ``docs`` (doc_id, text) line up.

    Returns ``doc_id``, the numbers of tokens, groups and links (``n_a``, ``n_b``, ``n_groups``,
    ``n_links``), ``groups`` as text (``a1,a2|b1;a3|b2,b3``: ids of the first vocabulary, then of the
    second), and the linked ``pairs`` of ids with the ``times`` that the text links them (binary, 64-bit
    integers).
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in slices(batch.column("text"), TEXT_BYTES):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(part)), *align_texts(load(folder), part.to_pylist())],
                    ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"])

    return docs.select("doc_id", "text").mapInArrow(
        rows, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs binary, times binary")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(pair, n): how many links of the whole corpus hold each pair of ids."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return summed(((np.frombuffer(b"".join(batch.column("pairs").to_pylist()), "<i8"),
                        np.frombuffer(b"".join(batch.column("times").to_pylist()), "<i8")) for batch in batches), "pair")

    return aligned.select("pairs", "times").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def with_support(aligned: DataFrame) -> DataFrame:
    """Add to stored rows with ``pairs`` and ``times`` how well their links are supported by the others:
    ``n_best`` (links whose pair is the most frequent of its second id) and ``count_sum`` (the counts of
    all links' pairs); the two columns that this reads are dropped."""
    counts = stored(pair_counts(aligned), "pairs")
    second = F.col("pair").bitwiseAND((1 << ID_BITS) - 1)
    # One row for each id of the second vocabulary.
    most = counts.groupBy(second.alias("b")).agg(F.max("n").alias("n")).toArrow()
    best = np.zeros(max([1, *(most["b"].to_numpy() + 1)]), np.int64)
    best[most["b"].to_numpy()] = most["n"].to_numpy()
    head = counts.where(frequent(counts, HEAD)).toArrow().sort_by("pair")
    known, n = head["pair"].to_numpy(), head["n"].to_numpy()

    @F.arrow_udf("n_best long, count_sum long, others array<struct<pair:long,times:long>>")
    def look_up(pairs: pa.Array, times: pa.Array) -> pa.Array:
        pair, limits = utf8(pairs)
        pair, by, limits = pair.view("<i8"), utf8(times)[0].view("<i8"), limits // 8
        at = np.minimum(np.searchsorted(known, pair), max(len(known) - 1, 0))
        found = known[at] == pair if len(known) else np.zeros(len(pair), bool)
        count = np.where(found, n[at], 0) if len(known) else np.zeros(len(pair), np.int64)
        top = found & (count == best[pair & ((1 << ID_BITS) - 1)])
        sums = [np.diff(np.concatenate([[0], np.cumsum(values)])[limits]) for values in (by * top, by * count)]
        rest = np.concatenate([[0], np.cumsum(~found)])[limits]
        items = pa.StructArray.from_arrays([pa.array(pair[~found]), pa.array(by[~found])], ["pair", "times"])
        return pa.StructArray.from_arrays(
            [*(pa.array(s, pa.int64()) for s in sums), pa.ListArray.from_arrays(pa.array(rest, pa.int32()), items)],
            ["n_best", "count_sum", "others"])

    kept = [c for c in aligned.columns if c not in ("pairs", "times")]
    # Row numbers are stable from here on, as the table is stored.
    looked = stored(aligned.select(*kept, F.monotonically_increasing_id().alias("_row"),
                                   look_up("pairs", "times").alias("_s")), "support")
    top = counts.groupBy(second.alias("b")).agg(F.max("n").alias("top"))
    rare = (looked.select("_row", F.explode("_s.others").alias("o")).select("_row", "o.pair", "o.times")
            .join(counts, "pair").withColumn("b", second).join(top, "b")
            .groupBy("_row").agg(F.sum(F.when(F.col("n") == F.col("top"), F.col("times")).otherwise(0)).alias("_best"),
                                 F.sum(F.col("n") * F.col("times")).alias("_sum")))
    return looked.join(rare, "_row", "left").select(
        *kept, (F.col("_s.n_best") + F.coalesce("_best", F.lit(0))).alias("n_best"),
        (F.col("_s.count_sum") + F.coalesce("_sum", F.lit(0))).alias("count_sum"))


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How two public vocabularies' tokens line up in every document."""
    aligned = align(read_table(spark, data_dir, "documents"), os.environ["TOKENIZER_DIR"])
    digest = F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    short = aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", digest.alias("groups_sha256"), "pairs", "times")
    return with_support(stored(short, "alignment"))
