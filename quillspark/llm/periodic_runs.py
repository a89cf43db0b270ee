"""Passages that repeat themselves word for word, again and again.

A run is a stretch of consecutive words with smallest period q (words q apart are identical) that is at
least twice its period and ``SHORTEST`` words long, and that no neighbouring word continues.

Within a run of period q, words q apart agree along at least max(SHORTEST - q, q) places.  So k words in
a row recur q words on, for a k of at least half of q.  Such stretches are indexed for k = 6, 12, 24 and
so on, each for the periods from k up to 2k, and every recurrence at such a distance is a seed.  Seeds are
extended until the words differ; a table of the furthest place reached for each distance suppresses those
that an earlier one has covered.

Where a stretch itself repeats in short steps it recurs very often.  Only its first place in such a series
is paired then, which is where a run that begins there has its seed, so the number of seeds stays in
proportion to the words.

Null and empty texts have no words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillspark.llm.words import mix, slices

SHORTEST = 12
TEXT_BYTES = 4 << 20
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Numbers(dict):
    """Gives each new key the next number."""

    def __missing__(self, key):
        number = self[key] = len(self)
        return number


def _longer(gram: np.ndarray, step: int) -> np.ndarray:
    """Hashes of each stretch together with the one ``step`` places on."""
    return mix(gram[:max(0, len(gram) - step)] * _FACTOR + gram[step:])


def _seeds(place: np.ndarray, group: np.ndarray, k: int, low: int, high: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances from ``low`` up to ``high`` at which a stretch of ``k`` words recurs.  Places
    of equal stretches form a group, in rising order."""
    before = np.diff(place, prepend=-n)
    head = (np.diff(group, prepend=-1) != 0) | (before > k // 2)
    key = group * (4 * n) + place
    own, mine = key[head], place[head]
    found = []
    for first, last, ahead in ((own + low, own + high, True), (own - high + 1, own - low + 1, False)):
        a, z = np.searchsorted(key, first), np.searchsorted(key, last)
        some = z > a
        a, sizes, at = a[some], (z - a)[some], np.repeat(mine[some], (z - a)[some])
        ends = np.cumsum(sizes)
        other = place[np.arange(len(at)) + np.repeat(a - ends + sizes, sizes)]
        found.append((at, other - at) if ahead else (other, at - other))
    at, lag = map(np.concatenate, zip(*found))
    order = np.lexsort((at, lag))
    at, lag = at[order], lag[order]
    # A seed right after another one of its distance lies in the same stretch of agreement.
    new = (np.diff(lag, prepend=-1) != 0) | (np.diff(at, prepend=-2) > 1)
    at, lag = at[new], lag[new]
    order = np.argsort(at, kind="stable")
    return at[order], lag[order]


def _reach(levels: list[tuple[int, np.ndarray]], at: int, lag: int) -> int:
    """The first place from ``at`` on whose word differs from the one ``lag`` places on."""
    for k, gram in reversed(levels):
        while at + lag < len(gram) and gram[at] == gram[at + lag]:
            at += k
    return at


def find_runs(word: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs in a row of numbered words, by start, then period."""
    one = mix(word.astype(np.uint64) + np.uint64(1))
    three = _longer(_longer(one, 1), 1)
    levels = [(1, one), (6, _longer(three, 3))]
    place = np.arange(len(levels[-1][1]))
    runs: dict[tuple[int, int], int] = {}
    begun: dict[int, list[tuple[int, int]]] = {}  # the runs from each start: period, end
    furthest: dict[int, int] = {}
    low = 1
    while len(place):
        k, gram = levels[-1]
        order = np.argsort(gram[place], kind="stable")
        place = place[order]
        new = np.diff(gram[place], prepend=~gram[place[:1]]) != 0
        again = ~(new & np.append(new[1:], True))
        group = np.cumsum(new)[again]
        place = place[again]
        for at, lag in zip(*map(np.ndarray.tolist, _seeds(place, group, k, low, 2 * k, len(word)))):
            if at < furthest.get(lag, 0) or any(lag % p == 0 and at + lag + k <= end for p, end in begun.get(at, ())):
                continue
            furthest[lag] = reached = _reach(levels, at, lag)
            length = reached + lag - at
            if length >= max(SHORTEST, 2 * lag) and runs.get((at, length), lag) >= lag:
                runs[at, length] = lag
                begun.setdefault(at, []).append((lag, at + length))
        levels.append((2 * k, _longer(gram, k)))
        low = 2 * k
        place = np.sort(place[place < len(levels[-1][1])])
    return sorted(((at, length, lag) for (at, length), lag in runs.items()), key=lambda r: (r[0], r[2]))


def _texts(texts: pa.Array) -> tuple[list[list[tuple[int, int, int]]], list[str]]:
    """The runs of each text, and its words without the repetitions."""
    runs: list[list[tuple[int, int, int]]] = []
    kept = []
    for _, part in slices(texts, TEXT_BYTES):
        split = [(text or b"").split() for text in part.cast(pa.binary()).to_pylist()]
        # Numbers are never shared between texts, so nothing recurs across their limits.
        numbers, begins, used = [], [], 0
        for words in split:
            begins.append(len(numbers))
            known = Numbers()
            numbers.extend([used + known[word] for word in words])
            numbers.append(used + len(known))
            used += len(known) + 1
        own: list[list[tuple[int, int, int]]] = [[] for _ in split]
        for start, length, period in find_runs(np.array(numbers, np.int64)):
            text = int(np.searchsorted(begins, start, "right")) - 1
            own[text].append((start - begins[text], length, period))
        runs += own
        for words, found in zip(split, own):
            if found:
                change = np.zeros(len(words) + 1, np.int64)
                for start, length, period in found:
                    change[start + period] += 1
                    change[start + length] -= 1
                words = [words[k] for k in np.flatnonzero(np.cumsum(change)[:-1] == 0).tolist()]
            kept.append(b" ".join(words).decode())
    return runs, kept


def repetitions(text: Column) -> Column:
    """Struct of ``runs``, an array of (start, length, period) in words, by start, then period, and
    ``collapsed``: the words that remain, joined by spaces, if every run is cut down to its first period."""
    @F.arrow_udf("runs array<struct<start:long,length:long,period:long>>, collapsed string")
    def find(texts: pa.Array) -> pa.Array:
        runs, kept = _texts(texts)
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
        return pa.StructArray.from_arrays([pa.array(runs, kind), pa.array(kept, pa.string())], ["runs", "collapsed"])

    return find(text)


def run_digests(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): the number of runs, the longest one (ties: smallest start,
    then period) with how often its period fits in, in thousandths, and digests of all runs and of the
    collapsed text."""
    found = docs.select("doc_id", repetitions(F.col("text")).alias("r")).select("doc_id", "r.runs", "r.collapsed")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("top", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("top.start")).alias("start"),
        F.col("top.length").alias("length"), (-F.col("top.period")).alias("period"),
        F.floor(1000 * F.col("top.length") / -F.col("top.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
