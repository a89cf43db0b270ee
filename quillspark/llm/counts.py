"""Counts of very many kinds of things: summed up in tasks first, with the frequent ones at hand."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Distinct keys that a task holds before it hands them on.
HELD = 1 << 20


def sum_by_key(key: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct key in rising order, and the sum of its numbers."""
    order = np.argsort(key, kind="stable")
    first = np.flatnonzero(np.diff(key[order], prepend=~key[order[:1]]) != 0)
    return key[order][first], np.add.reduceat(n[order], first) if len(first) else n[:0]


def summed(parts: Iterator[tuple[np.ndarray, np.ndarray]], name: str) -> Iterator[pa.RecordBatch]:
    """Batches (``name``, n) of the keys and numbers in ``parts``, added up as far as memory allows."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    size = 0

    def merged() -> pa.RecordBatch:
        key, n = sum_by_key(*map(np.concatenate, zip(*held)))
        return pa.RecordBatch.from_arrays([pa.array(key), pa.array(n)], [name, "n"])

    for key, n in parts:
        held.append(sum_by_key(key, n))
        size += len(held[-1][0])
        if size > HELD:
            once = merged()
            if 2 * len(once) > HELD:  # adding up doesn't help any more
                yield once
                held, size = [], 0
            else:
                held, size = [(once.column(0).to_numpy(), once.column(1).to_numpy())], len(once)
    if held:
        yield merged()


def frequent(counts: DataFrame, most: int) -> Column:
    """A condition that keeps the rows with the greatest ``n``, at most ``most`` of them and never part of
    those with one count: the lowest level is found from the number of rows at each, to a sixteenth of a
    power of two."""
    level = F.floor(16 * F.log2("n"))
    lowest, held = 0, 0
    for at, rows in sorted(map(tuple, counts.groupBy(level).count().collect()), reverse=True):
        held += rows
        if held > most:
            lowest = at + 1
            break
    return level >= lowest
