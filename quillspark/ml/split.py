"""Exact, order-based train/validation splits without sorting the table.

The first ``floor(val_size * n)`` rows in a sort order validate, the rest train.  Only the key
at that position matters, so it is searched for: rows are counted in ranges of the key, the range
that holds the position is counted again in finer ranges, and so on until few rows are left.
Every row is then labelled by comparing its key with the one found.

Rows sharing the whole sort key are copies (interchangeable) and are kept as one row with their
number, so a key repeated a billion times stays small; only the copies of the key at the
boundary are divided.  Fitting jobs use the numbers as row weights; :func:`expand_split` turns
them back into one row per input row.  The result is identical under any partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillspark.session import ensure_checkpoint_dir

# Ranges counted at once, and rows left at which the search just looks at the keys.
RANGES = 1000
FEW = 10_000
# Copies emitted per exploded chunk when expanding a split back to rows.
CHUNK = 65_536


def key_counts(df: DataFrame, order_by: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """``(*order_by, *carry, cnt)``: one row per distinct key; ``carry`` columns are
    identical among a key's copies and kept with ``first``."""
    return df.groupBy(*order_by).agg(*[F.first(c).alias(c) for c in carry],
                                     F.count(F.lit(1)).alias("cnt"))


def key_at(df: DataFrame, order_by: Sequence[str], position: int) -> tuple[list, int]:
    """The sort key of the row at ``position`` (from 0), and the position of its first copy.

    The ``order_by`` columns must be numeric or timestamps; NULLs come first.
    """
    rows, before = df.select(*order_by), 0
    for column in order_by:
        value = F.col(column).cast("double")
        missing, low, high, left = rows.agg(F.count(F.when(value.isNull(), 1)), F.min(value), F.max(value),
                                            F.count(value)).first()
        if position < before + missing:
            rows = rows.where(value.isNull())
            continue
        rows, before = rows.where(value.isNotNull()), before + missing
        while left > FEW and low < high:
            part = F.floor((value - F.lit(low)) / F.lit(high - low) * RANGES)
            for r in sorted(rows.groupBy(part.alias("part")).agg(
                    F.count(F.lit(1)).alias("n"), F.min(value).alias("low"), F.max(value).alias("high")).collect()):
                if position < before + r.n:
                    break
                before += r.n
            rows, left, low, high = rows.where(part == r.part), r.n, r.low, r.high
        if left <= FEW:
            break
    for r in rows.groupBy(*order_by).agg(F.count(F.lit(1)).alias("n")).orderBy(*order_by).toLocalIterator():
        if position < before + r.n:
            return [r[c] for c in order_by], before
        before += r.n
    raise IndexError(f"no row at position {position}")


def ordered_split(df: DataFrame, order_by: Sequence[str], val_size: float = 0.2,
                  carry: Sequence[str] = ()) -> DataFrame:
    """Per distinct key: ``(*order_by, *carry, cnt, n_val, n_train)``.

    ``n_val`` copies of the key are in the first ``floor(val_size * n)`` rows of the order.
    """
    keys, total = key_counts(df, order_by, carry), df.count()
    size = math.floor(val_size * total)
    if size >= total:
        n_val = F.col("cnt")
    else:
        values, start = key_at(df, order_by, size)
        key = F.struct(*order_by)
        boundary = F.struct(*[F.lit(v).cast(df.schema[c].dataType).alias(c) for c, v in zip(order_by, values)])
        n_val = F.when(key < boundary, F.col("cnt")).when(key == boundary, size - start).otherwise(0)
    return (keys.withColumn("n_val", n_val.cast("long"))
            .withColumn("n_train", (F.col("cnt") - F.col("n_val")).cast("long")))


def _chunks(m: Column) -> Column:
    return F.sequence(F.lit(0), ((m - 1) / CHUNK).cast("long"))


def expand_split(split: DataFrame, cols: Sequence[str], label: str = "split",
                 val_name: str = "validation", train_name: str = "train") -> DataFrame:
    """One row per original row: ``(*cols, split)`` from :func:`ordered_split` counts.

    Copies are emitted in chunks of at most ``CHUNK`` rows; chunk rows are spread over
    tasks first, so a key with a huge multiplicity does not expand inside one task.
    """
    sides = F.array(
        F.struct(F.lit(val_name).alias("s"), F.col("n_val").alias("m")),
        F.struct(F.lit(train_name).alias("s"), F.col("n_train").alias("m")))
    parts = (split.select(*cols, F.explode(sides).alias("side"))
             .select(*cols, F.col("side.s").alias(label), F.col("side.m").alias("m"))
             .where(F.col("m") > 0))
    chunks = parts.select(*cols, label, "m", F.explode(_chunks(F.col("m"))).alias("chunk"))
    # Round-robin: spreads the chunks of one hot key over tasks.
    chunks = chunks.repartition(int(split.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    size = F.least(F.lit(CHUNK), F.col("m") - F.col("chunk") * CHUNK)
    return chunks.select(*cols, label, F.explode(F.sequence(F.lit(1), size)).alias("_i")) \
        .drop("_i")


def ordered_row_ids(df: DataFrame, order_by: Sequence[str], id_col: str = "row_id"
                    ) -> DataFrame:
    """Every row of ``df`` with its 1-based position in the ``order_by`` order.

    Ties are broken by the remaining columns; identical rows get consecutive positions.  The
    rows are sorted over all tasks and checkpointed, so that numbers stay as they are; each
    sorted part then starts after the rows of the parts before it.
    """
    ensure_checkpoint_dir(df.sparkSession)
    columns = [*order_by, *(c for c in df.columns if c not in order_by)]
    placed = df.orderBy(*columns).withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_at", 33)
    starts, before = [], 0
    for number, rows in sorted(map(tuple, placed.groupBy(part).count().collect())):
        starts.append((number, before - (number << 33)))
        before += rows
    offsets = df.sparkSession.createDataFrame(starts, "_part long, _offset long")
    return placed.withColumn("_part", part).join(F.broadcast(offsets), "_part").select(
        (F.col("_at") + F.col("_offset") + 1).alias(id_col), *df.columns)
