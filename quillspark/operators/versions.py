"""Version handling for feeds that re-deliver rows and send corrections.

A feed row is identified by ``(key, version)`` -- e.g. ``(review_id, ingested_at)``.
Rows sharing both are re-deliveries (identical copies); rows sharing only the key are
versions of one entity, the greatest ``version`` being current.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | Sequence[str], version: str) -> DataFrame:
    """Keep each key's row with the greatest ``version``.

    One shuffle on the key; Spark plans ``row_number() = 1`` as a window group limit, so
    each task keeps only the current row per key.  Copies sharing key and version are
    identical, so whichever of them survives is the same row.  Columns the caller does
    not select later are pruned before the shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(version).desc())
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def drop_redeliveries(df: DataFrame, key: str | Sequence[str], version: str) -> DataFrame:
    """Collapse re-delivered copies: one row per ``(key, version)``; corrections remain."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys + [version])
