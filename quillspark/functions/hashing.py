"""Repeatable pseudo-random keys that other engines can reproduce."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_prefix_key(seed: int, key) -> Column:
    """First 8 hex digits of ``md5("<seed>:<key>")`` read as an unsigned 32-bit integer.

    Used as a seeded shuffle order: the same seed and key always give the same value,
    on any partitioning and in any engine with MD5.
    """
    k = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{seed}:"), k.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")
