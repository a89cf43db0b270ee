"""Column expressions for ``;``-joined tag lists."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_tags(tags, sep: str = ";") -> Column:
    """Split a tag list at every ``sep`` (a literal, not a regex), keeping empty pieces."""
    return F.split(_col(tags), re.escape(sep), -1)


def trim_blanks(c) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def normalized_tag_set(tags, sep: str = ";") -> Column:
    """Distinct tags of one list after trimming and lower-casing; empty pieces dropped.

    Case and blanks around the separator no longer matter, so ``"Rock; rock"`` is
    ``["rock"]``.  NULL lists give NULL.
    """
    pieces = F.transform(split_tags(tags, sep), lambda t: F.lower(trim_blanks(t)))
    return F.array_distinct(F.filter(pieces, lambda t: t != ""))
