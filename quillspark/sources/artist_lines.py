"""Parse raw comma-delimited catalogue lines into the ten-column artist table.

Two loaders share the field rules:

* :func:`parse_lines` -- the warehouse load: no quoting, no header skip, missing fields
  NULL, extra fields dropped, counts NULL unless they are 32-bit integers.
* :func:`validate_lines` -- the checked load: header lines skipped, every other line either
  ``loaded`` with its fields or ``rejected`` with the first failing check.

Both are per-line column expressions, so they run as one narrow, code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ARTIST_COLUMNS = [
    "mbid", "artist_mb", "artist_lastfm", "country_mb", "country_lastfm",
    "tags_mb", "tags_lastfm", "listeners_lastfm", "scrobbles_lastfm", "ambiguous_artist",
]
COUNT_COLUMNS = {"listeners_lastfm", "scrobbles_lastfm"}
ARTIST_SCHEMA = T.StructType([
    T.StructField(c, T.IntegerType() if c in COUNT_COLUMNS else T.StringType())
    for c in ARTIST_COLUMNS
])
HEADER_LINE = ",".join(ARTIST_COLUMNS)
# Lower-case UUID text: 8-4-4-4-12 hexadecimal digits.
MBID_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
SIGNED_INT_PATTERN = r"^[+-]?[0-9]+\z"
UNSIGNED_INT_PATTERN = r"^[0-9]+\z"


def strip_cr(line) -> Column:
    """The line without one trailing carriage return."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(c, "\r\\z", "")


def _fields(clean: Column) -> Column:
    return F.split(clean, ",", -1)


def _to_int(raw: Column, pattern: str) -> Column:
    """Integer when the text matches ``pattern`` and fits 32 bits, else NULL."""
    return F.when(raw.rlike(pattern), raw.try_cast("int"))


def _typed_fields(parts: Column, pattern: str) -> list[Column]:
    """The ten catalogue values of a split line, unaliased, in column order."""
    out = []
    for i, name in enumerate(ARTIST_COLUMNS):
        raw = F.nullif(F.get(parts, i), F.lit(""))
        out.append(_to_int(raw, pattern) if name in COUNT_COLUMNS else raw)
    return out


def parse_lines(lines: DataFrame, line_col: str = "line", keep=("line_id",)) -> DataFrame:
    """Warehouse-style parse: one row per non-empty line, header lines kept as data."""
    clean = lines.select(*keep, strip_cr(line_col).alias("_line")).where(F.col("_line") != "")
    parts = _fields(F.col("_line"))
    fields = _typed_fields(parts, SIGNED_INT_PATTERN)
    return clean.select(*keep, *[f.alias(n) for f, n in zip(fields, ARTIST_COLUMNS)])


def rejection_reason(clean: Column) -> Column:
    """First failing check of a CR-stripped line, or NULL when the line loads."""
    parts = _fields(clean)
    counts_ok = F.lit(True)
    for i, name in enumerate(ARTIST_COLUMNS):
        if name in COUNT_COLUMNS:
            raw = F.get(parts, i)
            counts_ok = counts_ok & ((raw == "") | raw.try_cast("int").isNotNull()
                                     & raw.rlike(UNSIGNED_INT_PATTERN))
    return (F.when(clean == "", "empty")
            .when(F.size(parts) != len(ARTIST_COLUMNS), "field_count")
            .when(~F.get(parts, 0).rlike(MBID_PATTERN), "mbid")
            .when(F.get(parts, 1) == "", "name")
            .when(~counts_ok, "count"))


def validate_lines(lines: DataFrame, line_col: str = "line", keep=("line_id",)) -> DataFrame:
    """Checked parse: ``(keep..., status, reason, ten fields, _line)`` per non-header line.

    ``status`` is ``loaded`` or ``rejected``; rejected rows carry NULL fields and the
    first failing check among ``empty``, ``field_count``, ``mbid``, ``name``, ``count``.
    ``_line`` is the CR-stripped text, kept for the quarantine table.
    """
    clean = lines.select(*keep, strip_cr(line_col).alias("_line"))
    clean = clean.where(F.col("_line") != HEADER_LINE)
    reason = rejection_reason(F.col("_line"))
    parts = _fields(F.col("_line"))
    loaded = reason.isNull()
    fields = [F.when(loaded, f).alias(name)
              for f, name in zip(_typed_fields(parts, UNSIGNED_INT_PATTERN), ARTIST_COLUMNS)]
    return clean.select(
        *keep,
        F.when(loaded, "loaded").otherwise("rejected").alias("status"),
        reason.alias("reason"),
        *fields,
        "_line")
