"""Column expressions that normalise free text and split it into word tokens.

Two tokenisers exist because the project computes TF-IDF in two ways:

* :func:`word_tokens` -- the specified normalisation: lower-case, turn tab/CR/LF into
  spaces, delete every character other than ``a-z``, ``0-9`` and space, split at single
  spaces and drop empty strings.  Accented and non-Latin letters vanish, so ``café``
  gives ``caf``.
* :func:`coded_tokens` -- the strip-first order: delete characters other than ``a-z``,
  ``0-9`` and space *first* (so capitals vanish and ``Good`` gives ``ood``), lower-case,
  then split at single spaces keeping empty strings (``""`` is a term).

Both are native Spark expressions and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that both tokenisers delete: all but lower-case ASCII letters, digits and the space.
# Listed as ranges, as Java tests the negated class [^a-z0-9 ] about ten times slower.
DROP_PATTERN = r"[\x00-\x1f!-/:-`{-\x{10ffff}]+"
# Line-breaking white space turned into a space before stripping.
BREAK_PATTERN = "[\t\r\n]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lowercase(text) -> Column:
    """Fold case."""
    return F.lower(_col(text))


def strip_special(text, pattern: str = DROP_PATTERN) -> Column:
    """Delete every character matching ``pattern``, leaving no space in its place."""
    return F.regexp_replace(_col(text), pattern, "")


def normalize_text(text) -> Column:
    """Specified normalisation: lower-case, tab/CR/LF to space, keep ``[a-z0-9 ]``."""
    return strip_special(F.regexp_replace(lowercase(text), BREAK_PATTERN, " "))


def tokenize(text, keep_empty: bool = False) -> Column:
    """Split at single spaces; without ``keep_empty`` the empty strings are dropped."""
    parts = F.split(_col(text), " ", -1)
    return parts if keep_empty else F.array_remove(parts, "")


def word_tokens(text) -> Column:
    """Token array of the specified normalisation; NULL text gives NULL."""
    return tokenize(normalize_text(text))


def coded_tokens(text) -> Column:
    """Token array in the strip-first order (strip, then lower-case, keep empties)."""
    return tokenize(lowercase(strip_special(text)), keep_empty=True)


def token_count(tokens) -> Column:
    """Number of tokens, 0 for a NULL array."""
    return F.when(_col(tokens).isNull(), 0).otherwise(F.size(_col(tokens))).cast("long")


def distinct_term_count(tokens) -> Column:
    """Number of distinct tokens, 0 for a NULL array."""
    return F.when(_col(tokens).isNull(), 0).otherwise(F.size(F.array_distinct(_col(tokens)))).cast("long")
