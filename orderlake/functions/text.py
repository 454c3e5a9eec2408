"""Text normalisation helpers, all built from JVM string functions."""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches runs of white space at either end of a text (spaces, tabs, line breaks, no-break spaces).
_EDGE_SPACE = r"(?U)^\s+|\s+$"
# Unicode combining marks, as left behind by canonical decomposition.
_COMBINING_MARKS = r"\p{M}+"


@lru_cache(maxsize=1)
def _fold_table() -> tuple[str, str]:
    """Precomposed letter -> base letter, derived from Unicode canonical decomposition (NFD)."""
    src, dst = [], []
    for ch in map(chr, range(sys.maxunicode + 1)):
        if unicodedata.decomposition(ch):
            base = "".join(x for x in unicodedata.normalize("NFD", ch) if unicodedata.category(x)[0] != "M")
            if len(base) == 1 and base != ch:
                src.append(ch)
                dst.append(base)
    return "".join(src), "".join(dst)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tidy_text(c: Column | str) -> Column:
    """Trim surrounding white space of any kind; a text that becomes empty is NULL."""
    t = F.regexp_replace(_col(c), _EDGE_SPACE, "")
    return F.when(F.length(t) > 0, t)


def fold_accents(c: Column | str) -> Column:
    """Remove accents as canonical decomposition would: precomposed letters map to their
    base letter and stray combining marks are dropped. Runs as JVM ``translate``."""
    src, dst = _fold_table()
    return F.regexp_replace(F.translate(_col(c), src, dst), _COMBINING_MARKS, "")


def title_key(c: Column | str) -> Column:
    """Grouping key for a place name: trimmed, lower case, accents removed."""
    return F.lower(fold_accents(F.regexp_replace(_col(c), _EDGE_SPACE, "")))


def normalize_category(c: Column | str) -> Column:
    """Category slug: trimmed, lower case, inner spaces turned into underscores; NULL stays NULL."""
    return F.regexp_replace(F.lower(F.trim(_col(c))), " ", "_")


def upper_trim(c: Column | str) -> Column:
    """State codes and similar: trimmed and upper-cased; NULL stays NULL."""
    return F.upper(F.trim(_col(c)))


def trim_space(c: Column | str) -> Column:
    """Trim surrounding white space of any kind (spaces, tabs, line breaks); empty text stays empty."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")
