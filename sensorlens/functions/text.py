"""Normalised text keys for joining and grouping free-text catalogue fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalized_key(c: Column | str) -> Column:
    """Trim, collapse inner white space to one space and lower-case; null stays null.

    ' Valmora  ', 'VALMORA' and 'valmora' all give 'valmora'.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(F.regexp_replace(col, r"\s+", " ")))


def trimmed_lower(c: Column | str) -> Column:
    """Trim surrounding spaces and lower-case."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(col))


def verdict_key(c: Column | str) -> Column:
    """Review verdict as a key: trimmed, lower-cased, spaces turned into underscores."""
    return F.regexp_replace(trimmed_lower(c), " ", "_")
