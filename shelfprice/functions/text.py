"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware white space, as Python's str.strip and str.split see it.
WS = r"(?U)\s"


def strip(c: Column) -> Column:
    """Remove leading and trailing white space, tabs and line breaks included."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def localize(language: Column, en: Column, zh: Column) -> Column:
    """The English text for language 'en', otherwise the Chinese text (also when null)."""
    return F.when(language == F.lit("en"), en).otherwise(zh)
