"""Strict parsing of text fields from raw extracts.

Each parser returns a pair ``(value, ok)``: ``value`` is the typed value or
null, ``ok`` is false when the text is present but malformed.  Missing text
(null, empty, or a null token such as ``NA``) is valid and gives null.  All
checks are built-in expressions (regular expressions and ``try_cast``), so
they run inside generated code and never raise on bad data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text read as a missing value in the question extracts, after trimming.
NULL_TOKENS = ("NA", "")

# Optional sign, ASCII digits, optionally a ".0" fraction (8.0 is 8).
INTEGER_PATTERN = r"^[+-]?[0-9]+(\.0)?\z"
# Date, then T or a space, then a time, optionally a trailing Z.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}Z?\z"


def clean_text(col: Column, null_tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Trim spaces; a null token becomes null."""
    t = F.trim(col)
    return F.when(t.isin(*null_tokens), F.lit(None).cast("string")).otherwise(t)


def parse_integer(text: Column, type_name: str = "bigint") -> tuple[Column, Column]:
    """Parse cleaned text as an integer of ``type_name`` (``int`` or ``bigint``)."""
    typed = F.when(text.rlike(INTEGER_PATTERN), F.substring_index(text, ".", 1).try_cast(type_name))
    ok = text.isNull() | typed.isNotNull()
    return typed, ok


def parse_timestamp(text: Column) -> tuple[Column, Column]:
    """Parse cleaned text as a zone-less timestamp; impossible values are malformed."""
    typed = F.when(text.rlike(TIMESTAMP_PATTERN), F.substring(text, 1, 19).try_cast("timestamp_ntz"))
    ok = text.isNull() | typed.isNotNull()
    return typed, ok
