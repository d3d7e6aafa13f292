"""Text cleaning of display fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a callsign: the Unicode White_Space
# set (U+0009-000D, U+0020, U+0085, U+00A0, U+1680, U+2000-200A, U+2028,
# U+2029, U+202F, U+205F, U+3000) plus the separators U+001C-001F.
EDGE_SPACE_CLASS = (
    "[\\x{9}-\\x{D}\\x{1C}-\\x{20}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)
EDGE_SPACE_PATTERN = f"\\A{EDGE_SPACE_CLASS}+|{EDGE_SPACE_CLASS}+\\z"


def text_or_empty(c: Column | str) -> Column:
    """Null text becomes the empty string."""
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(""))


def strip_edges(c: Column) -> Column:
    """Remove white space at both ends; the regex runs only when needed.

    Checking the first and last character first keeps the common case
    (nothing to strip) to two one-character tests.
    """
    edge = F.regexp_like(F.substring(c, 1, 1), F.lit(EDGE_SPACE_CLASS)) | F.regexp_like(
        F.substring(c, -1, 1), F.lit(EDGE_SPACE_CLASS)
    )
    return F.when(edge, F.regexp_replace(c, EDGE_SPACE_PATTERN, "")).otherwise(c)


def clean_callsign(c: Column | str) -> Column:
    """Null becomes ''; white space is removed at both ends only."""
    col = F.col(c) if isinstance(c, str) else c
    return strip_edges(text_or_empty(col))


def flag_or_false(c: Column | str) -> Column:
    """An unknown flag counts as false."""
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(False))
