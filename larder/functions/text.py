"""Text helpers: space trimming, label folding and comma-list access."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels that differ only by case or accents are one member.  The ICU root
# collation at primary strength gives exactly that equality.
FOLDING_COLLATION = "UNICODE_CI_AI"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only (tabs and no-break spaces stay)."""
    return F.trim(_col(c))


def fold(c: Column | str) -> Column:
    """The label under case- and accent-insensitive comparison.

    Use it as a grouping or join key; pair it with ``min`` of the plain column to
    name a member by its smallest spelling in code-point order.
    """
    return F.collate(_col(c), FOLDING_COLLATION)


def first_list_entry(c: Column | str) -> Column:
    """Text before the first comma of a comma list, space-trimmed and lower-cased."""
    return F.lower(F.trim(F.substring_index(_col(c), ",", 1)))
