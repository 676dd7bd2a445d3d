"""Strict parsing of raw text fields into typed values.

Validity is decided by a pattern first and a ``try_`` conversion second, so no
expression raises under ANSI mode and nothing lenient slips through: Spark's own
casts would accept surrounding tabs or other white space, and a date parser may
accept unpadded months.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by ASCII digits (after trimming spaces).  ``\z`` is
# the very end of the text: Java's ``$`` would also accept a trailing newline.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Four, two and two ASCII digits joined by '-'.
DATE_KEY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_int(c) -> Column:
    """Parse text as a 32-bit integer; null unless it is well formed and in range.

    Leading and trailing spaces are trimmed; a sign is kept; leading zeros are
    allowed.  Thousands separators, decimals, underscores, non-ASCII digits and
    empty text give null, as do values outside -2147483648..2147483647.
    """
    trimmed = F.trim(_col(c))
    digits_ok = trimmed.rlike(INTEGER_PATTERN)
    return F.when(digits_ok, trimmed.try_cast("int"))


def parse_date_key(c) -> Column:
    """Parse ``YYYY-MM-DD`` text to a date; null unless it is a real calendar day."""
    text = _col(c)
    # The pattern fixes the shape; the cast then rejects impossible days.
    return F.when(text.rlike(DATE_KEY_PATTERN), text.try_cast("date"))
