"""Lenient reading of dates and counts: well-meant texts put into their strict form.

The strict rules of :mod:`tallyflow.functions.parsing` then decide as usual. Texts that are
no better under the lenient rules are left as they are.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

#: All decimal digits of Unicode beyond ASCII and, place by place, their values.
DIGITS = "".join(c for c in map(chr, range(128, sys.maxunicode + 1)) if unicodedata.category(c) == "Nd")
VALUES = "".join(str(unicodedata.decimal(c)) for c in DIGITS)

# Year, month and day, the latter two with one or two digits.
_YEAR_FIRST = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z"
# Day, month and year.
_DAY_FIRST = r"^([0-9]{2})-([0-9]{2})-([0-9]{4})\z"
# Digits with single underscores between them.
_GROUPED = r"^[+-]?[0-9]+(_[0-9]+)*\z"


def plain_date(text: Column) -> Column:
    """``YYYY-MM-DD`` for dates without padding (``2020-7-5``) or with the day first
    (``28-07-2020``)."""
    def parts(pattern: str, *order: int) -> Column:
        year, month, day = (F.regexp_extract(text, pattern, i) for i in order)
        return F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))

    return (F.when(text.rlike(_YEAR_FIRST), parts(_YEAR_FIRST, 1, 2, 3))
            .when(text.rlike(_DAY_FIRST), parts(_DAY_FIRST, 3, 2, 1)).otherwise(text))


def plain_count(text: Column) -> Column:
    """ASCII digits for counts in the digits of any script, or with single underscores
    between digits (``12_000``)."""
    ascii_digits = F.trim(F.translate(text, DIGITS, VALUES))
    return F.when(ascii_digits.rlike(_GROUPED), F.replace(ascii_digits, F.lit("_"), F.lit(""))).otherwise(text)
