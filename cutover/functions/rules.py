"""Field rules of a mapping sheet, as Spark column expressions.

Each function takes the source column (a ``Column``) and returns the target
``Column``. None of them triggers an action or leaves the JVM. Row-multiplying
rules (splitting a list into rows) are applied by the mapping plan, since a
generator cannot be nested inside another expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cutover.functions.text import compact_date, is_decimal_text, loose_date

# Codes of the amount threshold rule and the limit between them.
THRESHOLD_LIMIT = 10000
THRESHOLD_LOW_CODE = "100"
THRESHOLD_HIGH_CODE = "200"
# The list separator of multi-value fields.
LIST_SEPARATOR = "|"


def string_prefix(c: Column, length: int) -> Column:
    """The first ``length`` characters, then trimmed of spaces.

    Leading spaces use up the prefix length, as the source rule does.
    """
    if length is None or int(length) < 1:
        raise ValueError("string_prefix needs a positive length")
    return F.trim(F.substring(c, 1, int(length)))


def string_trim(c: Column) -> Column:
    """Leading and trailing spaces removed (tabs stay)."""
    return F.trim(c)


def yes_flag(c: Column) -> Column:
    """'Y' when the trimmed, upper-cased value is 'YES'; 'N' otherwise, NULL included."""
    return F.when(F.upper(F.trim(c)) == F.lit("YES"), F.lit("Y")).otherwise(F.lit("N"))


def threshold_code(
    c: Column,
    limit: int = THRESHOLD_LIMIT,
    low: str = THRESHOLD_LOW_CODE,
    high: str = THRESHOLD_HIGH_CODE,
) -> Column:
    """``low`` when the trimmed value is a decimal number below ``limit``, else ``high``.

    Sign, fraction and exponent are allowed. Junk, NULL and the limit itself
    give ``high``. Numbers that overflow DECIMAL(38,10) are compared as doubles.
    """
    t = F.trim(c)
    below = F.coalesce(
        t.try_cast("decimal(38,10)") < F.lit(limit),
        t.try_cast("double") < F.lit(float(limit)),
    )
    return F.when(is_decimal_text(t) & F.coalesce(below, F.lit(False)), F.lit(low)).otherwise(F.lit(high))


def list_tokens(c: Column, separator: str = LIST_SEPARATOR) -> Column:
    """The separated tokens as an array; tokens are not trimmed and empty ones stay."""
    import re

    return F.split(c, re.escape(separator), -1)


def timestamp_to_date(c: Column) -> Column:
    """'yyyy-MM-dd' text of a date or timestamp text; NULL when it is not a real date."""
    return loose_date(F.trim(c)).cast("string")


def compact_date_to_iso(c: Column) -> Column:
    """'yyyyMMdd' text to 'yyyy-MM-dd'; NULL for anything else (never an error)."""
    return F.date_format(compact_date(c), "yyyy-MM-dd")


def constant_column(text: str) -> Column:
    """The stripped text of the sheet cell as a string constant."""
    return F.lit("" if text is None else str(text).strip())


def direct_map(c: Column) -> Column:
    """The fallback copy: the source trimmed of spaces."""
    return F.trim(c)
