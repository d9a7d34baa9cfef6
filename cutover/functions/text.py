"""Predicates and normal forms for values that arrive as text.

Every function here returns a Spark ``Column`` built from built-in
expressions, so it stays inside whole-stage code generation. Patterns end in
``\\z`` rather than ``$`` because Java's ``$`` also matches before a final
line break, which would let ``'46\\n'`` pass as an integer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional '-' and digits: the integer text of the legacy platform.
INTEGER_PATTERN = r"^-?[0-9]+\z"
# What integer text has before its first significant digit; a sign to keep is group 1.
LEADING_ZEROS = r"^(?:-0*(?=0\z)|(-?)0+(?=[0-9]+\z))"
# Optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# yyyy, yyyy-M, or yyyy-M-d optionally followed by a space or 'T' and anything.
LOOSE_DATE_PATTERN = r"(?s)^[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}([ T].*)?)?)?\z"
COMPACT_DATE_PATTERN = r"^[0-9]{8}\z"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def col_of(name: str) -> Column:
    """A column by its exact name, even when the name holds spaces or dots."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_blank(c: Column) -> Column:
    """NULL or the empty string: the two spellings of 'no value'."""
    return c.isNull() | (c == F.lit(""))


def is_decimal_text(c: Column) -> Column:
    return F.coalesce(c.rlike(DECIMAL_PATTERN), F.lit(False))


def normal_form(c: Column) -> Column:
    """One text for all values that mean the same: '' for NULL, and integer text
    without leading zeros ('046' is '46', '-0' is '0'). Never NULL.

    It runs for every compared value, so the pattern is only tried on text that starts with a zero.
    """
    zero_first = c.startswith("0") | c.startswith("-0")
    return F.when(zero_first, F.regexp_replace(c, LEADING_ZEROS, "$1")).otherwise(F.coalesce(c, F.lit("")))


def values_match(left: Column, right: Column) -> Column:
    """True when two text values mean the same thing.

    Both blank (NULL or ''), or equal as text, or both integer text of equal
    value ('046' and '46'). Never NULL.
    """
    return normal_form(left) == normal_form(right)


def as_number(c: Column) -> Column:
    """The value as a double when it is decimal text, else NULL."""
    return F.when(is_decimal_text(c), c.try_cast("double"))


def loose_date(c: Column) -> Column:
    """A real calendar date read from yyyy, yyyy-M or yyyy-M-d text.

    Anything after a space or 'T' that follows a full yyyy-M-d is ignored, so
    '2024-01-31T23:59:59-08:00' gives 2024-01-31 with no time-zone shift.
    Returns a DATE or NULL, never an error. The pattern fixes the accepted
    shape (a four-digit year, no sign, no surrounding blanks); within it
    Spark's date cast applies exactly these rules and rejects impossible days.
    """
    return F.when(F.coalesce(c.rlike(LOOSE_DATE_PATTERN), F.lit(False)), c.try_cast("date"))


def compact_date(c: Column) -> Column:
    """A real calendar date from exactly eight digits yyyyMMdd, else NULL."""
    iso = F.concat_ws("-", F.substring(c, 1, 4), F.substring(c, 5, 2), F.substring(c, 7, 2))
    return F.when(F.coalesce(c.rlike(COMPACT_DATE_PATTERN), F.lit(False)), iso.try_cast("date"))


def iso_date(c: Column) -> Column:
    """A real calendar date from exactly yyyy-MM-dd text, else NULL."""
    return F.when(F.coalesce(c.rlike(ISO_DATE_PATTERN), F.lit(False)), c.try_cast("date"))


def as_decimal(c: Column) -> Column:
    """The value as an exact decimal with six places when it is decimal text, else NULL."""
    return F.when(is_decimal_text(c), c.try_cast("decimal(38,6)"))
