"""Stored text forms and widths, and the standard plant conditions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(column: str | Column) -> Column:
    return F.col(column) if isinstance(column, str) else column


def stored_width(column: str | Column) -> Column:
    """Characters a fixed-width text column keeps: trailing blanks do not count, leading ones do."""
    return F.length(F.rtrim(_col(column)))


def fits(column: str | Column, width: int) -> Column:
    """True when the value fits the width, null when the value is null."""
    return stored_width(column) <= width


def padded(column: str | Column, width: int) -> Column:
    """A value as a fixed-width column stores it: trailing blanks removed, then padded to the width.
    Check `fits` first, since padding cuts longer values."""
    return F.rpad(F.rtrim(_col(column)), width, " ")


# The five conditions a care visit records, in the order reports list them.
STANDARD_CONDITIONS = ("HEALTHY", "WILTED", "BURNT", "INFESTED", "DEHYDRATED")

# Free-text words that mean a standard condition without naming it.
CONDITION_SYNONYMS = {"OK": "HEALTHY", "OKAY": "HEALTHY", "FINE": "HEALTHY", "GOOD": "HEALTHY"}


def condition_letters(column: str | Column) -> Column:
    """The note reduced to upper-case letters: case, blanks, digits and punctuation dropped."""
    return F.regexp_replace(F.upper(_col(column)), r"[^\p{L}]", "")


def standard_condition(column: str | Column) -> Column:
    """The standard condition a free-text note names, or null when it names none."""
    letters = condition_letters(column)
    expr = F.when(letters.isin(*STANDARD_CONDITIONS), letters)
    for word, condition in CONDITION_SYNONYMS.items():
        expr = expr.when(letters == word, F.lit(condition))
    return expr


def field_label(column: str | Column) -> Column:
    """A field's name in one form: upper case, no outer blanks, single blanks within."""
    return F.regexp_replace(F.trim(F.upper(_col(column))), " +", " ")
