"""Month-first date text, as typed into change commands, to timestamps without time zone.

Accepted after trimming: `M/d/yyyy` or `yyyy-MM-dd`, optionally followed by one blank and `H:mm` or `H:mm:ss` with the
hour 0-23. The text must name a real calendar date, so 2/30/2020 is refused. All checks are column expressions, so a bad
value yields null rather than failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TIME = r"(?: ([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?)?"
MONTH_FIRST = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})" + _TIME + "$"
ISO_DATE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})" + _TIME + "$"


def parse_date_text(column: str | Column) -> Column:
    """The timestamp the text names, midnight when no time is given; null for null or malformed text.

    The form is checked with two anchored patterns; month-first text is then rewritten as year-month-day, so one
    split on '-', ' ' and ':' yields year, month, day and the optional hour, minute and second for both forms."""
    raw = F.col(column) if isinstance(column, str) else column
    text = F.trim(raw)
    well_formed = text.rlike(MONTH_FIRST) | text.rlike(ISO_DATE)
    parts = F.split(F.regexp_replace(text, r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", "$3-$1-$2"), "[- :]")

    def part(index: int, default: int | None = None) -> Column:
        value = F.try_element_at(parts, F.lit(index)).try_cast("int")
        return value if default is None else F.coalesce(value, F.lit(default))

    hour, minute, second = part(4, 0), part(5, 0), part(6, 0)
    in_range = (hour <= 23) & (minute <= 59) & (second <= 59)
    stamp = F.call_function("try_make_timestamp_ntz", part(1), part(2), part(3), hour, minute,
                            second.cast("decimal(8,6)"))
    return F.when(well_formed & in_range, stamp)
