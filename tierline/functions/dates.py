"""Date parsing and period labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierline.functions.text import _col

# Accepted input shapes, by name.
_SHAPES = {
    # ISO day, optionally followed by a time of day.
    "iso_time": (r"^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$", "yyyy-MM-dd"),
    "iso": (r"^([0-9]{4}-[0-9]{2}-[0-9]{2})$", "yyyy-MM-dd"),
    # US month/day/year; month and day may have one digit.
    "mdy_slash": (r"^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})$", "M/d/yyyy"),
    "mdy_dash": (r"^([0-9]{1,2}-[0-9]{1,2}-[0-9]{4})$", "M-d-yyyy"),
}


def parse_date(c: Column | str, shapes: tuple[str, ...] = ("iso_time", "mdy_slash")) -> Column:
    """The first shape that matches and is a real calendar day; null otherwise."""
    t = F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")
    tries = []
    for name in shapes:
        pattern, fmt = _SHAPES[name]
        part = F.regexp_extract(t, pattern, 1)
        tries.append(F.when(part != "", F.try_to_date(part, fmt)))
    return F.coalesce(*tries)


def period_label(year: Column | str, month: Column | str) -> Column:
    """'YYYY-MM' with the month zero-padded."""
    return F.format_string("%04d-%02d", _col(year), _col(month))


def month_label(month: Column | str) -> Column:
    """Two-digit month column name suffix: 1 -> 'm01'."""
    return F.format_string("m%02d", _col(month))


def month_name(month: Column | str, short: bool = False) -> Column:
    """1 -> 'January' (or 'Jan')."""
    day = F.make_date(F.lit(2000), _col(month), F.lit(1))
    return F.date_format(day, "MMM" if short else "MMMM")


def month_number(name: Column | str) -> Column:
    """'March' or 'Mar' (any case) -> 3; anything else null."""
    t = F.initcap(F.regexp_replace(_col(name), r"(?U)^\s+|\s+$", ""))
    text = F.concat(F.lit("2000 "), t, F.lit(" 1"))
    return F.month(F.coalesce(F.try_to_date(text, "yyyy MMMM d"), F.try_to_date(text, "yyyy MMM d")))
