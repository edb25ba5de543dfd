"""Money, quantity and percent parsing.

Every parse goes through a plain-number pattern before ``try_cast``, so bad
text such as ``(12.00)``, ``n/a``, ``-`` or ``#VALUE!`` gives null (or a chosen
default) under ANSI mode instead of an error.  Rounding is decimal half-up.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierline.functions.text import _col

# A plain decimal number: optional sign, digits with an optional fraction.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# Characters stripped from money cells: dollar sign, thousands comma, any white space.
_MONEY_JUNK = r"(?U)[$,\s]"


def _round_decimal(text: Column, scale: int, precision: int = 15) -> Column:
    """Exact decimal from plain-number text, rounded half-up to ``scale`` places."""
    exact = text.try_cast("decimal(38,12)")
    return F.round(exact, scale).try_cast(f"decimal({precision},{scale})")


def parse_number(c: Column | str, scale: int = 2, precision: int = 15,
                 strip: str | None = None, default=None) -> Column:
    """A plain number rounded half-up; ``strip`` is a regex of characters removed first."""
    t = _col(c)
    if strip:
        t = F.regexp_replace(t, strip, "")
    t = F.regexp_replace(t, r"(?U)^\s+|\s+$", "")
    out = F.when(t.rlike(PLAIN_NUMBER), _round_decimal(t, scale, precision))
    if default is not None:
        out = F.coalesce(out, F.lit(default).cast(f"decimal({precision},{scale})"))
    return out


def parse_money(c: Column | str, default=None) -> Column:
    """'$1,234.50' -> 1234.50 as decimal(15,2); bad or blank text gives ``default``."""
    return parse_number(c, 2, 15, strip=_MONEY_JUNK, default=default)


def parse_percent(c: Column | str, divide: bool, decimal_comma: bool = False,
                  scale: int = 6, precision: int = 9) -> Column:
    """A percent cell without its '%' sign and white space.

    ``divide`` turns 7 into 0.07; ``decimal_comma`` reads '7,5' as 7.5.
    """
    t = F.regexp_replace(_col(c), r"(?U)[%\s]", "")
    if decimal_comma:
        t = F.regexp_replace(t, ",", ".")
    exact = F.when(t.rlike(PLAIN_NUMBER), t.try_cast("decimal(38,12)"))
    if divide:
        exact = exact / F.lit(100)
    return F.round(exact, scale).try_cast(f"decimal({precision},{scale})")


def parse_percent_auto(c: Column | str, scale: int = 4, precision: int = 9) -> Column:
    """Mixed percent forms: '5%' and '5' read 0.05, '0.05' stays 0.05, '0,5%' reads 0.005.

    Text with a '%' is divided by 100 (comma as decimal mark); a bare number
    below 1 is already a fraction, otherwise it is divided by 100.  Anything
    else reads 0.
    """
    raw = F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")
    has_pct = raw.contains("%")
    bare = F.regexp_replace(raw, r"(?U)[%\s]", "")
    body = F.when(has_pct, F.regexp_replace(bare, ",", ".")).otherwise(bare)
    num = F.when(body.rlike(PLAIN_NUMBER), body.try_cast("decimal(38,12)"))
    frac = (F.when(has_pct, num / F.lit(100))
            .when(num < 1, num)
            .otherwise(num / F.lit(100)))
    return F.coalesce(F.round(frac, scale).try_cast(f"decimal({precision},{scale})"),
                      F.lit(0).cast(f"decimal({precision},{scale})"))
