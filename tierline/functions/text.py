"""Text tidying expressions.

Spark's ``trim`` removes only the ASCII space, while statements and hand-kept
dimensions also carry tabs and no-break spaces.  These helpers use Java's
Unicode whitespace class instead, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware whitespace (includes U+00A0 and the other space separators).
_EDGE_WS = r"(?U)^\s+|\s+$"
_INNER_WS = r"(?U)\s+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space, no-break spaces included."""
    return F.regexp_replace(_col(c), _EDGE_WS, "")


def collapse_ws(c: Column | str) -> Column:
    """Trim and collapse every inner run of white space to one space."""
    return F.regexp_replace(trim_ws(c), _INNER_WS, " ")


def line_key(c: Column | str) -> Column:
    """Case-insensitive grouping key of a product line: trimmed, lower-cased."""
    return F.lower(trim_ws(c))


def is_blank(c: Column | str, nan_is_blank: bool = False) -> Column:
    """True when the value is null, empty after trimming, or (optionally) the text 'nan'."""
    t = trim_ws(c)
    cond = _col(c).isNull() | (t == "")
    if nan_is_blank:
        cond = cond | (t == "nan")
    return cond


def blank_to_null(c: Column | str, nan_is_blank: bool = True) -> Column:
    """Null for blank cells, the original text otherwise."""
    return F.when(~is_blank(c, nan_is_blank), _col(c))


def clean_text(c: Column | str, collapse: bool = False) -> Column:
    """Trimmed text (inner runs optionally collapsed); blanks and 'nan' become null."""
    t = collapse_ws(c) if collapse else trim_ws(c)
    return F.when(~is_blank(c, nan_is_blank=True), t)


def normalize_id(c: Column | str, strip_zeros: bool = False) -> Column:
    """Identifier text: trimmed, a trailing '.0' removed.

    With ``strip_zeros`` an all-digit value also loses its leading zeros
    ('02134' -> '2134', '000' -> '0'), which is how some vendors' ids and ZIP
    codes are keyed in the territory table.
    """
    t = F.regexp_replace(trim_ws(c), r"\.0$", "")
    if strip_zeros:
        t = F.when(t.rlike(r"^[0-9]+$"), F.regexp_replace(t, r"^0+(?=[0-9])", "")).otherwise(t)
    return F.when(~is_blank(c, nan_is_blank=True), t)


def title_label(c: Column | str) -> Column:
    """Display label of a line key: trimmed, each word capitalised ('scope care' -> 'Scope Care')."""
    return F.initcap(trim_ws(c))
