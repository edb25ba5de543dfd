"""Presentation expressions: money text and attainment percentage."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierline.functions.text import _col


def format_money(c: Column | str) -> Column:
    """'$1,234.50' or '$-1,234.50'; null becomes ''.

    The value is rounded half-up first, because ``format_number`` alone
    rounds half-even.
    """
    v = F.round(_col(c).cast("decimal(38,4)"), 2)
    return F.coalesce(F.concat(F.lit("$"), F.format_number(v, 2)), F.lit(""))


def attainment(sales: Column | str, objective: Column | str) -> Column:
    """100 * sales / objective rounded half-up to two places; 0 unless the objective is positive."""
    s, o = _col(sales), _col(objective)
    return (F.when(o > 0, F.round(s * F.lit(100) / o, 2))
            .otherwise(F.lit(0))
            .cast("decimal(25,2)"))
