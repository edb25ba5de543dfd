"""Column expressions: text tidying, number, percent and date parsing, formatting."""

from tierline.functions.text import (
    blank_to_null,
    clean_text,
    collapse_ws,
    is_blank,
    line_key,
    normalize_id,
    title_label,
    trim_ws,
)
from tierline.functions.numbers import (
    parse_money,
    parse_number,
    parse_percent,
    parse_percent_auto,
)
from tierline.functions.dates import month_label, month_name, month_number, parse_date, period_label
from tierline.functions.formatting import attainment, format_money

__all__ = [
    "blank_to_null",
    "clean_text",
    "collapse_ws",
    "is_blank",
    "line_key",
    "normalize_id",
    "title_label",
    "trim_ws",
    "parse_money",
    "parse_number",
    "parse_percent",
    "parse_percent_auto",
    "month_label",
    "month_name",
    "month_number",
    "parse_date",
    "period_label",
    "attainment",
    "format_money",
]
