"""Shared fragments of the DuckDB reference SQL used to test the Spark queries.

The reference SQL restates each query's rule independently of the DataFrame
code, over views named after the stored tables.
"""

# White space as Java's Unicode class sees it, for RE2 (DuckDB) patterns.
WS_CLASS = r"[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def trim_sql(col: str) -> str:
    """DuckDB expression trimming Unicode white space from both ends."""
    return f"regexp_replace({col}, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g')"


def key_sql(col: str) -> str:
    """DuckDB expression for a trimmed, lower-cased line key."""
    return f"lower({trim_sql(col)})"


# Priced fact lines: a rep's rates apply only when the rep has one rates row.
PRICED_CTE = """
usable_rates AS (
  SELECT sales_rep, min(tier1_rate) AS tier1_rate, min(tier2_rate) AS tier2_rate
  FROM rates GROUP BY sales_rep HAVING count(*) = 1
),
priced AS (
  SELECT f.data_source, f.commission_year, f.commission_month, f.revenue_date, f.sales_rep,
         f.product_line, f.sales_actual, f.rev_actual, f.row_hash,
         CAST(round(f.rev_actual * r.tier1_rate, 2) AS DECIMAL(15,2)) AS tier1_amount,
         CAST(round(f.rev_actual * (r.tier2_rate - r.tier1_rate), 2) AS DECIMAL(15,2)) AS tier2_diff
  FROM fact_lines f LEFT JOIN usable_rates r ON f.sales_rep = r.sales_rep
)"""

# Usable thresholds: one row per rep, line key and year; several rows count as none.
THRESHOLD_CTE = f"""
thr AS (
  SELECT sales_rep, {key_sql('product_line')} AS line, year,
         CASE WHEN count(*) = 1 THEN min(threshold) END AS threshold
  FROM thresholds GROUP BY ALL
)"""

# Monthly payout per rep, line key and commission year (needs PRICED_CTE and THRESHOLD_CTE).
PAYOUT_CTE = f"""
base AS (
  SELECT sales_rep, {key_sql('product_line')} AS line, commission_year, commission_month,
         CAST(coalesce(sum(sales_actual), 0) AS DECIMAL(25,2)) AS s,
         CAST(coalesce(sum(tier1_amount), 0) AS DECIMAL(25,2)) AS t,
         CAST(coalesce(sum(tier2_diff), 0) AS DECIMAL(25,2)) AS d,
         count(*) AS n
  FROM priced WHERE sales_rep IS NOT NULL GROUP BY ALL
),
run AS (
  SELECT b.*, th.threshold,
         sum(s) OVER w AS ytd, sum(d) OVER w AS run_d
  FROM base b LEFT JOIN thr th
    ON b.sales_rep = th.sales_rep AND b.line = th.line AND b.commission_year = th.year
  WINDOW w AS (PARTITION BY b.sales_rep, b.line, b.commission_year ORDER BY b.commission_month
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
crossing AS (
  SELECT *, min(CASE WHEN threshold IS NOT NULL AND ytd >= threshold THEN commission_month END)
              OVER (PARTITION BY sales_rep, line, commission_year) AS k
  FROM run
),
payout AS (
  SELECT *, CAST(CASE WHEN k IS NULL OR commission_month < k THEN t
                      WHEN commission_month = k THEN t + run_d
                      ELSE t + d END AS DECIMAL(25,2)) AS pay
  FROM crossing
)"""


# ---------------------------------------------------------------- statement cleaning fragments

PLAIN_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"


def sql_str(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("'", "''") + "'"


def blank_sql(x: str) -> str:
    """NULL for a blank cell (null, white space or 'nan'), the cell text otherwise."""
    t = trim_sql(x)
    return f"(CASE WHEN {x} IS NULL OR {t} = '' OR {t} = 'nan' THEN NULL ELSE {x} END)"


def all_blank_sql(cells: str = "cells") -> str:
    t = trim_sql("x")
    return (f"(len(list_filter({cells}, lambda x: NOT (x IS NULL OR {t} = '' OR {t} = 'nan')))"
            " = 0)")


def number_sql(x: str, scale: int = 2, precision: int = 15, strip: str | None = None,
               default: str | None = None) -> str:
    """A plain number rounded half-up; ``strip`` is a character class removed first."""
    t = x if strip is None else f"regexp_replace({x}, '{strip}', '', 'g')"
    t = trim_sql(t)
    out = (f"(CASE WHEN regexp_full_match({t}, '{PLAIN_NUMBER}') THEN "
           f"CAST(round(CAST({t} AS DECIMAL(38,12)), {scale}) AS DECIMAL({precision},{scale})) END)")
    return out if default is None else f"coalesce({out}, CAST({default} AS DECIMAL({precision},{scale})))"


MONEY_STRIP = r"[$," + WS_CLASS[1:-1] + "]"


def money_sql(x: str, default: str | None = None) -> str:
    return number_sql(x, 2, 15, strip=MONEY_STRIP, default=default)


def percent_sql(x: str, divide: bool, comma: bool = False, scale: int = 6,
                precision: int = 9) -> str:
    t = f"regexp_replace({x}, '[%" + WS_CLASS[1:-1] + "]', '', 'g')"
    if comma:
        t = f"replace({t}, ',', '.')"
    v = f"CAST({t} AS DECIMAL(38,12))" + (" * 0.01" if divide else "")
    return (f"(CASE WHEN regexp_full_match({t}, '{PLAIN_NUMBER}') THEN "
            f"CAST(round({v}, {scale}) AS DECIMAL({precision},{scale})) END)")


def id_sql(x: str, strip_zeros: bool = False) -> str:
    t = f"regexp_replace({trim_sql(x)}, '\\.0$', '')"
    if strip_zeros:
        t = f"(CASE WHEN regexp_full_match({t}, '[0-9]+') THEN regexp_replace({t}, '^0+([0-9])', '\\1') ELSE {t} END)"
    return f"(CASE WHEN {blank_sql(x)} IS NULL THEN NULL ELSE {t} END)"


_DATE_SHAPES = {
    "iso_time": (r"^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?$", "%Y-%m-%d"),
    "iso": (r"^([0-9]{4}-[0-9]{2}-[0-9]{2})$", "%Y-%m-%d"),
    "mdy_slash": (r"^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})$", "%m/%d/%Y"),
    "mdy_dash": (r"^([0-9]{1,2}-[0-9]{1,2}-[0-9]{4})$", "%m-%d-%Y"),
}


def date_sql(x: str, shapes: tuple[str, ...]) -> str:
    t = trim_sql(x)
    parts = []
    for name in shapes:
        pattern, fmt = _DATE_SHAPES[name]
        part = f"regexp_extract({t}, '{pattern}', 1)"
        parts.append(f"CAST(try_strptime(nullif({part}, ''), '{fmt}') AS DATE)")
    return f"coalesce({', '.join(parts)})"
