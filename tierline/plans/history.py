"""Browsing stored lines: per-source history, CSV export, inventory, upload status, analysis view."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierline.functions.formatting import format_money
from tierline.operators.ordering import ordered_positions
from tierline.plans.commission import default_viewer, restrict_to_viewer
from tierline.session import Scratch
from tierline.sources.sinks import replace_dimension
from tierline.sources.tables import FACT_COLUMNS, Tables

HISTORY_SOURCE = "cygnus"
HISTORY_YEARS = (2024, 2025)
MONTHS = ["january", "february", "march", "april", "may", "june", "july", "august",
          "september", "october", "november", "december"]
# Tie-breakers after the rep: the row hash first (its prefix is the bucket), then the rest.
_TIEBREAK = ["row_hash", "data_source", "commission_year", "commission_month", "revenue_date",
             "product_line", "sales_actual", "rev_actual"]


def filter_values(df: DataFrame, filters: dict[str, Sequence]) -> DataFrame:
    """AND across columns, IN within a column; an empty or missing list filters nothing."""
    for col, values in filters.items():
        if values:
            df = df.filter(F.col(col).isin(list(values)))
    return df


def sales_history_frame(facts: DataFrame, source: str, reps: Sequence[str] = (),
                        years: Sequence[int] = ()) -> DataFrame:
    """One source's lines passing the filters, numbered by rep (nulls last)."""
    rows = filter_values(facts.filter(F.col("data_source") == F.lit(source)),
                         {"sales_rep": reps, "commission_year": years})
    return ordered_positions(rows, "sales_rep", _TIEBREAK, F.substring("row_hash", 1, 4))


def vendor_sales_history(spark: SparkSession, base: str, source: str = HISTORY_SOURCE,
                         reps: Sequence[str] = (), years: Sequence[int] = HISTORY_YEARS) -> DataFrame:
    """One source's stored lines filtered by reps and commission years, with their position."""
    return sales_history_frame(Tables(spark, base).facts(), source, reps, years)


_ORDER_SQL = ", ".join(f"{c} ASC NULLS LAST" for c in ["sales_rep", *_TIEBREAK])

VENDOR_SALES_HISTORY_SQL = f"""
SELECT *, row_number() OVER (ORDER BY {_ORDER_SQL}) AS position
FROM fact_lines
WHERE data_source = '{HISTORY_SOURCE}' AND commission_year IN ({", ".join(map(str, HISTORY_YEARS))})
"""


def history_as_text(history: DataFrame) -> DataFrame:
    """The history's columns as text: ISO dates, digits, '$1,234.50' money, null as ''."""
    text = {
        "commission_year": F.col("commission_year").cast("string"),
        "commission_month": F.col("commission_month").cast("string"),
        "revenue_date": F.date_format("revenue_date", "yyyy-MM-dd"),
        "sales_actual": format_money("sales_actual"),
        "rev_actual": format_money("rev_actual"),
    }
    cols = [F.coalesce(text.get(c, F.col(c)), F.lit("")).alias(c) for c in FACT_COLUMNS]
    return history.orderBy("position").select(*cols)


def export_csv(df: DataFrame, path: str) -> None:
    """One UTF-8 CSV file with a header row, rows in the frame's order.

    A single file is what a user downloads, so one task writes it.  The rows are
    sorted and formatted in parallel before; that task only joins the parts in order.
    """
    scratch = Scratch(df.sparkSession, "csv")
    parts = [df.sparkSession.read.schema(df.schema).parquet(file) for file in sorted(scratch.keep(df).inputFiles())]
    (reduce(DataFrame.unionAll, parts).coalesce(1).write.mode("overwrite").option("header", True).option("encoding", "UTF-8")
     .option("emptyValue", "").option("escape", '"').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))
    scratch.close()


def export_sales_history_csv(spark: SparkSession, base: str, source: str = HISTORY_SOURCE,
                             reps: Sequence[str] = (), years: Sequence[int] = HISTORY_YEARS,
                             out: str | None = None) -> DataFrame:
    """The filtered history as formatted text, written as one CSV when ``out`` is given."""
    text = history_as_text(vendor_sales_history(spark, base, source, reps, years))
    if out:
        export_csv(text, out)
    return text


def _money_sql(c: str) -> str:
    return f"coalesce('$' || format('{{:,.2f}}', CAST({c} AS DOUBLE)), '')"


EXPORT_SALES_HISTORY_CSV_SQL = f"""
SELECT data_source, CAST(commission_year AS VARCHAR) AS commission_year,
       CAST(commission_month AS VARCHAR) AS commission_month,
       coalesce(strftime(revenue_date, '%Y-%m-%d'), '') AS revenue_date,
       coalesce(sales_rep, '') AS sales_rep, coalesce(product_line, '') AS product_line,
       {_money_sql('sales_actual')} AS sales_actual, {_money_sql('rev_actual')} AS rev_actual,
       coalesce(row_hash, '') AS row_hash
FROM fact_lines
WHERE data_source = '{HISTORY_SOURCE}' AND commission_year IN ({", ".join(map(str, HISTORY_YEARS))})
"""


def source_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Stored line count per source that has lines, numbered by source."""
    counts = Tables(spark, base).facts().groupBy("data_source").agg(
        F.count(F.lit(1)).alias("row_count"))
    # One row per source: numbering the aggregate is a tiny single-partition step.
    w = Window.orderBy("data_source")
    return counts.select("data_source", "row_count",
                         F.row_number().over(w).cast("int").alias("position"))


SOURCE_INVENTORY_SQL = """
SELECT data_source, count(*) AS row_count,
       CAST(row_number() OVER (ORDER BY data_source) AS INTEGER) AS position
FROM fact_lines GROUP BY data_source
"""


def upload_status_grid(spark: SparkSession, base: str) -> DataFrame:
    """The hand-kept upload status: product line by month flags, missing flags false."""
    s = Tables(spark, base).upload_status
    return (s.select("product_line", *[F.coalesce(F.col(m), F.lit(False)).alias(m) for m in MONTHS])
            .orderBy("product_line"))


UPLOAD_STATUS_GRID_SQL = f"""
SELECT product_line, {", ".join(f"coalesce({m}, false) AS {m}" for m in MONTHS)}
FROM upload_status
"""


def save_upload_status(spark: SparkSession, base: str, out: str | None = None,
                       confirmed: bool = False) -> DataFrame:
    """The upload status grid as it is saved: every row kept, missing flags false.

    With ``out`` it replaces the stored grid whole, which needs ``confirmed``, and
    the grid is read back from there.
    """
    s = Tables(spark, base).upload_status
    grid = s.select("product_line", *[F.coalesce(F.col(m), F.lit(False)).alias(m) for m in MONTHS])
    if not out:
        return grid
    if not confirmed:
        raise ValueError("saving replaces the stored grid; confirm with confirmed=True")
    replace_dimension(grid, out)
    return spark.read.parquet(out)


SAVE_UPLOAD_STATUS_SQL = UPLOAD_STATUS_GRID_SQL


def analysis_view(spark: SparkSession, base: str, viewer: str | None = None) -> DataFrame:
    """Fact lines one viewer may analyse; without ``viewer`` the first 'user' account."""
    t = Tables(spark, base)
    roles = t.viewer_roles
    viewer = viewer if viewer is not None else default_viewer(roles)
    return restrict_to_viewer(t.facts(), roles, viewer)


ANALYSIS_VIEW_SQL = """
WITH v AS (SELECT min(sales_rep) AS viewer FROM viewer_roles WHERE permission = 'user'),
p AS (SELECT r.permission, r.sales_rep FROM viewer_roles r, v WHERE r.sales_rep = v.viewer)
SELECT f.* FROM fact_lines f, p
WHERE p.permission = 'admin' OR (p.permission = 'user' AND f.sales_rep = p.sales_rep)
"""
