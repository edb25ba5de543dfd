"""Order-dependent cleaning of statement grids.

A statement arrives as rows ``(file_id, row_no, cells array<string>)``; the
row order inside a file carries meaning (blank cells inherit from above, one
record may span rows).  Every window here is partitioned by ``file_id`` and
ordered by ``row_no``, so parallelism comes from the number of files and one
task never holds more than one sheet (at most about a million rows).
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierline.functions.text import blank_to_null, is_blank, trim_ws


def file_order():
    """Rows of one file in sheet order."""
    return Window.partitionBy("file_id").orderBy("row_no")


def up_to_here():
    """From the file's first row through the current row."""
    return file_order().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def above():
    """Every row above the current one in the same file."""
    return file_order().rowsBetween(Window.unboundedPreceding, -1)


def files_of(files: DataFrame, layouts: list[str]) -> DataFrame:
    return files.filter(F.col("layout").isin(layouts))


def of_layout(cells: DataFrame, layout: str) -> DataFrame:
    """The cells of one layout when they carry it (see ``laid_out_rows``), else all cells."""
    return cells.filter(F.col("layout") == layout) if "layout" in cells.columns else cells


def file_headers(cells: DataFrame, files: DataFrame, header_rows: dict[str, int],
                 required: dict[str, list[str]] | None = None) -> DataFrame:
    """One row per file of the given layouts: its trimmed header and the required names it lacks.

    Columns ``file_id, layout, header_row, header, missing``.  ``header`` is
    null when the file has no such row; ``missing`` is empty for layouts
    without required names.  Only rows at or above the deepest header row are
    read for this, a filter Spark pushes into the scan.
    """
    spark: SparkSession = cells.sparkSession
    required = required or {}
    spec = spark.createDataFrame(
        [(k, v, required.get(k, [])) for k, v in header_rows.items()],
        "layout string, header_row int, required array<string>")
    # The spec has one row per layout, so broadcasting it is always safe.
    f = files.join(F.broadcast(spec), "layout").select("file_id", "layout", "header_row",
                                                        "required")
    top = cells.filter(F.col("row_no") <= max(header_rows.values()))
    hdr = (top.join(f.select("file_id", "header_row"), "file_id")
           .filter(F.col("row_no") == F.col("header_row"))
           .groupBy("file_id").agg(F.first("cells").alias("cells")))
    trimmed = F.transform("cells", lambda x: trim_ws(x))
    h = f.join(hdr, "file_id", "left").withColumn("header", trimmed)
    have = F.coalesce(F.col("header"), F.array().cast("array<string>"))
    missing = F.filter("required", lambda x: ~F.array_contains(have, x))
    return h.select("file_id", "layout", "header_row", "header", missing.alias("missing"))


def missing_columns(headers: DataFrame) -> DataFrame:
    """(file_id, layout, missing_column) for each required name no header cell equals."""
    return headers.select("file_id", "layout", F.explode("missing").alias("missing_column"))


def valid_headers(headers: DataFrame) -> DataFrame:
    """Headers of files that carry every required name."""
    return headers.filter(F.size("missing") == 0)


def laid_out_rows(cells: DataFrame, headers: DataFrame, names: dict[str, list[str]],
                  nan_is_text: Collection[str] = ()) -> DataFrame:
    """Rows below each file's header, with the places of the cells that the file's layout names.

    Columns ``file_id, row_no, layout, cells, places``.  Cells that are null, white space or
    'nan' become null; layouts in ``nan_is_text`` keep 'nan'.  ``places`` has an entry for each
    of the layout's ``names``: where the file's header has this text, or null.  One plan so
    serves files of all layouts.
    """
    spec = cells.sparkSession.createDataFrame(list(names.items()), "layout string, names array<string>")
    place = F.transform("names", lambda name: F.nullif(F.array_position("header", name).cast("int"), F.lit(0)))
    # The spec has one row per layout, so broadcasting it is always safe.
    h = headers.join(F.broadcast(spec), "layout", "left").select("file_id", "layout", "header_row", place.alias("places"))
    filled = F.transform("cells", lambda cell: blank_to_null(cell))
    filled_or_nan = F.transform("cells", lambda cell: blank_to_null(cell, nan_is_blank=False))
    return cells.join(h, "file_id").filter(F.col("row_no") > F.col("header_row")).select(
        "file_id", "row_no", "layout",
        F.when(F.col("layout").isin(*nan_is_text), filled_or_nan).otherwise(filled).alias("cells"), "places")


def named_cells(rows: DataFrame, names: list[str]) -> DataFrame:
    """Rows of one layout (see ``laid_out_rows``) with its named cells as columns, in the order of its places."""
    return rows.selectExpr("file_id", "row_no", "cells",
                           *[f"try_element_at(cells, places[{k}]) AS `{name}`" for k, name in enumerate(names)])


def positional_rows(cells: DataFrame, files: DataFrame, first_row: int,
                    names: list[str], nan_is_blank: bool = True) -> DataFrame:
    """Rows from ``first_row`` on, cells named by position (1-based), blanks as null."""
    j = cells.join(files.select("file_id"), "file_id", "left_semi").filter(F.col("row_no") >= first_row)
    named = [blank_to_null(F.try_element_at("cells", F.lit(i + 1)), nan_is_blank).alias(n)
             for i, n in enumerate(names)]
    return j.select("file_id", "row_no", "cells", *named)


def all_blank(cells: str = "cells") -> Column:
    """True when every cell of the row is blank (an empty row included)."""
    return F.forall(cells, lambda x: is_blank(x, nan_is_blank=True))


def forward_fill(df: DataFrame, cols: list[str]) -> DataFrame:
    """A null cell takes the nearest non-null value above it in the same file."""
    return df.withColumns({c: F.last(c, ignorenulls=True).over(up_to_here()) for c in cols})


def contains_ci(c: str, text: str) -> Column:
    """Case-insensitive 'contains'; null is false."""
    return F.coalesce(F.lower(F.col(c)).contains(text.lower()), F.lit(False))


def with_period(df: DataFrame, files: DataFrame) -> DataFrame:
    """Adds the commission period chosen at upload."""
    return df.join(files.select("file_id", "commission_year", "commission_month"), "file_id")


# ---------------------------------------------------------------- ledger pairing

def pair_ledger_rows(rows: DataFrame) -> DataFrame:
    """Folds client (H), payment (P) and invoice (I) rows into records, per file.

    ``rows`` has ``file_id, row_no, client, ttype`` and the payload columns
    ``date_txt, paid_txt, memo, num_txt, invoiced_txt``.  Sequentially: an H
    followed by a Payment-typed and an Invoice-typed row absorbs both; a P
    that is neither the file's first nor last row takes the nearest client
    above and absorbs the next row whatever it is; a client row ending the
    file is dropped; every other row stays a record of its own.

    Without a loop: within each run of consecutive absorbing P rows, every
    odd one absorbs its successor; a run's first P is skipped only when the
    header just above absorbs it (then the run has one row).  A header is
    itself absorbed only by the row above when that row ends a run of odd
    length.  Headers carry no transaction type and payments no client.
    """
    w = file_order()
    whole = Window.partitionBy("file_id")
    pos = F.row_number().over(w)
    d = rows.withColumns({"_i": pos, "_n": F.count(F.lit(1)).over(whole)})
    is_h = F.col("client").isNotNull()
    is_p = F.col("client").isNull() & (F.col("ttype") == "Payment")
    d = d.withColumns({
        "_h": is_h,
        "_a1": is_p & (F.col("_i") > 1) & (F.col("_i") < F.col("_n")),
        "_t1": F.when(F.lead("client", 1).over(w).isNull(), F.lead("ttype", 1).over(w)),
        "_t2": F.lead("ttype", 2).over(w),
    })
    d = d.withColumn("_a2", F.col("_h") & (F.col("_i") + 2 <= F.col("_n"))
                     & F.coalesce((F.col("_t1") == "Payment") & (F.col("_t2") == "Invoice"),
                                  F.lit(False)))
    # Runs of absorbing payments: a new run starts where the previous row is not one.
    prev_a1 = F.coalesce(F.lag("_a1").over(w), F.lit(False))
    d = d.withColumn("_run", F.sum((F.col("_a1") & ~prev_a1).cast("int")).over(up_to_here()))
    run_w = Window.partitionBy("file_id", "_run", "_a1")
    d = d.withColumns({
        "_k": F.row_number().over(Window.partitionBy("file_id", "_run", "_a1").orderBy("row_no")),
        "_len": F.count(F.lit(1)).over(run_w),
    })
    # A header is absorbed by a payment directly above that ends an odd-length run.
    prev_ends_odd = F.coalesce(F.lag(F.col("_a1") & (F.col("_k") == F.col("_len"))
                                     & (F.col("_len") % 2 == 1)).over(w), F.lit(False))
    d = d.withColumn("_h_taken", F.col("_h") & prev_ends_odd)
    d = d.withColumn("_h_absorbs", F.col("_a2") & ~F.col("_h_taken"))
    # A one-row run is skipped when the header above absorbs it.
    above_absorbs = F.coalesce(F.lag("_h_absorbs").over(w), F.lit(False))
    start_visited = ~(F.col("_a1") & (F.col("_len") == 1) & above_absorbs)
    d = d.withColumn("_p_absorbs", F.col("_a1") & ((F.col("_k") % 2 == 1) == start_visited))
    # Which rows are absorbed by the row (or the header two rows) above.
    taken = (F.coalesce(F.lag("_p_absorbs").over(w), F.lit(False))
             | F.coalesce(F.lag("_h_absorbs").over(w), F.lit(False))
             | F.coalesce(F.lag("_h_absorbs", 2).over(w), F.lit(False)))
    nearest_client = F.last("client", ignorenulls=True).over(above())
    nxt = {c: F.lead(c, 1).over(w) for c in ("date_txt", "memo", "num_txt", "invoiced_txt")}
    nxt2 = {c: F.lead(c, 2).over(w) for c in ("date_txt", "memo", "num_txt", "invoiced_txt")}
    p1 = {c: F.lead(c, 1).over(w) for c in ("date_txt", "paid_txt")}
    d = d.withColumns({"_taken": taken, "_near": nearest_client,
                       **{f"_n1_{c}": v for c, v in nxt.items()},
                       **{f"_n2_{c}": v for c, v in nxt2.items()},
                       **{f"_p1_{c}": v for c, v in p1.items()}})
    keep = ~F.col("_taken") & ~(F.col("_h") & (F.col("_i") == F.col("_n")))
    d = d.filter(keep)
    h, p = F.col("_h_absorbs"), F.col("_p_absorbs")

    def pick(own: str, from_h: str, from_p: str) -> Column:
        return F.when(h, F.col(from_h)).when(p, F.col(from_p)).otherwise(F.col(own))

    return d.select(
        "file_id", "row_no",
        F.when(p, F.col("_near")).otherwise(F.col("client")).alias("client"),
        pick("date_txt", "_p1_date_txt", "date_txt").alias("date_txt"),
        pick("paid_txt", "_p1_paid_txt", "paid_txt").alias("paid_txt"),
        F.when(h, F.col("_n2_date_txt")).when(p, F.col("_n1_date_txt")).alias("invoice_date_txt"),
        pick("memo", "_n2_memo", "_n1_memo").alias("memo"),
        pick("num_txt", "_n2_num_txt", "_n1_num_txt").alias("num_txt"),
        pick("invoiced_txt", "_n2_invoiced_txt", "_n1_invoiced_txt").alias("invoiced_txt"),
    )


# ---------------------------------------------------------------- printed report furniture

def strip_page_furniture(rows: DataFrame) -> DataFrame:
    """Removes page furniture from printed-report rows and keeps document-level fields.

    ``rows`` has ``file_id, row_no, cells, c0`` (first cell, blanks null).  On
    the original row order: the first three rows of each run of three or more
    blank-first-cell rows, each row starting 'Name' and the row after it, and
    rows starting 'Total' are removed.  Adds ``doc_date_txt`` (the M/D/YYYY
    starting the first filled cell of the first run's third row that has
    one) and ``rep_code_raw`` (first cell of the first remaining row).
    """
    w = file_order()
    blank0 = is_blank("c0")
    d = rows.withColumn("_b", blank0)
    d = d.withColumn("_grp", F.sum((~F.col("_b")).cast("int")).over(up_to_here()))
    # Position inside a run of blank first cells (the run follows its last filled row).
    d = d.withColumn("_k", F.when(F.col("_b"), F.row_number().over(
        Window.partitionBy("file_id", "_grp", "_b").orderBy("row_no"))))
    run_len = F.count(F.lit(1)).over(Window.partitionBy("file_id", "_grp", "_b"))
    d = d.withColumn("_runlen", F.when(F.col("_b"), run_len))
    t0 = trim_ws("c0")
    starts_name = F.coalesce(t0.startswith("Name"), F.lit(False))
    starts_total = F.coalesce(t0.startswith("Total"), F.lit(False))
    d = d.withColumn("_name", starts_name)
    d = d.withColumn("_after_name", F.coalesce(F.lag("_name").over(w), F.lit(False)))
    drop = ((F.col("_b") & (F.col("_runlen") >= 3) & (F.col("_k") <= 3))
            | starts_total | F.col("_name") | F.col("_after_name"))
    # The third row of a run: its first filled cell, text before the first space.
    first_filled = F.filter("cells", lambda x: ~is_blank(x))
    head = F.split(F.element_at(first_filled, 1), " ", 2).getItem(0)
    mdy = F.regexp_extract(head, r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", 0)
    d = d.withColumn("_date_here", F.when(F.col("_b") & (F.col("_runlen") >= 3)
                                          & (F.col("_k") == 3) & (F.size(first_filled) > 0)
                                          & (mdy != ""), head))
    whole = Window.partitionBy("file_id").orderBy("row_no").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    d = d.withColumn("doc_date_txt", F.first("_date_here", ignorenulls=True).over(whole))
    kept = d.filter(~drop)
    return kept.withColumn("rep_code_raw", F.first("c0").over(whole)).drop(
        "_b", "_grp", "_k", "_runlen", "_name", "_after_name", "_date_here")


# ---------------------------------------------------------------- extracted page tables

def stack_page_tables(pages: DataFrame) -> DataFrame:
    """One grid per document from tables extracted page by page.

    ``pages`` has ``file_id, page_no, table_no, line_no, cells``.  Lines and
    positions with nothing but nulls in a document are dropped; empty text
    counts as content.  Lines are numbered in page, table and line order, and
    all lines of a document get the same length.  What is gathered per document
    is its set of used positions, one entry per column.
    """
    used = (pages.select("file_id", F.posexplode("cells").alias("pos", "cell")).filter("cell IS NOT NULL")
            .groupBy("file_id").agg(F.array_sort(F.collect_set("pos")).alias("_keep")))
    rows = pages.filter(F.exists("cells", lambda cell: cell.isNotNull()))
    number = F.row_number().over(Window.partitionBy("file_id").orderBy("page_no", "table_no", "line_no"))
    return rows.join(used, "file_id").select(
        "file_id", number.cast("bigint").alias("row_no"),
        F.transform("_keep", lambda pos: F.get("cells", pos)).alias("cells"))
