"""Cleaning each vendor's statement grids into sales lines.

A vendor is data: its header row and required header names below, plus a
short cleaning function built from the shared grid operators.  Step order is
part of the meaning (for example Logiquip fills down, filters, then fills
down again), so each function states its steps in order.

Every job reads ``statement_files`` and ``statement_cells`` (plus the
territory rules or service map it needs) and returns one row per kept sheet
row, keyed by ``(file_id, row_no)``, with the commission period chosen at
upload.  Files whose header lacks a required name give no rows.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.dates import parse_date
from tierline.functions.numbers import parse_money, parse_number, parse_percent, parse_percent_auto
from tierline.functions.text import clean_text, collapse_ws, is_blank, normalize_id, trim_ws
from tierline.operators import attribution, grid
from tierline.plans.sqltext import (
    MONEY_STRIP,
    PLAIN_NUMBER,
    WS_CLASS,
    all_blank_sql,
    blank_sql,
    date_sql,
    id_sql,
    money_sql,
    number_sql,
    percent_sql,
    sql_str,
    trim_sql,
)
from tierline.session import Scratch
from tierline.sources.tables import Tables

# Header row (1-based sheet row) of each layout; summit_pages has none.
HEADER_ROWS = {
    "cygnus": 4, "logiquip": 2, "chemence": 4, "inspektor": 1, "novo": 3,
    "quickbooks": 5, "sunoptic": 1, "ternio": 5, "summit_sheet": 1,
}

# Required header names per layout, as vendors print them.  Novo's blank first
# column and QuickBooks' optional 'Company name' are not required.
REQUIRED_COLUMNS = {
    "cygnus": ["Sales Rep", "Cust. ID", "Cust- Name", "Name", "Address", "City", "State",
               "Invoice", "SKU", "Inv Date", "Due Date", "ClosedDate", "Days Past", "Rep %",
               "Invoice Total", "Total Rep Due"],
    "logiquip": ["Agency", "Rep", "Doc Num", "Customer", "PO Number", "Ship To Zip", "Date Paid",
                 "Contract", "Item Class", "Comm Rate", "Doc Amt", "Comm Amt"],
    "quickbooks": ["Date", "Service Lines", "Customer", "Transaction type", "Amount line",
                   "Purchase price", "Quantity", "Num", "Line order", "Purchase description",
                   "Sales Rep Name", "Sales Rep Territory", "Product/Service"],
    "inspektor": ["Name", "Company", "Date", "Document Number", "Customer:Project", "Item: Name",
                  "Description", "Quantity", "Total", "Commission %", "Formula", "Ship To"],
    "sunoptic": ["Invoice ID", "Invoice Date", "Customer ID", "Bill Name", "Sales Order ID",
                 "Item ID", "Item Name", "Prod Fam", "Unit Price", "Ship Qty", "Customer Type",
                 "Ship To Name", "Address Ship to", "Ship To City", "Ship To State",
                 "Sales Rep Name", "Line Amount", "Commission %", "Commission $"],
    "novo": ["Salesperson Number", "AR Division Number", "Customer Number", "Bill To Name",
             "Ship To Name", "Invoice Number", "Invoice Date", "Customer PO Number", "Item Code",
             "Alias Item Number", "Item Code Description", "Quantity Ordered", "Qty Shipped",
             "Quantity Backordered", "Unit Price", "Extension", "Comment", "Order Date",
             "Sales Order Number", "Ship To State", "Ship To Zip Code", "UD F LOTBUS",
             "Commission Percentage", "Commission Amount"],
    "chemence": ["Source", "Sales Group", "Source ID", "Account Number", "Account Name", "Street",
                 "City", "State", "Zip", "Description", "Part #", "Invoice Date", "Qty Shipped",
                 "UOM", "Sales Price", "Sales Total", "Commission", "Unit Price", "Agreement"],
    "summit_sheet": ["Row Labels", "St", "ZIP Code", "Invoice #", "Item", "CommRate",
                     "Sum of Net Sales Amount", "Sum of Comm $"],
}

LAYOUTS = (*HEADER_ROWS, "summit_pages")
# Cells read by header name; the other layouts' cells are read by position.
NAMED_CELLS = REQUIRED_COLUMNS | {"quickbooks": [*REQUIRED_COLUMNS["quickbooks"], "Company name"]}

# Printed cells that a line's row hash needs beside the cleaned columns.
HASHED_CELLS = {
    "cygnus": ["SKU", "Inv Date", "Due Date"], "logiquip": ["PO Number"], "chemence": ["Part #"],
    "inspektor": ["Item: Name", "Description"], "novo": ["Item Code"], "sunoptic": ["Item ID"], "summit_sheet": ["Item"],
}

# QuickBooks company name of internal transfers, which are not sales.
INTERNAL_TRANSFER_CUSTOMER = "Agency Transfers Customer"
# Ternio's flat commission rate on payments.
FLAT_COMMISSION = "0.07"

ISO_OR_US = ("iso_time", "mdy_slash")


def _key(name: str) -> str:
    """Column name for a header text: 'Rep %' -> 'rep_pct', 'Cust. ID' -> 'cust_id'."""
    t = name.lower().replace("%", " pct").replace("$", " usd").replace("#", " no")
    words = "".join(ch if ch.isalnum() else " " for ch in t).split()
    return "_".join(words)


def hashed_cells(layout: str) -> tuple[str, ...]:
    """Column names of the layout's printed cells that only the row hash needs."""
    return tuple(_key(name) for name in HASHED_CELLS.get(layout, ()))


def _trimmed(names: tuple[str, ...]) -> list:
    return [trim_ws(name).alias(name) for name in names]


def validate_columns(files: DataFrame, cells: DataFrame) -> DataFrame:
    """(file_id, layout, missing_column) per file and required header name it lacks."""
    checked = {k: v for k, v in HEADER_ROWS.items() if k in REQUIRED_COLUMNS}
    headers = grid.file_headers(cells, grid.files_of(files, list(checked)), checked,
                                REQUIRED_COLUMNS)
    return grid.missing_columns(headers)


def laid_out_rows(files: DataFrame, cells: DataFrame, layouts: Collection[str] = LAYOUTS) -> DataFrame:
    """Rows below the header of valid files of the layouts, which all cleaning starts from."""
    headers = grid.file_headers(cells, grid.files_of(files, list(layouts)),
                                {layout: HEADER_ROWS.get(layout, 0) for layout in layouts}, REQUIRED_COLUMNS)
    return grid.laid_out_rows(cells, grid.valid_headers(headers), NAMED_CELLS, nan_is_text=["summit_pages"])


def rows_by_layout(files: DataFrame, cells: DataFrame, scratch: Scratch, layouts: Collection[str] = LAYOUTS) -> DataFrame:
    """The same rows stored apart by layout.

    The cells are then read and matched with their headers once for all layouts, and
    each layout's cleaning reads only its own part.
    """
    return scratch.keep(laid_out_rows(files, cells, layouts), "cells", partition_by=("layout",))


def layout_body(files: DataFrame, cells: DataFrame, layout: str) -> DataFrame:
    """Rows below the header of valid files of one layout, with the named cells as columns.

    ``cells`` are statement cells as uploaded, or rows from ``rows_by_layout``.
    """
    rows = grid.of_layout(cells, layout) if "places" in cells.columns else laid_out_rows(files, cells, [layout])
    return grid.named_cells(rows, [_key(name) for name in NAMED_CELLS[layout]])


def _out(df: DataFrame, files: DataFrame, cols: list) -> DataFrame:
    return grid.with_period(df, files).select("file_id", "row_no", *cols, "commission_year",
                                              "commission_month")


# ---------------------------------------------------------------- layouts

def clean_cygnus(files: DataFrame, cells: DataFrame, territories: DataFrame, more: tuple[str, ...] = ()) -> DataFrame:
    """Cygnus: drop blank and total rows, fill the invoice/customer block down, look up the rep.

    ``more`` names further cells to carry along as trimmed text.
    """
    fill = ["Invoice", "Sales Rep", "Cust. ID", "Cust- Name", "Name", "Address", "City", "State"]
    d = layout_body(files, cells, "cygnus")
    first = F.try_element_at("cells", F.lit(1))
    d = d.filter(~grid.all_blank()).filter(
        ~(F.coalesce(F.lower(first).contains("total"), F.lit(False)) | grid.contains_ci("cust_id", "total")))
    d = grid.forward_fill(d, [_key(c) for c in fill]).filter(F.col("invoice").isNotNull())
    d = d.select("file_id", "row_no",
                 normalize_id("invoice").alias("invoice"),
                 trim_ws("name").alias("customer_name"),
                 parse_date("closeddate", ISO_OR_US).alias("revenue_date"),
                 parse_money("invoice_total").alias("invoice_total"),
                 parse_money("total_rep_due").alias("total_rep_due"),
                 parse_percent("rep_pct", divide=False, decimal_comma=True, scale=4)
                 .alias("rep_percent"), *_trimmed(more))
    d = attribution.assign_rep(d, territories, "customer_name", source="Cygnus")
    return _out(d, files, ["invoice", "customer_name", "revenue_date", "invoice_total",
                           "total_rep_due", "rep_percent", "sales_rep", *more])


def clean_logiquip(files: DataFrame, cells: DataFrame, territories: DataFrame, more: tuple[str, ...] = ()) -> DataFrame:
    """Logiquip: fill down, drop rows without a rate, fill down again, dated rep lookup.

    ``more`` names further cells to carry along, filled down among the rows that are left and trimmed.
    """
    d = layout_body(files, cells, "logiquip")
    d = d.filter(~grid.all_blank()).filter(~grid.contains_ci("doc_num", "total"))
    d = grid.forward_fill(d, ["customer", "ship_to_zip"])
    d = d.withColumn("revenue_date", parse_date("date_paid", ("mdy_dash", "iso")))
    d = grid.forward_fill(d, ["revenue_date"])
    d = d.withColumn("comm_rate_v", parse_percent("comm_rate", divide=True, decimal_comma=True))
    d = d.filter(F.col("comm_rate_v").isNotNull())
    d = grid.forward_fill(d, ["customer", "ship_to_zip", "doc_num", *more])
    zip_ = normalize_id("ship_to_zip", strip_zeros=True)
    d = d.select("file_id", "row_no", "doc_num", "customer", zip_.alias("ship_to_zip"),
                 "revenue_date", F.col("comm_rate_v").alias("comm_rate"),
                 parse_money("doc_amt").alias("doc_amt"), parse_money("comm_amt").alias("comm_amt"),
                 *_trimmed(more))
    d = d.withColumn("stepping_stone", F.concat("ship_to_zip", F.lit("; "), "customer"))
    d = attribution.assign_rep_by_date(d, territories, "stepping_stone", "revenue_date",
                                       source="Logiquip")
    return _out(d, files, ["doc_num", "customer", "ship_to_zip", "stepping_stone",
                           "revenue_date", "comm_rate", "doc_amt", "comm_amt", "sales_rep", *more])


def clean_chemence(files: DataFrame, cells: DataFrame, territories: DataFrame, more: tuple[str, ...] = ()) -> DataFrame:
    """Chemence: numbers default to 0, derived commission percent, rep by Source ID."""
    d = layout_body(files, cells, "chemence")
    d = d.filter(~grid.all_blank())
    sales = parse_money("sales_total", default=0)
    comm = parse_money("commission", default=0)
    d = d.select("file_id", "row_no",
                 normalize_id("source_id", strip_zeros=True).alias("source_id"),
                 normalize_id("account_number", strip_zeros=True).alias("account_number"),
                 trim_ws("account_name").alias("account_name"),
                 normalize_id("zip", strip_zeros=True).alias("zip"),
                 parse_date("invoice_date", ISO_OR_US).alias("revenue_date"),
                 parse_money("qty_shipped", default=0).alias("qty_shipped"),
                 sales.alias("sales_total"), comm.alias("commission"), *_trimmed(more))
    pct = F.when(F.col("sales_total") == 0, F.lit(0)).otherwise(
        F.round(F.col("commission") / F.col("sales_total"), 2))
    d = d.withColumn("comm_pct", pct.cast("decimal(15,2)"))
    d = attribution.assign_rep(d, territories, "source_id", source="Chemence", field="Source ID")
    return _out(d, files, ["source_id", "account_number", "account_name", "zip", "revenue_date",
                           "qty_shipped", "sales_total", "commission", "comm_pct", "sales_rep", *more])


def clean_inspektor(files: DataFrame, cells: DataFrame, more: tuple[str, ...] = ()) -> DataFrame:
    """InspeKtor: the Name column is the rep; one unparsable date fails the whole file."""
    d = layout_body(files, cells, "inspektor")
    d = d.withColumn("sales_rep", collapse_ws("name")).filter(~is_blank("sales_rep"))
    d = d.withColumn("revenue_date", parse_date("date", ("mdy_slash", "iso")))
    bad = F.col("date").isNotNull() & F.col("revenue_date").isNull()
    d = d.withColumn("_bad_file", F.max(bad.cast("int")).over(
        grid.Window.partitionBy("file_id"))).filter(F.col("_bad_file") == 0)
    d = d.select("file_id", "row_no", "sales_rep", "revenue_date",
                 trim_ws("customer_project").alias("customer_project"),
                 parse_number("quantity").alias("quantity"),
                 parse_money("total").alias("total"),
                 parse_percent("commission_pct", divide=True).alias("commission_pct"),
                 parse_money("formula").alias("formula"), *_trimmed(more))
    return _out(d, files, ["sales_rep", "revenue_date", "customer_project", "quantity", "total",
                           "commission_pct", "formula", *more])


def inspektor_bad_dates(files: DataFrame, cells: DataFrame) -> DataFrame:
    """(file_id, lines): InspeKtor files rejected because kept rows' dates don't parse."""
    d = layout_body(files, cells, "inspektor")
    d = d.filter(~is_blank(collapse_ws("name")))
    bad = F.col("date").isNotNull() & parse_date("date", ("mdy_slash", "iso")).isNull()
    return d.filter(bad).groupBy("file_id").agg(F.count("*").alias("lines"))


def clean_novo(files: DataFrame, cells: DataFrame, territories: DataFrame, more: tuple[str, ...] = ()) -> DataFrame:
    """Novo: every row kept, ids as text, mixed percent forms, rep by customer number."""
    d = layout_body(files, cells, "novo")
    d = d.select("file_id", "row_no",
                 normalize_id("customer_number").alias("customer_number"),
                 normalize_id("invoice_number").alias("invoice_number"),
                 parse_date("invoice_date", ISO_OR_US).alias("revenue_date"),
                 parse_money("extension", default=0).alias("extension"),
                 parse_percent_auto("commission_percentage").alias("commission_percentage"),
                 parse_money("commission_amount", default=0).alias("commission_amount"), *_trimmed(more))
    d = attribution.assign_rep(d, territories, "customer_number", source="NOVO DIRECT",
                               field="Customer Number")
    return _out(d, files, ["customer_number", "invoice_number", "revenue_date", "extension",
                           "commission_percentage", "commission_amount", "sales_rep", *more])


def clean_quickbooks(files: DataFrame, cells: DataFrame, service_map: DataFrame,
                     transfer_customer: str = INTERNAL_TRANSFER_CUSTOMER) -> DataFrame:
    """QuickBooks: drop non-sales lines, map service lines to product lines, compute margin."""
    d = layout_body(files, cells, "quickbooks")
    order0 = parse_number("line_order", scale=2) == 0
    transfer = trim_ws("company_name") == F.lit(transfer_customer)
    shipping = grid.contains_ci("purchase_description", "shipping")
    d = (d.filter(~grid.all_blank())
         .filter(~F.coalesce(order0, F.lit(False)) & ~F.coalesce(transfer, F.lit(False))
                 & ~shipping))
    d = d.filter(F.col("quantity").isNotNull())
    d = d.withColumn("revenue_date", parse_date("date", ("mdy_slash", "iso")))
    d = d.filter(F.col("revenue_date").isNotNull())
    qty = parse_number("quantity", default=0)
    d = d.select("file_id", "row_no", "revenue_date",
                 clean_text("service_lines").alias("service_line"),
                 clean_text("customer").alias("customer"),
                 parse_money("amount_line", default=0).alias("amount_line"),
                 parse_money("purchase_price", default=0).alias("purchase_price"),
                 qty.alias("quantity"),
                 clean_text("sales_rep_name").alias("sales_rep"))
    margin = F.round(F.col("amount_line") - F.col("purchase_price") * F.col("quantity"), 2)
    d = d.withColumn("margin", margin.cast("decimal(15,2)"))
    d = attribution.map_product_line(d, service_map, "service_line")
    return _out(d, files, ["revenue_date", "service_line", "customer", "amount_line",
                           "purchase_price", "quantity", "margin", "product_line", "sales_rep"])


SUNOPTIC_KEY_SPAN = REQUIRED_COLUMNS["sunoptic"][:15]


def clean_sunoptic(files: DataFrame, cells: DataFrame, territories: DataFrame, more: tuple[str, ...] = ()) -> DataFrame:
    """Sunoptic: the territory lookup by customer id replaces the rep printed in the file."""
    d = layout_body(files, cells, "sunoptic")
    span_blank = F.coalesce(*[F.col(_key(c)) for c in SUNOPTIC_KEY_SPAN]).isNull()
    d = d.filter(~span_blank)
    d = d.select("file_id", "row_no",
                 trim_ws("invoice_id").alias("invoice_id"),
                 trim_ws("customer_id").alias("customer_id"),
                 parse_date("invoice_date", ISO_OR_US).alias("revenue_date"),
                 parse_money("unit_price").alias("unit_price"),
                 parse_number("ship_qty").alias("ship_qty"),
                 parse_money("line_amount").alias("line_amount"),
                 parse_percent("commission_pct", divide=False, scale=4).alias("commission_pct"),
                 parse_money("commission_usd").alias("commission_amount"), *_trimmed(more))
    d = attribution.assign_rep(d, territories, "customer_id", source="Sunoptics", trim_key=True)
    return _out(d, files, ["invoice_id", "customer_id", "revenue_date", "unit_price", "ship_qty",
                           "line_amount", "commission_pct", "commission_amount", "sales_rep", *more])


TERNIO_POSITIONS = ["client", "date_txt", "ttype", "memo", "num_txt", "invoiced_txt", "paid_txt"]


def clean_ternio(files: DataFrame, cells: DataFrame, territories: DataFrame) -> DataFrame:
    """Ternio ledger: fold client, payment and invoice rows; flat 7% commission; dated rep."""
    f = grid.files_of(files, ["ternio"])
    d = grid.positional_rows(grid.of_layout(cells, "ternio"), f, HEADER_ROWS["ternio"] + 1, TERNIO_POSITIONS)
    d = d.filter(F.coalesce(*[F.col(c) for c in TERNIO_POSITIONS[:5]]).isNotNull())
    rec = grid.pair_ledger_rows(d)
    paid = parse_money("paid_txt", default=0)
    rec = rec.select("file_id", "row_no", F.col("client").alias("client_name"),
                     parse_date("date_txt", ("iso_time", "mdy_slash")).alias("revenue_date"),
                     paid.alias("paid"),
                     parse_date("invoice_date_txt", ("iso_time", "mdy_slash")).alias("invoice_date"),
                     "memo",
                     normalize_id(F.regexp_replace("num_txt", ",", ""), strip_zeros=True).alias("num"),
                     parse_money("invoiced_txt", default=0).alias("invoiced"))
    rec = rec.withColumn("comm_amount", F.round(F.col("paid") * F.lit(FLAT_COMMISSION).cast(
        "decimal(4,2)"), 2).cast("decimal(15,2)"))
    rec = attribution.assign_rep_by_date(rec, territories, trim_ws("client_name"), "revenue_date",
                                         source="Ternio")
    return _out(rec, files, ["client_name", "revenue_date", "paid", "invoice_date", "memo", "num",
                             "invoiced", "comm_amount", "sales_rep"])


def clean_summit_sheet(files: DataFrame, cells: DataFrame, more: tuple[str, ...] = ()) -> DataFrame:
    """Summit pivot sheet: incomplete rows dropped; revenue month from the upload; no rep yet."""
    d = layout_body(files, cells, "summit_sheet")
    need = ["st", "zip_code", "invoice_no", "item", "commrate"]
    d = d.filter(F.greatest(*[F.col(c).isNull() for c in need]) == F.lit(False))
    d = d.join(files.select("file_id", "revenue_year", "revenue_month"), "file_id")
    first_day = F.try_to_date(F.format_string("%04d-%02d-01", "revenue_year", "revenue_month"))
    d = d.select("file_id", "row_no", F.col("row_labels").alias("client_name"),
                 trim_ws("st").alias("state"),
                 normalize_id("zip_code").alias("zip_code"),
                 normalize_id("invoice_no").alias("invoice"),
                 parse_number("commrate", scale=2, precision=9, strip="[$,]").alias("comm_rate"),
                 parse_money("sum_of_net_sales_amount").alias("net_sales"),
                 parse_money("sum_of_comm_usd").alias("comm_amount"),
                 first_day.alias("revenue_date"),
                 F.lit(None).cast("string").alias("sales_rep"), *_trimmed(more))
    return _out(d, files, ["client_name", "state", "zip_code", "invoice", "comm_rate",
                           "net_sales", "comm_amount", "revenue_date", "sales_rep", *more])


SUMMIT_PAGE_POSITIONS = ["c0", "invoice", "item", "net_sales_txt", "rate_txt", "comm_txt"]


def clean_summit_pages(files: DataFrame, cells: DataFrame) -> DataFrame:
    """Summit printed report: strip furniture, take period and rep code from the page, merge address rows."""
    f = grid.files_of(files, ["summit_pages"])
    d = grid.positional_rows(grid.of_layout(cells, "summit_pages"), f, 1, SUMMIT_PAGE_POSITIONS,
                             nan_is_blank=False)
    d = grid.strip_page_furniture(d)
    nxt = F.lead("c0").over(grid.file_order())
    d = d.withColumn("_addr", F.when(F.col("invoice").isNotNull(), nxt))
    mdy = F.regexp_extract("doc_date_txt", r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", 0)
    month_start = F.try_to_date(F.format_string(
        "%s-%02d-01", F.regexp_extract(mdy, r"([0-9]{4})$", 1),
        F.regexp_extract(mdy, r"^([0-9]{1,2})", 1).cast("int")))
    # The first row that is left holds the rep code and is not a line.
    d = d.withColumn("_top", F.min("row_no").over(grid.Window.partitionBy("file_id"))).filter("row_no > _top")
    d = d.filter(F.greatest(*[F.col(c).isNull() for c in SUMMIT_PAGE_POSITIONS[1:]]) == F.lit(False))
    d = d.select("file_id", "row_no", F.col("c0").alias("client_name"), "invoice", "item",
                 parse_money("net_sales_txt").alias("net_sales"),
                 parse_number("rate_txt", scale=2, precision=9, strip=r"(?U)[$,\s]")
                 .alias("comm_rate"),
                 parse_money("comm_txt").alias("comm_amount"),
                 F.substring("_addr", 1, 2).alias("state"),
                 F.when(F.length("_addr") >= 5, F.substring("_addr", -5, 5))
                 .otherwise(F.col("_addr")).alias("zip_code"),
                 F.regexp_replace("rep_code_raw", r"\.00", "").alias("rep_code"),
                 month_start.alias("revenue_date"),
                 F.lit(None).cast("string").alias("sales_rep"))
    return _out(d, files, ["client_name", "invoice", "item", "net_sales", "comm_rate",
                           "comm_amount", "state", "zip_code", "rep_code", "revenue_date",
                           "sales_rep"])


# ---------------------------------------------------------------- jobs

def _inputs(spark: SparkSession, base: str):
    t = Tables(spark, base)
    return t, t.statement_files, t.statement_cells


def validate_statement_columns(spark: SparkSession, base: str) -> DataFrame:
    """Required header names each statement file lacks; such a file is not loaded."""
    _, files, cells = _inputs(spark, base)
    return validate_columns(files, cells)


def clean_cygnus_statement(spark: SparkSession, base: str) -> DataFrame:
    t, files, cells = _inputs(spark, base)
    return clean_cygnus(files, cells, t.territories)


def clean_logiquip_statement(spark: SparkSession, base: str) -> DataFrame:
    t, files, cells = _inputs(spark, base)
    return clean_logiquip(files, cells, t.territories)


def clean_chemence_statement(spark: SparkSession, base: str) -> DataFrame:
    t, files, cells = _inputs(spark, base)
    return clean_chemence(files, cells, t.territories)


def clean_inspektor_statement(spark: SparkSession, base: str) -> DataFrame:
    _, files, cells = _inputs(spark, base)
    return clean_inspektor(files, cells)


def clean_novo_statement(spark: SparkSession, base: str) -> DataFrame:
    t, files, cells = _inputs(spark, base)
    return clean_novo(files, cells, t.territories)


def clean_quickbooks_statement(spark: SparkSession, base: str) -> DataFrame:
    t, files, cells = _inputs(spark, base)
    return clean_quickbooks(files, cells, t.service_map)


def clean_sunoptic_statement(spark: SparkSession, base: str) -> DataFrame:
    t, files, cells = _inputs(spark, base)
    return clean_sunoptic(files, cells, t.territories)


def clean_ternio_ledger(spark: SparkSession, base: str) -> DataFrame:
    t, files, cells = _inputs(spark, base)
    return clean_ternio(files, cells, t.territories)


def clean_summit_sheet_statement(spark: SparkSession, base: str) -> DataFrame:
    _, files, cells = _inputs(spark, base)
    return clean_summit_sheet(files, cells)


def clean_summit_printed_report(spark: SparkSession, base: str) -> DataFrame:
    _, files, cells = _inputs(spark, base)
    return clean_summit_pages(files, cells)


# ---------------------------------------------------------------- reference SQL

def _body_sql(layout: str, names: list[str]) -> str:
    """CTEs ``files``, ``heads``, ``valid`` and ``body``: rows below a valid header, cells named."""
    hr = HEADER_ROWS[layout]
    req = "[" + ", ".join(sql_str(n) for n in REQUIRED_COLUMNS[layout]) + "]"
    cols = ",\n       ".join(
        f"{blank_sql('c.cells[list_position(v.header, ' + sql_str(n) + ')]')} AS {_key(n)}"
        for n in names)
    return f"""
files AS (SELECT * FROM statement_files WHERE layout = '{layout}'),
heads AS (
  SELECT c.file_id, list_transform(c.cells, lambda x: {trim_sql('x')}) AS header
  FROM statement_cells c JOIN files f ON c.file_id = f.file_id WHERE c.row_no = {hr}
),
valid AS (SELECT file_id, header FROM heads WHERE list_has_all(header, {req})),
body AS (
  SELECT c.file_id, c.row_no, c.cells,
       {cols}
  FROM statement_cells c JOIN valid v ON c.file_id = v.file_id WHERE c.row_no > {hr}
)"""


def _first_rule_sql(source: str, field: str | None = None, trim_key: bool = False) -> str:
    key = trim_sql("field_value") if trim_key else "field_value"
    cond = f"source = {sql_str(source)}" + (f" AND customer_field = {sql_str(field)}" if field else "")
    return (f"(SELECT {key} AS k, arg_min(sales_rep, rule_no) AS rep FROM territories "
            f"WHERE {cond} GROUP BY 1)")


def _period_sql(select: str, source: str = "x") -> str:
    return (f"SELECT {select}, f.commission_year, f.commission_month FROM {source} "
            f"JOIN statement_files f ON {source}.file_id = f.file_id")


VALIDATE_STATEMENT_COLUMNS_SQL = "\n".join([
    "WITH req AS (",
    "  " + "\n  UNION ALL ".join(
        f"SELECT {sql_str(layout)} AS layout, {HEADER_ROWS[layout]} AS header_row, "
        f"unnest([{', '.join(sql_str(n) for n in names)}]) AS missing_column"
        for layout, names in REQUIRED_COLUMNS.items()),
    "),",
    "fh AS (",
    "  SELECT f.file_id, f.layout, list_transform(c.cells, lambda x: " + trim_sql("x") + ") AS header",
    "  FROM statement_files f",
    "  LEFT JOIN (SELECT DISTINCT layout, header_row FROM req) r ON f.layout = r.layout",
    "  LEFT JOIN statement_cells c ON c.file_id = f.file_id AND c.row_no = r.header_row",
    "  WHERE r.layout IS NOT NULL",
    ")",
    "SELECT fh.file_id, fh.layout, req.missing_column FROM fh JOIN req ON fh.layout = req.layout",
    "WHERE NOT coalesce(list_contains(fh.header, req.missing_column), false)",
])

_CYG_FILL = ["Invoice", "Sales Rep", "Cust. ID", "Cust- Name", "Name", "Address", "City", "State"]

CLEAN_CYGNUS_STATEMENT_SQL = f"""
WITH {_body_sql("cygnus", REQUIRED_COLUMNS["cygnus"])},
kept AS (
  SELECT * FROM body
  WHERE NOT {all_blank_sql()}
    AND NOT coalesce(contains(lower(cells[1]), 'total'), false)
    AND NOT coalesce(contains(lower(cust_id), 'total'), false)
),
filled AS (
  SELECT file_id, row_no, closeddate, rep_pct, invoice_total, total_rep_due,
         {", ".join(f"last_value({_key(c)} IGNORE NULLS) OVER w AS {_key(c)}" for c in _CYG_FILL)}
  FROM kept
  WINDOW w AS (PARTITION BY file_id ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
x AS (
  SELECT file_id, row_no, {id_sql('invoice')} AS invoice, {trim_sql('name')} AS customer_name,
         {date_sql('closeddate', ('iso_time', 'mdy_slash'))} AS revenue_date,
         {money_sql('invoice_total')} AS invoice_total, {money_sql('total_rep_due')} AS total_rep_due,
         {percent_sql('rep_pct', divide=False, comma=True, scale=4)} AS rep_percent
  FROM filled WHERE invoice IS NOT NULL
),
y AS (SELECT x.*, t.rep AS sales_rep FROM x LEFT JOIN {_first_rule_sql('Cygnus')} t
      ON t.k = x.customer_name)
{_period_sql("y.file_id, y.row_no, invoice, customer_name, revenue_date, invoice_total, total_rep_due, rep_percent, sales_rep", "y")}
"""

CLEAN_LOGIQUIP_STATEMENT_SQL = f"""
WITH {_body_sql("logiquip", REQUIRED_COLUMNS["logiquip"])},
a AS (
  SELECT * FROM body WHERE NOT {all_blank_sql()}
    AND NOT coalesce(contains(lower(doc_num), 'total'), false)
),
b AS (
  SELECT file_id, row_no, doc_num, comm_rate, doc_amt, comm_amt,
         last_value(customer IGNORE NULLS) OVER w AS customer,
         last_value(ship_to_zip IGNORE NULLS) OVER w AS ship_to_zip,
         last_value({date_sql('date_paid', ('mdy_dash', 'iso'))} IGNORE NULLS) OVER w AS revenue_date
  FROM a
  WINDOW w AS (PARTITION BY file_id ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
c AS (
  SELECT *, {percent_sql('comm_rate', divide=True, comma=True)} AS rate FROM b
),
d AS (
  SELECT file_id, row_no, revenue_date, rate, doc_amt, comm_amt,
         last_value(customer IGNORE NULLS) OVER w AS customer,
         last_value(ship_to_zip IGNORE NULLS) OVER w AS ship_to_zip,
         last_value(doc_num IGNORE NULLS) OVER w AS doc_num
  FROM c WHERE rate IS NOT NULL
  WINDOW w AS (PARTITION BY file_id ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
x AS (
  SELECT file_id, row_no, doc_num, customer, {id_sql('ship_to_zip', True)} AS ship_to_zip,
         revenue_date, rate AS comm_rate, {money_sql('doc_amt')} AS doc_amt,
         {money_sql('comm_amt')} AS comm_amt
  FROM d
),
y AS (
  SELECT x.*, x.ship_to_zip || '; ' || x.customer AS stepping_stone FROM x
),
z AS (
  SELECT y.*, (SELECT arg_min(t.sales_rep, t.rule_no) FROM territories t
               WHERE t.source = 'Logiquip' AND t.field_value = y.stepping_stone
                 AND t.valid_from <= y.revenue_date
                 AND (t.valid_until IS NULL OR y.revenue_date <= t.valid_until)) AS sales_rep
  FROM y
)
{_period_sql("z.file_id, z.row_no, doc_num, customer, ship_to_zip, stepping_stone, revenue_date, comm_rate, doc_amt, comm_amt, sales_rep", "z")}
"""

CLEAN_CHEMENCE_STATEMENT_SQL = f"""
WITH {_body_sql("chemence", REQUIRED_COLUMNS["chemence"])},
x AS (
  SELECT file_id, row_no, {id_sql('source_id', True)} AS source_id,
         {id_sql('account_number', True)} AS account_number,
         {trim_sql('account_name')} AS account_name, {id_sql('zip', True)} AS zip,
         {date_sql('invoice_date', ('iso_time', 'mdy_slash'))} AS revenue_date,
         {money_sql('qty_shipped', '0')} AS qty_shipped, {money_sql('sales_total', '0')} AS sales_total,
         {money_sql('commission', '0')} AS commission
  FROM body WHERE NOT {all_blank_sql()}
),
c AS (
  SELECT *, CAST(sales_total * 100 AS HUGEINT) AS s, CAST(commission * 100 AS HUGEINT) AS m FROM x
),
p AS (
  SELECT *, CASE WHEN s = 0 THEN CAST(0 AS DECIMAL(15,2)) ELSE
         CAST(CAST(sign(m) * sign(s) * ((abs(m) * 200 + abs(s)) // (2 * abs(s))) AS DECIMAL(18,0))
              * 0.01 AS DECIMAL(15,2)) END AS comm_pct
  FROM c
),
y AS (SELECT p.*, t.rep AS sales_rep FROM p
      LEFT JOIN {_first_rule_sql('Chemence', 'Source ID')} t ON t.k = p.source_id)
{_period_sql("y.file_id, y.row_no, source_id, account_number, account_name, zip, revenue_date, qty_shipped, sales_total, commission, comm_pct, sales_rep", "y")}
"""

CLEAN_INSPEKTOR_STATEMENT_SQL = f"""
WITH {_body_sql("inspektor", REQUIRED_COLUMNS["inspektor"])},
a AS (
  SELECT *, regexp_replace({trim_sql('name')}, '{WS_CLASS}+', ' ', 'g') AS rep,
         {date_sql('date', ('mdy_slash', 'iso'))} AS revenue_date
  FROM body
),
k AS (SELECT * FROM a WHERE rep IS NOT NULL AND rep <> ''),
bad AS (SELECT DISTINCT file_id FROM k WHERE date IS NOT NULL AND revenue_date IS NULL),
x AS (
  SELECT k.file_id, row_no, rep AS sales_rep, revenue_date,
         {trim_sql('customer_project')} AS customer_project, {number_sql('quantity')} AS quantity,
         {money_sql('total')} AS total,
         {percent_sql('commission_pct', divide=True)} AS commission_pct, {money_sql('formula')} AS formula
  FROM k WHERE k.file_id NOT IN (SELECT file_id FROM bad)
)
{_period_sql("x.file_id, x.row_no, sales_rep, revenue_date, customer_project, quantity, total, commission_pct, formula")}
"""

_NOVO_PCT_T = trim_sql("commission_percentage")
_NOVO_BODY = f"replace(regexp_replace({_NOVO_PCT_T}, '[%" + WS_CLASS[1:-1] + "]', '', 'g'), ',', '.')"

CLEAN_NOVO_STATEMENT_SQL = f"""
WITH {_body_sql("novo", REQUIRED_COLUMNS["novo"])},
a AS (
  SELECT *, CASE WHEN regexp_full_match({_NOVO_BODY}, '{PLAIN_NUMBER}')
                 THEN CAST({_NOVO_BODY} AS DECIMAL(38,12)) END AS pct_num
  FROM body
),
x AS (
  SELECT file_id, row_no, {id_sql('customer_number')} AS customer_number,
         {id_sql('invoice_number')} AS invoice_number,
         {date_sql('invoice_date', ('iso_time', 'mdy_slash'))} AS revenue_date,
         {money_sql('extension', '0')} AS extension,
         CAST(coalesce(round(CASE WHEN contains({_NOVO_PCT_T}, '%') THEN pct_num * 0.01
                                  WHEN pct_num < 1 THEN pct_num
                                  ELSE pct_num * 0.01 END, 4), 0) AS DECIMAL(9,4))
           AS commission_percentage,
         {money_sql('commission_amount', '0')} AS commission_amount
  FROM a
),
y AS (SELECT x.*, t.rep AS sales_rep FROM x
      LEFT JOIN {_first_rule_sql('NOVO DIRECT', 'Customer Number')} t ON t.k = x.customer_number)
{_period_sql("y.file_id, y.row_no, customer_number, invoice_number, revenue_date, extension, commission_percentage, commission_amount, sales_rep", "y")}
"""

CLEAN_QUICKBOOKS_STATEMENT_SQL = f"""
WITH {_body_sql("quickbooks", REQUIRED_COLUMNS["quickbooks"] + ["Company name"])},
a AS (
  SELECT * FROM body
  WHERE NOT {all_blank_sql()}
    AND NOT coalesce({number_sql('line_order')} = 0, false)
    AND NOT coalesce({trim_sql('company_name')} = {sql_str(INTERNAL_TRANSFER_CUSTOMER)}, false)
    AND NOT coalesce(contains(lower(purchase_description), 'shipping'), false)
),
b AS (SELECT *, {date_sql('date', ('mdy_slash', 'iso'))} AS revenue_date FROM a
      WHERE quantity IS NOT NULL),
x AS (
  SELECT file_id, row_no, revenue_date, {trim_sql('service_lines')} AS service_line,
         {trim_sql('customer')} AS customer, {money_sql('amount_line', '0')} AS amount_line,
         {money_sql('purchase_price', '0')} AS purchase_price,
         {number_sql('quantity', default='0')} AS quantity, {trim_sql('sales_rep_name')} AS sales_rep
  FROM b WHERE revenue_date IS NOT NULL
),
m AS (
  SELECT {trim_sql('service_line')} AS k,
         coalesce({trim_sql('arg_max_null(product_line, rule_no)')}, '') AS pl
  FROM service_map GROUP BY 1
),
y AS (
  SELECT x.*, CAST(round(amount_line - purchase_price * quantity, 2) AS DECIMAL(15,2)) AS margin,
         coalesce(m.pl, '') AS product_line
  FROM x LEFT JOIN m ON m.k = x.service_line
)
{_period_sql("y.file_id, y.row_no, revenue_date, service_line, customer, amount_line, purchase_price, quantity, margin, product_line, sales_rep", "y")}
"""

CLEAN_SUNOPTIC_STATEMENT_SQL = f"""
WITH {_body_sql("sunoptic", REQUIRED_COLUMNS["sunoptic"])},
x AS (
  SELECT file_id, row_no, {trim_sql('invoice_id')} AS invoice_id, {trim_sql('customer_id')} AS customer_id,
         {date_sql('invoice_date', ('iso_time', 'mdy_slash'))} AS revenue_date,
         {money_sql('unit_price')} AS unit_price, {number_sql('ship_qty')} AS ship_qty,
         {money_sql('line_amount')} AS line_amount,
         {percent_sql('commission_pct', divide=False, scale=4)} AS commission_pct,
         {money_sql('commission_usd')} AS commission_amount
  FROM body WHERE coalesce({", ".join(_key(c) for c in SUNOPTIC_KEY_SPAN)}) IS NOT NULL
),
y AS (SELECT x.*, t.rep AS sales_rep FROM x
      LEFT JOIN {_first_rule_sql('Sunoptics', trim_key=True)} t ON t.k = x.customer_id)
{_period_sql("y.file_id, y.row_no, invoice_id, customer_id, revenue_date, unit_price, ship_qty, line_amount, commission_pct, commission_amount, sales_rep", "y")}
"""

CLEAN_SUMMIT_SHEET_STATEMENT_SQL = f"""
WITH {_body_sql("summit_sheet", REQUIRED_COLUMNS["summit_sheet"])},
x AS (
  SELECT b.file_id, b.row_no, row_labels AS client_name, {trim_sql('st')} AS state,
         {id_sql('zip_code')} AS zip_code, {id_sql('invoice_no')} AS invoice,
         {number_sql('commrate', 2, 9, strip='[$,]')} AS comm_rate,
         {money_sql('sum_of_net_sales_amount')} AS net_sales, {money_sql('sum_of_comm_usd')} AS comm_amount,
         CAST(try_strptime(printf('%04d-%02d-01', f.revenue_year, f.revenue_month), '%Y-%m-%d') AS DATE)
           AS revenue_date,
         CAST(NULL AS VARCHAR) AS sales_rep
  FROM body b JOIN statement_files f ON b.file_id = f.file_id
  WHERE st IS NOT NULL AND zip_code IS NOT NULL AND invoice_no IS NOT NULL AND item IS NOT NULL
    AND commrate IS NOT NULL
)
{_period_sql("x.file_id, x.row_no, client_name, state, zip_code, invoice, comm_rate, net_sales, comm_amount, revenue_date, sales_rep")}
"""

CHECK_QUICKBOOKS_AMOUNTS_SQL = f"""
WITH q AS ({CLEAN_QUICKBOOKS_STATEMENT_SQL})
SELECT file_id, row_no, amount_line, sales_rep FROM q WHERE amount_line <= 0
"""


def _cell_sql(i: int, nan: bool = True) -> str:
    c = f"c.cells[{i}]"
    if nan:
        return blank_sql(c)
    return f"(CASE WHEN {c} IS NULL OR {trim_sql(c)} = '' THEN NULL ELSE {c} END)"


# The ledger rule as the sequential walk it is: from the file's first row,
# each visited row absorbs 0, 1 or 2 following rows and the walk jumps past them.
CLEAN_TERNIO_LEDGER_SQL = f"""
WITH RECURSIVE
r AS (
  SELECT c.file_id, c.row_no,
         {", ".join(f"{_cell_sql(i + 1)} AS {n}" for i, n in enumerate(TERNIO_POSITIONS))}
  FROM statement_cells c JOIN statement_files f ON c.file_id = f.file_id
  WHERE f.layout = 'ternio' AND c.row_no > {HEADER_ROWS["ternio"]}
),
k AS (SELECT * FROM r WHERE coalesce(client, date_txt, ttype, memo, num_txt) IS NOT NULL),
p AS (
  SELECT *, row_number() OVER w AS i, count(*) OVER (PARTITION BY file_id) AS n,
         CASE WHEN lead(client, 1) OVER w IS NULL THEN lead(ttype, 1) OVER w END AS t1, lead(ttype, 2) OVER w AS t2,
         lead(date_txt, 1) OVER w AS d1, lead(date_txt, 2) OVER w AS d2,
         lead(paid_txt, 1) OVER w AS p1,
         lead(memo, 1) OVER w AS m1, lead(memo, 2) OVER w AS m2,
         lead(num_txt, 1) OVER w AS n1, lead(num_txt, 2) OVER w AS n2,
         lead(invoiced_txt, 1) OVER w AS v1, lead(invoiced_txt, 2) OVER w AS v2,
         last_value(client IGNORE NULLS) OVER (PARTITION BY file_id ORDER BY row_no
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS client_above
  FROM k WINDOW w AS (PARTITION BY file_id ORDER BY row_no)
),
a AS (
  SELECT *, CASE WHEN client IS NOT NULL AND i + 2 <= n AND t1 = 'Payment' AND t2 = 'Invoice' THEN 2
                 WHEN client IS NULL AND ttype = 'Payment' AND i > 1 AND i < n THEN 1
                 ELSE 0 END AS absorb
  FROM p
),
walk AS (
  SELECT file_id, CAST(1 AS BIGINT) AS i FROM a WHERE i = 1
  UNION ALL
  SELECT w.file_id, w.i + 1 + a.absorb FROM walk w JOIN a ON a.file_id = w.file_id AND a.i = w.i
  WHERE w.i + 1 + a.absorb <= a.n
),
rec AS (
  SELECT a.file_id, a.row_no,
         CASE WHEN absorb = 1 THEN client_above ELSE client END AS client_name,
         CASE WHEN absorb = 2 THEN d1 ELSE date_txt END AS date_txt,
         CASE WHEN absorb = 2 THEN p1 ELSE paid_txt END AS paid_txt,
         CASE WHEN absorb = 2 THEN d2 WHEN absorb = 1 THEN d1 END AS invoice_date_txt,
         CASE WHEN absorb = 2 THEN m2 WHEN absorb = 1 THEN m1 ELSE memo END AS memo,
         CASE WHEN absorb = 2 THEN n2 WHEN absorb = 1 THEN n1 ELSE num_txt END AS num_txt,
         CASE WHEN absorb = 2 THEN v2 WHEN absorb = 1 THEN v1 ELSE invoiced_txt END AS invoiced_txt
  FROM walk JOIN a ON a.file_id = walk.file_id AND a.i = walk.i
  WHERE NOT (a.client IS NOT NULL AND a.i = a.n)
),
x AS (
  SELECT file_id, row_no, client_name,
         {date_sql('date_txt', ('iso_time', 'mdy_slash'))} AS revenue_date,
         {money_sql('paid_txt', '0')} AS paid,
         {date_sql('invoice_date_txt', ('iso_time', 'mdy_slash'))} AS invoice_date,
         memo, {id_sql("replace(num_txt, ',', '')", True)} AS num,
         {money_sql('invoiced_txt', '0')} AS invoiced
  FROM rec
),
y AS (
  SELECT x.*, CAST(round(paid * 0.07, 2) AS DECIMAL(15,2)) AS comm_amount,
         (SELECT arg_min(t.sales_rep, t.rule_no) FROM territories t
          WHERE t.source = 'Ternio' AND t.field_value = {trim_sql('x.client_name')}
            AND t.valid_from <= x.revenue_date
            AND (t.valid_until IS NULL OR x.revenue_date <= t.valid_until)) AS sales_rep
  FROM x
)
{_period_sql("y.file_id, y.row_no, client_name, revenue_date, paid, invoice_date, memo, num, invoiced, comm_amount, sales_rep", "y")}
"""

_FIRST_FILLED = f"list_filter(c.cells, lambda x: x IS NOT NULL AND {trim_sql('x')} <> '')[1]"

CLEAN_SUMMIT_PRINTED_REPORT_SQL = f"""
WITH
r AS (
  SELECT c.file_id, c.row_no,
         {", ".join(f"{_cell_sql(i + 1, nan=False)} AS {n}" for i, n in enumerate(SUMMIT_PAGE_POSITIONS))},
         split_part({_FIRST_FILLED}, ' ', 1) AS head
  FROM statement_cells c JOIN statement_files f ON c.file_id = f.file_id
  WHERE f.layout = 'summit_pages'
),
g AS (
  SELECT *, sum(CASE WHEN c0 IS NULL THEN 0 ELSE 1 END) OVER w AS grp,
         coalesce(starts_with({trim_sql('c0')}, 'Name'), false) AS is_name,
         coalesce(starts_with({trim_sql('c0')}, 'Total'), false) AS is_total
  FROM r WINDOW w AS (PARTITION BY file_id ORDER BY row_no
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
b AS (
  SELECT *,
         CASE WHEN c0 IS NULL THEN row_number() OVER (PARTITION BY file_id, grp, c0 IS NULL
                                                      ORDER BY row_no) END AS k,
         CASE WHEN c0 IS NULL THEN count(*) OVER (PARTITION BY file_id, grp, c0 IS NULL) END
           AS runlen,
         coalesce(lag(is_name) OVER (PARTITION BY file_id ORDER BY row_no), false) AS after_name
  FROM g
),
docdate AS (
  SELECT file_id, arg_min(head, row_no) AS head FROM b
  WHERE k = 3 AND runlen >= 3 AND regexp_matches(head, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
  GROUP BY file_id
),
kept AS (
  SELECT * FROM b
  WHERE NOT ((c0 IS NULL AND runlen >= 3 AND k <= 3) OR is_name OR after_name OR is_total)
),
m AS (
  SELECT kept.*, first_value(c0) OVER (PARTITION BY file_id ORDER BY row_no) AS rep_raw,
         row_number() OVER (PARTITION BY file_id ORDER BY row_no) AS place,
         CASE WHEN invoice IS NOT NULL THEN lead(c0) OVER (PARTITION BY file_id ORDER BY row_no)
         END AS addr
  FROM kept
),
x AS (
  SELECT m.file_id, m.row_no, c0 AS client_name, invoice, item,
         {money_sql('net_sales_txt')} AS net_sales,
         {number_sql('rate_txt', 2, 9, strip=MONEY_STRIP)} AS comm_rate,
         {money_sql('comm_txt')} AS comm_amount,
         substring(addr, 1, 2) AS state,
         CASE WHEN length(addr) >= 5 THEN right(addr, 5) ELSE addr END AS zip_code,
         replace(rep_raw, '.00', '') AS rep_code,
         CAST(try_strptime(printf('%s-%02d-01', regexp_extract(d.head, '/([0-9]{{4}})', 1),
                                  CAST(regexp_extract(d.head, '^([0-9]{{1,2}})', 1) AS INTEGER)),
                           '%Y-%m-%d') AS DATE) AS revenue_date,
         CAST(NULL AS VARCHAR) AS sales_rep
  FROM m LEFT JOIN docdate d ON d.file_id = m.file_id
  WHERE place > 1 AND invoice IS NOT NULL AND item IS NOT NULL AND net_sales_txt IS NOT NULL
    AND rate_txt IS NOT NULL AND comm_txt IS NOT NULL
)
{_period_sql("x.file_id, x.row_no, client_name, invoice, item, net_sales, comm_rate, comm_amount, state, zip_code, rep_code, revenue_date, sales_rep")}
"""


def with_hashed_cells_sql(layout: str) -> str:
    """Cleaned lines of a layout beside the printed cells that its row hash needs."""
    names = HASHED_CELLS.get(layout, [])
    if not names:
        return CLEAN_SQL[layout]
    # Logiquip's blank cells are those of the line above.
    cell = "last_value(r.{0} IGNORE NULLS) OVER w" if layout == "logiquip" else "r.{0}"
    cells = ", ".join(f"{trim_sql(cell.format(_key(name)))} AS {_key(name)}" for name in names)
    return f"""
WITH {_body_sql(layout, names)}
SELECT q.*, {cells} FROM ({CLEAN_SQL[layout].strip()}) q JOIN body r ON q.file_id = r.file_id AND q.row_no = r.row_no
WINDOW w AS (PARTITION BY q.file_id ORDER BY q.row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


# Output columns of each layout's cleaned lines, between the key and the period.
CLEAN_COLUMNS = {
    "cygnus": ["invoice", "customer_name", "revenue_date", "invoice_total", "total_rep_due",
               "rep_percent", "sales_rep"],
    "logiquip": ["doc_num", "customer", "ship_to_zip", "stepping_stone", "revenue_date",
                 "comm_rate", "doc_amt", "comm_amt", "sales_rep"],
    "chemence": ["source_id", "account_number", "account_name", "zip", "revenue_date",
                 "qty_shipped", "sales_total", "commission", "comm_pct", "sales_rep"],
    "inspektor": ["sales_rep", "revenue_date", "customer_project", "quantity", "total",
                  "commission_pct", "formula"],
    "novo": ["customer_number", "invoice_number", "revenue_date", "extension",
             "commission_percentage", "commission_amount", "sales_rep"],
    "quickbooks": ["revenue_date", "service_line", "customer", "amount_line", "purchase_price",
                   "quantity", "margin", "product_line", "sales_rep"],
    "sunoptic": ["invoice_id", "customer_id", "revenue_date", "unit_price", "ship_qty",
                 "line_amount", "commission_pct", "commission_amount", "sales_rep"],
    "ternio": ["client_name", "revenue_date", "paid", "invoice_date", "memo", "num", "invoiced",
               "comm_amount", "sales_rep"],
    "summit_sheet": ["client_name", "state", "zip_code", "invoice", "comm_rate", "net_sales",
                     "comm_amount", "revenue_date", "sales_rep"],
    "summit_pages": ["client_name", "invoice", "item", "net_sales", "comm_rate", "comm_amount",
                     "state", "zip_code", "rep_code", "revenue_date", "sales_rep"],
}

# Reference SQL of each layout's cleaned lines.
CLEAN_SQL = {
    "cygnus": CLEAN_CYGNUS_STATEMENT_SQL,
    "logiquip": CLEAN_LOGIQUIP_STATEMENT_SQL,
    "chemence": CLEAN_CHEMENCE_STATEMENT_SQL,
    "inspektor": CLEAN_INSPEKTOR_STATEMENT_SQL,
    "novo": CLEAN_NOVO_STATEMENT_SQL,
    "quickbooks": CLEAN_QUICKBOOKS_STATEMENT_SQL,
    "sunoptic": CLEAN_SUNOPTIC_STATEMENT_SQL,
    "ternio": CLEAN_TERNIO_LEDGER_SQL,
    "summit_sheet": CLEAN_SUMMIT_SHEET_STATEMENT_SQL,
    "summit_pages": CLEAN_SUMMIT_PRINTED_REPORT_SQL,
}
