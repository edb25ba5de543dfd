"""Order-dependent statement cleaning: ledger pairing, page furniture, fill-down, headers."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from tierline.operators import grid
from tierline.plans import vendors

CELLS = "file_id string, row_no bigint, cells array<string>"
FILES = ("file_id string, layout string, file_name string, commission_year int, "
         "commission_month int, revenue_year int, revenue_month int, uploaded_at timestamp, "
         "uploaded_by string")
TERR = ("rule_no bigint, source string, customer_field string, field_value string, "
        "sales_rep string, valid_from date, valid_until date")


def files(spark, layout, fid="f1", period=(2025, 4)):
    return spark.createDataFrame(
        [(fid, layout, "statement.xlsx", period[0], period[1], None, None,
          dt.datetime(2025, 5, 1), None)], FILES)


def cells(spark, rows, fid="f1"):
    return spark.createDataFrame([(fid, i + 1, r) for i, r in enumerate(rows)], CELLS)


def no_rules(spark):
    return spark.createDataFrame([], TERR)


# ---------------------------------------------------------------- ledger

TERNIO_BANNER = [["Statement"], [], [], [], [None, "Date", "Transaction Type",
                                            "Memo/Description", "Num", "Invoiced", "Paid"]]


def ledger_row(kind, n):
    if kind == "H":
        return [f"Client{n}", None, None, None, None, None, None]
    if kind == "P":
        return [None, f"2025-01-{n % 28 + 1:02d}", "Payment", None, None, None, f"{n}.00"]
    if kind == "I":
        return [None, f"2024-12-{n % 28 + 1:02d}", "Invoice", f"memo{n}", f"{n}.0", f"{n}.00",
                None]
    return [None, f"2025-02-{n % 28 + 1:02d}", "Other", f"other{n}", None, None, None]


def test_ledger_worked_case(spark):
    kinds = ["H", "P", "I", "P", "I", "H"]
    body = [ledger_row(k, i + 1) for i, k in enumerate(kinds)]
    body[0][0], body[5][0] = "Acme", "Zed"
    out = vendors.clean_ternio(files(spark, "ternio"), cells(spark, TERNIO_BANNER + body),
                               no_rules(spark)).orderBy("row_no").collect()
    assert [(r.client_name, str(r.paid), r.num, str(r.comm_amount)) for r in out] == [
        ("Acme", "2.00", "3", "0.14"), ("Acme", "4.00", "5", "0.28")]


def sequential_ledger(kinds):
    """The row-by-row folding rule, returning (first row, consumed rows, client) per record."""
    n = len(kinds)
    clients = [f"C{i}" if k == "H" else None for i, k in enumerate(kinds)]
    out = []
    i = 0
    while i < n:
        k = kinds[i]
        if k == "H":
            if i + 2 < n and kinds[i + 1] == "P" and kinds[i + 2] == "I":
                out.append((i, (i + 1, i + 2), clients[i]))
                i += 3
                continue
            if i == n - 1:
                i += 1
                continue
        elif k == "P" and 0 < i < n - 1:
            above = next((clients[j] for j in range(i - 1, -1, -1) if clients[j]), None)
            out.append((i, (i + 1,), above))
            i += 2
            continue
        out.append((i, (), clients[i]))
        i += 1
    return out


@settings(max_examples=30, deadline=None)
@given(st.lists(st.sampled_from("HPIO"), min_size=1, max_size=9))
def test_ledger_matches_sequential_model(spark, kinds):
    body = [ledger_row(k, i + 1) for i, k in enumerate(kinds)]
    for i, k in enumerate(kinds):
        if k == "H":
            body[i][0] = f"C{i}"
    d = grid.positional_rows(cells(spark, TERNIO_BANNER + body), files(spark, "ternio"), 6,
                             vendors.TERNIO_POSITIONS)
    got = {(r.row_no - 6, r.client, r.paid_txt, r.num_txt)
           for r in grid.pair_ledger_rows(d).collect()}
    want = set()
    for first, consumed, client in sequential_ledger(kinds):
        own = body[first]
        if kinds[first] == "H" and consumed:
            paid, num = body[consumed[0]][6], body[consumed[1]][4]
        elif consumed:
            paid, num = own[6], body[consumed[0]][4]
        else:
            paid, num = own[6], own[4]
        want.add((first, client, paid, num))
    assert got == want


# ---------------------------------------------------------------- printed report

def test_printed_report_worked_case(spark):
    rows = [[None, None, None], [None, None, "Commission Report"],
            [None, None, None, "3/31/2025 10:00"], ["Name", "Invoice", "Item"], ["-----", "---"],
            ["42.00"], ["Acme", "S1", "Lamp", "$1,428.76", "7.50 %", "$107.16"],
            ["TX 75001"], ["Total", None, None, "$1,428.76"]]
    out = vendors.clean_summit_pages(files(spark, "summit_pages"), cells(spark, rows)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.client_name, r.rep_code, r.state, r.zip_code, str(r.revenue_date),
            str(r.net_sales), str(r.comm_amount)) == (
        "Acme", "42", "TX", "75001", "2025-03-01", "1428.76", "107.16")


# ---------------------------------------------------------------- fill-down and headers

CYGNUS_HEADER = vendors.REQUIRED_COLUMNS["cygnus"]


def cygnus_row(rep, name, invoice, closed, total, due):
    row = [None] * len(CYGNUS_HEADER)
    row[0], row[3], row[7] = rep, name, invoice
    row[11], row[13], row[14], row[15] = closed, "7,0 %", total, due
    return row


def test_cygnus_fill_down_and_totals(spark):
    t = spark.createDataFrame([(1, "Cygnus", "Name", "Acme", "Ann", None, None)], TERR)
    rows = [["banner"], [], [], CYGNUS_HEADER,
            cygnus_row("Ann", "Acme", "100.0", "2025-03-01", "$1,000.00", "70"),
            cygnus_row(None, None, None, "2025-03-02", " 10.00 ", "nan"),
            cygnus_row("Grand Total", None, None, None, "$1,010.00", None),
            [None] * 16]
    out = vendors.clean_cygnus(files(spark, "cygnus"), cells(spark, rows), t) \
        .orderBy("row_no").collect()
    assert [(r.row_no, r.invoice, r.customer_name, r.sales_rep, str(r.invoice_total),
             r.total_rep_due and str(r.total_rep_due)) for r in out] == [
        (5, "100", "Acme", "Ann", "1000.00", "70.00"), (6, "100", "Acme", "Ann", "10.00", None)]
    assert str(out[0].rep_percent) == "7.0000"


def test_missing_required_column_blocks_the_file(spark):
    header = [c if c != "Invoice" else "Invoice No" for c in CYGNUS_HEADER] + ["Notes"]
    rows = [["banner"], [], [], header,
            cygnus_row("Ann", "Acme", "100", "2025-03-01", "1", "1")]
    f, c = files(spark, "cygnus"), cells(spark, rows)
    missing = vendors.validate_columns(f, c).collect()
    assert [(m.file_id, m.missing_column) for m in missing] == [("f1", "Invoice")]
    assert vendors.clean_cygnus(f, c, no_rules(spark)).count() == 0


def test_one_plan_lays_out_files_of_every_layout(spark):
    # Made-up grids: each layout names its own cells, wherever a file has them.
    rows = [("a", 1, ["Qty", " Name "]), ("a", 2, ["nan", "x"]), ("a", 3, []), ("b", 1, ["Name", "Qty", "Zip"]), ("b", 2, ["y", " ", "9"]),
            ("lacks", 1, ["Name"]), ("lacks", 2, ["z"]), ("p", 1, ["nan", "", None]), ("no_header", 2, ["z"])]
    grids = spark.createDataFrame(rows, "file_id string, row_no int, cells array<string>")
    uploads = spark.createDataFrame([("a", "v"), ("b", "v"), ("lacks", "v"), ("no_header", "v"), ("p", "pages"), ("gone", "v")],
                                    "file_id string, layout string")
    headers = grid.valid_headers(grid.file_headers(grids, uploads, {"v": 1, "pages": 0}, {"v": ["Name", "Qty"]}))
    laid = grid.laid_out_rows(grids, headers, {"v": ["Name", "Qty", "Zip"]}, nan_is_text=["pages"])
    assert {(r.file_id, r.row_no): r.cells for r in laid.collect()} == {
        ("a", 2): [None, "x"], ("a", 3): [], ("b", 2): ["y", None, "9"], ("p", 1): ["nan", None, None]}
    named = grid.named_cells(grid.of_layout(laid, "v"), ["name", "qty", "zip"])
    assert {(r.file_id, r.row_no, r.name, r.qty, r.zip) for r in named.collect()} == {
        ("a", 2, "x", None, None), ("a", 3, None, None, None), ("b", 2, "y", None, "9")}
