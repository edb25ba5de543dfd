"""Workbook decoding on executors, stacking extracted page tables, month names."""

from __future__ import annotations

import tempfile
import zipfile

from pyspark.sql import functions as F

from tierline.functions import month_name, month_number, title_label
from tierline.operators.grid import stack_page_tables
from tierline.sources.workbooks import decode_workbook, read_workbooks

# A minimal workbook, written by hand for the test: shared strings, an inline
# string, a skipped cell, a date-styled serial number and a skipped row.
CONTENT_TYPES = """<?xml version="1.0" encoding="UTF-8"?>
<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>"""
WORKBOOK = """<?xml version="1.0" encoding="UTF-8"?>
<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"
 xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">
<sheets><sheet name="Report" sheetId="1" r:id="rId1"/></sheets></workbook>"""
RELS = """<?xml version="1.0" encoding="UTF-8"?>
<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">
<Relationship Id="rId1" Target="worksheets/sheet1.xml"
 Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet"/>
</Relationships>"""
STRINGS = """<?xml version="1.0" encoding="UTF-8"?>
<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">
<si><t>Invoice</t></si><si><t>Amount</t></si><si><r><t>Acme </t></r><r><t>Corp</t></r></si></sst>"""
STYLES = """<?xml version="1.0" encoding="UTF-8"?>
<styleSheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">
<cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>"""
SHEET = """<?xml version="1.0" encoding="UTF-8"?>
<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>
<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c></row>
<row r="3"><c r="A3" t="s"><v>2</v></c><c r="C3"><v>1234.5</v></c>
 <c r="D3" s="1"><v>45748</v></c><c r="E3" t="inlineStr"><is><t>note</t></is></c></row>
</sheetData></worksheet>"""


def make_workbook(path: str, workbook: str = WORKBOOK) -> None:
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("[Content_Types].xml", CONTENT_TYPES)
        z.writestr("xl/workbook.xml", workbook)
        z.writestr("xl/_rels/workbook.xml.rels", RELS)
        z.writestr("xl/sharedStrings.xml", STRINGS)
        z.writestr("xl/styles.xml", STYLES)
        z.writestr("xl/worksheets/sheet1.xml", SHEET)


def test_read_workbooks(spark):
    folder = tempfile.mkdtemp(prefix="books-")
    make_workbook(f"{folder}/good.xlsx")
    with open(f"{folder}/broken.xlsx", "wb") as fh:
        fh.write(b"this is not a zip archive")  # a deliberately corrupted upload
    rows = read_workbooks(spark, folder).collect()
    good = sorted((r.row_no, r.cells) for r in rows if r.file_id.endswith("good.xlsx"))
    assert good == [(1, ["Invoice", "Amount"]), (2, []),
                    (3, ["Acme Corp", None, "1234.5", "2025-04-01", "note"])]
    bad = [r for r in rows if r.file_id.endswith("broken.xlsx")]
    assert [(r.row_no, r.readable) for r in bad] == [(None, False)]


def test_dates_counted_from_1904(tmp_path):
    path = tmp_path / "book.xlsx"
    make_workbook(str(path), WORKBOOK.replace("<sheets>", '<workbookPr date1904="1"/><sheets>'))
    assert decode_workbook("f", path.read_bytes())[2][2][3] == "2029-04-02"  # 1,462 days after the same number from 1900


def test_stack_page_tables(spark):
    pages = spark.createDataFrame([
        ("d", 2, 1, 1, ["b", None, "2"]),
        ("d", 1, 1, 2, [None, None, None]),
        ("d", 1, 1, 1, ["a", None, "1"]),
        ("d", 1, 2, 1, ["x", None, None]),
    ], "file_id string, page_no int, table_no int, line_no int, cells array<string>")
    got = [(r.row_no, r.cells) for r in stack_page_tables(pages).orderBy("row_no").collect()]
    assert got == [(1, ["a", "1"]), (2, ["x", None]), (3, ["b", "2"])]


def test_month_names_and_labels(spark):
    df = spark.createDataFrame([(3, "march", "scope care ")], "m int, name string, key string")
    r = df.select(month_name("m").alias("a"), month_name("m", short=True).alias("b"),
                  month_number("name").alias("c"), month_number(F.lit("Mar")).alias("d"),
                  title_label("key").alias("e")).first()
    assert tuple(r) == ("March", "Mar", 3, 3, "Scope Care")
