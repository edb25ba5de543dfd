"""Reading uploaded workbooks into cell grids, decoded on the executors.

An ``.xlsx`` file is a zip of XML parts.  Each file is one binary value and is
decoded inside ``mapInArrow``: the rows of the first sheet become ``(file_id,
row_no, cells, readable)`` records.  One task decodes one file at a time, so
memory is bounded by a sheet (at most 1,048,576 rows), and many files decode in
parallel.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
import zlib
from collections.abc import Iterator
from decimal import Decimal
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

GRID_SCHEMA = "file_id string, row_no bigint, cells array<string>, readable boolean"
_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
_MAIN = "{%s}" % _NS["m"]
# Built-in number formats that display dates or times.
_DATE_FORMAT_IDS = set(range(14, 23)) | {45, 46, 47}
_EPOCH = dt.datetime(1899, 12, 30)
_BATCH_ROWS = 10_000
_ARROW_SCHEMA = pa.schema([("file_id", pa.string()), ("row_no", pa.int64()),
                           ("cells", pa.list_(pa.string())), ("readable", pa.bool_())])


def _col_index(ref: str) -> int:
    """'C7' -> 3 (1-based column of a cell reference)."""
    n = 0
    for ch in ref:
        if ch.isalpha():
            n = n * 26 + (ord(ch.upper()) - 64)
        else:
            break
    return n


def _text(el: ET.Element) -> str:
    """The text of a cell or shared string: its differently formatted parts joined, no reading aids."""
    parts = [t.text or "" for path in ("m:t", "m:r/m:t") for t in el.findall(path, _NS)]
    return re.sub(r"_x([0-9A-Fa-f]{4})_", lambda m: chr(int(m.group(1), 16)), "".join(parts))


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    out = []
    for _, el in ET.iterparse(z.open("xl/sharedStrings.xml")):
        if el.tag == _MAIN + "si":
            out.append(_text(el))
            el.clear()
    return out


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format shows a date."""
    if "xl/styles.xml" not in z.namelist():
        return set()
    root = ET.parse(z.open("xl/styles.xml")).getroot()
    custom = set()
    for nf in root.iter(_MAIN + "numFmt"):
        code = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.|_.', "", nf.get("formatCode", "")).lower()
        if re.search(r"[dmyh]", code):
            custom.add(int(nf.get("numFmtId")))
    xfs = root.find("m:cellXfs", _NS)
    styles = set()
    if xfs is not None:
        for i, xf in enumerate(xfs.findall("m:xf", _NS)):
            fid = int(xf.get("numFmtId", "0"))
            if fid in _DATE_FORMAT_IDS or fid in custom:
                styles.add(i)
    return styles


def _first_sheet(z: zipfile.ZipFile) -> str:
    wb = ET.parse(z.open("xl/workbook.xml")).getroot()
    sheet = wb.find("m:sheets/m:sheet", _NS)
    rid = sheet.get("{%s}id" % _NS["r"])
    rels = ET.parse(z.open("xl/_rels/workbook.xml.rels")).getroot()
    for rel in rels.findall("p:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else "xl/" + target
    raise ValueError("first sheet not found")


def _first_day(z: zipfile.ZipFile) -> int:
    """The serial number of the day that the workbook counts as 0: 1 January 1904 in some, else 0."""
    settings = ET.parse(z.open("xl/workbook.xml")).getroot().find("m:workbookPr", _NS)
    return 1462 if settings is not None and settings.get("date1904") in ("1", "true") else 0


def _serial_to_text(v: str, first_day: int) -> str:
    """A date-formatted number as ISO text, with the time unless it is midnight."""
    seconds = round((float(v) + first_day) * 86_400)
    if seconds < 60 * 86_400:  # serial numbers count a 29 February 1900 that never was
        seconds += 86_400
    when = _EPOCH + dt.timedelta(seconds=seconds)
    return when.date().isoformat() if seconds % 86_400 == 0 else when.isoformat(sep=" ")


def _number_to_text(v: str) -> str:
    """The fewest digits that read back as the same number, without exponent or trailing '.0'."""
    text = format(Decimal(repr(float(v))), "f")
    text = text.rstrip("0").rstrip(".") if "." in text else text
    return "0" if text == "-0" else text


def _value(c: ET.Element, strings: list[str], dates: set[int], first_day: int) -> str | None:
    kind, v = c.get("t"), c.find("m:v", _NS)
    if kind == "inlineStr":
        found = c.find("m:is", _NS)
        return None if found is None else _text(found) or None
    if v is None or not v.text or kind == "e":
        return None
    if kind == "s":
        return strings[int(v.text)] or None
    if kind == "b":
        return "TRUE" if v.text == "1" else "FALSE"
    if kind in ("str", "d"):
        return v.text
    return _serial_to_text(v.text, first_day) if int(c.get("s", "0")) in dates else _number_to_text(v.text)


def _sheet_rows(content: bytes) -> list[tuple[int, list[str | None]]]:
    """(row number, cells) of the first sheet, up to the last row with a value."""
    z = zipfile.ZipFile(io.BytesIO(content))
    strings, dates, first_day = _shared_strings(z), _date_styles(z), _first_day(z)
    out: list[tuple[int, list[str | None]]] = []
    number = 0
    for _, row in ET.iterparse(z.open(_first_sheet(z))):
        if row.tag != _MAIN + "row":
            continue
        number = int(row.get("r") or number + 1)
        cells: dict[int, str] = {}
        place = 0
        for c in row.findall("m:c", _NS):
            place = _col_index(c.get("r", "")) or place + 1
            if (value := _value(c, strings, dates, first_day)) is not None:
                cells[place] = value
        if cells:
            out += [(k, []) for k in range(len(out) + 1, number)]
            out.append((number, [cells.get(k) for k in range(1, max(cells) + 1)]))
        row.clear()
    return out


def decode_workbook(file_id: str, content: bytes | None) -> list[tuple]:
    """(file_id, row_no, cells, readable) records of a workbook's first sheet.

    Content that isn't a workbook gives one record that says so.
    """
    try:
        return [(file_id, number, cells, True) for number, cells in _sheet_rows(content)]
    except (zipfile.BadZipFile, zlib.error, ET.ParseError, NotImplementedError, RuntimeError, EOFError, OverflowError,
            KeyError, IndexError, ValueError, TypeError, AttributeError):
        return [(file_id, None, None, False)]


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, content in zip(batch.column(0), batch.column(1)):
            rows = decode_workbook(name.as_py(), content.as_py())
            for k in range(0, len(rows), _BATCH_ROWS):
                columns = zip(*rows[k:k + _BATCH_ROWS])
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _ARROW_SCHEMA)],
                                                 schema=_ARROW_SCHEMA)


def decode_workbooks(files: DataFrame) -> DataFrame:
    """Cell grids of a table of workbooks with ``file_id`` and ``content``."""
    return files.select("file_id", "content").mapInArrow(_decode_batches, GRID_SCHEMA)


def read_workbooks(spark: SparkSession, path: str, pattern: str = "*.xlsx") -> DataFrame:
    """Cell grids of every workbook under ``path`` (file_id is the file's path).

    Set ``spark.sql.files.maxPartitionBytes`` low enough that large folders
    spread over many tasks.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(path))
    return decode_workbooks(files.select(files.path.alias("file_id"), "content"))
