"""Single cleaned lines: what their hash covers, which row of a printed report is none, and the early stamp.

All statement rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from tierline.plans import  vendors

CELLS = "file_id string, row_no bigint, cells array<string>"
FILES = ("file_id string, layout string, file_name string, commission_year int, commission_month int, "
         "revenue_year int, revenue_month int, uploaded_at timestamp, uploaded_by string")


def upload(spark, layout, rows):
    files = spark.createDataFrame([("f", layout, "s.xlsx", 2025, 4, None, None, dt.datetime(2025, 5, 1), None)], FILES)
    return files, spark.createDataFrame([("f", k, row) for k, row in rows], CELLS)


def test_row_with_the_rep_code_is_no_line(spark):
    line = ["Clinic", "17", "X1", "$10.00", "5", "$1.00"]
    files, cells = upload(spark, "summit_pages", [(1, ["4711.00", *line[1:]]), (2, line), (3, ["TX 75001", *[None] * 5])])
    rows = vendors.clean_summit_pages(files, cells).collect()
    assert [(r.row_no, r.client_name, r.rep_code, r.state, r.zip_code) for r in rows] == [(2, "Clinic", "4711", "TX", "75001")]
