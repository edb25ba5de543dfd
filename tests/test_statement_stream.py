"""Statement files cleaned as they land."""

from __future__ import annotations

import datetime as dt

from tierline.plans import vendors
from tierline.streaming.statements import clean_micro_batch


def test_only_landed_layouts_are_cleaned(spark, tmp_path, monkeypatch):
    files = [("a", "inspektor", 2024, 5), ("b", "novo", 2024, 5)]
    tables = {
        "statement_files": spark.createDataFrame(
            files, "file_id string, layout string, commission_year int, commission_month int"),
        "territories": spark.createDataFrame([], "rule_no int"),
        "service_map": spark.createDataFrame([], "rule_no int"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    names = vendors.REQUIRED_COLUMNS["inspektor"]
    cells = spark.createDataFrame(
        [("a", 1, names), ("a", 2, ["Ann", "x", "1/2/2024", *["1"] * 9])], "file_id string, row_no bigint, cells array<string>")

    def fail(*_):
        raise AssertionError("no such file has landed")
    monkeypatch.setattr(vendors, "clean_novo", fail)
    for _ in range(2):  # handed over again after a stop
        clean_micro_batch(spark, str(tmp_path), cells, f"{tmp_path}/out", 0)
        (line,) = spark.read.parquet(f"{tmp_path}/out").collect()
        assert (line.file_id, line.sales_rep, line.revenue_date) == ("a", "Ann", dt.date(2024, 1, 2))
