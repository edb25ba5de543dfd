"""Jobs that write: over the stored tables themselves, twice, and after another process changed them."""

from __future__ import annotations

import csv
import glob
import shutil

import pytest
from pyspark.sql import functions as F

from tierline.functions import numbers, text
from tierline.plans import dimensions, history, performance


@pytest.fixture
def base(sf0001, tmp_path):
    """A copy of the tables that a test may change."""
    for name in ("fact_lines", "incoming_lines", "rates", "thresholds", "territories", "service_map", "objectives"):
        shutil.copy(f"{sf0001}/{name}.parquet", tmp_path / f"{name}.parquet")
        (tmp_path / f"{name}.parquet").chmod(0o644)
    return str(tmp_path)


def rows(df):
    return sorted(map(str, df.collect()))


def test_service_map_is_replaced_in_place(spark, base):
    tidy = rows(dimensions.replace_service_map(spark, base))
    path = f"{base}/service_map.parquet"
    dimensions.replace_service_map(spark, base, out=path)
    assert rows(spark.read.parquet(path)) == tidy


def test_rates_with_errors_leave_the_stored_table(spark, base):
    path = f"{base}/rates.parquet"
    before = rows(spark.read.parquet(path))
    dimensions.replace_rates(spark, base, out=path)
    assert rows(spark.read.parquet(path)) == before


def test_one_plan_year_is_replaced_and_others_stay(spark, base, tmp_path):
    plan = str(tmp_path / "plan")
    spark.read.parquet(f"{base}/objectives.parquet").write.partitionBy("year").parquet(plan)
    stored = spark.read.parquet(plan)
    others, kinds = rows(stored.where("year <> 2024")), dict(stored.dtypes)
    performance.save_plan_year(spark, base, 2024, objectives_out=plan)
    after = spark.read.parquet(plan)
    assert dict(after.dtypes) == kinds and rows(after.where("year <> 2024")) == others
    assert after.where("year = 2024").count() > 0
    empty = performance.plan_rows(performance.objective_matrix_frame(
        stored.limit(0), spark.read.parquet(f"{base}/thresholds.parquet").limit(0), 2024), 2024)
    performance.replace_partition(empty.withColumn("objective", F.col("objective").cast("decimal(15,2)")), plan, "year", 2024)
    assert spark.read.parquet(plan).where("year = 2024").count() == 0


ROWS = "data_source string, commission_year int, v int"


def test_csv_keeps_blanks_and_quotes(spark, tmp_path):
    values = ["Ann Lee ", ' 5" tube, long', "", "plain", 'say "x"']
    history.export_csv(spark.createDataFrame([(v, "x") for v in values], "name string, y string"), str(tmp_path / "out"))
    (part,) = glob.glob(f"{tmp_path}/out/part-*.csv")
    with open(part, newline="", encoding="utf-8") as file:
        assert [r[0] for r in csv.reader(file)] == ["name", *values]


def test_cells_that_do_not_fit_never_stop_a_job(spark):
    cells = spark.createDataFrame([("12345678901234567890",), ("150000%",), ("7,0",), ("Nan",), ("nan",)], "x string")
    got = cells.select(numbers.parse_money("x").alias("m"), numbers.parse_percent("x", True).alias("p"),
                       numbers.parse_percent_auto("x").cast("double").alias("a"), text.clean_text("x").alias("t")).collect()
    assert got[0].m is None and got[1].p is None and got[2].a == 0
    assert (got[3].t, got[4].t) == ("Nan", None)
