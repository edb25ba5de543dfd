"""The CSV export: one file in order, from rows prepared in parallel."""

from __future__ import annotations

from pyspark.sql import functions as F

from tierline.plans.history import export_csv


def test_one_file_in_order_from_parallel_parts(spark, tmp_path):
    rows = spark.range(2000).repartitionByRange(4, "id").sortWithinPartitions("id")
    export_csv(rows.select(F.col("id").cast("string"), F.spark_partition_id().cast("string").alias("task")),
               str(tmp_path / "out"))
    file, = (tmp_path / "out").glob("*.csv")
    header, *lines = file.read_text().splitlines()
    assert header == "id,task" and [int(x.split(",")[0]) for x in lines] == list(range(2000))
    assert len({x.split(",")[1] for x in lines}) == 4
    export_csv(rows.limit(0), str(tmp_path / "empty"))
