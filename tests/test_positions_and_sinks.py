"""Skew-safe row numbering, staged writes, and a stream that is stopped and restarted."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile
import time
from collections import Counter
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F
from tierline.operators.ordering import ordered_positions

FACT = ("data_source string, commission_year int, commission_month int, revenue_date date, "
        "sales_rep string, product_line string, sales_actual decimal(15,2), "
        "rev_actual decimal(15,2), row_hash string")
INCOMING = "batch_id bigint, loaded_at timestamp, " + FACT


def test_positions_equal_a_global_row_number(spark):
    # One hot rep holds most rows; nulls sort last.
    rows = [("hot" if i % 4 else f"rep{i % 7}" if i % 9 else None, f"{(i * 7919) % 4096:04x}{i}")
            for i in range(600)]
    df = spark.createDataFrame(rows, "sales_rep string, row_hash string")
    got = ordered_positions(df, "sales_rep", ["row_hash"], F.substring("row_hash", 1, 2))
    w = Window.orderBy(F.col("sales_rep").asc_nulls_last(), "row_hash")
    want = df.withColumn("position", F.row_number().over(w))
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in want.collect())
    assert sorted(r.position for r in got.collect()) == list(range(1, 601))


def _line(src, month, tag, batch=None, minute=0):
    day = dt.date(2025, month, 1) if month else None
    row = (src, 2025, 4, day, "A", "Line", Decimal(1), Decimal(2), tag)
    if batch is None:
        return row
    return (batch, dt.datetime(2025, 5, 1, 0, minute), *row)


def _land(spark, rows, landing, seq):
    """Lands one batch as one file with an increasing modification time."""
    tmp = tempfile.mkdtemp(prefix="land-")
    spark.createDataFrame(rows, INCOMING).coalesce(1).write.mode("overwrite").parquet(tmp)
    part = glob.glob(f"{tmp}/*.parquet")[0]
    target = f"{landing}/{seq:04d}.parquet"
    os.replace(part, target)
    t = time.time() - 1000 + seq
    os.utime(target, (t, t))
