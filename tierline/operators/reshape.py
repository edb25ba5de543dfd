"""Report reshaping: twelve month columns, totals, sub-total rows, metric transposition."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUM = "decimal(25,2)"
MONTHS = list(range(1, 13))
MONTH_COLS = [f"m{m:02d}" for m in MONTHS]


def pivot_months(df: DataFrame, keys: list[str], month: str, value: str,
                 fill_zero: bool = True, total: str | None = "total") -> DataFrame:
    """Long (keys, month, value) rows to one row per key with ``m01`` .. ``m12``.

    The twelve pivot values are given, so Spark needs no extra job to find
    them.  Empty months read 0 unless ``fill_zero`` is off; ``total`` sums the
    twelve with nulls as 0.
    """
    wide = df.groupBy(*keys).pivot(month, MONTHS).agg(F.sum(value))
    cells = []
    for m, name in zip(MONTHS, MONTH_COLS):
        c = F.col(f"`{m}`")
        cells.append((F.coalesce(c, F.lit(0)) if fill_zero else c).cast(SUM).alias(name))
    out = wide.select(*keys, *cells)
    if total:
        out = out.withColumn(total, month_total())
    return out


def month_total() -> F.Column:
    """Sum of ``m01`` .. ``m12`` with nulls as 0."""
    terms = [F.coalesce(F.col(c), F.lit(0)) for c in MONTH_COLS]
    return reduce(lambda a, b: a + b, terms).cast(SUM)


def sum_months(df: DataFrame, keys: list[str], extra: list[str] = ()) -> DataFrame:
    """Sums ``m01`` .. ``m12`` and ``extra`` columns over ``keys``, nulls as 0."""
    cols = MONTH_COLS + list(extra)
    return df.groupBy(*keys).agg(*[F.coalesce(F.sum(c), F.lit(0)).cast(SUM).alias(c) for c in cols])


def transpose_metrics(monthly: DataFrame, metrics: list[tuple[str, str]],
                      month: str = "month") -> DataFrame:
    """One row per metric in the given order, months as ``m01`` .. ``m12`` columns.

    ``metrics`` is a list of (label, column).  Unpivot then pivot: the data is
    one row per month, so this is twelve rows in and six rows out.
    """
    labels = F.create_map(*[x for label, col in metrics
                            for x in (F.lit(col), F.lit(label))])
    order = F.create_map(*[x for i, (_label, col) in enumerate(metrics)
                           for x in (F.lit(col), F.lit(i + 1))])
    long = monthly.unpivot([month], [c for _, c in metrics], "metric_col", "value")
    long = long.select(order[F.col("metric_col")].cast("int").alias("position"),
                       labels[F.col("metric_col")].alias("metric"), month,
                       F.col("value").cast(SUM).alias("value"))
    return pivot_months(long, ["position", "metric"], month, "value", fill_zero=False, total=None)
