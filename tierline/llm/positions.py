"""The position of each row within its group, also for groups too large for one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierline.operators.joins import sized_broadcast
from tierline.session import Scratch


def numbered(rows: DataFrame, group: str, order: list[str], scratch: Scratch, keep: list[str] | None = None) -> DataFrame:
    """``keep`` (default: all columns of ``rows``) with ``pos``, from 0 within the group, and ``n``, the group's rows.

    Rows are sorted by group and ``order`` (nulls first) across partitions and
    stored.  A group may span many partitions: what lies before a partition is
    added from a table with one row for each group and partition.  ``group`` must
    not be null.
    """
    keep = keep or rows.columns
    # The number that Spark gives a row holds its partition above 33 bits for its place in there.
    stored = scratch.keep(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                          .select(*keep, F.monotonically_increasing_id().alias("_at")), "sorted")
    part = F.shiftright("_at", 33)
    within = Window.partitionBy(group)
    before = within.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (stored.groupBy(group, part.alias("_part")).agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
              .select(F.col(group).alias("_group"), "_part",
                      (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
                      F.sum("_rows").over(within).alias("n")))
    return (stored.join(sized_broadcast(starts), (F.col(group) == F.col("_group")) & (part == F.col("_part")))
            .select(*keep, (F.col("_at") + F.col("_shift")).alias("pos"), "n"))


def in_order(*values: Column) -> Column:
    """One text that sorts like a nullable text column, nulls first, and is never null."""
    return F.concat(*[F.coalesce(F.concat(F.lit("1"), v), F.lit("0")) for v in values])
