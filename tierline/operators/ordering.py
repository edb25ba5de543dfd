"""Numbering rows 1..n in a sort order without funnelling the data through one task.

A global ``row_number()`` window with no partition puts every row into a single
task.  Instead rows are split into (key, bucket) groups, where the bucket is a
prefix of a column that is also the first tie-breaker, so bucket order agrees
with the sort order.  Group sizes are counted (a small table), turned into
starting offsets, and each row's position is its group's offset plus its
number within the group.  A hot key is thereby spread over many buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierline.operators.joins import sized_broadcast


def _asc(c: str) -> Column:
    return F.col(c).asc_nulls_last()


def ordered_positions(df: DataFrame, key: str, tiebreak: list[str], bucket: Column,
                      out: str = "position") -> DataFrame:
    """``df`` with ``out`` = 1..n ordered by ``key`` (nulls last), then ``tiebreak``.

    ``bucket`` must be monotone in the first tie-breaker (for instance its
    first four characters), so that numbering within (key, bucket) groups
    equals numbering in the global order.
    """
    d = df.withColumn("_bucket", bucket)
    counts = d.groupBy(key, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    # One row per key, then one per (key, bucket): the windows run over counts, not lines.
    keys = counts.groupBy(F.col(key).alias("_k0")).agg(F.sum("_n").alias("_n0")).select(
        "_k0", F.coalesce(F.sum("_n0").over(Window.orderBy(_asc("_k0")).rowsBetween(Window.unboundedPreceding, -1)),
                          F.lit(0)).alias("_first"))
    within_key = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (counts.withColumn("_before", F.coalesce(F.sum("_n").over(within_key), F.lit(0)))
               .join(keys, F.col(key).eqNullSafe(F.col("_k0")))
               .select(F.col(key).alias("_k"), F.col("_bucket").alias("_kb"),
                       (F.col("_first") + F.col("_before")).alias("_offset")))
    same_group = F.col(key).eqNullSafe(F.col("_k")) & F.col("_bucket").eqNullSafe(F.col("_kb"))
    j = d.join(sized_broadcast(offsets), same_group)
    within = Window.partitionBy(key, "_bucket").orderBy(*[_asc(c) for c in tiebreak])
    pos = (F.col("_offset") + F.row_number().over(within)).cast("bigint")
    return j.select(*df.columns, pos.alias(out))
