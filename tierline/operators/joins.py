"""Join helpers for dimension lookups.

Dimensions (rates, thresholds, territory rules, the service map) are reduced to
one row per lookup key before joining, so a lookup never changes the number of
fact lines.  A reduced dimension is broadcast only after its row count has been
checked; beyond the limit the join stays a shuffle join, which adaptive
execution may still turn into a broadcast or split when skewed.
"""

from __future__ import annotations

import weakref

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most bytes of a table broadcast to every executor, by its row count and types.
BROADCAST_BYTES = 100_000_000
# Bytes that one text value is taken to have.
TEXT_BYTES = 40


def row_limit(df: DataFrame) -> int:
    """How many rows of this shape fit into ``BROADCAST_BYTES``."""
    wide = {"string": TEXT_BYTES, "decimal": 16, "struct": 2 * TEXT_BYTES, "array": 4 * TEXT_BYTES, "map": 4 * TEXT_BYTES}
    return BROADCAST_BYTES // sum(8 + wide.get(f.dataType.typeName(), 8) for f in df.schema.fields)


# Row counts of dimension frames already counted, by frame identity.
_COUNTED: dict[int, tuple[weakref.ref, int]] = {}


def _rows(df: DataFrame, max_rows: int) -> int:
    hit = _COUNTED.get(id(df))
    if hit is not None and hit[0]() is df:
        return hit[1]
    n = df.limit(max_rows + 1).count()
    _COUNTED[id(df)] = (weakref.ref(df, lambda _r, k=id(df): _COUNTED.pop(k, None)), n)
    return n


def sized_broadcast(df: DataFrame, max_rows: int | None = None,
                    bound: DataFrame | None = None) -> DataFrame:
    """``df`` with a broadcast hint when its rows fit into ``BROADCAST_BYTES``.

    ``bound`` is a table ``df`` was reduced from (a filter or a per-key
    reduction never adds rows); counting it instead lets several lookups on
    one dimension share one count.  The count is an extra job.  Nothing is
    cached, so the join always reads the tables as they are then.
    """
    max_rows = row_limit(df) if max_rows is None else max_rows
    n = _rows(bound if bound is not None else df, max_rows)
    return F.broadcast(df) if n <= max_rows else df


def first_by_rank(df: DataFrame, keys: list[str], rank: str, values: list[str],
                  highest: bool = False) -> DataFrame:
    """One row per key: ``values`` of the row with the lowest (or highest) ``rank``.

    Expressed as a grouped ``min``/``max`` of a struct, so Spark does partial
    aggregation on the map side and never sorts a whole group.
    """
    packed = F.struct(F.col(rank).alias("_rank"), *[F.col(v) for v in values])
    agg = F.max(packed) if highest else F.min(packed)
    out = df.groupBy(*keys).agg(agg.alias("_best"))
    return out.select(*keys, F.col("_best._rank").alias(rank),
                      *[F.col(f"_best.{v}").alias(v) for v in values])
