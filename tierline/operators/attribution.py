"""Attributing lines to sales reps through territory rules, and services to product lines.

Territory rules are reduced to at most one answer per lookup key *before* they
meet the lines, so a lookup can never multiply lines, and the reduced rules
are small enough to broadcast (after a size check).

Dated rules are turned into a *rep timeline*: per key, the rule boundaries
split time into segments within which the set of valid rules is constant, and
each segment keeps the rep of its lowest-numbered valid rule.  A line then
matches at most one segment: an equi-join on the key with a range condition,
with no per-line regrouping afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierline.functions.text import trim_ws
from tierline.operators.joins import first_by_rank, row_limit, sized_broadcast


def _rules(territories: DataFrame, source: str | None, field: str | None,
           trim_key: bool) -> DataFrame:
    r = territories
    if source is not None:
        r = r.filter(F.col("source") == F.lit(source))
    if field is not None:
        r = r.filter(F.col("customer_field") == F.lit(field))
    key = trim_ws("field_value") if trim_key else F.col("field_value")
    return r.withColumn("lookup_key", key)


def first_match(territories: DataFrame, source: str | None = None, field: str | None = None,
                trim_key: bool = False) -> DataFrame:
    """(lookup_key, sales_rep, rule_no): the lowest rule per key, validity dates ignored."""
    r = _rules(territories, source, field, trim_key)
    return first_by_rank(r, ["lookup_key"], "rule_no", ["sales_rep"])


def assign_rep(lines: DataFrame, territories: DataFrame, key: Column | str,
               source: str | None = None, field: str | None = None,
               trim_key: bool = False, out: str = "sales_rep") -> DataFrame:
    """Lines with ``out`` set to the first-matching rule's rep (null when none matches)."""
    rules = sized_broadcast(first_match(territories, source, field, trim_key)
                            .select("lookup_key", F.col("sales_rep").alias("_rep")),
                            bound=territories)
    k = F.col(key) if isinstance(key, str) else key
    cols = [c for c in lines.columns if c != out]
    j = lines.withColumn("_key", k).join(rules, F.col("_key") == F.col("lookup_key"), "left")
    return j.select(*cols, F.col("_rep").alias(out))


def rep_timeline(territories: DataFrame, source: str | None = None, field: str | None = None,
                 trim_key: bool = False) -> DataFrame:
    """Non-overlapping segments per key: (lookup_key, seg_from, seg_until, sales_rep, rule_no).

    ``seg_until`` is null for an open-ended last segment.  A rule with no
    start date never matches and is left out.
    """
    r = (_rules(territories, source, field, trim_key)
         .filter(F.col("valid_from").isNotNull())
         .select("lookup_key", "rule_no", "sales_rep", "valid_from", "valid_until"))
    bounds = (r.select("lookup_key", F.col("valid_from").alias("d"))
              .union(r.filter(F.col("valid_until").isNotNull())
                     .select("lookup_key", F.date_add("valid_until", 1).alias("d")))
              .distinct())
    w = Window.partitionBy("lookup_key").orderBy("d")
    segs = bounds.select("lookup_key", F.col("d").alias("seg_from"),
                         F.date_sub(F.lead("d").over(w), 1).alias("seg_until"))
    cover = segs.join(r, "lookup_key").filter(
        (F.col("valid_from") <= F.col("seg_from"))
        & (F.col("valid_until").isNull() | (F.col("seg_from") <= F.col("valid_until"))))
    return first_by_rank(cover, ["lookup_key", "seg_from", "seg_until"], "rule_no", ["sales_rep"])


def assign_rep_by_date(lines: DataFrame, territories: DataFrame, key: Column | str,
                       date: str, source: str | None = None, field: str | None = None,
                       trim_key: bool = False, out: str = "sales_rep") -> DataFrame:
    """Lines with the rep of the lowest rule valid on the line's date (closed interval).

    A null date or a key with no valid rule gives null.
    """
    # Segments per key are at most twice the key's rules.
    tl = sized_broadcast(rep_timeline(territories, source, field, trim_key)
                         .select("lookup_key", "seg_from", "seg_until",
                                 F.col("sales_rep").alias("_rep")),
                         max_rows=row_limit(territories) // 2, bound=territories)
    k = F.col(key) if isinstance(key, str) else key
    cols = [c for c in lines.columns if c != out]
    d = F.col(date)
    cond = ((F.col("_key") == F.col("lookup_key")) & (F.col("seg_from") <= d)
            & (F.col("seg_until").isNull() | (d <= F.col("seg_until"))))
    j = lines.withColumn("_key", k).join(tl, cond, "left")
    return j.select(*cols, F.col("_rep").alias(out))


def rep_on_date(territories: DataFrame, day) -> DataFrame:
    """(source, field_value, sales_rep, rule_no) of the lowest rule valid on ``day`` per key."""
    d = F.lit(day).cast("date")
    valid = territories.filter((F.col("valid_from") <= d)
                               & (F.col("valid_until").isNull() | (d <= F.col("valid_until"))))
    return first_by_rank(valid, ["source", "field_value"], "rule_no", ["sales_rep"])


def service_lines(service_map: DataFrame) -> DataFrame:
    """(service_line, product_line, rule_no): per trimmed service line, the highest rule wins.

    Product lines are trimmed, a null one reads ''.  Case is kept.
    """
    m = service_map.select(trim_ws("service_line").alias("service_line"), "rule_no",
                           F.coalesce(trim_ws("product_line"), F.lit("")).alias("product_line"))
    return first_by_rank(m, ["service_line"], "rule_no", ["product_line"], highest=True)


def map_product_line(lines: DataFrame, service_map: DataFrame, service_col: str,
                     out: str = "product_line") -> DataFrame:
    """Lines with the product line of their trimmed service line; '' when unmapped."""
    m = sized_broadcast(service_lines(service_map)
                        .select(F.col("service_line").alias("_svc"), F.col("product_line").alias("_pl")),
                        bound=service_map)
    cols = [c for c in lines.columns if c != out]
    j = lines.withColumn("_k", trim_ws(service_col)).join(m, F.col("_k") == F.col("_svc"), "left")
    return j.select(*cols, F.coalesce(F.col("_pl"), F.lit("")).alias(out))
