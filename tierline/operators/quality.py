"""Data-quality checks.  Each returns a DataFrame of findings; none drops data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierline.functions.text import is_blank, trim_ws
from tierline.operators.joins import sized_broadcast


def _findings(checks: list[tuple[Column, str]]) -> Column:
    """Array of the labels whose condition holds, in the given order."""
    arr = F.array(*[F.when(cond, F.lit(label)) for cond, label in checks])
    return F.filter(arr, lambda x: x.isNotNull())


TERRITORY_REQUIRED = ["source", "customer_field", "field_value", "sales_rep"]


def check_territories(territories: DataFrame, rates: DataFrame) -> DataFrame:
    """(rule_no, issue) for blank required fields and reps without a rates row.

    Reps are compared trimmed.  Overlapping or repeated rules are allowed.
    """
    known = sized_broadcast(rates.select(trim_ws("sales_rep").alias("_known")).distinct(),
                            bound=rates)
    t = territories.join(known, trim_ws(territories.sales_rep) == F.col("_known"), "left")
    checks = [(is_blank(c), f"blank {c}") for c in TERRITORY_REQUIRED]
    checks.append((F.col("valid_from").isNull(), "blank valid_from"))
    checks.append((~is_blank("sales_rep") & F.col("_known").isNull(), "unknown rep"))
    return (t.select("rule_no", F.explode(_findings(checks)).alias("issue")))


def check_rates(rates: DataFrame) -> DataFrame:
    """One row per rates row and finding: blanks, out-of-range rates, duplicates, percent-like rates."""
    dup = F.count(F.lit(1)).over(Window.partitionBy("sales_rep"))
    r = rates.withColumn("_n", dup)

    def out_of_range(c: str) -> Column:
        return ~F.coalesce(F.col(c).between(0, 100), F.lit(False))

    checks = [
        (is_blank("sales_rep"), "blank sales_rep", "error"),
        (out_of_range("tier1_rate"), "tier1 out of range", "error"),
        (out_of_range("tier2_rate"), "tier2 out of range", "error"),
        (F.col("sales_rep").isNotNull() & (F.col("_n") > 1), "duplicate rep", "error"),
        (F.coalesce((F.col("tier1_rate") > 1) | (F.col("tier2_rate") > 1), F.lit(False)),
         "above 1", "warning"),
    ]
    arr = F.filter(F.array(*[F.when(c, F.struct(F.lit(i).alias("issue"), F.lit(s).alias("severity")))
                             for c, i, s in checks]), lambda x: x.isNotNull())
    return (r.select("sales_rep", "tier1_rate", "tier2_rate", F.explode(arr).alias("f"))
            .select("sales_rep", "tier1_rate", "tier2_rate", "f.issue", "f.severity"))


def trim_text_columns(df: DataFrame) -> DataFrame:
    """Every string column trimmed of white space (no-break spaces included)."""
    return df.select(*[trim_ws(f.name).alias(f.name) if f.dataType.simpleString() == "string"
                       else F.col(f.name) for f in df.schema.fields])
