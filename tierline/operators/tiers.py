"""Monthly commission bases, thresholds and the tiered payout rule.

A *group* is a rep, a product line (trimmed and lower-cased, so spellings that
differ only in case or edge spaces pool together) and a commission year,
across all sources.  Lines without a rep belong to no group.

The payout rule, per group and commission month with lines:

* before the crossing month ``k`` (or when the threshold is never reached):
  tier 1 only;
* in month ``k``: tier 1 plus the tier-2 differences of every month so far,
  the retroactive catch-up;
* after ``k``: tier 1 plus that month's tier-2 difference.

``k`` is the first month whose year-to-date sales reach the threshold
(equality counts).  The crossing is permanent even if returns later pull the
running total below the threshold.

Lines are aggregated to one row per group and month first (partial
aggregation happens map-side), so the windows only ever see at most twelve
rows per group however large the fact table is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierline.functions.dates import period_label
from tierline.functions.text import line_key
from tierline.operators.joins import sized_broadcast
from tierline.operators.pricing import price_lines

SUM = "decimal(25,2)"
GROUP = ["sales_rep", "product_line", "commission_year"]
MONTH = "commission_month"


def _sum0(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(SUM)


def grouped_lines(lines: DataFrame) -> DataFrame:
    """Lines that belong to a group, with ``product_line`` replaced by its line key."""
    return (lines.filter(F.col("sales_rep").isNotNull())
            .withColumn("product_line", line_key("product_line")))


def monthly_sales(lines: DataFrame, group: list[str] = GROUP) -> DataFrame:
    """Per group and commission month with lines: ``sales`` (nulls as 0) and ``lines``."""
    return (grouped_lines(lines).groupBy(*group, MONTH)
            .agg(_sum0("sales_actual").alias("sales"), F.count(F.lit(1)).alias("lines")))


def monthly_commission_base(lines: DataFrame, rates: DataFrame,
                            group: list[str] = GROUP) -> DataFrame:
    """Per group and commission month: summed sales, tier-1 amounts, tier-2 differences, line count."""
    priced = price_lines(grouped_lines(lines), rates)
    return (priced.groupBy(*group, MONTH)
            .agg(_sum0("sales_actual").alias("sales_actual"),
                 _sum0("tier1_amount").alias("tier1_amount"),
                 _sum0("tier2_diff").alias("tier2_diff"),
                 F.count(F.lit(1)).alias("lines")))


def threshold_lookup(thresholds: DataFrame) -> DataFrame:
    """One row per (rep, line key, year): the threshold, or null when absent, null or given twice."""
    t = thresholds.withColumn("product_line", line_key("product_line"))
    g = (t.groupBy("sales_rep", "product_line", F.col("year").alias("commission_year"))
         .agg(F.count(F.lit(1)).alias("_n"), F.min("threshold").alias("_t")))
    return g.select("sales_rep", "product_line", "commission_year",
                    F.when(F.col("_n") == 1, F.col("_t")).cast("decimal(15,2)").alias("threshold"))


def with_crossing(monthly: DataFrame, thresholds: DataFrame, group: list[str] = GROUP,
                  sales: str = "sales") -> DataFrame:
    """Adds ``threshold``, ``ytd_sales`` and ``cross_month`` (k, null when never reached).

    ``monthly`` has one row per group and commission month.  The threshold is
    keyed by rep, line and year whatever extra keys (such as the source) the
    group carries.
    """
    thr = sized_broadcast(threshold_lookup(thresholds), bound=thresholds)
    df = monthly.join(thr, on=["sales_rep", "product_line", "commission_year"], how="left")
    run = Window.partitionBy(*group).orderBy(MONTH).rowsBetween(Window.unboundedPreceding,
                                                                Window.currentRow)
    whole = Window.partitionBy(*group)
    df = df.withColumn("ytd_sales", F.sum(sales).over(run).cast(SUM))
    reached = F.col("threshold").isNotNull() & (F.col("ytd_sales") >= F.col("threshold"))
    return df.withColumn("cross_month", F.min(F.when(reached, F.col(MONTH))).over(whole))


def with_tier2_period(lines: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Lines with ``tier2_period``: their group's crossing month 'YYYY-MM' from that month on, else null."""
    k = sized_broadcast(crossing_months(lines, thresholds).filter(F.col("cross_month").isNotNull()).select(
        F.col("sales_rep").alias("_rep"), F.col("product_line").alias("_line"), F.col("commission_year").alias("_year"),
        "cross_month"))
    joined = lines.join(k, (F.col("sales_rep") == F.col("_rep")) & (line_key("product_line") == F.col("_line"))
                        & (F.col("commission_year") == F.col("_year")), "left")
    stamp = F.when(F.col(MONTH) >= F.col("cross_month"), period_label("commission_year", "cross_month"))
    return joined.select(*lines.columns, stamp.alias("tier2_period"))


def itemise_payouts(lines: DataFrame, rates: DataFrame, thresholds: DataFrame) -> DataFrame:
    """What each line earned, in which month: up to two rows, ``part`` 'tier 1' and 'tier 2' or 'catch-up'.

    A tier-2 difference from before the crossing month is paid in that month, as a
    catch-up.  Per group and ``paid_month`` the amounts add up to the tiered payout.
    """
    k = sized_broadcast(crossing_months(lines, thresholds).select(*GROUP, "cross_month").where("cross_month is not null"))
    priced = price_lines(grouped_lines(lines), rates).join(k, GROUP, "left")
    month, cross = F.col(MONTH), F.col("cross_month")

    def item(part, amount: str, paid) -> Column:
        return F.struct(part.alias("part"), F.col(amount).alias("amount"), paid.alias("paid_month"))
    items = F.array_compact(F.array(
        F.when(F.col("tier1_amount").isNotNull(), item(F.lit("tier 1"), "tier1_amount", month)),
        F.when(cross.isNotNull() & F.col("tier2_diff").isNotNull(),
               item(F.when(month >= cross, "tier 2").otherwise("catch-up"), "tier2_diff", F.greatest(month, cross)))))
    return priced.withColumn("_item", F.explode(items)).select(
        *GROUP, "_item.paid_month", "_item.part", "_item.amount", MONTH, *[c for c in lines.columns if c not in [*GROUP, MONTH]])


def tiered_payout(lines: DataFrame, rates: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Monthly payout per group with the retroactive tier-2 catch-up.

    Columns: group keys, ``commission_month``, ``sales``, ``ytd_sales``,
    ``threshold``, ``crossed``, ``payout`` plus the month's ``tier1_amount``,
    ``tier2_diff`` and ``cross_month`` for callers that need them.
    """
    return monthly_payouts(monthly_commission_base(lines, rates).withColumnRenamed("sales_actual", "sales"), thresholds)


def monthly_payouts(base: DataFrame, thresholds: DataFrame) -> DataFrame:
    """The payout rule on rows of one group and month, with ``sales``, ``tier1_amount``, ``tier2_diff`` and ``lines``.

    A month without lines has nulls there and gets no payout; further columns are kept.
    """
    df = with_crossing(base, thresholds)
    run = Window.partitionBy(*GROUP).orderBy(MONTH).rowsBetween(Window.unboundedPreceding,
                                                                Window.currentRow)
    k, m = F.col("cross_month"), F.col(MONTH)
    t, d = F.col("tier1_amount"), F.col("tier2_diff")
    run_d = F.sum(d).over(run)
    payout = (F.when(k.isNull() | (m < k), t)
              .when(m == k, t + run_d)
              .otherwise(t + d))
    return df.select(*GROUP, MONTH, "sales", "ytd_sales", "threshold",
                     F.coalesce(m >= k, F.lit(False)).alias("crossed"),
                     payout.cast(SUM).alias("payout"),
                     "tier1_amount", "tier2_diff", "cross_month", "lines",
                     *[c for c in base.columns if c not in [*GROUP, MONTH, "sales", "tier1_amount", "tier2_diff", "lines"]])


def crossing_months(lines: DataFrame, thresholds: DataFrame,
                    group: list[str] = GROUP) -> DataFrame:
    """One row per group with ``threshold`` and ``cross_month`` (null when not reached)."""
    df = with_crossing(monthly_sales(lines, group), thresholds, group)
    return (df.groupBy(*group)
            .agg(F.min("cross_month").alias("cross_month"), F.min("threshold").alias("threshold")))
