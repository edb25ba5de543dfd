"""Performance dashboard, yearly plan matrix and the dashboard's choice lists.

Sales and revenue follow the **revenue** month of each line, payouts the
**commission** month, and objectives their plan month.  Each side is first
aggregated to one row per month.  For one scope, all sides are then joined onto a
twelve-month spine; for all scopes at once, they are summed into one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.formatting import attainment
from tierline.functions.text import line_key
from tierline.operators import tiers
from tierline.operators.pricing import price_lines
from tierline.operators.reshape import MONTH_COLS, pivot_months, sum_months, transpose_metrics
from tierline.plans.sqltext import PAYOUT_CTE, PRICED_CTE, THRESHOLD_CTE, key_sql
from tierline.sources.sinks import replace_partition
from tierline.sources.tables import Tables

SUM = "decimal(25,2)"
ALL = "All"
DASHBOARD_YEAR = 2024
METRICS = [
    ("Sales Actual", "sales"),
    ("Sales Objective", "objective"),
    ("% to Objective", "attainment"),
    ("Revenue Actual", "revenue"),
    ("Commission Payout", "payout"),
    ("Margin", "margin"),
]


def _sum0(c) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(SUM)


def _scope(df: DataFrame, rep: str, line: str, line_col: str = "product_line",
           keyed: bool = False) -> DataFrame:
    """Rep compared exactly, line compared trimmed and lower-cased; 'All' drops the filter."""
    if rep != ALL:
        df = df.filter(F.col("sales_rep") == F.lit(rep))
    if line != ALL:
        key = line.strip().lower()
        target = F.col(line_col) if keyed else line_key(line_col)
        df = df.filter(target == F.lit(key))
    return df


def _month_spine(spark: SparkSession) -> DataFrame:
    return spark.range(1, 13).select(F.col("id").cast("int").alias("month"))


def _finish(df: DataFrame) -> DataFrame:
    """Zero-filled sides plus attainment and margin."""
    z = {c: F.coalesce(F.col(c), F.lit(0)).cast(SUM) for c in ("sales", "objective", "revenue",
                                                              "payout")}
    df = df.withColumns(z)
    return df.withColumns({
        "attainment": attainment("sales", "objective"),
        "margin": (F.col("revenue") - F.col("payout")).cast(SUM),
    })


def monthly_performance_frame(facts: DataFrame, rates: DataFrame, thresholds: DataFrame,
                              objectives: DataFrame, year: int, rep: str = ALL,
                              line: str = ALL) -> DataFrame:
    """Twelve months of sales, objective, attainment, revenue, payout and margin for one scope."""
    spark = facts.sparkSession
    lines = _scope(facts, rep, line)
    first, last = dt.date(year, 1, 1), dt.date(year, 12, 31)
    sales = (lines.filter(F.col("revenue_date").between(F.lit(first), F.lit(last)))
             .groupBy(F.month("revenue_date").alias("month"))
             .agg(_sum0("sales_actual").alias("sales"), _sum0("rev_actual").alias("revenue")))
    obj = (_scope(objectives, rep, line).filter(F.col("year") == year)
           .groupBy(F.col("month")).agg(_sum0("objective").alias("objective")))
    pay = tiers.tiered_payout(facts.filter(F.col("commission_year") == year), rates, thresholds)
    pay = (_scope(pay, rep, line, keyed=True)
           .groupBy(F.col(tiers.MONTH).alias("month")).agg(_sum0("payout").alias("payout")))
    df = (_month_spine(spark).join(sales, "month", "left").join(obj, "month", "left")
          .join(pay, "month", "left"))
    return _finish(df).select("month", "sales", "objective", "attainment", "revenue", "payout",
                              "margin").orderBy("month")


def _dashboard_inputs(spark: SparkSession, base: str):
    t = Tables(spark, base)
    return t.facts(), t.rates, t.thresholds, t.objectives


def monthly_performance(spark: SparkSession, base: str, year: int = DASHBOARD_YEAR,
                        rep: str = ALL, line: str = ALL) -> DataFrame:
    """Monthly dashboard for a year and scope (rep and line, each possibly 'All')."""
    return monthly_performance_frame(*_dashboard_inputs(spark, base), year, rep, line)


def _scope_sql(rep: str = ALL, line: str = ALL, line_expr: str | None = None) -> str:
    parts = ["TRUE"]
    if rep != ALL:
        parts.append(f"sales_rep = '{rep}'")
    if line != ALL:
        parts.append(f"{line_expr or key_sql('product_line')} = '{line.strip().lower()}'")
    return " AND ".join(parts)


def monthly_performance_sql(year: int = DASHBOARD_YEAR, rep: str = ALL, line: str = ALL) -> str:
    """Reference SQL of the dashboard for one scope."""
    return f"""
WITH {PRICED_CTE}, {THRESHOLD_CTE}, {PAYOUT_CTE},
months AS (SELECT CAST(range AS INTEGER) AS month FROM range(1, 13)),
s AS (
  SELECT month(revenue_date) AS month, coalesce(sum(sales_actual), 0) AS sales,
         coalesce(sum(rev_actual), 0) AS revenue
  FROM fact_lines WHERE year(revenue_date) = {year} AND {_scope_sql(rep, line)} GROUP BY 1
),
o AS (
  SELECT month, coalesce(sum(objective), 0) AS objective FROM objectives
  WHERE year = {year} AND {_scope_sql(rep, line)} GROUP BY 1
),
p AS (
  SELECT commission_month AS month, coalesce(sum(pay), 0) AS payout FROM payout
  WHERE commission_year = {year} AND {_scope_sql(rep, line, 'line')} GROUP BY 1
),
j AS (
  SELECT months.month,
         CAST(coalesce(s.sales, 0) AS DECIMAL(25,2)) AS sales,
         CAST(coalesce(o.objective, 0) AS DECIMAL(25,2)) AS objective,
         CAST(coalesce(s.revenue, 0) AS DECIMAL(25,2)) AS revenue,
         CAST(coalesce(p.payout, 0) AS DECIMAL(25,2)) AS payout
  FROM months LEFT JOIN s USING (month) LEFT JOIN o USING (month) LEFT JOIN p USING (month)
)
SELECT month, sales, objective,
       CAST(CASE WHEN objective > 0 THEN round(sales * 100 / objective, 2) ELSE 0 END
            AS DECIMAL(25,2)) AS attainment,
       revenue, payout, CAST(revenue - payout AS DECIMAL(25,2)) AS margin
FROM j
"""


MONTHLY_PERFORMANCE_SQL = monthly_performance_sql()


def sales_vs_objective_chart(spark: SparkSession, base: str, year: int = DASHBOARD_YEAR,
                             rep: str = ALL, line: str = ALL) -> DataFrame:
    """Chart data: twelve (sales, objective) pairs with negative sales shown as 0."""
    m = monthly_performance(spark, base, year, rep, line)
    return m.select("month", F.greatest("sales", F.lit(0)).cast(SUM).alias("sales"), "objective")


SALES_VS_OBJECTIVE_CHART_SQL = f"""
WITH m AS ({MONTHLY_PERFORMANCE_SQL})
SELECT month, CAST(greatest(sales, 0) AS DECIMAL(25,2)) AS sales, objective FROM m
"""


def performance_year_totals(spark: SparkSession, base: str, year: int = DASHBOARD_YEAR,
                            rep: str = ALL, line: str = ALL) -> DataFrame:
    """Whole-year sales, revenue, payout and margin of the dashboard (payout counted once)."""
    m = monthly_performance(spark, base, year, rep, line)
    return m.agg(*[_sum0(c).alias(c) for c in ("sales", "revenue", "payout", "margin")])


PERFORMANCE_YEAR_TOTALS_SQL = f"""
WITH m AS ({MONTHLY_PERFORMANCE_SQL})
SELECT CAST(coalesce(sum(sales), 0) AS DECIMAL(25,2)) AS sales,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(25,2)) AS revenue,
       CAST(coalesce(sum(payout), 0) AS DECIMAL(25,2)) AS payout,
       CAST(coalesce(sum(margin), 0) AS DECIMAL(25,2)) AS margin
FROM m
"""


def performance_metrics_table(spark: SparkSession, base: str, year: int = DASHBOARD_YEAR,
                              rep: str = ALL, line: str = ALL) -> DataFrame:
    """Six metrics as rows in fixed order, months as columns."""
    m = monthly_performance(spark, base, year, rep, line)
    return transpose_metrics(m, METRICS).orderBy("position")


PERFORMANCE_METRICS_TABLE_SQL = f"""
WITH m AS ({MONTHLY_PERFORMANCE_SQL}),
long AS (
  {" UNION ALL ".join(f"SELECT {i + 1} AS position, '{label}' AS metric, month, {col} AS v FROM m"
                      for i, (label, col) in enumerate(METRICS))}
)
SELECT CAST(position AS INTEGER) AS position, metric,
{",".join(f" CAST(max(CASE WHEN month = {k} THEN v END) AS DECIMAL(25,2)) AS m{k:02d}"
          for k in range(1, 13))}
FROM long GROUP BY position, metric
"""


def performance_all_scopes(spark: SparkSession, base: str) -> DataFrame:
    """The monthly dashboard for every (rep, line key, year) at once, twelve rows each.

    A year belongs to a rep and line when it is a revenue year or commission
    year of its lines or a year of its objectives.  Lines without a rep
    appear nowhere.
    """
    facts, rates, thresholds, objectives = _dashboard_inputs(spark, base)
    keys = ["sales_rep", "product_line", "year", "month"]
    # Each line counts in its revenue month and in its commission month, so one grouping serves both.
    priced = price_lines(tiers.grouped_lines(facts), rates)

    def axis(year: Column, month: Column, paid: bool) -> Column:
        return F.struct(year.alias("commission_year"), month.alias(tiers.MONTH), F.lit(paid).alias("paid"))
    lines = priced.withColumn("_axis", F.explode(F.array(
        axis(F.year("revenue_date"), F.month("revenue_date"), False),
        axis(F.col("commission_year"), F.col(tiers.MONTH), True)))).select(
            "sales_rep", "product_line", "_axis.*", "sales_actual", "rev_actual", "tier1_amount", "tier2_diff")

    def total(c: str, paid: bool) -> Column:
        return F.sum(F.when(F.col("paid") == paid, F.coalesce(c, F.lit(0)))).cast(SUM)
    months = lines.where("commission_year is not null").groupBy(*tiers.GROUP, tiers.MONTH).agg(
        total("sales_actual", True).alias("sales"), total("tier1_amount", True).alias("tier1_amount"),
        total("tier2_diff", True).alias("tier2_diff"), F.count_if("paid").alias("lines"),
        total("sales_actual", False).alias("sold"), total("rev_actual", False).alias("revenue"))
    measures = ["sales", "revenue", "payout", "objective"]
    none = F.lit(None).cast(SUM)
    done = tiers.monthly_payouts(months, thresholds).select(
        "sales_rep", "product_line", F.col("commission_year").alias("year"), F.col(tiers.MONTH).alias("month"),
        F.col("sold").alias("sales"), "revenue", "payout", none.alias("objective"))
    planned = objectives.where("sales_rep is not null and year is not null").select(
        "sales_rep", line_key("product_line").alias("product_line"), "year", "month",
        *[none.alias(c) for c in measures[:3]], F.col("objective").cast(SUM).alias("objective"))
    # Every month of a year gets a row, with the sums of what falls into it.
    spread = done.unionByName(planned).withColumn("_month", F.explode(F.sequence(F.lit(1), F.lit(12))))
    df = spread.groupBy(*keys[:3], F.col("_month").alias("month")).agg(
        *[F.sum(F.when(F.col("month") == F.col("_month"), F.col(c))).alias(c) for c in measures])
    return _finish(df).select(*keys, "sales", "objective", "attainment", "revenue", "payout",
                              "margin")


PERFORMANCE_ALL_SCOPES_SQL = f"""
WITH {PRICED_CTE}, {THRESHOLD_CTE}, {PAYOUT_CTE},
s AS (
  SELECT sales_rep, {key_sql('product_line')} AS product_line, year(revenue_date) AS year,
         month(revenue_date) AS month, coalesce(sum(sales_actual), 0) AS sales,
         coalesce(sum(rev_actual), 0) AS revenue
  FROM fact_lines WHERE sales_rep IS NOT NULL AND revenue_date IS NOT NULL GROUP BY ALL
),
o AS (
  SELECT sales_rep, {key_sql('product_line')} AS product_line, year, month,
         coalesce(sum(objective), 0) AS objective
  FROM objectives GROUP BY ALL
),
p AS (
  SELECT sales_rep, line AS product_line, commission_year AS year, commission_month AS month,
         coalesce(sum(pay), 0) AS payout
  FROM payout GROUP BY ALL
),
triples AS (
  SELECT sales_rep, product_line, year FROM s UNION
  SELECT sales_rep, product_line, year FROM o UNION
  SELECT sales_rep, product_line, year FROM p
),
spine AS (
  SELECT t.*, CAST(m.range AS INTEGER) AS month FROM triples t, range(1, 13) m
),
j AS (
  SELECT spine.sales_rep, spine.product_line, CAST(spine.year AS INTEGER) AS year, spine.month,
         CAST(coalesce(s.sales, 0) AS DECIMAL(25,2)) AS sales,
         CAST(coalesce(o.objective, 0) AS DECIMAL(25,2)) AS objective,
         CAST(coalesce(s.revenue, 0) AS DECIMAL(25,2)) AS revenue,
         CAST(coalesce(p.payout, 0) AS DECIMAL(25,2)) AS payout
  FROM spine
  LEFT JOIN s USING (sales_rep, product_line, year, month)
  LEFT JOIN o USING (sales_rep, product_line, year, month)
  LEFT JOIN p USING (sales_rep, product_line, year, month)
)
SELECT sales_rep, product_line, year, month, sales, objective,
       CAST(CASE WHEN objective > 0 THEN round(sales * 100 / objective, 2) ELSE 0 END
            AS DECIMAL(25,2)) AS attainment,
       revenue, payout, CAST(revenue - payout AS DECIMAL(25,2)) AS margin
FROM j
"""


# ---------------------------------------------------------------- yearly plan

def objective_matrix_frame(objectives: DataFrame, thresholds: DataFrame, year: int) -> DataFrame:
    """Line by rep plan rows with threshold, twelve objectives and annual total, plus line sub-totals.

    Exact repeated objectives rows count once.  A month with no objective is
    null in a detail row and 0 in a sub-total.
    """
    obj = objectives.filter(F.col("year") == year).dropDuplicates()
    detail = pivot_months(obj, ["product_line", "sales_rep"], "month", "objective",
                          fill_zero=False, total="annual")
    thr = (thresholds.filter(F.col("year") == year).groupBy("product_line", "sales_rep")
           .agg(F.when(F.count(F.lit(1)) == 1, F.min("threshold")).alias("threshold")))
    detail = (detail.join(thr, ["product_line", "sales_rep"], "left")
              .withColumn("is_subtotal", F.lit(False)))
    sub = (sum_months(detail, ["product_line"], ["annual"])
           .withColumn("sales_rep", F.lit(None).cast("string"))
           .withColumn("threshold", F.lit(None).cast("decimal(15,2)"))
           .withColumn("is_subtotal", F.lit(True)))
    cols = ["product_line", "sales_rep", "is_subtotal", F.col("threshold").cast("decimal(15,2)"),
            *MONTH_COLS, "annual"]
    return (detail.select(*cols).unionByName(sub.select(*cols))
            .orderBy("product_line", "is_subtotal", "sales_rep"))


def objective_matrix(spark: SparkSession, base: str, year: int = DASHBOARD_YEAR) -> DataFrame:
    """The yearly plan matrix with a sub-total per product line."""
    t = Tables(spark, base)
    return objective_matrix_frame(t.objectives, t.thresholds, year)


OBJECTIVE_MATRIX_SQL = f"""
WITH o AS (SELECT DISTINCT * FROM objectives WHERE year = {DASHBOARD_YEAR}),
th AS (
  SELECT product_line, sales_rep, CASE WHEN count(*) = 1 THEN min(threshold) END AS threshold
  FROM thresholds WHERE year = {DASHBOARD_YEAR} GROUP BY ALL
),
d AS (
  SELECT o.product_line, o.sales_rep, false AS is_subtotal,
         CAST(min(th.threshold) AS DECIMAL(15,2)) AS threshold,
{",".join(f" CAST(sum(CASE WHEN month = {k} THEN objective END) AS DECIMAL(25,2)) AS m{k:02d}"
          for k in range(1, 13))}
  FROM o LEFT JOIN th ON o.product_line = th.product_line AND o.sales_rep = th.sales_rep
  GROUP BY o.product_line, o.sales_rep
),
d2 AS (
  SELECT *, CAST({" + ".join(f"coalesce(m{k:02d}, 0)" for k in range(1, 13))} AS DECIMAL(25,2))
         AS annual FROM d
)
SELECT * FROM d2
UNION ALL
SELECT product_line, NULL, true, NULL,
{",".join(f" CAST(coalesce(sum(m{k:02d}), 0) AS DECIMAL(25,2))" for k in range(1, 13))},
       CAST(coalesce(sum(annual), 0) AS DECIMAL(25,2))
FROM d2 GROUP BY product_line
"""


def plan_rows(matrix: DataFrame, year: int) -> DataFrame:
    """Detail cells of a plan matrix as long objectives rows; nulls skipped, repeats removed."""
    detail = matrix.filter(~F.col("is_subtotal"))
    long = detail.unpivot(["product_line", "sales_rep"], MONTH_COLS, "month_col", "objective")
    return (long.filter(F.col("objective").isNotNull())
            .select("product_line", "sales_rep", F.lit(year).cast("int").alias("year"),
                    F.substring("month_col", 2, 2).cast("int").alias("month"),
                    F.col("objective").cast(SUM).alias("objective"))
            .distinct())


def plan_thresholds(matrix: DataFrame, year: int) -> DataFrame:
    """The plan's threshold column as thresholds rows of that year."""
    return (matrix.filter(~F.col("is_subtotal") & F.col("threshold").isNotNull())
            .select("product_line", "sales_rep", F.lit(year).cast("int").alias("year"),
                    F.col("threshold").cast("decimal(15,2)")))


def save_plan_year(spark: SparkSession, base: str, year: int = DASHBOARD_YEAR,
                   objectives_out: str | None = None,
                   thresholds_out: str | None = None) -> DataFrame:
    """The whole objectives table after saving the (unedited) plan of one year.

    Other years are kept as they are, repeats included.  With output paths,
    only year ``year`` is replaced there (tables partitioned by year), for
    objectives and thresholds alike; an empty plan leaves an empty year.
    """
    t = Tables(spark, base)
    matrix = objective_matrix_frame(t.objectives, t.thresholds, year)
    new_rows = plan_rows(matrix, year)
    if objectives_out:
        stored = new_rows.withColumn("objective", F.col("objective").cast("decimal(15,2)"))
        replace_partition(stored, objectives_out, "year", year)
    if thresholds_out:
        replace_partition(plan_thresholds(matrix, year), thresholds_out, "year", year)
    others = (t.objectives.filter(~F.col("year").eqNullSafe(year))
              .select("product_line", "sales_rep", "year", "month",
                      F.col("objective").cast(SUM).alias("objective")))
    return new_rows.unionByName(others)


SAVE_PLAN_YEAR_SQL = f"""
WITH m AS ({OBJECTIVE_MATRIX_SQL}),
cells AS (
  {" UNION ALL ".join(f"SELECT product_line, sales_rep, {k} AS month, m{k:02d} AS objective "
                      f"FROM m WHERE NOT is_subtotal" for k in range(1, 13))}
),
new_rows AS (
  SELECT DISTINCT product_line, sales_rep, CAST({DASHBOARD_YEAR} AS INTEGER) AS year,
         CAST(month AS INTEGER) AS month, CAST(objective AS DECIMAL(25,2)) AS objective
  FROM cells WHERE objective IS NOT NULL
)
SELECT * FROM new_rows
UNION ALL
SELECT product_line, sales_rep, year, month, CAST(objective AS DECIMAL(25,2))
FROM objectives WHERE year IS DISTINCT FROM {DASHBOARD_YEAR}
"""


# ---------------------------------------------------------------- choice lists

def filter_choice_lists(spark: SparkSession, base: str, year: int = DASHBOARD_YEAR,
                        rep: str | None = None) -> DataFrame:
    """Years (descending), reps of the year, and line keys of the rep and year (ascending).

    Without ``rep`` the first rep of the year is used.  Each list holds
    distinct values only, so numbering them is cheap.
    """
    facts = Tables(spark, base).facts()
    in_year = facts.filter(F.col("commission_year") == year)
    if rep is None:
        rep = in_year.filter(F.col("sales_rep").isNotNull()).agg(F.min("sales_rep")).first()[0]
    years = facts.select(F.lit("year").alias("list_name"),
                         F.col("commission_year").alias("sort_int"),
                         F.col("commission_year").cast("string").alias("value")).distinct()
    reps = (in_year.filter(F.col("sales_rep").isNotNull())
            .select(F.lit("sales_rep").alias("list_name"), F.lit(None).cast("int").alias("sort_int"),
                    F.col("sales_rep").alias("value")).distinct())
    lines = (in_year.filter(F.col("sales_rep") == F.lit(rep))
             .select(F.lit("product_line").alias("list_name"),
                     F.lit(None).cast("int").alias("sort_int"),
                     line_key("product_line").alias("value")).distinct())
    allv = years.unionByName(reps).unionByName(lines)
    w = tiers.Window.partitionBy("list_name").orderBy(F.col("sort_int").desc(), F.col("value"))
    return allv.select("list_name", "value", F.row_number().over(w).cast("int").alias("position"))


FILTER_CHOICE_LISTS_SQL = f"""
WITH y AS (SELECT DISTINCT commission_year FROM fact_lines),
r AS (SELECT DISTINCT sales_rep FROM fact_lines
      WHERE commission_year = {DASHBOARD_YEAR} AND sales_rep IS NOT NULL),
rep AS (SELECT min(sales_rep) AS rep FROM r),
l AS (SELECT DISTINCT {key_sql('product_line')} AS v FROM fact_lines, rep
      WHERE commission_year = {DASHBOARD_YEAR} AND sales_rep = rep.rep)
SELECT 'year' AS list_name, CAST(commission_year AS VARCHAR) AS value,
       CAST(row_number() OVER (ORDER BY commission_year DESC) AS INTEGER) AS position FROM y
UNION ALL
SELECT 'sales_rep', sales_rep, CAST(row_number() OVER (ORDER BY sales_rep) AS INTEGER) FROM r
UNION ALL
SELECT 'product_line', v, CAST(row_number() OVER (ORDER BY v) AS INTEGER) FROM l
"""
