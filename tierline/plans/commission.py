"""Commission jobs: pricing, monthly bases, tiered payouts, tier-2 stamps and reports.

Each job reads the stored tables under ``base`` and returns a lazy DataFrame.
Parameters such as the report year have defaults so that every job can run
unattended; the reference SQL beside each job states the same rule for DuckDB.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.dates import period_label
from tierline.functions.text import line_key
from tierline.operators import pricing, replay, tiers
from tierline.operators.joins import sized_broadcast
from tierline.operators.reshape import MONTH_COLS, pivot_months, sum_months
from tierline.plans.sqltext import PAYOUT_CTE, PRICED_CTE, THRESHOLD_CTE, key_sql
from tierline.sources.tables import FACT_COLUMNS, Tables

log = logging.getLogger(__name__)

REPORT_YEAR = 2024
SUM = "decimal(25,2)"


# ---------------------------------------------------------------- pricing

def price_fact_lines(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Every stored fact line priced at its rep's two rates (null amounts when unpriceable).

    With ``out`` the priced table is written there, partitioned by source and
    commission year.  Rates above 1 are used as stored and logged as a warning.
    """
    t = Tables(spark, base)
    rates = t.rates
    high = pricing.rates_above_one(rates).select("sales_rep").distinct().collect()
    if high:
        log.warning("rates above 1 (percent entered as fraction?): %s",
                    ", ".join(sorted(r.sales_rep for r in high)))
    priced = pricing.price_lines(t.facts(), rates)
    if out:
        (priced.write.mode("overwrite").partitionBy("data_source", "commission_year")
         .parquet(out))
    return priced


PRICE_FACT_LINES_SQL = f"""
WITH {PRICED_CTE}
SELECT * FROM priced
"""


def monthly_commission_base(spark: SparkSession, base: str) -> DataFrame:
    """Sales, tier-1 and tier-2 sums per rep, line key and commission month."""
    t = Tables(spark, base)
    return tiers.monthly_commission_base(t.facts(), t.rates)


MONTHLY_COMMISSION_BASE_SQL = f"""
WITH {PRICED_CTE}
SELECT sales_rep, {key_sql('product_line')} AS product_line, commission_year, commission_month,
       CAST(coalesce(sum(sales_actual), 0) AS DECIMAL(25,2)) AS sales_actual,
       CAST(coalesce(sum(tier1_amount), 0) AS DECIMAL(25,2)) AS tier1_amount,
       CAST(coalesce(sum(tier2_diff), 0) AS DECIMAL(25,2)) AS tier2_diff,
       count(*) AS lines
FROM priced WHERE sales_rep IS NOT NULL GROUP BY ALL
"""


def unpriced_lines(spark: SparkSession, base: str) -> DataFrame:
    """Fact lines that get no commission amounts, counted by source and reason."""
    t = Tables(spark, base)
    r = pricing.unpriced_reason(t.facts(), t.rates).filter(F.col("reason").isNotNull())
    return (r.groupBy("data_source", "reason")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.coalesce(F.sum("sales_actual"), F.lit(0)).cast(SUM).alias("sales")))


UNPRICED_LINES_SQL = """
WITH rl AS (
  SELECT sales_rep, count(*) AS n, min(tier1_rate) AS t1, min(tier2_rate) AS t2
  FROM rates GROUP BY sales_rep
),
r AS (
  SELECT f.data_source, f.sales_actual,
         CASE WHEN f.sales_rep IS NULL THEN 'no rep'
              WHEN rl.n IS NULL THEN 'no rate row'
              WHEN rl.n > 1 THEN 'several rate rows'
              WHEN f.rev_actual IS NULL THEN 'no revenue'
              WHEN rl.t1 IS NULL OR rl.t2 IS NULL THEN 'no rate' END AS reason
  FROM fact_lines f LEFT JOIN rl ON f.sales_rep = rl.sales_rep
)
SELECT data_source, reason, count(*) AS lines,
       CAST(coalesce(sum(sales_actual), 0) AS DECIMAL(25,2)) AS sales
FROM r WHERE reason IS NOT NULL GROUP BY ALL
"""


# ---------------------------------------------------------------- running sales and payout

def running_sales(spark: SparkSession, base: str) -> DataFrame:
    """Year-to-date sales per rep and line key by commission month."""
    t = Tables(spark, base)
    m = tiers.monthly_sales(t.facts())
    w = (tiers.Window.partitionBy(*tiers.GROUP).orderBy(tiers.MONTH)
         .rowsBetween(tiers.Window.unboundedPreceding, tiers.Window.currentRow))
    return m.select(*tiers.GROUP, tiers.MONTH, F.col("sales").alias("month_sales"),
                    F.sum("sales").over(w).cast(SUM).alias("ytd_sales"))


RUNNING_SALES_SQL = f"""
WITH m AS (
  SELECT sales_rep, {key_sql('product_line')} AS product_line, commission_year, commission_month,
         CAST(coalesce(sum(sales_actual), 0) AS DECIMAL(25,2)) AS month_sales
  FROM fact_lines WHERE sales_rep IS NOT NULL GROUP BY ALL
)
SELECT *, CAST(sum(month_sales) OVER (PARTITION BY sales_rep, product_line, commission_year
              ORDER BY commission_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS DECIMAL(25,2)) AS ytd_sales
FROM m
"""


def _payouts(spark: SparkSession, base: str, year: int | None = None) -> DataFrame:
    t = Tables(spark, base)
    facts = t.facts()
    if year is not None:
        facts = facts.filter(F.col("commission_year") == year)
    return tiers.tiered_payout(facts, t.rates, t.thresholds)


def tiered_payout(spark: SparkSession, base: str) -> DataFrame:
    """Monthly tiered payout per rep, line key and commission year."""
    p = _payouts(spark, base)
    return p.select(*tiers.GROUP, tiers.MONTH, "sales", "ytd_sales", "threshold", "crossed",
                    "payout")


TIERED_PAYOUT_SQL = f"""
WITH {PRICED_CTE}, {THRESHOLD_CTE}, {PAYOUT_CTE}
SELECT sales_rep, line AS product_line, commission_year, commission_month,
       s AS sales, CAST(ytd AS DECIMAL(25,2)) AS ytd_sales, threshold,
       coalesce(commission_month >= k, false) AS crossed, pay AS payout
FROM payout
"""


def rep_annual_payout(spark: SparkSession, base: str) -> DataFrame:
    """Yearly statement per rep: sales, tier sums, payout and number of lines crossed."""
    p = _payouts(spark, base)
    per_group = (p.groupBy(*tiers.GROUP)
                 .agg(F.sum("sales").alias("sales"), F.sum("tier1_amount").alias("t"),
                      F.sum("tier2_diff").alias("d"), F.sum("payout").alias("payout"),
                      F.max(F.col("cross_month").isNotNull().cast("int")).alias("crossed")))
    return (per_group.groupBy("sales_rep", "commission_year")
            .agg(F.sum("sales").cast(SUM).alias("sales"),
                 F.sum("t").cast(SUM).alias("tier1_amount"),
                 F.sum("d").cast(SUM).alias("tier2_diff"),
                 F.sum("payout").cast(SUM).alias("payout"),
                 F.sum("crossed").cast("bigint").alias("lines_crossed")))


REP_ANNUAL_PAYOUT_SQL = f"""
WITH {PRICED_CTE}, {THRESHOLD_CTE}, {PAYOUT_CTE},
g AS (
  SELECT sales_rep, line, commission_year, sum(s) AS s, sum(t) AS t, sum(d) AS d,
         sum(pay) AS pay, max(CASE WHEN k IS NOT NULL THEN 1 ELSE 0 END) AS crossed
  FROM payout GROUP BY ALL
)
SELECT sales_rep, commission_year,
       CAST(sum(s) AS DECIMAL(25,2)) AS sales, CAST(sum(t) AS DECIMAL(25,2)) AS tier1_amount,
       CAST(sum(d) AS DECIMAL(25,2)) AS tier2_diff, CAST(sum(pay) AS DECIMAL(25,2)) AS payout,
       CAST(sum(crossed) AS BIGINT) AS lines_crossed
FROM g GROUP BY ALL
"""


def ytd_payout_by_stamp(spark: SparkSession, base: str) -> DataFrame:
    """Legacy yearly payout: tier 1 plus the tier-2 difference of the crossing month only."""
    p = _payouts(spark, base)
    in_k = F.when(F.col(tiers.MONTH) == F.col("cross_month"), F.col("tier2_diff")).otherwise(0)
    return (p.groupBy(*tiers.GROUP)
            .agg((F.sum("tier1_amount") + F.sum(in_k)).cast(SUM).alias("payout")))


YTD_PAYOUT_BY_STAMP_SQL = f"""
WITH {PRICED_CTE}, {THRESHOLD_CTE}, {PAYOUT_CTE}
SELECT sales_rep, line AS product_line, commission_year,
       CAST(sum(t) + sum(CASE WHEN commission_month = k THEN d ELSE 0 END) AS DECIMAL(25,2)) AS payout
FROM payout GROUP BY ALL
"""


def _first_rep_and_line(facts: DataFrame, year: int) -> tuple[str | None, str | None]:
    """The alphabetically first rep of a commission year and that rep's first line key."""
    in_year = facts.filter((F.col("commission_year") == year) & F.col("sales_rep").isNotNull())
    rep = in_year.agg(F.min("sales_rep")).first()[0]
    line = (in_year.filter(F.col("sales_rep") == rep)
            .agg(F.min(line_key("product_line"))).first()[0])
    return rep, line


def month_commission(spark: SparkSession, base: str, rep: str | None = None,
                     line: str | None = None, year: int = REPORT_YEAR,
                     month: int = 6) -> DataFrame:
    """One month's tiered commission of one rep and line; 0 when the month has no lines.

    Without ``rep`` and ``line`` the first rep of the year and its first line
    are used.
    """
    t = Tables(spark, base)
    facts = t.facts()
    if rep is None or line is None:
        rep0, line0 = _first_rep_and_line(facts, year)
        rep = rep if rep is not None else rep0
        line = line if line is not None else line0
    key = line.strip().lower() if line is not None else None
    p = _payouts(spark, base, year).filter(
        (F.col("sales_rep") == F.lit(rep)) & (F.col("product_line") == F.lit(key))
        & (F.col(tiers.MONTH) == month))
    params = spark.createDataFrame(
        [(rep, key, year, month)],
        "sales_rep string, product_line string, commission_year int, commission_month int")
    j = params.join(p.select(*tiers.GROUP, tiers.MONTH, "payout"),
                    on=[*tiers.GROUP, tiers.MONTH], how="left")
    return j.select(*tiers.GROUP, tiers.MONTH,
                    F.coalesce("payout", F.lit(0)).cast(SUM).alias("payout"))


MONTH_COMMISSION_SQL = f"""
WITH {PRICED_CTE}, {THRESHOLD_CTE}, {PAYOUT_CTE},
rep AS (
  SELECT min(sales_rep) AS sales_rep FROM fact_lines
  WHERE commission_year = {REPORT_YEAR} AND sales_rep IS NOT NULL
),
params AS (
  SELECT rep.sales_rep, (SELECT min({key_sql('f.product_line')}) FROM fact_lines f
                         WHERE f.commission_year = {REPORT_YEAR} AND f.sales_rep = rep.sales_rep)
         AS product_line, {REPORT_YEAR} AS commission_year, 6 AS commission_month
  FROM rep
)
SELECT p.sales_rep, p.product_line, CAST(p.commission_year AS INTEGER) AS commission_year,
       CAST(p.commission_month AS INTEGER) AS commission_month,
       CAST(coalesce(x.pay, 0) AS DECIMAL(25,2)) AS payout
FROM params p LEFT JOIN payout x
  ON x.sales_rep = p.sales_rep AND x.line = p.product_line
 AND x.commission_year = p.commission_year AND x.commission_month = p.commission_month
"""


# ---------------------------------------------------------------- tier-2 stamps and notices

def itemised_payouts(spark: SparkSession, base: str) -> DataFrame:
    """Which sale earned which amount in which month, the tier-2 catch-up included."""
    t = Tables(spark, base)
    return tiers.itemise_payouts(t.facts(), t.rates, t.thresholds)


def stamp_tier2_periods(spark: SparkSession, base: str) -> DataFrame:
    """Every fact line with its group's crossing period 'YYYY-MM' from the crossing month on.

    The stamp is derived from scratch on every run, so an earlier stamp can
    never survive.  The per-group crossing table is small (one row per rep,
    line and year) and is joined back to the lines by key.
    """
    t = Tables(spark, base)
    facts = t.facts()
    k = sized_broadcast(tiers.crossing_months(facts, t.thresholds)
         .filter(F.col("cross_month").isNotNull())
         .select(F.col("sales_rep").alias("_rep"), F.col("product_line").alias("_line"),
                 F.col("commission_year").alias("_year"), "cross_month"))
    j = facts.join(k, (facts.sales_rep == k._rep)
                   & (line_key(facts.product_line) == k._line)
                   & (facts.commission_year == k._year), "left")
    stamp = F.when(F.col("commission_month") >= F.col("cross_month"),
                   period_label("commission_year", "cross_month"))
    return j.select(*[facts[c] for c in FACT_COLUMNS], stamp.alias("tier2_period"))


STAMP_TIER2_PERIODS_SQL = f"""
WITH {THRESHOLD_CTE},
m AS (
  SELECT sales_rep, {key_sql('product_line')} AS line, commission_year, commission_month,
         coalesce(sum(sales_actual), 0) AS s
  FROM fact_lines WHERE sales_rep IS NOT NULL GROUP BY ALL
),
r AS (
  SELECT m.*, th.threshold, sum(s) OVER (PARTITION BY m.sales_rep, m.line, m.commission_year
         ORDER BY commission_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ytd
  FROM m LEFT JOIN thr th ON m.sales_rep = th.sales_rep AND m.line = th.line
                          AND m.commission_year = th.year
),
k AS (
  SELECT sales_rep, line, commission_year,
         min(CASE WHEN threshold IS NOT NULL AND ytd >= threshold THEN commission_month END) AS k
  FROM r GROUP BY ALL
)
SELECT f.*, CASE WHEN f.commission_month >= k.k
                 THEN printf('%04d-%02d', f.commission_year, k.k) END AS tier2_period
FROM fact_lines f LEFT JOIN k
  ON f.sales_rep = k.sales_rep AND {key_sql('f.product_line')} = k.line
 AND f.commission_year = k.commission_year
"""


def stamp_tier2_by_source(spark: SparkSession, base: str) -> DataFrame:
    """Crossing period per source, rep, line key and year, for groups that cross."""
    t = Tables(spark, base)
    group = ["data_source", *tiers.GROUP]
    k = tiers.crossing_months(t.facts(), t.thresholds, group)
    return (k.filter(F.col("cross_month").isNotNull())
            .select(*group, period_label("commission_year", "cross_month").alias("tier2_period")))


STAMP_TIER2_BY_SOURCE_SQL = f"""
WITH {THRESHOLD_CTE},
m AS (
  SELECT data_source, sales_rep, {key_sql('product_line')} AS line, commission_year,
         commission_month, coalesce(sum(sales_actual), 0) AS s
  FROM fact_lines WHERE sales_rep IS NOT NULL GROUP BY ALL
),
r AS (
  SELECT m.*, th.threshold, sum(s) OVER (PARTITION BY m.data_source, m.sales_rep, m.line,
         m.commission_year ORDER BY commission_month
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ytd
  FROM m LEFT JOIN thr th ON m.sales_rep = th.sales_rep AND m.line = th.line
                          AND m.commission_year = th.year
),
k AS (
  SELECT data_source, sales_rep, line, commission_year,
         min(CASE WHEN threshold IS NOT NULL AND ytd >= threshold THEN commission_month END) AS k
  FROM r GROUP BY ALL
)
SELECT data_source, sales_rep, line AS product_line, commission_year,
       printf('%04d-%02d', commission_year, k) AS tier2_period
FROM k WHERE k IS NOT NULL
"""


def threshold_notices(spark: SparkSession, base: str) -> DataFrame:
    """Per group: 'reached' with the crossing month, or 'missing' when no usable threshold."""
    t = Tables(spark, base)
    k = tiers.crossing_months(t.facts(), t.thresholds)
    status = (F.when(F.col("threshold").isNull(), "missing")
              .when(F.col("cross_month").isNotNull(), "reached"))
    return (k.select(*tiers.GROUP, status.alias("status"),
                     F.col("cross_month").cast("int").alias("month"))
            .filter(F.col("status").isNotNull()))


THRESHOLD_NOTICES_SQL = f"""
WITH {THRESHOLD_CTE},
m AS (
  SELECT sales_rep, {key_sql('product_line')} AS line, commission_year, commission_month,
         coalesce(sum(sales_actual), 0) AS s
  FROM fact_lines WHERE sales_rep IS NOT NULL GROUP BY ALL
),
r AS (
  SELECT m.*, th.threshold, sum(s) OVER (PARTITION BY m.sales_rep, m.line, m.commission_year
         ORDER BY commission_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ytd
  FROM m LEFT JOIN thr th ON m.sales_rep = th.sales_rep AND m.line = th.line
                          AND m.commission_year = th.year
),
k AS (
  SELECT sales_rep, line, commission_year, min(threshold) AS threshold,
         min(CASE WHEN threshold IS NOT NULL AND ytd >= threshold THEN commission_month END) AS k
  FROM r GROUP BY ALL
)
SELECT sales_rep, line AS product_line, commission_year,
       CASE WHEN threshold IS NULL THEN 'missing' ELSE 'reached' END AS status,
       CAST(CASE WHEN threshold IS NULL THEN NULL ELSE k END AS INTEGER) AS month
FROM k WHERE threshold IS NULL OR k IS NOT NULL
"""


# ---------------------------------------------------------------- reports

def commission_report_frame(payouts: DataFrame) -> DataFrame:
    """Line-by-month payout rows per rep with threshold, total and a rep sub-total row.

    ``payouts`` is the tiered payout of one commission year.  Rows come out
    ordered with each rep's sub-total after its lines.
    """
    detail = pivot_months(payouts, ["sales_rep", "product_line", "threshold"],
                          tiers.MONTH, "payout")
    detail = detail.withColumn("is_subtotal", F.lit(False))
    sub = (sum_months(detail, ["sales_rep"], ["total"])
           .withColumn("product_line", F.lit(None).cast("string"))
           .withColumn("threshold", F.lit(None).cast("decimal(15,2)"))
           .withColumn("is_subtotal", F.lit(True)))
    cols = ["sales_rep", "product_line", "is_subtotal", "threshold", *MONTH_COLS, "total"]
    return (detail.select(*cols).unionByName(sub.select(*cols))
            .orderBy("sales_rep", "is_subtotal", "product_line"))


def commission_report(spark: SparkSession, base: str, year: int = REPORT_YEAR) -> DataFrame:
    """Yearly commission report per rep: line by twelve commission months, with sub-totals."""
    return commission_report_frame(_payouts(spark, base, year))


COMMISSION_REPORT_SQL = f"""
WITH {PRICED_CTE}, {THRESHOLD_CTE}, {PAYOUT_CTE},
d AS (
  SELECT sales_rep, line AS product_line, false AS is_subtotal, min(threshold) AS threshold,
{{months}},
         CAST(sum(pay) AS DECIMAL(25,2)) AS total
  FROM payout WHERE commission_year = {REPORT_YEAR} GROUP BY sales_rep, line
)
SELECT * FROM d
UNION ALL
SELECT sales_rep, NULL, true, NULL,
{{sub_months}},
       CAST(sum(total) AS DECIMAL(25,2))
FROM d GROUP BY sales_rep
""".replace("{months}", ",\n".join(
    f"         CAST(coalesce(sum(CASE WHEN commission_month = {m} THEN pay END), 0) "
    f"AS DECIMAL(25,2)) AS m{m:02d}" for m in range(1, 13))).replace(
    "{sub_months}", ",\n".join(f"       CAST(sum(m{m:02d}) AS DECIMAL(25,2))" for m in range(1, 13)))


def commission_report_all_reps(spark: SparkSession, base: str,
                               year: int = REPORT_YEAR) -> DataFrame:
    """'All reps' report: each rep's own payout summed by line and month, plus a grand total."""
    p = _payouts(spark, base, year)
    detail = pivot_months(p, ["product_line"], tiers.MONTH, "payout").withColumn(
        "is_total", F.lit(False))
    grand = (sum_months(detail, [], ["total"])
             .withColumn("product_line", F.lit(None).cast("string"))
             .withColumn("is_total", F.lit(True)))
    cols = ["product_line", "is_total", *MONTH_COLS, "total"]
    return (detail.select(*cols).unionByName(grand.select(*cols))
            .orderBy("is_total", "product_line"))


COMMISSION_REPORT_ALL_REPS_SQL = f"""
WITH {PRICED_CTE}, {THRESHOLD_CTE}, {PAYOUT_CTE},
d AS (
  SELECT line AS product_line, false AS is_total,
{{months}},
         CAST(sum(pay) AS DECIMAL(25,2)) AS total
  FROM payout WHERE commission_year = {REPORT_YEAR} GROUP BY line
)
SELECT * FROM d
UNION ALL
SELECT NULL, true,
{{sub_months}},
       CAST(coalesce(sum(total), 0) AS DECIMAL(25,2))
FROM d
""".replace("{months}", ",\n".join(
    f"         CAST(coalesce(sum(CASE WHEN commission_month = {m} THEN pay END), 0) "
    f"AS DECIMAL(25,2)) AS m{m:02d}" for m in range(1, 13))).replace(
    "{sub_months}", ",\n".join(f"       CAST(coalesce(sum(m{m:02d}), 0) AS DECIMAL(25,2))"
                               for m in range(1, 13)))


def _viewer_permission(roles: DataFrame, viewer: str) -> str | None:
    row = roles.filter(F.col("sales_rep") == F.lit(viewer)).select("permission").first()
    return row[0] if row else None


def default_viewer(roles: DataFrame) -> str | None:
    """The alphabetically first account with the 'user' permission."""
    return roles.filter(F.col("permission") == "user").agg(F.min("sales_rep")).first()[0]


def restrict_to_viewer(df: DataFrame, roles: DataFrame, viewer: str,
                       rep_col: str = "sales_rep") -> DataFrame:
    """Rows a viewer may see: all for an admin, their own rep's rows for a user, none otherwise.

    The viewer's permission is a single value looked up once; the restriction
    then becomes a plain equality filter that Spark pushes into the scan.
    This is a filter for convenience, not a security boundary.
    """
    perm = _viewer_permission(roles, viewer)
    if perm == "admin":
        return df
    if perm == "user":
        return df.filter(F.col(rep_col) == F.lit(viewer))
    return df.filter(F.lit(False))


def viewer_commission_report(spark: SparkSession, base: str, year: int = REPORT_YEAR,
                             viewer: str | None = None) -> DataFrame:
    """The commission report restricted to what one viewer may see.

    Payouts are computed on all lines first, so they equal the unrestricted
    report's.  Without ``viewer`` the first 'user' account is used.
    """
    roles = Tables(spark, base).viewer_roles
    viewer = viewer if viewer is not None else default_viewer(roles)
    return restrict_to_viewer(commission_report(spark, base, year), roles, viewer)


VIEWER_COMMISSION_REPORT_SQL = f"""
WITH report AS ({COMMISSION_REPORT_SQL}),
v AS (SELECT min(sales_rep) AS viewer FROM viewer_roles WHERE permission = 'user'),
p AS (SELECT r.permission, r.sales_rep FROM viewer_roles r, v WHERE r.sales_rep = v.viewer)
SELECT report.* FROM report, p
WHERE p.permission = 'admin' OR (p.permission = 'user' AND report.sales_rep = p.sales_rep)
"""


# ---------------------------------------------------------------- dimension checks

def duplicate_dimension_keys(spark: SparkSession, base: str) -> DataFrame:
    """Rate and threshold keys given more than once, with how many distinct values they carry."""
    t = Tables(spark, base)
    r = (t.rates.groupBy("sales_rep")
         .agg(F.count(F.lit(1)).alias("row_count"),
              F.count_distinct(F.struct("tier1_rate", "tier2_rate")).alias("distinct_values"))
         .select(F.lit("rates").alias("dimension"), "sales_rep",
                 F.lit(None).cast("string").alias("product_line"),
                 F.lit(None).cast("int").alias("year"), "row_count", "distinct_values"))
    th = t.thresholds.withColumn("product_line", line_key("product_line"))
    has_null = F.max(F.col("threshold").isNull().cast("int"))
    h = (th.groupBy("sales_rep", "product_line", "year")
         .agg(F.count(F.lit(1)).alias("row_count"),
              (F.count_distinct("threshold") + has_null).alias("distinct_values"))
         .select(F.lit("thresholds").alias("dimension"), "sales_rep", "product_line", "year",
                 "row_count", "distinct_values"))
    out = r.unionByName(h).filter(F.col("row_count") >= 2)
    return out.select("dimension", "sales_rep", "product_line", "year",
                      F.col("row_count").cast("bigint"),
                      F.col("distinct_values").cast("bigint"))


DUPLICATE_DIMENSION_KEYS_SQL = f"""
SELECT 'rates' AS dimension, sales_rep, CAST(NULL AS VARCHAR) AS product_line,
       CAST(NULL AS INTEGER) AS year, count(*) AS row_count,
       CAST(count(DISTINCT (coalesce(CAST(tier1_rate AS VARCHAR), '<null>') || '|' ||
                            coalesce(CAST(tier2_rate AS VARCHAR), '<null>'))) AS BIGINT)
         AS distinct_values
FROM rates GROUP BY sales_rep HAVING count(*) >= 2
UNION ALL
SELECT 'thresholds', sales_rep, {key_sql('product_line')}, year, count(*),
       CAST(count(DISTINCT threshold) + max(CASE WHEN threshold IS NULL THEN 1 ELSE 0 END)
            AS BIGINT)
FROM thresholds GROUP BY sales_rep, {key_sql('product_line')}, year HAVING count(*) >= 2
"""


__all__ = [
    "price_fact_lines", "monthly_commission_base", "unpriced_lines", "running_sales",
    "tiered_payout", "rep_annual_payout", "ytd_payout_by_stamp", "month_commission",
    "stamp_tier2_periods", "stamp_tier2_by_source", "threshold_notices", "commission_report",
    "commission_report_all_reps", "viewer_commission_report", "duplicate_dimension_keys",
    "commission_report_frame", "restrict_to_viewer",
]


# ---------------------------------------------------------------- payouts that incoming batches change

def restated_payouts(spark: SparkSession, base: str) -> DataFrame:
    """Monthly payouts that differ once the incoming batches have replaced stored months.

    A month can change without any new line of its own, when the threshold is
    reached earlier, later or no longer.
    """
    t = Tables(spark, base)
    key = [*tiers.GROUP, tiers.MONTH]

    def payouts(facts: DataFrame, name: str) -> DataFrame:
        return tiers.tiered_payout(facts, t.rates, t.thresholds).select(*key, F.col("payout").alias(name))
    merged = replay.merge_batches(t.facts(), t.incoming())
    both = payouts(t.facts(), "old").join(payouts(merged, "new"), key, "full")
    old, new = (F.coalesce(c, F.lit(0)).cast("decimal(25,2)") for c in ("old", "new"))
    return (both.select(*key, old.alias("old_payout"), new.alias("new_payout"),
                        (new - old).cast("decimal(25,2)").alias("change")).where("change <> 0"))
