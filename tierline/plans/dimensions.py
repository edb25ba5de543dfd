"""Dimension jobs: validating and replacing territories, rates and the service map, and lookups.

A dimension is replaced whole, and only when its checks find no errors.  The
replacement is written to the given path; the returned DataFrame is the
findings (or the tidied table) so a caller can show it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.text import trim_ws
from tierline.operators import attribution, quality
from tierline.operators.joins import first_by_rank
from tierline.plans.sqltext import trim_sql
from tierline.sources.sinks import replace_dimension
from tierline.sources.tables import Tables

LOOKUP_DAY = dt.date(2024, 6, 30)


def _has_rows(df: DataFrame) -> bool:
    return df.limit(1).count() > 0


def replace_territories(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Issues of the territory table; with ``out`` the trimmed table replaces the stored one when clean."""
    t = Tables(spark, base)
    issues = quality.check_territories(t.territories, t.rates)
    if out and not _has_rows(issues):
        replace_dimension(quality.trim_text_columns(t.territories), out)
    return issues


def _blank_sql(c: str) -> str:
    return f"({c} IS NULL OR {trim_sql(c)} = '')"


REPLACE_TERRITORIES_SQL = f"""
WITH known AS (SELECT DISTINCT {trim_sql('sales_rep')} AS k FROM rates),
t AS (
  SELECT t.*, known.k FROM territories t LEFT JOIN known ON {trim_sql('t.sales_rep')} = known.k
)
SELECT rule_no, 'blank source' AS issue FROM t WHERE {_blank_sql('source')}
UNION ALL SELECT rule_no, 'blank customer_field' FROM t WHERE {_blank_sql('customer_field')}
UNION ALL SELECT rule_no, 'blank field_value' FROM t WHERE {_blank_sql('field_value')}
UNION ALL SELECT rule_no, 'blank sales_rep' FROM t WHERE {_blank_sql('sales_rep')}
UNION ALL SELECT rule_no, 'blank valid_from' FROM t WHERE valid_from IS NULL
UNION ALL SELECT rule_no, 'unknown rep' FROM t WHERE NOT {_blank_sql('sales_rep')} AND k IS NULL
"""


def replace_rates(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Findings of the rate table; with ``out`` it replaces the stored one when it has no errors."""
    rates = Tables(spark, base).rates
    findings = quality.check_rates(rates)
    if out and not _has_rows(findings.filter(F.col("severity") == "error")):
        replace_dimension(rates, out)
    return findings


REPLACE_RATES_SQL = f"""
WITH r AS (SELECT *, count(*) OVER (PARTITION BY sales_rep) AS n FROM rates)
SELECT sales_rep, tier1_rate, tier2_rate, 'blank sales_rep' AS issue, 'error' AS severity
FROM r WHERE {_blank_sql('sales_rep')}
UNION ALL SELECT sales_rep, tier1_rate, tier2_rate, 'tier1 out of range', 'error' FROM r
  WHERE NOT coalesce(tier1_rate BETWEEN 0 AND 100, false)
UNION ALL SELECT sales_rep, tier1_rate, tier2_rate, 'tier2 out of range', 'error' FROM r
  WHERE NOT coalesce(tier2_rate BETWEEN 0 AND 100, false)
UNION ALL SELECT sales_rep, tier1_rate, tier2_rate, 'duplicate rep', 'error' FROM r
  WHERE sales_rep IS NOT NULL AND n > 1
UNION ALL SELECT sales_rep, tier1_rate, tier2_rate, 'above 1', 'warning' FROM r
  WHERE coalesce(tier1_rate > 1 OR tier2_rate > 1, false)
"""


def replace_service_map(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The tidied service map (edges trimmed, null as ''); with ``out`` it overwrites the stored map."""
    m = Tables(spark, base).service_map
    tidy = m.select("rule_no",
                    F.coalesce(trim_ws("service_line"), F.lit("")).alias("service_line"),
                    F.coalesce(trim_ws("product_line"), F.lit("")).alias("product_line"))
    if out:
        replace_dimension(tidy, out)
    return tidy


REPLACE_SERVICE_MAP_SQL = f"""
SELECT rule_no, coalesce({trim_sql('service_line')}, '') AS service_line,
       coalesce({trim_sql('product_line')}, '') AS product_line
FROM service_map
"""


def territory_first_match(spark: SparkSession, base: str) -> DataFrame:
    """Winning rep per (source, field, key) as stored, validity dates ignored."""
    t = Tables(spark, base).territories
    return first_by_rank(t, ["source", "customer_field", "field_value"], "rule_no", ["sales_rep"]) \
        .select("source", "customer_field", "field_value", "sales_rep", "rule_no")


TERRITORY_FIRST_MATCH_SQL = """
SELECT source, customer_field, field_value, arg_min(sales_rep, rule_no) AS sales_rep,
       min(rule_no) AS rule_no
FROM territories GROUP BY ALL
"""


def territory_rep_on_date(spark: SparkSession, base: str, day: dt.date = LOOKUP_DAY) -> DataFrame:
    """Rep holding each (source, key) on ``day`` under the first valid rule."""
    t = Tables(spark, base).territories
    return attribution.rep_on_date(t, day).select("source", "field_value", "sales_rep", "rule_no")


TERRITORY_REP_ON_DATE_SQL = f"""
SELECT source, field_value, arg_min(sales_rep, rule_no) AS sales_rep, min(rule_no) AS rule_no
FROM territories
WHERE valid_from <= DATE '{LOOKUP_DAY}' AND (valid_until IS NULL OR DATE '{LOOKUP_DAY}' <= valid_until)
GROUP BY ALL
"""


def assign_rep_any_source(spark: SparkSession, base: str) -> DataFrame:
    """Rep per trimmed customer key across all sources, fields and dates."""
    t = Tables(spark, base).territories
    fm = attribution.first_match(t, trim_key=True).filter(F.col("lookup_key") != "")
    return fm.select(F.col("lookup_key").alias("field_value"), "sales_rep", "rule_no")


ASSIGN_REP_ANY_SOURCE_SQL = f"""
SELECT {trim_sql('field_value')} AS field_value, arg_min(sales_rep, rule_no) AS sales_rep,
       min(rule_no) AS rule_no
FROM territories WHERE {trim_sql('field_value')} <> '' GROUP BY 1
"""


def service_line_map(spark: SparkSession, base: str) -> DataFrame:
    """Product line per trimmed service line; the highest rule wins."""
    m = Tables(spark, base).service_map
    return attribution.service_lines(m).select("service_line", "product_line", "rule_no")


SERVICE_LINE_MAP_SQL = f"""
SELECT {trim_sql('service_line')} AS service_line,
       coalesce({trim_sql('arg_max_null(product_line, rule_no)')}, '') AS product_line,
       max(rule_no) AS rule_no
FROM service_map GROUP BY 1
"""

__all__ = ["replace_territories", "replace_rates", "replace_service_map", "territory_first_match",
           "territory_rep_on_date", "assign_rep_any_source", "service_line_map"]
