"""Pricing fact lines at the rep's two commission rates.

``tier1 = rev_actual * tier1_rate`` and ``tier2_diff = rev_actual *
(tier2_rate - tier1_rate)`` are exact decimal products, each rounded half-up
to cents once per line.  Rates are fractions; a rate above 1 is used as
stored and only reported.  A rep with several rates rows is ambiguous and
gets no rate at all, so duplicates can never multiply fact lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.operators.joins import sized_broadcast

MONEY = "decimal(15,2)"


def rate_lookup(rates: DataFrame) -> DataFrame:
    """One row per exact rep name: its number of rates rows and, when single, its rates."""
    return (rates.groupBy("sales_rep")
            .agg(F.count(F.lit(1)).alias("rate_rows"),
                 F.min("tier1_rate").alias("tier1_rate"),
                 F.min("tier2_rate").alias("tier2_rate")))


def usable_rates(rates: DataFrame) -> DataFrame:
    """Reps with exactly one rates row, with their two rates."""
    return (rate_lookup(rates).filter(F.col("rate_rows") == 1)
            .select("sales_rep", "tier1_rate", "tier2_rate"))


def tier_amounts(rev: str = "rev_actual", r1: str = "tier1_rate", r2: str = "tier2_rate"):
    """(tier1_amount, tier2_diff) expressions, each rounded half-up to cents."""
    rev_c, r1_c, r2_c = F.col(rev), F.col(r1), F.col(r2)
    tier1 = F.round(rev_c * r1_c, 2).cast(MONEY).alias("tier1_amount")
    diff = F.round(rev_c * (r2_c - r1_c), 2).cast(MONEY).alias("tier2_diff")
    return tier1, diff


def price_lines(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Every line with ``tier1_amount`` and ``tier2_diff``; null when it has no usable rate.

    The rate table is reduced to one row per rep and broadcast after a size
    check, so the fact side is never shuffled for this join.
    """
    r = sized_broadcast(usable_rates(rates), bound=rates)
    cols = lines.columns
    joined = lines.join(r, on="sales_rep", how="left")
    tier1, diff = tier_amounts()
    return joined.select(*[F.col(c) for c in cols], tier1, diff)


def rates_above_one(rates: DataFrame) -> DataFrame:
    """Rates rows where a rate looks like a percent (above 1)."""
    return rates.filter((F.col("tier1_rate") > 1) | (F.col("tier2_rate") > 1))


def unpriced_reason(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Each line with ``reason``: why it gets no commission amounts, or null when priced.

    The first reason that applies wins: no rep, no rate row, several rate
    rows, no revenue, no rate.
    """
    r = sized_broadcast(rate_lookup(rates), bound=rates)
    j = lines.join(r, on="sales_rep", how="left")
    reason = (F.when(F.col("sales_rep").isNull(), "no rep")
              .when(F.col("rate_rows").isNull(), "no rate row")
              .when(F.col("rate_rows") > 1, "several rate rows")
              .when(F.col("rev_actual").isNull(), "no revenue")
              .when(F.col("tier1_rate").isNull() | F.col("tier2_rate").isNull(), "no rate"))
    return j.select(*[F.col(c) for c in lines.columns], reason.alias("reason"))
