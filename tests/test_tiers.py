"""The tiered payout rule: hand-worked cases and a sequential model."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tierline.operators import pricing, tiers

FACT_SCHEMA = ("data_source string, commission_year int, commission_month int, revenue_date date, "
               "sales_rep string, product_line string, sales_actual decimal(15,2), "
               "rev_actual decimal(15,2), row_hash string")
RATE_SCHEMA = "sales_rep string, rep_category string, tier1_rate decimal(9,6), tier2_rate decimal(9,6)"
THR_SCHEMA = "product_line string, sales_rep string, year int, threshold decimal(15,2)"


def facts(spark, rows):
    """rows: (month, sales, revenue[, line]) for rep A in 2025."""
    data = [("cygnus", 2025, m, None, "A", (r[3] if len(r) > 3 else "Cygnus"),
             Decimal(str(s)), Decimal(str(rev)), "h") for r in rows for m, s, rev in [r[:3]]]
    return spark.createDataFrame(data, FACT_SCHEMA)


def rates(spark, r1="0.20", r2="0.30"):
    return spark.createDataFrame([("A", None, Decimal(r1), Decimal(r2))], RATE_SCHEMA)


def thresholds(spark, value):
    rows = [] if value is None else [("cygnus ", "A", 2025, Decimal(str(value)))]
    return spark.createDataFrame(rows, THR_SCHEMA)


WORKED = [(1, 400, 40), (2, 500, 50), (4, 100, 10), (5, -300, -30), (6, 200, 20)]


def test_worked_payout(spark):
    p = tiers.tiered_payout(facts(spark, WORKED), rates(spark), thresholds(spark, 1000))
    got = {r.commission_month: (r.payout, r.crossed) for r in p.collect()}
    assert got == {1: (Decimal("8.00"), False), 2: (Decimal("10.00"), False),
                   4: (Decimal("12.00"), True), 5: (Decimal("-9.00"), True),
                   6: (Decimal("6.00"), True)}
    assert sum(v[0] for v in got.values()) == Decimal("27.00")


def test_no_threshold_pays_tier_one(spark):
    p = tiers.tiered_payout(facts(spark, WORKED), rates(spark), thresholds(spark, None))
    assert sum(r.payout for r in p.collect()) == Decimal("18.00")


def test_duplicate_threshold_is_never_reached(spark):
    t = thresholds(spark, 1000).unionByName(thresholds(spark, 1000))
    p = tiers.tiered_payout(facts(spark, WORKED), rates(spark), t)
    assert all(not r.crossed for r in p.collect())


def test_zero_threshold_crosses_in_first_month_with_lines(spark):
    p = tiers.tiered_payout(facts(spark, [(3, 10, 10)]), rates(spark), thresholds(spark, 0))
    r = p.first()
    assert (r.commission_month, r.crossed, r.payout) == (3, True, Decimal("3.00"))


def test_rounding_per_line(spark):
    f = facts(spark, [(1, 1, "0.05")])
    priced = pricing.price_lines(f, rates(spark, "0.10", "0.20")).first()
    assert (priced.tier1_amount, priced.tier2_diff) == (Decimal("0.01"), Decimal("0.01"))


def test_rep_with_two_rate_rows_is_unpriced(spark):
    r = rates(spark).unionByName(rates(spark, "0.5", "0.6"))
    priced = pricing.price_lines(facts(spark, [(1, 10, 10)]), r).first()
    assert priced.tier1_amount is None and priced.tier2_diff is None


def sequential_payout(months, threshold):
    """Month by month, as a person would compute it."""
    run_s = Decimal(0)
    run_d = Decimal(0)
    crossed = False
    out = {}
    for m, s, t, d in sorted(months):
        run_s += s
        run_d += d
        if not crossed and threshold is not None and run_s >= threshold:
            crossed = True
            out[m] = t + run_d
        elif crossed:
            out[m] = t + d
        else:
            out[m] = t
    return out


money = st.integers(min_value=-50_000, max_value=200_000).map(lambda c: Decimal(c) / 100)


@settings(max_examples=25, deadline=None)
@given(st.dictionaries(st.integers(1, 12), st.tuples(money, money), min_size=1, max_size=12),
       st.one_of(st.none(), st.integers(0, 3000).map(Decimal)))
def test_payout_matches_sequential_model(spark, months, threshold):
    rows = [(m, s, rev) for m, (s, rev) in months.items()]
    f = facts(spark, rows)
    p = tiers.tiered_payout(f, rates(spark), thresholds(spark, threshold))
    got = {r.commission_month: r.payout for r in p.collect()}
    priced = {r.commission_month: (r.sales_actual, r.tier1_amount, r.tier2_diff)
              for r in pricing.price_lines(f, rates(spark)).collect()}
    model = sequential_payout([(m, *priced[m]) for m in priced], threshold)
    assert got == model
    # A year's payout is the tier-1 sum, plus the tier-2 sum once crossed.
    crossed = any(r.crossed for r in p.collect())
    t_sum = sum(v[1] for v in priced.values())
    d_sum = sum(v[2] for v in priced.values())
    assert sum(got.values()) == t_sum + (d_sum if crossed else 0)


def test_repartitioning_changes_nothing(spark):
    f = facts(spark, WORKED * 3)
    a = tiers.tiered_payout(f, rates(spark), thresholds(spark, 1000))
    b = tiers.tiered_payout(f.repartition(7, F.rand(3)), rates(spark), thresholds(spark, 1000))
    assert sorted(a.collect()) == sorted(b.collect())
