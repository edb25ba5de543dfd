"""Laws that tie the reports together, on the shared test tables."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from tierline.plans import commission, history, performance


def test_all_scope_dashboard_payout_is_the_sum_of_rep_and_line_scopes(spark, sf001):
    year = performance.DASHBOARD_YEAR
    whole = {r.month: r.payout for r in
             performance.monthly_performance(spark, sf001, year).collect()}
    per = defaultdict(Decimal)
    for r in (performance.performance_all_scopes(spark, sf001)
              .filter(F.col("year") == year).collect()):
        per[r.month] += r.payout
    assert all(whole[m] == per.get(m, Decimal(0)) for m in range(1, 13))


def test_report_totals_follow_the_yearly_law(spark, sf001):
    year = commission.REPORT_YEAR
    report = commission.commission_report(spark, sf001, year).collect()
    annual = {(r.sales_rep, r.commission_year): r for r in
              commission.rep_annual_payout(spark, sf001).collect()}
    subtotals = {r.sales_rep: r.total for r in report if r.is_subtotal}
    for rep, total in subtotals.items():
        assert total == annual[(rep, year)].payout
    for r in report:
        months = [getattr(r, f"m{m:02d}") for m in range(1, 13)]
        assert r.total == sum(months)


def test_history_positions_are_one_to_n_in_rep_order(spark, sf001):
    h = history.vendor_sales_history(spark, sf001).collect()
    pos = sorted(h, key=lambda r: r.position)
    assert [r.position for r in pos] == list(range(1, len(h) + 1))
    reps = [r.sales_rep for r in pos]
    named = [x for x in reps if x is not None]
    assert named == sorted(named)
    assert reps[len(named):] == [None] * (len(reps) - len(named))
