"""Rebuilt sources against uploads applied one after another, and what is derived from the same lines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tierline.plans import commission, refresh, vendors


@pytest.fixture(scope="module")
def refreshed(spark, sf0001):
    return refresh.refresh_source_facts(spark, sf0001)


def test_history_has_the_refreshed_lines_in_order(spark, sf0001, refreshed):
    rows = refresh.history_by_state_and_contract(spark, sf0001).collect()
    both = refreshed.where("data_source in ('cygnus', 'logiquip')")
    assert sorted((r.file_id, r.row_no) for r in rows) == sorted((r.file_id, r.row_no) for r in both.collect())
    for source, empty in (("cygnus", "contract"), ("logiquip", "state")):
        own = sorted((r for r in rows if r.data_source == source), key=lambda r: r.position)
        assert [r.position for r in own] == list(range(1, len(own) + 1)) and all(r[empty] is None for r in own)
        assert [r.sales_rep for r in own] == sorted((r.sales_rep for r in own), key=lambda rep: (rep is None, rep or ""))
    state = next(r.state for r in rows if r.state)
    some = refresh.history_by_state_and_contract(spark, sf0001, states=[state]).collect()
    assert len(some) == sum(r.data_source == "logiquip" or r.state == state for r in rows)


def test_contract_is_filled_among_lines_with_a_rate(spark):
    """Rows made up for the test: the second contract stands in a row without a rate."""
    names = vendors.REQUIRED_COLUMNS["logiquip"]
    places = [names.index(n) for n in ("Doc Num", "Contract", "Comm Rate")]

    def row(*values):
        cells = ["x"] * len(names)
        for place, value in zip(places, values):
            cells[place] = value
        return cells
    body = [row("1", " A ", "5%"), row("2", "B", None), row("3", None, "5%"), row("4", "C", "5%"), row("5", " ", "5%")]
    cells = spark.createDataFrame([("f", k + 2, r) for k, r in enumerate([names, *body])],
                                  "file_id string, row_no bigint, cells array<string>")
    files = spark.createDataFrame([("f", "logiquip", 2025, 1)],
                                  "file_id string, layout string, commission_year int, commission_month int")
    rules = spark.createDataFrame([], "rule_no bigint, source string, customer_field string, field_value string, "
                                      "sales_rep string, valid_from date, valid_until date")
    lines = vendors.clean_logiquip(files, cells, rules, more=("contract",)).orderBy("row_no").collect()
    assert [(r.doc_num, r.contract) for r in lines] == [("1", "A"), ("3", "A"), ("4", "C"), ("5", "C")]


def test_itemised_amounts_add_up_to_the_payouts(spark, sf001):
    items = commission.itemised_payouts(spark, sf001)
    month = ["sales_rep", "product_line", "commission_year"]
    sums = {tuple(r[:4]): r[4] for r in items.groupBy(*month, "paid_month").agg(F.sum("amount")).collect()}
    payouts = {tuple(r[:4]): r[4] for r in commission.tiered_payout(spark, sf001)
               .select(*month, "commission_month", "payout").collect()}
    assert {k: v for k, v in sums.items() if v} == {k: v for k, v in payouts.items() if v}
    assert {r.part for r in items.select("part").distinct().collect()} == {"tier 1", "tier 2", "catch-up"}
