"""Territory and service-map lookups never change the number of lines."""

from __future__ import annotations

import datetime as dt

from tierline.operators import attribution

TERR = ("rule_no bigint, source string, customer_field string, field_value string, "
        "sales_rep string, valid_from date, valid_until date")


def d(s):
    return dt.date.fromisoformat(s) if s else None


def rules(spark, rows):
    return spark.createDataFrame(
        [(n, src, fld, key, rep, d(a), d(b)) for n, src, fld, key, rep, a, b in rows], TERR)


def test_dated_lookup_worked_case(spark):
    t = rules(spark, [(1, "Logiquip", "SteppingStone", "K", "A", "2025-01-01", "2025-06-30"),
                      (2, "Logiquip", "SteppingStone", "K", "B", "2025-06-30", None)])
    lines = spark.createDataFrame(
        [(1, "K", d("2024-12-31")), (2, "K", d("2025-06-30")), (3, "K", d("2025-07-01")),
         (4, "K", None), (5, "other", d("2025-07-01"))], "id int, k string, day date")
    out = attribution.assign_rep_by_date(lines, t, "k", "day", source="Logiquip")
    assert {r.id: r.sales_rep for r in out.collect()} == {1: None, 2: "A", 3: "B", 4: None,
                                                           5: None}


def test_null_start_never_matches_and_gaps_stay_empty(spark):
    t = rules(spark, [(1, "Ternio", "Client Name", "C", "A", None, None),
                      (2, "Ternio", "Client Name", "C", "B", "2025-01-01", "2025-01-31"),
                      (3, "Ternio", "Client Name", "C", "D", "2025-03-01", None)])
    lines = spark.createDataFrame([(1, "C", d("2025-01-15")), (2, "C", d("2025-02-15")),
                                   (3, "C", d("2026-01-01"))], "id int, k string, day date")
    out = attribution.assign_rep_by_date(lines, t, "k", "day", source="Ternio")
    assert {r.id: r.sales_rep for r in out.collect()} == {1: "B", 2: None, 3: "D"}


def test_first_match_keeps_line_count(spark):
    t = rules(spark, [(5, "Cygnus", "Name", "Acme", "Z", None, None),
                      (2, "Cygnus", "Name", "Acme", "Y", None, None),
                      (3, "Cygnus", "Name", "Bolt", "X", None, None)])
    lines = spark.createDataFrame([("Acme",), ("Acme",), ("Bolt",), ("None",), (None,)], "k string")
    out = attribution.assign_rep(lines, t, "k", source="Cygnus")
    assert out.count() == 5
    assert sorted((r.k or "", r.sales_rep or "") for r in out.collect()) == [
        ("", ""), ("Acme", "Y"), ("Acme", "Y"), ("Bolt", "X"), ("None", "")]


def test_service_map_last_rule_wins(spark):
    m = spark.createDataFrame([(1, "Repair ", "Scope Care"), (2, "Repair", "Field Service"),
                               (3, "Blank", None)], "rule_no bigint, service_line string, "
                                                    "product_line string")
    lines = spark.createDataFrame([("Repair",), (" Blank",), ("repair",)], "svc string")
    out = attribution.map_product_line(lines, m, "svc")
    assert sorted((r.svc, r.product_line) for r in out.collect()) == [
        (" Blank", ""), ("Repair", "Field Service"), ("repair", "")]


def test_timeline_segments_do_not_overlap(spark):
    t = rules(spark, [(1, "S", "f", "K", "A", "2025-01-01", "2025-06-30"),
                      (2, "S", "f", "K", "B", "2025-03-01", None),
                      (3, "S", "f", "K", "C", "2024-01-01", "2025-02-15")])
    tl = attribution.rep_timeline(t).orderBy("seg_from").collect()
    for a, b in zip(tl, tl[1:]):
        assert a.seg_until is not None and a.seg_until < b.seg_from
    assert tl[-1].seg_until is None
    # 2025-02-01 is covered by rules 1 and 3: rule 1 wins.
    seg = [s for s in tl if s.seg_from <= dt.date(2025, 2, 1)
           and (s.seg_until is None or dt.date(2025, 2, 1) <= s.seg_until)]
    assert [s.sales_rep for s in seg] == ["A"]
