"""Alignment, and what goes from later documents."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tierline.llm import line_dedup
from tierline.session import Scratch


def test_alignment_is_a_common_subsequence_in_order():
    rng = random.Random(1)
    for _ in range(500):
        a = [rng.randrange(12) for _ in range(rng.randrange(25))]
        b = [x for x in a if rng.random() < 0.8] + [rng.randrange(12) for _ in range(rng.randrange(5))]
        found = line_dedup.align(a, b)
        assert all(a[x] == b[y] for x, y in found)
        assert all(p[0] < q[0] and p[1] < q[1] for p, q in zip(found, found[1:]))
        for p, q in zip([(-1, -1), *found], [*found, (len(a), len(b))]):
            assert not set(a[p[0] + 1:q[0]]) & set(b[p[1] + 1:q[1]])
    assert len(line_dedup.align(list(range(99)), [*range(50), 200, *range(50, 99)])) == 99


def test_a_line_that_one_document_repeats_is_aligned():
    assert line_dedup.common_blocks([2, 1, 4, 1, 6], [8, 1, 10]) == [1]
    assert line_dedup.common_blocks([8, 1, 10], [2, 1, 4, 1, 6]) == [1]


def line(k):
    return f"line number {k} has several words"


def test_shared_blocks_go_from_later_documents(documents):
    first = "\n".join([line(1), "short", line(2), line(3)])
    texts = {1: first, 2: first, 3: "\n".join(["own words stand here first of all", line(1), "short", line(2), "end"]),
             4: "short\nshort", 5: "short", 6: None, 7: "", 8: "\n".join(line(k) for k in range(100, 3000)),
             9: f"  {line(3)}\r\nnew ending that nobody else has"}
    docs = documents([*texts.items(), (2, first), (None, first)]).withColumn("kept", F.lit(1))
    rows = {r.row.doc_id: r.kept for r in line_dedup.remove_repeated_lines(docs).collect()}
    expected = texts | {2: "", 3: "own words stand here first of all\nend", 9: "new ending that nobody else has",
                        None: first}
    assert rows == expected
    left = line_dedup.drop_repeated_lines(docs)
    assert left.dtypes == docs.dtypes
    ids = sorted(str(r.doc_id) for r in left.collect())
    assert ids == sorted(str(k) for k in [*texts, None] if k != 2)
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_copies_go_whole_when_the_first_holder_has_the_lines_in_another_order(documents):
    a, b, c = line(1), line(2), line(3)
    texts = [f"{a}\n{b}", f"{b}\nshort\n{a}", f"{b}\nshort\n{a}", f"{a}\n{b}", f"{b}\nshort\n{a}\n{c}", f"{b}\nshort\n{a}"]
    rows = line_dedup.remove_repeated_lines(documents(enumerate(texts))).collect()
    kept = {r.row.doc_id: r.kept for r in rows}
    assert [kept[k] for k in (0, 2, 3, 5)] == [texts[0], "", "", ""]


def test_nearest_holders_across_partitions(spark):
    rng = random.Random(4)
    held = sorted({(rng.choice([1, 1, 1, 3, 5, 7]), rng.randrange(-500, 500)) for _ in range(900)})
    table = spark.createDataFrame(held, "line bigint, id bigint").repartition(5)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = line_dedup.nearest_holders(table, Scratch(spark, "test"))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sorted((r.id, r.first) for r in found.collect()) == sorted(
        (b[1], a[1]) for a, b in zip(held, held[1:]) if a[0] == b[0])


def test_one_rule_for_any_number_of_holders(documents):
    """150 documents share a line, in blocks of their own order; each but the first loses what aligns."""
    texts = [f"{line(k + 10)}\n{line(0)}\n{line(k + 500)}\n{line(0)}" for k in range(150)]
    kept = {r.row.doc_id: r.kept for r in line_dedup.remove_repeated_lines(documents(enumerate(texts))).collect()}
    assert kept == {k: t if k == 0 else f"{line(k + 10)}\n{line(k + 500)}" for k, t in enumerate(texts)}


def test_removed_lines_equal_alignments_made_in_memory(documents):
    rng = random.Random(9)
    texts = ["\n".join(line(int(rng.paretovariate(0.7))) for _ in range(rng.randrange(12))) for _ in range(80)]
    texts += [texts[5]] * 3 + ["short"] * 3
    split = [t.split("\n") for t in texts]
    long = [[x if x.startswith("line") else None for x in lines] for lines in split]
    expected = {}
    for id, lines in enumerate(long):
        others = set()
        for x in set(lines) - {None}:
            holders = [k for k in range(id) if x in long[k]]
            others |= {holders[0], holders[-1]} if holders else set()
        copies = [k for k in range(id) if texts[k] == texts[id] and any(lines)]
        others |= {copies[0], copies[-1]} if copies else set()
        code = {x: 2 * k + 1 if x.startswith("line") else 2 * k for k, x in enumerate(sorted({x for s in split for x in s}))}
        gone = {b for k in others for b in line_dedup.common_blocks([code[x] for x in split[k]], [code[x] for x in split[id]])}
        expected[id] = "\n".join(x for k, x in enumerate(split[id]) if k not in gone)
    rows = line_dedup.remove_repeated_lines(documents(enumerate(texts))).collect()
    assert {r.row.doc_id: r.kept for r in rows} == expected
