"""The tree of shared beginnings against one built in memory, over invented conversations."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tierline.llm import prefix_tree


def expected(rows, more=()):
    convs = defaultdict(list, {c: [] for c in more})
    for conv, turn, role, text in rows:
        if conv is not None:
            convs[conv].append(((turn is not None, turn or 0), role or "", text or ""))
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv, turns in convs.items():
        turns = tuple(t[1:] for t in sorted(turns))
        ends[turns].append(conv)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
            if depth:
                children[turns[:depth - 1]].add(turns[:depth])
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[n] for n in below) or 1
        saved[node] = (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0) + sum(saved[n] for n in below)
    return sorted((min(m), len(n), str(min(members[n[:-1]]) if n else None), len(m), len(children[n]), leaves[n], saved[n],
                   hashlib.sha256(",".join(map(str, sorted(ends[n]))).encode()).hexdigest()) for n, m in members.items())


def found(tree):
    return sorted((r.conv_id, r.depth, str(r.parent_conv_id), r.n_convs, r.n_children, r.n_leaves, r.saved, r.ends_sha256)
                  for r in tree.collect())


@pytest.mark.parametrize("block, ids, many", [(1000, 10_000, 1000), (4, 3, 2)])
def test_tree_equals_one_built_in_memory(monkeypatch, spark, block, ids, many):
    for name, value in (("BLOCK", block), ("IDS", ids), ("MANY", many)):
        monkeypatch.setattr(prefix_tree, name, value)
    rng = random.Random(5)
    rows = [(c, t, "user" if t % 2 else "assistant", rng.choice(["a", "b", "é" * 4]))
            for c in range(60) for t in range(rng.choice([1, 2, 3, 6, 8]))]
    long = [(100, t, "user", f"turn {t}") for t in range(45)]
    rows += long + [(101, *r[1:]) for r in long[:30]] + [(102, *r[1:]) for r in long]
    rows += [(200, None, None, None), (200, None, None, None), (201, 5, None, ""), (201, 5, "user", "tie"), (None, 1, "user", "x"),
             (-3, 0, "user", "a")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    more = spark.createDataFrame([(7,), (300,), (None,)], "conv_id bigint")
    tree = prefix_tree.prefix_tree(turns.withColumn("pos", F.lit(0)).withColumn("depth", F.lit("x")), more)
    assert found(tree) == expected(rows, [300])


def test_no_turns(spark):
    turns = spark.createDataFrame([], "conv_id bigint, turn int, role string, text string")
    assert prefix_tree.prefix_tree(turns).count() == 0
    only = prefix_tree.prefix_tree(turns, spark.createDataFrame([(4,), (2,)], "conv_id bigint"))
    assert found(only) == [(2, 0, "None", 2, 0, 1, 0, hashlib.sha256(b"2,4").hexdigest())]
