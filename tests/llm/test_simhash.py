"""Fingerprints, links and components against a plain comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tierline.llm import simhash
from tierline.llm.components import components
from tierline.session import Scratch


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes, links):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("text", [None, "", " \n\t ", "One", "A b C d e F g", "Ünder ÄB\x0bx y z q r", "w " * 70_000])
def test_fingerprint(text):
    assert simhash.fingerprint(None if text is None else text.encode(), 4) == plain_fingerprint(text)


def prints_near_each_other(rng, n):
    out = [rng.getrandbits(64) for _ in range(n // 3)]
    while len(set(out)) < n:
        x = rng.choice(out)
        for _ in range(rng.randint(1, 6)):
            x ^= 1 << rng.randrange(64)
        out.append(x)
    return sorted(set(out))


@pytest.mark.parametrize("full_key", [20_000, 3])
def test_links_connect_the_same_documents_as_all_pairs(spark, full_key):
    """With a small ``full_key`` nearly every key goes on to longer chains."""
    prints = prints_near_each_other(random.Random(5), 900)
    df = spark.createDataFrame([(int(np.uint64(p).view(np.int64)), i) for i, p in enumerate(prints)],
                               "fingerprint bigint, node bigint")
    links = simhash.near_links(df, 4, Scratch(spark, "test"), full_key).collect()
    pairs = [(i, j) for i in range(len(prints)) for j in range(i)
             if (prints[i] ^ prints[j]).bit_count() <= 4]
    nodes = range(len(prints))
    assert {tuple(sorted(x)) for x in links} <= {tuple(sorted(x)) for x in pairs}
    assert plain_components(nodes, links) == plain_components(nodes, pairs)


def test_a_large_group_of_near_copies_gives_few_links(spark):
    rng = random.Random(2)
    center = rng.getrandbits(64)
    prints = {center} | {center ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(900)}
    df = spark.createDataFrame([(int(np.uint64(p).view(np.int64)), i) for i, p in enumerate(prints)],
                               "fingerprint bigint, node bigint")
    links = simhash.near_links(df, 4, Scratch(spark, "test"))
    assert links.count() < 25 * len(prints)


def test_components(spark):
    rng = random.Random(1)
    links = [(k, k + 1) for k in range(40)] + [(100, x) for x in range(101, 160)]
    links += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)] + [(7, 7)]
    found = {r.node: r.component for r in components(
        spark.createDataFrame(links, "a bigint, b bigint"), Scratch(spark, "test")).collect()}
    assert found == plain_components({x for a, b in links for x in (a, b)}, links)


def test_odd_rows(spark, documents):
    long = " ".join(f"w{k % 977}" for k in range(30_000))
    docs = documents([(5, "a b c d e"), (3, "A B c d e"), (3, "A B c d e"), (9, None), (8, " "), (2, long),
                      (None, long), (None, "alone in the table")]).withColumn("component_id", F.lit("x"))
    rows = sorted(((r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()), key=str)
    assert rows == sorted([(5, 3), (3, 3), (3, 3), (9, 8), (8, 8), (2, 2), (None, 2), (None, None)], key=str)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["2", "3", "3", "8", "None", "None"]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
