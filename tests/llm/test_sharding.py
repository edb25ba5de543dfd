"""Shards hold near-equal bytes, whatever the table looks like."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tierline.llm import sharding


def shards_of(docs, shards=16):
    size = (F.octet_length(F.coalesce("text", F.lit(""))) + 1).cast("long")
    return sharding.shard(docs, {"source": F.pmod(F.hash("source"), F.lit(50)), "length": F.col("n_chars")}, size,
                          F.crc32(F.coalesce("text", F.lit("")).cast("binary")), F.col("doc_id"), shards).collect()


def check(rows, total, most_apart):
    assert len(rows) == total
    sizes = {}
    for r in rows:
        sizes.setdefault(r.shard, []).append(r)
    for part in sizes.values():
        assert sorted(r.slot for r in part) == list(range(len(part)))
    loads = [sum(r["size"] for r in sizes.get(k, [])) for k in range(16)]
    assert max(loads) - min(loads) <= most_apart
    return sizes


def test_near_equal_bytes_and_equal_texts_together(documents):
    rng = random.Random(1)
    texts = [f"{k} " + "x" * int(rng.paretovariate(1.5) * 20) for k in range(4000)]
    docs = documents([(k, rng.choice(texts[:300]) if k % 5 == 0 else t[:2000]) for k, t in enumerate(texts)])
    rows = shards_of(docs)
    check(rows, 4000, 4000)
    homes = {}
    for r in rows:
        homes.setdefault(r.row.text, set()).add(r.shard)
    assert sum(len(h) > 1 for h in homes.values()) <= 15


def test_one_text_in_most_rows_is_split(documents):
    docs = documents([(k, "the same text" if k % 4 else f"other {k}") for k in range(3000)])
    check(shards_of(docs), 3000, 600)


def test_odd_rows(documents):
    docs = documents([(1, None), (1, None), (None, "x"), (4, "y" * 10_000), (5, "")]).withColumn("shard", F.lit("z"))
    rows = shards_of(docs)
    assert len(rows) == 5 and {r.row.shard for r in rows} == {"z"}
    assert shards_of(docs.limit(0)) == []
    assert {(r.shard, r.slot) for r in shards_of(docs, 1)} == {(0, k) for k in range(5)}
