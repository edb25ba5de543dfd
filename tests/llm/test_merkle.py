"""The manifest's digests and proofs against trees built one group at a time in memory."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from tierline.llm import merkle


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """Root of a list of digests, and each leaf's siblings to the left and right on its way there."""
    proofs = [[] for _ in leaves]
    level = [(leaf, [k]) for k, leaf in enumerate(leaves)]
    while len(level) > 1:
        above = []
        for k in range(0, len(level), 3):
            run = level[k:k + 3]
            for at, (_, below) in enumerate(run):
                for leaf in below:
                    proofs[leaf].append(("".join(h for h, _ in run[:at]), "".join(h for h, _ in run[at + 1:])))
            above.append((digest(*[h for h, _ in run]), [leaf for _, below in run for leaf in below]))
        level = above
    return level[0][0], proofs


def expected(rows):
    groups = {}
    for id, group, leaf in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2])):
        groups.setdefault(group, []).append((id, leaf))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    inner = [tree([leaf for _, leaf in groups[g]]) for g in names]
    root, outer = tree([subroot for subroot, _ in inner])
    return sorted((str(id), leaf, subroot, root, below + above)
                  for g, (subroot, proofs), above in zip(names, inner, outer)
                  for (id, leaf), below in zip(groups[g], proofs))


def test_manifest_equals_trees_built_in_memory(spark):
    # One group spans several blocks and partitions; others have one row, no name, or a name beyond ASCII.
    rows = [(k, "large" if k % 3 else ["a", None, "é", "Z", "", "b", "c"][k % 7], digest(str(k))) for k in range(3000)]
    rows += [(4000, "alone", digest("x")), (7, "large", digest("y")), (7, "large", digest("y")), (None, "a", digest("z"))]
    table = spark.createDataFrame(rows, "doc_id bigint, source string, leaf string").withColumn("n", F.lit(1)).withColumn(
        "path", F.lit("clash"))
    found = merkle.with_proofs(table, "leaf").withColumn("folded", merkle.fold(F.col("row.leaf"), F.col("path"))).collect()
    assert sorted((str(r.row.doc_id), r.row.leaf, r.subroot, r.root, [tuple(p) for p in r.path]) for r in found) == expected(rows)
    assert all(r.folded == r.root and r.row.path == "clash" for r in found)


def test_small_and_empty_tables(spark):
    table = spark.createDataFrame([(1, None, digest("x"))], "doc_id bigint, source string, leaf string")
    only = merkle.with_proofs(table, "leaf").first()
    assert (only.subroot, only.root, only.path) == (digest("x"), digest("x"), [])
    assert merkle.with_proofs(table.limit(0), "leaf").count() == 0


def test_row_digest_tells_nulls_and_borders_apart(spark):
    values = [("a", "b"), ("ab", ""), ("", "ab"), (None, "ab"), ("ab", None), ("-", "ab"), ("é", "1:a")]
    table = spark.createDataFrame(values, "a string, b string").withColumn("d", merkle.row_digest(F.col("a"), F.col("b")))
    rows = table.collect()
    assert len({r.d for r in rows}) == len(values)
    assert rows[0].d == digest("1:a1:b") and rows[3].d == digest("-2:ab") and rows[6].d == digest("2:é3:1:a")
