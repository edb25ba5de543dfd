"""A manifest of a dataset by which any row can be checked against one digest.

The rows of a group are the leaves of a tree: every three neighbours are hashed
together, then every three of the results, until one digest is left.  The groups'
digests are hashed together the same way.  A row's proof is the digests beside its
way to the root.

Fixed offsets find them.  A node's digest stands in the row of its first leaf, so on
level k the neighbours of a node are 3 ** k rows away; its place among the three, and
where the rows end, say which of them count.  Blocks of 729 leaves hold six whole levels, so
windows never see more rows than that.  The blocks' digests are the leaves of the
next round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierline.llm.positions import in_order, numbered
from tierline.llm.text import pack
from tierline.session import Scratch

FANOUT = 3
LEVELS = 6
BLOCK = FANOUT ** LEVELS
PATH = "array<struct<left:string,right:string>>"


def digest(*parts: Column) -> Column:
    """SHA-256 of the parts' bytes, one after the other, in hexadecimal."""
    return F.sha2(F.concat(*[p.cast("binary") for p in parts]), 256)


def row_digest(*values: Column) -> Column:
    """Digest of a row's values.  Each is written with its length, so that no two rows read the same; null is '-'."""
    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return digest(*map(part, values))


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest and the digests beside its way lead to."""
    return F.aggregate(path, leaf, lambda node, beside: digest(beside["left"], node, beside["right"]))


def siblings(path: Column) -> Column:
    """All digests of a proof in one text: level by level, from left to right."""
    return F.array_join(F.transform(path, lambda beside: F.concat(beside["left"], beside["right"])), "")


def _blocks(nodes: DataFrame) -> DataFrame:
    """``nodes`` with ``block``, the ``beside`` digests within it and, in its first row, ``top``, its digest."""
    nodes = nodes.withColumn("block", F.floor(F.col("pos") / BLOCK)).withColumn("node", F.col("hash"))
    window = Window.partitionBy("tree", "block").orderBy("pos")
    pos, node = F.col("pos"), F.col("node")
    for level in range(LEVELS):
        step = FANOUT ** level
        slot = F.floor(pos / step) % FANOUT
        left = [F.when(slot >= k, F.lag(node, k * step).over(window)) for k in range(FANOUT - 1, 0, -1)]
        right = [F.when(slot + k < FANOUT, F.lead(node, k * step).over(window)) for k in range(1, FANOUT)]
        several = F.col("n") > step
        nodes = nodes.withColumn("_beside", F.when(several & (pos % step == 0), F.struct(
            F.concat_ws("", *left).alias("left"), F.concat_ws("", *right).alias("right"))))
        nodes = nodes.withColumn("node", F.when(pos % (FANOUT * step) == 0, F.when(
            several, digest(node, F.col("_beside.right"))).otherwise(node))).withColumnRenamed("_beside", f"_beside{level}")
    so_far = window.rowsBetween(Window.unboundedPreceding, 0)
    beside = F.array(*[F.last(f"_beside{k}", ignorenulls=True).over(so_far) for k in range(LEVELS)])
    return (nodes.withColumn("beside", F.filter(beside, lambda b: b.isNotNull())).withColumnRenamed("node", "top")
            .drop(*[f"_beside{k}" for k in range(LEVELS)]))


def _rounds(leaves: DataFrame, scratch: Scratch) -> list[DataFrame]:
    """The leaves, their blocks' digests as new leaves, and so on until each tree has one."""
    rounds, most = [leaves], leaves.agg(F.max("n")).first()[0] or 0
    while most > 1:
        rounds.append(scratch.keep(_blocks(rounds[-1]).where(F.col("pos") % BLOCK == 0).select(
            "tree", F.col("block").alias("pos"), F.ceil(F.col("n") / BLOCK).alias("n"), F.col("top").alias("hash")), "blocks"))
        most = -(-most // BLOCK)
    return rounds


def _descend(rounds: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with ``path`` and the other columns of ``tops``, which has a row for each tree."""
    more = [c for c in tops.columns if c not in ("tree", "path")]
    above = tops.withColumn("pos", F.lit(0).cast("long"))
    for nodes in rounds[-2::-1]:
        above = above.select(F.col("tree").alias("_tree"), F.col("pos").alias("_pos"), F.col("path").alias("_path"), *more)
        above = (_blocks(nodes).join(above, (F.col("tree") == F.col("_tree")) & (F.col("block") == F.col("_pos")))
                 .withColumn("path", F.concat("beside", "_path")).drop("beside", "top", "block", "_tree", "_pos", "_path"))
    if len(rounds) == 1:
        return rounds[0].join(above.drop("pos"), "tree")
    return above


def with_proofs(rows: DataFrame, leaf: str, id: str = "doc_id", group: str = "source") -> DataFrame:
    """``row`` (the columns of ``rows``), ``subroot`` (its group's digest), ``root`` and ``path``.

    ``leaf`` names the column with each row's digest.  Leaves are in order of ``id``
    (nulls first; equal ones by digest), groups by name (null first).  A group of one
    row has that row's digest.  ``fold(leaf, path)`` gives the root.  No rows give no rows.
    """
    scratch = Scratch(rows.sparkSession, "merkle")
    # Stored first, as finding the ranges to sort by reads the rows once more than sorting them.
    packed = scratch.keep(pack(rows, tree=in_order(F.col(f"`{group}`").cast("string")), hash=F.col(f"`{leaf}`"),
                               _id=F.col(f"`{id}`")), "leaves")
    leaves = numbered(packed, "tree", ["_id", "hash"], scratch, ["tree", "hash", "row"])
    inner = _rounds(leaves, scratch)
    groups = numbered(inner[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "hash"),
                      "tree", ["name"], scratch)
    outer = _rounds(groups, scratch)
    root = outer[-1].select("tree", F.array().cast(PATH).alias("path"), F.col("hash").alias("root"))
    subroots = scratch.keep(_descend(outer, root).select(
        F.col("name").alias("tree"), "path", F.col("hash").alias("subroot"), "root"), "groups")
    return _descend(inner, subroots).select("row", "subroot", "root", "path")
