"""The tree of shared beginnings of conversations, with totals for every subtree.

Conversations that start with the same turns share the nodes of these turns, so a
node is a distinct sequence of first turns.  A prefix is known by two 64-bit hashes,
each the exclusive or of its turns' hashes, which also depend on the turn's place.
A running exclusive or gives them for every turn at once, in blocks where a conversation is long.

Subtree totals come from parallel tree contraction.  Each round first rakes: every
leaf hands its total to its parent and goes.  Then it compresses: of the nodes in
unary chains, every second one hands what it has to its parent and goes, and its
child moves up.  A node is named by its smallest conversation and its depth; a bit of
the two depths tells which node of a neighbouring pair goes.  So chains halve each
round, and the number of rounds grows with the logarithm of the depth.  When nothing
is left, the compressed nodes come back, last ones first: each total is what the node
had plus the total of its child.

Every join is on a key that occurs once on each side, and what a node's children hand
up is summed before it moves.  So a node with very many children burdens no task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierline.llm.positions import numbered
from tierline.operators.joins import sized_broadcast
from tierline.session import Scratch

# Turns of a conversation that one window covers, and ids that one text lists at most.
BLOCK = 1000
IDS = 10_000
# Children from which a parent's name is broadcast to them.
MANY = 1000
NOTHING = hashlib.sha256(b"").hexdigest()


def _xor(a: str, b: str) -> Column:
    return F.col(a).bitwiseXOR(F.coalesce(F.col(b), F.lit(0)))


def prefixes(turns: DataFrame, conv: str, order: list[str], role: str, text: str, scratch: Scratch) -> DataFrame:
    """(conv, depth, a, b, up_a, up_b, bytes, last): each turn's prefix, the one before it, and the text's bytes."""
    said = [F.coalesce(F.col(f"`{c}`"), F.lit("")) for c in (role, text)]
    placed = numbered(turns.where(F.col(f"`{conv}`").isNotNull()).select(
        F.col(f"`{conv}`").cast("long").alias("conv"), *[F.col(f"`{c}`").alias(f"_order{k}") for k, c in enumerate(order)],
        said[0].alias("_role"), said[1].alias("_text"), F.octet_length(said[1]).cast("long").alias("bytes"),
        F.xxhash64(*said).alias("_a"), F.xxhash64(F.lit(1), *said).alias("_b")),
        "conv", [*[f"_order{k}" for k in range(len(order))], "_role", "_text"], scratch, ["conv", "bytes", "_a", "_b"])
    rows = scratch.keep(placed.select(
        "conv", (F.col("pos") + 1).alias("depth"), "bytes", (F.col("pos") + 1 == F.col("n")).alias("last"),
        F.floor(F.col("pos") / BLOCK).alias("block"), F.xxhash64("pos", "_a", "_b").alias("x"),
        F.xxhash64(F.lit(1), "pos", "_a", "_b").alias("y")), "turns")
    # Only conversations longer than a block have something before one.
    earlier = Window.partitionBy("conv").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy("conv", "block").agg(F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"))
              .select("conv", "block", F.bit_xor("x").over(earlier).alias("before_x"), F.bit_xor("y").over(earlier).alias("before_y"))
              .where("block > 0"))
    so_far = Window.partitionBy("conv", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    return (rows.withColumn("a", F.bit_xor("x").over(so_far)).withColumn("b", F.bit_xor("y").over(so_far))
            .join(sized_broadcast(scratch.keep(before, "before")), ["conv", "block"], "left")
            .withColumn("a", _xor("a", "before_x")).withColumn("b", _xor("b", "before_y"))
            .select("conv", "depth", "a", "b", _xor("a", "x").alias("up_a"), _xor("b", "y").alias("up_b"), "bytes", "last"))


def id_digests(members: DataFrame) -> DataFrame:
    """(depth, a, b, ends): SHA-256 of the comma-joined ids of the conversations that end at each prefix.

    Ids are joined in texts of neighbouring ones first.  A digest reads these in order,
    one at a time, so that even the ids of very many equal conversations need little memory.
    """
    key = ["depth", "a", "b"]
    texts = members.groupBy(*key, F.floor(F.col("conv") / IDS).alias("range")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_set("conv")), lambda c: c.cast("string")), ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, state = None, None
        for batch in batches:
            done: list[tuple] = []
            for *node, ids in zip(*[batch.column(c).to_pylist() for c in [*key, "ids"]]):
                if node == at:
                    state.update(b",")
                else:
                    if state:
                        done.append((*at, state.hexdigest()))
                    at, state = node, hashlib.sha256()
                state.update(ids.encode())
            yield pa.RecordBatch.from_pylist([dict(zip([*key, "ends"], row)) for row in done], schema)
        if state:
            yield pa.RecordBatch.from_pylist([dict(zip([*key, "ends"], (*at, state.hexdigest())))], schema)

    schema = pa.schema([("depth", pa.int64()), ("a", pa.int64()), ("b", pa.int64()), ("ends", pa.string())])
    return (texts.repartition(*key).sortWithinPartitions(*key, "range")
            .mapInArrow(run, "depth bigint, a bigint, b bigint, ends string"))


def subtree_totals(tree: DataFrame, depth: int, scratch: Scratch) -> DataFrame:
    """(conv, depth, leaves, saved): for every node the leaves of its subtree and the sum of ``own`` in it.

    ``tree`` has a row for each node (conv, depth) with its parent (up_conv, up_depth; null
    for a root), its number of children ``n`` and ``own``; ``depth`` is the greatest depth.
    """
    node, up = ["conv", "depth"], ["up_conv", "up_depth"]
    # ``c`` and ``d`` are the exclusive or of the children's names: the name itself where there is one child.
    children = tree.where("up_conv is not null").groupBy(*up).agg(F.bit_xor("conv").alias("c"), F.bit_xor("depth").alias("d"))
    now = scratch.keep(tree.join(children.toDF(*node, "c", "d"), node, "left").select(
        *node, *up, "n", F.coalesce("c", F.lit(0)).alias("c"), F.coalesce("d", F.lit(0)).alias("d"),
        (F.col("n") == 0).cast("long").alias("leaves"), F.col("own").cast("decimal(38,0)").alias("saved")), "active")
    raked, compressed = [], []
    while not now.isEmpty():
        leaves = now.where("n = 0")
        raked.append(leaves.select(*node, "leaves", "saved"))
        gifts = leaves.where("up_conv is not null").groupBy(*up).agg(
            F.count("*"), F.bit_xor("conv"), F.bit_xor("depth"), F.sum("leaves"), F.sum("saved"))
        left = now.where("n > 0").join(gifts.toDF(*node, "_n", "_c", "_d", "_leaves", "_saved"), node, "left").select(
            *node, *up, (F.col("n") - F.coalesce("_n", F.lit(0))).alias("n"), _xor("c", "_c").alias("c"), _xor("d", "_d").alias("d"),
            *[(F.col(v) + F.coalesce(f"_{v}", F.lit(0))).cast(t).alias(v) for v, t in (("leaves", "long"), ("saved", "decimal(38,0)"))])
        bit = 1 << len(compressed) % max(1, depth.bit_length())
        goes = (F.coalesce("n", F.lit(0)) == 1) & F.coalesce(
            (F.col("depth").bitwiseAND(bit) != 0) & (F.col("up_depth").bitwiseAND(bit) == 0), F.lit(False))
        left = scratch.keep(left.withColumn("goes", goes), "raked")
        gone = left.where("goes")
        compressed.append(gone.select(*node, "c", "d", "leaves", "saved"))
        # The child gets a new parent; the parent gets what the node had, and the child in its place.
        none = F.lit(None).cast("long")
        moves = gone.select(F.col("c").alias("conv"), F.col("d").alias("depth"), F.col("up_conv").alias("to_conv"),
                            F.col("up_depth").alias("to_depth"), F.lit(0).cast("long").alias("_c"), F.lit(0).cast("long").alias("_d"),
                            F.lit(0).cast("long").alias("_leaves"), F.lit(0).cast("decimal(38,0)").alias("_saved"))
        takes = gone.select(F.col("up_conv").alias("conv"), F.col("up_depth").alias("depth"), none.alias("to_conv"),
                            none.alias("to_depth"), _xor("conv", "c").alias("_c"), _xor("depth", "d").alias("_d"),
                            F.col("leaves").alias("_leaves"), F.col("saved").alias("_saved"))
        changes = moves.unionByName(takes).groupBy(*node).agg(
            F.max("to_conv").alias("to_conv"), F.max("to_depth").alias("to_depth"), F.bit_xor("_c").alias("_c"),
            F.bit_xor("_d").alias("_d"), F.sum("_leaves").alias("_leaves"), F.sum("_saved").alias("_saved"))
        now = scratch.keep(left.where("not goes").join(changes, node, "left").select(
            *node, F.coalesce("to_conv", "up_conv").alias("up_conv"), F.coalesce("to_depth", "up_depth").alias("up_depth"), "n",
            _xor("c", "_c").alias("c"), _xor("d", "_d").alias("d"),
            *[(F.col(v) + F.coalesce(f"_{v}", F.lit(0))).cast(t).alias(v) for v, t in (("leaves", "long"), ("saved", "decimal(38,0)"))]),
            "active")
    total = None
    for leaves, gone in zip(raked[::-1], compressed[::-1]):
        if total is not None:  # nothing is compressed in the last round
            below = total.toDF("c", "d", "_leaves", "_saved")
            leaves = leaves.unionByName(total).unionByName(scratch.keep(gone.join(below, ["c", "d"]).select(
                *node, (F.col("leaves") + F.col("_leaves")).alias("leaves"),
                (F.col("saved") + F.col("_saved")).cast("decimal(38,0)").alias("saved")), "expanded"))
        total = leaves
    return total if total is not None else now.select(*node, "leaves", "saved")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, conv: str = "conv_id",
                order: list[str] = ("turn",), role: str = "role", text: str = "text") -> DataFrame:
    """A row for each distinct sequence of first turns, the empty one included.

    ``conv_id`` is the smallest conversation that starts so and ``depth`` the number of
    turns; ``parent_conv_id`` names the sequence without its last turn.  ``n_convs``
    conversations start so, ``n_children`` sequences are one turn longer, and ``n_leaves``
    of those that start so go no further.  ``saved`` is what sharing saves in the subtree: for
    each node, the bytes of its last text once for every conversation but one.  ``ends_sha256``
    is the digest of the ids of conversations that end here.

    Turns are in order of the columns ``order`` (nulls first), then role and text; null role or text
    counts as empty.  Repeated rows are turns of their own.  Turns without a conversation are left
    out.  ``conversations`` may name more, which have no turns.  Without any there is no row.
    """
    scratch = Scratch(turns.sparkSession, "prefix-tree")
    rows = scratch.keep(prefixes(turns, conv, list(order), role, text, scratch), "prefixes")
    every = turns.select(F.col(f"`{conv}`").cast("long").alias("conv"))
    if conversations is not None:
        every = every.unionByName(conversations.select(F.col(f"`{conv}`").cast("long").alias("conv")))
    every = scratch.keep(every.where("conv is not null").distinct(), "conversations")
    silent = every.join(rows.where("last").select("conv"), "conv", "left_anti")
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    ends = rows.where("last").select("conv", "depth", "a", "b").unionByName(
        silent.select("conv", zero.alias("depth"), zero.alias("a"), zero.alias("b")))

    key = ["depth", "a", "b"]
    root = every.agg(F.min("conv").alias("conv"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        zero.alias("depth"), zero.alias("a"), zero.alias("b"), "conv", "n_convs", zero.alias("bytes"), none.alias("up_a"), none.alias("up_b"))
    nodes = scratch.keep(rows.groupBy(*key).agg(
        F.min("conv").alias("conv"), F.count("*").alias("n_convs"), F.max("bytes").alias("bytes"),
        F.max("up_a").alias("up_a"), F.max("up_b").alias("up_b")).unionByName(root), "nodes")
    children = nodes.where("up_a is not null").groupBy((F.col("depth") - 1).alias("depth"), F.col("up_a").alias("a"),
                                                       F.col("up_b").alias("b")).agg(F.count("*").alias("n"))
    nodes = scratch.keep(nodes.join(children, key, "left").withColumn("n", F.coalesce("n", F.lit(0))), "nodes")

    # Parents' names: those with many children are few, so they go to the children; the others meet them by key.
    name = nodes.where("n > 0").select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"),
                                       F.col("conv").alias("up_conv"), F.col("n").alias("_n"))
    beside = ["depth", "up_a", "up_b"]
    known = scratch.keep(nodes.join(sized_broadcast(name.where(F.col("_n") > MANY).drop("_n")), beside, "left"), "known")
    other = known.where("up_conv is null and depth > 0").drop("up_conv").join(name.where(F.col("_n") <= MANY).drop("_n"), beside)
    tree = scratch.keep(known.where("up_conv is not null or depth = 0").unionByName(other).withColumn(
        "up_depth", F.when(F.col("depth") > 0, F.col("depth") - 1)), "tree")

    deepest = tree.agg(F.max("depth")).first()[0] or 0
    totals = subtree_totals(tree.withColumn("own", (F.col("n_convs") - 1) * F.col("bytes")), deepest, scratch)
    return (tree.join(totals, ["conv", "depth"]).join(id_digests(ends), key, "left").select(
        F.col("conv").alias("conv_id"), "depth", F.col("up_conv").alias("parent_conv_id"), "n_convs",
        F.col("n").alias("n_children"), F.col("leaves").alias("n_leaves"), F.col("saved").cast("long").alias("saved"),
        F.coalesce("ends", F.lit(NOTHING)).alias("ends_sha256")))
