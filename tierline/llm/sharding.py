"""Shards of near-equal bytes by a k-d tree over document metadata.

The rows are split in two along the dimension in which they spread widest, at
the median weighted by bytes, then each half again, until a leaf holds the bytes
of one shard.  Rows near each other in the metadata so land in one shard.

Medians are found without sorting or collecting rows: a job sums the bytes of
all nodes of a level by coarse bins of the node's dimension, then by finer bins
inside the bin where the half is reached.  Each job returns at most ``BINS``
sums a node.  Ties are cut by the text's checksum and then by id, so a cut exists
at any size of a group of equal rows, and equal texts stay together unless their
group lies across a cut.
"""

from __future__ import annotations

from functools import reduce
from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierline.llm.text import pack
from tierline.session import Scratch

SHARDS = 16
BINS = 1 << 12
# A position has 60 bits: 20 of the dimension, 24 of the checksum, 16 of the id's hash.
POSITION_BITS = 60
# A cut may miss the half by this share of a node's bytes.
TOLERANCE = 0.0005


def _spread(dimension: str, bounds: dict) -> Column:
    """The dimension scaled to 0 ... 2**20 - 1; nulls count as the smallest."""
    low, high = bounds[f"low_{dimension}"], bounds[f"high_{dimension}"]
    if low is None or high == low:
        return F.lit(0).cast("long")
    return F.coalesce(F.floor((F.col(dimension) - F.lit(low)) / F.lit(high - low) * ((1 << 20) - 1)), F.lit(0)).cast("long")


def _cuts(rows: DataFrame) -> dict[int, int]:
    """Per node the position from which rows go to its upper half."""
    found: dict[int, int] = {}
    # Per node still searched: the bin its half lies in, the bytes below that, the bytes in all.
    searched: dict[int, tuple[int, int, int]] = {}
    step = BINS.bit_length() - 1
    for shift in range(POSITION_BITS - step, -1, -step):
        first = not searched
        within = rows if first else rows.where(reduce(lambda a, b: a | b, [
            (F.col("node") == node) & (F.shiftright("position", shift + step) == start)
            for node, (start, _, _) in searched.items()]))
        bins: dict[int, list[tuple[int, int]]] = {}
        for r in within.groupBy("node", F.shiftright("position", shift).alias("bin")).agg(
                F.sum("size").alias("size")).collect():
            bins.setdefault(r.node, []).append((r.bin, r["size"]))
        for node, sizes in bins.items():
            _, below, total = (0, 0, sum(s for _, s in sizes)) if first else searched[node]
            for at, size in sorted(sizes):
                if 2 * (below + size) >= total:
                    break
                below += size
            # Cut at the nearer end of that bin, and look inside it if that isn't near enough.
            low, high = total - 2 * below, 2 * (below + size) - total
            found[node] = (at if low <= high else at + 1) << shift
            searched[node] = (at, below, total)
            if min(low, high) <= 2 * TOLERANCE * total:
                del searched[node]
        if not searched:
            break
    return found


def shard(docs: DataFrame, dimensions: dict[str, Column], size: Column, group: Column, id: Column,
          shards: int = SHARDS) -> DataFrame:
    """``row`` (all columns of ``docs``), ``size``, ``shard`` (from 0) and ``slot`` (from 0, gapless in a shard).

    ``dimensions`` are numbers per row, ``size`` its bytes (a positive number),
    ``group`` a checksum that equal rows share.  ``shards`` is a power of two.
    Null values of a dimension lie at its low end.  Repeated rows each get a slot.
    """
    if shards & (shards - 1):
        raise ValueError("the number of shards must be a power of two")
    scratch = Scratch(docs.sparkSession, "shards")
    names = [f"d{k}" for k in range(len(dimensions))]
    rows = pack(docs, size=size, group=group, mixed=F.xxhash64(id), **{
        n: c.cast("double") for n, c in zip(names, dimensions.values())})

    rows = scratch.keep(rows.withColumn("node", F.lit(0)), "rows")
    whole: dict | None = None
    for _ in range(shards.bit_length() - 1):
        extent = {r.node: r.asDict() for r in rows.groupBy("node").agg(*[
            f(n).alias(f"{k}_{n}") for n in names for k, f in (("low", F.min), ("high", F.max), ("sd", F.stddev_pop))
        ]).collect()}
        if not extent:
            break
        whole = whole or extent[0]
        spread = F.lit(0).cast("long")
        for node, found in extent.items():
            widest = max(names, key=lambda n: (found[f"sd_{n}"] or 0.0) / (whole[f"sd_{n}"] or 1.0))
            spread = F.when(F.col("node") == node, _spread(widest, found)).otherwise(spread)
        placed = rows.withColumn("position", F.shiftleft(spread, 40) + F.shiftleft(
            F.pmod("group", F.lit(1 << 24)), 16) + F.pmod("mixed", F.lit(1 << 16)))
        upper = F.lit(0)
        for node, cut in _cuts(placed).items():
            upper = F.when(F.col("node") == node, (F.col("position") >= cut).cast("int")).otherwise(upper)
        halves = scratch.keep(placed.withColumn("node", 2 * F.col("node") + upper).drop("position"), "rows")
        scratch.drop(rows)
        rows = halves
    return _with_slots(rows.select("row", "size", F.col("node").alias("shard"), "mixed"))


def _with_slots(rows: DataFrame) -> DataFrame:
    """Numbers the rows of each shard in small parts; each starts where the one before ends."""
    parts = isqrt(rows.count()) + 1
    parted = rows.withColumn("part", F.pmod(F.shiftright("mixed", 16), F.lit(parts)))
    starts = (parted.groupBy("shard", "part").count()
              .withColumn("start", F.sum("count").over(Window.partitionBy("shard").orderBy("part")) - F.col("count")))
    number = F.row_number().over(Window.partitionBy("shard", "part").orderBy("mixed"))
    return (parted.withColumn("number", number).join(starts, ["shard", "part"])
            .select("row", "size", "shard", (F.col("start") + F.col("number") - 1).alias("slot")))


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Shard and slot of every document; shards hold near-equal bytes."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{base}/documents.parquet").select(
        "doc_id", "lang", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("crc"))
    placed = shard(docs, {"language": F.pmod(F.hash("lang"), F.lit(1000)), "length": F.log2("size")},
                   F.col("size"), F.col("crc"), F.col("doc_id"))
    return placed.select("row.doc_id", "size", F.col("row.crc").alias("text_crc32"), F.lit("bytes").alias("law"),
                         "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
