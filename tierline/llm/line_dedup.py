"""Lines that a document shares with an earlier one are removed, by aligning the two.

Documents that overlap are found through their lines: each later holder of a line
is paired with its first holder and with the nearest one before it, and a copy of a
whole text also with the first such text.  A patience diff aligns the pair: lines that occur
once in both and keep their order are fixed, and the gaps between are aligned the
same way.  Where no line occurs once in both, the first occurrences of a line are
matched, then the second ones, and so on.  Each run of aligned lines is a common
block and goes from the later document.  A line makes at most two pairs per holder,
however many documents have it.

Lines of fewer than ``LONG`` words say little by themselves.  They pair nothing
and go only as part of a block with a longer line.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm.text import pack, slices, words
from tierline.session import Scratch

LONG = 5


def line_hashes(text: Column) -> Column:
    """A hash of each line of a text, without white space at its ends; odd for lines of ``LONG`` words or more."""
    return F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.xxhash64(
        F.btrim(line, F.lit(" \t\r\x0b\x0c"))).bitwiseAND(-2) + (F.size(words(line)) >= LONG).cast("long"))


def _in_order(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest part of ``pairs``, sorted by the first number, in which the second rises too."""
    ends: list[int] = []
    at: list[int] = []
    before: list[int] = []
    for k, (_, b) in enumerate(pairs):
        place = bisect_left(ends, b)
        before.append(at[place - 1] if place else -1)
        ends[place:place + 1], at[place:place + 1] = [b], [k]
    out, k = [], at[-1] if at else -1
    while k >= 0:
        out.append(pairs[k])
        k = before[k]
    return out[::-1]


def _numbered(lines: list[int], start: int, end: int) -> dict[tuple[int, int], int]:
    """The place of each line from ``start`` to ``end``, by the line and the number of its occurrence."""
    seen: Counter[int] = Counter()
    out = {}
    for k in range(start, end):
        out[lines[k], seen[lines[k]]] = k
        seen[lines[k]] += 1
    return out


def align(earlier: list[int], later: list[int]) -> list[tuple[int, int]]:
    """Patience diff: (place in earlier, place in later) of the aligned lines, in order.

    No line is left that both have between the same two aligned lines.
    """
    aligned, gaps = [], [(0, len(earlier), 0, len(later))]
    while gaps:
        a, a_end, b, b_end = gaps.pop()
        while a < a_end and b < b_end and earlier[a] == later[b]:
            aligned.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and earlier[a_end - 1] == later[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            aligned.append((a_end, b_end))
        if a == a_end or b == b_end:
            continue
        once = [Counter(earlier[a:a_end]), Counter(later[b:b_end])]
        place = {earlier[k]: k for k in range(a, a_end) if once[0][earlier[k]] == 1}
        fixed = _in_order(sorted((place[later[k]], k) for k in range(b, b_end)
                                 if once[1][later[k]] == 1 and later[k] in place))
        if not fixed and once[0].keys() & once[1].keys():
            place = _numbered(earlier, a, a_end)
            fixed = _in_order(sorted((place[line], k) for line, k in _numbered(later, b, b_end).items() if line in place))
        aligned += fixed
        if fixed:
            for (x, y), (x_end, y_end) in zip([(a - 1, b - 1), *fixed], [*fixed, (a_end, b_end)]):
                gaps.append((x + 1, x_end, y + 1, y_end))
    return sorted(aligned)


def common_blocks(earlier: list[int], later: list[int]) -> list[int]:
    """Places in ``later`` of the lines in common blocks that have a long line."""
    out: list[int] = []
    block: list[int] = []
    last = (-2, -2)
    for a, b in [*align(earlier, later), (-2, -2)]:
        if (a, b) != (last[0] + 1, last[1] + 1):
            if any(later[k] & 1 for k in block):
                out += block
            block = []
        block.append(b)
        last = (a, b)
    return out


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        gone = [common_blocks(a.as_py(), b.as_py()) for a, b in zip(batch.column("earlier"), batch.column("later"))]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(gone, pa.list_(pa.int32()))], ["id", "gone"])


def _before(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row of a sorted partition with the holder before it; the first and last row also without one."""
    def rows(line, id, first):
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(id), part, np.int32)), pa.array(line), pa.array(id), first],
                                          ["part", "line", "id", "first"])

    part, last = TaskContext.get().partitionId(), None
    nobody = pa.nulls(1, pa.int64())
    for batch in batches:
        if not batch.num_rows:
            continue
        line, id = (batch.column(k).to_numpy() for k in ("line", "id"))
        if last is None:
            last = line[:1], id[:1]
            yield rows(*last, nobody)
            line, id = line[1:], id[1:]
        lines, ids = np.r_[last[0], line], np.r_[last[1], id]
        same = lines[1:] == lines[:-1]
        yield rows(line[same], id[same], pa.array(ids[:-1][same]))
        last = lines[-1:], ids[-1:]
    if last:
        yield rows(*last, nobody)


def nearest_holders(holders: DataFrame, scratch: Scratch) -> DataFrame:
    """(id, first): each holder of a line and the nearest one before it, from different (line, id).

    The holders are sorted across partitions, so that those of a frequent line are
    spread over many; pairs that lie across a border come from the partitions' ends.
    """
    found = scratch.keep(holders.repartitionByRange("line", "id").sortWithinPartitions("line", "id")
                         .mapInArrow(_before, "part int, line bigint, id bigint, first bigint"), "nearest")
    ends = sorted((r.line, r.id, r.part) for r in found.where("first is null").collect())
    across = [(b[1], a[1]) for a, b in zip(ends, ends[1:]) if a[0] == b[0] and a[2] != b[2]]
    return found.where("first is not null").select("id", "first").unionByName(
        holders.sparkSession.createDataFrame(across, "id bigint, first bigint"))


def repeated_lines(docs: DataFrame, id: str, text: str, scratch: Scratch) -> DataFrame:
    """(id, gone): the places of the lines to remove from each later document."""
    lines = scratch.keep(docs.where(F.col(f"`{id}`").isNotNull()).select(
        F.col(f"`{id}`").alias("id"), line_hashes(F.col(f"`{text}`")).alias("lines")).dropDuplicates(["id"]), "lines")
    # The hash of all lines stands behind them like one more line, which only copies of the whole text share.
    whole = F.when(F.exists("lines", lambda line: line % 2 != 0), F.xxhash64("lines").bitwiseOR(1)).otherwise(0)
    single = lines.select("id", F.explode(F.concat("lines", F.array(whole))).alias("line")).where("line % 2 <> 0").distinct()
    holders = scratch.keep(single.groupBy("line")
                           .agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1"), "holders")
    shared = scratch.keep(single.join(holders, "line"), "shared")
    pairs = (shared.where("id > first").select("id", "first")
             .unionByName(nearest_holders(shared.where("n > 2").select("line", "id"), scratch)).distinct())
    return (pairs.join(lines.withColumnRenamed("lines", "later"), "id")
            .join(lines.select(F.col("id").alias("first"), F.col("lines").alias("earlier")), "first")
            .select("id", "earlier", "later").mapInArrow(_blocks, "id bigint, gone array<int>")
            .select("id", F.explode("gone").alias("at")).groupBy("id").agg(F.collect_set("at").alias("gone")))


def remove_repeated_lines(docs: DataFrame, id: str = "doc_id", text: str = "text",
                          keep: list[str] | None = None) -> DataFrame:
    """``row`` (the ``keep`` columns of ``docs``, default all but the text), ``n_lines``, ``n_removed`` and ``kept``.

    ``kept`` is the text without the lines that go; null stays null.  The earlier
    document is the one with the smaller id.  Rows that repeat an id must repeat
    its text; they lose the same lines.  Rows without an id lose nothing.
    """
    scratch = Scratch(docs.sparkSession, "line-dedup")
    gone = scratch.keep(repeated_lines(docs, id, text, scratch), "gone")
    rows = (pack(docs, keep or [c for c in docs.columns if c != text], _id=F.col(f"`{id}`"), _text=F.col(f"`{text}`"))
            .join(gone.hint("shuffle_hash"), F.col("_id") == F.col("id"), "left").select("row", "_text", "gone"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            counts, removed, kept = [], [], []
            for value, places in zip(batch.column("_text"), batch.column("gone")):
                split = (value.as_py() or "").split("\n")
                out = set(places.as_py() or ())
                counts.append(len(split))
                removed.append(len(out))
                kept.append("\n".join(x for k, x in enumerate(split) if k not in out) if out else value.as_py())
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.string())], ["row", "n_lines", "n_removed", "kept"])

    schema = rows.select("row", F.lit(0).cast("long").alias("n_lines"), F.lit(0).cast("long").alias("n_removed"),
                         F.lit("").alias("kept")).schema
    schema["kept"].nullable = True
    return rows.mapInArrow(run, schema)


def drop_repeated_lines(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with shortened texts, without the rows that lost every line with a word.

    A column ``n_chars`` of an integer type is brought in line with the new text.
    """
    done = remove_repeated_lines(docs, id, text).where("n_removed = 0 or kept rlike '[^\\\\x20\\\\x09-\\\\x0D]'")

    def column(name: str, kind: str) -> Column:
        if name == text:
            return F.col("kept").alias(name)
        old = F.col(f"row.`{name}`")
        if name == "n_chars" and kind in ("int", "bigint"):
            old = F.when(F.col("n_removed") > 0, F.length("kept").cast(kind)).otherwise(old)
        return old.alias(name)
    return done.select(*[column(*c) for c in docs.dtypes])


def documents_without_repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every document's text without the lines it shares with earlier documents."""
    done = remove_repeated_lines(spark.read.parquet(f"{base}/documents.parquet"), keep=["doc_id"])
    return done.select("row.doc_id", "n_lines", "n_removed", F.col("kept").alias("text"))
