"""Near-duplicate documents by SimHash, with candidates from the pigeonring principle.

A text's fingerprint has a bit set where more than half of its shingles' hashes
have it set, so near copies differ in few bits.  To find all pairs within
``max_diff`` bits without comparing everything, the bits are laid out as a ring
of equal segments.  If the differences over the whole ring are within
``max_diff``, some start on the ring exists from which every chain of the next
1, 2, 3, ... segments stays within its proportional share, chain length x
``max_diff`` / segments.  A share below one means equal segments, so each way a
chain can meet its shares names segments that must agree.  Those are the keys
of the search: only fingerprints that agree on one go on to the full check of
their distance, and no pair is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm.components import components
from tierline.llm.text import pack
from tierline.session import Scratch

BITS = 64
SEGMENTS = 10
# Fingerprints under one key that a task compares with each other; the others of
# a fuller key go on to longer chains.
FULL_KEY = 20_000
# Rows with one key up to which all pairs are compared at once.
SMALL_RUN = 8
_HASH_BLOCK = 1 << 16


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash of a UTF-8 text; 0 when it has no word."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    size = min(shingle, len(words))
    starts = (ends - lengths)[:len(words) - size + 1].tolist()
    stops = ends[size - 1:].tolist()
    counts = np.zeros(BITS, np.int64)
    digest = xxhash.xxh64_intdigest
    for k in range(0, len(starts), _HASH_BLOCK):
        hashes = np.array([digest(joined[a:b], 42) for a, b in
                           zip(starts[k:k + _HASH_BLOCK], stops[k:k + _HASH_BLOCK])], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    set_bits = (counts * 2 > len(starts)).astype(np.uint8)
    return int(np.packbits(set_bits, bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, text: str = "text", keep: list[str] | None = None,
                     shingle: int = 4) -> DataFrame:
    """The ``keep`` columns of ``docs`` and ``fingerprint`` (a long with the 64 bits)."""
    keep = keep or []
    rows = docs.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{text}`").cast("binary").alias("_text"))
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[:-1]]
                       + ["fingerprint bigint"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column(len(keep))),
                                 np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(prints.view(np.int64))], [*keep, "fingerprint"])

    return rows.mapInArrow(run, schema)


def chain_masks(max_diff: int, chain: int, segments: int = SEGMENTS) -> list[int]:
    """Bit masks of the segments that must agree, for each way a chain can meet its shares."""
    edges = [BITS * k // segments for k in range(segments + 1)]
    segment = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    share = [n * max_diff // segments for n in range(chain + 1)]
    masks = set()
    for differing in combinations(range(chain), share[chain]):
        if all(sum(d < n for d in differing) <= share[n] for n in range(1, chain + 1)):
            for start in range(segments):
                masks.add(sum(segment[(start + k) % segments] for k in range(chain) if k not in differing))
    return sorted(masks)


def _forest(prints: np.ndarray, max_diff: int) -> list[tuple[int, int]]:
    """Links (positions) that connect what is within ``max_diff`` bits, each node reached once."""
    links, left = [], np.arange(len(prints))
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count(prints[left] ^ prints[at]) <= max_diff
            if near.any():
                found = left[near]
                links.extend((at, x) for x in found)
                queue.extend(found)
                left = left[~near]
    return links


def _links_by_key(max_diff: int):
    """Links within each run of equal keys of a partition sorted by key."""
    def links(runs: np.ndarray, prints: np.ndarray, nodes: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.r_[True, runs[1:] != runs[:-1]])
        sizes = np.diff(np.r_[starts, len(runs)])
        small = np.repeat(sizes <= SMALL_RUN, sizes)
        left, right = [], []
        for step in range(1, int(sizes[sizes <= SMALL_RUN].max(initial=1))):
            at = np.flatnonzero((runs[step:] == runs[:-step]) & small[step:])
            at = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= max_diff]
            left.append(at)
            right.append(at + step)
        for k in np.flatnonzero(sizes > SMALL_RUN):
            part = slice(starts[k], starts[k] + sizes[k])
            if found := _forest(prints[part], max_diff):
                pairs = np.array(found) + starts[k]
                left.append(pairs[:, 0])
                right.append(pairs[:, 1])
        a, b = (np.concatenate([*x, np.zeros(0, np.int64)]).astype(np.int64) for x in (left, right))
        return pa.RecordBatch.from_arrays([pa.array(nodes[a]), pa.array(nodes[b])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            mask, key, bits, node = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            rows = np.stack([mask.astype(np.int64), key, bits, node])
            rows = rows if held is None else np.concatenate([held, rows], axis=1)
            change = np.flatnonzero((rows[0, 1:] != rows[0, :-1]) | (rows[1, 1:] != rows[1, :-1])) + 1
            if not len(change):
                held = rows
                continue
            held, done = rows[:, change[-1]:], rows[:, :change[-1]]
            yield links(np.searchsorted(change, np.arange(done.shape[1]), side="right"),
                        done[2].view(np.uint64), done[3])
        if held is not None and held.shape[1] > 1:
            yield links(np.zeros(held.shape[1], np.int64), held[2].view(np.uint64), held[3])

    return run


def near_links(prints: DataFrame, max_diff: int, scratch: Scratch,
               full_key: int = FULL_KEY) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_diff`` bits.

    ``prints`` has distinct ``fingerprint`` values and a ``node`` id for each,
    stored, as it is read several times.  Chains start long enough that chance
    alone fills no key.  A key fuller than ``full_key`` is searched again by
    longer chains, among its own fingerprints; that again finds every pair.
    """
    parts, chain = [], 4
    rows = prints.count()
    while rows:
        width = chain - chain * max_diff // SEGMENTS
        if chain < SEGMENTS and 2 ** (width * BITS / SEGMENTS) < rows:
            chain += 2
            continue
        masks = chain_masks(max_diff, chain)
        keyed = prints.select("fingerprint", "node", F.explode(F.array(*[
            F.struct(F.lit(k).alias("mask"), F.col("fingerprint").bitwiseAND(
                F.lit(m - (1 << BITS) if m >> (BITS - 1) else m)).alias("key"))
            for k, m in enumerate(masks)])).alias("k")).select("k.mask", "k.key", "fingerprint", "node")
        last = chain >= SEGMENTS
        if not last:
            full = scratch.keep(keyed.groupBy("mask", "key").count().where(F.col("count") > full_key)
                                .select("mask", "key"), "full-keys")
            last = full.isEmpty()
        if not last:
            again = scratch.keep(keyed.join(full, ["mask", "key"], "left_semi")
                                 .select("fingerprint", "node").distinct(), "again")
            keyed = keyed.join(full, ["mask", "key"], "left_anti")
        parts.append(scratch.keep(
            keyed.repartition("mask", "key").sortWithinPartitions("mask", "key")
            .mapInArrow(_links_by_key(max_diff), "a bigint, b bigint"), "near"))
        if last:
            break
        prints, rows, chain = again, again.count(), chain + 2
    out = prints.select(F.col("node").alias("a"), F.col("node").alias("b")).limit(0)
    for part in parts:
        out = out.unionByName(part)
    return out


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 4,
                    max_diff: int = 4) -> DataFrame:
    """(id, fingerprint, component_id) for every row of ``docs``.

    ``fingerprint`` is a long with the 64 bits.  ``component_id`` is the smallest
    id that can be reached over links of at most ``max_diff`` differing bits.
    Texts that are null, empty or only white space have fingerprint 0 and are
    linked like any other.  Repeated rows come back as often as they are given.
    A row without an id gets its component, but never names one; rows that
    are linked to no id have none.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    rows = scratch.keep(with_fingerprint(docs, text, [id], shingle).toDF("id", "fingerprint"), "prints")
    prints = scratch.keep(rows.where("id is not null").groupBy("fingerprint").agg(F.min("id").alias("node")),
                          "distinct")
    groups = components(near_links(prints, max_diff, scratch), scratch)
    named = (prints.join(groups, "node", "left")
             .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return (rows.join(named, "fingerprint", "left")
            .select(F.col("id").alias(id), "fingerprint", "component_id"))


def drop_near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 4,
                         max_diff: int = 4) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest id.

    Repeated rows of that document stay; rows without an id stay too.
    """
    found = near_duplicates(docs, id, text, shingle, max_diff)
    later = found.where(F.col(id) > F.col("component_id")).select(F.col(id).alias("_later")).distinct()
    packed = pack(docs, _id=F.col(f"`{id}`"))
    return packed.join(later.hint("shuffle_hash"), F.col("_id") == F.col("_later"), "left_anti").select("row.*")


def simhash_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(spark.read.parquet(f"{base}/documents.parquet"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                        "component_id")
