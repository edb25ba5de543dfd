"""Passages of many words that occur earlier in the corpus are removed.

Two levels of window lengths keep the search small, the second twice the first.
A window repeats only if each shorter window in it does.  So first, windows of
half the length are compared, and of those only the one with the lowest hash in
each full window.  Equal passages have the same lowest, so about a sixth of all
positions stand for all.  Only full windows around a repeated half are then
compared themselves.

Windows are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tierline.llm.text import blocks, pack
from tierline.session import Scratch

WINDOW = 20
BASE = 0x9E3779B97F4A7C15
# Hashes hardly repeat, so a dictionary of them is wasted effort.
PLAIN = {"parquet.enable.dictionary": "false"}
HIGHEST = np.uint64(2 ** 64 - 1)


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every ``length`` words in a row, put together from windows of half the length."""
    if length == 1:
        return hashes
    half = length // 2
    first = window_hashes(hashes, half)
    second = first if length == 2 * half else window_hashes(hashes, length - half)
    size = max(0, len(hashes) - length + 1)
    return first[:size] * np.uint64(pow(BASE, length - half, 1 << 64)) + second[half:half + size]


def rolling(pick: Callable, values: np.ndarray, length: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``length`` values in a row."""
    size, done = max(0, len(values) - length + 1), 1
    out = values
    while 2 * done <= length:
        out = pick(out[:len(out) - done], out[done:])
        done *= 2
    return pick(out[:size], out[length - done:length - done + size])


class Windows:
    """The windows of a batch of texts, given as one array of word hashes and where each text ends."""

    def __init__(self, hashes: np.ndarray, ends: np.ndarray, window: int):
        self.window, self.half = window, window // 2
        self.size = max(0, len(hashes) - window + 1)
        self.owner = np.repeat(np.arange(len(ends)), np.diff(np.r_[0, ends]))
        self.starts = np.r_[0, ends[:-1]]
        self.halves = window_hashes(hashes, self.half)
        self.lowest = rolling(np.minimum, self.halves, window - self.half + 1)[:self.size]
        self.whole = self.owner[:self.size] == self.owner[window - 1:]
        self.hashes = hashes

    def anchors(self) -> np.ndarray:
        """Positions of the halves that are lowest in some window within one text."""
        if not self.size:
            return np.zeros(0, np.int64)
        around = self.window - self.half
        lowest = np.where(self.whole, self.lowest, np.uint64(0))
        edge = np.zeros(around, np.uint64)
        return np.flatnonzero((rolling(np.maximum, np.r_[edge, lowest, edge], around + 1) == self.halves)
                              & (self.halves > 0))

    def around(self, repeated: np.ndarray) -> np.ndarray:
        """Starts of the windows whose lowest half is among the given positions."""
        if not self.size:
            return np.zeros(0, np.int64)
        marked = np.full(len(self.halves), HIGHEST)
        marked[repeated] = self.halves[repeated]
        return np.flatnonzero((rolling(np.minimum, marked, self.window - self.half + 1) == self.lowest) & self.whole)


def _windows(texts: list[bytes], window: int) -> Windows:
    split = [t.split() for t in texts]
    counts = np.fromiter(map(len, split), np.int64, len(split))
    hashes = np.fromiter((xxh3_64_intdigest(w) for words in split for w in words), np.uint64, counts.sum())
    return Windows(hashes, np.cumsum(counts), window)


def _rows(ids: pa.Array, found: Windows, at: np.ndarray, hashes: np.ndarray) -> list[pa.Array]:
    owner = found.owner[at]
    return [pa.array(hashes[at].view(np.int64)), ids.take(pa.array(owner)),
            pa.array((at - found.starts[owner]).astype(np.int32))]


def repeated_windows(docs: DataFrame, id: str, text: str, window: int, scratch: Scratch) -> DataFrame:
    """(id, starts): where in each text windows start that also start earlier in the corpus."""
    texts = docs.where(F.col(f"`{id}`").isNotNull() & F.col(f"`{text}`").isNotNull()).select(
        F.col(f"`{id}`").alias("id"), F.col(f"`{text}`").cast("binary").alias("text"))

    def halves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for block in blocks(t.as_py() for t in batch.column("text")):
                found = _windows(block, window)
                yield pa.RecordBatch.from_arrays(
                    _rows(batch.column("id").slice(first, len(block)), found, found.anchors(), found.halves),
                    ["hash", "id", "at"])
                first += len(block)

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for block in blocks(t.as_py() for t in batch.column("text")):
                found = _windows(block, window)
                places = batch.column("places").slice(first, len(block))
                repeated = places.flatten().to_numpy(zero_copy_only=False) + np.repeat(
                    found.starts, places.value_lengths().to_numpy(zero_copy_only=False))
                at, hashes = found.around(repeated), window_hashes(found.hashes, window)
                # The first of equal windows in one text is compared with other texts; the rest repeat it.
                order = np.lexsort((hashes[at], found.owner[at]))
                same = (hashes[at[order[1:]]] == hashes[at[order[:-1]]]) & (
                    found.owner[at[order[1:]]] == found.owner[at[order[:-1]]])
                again = np.zeros(len(at), bool)
                again[order[1:]] = same
                yield pa.RecordBatch.from_arrays(
                    [*_rows(batch.column("id").slice(first, len(block)), found, at, hashes), pa.array(again)],
                    ["hash", "id", "at", "again"])
                first += len(block)

    parts = scratch.keep(texts.mapInArrow(halves, "hash bigint, id bigint, at int"), "halves", **PLAIN)
    twice = parts.groupBy("hash").count().where("count > 1").select("hash")
    places = scratch.keep(parts.join(twice.hint("shuffle_hash"), "hash").groupBy("id")
                          .agg(F.collect_list("at").alias("places")), "places")
    scratch.drop(parts)
    windows = scratch.keep(texts.join(places.hint("shuffle_hash"), "id").mapInArrow(full, "hash bigint, id bigint, at int, again boolean"),
                           "windows", **PLAIN)
    scratch.drop(places)
    first = (windows.where("not again").groupBy("hash").agg(F.min("id").alias("first"), F.count("*").alias("n"))
             .where("n > 1").select("hash", "first"))
    later = windows.where("not again").join(first.hint("shuffle_hash"), "hash").where("id > first")
    starts = scratch.keep(windows.where("again").select("id", "at").unionByName(later.select("id", "at"))
                          .groupBy("id").agg(F.collect_list("at").alias("starts")), "starts")
    scratch.drop(windows)
    return starts


def remove_repeats(docs: DataFrame, id: str = "doc_id", text: str = "text", window: int = WINDOW,
                   keep: list[str] | None = None) -> DataFrame:
    """``row`` (the ``keep`` columns of ``docs``, default all), ``n_words``, ``n_removed`` and ``kept``.

    ``kept`` has the words, joined by single spaces, that no window of ``window``
    words covers whose words also start earlier: in a text with a smaller id or
    further up in the same text.  Null and short texts lose nothing.  Rows that
    repeat an id must repeat its text; they count as one text.  Rows without an
    id lose nothing and take nothing from others.
    """
    scratch = Scratch(docs.sparkSession, "substring-dedup")
    starts = repeated_windows(docs, id, text, window, scratch)
    rows = (pack(docs, keep, _id=F.col(f"`{id}`"), _text=F.col(f"`{text}`").cast("binary"))
            .join(starts.hint("shuffle_hash"), F.col("_id") == F.col("id"), "left").select("row", "_text", "starts"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for value, at in zip(batch.column("_text"), batch.column("starts")):
                split = (value.as_py() or b"").split()
                gone = np.zeros(len(split) + 1, np.int32)
                if at.is_valid:
                    at = at.values.to_numpy()
                    np.add.at(gone, at, 1)
                    np.add.at(gone, at + window, -1)
                    left = np.cumsum(gone)[:-1] == 0
                    counts.append(len(split))
                    split = [split[k] for k in np.flatnonzero(left)]
                    removed.append(counts[-1] - len(split))
                else:
                    counts.append(len(split))
                    removed.append(0)
                kept.append(b" ".join(split))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], ["row", "n_words", "n_removed", "kept"])

    schema = rows.select("row", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed"),
                         F.lit("").alias("kept")).schema
    return rows.mapInArrow(run, schema)


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document once passages that occur earlier are removed."""
    done = remove_repeats(spark.read.parquet(f"{base}/documents.parquet"), keep=["doc_id"])
    return done.select("row.doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
