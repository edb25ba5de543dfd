"""Byte-level BPE encoding and decoding on a given rank file.

A piece of text starts as single bytes.  The adjacent pair whose joined bytes
have the lowest rank is merged, the leftmost first, until no pair has a rank.  A
segment tree over the piece's byte positions keeps the lowest (rank, position)
at its root.  A merge changes three leaves: the merged pair's own, its right
part's and the left neighbour's, each with one path to the root.  Long pieces
therefore take n log n steps instead of n squared.  Short pieces, nearly all of
them, are merged many at a time, one tree per row of an array.

Ids travel as one binary value per text: little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm.text import blocks, pack, read_bytes, tokenizer_path

# Each match is encoded by itself.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The split pattern always cuts before a space that something visible follows.
CUT = re.compile(r" (?=\S)")
NONE = 1 << 40
LONGEST_ROW = 64
# Encoded words that a worker remembers.
REMEMBERED = 600_000


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Ranks of a file with one base64 token and its rank per line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


def put(tree: np.ndarray, size: int, root: np.ndarray, at: np.ndarray, rank: np.ndarray) -> None:
    """Set one leaf in each of the trees that start at ``root``, and its path up."""
    node = at + size
    tree[root + node] = rank * size + at
    while size > 1:
        node, size = node >> 1, size >> 1
        tree[root + node] = np.minimum(tree[root + 2 * node], tree[root + 2 * node + 1])


class ByteBpe:
    """Encodes and decodes by one table of ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.blank = max(ranks.values()) + 1
        self.pairs = {(ranks[t[:k]], ranks[t[k:]]): rank for t, rank in ranks.items()
                      for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks}
        keys = np.array([a * (self.blank + 1) + b for a, b in self.pairs], np.int64)
        order = np.argsort(keys)
        self._keys = np.r_[keys[order], np.iinfo(np.int64).max]
        self._ranks = np.r_[np.array(list(self.pairs.values()), np.int64)[order], NONE]
        self._first = self._rank(self.bytes[:, None], self.bytes).ravel()
        self._pieces = regex.compile(SPLIT_PATTERN)
        self._known: dict[str | tuple[str], bytes] = {}

    def _rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        key = a * (self.blank + 1) + b
        at = np.searchsorted(self._keys, key)
        return np.where(self._keys[at] == key, self._ranks[at], NONE)

    def merge_long(self, piece: bytes) -> np.ndarray:
        """Ids of one piece."""
        n = len(piece)
        size = 1 << max(1, (n - 1).bit_length())
        ids = self.bytes[np.frombuffer(piece, np.uint8)].tolist()
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        tree = [NONE * size] * (2 * size)
        rank = self.pairs.get
        for k in range(n - 1):
            tree[size + k] = rank((ids[k], ids[k + 1]), NONE) * size + k
        for node in range(size - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        def put(k: int, value: int) -> None:
            node = size + k
            tree[node] = value * size + k
            while node > 1:
                node >>= 1
                tree[node] = min(tree[2 * node], tree[2 * node + 1])

        while tree[1] < NONE * size:
            merged, k = divmod(tree[1], size)
            gone = after[k]
            ids[k], ids[gone] = merged, None
            after[k] = right = after[gone]
            put(gone, NONE)
            put(k, rank((merged, ids[right]), NONE) if right < n else NONE)
            if right < n:
                before[right] = k
            if (left := before[k]) >= 0:
                put(left, rank((ids[left], merged), NONE))
        return np.array([x for x in ids if x is not None], "<u4")

    def merge_rows(self, pieces: list[bytes], size: int) -> list[bytes]:
        """Packed ids of many pieces of at most ``size`` bytes, a power of two."""
        rows = len(pieces)
        lengths = np.fromiter(map(len, pieces), np.int64, rows)
        ids = np.full((rows, size + 1), self.blank, np.int64)
        inside = np.arange(size + 1) < lengths[:, None]
        codes = np.zeros((rows, size + 1), np.int64)
        codes[inside] = np.frombuffer(b"".join(pieces), np.uint8)
        ids[inside] = self.bytes[codes[inside]]
        after = np.where(inside, np.arange(1, size + 2), size)
        after[np.arange(rows), lengths - 1] = size
        before = np.tile(np.r_[size, np.arange(size)], (rows, 1))
        tree = np.full((rows, 2 * size), NONE * size, np.int64)
        pairs = np.where(inside[:, 1:], self._first[codes[:, :-1] * 256 + codes[:, 1:]], NONE)
        tree[:, size:] = pairs * size + np.arange(size)
        for node in range(size - 1, 0, -1):
            tree[:, node] = np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1])
        ids, after, before, tree = (x.ravel() for x in (ids, after, before, tree))
        live = np.arange(rows)
        while True:
            best = tree[live * (2 * size) + 1]
            live, best = live[best < NONE * size], best[best < NONE * size]
            if not len(live):
                break
            row, root = live * (size + 1), live * (2 * size)
            merged, k = best // size, best % size
            gone = after[row + k]
            right = after[row + gone]
            left = before[row + k]
            ids[row + k] = merged
            ids[row + gone] = self.blank
            after[row + k] = right
            before[row + right] = k
            # A missing neighbour is position ``size``, whose blank id is in no pair.
            has_left = left < size
            put(tree, size, root, gone, np.full(len(live), NONE))
            put(tree, size, root, k, self._rank(merged, ids[row + right]))
            put(tree, size, root[has_left], left[has_left],
                self._rank(ids[(row + left)[has_left]], merged[has_left]))
        ids = ids.reshape(rows, size + 1)
        kept = ids != self.blank
        packed = ids[kept].astype("<u4").tobytes()
        ends = np.cumsum(kept.sum(axis=1)) * 4
        return [packed[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Packed ids of each piece."""
        sized: dict[int, list[int]] = {}
        for k, n in enumerate(map(len, pieces)):
            sized.setdefault(0 if n > LONGEST_ROW else max(2, 1 << (n - 1).bit_length()), []).append(k)
        found = [b""] * len(pieces)
        for size, places in sized.items():
            group = [pieces[k] for k in places]
            merged = self.merge_rows(group, size) if size else [self.merge_long(p).tobytes() for p in group]
            for k, ids in zip(places, merged):
                found[k] = ids
        return found

    def _learn(self, words: set[str | tuple[str]]) -> None:
        """Remember the packed ids of new words.

        A word's key leaves out the space before it; the key of what has no
        space before it is a tuple.  Pieces are remembered by the same keys.
        """
        split, pieces = {}, {}
        for word in words:
            text = word[0] if isinstance(word, tuple) else " " + word
            found = [text] if text[1:].isalpha() and text[0] == " " else self._pieces.findall(text)
            if len(found) == 1:
                pieces[word] = found[0].encode()
            else:
                split[word] = keys = [p[1:] if p[0] == " " and len(p) > 1 else (p,) for p in found]
                pieces.update((k, p.encode()) for k, p in zip(keys, found)
                              if k not in self._known and k not in pieces)
        self._known.update(zip(pieces, self.merge(list(pieces.values()))))
        for word, keys in split.items():
            self._known[word] = b"".join(map(self._known.__getitem__, keys))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Packed ids of each text."""
        split = [CUT.split(t) for t in texts]
        for words in split:
            words[0] = (words[0],)
        new = set().union(*split) - self._known.keys()
        if len(self._known) + len(new) > REMEMBERED:
            self._known = {}
            new = set().union(*split)
        self._learn(new)
        return (b"".join(map(self._known.__getitem__, words)) for words in split)

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed ids stand for; an id beyond the last rank is an IndexError."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def _coder(content: bytes) -> ByteBpe:
    return ByteBpe(read_ranks(content))


def encode(docs: DataFrame, ranks: bytes, text: str = "text", keep: list[str] | None = None,
           check: bool = False) -> DataFrame:
    """``row`` (the ``keep`` columns of ``docs``, default all) and ``ids``, the packed ids of the text.

    ``ranks`` is the content of a rank file.  A null text is encoded like an empty
    one, to no ids.  Strings that look like special tokens are ordinary text.  With
    ``check``, ``decodes`` says whether the ids give the text's bytes back.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    rows = pack(docs, keep, _text=F.coalesce(F.col(f"`{text}`"), F.lit("")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(shared.value)
        for batch in batches:
            start = 0
            for block in blocks(t.as_py() for t in batch.column(1)):
                ids = list(coder.encode(block))
                right = [[coder.decode(x) == t.encode() for x, t in zip(ids, block)]] if check else []
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(block)), pa.array(ids, pa.binary()), *map(pa.array, right)], names)
                start += len(block)

    names = ["row", "ids", *["decodes"][:check]]
    return rows.mapInArrow(run, rows.select("row", F.lit(b"").alias("ids"), F.lit(True).alias("decodes")).select(names).schema)


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """``row``, ``ids`` and ``decoded``, the UTF-8 bytes the ids stand for; null ids stay null."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)
    rows = encoded.select("row", "ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(shared.value)
        for batch in batches:
            decoded = (None if x.as_py() is None else coder.decode(x.as_py()) for x in batch.column(1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())],
                                             ["row", "ids", "decoded"])

    return rows.mapInArrow(run, rows.select("*", F.lit(b"").alias("decoded")).schema)


def byte_bpe_round_trip(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """Token count, and digests of ids and decoded bytes, of every document."""
    ranks = read_bytes(tokenizer_path("byte_bpe_50k.tiktoken", tokenizers))
    docs = spark.read.parquet(f"{base}/documents.parquet")
    coded = decode(encode(docs, ranks, keep=["doc_id"]), ranks)
    return coded.select("row.doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
