"""Benchmark items in documents, found in spite of edits.

Two word sequences within a few edits are hard to find by hashing, as one
missing word shifts all that follow.  The CGK embedding walks through a sequence:
each step puts out the word it stands on and moves on or stays by a random bit
that depends on the step and the word.  Walks over two similar sequences drift
back together after an edit, so the edit distance becomes a Hamming distance,
the number of steps with different words.  For that, sampling a few steps is a
locality-sensitive hash.  Each repeat draws new bits and steps; ``REPEATS`` of
them find nearly all items with up to a fifth of their words edited.  Every hit
is then checked by its exact edit distance.

Windows of a document are somewhat shorter than the items sought.  They start at
every ``stride`` words, while each item is hashed from each of its words that a
window fits behind.  So wherever the edits are, also if all are at one end, some
aligned pair has few of them.

An item of fewer than ``MIN_WORDS`` words is found only where its words stand
unedited.  In scripts that put no spaces between words, each character is a word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm.text import blocks, pack
from tierline.session import Scratch

# Thai, Lao, Burmese, Khmer, Japanese and Chinese.
UNSPACED = ("\u0e01-\u0e4e\u0e81-\u0ecd\u1000-\u103f\u1780-\u17d3\u3041-\u3096\u30a1-\u30fa\u30fc"
            "\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff")
HAS_UNSPACED = re.compile(f"[{UNSPACED}]")
WORD = re.compile(r"\w+")
WORD_OR_CHARACTER = re.compile(rf"[{UNSPACED}]|[^\W{UNSPACED}]+")
WINDOWS = [6, 12, 24, 48, 96, 192, 384]
MIN_WORDS = 8
MOST_EDITED = 0.2
REPEATS = 10
SAMPLED = 3
# Benchmark items held in memory at a time; more are sought in further passes.
ITEM_BLOCK = 20_000
FOUND = "item_id string, start bigint, distance int, n_item_words int"


def split_words(text: str) -> list[str]:
    """The words of a text in lower case, and each character of a script without spaces."""
    unspaced = not text.isascii() and HAS_UNSPACED.search(text)
    return (WORD_OR_CHARACTER if unspaced else WORD).findall(text.lower())


def stride(window: int) -> int:
    return max(1, window // 4)


def shortest_item(window: int) -> int:
    """Words an item needs so that its unedited part holds an aligned window, if all edits are at one end."""
    return ceil((window + stride(window) - 1) / (1 - MOST_EDITED))


def edit_distance(item: list[int], text: list[int]) -> int:
    """Least number of edits that turn ``item`` into some part of ``text`` (bit-parallel columns)."""
    size = len(item)
    full, top = (1 << size) - 1, 1 << (size - 1)
    at: dict[int, int] = {}
    for k, word in enumerate(item):
        at[word] = at.get(word, 0) | 1 << k
    up, down, score = full, 0, size
    best = size
    for word in text:
        same = at.get(word, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        rise, fall = down | ~(diagonal | up) & full, up & diagonal
        score += bool(rise & top) - bool(fall & top)
        best = min(best, score)
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = fall | ~(same | down | rise) & full, rise & (same | down)
    return best


class ItemIndex:
    """Hashes of a block of benchmark items, for search in documents."""

    def __init__(self, items: tuple[tuple[str, str], ...], seed: int = 1):
        split = [(name, split_words(text)) for name, text in items]
        split = [(name, words) for name, words in split if words]
        self.words = {w: k for k, w in enumerate(sorted({w for _, words in split for w in words}), 1)}
        self.items = [(name, [self.words[w] for w in words]) for name, words in split]
        self.sizes = np.array([len(ids) for _, ids in self.items], np.int64)
        self.different = [frozenset(ids) for _, ids in self.items]
        rng = np.random.default_rng(seed)
        self.mix = rng.integers(1, 1 << 62, (REPEATS, SAMPLED), np.int64) | 1
        self.short: dict[int, dict[tuple[int, ...], list[int]]] = {}
        for k, (_, ids) in enumerate(self.items):
            if len(ids) < MIN_WORDS:
                self.short.setdefault(len(ids), {}).setdefault(tuple(ids), []).append(k)
        self.short_mix = rng.integers(1, 1 << 62, MIN_WORDS, np.int64) | 1
        self.groups = []
        for window, longer in zip(WINDOWS, [*map(shortest_item, WINDOWS[1:]), 1 << 40]):
            step = stride(window)
            members = [k for k, (_, ids) in enumerate(self.items)
                       if shortest_item(window) <= len(ids) < longer]
            if not members:
                continue
            steps = int(1.8 * window)
            moves = rng.integers(0, 2, (REPEATS, steps, len(self.words) + 1), np.uint8)
            sampled = np.sort(np.array([rng.choice(steps, SAMPLED, replace=False) for _ in range(REPEATS)]), axis=1)
            starts = [(k, o) for k in members for o in range(len(self.items[k][1]) - window + 1)]
            padded, first = [], {}
            for k in members:
                first[k] = len(padded)
                padded += self.items[k][1] + [0] * steps
            begin = np.array([first[k] + o for k, o in starts])
            hashes = self._hashes(np.array(padded, np.int32), begin, moves, sampled)
            order = np.argsort(hashes, axis=1, kind="stable")
            # Of the stretches of an item that each hold an aligned window, one has no more than its share of the edits.
            foreign = max(int(MOST_EDITED * size) // (size // (window + step - 1))
                          for size in {len(self.items[k][1]) for k in members})
            self.groups.append((window, step, moves, sampled, np.take_along_axis(hashes, order, 1), order,
                                np.array(starts), window - foreign))

    def _hashes(self, ids: np.ndarray, begin: np.ndarray, moves: np.ndarray, sampled: np.ndarray) -> np.ndarray:
        """Per repeat and start, the sampled steps of the walk in one number."""
        out = np.zeros((REPEATS, len(begin)), np.int64)
        for repeat in range(REPEATS):
            at, taken = begin.copy(), 0
            for step in range(sampled[repeat, -1] + 1):
                word = ids[at]
                if step == sampled[repeat, taken]:
                    out[repeat] += word * self.mix[repeat, taken]
                    taken += 1
                at += moves[repeat, step][word]
        return out

    def _search_short(self, ids: np.ndarray, firsts: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """What ``search`` gives, for items of fewer than ``MIN_WORDS`` words."""
        for size, items in self.short.items():
            mix = self.short_mix[:size]
            hashes = sum(ids[k:firsts[-1] + k] * mix[k] for k in range(size))
            at = np.flatnonzero(np.isin(hashes, np.array(list(items), np.int64) @ mix))
            text = np.searchsorted(firsts, at, side="right") - 1
            inside = at + size <= firsts[text + 1]
            at, text = at[inside], text[inside]
            _, once = np.unique(np.stack([text, hashes[at]]), axis=1, return_index=True)
            for k, owner in zip(at[once].tolist(), text[once].tolist()):
                for item in items.get(tuple(ids[k:k + size].tolist()), ()):
                    yield owner, item, k - int(firsts[owner]), 0

    def search(self, texts: list[str]) -> Iterator[tuple[int, int, int, int]]:
        """(text, item, start word, distance) of each item in each text, at its best place."""
        known = self.words.get
        split = [np.array([known(w, 0) for w in split_words(t)], np.int32) for t in texts]
        firsts = np.r_[0, np.cumsum([len(ids) for ids in split])]
        ids = np.concatenate([*split, np.zeros(2 * WINDOWS[-1], np.int32)])
        yield from self._search_short(ids, firsts)
        count = np.r_[0, np.cumsum(ids > 0, dtype=np.int32)]
        found_at = []
        for window, step, moves, sampled, hashes, order, starts, least in self.groups:
            begin = np.arange(0, firsts[-1], step)
            begin = begin[count[begin + window] - count[begin] >= least]
            found = self._hashes(ids, begin, moves, sampled)
            for repeat in range(REPEATS):
                low = np.searchsorted(hashes[repeat], found[repeat], side="left")
                at = np.flatnonzero(hashes[repeat][np.minimum(low, len(order[repeat]) - 1)] == found[repeat])
                high = np.searchsorted(hashes[repeat], found[repeat][at], side="right")
                owner = np.searchsorted(firsts, begin[at], side="right") - 1
                many = high - low[at]
                rank = np.arange(many.sum()) + np.repeat(high - np.cumsum(many), many)
                item, offset = starts[order[repeat, rank]].T
                found_at.append(np.stack([np.repeat(owner, many), item, np.repeat(begin[at], many) - offset]))
        hits: dict[tuple[int, int], list[int]] = {}
        if found_at:
            text, item, place = np.concatenate(found_at, axis=1)
            size, allowed = self.sizes[item], (MOST_EDITED * self.sizes[item]).astype(np.int64)
            known_words = (count[np.minimum(place + size + 2 * allowed, firsts[text + 1])]
                           - count[np.maximum(place - allowed, firsts[text])])
            likely = np.stack([text, item, place - firsts[text]])[:, known_words >= size - allowed]
            for text, item, place in np.unique(likely, axis=1).T.tolist():
                hits.setdefault((text, item), []).append(place)
        lists: dict[int, list[int]] = {}
        for (text, item), places in sorted(hits.items()):
            words, different = self.items[item][1], self.different[item]
            allowed = int(MOST_EDITED * len(words))
            if text not in lists:
                lists = {text: split[text].tolist()}
            near = ((lists[text][max(0, p - allowed):p + len(words) + 2 * allowed], max(0, p)) for p in places)
            # Each word of the item that is missing takes an edit.
            near = [(part, p) for part, p in near if len(different.difference(part)) <= allowed]
            distance, start = min(((edit_distance(words, part), p) for part, p in near), default=(len(words), 0))
            if distance <= allowed:
                yield text, item, start, distance


@lru_cache(maxsize=2)
def _index(items: tuple[tuple[str, str], ...]) -> ItemIndex:
    return ItemIndex(items)


def find_items(docs: DataFrame, benchmark: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``row`` (the ``keep`` columns of ``docs``) with item_id, start, distance and n_item_words per item found.

    ``benchmark`` has item_id and text.  An item is found where some part of a
    text is within a fifth of the item's words of it, in word edits; case and
    punctuation don't count.  So an item of one or two common words is found in many
    texts.  Items without a word and null texts are never found.  ``start`` is the place in words, give or take the edits.
    """
    items = benchmark.where("text is not null").select(F.col("item_id").cast("string"), "text").distinct()
    blocks = -(-items.count() // ITEM_BLOCK)
    rows = pack(docs.where(F.col(f"`{text}`").isNotNull()), keep, _text=F.col(f"`{text}`"))
    schema = rows.select("row").selectExpr("row", *[f"cast(null as {t}) as {n}" for n, t in (
        f.split() for f in FOUND.split(", "))]).schema
    out = docs.sparkSession.createDataFrame([], schema)
    for block in range(blocks):
        held = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        shared = docs.sparkSession.sparkContext.broadcast(tuple(sorted((r.item_id or "", r.text) for r in held)))
        out = out.unionByName(rows.mapInArrow(_search(shared), schema))
    return out


def _search(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _index(shared.value)
        for batch in batches:
            found, first = [], 0
            for block in blocks(t.as_py() for t in batch.column(1)):
                found += [(first + k, index.items[item][0], start, distance, len(index.items[item][1]))
                          for k, item, start, distance in index.search(block)]
                first += len(block)
            at, *columns = zip(*found) if found else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at, pa.int64())),
                 *[pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int32(), pa.int32()))]],
                ["row", "item_id", "start", "distance", "n_item_words"])

    return run


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the rows in whose text a benchmark item is found.

    Rows without an id are judged by their text alone, like all others.
    """
    scratch = Scratch(docs.sparkSession, "decontaminate")
    key = F.struct(F.col(f"`{id}`").alias("id"), F.xxhash64(f"`{text}`").alias("text"))
    found = find_items(docs.select(F.col(f"`{text}`").alias("text"), F.to_json(key).alias("key")), benchmark,
                       keep=["key"])
    found = scratch.keep(found.select("row.key").distinct(), "found")
    return pack(docs, _key=F.to_json(key)).join(found, F.col("_key") == F.col("key"), "left_anti").select("row.*")


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """Each benchmark item found in a document, with its edit distance."""
    found = find_items(spark.read.parquet(f"{base}/documents.parquet"),
                       spark.read.parquet(f"{base}/benchmark.parquet"), keep=["doc_id"])
    return found.select("row.doc_id", "item_id", "start", "distance", "n_item_words")
