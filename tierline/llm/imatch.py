"""Fingerprints of texts from the terms that say most about them (I-Match with random lexicons).

A term counts if it occurs in more than one of 1,024 texts but in at most one of 8.
Commoner terms are in everything, rarer ones are often mistakes.  A text's
distinct terms in this band, sorted, are hashed together: equal sets, equal hash.

One changed term changes that hash.  So it is joined by hashes of random parts of the lexicon.
The parts come in six sizes, from a quarter of the lexicon down to one of 4,096
terms.  The more two texts have in common, the more of these hashes agree.  They tell most
where a part has about one term of the texts, so each pair is compared at that size
and at the smaller ones.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tierline.llm.text import pack
from tierline.session import Scratch

# Base-2 logarithms of (texts / texts with the term) between which a term counts.
LEAST_IDF, MOST_IDF = 3, 10
SIZES, PARTS = 6, 32
# Parts with a term of either text from which a size is fit for comparing the two.
TELLING = 16
TERM = re.compile(r"\w+")
# Different terms a task counts before it hands its counts on.
HELD = 500_000


def terms(text: str | None) -> set[str]:
    return set(TERM.findall((text or "").lower()))


def lexicon(docs: DataFrame, text: str = "text") -> list[str]:
    """All terms in the band, sorted, by counts over all rows.

    A term stands in more than one of 1,024 texts, so there are at most 1,024 times as many as an
    average text has different terms, whatever the number of texts.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())],
                                              ["term", "n"])
        seen: Counter[str] = Counter()
        for batch in batches:
            for value in batch.column(0):
                seen.update(terms(value.as_py()))
                if len(seen) > HELD:
                    yield rows()
                    seen.clear()
        yield rows()

    total = docs.count()
    counts = docs.select(F.col(f"`{text}`").alias("text")).mapInArrow(run, "term string, n bigint").groupBy("term").agg(
        F.sum("n").alias("n"))
    kept = counts.where((F.col("n") * 2 ** LEAST_IDF <= total) & (F.col("n") * 2 ** MOST_IDF > total)).select("term")
    # Stored, so that what was shuffled for the counts is freed before the texts are read again.
    scratch = Scratch(docs.sparkSession, "lexicon")
    found = sorted(scratch.keep(kept, "terms").toArrow().column(0).to_pylist())
    scratch.close()
    return found


class Fingerprinter:
    """Fingerprints by one lexicon."""

    def __init__(self, lexicon: list[str]):
        self.place = {term: k for k, term in enumerate(lexicon)}
        self.hashes = self._hashes(lexicon)
        self.parts = self._parts(self.hashes)

    @staticmethod
    def _hashes(words: list[str]) -> np.ndarray:
        return np.fromiter((xxh3_64_intdigest(w.encode("utf-8", "surrogatepass")) for w in words), np.uint64, len(words))

    @staticmethod
    def _parts(hashes: np.ndarray) -> np.ndarray:
        """Which of the lexicon's parts each term is in, as bits."""
        out = np.zeros((len(hashes), SIZES * PARTS), bool)
        for part in range(SIZES * PARTS):
            mixed = hashes + np.uint64((part + 1) * 0x9E3779B97F4A7C15 % 2 ** 64)
            for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
                mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
            out[:, part] = mixed >> np.uint64(64 - 2 * (part // PARTS + 1)) == 0
        return np.packbits(out, axis=1)

    def fingerprint(self, text: str | None) -> str:
        """Hash of all terms in 16 hexadecimal digits, then two digits for each part, 00 where it has no term."""
        found = terms(text)
        places = np.array(sorted(self.place[t] for t in found if t in self.place), np.int64)
        if len(places):
            hashes, parts = self.hashes[places], self.parts[places]
        else:  # a text without a term in the band is known by all it has
            hashes = self._hashes(sorted(found))
            parts = self._parts(hashes)
        part, term = np.nonzero(np.unpackbits(parts, axis=1).T)
        chosen, out = hashes[term].tobytes(), bytearray(SIZES * PARTS)
        start = 0
        for k, n in enumerate(np.bincount(part, minlength=SIZES * PARTS).tolist()):
            if n:
                out[k] = xxh3_64_intdigest(chosen[8 * start:8 * (start + n)]) % 255 + 1
                start += n
        return f"{xxh3_64_intdigest(hashes.tobytes()):016x}{out.hex()}"


@lru_cache(maxsize=1)
def fingerprinter(lexicon: tuple[str, ...]) -> Fingerprinter:
    """A worker's one fingerprinter, for functions that run over batches of texts."""
    return Fingerprinter(list(lexicon))


def with_fingerprints(docs: DataFrame, lexicon: list[str], texts: dict[str, str], keep: list[str]) -> DataFrame:
    """``row`` (the ``keep`` columns of ``docs``) and a fingerprint for each of ``texts``, a column's name to the new one.

    Equal texts have equal fingerprints.  Null counts as the empty text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(lexicon))
    rows = pack(docs, keep, **{new: F.col(f"`{old}`") for old, new in texts.items()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        maker = fingerprinter(shared.value)
        for batch in batches:
            made = [pa.array([maker.fingerprint(t.as_py()) for t in column], pa.string()) for column in batch.columns[1:]]
            yield pa.RecordBatch.from_arrays([batch.column(0), *made], ["row", *texts.values()])

    return rows.mapInArrow(run, rows.select("row", *[F.lit("").alias(new) for new in texts.values()]).schema)


def alike(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Likeness of two columns of fingerprints, 0 to 1: the share of parts with equal hashes."""
    one, other = (np.array(x, "S").astype(f"S{16 + 2 * SIZES * PARTS}").view("S2").reshape(len(x), -1) for x in (a, b))
    parts = [x[:, 8:].reshape(len(x), SIZES, PARTS) for x in (one, other)]
    either = (parts[0] != b"00") | (parts[1] != b"00")
    size = np.where(either.sum(2) >= TELLING, np.arange(SIZES), 0).max(1)
    rows = np.arange(len(size))
    # Counts for each size together with all smaller ones.
    filled, same = (x.sum(2)[:, ::-1].cumsum(1)[:, ::-1] for x in (either, either & (parts[0] == parts[1])))
    share = same[rows, size] / np.maximum(filled[rows, size], 1)
    return np.where((one == other).all(1), 1.0, share)


def likeness(a: Column, b: Column) -> Column:
    """How much two fingerprints agree, 0 to 1; 1 for equal ones."""
    @F.pandas_udf("double")
    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(alike(a.to_numpy(str), b.to_numpy(str)) if len(a) else [], dtype=float)
    return compare(a, b)
