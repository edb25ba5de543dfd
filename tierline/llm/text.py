"""Column expressions and row helpers that the text operators share."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GAPS = "\t\n\x0b\x0c\r"


def words(text: Column) -> Column:
    """The words of a text, in order: what lies between ASCII white space; none for a null text."""
    # Replacing and splitting at one character is much faster than splitting by a pattern.
    spaced = reduce(lambda value, gap: F.replace(value, F.lit(gap), F.lit(" ")), GAPS, F.coalesce(text, F.lit("")))
    return F.array_remove(F.split(spaced, " "), "")


def pack(docs: DataFrame, keep: list[str] | None = None, **extra: Column) -> DataFrame:
    """The ``keep`` columns of ``docs`` (default: all) in one struct named ``row``, beside new columns.

    New columns then can't clash with names the input already has, and
    ``select("row.*")`` gives the original columns back.
    """
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in keep or docs.columns]).alias("row"),
                       *[c.alias(name) for name, c in extra.items()])


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_bytes(path: str) -> bytes:
    """A small file that the driver reads and hands to the executors."""
    with open(path, "rb") as file:
        return file.read()


def blocks(texts: Iterable[str], chars: int = 1 << 20) -> Iterator[list[str]]:
    """The texts in lists of about ``chars`` characters; one long text is a list of its own."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size >= chars:
            yield held
            held, size = [], 0
    if held:
        yield held


def slices(batches: Iterable[pa.RecordBatch], column: str, size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The batches' rows in batches of about ``size`` bytes of text in ``column``, so that results stay small too."""
    for batch in batches:
        lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(np.diff(np.cumsum(lengths, dtype=np.int64) // size, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)
