"""Token counts per text by a two-tier lookup, without shuffling any words.

Texts are cut before every space that something visible follows.  A byte-level
tokenizer always cuts there too, so a text has as many tokens as its words
together.  The first tier is a small table of frequent words with their token
counts, which goes to all workers.  Its words are the tokenizer's own whole-word
entries: its makers chose them by frequency, their number doesn't grow with the
corpus, and no pass over the texts is needed to find them.  The second tier is each
worker's memory: other words are encoded once where they occur.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tierline.llm.byte_bpe import CUT
from tierline.llm.text import blocks, pack, read_bytes, tokenizer_path

# Words a worker remembers.
REMEMBERED = 500_000
TOKEN_LIMIT = 512


def frequent_words(tokenizer: bytes) -> list[str]:
    """Words that follow a space and have an entry of their own in the vocabulary, in order."""
    entries = json.loads(tokenizer)["model"]["vocab"]
    # A space is written as U+0120 there, and plain letters and digits as themselves.
    return sorted(e[1:] for e in entries if e[:1] == "\u0120" and e[1:].isascii() and e[1:].isalnum())


class TokenCounter:
    """Counts tokens with a shared table of frequent words and its own memory of others."""

    def __init__(self, tokenizer: bytes, frequent: dict[str, int] | None = None):
        self.tokenizer = Tokenizer.from_str(tokenizer.decode())
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.frequent = frequent or {}
        self._known: dict[str | tuple[str], int] = dict(self.frequent)

    def lengths(self, texts: list[str]) -> list[int]:
        """Tokens of each text, as the library encodes it."""
        return [len(e.ids) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def count(self, texts: list[str]) -> list[int]:
        # A special token may have spaces beside or in it, so such texts are encoded whole.
        whole = [k for k, t in enumerate(texts) if any(s in t for s in self.special)]
        # A text's first word has no space before it, so its key is a tuple.
        split = [CUT.split(t) for t in texts]
        for k in whole:
            split[k] = [""]
        for words in split:
            words[0] = (words[0],)
        new = set().union(*split) - self._known.keys()
        if len(self._known) + len(new) > REMEMBERED:
            self._known = dict(self.frequent)
            new = set().union(*split) - self._known.keys()
        new = list(new)
        self._known.update(zip(new, self.lengths([w[0] if isinstance(w, tuple) else " " + w for w in new])))
        counts = [sum(map(self._known.__getitem__, words)) for words in split]
        for k, n in zip(whole, self.lengths([texts[k] for k in whole])):
            counts[k] = n
        return counts


@lru_cache(maxsize=1)
def _counter(tokenizer: bytes, words: tuple[str, ...], lengths: bytes) -> TokenCounter:
    return TokenCounter(tokenizer, dict(zip(words, np.frombuffer(lengths, "<u2").tolist())))


def count_tokens(docs: DataFrame, tokenizer: bytes, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``row`` (the ``keep`` columns of ``docs``, default all), ``n_bytes`` and ``n_tokens`` of the text.

    ``tokenizer`` is the content of a byte-level tokenizer's JSON file.  No
    begin or end tokens are added, nothing is cut off or padded, and special
    tokens that stand in a text count as the library finds them.  A null text
    counts like an empty one, 0.
    """
    words = tuple(frequent_words(tokenizer))
    lengths = np.array(TokenCounter(tokenizer).lengths([" " + w for w in words]), "<u2").tobytes()
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer, words, lengths))
    value = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    rows = pack(docs, keep, n_bytes=F.octet_length(value).cast("long"), _text=value)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        counter = _counter(*shared.value)
        for batch in batches:
            counts = [n for block in blocks(t.as_py() for t in batch.column(2)) for n in counter.count(block)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(counts, pa.int64())],
                                             ["row", "n_bytes", "n_tokens"])

    return rows.mapInArrow(run, rows.select("row", "n_bytes", F.lit(0).cast("long").alias("n_tokens")).schema)


def document_token_counts(spark: SparkSession, base: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context limit."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    counted = count_tokens(docs, read_bytes(tokenizer_path("byte_bpe_50k.json", tokenizers)), keep=["doc_id"])
    return counted.select("row.doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
