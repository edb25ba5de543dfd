"""Counts against the tokenizers library on whole texts."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tierline.llm import token_counts
from tierline.llm.text import read_bytes, tokenizer_path

ODD = ["", " ", "   ", "a  b\n\n c\t\td ", " \x1c\x1d x\x1cy \x85z", "it's 漢字 🙂🙂 ²½", "x" * 3000,
       "<|endoftext|> a <|endoftext|>b", "a <|endoftext|>", " ".join(f"word{k}" for k in range(20_000))]


@pytest.fixture(scope="module")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return read_bytes(tokenizer_path("byte_bpe_50k.json"))


def test_same_counts_as_the_library(tokenizer):
    library = Tokenizer.from_str(tokenizer.decode())
    rng = random.Random(3)
    alphabet = "aaeehinorst   .,'\n\t01é漢🙂-#\x1c\x85 AZ"
    texts = ODD + ["".join(rng.choice(alphabet) for _ in range(rng.randint(1, 90))) for _ in range(4000)]
    assert token_counts.TokenCounter(tokenizer).count(texts) == [
        len(library.encode(t, add_special_tokens=False).ids) for t in texts]


def test_rows(spark, documents, tokenizer):
    library = Tokenizer.from_str(tokenizer.decode())
    docs = documents(list(enumerate(ODD)) + [(1, " "), (None, None)]).withColumn("n_tokens", F.lit("x"))
    rows = token_counts.count_tokens(docs, tokenizer).collect()
    assert len(rows) == len(ODD) + 2
    for r in rows:
        text = r.row.text or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(library.encode(text, add_special_tokens=False).ids))
        assert r.row.n_tokens == "x"
    assert token_counts.count_tokens(docs.limit(0), tokenizer).count() == 0


def test_shared_table_holds_whole_words(tokenizer):
    words = token_counts.frequent_words(tokenizer)
    assert "the" in words and len(words) == len(set(words))
    assert token_counts.TokenCounter(tokenizer).lengths([" the"]) == [1]
