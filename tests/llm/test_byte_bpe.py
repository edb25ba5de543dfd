"""Encoding against the tiktoken library, and exact round trips."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from tierline.llm import byte_bpe
from tierline.llm.text import read_bytes, tokenizer_path

ODD = ["", " ", "  ", "a", "a  b\n\n c\t\td ", "\n", " \x1c\x1d x\x1cy \x85z", "it's we'LL don't'", "é à ß 漢字 한글 🙂🙂",
       "x" * 3000, "ab" * 900 + " " + "é" * 500, "<|endoftext|> a <|endoftext|>", "1234567 ²½ x_y __", " a  b　 c",
       " ".join(f"word{k}" for k in range(5000))]


@pytest.fixture(scope="module")
def ranks():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return read_bytes(tokenizer_path("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(ranks),
                             special_tokens={})


def test_same_ids_as_the_library(ranks, library):
    coder = byte_bpe.ByteBpe(byte_bpe.read_ranks(ranks))
    rng = random.Random(3)
    alphabet = "aaeehinorst   .,'\n\t01é漢🙂-#\x1c\x85 AZ"
    texts = ODD + ["".join(rng.choice(alphabet) for _ in range(rng.randint(1, 90))) for _ in range(4000)]
    for text, ids in zip(texts, coder.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text), repr(text)
        assert coder.decode(ids).decode() == text


@pytest.mark.parametrize("length", [1, 2, 7, 64])
def test_one_piece_and_many_pieces_merge_alike(ranks, length):
    coder = byte_bpe.ByteBpe(byte_bpe.read_ranks(ranks))
    rng = random.Random(length)
    pieces = ["".join(rng.choice("aeinothr") for _ in range(length)).encode() for _ in range(200)]
    assert coder.merge_rows(pieces, max(2, length if length != 7 else 8)) == [
        coder.merge_long(p).tobytes() for p in pieces]


def test_rows(spark, documents, ranks, library):
    docs = documents([(k, t) for k, t in enumerate(ODD)] + [(1, " "), (None, None), (50, None)])
    docs = docs.withColumn("ids", F.lit("x")).withColumn("row", F.lit(1))
    rows = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect()
    assert len(rows) == len(ODD) + 3
    for r in rows:
        assert r.row.ids == "x" and bytes(r.decoded).decode() == (r.row.text or "")
        assert np.frombuffer(bytes(r.ids), "<u4").tolist() == library.encode_ordinary(r.row.text or "")
    assert byte_bpe.decode(byte_bpe.encode(docs.limit(0), ranks), ranks).count() == 0
