"""Removed words against a plain scan over all windows."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from tierline.llm import substring_dedup


def plain(docs, window):
    seen, out = set(), {}
    for name, text in sorted(docs.items()):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for k in range(len(words) - window + 1):
            part = tuple(words[k:k + window])
            if part in seen:
                gone.update(range(k, k + window))
            seen.add(part)
        out[name] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    return out


@pytest.mark.parametrize("window", [20, 7])
def test_against_all_windows(documents, window):
    rng = random.Random(window)
    passages = [[rng.choice("abcdefg") + str(rng.randrange(9)) for _ in range(rng.randint(5, 60))] for _ in range(30)]
    texts = {0: None, 1: "", 2: "x " * 50, 3: "x " * 50, 4: "x y " * 40, 5: " \n"}
    for k in range(6, 200):
        words = []
        for _ in range(rng.randint(1, 5)):
            part = rng.choice(passages)
            a = rng.randrange(len(part))
            words += part[a:a + rng.randint(1, 60)] + [f"own{rng.randrange(10**6)}"] * rng.randint(0, 2)
        texts[k] = rng.choice([" ", "\n", " \t"]).join(words)
    texts[300], texts[301] = texts[10], " ".join(f"w{k % 9000}" for k in range(20_000))
    docs = documents([*texts.items(), (10, texts[10]), (None, texts[10])]).withColumn("kept", F.lit(1))
    rows = substring_dedup.remove_repeats(docs, window=window).collect()
    expected = plain(texts, window)
    assert len(rows) == len(texts) + 2
    for r in rows:
        if r.row.doc_id is None:
            assert r.n_removed == 0
        else:
            assert (r.n_words, r.n_removed, r.kept) == expected[r.row.doc_id], r.row.doc_id
    assert substring_dedup.remove_repeats(docs.limit(0)).count() == 0
