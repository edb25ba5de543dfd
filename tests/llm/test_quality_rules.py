"""Measures against a plain count, and what the votes decide."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tierline.llm import quality_rules

LETTERS = "the of and to in is that for".split()


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
    often = Counter(windows)
    covered = {k + d for k, w in enumerate(windows) if often[w] > 1 for d in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def test_measures(spark, documents):
    rng = random.Random(4)
    texts = [None, "", " \n\x0b", "a", "a b", "a b c", "a a a a", "a b c a b c", "x\n x\nx\r\nx\n\n", "é漢 # <b>\x85 c"]
    texts += ["".join(rng.choice(["a", "b", "c", "é", "#"]) + rng.choice([" ", "\n", "", "\t "]) for _ in range(n))
              for n in range(1, 90)]
    texts.append(" ".join(f"w{k % 5000}" for k in range(12_000)))
    docs = documents(list(enumerate(texts)) + [(0, None), (None, "a b")]).withColumn("n_words", F.lit("x"))
    rows = quality_rules.measure(docs).collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_measures(r.row.text)


def test_rules_reject_junk_and_keep_prose(documents):
    """Word salads made up for the test: some plain, some full of symbols, some repeating, one short."""
    rng = random.Random(7)

    def prose(n, end=""):
        return " ".join((rng.choice(LETTERS) if rng.random() < 0.4 else f"{rng.choice('bcdf')}{rng.randrange(10**6)}")
                        + end for _ in range(n))
    good = {k: prose(120) for k in range(60)}
    junk = {100 + k: prose(120, "$%&") for k in range(8)} | {200: "buy it now " * 60, 201: prose(20), 202: None, 203: ""}
    docs = documents(list((good | junk).items()) + [(5, good[5])]).withColumn("kept", F.lit(1))
    kept = quality_rules.keep_good_texts(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted([*good, 5])
    assert quality_rules.keep_good_texts(docs.limit(0)).count() == 0
