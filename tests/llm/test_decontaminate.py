"""Edited benchmark items are found, other texts are left alone."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tierline.llm import decontaminate
from tierline.llm.text import blocks

WORDS = [f"{a}{b}{c}" for a in "bdfglmnprst" for b in "aeiou" for c in ("n", "r", "s", "", "lt")]


def plain_distance(item, text):
    row = [0] * (len(text) + 1)
    for k, word in enumerate(item, 1):
        below = [k]
        for j, other in enumerate(text, 1):
            below.append(min(row[j] + 1, below[-1] + 1, row[j - 1] + (word != other)))
        row = below
    return min(row)


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        k = rng.randrange(len(words))
        words[k:k + rng.randint(0, 1)] = [] if rng.random() < 0.4 else [rng.choice(WORDS)]
    return words


def test_edit_distance():
    rng = random.Random(1)
    for _ in range(400):
        item = [rng.randrange(5) for _ in range(rng.randint(1, 20))]
        text = [rng.randrange(5) for _ in range(rng.randint(0, 40))]
        assert decontaminate.edit_distance(item, text) == plain_distance(item, text)


def test_recall_with_a_tenth_and_a_fifth_of_the_words_edited():
    rng = random.Random(2)
    items = [[rng.choice(WORDS) for _ in range(rng.randint(8, 120))] for _ in range(200)]
    index = decontaminate.ItemIndex(tuple((str(k), " ".join(w)) for k, w in enumerate(items)))
    for share, least in ((0, 1.0), (0.1, 0.95), (0.2, 0.85)):
        texts = [" ".join([rng.choice(WORDS) for _ in range(rng.randrange(60))] + edited(rng, w, int(share * len(w)))
                          + [rng.choice(WORDS) for _ in range(rng.randrange(60))]) for w in items]
        found = {(text, int(index.items[item][0])) for text, item, _, _ in index.search(texts)}
        assert found <= {(k, k) for k in range(len(items))}
        assert len(found) >= least * len(items)


@pytest.mark.parametrize("place", [0, 0.5, 1])
@pytest.mark.parametrize("reworded", [True, False])
def test_recall_with_all_edits_in_one_place(place, reworded):
    rng = random.Random(5)
    items = [[rng.choice(WORDS) for _ in range(rng.randint(8, 120))] for _ in range(300)]
    items += [[rng.choice(WORDS) for _ in range(700)] for _ in range(5)]
    index = decontaminate.ItemIndex(tuple((str(k), " ".join(w)) for k, w in enumerate(items)))
    texts = []
    for words in items:
        edits = len(words) // 5
        start = int(place * (len(words) - edits))
        new = [rng.choice(WORDS) for _ in range(edits * reworded)]
        around = [[rng.choice(WORDS) for _ in range(rng.randrange(60))] for _ in range(2)]
        texts.append(" ".join(around[0] + words[:start] + new + words[start + edits:] + around[1]))
    found = {(text, int(index.items[item][0])) for text, item, _, _ in index.search(texts)}
    assert found <= {(k, k) for k in range(len(items))}
    assert len(found) >= 0.98 * len(items)


def test_short_items_and_scripts_without_spaces():
    index = decontaminate.ItemIndex((("a", "Who wrote Faust?"), ("b", "who wrote faust"), ("c", "水の沸点は何度ですか"),
                                     ("d", "Yes."), ("e", "?!"), ("f", "中国的首都")))
    texts = ["So, who wrote: Faust", "who wrote", "Faust. Yes", "問題、水の沸点は何度でしょうか。", "问：中国的首都在哪里", "who wrote no Faust", ""]
    found = sorted((text, index.items[item][0], start, distance) for text, item, start, distance in index.search(texts))
    assert [x[:2] for x in found] == [(0, "a"), (0, "b"), (2, "d"), (3, "c"), (4, "f")]
    assert found[0][2:] == (1, 0) and found[2][2:] == (1, 0) and found[4][2:] == (1, 0)


def test_blocks_of_texts_are_never_empty():
    assert list(blocks(["abc", "d", "efgh"], 3)) == [["abc"], ["d", "efgh"]]
    assert list(blocks([], 3)) == []


def test_rows(spark, documents):
    rng = random.Random(3)
    item = [rng.choice(WORDS) for _ in range(30)]
    benchmark = spark.createDataFrame(
        [(1, " ".join(item)), (2, None), (3, ""), (4, "too short"), (1, " ".join(item))], "item_id bigint, text string")
    clean = " ".join(rng.choice(WORDS) for _ in range(40_000))
    docs = documents([(1, " ".join(item).upper() + "!"), (2, clean), (3, None), (4, ""), (5, " ".join(item[:15])),
                      (6, clean + " " + ", ".join(edited(rng, item, 2)) + " " + clean), (6, "fine"), (None, "too short"),
                      (None, " ".join(item))]).withColumn("item_id", F.lit("x"))
    found = decontaminate.find_items(docs, benchmark).collect()
    assert sorted((str(r.row.doc_id), r.item_id) for r in found) == [
        ("1", "1"), ("6", "1"), ("None", "1"), ("None", "4")]
    kept = decontaminate.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted((str(r.doc_id), (r.text or "")[:4]) for r in kept.collect()) == sorted(
        [("2", clean[:4]), ("3", ""), ("4", ""), ("5", item[0][:4] if len(item[0]) > 3 else (item[0] + " " + item[1])[:4]),
         ("6", "fine")])
    assert decontaminate.drop_contaminated(docs, benchmark.limit(0)).count() == docs.count()
    assert decontaminate.find_items(docs.limit(0), benchmark).count() == 0
