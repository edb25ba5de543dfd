"""Terms in the band, and fingerprints that tell how much two texts share."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tierline.llm import imatch


def test_lexicon_equals_counts_in_memory(monkeypatch, documents):
    monkeypatch.setattr(imatch, "HELD", 50)
    rng = random.Random(2)
    texts = [" ".join(f"w{int(rng.paretovariate(0.6))}" for _ in range(30)) for _ in range(200)] + [None, "", "Éa, éA!"]
    counts = {}
    for text in texts:
        for term in imatch.terms(text):
            counts[term] = counts.get(term, 0) + 1
    expected = sorted(t for t, n in counts.items() if n * 8 <= len(texts) < n * 1024)
    docs = documents(enumerate(texts)).repartition(3)
    assert imatch.lexicon(docs) == expected and "éa" in expected and "w1" not in expected
    assert imatch.lexicon(docs.limit(0)) == []


def test_likeness_follows_the_share_of_common_terms(spark):
    rng = random.Random(3)
    words = [f"word{k}" for k in range(5000)]
    maker = imatch.Fingerprinter(sorted(words))
    for size in (40, 300, 2000):
        means = []
        for kept in (1.0, 0.8, 0.5, 0.0):
            found = []
            for _ in range(30):
                chosen = rng.sample(words, 2 * size)
                same = int(size * kept)
                a, b = chosen[:size], chosen[:same] + chosen[size:2 * size - same]
                found.append((maker.fingerprint(" ".join(a)), maker.fingerprint(" ".join(rng.sample(b, len(b))))))
            a, b = zip(*found)
            means.append(sum(imatch.alike(a, b)) / 30)
        assert means[0] == 1 and means[1] > means[2] + 0.1 and means[2] > 0.1 and means[3] < 0.03


def test_fingerprints_of_odd_texts(documents):
    long = " ".join(f"w{k}" for k in range(50_000))
    texts = ["some words", None, "", "some words", "WORDS, some", "...", long, "other"]
    docs = documents(enumerate(texts)).withColumn("row", F.lit("clash"))
    made = imatch.with_fingerprints(docs, ["some", "words"], {"text": "print"}, ["doc_id", "row"])
    found = {r.row.doc_id: r.print for r in made.collect()}
    assert found[0] == found[3] == found[4] and found[1] == found[2] == found[5]
    assert len({found[k] for k in (0, 1, 6, 7)}) == 4 and len(set(map(len, found.values()))) == 1
    pairs = made.crossJoin(made.where("row.doc_id = 0").select(F.col("print").alias("first")))
    near = {r.id: r.near for r in pairs.select("row.doc_id", imatch.likeness(F.col("print"), F.col("first")).alias("near"))
            .withColumnRenamed("doc_id", "id").collect()}
    assert near[3] == near[4] == 1 and near[7] == near[1] == 0
    assert made.limit(0).count() == 0
