"""Gradients, held-out accuracy and odd rows of the learned quality score."""

from __future__ import annotations

import random
import zlib

import numpy as np
from pyspark.sql import functions as F

from tierline.llm import quality_classifier
from tierline.llm.quality_classifier import AttentionModel, encode_passages


def made_up_texts(n):
    """Word salads made up for the test; every other one has a stretch full of symbols."""
    rng = random.Random(1)
    texts = []
    for k in range(n):
        words = ["".join(rng.choice("aeinorst") for _ in range(rng.randint(2, 9))) for _ in range(rng.randint(150, 700))]
        if k % 2:
            at = rng.randrange(len(words) - 100)
            words[at:at + 100] = [w + rng.choice("$%&#") * 2 for w in words[at:at + 100]]
        texts.append(" ".join(words))
    return texts


def test_gradients():
    rng = np.random.default_rng(1)
    model = AttentionModel()
    rows, sizes, labels = rng.normal(size=(9, quality_classifier.FEATURES)), np.array([2, 3, 1, 3]), np.array([1., 0, 1, 0])

    def loss():
        score = model._forward(rows, sizes)[-1]
        return -np.mean(labels * np.log(score) + (1 - labels) * np.log(1 - score))
    for weights, slope in zip(model.weights, model._gradients(rows, sizes, labels)):
        at = tuple(rng.integers(0, n) for n in weights.shape)
        weights[at] += 1e-5
        up = loss()
        weights[at] -= 2e-5
        assert abs((up - loss()) / 2e-5 - slope[at]) < 1e-5
        weights[at] += 1e-5


def test_held_out_accuracy(spark, documents):
    texts = made_up_texts(600)
    docs = documents(list(enumerate(texts))).withColumn("score", F.lit("x"))
    labels = spark.createDataFrame([(k, 1 - k % 2) for k in range(600)] + [(None, 1), (3, None), (4, 1), (6, 0), (6, 1)],
                                   "doc_id bigint, quality int")
    scored = quality_classifier.score(docs, quality_classifier.train(docs, labels)).collect()
    unseen = [r for r in scored if zlib.crc32(str(r.row.doc_id).encode()) % 4 == 2]
    assert np.mean([(r.score >= 0.5) == (r.row.doc_id % 2 == 0) for r in unseen]) > 0.95


def test_odd_rows(spark, documents):
    docs = documents([(1, None), (1, None), (None, ""), (2, "one"), (3, "\n \n"), (4, "word " * 60_000)])
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    model = quality_classifier.train(docs, labels)
    assert all(0 <= r.score <= 1 for r in quality_classifier.score(docs, model).collect())
    assert quality_classifier.score(docs.limit(0), model).count() == 0
    assert len(encode_passages("")) == 1 and len(encode_passages("a " * 1000)) == 8
