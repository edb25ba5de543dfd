"""A learned quality score: attention over a document's passages.

Only whole documents have labels, yet a document may be good in one place and
junk in another.  So a document is a bag of passages of ``PASSAGE`` words.  Each
passage is encoded from how its characters follow each other by kind and how much
it repeats itself.  Gated attention, learned from the documents' labels, says how
much each passage weighs, and the weighted mean of the passages is scored.

The few thousand numbers of the model are fitted on a bounded sample of labelled
documents.  Scoring reads every text whole, in place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm.text import blocks, pack
from tierline.session import Scratch

PASSAGE = 128
# The sample the model is fitted on.
TRAIN_DOCUMENTS = 8_000
TRAIN_PASSAGES = 80_000
HIDDEN, GATE, ROUNDS, BATCH = 32, 16, 30, 128
HELD_OUT, FOLDS = 2, 4
GOOD_FROM = 0.7

_GROUPS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n", ".,;:", "!?", "'\"()-",
           "|", "#*$%&<>", "=_/\\@+{}[]~^`"]
KIND_OF_BYTE = np.full(256, len(_GROUPS), np.int64)  # the last kind: all other bytes, as of accented letters
for _k, _group in enumerate(_GROUPS):
    KIND_OF_BYTE[list(_group.encode())] = _k
KINDS = len(_GROUPS) + 1
FEATURES = KINDS * KINDS + 4


def encode_passages(text: str) -> np.ndarray:
    """One row of features per passage; a text without words is one empty passage."""
    lines = [line.split(" ") for line in text.split("\n")]
    words = [w for line in lines for w in (*line[:-1], line[-1] + "\n")]
    out = np.zeros((max(1, -(-len(words) // PASSAGE)), FEATURES), np.float32)
    for k, row in enumerate(out):
        part = words[k * PASSAGE:(k + 1) * PASSAGE]
        kinds = KIND_OF_BYTE[np.frombuffer(" ".join(part).encode(), np.uint8)]
        row[:-4] = np.sqrt(np.bincount(kinds[:-1] * KINDS + kinds[1:], minlength=KINDS * KINDS) / max(1, len(kinds)))
        row[-4:] = (len(set(part)) / len(part), len(set(zip(part, part[1:], part[2:]))) / max(1, len(part) - 2),
                    len(kinds) / len(part) / 10, np.log(len(part)) / 5)
    return out


def _softmax(values: np.ndarray, starts: np.ndarray, owner: np.ndarray) -> np.ndarray:
    weights = np.exp(values - np.maximum.reduceat(values, starts)[owner])
    return weights / np.add.reduceat(weights, starts)[owner]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """Encoder, gated attention and score, with their gradients."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)

        def start(*shape):
            return rng.normal(0, shape[0] ** -0.5, shape)
        self.mean, self.scale = np.zeros(FEATURES), np.ones(FEATURES)
        self.weights = [start(FEATURES, HIDDEN), np.zeros(HIDDEN), start(HIDDEN, GATE), start(HIDDEN, GATE),
                        start(GATE), start(HIDDEN), np.zeros(1)]

    def _forward(self, rows: np.ndarray, sizes: np.ndarray) -> tuple:
        encode, shift, see, gate, weigh, judge, bias = self.weights
        starts, owner = np.r_[0, np.cumsum(sizes)[:-1]], np.repeat(np.arange(len(sizes)), sizes)
        x = (rows - self.mean) / self.scale
        hidden = np.tanh(x @ encode + shift)
        seen, gated = np.tanh(hidden @ see), _sigmoid(hidden @ gate)
        attention = _softmax((seen * gated) @ weigh, starts, owner)
        whole = np.add.reduceat(attention[:, None] * hidden, starts)
        return starts, owner, x, hidden, seen, gated, attention, whole, _sigmoid(whole @ judge + bias)

    def scores(self, bags: list[np.ndarray]) -> np.ndarray:
        return self._forward(np.concatenate(bags), np.array(list(map(len, bags))))[-1] if bags else np.zeros(0)

    def _gradients(self, rows: np.ndarray, sizes: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        _, _, see, gate, weigh, judge, _ = self.weights
        starts, owner, x, hidden, seen, gated, attention, whole, score = self._forward(rows, sizes)
        off = (score - labels) / len(labels)
        to_whole = np.outer(off, judge)[owner]
        pull = (hidden * to_whole).sum(1)
        to_weight = attention * (pull - np.add.reduceat(attention * pull, starts)[owner])
        to_both = np.outer(to_weight, weigh)
        to_seen, to_gate = to_both * gated * (1 - seen ** 2), to_both * seen * gated * (1 - gated)
        to_hidden = (attention[:, None] * to_whole + to_seen @ see.T + to_gate @ gate.T) * (1 - hidden ** 2)
        return [x.T @ to_hidden, to_hidden.sum(0), hidden.T @ to_seen, hidden.T @ to_gate,
                (seen * gated).T @ to_weight, whole.T @ off, np.array([off.sum()])]

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, seed: int = 1) -> AttentionModel:
        """Adam on shuffled batches, with a little weight decay."""
        if not bags:
            return self
        every = np.concatenate(bags)
        self.mean, self.scale = every.mean(0), every.std(0) + 1e-2
        rng = np.random.default_rng(seed)
        speed, size, step = [0 * w for w in self.weights], [0 * w for w in self.weights], 0
        for _ in range(ROUNDS):
            order = rng.permutation(len(bags))
            for k in range(0, len(bags), BATCH):
                part = order[k:k + BATCH]
                found = self._gradients(np.concatenate([bags[i] for i in part]), np.array([len(bags[i]) for i in part]),
                                        labels[part])
                step += 1
                for i, change in enumerate(found):
                    change = change + 1e-4 * self.weights[i]
                    speed[i] = 0.9 * speed[i] + 0.1 * change
                    size[i] = 0.999 * size[i] + 0.001 * change ** 2
                    self.weights[i] = self.weights[i] - 0.004 * (speed[i] / (1 - 0.9 ** step)) / (
                        np.sqrt(size[i] / (1 - 0.999 ** step)) + 1e-8)
        return self


def held_out(id: Column) -> Column:
    """The quarter of the documents that no model learns from."""
    return F.crc32(id.cast("string").cast("binary")) % FOLDS == HELD_OUT


def train(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text",
          label: str = "quality") -> AttentionModel:
    """A model fitted on up to ``TRAIN_DOCUMENTS`` labelled documents that aren't held out.

    They are drawn by a hash of their id, until ``TRAIN_PASSAGES`` passages are
    reached.  Documents with different labels don't take part, nor do null ids,
    labels and texts.  Without any labels the scores say nothing.
    """
    scratch = Scratch(docs.sparkSession, "quality-classifier")
    drawn = scratch.keep(
        labels.where(F.col(id).isNotNull() & F.col(label).isNotNull() & ~held_out(F.col(id)))
        .groupBy(F.col(id).alias("id")).agg(F.min(label).alias("label"), F.max(label).alias("other"))
        .where("label = other").orderBy(F.xxhash64("id")).limit(TRAIN_DOCUMENTS).select("id", "label"), "drawn")
    rows = (docs.select(F.col(f"`{id}`").alias("id"), F.col(f"`{text}`").alias("text")).where("text is not null")
            .join(F.broadcast(drawn), "id").select("id", F.col("label").cast("int").alias("label"), "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bags = [encode_passages(t.as_py()).astype("<f4").tobytes() for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(bags, pa.binary())], ["id", "label", "bag"])

    encoded = scratch.keep(rows.mapInArrow(run, rows.select("id", "label", F.lit(b"").alias("bag")).schema), "bags")
    bags, marks, passages = [], [], 0
    for r in encoded.orderBy(F.xxhash64("id")).toLocalIterator():
        bags.append(np.frombuffer(r.bag, "<f4").reshape(-1, FEATURES))
        marks.append(r.label)
        passages += len(bags[-1])
        if passages >= TRAIN_PASSAGES:
            break
    scratch.close()
    return AttentionModel().fit(bags, np.array(marks, float))


def score(docs: DataFrame, model: AttentionModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``row`` (the ``keep`` columns of ``docs``, default all) and ``score``, from 0 to 1; null texts count as empty."""
    rows = pack(docs, keep, _text=F.coalesce(F.col(f"`{text}`"), F.lit("")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.scores([encode_passages(t) for t in block])
                     for block in blocks(t.as_py() for t in batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate([np.zeros(0), *found]), pa.float64())],
                                             ["row", "score"])

    return rows.mapInArrow(run, rows.select("row", F.lit(0.0).alias("score")).schema)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Learned quality score of every document."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    model = train(docs, spark.read.parquet(f"{base}/labels.parquet"))
    return score(docs, model, keep=["doc_id"]).select(
        "row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "score",
        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
