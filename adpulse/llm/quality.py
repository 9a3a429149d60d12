"""Text quality scores by attention-based multiple-instance learning.

A text is a bag of passages and only the text has a label. Every passage is encoded from how it is written
(kinds of characters, repeated words, word lengths); gated attention learns from the labels which passages
matter; the weighted sum of the encodings gives the score.

Training takes the passages of a bounded sample of labelled texts (see training.py) to the driver; scoring runs on
all tasks. Both read whole texts.

Defined cases: null texts and texts without words are one empty passage; missing or single-class labels give a
model that scores every text alike; labels of held-out rows are never read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.staging import read_corpus
from adpulse.llm.text_arrays import find_words, hash_spans, utf8_runs
from adpulse.llm.training import PREDICTED_FROM, Adam, best_cut, held_out, labelled_sample, score_at, sigmoid

PASSAGE_WORDS = 64
ENCODED, ATTENTION = 16, 8
STEPS, BATCH, RATE = 1_500, 64, 0.01

_GROUPS = [b" \t\r", b"\n", bytes(range(97, 123)), bytes(range(65, 91)), b"0123456789", b".,;:?'\"()-", b"!", b"|#*&$%@^~_=+<>/\\[]{}"]
_KIND = np.full(256, len(_GROUPS), np.int64)
for _k, _group in enumerate(_GROUPS):
    _KIND[list(_group)] = _k
_KINDS = len(_GROUPS) + 1
FEATURES = _KINDS + 8


def passage_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage of a run, and the passages before each text; every text has at least one."""
    starts, ends, before = find_words(data, offsets, "space")
    words = np.diff(before)
    count = np.maximum(1, -(-words // PASSAGE_WORDS))
    upto = np.append(0, np.cumsum(count))
    nth = np.arange(upto[-1]) - np.repeat(upto[:-1], count)
    first = np.repeat(before[:-1], count) + nth * PASSAGE_WORDS
    size = np.minimum(PASSAGE_WORDS, np.repeat(before[1:], count) - first)
    out = np.zeros((len(first), FEATURES), np.float32)
    if not len(starts):
        return out, upto
    at = np.where(nth == 0, np.repeat(offsets[:-1], count), starts[np.minimum(first, len(starts) - 1)])
    passage = np.repeat(np.arange(len(at)), np.diff(np.append(at, len(data))))
    kinds = np.bincount(passage * _KINDS + _KIND[data], minlength=len(at) * _KINDS).reshape(-1, _KINDS)
    out[:, :_KINDS] = kinds / np.maximum(kinds.sum(axis=1, keepdims=True), 1)

    key, owner = hash_spans(data, starts, ends), np.repeat(np.arange(len(first)), size)
    per_word = lambda flags: np.bincount(owner, flags, len(first)) / np.maximum(size, 1)
    twin = np.zeros(len(key), bool)  # words that their passage has had before
    order = np.lexsort((key, owner))
    twin[order[1:]] = (key[order[1:]] == key[order[:-1]]) & (owner[order[1:]] == owner[order[:-1]])
    next_same = np.append(key[1:] == key[:-1], False) & np.append(owner[1:] == owner[:-1], False)
    length = ends - starts
    last = data[ends - 1]
    out[:, _KINDS] = per_word(twin)
    out[:, _KINDS + 1] = per_word(next_same)
    out[:, _KINDS + 2] = per_word(length) / 10
    out[:, _KINDS + 3] = per_word(length > 20)
    out[:, _KINDS + 4] = per_word(_KIND[last] >= 6)
    out[:, _KINDS + 5] = per_word(last == ord("."))
    out[:, _KINDS + 6] = per_word(length == 1)
    out[:, _KINDS + 7] = size / PASSAGE_WORDS
    return out, upto


class BagModel:
    """Encoder, gated attention and output weights."""

    def __init__(self, weights: dict[str, np.ndarray], cut: float):
        self.w, self.cut = weights, cut

    def forward(self, x: np.ndarray, upto: np.ndarray) -> tuple[np.ndarray, ...]:
        w = self.w
        h = np.tanh((x - w["mean"]) / w["scale"] @ w["code"] + w["code0"])
        seen, gate = np.tanh(h @ w["see"]), sigmoid(h @ w["gate"])
        score = (seen * gate) @ w["look"]
        count = np.diff(upto)
        weight = np.exp(score - np.repeat(np.maximum.reduceat(score, upto[:-1]), count))
        weight /= np.repeat(np.add.reduceat(weight, upto[:-1]), count)
        pooled = np.add.reduceat(weight[:, None] * h, upto[:-1])
        return pooled @ w["out"] + w["out0"][0], h, seen, gate, weight, pooled

    def slopes(self, x: np.ndarray, upto: np.ndarray, error: Callable) -> dict[str, np.ndarray]:
        """Gradient of the loss for some texts; error gives its slope by logit."""
        w, count = self.w, np.diff(upto)
        logits, h, seen, gate, weight, pooled = self.forward(x, upto)
        e = error(logits)
        to_pooled = np.repeat(e[:, None] * w["out"], count, axis=0)
        to_weight = (h * to_pooled).sum(axis=1)
        to_score = weight * (to_weight - np.repeat(np.add.reduceat(weight * to_weight, upto[:-1]), count))
        both = to_score[:, None] * w["look"]
        to_seen, to_gate = both * gate * (1 - seen ** 2), both * seen * gate * (1 - gate)
        to_code = (weight[:, None] * to_pooled + to_seen @ w["see"].T + to_gate @ w["gate"].T) * (1 - h ** 2)
        return {"out": pooled.T @ e, "out0": np.array([e.sum()]), "look": (seen * gate).T @ to_score,
                "see": h.T @ to_seen, "gate": h.T @ to_gate, "code": ((x - w["mean"]) / w["scale"]).T @ to_code,
                "code0": to_code.sum(axis=0)}

    def text_logits(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return self.forward(*passage_features(data, offsets))[0]


def train(x: np.ndarray, upto: np.ndarray, labels: np.ndarray) -> BagModel:
    """Fit the model to labelled texts, given as passage_features gives them; both classes count alike."""
    draw = np.random.default_rng(5)
    near = lambda *shape: (draw.normal(size=shape) * 0.3).astype(np.float32)
    weights = {"code": near(FEATURES, ENCODED), "code0": np.zeros(ENCODED, np.float32), "see": near(ENCODED, ATTENTION),
               "gate": near(ENCODED, ATTENTION), "look": near(ATTENTION), "out": near(ENCODED), "out0": np.zeros(1, np.float32),
               "mean": np.zeros(FEATURES, np.float32), "scale": np.ones(FEATURES, np.float32)}
    model = BagModel(weights, 0.0)
    if not 0 < labels.sum() < len(labels):
        weights["out"][:] = 0
        return model
    weights["mean"], weights["scale"] = x.mean(axis=0), x.std(axis=0) + 0.01
    adam = Adam({k: w for k, w in weights.items() if k not in ("mean", "scale")}, RATE)
    weight = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    order = np.zeros(0, np.int64)
    for _ in range(STEPS):
        if len(order) < BATCH:
            order = draw.permutation(len(labels))
        part, order = order[:BATCH], order[BATCH:]
        rows = np.concatenate([np.arange(upto[k], upto[k + 1]) for k in part])
        y, c = labels[part], weight[part]
        adam.step(model.slopes(x[rows], np.append(0, np.cumsum(np.diff(upto)[part])), lambda z: c * (sigmoid(z) - y) / len(y)))
    model.cut = best_cut(model.forward(x, upto)[0], labels)
    return model


def _score(weights: dict[str, np.ndarray], cut: float) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = BagModel(weights, cut)
        for batch in batches:
            for first, last, data, offsets in utf8_runs(batch["text"]):
                scores = score_at(model.text_logits(data, offsets).astype(np.float64), cut)
                yield pa.record_batch({"doc_id": batch["doc_id"][first:last], "score": pa.array(scores)})
    return run


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score) of every row, from 0 to 1; learns from the labels of rows that aren't held out."""
    model = train(*labelled_sample(documents, labels, "quality", held_out(5, 0), passage_features))
    return documents.select("doc_id", "text").mapInArrow(_score(model.w, model.cut), "doc_id long, score double")


def corpus_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of the whole documents table."""
    scored = score_quality(read_corpus(spark, folder), read_corpus(spark, folder, "labels"))
    return scored.select("doc_id", held_out(5, 0).alias("held_out"), "score",
                         (F.col("score") >= PREDICTED_FROM).cast("int").alias("predicted"))
