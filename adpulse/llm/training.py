"""What the text classifiers share: a bounded training sample, an optimiser, and the place of the threshold."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.text_arrays import utf8_runs

#: A label is predicted from this score on.
PREDICTED_FROM = 0.3
#: Labelled texts of each class that a classifier learns from, at most. Which ones is drawn by hash.
SAMPLE_PER_CLASS = 1_500


def held_out(parts: int, part: int) -> Column:
    """Rows whose labels are kept from training, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, apart: Column,
                    encode: Callable) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What to learn from: of each class the SAMPLE_PER_CLASS rows with the smallest hash, each text in full.

    encode turns a run of texts into one row of numbers per word or passage, and the rows before each text. It runs
    in Spark's tasks, so the driver gets its rows and never the texts. Returns the same for the sample, and the labels.
    """
    known = labels.where(~apart & F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.min(label).alias("label"))
    picked = None
    for value in (0, 1):
        part = known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id", F.lit(7)), "doc_id").limit(SAMPLE_PER_CLASS)
        picked = part if picked is None else picked.union(part)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in utf8_runs(batch["text"]):
                rows, before = encode(data, offsets)
                yield pa.record_batch({
                    "doc_id": batch["doc_id"][first:last], "label": batch["label"][first:last],
                    "rows": pa.array([rows[a:b].tobytes() for a, b in zip(before[:-1], before[1:])], pa.binary())})

    sample = (documents.where("text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
              .join(F.broadcast(picked), "doc_id")  # 2 * SAMPLE_PER_CLASS ids at most
              .groupBy("doc_id").agg(F.min("text").alias("text"), F.min("label").cast("int").alias("label"))
              .mapInArrow(run, "doc_id long, label int, rows binary").toArrow())
    order = np.argsort(sample["doc_id"].to_numpy())
    like, _ = encode(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    texts = [np.frombuffer(text.as_buffer(), like.dtype) for text in sample["rows"]]
    rows = np.concatenate([like[:0].ravel(), *(texts[k] for k in order)]).reshape(-1, like.shape[1])
    before = np.append(0, np.cumsum([len(texts[k]) // like.shape[1] for k in order])).astype(np.int64)
    return rows, before, sample["label"].to_numpy()[order].astype(np.float32)


class Adam:
    """Gradient steps for a dict of arrays."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float):
        self.weights, self.rate, self.steps = weights, rate, 0
        self.mean = {k: np.zeros_like(w) for k, w in weights.items()}
        self.square = {k: np.zeros_like(w) for k, w in weights.items()}

    def step(self, slopes: dict[str, np.ndarray]) -> None:
        self.steps += 1
        for k, g in slopes.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.01 * (g * g - self.square[k])
            size = np.sqrt(self.square[k] / (1 - 0.99 ** self.steps)) + 1e-6
            self.weights[k] -= (self.rate * self.mean[k] / (1 - 0.9 ** self.steps) / size).astype(np.float32)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def best_cut(logits: np.ndarray, labels: np.ndarray) -> float:
    """The logit that separates the classes with the fewest errors."""
    order = np.argsort(logits)
    x, y = logits[order], labels[order]
    if not 0 < y.sum() < len(y):
        return 0.0
    gain = np.append(0, np.cumsum(1 - 2 * y))
    best = np.flatnonzero(gain >= gain.max() - 1e-9)
    edges = np.concatenate([[x[0] - 1], (x[1:] + x[:-1]) / 2, [x[-1] + 1]])
    return float((edges[best[0]] + edges[best[-1]]) / 2)


def score_at(logits: np.ndarray, cut: float) -> np.ndarray:
    """Scores from 0 to 1 that reach PREDICTED_FROM where the logit reaches the cut."""
    return sigmoid(logits - cut + np.log(PREDICTED_FROM / (1 - PREDICTED_FROM)) + 1e-9)
