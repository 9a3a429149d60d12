"""Toxicity scores from a bidirectional gated recurrent network with attention pooling, trained in numpy.

Each word enters with one learned number for itself and one for each of its groups of first and last characters, so unseen
forms of known stems are recognised. The numbers start from how strongly these go with toxic texts in the training sample,
and training changes them together with the network. Texts are read as overlapping windows; the network runs over every window
in both directions, attention weighs the words, and the highest window score is the text's score.

Training takes the word buckets of a bounded sample of labelled texts (see training.py) to the driver, ten bytes a
word; scoring runs on all tasks. Both read whole texts.

Defined cases: null texts and texts without words score as the least toxic; missing or single-class labels give
a network that predicts 0 for every text; labels of held-out rows are never read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.staging import read_corpus
from adpulse.llm.text_arrays import byte_sums, find_words, span_hashes, utf8_runs
from adpulse.llm.training import PREDICTED_FROM, Adam, best_cut, held_out, labelled_sample, score_at, sigmoid

#: Windows overlap by half, so every passage of up to 13 words lies whole in one of them.
WINDOW, STRIDE = 24, 12
INPUTS, BUCKETS, HIDDEN = 5, 1 << 16, 8
STEPS, BATCH = 450, 64
RUN_BYTES = 250_000
WINDOWS_AT_ONCE = 1024
_EMPTY = -12.0
_FIRST_BUCKET = np.arange(INPUTS, dtype=np.int32) * BUCKETS  # of each input in the table


def word_inputs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each word (whole, first four, five and six characters, last four) and the words before each text."""
    starts, ends, before = find_words(data, offsets, "alphanumeric")
    spans = [(starts, ends), *((starts, np.minimum(starts + n, ends)) for n in (4, 5, 6)), (np.maximum(ends - 4, starts), ends)]
    sums = byte_sums(data)
    return np.stack([(span_hashes(sums, a, b) & np.uint64(BUCKETS - 1)).astype(np.uint16) for a, b in spans], axis=1), before


def windows(before: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word and size of every window, and the windows before each text."""
    words = np.diff(before)
    count = np.where(words > 0, 1 + np.maximum(0, -(-(words - WINDOW) // STRIDE)), 0)
    upto = np.append(0, np.cumsum(count))
    nth = np.arange(upto[-1]) - np.repeat(upto[:-1], count)
    first = np.repeat(before[:-1], count) + nth * STRIDE
    return first, np.minimum(WINDOW, np.repeat(before[1:], count) - first), upto


class Network:
    """Weights of both directions are stacked: index 0 reads forwards, index 1 backwards."""

    def __init__(self, weights: dict[str, np.ndarray], cut: float):
        self.w, self.cut = weights, cut

    @staticmethod
    def fresh(table: np.ndarray) -> Network:
        draw = np.random.default_rng(5)
        near = lambda *shape: (draw.normal(size=shape) * 0.3).astype(np.float32)
        inputs = near(2, INPUTS, 3 * HIDDEN)
        return Network({"table": table, "in": inputs, "in0": np.zeros((2, 1, 3 * HIDDEN), np.float32),
                        "state": near(2, HIDDEN, 3 * HIDDEN), "look": near(2 * HIDDEN, HIDDEN), "look0": near(HIDDEN),
                        "out": near(2 * HIDDEN), "out0": np.zeros(1, np.float32)}, 0.0)

    def looked_up(self, words: np.ndarray) -> np.ndarray:
        """What the table holds for the buckets of each word."""
        return self.w["table"][words + _FIRST_BUCKET]

    def gates(self, words: np.ndarray) -> np.ndarray:
        """What each word adds to the gates, per direction."""
        return np.matmul(self.looked_up(words), self.w["in"]) + self.w["in0"]

    def run(self, gates: np.ndarray, first: np.ndarray, size: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Logit of each window; keep collects what training needs."""
        live = np.arange(WINDOW) < size[:, None]
        at = np.minimum(first[:, None] + np.arange(WINDOW), gates.shape[1] - 1)
        h, n = np.zeros((2, len(first), HIDDEN), np.float32), HIDDEN
        states = np.zeros((len(first), WINDOW, 2 * n), np.float32)
        for k in range(WINDOW):
            ends = (k, WINDOW - 1 - k)
            x = np.stack([gates[d].take(at[:, t], axis=0) for d, t in enumerate(ends)])
            u = np.matmul(h, self.w["state"])
            x[..., :2 * n] += u[..., :2 * n]
            zr = np.tanh(x[..., :2 * n] * np.float32(0.5)) * np.float32(0.5) + np.float32(0.5)
            z, r = zr[..., :n], zr[..., n:]
            new = np.tanh(x[..., 2 * n:] + r * u[..., 2 * n:])
            after = new + z * (h - new)
            on = np.stack([live[:, t, None] for t in ends])
            if not on.all():
                after = np.where(on, after, h)
            if keep is not None:
                keep.append((h, z, r, new, u[..., 2 * n:], on))
            h = after
            states[:, ends[0], :n], states[:, ends[1], n:] = h[0], h[1]
        seen = np.tanh(states @ self.w["look"])
        weight = np.where(live, np.exp(seen @ self.w["look0"]), 0)
        weight /= weight.sum(axis=1, keepdims=True)
        pooled = (weight[..., None] * states).sum(axis=1)
        if keep is not None:
            keep.append((states, seen, weight, pooled))
        return pooled @ self.w["out"] + self.w["out0"][0]

    def slopes(self, words: np.ndarray, first: np.ndarray, size: np.ndarray, error: Callable) -> dict[str, np.ndarray]:
        """Gradient of the loss for some windows; error gives its slope by logit."""
        w, n, kept = self.w, HIDDEN, []
        at = np.minimum(first[:, None] + np.arange(WINDOW), len(words) - 1)
        own = words[at.ravel()]
        gates = self.gates(own)
        spot = np.arange(len(first)) * WINDOW
        logits = self.run(gates, spot, size, kept)
        states, seen, weight, pooled = kept.pop()
        e = error(logits).astype(np.float32)
        g = {"out": pooled.T @ e, "out0": np.array([e.sum()], np.float32)}
        to_pooled = e[:, None] * w["out"]
        to_states = weight[..., None] * to_pooled[:, None]
        to_weight = (states * to_pooled[:, None]).sum(axis=2)
        to_score = weight * (to_weight - (weight * to_weight).sum(axis=1, keepdims=True))
        g["look0"] = np.einsum("bt,bth->h", to_score, seen)
        to_seen = to_score[..., None] * w["look0"] * (1 - seen ** 2)
        g["look"] = np.einsum("bts,bth->sh", states, to_seen)
        to_states = to_states + to_seen @ w["look"].T
        to_gates = np.zeros_like(gates).reshape(2, len(first), WINDOW, 3 * n)
        g["state"], dh = np.zeros_like(w["state"]), np.zeros((2, len(first), n), np.float32)
        for k in range(WINDOW - 1, -1, -1):
            h, z, r, new, u, on = kept[k]
            ends = (k, WINDOW - 1 - k)
            dh = dh + np.stack([to_states[:, ends[0], :n], to_states[:, ends[1], n:]])
            moved = np.where(on, dh, 0)
            to_new = moved * (1 - z) * (1 - new ** 2)
            to_z, to_r = moved * (h - new) * z * (1 - z), to_new * u * r * (1 - r)
            to_u = np.concatenate([to_z, to_r, to_new * r], axis=2)
            for d, t in enumerate(ends):
                to_gates[d, :, t] = np.concatenate([to_z[d], to_r[d], to_new[d]], axis=1)
            g["state"] += np.matmul(h.transpose(0, 2, 1), to_u)
            dh = np.where(on, moved * z, dh) + np.matmul(to_u, w["state"].transpose(0, 2, 1))
        flat = to_gates.reshape(2, -1, 3 * n)
        g["in0"] = flat.sum(axis=1, keepdims=True)
        g["in"] = np.matmul(self.looked_up(own).T[None], flat)
        to_inputs = np.matmul(flat, w["in"].transpose(0, 2, 1)).sum(axis=0)
        g["table"] = np.bincount((own + _FIRST_BUCKET).ravel(), to_inputs.ravel(), len(w["table"])).astype(np.float32)
        return g

    def window_logits(self, words: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Logits of windows in ascending order, a thousand at a time."""
        out = np.zeros(len(first), np.float32)
        for k in range(0, len(first), WINDOWS_AT_ONCE):
            part = slice(k, k + WINDOWS_AT_ONCE)
            at, to = first[k], first[part][-1] + WINDOW
            out[part] = self.run(self.gates(words[at:to]), first[part] - at, size[part])
        return out

    def text_logits(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Highest window logit of each text of a run."""
        words, before = word_inputs(data, offsets)
        out = np.full(len(offsets) - 1, _EMPTY, np.float32)
        if len(words):
            first, size, upto = windows(before)
            logits = self.window_logits(words, first, size)
            full = np.flatnonzero(np.diff(upto))
            out[full] = np.maximum.reduceat(logits, upto[full])
        return out


def train(words: np.ndarray, before: np.ndarray, labels: np.ndarray) -> Network:
    """Fit the network to labelled texts, given as word_inputs gives them. Of each text, the window that scores highest
    stands for it."""
    table = np.zeros(INPUTS * BUCKETS, np.float32)
    if not 0 < labels.sum() < len(labels):
        return Network(Network.fresh(table).w, 1e3)
    # How much more often toxic texts hold a word or its characters than others do.
    toxic, clean = np.zeros(len(table)), np.zeros(len(table))
    for label, start, end in zip(labels, before[:-1], before[1:]):
        for k in range(INPUTS):
            (toxic if label else clean)[np.unique(words[start:end, k]) + _FIRST_BUCKET[k]] += 1
    # One text of each count is left out, and words of one text don't learn, else such a word would give away its label.
    shared = toxic + clean > 1
    share = labels.mean()
    toxic, clean = np.maximum(toxic - 1, 0), np.maximum(clean - 1, 0)
    odds = np.log((toxic + 4 * share) / (clean + 4 * (1 - share)) * (1 - share) / share)
    draw = np.random.default_rng(3)
    table[:] = np.clip(odds, -1, 4)
    network = Network.fresh(table)
    # The inputs start near their place and move slowly, so that they don't learn single texts by heart.
    table_steps, steps = Adam({"table": table}, 0.002), Adam({k: w for k, w in network.w.items() if k != "table"}, 0.01)
    first, size, upto = windows(before)
    full = np.flatnonzero(np.diff(upto))
    weight = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    reach = np.append(0, np.cumsum(sum(np.maximum(table[words[:, k] + _FIRST_BUCKET[k]], 0) for k in range(INPUTS)), dtype=np.float64))
    score = reach[first + size] - reach[first]  # picks the windows of the first round
    for _ in range(-(-STEPS * BATCH // len(full))):
        top = np.maximum.reduceat(score, upto[full])
        best = np.flatnonzero(score == np.repeat(top, np.diff(upto)[full]))
        text_of = np.searchsorted(upto, best, "right") - 1
        best, text_of = best[np.append(True, text_of[1:] != text_of[:-1])], np.unique(text_of)
        order = draw.permutation(len(best))
        for k in range(0, len(order), BATCH):
            part = order[k:k + BATCH]
            y, c = labels[text_of[part]], weight[text_of[part]]
            slopes = network.slopes(words, first[best[part]], size[best[part]], lambda x: c * (sigmoid(x) - y) / len(y))
            table_steps.step({"table": slopes.pop("table") * shared})
            steps.step(slopes)
        score = network.window_logits(words, first, size)
    logits = np.full(len(labels), _EMPTY)
    logits[full] = np.maximum.reduceat(score, upto[full])
    network.cut = best_cut(logits, labels)
    return network


def _score(weights: dict[str, np.ndarray], cut: float) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = Network(weights, cut)
        for batch in batches:
            for first, last, data, offsets in utf8_runs(batch["text"], RUN_BYTES):
                scores = score_at(network.text_logits(data, offsets).astype(np.float64), cut)
                yield pa.record_batch({"doc_id": batch["doc_id"][first:last], "score": pa.array(scores)})
    return run


def score_toxicity(documents: DataFrame, network: Network) -> DataFrame:
    """(doc_id, score) of every row, from 0 to 1; every whole text is read."""
    return documents.select("doc_id", "text").mapInArrow(_score(network.w, network.cut), "doc_id long, score double")


def fit_on_corpus(documents: DataFrame, labels: DataFrame) -> Network:
    """A network that learns from the labels of rows that aren't held out."""
    return train(*labelled_sample(documents, labels, "toxic", held_out(4, 2), word_inputs))


def remove_toxic(documents: DataFrame, labels: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """The documents that score below PREDICTED_FROM. labelled holds the texts to learn from, if not documents."""
    network = fit_on_corpus(documents if labelled is None else labelled, labels)

    weights, cut = network.w, network.cut

    # Only the texts go to Python and only their scores come back; the rows stay with Spark.
    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = Network(weights, cut)
        for batch in texts:
            logits = [own.text_logits(data, offsets) for _, _, data, offsets in utf8_runs(batch, RUN_BYTES)]
            yield pa.array(score_at(np.concatenate([[], *logits]), cut))

    return documents.where(score("text") < PREDICTED_FROM)


def corpus_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of the whole documents table."""
    documents = read_corpus(spark, folder)
    scored = score_toxicity(documents, fit_on_corpus(documents, read_corpus(spark, folder, "labels")))
    return scored.select("doc_id", held_out(4, 2).alias("held_out"), "score",
                         (F.col("score") >= PREDICTED_FROM).cast("int").alias("predicted"))
