"""SentencePiece encoding with merge dropout, and lossless decoding.

A merge-type model joins neighbouring symbols, best score first. With dropout, a keyed hash of the seed, the
document and the place decides for each candidate merge whether it is skipped, so one text gets a different
segmentation under every seed, the same one on every run, and decodes to the same bytes. A word that recurs in a
text is segmented anew each time. Without dropout the ids are those of the sentencepiece library.

Words are merged side by side in numpy; very long ones take an agenda each, so time stays in proportion.

Defined cases: a null or empty text has no ids; characters that the model lacks, and the model's own word
mark when a text contains it, become bytes; rows of equal text get equal ids.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.staging import read_corpus
from adpulse.llm.text_arrays import hash_spans, mix, utf8_runs

MODEL = "piece_bpe_32k.model"
DROPOUT, SEED = 0.1, 1
LONG_WORD = 128
RUN_BYTES = 250_000
_MARK = 0x2581
_NONE = np.int64(1) << 60
_STEPS = [np.uint64(x) for x in (0xA24BAED4963EE407, 0x9FB21C651E98DF25, 0xC2B2AE3D27D4EB4F)]


class PieceModel:
    """The pieces of a merge-type sentencepiece model and the pairs that merge into each."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        n = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(n)]
        plain = {p: i for i, p in enumerate(names)
                 if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
        self.of_point = np.full(0x110000, -1, np.int32)
        for piece, i in plain.items():
            if len(piece) == 1:
                self.of_point[ord(piece)] = i
        self.mark = int(self.of_point[_MARK])
        self.of_point[0x20], self.of_point[_MARK] = self.mark, -1
        self.of_byte = np.zeros(256, np.int32)
        raw = [b""] * n
        for i in range(n):
            if model.is_byte(i):
                self.of_byte[int(names[i][3:-1], 16)] = i
                raw[i] = bytes([int(names[i][3:-1], 16)])
        for piece, i in plain.items():
            raw[i] = piece.replace(chr(_MARK), " ").encode()
        self.size = np.array([len(x) for x in raw])
        self.at, self.raw = np.cumsum(self.size) - self.size, np.frombuffer(b"".join(raw), np.uint8)
        # Rank 0 merges first; equal scores keep the order of ids.
        order = np.argsort([-model.get_score(i) for i in range(n)], kind="stable")
        rank = np.empty(n, np.int64)
        rank[order] = np.arange(n)
        self.of_rank = order.astype(np.int32)
        pairs = {(plain[p[:k]] << 20 | plain[p[k:]]): int(rank[i]) for p, i in plain.items()
                 for k in range(1, len(p)) if p[:k] in plain and p[k:] in plain}
        self._index(pairs)

    def _index(self, pairs: dict[int, int]) -> None:
        """Lay the pairs out in a table with open addressing."""
        self.bits = len(pairs).bit_length() + 2  # at most a quarter full
        self.keys, self.ranks = np.full(1 << self.bits, -1, np.int64), np.full(1 << self.bits, _NONE)
        keys, ranks = np.array(list(pairs)), np.array(list(pairs.values()))
        slot = self._slot(keys)
        while len(keys):
            free = self.keys[slot] == -1
            self.keys[slot[free]], self.ranks[slot[free]] = keys[free], ranks[free]
            lost = self.keys[slot] != keys
            won = ~lost
            self.ranks[slot[won]] = ranks[won]
            keys, ranks, slot = keys[lost], ranks[lost], (slot[lost] + 1) & ((1 << self.bits) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * _STEPS[0] >> np.uint64(64 - self.bits)).astype(np.int64)

    def merge_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the piece that each pair merges into, or _NONE."""
        keys = left.astype(np.int64) << 20 | right
        slot = self._slot(keys)
        held, out = self.keys[slot], self.ranks[slot]
        open_ = np.flatnonzero((held != keys) & (held != -1))
        out[held != keys] = _NONE
        while len(open_):
            slot[open_] = (slot[open_] + 1) & ((1 << self.bits) - 1)
            held = self.keys[slot[open_]]
            hit = held == keys[open_]
            out[open_[hit]] = self.ranks[slot[open_[hit]]]
            open_ = open_[~hit & (held != -1)]
        out[(left < 0) | (right < 0)] = _NONE
        return out

    def kept_ranks(self, left: np.ndarray, right: np.ndarray, place: np.ndarray, key: np.ndarray, dropout: float) -> np.ndarray:
        """Merge ranks, where the keyed hash skips a share of the candidates."""
        out = self.merge_ranks(left, right)
        if dropout:
            has = np.flatnonzero(out < _NONE)
            draw = mix(key[has] + place[has].astype(np.uint64) * _STEPS[1]
                       + (left[has].astype(np.uint64) << np.uint64(20) | right[has].astype(np.uint64)) * _STEPS[2])
            out[has[draw < np.uint64(min(dropout, 1 - 2 ** -53) * 2.0 ** 64)]] = _NONE
        return out

    def merge(self, symbols: np.ndarray, bounds: np.ndarray, keys: np.ndarray, dropout: float) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of words (given by bounds): which symbols remain, and their ids."""
        sizes = np.diff(bounds)
        word, place = np.repeat(np.arange(len(sizes)), sizes), np.arange(len(symbols)) - np.repeat(bounds[:-1], sizes)
        result, alive = symbols.copy(), np.ones(len(symbols), bool)
        for k in np.flatnonzero(sizes > LONG_WORD):
            self._merge_long(result, alive, int(bounds[k]), int(bounds[k + 1]), keys[k], dropout)
        at = np.flatnonzero(np.repeat((sizes > 1) & (sizes <= LONG_WORD), sizes))
        sym, word, place = symbols[at], word[at], place[at]
        rank = np.full(len(at), _NONE)
        inner = np.flatnonzero(word[:-1] == word[1:])
        rank[inner] = self.kept_ranks(sym[inner], sym[inner + 1], place[inner], keys[word[inner]], dropout)
        while len(at):
            first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            best = np.minimum.reduceat(np.where(rank < _NONE, rank << 8 | place, _NONE), first)
            live = best < _NONE
            done = ~np.repeat(live, np.diff(np.append(first, len(at))))
            result[at[done]] = sym[done]
            merged = np.flatnonzero(np.repeat(best, np.diff(np.append(first, len(at)))) == (rank << 8 | place))
            merged = merged[rank[merged] < _NONE]
            sym[merged] = self.of_rank[rank[merged]]
            alive[at[merged + 1]] = False
            stay = ~done
            stay[merged + 1] = False
            shift = np.cumsum(stay) - 1
            merged = shift[merged]
            at, sym, word, place, rank = at[stay], sym[stay], word[stay], place[stay], rank[stay]
            for left in (merged[merged > 0] - 1, merged):
                left = left[left + 1 < len(at)]
                same = word[left] == word[left + 1]
                own = left[same]
                fresh = left[~same]
                rank[fresh] = _NONE
                rank[own] = self.kept_ranks(sym[own], sym[own + 1], place[own], keys[word[own]], dropout)
            if len(merged) and merged[-1] == len(at) - 1:
                rank[-1] = _NONE
        return alive, result

    def _merge_long(self, result: np.ndarray, alive: np.ndarray, start: int, end: int, key: np.uint64, dropout: float) -> None:
        """The same for one long word, with an agenda of candidate merges."""
        n = end - start
        sym, after, before = result[start:end], list(range(1, n + 1)), list(range(-1, n - 1))
        ranks = self.kept_ranks(sym[:-1], sym[1:], np.arange(n - 1), np.full(n - 1, key), dropout)
        agenda = [(int(r), k, int(sym[k]), int(sym[k + 1])) for k, r in enumerate(ranks) if r < _NONE]
        heapq.heapify(agenda)
        while agenda:
            rank, k, left, right = heapq.heappop(agenda)
            other = after[k]
            if other >= n or not alive[start + k] or sym[k] != left or sym[other] != right:
                continue
            sym[k], alive[start + other], after[k] = self.of_rank[rank], False, after[other]
            if after[k] < n:
                before[after[k]] = k
            for a, b in ((before[k], k), (k, after[k])):
                if a >= 0 and b < n:
                    r = int(self.kept_ranks(sym[a:a + 1], sym[b:b + 1], np.array([a]), np.array([key]), dropout)[0])
                    if r < _NONE:
                        heapq.heappush(agenda, (r, a, int(sym[a]), int(sym[b])))

    def encode(self, data: np.ndarray, offsets: np.ndarray, keys: np.ndarray, dropout: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts of a run, one after another, and the number of ids of each."""
        from adpulse.llm.token_counts import _code_points

        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(offsets) - 1, np.int64)
        lead = np.flatnonzero((data & 0xC0) != 0x80)
        symbols = self.of_point[_code_points(data, lead)]
        text_at = np.searchsorted(lead, offsets)  # first character of each text
        full = np.flatnonzero(np.diff(offsets))
        mark = symbols == self.mark
        begins = mark.copy()
        begins[1:] &= ~mark[:-1]
        begins[text_at[full]] = True
        word_at = np.flatnonzero(begins)
        word_end = np.append(word_at[1:], len(lead))
        opening = np.isin(word_at, text_at[full])  # these words get a mark in front
        owner = np.searchsorted(text_at[full], word_at, "right") - 1
        ends = np.append(lead, len(data))
        key = mix(hash_spans(data, lead[word_at], ends[word_end], cased=True) + keys[full][owner] + opening.astype(np.uint64))
        if dropout:
            key = mix(key + (lead[word_at] - offsets[:-1][full][owner]).astype(np.uint64) * _STEPS[0])
            first = word = np.arange(len(key))
        else:  # equal words share their ids
            _, first, word = np.unique(key, return_index=True, return_inverse=True)

        sizes = (word_end - word_at + opening)[first]
        bounds = np.append(0, np.cumsum(sizes))
        source = np.arange(bounds[-1]) + np.repeat((word_at - opening)[first] - bounds[:-1], sizes)
        own = symbols[np.maximum(source, 0)]
        own[bounds[:-1][opening[first]]] = self.mark
        alive, merged = self.merge(own, bounds, key[first], dropout)
        # What remains is a piece, or a character without one, which becomes its bytes.
        left = np.flatnonzero(alive)
        ids, source = merged[left], source[left]
        spread = np.where(ids < 0, ends[source + 1] - lead[np.maximum(source, 0)], 1)
        upto = np.cumsum(spread)
        flat, unknown = np.repeat(ids, spread), np.flatnonzero(np.repeat(ids < 0, spread))
        byte_at = np.repeat(lead[np.maximum(source, 0)] - upto + spread, spread)[unknown] + unknown
        flat[unknown] = self.of_byte[data[byte_at]]
        edges = np.append(0, upto)[np.searchsorted(left, bounds)]
        counts = np.diff(edges)[word]
        total = np.append(0, np.cumsum(counts))
        ids = flat[np.arange(total[-1]) + np.repeat(edges[:-1][word] - total[:-1], counts)]
        return ids, np.diff(total[np.searchsorted(word_at, text_at)])

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes and offsets of the texts that the ids stand for."""
        sizes = self.size[ids]
        upto = np.append(0, np.cumsum(sizes))
        data = self.raw[np.arange(upto[-1]) + np.repeat(self.at[ids] - upto[:-1], sizes)]
        offsets = upto[np.append(0, np.cumsum(counts))]
        keep = np.ones(len(data), bool)
        keep[offsets[:-1][counts > 0]] = False  # the mark in front of every text
        return data[keep], offsets - np.append(0, np.cumsum(counts > 0))


@lru_cache(maxsize=1)
def piece_model(path: str) -> PieceModel:
    return PieceModel(path)


def _encode(path: str, dropout: float, seed: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(path)
        for batch in batches:
            for first, last, data, offsets in utf8_runs(batch["text"], RUN_BYTES):
                keys = mix(hash_spans(data, offsets[:-1], offsets[1:], cased=True) + np.uint64(seed))
                ids, counts = model.encode(data, offsets, keys, dropout)
                back, bounds = model.decode(ids, counts)
                same = np.diff(bounds) == np.diff(offsets)
                if not (same.all() and np.array_equal(back, data)):
                    same &= [np.array_equal(back[a:b], data[c:d]) for a, b, c, d in zip(
                        bounds[:-1], bounds[1:], offsets[:-1], offsets[1:])]
                yield pa.record_batch({
                    "doc_id": batch["doc_id"][first:last], "n_tokens": pa.array(counts), "lossless": pa.array(same),
                    "ids": pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)).astype(np.int32)), pa.array(ids))})
    return run


def _decode(path: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(path)
        for batch in batches:
            counts = np.diff(batch["ids"].offsets.to_numpy())
            data, offsets = model.decode(batch["ids"].flatten().to_numpy(), counts)
            text = pa.Array.from_buffers(pa.large_string(), len(batch), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": text.cast(pa.string())})
    return run


def encode_texts(documents: DataFrame, model: str, dropout: float = DROPOUT, seed: int = SEED) -> DataFrame:
    """(doc_id, n_tokens, lossless, ids) of every row; lossless says that the ids decode to the same text."""
    return documents.select("doc_id", "text").mapInArrow(
        _encode(model, dropout, seed), "doc_id long, n_tokens long, lossless boolean, ids array<int>")


def decode_texts(encoded: DataFrame, model: str) -> DataFrame:
    """(doc_id, text) of rows with ids."""
    return encoded.select("doc_id", F.coalesce("ids", F.array().cast("array<int>")).alias("ids")).mapInArrow(
        _decode(model), "doc_id long, text string")


def model_path(name: str = MODEL) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def corpus_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The whole documents table, segmented with merge dropout."""
    return encode_texts(read_corpus(spark, folder), model_path())
