"""Token counts from a tokenizer compiled into finite-state transducers.

Two automata stand in for the byte-level tokenizer of a vocabulary file. The first cuts a text into
pieces. It has eight states, so the effect of a chunk of text is a map from state to state; maps of all
chunks are worked out side by side and composed by a parallel prefix scan, which yields the state before
each chunk. The second reads a piece byte by byte, and each transition says by how many tokens the piece
grows. Its states are made when text first needs them. A state holds what later merges can still depend on:
the end of the piece that may begin a longer token, and the last token of the encoding at each place in it.

Defined cases: a null text counts as empty and has no tokens; a special token's string inside a text is one
token; a text of any length is read whole.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.staging import read_corpus
from adpulse.llm.text_arrays import hash_spans, utf8_runs
from adpulse.llm.token_ids import UnitEncoder, vocabulary_path

LIMIT = 1024
CHUNK = 64
RUN_BYTES = 1_000_000
#: Transitions and counted pieces that a worker keeps; beyond it starts anew.
KEPT_TRANSITIONS, KEPT_PIECES = 400_000, 300_000

# States of the cutting automaton: what the current piece is so far.
FRESH, LETTERS, DIGITS, OTHERS, WHITE, GLUE, ONE_LETTER, TWO_LETTERS = range(8)
# Classes of characters, with what follows taken into account.
LETTER, DIGIT, OTHER, SPACES, LAST_SPACE, LAST_WHITE, SHORT_MARK, LONG_MARK, BREAK, INSIDE = range(10)
STOP = -1  # a border between texts, among code points
_BEGINS = 8  # added to a next state when the character begins a piece


def _transitions() -> np.ndarray:
    """Next state by class and state, plus _BEGINS where a piece begins."""
    table = np.zeros((10, 8), np.uint8)
    for state in range(8):
        for kind, run in ((LETTER, LETTERS), (DIGIT, DIGITS), (OTHER, OTHERS)):
            table[kind, state] = run if state in (run, GLUE) else run + _BEGINS
        table[SPACES, state] = WHITE if state == WHITE else WHITE + _BEGINS
        table[LAST_SPACE, state] = GLUE + _BEGINS
        table[LAST_WHITE, state] = FRESH + _BEGINS
        for kind, rest in ((SHORT_MARK, ONE_LETTER), (LONG_MARK, TWO_LETTERS)):
            table[kind, state] = OTHERS if state in (OTHERS, GLUE) else rest + _BEGINS
        table[BREAK, state] = FRESH + _BEGINS
        table[INSIDE, state] = FRESH
    table[LETTER, ONE_LETTER], table[LETTER, TWO_LETTERS] = FRESH, ONE_LETTER
    return table


_NEXT = _transitions().ravel()
_WHITE_POINTS = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@lru_cache(maxsize=1)
def _point_classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": DIGIT}
    out = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)), np.uint8)
    out[_WHITE_POINTS] = SPACES
    return out


def _code_points(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The code points whose first bytes are at the given places."""
    lead = data[at].astype(np.int32)
    points = lead.copy()
    wide = np.flatnonzero(lead >= 0xC0)
    size = 2 + (lead[wide] >= 0xE0) + (lead[wide] >= 0xF0)
    value = lead[wide] & (0x7F >> size)
    for k in range(1, 4):
        more = size > k
        value[more] = value[more] << 6 | data[np.minimum(at[wide[more]] + k, len(data) - 1)] & 0x3F
    points[wide] = np.minimum(value, sys.maxunicode)
    return points


def _classes(points: np.ndarray) -> np.ndarray:
    """Class of each character. White space before a stop ends its text, so it isn't the last before a word."""
    kind = _point_classes()[points]
    white = kind == SPACES
    last = np.flatnonzero(white[:-1] & ~white[1:] & (points[1:] != STOP) & (points[:-1] != STOP))
    kind[last] = np.where(points[last] == 0x20, LAST_SPACE, LAST_WHITE)
    mark = np.flatnonzero(points[:-1] == 0x27)
    one, two = points[mark + 1], points[np.minimum(mark + 2, len(points) - 1)]
    kind[mark[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT_MARK
    kind[mark[((two == ord("e")) & np.isin(one, [ord("r"), ord("v")])) | ((one == ord("l")) & (two == ord("l")))]] = LONG_MARK
    kind[points == STOP] = BREAK
    return kind


def piece_starts(classes: np.ndarray) -> np.ndarray:
    """Which characters begin a piece, from the automaton run over all chunks at once."""
    n = len(classes)
    rows = -(-n // CHUNK)
    steps = np.full(rows * CHUNK, INSIDE, np.intp)
    steps[:n] = classes
    steps = np.ascontiguousarray(steps.reshape(rows, CHUNK).T) * 8
    maps = np.tile(np.arange(8, dtype=np.uint8), (rows, 1))  # state after each chunk, by state before it
    for step in steps:
        maps = _NEXT[step[:, None] + maps] & 7
    reach = 1
    while reach < rows:  # after each round a row covers twice as many chunks
        maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach].astype(np.intp), axis=1)
        reach *= 2
    state = np.append(np.uint8(FRESH), maps[:-1, FRESH])
    begins = np.zeros((CHUNK, rows), bool)
    for k, step in enumerate(steps):
        after = _NEXT[step + state]
        begins[k], state = after >= _BEGINS, after & 7
    return begins.T.ravel()[:n]


class CountingTransducer:
    """Counts the tokens of pieces; states and transitions are compiled as they are first met."""

    def __init__(self, path: str):
        source = UnitEncoder(path)
        self.special = source.special
        self.tokens = source.ranks
        self.encode_piece = source.encode_piece
        self.beginnings = {token[:k] for token in self.tokens for k in range(1, len(token))}
        self.fits: dict[tuple[bytes, bytes], bool] = {}
        self.pieces: dict[int, int] = {}
        self._forget()

    def _forget(self) -> None:
        # A state is the open end of a piece and, for each place in it, the last token there and the tokens
        # that have been added since; None marks places where no longer token can begin.
        start = (b"", ((b"", 0),))
        self.states, self.numbers, self.moves = [start], {start: 0}, {}

    def _fit(self, left: bytes, right: bytes) -> bool:
        """Whether these two tokens can stand side by side in an encoding."""
        key = (left, right)
        if key not in self.fits:
            if len(self.fits) > KEPT_TRANSITIONS:
                self.fits.clear()
            ids = self.encode_piece(left + right)
            self.fits[key] = ids == ([self.tokens[left]] if left else []) + [self.tokens[right]]
        return self.fits[key]

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        end, places = self.states[state]
        end += bytes((byte,))
        for k, place in enumerate(places):
            if place is not None and end[k:] in self.tokens and self._fit(place[0], end[k:]):
                last, grown = end[k:], 1 - place[1]
                break
        places = [p and (p[0], p[1] + grown) if p and end[k:] in self.beginnings else None for k, p in enumerate(places)]
        places.append((last, 0))
        first = next(k for k, p in enumerate(places) if p is not None)
        new = (end[first:], tuple(places[first:]))
        number = self.numbers.setdefault(new, len(self.states))
        if number == len(self.states):
            self.states.append(new)
        self.moves[state << 8 | byte] = number, grown
        return number, grown

    def count(self, piece: bytes) -> int:
        if len(self.moves) > KEPT_TRANSITIONS:
            self._forget()
        state = total = 0
        for byte in piece:
            state, grown = self.moves.get(state << 8 | byte) or self._compile(state, byte)
            total += grown
        return total

    def count_texts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokens of each text of a run."""
        if not len(data):
            return np.zeros(len(offsets) - 1, np.int64)
        starts = self._cut(data, offsets)
        ends = np.append(starts[1:], len(data))
        keys, first, piece = np.unique(hash_spans(data, starts, ends, cased=True), return_index=True, return_inverse=True)
        if len(self.pieces) > KEPT_PIECES:
            self.pieces.clear()
        names, raw = keys.tolist(), data.tobytes()
        found = list(map(self.pieces.get, names))
        special = {s.encode() for s in self.special}
        for k in [k for k, n in enumerate(found) if n is None]:
            text = raw[starts[first[k]]:ends[first[k]]]
            self.pieces[names[k]] = found[k] = 1 if text in special else self.count(text)
        total = np.append(0, np.cumsum(np.array(found, np.int64)[piece]))
        return np.diff(total[np.searchsorted(starts, offsets)])

    def _cut(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """First byte of every piece; texts and special tokens are closed off from what stands beside them."""
        lead = np.flatnonzero((data & 0xC0) != 0x80)
        raw, special = data.tobytes(), []
        for token in (s.encode() for s in self.special):
            at = raw.find(token)
            while at >= 0:
                inside = at + len(token) <= offsets[np.searchsorted(offsets, at, "right")]
                if inside:
                    special.append((at, at + len(token)))
                at = raw.find(token, at + (len(token) if inside else 1))
        edges = np.concatenate([offsets, np.array(special, np.int64).ravel()])
        borders = np.unique(np.searchsorted(lead, edges[edges < len(data)]))
        points = np.insert(_code_points(data, lead), borders, STOP)
        classes = _classes(points)
        for a, b in special:
            a, b = (k + np.searchsorted(borders, k, "right") for k in np.searchsorted(lead, (a, b - 1)))
            classes[a], classes[a + 1:b + 1] = BREAK, INSIDE
        return lead[piece_starts(classes)[points != STOP]]


@lru_cache(maxsize=1)
def transducer(path: str) -> CountingTransducer:
    return CountingTransducer(path)


def _count(path: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = transducer(path)
        for batch in batches:
            for first, last, data, offsets in utf8_runs(batch["text"], RUN_BYTES):
                yield pa.record_batch({"doc_id": batch["doc_id"][first:last], "n_bytes": pa.array(np.diff(offsets)),
                                       "n_tokens": pa.array(counter.count_texts(data, offsets))})
    return run


def count_tokens(documents: DataFrame, vocabulary: str, limit: int = LIMIT) -> DataFrame:
    """Bytes and tokens of every text, and whether it has more tokens than the limit."""
    return documents.select("doc_id", "text").mapInArrow(
        _count(vocabulary), "doc_id long, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)


def corpus_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of the whole documents table."""
    return count_tokens(read_corpus(spark, folder), vocabulary_path())
