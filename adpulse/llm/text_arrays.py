"""Whole texts as flat byte arrays: words, word hashes and shingle hashes without a Python loop.

Spark hands a partition over as Arrow batches. A text column is already one long UTF-8 buffer
with offsets, so words of thousands of texts are found and hashed with a few numpy passes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are worked on in runs of about this many bytes, which bounds the size of numpy's temporaries.
RUN_BYTES = 500_000
#: No run holds more texts, so that a text's number fits beside a 48-bit hash in one sortable integer.
RUN_TEXTS = 1 << 16

_BASE = 0x9E3779B97F4A7C15 | 1
_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_NOT_ALPHANUMERIC = np.ones(256, bool)
for _a, _b in ((0x30, 0x3A), (0x61, 0x7B), (0x41, 0x5B), (0x80, 0x100)):
    _NOT_ALPHANUMERIC[_a:_b] = False

#: Bytes that end a word: white space only, or all ASCII but letters and digits.
SEPARATORS = {"space": _SPACE, "alphanumeric": _NOT_ALPHANUMERIC}


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))[_LOWER]  # letters count as their lower case
_BYTE_VALUE_CASED = mix(np.arange(1, 257, dtype=np.uint64))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse modulo 2**64."""
    if len(_powers[0]) < n:
        inverse = pow(_BASE, -1, 1 << 64)
        with np.errstate(over="ignore"):
            for k, base in enumerate((_BASE, inverse)):
                steps = np.full(max(n, RUN_BYTES + 1), base, np.uint64)
                steps[0] = 1
                _powers[k] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


def utf8_runs(texts: pa.Array, run_bytes: int = RUN_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, row after the last, bytes, offsets) for runs of a string column.

    offsets has one entry more than the run has rows; a null text has no bytes. A text longer
    than run_bytes makes a run of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    n = len(texts)
    if not n:
        return
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset : texts.offset + n + 1]
    if texts.null_count:
        texts = texts.fill_null("")
        _, offset_buffer, data = texts.buffers()
        offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset : texts.offset + n + 1]
    everything = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + run_bytes, "right")) - 1)
        last = min(last, n, first + RUN_TEXTS)
        yield first, last, everything[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def find_words(data: np.ndarray, offsets: np.ndarray, separators: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the number of words before each text (one entry more than texts)."""
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(SEPARATORS[separators][data], out=inside[1:-1])
    change = inside[1:] != inside[:-1]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    cut = inner[inside[inner] & inside[inner + 1]]  # two texts meet inside a run of word bytes
    edges = np.flatnonzero(change)
    if len(cut):
        edges = np.sort(np.concatenate([edges, np.unique(cut), np.unique(cut)]))
    starts, ends = edges[0::2], edges[1::2]
    return starts, ends, np.searchsorted(starts, offsets)


def byte_sums(data: np.ndarray, cased: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Running sums from which span_hashes reads any span of the data; without cased, letters count as lower case."""
    power, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_BYTE_VALUE_CASED if cased else _BYTE_VALUE)[data] * power[:-1], out=sums[1:])
    return sums, inverse


def span_hashes(sums: tuple[np.ndarray, np.ndarray], starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; equal bytes hash alike wherever they stand."""
    return mix((sums[0][ends] - sums[0][starts]) * sums[1][starts] + (ends - starts).astype(np.uint64))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, cased: bool = False) -> np.ndarray:
    """span_hashes for data that is read once."""
    return span_hashes(byte_sums(data, cased), starts, ends)


def hash_windows(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every `size` consecutive word hashes; entry i covers words i to i + size - 1."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = words[:n].copy()
    for k in range(1, size):
        out *= np.uint64(0xD6E8FEB86659FD93)
        out += words[k : k + n]
    return mix(out)


def text_shingles(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of many texts and the text of each: a text of fewer words is one shingle.

    first holds the number of words before each text, with the total at the end.
    """
    counts = np.diff(first)
    full = hash_windows(words, size)
    owner = np.repeat(np.arange(len(counts)), counts)
    if len(full):
        keep = owner[: len(full)] == owner[size - 1 :]
        full, owner_full = full[keep], owner[: len(keep)][keep]
    else:
        owner_full = np.zeros(0, np.int64)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        value = np.full(len(short), 0x5851F42D4C957F2D, np.uint64) + counts[short].astype(np.uint64)
        for k in range(size - 1):
            has = counts[short] > k
            value[has] = mix(value[has] * np.uint64(0xD6E8FEB86659FD93) + words[first[short[has]] + k])
        full, owner_full = np.concatenate([full, value]), np.concatenate([owner_full, short])
        order = np.argsort(owner_full, kind="stable")
        full, owner_full = full[order], owner_full[order]
    return full, owner_full


def distinct_per_text(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct 48-bit hashes of each text in ascending order, and the text of each."""
    keys = (owner.astype(np.uint64) << np.uint64(48)) | (hashes >> np.uint64(16))
    keys.sort()
    if len(keys):
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    return keys & np.uint64((1 << 48) - 1), (keys >> np.uint64(48)).astype(np.int64)
