"""Simple-8b coding of integer sequences, packed and unpacked with numpy for many sequences at once.

Every 64-bit word starts with a 4-bit selector that says how many values it holds and with how many bits
each. Sequences are cut into blocks of BLOCK values that start on a word of their own, so blocks are packed
and unpacked side by side and can be read alone. A value of more than 60 bits is an escape: a word with
selector ESCAPE, then the plain value.
"""

from __future__ import annotations

import numpy as np

BLOCK = 128
ESCAPE = 15
#: (values, bits of each) by selector, from most values to fewest.
LAYOUT = [(60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20),
          (2, 30), (1, 60)]
_VALUES = np.array([n for n, _ in LAYOUT] + [0, 1])
_SMALL_WIDTHS = np.frexp(np.arange(1 << 17, dtype=np.float64))[1].astype(np.uint8)


def _widths(values: np.ndarray) -> np.ndarray:
    """Bits of each value, 64 at most."""
    if len(values) and values.max() < len(_SMALL_WIDTHS):
        return _SMALL_WIDTHS[values]
    high = np.frexp((values >> np.uint64(32)).astype(np.float64))[1]
    return np.where(high > 0, high + 32, np.frexp((values & np.uint64(0xFFFFFFFF)).astype(np.float64))[1]).astype(np.uint8)


def _selectors(values: np.ndarray) -> np.ndarray:
    """For each value the selector that packs most values when a word starts there."""
    widest = {1: _widths(values)}

    def most(n: int) -> np.ndarray:
        if n not in widest:
            half = 1 << (n - 1).bit_length() - 1
            a = most(half)
            b, shift = np.zeros_like(a), min(n - half, len(a))
            b[:len(a) - shift] = a[shift:]
            widest[n] = np.maximum(a, b)
        return widest[n]

    # A layout that fits is followed by layouts that fit, so counting those that don't gives the first that does.
    out = np.zeros(len(values), np.uint8)
    for n, bits in LAYOUT:
        out += most(n) > bits
    out[out == len(LAYOUT)] = ESCAPE
    return out


def _block_bounds(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First value and size of every block, and the blocks of each sequence."""
    blocks = -(-lengths // BLOCK)
    nth = np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    first = np.repeat(np.cumsum(lengths) - lengths, blocks) + nth * BLOCK
    return first, np.minimum(np.repeat(lengths, blocks) - nth * BLOCK, BLOCK), blocks


def encode(values: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack sequences that stand one after another: words, words of each block, blocks of each sequence."""
    values, lengths = values.astype(np.uint64), np.asarray(lengths, np.int64)
    first, size, blocks = _block_bounds(lengths)
    if not len(first):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), blocks
    selector = _selectors(values)
    at, end, live, steps = first.copy(), first + size, np.arange(len(first)), []
    filled = np.zeros(len(first), np.int64)  # words of each block so far
    while len(live):
        chosen = selector[at]
        held = np.minimum(_VALUES[chosen], end - at)
        filled[live] += 1 + (chosen == ESCAPE)
        steps.append((live, at, filled[live] - 1, chosen))
        at = at + held
        more = at < end
        at, end, live = at[more], end[more], live[more]
    block, at, place, chosen = (np.concatenate([s[k] for s in steps]) for k in range(4))
    place += (np.cumsum(filled) - filled)[block]  # of a word, or of the value behind an escape
    words = np.full(int(filled.sum()), ESCAPE << 60, np.uint64)
    padded = np.append(values, np.zeros(_VALUES.max(), np.uint64))
    for k in np.unique(chosen):
        here = np.flatnonzero(chosen == k)
        if k == ESCAPE:
            words[place[here]] = values[at[here]]
            continue
        n, bits = LAYOUT[k]
        start, word = at[here], np.full(len(here), int(k) << 60, np.uint64)
        for nth in range(n):  # a block's last word may hold more values than the block; readers know its length
            word |= padded[start + nth] << np.uint64(nth * bits)
        words[place[here]] = word
    return words, filled, blocks


def decode(words: np.ndarray, block_words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The values of sequences of the given lengths, one after another."""
    first, size, _ = _block_bounds(np.asarray(lengths, np.int64))
    out = np.zeros(int(size.sum()), np.uint64)
    block = np.repeat(np.arange(len(first)), block_words)
    selector = (words >> np.uint64(60)).astype(np.uint8)
    literal = np.zeros(len(words), bool)
    if (selector == ESCAPE).any():  # the word behind an escape is a plain value, whatever its first bits say
        for k in np.flatnonzero(selector == ESCAPE):
            if not literal[k]:
                literal[k + 1] = True
    holds = np.where(literal, 0, np.where(selector == ESCAPE, 1, _VALUES[selector]))
    before = np.cumsum(holds) - holds
    target = before - before[np.cumsum(block_words) - block_words][block] + first[block] if len(words) else before
    held = np.minimum(holds, first[block] + size[block] - target)
    for k, (n, bits) in enumerate(LAYOUT):
        own = (selector == k) & ~literal
        for here, whole in ((np.flatnonzero(own & (held == n)), True), (np.flatnonzero(own & (held < n)), False)):
            to, word, count = target[here], words[here], held[here]
            for nth in range(n if len(here) else 0):
                has = slice(None) if whole else count > nth
                out[to[has] + nth] = (word[has] >> np.uint64(nth * bits)) & np.uint64((1 << bits) - 1)
    escaped = np.flatnonzero((selector == ESCAPE) & ~literal)
    out[target[escaped]] = words[escaped + 1]
    return out
