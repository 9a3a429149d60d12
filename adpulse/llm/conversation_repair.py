"""Repair of chat conversations: the cheapest edits that give every conversation a trainable order of speakers.

A conversation is well formed if it is empty, or an optional system turn followed by pairs of a user and an assistant
turn. Turns are kept, given another speaker, deleted or inserted, each at a price (see the constants).

A turn enters the search as one symbol: its speaker and its fault. Equal consecutive symbols are one run. What a turn
does to the price of every state is a min-plus matrix, so a run of any length takes a few products with the cached
powers of two of its matrix. The edits themselves are then unrolled from the front, by cached pieces as well.

Tasks stream over turns in order. They hold a conversation's symbols and text hashes (17 bytes a turn), never its texts.

Defined cases: a null text is blank and a null speaker fits nowhere; null turns come first; rows of one turn stand in
order of role and text; a null conv_id is one conversation; of edits that cost the same, the first by ASCII counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RENAME_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
KEEP, RENAME, DELETE, INSERT = "K", "R", "D", "I"
_WHITE = " \t\n\x0b\x0c\r"
_ROLES = {"s": "system", "u": "user", "a": "assistant"}

#: States by what stands so far: nothing, the system turn, an open user turn, whole pairs.
_NEXT = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
_STATES, _FAR = range(4), 1 << 40
#: Symbols: 0 for a turn that must go, else 1 + place of the speaker's initial here, and 4 more if the text is cut off.
_INITIALS = "sua-"
#: Unrolled edits are cached for up to 2**MOST_CACHED turns.
MOST_CACHED = 10

Vector = tuple[int, ...]


def _moves(symbol: int) -> list[tuple[str, int, int, int]]:
    """(edit, state before, state after, cost) of each way to handle one turn."""
    found = [(DELETE, s, s, DELETE_COST) for s in _STATES]
    if symbol:
        initial, extra = _INITIALS[(symbol - 1) % 4], TRUNCATED_COST * (symbol > 4)
        found += [(KEEP, a, b, extra) for a, b in _NEXT.get(initial, {}).items()]
        found += [(RENAME, a, b, RENAME_COST + extra) for new in "ua" for a, b in _NEXT[new].items()]
    return found


_INSERTS = [(a, b) for new in "ua" for a, b in _NEXT[new].items()]


def _with_inserts(ahead: Vector) -> Vector:
    """Prices from each state when turns may be inserted first."""
    best = list(ahead)
    for _ in range(2):  # more than one pair is never worth inserting
        for a, b in _INSERTS:
            best[a] = min(best[a], INSERT_COST + best[b])
    return tuple(best)


#: Price of ending in each state.
_END = _with_inserts((0, _FAR, _FAR, 0))


@lru_cache(maxsize=None)
def transition(symbol: int, power: int) -> tuple[Vector, ...]:
    """The min-plus matrix of 2**power equal turns: the price of getting from one state to another."""
    if power:
        half = transition(symbol, power - 1)
        return tuple(tuple(min(row[k] + half[k][b] for k in _STATES) for b in _STATES) for row in half)
    columns = []
    for target in _STATES:
        direct = [_FAR] * len(_STATES)
        for _, a, b, cost in _moves(symbol):
            if b == target:
                direct[a] = min(direct[a], cost)
        columns.append(_with_inserts(tuple(direct)))
    return tuple(zip(*columns))


@lru_cache(maxsize=1 << 16)
def _before(symbol: int, power: int, after: Vector) -> tuple[Vector, int]:
    """Prices ahead of 2**power equal turns from those behind them, less the lowest, and the lowest."""
    prices = [min(cost + ahead for cost, ahead in zip(row, after)) for row in transition(symbol, power)]
    return tuple(min(p, _FAR) - min(prices) for p in prices), min(prices)


def _choose(states: frozenset[int], prices: Vector, after: Vector, moves: list[tuple[str, int, int, int]]) -> tuple[str, frozenset[int]]:
    """The edits of one turn (or of the end, without moves) that come first among the cheapest, and the states they lead to."""
    edits = ""
    while True:
        options = [(edit, b) for edit, a, b, cost in moves if a in states and prices[a] == cost + after[b]]
        options += [(INSERT, b) for a, b in _INSERTS if a in states and prices[a] == INSERT_COST + prices[b]]
        if not moves and any(after[s] == prices[s] for s in states):
            return edits, states
        first = min(edit for edit, _ in options)
        edits, states = edits + first, frozenset(b for edit, b in options if edit == first)
        if first != INSERT:
            return edits, states


def _unroll(symbol: int, power: int, states: frozenset[int], after: Vector) -> tuple[str, frozenset[int]]:
    if power == 0:
        prices, low = _before(symbol, 0, after)
        return _choose(states, tuple(p + low for p in prices), after, _moves(symbol))
    half = _unrolled if power <= MOST_CACHED + 1 else _unroll
    first, states = half(symbol, power - 1, states, _before(symbol, power - 1, after)[0])
    second, states = half(symbol, power - 1, states, after)
    return first + second, states


_unrolled = lru_cache(maxsize=1 << 13)(_unroll)


def cheapest_edits(symbols: np.ndarray) -> tuple[int, str]:
    """The lowest price of repairing a conversation given as symbols, and its edits in order."""
    starts = np.flatnonzero(np.append(True, symbols[1:] != symbols[:-1])) if len(symbols) else np.zeros(0, np.int64)
    lengths = np.diff(np.append(starts, len(symbols)))
    known: dict[Vector, int] = {_END: 0}  # few price vectors occur: one number stands for each
    behind, cost, after = np.zeros(len(starts), np.uint32), 0, _END
    for k in range(len(starts) - 1, -1, -1):
        behind[k] = known.setdefault(after, len(known))
        for power in range(int(lengths[k]).bit_length()):
            if lengths[k] >> power & 1:
                after, low = _before(int(symbols[starts[k]]), power, after)
                cost += low
    vectors, states, edits = list(known), frozenset([0]), []
    cost += after[0]
    for k, start in enumerate(starts):
        symbol, after, pieces = int(symbols[start]), vectors[behind[k]], []
        for power in range(int(lengths[k]).bit_length()):
            if lengths[k] >> power & 1:
                pieces.append((power, after))
                after = _before(symbol, power, after)[0]
        for power, ahead in reversed(pieces):
            found, states = (_unrolled if power <= MOST_CACHED else _unroll)(symbol, power, states, ahead)
            edits.append(found)
    edits.append(_choose(states, _END, (0, _FAR, _FAR, 0), [])[0])
    return cost, "".join(edits)


def _in_order(turns: DataFrame, *first: str) -> DataFrame:
    """Whole conversations in one partition each, their turns in order."""
    return turns.repartition("conv_id").sortWithinPartitions(
        "conv_id", *first, F.col("turn").asc_nulls_first(), F.col("role").asc_nulls_first(), F.col("text").asc_nulls_first())


def whole_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[pa.RecordBatch]]]:
    """Each conversation in a stream of rows that are sorted by it, as its id and the batches that hold it."""
    def parts() -> Iterator[tuple[object, pa.RecordBatch]]:
        for batch in batches:
            if not len(batch):
                continue
            ids = batch["conv_id"]
            same = pc.equal(ids[1:], ids[:-1]).fill_null(False).to_numpy(zero_copy_only=False)
            null = ids.is_null().to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero(~(same | (null[1:] & null[:-1]))) + 1
            for a, b in zip(np.append(0, cuts), np.append(cuts, len(batch))):
                yield ids[int(a)].as_py(), batch.slice(a, b - a)
    for conversation, found in groupby(parts(), key=lambda part: part[0]):
        yield conversation, (batch for _, batch in found)


_REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def _audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows: list[tuple] = []
    for conversation, parts in whole_conversations(batches):
        columns = [[part[name].to_numpy(zero_copy_only=False) for name in ("speaker", "fault", "content")] + [part["turn"].drop_null().to_numpy()]
                   for part in parts]
        speaker, fault, content, turn = (np.concatenate(c) for c in zip(*columns))
        first = np.zeros(len(content), bool)
        first[np.unique(content, return_index=True)[1]] = True
        blank, cut = fault == 1, fault == 2
        again, cut = ~blank & ~first, cut & first
        pairs = speaker[:-1] * 4 + speaker[1:]
        cost, audit = cheapest_edits(np.where(blank | again, 0, 1 + speaker + 4 * cut))
        gaps = int(turn.max()) - int(turn.min()) + 1 - len(np.unique(turn)) if len(turn) else 0
        rows.append((conversation, gaps, int(blank.sum()), int(again.sum()), int(cut.sum()),
                     int((~np.isin(pairs, [1, 6, 9])).sum()), cost, audit))  # su, ua and au are in order
        if len(rows) == 1000:
            yield _batch(rows)
            rows = []
    yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [part.split()[0] for part in _REPORT.split(", ")]
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.record_batch([pa.array(c, pa.string() if n == "audit" else pa.int64()) for n, c in zip(names, columns)], names)


def audit_conversations(turns: DataFrame) -> DataFrame:
    """Per conversation of (conv_id, turn, role, text) rows: its faults, the price of its repair and the edits.

    gaps counts missing turn numbers, and illegal the neighbours whose speakers don't follow each other. A turn counts
    under its first fault: blank, duplicate (role and text stood before) or truncated (ends without . ! or ?). audit has
    one letter for each edit: K keeps a turn, R gives it to the user or assistant, D deletes it and I inserts an empty one.
    """
    text = F.rtrim("text", F.lit(_WHITE))
    initial = F.substring("role", 1, 1)
    fault = F.when(F.coalesce(text, F.lit("")) == "", 1).when(~F.substring(text, -1, 1).isin(".", "!", "?"), 2).otherwise(0)
    speaker = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    ordered = _in_order(turns.select("conv_id", "turn", "role", "text"))
    return ordered.select("conv_id", "turn", speaker.alias("speaker"), fault.alias("fault"),
                          F.xxhash64(F.coalesce("role", F.lit("\0")), "text").alias("content")).mapInArrow(_audit, _REPORT)


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for conversation, parts in whole_conversations(batches):
        audit, at, place, system = "", 0, 0, 0
        for part in parts:
            roles, texts, edits = [], [], []

            def add(edit: str, role: str | None, text: str | None) -> None:
                if edit in (RENAME, INSERT):
                    role = _ROLES["ua"[(place + len(roles) - system) % 2]]
                roles.append(role), texts.append(text), edits.append(edit)

            for header, role, text in zip(*(part[name].to_pylist() for name in ("edits", "role", "text"))):
                if header is not None:
                    audit = header
                    system = (len(audit) - audit.count(DELETE)) % 2  # an odd number of turns begins with the system's
                else:
                    if audit[at] != DELETE:
                        add(audit[at], role, text)
                    at += 1
                while at < len(audit) and audit[at] == INSERT:
                    add(INSERT, None, "")
                    at += 1
            yield pa.record_batch({
                "conv_id": pa.array([conversation] * len(roles), pa.int64()),
                "turn": pa.array(range(place, place + len(roles)), pa.int64()), "role": pa.array(roles, pa.string()),
                "text": pa.array(texts, pa.string()), "edit": pa.array(edits, pa.string())})
            place += len(roles)


def repaired_conversations(turns: DataFrame, report: DataFrame) -> DataFrame:
    """The turns after the edits that audit_conversations found: (conv_id, turn from 0, role, text, edit).

    Partitions hold whole conversations, one after another and in order, so a reader can stream over them.
    """
    headers = report.select("conv_id", F.col("audit").alias("edits"))
    rows = headers.unionByName(turns.select("conv_id", "turn", "role", "text"), allowMissingColumns=True)
    ordered = _in_order(rows.withColumn("is_turn", F.col("edits").isNull()), "is_turn")
    return ordered.drop("is_turn").mapInArrow(_repair, "conv_id long, turn long, role string, text string, edit string")
