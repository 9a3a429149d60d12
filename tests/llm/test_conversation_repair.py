"""Repaired conversations against a plain search over all edits, on made-up turns."""

from __future__ import annotations

import random
import re
from functools import lru_cache

import numpy as np

from adpulse.llm import conversation_repair as repair

INITIALS = "sua-"


def plain_search(symbols: tuple[int, ...]) -> tuple[int, str]:
    """The lowest price and, of the edits at that price, the first; the pattern is followed character by character."""
    follow = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}

    @lru_cache(maxsize=None)
    def best(at: int, last: str, inserts: int) -> tuple[int, str]:
        found = [(0, "")] if at == len(symbols) and last in ("", "a") else []
        options = []
        if inserts < 3:
            options += [("I", 3, at, follow.get((last, new)), inserts + 1) for new in "ua"]
        if at < len(symbols):
            cut = 3 * (symbols[at] > 4)
            options.append(("D", 4, at + 1, last, 0))
            if symbols[at]:
                own = INITIALS[(symbols[at] - 1) % 4]
                options.append(("K", cut, at + 1, follow.get((last, own)), 0))
                options += [("R", 3 + cut, at + 1, follow.get((last, new)), 0) for new in "ua"]
        for edit, price, then, state, count in options:
            if state is not None:
                rest = best(then, state, count)
                found.append((price + rest[0], edit + rest[1]))
        return min(found, default=(10 ** 9, ""))
    return best(0, "", 0)


def test_edits_match_a_plain_search():
    draw = random.Random(3)
    cases = [(), (0,), (1,), (4,) * 9, (2,) * 40, (3, 2) * 20, (6,) * 17 + (3,) * 18]
    for _ in range(1500):
        cases.append(tuple(s for _ in range(draw.randrange(1, 7)) for s in [draw.randrange(9)] * draw.choice([1, 1, 1, 2, 5, 11])))
    for symbols in cases:
        assert repair.cheapest_edits(np.array(symbols, np.int64)) == plain_search(symbols), symbols


def test_long_runs_take_cached_powers():
    n = 3_000_001
    cost, edits = repair.cheapest_edits(np.full(n, 2))
    assert len(edits) >= n and cost == 3 * (n + 1) // 2 and edits.count("D") == 0


def test_reports_and_repaired_turns(spark):
    turns = [  # made-up conversations
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"),
        (2, 0, "system", "Be kind."), (2, 2, "user", "What now"), (2, 5, "assistant", "This. "), (2, 5, "assistant", "This. "),
        (3, None, None, None), (3, 1, "assistant", "Only me."), (None, 4, "user", "No id?"), (4, 1, "tool", " \n"),
        (5, 7, "assistant", "Answer."), (5, 6, "user", "Question?")]
    table = spark.createDataFrame([(*t, "extra") for t in turns], "conv_id long, turn long, role string, text string, edits string")
    report = repair.audit_conversations(table.repartition(4)).cache()
    found = {r["conv_id"]: tuple(r)[1:] for r in report.collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KK"), 2: (3, 0, 1, 1, 1, 7, "KKKD"), 3: (0, 1, 0, 0, 1, 7, "DIK"),
        None: (0, 0, 0, 0, 0, 3, "KI"), 4: (0, 1, 0, 0, 0, 4, "D"), 5: (0, 0, 0, 0, 0, 0, "KK")}
    fixed = repair.repaired_conversations(table.repartition(3), report).collect()
    texts = {}
    for row in sorted(fixed, key=lambda r: (r["conv_id"] or 0, r["turn"])):
        texts.setdefault(row["conv_id"], []).append((row["role"], row["text"]))
    assert texts == {
        1: [("user", "Hi."), ("assistant", "Hello!")], 3: [("user", ""), ("assistant", "Only me.")],
        2: [("system", "Be kind."), ("user", "What now"), ("assistant", "This. ")],
        None: [("user", "No id?"), ("assistant", "")], 5: [("user", "Question?"), ("assistant", "Answer.")]}
    assert all(re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in t)) for t in texts.values())
    assert repair.audit_conversations(table.limit(0)).count() == 0
    assert repair.repaired_conversations(table.limit(0), report.limit(0)).count() == 0
