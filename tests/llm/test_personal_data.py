"""Names, addresses and numbers that no exact pattern describes. All names, addresses and numbers are made up."""

from __future__ import annotations

import random

from adpulse.llm import personal_data

SURNAMES = ["Velder", "Okrent", "Brumsel", "Tavik", "Quendle", "Marrowin"]
THINGS = ["Green Meadow", "Apache License", "Blue Lantern", "Silver Gate", "Public Software"]


def made_up_texts():
    """(text, its personal span or None); some names have no cue word around them."""
    draw = random.Random(2)
    rows = []
    for k in range(60):
        name = f"{draw.choice(personal_data.GIVEN_NAMES)} {draw.choice(SURNAMES)}"
        rows.append((f"so my name is {name} and I write", name))
        rows.append((f"then came {name} along", name))
        rows.append((f"under the {draw.choice(THINGS)} we sat", None))
        rows.append((f"then came {draw.choice(THINGS)} along", None))
        address = f"{k + 1} {draw.choice(SURNAMES)} Road"
        rows.append((f"she lives at {address}, London now", address))
        number = f"555 010 {1000 + k}"
        rows.append((f"call my phone {number} now", number))
        rows.append((f"order {100000 + k} items", None))
    return rows


def found_spans(spark, rows):
    docs = spark.createDataFrame([(k, text) for k, (text, _) in enumerate(rows)], "doc_id long, text string")
    return {r["doc_id"]: [rows[r["doc_id"]][0][s["start"]:s["end"]] for s in r["spans"]] for r in personal_data.find_personal_data(docs).collect()}


def test_names_addresses_and_numbers(spark):
    rows = made_up_texts()
    assert found_spans(spark, rows) == {k: [span] if span else [] for k, (_, span) in enumerate(rows)}


def test_names_without_a_cue_need_the_lists(spark, monkeypatch):
    never = lambda span: span["text"].isNull()
    monkeypatch.setitem(personal_data.NAME_LABELERS, "lists", (never, never))
    rows = made_up_texts()
    found = found_spans(spark, rows)
    assert all(not found[k] for k, (text, _) in enumerate(rows) if text.startswith("then came"))
