"""Decoding, validation and encoding of topic records."""

from __future__ import annotations

import json
from datetime import datetime, timezone

import pytest
from conftest import table_dirs

from adpulse import schemas
from adpulse.sources import messages
from adpulse.sources.tables import read_messages

WHEN = datetime(2026, 3, 2, tzinfo=timezone.utc)


def _records(spark, values, topic="ad-clicks"):
    rows = [(b"k", v, topic, 0, i, WHEN, 1) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, schemas.MESSAGES)


# Made-up click records, one per decoding rule.
CASES = [
    (b'{"click_id":"a","impression_id":"i","user_id":"u","event_timestamp":12}', None),
    (b'{"click_id":"a","x":1}', None),                      # unknown field ignored, missing are null
    (b'{"click_id":null,"event_timestamp":5}', None),       # JSON null is a null field
    (b'  {"click_id" : "a" }  ', None),                     # white space around tokens
    (None, "null_value"),
    (b"\xff\xfe{}", "not_utf8"),
    (b"", "not_json"),
    (b"{bad", "not_json"),
    (b"[1,2]", "not_json"),
    (b'"just text"', "not_json"),
    (b'{"click_id":"a"} trailing', "not_json"),
    (b'{"click_id":"a"}{"click_id":"b"}', "not_json"),
    (b'{"click_id":"a"} junk }', "not_json"),
    (b'{"click_id":"a"}\n', None),                       # trailing white space is fine
    (b'{"click_id":7}', "wrong_type"),                      # a number is not a string
    (b'{"event_timestamp":"12"}', "wrong_type"),            # a quoted number is not an integer
    (b'{"event_timestamp":1.5}', "wrong_type"),
    (b'{"event_timestamp":99999999999999999999}', "wrong_type"),  # does not fit 64 bits
    (b'{"user_id":{"nested":1}}', "wrong_type"),
]


def test_click_record_rules(spark):
    records = _records(spark, [v for v, _ in CASES])
    classified = messages.classify(records, schemas.CLICK_FIELDS).orderBy("offset").collect()
    assert [r._reason for r in classified] == [reason for _, reason in CASES]
    first = classified[0]
    assert (first.click_id, first.impression_id, first.user_id, first.event_timestamp) == ("a", "i", "u", 12)
    assert classified[1].impression_id is None and classified[2].event_timestamp == 5


def test_impression_cost_accepts_any_number(spark):
    values = [b'{"impression_id":"i","cost":1}', b'{"impression_id":"i","cost":0.31}',
              b'{"impression_id":"i","cost":1e-2}', b'{"impression_id":"i","cost":"0.5"}']
    classified = messages.classify(_records(spark, values, "ad-impressions"),
                                   schemas.IMPRESSION_FIELDS).orderBy("offset").collect()
    assert [r._reason for r in classified] == [None, None, None, "wrong_type"]
    assert [r.cost for r in classified[:3]] == [1.0, 0.31, 0.01]


@pytest.mark.parametrize("label", list(table_dirs()))
def test_every_record_lands_once(spark, label):
    base = table_dirs()[label]
    for table, fields in [("impression_messages", schemas.IMPRESSION_FIELDS),
                          ("click_messages", schemas.CLICK_FIELDS)]:
        raw = read_messages(spark, base, table)
        typed, bad = messages.split_records(raw, fields)
        keys = ["topic", "partition", "offset"]
        both = typed.select(*keys).unionByName(bad.select(*keys))
        assert both.count() == raw.count()
        assert both.distinct().count() == raw.select(*keys).distinct().count()
