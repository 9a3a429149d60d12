"""Repair of stored metric tables, and the fields that topic records carry. All rows are made up."""

from __future__ import annotations

from datetime import datetime, timedelta

from adpulse import schemas
from adpulse.plans import results
from adpulse.sources import messages

NOON, MINUTE = datetime(2024, 1, 1, 12), timedelta(minutes=1)


def row(campaign, start, impressions, clicks, ctr=0.5, length=MINUTE):
    return campaign, start, start + length, impressions, clicks, ctr


def test_repair_in_place_can_be_repeated(spark, scratch_dir):
    table, quarantine = f"{scratch_dir}/stored", f"{scratch_dir}/broken"
    broken = [row("a", NOON + timedelta(seconds=1), 1, 0), row("a", NOON, 900, 0, length=2 * MINUTE), row("b", NOON, -1, 0), row("b", NOON, 1, -1)]
    kept = [row("a", NOON, 4, 1, 0.3), row(None, NOON, 3, 3), row("a", NOON + MINUTE, 0, 0), row(" a", NOON, 8, 2)]
    older = [row("a", NOON, 4, 0), row("a", NOON, 3, 3), row(None, NOON, 3, 1), kept[0]]
    spark.createDataFrame(broken + broken[:1] + kept + older, schemas.CTR_BY_CAMPAIGN).write.parquet(table)
    computed = spark.createDataFrame([row("a", NOON + MINUTE, 10, 1, 0.1), row("new", NOON, 0, 0, 0.0), row(" a", NOON, 2, 1)], schemas.CTR_BY_CAMPAIGN)
    expected = [row("a", NOON, 4, 1, 0.25), row(None, NOON, 3, 3, 1.0), row("a", NOON + MINUTE, 10, 1, 0.1), row("new", NOON, 0, 0, 0.0),
                row(" a", NOON, 2, 1, 0.5)]
    for _ in range(2):
        found = results.repair_table(spark, computed, results.CTR_KEYS, schemas.CTR_BY_CAMPAIGN, table, quarantine)
        assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)
        assert sorted(map(tuple, spark.read.parquet(quarantine).collect())) == sorted(broken + broken[:1])


def test_fields_are_listed_as_the_records_carry_them(spark):
    values = ['{"a": 1, "A ": "1", "n": null}', '{"a": 1.5e3, "o": {"x": 1}, "l": [1], "t": true}', '{"a": "1"}', "{}", "[1]", '{"a"', "", None]
    records = [(None, v if v is None else v.encode(), "t", 0, k, datetime(2024, 1, 1, k), 1) for k, v in enumerate(values)]
    records.append((None, b'{"a": "\xff"}', "t", 0, 99, datetime(2024, 1, 2), 1))
    found = messages.field_report(spark.createDataFrame(records, schemas.MESSAGES)).collect()
    assert {(r["field"], r["json_type"], r["records"], r["first_seen"].hour, r["last_seen"].hour) for r in found} == {
        ("a", "number", 2, 0, 1), ("a", "string", 1, 2, 2), ("A ", "string", 1, 0, 0), ("n", "null", 1, 0, 0),
        ("o", "object", 1, 1, 1), ("l", "array", 1, 1, 1), ("t", "boolean", 1, 1, 1)}
    assert {r["topic_records"] for r in found} == {4}
