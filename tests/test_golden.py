"""Hand-built impressions and clicks covering every attribution rule.

All rows are made up for the test. Times are 2024-01-01 00:00 UTC plus an
offset in milliseconds.
"""

from __future__ import annotations

from datetime import datetime

import pytest

from adpulse import schemas
from adpulse.operators import attribution, metrics

T0 = 1_704_067_200_000

IMPRESSIONS = [
    ("i1", "u1", "A", "ad-1", "mobile", "chrome", T0 + 0, 0.1),        # window start is inclusive
    ("i1", "u1", "A", "ad-1", "mobile", "chrome", T0 + 0, 0.1),        # redelivered copy
    ("i2", "u2", "A", "ad-1", "desktop", "chrome", T0 + 30_000, 0.1),  # never clicked
    ("i3", "u3", "A", "ad-1", "mobile", "chrome", T0 + 59_999, 0.1),   # last millisecond of the window
    ("i4", "u4", "A", "ad-1", "mobile", "chrome", T0 + 60_000, 0.1),   # window end is exclusive
    ("i5", "u5", "B", "ad-2", "tablet", "chrome", T0 + 10_000, 0.1),   # clicked twice
    ("i6", "u6", None, "ad-3", None, "chrome", T0 + 20_000, 0.1),      # null dimensions
    (None, "u7", "C", "ad-4", "desktop", "chrome", T0 + 40_000, 0.1),  # only a null id: zero guard
    ("i7", "u8", "D", "ad-5", "tablet", "chrome", T0 + 70_000, 0.1),   # slow click
    ("i8", "u9", "D", "ad-5", "tablet", "chrome", T0 + 80_000, 0.1),   # early click
]

CLICKS = [
    ("c1", "i1", "x1", T0 + 500),
    ("c1", "i1", "x1", T0 + 500),       # redelivered copy
    ("c2", "i3", "x2", T0 + 69_999),    # next minute, exactly on the 10 s bound
    ("c3", "i5", "x3", T0 + 11_000),
    ("c4", "i5", "x4", T0 + 12_000),
    ("c5", "nope", "x5", T0 + 15_000),  # orphan
    ("c6", None, "x6", T0 + 41_000),    # a null id joins nothing
    ("c7", "i7", "x7", T0 + 160_000),   # 90 s after its impression
    ("c8", "i8", "x8", T0 + 79_000),    # 1 s before its impression
]

M0 = datetime(2024, 1, 1, 0, 0)
M1 = datetime(2024, 1, 1, 0, 1)
M2 = datetime(2024, 1, 1, 0, 2)

# (campaign, window_start, impressions, clicks, clicks within 10 s)
CAMPAIGN_EXPECTED = [
    ("A", M0, 3, 2, 2),
    ("A", M1, 1, 0, 0),
    ("B", M0, 1, 2, 2),
    ("C", M0, 0, 0, 0),
    ("D", M1, 2, 2, 0),
    (None, M0, 1, 0, 0),
]

DEVICE_EXPECTED = [
    ("desktop", M0, 1, 0, 0),
    ("mobile", M0, 2, 2, 2),
    ("mobile", M1, 1, 0, 0),
    ("tablet", M0, 1, 2, 2),
    ("tablet", M1, 2, 2, 0),
    (None, M0, 1, 0, 0),
]


@pytest.fixture(scope="module")
def events(spark):
    return (spark.createDataFrame(IMPRESSIONS, schemas.IMPRESSIONS),
            spark.createDataFrame(CLICKS, schemas.CLICKS))


def _ctr(clicks, impressions):
    return 0.0 if impressions == 0 else clicks / impressions


@pytest.mark.parametrize("bounded", [False, True])
def test_campaign_ctr(events, bounded):
    within = 10_000 if bounded else None
    got = {(r.campaign_id, r.window_start): (r.window_end, r.impressions, r.clicks, r.ctr)
           for r in metrics.ctr_by_campaign(*events, within_ms=within).collect()}
    want = {}
    for camp, ws, imps, clicks, clicks_bounded in CAMPAIGN_EXPECTED:
        c = clicks_bounded if bounded else clicks
        want[(camp, ws)] = (M1 if ws == M0 else M2, imps, c, _ctr(c, imps))
    assert got == want


@pytest.mark.parametrize("bounded", [False, True])
def test_device_engagement(events, bounded):
    within = 10_000 if bounded else None
    got = {(r.device_type, r.window_start): (r.impressions, r.clicks)
           for r in metrics.engagement_by_device(*events, within_ms=within).collect()}
    want = {(d, ws): (i, cb if bounded else c) for d, ws, i, c, cb in DEVICE_EXPECTED}
    assert got == want


def test_row_level_join_is_a_multiset(events):
    rows = attribution.attribute_clicks(*events).collect()
    # i1 twice x c1 twice, i5 x (c3, c4), the other 7 impression rows once each.
    assert len(rows) == 4 + 2 + 7
    assert all(r.click_id != "c5" and r.click_id != "c6" for r in rows)
    bounded = attribution.attribute_clicks(*events, within_ms=10_000).collect()
    assert {r.click_id for r in bounded if r.impression_id in ("i7", "i8")} == {None}


def test_bound_gap_lists_only_changed_windows(events):
    rows = metrics.attribution_bound_gap(*events, within_ms=10_000).collect()
    assert [(r.campaign_id, r.window_start, r.impressions, r.clicks_unbounded, r.clicks_bounded, r.lost)
            for r in rows] == [("D", M1, 2, 2, 0, 2)]


def test_single_clicked_impression_gives_one_full_ctr_row(spark):
    # Made up for this test: an impression at 10:01:10.250 on 2 March 2026, clicked 3.1 s later.
    imps = spark.createDataFrame(
        [("view-a", "user-31", "spring-sale", "ad-7", "tablet", "firefox", 1772445670250, 0.35)], schemas.IMPRESSIONS)
    clicks = spark.createDataFrame([("tap-a", "view-a", "user-31", 1772445673350)], schemas.CLICKS)
    (row,) = metrics.ctr_by_campaign(imps, clicks).collect()
    assert (row.window_start, row.window_end, row.impressions, row.clicks, row.ctr) == (
        datetime(2026, 3, 2, 10, 1), datetime(2026, 3, 2, 10, 2), 1, 1, 1.0)


def test_unrepresentable_times_leave_other_rows_right(spark):
    far = (1 << 63) - 1
    imps = spark.createDataFrame([(f"i{k}", "u", "c", "a", "d", "b", t, 0.1) for k, t in enumerate((60_000, far, -far))], schemas.IMPRESSIONS)
    clicks = spark.createDataFrame([("k", "i0", "u", 61_000), ("l", "i1", "u", far)], schemas.CLICKS)
    rows = {r.window_start: (r.impressions, r.clicks) for r in metrics.ctr_by_campaign(imps, clicks).collect()}
    assert rows[datetime(1970, 1, 1, 0, 1)] == (1, 1)


def test_stored_reports_keep_wall_clock_times_in_any_zone(spark):
    from adpulse.operators import stored
    rows = spark.sql("SELECT 'c' campaign_id, t window_start, 1L impressions, 1L clicks FROM VALUES "
                     "(TIMESTAMP_NTZ'2026-03-08 02:30:00'), (TIMESTAMP_NTZ'2026-03-08 03:30:00') v(t)")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        out = stored.ctr_over_time(rows)
        assert dict(out.dtypes)["window_start"] == "timestamp_ntz"
        assert sorted(r.window_start.hour for r in out.collect()) == [2, 3]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_shared_folder_must_be_named(monkeypatch):
    from types import SimpleNamespace

    from adpulse import session
    monkeypatch.delenv(session.CHECKPOINT_DIR_VARIABLE, raising=False)
    bare = SimpleNamespace(conf=SimpleNamespace(get=lambda *a: None), sparkContext=SimpleNamespace(getCheckpointDir=lambda: None))
    with pytest.raises(ValueError):
        session.checkpoint_root(bare)


def test_conform_renames_and_casts_by_position(spark):
    from adpulse.functions import conform
    df = spark.createDataFrame([("A", 1, 2)], "c string, i int, k int")
    out = conform(df, schemas.T.StructType([
        schemas.T.StructField("campaign_id", schemas.T.StringType()),
        schemas.T.StructField("impressions", schemas.T.LongType()),
        schemas.T.StructField("clicks", schemas.T.LongType())]))
    assert out.dtypes == [("campaign_id", "string"), ("impressions", "bigint"), ("clicks", "bigint")]
    with pytest.raises(ValueError):
        conform(df.select("c"), schemas.CTR_BY_CAMPAIGN)
