"""Visits, frequency caps and linked users against plain versions. All events are made up."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from adpulse import schemas
from adpulse.operators import capping, user_groups, visits
from adpulse.operators.cleaning import dedupe_impressions

T0 = 1_704_067_200_000
MINUTE, DAY = 60_000, 86_400_000


@pytest.fixture(scope="module")
def events():
    """Three days in which one user sees most impressions, many in the same millisecond."""
    draw = random.Random(5)
    imps = []
    for k in range(4000):
        user = "busy" if k % 3 else draw.choice(["a", "A", " a", "b", None, *(f"u{n}" for n in range(40))])
        when = draw.choice([T0, T0 + DAY, T0 + draw.randrange(3 * DAY), T0 + 30 * MINUTE * draw.randrange(60), -draw.randrange(DAY), None])
        imps.append((f"i{k}", user, draw.choice(["c1", "c1", "c2", "C1", None]), None, None, None, when, draw.choice([None, 0.25, -0.5, 2.0])))
    clicks = [(draw.choice([None, *(f"k{n}" for n in range(400))]), f"i{draw.randrange(4200)}", None, None) for _ in range(900)]
    named = defaultdict(set)
    for click_id, impression_id, *_ in clicks:
        if click_id is not None:
            named[impression_id].add(click_id)
    return imps, clicks, named


def test_visits_match_a_plain_walk(spark, events):
    imps, clicks, named = events
    walks = defaultdict(list)
    for impression_id, user, campaign, *_, when, _ in imps:
        if None not in (user, when):
            walks[user].append((when, impression_id, campaign))
    expected = []
    for user, walk in walks.items():
        found, last = [], None
        for when, impression_id, campaign in sorted(walk, key=lambda step: step[:2]):
            if last is None or when - last >= 30 * MINUTE:
                found.append([])
            found[-1].append((when, impression_id, campaign))
            last = when
        for visit in found:
            expected.append((user, visit[0][0], visit[-1][0], len(visit), len({c for *_, c in visit} - {None}),
                             len(set().union(*(named[i] for _, i, _ in visit)))))
    table = dedupe_impressions(spark.createDataFrame(imps + imps[:40], schemas.IMPRESSIONS).repartition(7))
    found = visits.user_sessions(table, spark.createDataFrame(clicks, schemas.CLICKS))
    assert [t for _, t in found.dtypes] == ["string", "timestamp_ntz", "timestamp_ntz", "bigint", "bigint", "bigint"]
    times = [f"unix_millis(cast({c} as timestamp))" for c in ("session_start", "session_end")]
    assert sorted(map(tuple, found.selectExpr("user_id", *times, "impressions", "campaigns", "clicks").collect())) == sorted(expected)


def test_visits_are_shuffled_by_interval_once_for_each_use(spark, events, planned_shuffles):
    imps, clicks, _ = events
    by = planned_shuffles(lambda: visits.user_sessions(
        dedupe_impressions(spark.createDataFrame(imps, schemas.IMPRESSIONS)), spark.createDataFrame(clicks, schemas.CLICKS)))
    # Intervals are put in order once. They are found, then joined with what was seen in them.
    assert by.count("user_id") == 1 and by.count("user_id, _cell") == 3
    # Campaigns and clicks are made distinct together, and visits are summed up once.
    assert [keys for keys in by if "_start" in keys] == ["user_id, _start", "user_id, _start, campaign_id, click_id"]


def test_visits_with_missing_and_repeated_values(spark):
    imps = [("i1", "u", None, None, None, None, T0, None), ("i2", "u", "c", None, None, None, T0 + 29 * MINUTE, None),
            ("i3", "u", "c", None, None, None, T0 + 58 * MINUTE, None), ("i4", "u", None, None, None, None, T0 + 88 * MINUTE, None),
            ("i5", None, "c", None, None, None, T0, None), ("i6", "u", "c", None, None, None, None, None), ("i7", "", "", None, None, None, T0, None)]
    clicks = [("k1", "i1", None, None), ("k1", "i3", None, None), ("k1", "i3", None, None), ("k2", "i3", None, None), (None, "i4", None, None),
              ("k3", "i5", None, None), ("k4", "i6", None, None), ("", "i7", None, None), ("k5", None, None, None)]
    found = visits.user_sessions(spark.createDataFrame(imps, schemas.IMPRESSIONS), spark.createDataFrame(clicks, schemas.CLICKS))
    counts = found.selectExpr("user_id", "timestampdiff(MINUTE, session_start, session_end)", "impressions", "campaigns", "clicks")
    assert sorted(map(tuple, counts.collect())) == [("", 0, 1, 1, 1), ("u", 0, 1, 0, 0), ("u", 58, 3, 1, 2)]
    none = visits.user_sessions(spark.createDataFrame([], schemas.IMPRESSIONS), spark.createDataFrame(clicks, schemas.CLICKS))
    assert none.count() == 0


def test_caps_match_a_plain_replay(spark, events):
    imps, clicks, named = events
    placed = sorted((when, impression_id, user, campaign, cost) for impression_id, user, campaign, *_, when, cost in imps
                    if None not in (user, campaign, when))
    expected = []
    for cap in range(1, 11):
        served, blocked, missed, spend = defaultdict(list), 0, set(), 0.0
        for when, impression_id, user, campaign, cost in placed:
            if sum(when - t < DAY for t in served[user, campaign]) >= cap:
                blocked, missed, spend = blocked + 1, missed | named[impression_id], spend + (cost or 0.0)
            else:
                served[user, campaign].append(when)
        expected.append((cap, len(placed) - blocked, blocked, len(missed), spend))
    table = dedupe_impressions(spark.createDataFrame(imps + imps[:40], schemas.IMPRESSIONS).repartition(7))
    found = capping.frequency_cap_simulation(table, spark.createDataFrame(clicks, schemas.CLICKS))
    assert [t for _, t in found.dtypes] == ["int", "bigint", "bigint", "bigint", "double"]
    assert sorted(map(tuple, found.collect())) == expected


def test_caps_shuffle_impressions_once_by_moment(spark, events, planned_shuffles):
    imps, clicks, _ = events
    by = planned_shuffles(lambda: capping.frequency_cap_simulation(
        dedupe_impressions(spark.createDataFrame(imps, schemas.IMPRESSIONS)), spark.createDataFrame(clicks, schemas.CLICKS)))
    # To count the impressions of each moment, to number them, and to bring back what the replay says of them.
    assert by.count("user_id, campaign_id, event_timestamp") == 3


def test_caps_count_an_impression_with_several_clicks_once(spark):
    imps = [(f"i{k}", "u", "c", None, None, None, T0 + k // 2, 1.0) for k in range(4)]
    clicks = [("k1", "i0", None, None), ("k2", "i1", None, None), ("k3", "i1", None, None), ("k3", "i1", None, None), ("k3", "i2", None, None),
              ("k4", "i3", None, None), ("k5", "i3", None, None), (None, "i3", None, None), ("k6", "gone", None, None), ("k6", None, None, None)]
    found = capping.frequency_cap_simulation(spark.createDataFrame(imps, schemas.IMPRESSIONS), spark.createDataFrame(clicks, schemas.CLICKS))
    assert sorted(map(tuple, found.collect()))[:4] == [(1, 1, 3, 4, 3.0), (2, 2, 2, 3, 2.0), (3, 3, 1, 2, 1.0), (4, 4, 0, 0, 0.0)]


def test_caps_without_impressions(spark):
    found = capping.frequency_cap_simulation(spark.createDataFrame([], schemas.IMPRESSIONS), spark.createDataFrame([], schemas.CLICKS))
    assert sorted(map(tuple, found.collect())) == [(cap, 0, 0, 0, 0.0) for cap in range(1, 11)]


def linked(spark, pairs):
    imps = [(f"i{k}", b, None, None, None, None, None, None) for k, (_, b) in enumerate(pairs)]
    clicks = [(f"k{k}", f"i{k}", a, None) for k, (a, _) in enumerate(pairs)]
    found = user_groups.linked_user_groups(spark.createDataFrame(imps, schemas.IMPRESSIONS), spark.createDataFrame(clicks, schemas.CLICKS))
    return sorted(map(tuple, found.collect()))


def test_users_are_linked_through_any_number_of_others(spark):
    draw = random.Random(3)
    chain = [f"n{k:03}" for k in range(90)]
    draw.shuffle(chain)
    pairs = [*zip(chain, chain[1:]), *(("hub", f"m{k}") for k in range(60)), ("x", "X"), ("X", "x"), ("lone", "lone"), ("only", None)]
    draw.shuffle(pairs)
    group = {user: user for pair in pairs if None not in pair and pair[0] != pair[1] for user in pair}
    while any(group[a] != group[b] for a, b in pairs if a in group and b in group):
        for a, b in pairs:
            if a in group and b in group:
                group[a] = group[b] = min(group[a], group[b])
    assert linked(spark, pairs) == sorted((user, first, list(group.values()).count(first)) for user, first in group.items())


def test_no_links_give_no_groups(spark):
    assert linked(spark, [("lone", "lone"), (None, "a")]) == []
