"""Exposure and audience reports where one user holds most rows. All events are made up."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

from adpulse import schemas
from adpulse.operators import exposure
from adpulse.operators.cleaning import dedupe_impressions

T0 = 1_704_067_200_000


def made_up_events():
    draw = random.Random(8)
    imps = []
    for k in range(3000):
        user = "busy" if k % 4 else draw.choice(["a", "b", "B", " b", None])
        when = draw.choice([T0, T0 + draw.randrange(5) * 60_000 + draw.randrange(900), draw.randrange(-99_999, 99_999), None])
        imps.append((f"i{k}", user, draw.choice(["c1", "c2", "C1", None]) if k % 3 else "c1", None, None, None, when, None))
    clicks = [(draw.choice([None, *(f"k{n}" for n in range(300))]), f"i{draw.randrange(3200)}", None, None) for _ in range(700)]
    return imps, clicks


def test_exposures_match_a_plain_ranking(spark):
    imps, clicks = made_up_events()
    named = defaultdict(set)
    for click_id, impression_id, *_ in clicks:
        if click_id is not None:
            named[impression_id].add(click_id)
    series, shown, hit = defaultdict(list), Counter(), defaultdict(set)
    for impression_id, user, campaign, *_, when, _ in imps:
        if None not in (user, campaign, when):
            series[user, campaign].append((when, impression_id))
    for found in series.values():
        for place, (_, impression_id) in enumerate(sorted(found), 1):
            shown[place] += 1
            hit[place] |= named[impression_id]
    expected = [(place, n, len(hit[place]), len(hit[place]) / n) for place, n in sorted(shown.items())]
    table = spark.createDataFrame(imps + imps[:50], schemas.IMPRESSIONS).repartition(7)
    found = exposure.ctr_by_exposure(dedupe_impressions(table), spark.createDataFrame(clicks, schemas.CLICKS))
    assert sorted(map(tuple, found.collect())) == expected
    assert [t for _, t in found.dtypes] == ["bigint", "bigint", "bigint", "double"]


def test_overlap_matches_a_plain_count(spark):
    imps, _ = made_up_events()
    imps += [(None, f"u{n}", f"c{n % 3 + k}", None, None, None, None, None) for n in range(60) for k in range(4) for _ in range(2)]
    reach = defaultdict(set)
    for _, user, campaign, *_ in imps:
        if None not in (user, campaign):
            reach[campaign].add(user)
    expected = [(a, b, len(reach[a]), len(reach[b]), len(reach[a] & reach[b]))
                for a, b in combinations(sorted(reach), 2) if reach[a] & reach[b]]
    found = exposure.campaign_audience_overlap(spark.createDataFrame(imps, schemas.IMPRESSIONS).repartition(5))
    assert sorted(map(tuple, found.collect())) == expected


def test_overlap_gathers_users_once(spark, planned_shuffles):
    imps, _ = made_up_events()
    by = planned_shuffles(lambda: exposure.campaign_audience_overlap(spark.createDataFrame(imps, schemas.IMPRESSIONS)))
    # Impressions are gathered by user, and users by their campaigns, for the pairs and for the campaigns' own numbers alike.
    assert by.count("user_id") == 1 and by.count("campaigns") == 1 and "user_id, campaign_id" not in by


def test_overlap_without_pairs(spark):
    lone = [("i1", "u1", "a"), ("i1", "u1", "a"), ("i2", "u2", "b"), ("i3", None, "a"), ("i4", "u2", None), (None, None, None)]
    table = spark.createDataFrame([(*row, None, None, None, None, None) for row in lone], schemas.IMPRESSIONS)
    assert exposure.campaign_audience_overlap(table).count() == 0
    assert exposure.campaign_audience_overlap(table.limit(0)).count() == 0
    odd = spark.createDataFrame([(None, "", c, None, None, None, None, None) for c in ("", " a", "a", "a")], schemas.IMPRESSIONS)
    assert sorted(map(tuple, exposure.campaign_audience_overlap(odd).collect())) == [("", " a", 1, 1, 1), ("", "a", 1, 1, 1), (" a", "a", 1, 1, 1)]
